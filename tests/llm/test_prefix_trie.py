"""The prefix trie against a plain trie of all turn lists. All turns are made up."""

import hashlib
import random

import numpy as np
import pytest

from ratingworks.llm.prefix_trie import BalancedParentheses, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def expected(logs):
    """Per node, from the members of each distinct opening."""
    members = {}
    for conv, turns in logs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    kids, leaves, saved = (dict.fromkeys(members, 0) for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            kids[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), kids[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(logs[c]) == len(node)))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found(df):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.select(*names).collect())


def table(spark, logs):
    rows = [(c, i * 2, role or None, text or None, "clash") for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    convs = spark.createDataFrame([(c,) for c in logs] + [(None,)], "conv_id long")
    return spark.createDataFrame([*rows, (None, 1, "user", "no id", "clash")], TURNS), convs


@pytest.mark.parametrize("partitions", ["1", "8", "60"])
def test_random_logs_in_few_and_many_shards(spark, partitions):
    rng = random.Random(int(partitions))
    words = ["", "ja", "nein 😀", "doch"]
    logs = {c: [("user" if i % 2 else "", rng.choice(words)) for i in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(0, 9000, 23)}
    logs[5] = logs[1000] = [("user", str(i)) for i in range(150)]  # long, and logged twice
    logs[6] = logs[5][:80] + [("user", "other")] * 3
    logs |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(20_001, 20_300)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(prefix_trie(*table(spark, logs))) == expected(logs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_few_conversations(spark):
    for logs in ({3: []}, {3: [], 4: []}, {7: [("user", "a")]}, {7: [("user", "a")], 8: [("user", "a")], 9: []}):
        assert found(prefix_trie(*table(spark, logs))) == expected(logs)
    turns, convs = table(spark, {3: [("user", "a")]})
    assert prefix_trie(turns.limit(0), convs.limit(0)).collect() == []
    assert prefix_trie(turns.limit(0)).collect() == []


def test_closing_parentheses_are_found_in_any_block():
    rng = random.Random(1)
    for size in (1, 2, 40, 3000):
        bits, depth = [1], 1
        while len(bits) < size:
            bits.append(int(depth == 1 or rng.random() < 0.55))
            depth += 1 if bits[-1] else -1
        bits += [0] * depth
        stack, close = [], {}
        for i, b in enumerate(bits):
            if b:
                stack.append(i)
            else:
                close[stack.pop()] = i
        tree = BalancedParentheses(np.array(bits, np.uint8))
        assert tree.closes().tolist() == [close[i] for i in tree.opens.tolist()]
