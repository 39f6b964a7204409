"""Removal of repeated passages against looking up every 100-byte string in order."""

import hashlib
import random

from ratingworks.llm.queries import repeated_passages
from ratingworks.llm.repeated_spans import remove_repeats
from ratingworks.llm.tables import stored

from .odd_rows import no_documents, odd_documents


def expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - 99):
            piece = hash(data[i : i + 100])
            if piece in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(piece)
        runs = sum(gone[i] and not gone[i - 1] for i in range(len(data)))
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_small_and_odd_rows(spark):
    chance = random.Random(3)
    base = "".join(chance.choice("abcdé \n") for _ in range(3_000))
    texts = [base, base[500:900], base[:99], base[:100], "x" + base[100:320] + "y" + base[300:420], "z" * 500, "ab" * 300, base]
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    odd = [(r["doc_id"], r["text"]) for r in odd_documents(spark).where("length(text) < 50000 or text is null").collect()]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    found = [(r[1], r[2], r[3], len(r[4]), r[5]) for r in remove_repeats(docs).collect()]
    assert sorted(found, key=repr) == expected(rows + odd)


def test_many_phrases_around_one_string(spark):
    chance = random.Random(5)
    common = "".join(chance.choice("abcdefgh ") for _ in range(110))
    texts = [
        "".join(chance.choice("abcdefgh ") for _ in range(90)) + common[i % 3 * 20 :] + "".join(chance.choice("xyz") for _ in range(90))
        for i in range(300)
    ]
    texts += [t[40:230] for t in texts[::7]]
    rows = list(enumerate(texts))
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "common-string")
    for phrases_in_task in (1, 100, 5_000):
        found = [(r[1], r[2], r[3], len(r[4]), r[5]) for r in remove_repeats(docs, phrases_in_task=phrases_in_task).collect()]
        assert sorted(found, key=repr) == expected(rows)


def test_empty_table(spark):
    assert remove_repeats(no_documents(spark)).collect() == []


def test_stored_documents(spark, tiny_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in repeated_passages(spark, tiny_dir).collect()), key=repr) == expected(rows)
