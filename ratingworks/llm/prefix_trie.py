"""The trie of conversation openings, and what a prefix cache would save with it.

Each distinct sequence of first turns is a node. A serving system that keeps the state of a
node computes its last turn once for all conversations that pass through it.

Every turn gets the id of the opening that ends with it. Openings that only one conversation
has need no trie, and a long log shares few of its turns. What is shared becomes one path per
distinct last node. The paths are sorted, so each subtree is a run of neighbours, and cut into
shards. A shard writes its part of the trie as balanced parentheses, in one array of bits. The
excess of opened over closed ones, with its minimum per block in a tree, finds where a node
closes, which delimits its subtree. Ranks of leaf pairs and running sums over the nodes then
give leaves, members and savings of every subtree as differences of two entries.

Nodes on the border of two shards occur in both. The later shard knows the last path of the one
before and leaves out what that has counted already, so such nodes merge by plain sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.llm.conversations import PREFIX, prefix_hashes
from ratingworks.llm.tables import place_in_groups, stored

#: Conversation ids whose digits are joined at once.
IDS_PER_CHUNK = 4096
#: Parentheses per block of the search tree.
BLOCK = 64

NODE_TYPE = (
    "prefix_a long, prefix_b long, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NODE_COLUMNS = [c.split()[0] for c in NODE_TYPE.split(", ")]


class BalancedParentheses:
    """A tree in preorder as bits: 1 opens a node, 0 closes it."""

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self.excess = np.cumsum(bits.astype(np.int64) * 2 - 1)
        blocks = -(-len(bits) // BLOCK)
        self._base = 1 << (blocks - 1).bit_length()
        padded = np.full(self._base * BLOCK, np.iinfo(np.int64).max)
        padded[: len(bits)] = self.excess
        self._padded = padded
        self._lowest = np.empty(2 * self._base, np.int64)
        self._lowest[self._base :] = padded.reshape(-1, BLOCK).min(axis=1)
        for level in range(self._base.bit_length() - 2, -1, -1):
            first = 1 << level
            below = self._lowest[2 * first : 4 * first]
            self._lowest[first : 2 * first] = np.minimum(below[::2], below[1::2])
        leaf = np.zeros(len(bits), bool)
        leaf[self.opens] = bits[self.opens + 1] == 0
        self.is_leaf = leaf[self.opens]
        self.leaf_rank = np.cumsum(leaf)

    def _scan(self, found: np.ndarray, at: np.ndarray, limit: np.ndarray, who: np.ndarray) -> np.ndarray:
        """Look from ``at`` to the end of the block for an excess below ``limit``; who is left."""
        while len(who):
            hit = self._padded[at] < limit
            found[who[hit]] = at[hit]
            going = ~hit & ((at + 1) % BLOCK != 0)
            left = who[~hit & ~going]
            if len(left):
                self._left.append(left)
            at, limit, who = at[going] + 1, limit[going], who[going]
        return np.concatenate(self._left) if self._left else np.zeros(0, np.int64)

    def closes(self) -> np.ndarray:
        """The place of the closing parenthesis of each node, in preorder."""
        found = np.empty(len(self.opens), np.int64)
        limits = self.excess[self.opens]
        who = np.arange(len(self.opens))
        last = self.opens % BLOCK == BLOCK - 1
        self._left = [who[last]]
        rest = self._scan(found, self.opens[~last] + 1, limits[~last], who[~last])
        # Climb to the next block on the right that goes below the limit, then down into it.
        node, limit = self.opens[rest] // BLOCK + self._base, limits[rest]
        climbing = np.ones(len(rest), bool)
        while climbing.any():
            sibling = np.minimum(node + 1, len(self._lowest) - 1)
            there = climbing & (node % 2 == 0) & (self._lowest[sibling] < limit)
            node = np.where(there, sibling, np.where(climbing, node // 2, node))
            climbing &= ~there
        while len(node) and (inner := node < self._base).any():
            left = np.where(inner, 2 * node, node)
            right = np.where(inner, 2 * node + 1, node)
            node = np.where(self._lowest[left] < limit, left, right)
        self._left = []
        self._scan(found, (node - self._base) * BLOCK, limit, rest)
        return found


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """Turns that two paths of number pairs share at their start."""
    n = min(len(one), len(other))
    different = np.flatnonzero(one[:n] != other[:n])
    return int(different[0] if len(different) else n) // 2


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _shard_nodes(root_conv: int) -> Callable[[pa.Table], pa.Table]:
    """The nodes of one shard. Its row of rank 0, if any, is the last path of the shard before."""

    def nodes(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank").combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        paths = column("path")
        offsets = paths.offsets.to_numpy().astype(np.int64)
        ids = paths.values.to_numpy()
        cut = lambda r: ids[offsets[r] : offsets[r + 1]]
        tails, ended, rank = (column(c).to_numpy() for c in ("n_tails", "n_ended", "rank"))
        first = int(rank[0] == 0)
        rows = np.arange(first, len(rank))

        length = np.diff(offsets)[rows] // 2
        common = np.zeros(len(rows), np.int64)
        spine = np.zeros(int(length.max()) + 1, np.int64)  # the open node at each depth
        parents, count = [np.zeros(1, np.int64)], 1
        for i, r in enumerate(rows):
            if i:
                common[i] = _common(cut(r - 1), cut(r))
            new = np.arange(count, count + length[i] - common[i])
            spine[common[i] + 1 : length[i] + 1] = new
            parents.append(spine[common[i] : length[i]].copy())
            count += len(new)
        parent = np.concatenate(parents)
        opened = length - common
        last_node = np.cumsum(opened)
        closed = np.concatenate([[0], length[:-1] - common[1:]])
        runs = np.concatenate([[1], np.stack([closed, opened], axis=1).reshape(-1), [length[-1] + 1]])
        signs = np.concatenate([[1], np.tile([0, 1], len(rows)), [0]]).astype(np.uint8)
        tree = BalancedParentheses(np.repeat(signs, runs))
        opens, closes = tree.opens, tree.closes()
        begin = np.arange(count)
        end = begin + (closes - opens + 1) // 2

        # Where each node but the root stands in the arrays of the path that opened it.
        place = np.repeat(offsets[rows] // 2 + common - np.concatenate([[0], last_node[:-1]]), opened) + np.arange(count - 1)
        taken = lambda name, root: np.concatenate([[root], column(name).values.to_numpy()[place]])
        owner, n_bytes = taken("owners", root_conv), taken("sizes", 0)

        inherited = -1
        repeated_leaf = np.zeros(count, np.int64)
        if first:
            inherited = _common(cut(0), cut(1))
            repeated_leaf[inherited] = inherited == len(cut(0)) // 2 and tails[0] == 0
        new = begin > inherited

        at_node = lambda values: np.bincount(last_node, values[rows], count).astype(np.int64)
        node_tails, node_ended = at_node(tails), at_node(ended)
        inside = lambda values: (total := _running(values))[end] - total[begin]
        n_convs = inside(node_tails + node_ended)
        leaf_pairs = tree.leaf_rank[closes] - tree.leaf_rank[opens] + tree.is_leaf
        with_tails = tree.is_leaf & (node_tails > 0)
        n_children = np.bincount(parent[1:], new[1:], count).astype(np.int64) + node_tails
        digests = np.full(count, hashlib.sha256(b"").hexdigest(), object)
        digests[last_node] = column("ends_sha256").fill_null(hashlib.sha256(b"").hexdigest()).to_numpy(zero_copy_only=False)[rows]
        shared = ~new
        shared[spine[: length[-1] + 1]] = True
        depth = np.concatenate([[0], np.arange(count - 1) - np.repeat(np.concatenate([[0], last_node[:-1]]), opened) + np.repeat(common, opened) + 1])
        pairs = ids.reshape(-1, 2)
        columns = [
            np.concatenate([[0], pairs[place, 0]]),
            np.concatenate([[0], pairs[place, 1]]),
            owner,
            depth,
            pa.array(owner[parent], pa.int64(), mask=depth == 0),
            n_convs,
            n_children,
            leaf_pairs + inside(node_tails - with_tails - repeated_leaf),
            inside((n_convs - new) * n_bytes),
            pa.array(digests, pa.string()),
            shared,
        ]
        return pa.table([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [*NODE_COLUMNS, "shared"])

    return nodes


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its rows' texts, which follow each other; only a state is kept."""
    key, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*PREFIX, "ids")), strict=True):
            if (a, b) != key:
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip((*PREFIX, "ends_sha256"), d, strict=True)) for d in done], _DIGESTS)
    if key is not None:
        yield pa.RecordBatch.from_pylist([dict(zip((*PREFIX, "ends_sha256"), (*key, state.hexdigest()), strict=True))], _DIGESTS)


_DIGESTS = pa.schema([("prefix_a", pa.int64()), ("prefix_b", pa.int64()), ("ends_sha256", pa.string())])


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node, in numeric order."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = ends.groupBy(*PREFIX, F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(ids.alias("ids"))
    ordered = chunks.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "chunk")
    return ordered.select(*PREFIX, "ids").mapInArrow(_joined_digests, "prefix_a long, prefix_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversation openings, from the root without turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers only give the
    order, null first; turns of one number follow in the order of a hash. Null roles and texts
    count as empty. ``conversations`` may name further ``conv_id``, which have no turns. Rows
    without id are ignored; other columns too. No conversations give no rows.

    Returns per node ``prefix_a`` and ``prefix_b`` (its id), ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in its subtree), ``saved_tokens`` (for each node of the subtree, the bytes
    of its last text times its members but one) and ``ends_sha256`` (of the ids that end here).

    A path that conversations share is one row, of 32 bytes a turn.
    """
    names = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.lit("").alias("role"),
        F.sha2(
            F.concat_ws(":", F.length(F.coalesce("role", F.lit(""))), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256
        ).alias("text"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
    )
    placed = place_in_groups(names, "conv_id", [F.col("turn").asc_nulls_first(), F.col("text")])
    walk = stored(prefix_hashes(placed).select("conv_id", "place", "n_bytes", *PREFIX), "trie-walk")
    repeated = walk.groupBy(*PREFIX).agg(F.count("*").alias("n"), F.min("conv_id").alias("owner")).where("n > 1").drop("n")
    steps = stored(walk.join(repeated, PREFIX, "left"), "trie-steps")

    # Each conversation leaves the shared part at its last shared node, and ends there or goes on alone.
    node = F.struct("place", *PREFIX, "owner")
    convs = steps.groupBy("conv_id").agg(
        F.max("place").alias("n_turns"), F.max(F.when(F.col("owner").isNotNull(), node)).alias("last")
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        convs = convs.join(named, "conv_id", "full")
    zero = F.lit(0).cast("long")
    convs = stored(
        convs.select(
            "conv_id",
            F.coalesce("n_turns", zero).alias("n_turns"),
            F.coalesce("last.place", zero).alias("depth"),
            *(F.coalesce(f"last.{c}", zero).alias(c) for c in PREFIX),
            F.col("last.owner").alias("owner"),
        ),
        "trie-conversations",
    )
    root_conv = convs.agg(F.min("conv_id")).first()[0]
    if root_conv is None:
        return turns.sparkSession.createDataFrame([], NODE_TYPE)

    ends_here = F.col("n_turns") == F.col("depth")
    heads = (
        convs.groupBy(*PREFIX)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.when(ends_here, 1)).alias("n_ended"),
            F.count(F.when(~ends_here, 1)).alias("n_tails"),
        )
        .join(_end_digests(convs.where(ends_here)), PREFIX, "left")
        .drop(*PREFIX)
    )
    shared = steps.where("owner is not null").join(heads.select("conv_id"), "conv_id", "left_semi")
    listed = shared.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", *PREFIX, "owner", "n_bytes"))).alias("way"))
    way = F.coalesce("way", F.array().cast("array<struct<place:bigint,prefix_a:bigint,prefix_b:bigint,owner:bigint,n_bytes:bigint>>"))
    paths = heads.join(listed, "conv_id", "left").select(
        F.flatten(F.transform(way, lambda s: F.array(s["prefix_a"], s["prefix_b"]))).alias("path"),
        F.transform(way, lambda s: s["owner"]).alias("owners"),
        F.transform(way, lambda s: s["n_bytes"]).alias("sizes"),
        "n_ended",
        "n_tails",
        "ends_sha256",
    )
    shards = stored(paths.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "trie-shards")
    ranked = shards.withColumn("rank", F.row_number().over(Window.partitionBy("shard").orderBy("path")))
    # One row per shard: the path that its successor continues.
    last = shards.groupBy("shard").agg(F.max_by(F.struct(*paths.columns), "path").alias("last"))
    follows = last.withColumn("shard", F.lead("shard").over(Window.orderBy("shard"))).where("shard is not null")
    borders = follows.select("last.*", "shard", F.lit(0).alias("rank"))
    found = ranked.unionByName(borders).groupBy("shard").applyInArrow(_shard_nodes(root_conv), f"{NODE_TYPE}, shared boolean")
    found = stored(found, "trie-nodes")
    same = [F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nothing = F.sha2(F.lit(""), 256)
    digest = F.coalesce(F.max(F.when(F.col("ends_sha256") != nothing, F.col("ends_sha256"))), nothing).alias("ends_sha256")
    merged = found.where("shared").groupBy(*PREFIX).agg(*same, *sums, digest).select(*NODE_COLUMNS)

    # The rest of each conversation is a chain of its own; only its first and last node differ.
    alone = convs.where(~ends_here).withColumn("place", F.explode(F.array_distinct(F.array(F.col("depth") + 1, "n_turns"))))
    marks = alone.select(
        "conv_id",
        "place",
        F.when(F.col("place") == F.col("depth") + 1, F.coalesce("owner", F.lit(root_conv))).alias("parent"),
        (F.col("place") == F.col("n_turns")).alias("is_last"),
    )
    is_last = F.coalesce("is_last", F.lit(False))
    one = F.lit(1).cast("long")
    chains = (
        steps.where("owner is null")
        .join(marks, ["conv_id", "place"], "left")
        .select(
            *PREFIX,
            "conv_id",
            F.col("place").cast("long").alias("depth"),
            F.coalesce("parent", "conv_id").alias("parent_conv_id"),
            one.alias("n_convs"),
            F.when(is_last, zero).otherwise(one).alias("n_children"),
            one.alias("n_leaves"),
            zero.alias("saved_tokens"),
            F.sha2(F.when(is_last, F.col("conv_id").cast("string")).otherwise(F.lit("")), 256).alias("ends_sha256"),
        )
    )
    return merged.unionByName(found.where("not shared").select(*NODE_COLUMNS)).unionByName(chains)
