"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct five-word shingles. Each set is hashed into a fixed
number of bins in rounds: a round places every element in one bin, and only bins that are
still empty take the smallest value that falls into them. If bins are left after as many
rounds as there are bins, each further round places all elements in one given bin, so all
bins fill. Two sets agree in a bin with the probability of their Jaccard similarity.

Bins are joined into bands, and sets that agree in a band are candidates. A pair at the
limit of 0.75 meets in none of the 32 bands with a chance of 5 in a million. Candidates are
then compared on their full sets.

Equal sets are merged first. Inside a band's group the members are compared with one of
them, and those it left apart with a few more, drawn by hash. After that only members that
are not yet connected are compared with each other. A group of thousands of copies thus
costs about as many comparisons as it has members. Pairs that cannot be similar are never
made. Each set keeps the parity of the number of shingles
in each of 1,024 cells; every cell whose parity differs between two sets stands for at least
one shingle that only one of them has, so this test loses no link. It is sharp for sets of
up to about a thousand shingles. For longer ones two bits of every bin are compared as well,
with a limit that next to no similar pair exceeds. A large group that stays unconnected is cut into chunks, and
each pair of chunks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.components import connected_components
from ratingworks.llm.tables import ROW_ID, stored, with_row_id
from ratingworks.llm.tokens import mix, shingle_sets, text_blocks

SHINGLE_WORDS = 5
#: Two documents are linked from this similarity on, in percent.
MIN_PERCENT = 75
BINS = 128
BAND_BINS = 4
#: Bits in which the signatures of two sets may differ. Similar sets differ in 32 of the 256
#: bits on average; at the limit, about one pair in a billion differs in more than this.
MAX_DIFFERENT_BITS = 75
#: Members of a bucket that the unconnected ones are compared with before all of them meet.
PIVOTS = 8
#: Unconnected members of a bucket that are compared in one go, on average.
CHUNK_MEMBERS = 500
#: Cells whose parity is kept; a power of two.
CELLS = 1024

SIGNATURE = [f"s{i}" for i in range(2 * BINS // 64)]
PARITY = [f"p{i}" for i in range(CELLS // 64)]
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_CELL_SHIFT = np.uint64(64 - CELLS.bit_length() + 1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The filled bins of each set, one row per set; an empty set keeps empty bins."""
    table = np.full((len(sets), BINS), _EMPTY)
    cells = table.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for turn in range(2 * BINS):
        if not len(elements):
            break
        values = mix(elements + mix(np.array([turn + 1], np.uint64)))
        bins = (values >> _BIN_SHIFT).astype(np.int64) if turn < BINS else turn - BINS
        at = owner * BINS + bins
        free = cells[at] == _EMPTY
        np.minimum.at(cells, at[free], values[free])
        unfilled = (table == _EMPTY).any(axis=1)[owner]
        owner, elements = owner[unfilled], elements[unfilled]
    return table


def band_keys(table: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, which also depends on the band's number."""
    bands = table.reshape(len(table), BINS // BAND_BINS, BAND_BINS)
    keys = np.broadcast_to(np.arange(1, BINS // BAND_BINS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BAND_BINS):
        keys = mix(keys + bands[:, :, i])
    return keys


def signatures(table: np.ndarray) -> np.ndarray:
    """Two bits of every bin, packed into four 64-bit numbers per set."""
    bits = np.stack([mix(table) >> np.uint64(shift) & np.uint64(1) for shift in (0, 1)], axis=2)
    return np.packbits(bits.astype(np.uint8).reshape(len(table), -1), axis=1).view(np.uint64)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """Whether each cell holds an odd number of elements, packed into 64-bit numbers per set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    counts = np.bincount(owner * CELLS + (elements >> _CELL_SHIFT).astype(np.int64), minlength=len(sets) * CELLS)
    return np.packbits((counts & 1).astype(np.uint8).reshape(len(sets), CELLS), axis=1).view(np.uint64)


def _different_bits(one: str, other: str, columns: list[str]) -> Column:
    return reduce(add, [F.bit_count(F.col(f"{one}.{c}").bitwiseXOR(F.col(f"{other}.{c}"))) for c in columns])


def _alike(one: str, other: str) -> Column:
    """Whether sizes, parities and signatures of two aliased tables allow their sets to be similar."""
    sizes = [F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")]
    return (
        (F.least(*sizes) * 100 >= F.greatest(*sizes) * MIN_PERCENT)
        & (_different_bits(one, other, PARITY) * (100 + MIN_PERCENT) <= (sizes[0] + sizes[1]) * (100 - MIN_PERCENT))
        & (_different_bits(one, other, SIGNATURE) <= MAX_DIFFERENT_BITS)
    )


def _open_members(members: DataFrame, links: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of buckets that ``links`` leave in several components, with component and sketch."""
    component = F.coalesce("component", "node").alias("component")
    placed = members.join(connected_components(links), "node", "left").select("bucket", "node", component)
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(placed.join(apart.select("bucket"), "bucket").join(sketches, "node"), "near-open")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of a bucket's members and its pivots in other components that may be similar."""
    drawn = [F.min_by("node", F.xxhash64("node", F.lit(turn))) for turn in range(PIVOTS)]
    pivots = members.groupBy("bucket").agg(F.array_distinct(F.array(*drawn)).alias("drawn"))
    chosen = members.join(pivots.select("bucket", F.explode("drawn").alias("node")), ["bucket", "node"])
    apart = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.component") != F.col("other.component"))
    pairs = members.alias("one").join(chosen.alias("other"), apart & _alike("one", "other"))
    return pairs.select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()


def _unconnected_pairs(members: DataFrame, chunk_members: int) -> DataFrame:
    """Pairs ``a``, ``b`` of each bucket's members in different components that may be similar.

    Members are dealt into chunks by hash. Chunk ``low`` meets chunk ``high`` under a key of
    their own, so each pair meets once and no key holds more than two chunks.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / chunk_members).cast("int").alias("chunks"))
    dealt = members.join(sizes, "bucket").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    one = dealt.withColumn("low", F.col("chunk")).withColumn("high", F.explode(F.sequence("chunk", F.col("chunks") - 1)))
    other = dealt.withColumn("high", F.col("chunk")).withColumn("low", F.explode(F.sequence(F.lit(0), F.col("chunk"))))
    one, other = one.alias("one"), other.alias("other")
    same_key = reduce(and_, [F.col(f"one.{c}") == F.col(f"other.{c}") for c in ("bucket", "low", "high")])
    components = [F.col("one.component"), F.col("other.component")]
    apart = F.when(F.col("one.low") == F.col("one.high"), components[0] < components[1]).otherwise(components[0] != components[1])
    pairs = one.join(other, same_key & apart & _alike("one", "other"))
    return pairs.select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            sets = shingle_sets(block, SHINGLE_WORDS)
            table = sketch(sets)
            keys = band_keys(table).view(np.int64)
            bits = np.hstack([signatures(table), parities(sets)]).view(np.int64)
            rows = batch.slice(block.first, len(sets))
            totals = [[int(mix(s + np.uint64(salt)).sum(dtype=np.uint64)) for s in sets] for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("row_id"),
                    rows.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *[pa.array(np.array(t, np.uint64).view(np.int64)) for t in totals],
                    pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.reshape(-1))
                    ),
                    *[pa.array(column) for column in bits.T],
                ],
                ["row_id", "doc_id", "n_shingles", "set_a", "set_b", "bands", *SIGNATURE, *PARITY],
            )


def _similar_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the limit."""
    for batch in batches:
        left, right = (
            [s for block in text_blocks(batch.column(name)) for s in shingle_sets(block, SHINGLE_WORDS)]
            for name in ("text_a", "text_b")
        )
        similar = []
        for one, other in zip(left, right, strict=True):
            both = len(np.intersect1d(one, other, assume_unique=True))
            similar.append(both > 0 and 100 * both >= MIN_PERCENT * (len(one) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _linked(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs of row numbers ``a``, ``b`` whose documents are similar on their full sets."""
    pairs = stored(pairs, "near-pairs")
    # These texts grow with the corpus, so they are merged and never broadcast.
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("row_id")).distinct().hint("merge")
    texts = stored(rows.select("row_id", "text").join(nodes, "row_id"), "near-texts")
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(texts.select(F.col("row_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return stored(joined.select("a", "b", "text_a", "text_b").mapInArrow(_similar_rows, "a long, b long"), "near-links")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_members: int = CHUNK_MEMBERS
) -> DataFrame:
    """Group the rows of a stored table by chains of similar documents.

    Returns one row per input row: ``row_id`` (see ``with_row_id``), ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``keep_row`` (the row number of the
    document that stays). A text of fewer than five words, but not none, is one shingle.
    Null texts and texts without words are linked with nothing. Null ids come last.
    ``chunk_members`` changes how the work is dealt out, never the result.
    """
    rows = with_row_id(docs).select(F.col(ROW_ID).alias("row_id"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sketched = stored(
        rows.mapInArrow(
            _sketch_rows,
            f"row_id long, doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>, "
            + ", ".join(f"{c} long" for c in SIGNATURE + PARITY),
        ),
        "near-sketches",
    )
    sets = stored(
        sketched.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("row_id", "n_shingles", "bands", *SIGNATURE, *PARITY)).alias("first"))
        .select("set_a", "set_b", F.col("first.row_id").alias("node"), "first.*")
        .drop("row_id"),
        "near-sets",
    )
    sketches = sets.select("node", "n_shingles", *SIGNATURE, *PARITY)
    buckets = sets.select("node", F.explode("bands").alias("bucket"))
    pivots = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("node").alias("pivot"))
        .where("members > 1")
        .drop("members")
    )
    members = stored(buckets.join(pivots, "bucket"), "near-buckets")

    tested = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    likely = (
        tested.join(sketches.alias("one"), F.col("a") == F.col("one.node"))
        .join(sketches.alias("other"), F.col("b") == F.col("other.node"))
        .where(_alike("one", "other"))
    )
    links = _linked(likely.select("a", "b"), rows)

    # Members that the comparison with the pivot left apart meet more pivots, then each other.
    second = stored(_pivot_pairs(_open_members(members, links, sketches)).join(tested, ["a", "b"], "left_anti"), "near-second")
    links = links.unionByName(_linked(second, rows))
    rest = _unconnected_pairs(_open_members(members, links, sketches), chunk_members)
    rest = rest.join(tested.unionByName(second), ["a", "b"], "left_anti")
    groups = connected_components(links.unionByName(_linked(rest, rows)))

    component = F.coalesce("component", "node").alias("component")
    nodes = sets.select("set_a", "set_b", "node").join(groups, "node", "left").select("set_a", "set_b", component)
    placed_rows = sketched.drop("bands", *SIGNATURE, *PARITY).join(nodes, ["set_a", "set_b"], "left")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("best")
    kept = (
        placed_rows.where("component is not null")
        .groupBy("component")
        .agg(best)
        .select("component", F.col("best.doc_id").alias("first_id"), F.col("best.row_id").alias("first_row"))
    )
    alone = F.col("first_row").isNull()
    return placed_rows.join(kept, "component", "left").select(
        "row_id",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
        F.coalesce("first_row", "row_id").alias("keep_row"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of similar documents of a stored table, with all columns."""
    docs = with_row_id(docs)
    dropped = near_duplicates(docs, id_col, text_col).where("row_id <> keep_row").select(F.col("row_id").alias(ROW_ID))
    return docs.join(dropped, ROW_ID, "left_anti").drop(ROW_ID)
