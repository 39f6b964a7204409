"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most.

Every word shingle of a text votes on the 64 bits of its fingerprint. Two fingerprints that
differ in at most two bits are linked. To find them, each is cut into two halves: if both
halves differ, each does so in one bit only. So every fingerprint is indexed by each of its
halves as it is, and by its lower half with one bit left out, for each of the 32 bits. Any
two linked fingerprints agree in one of these 34 keys, so an equality join finds them all, and
the number of different bits is tested inside the join.

Equal fingerprints are merged first, so copies cost nothing. A key that too many fingerprints
share is indexed once more: the other half leaves out as many bits as may still differ.
Fingerprints that agree then are within two bits by construction, and at most four can agree,
so no group is ever compared pair by pair beyond a bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.components import connected_components
from ratingworks.llm.tables import stored

SHINGLE_WORDS = 3
#: Bits in which linked fingerprints may differ.
MAX_BITS = 2
#: Seed of the shingles' XXH64.
SEED = 42
#: Fingerprints with one key that are still compared with each other.
MAX_COMPARED = 4096

#: Bytes of text that are cut into words at once.
PIECE_BYTES = 1 << 20

_HALF = (1 << 32) - 1
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces that end at white space."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        yield data[start:end]
        start = end


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; a text without words has fingerprint 0.

    A-Z count as lower case. A text of fewer than ``width`` words is one shingle.
    """
    counts, total, held = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for piece in _pieces(text or b""):
        words = held + piece.translate(_LOWER).split()
        if len(words) < width:
            held = words
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        held = words[len(words) - width + 1 :]
    if not total and held:
        return fingerprint_of([digest(b" ".join(held), SEED)])
    return sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist())


def fingerprint_of(hashes: list[int]) -> int:
    """The bits that are set in more than half of the hashes."""
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _without(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(~mask))


def _keys() -> Column:
    """All index keys of a fingerprint: the number of the key above 32 bits of one half."""
    whole = F.col("fingerprint")
    low, high = whole.bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(whole, 32)
    keys = [_without(low, 1 << i) + F.lit(i << 32) for i in range(32)]
    return F.array(*keys, low + F.lit(32 << 32), high + F.lit(33 << 32))


def _second_masks() -> list[tuple[int, int]]:
    """For each number of a key, the pairs of bits that may differ where it agrees."""
    low, high = range(32), range(32, 64)
    pairs = [(i, (i, j)) for i in low for j in high]
    pairs += [(32, p) for p in combinations(high, 2)] + [(33, p) for p in combinations(low, 2)]
    return [(n, np.array((1 << a) | (1 << b), np.uint64).astype(np.int64).item()) for n, (a, b) in pairs]


def close_fingerprints(fingerprints: DataFrame, max_compared: int = MAX_COMPARED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within two bits of each other."""
    keyed = fingerprints.select("fingerprint", F.explode(_keys()).alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "simhash-keys")
    met = stored(keyed.join(shared, "key"), "simhash-met")

    one, other = met.where(F.col("members") <= max_compared).alias("one"), met.alias("other")
    a, b = F.col("one.fingerprint"), F.col("other.fingerprint")
    close = (F.col("one.key") == F.col("other.key")) & (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)
    links = one.join(other, close).select(a.alias("a"), b.alias("b"))

    masks = fingerprints.sparkSession.createDataFrame(_second_masks(), "number int, mask long")
    crowded = met.where(F.col("members") > max_compared).withColumn("number", F.shiftright("key", 32).cast("int"))
    groups = (
        crowded.join(F.broadcast(masks), "number")
        .groupBy("mask", F.col("fingerprint").bitwiseAND(F.bitwise_not("mask")).alias("rest"))
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    stars = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return links.unionByName(stars).distinct()


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_compared: int = MAX_COMPARED
) -> DataFrame:
    """Group documents by chains of fingerprints that differ in at most two bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id in the group (null only where no member has an id). Null
    and blank texts have fingerprint 0, which is linked like any other. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(rows.mapInArrow(_fingerprint_rows, f"doc_id {id_type}, fingerprint long"), "simhash-fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(firsts.select("fingerprint"), max_compared))
    placed = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
