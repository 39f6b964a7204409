"""Removal of repeated passages by prefix-free parsing.

A rolling hash picks triggers in the text, so that every string of 100 bytes holds one, and
equal strings hold the same one at the same place. Triggers cut each text into overlapping
phrases; a phrase holds all 100-byte strings that its trigger stands for. Repetition is
found on the dictionary of distinct phrases and the parse (where each phrase occurs):

- of equal phrases, all but the first in corpus order are repeats as a whole;
- distinct phrases around one trigger may still share some strings. They are put next to each
  other by trigger and corpus order, and their 100-byte strings are looked up in a set.
  Where very many phrases share a trigger, their strings are dealt out by hash instead, so
  that no task holds them all.

No suffix array is built, as one with 8-byte positions takes eight times the size of the
text. Phrases and strings are compared by 64-bit hashes instead.

Phrases whose trigger occurs once hold no repeat and leave at the first step, so the work
after it follows the repeated part of the corpus.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.tables import ROW_ID, stored, with_row_id
from ratingworks.llm.tokens import RollingHash, TextBlock, mix, text_blocks

#: Bytes of a passage that counts as a repeat.
MATCH_BYTES = 100
#: Bytes that a trigger looks at.
TRIGGER_BYTES = 24
#: Distinct phrases around one trigger that one task compares at most.
PHRASES_IN_TASK = 5_000
#: String starts handled at once in a text; positions take the low bits of a packed number.
STRETCH = 1 << 22
_POSITION = np.uint64((1 << 24) - 1)

PHRASE_COLUMNS = "trigger long, phrase long, place long, row_id long, start int, strings int"


def parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut texts into phrases.

    Yields arrays: trigger hash, phrase hash, start of the phrase in ``data``, and the number
    of ``MATCH_BYTES`` strings it holds. Texts shorter than that have no phrases.
    """
    reach = MATCH_BYTES - TRIGGER_BYTES + 1
    for begin in range(0, max(len(data) - MATCH_BYTES + 1, 0), STRETCH):
        part = data[begin : begin + STRETCH + MATCH_BYTES - 1]
        rolling = RollingHash(part)
        triggers = rolling.every(TRIGGER_BYTES)
        lowest = (triggers & ~_POSITION) | np.arange(len(triggers), dtype=np.uint64)
        width = 1
        while width * 2 <= reach:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if width < reach:
            lowest = np.minimum(lowest[: len(lowest) - (reach - width)], lowest[reach - width :])
        at = (lowest & _POSITION).astype(np.int64)
        # Strings that would run into the next text belong to no phrase.
        for end in offsets[np.searchsorted(offsets, begin, side="right") :] - begin:
            at[max(end - MATCH_BYTES + 1, 0) : max(end, 0)] = -1
            if end >= len(part):
                break
        first = np.flatnonzero(np.diff(at, prepend=-2))
        last = np.append(first[1:], len(at))
        inside = at[first] >= 0
        first, last = first[inside], last[inside]
        own = at[first]
        place = mix((own - first).astype(np.uint64) + np.uint64(1))
        yield triggers[own], mix(rolling.of(first, last + MATCH_BYTES - 1) + place), first + begin, last - first


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, row_ids = (batch.column(c).to_numpy() for c in ("place", "row_id"))
        for block in text_blocks(batch.column("text")):
            for trigger, phrase, start, strings in parse(block.data, block.offsets):
                text = np.searchsorted(block.offsets, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(trigger.view(np.int64)),
                        pa.array(phrase.view(np.int64)),
                        pa.array(places[block.first + text]),
                        pa.array(row_ids[block.first + text]),
                        pa.array((start - block.offsets[text]).astype(np.int32)),
                        pa.array(strings.astype(np.int32)),
                    ],
                    ["trigger", "phrase", "place", "row_id", "start", "strings"],
                )


def _phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the phrases listed for each text."""
    for batch in batches:
        rows: dict[str, list] = {c: [] for c in ("trigger", "many", "place", "row_id", "start", "body")}
        texts = batch.column("text").cast(pa.large_binary())
        for i, phrases in enumerate(batch.column("phrases").to_pylist()):
            text = texts[i].as_py()
            for p in phrases:
                rows["trigger"].append(p["trigger"])
                rows["many"].append(p["many"])
                rows["start"].append(p["start"])
                rows["body"].append(text[p["start"] : p["start"] + p["strings"] + MATCH_BYTES - 1])
            for c in ("place", "row_id"):
                rows[c] += [batch.column(c)[i].as_py()] * len(phrases)
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], list(rows))


def _strings(block: TextBlock, triggers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of a block of phrases: the phrase's number, the offset in it, and a hash with its trigger."""
    counts = np.diff(block.offsets) - MATCH_BYTES + 1
    row = np.repeat(np.arange(len(triggers)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = block.offsets[:-1][row] + offset
    return row, offset, mix(RollingHash(block.data).of(start, start + MATCH_BYTES) + triggers.view(np.uint64)[row])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per string of each phrase."""
    for batch in batches:
        triggers, places, row_ids, starts = (batch.column(c).to_numpy() for c in ("trigger", "place", "row_id", "start"))
        for block in text_blocks(batch.column("body")):
            row, offset, keys = _strings(block, triggers[block.first : block.first + len(block.offsets) - 1])
            row = row + block.first
            columns = [keys.view(np.int64), places[row], row_ids[row], starts[row], offset.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "place", "row_id", "start", "offset"])


def _repeated_by_hash(bodies: DataFrame) -> DataFrame:
    """The same runs as ``_repeated_strings`` finds, with the strings dealt out by hash."""
    strings = bodies.select("trigger", "place", "row_id", "start", "body").mapInArrow(
        _string_rows, "string long, place long, row_id long, start int, offset int"
    )
    order = F.struct("place", "row_id", (F.col("start") + F.col("offset")).alias("at"))
    again = strings.groupBy("string").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    offsets = F.col("offsets")
    first = F.filter(offsets, lambda o: ~F.array_contains(offsets, o - 1))
    last = F.filter(offsets, lambda o: ~F.array_contains(offsets, o + 1))
    return (
        strings.join(again.hint("merge"), "string")
        .where(order != F.col("first"))
        .groupBy("row_id", "start")
        .agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
        .select("row_id", "start", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("run"))
        .select(
            "row_id",
            (F.col("start") + F.col("run.first")).alias("first"),
            (F.col("start") + F.col("run.last") + MATCH_BYTES).alias("end"),
        )
    )


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that an earlier phrase of the same trigger holds.

    Rows come sorted by trigger and corpus order; the strings seen for the last trigger are
    carried to the next batch.
    """
    carried, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        triggers = batch.column("trigger").to_numpy()
        for block in text_blocks(batch.column("body")):
            own = triggers[block.first : block.first + len(block.offsets) - 1]
            row, offset, keys = _strings(block, own)
            repeated = np.ones(len(keys), bool)
            repeated[np.unique(keys, return_index=True)[1]] = False
            if own[0] == carried:
                repeated |= np.isin(keys, seen)
            latest = np.unique(keys[own[row] == own[-1]])
            seen = np.union1d(seen, latest) if own[-1] == carried else latest
            carried = own[-1]
            change = np.flatnonzero(np.diff(np.where(repeated, row, -1), prepend=-1, append=-1))
            first, last = change[:-1], change[1:]
            runs = repeated[first]
            first, last = first[runs], last[runs]
            at = batch.column("start").to_numpy()[block.first + row[first]] + offset[first]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(batch.column("row_id").to_numpy()[block.first + row[first]]),
                    pa.array(at.astype(np.int32)),
                    pa.array((at + (last - first) + MATCH_BYTES - 1).astype(np.int32)),
                ],
                ["row_id", "first", "end"],
            )


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the merged ranges out of each text."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        out: list[tuple] = []
        for i, ranges in enumerate(batch.column("ranges").to_pylist()):
            text = texts[i].as_py() or b""
            kept, spans, end = [], [], 0
            for first, last in sorted((r["first"], r["end"]) for r in ranges or ()):
                if not spans or first > end:
                    kept.append(text[end:first])
                    spans.append({"start": first, "end": last})
                    end = last
                elif last > end:
                    spans[-1]["end"] = end = last
            kept.append(text[end:])
            rest = b"".join(kept)
            out.append((len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
        columns = list(zip(*out, strict=True)) or [()] * 5
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        types = [pa.int64(), pa.int64(), span, pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["row_id", "doc_id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept_bytes"],
        )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases_in_task: int = PHRASES_IN_TASK
) -> DataFrame:
    """Remove every byte that lies in a 100-byte string which also starts earlier in the corpus.

    The corpus order is by integer id, then row, then position; null ids come last. Strings
    never cross texts and are judged on the input. Works on the UTF-8 bytes of a stored
    table. Returns one row per input row: ``row_id`` (see ``with_row_id``), ``doc_id``, ``n_bytes``,
    ``n_removed``, ``spans`` (maximal removed runs, end exclusive), ``kept_sha256`` and
    ``kept_bytes``. Null texts count as empty. ``phrases_in_task`` changes how the work is
    dealt out, never the result.
    """
    rows = with_row_id(docs).select(
        F.col(ROW_ID).alias("row_id"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    phrases = rows.select("place", "row_id", "text").mapInArrow(_phrase_rows, PHRASE_COLUMNS)
    common = phrases.select("trigger").groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger")
    # Both sides grow with the corpus, so they are merged and never broadcast.
    occurrences = stored(phrases.join(common.hint("merge"), "trigger"), "phrases")

    order = F.struct("place", "row_id", "start")
    dictionary = stored(
        occurrences.groupBy("trigger", "phrase")
        .agg(F.min(order).alias("first"), F.first("strings").alias("strings"), F.count("*").alias("n")),
        "dictionary",
    )
    again = dictionary.where("n > 1").select("trigger", "phrase", "first")
    whole = (
        occurrences.join(again, ["trigger", "phrase"])
        .where(order != F.col("first"))
        .select("row_id", F.col("start").alias("first"), (F.col("start") + F.col("strings") + MATCH_BYTES - 1).alias("end"))
    )

    contested = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).where("phrases > 1")
    many = (F.col("phrases") > phrases_in_task).alias("many")
    listed = (
        dictionary.join(contested.select("trigger", many), "trigger")
        .groupBy(F.col("first.row_id").alias("row_id"))
        .agg(F.collect_list(F.struct("trigger", "many", F.col("first.start").alias("start"), "strings")).alias("phrases"))
    )
    bodies = stored(
        rows.select("row_id", "place", "text")
        .join(listed.hint("merge"), "row_id")
        .mapInArrow(_phrase_texts, "trigger long, many boolean, place long, row_id long, start int, body binary"),
        "phrase-texts",
    )
    partial = (
        bodies.where("not many")
        .repartition("trigger")
        .sortWithinPartitions("trigger", "place", "row_id", "start")
        .mapInArrow(_repeated_strings, "row_id long, first int, end int")
    )
    ranges = stored(
        whole.unionByName(partial)
        .unionByName(_repeated_by_hash(bodies.where("many")))
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("first", "end")).alias("ranges")),
        "ranges",
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        rows.select("row_id", "doc_id", "text")
        .join(ranges.hint("merge"), "row_id", "left")
        .mapInArrow(
            _without_ranges,
            f"row_id long, doc_id {id_type}, n_bytes long, n_removed long, "
            "spans array<struct<start:int,end:int>>, kept_sha256 string, kept_bytes binary",
        )
    )
