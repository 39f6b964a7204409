"""An interpolated modified Kneser-Ney model of word pairs for scoring documents.

Spark counts the model: each task counts the word pairs of its documents in sorted arrays,
and the arrays are merged by hash range. The merged counts are written as files of sorted
64-bit hashes in a shared folder. Workers that score documents map these files into memory,
so the model takes no heap and its pages are shared by all workers of a machine.

Words are runs of bytes other than white space, with A-Z lower-cased; a text ends with one
more token. Hash ranges keep every merge to a bounded share of the counts, however often
one word occurs.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.tables import stored
from ratingworks.llm.tokens import TextBlock, mix, text_blocks, word_hashes
from ratingworks.session import new_run_folder

#: Bytes of training text that one hash range stands for.
RANGE_BYTES = 24_000_000

START = np.uint64(1)
END = np.uint64(2)

#: Per word: occurrences, distinct words before it, occurrences as context, and distinct
#: words after it that follow once, twice, and more often.
WORD_COLUMNS = ["count", "before", "context", "after_1", "after_2", "after_3"]

#: What the file of a range of words or pairs holds, column after column, in the order of the keys.
FILE_COLUMNS = {
    "words": {"keys": np.uint64} | dict.fromkeys(WORD_COLUMNS, np.int64),
    "pairs": {"keys": np.uint64, "count": np.uint32},
}
#: Files that a worker keeps open; the usual limit of a process is 1,024.
OPEN_FILES = 256


@dataclass
class KneserNeyModel:
    """Where the model's files lie, and its totals and discounts."""

    folder: str
    ranges: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    unseen_share: float


def discounts(n: list[int]) -> tuple[float, float, float]:
    """The modified Kneser-Ney discounts from how many items occur once, twice, three and four times."""
    one, two, three, four = n
    if not one or not two:
        return 0.5, 0.5, 0.5
    scale = one / (one + 2 * two)
    rates = [1 - 2 * scale * two / one, 2 - 3 * scale * three / two, 3 - 4 * scale * four / three if three else 1.5]
    return tuple(min(max(rate, 0.0), float(i)) for i, rate in enumerate(rates, 1))


def token_pairs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token and the one before it, and the number of tokens of each text."""
    words, counts = word_hashes(block)
    ends = np.cumsum(counts)
    tokens = np.insert(words, ends, END)
    before = np.insert(words, ends - counts, START)
    return tokens, before, counts + 1


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range of each key; ranges follow the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _summed(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sort by key and add up the columns of equal keys; also where each key's first row was."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], [np.add.reduceat(c[order], first, dtype=c.dtype) if len(first) else c for c in columns], order[first]


def _pack(ranges: np.ndarray, n_ranges: int, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per hash range with its part of each column as bytes; ``ranges`` is sorted."""
    edges = np.searchsorted(ranges, np.arange(n_ranges + 1))
    for part in np.flatnonzero(np.diff(edges)):
        cut = slice(edges[part], edges[part + 1])
        yield pa.RecordBatch.from_pydict({"part": [int(part)]} | {n: [c[cut].tobytes()] for n, c in columns.items()})


_no_words = pa.schema([("part", pa.int64()), *((c, pa.binary()) for c in ["key", *WORD_COLUMNS])])


def _unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)])


def _write(folder: str, kind: str, part: int, columns: dict[str, np.ndarray]) -> None:
    """Write a range's columns as one file, so that a repeated or lost task leaves all of it or nothing."""
    target = Path(folder, f"{kind}-{part}")
    draft = target.with_name(f"{target.name}.{uuid.uuid4().hex}")
    with draft.open("wb") as file:
        for name, dtype in FILE_COLUMNS[kind].items():
            file.write(columns[name].astype(dtype, copy=False).tobytes())
    os.replace(draft, target)


def _mapped(folder: str, kind: str, part: int) -> dict[str, np.ndarray]:
    """A range's columns, mapped into memory. Every range has a file, so a missing one is an error."""
    path, dtypes = Path(folder, f"{kind}-{part}"), FILE_COLUMNS[kind]
    rows = path.stat().st_size // sum(np.dtype(d).itemsize for d in dtypes.values())
    data = np.memmap(path, np.uint8, "r") if rows else np.zeros(0, np.uint8)
    columns, at = {}, 0
    for name, dtype in dtypes.items():
        end = at + rows * np.dtype(dtype).itemsize
        columns[name] = data[at:end].view(dtype)
        at = end
    return columns


def _shared_folder(spark) -> str:
    """A new folder under the checkpoint directory that all machines reach as a file path."""
    uri = new_run_folder(spark, "language-model")
    scheme, _, path = uri.rpartition(":")
    if scheme not in ("", "file"):
        raise ValueError(f"memory-mapping the model needs a mounted folder; {uri} is none, so pass model_dir")
    return "/" + path.lstrip("/")


def train_language_model(docs: DataFrame, text_col: str = "text", model_dir: str | None = None) -> KneserNeyModel:
    """Count the model over all rows of ``docs``; null texts count as empty.

    ``model_dir`` is a new folder that every machine reaches under the same path. By default
    it lies in the session's checkpoint directory.
    """
    spark = docs.sparkSession
    folder = model_dir or _shared_folder(spark)
    Path(folder).mkdir(parents=True, exist_ok=True)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, before, counts = [], [], []
        held = 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word, context, count = (np.concatenate(x) for x in (tokens, before, counts))
            _, (count,), first = _summed(mix(mix(context) + word), [count])
            return word[first], context[first], count

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                word, context, _ = token_pairs(block)
                tokens.append(word)
                before.append(context)
                counts.append(np.ones(len(word), np.uint32))
                held += len(word)
                if held > 8_000_000:
                    tokens, before, counts = ([x] for x in merged())
                    yield from _pairs_by_range(tokens.pop(), before.pop(), counts.pop())
                    held = 0
        if tokens:
            yield from _pairs_by_range(*merged())

    def _pairs_by_range(word: np.ndarray, context: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = _range_of(mix(mix(context) + word), ranges)
        order = np.lexsort((context, part))
        columns = {"word": word[order], "context": context[order], "count": count[order]}
        yield from _pack(part[order], ranges, columns)

    def merge_pairs(table: pa.Table) -> pa.Table:
        """Write one range of pairs, and pass on what it knows of each word."""
        word, context = (_unpack(table, c, np.uint64) for c in ("word", "context"))
        keys, (count,), first = _summed(mix(mix(context) + word), [_unpack(table, "count", np.uint32)])
        _write(folder, "pairs", table.column("part")[0].as_py(), {"keys": keys, "count": count})
        word, context = word[first], context[first]
        zero, one = np.zeros(len(count), np.uint32), np.ones(len(count), np.uint32)
        classes = [(count == 1).astype(np.uint32), (count == 2).astype(np.uint32), (count > 2).astype(np.uint32)]
        sums = [np.concatenate(c) for c in ((count, zero), (one, zero), (zero, count), *((zero, c) for c in classes))]
        keys, sums, _ = _summed(np.concatenate([word, context]), [s.astype(np.int64) for s in sums])
        times = [int((count == k).sum()) for k in (1, 2, 3, 4)]
        rows = list(_pack(_range_of(keys, ranges), ranges, {"key": keys} | dict(zip(WORD_COLUMNS, sums, strict=True))))
        out = pa.Table.from_batches(rows, None if rows else _no_words)
        return out.append_column("times", pa.array(([times] + [[0] * 4] * len(rows))[: len(rows)], pa.list_(pa.int64())))

    def merge_words(table: pa.Table) -> pa.Table:
        """Write one range of words, and return its totals."""
        keys, sums, _ = _summed(_unpack(table, "key", np.uint64), [_unpack(table, c, np.int64) for c in WORD_COLUMNS])
        _write(folder, "words", table.column("part")[0].as_py(), {"keys": keys} | dict(zip(WORD_COLUMNS, sums, strict=True)))
        count, before = sums[:2]
        pair_times = np.sum(table.column("times").to_pylist(), axis=0)
        totals = [count.sum(), (count > 0).sum(), before.sum(), *pair_times, *((before == k).sum() for k in (1, 2, 3, 4)), (before > 2).sum()]
        return pa.table({"totals": pa.array([[int(t) for t in totals]], pa.list_(pa.int64()))})

    def every_range(columns: list[str], *more: Column) -> DataFrame:
        """A row without content for each range, so that each gets a file."""
        nothing = F.lit(b"")
        return spark.range(ranges).select(F.col("id").alias("part"), *(nothing.alias(c) for c in columns), *more)

    word_columns = ", ".join(f"{c} binary" for c in ["key", *WORD_COLUMNS])
    merged = (
        docs.select(F.coalesce(F.col(text_col), F.lit("")))
        .mapInArrow(count_pairs, "part long, word binary, context binary, count binary")
        .unionByName(every_range(["word", "context", "count"]))
        .groupBy("part")
        .applyInArrow(merge_pairs, f"part long, {word_columns}, times array<long>")
        .unionByName(every_range(["key", *WORD_COLUMNS], F.array(*[F.lit(0).cast("long")] * 4).alias("times")))
        .groupBy("part")
        .applyInArrow(merge_words, "totals array<long>")
    )
    totals = stored(merged, "language-model-totals").agg(*[F.sum(F.col("totals")[i]) for i in range(12)]).first()
    tokens, words, pairs, *rest = (int(t or 0) for t in totals)
    lower = discounts(rest[4:8])
    unseen = (lower[0] * rest[4] + lower[1] * rest[5] + lower[2] * rest[8]) / pairs if pairs else 1.0
    return KneserNeyModel(folder, ranges, tokens, words, pairs, discounts(rest[:4]), lower, unseen)


class ModelFiles:
    """The memory-mapped files of a model, opened when needed; the latest ones stay open."""

    def __init__(self, model: KneserNeyModel):
        self.model = model
        self._file = lru_cache(OPEN_FILES)(partial(_mapped, model.folder))

    def look_up(self, kind: str, keys: np.ndarray, columns: list[str]) -> list[np.ndarray]:
        """The columns' values for each key; 0 where the model does not have it."""
        wanted, back = np.unique(keys, return_inverse=True)
        edges = np.searchsorted(_range_of(wanted, self.model.ranges), np.arange(self.model.ranges + 1))
        found = [np.zeros(len(wanted), np.int64) for _ in columns]
        for part in np.flatnonzero(np.diff(edges)).tolist():
            file = self._file(kind, part)
            held = file["keys"]
            if not len(held):
                continue
            asked = wanted[edges[part] : edges[part + 1]]
            at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
            hit = np.flatnonzero(held[at] == asked)
            for values, column in zip(found, columns, strict=True):
                values[edges[part] + hit] = file[column][at[hit]]
        return [values[back] for values in found]

    def probabilities(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after the one before it, and its count in training."""
        model = self.model
        count, preceding = self.look_up("words", tokens, ["count", "before"])
        context, *after = self.look_up("words", before, WORD_COLUMNS[2:])
        (pair,) = self.look_up("pairs", mix(mix(before) + tokens), ["count"])
        lower_cut = np.array([0.0, *model.word_discounts])[np.minimum(preceding, 3)]
        lower = (preceding - lower_cut) / max(model.pairs, 1) + model.unseen_share / (model.words + 1)
        pair_cut = np.array([0.0, *model.pair_discounts])[np.minimum(pair, 3)]
        left = sum(d * n for d, n in zip(model.pair_discounts, after, strict=True))
        known = np.maximum(context, 1)
        return np.where(context > 0, (pair - pair_cut) / known + left / known * lower, lower), count


def score_texts(docs: DataFrame, model: KneserNeyModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each row: log10 probabilities under the model and under smoothed word counts.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (add-one word frequencies) and ``score``. Perplexity is
    ``10 ** (-score / n_tokens)``. Null texts count as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ModelFiles(model)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                tokens, before, counts = token_pairs(block)
                probability, seen = files.probabilities(tokens, before)
                base = np.log10((seen + 1) / (model.tokens + model.words + 1))
                first = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(counts)),
                        pa.array(counts.astype(np.int64)),
                        *[pa.array(np.add.reduceat(v, first)) for v in ((seen > 0).astype(np.int64), base, np.log10(probability))],
                    ],
                    [id_col, "n_tokens", "n_known", "base_score", "score"],
                )

    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {id_type}, n_tokens long, n_known long, base_score double, score double"
    )
