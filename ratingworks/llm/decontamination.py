"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark items and documents are normalised alike: A-Z lower-cased, words taken as runs
of digits, letters and non-ASCII characters, one space between words. Every window of
consecutive item words becomes a pattern that starts and ends with a space. One pass of
the automaton over a text finds all occurrences of all windows, and their positions are
mapped back to word numbers and to character offsets of the original text.

Documents are scanned where they are read; nothing is shuffled. The automaton is built
once per Python worker from the broadcast benchmark, whose size is checked. A larger
benchmark is split into parts that are scanned one after another.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.tables import stored

#: Consecutive words that make a window.
WINDOW_WORDS = 10
#: Characters of benchmark text that one automaton holds, about 1 GB of memory at most.
AUTOMATON_CHARS = 2_000_000

_WORD_BYTE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

HITS_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,"
    "spans:array<struct<start:int,end:int>>,runs:array<struct<first:int,last:int>>>"
)


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8 bytes."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTE).split(b" ") if text else []


def item_windows(text: str | None, width: int = WINDOW_WORDS) -> set[str]:
    """All windows of an item; an item of fewer words, but not none, is one window.

    Bytes are kept as Latin-1 characters, so one character is one byte everywhere.
    """
    words = [w for w in words_of(text or "") if w]
    if not words:
        return set()
    starts = range(max(len(words) - width, 0) + 1)
    return {f" {b' '.join(words[i : i + width]).decode('latin-1')} " for i in starts}


def build_automaton(items: list[tuple[str | None, str | None]], width: int) -> ahocorasick.Automaton | None:
    """The automaton over all items' windows; None when no item has words."""
    owners: dict[str, set[str]] = {}
    for item_id, text in items:
        for window in item_windows(text, width):
            owners.setdefault(window, set()).update([] if item_id is None else [item_id])
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window, (len(window), window.count(" ") - 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def _original_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets in the original text of runs of words (first, last word number)."""
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw.translate(_WORD_BYTE), np.uint8)
    inside = np.concatenate([[False], data != 32, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b]])} for a, b in runs]


def scan_text(
    text: str | None, automaton: ahocorasick.Automaton | None, earlier: list[tuple[int, int]] = ()
) -> tuple[int, int, list[str], list[dict[str, int]], list[dict[str, int]]]:
    """Scan one text: word count, hit words, items found, hit passages and their word runs.

    ``earlier`` holds runs of words (first, last) that other parts of the benchmark hit.
    """
    words = [w for w in words_of(text or "") if w]
    found: set[str] = set()
    runs = list(earlier)
    if words and automaton:
        line = f" {b' '.join(words).decode('latin-1')} "
        marks = []
        for end, (length, n_words, ids) in automaton.iter(line):
            found.update(ids)
            marks.append((end - length + 1, n_words))
        if marks:
            # The space before a word has the word's number among all spaces.
            spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            first = np.searchsorted(spaces, [m[0] for m in marks])
            runs += [(int(a), int(a) + m[1] - 1) for a, m in zip(first, marks, strict=True)]
    if not runs:
        return len(words), 0, [], [], []
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, [r[0] for r in runs], 1)
    np.add.at(change, [r[1] + 1 for r in runs], -1)
    inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
    merged = [(a, b - 1) for a, b in edges]
    return (
        len(words),
        int(inside.sum()),
        sorted(found),
        _original_spans(text, merged),
        [{"first": a, "last": b} for a, b in merged],
    )


def _scanner(held: Broadcast, window_words: int):
    """A pandas UDF that scans texts with the automaton of one part of the benchmark."""

    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(held.value, window_words)
        for texts, earlier in batches:
            known = ([(r["first"], r["last"]) for r in runs] if runs is not None else [] for runs in earlier)
            rows = [scan_text(text, automaton, runs) for text, runs in zip(texts, known, strict=True)]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans", "runs"])

    return F.pandas_udf(scan, HITS_TYPE)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    automaton_chars: int = AUTOMATON_CHARS,
) -> DataFrame:
    """Add a column ``benchmark_hits`` to the documents, keeping every row and column.

    It holds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (ids of items with occurring windows, sorted as strings), ``spans`` (hit passages as
    character offsets of the original text, end exclusive) and ``runs`` (the same as word
    numbers). Null and blank texts have no words. Items without words match nothing. Passages
    of items without an id are hit, but name no item. A column already called ``benchmark_hits`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("item_text"))
    size = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    parts = size // automaton_chars + 1
    no_runs = F.lit(None).cast("array<struct<first:int,last:int>>")
    found = docs.withColumn("benchmark_hits", F.lit(None).cast(HITS_TYPE))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(parts)) == part).collect()
        scan = _scanner(spark.sparkContext.broadcast([tuple(r) for r in rows]), window_words)
        if part == 0:
            found = found.withColumn("benchmark_hits", scan(F.col(text_col), no_runs))
            continue
        earlier = F.col("benchmark_hits")
        now = stored(found, "benchmark-part").withColumn("__now", scan(F.col(text_col), earlier["runs"]))
        both = F.array_sort(F.array_union(earlier["items"], F.col("__now.items")))
        found = now.withColumn("benchmark_hits", F.col("__now").withField("items", both)).drop("__now")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their own columns."""
    found = with_benchmark_hits(docs, benchmark, window_words=window_words)
    return found.where(F.col("benchmark_hits.n_hit") == 0).select(*docs.columns)
