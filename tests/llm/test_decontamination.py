"""Benchmark hits against a plain search for every window."""

import re

from pyspark.sql import functions as F

from ratingworks.llm.decontamination import drop_contaminated, with_benchmark_hits
from ratingworks.llm.queries import benchmark_contamination

from .odd_rows import no_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, width=10):
    mine = words(text)
    hit, found = set(), set()
    places = {}
    for item_id, item in items:
        own = words(item)
        for i in range(max(len(own) - width, 0) + 1 if own else 0):
            places.setdefault(tuple(own[i : i + width]), set()).add(item_id)
    for size in {len(w) for w in places}:
        for i in range(len(mine) - size + 1):
            ids = places.get(tuple(mine[i : i + size]))
            if ids:
                found |= ids
                hit.update(range(i, i + size))
    return len(mine), len(hit), sorted(found - {None})


ITEMS = [
    ("a", "The quick brown fox jumps over the lazy dog while the cat sleeps"),
    ("b", "Short one"),
    ("c", None),
    ("d", "?!"),
    (None, "no item here"),
    ("e", "short ONE"),
]
TEXTS = [
    "Well: the QUICK brown fox, jumps over\nthe lazy dog while the cat sleeps!",
    "the quick brown fox jumps over the lazy dog",
    "a short one, shorter one short one short",
    "grün the quick brown fox jumps over the lazy dog while",
    None,
    "",
    "There is no item here, short one.",
]


def made_up(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    return docs, spark.createDataFrame(ITEMS, "item_id string, text string")


def test_small_rows_in_one_and_in_many_parts(spark):
    docs, benchmark = made_up(spark)
    for chars in (1_000_000, 20):
        for row in with_benchmark_hits(docs, benchmark, automaton_chars=chars).collect():
            hits = row["benchmark_hits"]
            assert (hits["n_words"], hits["n_hit"], hits["items"]) == expected(row["text"], ITEMS)
            covered = [w for s in hits["spans"] for w in words(row["text"][s["start"] : s["end"]])]
            assert len(covered) == hits["n_hit"]


def test_odd_rows_and_empty_tables(spark):
    docs, benchmark = made_up(spark)
    odd = with_benchmark_hits(odd_documents(spark).withColumn("benchmark_hits", F.lit("replaced")), benchmark)
    assert all(r["benchmark_hits"]["n_words"] == len(words(r["text"])) for r in odd.collect())
    assert with_benchmark_hits(no_documents(spark), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()] == [1, 4, 5]


def test_stored_documents(spark, tiny_dir):
    items = [tuple(map(str, r)) for r in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    for row in benchmark_contamination(spark, tiny_dir).collect():
        n_words, n_hit, found = expected(texts[row["doc_id"]], items)
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (n_words, n_hit, len(found))
