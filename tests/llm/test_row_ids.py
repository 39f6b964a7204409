"""Rows keep their numbers when the number of cores changes between building and running."""

import pytest

from ratingworks.llm.exact_dedup import drop_exact_duplicates
from ratingworks.llm.mixing import with_mix
from ratingworks.llm.near_dedup import drop_near_duplicates
from ratingworks.llm.repeated_spans import remove_repeats
from ratingworks.llm.tables import ROW_ID, stored, with_row_id

SPLIT = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture
def docs(spark):
    """Made-up documents in a few large files: copies, near copies, repeated ids and null ids."""
    unique = [(i, " ".join(f"w{i}.{j}" for j in range(40))) for i in range(3_000)]
    near = [(i + 10_000, text + " more") for i, text in unique[::7]]
    rows = unique + near + [(i + 20_000, text) for i, text in unique[::3]] + [(None, text) for _, text in unique[:5]] + unique[:5]
    table = spark.createDataFrame([(i, t, "abc"[len(t) % 3]) for i, t in rows], "doc_id long, text string, source string")
    return stored(table.repartition(3), "many-rows")


JOBS = {
    "exact": lambda docs: drop_exact_duplicates(docs),
    "near": lambda docs: drop_near_duplicates(docs),
    "mix": lambda docs: with_mix(docs, [1.0, 2.0]).drop("pieces"),
    "passages": lambda docs: remove_repeats(docs).select("doc_id", "kept_sha256", "n_removed"),
}


@pytest.mark.parametrize("job", JOBS)
def test_same_rows_with_other_splits(spark, docs, job):
    results = []
    for building, running in ((8, 8), (8, 2), (2, 16)):
        spark.conf.set(SPLIT, building)
        result = JOBS[job](docs)
        spark.conf.set(SPLIT, running)
        results.append(sorted(map(repr, result.collect())))
    spark.conf.unset(SPLIT)
    assert results[0] == results[1] == results[2]
    if job == "exact":
        assert len(results[0]) == docs.select("text").distinct().count()
    if job == "near":
        assert len(results[0]) == 3_000


def test_numbers_are_unique_and_kept(spark, docs):
    numbered = with_row_id(docs)
    assert numbered.select(ROW_ID).distinct().count() == docs.count()
    assert with_row_id(numbered) is numbered
    made = with_row_id(spark.range(100).withColumnRenamed("id", "doc_id"))
    assert made.select(ROW_ID).distinct().count() == 100
