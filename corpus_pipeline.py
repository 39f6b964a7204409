"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents its predecessor kept, and the folder of stored
tables (for ``labels`` and ``benchmark``). All but the last return rows of the documents
table, whole and with the same columns. A stage first lets go of what the driver still holds of
the one before, so memory doesn't add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingworks.llm import decontamination, exact_dedup, mixing, near_dedup, queries, toxicity
from ratingworks.llm.tables import stored
from ratingworks.session import release_finished


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier rejects; it learns from all labelled ones."""
    release_finished(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    release_finished(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    release_finished(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    release_finished(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which words of each document the training mix takes, and in which of its slots."""
    release_finished(spark)
    return mixing.with_mix(docs, queries.SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
