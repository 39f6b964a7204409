"""Corpus jobs over a folder of stored tables, one function per job.

Each takes the session and the folder that holds ``documents``, ``pages``, ``benchmark``,
``labels`` and ``conversations`` as ``{table}.parquet``, and runs its operator over whole
tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.llm import (
    conversations,
    decontamination,
    exact_dedup,
    filter_audit,
    language_model,
    main_text,
    mixing,
    near_dedup,
    personal_data,
    repeated_spans,
    simhash,
    toxicity,
)

#: The weights that sources take in turn.
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(parts) -> F.Column:
    """SHA-256 in lower-case hex of an array of strings joined by commas."""
    return F.sha2(F.concat_ws(",", parts), 256)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents")).drop("row_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and from which items."""
    found = decontamination.with_benchmark_hits(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    )
    hits = F.col("benchmark_hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        _digest(hits["items"]).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
        hits["spans"].alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at the target weights takes of each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop("row_id", "pieces")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, without menus, notices, adverts, comments and markup."""
    pages = _table(spark, data_dir, "pages")
    found = main_text.with_main_text(pages.select("page_id", "url", "html"), main_text.learn_weights(pages))
    text = F.col("main_text")
    return found.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def _in_fold(parts: int, fold: int) -> F.Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels").where(~_in_fold(5, 0)))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IPs, card, phone and account numbers."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def listed(items: F.Column) -> F.Column:
        return F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def of_kinds(*kinds: str) -> F.Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[
            F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.BASE_KINDS
        ],
        _digest(listed(of_kinds(*personal_data.BASE_KINDS))).alias("base_sha256"),
        F.concat_ws(",", listed(spans)).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are linked by chains of similar texts, and which one of each group stays."""
    groups = near_dedup.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left after passages seen earlier in the corpus are removed."""
    return repeated_spans.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = language_model.train_language_model(docs.where(~_in_fold(7, 2)))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        _in_fold(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training text per logged conversation, without snapshots that a longer one continues."""
    return conversations.format_conversations(_table(spark, data_dir, "conversations"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove of each language, in every order of application."""
    docs = _table(spark, data_dir, "documents")
    counts = filter_audit.count_failures(
        docs,
        filter_audit.quality_failures(F.col("text")),
        F.coalesce(F.col("lang"), F.lit("")),
        _table(spark, data_dir, "labels"),
    )
    return filter_audit.audit_filters(counts, "ABCDE")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are linked by chains of fingerprints that differ in two bits at most."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"))
