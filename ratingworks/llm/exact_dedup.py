"""Exact de-duplication by deterministic block naming.

Texts are compared without their white space. Each normalised text is cut into blocks
of a fixed size. A block value that occurs more than once gets an integer name from a
table of distinct values, so equal names mean equal blocks, with no hash involved.
Adjacent names are then paired, and repeated pairs are named in turn, until each text
has a single name: texts are equal exactly when name and block count agree. A text
holding a block, or a pair, that occurs nowhere else is unique and leaves early.

Everything runs as joins and aggregations. The aggregation that names values combines
on the map side, so a text that fills a third of the corpus reaches the shuffle once
per task, and the join back is one that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.tables import ROW_ID, stored, with_row_id

#: Characters per block: most documents are one block, and no shuffled row is longer.
BLOCK_CHARS = 16_384


def without_white_space(text: Column) -> Column:
    """The text without space and \\x09-\\x0D; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _blocks(body: Column, size: int) -> Column:
    """The text cut into an array of blocks of ``size`` characters; an empty text is one empty block."""
    cut = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(body == "", F.array(F.lit(""))).otherwise(cut)


def _names(values: DataFrame, keys: list[str], step: str) -> DataFrame:
    """An integer name for each combination of ``keys`` that occurs at least twice."""
    repeated = values.groupBy(*keys).agg(F.count("*").alias("occurrences")).where("occurrences > 1")
    return stored(
        repeated.select(*keys, F.monotonically_increasing_id().alias("name")), f"dedup-names-{step}"
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Group the rows of a stored table by their text without white space.

    Returns one row per input row: ``row_id`` (see ``with_row_id``), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text, in lower-case
    hex). The row with the most characters in the original text stays, then the smallest
    id, a null id last, then one such row. Null and blank texts are equal to each
    other. Other columns are ignored; an empty table gives an empty result.
    """
    rows = with_row_id(docs).select(
        F.col(ROW_ID).alias("row_id"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
        without_white_space(F.col(text_col)).alias("body"),
    )
    cut = rows.withColumn("blocks", _blocks(F.col("body"), block_chars))
    blocks = cut.select(
        "row_id",
        "doc_id",
        "n_chars",
        F.sha2("body", 256).alias("text_sha256"),
        F.size("blocks").alias("n_blocks"),
        F.posexplode("blocks").alias("position", "block"),
    )
    values = cut.select(F.explode("blocks").alias("block"))
    named = stored(
        blocks.join(_names(values, ["block"], "blocks"), "block", "left").drop("block"), "dedup-named"
    )

    identities = [named.where("n_blocks = 1").select("row_id", "name")]
    longer = named.where("n_blocks > 1").select("row_id", "n_blocks", "position", "name")
    longest = longer.agg(F.max("n_blocks")).first()[0] or 1
    while longest > 1:
        unique = longer.where("name is null").select("row_id").distinct()
        pairs = (
            longer.join(unique, "row_id", "left_anti")
            .groupBy("row_id", "n_blocks", F.floor(F.col("position") / 2).cast("int").alias("position"))
            .agg(
                F.max(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("position") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = stored(pairs, "dedup-pairs")
        longest = (longest + 1) // 2
        # The block count and position belong to the value: names of different shapes never meet.
        keys = ["n_blocks", "position", "left", "right"]
        longer = stored(
            pairs.join(_names(pairs, keys, "pairs"), keys, "left").select("row_id", "n_blocks", "position", "name"),
            "dedup-named-pairs",
        )
    identities.append(longer.select("row_id", "name"))

    first_blocks = named.where("position = 0").drop("name", "position")
    whole = first_blocks.join(identities[0].unionByName(identities[1]), "row_id", "left")
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_id"))
    classes = (
        whole.where("name is not null")
        .groupBy("n_blocks", "name")
        .agg(F.count("*").alias("group_size"), F.min(best).alias("best"))
        .select("n_blocks", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row_id").alias("keep_row"))
    )
    alone = F.col("keep_row").isNull()
    return whole.join(classes, ["n_blocks", "name"], "left").select(
        "row_id",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep_row") == F.col("row_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of a stored table that stay, with all their columns."""
    docs = with_row_id(docs)
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col("row_id").alias(ROW_ID))
    return docs.join(dropped, ROW_ID, "left_anti").drop(ROW_ID)
