"""Intermediate tables and row numbers shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.session import new_run_folder

#: The column that names a row; see ``with_row_id``.
ROW_ID = "__row_id"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored table.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Shuffle files of the finished write are removed at once, since later steps read
    the table instead.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _numbers_overlap(keyed: DataFrame) -> bool:
    """Whether rows of two files could share a number."""
    files = keyed.groupBy("first").agg(
        F.max("row").alias("last_row"), (F.min("path") != F.max("path")).alias("same_start")
    )
    gap = F.lead("first").over(Window.orderBy("first")).cast("decimal(20,0)") - F.col("first")
    return not files.withColumn("gap", gap).where("same_start or gap <= last_row").isEmpty()


def with_row_id(docs: DataFrame) -> DataFrame:
    """Add a BIGINT column ``__row_id`` that names each row of a stored table.

    A row's number is its place in its file, counted from a number that the file's path gives.
    It is the same in every scan, however the files are split among tasks. Rows that do not
    come from files, or from files without row numbers, are stored first. Rows that already
    have the column keep it. The files' numbers are checked, and drawn again if two files
    overlap. Pass only rows of a table here, filtered or not, never rows made from them.
    """
    if ROW_ID in docs.columns:
        return docs
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "rows")
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    seed = 0
    while True:
        # Two bits are left free, so adding a row's place never overflows.
        first = F.shiftright(F.xxhash64(F.lit(seed), path), 2)
        if not _numbers_overlap(docs.select(path.alias("path"), row.alias("row"), first.alias("first"))):
            return docs.withColumn(ROW_ID, first + row)
        seed += 1


def place_in_groups(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``place``: the number of each row in its group, from 1, in the given order.

    Rows are dealt out by ranges of group and order, so a group of any size is spread over
    many tasks. Each range numbers its own rows and adds the rows of the ranges before it.
    Rows that are equal in ``order`` get their places in any order.
    """
    ranges = rows.repartitionByRange(F.col(group), *order).withColumn("__range", F.spark_partition_id())
    spread = stored(ranges, "ranges")
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = spread.groupBy(group, "__range").agg(F.count("*").alias("__rows"))
    before = counts.select(group, "__range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy(group, "__range").orderBy(*order))
    numbered = spread.withColumn("place", inside).join(before, [group, "__range"])
    return numbered.withColumn("place", F.col("place") + F.col("__before")).select(*rows.columns, "place")
