"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``component``.

    ``links`` has two BIGINT columns ``a`` and ``b``. Alternating star contractions point
    every node at ever smaller neighbours until nothing changes, which takes a number of
    steps that grows with the logarithm of the longest chain. Links and nodes stay in
    Spark; only a count and a checksum of each step reach the driver.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        large = (
            both.join(lowest, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        pair = [F.struct(F.col(c).alias("high"), F.col("least").alias("low")) for c in ("high", "low")]
        small = large.join(lowest, "high").select(F.inline(F.array(*pair))).where("high <> low").distinct()
        edges = stored(small, "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
