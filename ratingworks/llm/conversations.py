"""Chat logs to training texts: collapse cumulative snapshots, then render.

Chat systems often log a conversation again after every turn, so one conversation lies in
the log as many snapshots, each a prefix of the next. Every turn gets a hash of its place,
role and text, and the running combination of these hashes names the prefix that ends
there. A conversation whose whole hash is a prefix of a longer one is dropped by an
anti-join, and so are repeated ones; the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.llm.tables import stored

#: Turns that are combined at once; longer conversations are combined piece by piece.
PIECE_TURNS = 1_000

PREFIX = ["prefix_a", "prefix_b"]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add the 128-bit hash of the conversation up to each turn, as two numbers.

    ``turns`` has ``conv_id``, ``place`` (from 1, without gaps), ``role`` and ``text``.
    """
    own = [F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text") for seed in (1, 2)]
    hashed = turns.withColumns({"piece": F.floor(F.col("place") / PIECE_TURNS), "own_a": own[0], "own_b": own[1]})
    pieces = hashed.groupBy("conv_id", "piece").agg(F.bit_xor("own_a").alias("sum_a"), F.bit_xor("own_b").alias("sum_b"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "conv_id", "piece", *[F.coalesce(F.bit_xor(f"sum_{x}").over(earlier), F.lit(0)).alias(f"start_{x}") for x in "ab"]
    )
    inside = Window.partitionBy("conv_id", "piece").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hashed.withColumns({f"inside_{x}": F.bit_xor(f"own_{x}").over(inside) for x in "ab"})
        .join(starts, ["conv_id", "piece"])
        .withColumns({f"prefix_{x}": F.col(f"start_{x}").bitwiseXOR(F.col(f"inside_{x}")) for x in "ab"})
        .select(*turns.columns, *PREFIX)
    )


def rendered(role: Column, text: Column) -> Column:
    """One turn between start and end marks; a null role is "unknown", a null text empty."""
    return F.concat(
        F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation that is not a prefix or a repeat of another.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows that repeat a turn count
    once; of different rows with one turn number, the order is by role and text. Turn
    numbers only give the order. Rows without conversation id are ignored. Of equal
    conversations the smallest id stays. Returns ``conv_id``, ``n_turns``, ``text`` and
    ``n_snapshots`` (equal conversations in the log, itself included).
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").isNull(), "turn", "role", "text")
    clean = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    placed = stored(
        prefix_hashes(clean.withColumn("place", F.row_number().over(order)).select("conv_id", "place", "role", "text")),
        "conversation-turns",
    )
    length = F.max(F.struct("place", *PREFIX)).alias("last")
    whole = placed.groupBy("conv_id").agg(length).select("conv_id", F.col("last.place").alias("n_turns"), "last.prefix_a", "last.prefix_b")
    inner = placed.join(whole.select("conv_id", "n_turns"), "conv_id").where("place < n_turns").select(*PREFIX).distinct()
    maximal = (
        whole.groupBy(*PREFIX)
        .agg(F.min("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"), F.count("*").alias("n_snapshots"))
        .join(inner, PREFIX, "left_anti")
        .drop(*PREFIX)
    )
    texts = (
        placed.join(maximal.select("conv_id"), "conv_id")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", rendered(F.col("role"), F.col("text")).alias("text")))).alias("parts"))
        .select("conv_id", F.array_join(F.col("parts.text"), "").alias("text"))
    )
    return maximal.join(texts, "conv_id").select("conv_id", "n_turns", "text", "n_snapshots")
