"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled by a seeded hash and laid end to end, and this
stream of words is cut into blocks that differ by one word at most. The mix is a sequence
of slots of one block each. A source has as many slots as its target needs, and its last
slot ends at the target, so small sources get theirs to the word too. All slots are laid
on a line by source, and the mix walks over this line in steps near the golden ratio, so
every stretch of the mix is close to the target weights. A source's slots are ranked, and
its r-th slot takes its r-th block, starting over when the blocks are used up.

Running sums and ranks are computed in two steps (sums per bucket, then inside each
bucket), so a source that holds a third of all rows is never in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.llm.tables import ROW_ID, stored, with_row_id

#: Words in a block at most. Small blocks follow the targets closely, even for small sources.
BLOCK_WORDS = 64
#: A source's target, and so the use of each of its documents, ends at this many times its size.
MAX_REPEATS = 3
#: Rows that one bucket of a running sum holds on average.
BUCKET_ROWS = 20_000

GOLDEN_RATIO = 0.6180339887498949


def n_words(text: Column) -> Column:
    """Words between white space (space and \\x09-\\x0D); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size among the sources by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in code point
    order, null last, take the weights in turn, repeating. A target stops at
    ``max_repeats`` times the source's size, and the excess is shared again by weight.
    The sources that reach their limit are the first ones by limit per weight, so running
    sums in that order find the common rate. Returns ``source``, ``source_size``,
    ``weight``, ``target``.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("rate", words_left / weights_left)
        # The rate rises while sources at their limit leave, and falls after that.
        .withColumn("target", F.least("limit", F.max("rate").over(everything) * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def _golden_step(n: int) -> int:
    """A step that visits all of ``n`` places in turn, each stretch of visits evenly spread.

    It has no factor in common with ``n``. Small quotients in Euclid's algorithm, as the
    golden ratio has them, keep the visits apart.
    """

    def largest_quotient(step: int) -> float:
        rest, largest = n, 0
        while step:
            largest = max(largest, rest // step)
            rest, step = step, rest % step
        return largest if rest == 1 else math.inf

    first = max(int(n * GOLDEN_RATIO), 1)
    return min(range(first, first + 200), key=largest_quotient)


def _place(slot: Column, n: int) -> Column:
    """The place of a slot on the line of ``n`` slots; products stay in 64 bits up to 2**40 slots."""
    part, step = 1 << 20, _golden_step(n) % n
    return (F.floor(slot / part) * F.lit(step * part % n) + slot % part * F.lit(step)) % F.lit(n)


def _block_start(block: Column) -> Column:
    """The first word of a source's block; the first ``longer`` blocks have a word more than ``block_size``."""
    return block * F.col("block_size") + F.least(block, F.col("longer"))


def _block_of(word: Column) -> Column:
    """The block that holds a word of the source."""
    in_longer = F.col("longer") * (F.col("block_size") + 1)
    return F.when(word < in_longer, F.floor(word / (F.col("block_size") + 1))).otherwise(
        F.col("longer") + F.floor((word - in_longer) / F.col("block_size"))
    )


def _running(df: DataFrame, group: str, bucket: str, order: list[str], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's earlier rows by (bucket, order)."""
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, bucket, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [group, bucket])
        .withColumn("before", F.col("__start") + F.col("__inside"))
        .drop("__start", "__inside", bucket)
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``row_id``, ``doc_id``, ``source`` and ``size`` in words of each row of a stored table."""
    return stored(
        with_row_id(docs).select(
            F.col(ROW_ID).alias("row_id"),
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            n_words(F.col(text_col)).alias("size"),
        ),
        "mix-sizes",
    )


def mix_schedule(
    sizes: DataFrame,
    weights: list[float],
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
) -> tuple[DataFrame, DataFrame]:
    """The mix as slots in training order, and the table of sources.

    ``sizes`` comes from ``document_sizes``. The schedule has one row per slot and document
    in it: ``slot``, ``copy`` (how often the source has started over), ``row_id``,
    ``doc_id``, ``first_word`` and ``words`` (the piece of the document). Reruns agree.
    Documents without words take no part. Empty tables give empty results.
    """
    spark = sizes.sparkSession
    n_rows = sizes.count()
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    # A source without words has one empty block and no slots.
    n_blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    last_word = F.col("words_wanted") - 1
    full_copies = F.floor(last_word / F.col("source_size"))
    n_slots = full_copies * F.col("n_blocks") + _block_of(last_word % F.col("source_size")) + 1
    sources = stored(
        sources.withColumn("source_no", F.row_number().over(in_order))
        .withColumn("n_blocks", n_blocks)
        .withColumn("block_size", F.floor(F.col("source_size") / F.col("n_blocks")))
        .withColumn("longer", F.col("source_size") % F.col("n_blocks"))
        .withColumn("words_wanted", F.round("target").cast("long"))
        .withColumn("n_slots", F.when(F.col("words_wanted") > 0, n_slots).otherwise(0))
        .withColumn("places_to", F.sum("n_slots").over(in_order))
        .withColumn("places_from", F.col("places_to") - F.col("n_slots")),
        "mix-sources",
    )
    total = sources.agg(F.coalesce(F.sum("n_slots"), F.lit(0))).first()[0]

    # Row numbers depend on the files, so only rows without an id are shuffled by them.
    order = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("row_id")))
    shuffled = (
        sizes.where("size > 0")
        .join(
            sources.select(F.col("source").alias("__source"), "source_no", "block_size", "longer"),
            F.col("source").eqNullSafe(F.col("__source")),
        )
        .select("row_id", "doc_id", "size", "source_no", "block_size", "longer", order.alias("order"))
        .withColumn("bucket", F.pmod("order", F.lit(n_rows // BUCKET_ROWS + 1)))
    )
    # Both sides of the schedule are stored, so that no single query plan holds all of its steps.
    laid = stored(_running(shuffled, "source_no", "bucket", ["order", "row_id"], F.col("size")), "mix-order")
    first, last = _block_of(F.col("before")), _block_of(F.col("before") + F.col("size") - 1)
    start = F.greatest(F.col("before"), _block_start(F.col("block")))
    end = F.least(F.col("before") + F.col("size"), _block_start(F.col("block") + 1))
    pieces = laid.withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_no",
        "block",
        "row_id",
        "doc_id",
        start.alias("from_word"),
        (start - F.col("before")).alias("first_word"),
        (end - start).alias("piece_words"),
    )

    # Slots meet the sources through equal stretches of the line.
    n_slots = max(int(total), 1)
    bin_size = -(-n_slots // 1024)
    shares = sources.where("n_slots > 0").select(
        "source_no",
        "n_blocks",
        "source_size",
        "words_wanted",
        "places_from",
        "places_to",
        F.explode(
            F.sequence(F.floor(F.col("places_from") / bin_size), F.floor((F.col("places_to") - 1) / bin_size))
        ).alias("bin"),
    )
    slots = (
        spark.range(int(total))
        .select(F.col("id").alias("slot"), _place(F.col("id"), n_slots).alias("place"))
        .withColumn("bin", F.floor(F.col("place") / bin_size))
        .join(shares, "bin")
        .where("place >= places_from and place < places_to")
        .withColumn("stretch", F.floor(F.col("slot") / BUCKET_ROWS))
        .select("slot", "source_no", "n_blocks", "source_size", "words_wanted", "stretch")
    )
    ranked = (
        _running(slots, "source_no", "stretch", ["slot"], F.lit(1))
        .withColumn("block", F.col("before") % F.col("n_blocks"))
        .withColumn("copy", F.floor(F.col("before") / F.col("n_blocks")))
        # The first word that this copy of the source no longer gives.
        .withColumn("stop", F.col("words_wanted") - F.col("copy") * F.col("source_size"))
        .select("slot", "source_no", "block", "copy", "stop")
    )
    schedule = (
        stored(ranked, "mix-slots")
        .join(pieces, ["source_no", "block"])
        .where("from_word < stop")
        .withColumn("words", F.least(F.col("piece_words"), F.col("stop") - F.col("from_word")))
        .select("slot", "copy", "row_id", "doc_id", "first_word", "words")
    )
    return schedule, sources


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """What the mix takes of each row of a stored table.

    Returns ``row_id``, ``doc_id``, ``size``, ``source_size``, ``target`` (its source's),
    ``taken`` (words the mix takes, repeats counted; at most ``MAX_REPEATS`` times the
    size) and ``pieces``: an array of ``slot``, ``copy``, ``first_word`` and ``words``, in the
    mix's order. Null texts have size 0; a null source is a source of its own, the last one.
    """
    sizes = document_sizes(docs, id_col, text_col, source_col)
    schedule, sources = mix_schedule(sizes, weights, seed)
    piece = F.struct("slot", "copy", "first_word", "words")
    taken = stored(
        schedule.groupBy("row_id").agg(
            F.sum("words").alias("taken"), F.sort_array(F.collect_list(piece)).alias("pieces")
        ),
        "mix-pieces",
    )
    by_source = sources.select(F.col("source").alias("__source"), "source_size", "target")
    return (
        sizes.join(by_source, F.col("source").eqNullSafe(F.col("__source")))
        .join(taken, "row_id", "left")
        .select(
            "row_id",
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            F.coalesce("pieces", F.array().cast(taken.schema["pieces"].dataType)).alias("pieces"),
        )
    )


def with_mix(docs: DataFrame, weights: list[float], seed: int = 0) -> DataFrame:
    """The rows of a stored documents table with what the mix takes of each.

    Adds ``size``, ``source_size``, ``target``, ``taken`` and ``pieces`` as ``mix_sources`` gives
    them. The pieces of all rows in the order of their slots, and within a slot of their
    rows, are the mix. Columns of these names are replaced.
    """
    added = ["size", "source_size", "target", "taken", "pieces"]
    docs = with_row_id(docs.drop(*added))
    taken = mix_sources(docs, weights, seed=seed).select(F.col("row_id").alias(ROW_ID), *added)
    return docs.join(taken, ROW_ID).drop(ROW_ID)
