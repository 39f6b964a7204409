"""How quality filters interact: what each removes in every order of application.

Filters of a corpus overlap, so the figures of one run only hold for its order. This audit
gives all orders at once. Spark reduces the documents to counts: one row per part of the
corpus (such as a language) and failure mask, that is, the set of filters a document fails.
Each part's counts then become a decision diagram with one level per filter. A node stands
for the documents that took one way of passing and failing the filters above it, and carries
their count; equal nodes are shared. Swapping two adjacent levels changes only those levels,
and a walk of such swaps visits every order once. In each order, the path on which every
filter passes tells what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is counted for each failure mask: documents, good ones and toxic ones.
COUNTS = ["n", "n_good", "n_toxic"]

AUDIT_TYPE = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


class _Node:
    """Documents that passed or failed the filters above in one way, and their counts."""

    __slots__ = ("counts", "failed", "passed")

    def __init__(self, passed: _Node | None, failed: _Node | None, counts: tuple[int, ...]):
        self.passed, self.failed, self.counts = passed, failed, counts


class FailureDiagram:
    """A count-weighted decision diagram over failure masks; bit i of a mask is filter i."""

    def __init__(self, filters: Sequence[str], counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        none = (0,) * len(next(iter(counts.values())))
        leaves: dict[tuple[int, ...], _Node] = {}
        row = []
        for mask in range(1 << len(filters)):
            weights = counts.get(mask, none)
            row.append(leaves.setdefault(weights, _Node(None, None, weights)))
        self.levels: list[dict[tuple[int, int], _Node]] = [{} for _ in filters]
        # The last filter has the highest bit, so halves of the row differ in its answer.
        for level in reversed(self.levels):
            half = len(row) // 2
            row = [self._shared(level, row[i], row[i + half]) for i in range(half)]
        self.root = row[0]

    @staticmethod
    def _shared(level: dict[tuple[int, int], _Node], passed: _Node, failed: _Node) -> _Node:
        """The level's node with these branches; its count is the sum of theirs."""
        key = (id(passed), id(failed))
        if key not in level:
            level[key] = _Node(passed, failed, tuple(map(sum, zip(passed.counts, failed.counts, strict=True))))
        return level[key]

    def swap(self, i: int) -> None:
        """Exchange the filters of levels ``i`` and ``i + 1``; all other levels stay as they are."""
        upper, lower = {}, {}
        for node in self.levels[i].values():
            one, other = node.passed, node.failed
            node.passed = self._shared(lower, one.passed, other.passed)
            node.failed = self._shared(lower, one.failed, other.failed)
            upper[id(node.passed), id(node.failed)] = node
        self.levels[i], self.levels[i + 1] = upper, lower
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the counts it keeps and removes, along the path that passes all."""
        node = self.root
        for name in self.order:
            yield name, node.passed.counts, node.failed.counts
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps, one after the other, lead through all orders of ``n`` things once.

    The last thing sweeps from end to end; at each turn the others move on by one swap.
    """
    if n < 2:
        return
    down, others = True, adjacent_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + 1 if down else step
        down = not down


def audit_part(filters: Sequence[str], counts: dict[int, tuple[int, ...]]) -> list[tuple]:
    """All orders of one part: order, step, kept, removed, redundant, unique, good lost, toxic lost, Shapley sum."""
    diagram = FailureDiagram(filters, counts)
    steps = [("".join(diagram.order), i, *step) for i, step in enumerate(diagram.steps(), 1)]
    for position in adjacent_swaps(len(filters)):
        diagram.swap(position)
        steps += [("".join(diagram.order), i, *step) for i, step in enumerate(diagram.steps(), 1)]
    fails, unique, total = {}, {}, dict.fromkeys(filters, 0)
    for _, i, name, _, removed in steps:
        total[name] += removed[0]
        if i == 1:
            fails[name] = removed[0]
        if i == len(filters):
            unique[name] = removed[0]
    return [
        (order, i, kept[0], removed[0], fails[name] - removed[0], unique[name], removed[1], removed[2], total[name])
        for order, i, name, kept, removed in steps
    ]


def audit_filters(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every order of ``filters``, applied left to right, for each part of the corpus.

    ``counts`` has ``part``, ``mask`` (bit i is set where filter i fails) and the columns
    ``n``, ``n_good`` and ``n_toxic``, one row per part and mask. Filter names are single
    letters. There is one row per part, order and step, zeros included; no parts give no rows.
    """
    names, columns = list(filters), AUDIT_TYPE.split(", ")

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        masks = {int(m): tuple(map(int, c)) for m, *c in rows[["mask", *COUNTS]].itertuples(index=False)}
        found = pd.DataFrame(audit_part(names, masks), columns=[c.split()[0] for c in columns[1:]])
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    return counts.groupBy("part").applyInPandas(audit, AUDIT_TYPE)


def count_failures(
    docs: DataFrame,
    conditions: Sequence[Column],
    part: Column,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents per part and failure mask, as ``audit_filters`` takes them.

    Bit i of ``mask`` is condition i. One more filter, the highest bit, fails a document whose
    text equals that of a smaller id anywhere in the table; a null id comes last, and of rows
    that share both text and id one passes. Null texts count as empty, null conditions as
    passed. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents without a label are
    neither good nor toxic, and of several labels one that says so is enough.

    Equal texts are found by their SHA-256. They are counted where they are read, so a text
    that fills a third of the corpus reaches the shuffle as a few rows per task.
    """
    mask = sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)), F.lit(0))
    facts = docs.select(
        F.col(id_col).alias("id"),
        part.alias("part"),
        mask.cast("int").alias("mask"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
    )
    marked = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    kind = ["part", "mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))]
    texts = (
        facts.join(marked, "id", "left")
        .select("digest", F.struct(F.col("id").isNull(), "id").alias("place"), *kind)
        .groupBy("digest", "part", "mask", "good", "toxic")
        .agg(F.count("*").alias("n"), F.min("place").alias("place"))
    )
    first = texts.groupBy("digest").agg(F.min(F.struct("place", "part", "mask", "good", "toxic")).alias("first"))
    repeated = F.col("mask").bitwiseOR(F.lit(1 << len(conditions))).alias("mask")
    passing = first.select("first.part", "first.mask", "first.good", "first.toxic")
    # All rows count as repeats first; then each text's first document moves over to those that pass.
    moves = (
        texts.select("part", repeated, "good", "toxic", "n")
        .unionByName(passing.select("part", repeated, "good", "toxic", F.lit(-1).cast("long").alias("n")))
        .unionByName(passing.withColumn("n", F.lit(1).cast("long")))
    )
    return (
        moves.groupBy("part", "mask")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * F.col("good")).alias("n_good"),
            F.sum(F.col("n") * F.col("toxic")).alias("n_toxic"),
        )
        .where("n > 0")
    )


def quality_failures(text: Column) -> list[Column]:
    """Four usual reasons to leave a text out; null counts as empty.

    Under 100 words; fewer than 80% distinct words; over 10% capitals A-Z; any of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    spaces = " \t\n\x0b\x0c\r"
    words = F.filter(F.split(F.btrim(text, F.lit(spaces)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]
