"""The filter audit against applying every order of the filters to every document."""

import itertools
import re

from pyspark.sql import functions as F

from ratingworks.llm.filter_audit import FailureDiagram, adjacent_swaps
from ratingworks.llm.queries import filter_interactions
from ratingworks.session import new_run_folder

from .odd_rows import no_documents, odd_documents

LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """Per document: part, failed filters, good, toxic."""
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(text or "", set()).add(doc_id)
    for doc_id, text, lang, good, toxic in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id for other in texts[text]),
        }
        yield lang or "", {f for f, is_failed in failed.items() if is_failed}, good, toxic


def expected(rows):
    docs = list(failures(rows))
    found = {}
    for part in {d[0] for d in docs}:
        own, removed_in_all = [d for d in docs if d[0] == part], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                fails = sum(name in d[1] for d in own)
                left = [d for d in left if name not in d[1]]
                removed_in_all[name] += len(out)
                unique = sum(d[1] == {name} for d in own)
                found[part, "".join(order), step] = [
                    len(left), len(out), fails - len(out), unique, sum(d[2] for d in out), sum(d[3] for d in out)
                ]
        for (p, order, step), values in found.items():
            if p == part:
                values.append(removed_in_all[order[step - 1]])
    return found


def written(spark, docs, labels, name):
    folder = new_run_folder(spark, name)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def audited(df):
    return {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in df.collect()}


def test_odd_documents(spark):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    long = " ".join(f"w{i}" for i in range(120))
    # Made-up texts around each limit.
    extra = [(900, long, "en"), (901, long, "de"), (902, long + " #", None), (903, "AB" + "x" * 18, "en"), (904, "ABx" + "x" * 17, "en")]
    extra += [(905, " ".join(f"w{i % 80}" for i in range(100)), "en"), (906, " ".join(f"w{i % 79}" for i in range(100)), "en")]
    docs = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(900, 1, 0), (901, 1, 1), (902, None, 1), (4, 1, None), (7777, 1, 1)], LABELS)
    folder = written(spark, docs.withColumn("good", F.lit("clash")).withColumn("part", F.lit("clash")), labels, "audit-odd")
    marks = {r["doc_id"]: (int(r["quality"] == 1), int(r["toxic"] == 1)) for r in labels.collect()}
    rows = [(*r, *marks.get(r["doc_id"], (0, 0))) for r in docs.collect()]
    assert audited(filter_interactions(spark, folder)) == expected(rows)


def test_empty_table(spark):
    folder = written(spark, no_documents(spark), spark.createDataFrame([], LABELS), "audit-empty")
    assert filter_interactions(spark, folder).collect() == []


def test_stored_documents(spark, tiny_dir):
    labels = {r["doc_id"]: (int(r["quality"] == 1), int(r["toxic"] == 1)) for r in spark.read.parquet(f"{tiny_dir}/labels.parquet").collect()}
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text", "lang").collect()
    assert audited(filter_interactions(spark, tiny_dir)) == expected([(*r, *labels.get(r["doc_id"], (0, 0))) for r in docs])


def test_swaps_visit_every_order_and_keep_the_counts():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for i in adjacent_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert seen == set(itertools.permutations(range(n)))
    diagram = FailureDiagram("AB", {0: (5,), 1: (3,), 3: (2,)})
    assert list(diagram.steps()) == [("A", (5,), (5,)), ("B", (5,), (0,))]
    diagram.swap(0)
    assert list(diagram.steps()) == [("B", (8,), (2,)), ("A", (5,), (3,))]
