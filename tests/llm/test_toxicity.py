"""Toxicity scores on texts the classifier has not seen, and on odd rows."""

import random

from pyspark.sql import functions as F

from ratingworks.llm.toxicity import drop_toxic, train_toxicity, with_toxicity

from .odd_rows import TEXTS, no_documents, odd_documents

WORDS = "river stone garden window letter market winter bridge candle silver forest morning".split()
#: Made-up insults, so that the test needs no real ones.
INSULTS = ["blorghead", "snivelwort", "grubmuncher"]


def made_up_texts(n, seed):
    """Random sentences; every fourth one insults someone. Some are long, with a single insult in them."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = pick.choices(WORDS, k=pick.choice([8, 30, 200]))
        toxic = int(i % 4 == 0)
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        rows.append((seed * 10_000 + i, " ".join(words), toxic))
    return rows


def fitted(spark):
    rows = spark.createDataFrame(made_up_texts(400, 1), "doc_id long, text string, toxic int")
    return train_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))


def test_unseen_texts_are_told_apart(spark):
    unseen = spark.createDataFrame(made_up_texts(200, 2), "doc_id long, text string, toxic int")
    scored = with_toxicity(unseen, fitted(spark)).collect()
    assert len(scored) == 200
    right = sum((row.toxicity >= 0.5) == bool(row.toxic) for row in scored)
    assert right >= 195


def test_odd_texts_keep_their_rows_and_are_not_toxic(spark):
    docs = odd_documents(spark).withColumn("toxicity", F.lit("replaced"))
    model = fitted(spark)
    scored = with_toxicity(docs, model)
    assert scored.columns == docs.columns
    assert scored.where("toxicity >= 0 and toxicity < 0.5").count() == docs.count() == len(TEXTS) + 4
    assert drop_toxic(odd_documents(spark), model).columns == odd_documents(spark).columns


def test_without_examples_of_both_classes(spark):
    labels = spark.createDataFrame([(1, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    docs = odd_documents(spark)
    assert drop_toxic(docs, train_toxicity(docs, labels)).count() == docs.count()
    empty = no_documents(spark)
    assert with_toxicity(empty, train_toxicity(empty, labels)).count() == 0
