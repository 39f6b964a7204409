"""The whole preparation of a corpus, and toxicity scores of held-out rows, on texts made up for the test."""

import random
import zlib

import corpus_pipeline
from ratingworks.llm.queries import toxicity_scores

from .odd_rows import SCHEMA, TEXTS, rows
from .test_toxicity import made_up_texts


def save(spark, folder, name, values, schema):
    spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")


def test_planted_documents_are_caught_and_clean_ones_stay(spark, tmp_path):
    pick = random.Random(3)

    def prose(n):
        return [f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.randrange(500)}" for _ in range(n)]

    labelled = made_up_texts(400, 1)
    texts = {doc_id: text for doc_id, text, _ in labelled}
    toxic = {doc_id for doc_id, _, is_toxic in labelled if is_toxic}
    clean = {100_000 + i: prose(80) for i in range(40)}
    question = prose(14)
    exact = {200_000 + i: "  ".join(clean[100_000 + i]) for i in range(5)}
    near = {210_000 + i: " ".join([*clean[100_010 + i][:-2], "other", "end"]) for i in range(5)}
    leaks = {220_000 + i: " ".join([*prose(30), *question, *prose(30)]) for i in range(5)}
    texts |= {i: " ".join(words) for i, words in clean.items()} | exact | near | leaks
    made = [(i, text, "en", "ab"[i % 2], 0, "yes", "n", 1) for i, text in texts.items()]
    odd = [(None if r[0] is None else 900_000 + r[0], *r[1:]) for r in rows()]
    save(spark, tmp_path, "documents", made + odd, SCHEMA)
    save(spark, tmp_path, "labels", [(i, 1, t) for i, _, t in labelled], "doc_id long, quality int, toxic int")
    save(spark, tmp_path, "benchmark", [("q1", " ".join(question)), ("q2", None)], "item_id string, text string")

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r["doc_id"] for r in mixed if r["doc_id"] is not None and r["doc_id"] < 900_000]
    assert len(ids) == len(set(ids))
    kept = {r["doc_id"] for r in mixed}
    assert not kept & (toxic | set(leaks))
    for i in range(5):
        assert len(kept & {100_000 + i, 200_000 + i}) == 1
        assert len(kept & {100_010 + i, 210_000 + i}) == 1
    assert set(clean) - {100_000 + i for i in range(15)} <= kept
    assert {doc_id for doc_id, _, is_toxic in labelled if not is_toxic} <= kept
    empty = {900_001 + 3 * i for i, text in enumerate(TEXTS) if not (text or "").strip()}
    assert len(kept & empty) == 1


def test_labels_of_held_out_rows_never_reach_the_scores(spark, tmp_path):
    made = made_up_texts(300, 4)
    held_out = {doc_id for doc_id, _, _ in made if zlib.crc32(str(doc_id).encode()) % 5 == 0}
    scores = []
    for folder, flipped in (("right", set()), ("wrong", held_out)):
        save(spark, tmp_path / folder, "documents", [(i, t) for i, t, _ in made] + [(7, None)], "doc_id long, text string")
        labels = [(i, 1 - toxic if i in flipped else toxic) for i, _, toxic in made]
        save(spark, tmp_path / folder, "labels", labels, "doc_id long, toxic int")
        scores.append({r["doc_id"]: r for r in toxicity_scores(spark, str(tmp_path / folder)).collect()})
    assert scores[0] == scores[1] and len(scores[0]) == len(made) + 1
    assert {i for i, r in scores[0].items() if r["held_out"]} - {7} == held_out
    assert all(r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in scores[0].values())
    right = [scores[0][i]["predicted"] == toxic for i, _, toxic in made if i in held_out]
    assert sum(right) >= 0.95 * len(right)
