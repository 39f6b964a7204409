"""Near-duplicate groups against comparing all pairs of shingle sets."""

import re

import numpy as np

from ratingworks.llm.near_dedup import drop_near_duplicates, near_duplicates, parities, sketch
from ratingworks.llm.queries import near_duplicate_groups

from .odd_rows import no_documents, odd_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    """Per row: id, set size and the smallest id reachable; sets that share a shingle are compared."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, one in enumerate(sets):
        for shingle in one:
            holders.setdefault(shingle, []).append(i)
    for i, j in {(i, j) for h in holders.values() for i in h for j in h if i < j}:
        both = len(sets[i] & sets[j])
        if 100 * both >= 75 * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append((doc_id is None, doc_id))
    return sorted(((rows[i][0], len(sets[i]), min(groups[find(i)])[1]) for i in range(len(rows))), key=repr)


def found(df):
    return sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in df.collect()), key=repr)


def chain_rows():
    """A made-up chain of texts in which neighbours are similar and the ends are not."""
    words = [f"w{i}" for i in range(400)]
    return [(i, " ".join(words[i * 10 : i * 10 + 200])) for i in range(15)]


def test_chain_and_odd_rows(spark):
    rows = chain_rows() + [(r["doc_id"], r["text"]) for r in odd_documents(spark).collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_duplicates(docs)) == expected(rows)
    kept = drop_near_duplicates(docs)
    with_words = {c for i, n, c in expected(rows) if n}
    assert kept.where("text rlike '[^\\\\s]'").count() >= len(with_words) - 1


def test_empty_table(spark):
    assert near_duplicates(no_documents(spark)).collect() == []


def test_sketch_fills_all_bins_and_estimates_similarity():
    one = np.arange(1000, dtype=np.uint64)
    table = sketch([one, one[:800], one[:1], one[:0]])
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    assert (table[:3] != empty).all() and (table[3] == empty).all()
    assert abs((table[0] == table[1]).mean() - 0.8) < 0.15


def test_parities_never_differ_more_than_the_sets():
    random = np.random.default_rng(1)
    for size in (1, 30, 300, 5000):
        base = random.integers(0, 2**64, size + size // 3, np.uint64)
        one, other = parities([base[:size], base[size // 3 :]])
        assert np.bitwise_count(one ^ other).sum() <= 2 * (size // 3)
    assert not parities([base[:0]]).any()


def test_stored_documents(spark, small_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert found(near_duplicate_groups(spark, small_dir)) == expected(rows)


def test_a_bucket_of_texts_that_are_not_quite_similar(spark):
    """Made-up texts that share most of their words and meet in many buckets; some are similar."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(250):
        words = list(base)
        for at in rng.choice(24, 3 + i % 3, replace=False):
            words[int(at) * 5] = f"x{i}.{at}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows)
    assert len({c for _, _, c in want}) > 50
    for chunk in (7, 500):
        assert found(near_duplicates(docs, chunk_members=chunk)) == want
