"""SimHash groups against comparing all pairs of fingerprints."""

import random
import re

import xxhash

from ratingworks.llm import simhash
from ratingworks.llm.queries import fingerprint_groups

from .odd_rows import no_documents, odd_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)) if hashes else 0


def grouped(prints):
    """The component of each distinct fingerprint, as its smallest member."""
    prints, root = sorted(prints), {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {p: find(p) for p in prints}


def expected(rows):
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    root, smallest = grouped({p for _, p in prints}), {}
    for doc_id, p in prints:
        if doc_id is not None:
            smallest[root[p]] = min(doc_id, smallest.get(root[p], doc_id))
    return sorted(((d, f"{p:016x}", smallest.get(root[p])) for d, p in prints), key=repr)


def found(df):
    return sorted(map(tuple, df.select("doc_id", "fingerprint", "component_id").collect()), key=repr)


def test_odd_documents(spark, monkeypatch):
    docs = odd_documents(spark)
    assert found(simhash.simhash_groups(docs)) == expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert simhash.simhash_groups(no_documents(spark)).collect() == []
    text = " ".join(f"Wort{i % 50} ü" for i in range(400)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text.decode())


def test_links_of_fingerprints_in_crowded_keys(spark):
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre} | {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(40)}
    prints |= {5 << 32 | 1 << i for i in range(32)}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "fingerprint long")
    want = grouped(prints)
    for limit in (1, 5, 4096):
        links = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.close_fingerprints(table, limit).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            one, other = sorted((find(a), find(b)))
            root[other] = one
        assert {p: find(p) for p in prints} == want


def test_stored_documents(spark, small_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert found(fingerprint_groups(spark, small_dir)) == expected(rows)
