"""Exact de-duplication against grouping whole normalised texts in Python."""

import hashlib
import re
from collections import defaultdict

import pytest

from ratingworks.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ratingworks.llm.queries import exact_duplicate_groups

from .odd_rows import no_documents, odd_documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id is None, doc_id or 0))
    out = []
    for body, members in groups.items():
        best = min(members)
        for i, (_, no_id, doc_id) in enumerate(sorted(members)):
            keep = None if best[1] else best[2]
            sha = hashlib.sha256(body.encode()).hexdigest()
            out.append((None if no_id else doc_id, keep, len(members), i == 0, sha))
    return sorted(out, key=repr)


def found(df):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return sorted((tuple(r) for r in df.select(columns).collect()), key=repr)


@pytest.mark.parametrize("block_chars", [7, 1000, 16_384])
def test_odd_rows(spark, block_chars):
    docs = odd_documents(spark).where("length(text) < 500 or text is null") if block_chars == 7 else odd_documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert found(exact_duplicates(docs, block_chars=block_chars)) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(no_documents(spark)).collect() == []


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert found(exact_duplicate_groups(spark, small_dir)) == expected(rows)


def test_dropping_keeps_one_row_of_each_group_and_all_columns(spark):
    docs = odd_documents(spark)
    kept = drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    bodies = [re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in kept.collect()]
    assert len(bodies) == len(set(bodies)) == len({re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in docs.collect()})
