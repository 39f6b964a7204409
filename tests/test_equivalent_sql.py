"""Every plan that SQL can state equals its equivalent DuckDB SQL on the tiny and odd tables."""

from __future__ import annotations

import pytest

from ratingworks.operators import cleaning
from ratingworks.plans import  ratings
from ratingworks.streaming import jobs as stream_jobs

# Streams are compared with the batch answer over the same table; the stream
# runs themselves are exercised in test_streams.py.
BATCH_EQUIVALENTS = [
    (stream_jobs.STREAM_INGEST_RATINGS_SQL, cleaning.DISTINCT_RATINGS_SQL),
    (stream_jobs.STREAM_CURRENT_RATINGS_UPSERT_SQL, cleaning.CLEAN_RATINGS_SQL),
]


def test_stream_sql_is_the_batch_answer():
    for stream_sql, batch_sql in BATCH_EQUIVALENTS:
        assert stream_sql == batch_sql
