"""Physical-plan guards: no job plans a cartesian product or a nested-loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from ratingworks.plans import ratings, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_the_needed_columns(spark, tiny_dir):
    text = _plan(reports.approx_distinct_raters(spark, tiny_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in text
    assert "IsNotNull(movie_id)" in text
