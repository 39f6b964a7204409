"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math


def normalize(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of(records, places: int = 6) -> list[tuple]:
    return sorted((tuple(normalize(v, places) for v in r) for r in records), key=_sort_key)


def assert_same(spark_df, con, sql: str, places: int = 6) -> None:
    """Same column names and the same rows (as a multiset, doubles rounded)."""
    cursor = con.execute(sql)
    duck_cols = [d[0] for d in cursor.description]
    duck_rows = rows_of(cursor.fetchall(), places)
    assert spark_df.columns == duck_cols
    spark_rows = rows_of(spark_df.collect(), places)
    if spark_rows != duck_rows:
        only_spark = [r for r in spark_rows if r not in set(duck_rows)][:5]
        only_duck = [r for r in duck_rows if r not in set(spark_rows)][:5]
        raise AssertionError(
            f"{len(spark_rows)} Spark rows vs {len(duck_rows)} DuckDB rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
