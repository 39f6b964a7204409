"""Text normalisation that Spark SQL has no built-in for.

Unicode NFC normalisation is not among Spark's functions, so titles are
normalised in a vectorised pandas UDF (Arrow batches, not one call per row).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _normalize(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@pandas_udf(StringType())
def _normalize_titles(titles: pd.Series) -> pd.Series:
    return titles.map(_normalize, na_action="ignore")


def normalized_title(c: str | Column) -> Column:
    """NFC, lower case, runs of white space collapsed to one space, trimmed."""
    return _normalize_titles(F.col(c) if isinstance(c, str) else c)
