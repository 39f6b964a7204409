"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation. Spark 4 runs with ANSI SQL semantics,
so every parse of untrusted text goes through ``try_cast`` and every division
that can see a zero is guarded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest id the factor model accepts: ids are 32-bit signed integers.
MAX_ID = 2147483647
MIN_RATING = 0.5
MAX_RATING = 5.0

# Header line of the ratings CSV export.
RATINGS_HEADER = "userId,movieId,rating,timestamp"
# Header line of the catalog CSV export.
MOVIES_HEADER = "movieId,title,genres"

# A signed decimal integer, and a plain decimal number with optional exponent.
DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# One CSV field: quoted (inner quotes doubled) or unquoted (never starting with
# a quote). A record is one or more fields joined by commas.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Rating validity
# ---------------------------------------------------------------------------


def id_in_range(c: str | Column) -> Column:
    """True when an id fits the model's 1..2^31-1 key space (null is False)."""
    c = col(c)
    return F.coalesce((c >= 1) & (c <= MAX_ID), F.lit(False))


def rating_reason(
    user_id: str | Column = "user_id",
    movie_id: str | Column = "movie_id",
    rating: str | Column = "rating",
) -> Column:
    """First reason a ratings row cannot train a model, or null when it can."""
    u, m, r = col(user_id), col(movie_id), col(rating)
    return (
        F.when(m.isNull(), F.lit("null_movie"))
        .when(~id_in_range(u) | ~id_in_range(m), F.lit("id_range"))
        .when(r.isNull(), F.lit("null_rating"))
        .when(F.isnan(r), F.lit("nan_rating"))
        .when((r < MIN_RATING) | (r > MAX_RATING), F.lit("rating_range"))
    )


def is_valid_rating(
    user_id: str | Column = "user_id",
    movie_id: str | Column = "movie_id",
    rating: str | Column = "rating",
) -> Column:
    return rating_reason(user_id, movie_id, rating).isNull()


def currency(
    rated_at: str | Column = "rated_at",
    loaded_at: str | Column = "loaded_at",
    rating: str | Column = "rating",
) -> Column:
    """Ordering key for competing ratings of one pair: the max is the current one.

    Later ``rated_at`` wins (a null time is the oldest), then later
    ``loaded_at``, then the larger rating.
    """
    t = col(rated_at)
    return F.struct(
        t.isNotNull().alias("has_time"),
        t.alias("rated_at"),
        col(loaded_at).alias("loaded_at"),
        col(rating).alias("rating"),
    )


# ---------------------------------------------------------------------------
# Hash split
# ---------------------------------------------------------------------------


def hash_bucket(seed: int, modulus: int, *keys: str | Column) -> Column:
    """Bucket ``0..modulus-1`` from the first 32 bits of md5('seed:k1:k2...').

    Depends only on the seed and key values, never on partitioning or order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col(k).cast("string") for k in keys])
    first32 = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(first32, F.lit(modulus))


def split_label(bucket: Column, names: Sequence[str], weights: Sequence[int]) -> Column:
    """Map a bucket to the split whose cumulative weight range holds it."""
    expr = None
    upper = 0
    for name, w in zip(names, weights):
        upper += w
        cond = bucket < upper
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# ---------------------------------------------------------------------------
# Parsing text fields
# ---------------------------------------------------------------------------


def strip_one_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col(c), r"\r\z", "")


def is_decimal_integer(c: str | Column) -> Column:
    """True when a string is a signed decimal integer (null is False)."""
    return F.coalesce(col(c).rlike(DECIMAL_INTEGER), F.lit(False))


def parse_decimal_integer(c: str | Column) -> Column:
    """Exact integer value of a decimal-integer string as DECIMAL(38,0), else null."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_INTEGER), c.try_cast("decimal(38,0)"))


def decimal_in_id_range(c: Column) -> Column:
    return F.coalesce((c >= 1) & (c <= MAX_ID), F.lit(False))


def parse_number(c: str | Column) -> Column:
    """Double value of a plain decimal number string (no NaN or infinity words)."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def csv_fields(line: str | Column) -> Column:
    """Fields of one RFC-4180 record with quotes removed; null if it does not parse."""
    line = col(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), F.lit(1))
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(line.rlike(CSV_RECORD), unquoted)


# ---------------------------------------------------------------------------
# UTC calendar, independent of the session time zone
# ---------------------------------------------------------------------------

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hours = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def utc_month_start(ts: str | Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


# ---------------------------------------------------------------------------
# Numbers
# ---------------------------------------------------------------------------


def pow2(bits: str | Column) -> Column:
    """2^bits as BIGINT, computed exactly with a bit shift."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), col(bits).cast("int"))


def log2_floor(n: str | Column) -> Column:
    """Largest integer b with 2^b <= n, for n >= 1 (exact at powers of two)."""
    n = col(n).cast("bigint")
    b0 = F.floor(F.log2(n)).cast("int")
    return F.when(pow2(b0 + 1) <= n, b0 + 1).when(pow2(b0) > n, b0 - 1).otherwise(b0)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is zero or null."""
    num, den = col(num), col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def is_valid_metric(c: str | Column) -> Column:
    """A recorded error is usable when it is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def param_column_name(prefix: str, value: float) -> str:
    """Column name spelling a parameter value, with '.' as '_' (0.05 -> reg_0_05)."""
    return f"{prefix}_{repr(float(value)).replace('.', '_').replace('-', 'm')}"
