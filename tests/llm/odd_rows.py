"""Small document tables with odd rows, all made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, name string, block int"

LONG = " ".join(f"word{i % 997} grün" for i in range(12_000))

TEXTS = [
    None,
    "",
    " \t\r\n",
    "One  two three",
    "One two\nthree",
    "Onetwothree",
    "one two three",
    LONG,
    LONG + " ",
    LONG + "x",
    "x" + LONG,
    "a b 😀 naïve",
    "é" * 40_000,
    "é" * 40_001,
    "\x00 nul \x0b and \x0c feeds",
]


def rows() -> list[tuple]:
    """Each text once, then one row repeated, one id reused for another text, and a null id."""
    made = [(i * 3 + 1, t, "en", ["web", "books", None][i % 3], 0, "yes", "n", 1) for i, t in enumerate(TEXTS)]
    extra = [made[3], made[3], (made[4][0], "quite another text", None, None, None, None, None, None)]
    return [*made, *extra, (None, "One two three", None, "web", None, None, None, None)]


def odd_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows(), SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
