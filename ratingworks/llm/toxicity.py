"""Toxicity scores from a linear classifier on character n-grams.

Features are the distinct character n-grams of the lower-cased text, hashed to a fixed
number of bins. Each is scaled by its naive Bayes log-count ratio between toxic and clean
labelled texts, less the ratio's margin of error, so that n-grams too rare to tell the
classes apart (and all unknown ones) count for nothing. The scaled features are brought to
unit length, so long documents score like short ones. A logistic regression on them gives a score between 0 and 1.

The model is fitted on a bounded sample of labelled rows in one task and has a fixed size.
Scoring runs where the documents are read, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.tokens import text_blocks

#: Characters (bytes of UTF-8) in an n-gram.
NGRAM = 7
#: Feature bins, as a power of two.
BIN_BITS = 20
#: Labelled rows that the classifier is fitted on at most, chosen by hash of their id.
MAX_TRAINING_ROWS = 8_000
#: Standard errors by which each log-count ratio is drawn towards zero.
RATIO_ERRORS = 2.5
#: Full passes of the optimiser.
PASSES = 40

_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[[9, 10, 11, 12, 13]] = 32


@dataclass
class ToxicityModel:
    """Log-count ratio and learned weight of each bin, and the intercept."""

    ratio: np.ndarray
    weight: np.ndarray
    intercept: float

    def score(self, features: np.ndarray) -> float:
        ratio = self.ratio[features]
        length = np.sqrt(np.dot(ratio, ratio)) + 1e-9
        margin = float(np.dot(ratio, self.weight[features]) / length) + self.intercept
        return float(1 / (1 + np.exp(-margin)))


def ngram_features(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The distinct n-gram bins of each text; a space stands before and after it."""
    for block in text_blocks(texts):
        lengths = np.diff(block.offsets)
        padded = np.full(len(block.data) + len(lengths) + 1, 32, np.uint8)
        padded[np.arange(len(block.data)) + np.repeat(np.arange(1, len(lengths) + 1), lengths)] = _NORMAL[block.data]
        count = max(len(padded) - NGRAM + 1, 0)
        bins = np.full(count, NGRAM, np.uint32)
        for i in range(NGRAM):
            bins = (bins * np.uint32(0x01000193)) ^ padded[i : i + count]
        bins ^= bins >> np.uint32(15)
        bins *= np.uint32(0x2C1B3C6D)
        bins ^= bins >> np.uint32(12)
        bins >>= np.uint32(32 - BIN_BITS)
        starts = block.offsets[:-1] + np.arange(len(lengths))
        for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
            yield np.unique(bins[start : start + max(length + 3 - NGRAM, 0)])


def fit_classifier(features: list[np.ndarray], toxic: np.ndarray, passes: int = PASSES) -> ToxicityModel:
    """Fit the ratios and weights; without examples of both classes the score is their share."""
    n_bins = 1 << BIN_BITS
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    intercept = float(np.log(share / (1 - share)))
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(n_bins, np.float32), np.zeros(n_bins, np.float32), intercept)
    lengths = np.array([len(f) for f in features])
    bins = np.concatenate(features).astype(np.int32)
    rows = np.repeat(np.arange(len(features), dtype=np.int32), lengths)
    with_toxic = np.bincount(bins[toxic[rows] == 1], minlength=n_bins) + share
    with_clean = np.bincount(bins[toxic[rows] == 0], minlength=n_bins) + 1 - share
    ratio = np.log(with_toxic / with_clean) - intercept
    uncertain = np.sqrt(1 / with_toxic + 1 / with_clean)
    ratio = (np.sign(ratio) * np.maximum(np.abs(ratio) - RATIO_ERRORS * uncertain, 0)).astype(np.float32)
    telling = ratio[bins] != 0
    bins, rows = bins[telling], rows[telling]
    values = ratio[bins]
    norms = np.sqrt(np.bincount(rows, values * values, minlength=len(features))) + 1e-9
    values /= norms[rows].astype(np.float32)

    weight, mean, spread = np.zeros(n_bins), np.zeros(n_bins), np.zeros(n_bins)
    bias = np.zeros(3)
    for step in range(1, passes + 1):
        margin = np.bincount(rows, values * weight[bins], minlength=len(features)) + intercept + bias[0]
        error = (1 / (1 + np.exp(-margin)) - toxic) / len(toxic)
        slope = np.bincount(bins, values * error[rows], minlength=n_bins) + 1e-6 * weight
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        bias[1:] = 0.9 * bias[1] + 0.1 * error.sum(), 0.99 * bias[2] + 0.01 * error.sum() ** 2
        first, second = 1 - 0.9**step, 1 - 0.99**step
        weight -= 0.3 * (mean / first) / (np.sqrt(spread / second) + 1e-8)
        bias[0] -= 0.3 * (bias[1] / first) / (np.sqrt(bias[2] / second) + 1e-8)
    return ToxicityModel(ratio, weight.astype(np.float32), intercept + float(bias[0]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the model on the labelled documents.

    ``labels`` has the id column and ``toxic`` (0 or 1). Rows with a null id or label are
    ignored, and one id counts once. At most ``max_rows`` ids are used.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy(F.col(id_col).alias("__id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(max_rows)
    )
    rows = (
        docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "__id")
        .repartition(1)
        .sortWithinPartitions("__id", "text")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, toxic = [], []
        for batch in batches:
            features += ngram_features(batch.column("text"))
            toxic += batch.column("toxic").to_pylist()
        model = fit_classifier(features, np.array(toxic, np.int64))
        yield pa.RecordBatch.from_pydict(
            {"ratio": [model.ratio.tobytes()], "weight": [model.weight.tobytes()], "intercept": [model.intercept]}
        )

    fitted = rows.select("text", "toxic").mapInArrow(fit, "ratio binary, weight binary, intercept double").first()
    if fitted is None:
        return fit_classifier([], np.zeros(0, np.int64))
    return ToxicityModel(
        np.frombuffer(fitted["ratio"], np.float32), np.frombuffer(fitted["weight"], np.float32), fitted["intercept"]
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher is more toxic) to the documents, keeping every row and column.

    Null and empty texts get the score of a text without features. A column already called
    ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            column = pa.array(texts, pa.string(), from_pandas=True)
            yield pd.Series([shared.value.score(f) for f in ngram_features(column)], dtype="float64")

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.col(text_col)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return with_toxicity(docs, model).where(F.col("toxicity") < threshold).select(*docs.columns)
