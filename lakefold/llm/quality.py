"""Text quality by a regularised quadratic discriminant over a few statistics of the text.

Good and bad texts each get a mean and a covariance of the statistics. Covariances are shrunk towards the common one
and towards the identity, so that a small class still has a usable one. A text's score follows from the difference of
its log densities under both, which are Mahalanobis distances computed from stored Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lakefold.llm.textbytes import by_slices, byte_column, counts, words
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: How far class covariances are moved to the common one, and then to a multiple of the identity.
TO_COMMON, TO_IDENTITY = 0.1, 0.02
THRESHOLD = 0.7


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


UPPER, DIGIT = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("0123456789")
STOPS, SYMBOLS = _bytes_in(".,;:"), _bytes_in("#$%&*+/<=>@[]\\^_{|}~")
SHOUTS, LINES = _bytes_in("!?"), _bytes_in("\n")
STATISTICS = 10


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row for each text: logarithms of its length and of rates per word. Null counts as empty."""
    data, bounds = byte_column(texts)
    found = words(texts)
    n = np.diff(found.first)
    text = np.repeat(np.arange(len(n)), n)
    order = np.argsort(found.hashes, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    value, text = found.hashes[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    repeats = n - np.bincount(text[new], minlength=len(n))
    next_to_equal = np.append(found.hashes[1:] == found.hashes[:-1], False) if len(value) else new
    next_to_equal[found.first[1:][n > 0] - 1] = False  # the last word of a text has none after it
    rate = [counts(table[data], bounds) for table in (UPPER, DIGIT, STOPS, SYMBOLS, SHOUTS, LINES)]
    rate += [repeats, counts(next_to_equal, found.first)]
    columns = [np.log1p(n), np.log((np.diff(bounds) + 1) / (n + 1)), *(np.log(0.01 + r / (n + 1)) for r in rate)]
    return np.stack(columns, axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """`text_statistics` as a column."""
    table = by_slices(texts, text_statistics)
    return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))


def _table(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy(zero_copy_only=False).reshape(len(statistics), STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): mean, inverse of the covariance's Cholesky factor, and log of share over determinant.
    `slope` and `shift` turn the difference of log densities into a probability."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def difference(self, table: np.ndarray) -> np.ndarray:
        """Log density as a good text less that as a bad one."""
        bad, good = (c - 0.5 * (((table - m) @ w.T) ** 2).sum(axis=1)
                     for m, w, c in zip(self.mean, self.whiten, self.constant))
        return good - bad

    def score(self, table: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(table) + self.shift, -40, 40)))

    def column(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; null counts as empty."""
        model = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(model.score(by_slices(texts, text_statistics)))
        return scored(text)

    def of_statistics(self, table: Column) -> Column:
        """The score of a column that `statistics` made."""
        model = self

        @F.arrow_udf("double")
        def scored(rows: pa.Array) -> pa.Array:
            return pa.array(model.score(_table(rows)))
        return scored(table)


def _calibrated(binned: list, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve over (difference, label, count), by Newton's method.

    A weak pull towards one half and zero keeps the curve in place where the classes are perfectly apart.
    """
    x, y, n = (np.array(c, float) for c in zip(*binned))
    design, usual = np.stack([x, np.ones(len(x))], axis=1), np.array([0.5, 0.0])

    def loss(w):
        return (n * np.logaddexp(0, np.where(y > 0, -1, 1) * (design @ w))).sum() + ((w - usual) ** 2).sum() / 2

    w = usual
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -40, 40)))
        step = np.linalg.solve((design.T * (n * p * (1 - p))) @ design + np.eye(2), design.T @ (n * (p - y)) + w - usual)
        while loss(w - step) > loss(w) and abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return float(w[0]), float(w[1])


def train_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fit the discriminant to texts labelled 1 (good) or 0 (bad), as `fit_quality` does."""
    known = labelled.where(F.col(label).isin(0, 1))
    return fit_quality(stage(known.select(statistics(F.col(text)).alias("x"), F.col(label).alias("y")), "quality-rows"))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit the discriminant to `x`, the statistics of texts, and `y`, 1 (good) or 0 (bad). All rows count; only sums
    reach the driver. The rows are read twice, so they should be a stored table.

    Rows with another label or none are left out. A class without rows gets the mean and covariance of all, so its
    scores say nothing; without any rows every text scores one half.
    """
    d = STATISTICS
    rows = labelled.where(F.col("y").isin(0, 1)).select("x", "y")
    x = [F.col("x")[i] for i in range(d)]
    sums = rows.groupBy("y").agg(F.count(F.lit(1)), *map(F.sum, x), *(F.sum(a * b) for i, a in enumerate(x)
                                                                      for b in x[:i + 1])).collect()
    n, first, second = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for r in sums:
        y = int(r[0])
        n[y], first[y] = r[1], r[2:2 + d]
        second[y][np.tril_indices(d)] = r[2 + d:]
        second[y] += np.tril(second[y], -1).T
    if not n.sum():
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2), 0.0)
    centre = first.sum(axis=0) / n.sum()
    scale = np.sqrt(np.maximum(np.diag(second.sum(axis=0)) / n.sum() - centre ** 2, 1e-6))
    share = np.maximum(n, 1)
    mean = np.where(n[:, None] > 0, first / share[:, None], centre)
    within = second - n[:, None, None] * mean[:, :, None] * mean[:, None, :]
    common = within.sum(axis=0) / n.sum()
    whiten, constant = np.zeros((2, d, d)), np.zeros(2)
    for y in (0, 1):
        own = within[y] / share[y] if n[y] > d else common
        spread = ((1 - TO_COMMON) * own + TO_COMMON * common) / np.outer(scale, scale)
        spread = (1 - TO_IDENTITY) * spread + TO_IDENTITY * max(np.trace(spread) / d, 1e-3) * np.eye(d)
        factor = np.linalg.cholesky(spread)
        whiten[y] = np.linalg.inv(factor) / scale
        constant[y] = np.log(share[y] / n.sum()) - np.log(np.diag(factor)).sum()
    model = QualityModel(mean, whiten, constant)
    if not n.all():
        return model

    @F.arrow_udf("double")
    def difference(table: pa.Array) -> pa.Array:
        return pa.array(np.round(np.clip(model.difference(_table(table)), -60, 60)))

    binned = rows.groupBy(difference("x").alias("d"), "y").count().collect()
    return QualityModel(mean, whiten, constant, *_calibrated([tuple(r) for r in binned]))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that is kept out of training; null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """`doc_id` and `y`, the label, of the labelled documents outside the held-out fold. Of several labels of a document
    the smallest counts; rows without a label or an id are left out."""
    known = F.col(label).isNotNull() & F.col("doc_id").isNotNull()
    return (labels.where(known & ~held_out(F.col("doc_id"), folds, fold))
            .groupBy("doc_id").agg(F.min(label).alias("y")))


def model_of(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model of documents, given as `doc_id` and `x`, the statistics of the text, without the fold kept for
    measuring it. Labels meet the statistics, not the texts, so no text is shuffled."""
    return fit_quality(stage(docs.join(training_labels(labels, "quality", 4, 2), "doc_id").select("x", "y"), "quality-rows"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """`model_of` documents with their texts."""
    return model_of(docs.select("doc_id", statistics(F.col("text")).alias("x")), labels)


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document for quality, from 0 to 1, and mark those at or above the threshold.

    The statistics of each text are computed once and stored. A null text counts as empty; a null id is never held out
    and never learned from; repeated rows are scored each; an empty table gives an empty result.
    """
    docs = stage(read_table(spark, corpus, "documents").select("doc_id", statistics(F.col("text")).alias("x")),
                 "text-statistics")
    model = model_of(docs, read_table(spark, corpus, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                        model.of_statistics(F.col("x")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
