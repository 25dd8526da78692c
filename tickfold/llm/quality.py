"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics (length, word
length, shares of symbols, capitals and digits, repetition).  A normal density per class
is fitted from sums that Spark gathers over every labelled row; its covariance
is shrunk towards the common one and towards a sphere.  The score compares
Mahalanobis log densities with Cholesky factors computed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.frames import quoted, without

LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
CAPITAL_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
N_STATISTICS = 9


def document_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; null counts as empty.

    Shares are taken over one more than what is there, so short and empty
    texts stay finite.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = text.split()
    n, size = len(words), len(raw) + 1
    count = lambda which: len(raw) - len(raw.translate(None, which))
    distinct = len(set(words))
    repeated = sum(map(str.__eq__, words, words[1:]))
    capitals = count(CAPITAL_LETTERS)
    return [
        math.log1p(n),
        math.log(size / (n + 1)),
        math.sqrt(count(SYMBOLS) / size),
        math.sqrt(capitals / size),
        math.sqrt(count(DIGITS) / size),
        math.sqrt(count(b"!?") / size),
        math.log((distinct + 1) / (n + 1)) / math.log(n + 2),
        math.sqrt(repeated / (n + 1)),
        math.sqrt(count(b"|") / (n + 1)),
    ]


@dataclass(frozen=True)
class Density:
    """A normal density: ``whiten`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Density:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), math.log(prior) - float(np.log(np.diag(factor)).sum()))

    def log(self, x: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    good: Density
    bad: Density
    sharpness: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality, between 0 and 1."""
        odds = self.sharpness * (self.good.log(x) - self.bad.log(x))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def model_from_sums(sums: dict[int, tuple[float, np.ndarray, np.ndarray]], *, towards_common: float = 0.1,
                    towards_sphere: float = 0.01, sharpness: float = 0.5) -> QualityModel:
    """Fit from each class's row count, sum of vectors and sum of outer products.

    A class without rows takes the common density, so without labels of
    both kinds every score follows the class shares alone.  ``sharpness`` tempers the log odds,
    since real statistics are not independent normal draws.
    """
    d = N_STATISTICS
    n = {c: sums[c][0] if c in sums else 0.0 for c in (0, 1)}
    total = n[0] + n[1]
    if not total:
        same = Density.of(np.zeros(d), np.eye(d), 1.0)
        return QualityModel(same, same, sharpness)
    means, covariances = {}, {}
    everyone = sum(sums[c][1] for c in sums) / total
    for c in (0, 1):
        means[c] = sums[c][1] / n[c] if n[c] else everyone
        covariances[c] = sums[c][2] / n[c] - np.outer(means[c], means[c]) if n[c] else np.zeros((d, d))
    common = (n[0] * covariances[0] + n[1] * covariances[1]) / total
    size = max(float(np.trace(common)) / d, 1e-6)
    densities = []
    for c in (0, 1):
        # Few rows say little about a covariance: lean more on the common one.
        a = max(towards_common, d / (n[c] + d))
        mixed = (1 - a) * covariances[c] + a * common
        densities.append(Density.of(means[c], (1 - towards_sphere) * mixed + towards_sphere * size * np.eye(d), (n[c] + 1) / (total + 2)))
    return QualityModel(good=densities[1], bad=densities[0], sharpness=sharpness)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality") -> QualityModel:
    """Learn from every row of ``labels`` (id, 0 or 1) whose document is in ``docs``.

    Only the statistics meet the labels, and only their sums per class reach
    the driver.  Rows with a null id or another label are left out.
    """
    @F.pandas_udf("array<double>")
    def statistics_of(texts: pd.Series) -> pd.Series:
        return texts.map(document_statistics)

    vectors = docs.where(quoted(id_column).isNotNull()).select(quoted(id_column).alias("id"), statistics_of(quoted(text_column)).alias("x"))
    marked = labels.select(quoted(id_column).alias("id"), quoted(label_column).cast("int").alias("label")).where("label in (0, 1)")
    d = range(N_STATISTICS)
    x = [F.col("x")[i] for i in d]
    rows = (vectors.join(marked, "id").groupBy("label")
            .agg(F.count("*"), *[F.sum(x[i]) for i in d], *[F.sum(x[i] * x[j]) for i in d for j in d if j <= i]).collect())
    sums = {}
    for label, n, *values in rows:
        outer = np.zeros((N_STATISTICS, N_STATISTICS))
        outer[np.tril_indices(N_STATISTICS)] = values[N_STATISTICS:]
        sums[label] = float(n), np.array(values[:N_STATISTICS]), outer + np.tril(outer, -1).T
    return model_from_sums(sums)


def with_quality(docs: DataFrame, model: QualityModel, *, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is of good quality.

    Null and empty texts get the score of an empty text.  A column of that
    name is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([document_statistics(t) for t in texts]).reshape(-1, N_STATISTICS)
            yield pd.Series(model.score(x))

    return docs.select(*without(docs, [score_column]), score(quoted(text_column)).alias(score_column))
