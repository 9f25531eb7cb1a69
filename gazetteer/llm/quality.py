"""Quality grades from an ordinal (cumulative-link) regression on hashed text.

All grades share one weight for each hashed feature; ordered thresholds turn
the weighted sum into the chance of reaching each grade.  That gives an
expected grade and tail probabilities to select documents by.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.linear import Rows, descend, gram_ids, held_out, labelled_sample
from gazetteer.sources.tables import read_table

SIZES = (1, 2, 3)
BITS = 16


def text_features(text: str) -> np.ndarray:
    """Hashed character n-grams, and one feature for each word that repeats the word before it."""
    words = text.split()
    again = sum(a == b for a, b in zip(words, words[1:]))
    return np.concatenate([gram_ids(text, SIZES, BITS).astype(np.int64), np.full(4 * again, 2**BITS)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel(NamedTuple):
    """Grades in ascending order, feature weights, and a threshold between each two neighbouring grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """The probability of at least each grade above the lowest."""
        ids = text_features(text)
        return _sigmoid((self.weights[ids].mean() if len(ids) else 0.0) - self.thresholds)


def fit(sample: list[tuple[str, int]], penalty: float = 1e-6) -> OrdinalModel:
    """Train on (text, grade) pairs; one grade alone gives every text that grade."""
    grades, place = np.unique([grade for _, grade in sample], return_inverse=True)
    steps, width = max(len(grades) - 1, 0), 2**BITS + 1
    if not steps:
        return OrdinalModel(grades.astype(float), np.zeros(width, np.float32), np.zeros(0))
    counted = [np.unique(text_features(text), return_counts=True) for text, _ in sample]
    # Shares of a text, scaled so that common features are near 1.
    rows = Rows([f for f, _ in counted], [100 * n / n.sum() for _, n in counted], width)
    reached = place[:, None] > np.arange(steps)

    def thresholds(at: np.ndarray) -> np.ndarray:
        return at[width] + np.append(0, np.cumsum(np.exp(at[width + 1 :])))

    def slope(at: np.ndarray) -> np.ndarray:
        # Each threshold is a yes-or-no question about the same sum.
        miss = _sigmoid(rows.times(at[:width])[:, None] - thresholds(at)) - reached
        weights = rows.summed(miss.sum(1)) / len(sample) + penalty * at[:width]
        by_step = -miss.mean(0)
        later = np.cumsum(by_step[::-1])[::-1]
        return np.concatenate([weights, later[:1], later[1:] * np.exp(at[width + 1 :])])

    found = descend(np.zeros(width + steps), slope, rate=0.05)
    return OrdinalModel(grades.astype(float), (100 * found[:width]).astype(np.float32), thresholds(found))


def score_quality(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``at_least``, the probabilities of reaching each higher grade.

    Null texts count as empty.  Input columns with those names are replaced.
    """
    docs = docs.drop("expected_grade", "at_least")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def tails(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for batch in texts:
            yield batch.map(lambda text: np.minimum.accumulate(own.tails(text).astype(float)))

    gaps = F.array(*[F.lit(float(g)) for g in np.diff(model.grades)]).cast("array<double>")
    lowest = F.lit(float(model.grades[0]) if len(model.grades) else None)
    gained = F.aggregate(F.zip_with("at_least", gaps, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
    return docs.withColumn("at_least", tails(F.coalesce("text", F.lit("")))).withColumn("expected_grade", lowest + gained)


def train_quality(docs: DataFrame, labels: DataFrame, size: int = 6_000) -> OrdinalModel:
    """Fit on at most ``size`` rated documents, none of them held out."""
    return fit(labelled_sample(docs, labels, "quality", size))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected quality grade, and whether it is more likely than not to reach the top grade."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    graded = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels))
    top = F.coalesce(F.try_element_at("at_least", F.lit(-1)), F.lit(1.0))
    return graded.select("doc_id", held_out().alias("held_out"), "expected_grade", "at_least", (top >= 0.5).alias("keep"))
