"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram counts once per text and is scaled by its naive Bayes log-count
ratio, which says how much more often toxic texts hold it; a logistic
regression then weighs the scaled n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.linear import descend, gram_ids, held_out, labelled_sample
from gazetteer.sources.tables import read_table

SIZES = (3, 4, 5, 6)
BITS = 20


class ToxicityModel(NamedTuple):
    """A weight for each hashed n-gram, zero for unknown ones, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability that a text is toxic; every n-gram of the whole text counts."""
        ids = gram_ids(text, SIZES, BITS)
        ids = np.unique(ids[self.weights[ids] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[ids].sum() + self.bias, -30, 30))))


class Grams:
    """The distinct n-grams of many texts: place in a vocabulary, one text after another, each closed by the place of the bias."""

    def __init__(self, texts: list[np.ndarray]):
        self.places = np.concatenate(texts)
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each text's weights."""
        return np.add.reduceat(weights[self.places], self.starts)

    def counted(self, by_text: np.ndarray, width: int) -> np.ndarray:
        """The sum of ``by_text`` over the texts that hold each n-gram."""
        return np.bincount(self.places, np.repeat(by_text, self.sizes), width)


def fit(sample: list[tuple[str, int]], least: int = 4, sure: float = 5.0, penalty: float = 1e-4, steps: int = 100) -> ToxicityModel:
    """Train on (text, label) pairs with every n-gram that tells the labels apart.

    Such an n-gram occurs in ``least`` texts or more, and its shares among
    toxic and clean texts differ by ``sure`` standard errors: far more than
    chance brings about among a million n-grams.
    Without texts of both labels the model gives every text the share of toxic ones.
    """
    labels = np.array([int(label == 1) for _, label in sample], np.float32)
    weights = np.zeros(2**BITS, np.float32)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(weights, 30.0 * (2 * bool(labels.sum()) - 1))
    # Read twice, since the n-grams of all texts take far more memory than the chosen ones.
    grams = lambda text: np.unique(gram_ids(text, SIZES, BITS))
    toxic, clean = np.zeros(2**BITS), np.zeros(2**BITS)
    for text, label in sample:
        (toxic if label == 1 else clean)[grams(text)] += 1
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    share = (toxic + clean + 1) / (len(labels) + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    chosen = np.flatnonzero((toxic + clean >= least) & (np.abs(toxic / n_toxic - clean / n_clean) >= sure * error))
    # How much likelier toxic texts are to hold an n-gram; the last value is for the bias.
    ratio = np.append(np.log((toxic[chosen] + 1) / (n_toxic + 2)) - np.log((clean[chosen] + 1) / (n_clean + 2)), 1)
    place = np.full(2**BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    width, last = len(chosen) + 1, np.int32(len(chosen))
    texts = Grams([np.append(p[p >= 0], last) for p in (place[grams(text)] for text, _ in sample)])

    def slope(at: np.ndarray) -> np.ndarray:
        miss = 1 / (1 + np.exp(-np.clip(texts.sums(at * ratio), -30, 30))) - labels
        return texts.counted(miss, width) * ratio / len(labels) + penalty * np.append(at[:-1], 0)

    trained = descend(np.zeros(width), slope, rate=0.01, steps=steps) * ratio
    weights[chosen] = trained[:-1]
    return ToxicityModel(weights, float(trained[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null texts count as empty.  Input columns with those names are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for batch in texts:
            yield batch.map(own.score).astype(float)

    return docs.withColumn("score", score(F.coalesce("text", F.lit("")))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def train_toxicity(docs: DataFrame, labels: DataFrame, size: int = 10_000) -> ToxicityModel:
    """Fit on at most ``size`` labelled documents, none of them held out."""
    return fit(labelled_sample(docs, labels, "toxic", size))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; ``held_out`` marks those that the model cannot have seen."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
