"""Small pieces for linear text models: hashed character n-grams and a sparse full-batch trainer."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def gram_ids(text: str, sizes: Sequence[int], bits: int) -> np.ndarray:
    """Hashed ids below ``2**bits`` of all character n-grams of the lower-cased text, repeats included."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    rolling, found = letters.copy(), []
    for n in range(1, max(sizes) + 1):
        if n > 1:
            rolling = rolling[:-1] * np.uint32(0x01000193) + letters[n - 1 :]
        if n in sizes:
            found.append((rolling + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
        if not len(rolling):
            break
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> list[tuple[str, int]]:
    """At most ``size`` labelled texts outside the held-out fifth, chosen by a hash of their id."""
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & ~held_out())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return [(r["text"], r["label"]) for r in texts.join(F.broadcast(chosen), "doc_id").select("text", "label").collect()]


def descend(
    start: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray], rate: float = 0.05, steps: int = 200
) -> np.ndarray:
    """Minimise by Adam steps over the whole sample."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at


class Rows:
    """Sparse rows of feature values."""

    def __init__(self, features: Sequence[np.ndarray], values: Sequence[np.ndarray], width: int):
        self.row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        self.column = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.value = np.concatenate([*values, np.zeros(0)])
        self.shape = len(features), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def summed(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * by_row[self.row], self.shape[1])
