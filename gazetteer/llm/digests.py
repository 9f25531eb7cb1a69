"""Quartile bucket digests: short fingerprints of texts whose likeness can be measured.

Hashed byte triplets are counted in buckets.  Two bits a bucket say in which
quarter of all buckets its count lies; a byte holds the length on a
logarithmic scale.  Two digests are compared by how far their buckets and
lengths lie apart, which is bounded, so likeness lies between 0 and 1.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.sources.tables import read_table

BUCKETS = 256
# Unrelated texts differ by this share of the largest possible difference, or more.
UNRELATED = 0.42


def digest(data: bytes) -> str:
    """The fingerprint of some bytes, as hexadecimal text; equal bytes have equal fingerprints."""
    cells = np.frombuffer(data, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    # Triplets from five neighbouring bytes, each with the first of them.
    for salt, (second, third) in enumerate(((1, 2), (1, 3), (2, 4)), 1):
        n = len(cells) - third
        if n > 0:
            mixed = cells[:n] + (cells[second : second + n] << np.uint32(8)) + (cells[third:] << np.uint32(16))
            mixed = (mixed + np.uint32(salt << 24)) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    quarter = np.searchsorted(ordered[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]], counts, side="left")
    packed = (quarter.reshape(-1, 4) << np.array([6, 4, 2, 0])).sum(1).astype(np.uint8)
    length = min(255, round(12 * np.log2(len(data) + 1)))
    return bytes([length]).hex() + packed.tobytes().hex()


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 (unrelated) to 1 (equal)."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    shifts = np.array([[6], [4], [2], [0]], np.uint8)
    apart = np.abs((a[1:] >> shifts & 3).astype(int) - (b[1:] >> shifts & 3))
    difference = apart.sum() / (3 * BUCKETS) + abs(int(a[0]) - int(b[0])) / 255 / 4
    return float(max(0.0, 1 - difference / UNRELATED))


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Give each document the next one's text in descending ``doc_id`` order; the first follows the last.

    The ids are cut into ranges.  Each range also gets the highest document
    below it, so no task needs another's rows and each text moves once.
    Returns doc_id, text, next_text; null texts count as empty.  Rows without
    a doc_id come last, and rows that share one follow each other by text.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("order")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), order, order.cast("double").alias("_at"))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("_at", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    ranges = Bucketizer(splits=[-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf], inputCol="_at", outputCol="p")
    rows = ranges.transform(rows).drop("_at")
    # One row for each range: its highest id is also the next document of the range above.
    heads = sorted(tuple(r) for r in rows.groupBy("p").agg(F.max("order")).collect())
    above = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    lent = rows.join(F.broadcast(spark.createDataFrame(above, "order long, to double")), "order", "left")
    copies = F.array_compact(F.array(F.struct("p", F.lit(False).alias("lent")), F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("p"), F.lit(True).alias("lent")))))
    dealt = lent.select("doc_id", "text", "order", F.inline(copies)).select("p", "lent", "doc_id", "text", "order")
    # What is lent stands last in its range: it lies below all others, or closes the circle.
    ordered = dealt.repartitionByRange(parts, "p").sortWithinPartitions("p", "lent", F.desc("order"), "text").drop("order")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for p, lent, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0] == p:
                    out.append((*held[1:], text))
                held = None if lent else (p, doc_id, text)
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["doc_id", "text", "next_text"])

    return ordered.mapInArrow(follow, "doc_id long, text string, next_text string")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many letters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        known: tuple[str, str] = ("", digest(b""))
        for batch in batches:
            out = []
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                changed = edited(text, following).encode()
                own = known[1] if text == known[0] else digest(text.encode())
                known = following, digest(following.encode())
                other = digest(changed)
                out.append((doc_id, len(text), hashlib.sha256(changed).hexdigest(), own, other, likeness(own, other), likeness(own, known[1])))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 7, kinds)], names)

    return with_next(docs).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and measure its likeness to an edited copy and to its neighbour."""
    return compare_with_next(read_table(spark, folder, "documents"))
