"""Best-two-fit packing of documents into training sequences of a fixed length.

A sequence is filled greedily with the longest piece that still fits.  Then
its shortest piece is given back, and two unpacked pieces that fill the wider
gap more tightly take its place.

Only lengths matter for that, and there are at most ``capacity`` of them.  So
the plan is made from the count of pieces per length: one entry says how many
sequences are filled alike.  The plan's size depends on the capacity, not on
the number of documents, and every task places its own pieces by it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazetteer.llm.tokens import encoder, tokenizer_path
from gazetteer.sources.tables import checkpoint_root, read_table

CAPACITY = 4096


def _largest_below(left: np.ndarray) -> np.ndarray:
    """For each gap, the longest length that is still there and fits (0: none)."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _fill(left: np.ndarray, capacity: int) -> Counter:
    """The pieces of the next sequence, by length."""
    fits, taken, gap = _largest_below(left), Counter(), capacity
    while length := int(fits[gap]):
        while length and taken[length] >= left[length]:
            length = int(fits[length - 1])
        if not length:
            break
        n = min(gap // length, int(left[length]) - taken[length])
        taken[length] += n
        gap -= n * length
    smallest = min(taken)
    room = gap + smallest
    rest = left.copy()
    for length, n in taken.items():
        rest[length] -= n
    fits = _largest_below(rest)
    first = np.flatnonzero(rest[: room + 1])
    if gap and len(first):
        second = fits[np.minimum(room - first, first)]
        second = np.where((second == first) & (rest[first] < 2), fits[np.maximum(first - 1, 0)], second)
        both = np.where(second > 0, first + second, 0)
        if both.max() > smallest:
            best = int(both.argmax())
            taken[smallest] -= 1
            taken[int(first[best])] += 1
            taken[int(second[best])] += 1
    return +taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, pieces a sequence, offset, first sequence, sequences)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    placed, plan, sequence = np.zeros_like(left), [], 0
    while left.any():
        taken, offset = _fill(left, capacity), 0
        times = min(int(left[length]) // n for length, n in taken.items())
        for length, n in sorted(taken.items(), reverse=True):
            plan.append((length, int(placed[length]), n, offset, sequence, times))
            placed[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``capacity``.

    Sequences have no gaps between pieces.  A column of the input that is
    named like an added one is replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset", "_task", "_nth")
    fields = pieces.schema.fields

    checkpoint_root(spark)
    pieces = pieces.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_nth")).checkpoint()
    by_task = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_task")) - F.col("n")
    starts = by_task.select("_task", "length", before.alias("_before"))
    counts = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most a row for each length
    plan = np.array(sorted(plan_sequences({r["length"]: r["n"] for r in counts}, capacity)) or np.zeros((0, 6)), np.int64)
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, n, offset, sequence, _ = shared.value.T
        # Ranks of one length are below 2^50, so length and rank make one sorted key.
        keys = (length << 50) + first
        for batch in batches:
            own = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            row = np.searchsorted(keys, (own << 50) + rank, side="right") - 1
            nth = rank - first[row]
            added = [pa.array(sequence[row] + nth // n[row]), pa.array(offset[row] + nth % n[row] * own)]
            kept = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*kept, *added], [*[f.name for f in fields], "sequence_id", "offset"])

    nth = F.row_number().over(Window.partitionBy("_task", "length").orderBy("_nth"))
    ranked = pieces.withColumn("_nth", nth).join(starts, ["_task", "length"]).withColumn("_rank", F.col("_nth") - 1 + F.col("_before"))
    placed = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.select(*[f.name for f in fields], "_rank").mapInArrow(place, placed)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The documents' ids, each closed by ``end_id``: doc_id, piece, start, length and ids (binary).

    Only documents of more than ``capacity`` ids are cut; their last piece may
    be shorter.  A null text counts as empty and leaves just the closing id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                rows += [(doc_id, i, at // 4, ids[at : at + 4 * capacity]) for i, at in enumerate(range(0, len(ids), 4 * capacity))]
            doc_ids, numbers, starts, ids = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    pieces = rows.mapInArrow(cut, "doc_id long, piece int, start long, ids binary")
    return pieces.withColumn("length", (F.length("ids") / 4).cast("long"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
