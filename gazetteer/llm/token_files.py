"""Token files: ids in document order, stored as byte planes that compress well.

A file row (a chunk) holds whole documents.  Its ids are cut into blocks of
``BLOCK`` ids; each block is transposed into four planes (all lowest bytes,
all second bytes, ...) and every plane is compressed on its own.  ``index``
gives the end of each compressed plane in ``planes``, block by block, so one
block can be read without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.llm.tokens import encoder, tokenizer_path
from gazetteer.sources.tables import new_output_folder, read_table

BLOCK = 65_536
CHUNK = "shard int, chunk long, first long, n_ids long, doc_ids array<long>, lengths array<long>, index array<long>, planes binary"


def to_planes(ids: bytes, block: int = BLOCK) -> tuple[list[int], bytes]:
    """Index and compressed byte planes of little-endian 32-bit ids."""
    cells = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    pack = zstandard.ZstdCompressor(level=1).compress
    planes = [pack(cells[at : at + block, k].tobytes()) for at in range(0, len(cells), block) for k in range(4)]
    return np.cumsum([len(p) for p in planes], dtype=np.int64).tolist(), b"".join(planes)


def from_planes(n_ids: int, index: list[int], planes: bytes, block: int = BLOCK) -> bytes:
    """The ids that ``to_planes`` stored."""
    cells = np.empty((n_ids, 4), np.uint8)
    unpack, began = zstandard.ZstdDecompressor().decompress, 0
    for i, ended in enumerate(index):
        at, k = i // 4 * block, i % 4
        cells[at : at + block, k] = np.frombuffer(unpack(planes[began:ended]), np.uint8)
        began = ended
    return cells.tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path`` in ascending doc_id order.

    ``end_id`` closes every document; a null text counts as empty, so it
    leaves just that id.  Rows without a doc_id come first; repeated doc_ids
    stay separate documents.  Other columns are ignored.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), int(end_id).to_bytes(4, "little")
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            index, planes = to_planes(b"".join(texts))
            values = (shard, chunk, first, size, doc_ids, [len(t) // 4 for t in texts], index, planes)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary())
            names = ("shard", "chunk", "first", "n_ids", "doc_ids", "lengths", "index", "planes")
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(words.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= BLOCK:
                    yield row()
                    chunk, first, doc_ids, texts, size = chunk + 1, first + size, [], [], 0
        if texts:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it) and ids (binary)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.slice(0).to_pylist():
                ids, ends = from_planes(row["n_ids"], row["index"], row["planes"]), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["shard", "doc_id", "place", "ids"],
                )

    stored = spark.read.schema(CHUNK).parquet(path)
    # One row per shard: as many as the write had tasks.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (
        stored.mapInArrow(documents, "shard int, doc_id long, place long, ids binary")
        .join(F.broadcast(before), "shard")
        .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")
    )


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's stored ids."""
    path = new_output_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
