"""Near-duplicate embeddings: all pairs of a label, compared in tiles with the leading dimensions first.

Vectors are turned so that their first dimensions carry most of what any two
can have in common (the principal axes of all vectors).  Products of tiles are
added up a few dimensions at a time.  What the remaining dimensions can still
add is bounded by the lengths of both remainders, so most pairs stop early;
the pairs left at the end are checked on the vectors as they came.

Equal vectors are compared once.  A large label is dealt into blocks, and
each two blocks are one task's work, which returns a row for each linked
vector and never one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.near_duplicates import components
from gazetteer.operators.sizing import bounded_broadcast
from gazetteer.sources.tables import new_output_folder, read_table, write_once

BLOCK = 2**21  # bytes of vectors in a block
TILE = 1_024  # vectors in a tile
STEPS = (8, 16, 32, 64, 128, 256, 512)  # dimensions after which pairs may stop
SLACK = 1e-9  # more than rounding can add up to


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, by their largest component first, so that no square is lost."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The principal axes of all ``vectors`` (binary, of ``size`` doubles), the strongest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            units = _units(np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, size))
            total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = cells.orderBy("cell").toArrow().column("value").to_numpy()  # size x size values
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def close_pairs(one: np.ndarray, other: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose product may reach ``threshold``; none that does is left out."""
    row, column = np.arange(len(one)), np.arange(len(other))
    partial, done, size = np.zeros((len(one), len(other))), 0, one.shape[1]
    for step in [*(s for s in STEPS if s < size), size]:
        partial = partial + one[row, done:step] @ other[column, done:step].T
        rest = [np.sqrt((t[k, step:] ** 2).sum(1)) for t, k in ((one, row), (other, column))]
        may = partial + np.outer(*rest) >= threshold - SLACK
        if not may.any():
            return row[:0], column[:0]
        left, right = may.any(1), may.any(0)
        row, column, partial, may, done = row[left], column[right], partial[left][:, right], may[left][:, right], step
    a, b = np.nonzero(may)
    return row[a], column[b]


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows that the pairs connect the least root among them."""
    while (roots[a] != roots[b]).any():
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _compared(vectors: np.ndarray, copies: np.ndarray, second: np.ndarray, axes: np.ndarray | None, threshold: float, within: bool, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of two blocks, the number of vectors it is linked to and its least connected row."""
    units = _units(vectors)
    turned = units if axes is None else units @ axes
    links, roots = np.zeros(len(units), np.int64), np.arange(len(units))
    split = int((~second).sum())
    for a in range(0, len(units) if within else split, tile):
        for b in range(a if within else split, len(units), tile):
            ends = a + tile if within else min(a + tile, split), b + tile
            i, j = close_pairs(turned[a : ends[0]], turned[b : ends[1]], threshold)
            i, j = i + a, j + b
            i, j = (i[i < j], j[i < j]) if a == b else (i, j)
            for at in range(0, len(i), 2**16):
                p, q = i[at : at + 2**16], j[at : at + 2**16]
                linked = (units[p] * units[q]).sum(1) >= threshold
                p, q = p[linked], q[linked]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                join_roots(roots, p, q)
    return links, roots


def link_vectors(rows: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``rows`` has vec_id, embedding and label.  Vectors of the same label and
    length are linked when their cosine is ``threshold`` or more.  ``n_links``
    counts the other rows a vector is linked to, its own copies included;
    ``component_id`` is the least vec_id that links lead to, and the row that
    has it is ``kept``.  Rows without a label, and vectors that are null, empty,
    zero or not finite throughout, are linked to nothing.  A repeated vec_id
    stays in separate rows; one without a vec_id never names a component.
    """
    spark = rows.sparkSession
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = write_once(distinct.withColumn("node", F.monotonically_increasing_id()), new_output_folder(spark, "distinct-vectors"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.asarray(v.values).tobytes() for v in batch.column("embedding")]
            yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary()), *batch.columns[1:]], ["vector", *batch.schema.names[1:]])

    label = dict(rows.dtypes)["label"]
    vectors = distinct.select("embedding", "node", "copies", "label", F.size("embedding").alias("size"))
    vectors = write_once(vectors.mapInArrow(packed, f"vector binary, node long, copies long, label {label}, size int"), new_output_folder(spark, "vectors"))
    # Any axes give right results; those of the most common length save most work.
    common = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    usual = common["size"] if common else 0
    axes = spark.sparkContext.broadcast(principal_axes(vectors.where(F.col("size") == usual).select("vector"), usual) if common else None)

    blocks = vectors.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) * F.col("size") * 8 / BLOCK).cast("int").alias("blocks"))
    dealt = vectors.join(bounded_broadcast(blocks), ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    member = F.struct((F.col("block") > F.col("low")).alias("second"), "node", "copies", "vector")
    tasks = dealt.groupBy("label", "size", "low", "high").agg(F.sort_array(F.collect_list(member)).alias("members")).select("size", (F.col("low") == F.col("high")).alias("within"), "members")

    tile = TILE

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            size, within = row.column("size")[0].as_py(), row.column("within")[0].as_py()
            second, node, copies, vector = row.column("members").flatten().flatten()
            matrix = np.frombuffer(b"".join(vector.to_pylist())).reshape(-1, size)
            node, copies, second = node.to_numpy(), copies.to_numpy(), second.to_numpy(zero_copy_only=False)
            links, roots = _compared(matrix, copies, second, axes.value if size == usual else None, threshold, within, tile)
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(node[roots[at]]), pa.array(links[at])], ["node", "root", "links"])

    links = write_once(tasks.mapInArrow(compare, "node long, root long, links long"), new_output_folder(spark, "vector-links"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(links.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.join(counted, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = known.groupBy("root").agg(F.min("first").alias("head"))
    known = known.join(heads, "root").select("label", "embedding", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = rows.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", F.col("head").alias("component_id")).union(alone)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates under the same label."""
    return link_vectors(read_table(spark, folder, "embeddings"))
