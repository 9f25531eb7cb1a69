"""Merkle manifests of datasets: a root digest for all rows, and a proof for each of them.

Rows are the leaves of a tree of hashes, one tree for each value of a column,
and the roots of these trees are the leaves of a last one.  Whoever holds the
root can check a single row by its proof, which is the digests that stood
beside the row's branch on every level.

Trees are hashed in groups of neighbouring nodes, a few levels at a time, and
each node keeps the segment of its proof that leads to the top of its group.
Then pointers jump: every self-join of the nodes doubles the distance that
the segments reach, until each leaf's proof ends at its root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.operators.sizing import bounded_broadcast
from gazetteer.sources.tables import new_output_folder, read_table, write_once

LEVELS = 6  # levels hashed at once; a group has 2**LEVELS nodes
MOST = 50_000  # upper nodes that are sent to all tasks
# A proof has a step for each level: a side and, but for an only node, the digest that stands there.
LEFT, RIGHT, ONLY = b"L", b"R", b"-"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row, as hexadecimal text: '-' for a null, else the length in bytes, ':' and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def parent(*digests: bytes) -> bytes:
    """The digest of a node from those of its children."""
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def climb(nodes: list[bytes], levels: int) -> tuple[bytes, list[bytes]]:
    """The digest above a group of nodes and each node's proof up to there."""
    proofs, width = [[] for _ in nodes], 1
    for _ in range(levels):
        for k, proof in enumerate(proofs):
            beside = k // width ^ 1
            proof.append(ONLY if beside >= len(nodes) else (LEFT if beside < k // width else RIGHT) + nodes[beside])
        nodes, width = [parent(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)], 2 * width
    return nodes[0], [b"".join(p) for p in proofs]


def steps(proof: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The side and digest of each level of a proof."""
    at = 0
    while at < len(proof):
        side = proof[at : at + 1]
        size = 0 if side == ONLY else 32
        yield side, proof[at + 1 : at + 1 + size]
        at += 1 + size


def fold(leaf: bytes, proof: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    for side, beside in steps(proof):
        leaf = parent(beside, leaf) if side == LEFT else parent(leaf, beside) if side == RIGHT else parent(leaf)
    return leaf


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``position`` in its tree: 0, 1, ... in the order of ``key``, whatever task holds it."""
    ordered = leaves.orderBy("tree", "key").select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("nth"))
    ordered = write_once(ordered, new_output_folder(leaves.sparkSession, "ordered-leaves"))
    parts = ordered.groupBy("tree", "task").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("task")) - F.col("n")
    parts = parts.select("tree", "task", (before - F.col("first")).alias("shift"))
    return ordered.join(bounded_broadcast(parts), ["tree", "task"]).withColumn("position", F.col("nth") + F.col("shift")).drop("task", "nth", "shift")


def _proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For ``leaves`` (tree, position, digest): every leaf's proof (tree, position, proof), and every tree's root (tree, digest)."""
    levels = LEVELS

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            found = [climb([n["digest"] for n in nodes], min(levels, (size - 1).bit_length())) for nodes, size in zip(batch.column("nodes").to_pylist(), sizes)]
            tops, proofs = pa.array([top for top, _ in found], pa.binary()), pa.array([own for _, own in found], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("position"), tops, proofs], ["tree", "position", "digest", "proofs"])

    spark, nodes, layers, level = leaves.sparkSession, leaves.select("tree", "position", "digest"), None, 0
    while level == 0 or not nodes.where("position > 0").isEmpty():
        sizes = bounded_broadcast(nodes.groupBy("tree").agg((F.max("position") + 1).alias("size")))
        groups = nodes.groupBy("tree", F.shiftright("position", levels).alias("position")).agg(F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("nodes"))
        tops = groups.join(sizes, "tree").mapInArrow(hashed, "tree string, position long, digest binary, proofs array<binary>")
        tops = write_once(tops, new_output_folder(spark, "hashed-nodes"))
        layer = tops.select("tree", F.col("position").alias("up"), F.posexplode("proofs").alias("k", "proof"))
        layer = layer.select(F.lit(level).alias("layer"), "tree", (F.shiftleft("up", levels) + F.col("k")).alias("position"), "proof")
        layers = layers.union(layer) if level else layer
        nodes, level = tops.select("tree", "position", "digest"), level + 1
    reach = 1
    while reach < level:
        above = layers.where(F.col("layer") % (2 * reach) == reach).select(
            "tree", (F.col("layer") - reach).alias("layer"), F.col("position").alias("up"), F.col("proof").alias("further")
        )
        lower = layers.where(F.col("layer") % (2 * reach) == 0).withColumn("up", F.shiftright("position", levels * reach))
        joined = lower.join(bounded_broadcast(above, MOST), ["tree", "layer", "up"], "left")
        layers = joined.select("layer", "tree", "position", F.concat("proof", F.coalesce("further", F.lit(b""))).alias("proof"))
        reach *= 2
    return layers.select("tree", "position", "proof"), nodes.select("tree", "digest")


def manifest(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` (hexadecimal text) and ``proof`` (binary, see :func:`steps`) to rows that have a ``leaf``.

    Rows with the same value of the column ``tree`` make one tree, in
    ascending ``order``; nulls count as a value of their own and come first,
    and rows with equal ``order`` go by their leaf.  The trees' roots make the
    last tree, ordered bytewise.  Columns of the input that are named like an
    added one are replaced.  Without rows there is no root and no result.
    """
    rows = rows.drop("subroot", "root", "proof")
    key = F.struct(F.col(order).isNotNull().alias("known"), F.col(order).alias("order"), "leaf")
    # A prefix tells a null from an empty text and sorts before all others.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), key.alias("key"), F.unhex("leaf").alias("digest"), F.struct("*").alias("row"))
    # Written first, as sorting reads its input twice.
    leaves = _numbered(write_once(leaves, new_output_folder(rows.sparkSession, "leaves")))
    lower, subroots = _proofs(leaves)
    upper = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    further, root = _proofs(upper)
    trees = upper.join(further, ["tree", "position"]).join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("key").alias("tree"), F.lower(F.hex("digest")).alias("subroot"), F.lower(F.hex("root")).alias("root"), F.col("proof").alias("further")
    )
    proven = leaves.select("tree", "position", "row").join(lower, ["tree", "position"]).join(bounded_broadcast(trees, MOST), "tree")
    return proven.select("row.*", "subroot", "root", F.concat("proof", "further").alias("proof"))


def checked(proven: DataFrame, leaf: str) -> DataFrame:
    """Add ``proof_sha256``, the hash of all digests of a proof, and ``folded_root``, where it leads from the column ``leaf``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proofs = batch.column("proof").to_pylist()
            hashes = [parent(*(d for _, d in steps(p))).hex() for p in proofs]
            roots = [fold(bytes.fromhex(d), p).hex() for d, p in zip(batch.column(leaf).to_pylist(), proofs)]
            kept = [(c, n) for c, n in zip(batch.columns, batch.schema.names) if n != "proof"]
            columns, names = zip(*kept, (pa.array(hashes, pa.string()), "proof_sha256"), (pa.array(roots, pa.string()), "folded_root"))
            yield pa.RecordBatch.from_arrays(list(columns), list(names))

    schema = proven.drop("proof").withColumns({"proof_sha256": F.lit(""), "folded_root": F.lit("")}).schema
    return proven.mapInArrow(check, schema)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest of all documents, and whether the document still agrees with it.

    To show that proofs notice changes, a seventh of the documents is checked
    with a length that is off by one.
    """
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    digest = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    leaf = digest(F.col("n_chars"))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("seen"))
    proven = manifest(rows, "lang", "doc_id").withColumn("seen", F.coalesce("seen", "leaf"))
    return checked(proven, "seen").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
