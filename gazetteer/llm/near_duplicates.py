"""Near-duplicate documents: a similarity join on word shingles with Bayesian pruning.

Texts with the same set of five-word shingles form one class of copies, and
only one of them goes on.  MinHash bands bring similar texts into buckets, and
all pairs within a bucket are compared.  A crowded bucket is dealt into tiles,
and each two tiles are compared as one block, so that no task holds more than
two tiles and no pair becomes a row.  Texts that share several buckets are
compared in the first of them only.

A pair's MinHash values are compared a few at a time.  As soon as the
posterior probability that the similarity reaches the threshold falls below a
tolerance, the pair is dropped.  The rest is verified on the real shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.words import mixed, shingle_ids, word_ids
from gazetteer.sources.tables import checkpoint_root, new_output_folder, read_table, write_once

HASHES = 120
BAND = 5  # MinHash values in a band
TILE = 512  # texts in a tile of a crowded bucket, on average
STEP = 12  # values compared before each look at the posterior
_FACTORS = (np.random.default_rng(7).integers(1, 2**32, HASHES, np.uint32) | np.uint32(1))[:, None]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least hash of the shingles under each hash function."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        least = np.minimum(least, (_FACTORS * low[at : at + 4096]).min(1))
    return least


def band_keys(signature: np.ndarray) -> list[int]:
    """One key for each band of MinHash values."""
    bands = signature.reshape(-1, BAND).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys.astype(np.int64).tolist()


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step, the fewest equal values with which a pair goes on.

    With a uniform prior, the similarity after m of n equal values follows a
    beta distribution; its upper tail is a binomial sum.
    """

    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return [next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, HASHES + 1, STEP)]


def likely_pairs(signatures: np.ndarray, tiles: np.ndarray, band: int, across: bool, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block, as two arrays of rows, that may be similar enough and share no bucket before ``band``.

    ``across`` two tiles, only texts of different tiles are paired.
    """
    one, other = np.nonzero(np.less.outer(tiles, tiles) if across else np.triu(np.ones((len(tiles),) * 2, bool), 1))
    for part in (slice(k * BAND, (k + 1) * BAND) for k in range(band)):
        new = (signatures[one, part] != signatures[other, part]).any(1)
        one, other = one[new], other[new]
        if not len(one):
            return one, other
    equal = np.zeros(len(one), int)
    for step, least in enumerate(needed):
        part = slice(step * STEP, (step + 1) * STEP)
        equal += (signatures[one, part] == signatures[other, part]).sum(1)
        on = equal >= least
        one, other, equal = one[on], other[on], equal[on]
    return one, other


def linked(sets: list[np.ndarray], one: np.ndarray, other: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each shingle set its number of links and the least set it is connected to.

    Of the pairs (one, other), sorted by ``one``, those are links whose Jaccard similarity reaches ``threshold``.
    """
    sizes, links, roots = np.array([len(s) for s in sets]), np.zeros(len(sets), np.int64), np.arange(len(sets))
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    coded, held = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(shingles), np.int32)
    firsts, starts = np.unique(one, return_index=True)
    for first, partners in zip(firsts, np.split(other, starts[1:])):
        held[coded[first]] = 1
        ends = np.cumsum(sizes[partners])
        shared = np.add.reduceat(held[np.concatenate([coded[k] for k in partners])], ends - sizes[partners])
        held[coded[first]] = 0
        partners = partners[shared >= threshold * (sizes[first] + sizes[partners] - shared)]
        if len(partners):
            links[first] += len(partners)
            links[partners] += 1
            met = np.unique(roots[np.append(partners, first)])
            roots[np.isin(roots, met)] = met[0]
    return links, roots


BLOCK = ["key", "low", "high", "band"]


def _blocks(members: DataFrame, *columns: str) -> DataFrame:
    """One row per block, with lists of its members' columns."""
    grouped = members.groupBy(*BLOCK).agg(F.collect_list(F.struct("tile", "content", *columns)).alias("members"))
    return grouped.select(*BLOCK, *[F.col(f"members.{c}").alias(c) for c in ("tile", "content", *columns)])


def _compared(block: dict, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    signatures = np.frombuffer(b"".join(block["signature"]), np.uint32).reshape(-1, HASHES)
    return likely_pairs(signatures, np.array(block["tile"]), block["band"], block["low"] < block["high"], needed)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return ({k: batch.column(k)[i].as_py() for k in batch.schema.names} for i in range(batch.num_rows))


def _likely(members: DataFrame, needed: list[int]) -> DataFrame:
    """The members of each block that are in a likely pair there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in _rows(batch):
                for k in np.unique(np.concatenate(_compared(block, needed))).tolist():
                    found.append((*(block[c] for c in BLOCK), block["tile"][k], block["content"][k]))
            kinds = [pa.int64(), *[pa.int32()] * 4, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 6, kinds)], [*BLOCK, "tile", "content"])

    return _blocks(members, "signature").mapInArrow(compare, "key long, low int, high int, band int, tile int, content binary")


def _verified(members: DataFrame, needed: list[int], threshold: float) -> DataFrame:
    """For each block and each text with links there: content, root (the text that stands for all it is connected to) and links."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in _rows(batch):
                links, roots = linked([np.frombuffer(s, np.uint64) for s in block["shingles"]], *_compared(block, needed), threshold)
                found += [(block["content"][k], block["content"][roots[k]], links[k]) for k in np.flatnonzero(links)]
            kinds = [pa.binary(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 3, kinds)], ["content", "root", "links"])

    return _blocks(members, "signature", "shingles").mapInArrow(check, "content binary, root binary, links long")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(shingle_ids(word_ids(text.as_py()))).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(sets, pa.binary())], ["content", "shingles"])


def components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (a, b) the least node it is connected to: node, root.

    Each round takes the least root among a node's neighbours and then that
    root's own root, so the rounds grow with the logarithm of a chain's length.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        further = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        moved = lower.join(further, "via").select("node", "old", F.least("via", "far").alias("root")).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("root < old").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 0.001) -> DataFrame:
    """One row per document: doc_id, class_id (the least doc_id of its class), links, copies, text_hash and first.

    Two texts are linked when the Jaccard similarity of their five-word
    shingles is at least ``threshold``; a class holds all that is connected.
    ``links`` counts the different texts that a document's text is linked to,
    ``copies`` the documents with the same shingles, itself included.
    ``first`` marks the one document of each class with the least doc_id.
    Texts without words are in no class but their own.  text_hash tells apart
    different texts that share a doc_id or have none; equal rows count as one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, signatures, keys = [], [], []
            for text in batch.column("text"):
                shingles = np.unique(shingle_ids(word_ids(text.as_py() or "")))
                signature = min_hashes(shingles)
                contents.append(mixed(np.array([mixed(shingles + np.uint64(k)).sum() for k in (1, 2)], np.uint64)).tobytes() if len(shingles) else None)
                signatures.append(signature.tobytes())
                keys.append(band_keys(signature) if len(shingles) else [])
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(contents, pa.binary()), pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "content", "signature", "keys"])

    signed = write_once(docs.mapInArrow(sign, "doc_id long, text_hash long, content binary, signature binary, keys array<long>"), new_output_folder(spark, "signatures"))
    members = signed.select("doc_id", "text_hash", "content").distinct()
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    texts = members.where("content is not null").groupBy("content").agg(F.min(rank).alias("rank"), F.count(F.lit(1)).alias("copies"))
    texts = write_once(texts, new_output_folder(spark, "distinct-texts"))
    # Of equal rows, any one will do.
    own = texts.select("content", "rank.doc_id", "rank.text_hash")
    same = lambda one, other: one.doc_id.eqNullSafe(other.doc_id) & (one.text_hash == other.text_hash)
    distinct = signed.join(own.drop("content"), same(signed, own), "left_semi").where("content is not null").dropDuplicates(["content"])
    distinct = write_once(distinct.select("content", "signature", "keys"), new_output_folder(spark, "distinct-signatures"))

    keyed = distinct.select("content", F.posexplode("keys").alias("band", "key"))
    crowds = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    tiled = keyed.join(crowds, "key").withColumn("tile", F.pmod(F.xxhash64("content"), "tiles").cast("int"))
    tiled = tiled.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.select("key", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"), "band", "tile", "content")

    needed, signatures = least_matches(threshold, tolerance), distinct.select("content", "signature")
    likely = write_once(_likely(tiled.join(signatures, "content"), needed), new_output_folder(spark, "likely-pairs"))
    wanted = own.join(likely.select("content"), "content", "left_semi")
    sets = docs.join(wanted, same(docs, wanted)).select("content", "text").dropDuplicates(["content"]).mapInArrow(_shingles, "content binary, shingles binary")
    sets = write_once(sets, new_output_folder(spark, "shingles"))
    links = write_once(_verified(likely.join(signatures, "content").join(sets, "content"), needed, threshold), new_output_folder(spark, "links"))

    counted = links.groupBy("content").agg(F.sum("links").alias("links"))
    roots = components(links.where("content != root").select(F.col("content").alias("a"), F.col("root").alias("b")))
    classed = texts.join(counted, "content", "left").join(roots.toDF("content", "root"), "content", "left").withColumn("root", F.coalesce("root", "content"))
    classed = classed.join(classed.groupBy("root").agg(F.min("rank").alias("head")), "root").select("content", "head", "links", "copies")
    alone = F.col("content").isNull()
    return members.join(classed, "content", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        "text_hash",
        (alone | (F.col("head") == rank)).alias("first"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
