"""Ranked lexical search of a table of queries in a corpus, as products of dense matrices.

A block of queries has a small vocabulary.  Each document is reduced to its
counts of those terms; the corpus-wide statistics come from these counts.
Then tiles of query weights are multiplied with tiles of document impacts.
All values are whole numbers, and a tile of the vocabulary is cut where the
sum of a query could pass 2**53, so that every product of doubles is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazetteer.sources.tables import new_output_folder, read_table, write_once

QUERIES, LETTERS = 256, 2**18  # queries answered by one pass, and bytes of their texts
DOCUMENTS = 1_024  # documents in a tile
TERMS = 2_048  # terms in a tile
SCALE = 1_000_000  # impacts are whole numbers below this
EXACT = 2**53 // SCALE
# ASCII letters and digits stay, capitals become small, and all other ASCII characters end a term.
SPELLED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of everything beyond ASCII."""
    return text.translate(SPELLED).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, the number of all terms, and the vocabulary's terms in each document with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py() or b"")
                found = {known[w]: n for w, n in Counter(words).items() if w in known}
                lengths.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def weight_tiles(queries: list[Counter], weights: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tiles of terms and their weights in each query, no query's weights in a tile adding up to more than ``EXACT``."""
    holders: dict[int, list[tuple[int, int]]] = {}
    for q, terms in enumerate(queries):
        for term, times in terms.items():
            if term in weights:
                holders.setdefault(term, []).append((q, times * weights[term]))
    tiles, terms, columns, sums = [], [], [], np.zeros(len(queries), np.int64)

    def close() -> None:
        if terms:
            tiles.append((np.array(terms), np.array(columns, float).T))
            terms.clear()
            columns.clear()
            sums[:] = 0

    for term, of in sorted(holders.items()):
        left = np.zeros(len(queries), np.int64)
        left[[q for q, _ in of]] = [w for _, w in of]
        while left.any():  # a term that one tile can't hold goes on in the next
            part = np.minimum(left, EXACT)
            if len(terms) == TERMS or (sums + part > EXACT).any():
                close()
            terms.append(term)
            columns.append(part)
            sums += part
            left -= part
    close()
    return tiles


def best(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows of each query from rows of query, score, whether an id is lacking, and id; equal scores by ascending id."""
    found = found[np.lexsort((found[:, 3], found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < top]


def _ranked(counted: DataFrame, tiles: list[tuple[np.ndarray, np.ndarray]], n_queries: int, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Each task's best documents for every query: query, score, doc_id."""
    shared = counted.sparkSession.sparkContext.broadcast(tiles)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, least = np.zeros((0, 4), np.int64), np.ones(n_queries, np.int64)
        for piece in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, b.num_rows, DOCUMENTS)):
            terms, counts = piece.column("terms"), piece.column("counts").flatten().to_numpy()
            doc = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
            norm = 75 + 25 * piece.column("length").to_numpy() * n_docs // n_terms
            impact = 1000 * SCALE * counts // (1000 * counts + 12 * norm[doc])
            terms, scores = terms.flatten().to_numpy(), np.zeros((n_queries, len(norm)), np.int64)
            for own, weights in shared.value:
                place = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                here = own[place] == terms
                impacts = np.zeros((len(own), len(norm)))
                impacts[place[here], doc[here]] = impact[here]
                scores += (weights @ impacts).astype(np.int64)
            query, at = np.nonzero(scores >= least[:, None])
            ids = piece.column("doc_id")
            lacking, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            kept = best(np.concatenate([kept, np.stack([query, scores[query, at], lacking[at], ids[at]], 1)]), top)
            full = np.flatnonzero(np.bincount(kept[:, 0], minlength=n_queries) == top)
            last = np.searchsorted(kept[:, 0], full, side="right") - 1
            least[full] = kept[last, 1]  # equal scores go on, as their ids decide
        ids = pa.array(kept[:, 3], pa.int64(), mask=kept[:, 2] == 1)
        yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0], pa.int64()), pa.array(kept[:, 1], pa.int64()), ids], ["query", "score", "doc_id"])

    return counted.mapInArrow(rank, "query long, score long, doc_id long")


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries (item_id, text) in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for row in queries.select("item_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).toLocalIterator():
        if block and (len(block) == QUERIES or size + len(row["text"]) > LETTERS):
            yield block
            block, size = [], 0
        block.append((row["item_id"], bytes(row["text"])))
        size += len(row["text"])
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each query: item_id, rank, doc_id and score.

    ``queries`` has item_id and text, ``docs`` doc_id and text.  A document
    scores for each of a query's terms, repeats included: more for rare terms,
    for frequent use and in short documents.  Only scores above 0 count; equal
    scores rank by doc_id, rows without one last.  Null and empty texts have
    no terms and neither find nor are found.  Repeated rows rank separately.

    Queries are read in blocks; each takes a pass over the documents.
    """
    spark, answers = docs.sparkSession, None
    kind = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", queries.schema["item_id"].dataType)])
    for block in query_blocks(queries):
        vocabulary: dict[bytes, int] = {}
        own = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in terms_of(text)) for _, text in block]
        counted = write_once(count_terms(docs, vocabulary), new_output_folder(spark, "term-counts"))
        n_docs, n_terms = counted.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()  # a row for each term of the block
        weights = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in holding}
        found = _ranked(counted, weight_tiles(own, weights), len(block), n_docs, n_terms or 1, top)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], kind)
        found = found.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        answers = answers.union(found) if answers else found
    if answers is None:
        answers = queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return answers


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
