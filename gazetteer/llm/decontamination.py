"""Benchmark decontamination by winnowing, in DataFrame functions only.

Every run of ``GRAM`` words is hashed, and in each sliding window of hashes
the least one is kept as a fingerprint.  Documents and benchmark items keep
the same fingerprint of any ``WINDOW`` words that they share, so a join of the
fingerprints meets every such stretch.  Each hit is then extended word by word
to both sides, which shows whether a whole window is shared.

Items of fewer than ``WINDOW`` words count as one window.  Their lengths are
few, so documents hash runs of just those lengths and meet them directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators.sizing import bounded_broadcast
from gazetteer.sources.tables import checkpoint_root, read_table

WINDOW = 13
GRAM = 5
AROUND = WINDOW - GRAM  # words to each side that can belong to the same window
# A fingerprint holds 32 bits of hash and, below them, its place in the text.
PLACES = 2**31
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters a to z and all letters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once a row, not once an element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _places(count: Column) -> Column:
    """0 to count - 1, or nothing."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def _shifted(one: Column, other: Column, by: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each element of ``one`` and the element of ``other`` that stands ``by`` places further."""
    count = F.greatest(F.size(other) - by, F.lit(0))
    return F.zip_with(F.slice(one, F.lit(1), count), F.slice(other, F.lit(by + 1), count), lambda a, b: join(a, b))


def _joined(values: Column, join: Callable[[Column, Column], Column], doublings: int) -> Column:
    """``join`` over each run of ``2**doublings + 1`` elements, from runs of half that length."""

    def double(runs: Column, length: int) -> Column:
        if length == 2**doublings:
            return _shifted(runs, values, length, join)
        return _let(_shifted(runs, runs, length, join), lambda longer: double(longer, 2 * length))

    return double(values, 1)


def _fingerprints(words: Column) -> Column:
    """Structs of hash, place, and the words before (nearest first), inside and after each kept gram."""
    grams = _joined(words, F.xxhash64, 2)
    marks = F.transform(grams, lambda hashed, at: F.shiftleft(F.shiftright(hashed, 32), 31) + at)

    def around(mark: Column) -> Column:
        at = F.pmod(mark, F.lit(PLACES)).cast("int")
        before = F.greatest(at - AROUND, F.lit(0))
        return F.struct(
            F.shiftright(mark, 31).alias("hash"),
            at.alias("place"),
            F.reverse(F.slice(words, before + 1, at - before)).alias("before"),
            F.slice(words, at + 1, GRAM).alias("inside"),
            F.slice(words, at + GRAM + 1, AROUND).alias("after"),
        )

    kept = F.array_distinct(_let(marks, lambda m: _joined(m, F.least, 3)))
    return F.transform(kept, around)


def _short(words: Column, length: int) -> Column:
    """Structs of hash and place for every run of ``length`` words."""
    return F.transform(
        _places(F.size(words) - length + 1),
        lambda at: F.struct(F.xxhash64(F.lit(length), F.slice(words, at + 1, length)).alias("hash"), at.alias("place")),
    )


def _same(one: Column, other: Column) -> Column:
    """How many elements agree before the first difference."""
    shorter = F.least(F.size(one), F.size(other))
    differs = F.zip_with(F.slice(one, 1, shorter), F.slice(other, 1, shorter), lambda a, b: a != b)
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(shorter).cast("int")


def contaminated_stretches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each stretch of a document that holds whole benchmark windows: doc_id, first, end (words), item_id."""
    hashes = lambda table, key: table.select(key, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    # The words are used many times over, so each text is split once and then held in the row.
    one_row = lambda table, key: table.select(F.inline(F.array(F.struct(key, "words"))))
    own, items = one_row(hashes(docs, "doc_id"), "doc_id"), one_row(hashes(benchmark, "item_id"), "item_id")
    checkpoint_root(docs.sparkSession)
    items = items.where(F.size("words") > 0).checkpoint()

    marks = items.where(F.size("words") >= WINDOW).select("item_id", F.inline(_fingerprints(F.col("words"))))
    marks = marks.select("hash", "item_id", *[F.col(c).alias(f"item_{c}") for c in ("before", "inside", "after")])
    met = own.select("doc_id", F.inline(_fingerprints(F.col("words")))).join(bounded_broadcast(marks), "hash")
    met = met.where(F.col("inside") == F.col("item_inside"))
    met = met.withColumn("left", _same(F.col("before"), F.col("item_before"))).withColumn("right", _same(F.col("after"), F.col("item_after")))
    found = met.where(F.col("left") + F.col("right") + GRAM >= WINDOW).select(
        "doc_id", (F.col("place") - F.col("left")).alias("first"), (F.col("place") + GRAM + F.col("right")).alias("end"), "item_id"
    )
    lengths = [r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()]
    if lengths:
        short = items.where(F.size("words") < WINDOW).select("item_id", F.size("words").alias("length"), F.xxhash64(F.size("words"), "words").alias("hash"))
        runs = F.flatten(F.array(*[_short(F.col("words"), n) for n in sorted(lengths)]))
        hits = own.select("doc_id", F.inline(runs)).join(bounded_broadcast(short), "hash")
        found = found.union(hits.select("doc_id", F.col("place").alias("first"), F.col("place") + F.col("length"), "item_id"))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside shared windows, the items concerned, the verdict and text_hash.

    A document is contaminated when at least a twentieth of its words, and at
    least one, lie in a window of a benchmark item.  Null texts have no words.
    text_hash tells apart different texts that share a doc_id or have none.
    """
    # Within a struct, nulls are equal.
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    found = contaminated_stretches(docs, benchmark)
    stretches = found.groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "end")).alias("stretches"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    hit = F.array_distinct(F.flatten(F.transform("stretches", lambda s: F.sequence(s["first"], s["end"] - 1))))
    hits = stretches.select("doc_id", F.size(hit).cast("long").alias("n_hit"), "items")
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words")).join(hits, "doc_id", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.select(
        "doc_id.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        "doc_id.text_hash",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats benchmark items."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
