"""A stored index from trigrams to address objects that follows the registry.

The index lies in a folder.  Each refresh compares the registry's names with
those that the index holds and writes the new and renamed objects' trigrams as
a segment of their own.  ``objects`` says for each object which segment counts,
so what earlier segments hold of it is ignored when the index is read.  It is
written last: a refresh that stops half-way leaves the index as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.sources.storage import exists
from gazetteer.sources.tables import checkpoint_root

OBJECTS = "aoguid string, name_hash long, number int, segment string"
BUCKETS = 64
MOST_SEGMENTS = 30


def trigrams(text: Column) -> Column:
    """The different trigrams of a text's words in lower case, two spaces before and one after each word."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    groups = F.transform(padded, lambda w: F.transform(F.sequence(F.lit(1), F.char_length(w) - 2), lambda at: w.substr(at, F.lit(3))))
    return F.array_distinct(F.flatten(groups))


def _bucket(trigram: Column) -> Column:
    return F.pmod(F.xxhash64(trigram), F.lit(BUCKETS)).cast("int")


def is_started(spark: SparkSession, path: str) -> bool:
    """Whether an index has been written at ``path``."""
    return exists(spark, f"{path}/objects")


def _objects(spark: SparkSession, path: str) -> DataFrame:
    """For each indexed object the segment that holds its trigrams; a null segment says that it is gone."""
    if not is_started(spark, path):
        return spark.createDataFrame([], OBJECTS)
    written = spark.read.schema(OBJECTS).parquet(f"{path}/objects")
    return written.groupBy("aoguid").agg(F.max_by(F.struct("name_hash", "number", "segment"), "number").alias("o")).select("aoguid", "o.*")


def refresh_index(addresses: DataFrame, path: str) -> int:
    """Bring the index at ``path`` in step with ``addresses`` and return how many objects changed.

    Only objects that are new, renamed or gone are written.  After
    ``MOST_SEGMENTS`` refreshes all objects are written once more, so that
    reading does not slow down.
    """
    spark = addresses.sparkSession
    checkpoint_root(spark)
    held = _objects(spark, path)
    segments, last = held.agg(F.count_distinct("segment"), F.coalesce(F.max("number"), F.lit(0))).first()
    names = addresses.select("aoguid", "formalname", F.xxhash64(F.lower("formalname")).alias("_now"))
    both = names.join(held.where("segment is not null").select("aoguid", F.col("name_hash").alias("_held")), "aoguid", "full")
    changed = both if segments > MOST_SEGMENTS else both.where(~F.col("_now").eqNullSafe(F.col("_held")))
    changed = changed.checkpoint()
    count = changed.count()
    if count:
        number, segment = last + 1, f"{last + 1:08}-{uuid.uuid4().hex}"
        present = changed.where("_now is not null")
        entries = present.select("aoguid", F.explode(trigrams(F.col("formalname"))).alias("trigram"))
        entries.withColumn("bucket", _bucket(F.col("trigram"))).repartition("bucket").sortWithinPartitions("bucket", "trigram").write.partitionBy("bucket").parquet(f"{path}/entries/segment={segment}")
        rows = changed.select("aoguid", F.col("_now").alias("name_hash"), F.lit(number).alias("number"), F.when(F.col("_now").isNotNull(), F.lit(segment)).alias("segment"))
        rows.write.mode("append").parquet(f"{path}/objects")
    return count


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index: trigram, aoguid and bucket."""
    held = _objects(spark, path).where("segment is not null").select("aoguid", "segment")
    if not exists(spark, f"{path}/entries"):
        return held.select(F.lit("").alias("trigram"), "aoguid", F.lit(0).alias("bucket")).limit(0)
    entries = spark.read.schema("aoguid string, trigram string, segment string, bucket int").parquet(f"{path}/entries")
    return entries.join(held, ["aoguid", "segment"]).select("trigram", "aoguid", "bucket")


def objects_with_words(spark: SparkSession, path: str, text: str) -> DataFrame:
    """The ``aoguid`` of every object whose name has all trigrams of the words in ``text``.

    Only the buckets of these trigrams are read.  Every name that holds the
    words is found; a few others may be, too.
    """
    wanted = spark.range(1).select(F.explode(trigrams(F.lit(text))).alias("trigram")).select("trigram", _bucket(F.col("trigram")).alias("bucket")).collect()
    index = read_index(spark, path).where(F.col("bucket").isin([r["bucket"] for r in wanted]) & F.col("trigram").isin([r["trigram"] for r in wanted]))
    return index.groupBy("aoguid").agg(F.count_distinct("trigram").alias("n")).where(F.col("n") == len(wanted)).select("aoguid")
