"""Applying releases to the current snapshot.

A release is a batch of records keyed by object GUID.  Records are folded
per object in release, file and position order: a present attribute (even
'') overwrites, an absent one keeps the stored value.  A new object starts
at its first record that holds every required column.  Folding is a
``max_by`` aggregation per object, so repeated keys combine partially before
the shuffle; the fold then meets the snapshot in one full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.operators import quality as Q
from gazetteer.operators.sizing import bounded_broadcast
from gazetteer.schema import ADDRESS_NAMES, ATTRIBUTE_NAMES
from gazetteer.sources.tables import checkpoint_root

ID_BUCKET_CHARS = 3


def fold_records(records: DataFrame, key: str, seq: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: each column's last present value in ``seq`` order, and the record count."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq))).alias(c) for c in columns]
    return records.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias("records"))


def assign_ids(new_keys: DataFrame, key: str, base: Column | int) -> DataFrame:
    """Ids ``base+1 .. base+n`` for ``n`` distinct keys, in key order, deterministically.

    Keys are bucketed by their first characters, numbered inside each bucket
    (a window per bucket) and shifted by the running count of the earlier
    buckets, a table with one row per bucket.  No step puts all keys in one
    task.
    """
    keys = new_keys.select(key).distinct().withColumn("_bucket", F.substring(F.col(key), 1, ID_BUCKET_CHARS))
    within = keys.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    sizes = keys.groupBy("_bucket").count()
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    base_col = F.lit(base) if isinstance(base, int) else base
    return within.join(bounded_broadcast(offsets), "_bucket").select(
        key, (base_col + F.col("_off") + F.col("_rn")).cast("bigint").alias("id")
    )


def survivors(objects: DataFrame) -> DataFrame:
    """Records passing every check, with lower-cased identifiers and the object key."""
    ok = objects.where(Q.outcome().isNull())
    return Q.lower_identifiers(ok).withColumn("_key", F.col("aoguid"))


def _new_object_records(records: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Records of new objects from the first complete record on; objects never complete vanish."""
    new = records.join(existing_keys, "_key", "left_anti")
    first_complete = new.where(Q.complete()).groupBy("_key").agg(F.min("seq").alias("_start"))
    return new.join(first_complete, "_key").where(F.col("seq") >= F.col("_start")).drop("_start")


def usable_records(snapshot: DataFrame, objects: DataFrame) -> DataFrame:
    """The parsed release records that count: sound ones of stored objects, and of new objects from a complete record on."""
    good = survivors(objects)
    existing_keys = snapshot.select(F.col("aoguid").alias("_key"))
    touched_existing = good.join(existing_keys, "_key", "left_semi")
    return touched_existing.unionByName(_new_object_records(good, existing_keys))


def apply_records(snapshot: DataFrame, objects: DataFrame) -> DataFrame:
    """The snapshot after applying parsed release records, with an ``action`` per row.

    ``objects`` holds ``seq`` and the raw text attributes; it is read several
    times, so callers pass stored rows.  Actions:
    'inserted' (new object), 'updated' (some value differs, null-safe),
    'unchanged' (touched, no value changed), 'kept' (not touched).
    """
    existing_keys = snapshot.select(F.col("aoguid").alias("_key"))
    folded = fold_records(usable_records(snapshot, objects), "_key", "seq", ATTRIBUTE_NAMES)
    typed = folded.select(
        "_key", *[Q.typed_value(n, F.col(n)).alias(n) for n in ATTRIBUTE_NAMES], F.lit(True).alias("_touched")
    )
    # Only what the release touches is held and numbered; the snapshot itself passes through once.
    checkpoint_root(snapshot.sparkSession)
    typed = typed.checkpoint()
    base = snapshot.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ids = assign_ids(typed.join(existing_keys, "_key", "left_anti"), "_key", int(base)).withColumnRenamed("id", "_new_id")
    typed = typed.join(ids, "_key", "left")

    stored = snapshot.select(*ADDRESS_NAMES).withColumn("_stored", F.lit(True))
    joined = stored.alias("s").join(typed.alias("r"), F.col("s.aoguid") == F.col("r._key"), "full")
    is_new = F.col("s._stored").isNull()
    merged = {n: F.coalesce(F.col(f"r.{n}"), F.col(f"s.{n}")) for n in ATTRIBUTE_NAMES}
    changed = F.lit(False)
    for n in ATTRIBUTE_NAMES:
        changed = changed | ~merged[n].eqNullSafe(F.col(f"s.{n}"))
    action = (
        F.when(is_new, F.lit("inserted"))
        .when(F.col("r._touched").isNull(), F.lit("kept"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        F.coalesce("s.id", "r._new_id").alias("id"),
        F.coalesce(F.col("s.aoguid"), F.col("r._key")).alias("aoguid"),
        *[merged[n].alias(n) for n in ATTRIBUTE_NAMES if n != "aoguid"],
        action.alias("action"),
    ).select(*ADDRESS_NAMES, "action")
