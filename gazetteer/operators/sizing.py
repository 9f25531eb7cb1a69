"""Size-checked broadcast and distributed global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.sources.tables import checkpoint_root

# Largest row count that a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most ``limit`` rows.

    A larger input is returned unchanged and the join falls back to a shuffle.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one partition.

    The rows are range-partitioned and sorted, each row gets its position
    inside its partition, and a per-partition offset (one row per partition,
    a bounded table) turns that into a global position.  ``order`` must be a
    total order for the numbering to be deterministic.
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Positions must not be recomputed differently for the two uses below.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    ranked = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_pos") + 1).cast("int")
    )
    return ranked.drop("_pid", "_mid", "_pos", "_off")
