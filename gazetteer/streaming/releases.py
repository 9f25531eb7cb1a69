"""The daily load as a stream: releases are applied as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.plans.ingest import current_snapshot, run_daily_load
from gazetteer.schema import ADDRESS_NAMES
from gazetteer.sources import releases as R
from gazetteer.sources import storage
from gazetteer.sources.tables import new_output_folder, read_table


def landing_order(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Releases of newly landed address files that are not applied yet: release_id, first_landed, late.

    A release is late when a higher one was applied before, or landed before it.
    """
    files = landed.where(F.col("file_name").rlike(R.ADDRESS_FILE_PATTERN))
    first = files.groupBy("release_id").agg(F.min("landed_at").alias("first_landed"))
    fresh = first.join(ledger.select("release_id").distinct(), "release_id", "left_anti")
    applied = ledger.agg(F.coalesce(F.max("release_id"), F.lit(0)).alias("applied"))
    # One row per release: small enough to be put in order by one task.
    before = Window.orderBy(F.unix_micros(F.col("first_landed").cast("timestamp"))).rangeBetween(Window.unboundedPreceding, -1)
    fresh = fresh.withColumn("earlier", F.coalesce(F.max("release_id").over(before), F.lit(0)))
    late = F.col("release_id") < F.greatest("applied", "earlier")
    return fresh.join(F.broadcast(applied)).select("release_id", "first_landed", late.alias("late"))


def stream_releases(landed: DataFrame, manifests: DataFrame, initial: DataFrame, out: str) -> None:
    """Apply everything that the stream ``landed`` holds so far, each release once, and stop.

    The ledger under ``out`` decides what is applied, so a batch that is
    repeated after a stop, or a file delivered again, changes nothing.  Late
    releases are reported in ``late`` and never applied.
    """
    spark = initial.sparkSession

    def load(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        order = landing_order(batch, storage.read_ledger(spark, f"{out}/ledger"))
        order.where("late").write.mode("overwrite").parquet(f"{out}/late/batch={number}")
        run_daily_load(spark, batch.join(order.where("not late"), "release_id", "left_semi"), manifests, initial, out)
        batch.unpersist()

    query = landed.writeStream.foreachBatch(load).option("checkpointLocation", f"{out}/progress").trigger(availableNow=True)
    query.start().awaitTermination()


def release_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream all landed release files into the address snapshot and return it."""
    target = out or new_output_folder(spark, "release-stream")
    storage.copy_ledger(spark, read_table(spark, folder, "release_ledger"), f"{target}/ledger")
    schema = read_table(spark, folder, "release_records").schema
    # A pattern fits the table as one file and as a folder of files.
    landed = spark.readStream.schema(schema).parquet(f"{folder}/release_records*.parquet")
    initial = read_table(spark, folder, "addrobj").select(*ADDRESS_NAMES)
    stream_releases(landed, read_table(spark, folder, "release_manifests"), initial, target)
    last = current_snapshot(spark, f"{target}/ledger")
    return storage.read_snapshot(spark, last) if last else initial
