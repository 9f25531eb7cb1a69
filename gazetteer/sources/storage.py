"""Snapshot and ledger folders on the cluster's file system.

Snapshots are written once to their own folder and never modified; the
ledger of applied releases is an append-only Parquet folder written after
the snapshot it describes, so a job stopped half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazetteer.schema import ADDRESS_NAMES, address_schema
from gazetteer.sources.tables import checkpoint_root

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("applied_date", T.DateType()),
        # The folder of the snapshot that the release went into; null for what was applied elsewhere.
        T.StructField("snapshot", T.StringType()),
    ]
)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a snapshot, partitioned by region code, to a folder of its own."""
    snapshot.select(*ADDRESS_NAMES).write.partitionBy("regioncode").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A written snapshot with its declared column types (region codes stay text)."""
    return spark.read.schema(address_schema()).parquet(path).select(*ADDRESS_NAMES)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger of applied releases, empty when none was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def append_ledger(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append ledger rows for releases not yet recorded (a repeated call adds nothing)."""
    recorded = read_ledger(spark, path).select("release_id").distinct()
    fresh = rows.join(recorded, "release_id", "left_anti").select(*[f.name for f in LEDGER_SCHEMA.fields])
    # Materialise before appending: the rows were computed from the folder being written.
    checkpoint_root(spark)
    fresh = fresh.checkpoint(eager=True)
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(path)


def copy_ledger(spark: SparkSession, ledger: DataFrame, path: str) -> None:
    """Start a ledger folder from an existing ledger table, once."""
    if not exists(spark, path):
        ledger.select(
            F.col("release_id").cast("int"), "description", "release_date", "applied_date"
        ).write.parquet(path)
