"""Record and table checks: typing raw records, rejecting bad ones, checking keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import quality as Q
from gazetteer.schema import ADDRESS_NAMES
from gazetteer.sources import releases as R
from gazetteer.sources.tables import new_output_folder, read_table

# The run date stamped on rows written by the column-expression example.
RUN_DATE = "2026-10-01"

_KEYS = ["file_name", "landed_at", "rec_no"]


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_objects(R.distinct_elements(read_table(spark, folder, "release_records")), _KEYS)


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed Object element typed as an address row."""
    return Q.conform(_objects(spark, folder), _KEYS)


def guid_length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record marked by whether its GUIDs have the right length."""
    return _objects(spark, folder).select(*_KEYS, "aoguid", Q.guid_ok().alias("passed"))


def actual_only(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records marked as the latest version of their object."""
    objs = _objects(spark, folder)
    return objs.where(Q.is_actual(F.col("actstatus"))).select(*_KEYS, "aoguid", "actstatus")


def row_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landed records breaking a type, width or required-value rule, with every reason.

    The rejected records are written to a quarantine folder and returned as stored.
    """
    objs = _objects(spark, folder)
    known = read_table(spark, folder, "addrobj").select(F.col("aoguid").alias("_key")).withColumn("_known", F.lit(True))
    tagged = objs.withColumn("_key", F.lower("aoguid")).join(known, "_key", "left")
    reasons = Q.quarantine_reasons(F.coalesce(F.col("_known"), F.lit(False)))
    rejected = tagged.select(*_KEYS, "aoguid", reasons.alias("reasons")).where(F.size("reasons") > 0)
    target = out or new_output_folder(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def column_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows as written with trimmed names, defaulted official names and the run date."""
    addr = read_table(spark, folder, "addrobj")
    name = F.trim("formalname")
    exprs = {
        "formalname": name,
        "offname": F.coalesce(F.col("offname"), name),
        "updatedate": F.to_date(F.lit(RUN_DATE)),
    }
    return addr.withColumns(exprs).select(*ADDRESS_NAMES)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of keys that must be unique in the snapshot and the history."""
    addr = read_table(spark, folder, "addrobj")
    hist = read_table(spark, folder, "addrobj_hist")
    parts = [
        Q.duplicate_keys(addr, "addrobj", "id"),
        Q.duplicate_keys(addr, "addrobj", "aoguid"),
        Q.duplicate_keys(addr, "addrobj", "aoid"),
        Q.duplicate_keys(hist, "addrobj_hist", "id"),
        Q.duplicate_keys(hist, "addrobj_hist", "aoid"),
        Q.duplicate_keys(hist.where(F.col("actstatus") == 1), "addrobj_hist", "aoguid", "actual aoguid"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
