"""Release ingest jobs: scanning landed releases, gating, folding and loading them.

Landed release files are kept in the ``release_records`` table, one row per
XML element.  The daily load applies every release not yet in the ledger to
the current snapshot, sets bad records aside, writes the new snapshot to its
own folder and only then records the releases, so a stopped run is simply
repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import delta as D
from gazetteer.operators import hierarchy as H
from gazetteer.operators import quality as Q
from gazetteer.operators.sizing import bounded_broadcast, global_rank
from gazetteer.schema import ADDRESS_NAMES, ATTRIBUTE_NAMES, address_schema
from gazetteer.sources import releases as R
from gazetteer.sources import storage
from gazetteer.sources.tables import checkpoint_root, new_output_folder, read_table

# The release applied by the single-release job.
EXAMPLE_RELEASE = 41


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "release_records")


def _applied_ids(ledger: DataFrame) -> DataFrame:
    return ledger.select(F.col("release_id").cast("int").alias("release_id")).distinct()


def gate(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records of releases not recorded in the ledger (any recorded id counts as applied).

    The ledger holds one row per applied release, a bounded table that is
    broadcast after a size check.
    """
    return records.join(bounded_broadcast(_applied_ids(ledger)), "release_id", "left_anti")


def xml_attribute_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed Object element with its attributes as text."""
    records = R.distinct_elements(_records(spark, folder))
    return R.parse_objects(records, ["file_name", "landed_at", "rec_no"])


def release_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Object elements of address files only, each file read once."""
    return R.parse_objects(R.address_files(_records(spark, folder)), ["release_id", "file_name", "rec_no"])


def release_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched manifest parsed into version, description, date and delta address."""
    return R.parse_manifests(read_table(spark, folder, "release_manifests"))


def pending_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Announced versions not yet applied, from their latest manifest with an address."""
    parsed = release_manifest(spark, folder).where(F.col("version_id").isNotNull())
    ledger = read_table(spark, folder, "release_ledger")
    open_versions = parsed.join(
        bounded_broadcast(_applied_ids(ledger).withColumnRenamed("release_id", "version_id")), "version_id", "left_anti"
    )
    return R.latest_manifests(open_versions)


def release_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows of releases not yet applied."""
    return gate(_records(spark, folder), read_table(spark, folder, "release_ledger")).select(
        "release_id", "file_name", "rec_no", "landed_at", "object_xml"
    )


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing the applied-release ledger."""
    return summarise_ledger(read_table(spark, folder, "release_ledger"))


def summarise_ledger(ledger: DataFrame) -> DataFrame:
    """Latest release, all ids and descriptions, first and latest release dates, last run date."""
    per_release = ledger.groupBy("release_id").agg(
        F.min_by(F.struct("description", "release_date"), "applied_date").alias("d"),
    )
    summary = per_release.agg(
        F.max("release_id").alias("latest_release_id"),
        F.sort_array(F.collect_list(F.struct("release_id", F.col("d.description").alias("description")))).alias("_p"),
        F.min_by("d.release_date", "release_id").alias("first_release_date"),
        F.max_by("d.release_date", "release_id").alias("latest_release_date"),
    )
    last = ledger.agg(F.max("applied_date").alias("last_applied_date"))
    return summary.crossJoin(last).select(
        F.col("latest_release_id").cast("int"),
        F.col("_p.release_id").cast("array<int>").alias("release_ids"),
        F.col("_p.description").alias("descriptions"),
        "first_release_date",
        "latest_release_date",
        "last_applied_date",
    )


def pending_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records of all releases that the ledger lacks."""
    pending = gate(_records(spark, folder), read_table(spark, folder, "release_ledger"))
    return R.release_objects(pending)


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each unapplied release counted by load outcome."""
    objects = pending_objects(spark, folder)
    snapshot_keys = read_table(spark, folder, "addrobj").select(F.col("aoguid").alias("_key"))
    return count_outcomes(objects, snapshot_keys)


def count_outcomes(objects: DataFrame, snapshot_keys: DataFrame) -> DataFrame:
    """Records per release and outcome: bad_guid, not_actual, invalid, existing or new."""
    tagged = objects.withColumn("_key", F.lower("aoguid")).join(
        snapshot_keys.withColumn("_known", F.lit(True)), "_key", "left"
    )
    outcome = F.coalesce(Q.outcome(), F.when(F.col("_known"), F.lit("existing")).otherwise(F.lit("new")))
    return tagged.groupBy("release_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def fold_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all releases folded per object, last present value winning."""
    objects = R.release_objects(_records(spark, folder))
    ok = objects.where(Q.guid_ok() & Q.is_actual(F.col("actstatus"))).withColumn("_key", F.lower("aoguid"))
    folded = D.fold_records(ok, "_key", "seq", [n for n in ATTRIBUTE_NAMES if n != "aoguid"])
    return folded.select(F.col("_key").alias("aoguid"), *[n for n in ATTRIBUTE_NAMES if n != "aoguid"], "records")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New surrogate ids for release objects the snapshot lacks, above its largest id."""
    objects = R.parse_objects(_records(spark, folder), ["release_id"])
    snapshot = read_table(spark, folder, "addrobj")
    keys = objects.where(F.length("aoguid") == 36).select(F.lower("aoguid").alias("aoguid")).distinct()
    new = keys.join(snapshot.select("aoguid"), "aoguid", "left_anti")
    base = snapshot.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return D.assign_ids(new, "aoguid", int(base))


def apply_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Release 41 applied to the current snapshot, every row labelled with what happened."""
    records = _records(spark, folder).where(F.col("release_id") == EXAMPLE_RELEASE)
    checkpoint_root(spark)
    return D.apply_records(read_table(spark, folder, "addrobj"), R.release_objects(records).checkpoint())


def report_keys(result: DataFrame, folder: str) -> None:
    """Write a snapshot's orphans and repeated keys below ``folder``.

    A snapshot has many small files, so its keys are read from them only once.
    """
    checkpoint_root(result.sparkSession)
    keys = result.select("id", "aoguid", "parentguid").checkpoint()
    H.orphan_check(keys).write.parquet(f"{folder}/orphans")
    repeated = Q.duplicate_keys(keys, "snapshot", "id").unionByName(Q.duplicate_keys(keys, "snapshot", "aoguid"))
    repeated.write.parquet(f"{folder}/duplicates")


def current_snapshot(spark: SparkSession, ledger_path: str) -> str | None:
    """The folder of the last recorded snapshot; run numbers make the last one sort highest."""
    return storage.read_ledger(spark, ledger_path).agg(F.max("snapshot")).first()[0]


def run_daily_load(
    spark: SparkSession,
    records: DataFrame,
    manifests: DataFrame,
    initial: DataFrame,
    out: str,
    run_date: str | None = None,
) -> DataFrame:
    """Apply every release absent from the ledger under ``out`` and record it.

    The load starts from the last recorded snapshot, or from ``initial`` when
    there is none.  Each run writes to a folder of its own: the rejected
    records with their reason (``quarantine``), the outcome counts (``stats``),
    the new ``snapshot`` partitioned by region, and its ``orphans`` and
    ``duplicates``.  Last of all, one ledger row per applied release names
    that snapshot.  A run that stops earlier leaves the ledger as it was, so
    the next one does all of its work again.  Returns the current snapshot.
    """
    ledger_path = f"{out}/ledger"
    last = current_snapshot(spark, ledger_path)
    snapshot = storage.read_snapshot(spark, last) if last else initial
    checkpoint_root(spark)
    objects = R.release_objects(gate(records, storage.read_ledger(spark, ledger_path))).checkpoint()
    if objects.isEmpty():
        return snapshot
    number = int(last.split("/run-")[-1].split("-")[0]) + 1 if last else 1
    run = f"{out}/run-{number:08d}-{uuid.uuid4().hex}"

    rejected = objects.withColumn("reason", Q.outcome()).where(F.col("reason").isNotNull())
    rejected.drop("seq").write.parquet(f"{run}/quarantine")
    count_outcomes(objects, snapshot.select(F.col("aoguid").alias("_key"))).write.parquet(f"{run}/stats")
    storage.write_snapshot(D.apply_records(snapshot, objects).drop("action"), f"{run}/snapshot")
    result = storage.read_snapshot(spark, f"{run}/snapshot")
    report_keys(result, run)

    described = R.latest_manifests(R.parse_manifests(manifests)).withColumnRenamed("version_id", "release_id")
    rows = objects.select("release_id").distinct().join(described, "release_id", "left").select(
        "release_id",
        "description",
        "release_date",
        (F.to_date(F.lit(run_date)) if run_date else F.current_date()).alias("applied_date"),
        F.lit(f"{run}/snapshot").alias("snapshot"),
    )
    storage.append_ledger(spark, ledger_path, rows)
    return result


def daily_delta_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all unapplied releases to the current snapshot, write it and record the releases.

    ``out`` holds the load's ledger and snapshots from one day to the next.
    """
    target = out or new_output_folder(spark, "daily-load")
    storage.copy_ledger(spark, read_table(spark, folder, "release_ledger"), f"{target}/ledger")
    initial = read_table(spark, folder, "addrobj").select(*ADDRESS_NAMES)
    return run_daily_load(spark, _records(spark, folder), read_table(spark, folder, "release_manifests"), initial, target)


def complete_versions(objects: DataFrame) -> DataFrame:
    """Typed records with valid GUIDs and values and every required column; their status may be 0."""
    valid = objects.where(Q.guid_ok() & Q.values_ok() & Q.complete())
    return Q.lower_identifiers(Q.conform(valid, ["seq"]))


def append_history(history: DataFrame, objects: DataFrame, path: str) -> DataFrame:
    """Append the valid ones of parsed release records to the history at ``path``; returns just those rows.

    Ids go on from the largest in ``history``, in release, file and record order.
    """
    spark = history.sparkSession
    base = history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ranked = global_rank(complete_versions(objects), [F.col("seq")], "_nth")
    checkpoint_root(spark)
    rows = ranked.withColumn("id", F.lit(base).cast("bigint") + F.col("_nth")).select(*ADDRESS_NAMES).checkpoint()
    rows.write.mode("append").parquet(path)
    return rows


def append_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid records of unapplied releases appended to the version history with new ids.

    With ``out``, the history kept there goes on (it starts as a copy of the
    history table); otherwise a new copy is made.  Returns only the new rows.
    """
    target = out or new_output_folder(spark, "history")
    if not storage.exists(spark, target):
        read_table(spark, folder, "addrobj_hist").select(*ADDRESS_NAMES).write.parquet(target)
    history = spark.read.schema(address_schema()).parquet(target)
    return append_history(history, pending_objects(spark, folder), target)


RELEASE_GATE_SQL = """
SELECT r.release_id, r.file_name, r.rec_no, r.landed_at, r.object_xml
FROM release_records r
WHERE r.release_id NOT IN (SELECT release_id FROM release_ledger WHERE release_id IS NOT NULL)
"""


def run_full_load(spark: SparkSession, release_path: str, out: str, release_id: int) -> DataFrame:
    """Build a fresh snapshot from complete-release XML files under ``release_path``.

    Records get the checks and the fold of the daily load against an empty
    target.  Writes, under the new folder ``out``, the ``snapshot``
    partitioned by region, its ``orphans`` and ``duplicates``, and a
    ``ledger`` that records the release.  Returns the snapshot as stored.
    """
    checkpoint_root(spark)
    objects = R.read_release_files(spark, release_path).withColumn("seq", F.struct("file_name", "rec_no")).checkpoint()
    empty = spark.createDataFrame([], address_schema())
    storage.write_snapshot(D.apply_records(empty, objects).drop("action"), f"{out}/snapshot")
    result = storage.read_snapshot(spark, f"{out}/snapshot")
    report_keys(result, out)
    row = spark.createDataFrame([(release_id, "complete release", None)], "release_id int, description string, release_date date")
    row = row.select("*", F.current_date().alias("applied_date"), F.lit(f"{out}/snapshot").alias("snapshot"))
    storage.append_ledger(spark, f"{out}/ledger", row)
    return result
