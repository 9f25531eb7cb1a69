"""Jobs over the version history: keeping it current, checking it and reading it through time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import timeline, versions
from gazetteer.plans.ingest import complete_versions, current_snapshot, gate
from gazetteer.schema import ADDRESS_NAMES
from gazetteer.sources import releases as R
from gazetteer.sources import storage
from gazetteer.sources.tables import checkpoint_root, new_output_folder, read_table


def run_history_load(spark: SparkSession, records: DataFrame, initial: DataFrame, out: str) -> DataFrame:
    """Apply every release absent from the ledger under ``out`` to the version history and record it.

    Each run writes the whole history to a folder of its own, and then one
    ledger row for each release that names this folder.  The next run goes on
    from there; one that stops earlier is simply repeated.
    """
    ledger_path = f"{out}/ledger"
    last = current_snapshot(spark, ledger_path)
    history = storage.read_snapshot(spark, last) if last else initial
    checkpoint_root(spark)
    objects = R.release_objects(gate(records, storage.read_ledger(spark, ledger_path))).checkpoint()
    if objects.isEmpty():
        return history
    number = int(last.split("/run-")[-1].split("-")[0]) + 1 if last else 1
    path = f"{out}/run-{number:08d}-{uuid.uuid4().hex}/history"
    storage.write_snapshot(versions.apply_versions(history, complete_versions(objects).checkpoint()), path)
    rows = objects.select("release_id").distinct().withColumns({
        "description": F.lit(None).cast("string"), "release_date": F.lit(None).cast("date"), "applied_date": F.current_date(), "snapshot": F.lit(path),
    })
    storage.append_ledger(spark, ledger_path, rows)
    return storage.read_snapshot(spark, path)


def version_history_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The version history with all unapplied releases; ``out`` keeps it from one load to the next."""
    target = out or new_output_folder(spark, "version-history")
    storage.copy_ledger(spark, read_table(spark, folder, "release_ledger"), f"{target}/ledger")
    initial = read_table(spark, folder, "addrobj_hist").select(*ADDRESS_NAMES)
    return run_history_load(spark, read_table(spark, folder, "release_records"), initial, target)


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored record id and the record that finally replaced it."""
    return versions.latest_records(read_table(spark, folder, "addrobj_hist"))


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose status, period or links contradict the others of their object."""
    return versions.audit_versions(read_table(spark, folder, "addrobj_hist"))


def address_text_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every object's full address text through time."""
    return timeline.address_text_history(read_table(spark, folder, "addrobj_hist"))
