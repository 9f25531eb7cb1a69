"""Jobs that tell others what changed: the change feed, stored addresses and the name index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetteer.operators import changes, name_index as index
from gazetteer.plans.ingest import daily_delta_load, pending_objects
from gazetteer.sources.tables import checkpoint_root, new_output_folder, read_table


def release_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that the unapplied releases change in the current snapshot, release by release."""
    checkpoint_root(spark)
    return changes.change_log(read_table(spark, folder, "addrobj"), pending_objects(spark, folder).checkpoint())


def stored_address_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """How the addresses that clients stored read before and after the daily load."""
    requests = read_table(spark, folder, "tree_requests")
    return changes.refreshed_addresses(requests, read_table(spark, folder, "addrobj"), daily_delta_load(spark, folder))


def name_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The trigram index of all names after the daily load.

    ``out`` keeps the load's snapshots and the index from one day to the next;
    each day writes only the trigrams of new and renamed objects.
    """
    target = out or new_output_folder(spark, "name-index")
    if not index.is_started(spark, f"{target}/index"):
        index.refresh_index(read_table(spark, folder, "addrobj"), f"{target}/index")
    index.refresh_index(daily_delta_load(spark, folder, f"{target}/load"), f"{target}/index")
    return index.read_index(spark, f"{target}/index").select("trigram", "aoguid")
