"""What changed between two states of the registry: by release, by object and in the addresses that clients keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.functions.formatting import piece
from gazetteer.operators import quality as Q
from gazetteer.operators.delta import fold_records, usable_records
from gazetteer.operators.hierarchy import ancestors
from gazetteer.schema import ADDRESS_NAMES, ATTRIBUTE_NAMES

COMPARED = [n for n in ATTRIBUTE_NAMES if n != "aoguid"]


def change_log(snapshot: DataFrame, objects: DataFrame) -> DataFrame:
    """Every value that a release changes: release_id, aoguid, action, column_name, old_value, new_value.

    ``objects`` holds parsed release records, which are applied to
    ``snapshot`` release by release.  Each object's state after a release is
    the last present value of every column up to then, so one pass over an
    object's releases gives all states.  A release that creates the object
    is 'inserted' and has a row for each non-null column; values that change
    back within a release, or stay as they are, have none.
    """
    usable = usable_records(snapshot, objects).withColumn("_at", F.struct("_key", "release_id"))
    by_release = fold_records(usable, "_at", "seq", COMPARED)
    text = lambda name: Q.typed_value(name, F.col(name)).cast("string").alias(name)
    after = by_release.select("_at.*", *[text(n) for n in COMPARED])
    stored = snapshot.select(F.col("aoguid").alias("_key"), F.lit(None).cast("int").alias("release_id"), *[F.col(n).cast("string").alias(n) for n in COMPARED])
    states = stored.join(after.select("_key").distinct(), "_key", "left_semi").unionByName(after)
    so_far = Window.partitionBy("_key").orderBy(F.asc_nulls_first("release_id"))
    filled = states.select("_key", "release_id", *[F.last(n, ignorenulls=True).over(so_far).alias(n) for n in COMPARED])
    compared = filled.select("_key", "release_id", F.struct(*COMPARED).alias("new"), F.lag(F.struct(*COMPARED)).over(so_far).alias("old"))
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col("old")[n].alias("old_value"), F.col("new")[n].alias("new_value")) for n in COMPARED])
    changed = F.filter(cells, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    action = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    return compared.where("release_id is not null").select("release_id", F.col("_key").alias("aoguid"), action.alias("action"), F.inline(changed))


def _row_hashes(rows: DataFrame, groups: int) -> DataFrame:
    """``rows`` with the number of their group and a hash of all values but the id."""
    # Nulls do not count in a hash, so each value is hashed with its presence.
    values = [v for n in ATTRIBUTE_NAMES for v in (F.col(n).isNull(), F.col(n))]
    return rows.select("aoguid", F.pmod(F.xxhash64("aoguid"), F.lit(groups)).alias("_group"), F.xxhash64(*values).alias("_hash"))


def differing_groups(one: DataFrame, other: DataFrame, groups: int) -> DataFrame:
    """The groups of objects that are not the same in both snapshots."""

    def sums(rows: DataFrame, name: str) -> DataFrame:
        hashes = _row_hashes(rows, groups)
        return hashes.groupBy("_group").agg(F.struct(F.count(F.lit(1)), F.bit_xor("_hash"), F.bit_xor(F.xxhash64("_hash"))).alias(name))

    both = sums(one, "_one").join(sums(other, "_other"), "_group", "full")
    return both.where(~F.col("_one").eqNullSafe(F.col("_other"))).select("_group")


def compare_snapshots(stored: DataFrame, complete: DataFrame, group_size: int = 64) -> DataFrame:
    """Objects that differ between two snapshots: aoguid, difference ('missing', 'surplus' or 'different'), changed_columns.

    Objects are dealt into groups of about ``group_size``, and both sides
    exchange one checksum for each.  Only the rows of groups whose checksums
    differ are moved and compared.  Ids do not count.
    """
    groups = max(stored.count() // group_size, 1)
    differing = differing_groups(stored, complete, groups)

    def rows(snapshot: DataFrame, name: str) -> DataFrame:
        numbered = snapshot.select(F.pmod(F.xxhash64("aoguid"), F.lit(groups)).alias("_group"), "aoguid", F.struct(*COMPARED).alias(name))
        return numbered.join(differing, "_group", "left_semi").drop("_group")

    both = rows(stored, "s").join(rows(complete, "c"), "aoguid", "full")
    changed = F.array_compact(F.array(*[F.when(~F.col("s")[n].eqNullSafe(F.col("c")[n]), F.lit(n)) for n in ADDRESS_NAMES if n in COMPARED]))
    missing, surplus = F.col("s").isNull(), F.col("c").isNull()
    difference = F.when(missing, "missing").when(surplus, "surplus").when(F.size(changed) > 0, "different")
    nothing = F.array().cast("array<string>")
    compared = both.select("aoguid", difference.alias("difference"), F.when(missing | surplus, nothing).otherwise(changed).alias("changed_columns"))
    return compared.where("difference is not null")


def requested_addresses(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """The full address of each requested object that exists: aoguid, full_address, livestatus.

    Only the chains of requested objects are walked.
    """
    wanted = requests.select(F.col("aoguid").alias("_wanted"), "aoguid").where("aoguid is not null").distinct()
    chains = ancestors(wanted, addresses, "_wanted")
    root_first = F.sort_array(F.collect_list(F.struct((-F.col("hop")).alias("k"), piece(F.col("formalname"), F.col("shortname")).alias("p"))))
    texts = chains.groupBy(F.col("_wanted").alias("aoguid")).agg(root_first.alias("_p")).select("aoguid", F.array_join("_p.p", ", ").alias("full_address"))
    return texts.join(addresses.select("aoguid", "livestatus"), "aoguid")


def refreshed_addresses(requests: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of the addresses that clients stored: request_id, aoguid, status, old_address, new_address.

    ``status`` is 'unknown' (not in the registry now), 'dead', 'new' (was not
    there before), 'changed' (reads differently, be it for its own name or an
    ancestor's) or 'unchanged'.
    """
    old = requested_addresses(requests, before).select("aoguid", F.col("full_address").alias("old_address"))
    new = requested_addresses(requests, after).select("aoguid", F.col("full_address").alias("new_address"), "livestatus")
    known = requests.select("request_id", "aoguid").join(old, "aoguid", "left").join(new, "aoguid", "left")
    status: Column = (
        F.when(F.col("new_address").isNull(), "unknown")
        .when(~F.col("livestatus"), "dead")
        .when(F.col("old_address").isNull(), "new")
        .when(F.col("old_address") != F.col("new_address"), "changed")
        .otherwise("unchanged")
    )
    return known.select("request_id", "aoguid", status.alias("status"), "old_address", "new_address")
