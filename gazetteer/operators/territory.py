"""What lies beneath each territory, and what it hands down to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetteer.operators.hierarchy import cycle_check, parent_rows, walk_up
from gazetteer.sources.tables import checkpoint_root


def territory_summary(addresses: DataFrame) -> DataFrame:
    """Objects of each level beneath each row, at any depth: id, aoguid, level, objects, live_objects.

    Totals move up the tree one parent at a time.  They are summed for each
    parent and level before each step, so rows are never paired with their
    ancestors, however many hang under one parent.  Rows whose parents form a
    loop lie beneath one another, but not beneath themselves.
    """
    checkpoint_root(addresses.sparkSession)
    own = F.struct(F.lit(1).cast("long").alias("objects"), F.col("livestatus").eqNullSafe(True).cast("long").alias("live_objects"))
    rows = addresses.select("id", "aoguid", "parentguid", F.col("aolevel").alias("level"), own.alias("own"))
    parents = parent_rows(addresses).select("aoguid", "parentguid")
    looping = cycle_check(addresses).where("on_cycle").select("aoguid")
    members = parents.join(looping, "aoguid", "left_semi")
    loops = walk_up(members.withColumn("walk_id", F.col("aoguid")), members, ["aoguid", "parentguid"]).groupBy("walk_id").agg(F.min("aoguid").alias("loop"))
    loops = loops.withColumnRenamed("walk_id", "aoguid").checkpoint()

    def total(found: DataFrame, *keys: str) -> DataFrame:
        return found.groupBy(*keys).agg(F.sum("objects").alias("objects"), F.sum("live_objects").alias("live_objects"))

    # No totals leave a loop: its rows are treated as roots first.
    up = parents.join(loops.select("aoguid"), "aoguid", "left_anti").where("parentguid is not null").checkpoint()
    outside = rows.join(loops.select("aoguid"), "aoguid", "left_anti").where("parentguid is not null")
    moving = total(outside.select(F.col("parentguid").alias("aoguid"), "level", "own.*"), "aoguid", "level").checkpoint()
    parts = []
    while not moving.isEmpty():
        parts.append(moving)
        moving = total(moving.join(up, "aoguid").select(F.col("parentguid").alias("aoguid"), "level", "objects", "live_objects"), "aoguid", "level").checkpoint()
    beneath = rows.select("aoguid", "level", "own.*").limit(0)
    for part in parts:
        beneath = beneath.unionByName(part)
    beneath = total(beneath, "aoguid", "level")

    # Each row of a loop has beneath it all that leads into the loop and the loop's rows, but for itself.
    on_loop = rows.join(loops, "aoguid").select("aoguid", "loop", "level", "own.*")
    led = on_loop.select("loop", "level", "objects", "live_objects").unionByName(beneath.join(loops, "aoguid").select("loop", "level", "objects", "live_objects"))
    itself = on_loop.select("aoguid", "level", (-F.col("objects")).alias("objects"), (-F.col("live_objects")).alias("live_objects"))
    around = total(loops.join(total(led, "loop", "level"), "loop").select("aoguid", "level", "objects", "live_objects").unionByName(itself), "aoguid", "level")
    found = beneath.join(loops.select("aoguid"), "aoguid", "left_anti").unionByName(around.where("objects > 0"))
    return rows.select("id", "aoguid").join(found, "aoguid").select("id", "aoguid", "level", "objects", "live_objects")


def member_chains(addresses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each row's id with ``chain``: the ``fields`` of the row itself, its parent and so on to the root.

    Only rows that are parents are walked; all others take over their parent's chain.
    """
    member = F.struct(*fields)
    walked = ["aoguid", "parentguid", *[f for f in fields if f not in ("aoguid", "parentguid")]]
    # Every hop looks parents up in these rows, so they are picked out only once.
    checkpoint_root(addresses.sparkSession)
    parents = parent_rows(addresses.select(*walked)).select(F.col("aoguid").alias("walk_id"), *walked).checkpoint()
    chains = walk_up(parents, parents, walked).groupBy("walk_id").agg(F.sort_array(F.collect_list(F.struct("hop", member.alias("m")))).alias("c"))
    chains = chains.select("walk_id", F.col("c.m").alias("chain"))
    own = chains.select(F.col("walk_id").alias("aoguid"), F.col("chain").alias("_own"))
    above = chains.select(F.col("walk_id").alias("parentguid"), F.col("chain").alias("_above"))
    # A parent has its own chain, which on a loop differs from its parent's with one more member.
    rows = addresses.select("id", "aoguid", "parentguid", member.alias("_m")).join(own, "aoguid", "left").join(above, "parentguid", "left")
    alone = F.array("_m")
    return rows.select("id", F.coalesce("_own", F.concat(alone, "_above"), alone).alias("chain"))


CODES = ["postalcode", "ifnsfl", "ifnsul", "okato", "oktmo"]


def inherited_codes(addresses: DataFrame) -> DataFrame:
    """Each row's postal, tax-office and classifier codes, from the nearest chain member that has one.

    ``postalcode_from`` is the id of the row that gave the postal code.  Blank codes count as missing.
    """
    chains = member_chains(addresses, ["id", *CODES])
    filled = lambda code: F.get(F.filter("chain", lambda m: m[code].rlike(r"(?U)\S")), F.lit(0))
    return chains.select("id", *[filled(c)[c].alias(c) for c in CODES], filled("postalcode")["id"].alias("postalcode_from"))
