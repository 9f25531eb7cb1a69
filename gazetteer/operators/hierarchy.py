"""Walking the address forest.

The registry stores its hierarchy as an adjacency list: every row names its
parent's ``aoguid`` in ``parentguid``.  Two walks are offered:

* :func:`fixed_depth_path` attaches a fixed number of ancestors with one left
  join per hop, the shape used by search.
* :func:`walk_up` follows parents to any depth.  All walks advance together,
  one join per hop; each hop's frontier is checkpointed so lineage stays flat,
  and a walk stops at a null parent, a missing parent or a node it already
  visited, so loops in dirty data end.

Both joins are many-to-one against a parent table keyed by a unique
``aoguid``; the child side is skewed (a tenth of all objects may share one
parent), which adaptive execution splits at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.operators.sizing import bounded_broadcast
from gazetteer.schema import PATH_FIELDS
from gazetteer.sources.tables import checkpoint_root

PATH_ARRAYS = {
    "aoguid": "aoguids",
    "parentguid": "parentguids",
    "aolevel": "aolevels",
    "formalname": "formalnames",
    "shortname": "shortnames",
    "id": "ids",
}


def _node_struct(df: DataFrame, fields: Sequence[str]) -> Column:
    return F.struct(*[df[f] for f in fields])


def path_slots(
    seeds: DataFrame,
    nodes: DataFrame,
    ancestors: int = 4,
    fields: Sequence[str] = PATH_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Seeds with struct columns ``s0`` (the seed) .. ``s{ancestors}``, null once a parent is missing.

    ``nodes`` must be unique on ``aoguid``.  ``keep`` names seed columns carried along.
    """
    parent = nodes.select(*fields)
    df = seeds.select(*keep, _node_struct(seeds, fields).alias("s0"))
    for k in range(1, ancestors + 1):
        hop = parent.select(F.col("aoguid").alias("_hop_key"), F.struct(*fields).alias(f"s{k}"))
        df = df.join(hop, df[f"s{k - 1}"]["parentguid"] == hop["_hop_key"], "left").drop("_hop_key")
    return df


def slot_arrays(slots: int, fields: Sequence[str] = PATH_FIELDS, reverse: bool = False) -> list[Column]:
    """One array column per field over slot structs ``s0..s{slots-1}``, leaf first."""
    cols = []
    for f in fields:
        arr = F.array(*[F.col(f"s{i}").getField(f) for i in range(slots)])
        cols.append((F.reverse(arr) if reverse else arr).alias(PATH_ARRAYS.get(f, f + "s")))
    return cols


def fixed_depth_path(seeds: DataFrame, nodes: DataFrame, ancestors: int = 4, reverse: bool = False) -> DataFrame:
    """Each seed's id and six aligned arrays of ``ancestors + 1`` slots, leaf first (or root first)."""
    df = path_slots(seeds, nodes, ancestors)
    return df.select(F.col("s0.id").alias("id"), *slot_arrays(ancestors + 1, reverse=reverse))


def walk_up(
    starts: DataFrame,
    nodes: DataFrame,
    fields: Sequence[str],
    *,
    walk_key: str = "walk_id",
    visit_key: str = "aoguid",
    emit_missing: bool = False,
) -> DataFrame:
    """Follow parents from each start to any depth.

    ``starts`` holds ``walk_key`` plus ``fields`` (which must include ``aoguid``
    and ``parentguid``) for hop 0.  ``nodes`` holds ``fields`` and is unique on
    ``aoguid``.  The result has one row per walk and member: ``walk_key``,
    ``hop`` and ``fields``.  A walk ends at a null parent, a parent that is not
    in ``nodes`` (then, with ``emit_missing``, one all-null row is added at that
    hop) or a parent row already visited on the same walk, rows being told
    apart by ``visit_key``.
    """
    spark = starts.sparkSession
    checkpoint_root(spark)
    parent = nodes.select(*fields)
    member = F.struct(*[F.col(f) for f in fields])

    state = starts.select(
        F.col(walk_key), F.lit(0).alias("hop"), member.alias("m"), F.array(F.col(visit_key)).alias("visited")
    ).checkpoint(eager=True)
    parts = [state.select(walk_key, "hop", "m")]
    hop = 0
    while True:
        active = state.filter(F.col("m.parentguid").isNotNull()).select(
            walk_key, "hop", F.col("m.parentguid").alias("_next"), "visited"
        )
        step = active.join(
            parent.select(F.col("aoguid").alias("_next"), F.struct(*fields).alias("p")),
            "_next",
            "left",
        )
        if emit_missing:
            missing = step.filter(F.col("p").isNull()).select(
                walk_key, (F.col("hop") + 1).alias("hop"), F.lit(None).cast(state.schema["m"].dataType).alias("m")
            )
        found = step.filter(F.col("p").isNotNull() & ~F.array_contains("visited", F.col("p").getField(visit_key)))
        nxt = found.select(
            walk_key,
            (F.col("hop") + 1).alias("hop"),
            F.col("p").alias("m"),
            F.concat(F.col("visited"), F.array(F.col("p").getField(visit_key))).alias("visited"),
        )
        if emit_missing:
            nxt = nxt.unionByName(missing.withColumn("visited", F.lit(None).cast("array<string>")))
        state = nxt.checkpoint(eager=True)
        hop += 1
        if state.isEmpty():
            break
        parts.append(state.select(walk_key, "hop", "m"))
        state = state.filter(F.col("m").isNotNull())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(walk_key, "hop", *[F.col("m").getField(f).alias(f) for f in fields])


def walk_ends(walk: DataFrame, walk_key: str = "walk_id") -> DataFrame:
    """How each walk of :func:`walk_up` ended.

    One row per walk: ``last_aoguid``, ``last_parentguid``, ``members``, and
    ``end``: 'root' (null parent), 'revisit' (the parent is on the walk) or
    'missing' (the parent does not exist).  ``start_aoguid`` is the hop-0 node.
    """
    agg = walk.groupBy(walk_key).agg(
        F.max_by(F.struct("aoguid", "parentguid"), "hop").alias("last"),
        F.min_by("aoguid", "hop").alias("start_aoguid"),
        F.collect_set("aoguid").alias("_seen"),
        F.count(F.lit(1)).alias("members"),
    )
    end = (
        F.when(F.col("last.parentguid").isNull(), F.lit("root"))
        .when(F.array_contains("_seen", F.col("last.parentguid")), F.lit("revisit"))
        .otherwise(F.lit("missing"))
    )
    return agg.select(
        walk_key,
        "start_aoguid",
        F.col("last.aoguid").alias("last_aoguid"),
        F.col("last.parentguid").alias("last_parentguid"),
        F.col("members").cast("int").alias("members"),
        end.alias("end"),
    )


def parent_rows(addresses: DataFrame) -> DataFrame:
    """The rows that some row names as its parent.

    They are a small part of the registry, yet hold every chain above its rows,
    so walks over all addresses follow these alone and attach the rest at the end.
    """
    named = addresses.select(F.col("parentguid").alias("aoguid")).where("aoguid is not null").distinct()
    return addresses.join(named, "aoguid", "left_semi")


def ancestors(requests: DataFrame, nodes: DataFrame, request_key: str = "request_id") -> DataFrame:
    """Each request's start object and all its ancestors, one row per hop.

    Requests sharing a start are walked once: walks run per distinct start and
    are joined back to the requests afterwards.
    """
    fields = ["aoguid", "parentguid", "aolevel", "formalname", "shortname", "id"]
    distinct_starts = requests.select("aoguid").where(F.col("aoguid").isNotNull()).distinct()
    starts = nodes.join(distinct_starts, "aoguid", "left_semi").select(
        F.col("aoguid").alias("walk_id"), *fields
    )
    # Every hop moves the table it looks parents up in, so that holds only rows that are parents.
    checkpoint_root(nodes.sparkSession)
    parents = parent_rows(nodes.select(*fields)).checkpoint()
    walk = walk_up(starts, parents, fields)
    chains = requests.select(request_key, F.col("aoguid").alias("walk_id")).join(walk, "walk_id")
    return chains.select(
        request_key, F.col("hop").cast("int").alias("hop"), "id", "aoguid", "parentguid", "aolevel", "formalname", "shortname"
    )


def ancestor_arrays(chains: DataFrame, request_key: str = "request_id") -> DataFrame:
    """Fold each request's chain into aligned arrays ordered by level descending, then hop."""
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                (-F.col("aolevel").cast("int")).alias("k1"),
                F.col("hop").alias("k2"),
                "formalname", "shortname", "aoguid", "parentguid", "aolevel", "id",
            )
        )
    )
    folded = chains.groupBy(request_key).agg(
        ordered.alias("_m"), F.min_by("aoguid", "hop").alias("uuid")
    )
    return folded.select(
        request_key,
        "uuid",
        F.col("_m.formalname").alias("formalnames"),
        F.col("_m.shortname").alias("shortnames"),
        F.col("_m.aoguid").alias("aoguids"),
        F.col("_m.parentguid").alias("parentguids"),
        F.col("_m.aolevel").alias("aolevels"),
        F.col("_m.id").alias("ids"),
    )


def unnest_columns(rows: DataFrame, key: str, arrays: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per key and 1-based array position; shorter arrays are padded with nulls."""
    zipped = F.arrays_zip(*[F.col(a).alias(n) for a, n in zip(arrays, names)])
    exploded = rows.select(key, F.posexplode(zipped).alias("_pos", "_e"))
    return exploded.select(
        key, (F.col("_pos") + 1).cast("int").alias("pos"), *[F.col("_e").getField(n).alias(n) for n in names]
    )


def resolve_version(history: DataFrame) -> DataFrame:
    """One version per object: its actual row, else an old row with the object's largest status.

    Ties go to the lowest ``aoid``.  A single window pass partitioned by
    ``aoguid``: the groups are one object's versions, a handful of rows.
    """
    by_obj = Window.partitionBy("aoguid")
    ranked = history.withColumn("_maxcurr", F.max("currstatus").over(by_obj)).where(
        (F.col("actstatus") == 1) | ((F.col("actstatus") == 0) & (F.col("currstatus") == F.col("_maxcurr")))
    )
    pick = Window.partitionBy("aoguid").orderBy(
        F.when(F.col("actstatus") == 1, 0).otherwise(1), F.col("aoid").asc_nulls_last()
    )
    return ranked.withColumn("_rn", F.row_number().over(pick)).where("_rn = 1").drop("_rn", "_maxcurr")


def history_chain(requests: DataFrame, history: DataFrame, request_key: str = "request_id") -> DataFrame:
    """Walk up through the history choosing one version per object.

    A request with a ``currstatus`` pins its start to the version with that
    status (lowest ``aoid``), with no fallback; every other object uses
    :func:`resolve_version`.  A start or parent without a version yields one
    all-null row at its hop and ends the walk.
    """
    fields = ["aoguid", "parentguid", "aoid", "currstatus", "actstatus", "aolevel", "shortname", "formalname"]
    resolved = resolve_version(history).select(*fields)
    free = requests.where(F.col("currstatus").isNull()).select(request_key, "aoguid")
    pinned_req = requests.where(F.col("currstatus").isNotNull()).select(request_key, "aoguid", "currstatus")
    pick = Window.partitionBy(request_key).orderBy(F.col("aoid").asc_nulls_last())
    # Requests are keyed, so a pinned start is picked per request among its few versions.
    pinned = (
        pinned_req.alias("r")
        .join(history.select(*fields).alias("h"), (F.col("r.aoguid") == F.col("h.aoguid")) & (F.col("r.currstatus") == F.col("h.currstatus")))
        .select(F.col(f"r.{request_key}").alias(request_key), *[F.col(f"h.{f}").alias(f) for f in fields])
        .withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .drop("_rn")
    )
    free_starts = free.join(resolved, "aoguid").select(request_key, *fields)
    starts = free_starts.unionByName(pinned).withColumnRenamed(request_key, "walk_id")
    walk = walk_up(starts, resolved, fields, emit_missing=True)
    walk = walk.withColumnRenamed("walk_id", request_key)
    null_row = [F.lit(None).cast(resolved.schema[f].dataType).alias(f) for f in fields]
    unknown = requests.join(starts.select(F.col("walk_id").alias(request_key)), request_key, "left_anti").select(
        request_key, F.lit(0).alias("hop"), *null_row
    )
    out = walk.unionByName(unknown)
    return out.select(
        request_key, F.col("hop").cast("int").alias("hop"), "aoid", "aoguid", "currstatus", "actstatus", "aolevel", "shortname", "formalname"
    )


def region_utc_offset(addresses: DataFrame, offsets: DataFrame) -> DataFrame:
    """Each address's root object and that root region's UTC offset.

    The root is null when the walk ends at a missing parent or a loop.  The
    offsets are one row per region, a bounded dimension that is broadcast
    after its size is checked.
    """
    parents = parent_rows(addresses).select(F.col("aoguid").alias("walk_id"), "aoguid", "parentguid")
    ends = walk_ends(walk_up(parents, parents, ["aoguid", "parentguid"])).where(F.col("end") == "root")
    above = ends.select(F.col("walk_id").alias("parentguid"), F.col("last_aoguid").alias("_root"))
    roots = addresses.select("id", "aoguid", "parentguid").join(above, "parentguid", "left").select(
        "id", F.when(F.col("parentguid").isNull(), F.col("aoguid")).otherwise(F.col("_root")).alias("root_aoguid")
    )
    dim = bounded_broadcast(offsets.select(F.col("aoguid").alias("root_aoguid"), "utc_hour"))
    return roots.join(dim, "root_aoguid", "left").select("id", "root_aoguid", F.col("utc_hour").cast("int"))


def orphan_check(addresses: DataFrame) -> DataFrame:
    """Rows whose non-null parent matches no row's ``aoguid``."""
    keys = addresses.select(F.col("aoguid").alias("parentguid")).distinct()
    return (
        addresses.where(F.col("parentguid").isNotNull())
        .join(keys, "parentguid", "left_anti")
        .select("id", "aoguid", "parentguid")
    )


def cycle_check(addresses: DataFrame) -> DataFrame:
    """Rows whose parent chain loops; ``on_cycle`` when the row itself is reached again."""
    parents = parent_rows(addresses).select(F.col("aoguid").alias("walk_id"), "aoguid", "parentguid")
    looping = walk_ends(walk_up(parents, parents, ["aoguid", "parentguid"])).where(F.col("end") == "revisit").select(
        F.col("walk_id").alias("_guid"), (F.col("last_parentguid") == F.col("start_aoguid")).alias("_again")
    )
    # A row on a loop is a parent itself; all others only lead there.
    led = addresses.select("id", "aoguid", "parentguid").join(looping.select(F.col("_guid").alias("parentguid")), "parentguid")
    return led.join(looping, F.col("aoguid") == F.col("_guid"), "left").select(
        "id", "aoguid", F.coalesce("_again", F.lit(False)).alias("on_cycle")
    )


def full_addresses(addresses: DataFrame, seeds: DataFrame) -> DataFrame:
    """Root-first 'name type' text of each seed's whole chain and the chain's length."""
    fields = ["aoguid", "parentguid", "formalname", "shortname"]
    parents = parent_rows(addresses).select(F.col("aoguid").alias("walk_id"), *fields)
    piece = F.concat("formalname", F.lit(" "), "shortname")
    chains = walk_up(parents, parents, fields).groupBy("walk_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("hop")).alias("k"), piece.alias("p")))).alias("_p")
    ).select("walk_id", F.col("_p.p").alias("pieces"))
    own = chains.select(F.col("walk_id").alias("aoguid"), F.col("pieces").alias("_own"))
    above = chains.select(F.col("walk_id").alias("parentguid"), F.col("pieces").alias("_above"))
    # A parent has its own chain, which on a loop differs from its parent's with one more piece.
    lines = seeds.select("id", *fields).join(own, "aoguid", "left").join(above, "parentguid", "left")
    lines = lines.withColumn("_p", F.coalesce("_own", F.concat("_above", F.array(piece)), F.array(piece)))
    return lines.select("id", "aoguid", F.array_join("_p", ", ").alias("full_address"), F.size("_p").alias("depth"))


def scoped_path(history: DataFrame, ancestors: int = 3) -> DataFrame:
    """Each actual record with ``ancestors`` parents that are actual, in its region and other rows.

    Several qualifying parents give one row per combination.
    """
    fields = ["id", "aoguid", "parentguid", "regioncode", "formalname", "shortname", "aolevel", "centstatus"]
    actual = history.where(F.col("actstatus") == 1).select(*fields)
    df = actual.select(F.col("id").alias("seed_id"), F.struct(*fields).alias("s0"))
    for k in range(1, ancestors + 1):
        hop = actual.select(
            F.col("aoguid").alias("_g"), F.col("regioncode").alias("_r"), F.col("id").alias("_i"), F.struct(*fields).alias(f"s{k}")
        )
        prev = df[f"s{k - 1}"]
        cond = (prev["parentguid"] == hop["_g"]) & (prev["regioncode"] == hop["_r"]) & (prev["id"] != hop["_i"])
        df = df.join(hop, cond, "left").drop("_g", "_r", "_i")
    slots = ancestors + 1

    def arr(f: str) -> Column:
        return F.array(*[F.col(f"s{i}").getField(f) for i in range(slots)])

    return df.select(
        "seed_id",
        arr("id").alias("ids"),
        arr("aoguid").alias("aoguids"),
        arr("formalname").alias("formalnames"),
        arr("shortname").alias("shortnames"),
        arr("aolevel").alias("aolevels"),
        arr("centstatus").alias("centstatuses"),
    )


def actual_parents(history: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One actual row per object (lowest ``aoid`` among several), the parent table of history walks."""
    pick = Window.partitionBy("aoguid").orderBy(F.col("aoid").asc_nulls_last())
    return (
        history.where(F.col("actstatus") == 1)
        .withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .select(*fields)
    )


def ancestors_by_name(history: DataFrame, matches: DataFrame) -> DataFrame:
    """Each matching history row, of any status, with its chain of actual ancestors."""
    fields = ["aoid", "aoguid", "parentguid", "aolevel", "formalname", "shortname", "actstatus"]
    parents = actual_parents(history, fields)
    starts = matches.select(F.col("aoid").alias("walk_id"), *fields)
    walk = walk_up(starts, parents, fields, visit_key="aoid")
    return walk.select(
        F.col("walk_id").alias("match_aoid"),
        F.col("hop").cast("int").alias("hop"),
        "aoid", "aoguid", "aolevel", "formalname", "shortname", "actstatus",
    )
