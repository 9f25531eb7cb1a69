"""Keeping and checking the version history.

Each row of the history is one version of an object, keyed by ``aoid``.  A new
actual version retires the one before it, which then names its successor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.operators.delta import assign_ids, fold_records
from gazetteer.operators.sizing import bounded_broadcast
from gazetteer.schema import ADDRESS_NAMES, ADDRESS_TYPES, ATTRIBUTE_NAMES
from gazetteer.sources.tables import checkpoint_root


def retirements(states: DataFrame) -> DataFrame:
    """What new actual versions change in older ones, as partial records: aoid, seq, actstatus, nextid, enddate.

    ``states`` has a row for each stored version (``seq`` null) and each record
    that writes one: aoid, aoguid, actstatus, startdate, seq.  An actual
    version ends with the next actual record of its object, unless it has been
    written again by then.
    """
    record = F.when(F.col("seq").isNotNull() & (F.col("actstatus") == 1), F.struct("seq", "aoid", "startdate"))
    later = Window.partitionBy("aoguid").orderBy(F.desc_nulls_last("seq")).rowsBetween(Window.unboundedPreceding, -1)
    rewritten = F.lead("seq").over(Window.partitionBy("aoid").orderBy(F.asc_nulls_first("seq")))
    ended = states.withColumns({"by": F.last(record, ignorenulls=True).over(later), "rewritten": rewritten}).where(
        (F.col("actstatus") == 1) & (F.col("by.aoid") != F.col("aoid")) & (F.col("rewritten").isNull() | (F.col("by.seq") < F.col("rewritten")))
    )
    return ended.select(
        "aoid", F.col("by.seq").alias("seq"), F.lit(0).cast("smallint").alias("actstatus"), F.col("by.aoid").alias("nextid"), F.col("by.startdate").alias("enddate")
    )


def apply_versions(history: DataFrame, records: DataFrame) -> DataFrame:
    """The history after applying typed, complete ``records`` one after another in the order of ``seq``.

    A record whose ``aoid`` is known overwrites that version with what it
    holds; any other becomes a new version with an id above the largest.  An
    actual record retires the other actual versions of its object: they lose
    their status, end when it starts, and name it as the next.  ``records``
    is read several times, so callers pass stored rows.
    """
    ids = records.select("aoid", F.lit(True).alias("_written")).distinct()
    objects = records.select("aoguid", F.lit(True).alias("_moved")).distinct()
    marked = history.select(*ADDRESS_NAMES).join(bounded_broadcast(ids), "aoid", "left").join(bounded_broadcast(objects), "aoguid", "left")
    touched = F.coalesce("_written", "_moved", F.lit(False))
    checkpoint_root(history.sparkSession)
    old = marked.where(touched).select(*ADDRESS_NAMES).checkpoint()

    fields = ["aoid", "aoguid", "actstatus", "startdate"]
    seq = records.schema["seq"].dataType
    states = records.select(*fields, "seq").unionByName(old.select(*fields, F.lit(None).cast(seq).alias("seq")))
    written = records.select(*ATTRIBUTE_NAMES, "seq").unionByName(retirements(states), allowMissingColumns=True)
    folded = fold_records(written, "aoid", "seq", [n for n in ATTRIBUTE_NAMES if n != "aoid"]).drop("records").checkpoint()

    base = history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = folded.join(old.select("aoid"), "aoid", "left_anti")
    folded = folded.join(assign_ids(new, "aoid", int(base)), "aoid", "left")
    merged = old.alias("o").join(folded.alias("n"), "aoid", "full").select(
        *[F.col("aoid") if n == "aoid" else F.coalesce(f"o.{n}", f"n.{n}").alias(n) if n == "id" else F.coalesce(f"n.{n}", f"o.{n}").cast(ADDRESS_TYPES[n]).alias(n) for n in ADDRESS_NAMES]
    )
    return marked.where(~touched).select(*ADDRESS_NAMES).unionByName(merged)


def latest_records(history: DataFrame) -> DataFrame:
    """The version that finally replaced each one: aoid, latest_aoid, steps and ending.

    Each version points at its successor.  Every round replaces a pointer by
    that of the version it points at, so a chain's length halves each time.
    ``ending`` is 'complete', 'broken' (the last version names one that is not
    stored) or 'loop'; a loop has no latest version.
    """
    checkpoint_root(history.sparkSession)
    known = history.select(F.col("aoid").alias("nextid"), F.lit(True).alias("_known")).distinct()
    rows = history.select("aoid", "nextid").join(known, "nextid", "left").checkpoint()
    moving = rows.where("_known").select("aoid", F.col("nextid").alias("to"), F.lit(1).alias("steps"))
    ending = F.when(F.col("nextid").isNull(), "complete").otherwise("broken").alias("ending")
    last = rows.where("_known is null").select("aoid", F.col("aoid").alias("latest_aoid"), F.lit(0).alias("steps"), ending)
    # Versions that replaced none are nobody's end.
    settled = last.join(moving.select(F.col("to").alias("aoid")), "aoid", "left_semi").checkpoint()
    result = last
    while True:
        ends = settled.select(F.col("aoid").alias("to"), "latest_aoid", F.col("steps").alias("_more"), "ending")
        arrived = moving.join(ends, "to").select("aoid", "latest_aoid", (F.col("steps") + F.col("_more")).alias("steps"), "ending").checkpoint()
        if arrived.isEmpty():
            break  # a longer chain would have had a part that arrives now, so all that is left goes round
        settled, result = settled.unionByName(arrived), result.unionByName(arrived)
        ahead = moving.select(F.col("aoid").alias("to"), F.col("to").alias("_far"), F.col("steps").alias("_more"))
        left = moving.join(arrived.select("aoid"), "aoid", "left_anti")
        moving = left.join(ahead, "to").select("aoid", F.col("_far").alias("to"), (F.col("steps") + F.col("_more")).alias("steps")).checkpoint()
    return result.unionByName(
        moving.select("aoid", F.lit(None).cast("string").alias("latest_aoid"), F.lit(None).cast("int").alias("steps"), F.lit("loop").alias("ending"))
    )


def audit_versions(history: DataFrame) -> DataFrame:
    """Every version that contradicts the others of its object: id, problem, aoid, aoguid.

    Problems: 'no_actual', 'several_actual', 'empty_period', 'overlap' (a day
    in common with another version), 'gap' (nothing follows its end, though
    the object goes on later), 'bad_next' and 'bad_previous' (a link that the
    other version does not return).  A version may have several.
    """
    rows = history.select("id", "aoid", "aoguid", "previd", "nextid", "actstatus", "startdate", "enddate")
    whole = Window.partitionBy("aoguid")
    lasting = F.col("startdate") < F.col("enddate")
    # Each end is a day of its own in the order of starts, so that what covers it has begun before or then.
    start = rows.select("*", F.col("startdate").alias("day"), F.lit(False).alias("asks"), F.when(lasting, F.col("enddate")).alias("until"))
    end = rows.select("*", F.col("enddate").alias("day"), F.lit(True).alias("asks"), F.lit(None).cast("date").alias("until"))
    by_day = whole.orderBy("day", "asks", "id")
    seen = start.unionByName(end).withColumns({
        "_before": F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        "_next": F.last(F.when(~F.col("asks") & lasting, F.col("startdate")), ignorenulls=True).over(
            whole.orderBy(F.desc("day"), F.desc("asks"), F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)),
    })
    ends = seen.where("asks").select("id", (F.coalesce("_before", "enddate") <= F.col("enddate")).alias("_open"))
    checks = seen.where("not asks").withColumns({
        "_actual": F.sum((F.col("actstatus") == 1).cast("int")).over(whole), "_latest": F.max("enddate").over(whole),
    }).join(ends, "id")
    returned = lambda there, back: rows.select(
        "aoguid", F.col("aoid").alias(there), F.col(back).alias("aoid"), F.lit(True).alias(f"_{there}")
    ).where(F.col("aoid").isNotNull()).distinct()
    checks = checks.join(returned("nextid", "previd"), ["aoguid", "nextid", "aoid"], "left").join(returned("previd", "nextid"), ["aoguid", "previd", "aoid"], "left")
    shares = lasting & ((F.col("_before") > F.col("startdate")) | (F.col("_next") < F.col("enddate")))
    problems = {
        "no_actual": F.coalesce("_actual", F.lit(0)) == 0,
        "several_actual": (F.col("actstatus") == 1) & (F.col("_actual") > 1),
        "empty_period": ~lasting,
        "overlap": shares,
        "gap": (F.col("enddate") < F.col("_latest")) & F.col("_open"),
        "bad_next": F.col("nextid").isNotNull() & F.col("_nextid").isNull(),
        "bad_previous": F.col("previd").isNotNull() & F.col("_previd").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(is_so, F.lit(name)) for name, is_so in problems.items()]))
    return checks.select("id", F.explode(found).alias("problem"), "aoid", "aoguid")
