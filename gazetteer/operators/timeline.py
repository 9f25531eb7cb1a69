"""Address texts through time: the names of a whole chain, each as it was on the day.

Periods run from their first day up to, but without, their last.  Versions of
an object may overlap or leave gaps; they are first turned into periods that
do neither.  Chains are then followed as on one day, except that a step splits
a period wherever the next object has another version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.functions.formatting import piece
from gazetteer.sources.tables import checkpoint_root

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def merge_periods(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Join periods (since, until) of equal ``keys`` that follow each other with equal ``values``."""
    by_day = Window.partitionBy(*keys).orderBy("since")
    held = F.struct(*values)
    goes_on = (F.lag("until").over(by_day) == F.col("since")) & F.lag(held).over(by_day).eqNullSafe(held)
    runs = rows.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_run", F.sum("_new").over(by_day))
    merged = runs.groupBy(*keys, "_run").agg(F.min("since").alias("since"), F.max("until").alias("until"), *[F.first(v).alias(v) for v in values])
    return merged.drop("_run")


def object_periods(history: DataFrame) -> DataFrame:
    """What each object was through all time: aoguid, since, until, exists, parentguid, piece.

    Of several versions on a day, the one that started last counts, then the
    lowest ``aoid``.  Days without a version are periods that do not ``exist``.
    """
    versions = history.where("startdate < enddate").select("aoguid", "aoid", "parentguid", piece(F.col("formalname"), F.col("shortname")).alias("piece"), "startdate", "enddate")
    always = F.array("startdate", "enddate", F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    days = versions.select("aoguid", F.explode(always).alias("since")).distinct()
    spans = days.withColumn("until", F.lead("since").over(Window.partitionBy("aoguid").orderBy("since"))).where("until is not null")
    v, s = versions.alias("v"), spans.alias("s")
    covers = (F.col("v.aoguid") == F.col("s.aoguid")) & (F.col("v.startdate") <= F.col("s.since")) & (F.col("v.enddate") > F.col("s.since"))
    chosen = s.join(v, covers, "left").groupBy("s.aoguid", "s.since", "s.until").agg(
        F.min_by(F.struct("v.parentguid", "v.piece", "v.aoid"), F.struct(-F.unix_date("v.startdate"), F.col("v.aoid"))).alias("v")
    )
    found = chosen.select("aoguid", "since", "until", F.col("v.aoid").isNotNull().alias("exists"), "v.parentguid", "v.piece")
    return merge_periods(found, ["aoguid"], ["exists", "parentguid", "piece"])


def parent_texts(periods: DataFrame) -> DataFrame:
    """The full address of every object that some period names as parent, through all time: aoguid, since, until, text.

    ``text`` is null where the object does not exist or nothing in its chain has a name.
    """
    checkpoint_root(periods.sparkSession)
    named = periods.select(F.col("parentguid").alias("aoguid")).where("aoguid is not null").distinct()
    parents = periods.join(named, "aoguid", "left_semi").checkpoint()
    step = parents.select(F.col("aoguid").alias("next"), F.struct("since", "until", "exists", "parentguid", "piece").alias("p"))
    state = parents.select(
        "aoguid", "since", "until", F.when(F.col("exists"), F.col("parentguid")).alias("next"), F.array("piece").alias("pieces"), F.array("aoguid").alias("visited")
    )
    parts = []
    while True:
        parts.append(state.where("next is null").select("aoguid", "since", "until", "pieces"))
        going = state.where("next is not null")
        if going.isEmpty():
            break
        meets = (going["next"] == step["next"]) & (F.col("p.since") < F.col("until")) & (F.col("p.until") > F.col("since"))
        met = going.join(step, meets, "left").drop(step["next"])
        # The chain ends at a parent that is missing, does not exist then, or was visited.
        on = F.coalesce(F.col("p.exists"), F.lit(False)) & ~F.array_contains("visited", F.col("next"))
        state = met.select(
            "aoguid",
            F.greatest("since", "p.since").alias("since"),
            F.least("until", "p.until").alias("until"),
            F.when(on, F.col("p.parentguid")).alias("next"),
            F.when(on, F.concat(F.array("p.piece"), "pieces")).otherwise(F.col("pieces")).alias("pieces"),
            F.when(on, F.concat("visited", F.array("next"))).otherwise(F.col("visited")).alias("visited"),
        ).checkpoint()
    ended = parts[0]
    for part in parts[1:]:
        ended = ended.unionByName(part)
    left = F.array_compact("pieces")
    texts = ended.select("aoguid", "since", "until", F.when(F.size(left) > 0, F.array_join(left, ", ")).alias("text"))
    return merge_periods(texts, ["aoguid"], ["text"])


def address_text_history(history: DataFrame) -> DataFrame:
    """Every object's full address through time: aoguid, valid_from, valid_to, full_address.

    A new period begins when the text changes, be it by the object's own
    version or by that of any ancestor; periods of one object never overlap.
    """
    checkpoint_root(history.sparkSession)
    periods = object_periods(history).checkpoint()
    texts = parent_texts(periods).checkpoint()
    own = periods.where("exists")
    # Parents have their own text, which on a loop is not their parent's with one more piece.
    t = texts.select(F.col("aoguid").alias("_of"), F.col("since").alias("_since"), F.col("until").alias("_until"), "text")
    parents = texts.select("aoguid").distinct().withColumn("_parent", F.lit(True))
    marked = own.join(parents, "aoguid", "left").withColumn("_via", F.when(F.col("_parent"), F.col("aoguid")).otherwise(F.col("parentguid")))
    met = marked.join(t, (F.col("_via") == F.col("_of")) & (F.col("_since") < F.col("until")) & (F.col("_until") > F.col("since")), "left")
    lines = met.select(
        "aoguid",
        F.greatest("since", "_since").alias("since"),
        F.least("until", "_until").alias("until"),
        F.when(F.col("_parent"), F.coalesce("text", F.lit(""))).otherwise(F.concat_ws(", ", "text", "piece")).alias("full_address"),
    )
    merged = merge_periods(lines, ["aoguid"], ["full_address"])
    return merged.select("aoguid", F.col("since").alias("valid_from"), F.col("until").alias("valid_to"), "full_address")
