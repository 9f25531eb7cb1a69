"""Lookup jobs over the version history: autocomplete and identifier lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import lookup as L
from gazetteer.sources.tables import read_table

# The example region (the capital, region 77) and the typed word 'цен' ("cen...").
EXAMPLE_REGION = 77
EXAMPLE_WORD = "цен"
PREFIX_WORD = "Цен"
WORD_PREFIX = "лес"


def _hist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "addrobj_hist")


def live_scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Live district-to-street objects of the example region."""
    return L.live_scope(_hist(spark, folder), EXAMPLE_REGION).select("id", "aoid", "regioncode", "aolevel")


def prefix_name_filter(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose name starts with 'Цен', case-insensitively."""
    hist = _hist(spark, folder)
    return hist.where(F.coalesce(L.prefix_match(F.col("formalname"), F.lit(PREFIX_WORD)), F.lit(False))).select(
        "id", "formalname"
    )


def word_prefix_filter(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with a word starting with 'лес'."""
    hist = _hist(spark, folder)
    return hist.where(F.coalesce(L.word_prefix_match(F.col("formalname"), F.lit(WORD_PREFIX)), F.lit(False))).select(
        "id", "formalname"
    )


def suggestion_union(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped rows of the example region matching the example word either way."""
    scoped = L.live_scope(_hist(spark, folder), EXAMPLE_REGION)
    return scoped.where(L.suggestion_match(F.col("formalname"), F.lit(EXAMPLE_WORD))).select("id", "aoid", "formalname")


def autocomplete(spark: SparkSession, folder: str) -> DataFrame:
    """The example word's ranked suggestions in the example region."""
    return L.autocomplete(_hist(spark, folder), EXAMPLE_REGION, EXAMPLE_WORD)


def rank_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """All scoped objects of the example region ranked as suggestions."""
    return L.rank_suggestions(_hist(spark, folder), EXAMPLE_REGION)


def autocomplete_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Suggestions for every lookup request that has a region and a word."""
    requests = read_table(spark, folder, "lookup_requests").select("request_id", "region", "word")
    return L.batch_autocomplete(requests, _hist(spark, folder))


def address_by_record_id(spark: SparkSession, folder: str) -> DataFrame:
    """Full address for each requested region and record id (case-insensitive)."""
    requests = read_table(spark, folder, "lookup_requests").select("request_id", "region", "aoid")
    return L.address_lookup(requests, _hist(spark, folder), "aoid", ignore_case=True)


def address_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Full address for each requested region and registry code."""
    requests = read_table(spark, folder, "lookup_requests").select("request_id", "region", "code")
    return L.address_lookup(requests, _hist(spark, folder), "code", ignore_case=False)


def explode_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup request's code list as one row per item."""
    requests = read_table(spark, folder, "lookup_requests")
    return L.explode_list(requests, "request_id", "code_list")


def address_by_code_list(spark: SparkSession, folder: str) -> DataFrame:
    """Full address for every item of each request's code list."""
    requests = read_table(spark, folder, "lookup_requests").where(F.col("region").isNotNull())
    items = L.explode_list(requests, "request_id", "code_list", item="code")
    keyed = items.join(requests.select("request_id", "region"), "request_id").select(
        F.struct("request_id", "pos", "code").alias("_item"), "region", "code"
    )
    found = L.address_lookup(
        keyed.withColumnRenamed("_item", "request_id"), _hist(spark, folder), "code", ignore_case=False
    )
    return found.select(
        F.col("request_id.request_id").alias("request_id"),
        F.col("request_id.pos").alias("pos"),
        F.col("request_id.code").alias("code"),
        "aoid",
        "fullname",
    ).distinct()


LIVE_SCOPE_FILTER_SQL = """
SELECT id, aoid, regioncode, aolevel
FROM addrobj_hist
WHERE livestatus AND aolevel IN (3, 4, 5, 6, 7) AND TRY_CAST(regioncode AS INTEGER) = 77
"""
