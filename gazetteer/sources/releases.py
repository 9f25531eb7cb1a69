"""Release sources: landed release records, release XML files and manifests.

A release arrives as XML files holding one ``<Object .../>`` element per
address record, every value in an upper-case attribute.  The landing table
keeps one row per element (``release_id``, ``file_name``, ``rec_no``,
``landed_at``, ``object_xml``); :func:`read_release_files` reads the same
elements straight from XML files.  Attributes are parsed by Spark's XML
reader with a fixed all-text schema: an absent attribute is null, an empty
one is '', and nothing is inferred or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazetteer.functions.xml import well_formed
from gazetteer.operators.sizing import bounded_broadcast
from gazetteer.schema import ATTRIBUTE_NAMES

# Release files with address objects: AS_ADDROBJ*.XML, case-sensitive.
ADDRESS_FILE_PATTERN = r"^AS_ADDROBJ.*\.XML$"

_ELEMENT_OPTIONS = {"attributePrefix": "", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def attribute_schema() -> T.StructType:
    """All-text schema of an Object element: one upper-case attribute per address column."""
    return T.StructType([T.StructField(n.upper(), T.StringType()) for n in ATTRIBUTE_NAMES])


def is_object_element(xml: Column) -> Column:
    """True for an ``<Object`` element (other elements, such as houses, are skipped)."""
    return xml.rlike(r"^\s*<Object[\s/>]")


def with_attributes(elements: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the address attributes of each Object element as lower-case text columns.

    The parsed element becomes a row of its own, so that later filters use
    the values instead of parsing the element again.
    """
    parsed = F.from_xml("object_xml", attribute_schema(), _ELEMENT_OPTIONS)
    rows = elements.select(*keep, F.inline(F.array(parsed)))
    return rows.select(*keep, *[F.col(n.upper()).alias(n) for n in ATTRIBUTE_NAMES])


def parse_objects(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per Object element of the landing table, ``keep`` columns first."""
    objects = records.where(is_object_element(F.col("object_xml")))
    return with_attributes(objects, keep)


def distinct_elements(records: DataFrame) -> DataFrame:
    """Landing rows with copies removed: rows equal in file, landing time and position are one."""
    return records.dropDuplicates(["file_name", "landed_at", "rec_no"])


def address_files(records: DataFrame) -> DataFrame:
    """Elements of address-object files only, a file delivered twice read once (earliest landing).

    The earliest landing per file is a small aggregate (one row per file),
    joined back after a size check.
    """
    files = records.where(F.col("file_name").rlike(ADDRESS_FILE_PATTERN))
    first = files.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    chosen = files.join(bounded_broadcast(first), ["file_name", "landed_at"], "left_semi")
    return chosen.dropDuplicates(["file_name", "rec_no"])


def release_objects(records: DataFrame) -> DataFrame:
    """Object elements of the address files of the given landing rows, with their record order."""
    objs = parse_objects(address_files(records), ["release_id", "file_name", "rec_no", "landed_at"])
    return objs.withColumn("seq", F.struct("release_id", "file_name", "rec_no"))


def read_release_files(spark: SparkSession, path: str) -> DataFrame:
    """Object elements read from release XML files under ``path`` (only AS_ADDROBJ*.XML).

    Files are read as text split at each ``<Object `` tag, so one large file
    is spread over many tasks; every element is then parsed with the fixed
    schema.  ``rec_no`` orders elements within a file (block start, then
    position inside the block); it is an order, not a dense numbering.
    """
    raw = (
        spark.read.option("lineSep", "<Object ")
        .option("pathGlobFilter", "AS_ADDROBJ*.XML")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    body = F.regexp_replace(F.col("value"), r"</AddressObjects>\s*$", "")
    elements = raw.where(F.col("value").rlike(r"^[^<]*=")).select(
        "file_name",
        F.struct("_block", "_pos").alias("rec_no"),
        F.concat(F.lit("<Object "), body).alias("object_xml"),
    )
    return with_attributes(elements, ["file_name", "rec_no"])


# ---------------------------------------------------------------------------
# Manifests


def latest_manifests(parsed: DataFrame) -> DataFrame:
    """One parsed manifest per version: the latest with an address, else the latest."""
    rank = F.struct(F.col("url").isNotNull() & (F.col("url") != ""), F.col("fetched_at"))
    best = parsed.where("version_id is not null").groupBy("version_id").agg(
        F.max_by(F.struct("description", "release_date", "url", "error"), rank).alias("m")
    )
    return best.select("version_id", "m.*")


def parse_manifests(manifests: DataFrame, complete: bool = False) -> DataFrame:
    """Version id, description, release date and download address of each fetched manifest.

    Elements are found at any depth.  The release date is the first
    d.m.yyyy date in the description; ``error`` is 'missing url' when the
    chosen address element is absent or empty.
    """
    doc = F.col("manifest_xml")
    url_tag = "CompleteXmlUrl" if complete else "DeltaXmlUrl"

    def first(tag: str) -> Column:
        return F.when(well_formed(doc), F.try_element_at(F.xpath(doc, F.lit(f"//{tag}/text()")), F.lit(1)))

    description = first("TextVersion")
    date_text = F.regexp_extract(description, r"(\d{1,2}\.\d{1,2}\.\d{4})", 1)
    release_date = F.when(date_text != "", F.try_to_date(date_text, "d.M.yyyy"))
    url = first(url_tag)
    return manifests.select(
        "fetched_at",
        first("VersionId").try_cast("int").alias("version_id"),
        description.alias("description"),
        release_date.alias("release_date"),
        url.alias("url"),
        F.when(url.isNull() | (url == ""), F.lit("missing url")).alias("error"),
    )
