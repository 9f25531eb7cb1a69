"""XML column helpers: well-formedness, XPath extraction and record shredding.

Spark's XPath functions fail the whole query on a malformed document, so
every extraction is guarded by :func:`well_formed`, which parses the
document with ``from_xml`` in permissive mode and looks for a corrupt-record
marker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreSurroundingSpaces": "false",
}


def well_formed(doc: Column) -> Column:
    """True when the text is one XML document, false when it is not, null for null.

    Spark's parser stops at the end of the first element.  So the text is
    wrapped in an outer element, which must then hold one element and, besides
    comments and white space, nothing else.
    """
    body = F.regexp_replace(doc, r"^\s*(<\?xml[^>]*\?>)?\s*(<!DOCTYPE[^>\[]*>)?", "")
    wrapped = F.concat(F.lit("<outer>"), body, F.lit("</outer>"))
    probe = T.StructType([T.StructField("_unused", T.StringType()), T.StructField("_corrupt", T.StringType())])
    parses = F.from_xml(wrapped, probe, _PARSE_OPTIONS)["_corrupt"].isNull()
    alone = F.xpath_boolean(wrapped, F.lit("count(/outer/*) = 1 and not(/outer/text()[normalize-space()])"))
    return F.when(doc.isNull(), F.lit(None)).when(parses, alone).otherwise(F.lit(False))


def text_path(path: str) -> str:
    """The path rule: a trailing '/' gets 'text()', '/text()' and '@name' stay, others get '/text()'."""
    if path.endswith("/"):
        return path + "text()"
    if path.endswith("/text()") or path.rsplit("/", 1)[-1].startswith("@"):
        return path
    return path + "/text()"


def extract_values(doc: Column, path: str) -> Column:
    """All text values at the path in document order, entity-decoded; null for a malformed document."""
    return F.when(well_formed(doc), F.xpath(doc, F.lit(text_path(path))))


def extract_first(doc: Column, path: str) -> Column:
    """The first text value at the path, or null."""
    return F.try_element_at(extract_values(doc, path), F.lit(1))


def extract_all(doc: Column, path: str) -> Column:
    """All text values joined with ', ' in document order; '' when there is none."""
    return F.array_join(extract_values(doc, path), ", ")


def extract_distinct(doc: Column, path: str) -> Column:
    """Distinct text values sorted in binary order and joined with ', '."""
    return F.array_join(F.array_sort(F.array_distinct(extract_values(doc, path))), ", ")


def record_array(doc: Column, root: str, container: str, record: str, fields: Sequence[str]) -> Column:
    """Records ``/<root>/<container>/<record>`` of a document as an array of structs.

    Each field is an array of the texts of that child element, in document
    order (an empty element gives '').  Records of several containers follow
    each other.  Null for a malformed document or another root element.
    """
    rec = T.StructType([T.StructField(f, T.ArrayType(T.StringType())) for f in fields])
    containers = T.ArrayType(T.StructType([T.StructField(record, T.ArrayType(rec))]))
    parsed = F.from_xml(doc, T.StructType([T.StructField(container, containers)]), _PARSE_OPTIONS)
    records = F.flatten(F.transform(parsed[container], lambda c: F.coalesce(c[record], F.array().cast(T.ArrayType(rec)))))
    return F.when(well_formed(doc), F.when(F.xpath_boolean(doc, F.lit(f"boolean(/{root})")), records))
