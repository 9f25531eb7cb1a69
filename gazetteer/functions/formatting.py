"""Column builders that format address paths for display and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazetteer.schema import PRIORITY_TEXT, STREET_TYPES


def piece(name: Column, kind: Column) -> Column:
    """'name type' with one space, or null when either part is null."""
    return F.concat(name, F.lit(" "), kind)


def join_pieces(pieces: Sequence[Column]) -> Column:
    """Join pieces with ', ' in the given order, skipping null pieces."""
    return F.concat_ws(", ", *pieces)


def full_name_from_arrays(names: Column, kinds: Column) -> Column:
    """Root-first full name from leaf-first aligned name and type arrays."""
    pieces = F.zip_with(names, kinds, lambda n, k: F.concat(n, F.lit(" "), k))
    return F.array_join(F.reverse(pieces), ", ")


def level_key(levels: Column) -> Column:
    """The path's non-null levels, leaf first, written one after another and read as a BIGINT."""
    text = F.array_join(F.transform(levels, lambda x: x.cast("string")), "")
    return F.when(text == "", F.lit(None)).otherwise(text).cast("bigint")


def joined_names(names: Column) -> Column:
    """The path's non-null names concatenated without separator."""
    return F.array_join(names, "")


def is_street(kind: Column) -> Column:
    """1 when the object type is exactly one of the street types, else 0."""
    return F.when(kind.isin(*STREET_TYPES), F.lit(1)).otherwise(F.lit(0))


def type_priority(kind: Column) -> Column:
    """1-based position of the upper-cased type inside the priority text, 0 if absent."""
    return F.position(F.upper(kind), F.lit(PRIORITY_TEXT)).cast("int")
