"""Record checks applied to raw release records before they are loaded.

Raw records are text; the checks decide whether each one may be loaded:
a GUID of the wrong length, a record that is not the object's latest
version, or a value that breaks its column's type or width sets the record
aside with its reason, and the load goes on without it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazetteer.schema import (
    ADDRESS_TYPES,
    ATTRIBUTE_NAMES,
    GUID_LENGTH,
    GUID_NAMES,
    REQUIRED_NAMES,
    WIDTHS,
)

# Identifier columns compared as lower-case text once loaded.
LOWER_CASE_COLUMNS = ["aoguid", "parentguid", "aoid", "previd", "nextid", "normdoc"]


def guid_ok(prefix: str = "") -> Column:
    """False when a present record, object or parent GUID is not 36 characters long."""
    ok = F.lit(True)
    for g in GUID_NAMES:
        c = F.col(prefix + g)
        ok = ok & (c.isNull() | (F.length(c) == GUID_LENGTH))
    return ok


def is_actual(actstatus: Column) -> Column:
    """False when ACTSTATUS is absent, exactly '' or exactly '0'."""
    return actstatus.isNotNull() & (actstatus != "") & (actstatus != "0")


def _smallint(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("smallint"))


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def _boolean(text: Column) -> Column:
    return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))


def typed_value(name: str, text: Column) -> Column:
    """A raw attribute converted to its column's type; null when it does not convert."""
    kind = ADDRESS_TYPES[name]
    if isinstance(kind, T.ShortType):
        return _smallint(text)
    if isinstance(kind, T.DateType):
        return _date(text)
    if isinstance(kind, T.BooleanType):
        return _boolean(text)
    return text


def type_ok(name: str, text: Column) -> Column:
    """False when a present value is not a valid value of its column's type."""
    kind = ADDRESS_TYPES[name]
    if isinstance(kind, T.StringType):
        return F.lit(True)
    return text.isNull() | typed_value(name, text).isNotNull()


def width_ok(name: str, text: Column) -> Column:
    """False when a present text value is wider than its column allows."""
    if name not in WIDTHS:
        return F.lit(True)
    return text.isNull() | (F.length(text) <= WIDTHS[name])


def values_ok(names: Sequence[str] = ATTRIBUTE_NAMES) -> Column:
    """Every present value passes its type and width rules."""
    ok = F.lit(True)
    for n in names:
        ok = ok & type_ok(n, F.col(n)) & width_ok(n, F.col(n))
    return ok


def outcome() -> Column:
    """The first failing check of a raw record: 'bad_guid', 'not_actual', 'invalid', else null."""
    return (
        F.when(~guid_ok(), F.lit("bad_guid"))
        .when(~is_actual(F.col("actstatus")), F.lit("not_actual"))
        .when(~values_ok(), F.lit("invalid"))
    )


def conform(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Raw text attributes cast to the address types; a failed cast gives null, never a dropped row."""
    return rows.select(*keep, *[typed_value(n, F.col(n)).alias(n) for n in ATTRIBUTE_NAMES])


def quarantine_reasons(known_object: Column) -> Column:
    """Every broken rule of a raw record, in column order: 'type:COL', 'width:COL', 'null:COL'.

    A missing required value counts only for an object the snapshot does not
    hold (``known_object`` false), since a patch may leave it out.
    """
    reasons = []
    for n in ATTRIBUTE_NAMES:
        c = F.col(n)
        if not isinstance(ADDRESS_TYPES[n], T.StringType):
            reasons.append(F.when(~type_ok(n, c), F.lit(f"type:{n}")))
        if n in WIDTHS:
            reasons.append(F.when(~width_ok(n, c), F.lit(f"width:{n}")))
        if n in REQUIRED_NAMES:
            reasons.append(F.when(c.isNull() & ~known_object, F.lit(f"null:{n}")))
    return F.array_compact(F.array(*reasons))


def complete() -> Column:
    """Every required column is present."""
    ok = F.lit(True)
    for n in REQUIRED_NAMES:
        ok = ok & F.col(n).isNotNull()
    return ok


def lower_identifiers(rows: DataFrame) -> DataFrame:
    """GUID columns lower-cased."""
    return rows.withColumns({c: F.lower(F.col(c)) for c in LOWER_CASE_COLUMNS})


def duplicate_keys(table: DataFrame, table_name: str, key: str, label: str | None = None) -> DataFrame:
    """Key values held by two or more rows (nulls ignored), with their row counts."""
    counts = table.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key_value")).count()
    return counts.where(F.col("count") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.lit(label or key).alias("key_column"),
        "key_value",
        F.col("count").alias("rows"),
    )
