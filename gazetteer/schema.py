"""Column model of the address registry.

Every table of addresses (the current snapshot, the version history and the
typed form of a release) shares these 39 columns, named in lower case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The address table's columns in storage order, with their Spark types.
ADDRESS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("aoguid", T.StringType()),
    ("formalname", T.StringType()),
    ("regioncode", T.StringType()),
    ("autocode", T.StringType()),
    ("areacode", T.StringType()),
    ("citycode", T.StringType()),
    ("ctarcode", T.StringType()),
    ("placecode", T.StringType()),
    ("streetcode", T.StringType()),
    ("extrcode", T.StringType()),
    ("sextcode", T.StringType()),
    ("offname", T.StringType()),
    ("postalcode", T.StringType()),
    ("ifnsfl", T.StringType()),
    ("terrifnsfl", T.StringType()),
    ("ifnsul", T.StringType()),
    ("terrifnsul", T.StringType()),
    ("okato", T.StringType()),
    ("oktmo", T.StringType()),
    ("updatedate", T.DateType()),
    ("shortname", T.StringType()),
    ("aolevel", T.ShortType()),
    ("parentguid", T.StringType()),
    ("aoid", T.StringType()),
    ("previd", T.StringType()),
    ("nextid", T.StringType()),
    ("code", T.StringType()),
    ("plaincode", T.StringType()),
    ("actstatus", T.ShortType()),
    ("centstatus", T.ShortType()),
    ("operstatus", T.ShortType()),
    ("currstatus", T.ShortType()),
    ("startdate", T.DateType()),
    ("enddate", T.DateType()),
    ("normdoc", T.StringType()),
    ("livestatus", T.BooleanType()),
    ("cadnum", T.StringType()),
    ("divtype", T.ShortType()),
]

ADDRESS_NAMES: list[str] = [n for n, _ in ADDRESS_COLUMNS]
ADDRESS_TYPES: dict[str, T.DataType] = dict(ADDRESS_COLUMNS)

# Columns carried by a release record: every address column except the surrogate id.
ATTRIBUTE_NAMES: list[str] = [n for n in ADDRESS_NAMES if n != "id"]

# Columns that may never be null in a stored address row.
REQUIRED_NAMES: list[str] = [
    "aoguid", "formalname", "regioncode", "autocode", "areacode", "citycode",
    "ctarcode", "placecode", "extrcode", "sextcode", "updatedate", "shortname",
    "aolevel", "aoid", "actstatus", "centstatus", "operstatus", "currstatus",
    "startdate", "enddate", "livestatus",
]

# Maximum text width, in characters, of the fixed-width code columns.
WIDTHS: dict[str, int] = {
    "regioncode": 2, "autocode": 1, "areacode": 3, "citycode": 3, "ctarcode": 3,
    "placecode": 3, "streetcode": 4, "extrcode": 4, "sextcode": 3,
    "postalcode": 6, "ifnsfl": 4, "terrifnsfl": 4, "ifnsul": 4, "terrifnsul": 4,
    "okato": 11, "oktmo": 11, "shortname": 10, "code": 17, "plaincode": 15,
    "cadnum": 120,
}

# Record, object and parent identifiers: 36-character GUID text.
GUID_NAMES: list[str] = ["aoid", "aoguid", "parentguid"]
GUID_LENGTH = 36

# Object types that count as streets when scoring search results.
STREET_TYPES: list[str] = ["ул", "ул.", "пл", "пер", "пр-кт", "проезд", "б-р"]

# Upper-cased type abbreviations searched for a suggestion's priority
# (1-based position of the type inside this text, 0 when absent).
PRIORITY_TEXT = "ГСК СНТ САД"

# Address levels from district to street, the scope of autocomplete and lookups.
LOOKUP_LEVELS: list[int] = [3, 4, 5, 6, 7]

# Columns of one hierarchy node as carried along a path.
PATH_FIELDS: list[str] = ["aoguid", "parentguid", "aolevel", "formalname", "shortname", "id"]


def address_schema() -> T.StructType:
    """StructType of the address table; only id, aoguid and aoid are declared non-null."""
    return T.StructType([T.StructField(n, t, True) for n, t in ADDRESS_COLUMNS])
