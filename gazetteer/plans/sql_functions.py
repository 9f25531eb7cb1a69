"""Search, weight and ancestor operators as SQL functions over a registered address view.

Users of the registry call its operators from SQL.  :func:`register`
defines four temporary SQL functions over a view of the current snapshot:

* ``match_weight(text, patterns)`` — how many patterns match the text;
* ``search_address(patterns)`` — the ranked search, as a table;
* ``ancestors(guid)`` — an object and all its ancestors, as a table;
* ``ancestor_arrays(guid)`` — that chain folded into arrays by level.

The functions are SQL bodies, so Catalyst plans them like any other query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetteer.functions.patterns import FLAGS
from gazetteer.schema import STREET_TYPES
from gazetteer.sources.tables import read_table

# The documented example search, called through SQL.
EXAMPLE_CALL = r"SELECT * FROM search_address(array(r'\mцентр', r'\mстольн'))"

_WORD = r"[\\p{L}\\p{Nd}_]"


def regex_sql(pattern_sql: str) -> str:
    """SQL expression turning a search pattern into a Java regex (word start and end escapes)."""
    start = rf"$1(?<!{_WORD})(?={_WORD})"
    end = rf"$1(?<={_WORD})(?!{_WORD})"
    inner = f"regexp_replace({pattern_sql}, r'(?<!\\\\)((?:\\\\\\\\)*)\\\\m', r'{start}')"
    outer = f"regexp_replace({inner}, r'(?<!\\\\)((?:\\\\\\\\)*)\\\\M', r'{end}')"
    return f"concat('{FLAGS}', {outer})"


def _functions(view: str) -> list[str]:
    streets = ", ".join(f"'{s}'" for s in STREET_TYPES)

    def arr(field: str) -> str:
        return "array(" + ", ".join(f"a{i}.{field}" for i in range(5)) + ")"

    joins = "\n".join(f"  LEFT JOIN {view} a{i} ON a{i}.aoguid = a{i - 1}.parentguid" for i in range(1, 5))
    rest = "slice(patterns, 2, greatest(size(patterns) - 1, 0))"
    return [
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION match_weight(text STRING, patterns ARRAY<STRING>) RETURNS INT
RETURN CASE WHEN text IS NULL OR size(filter(patterns, p -> p IS NOT NULL)) = 0 THEN NULL
  ELSE size(filter(patterns, p -> p IS NOT NULL AND regexp_like(lower(text), {regex_sql('p')}))) END
""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION search_address(patterns ARRAY<STRING>)
RETURNS TABLE (id BIGINT, weight INT, weight_formalname INT, aoguids ARRAY<STRING>,
  parentguids ARRAY<STRING>, aolevels ARRAY<SMALLINT>, formalnames ARRAY<STRING>,
  shortnames ARRAY<STRING>, ids ARRAY<BIGINT>)
RETURN
WITH p AS (
  SELECT a0.id AS id, a0.shortname AS kind,
    {arr('aoguid')} AS aoguids, {arr('parentguid')} AS parentguids, {arr('aolevel')} AS aolevels,
    {arr('formalname')} AS formalnames, {arr('shortname')} AS shortnames, {arr('id')} AS ids
  FROM {view} a0
{joins}
  WHERE coalesce(regexp_like(lower(a0.formalname), {regex_sql('try_element_at(patterns, 1)')}), false)
), w AS (
  SELECT *, CAST(aggregate({rest}, 0, (acc, q) -> acc + CASE WHEN q IS NULL THEN 0 ELSE
      size(filter(slice(formalnames, 2, 4), t -> coalesce(regexp_like(lower(t), {regex_sql('q')}), false))) END) AS INT) AS w
  FROM p
)
SELECT id,
  CAST(CASE WHEN kind IN ({streets}) THEN 1 ELSE 0 END
    + 100 * CASE WHEN regexp_like(lower(array_join(formalnames, ' ')), {regex_sql(f"array_join({rest}, '.*')")}) THEN 1 ELSE 0 END
    + w AS INT) AS weight,
  w AS weight_formalname, aoguids, parentguids, aolevels, formalnames, shortnames, ids
FROM w
WHERE w >= size(patterns) - 1
""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION ancestors(guid STRING)
RETURNS TABLE (hop INT, id BIGINT, aoguid STRING, parentguid STRING, aolevel SMALLINT,
  formalname STRING, shortname STRING)
RETURN
WITH RECURSIVE walk(hop, id, aoguid, parentguid, aolevel, formalname, shortname, visited) MAX RECURSION LEVEL 2147483647 AS (
  SELECT 0, id, aoguid, parentguid, aolevel, formalname, shortname, array(aoguid)
  FROM {view} WHERE aoguid = guid
  UNION ALL
  SELECT w.hop + 1, a.id, a.aoguid, a.parentguid, a.aolevel, a.formalname, a.shortname,
    concat(w.visited, array(a.aoguid))
  FROM walk w JOIN {view} a ON a.aoguid = w.parentguid
  WHERE NOT array_contains(w.visited, a.aoguid)
)
SELECT hop, id, aoguid, parentguid, aolevel, formalname, shortname FROM walk
""",
        """
CREATE OR REPLACE TEMPORARY FUNCTION ancestor_arrays(guid STRING)
RETURNS TABLE (uuid STRING, formalnames ARRAY<STRING>, shortnames ARRAY<STRING>,
  aoguids ARRAY<STRING>, parentguids ARRAY<STRING>, aolevels ARRAY<SMALLINT>, ids ARRAY<BIGINT>)
RETURN
WITH m AS (
  SELECT sort_array(collect_list(named_struct('k1', -CAST(aolevel AS INT), 'k2', hop,
    'formalname', formalname, 'shortname', shortname, 'aoguid', aoguid,
    'parentguid', parentguid, 'aolevel', aolevel, 'id', id))) AS m
  FROM ancestors(guid)
)
SELECT guid, m.formalname, m.shortname, m.aoguid, m.parentguid, m.aolevel, m.id FROM m WHERE size(m) > 0
""",
    ]


def register(spark: SparkSession, addresses: DataFrame, view: str = "addrobj") -> None:
    """Register ``addresses`` as ``view`` and define the four SQL functions over it."""
    addresses.createOrReplaceTempView(view)
    for statement in _functions(view):
        spark.sql(statement)


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The documented example search called through the registered SQL function."""
    register(spark, read_table(spark, folder, "addrobj"))
    return spark.sql(EXAMPLE_CALL)
