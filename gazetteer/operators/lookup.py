"""Autocomplete and identifier lookup within one region.

A lookup works on the version history.  Its scope is the live objects of
levels 3 to 7 whose region code, read as an integer, equals the requested
region.  A match is expanded into hops: hop 0 is the match and hop k+1 an
actual row of the same region whose ``aoguid`` is hop k's parent and whose
``id`` differs from hop k's (several such rows give one row each).  The
full name joins the hops' 'name type' pieces root first.

Batch forms (a table of requests) join requests to candidate rows through
exact equality keys derived from the typed word, so a busy region never
pairs every request with every row of the region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.functions.formatting import join_pieces, piece, type_priority
from gazetteer.operators.sizing import BROADCAST_ROW_LIMIT, bounded_broadcast, global_rank
from gazetteer.schema import LOOKUP_LEVELS

NON_WORD = r"[^\p{L}\p{Nd}_]+"
_REGEX_META = r"([\\.\[\]{}()*+?^$|])"

HOP_FIELDS = ["id", "aoid", "aoguid", "parentguid", "formalname", "shortname", "aolevel", "centstatus", "ifnsul"]


def region_number(code: Column) -> Column:
    """The region code read as an integer; null when it is not numeric."""
    return code.try_cast("int")


def live_scope(history: DataFrame, region: Column | int | None = None) -> DataFrame:
    """Live rows of levels 3-7, optionally of one region compared as an integer."""
    scoped = history.where((F.col("livestatus") == F.lit(True)) & F.col("aolevel").isin(*LOOKUP_LEVELS))
    if region is not None:
        target = F.lit(region) if isinstance(region, int) else region
        if isinstance(region, int):
            # The few ways to write the number in two characters, which the scan can look for.
            scoped = scoped.where(F.col("regioncode").isin(f"{region}", f"{region:02}", f" {region}", f"{region} ", f"+{region}"))
        scoped = scoped.where(region_number(F.col("regioncode")) == target)
    return scoped


def like_prefix_regex(word: Column) -> Column:
    """Java regex for ``lower(word) || '%'`` read as a LIKE pattern without escapes."""
    quoted = F.regexp_replace(F.lower(word), _REGEX_META, r"\\$1")
    body = F.regexp_replace(F.regexp_replace(quoted, "%", ".*"), "_", ".")
    return F.concat(F.lit("(?s)^"), body)


def name_words(text: Column) -> Column:
    """Lower-cased words of a name: maximal runs of Unicode letters, digits and underscore."""
    return F.filter(F.split(F.lower(text), NON_WORD), lambda w: w != "")


def word_terms(word: Column) -> Column:
    """Terms of a typed word: its lower-cased runs of word characters."""
    return name_words(word)


def prefix_match(name: Column, word: Column) -> Column:
    """Name starts with the typed word, case-insensitively, '%' and '_' as wildcards."""
    return F.regexp_like(F.lower(name), like_prefix_regex(word))


def word_prefix_match(name: Column, word: Column) -> Column:
    """Some word of the name starts with the lower-cased typed text."""
    target = F.lower(word)
    return F.exists(name_words(name), lambda w: w.startswith(target))


def word_match(name: Column, word: Column) -> Column:
    """Autocomplete's full-text rule: a non-last term is a whole word, or a word starts with the last term."""
    terms = word_terms(word)
    words = name_words(name)
    n = F.size(terms)
    head = F.filter(terms, lambda t, i: i < n - 1)
    last = F.try_element_at(terms, n)
    whole = F.exists(head, lambda t: F.array_contains(words, t))
    starts = F.exists(words, lambda w: w.startswith(last))
    return F.coalesce(whole, F.lit(False)) | ((n > 0) & F.coalesce(starts, F.lit(False)))


def suggestion_match(name: Column, word: Column) -> Column:
    """Either the LIKE-prefix rule or the full-text word rule."""
    return F.coalesce(prefix_match(name, word), F.lit(False)) | word_match(name, word)


def expand_hops(matches: DataFrame, history: DataFrame, region_col: str, hops: int = 3) -> DataFrame:
    """Add struct columns ``h1..h{hops}`` of parents in the request's region (``h0`` must exist).

    ``region_col`` names the integer region carried by each match row.
    """
    actual = history.where(F.col("actstatus") == 1).select(
        *HOP_FIELDS, region_number(F.col("regioncode")).alias("_region")
    )
    df = matches
    for k in range(1, hops + 1):
        hop = actual.select(
            F.col("aoguid").alias("_g"), F.col("_region").alias("_r"), F.col("id").alias("_i"),
            F.struct(*HOP_FIELDS).alias(f"h{k}"),
        )
        prev = F.col(f"h{k - 1}")
        cond = (prev["parentguid"] == hop["_g"]) & (F.col(region_col) == hop["_r"]) & (prev["id"] != hop["_i"])
        df = df.join(hop, cond, "left").drop("_g", "_r", "_i")
    return df


def full_name_of_hops(hops: int = 3) -> Column:
    """Root-first 'name type' pieces of hops ``h{hops}`` .. ``h0``, nulls skipped."""
    return join_pieces([piece(F.col(f"h{k}.formalname"), F.col(f"h{k}.shortname")) for k in range(hops, -1, -1)])


SUGGESTION_COLUMNS = [
    "aoid", "fullname", "match_formalname", "match_shortname", "match_aolevel", "match_ifnsul",
    "priority", "parent_aoid", "parent_centstatus", "parent_aolevel", "parent_formalname",
    "grandparent_centstatus", "grandparent_aolevel",
]


def suggestion_field_map() -> dict[str, Column]:
    """The output fields of a suggestion by name, from hops h0, h1 and h2."""
    return {
        "aoid": F.col("h0.aoid"),
        "fullname": full_name_of_hops(),
        "match_formalname": F.col("h0.formalname"),
        "match_shortname": F.col("h0.shortname"),
        "match_aolevel": F.col("h0.aolevel"),
        "match_ifnsul": F.col("h0.ifnsul"),
        "priority": type_priority(F.col("h0.shortname")),
        "parent_aoid": F.col("h1.aoid"),
        "parent_centstatus": F.col("h1.centstatus"),
        "parent_aolevel": F.col("h1.aolevel"),
        "parent_formalname": F.col("h1.formalname"),
        "grandparent_centstatus": F.col("h2.centstatus"),
        "grandparent_aolevel": F.col("h2.aolevel"),
    }


def suggestion_fields() -> list[Column]:
    """The output fields of a suggestion, in output order."""
    return [c.alias(n) for n, c in suggestion_field_map().items()]


def suggestion_order() -> list[Column]:
    """Type priority, then parents' centre status (descending) and level, then names and aoid."""
    return [
        F.col("priority").asc_nulls_first(),
        F.col("parent_centstatus").desc_nulls_last(),
        F.col("parent_aolevel").asc_nulls_first(),
        F.col("grandparent_centstatus").desc_nulls_last(),
        F.col("grandparent_aolevel").asc_nulls_first(),
        F.col("parent_formalname").asc_nulls_first(),
        F.col("aoid").asc_nulls_first(),
        F.col("fullname").asc_nulls_first(),
        F.col("parent_aoid").asc_nulls_first(),
    ]


def suggestions(matches: DataFrame, history: DataFrame, keys: Sequence[str], region_col: str) -> DataFrame:
    """Distinct formatted suggestions for match rows carrying ``h0`` and the request keys."""
    expanded = expand_hops(matches, history, region_col)
    return expanded.select(*keys, *suggestion_fields()).distinct()


def rank_top(rows: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Number each key group's rows in suggestion order and keep the first ``k``.

    With keys the filter on ``row_number`` is applied inside every map task
    before the shuffle, so no group sends more than ``k`` rows per task.
    """
    if keys:
        w = Window.partitionBy(*keys).orderBy(*suggestion_order())
        return rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    head = rows.orderBy(*suggestion_order()).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*suggestion_order())).cast("int"))


def autocomplete(history: DataFrame, region: int, word: str, k: int = 500) -> DataFrame:
    """Up to ``k`` ranked suggestions for a typed word in one region."""
    scoped = live_scope(history, region)
    hit = suggestion_match(F.col("formalname"), F.lit(word))
    matches = scoped.where(hit).select(F.lit(region).alias("_region"), F.struct(*HOP_FIELDS).alias("h0"))
    top = rank_top(suggestions(matches, history, [], "_region"), [], k)
    return top.select("rank", *SUGGESTION_COLUMNS)


# ---------------------------------------------------------------------------
# Batch autocomplete: exact equality keys between requests and names


PREFIX_KEY = 3


def _prefix_keys(text: Column) -> Column:
    """Prefixes of length 1..PREFIX_KEY of a text, tagged with their length."""
    return F.transform(
        F.sequence(F.lit(1), F.least(F.length(text), F.lit(PREFIX_KEY))),
        lambda n: F.struct(n.alias("n"), F.substring(text, 1, n).alias("key")),
    )


def _request_keys(word: Column) -> Column:
    """Blocking keys of a typed word, or null when the word cannot be blocked.

    Kind 'p': the literal start of the LIKE pattern (up to the first wildcard);
    kind 'w': the last term as a word prefix; kind 't': every other term as a
    whole word.  A name can satisfy the word rule only through one of them.
    """
    lw = F.lower(word)
    literal = F.regexp_extract(lw, r"^([^%_]*)", 1)
    terms = word_terms(word)
    n = F.size(terms)
    last = F.try_element_at(terms, n)
    head = F.filter(terms, lambda t, i: i < n - 1)
    p_key = F.struct(F.lit("p").alias("kind"), F.least(F.length(literal), F.lit(PREFIX_KEY)).alias("n"),
                     F.substring(literal, 1, PREFIX_KEY).alias("key"))
    w_key = F.struct(F.lit("w").alias("kind"), F.least(F.length(last), F.lit(PREFIX_KEY)).alias("n"),
                     F.substring(last, 1, PREFIX_KEY).alias("key"))
    t_keys = F.transform(head, lambda t: F.struct(F.lit("t").alias("kind"), F.lit(0).alias("n"), t.alias("key")))
    no_keys = F.array().cast("array<struct<kind:string,n:int,key:string>>")
    return F.concat(F.array(p_key), F.when(n > 0, F.array(w_key)).otherwise(no_keys), t_keys)


def _matching_names(asked: DataFrame, names: DataFrame) -> DataFrame:
    """(_ask, _region, name) where a name of the region suggests itself for the word.

    ``asked`` holds ``_ask``, ``_region`` and ``word``; ``names`` each lower-cased name of a region once.
    """
    keys = F.concat(
        F.transform(_prefix_keys(F.col("name")), lambda s: F.struct(F.lit("p").alias("kind"), s["n"].alias("n"), s["key"].alias("key"))),
        F.flatten(F.transform(F.array_distinct(name_words(F.col("name"))), lambda w: F.concat(
            F.transform(_prefix_keys(w), lambda s: F.struct(F.lit("w").alias("kind"), s["n"].alias("n"), s["key"].alias("key"))),
            F.array(F.struct(F.lit("t").alias("kind"), F.lit(0).alias("n"), w.alias("key"))),
        ))),
    )
    name_keys = names.select("_region", "name", F.explode(keys).alias("k")).select("_region", "name", "k.kind", "k.n", "k.key").distinct()

    keyed = asked.select("_ask", "_region", F.explode(_request_keys(F.col("word"))).alias("k"))
    blockable = keyed.where((F.col("k.n") > 0) | (F.col("k.kind") == "t")).select("_ask", "_region", "k.kind", "k.n", "k.key")
    # A word whose LIKE pattern starts with a wildcard has no literal start; it is
    # compared with all names of its region.
    open_words = keyed.where((F.col("k.kind") == "p") & (F.col("k.n") == 0)).select("_ask", "_region").distinct()

    pairs = blockable.join(name_keys, ["_region", "kind", "n", "key"]).select("_ask", "_region", "name")
    if not open_words.isEmpty():
        open_side = bounded_broadcast(open_words, BROADCAST_ROW_LIMIT)
        pairs = pairs.unionByName(names.join(open_side, "_region").select("_ask", "_region", "name"))
    words = pairs.distinct().join(asked.select("_ask", "word"), "_ask")
    return words.where(suggestion_match(F.col("name"), F.col("word"))).select("_ask", "_region", "name")


def batch_autocomplete(requests: DataFrame, history: DataFrame, k: int = 500) -> DataFrame:
    """Suggestions for every (request_id, region, word) row, up to ``k`` per request.

    The order of suggestions is the same for all requests, so every object of
    the scope is formatted and placed in it once.  Equal requests are answered
    once, by place numbers alone: of each name in a region only the first
    ``k`` can count.  The texts are attached to what is left.
    """
    req = requests.where(F.col("region").isNotNull() & F.col("word").isNotNull()).select(
        "request_id", F.col("region").cast("int").alias("_region"), F.lower("word").alias("word")
    )
    asked = global_rank(req.select("_region", "word").distinct(), [F.col("_region"), F.col("word")], "_ask")
    scoped = live_scope(history).withColumn("_region", region_number(F.col("regioncode")))
    scoped = scoped.where(F.col("_region").isNotNull())
    rows = suggestions(scoped.select("_region", F.struct(*HOP_FIELDS).alias("h0")), history, ["_region"], "_region")
    placed = global_rank(rows, suggestion_order(), "_place")

    named = placed.select("_region", F.lower("match_formalname").alias("name"), "_place")
    by_name, by_ask = (Window.partitionBy(*keys).orderBy("_place") for keys in (["_region", "name"], ["_ask"]))
    first = named.withColumn("_nth", F.row_number().over(by_name)).where(F.col("_nth") <= k).drop("_nth")
    found = _matching_names(asked, named.select("_region", "name").distinct()).join(first, ["_region", "name"]).select("_ask", "_place")
    best = found.withColumn("rank", F.row_number().over(by_ask).cast("int")).where(F.col("rank") <= k)
    answers = req.join(asked, ["_region", "word"]).select("request_id", "_ask").distinct().join(best, "_ask").drop("_ask")
    return answers.join(placed, "_place").select("request_id", "rank", *SUGGESTION_COLUMNS)


LOOKUP_COLUMNS = [
    "aoid", "fullname", "match_formalname", "match_shortname", "match_aolevel", "match_ifnsul",
    "parent_aoid", "grandparent_aoid", "greatgrandparent_aoid",
]


def address_lookup(requests: DataFrame, history: DataFrame, key: str, ignore_case: bool) -> DataFrame:
    """Full address for each (request_id, region, ``key``) request row, matched on ``key``.

    Matches must lie in the request region's lookup scope; the result holds
    one row per request and distinct result.
    """
    req = requests.where(F.col("region").isNotNull() & F.col(key).isNotNull()).select(
        "request_id", F.col("region").cast("int").alias("_region"),
        (F.lower(F.col(key)) if ignore_case else F.col(key)).alias("_key"),
    )
    scoped = live_scope(history).withColumn("_region", region_number(F.col("regioncode")))
    scoped = scoped.select(
        "_region", (F.lower(F.col(key)) if ignore_case else F.col(key)).alias("_key"), F.struct(*HOP_FIELDS).alias("h0")
    )
    matches = req.join(scoped, ["_region", "_key"])
    expanded = expand_hops(matches, history, "_region")
    return expanded.select(
        "request_id",
        F.col("h0.aoid").alias("aoid"),
        full_name_of_hops().alias("fullname"),
        F.col("h0.formalname").alias("match_formalname"),
        F.col("h0.shortname").alias("match_shortname"),
        F.col("h0.aolevel").alias("match_aolevel"),
        F.col("h0.ifnsul").alias("match_ifnsul"),
        F.col("h1.aoid").alias("parent_aoid"),
        F.col("h2.aoid").alias("grandparent_aoid"),
        F.col("h3.aoid").alias("greatgrandparent_aoid"),
    ).distinct()


def rank_suggestions(history: DataFrame, region: int, k: int = 500) -> DataFrame:
    """Every scoped row of one region ranked as a suggestion, first ``k`` kept."""
    scoped = live_scope(history, region)
    matches = scoped.select(F.lit(region).alias("_region"), F.struct(*HOP_FIELDS).alias("h0"))
    cols = [
        "aoid", "priority", "parent_aoid", "parent_centstatus", "parent_aolevel",
        "parent_formalname", "grandparent_centstatus", "grandparent_aolevel",
    ]
    fields = [c.alias(n) for n, c in suggestion_field_map().items() if n in cols]
    rows = expand_hops(matches, history, "_region").select(*fields).distinct()
    rows = rows.withColumn("fullname", F.lit(None).cast("string"))
    top = rank_top(rows, [], k)
    return top.select("rank", *cols)


def explode_list(rows: DataFrame, key: str, column: str, item: str = "item") -> DataFrame:
    """One row per comma-separated item with its 1-based position.

    Items are not trimmed and inner empty items stay; only a final empty item
    is dropped, so 'a,,' gives 'a' and ''.  Null and '' give no rows.
    """
    parts = F.split(F.col(column), ",", -1)
    n = F.size(parts)
    kept = F.when(F.col(column).isNull() | (F.col(column) == ""), F.array().cast("array<string>")).when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.greatest(n - 1, F.lit(0)))
    ).otherwise(parts)
    return rows.select(key, F.posexplode(kept).alias("_pos", item)).select(
        key, (F.col("_pos") + 1).cast("int").alias("pos"), item
    )
