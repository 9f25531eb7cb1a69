"""Finding registered names in spite of typing errors, and objects by one-line addresses."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazetteer.operators.territory import member_chains
from gazetteer.sources.tables import checkpoint_root


def plain_name(name: Column) -> Column:
    """A name in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def registered_names(addresses: DataFrame) -> DataFrame:
    """The different plain names of all rows that have one: name, and objects, the rows that bear it."""
    named = addresses.select(plain_name(F.col("formalname")).alias("name")).where("name != ''")
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("objects"))


def _pieces(length: Column, most: int) -> list[tuple[Column, Column]]:
    """Start and length of the ``most + 1`` pieces that a name of this length is cut into."""
    parts = most + 1
    cuts = [F.floor(length * k / parts).cast("int") for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def names_within(typed: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """All pairs of a typed and a registered name that lie at most ``most`` errors apart: typed, name, errors, objects.

    An error is a character added, removed or replaced.  Cut into one piece
    more than there may be errors, a name keeps at least one piece whole, at
    most ``most`` places from where it was.  So pairs meet on equal pieces,
    and only these are measured.
    """
    length = F.char_length("name")
    cut = F.array(*[F.struct(F.lit(k).alias("k"), F.substring("name", at + 1, n).alias("part")) for k, (at, n) in enumerate(_pieces(length, most))])
    index = names.select("name", "objects", length.alias("length"), F.inline(cut))

    lengths = F.sequence(F.greatest(F.char_length("typed") - most, F.lit(1)), F.char_length("typed") + most)
    tries = typed.select("typed", F.explode(lengths).alias("length"))
    # Where a piece may stand now; a place before the start or past the end gives nothing new.
    moved = [
        F.when((at + by >= 0) & (at + by + n <= F.char_length("typed")), F.struct(F.lit(k).alias("k"), F.substring("typed", at + by + 1, n).alias("part")))
        for k, (at, n) in enumerate(_pieces(F.col("length"), most)) for by in range(-most, most + 1)
    ]
    tries = tries.select("typed", "length", F.inline(F.array_distinct(F.array_compact(F.array(*moved)))))
    met = tries.join(index, ["length", "k", "part"]).select("typed", "name", "objects", F.levenshtein("typed", "name", most).alias("errors"))
    return met.where("errors >= 0").distinct().select("typed", "name", F.col("errors").cast("int").alias("errors"), "objects")


def fewest_skipped(line: str, names: list[str]) -> int | None:
    """How many of the ancestors ``names[1:]`` a line leaves out at least, if it ends with ``names[0]``; None if it does not fit.

    ``names`` goes from the object to its root.  Empty names are never left out.
    """
    ways = {len(line): 0}  # how much of the line is still to be explained, and what was skipped so far
    for k, name in enumerate(names):
        further = {} if k == 0 or not name else {end: n + 1 for end, n in ways.items()}
        for end, skipped in ways.items():
            start = end - len(name)
            if not name:
                further[end] = min(skipped, further.get(end, skipped))
            elif start >= 0 and line[start:end] == name and (start == 0 or line[start - 1] == " "):
                left = max(start - 1, 0)
                further[left] = min(skipped, further.get(left, skipped))
        ways = further
    return ways.get(0)


@F.pandas_udf(T.IntegerType())
def _skipped(lines: pd.Series, names: pd.Series) -> pd.Series:
    return pd.Series([fewest_skipped(line, list(own)) for line, own in zip(lines, names)], dtype="Int32")


def name_chains(addresses: DataFrame) -> DataFrame:
    """Each row's id and the plain names of its chain, from itself to the root; null names are empty."""
    chains = member_chains(addresses, ["formalname"])
    return chains.select("id", F.transform("chain", lambda m: F.coalesce(plain_name(m["formalname"]), F.lit(""))).alias("names"))


def match_lines(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """The live rows that one-line addresses name, with the fewest ancestors left out: line, id, skipped.

    A line ends with the row's own name; before it stand the names of any of
    its ancestors, root first, all joined with one space.  A line meets a row
    on its last two names, whose pairs are unlike single names seldom shared,
    and the rest of the line is then explained from the row's chain.
    """
    live = addresses.where(F.col("livestatus") == F.lit(True)).select("id")
    # The chains are stored, as they give both the names that may end a line and the rows that it may mean.
    checkpoint_root(addresses.sparkSession)
    chains = name_chains(addresses).join(live, "id", "left_semi").checkpoint()
    used = chains.select("id", "names", F.filter("names", lambda n: n != "").alias("own"), (F.get("names", F.lit(0)) == "").alias("nameless"))
    # A row without a name of its own is found by any two of its ancestors' names.
    above = lambda k: F.concat(F.array(F.lit("")), F.slice("own", k + 2, F.greatest(F.size("own") - k - 1, F.lit(0))))
    lasts = F.when(F.col("nameless"), F.col("own")).otherwise(F.slice("own", 1, 1))
    pairs = F.flatten(F.transform(lasts, lambda last, k: F.transform(above(k), lambda before: F.struct(last.alias("last"), before.alias("before")))))
    index = used.select("id", "names", F.inline(F.array_distinct(pairs)))

    words = F.split("line", " ")
    size = F.size(words)
    tail = lambda end, n: F.array_join(F.slice(words, end - n + 1, n), " ")
    lasts = F.transform(F.sequence(F.lit(1), size), lambda n: F.struct(n.alias("n"), tail(size, n).alias("last")))
    ends = lines.select("line").distinct().select("line", F.inline(lasts))
    ends = ends.join(index.select("last").distinct(), "last", "left_semi").withColumn("left", size - F.col("n"))
    befores = F.when(F.col("left") > 0, F.transform(F.sequence(F.lit(1), F.greatest("left", F.lit(1))), lambda n: tail(F.col("left"), n))).otherwise(F.array(F.lit("")))
    splits = ends.select("line", "last", F.explode(befores).alias("before"))
    met = splits.join(index, ["last", "before"]).select("line", "id", "names")
    # A line begins with a whole name of the chain, which rules most rows out before the rest of the line is explained.
    begins = F.exists("names", lambda n: (n != "") & F.startswith(F.concat(F.ltrim("line"), F.lit(" ")), F.concat(n, F.lit(" "))))
    fits = met.where(begins).withColumn("skipped", _skipped("line", "names")).where("skipped is not null")
    # Each task drops what it knows not to be the fewest before rows are moved to their line.
    best = fits.withColumn("_rank", F.rank().over(Window.partitionBy("line").orderBy("skipped"))).where("_rank = 1")
    # A line may meet a row on several pairs.
    return best.select("line", "id", "names", "skipped").distinct().drop("names").select("line", "id", "skipped")
