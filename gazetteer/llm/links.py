"""URL verdicts from allow and block rules, spread over the link graph of hosts.

Rules judge what they fit.  For all other pages, trust flows from allowed
hosts along links (a personalised PageRank), and distrust flows from blocked
hosts against them, to those who link there.  A host is blocked when it holds
a notable share of distrust that outweighs its trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.sources.tables import checkpoint_root, read_table


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, as far as the path begins like the rule's."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns host and path, as a struct of rule and verdict, or null."""
    fitting = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def host_links(pages: DataFrame) -> DataFrame:
    """Links from one host to another: source, target and the number of links."""
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK)))
    found = pages.select(F.col("host").alias("source"), target.alias("url"))
    found = found.select("source", host_of(F.regexp_replace("url", r"^(?:[a-zA-Z]+:)?//", "http://")).alias("target"))
    return found.where("source != target and target != ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """Spread seed mass over links until it settles: host, trust and distrust.

    ``seeds`` has host and kind (allow or block), one row a host.  Each starts
    with the same mass, however many there are, so that a host's scores depend
    only on the seeds that links connect it with.  Mass that
    has no link to follow is dropped.  What moves shrinks by ``damping`` each
    time, and it ends when all of it together is ``tolerance`` or less: then no
    host can gain a notable share any more.
    """
    checkpoint_root(links.sparkSession)
    ways = links.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").union(
        links.select(F.lit("block"), F.col("target"), F.col("source"), "n")
    )
    out = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    ways = ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")).checkpoint()
    moving = seeds.select("kind", "host", F.lit(1 - damping).alias("mass")).checkpoint()
    score = moving
    while True:
        moving = moving.join(ways, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(F.sum(damping * F.col("mass") * F.col("share")).alias("mass")).checkpoint()
        if (moving.agg(F.sum("mass")).first()[0] or 0) <= tolerance:
            break
        score = score.union(moving).groupBy("kind", "host").agg(F.sum("mass").alias("mass")).checkpoint()
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0))
    return score.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, least: float = 1e-6) -> DataFrame:
    """A verdict for each page: page_id, host, path, rule, verdict, trust and distrust.

    A host is a seed when rules allow, or block, more than half of its pages.
    Without a fitting rule a page is blocked when its host's distrust is above
    both ``least`` and its trust.  Null urls have an empty host, which has no links.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    judged = pages.withColumn("fit", matching_rule(rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    kind = F.when(F.col("blocked") > 0.5, "block").when(F.col("allowed") > 0.5, "allow")
    seeds = hosts.select("host", kind.alias("kind")).where("kind is not null")
    scores = propagate(host_links(pages), seeds)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    spread = F.when((distrust > least) & (distrust > trust), "block").otherwise("allow")
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", spread).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url and its host's links."""
    return judge_urls(read_table(spark, folder, "pages"))
