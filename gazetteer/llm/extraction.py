"""Main text of web pages, without what a site repeats around it.

Elements are hashed with all that they hold.  Spark counts on how many pages
of a host each such subtree stands, and subtrees that recur are the site's
template and are deleted.  Within a page's declared article, only boxes can be
template: authors repeat sentences, sites repeat boxes.  Elements whose name
or class says that they hold no article text go as well.

What goes on from a page is its text, piece by piece, with the hashes of the
subtrees around it.
"""

from __future__ import annotations

import html as references
import re
from bisect import bisect_left
from collections.abc import Iterator, Set
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.links import host_of
from gazetteer.sources.tables import new_output_folder, read_table, write_once

RAW = "script|style|noscript|template|textarea|svg|iframe|select|title|object|canvas"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-z][^<>]*(?:>|\Z)",
    re.I | re.S,
)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
BOXES = {"div", "section", "aside"}
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
MARKED = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|cookies?"""
    r"""|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?![a-z])""",
    re.I,
)
ARTICLE = re.compile(r"""role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody""", re.I)


class Node(NamedTuple):
    """An element: where it starts and ends, whether it holds no article text, whether it is or lies in an article, and whether it can be template."""

    start: int
    end: int
    dropped: bool
    article: bool
    inside: bool
    counted: bool


def parse(page: str) -> tuple[list[tuple[int, int, bool]], list[Node]]:
    """The page's text pieces (start, end, whether a new block begins) and its elements; open ends are closed."""
    pieces, nodes, open_, at, new = [], [], [], 0, True

    def close(k: int, end: int) -> None:
        for tag, start, dropped, article, inside in reversed(open_[k:]):
            nodes.append(Node(start, end, dropped, article, inside, not inside or tag in BOXES))
        del open_[k:]

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            pieces.append((at, mark.start(), new))
            new = False
        at, tag = mark.end(), (mark[3] or "").lower()
        if not tag:
            continue
        new = new or tag not in INLINE
        if mark[2]:
            k = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == tag), None)
            if k is not None:
                close(k, at)
        elif tag not in EMPTY and not mark[4].endswith("/"):
            if tag not in INLINE and open_ and (tag == "li") == (open_[-1][0] == "li") and open_[-1][0] in ("p", "li"):
                close(len(open_) - 1, mark.start())
            within = bool(open_) and (open_[-1][3] or open_[-1][4])
            aside = tag in ASIDE or tag == "header" and not within or bool(mark[4] and MARKED.search(mark[4])) and tag not in ("html", "body")
            article = tag in ("article", "main") or bool(mark[4] and ARTICLE.search(mark[4]))
            open_.append((tag, mark.start(), aside, article and not aside, within))
    if at < len(page):
        pieces.append((at, len(page), new))
    close(0, len(page))
    return pieces, nodes


class Page(NamedTuple):
    """A page's text pieces, whether each begins a new block, and the subtrees around them: hash, first piece, end."""

    texts: list[str]
    begins: list[bool]
    trees: list[tuple[int, int, int]]


def article_pieces(page: str) -> Page:
    """The text of the page's articles, or of all of it if it has none, without elements that hold no article text."""
    pieces, nodes = parse(page)
    articles = sorted((n.start, n.end) for n in nodes if n.article and not n.inside)
    away = sorted((n.start, n.end) for n in nodes if n.dropped)
    texts, begins, places, new, k, gone = [], [], [], False, 0, 0
    for start, end, begin in pieces:
        new = new or begin
        while k < len(away) and away[k][0] <= start:
            gone = max(gone, away[k][1])
            k += 1
        if start >= gone and (not articles or any(a <= start < b for a, b in articles)):
            texts.append(page[start:end])
            begins.append(new)
            places.append(start)
            new = False
    trees = []
    for n in nodes:
        first, end = bisect_left(places, n.start), bisect_left(places, n.end)
        # An element around a whole article is no template, and one without text needn't be counted.
        if n.counted and first < end and (n.article or n.inside or not any(n.start < a < n.end for a, _ in articles)):
            trees.append((xxhash.xxh3_64_intdigest(page[n.start : n.end]) - 2**63, first, end))
    return Page(texts, begins, trees)


def join_blocks(page: Page, template: Set[int] = frozenset()) -> str:
    """The page's blocks, one a line, without the subtrees in ``template``."""
    away = sorted((first, end) for tree, first, end in page.trees if tree in template)
    blocks, new, k, gone = [[]], False, 0, 0
    for at, (text, begins) in enumerate(zip(page.texts, page.begins)):
        new = new or begins
        while k < len(away) and away[k][0] <= at:
            gone = max(gone, away[k][1])
            k += 1
        if at >= gone:
            if new:
                blocks.append([])
            blocks[-1].append(text)
            new = False
    texts = (" ".join(references.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(t for t in texts if t)


PIECES = "texts array<string>, begins array<boolean>, trees array<struct<tree: long, first: int, end: int>>"


def extract_text(pages: DataFrame, share: float = 0.1, least: int = 3) -> DataFrame:
    """page_id, url and text of every page; the text is empty where there is none.

    A subtree belongs to a host's template when it stands on ``least`` pages or
    more and on at least that ``share`` of the host's pages.  Pages of a host
    with the same text count as one page there.  Null html counts as empty.  Pages without a host are compared with each other.
    """
    spark, kind = pages.sparkSession, dict(pages.dtypes)["page_id"]
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = pa.list_(pa.struct([("tree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [article_pieces(html.as_py()) for html in batch.column("html")]
            contents = pa.array([xxhash.xxh3_64_intdigest(join_blocks(page)) - 2**63 for page in found], pa.int64())
            trees = [[dict(zip(("tree", "first", "end"), t)) for t in page.trees] for page in found]
            pieces = [pa.array([p.texts for p in found], pa.list_(pa.string())), pa.array([p.begins for p in found], pa.list_(pa.bool_())), pa.array(trees, tree)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), contents, *pieces], ["page_id", "url", "host", "content", "texts", "begins", "trees"])

    # Parsed twice, as its texts would take more disk than the hashes of its subtrees.
    parts = rows.mapInArrow(parsed, f"page_id {kind}, url string, host string, content long, {PIECES}")
    hashed = write_once(parts.select("page_id", "host", "content", F.array_distinct("trees.tree").alias("subtrees")), new_output_folder(spark, "subtrees"))
    trees = hashed.select("page_id", "host", "content", F.explode("subtrees").alias("subtree"))
    sizes = hashed.groupBy("host").agg(F.countDistinct("content").alias("pages"))
    common = trees.groupBy("host", "subtree").agg(F.countDistinct("content").alias("n")).where(F.col("n") >= least)
    common = common.join(sizes, "host").where(F.col("n") >= share * F.col("pages")).select("host", "subtree")
    own = trees.join(common, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("texts", "begins", "trees", "template"))
            texts = [join_blocks(Page(t, b, [tuple(n.values()) for n in trees]), set(template or ())) for t, b, trees, template in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = parts.join(own, "page_id", "left").select("page_id", "url", "texts", "begins", "trees", "template")
    return joined.mapInArrow(extracted, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
