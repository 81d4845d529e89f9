"""Main text of web pages, found through the template that pages of one host share.

A template shows in which elements occur together.  Elements with the same occurrence vector,
that is with the same number of occurrences on every page of the host, form an equivalence
class.  A class is valid if its elements are opened and closed equally often on every page, so
that they nest.  Valid classes make up the host's template, and what lies between their tags are
slots.  The main text fills the innermost slot that leaves out nothing but menus, adverts and the
like, and text that is the same on every page.

Vectors are as long as a host has pages, so only weighted sums of them are kept: each page has
two fixed random weights, and equal sums stand for equal vectors.  Tasks add up their pages
first, so a host with a third of all pages costs a few rows per task.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.llm.url_filter import url_parts
from examlens.llm.workers import ship_package
from examlens.session import scratch_dir

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
ASIDE = RAW | {"head", "nav", "aside", "footer", "button", "select", "dialog", "svg", "menu"}
WRAPPERS = {"html", "body", "main", "article"}  # never asides, whatever their classes say
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sharing", "sidebar", "sponsored", "subscribe", "widget"}
CONTAINERS = {"article", "body", "center", "content", "div", "main", "section", "table", "tbody", "td", "tr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}


class Tag(NamedTuple):
    before: str  # the text between the previous tag and this one
    name: str  # empty at the end of the page
    element: str  # the name with its classes, id and role
    closes: bool


def tags(html: str) -> list[Tag]:
    """The page as tags with the raw text before each; comments and declarations are left out."""
    found, text, at = [], [], 0
    while match := _MARKUP.search(html, at):
        text.append(html[at:match.start()])
        at = match.end()
        if match[2]:
            name = match[2].lower()
            words = " ".join(a or b or c for a, b, c in _NAMED.findall(match[3])) if match[3] else ""
            found.append(Tag("".join(text), name, f"{name} {words.lower()}".strip(), bool(match[1])))
            text = []
            if name in RAW and not match[1]:
                end = re.compile(f"</{name}", re.I).search(html, at)
                at = end.start() if end else len(html)
    found.append(Tag("".join(text) + html[at:], "", "", False))
    return found


def spans(page: list[Tag]) -> dict[int, int]:
    """For each opening tag that is closed, where: a closing tag belongs to the last open one of its name."""
    waiting, closed = defaultdict(list), {}
    for at, tag in enumerate(page):
        if not tag.closes:
            waiting[tag.name].append(at)
        elif waiting[tag.name]:
            closed[waiting[tag.name].pop()] = at
    return closed


def may_be_aside(tag: Tag) -> bool:
    """Whether an element is a form or named like an aside; it may still be a wrapper of the page."""
    return tag.name not in WRAPPERS and (tag.name == "form" or not ASIDE_WORDS.isdisjoint(re.split(r"[\s_-]+", tag.element)[1:]))


def without_asides(page: list[Tag], closed: dict[int, int]) -> list[str]:
    """The text before each tag, empty inside asides.

    An element that is an aside only by its classes, id or role, or a form, stays if it holds most of
    the page's text, not counting asides within it, and no article stands beside it: then it is a wrapper.
    """
    texts = [tag.before for tag in page]

    def clear(start: int) -> None:
        texts[start + 1:closed[start] + 1] = [""] * (closed[start] - start)

    for start in closed:
        if page[start].name in ASIDE:
            clear(start)
    if named := [start for start in closed if may_be_aside(page[start])]:
        sizes = [len(text.strip()) for text in texts]
        whole = sum(sizes)
        articles = [(at, closed[at]) for at in closed if page[at].name in ("main", "article") and any(sizes[at + 1:closed[at] + 1])]
        first_end, last_start = min((end for _, end in articles), default=len(page)), max((at for at, _ in articles), default=-1)
        for start in sorted(named, reverse=True):  # inner ones first
            inside = slice(start + 1, closed[start] + 1)
            beside = first_end < start or last_start > closed[start]
            if beside or 2 * sum(sizes[inside]) <= whole:
                clear(start)
                sizes[inside] = [0] * (closed[start] - start)
    return texts


def kept_texts(page: list[Tag], closed: dict[int, int], root: str = "") -> list[str]:
    """The text before each tag, empty outside the ``root`` elements, if there are any, and inside asides."""
    texts, kept = without_asides(page, closed), [False] * len(page)
    for start, tag in enumerate(page):
        if root and tag.element == root and not tag.closes:
            end = closed.get(start, len(page) - 1)
            kept[start + 1:end + 1] = [True] * (end - start)
    return [text if keep else "" for text, keep in zip(texts, kept)] if any(kept) else texts


def main_text(html: str, root: str) -> str:
    """Blocks of the main text joined by spaces, character references decoded, white space collapsed."""
    page = tags(html)
    texts = kept_texts(page, spans(page), root)
    joined = "".join(text if tag.name in INLINE else text + "\n" for text, tag in zip(texts, page))
    return " ".join(unescape(joined).split())


def _occurrences(pages: DataFrame) -> DataFrame:
    """Per host and element, sums over its pages: occurrence vectors, first places and text inside."""
    names = ["pages", "times", "opened_a", "opened_b", "closed_a", "closed_b", "place", "inside", "outside", "inner_a", "inner_b", "outer_a", "outer_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: [0] * len(names))
        for batch in batches:
            for page_id, host, html in zip(batch.column("page_id").to_pylist(), batch.column("host").to_pylist(), batch.column("html")):
                page = tags(html.as_py())
                closed, size, sizes, mark, marks, seen = spans(page), 0, [], 0, [], set()
                a, b = (zlib.crc32(f"{salt}{page_id}".encode()) >> 10 for salt in "ab")
                for text in kept_texts(page, closed):
                    size += len(text.strip())
                    sizes.append(size)
                    mark += zlib.crc32(text.strip().encode("utf-8", "replace"))
                    marks.append(mark)
                for at, tag in enumerate(page):
                    if tag.closes or tag.name and tag.name not in CONTAINERS:
                        continue
                    end = closed.get(at)
                    inside = size if not tag.name else sizes[end] - sizes[at] if end else 0
                    # Short hashes of the text inside and outside, weighted by page: they tell whether it is the same on all pages.
                    inner = marks[end] - marks[at] if end else 0
                    outer, inner = (mark - inner) % 65521, inner % 65521
                    new, shut = tag.element not in seen, end is not None
                    seen.add(tag.element)
                    for i, x in enumerate((new, 1, a, b, a * shut, b * shut, at * new, inside, size - inside, a * inner, b * inner, a * outer, b * outer)):
                        sums[host, tag.element][i] += x
            if len(sums) > 100_000:
                yield _rows(sums)
                sums.clear()
        yield _rows(sums)

    def _rows(sums: dict) -> pa.RecordBatch:
        columns = {"host": pa.array([k[0] for k in sums], pa.string()), "element": pa.array([k[1] for k in sums], pa.string())}
        return pa.RecordBatch.from_pydict(columns | {n: pa.array([v[i] for v in sums.values()], pa.int64()) for i, n in enumerate(names)})

    partial = pages.mapInArrow(run, "host string, element string, " + ", ".join(f"{n} long" for n in names))
    return partial.groupBy("host", "element").agg(*[F.sum(n).alias(n) for n in names])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host: its template, as classes of elements in page order, and the main slot's element.

    ``pages`` has page_id, host and html.  The slot is the last-opened element,
    once on a page, outside of which no text is left but that of asides, or only text that all its
    pages repeat while the text inside, at least half of the whole, differs.  Where there is none the
    element is empty, which stands for the whole page.
    """
    found = _occurrences(pages)
    whole = F.max(F.when(F.col("element") == "", F.col("inside"))).over(Window.partitionBy("host"))
    valid = (F.col("opened_a") == F.col("closed_a")) & (F.col("opened_b") == F.col("closed_b")) & (F.col("element") != "")
    place = F.col("place") / F.col("pages")

    def repeated(part: str) -> Column:
        """Whether the hash of a part is the same on all pages, so that both weighted sums are it times the sum of weights."""
        a, b, all_a, all_b = (F.col(c).cast("decimal(19,0)") for c in (f"{part}_a", f"{part}_b", "opened_a", "opened_b"))
        return a * all_b == b * all_a

    framed = repeated("outer") & ~repeated("inner") & (2 * F.col("inside") >= F.col("whole"))
    slot = (F.col("times") == F.col("pages")) & (F.col("inside") > 0) & ((F.col("outside") == 0) | framed)
    classes = found.withColumn("whole", whole).groupBy("host", "opened_a", "opened_b").agg(
        F.min(F.when(valid, place)).alias("first"),
        F.array_sort(F.collect_list(F.when(valid & (F.col("pages") > 1), F.struct(place, "element")))).alias("elements"),
        F.max(F.when(valid & slot, F.struct(place.alias("place"), "element"))).alias("main"))
    return classes.groupBy("host").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.size("elements") > 0, F.struct("first", "elements")))),
                    lambda c: c["elements"]["element"]).alias("template"),
        F.coalesce(F.max("main")["element"], F.lit("")).alias("main"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    A null html counts as empty and gives an empty text, as does a page without main text.  Pages
    without a host share one template.  Repeated rows give repeated results; other columns are
    ignored.  Elements that a host's pages leave open are no part of its template, and a page that
    lacks the main element is taken whole, without its asides.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", url_parts(F.col("url"))[0].alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # Stored, the templates have a known size, and Spark can see whether they are small enough to broadcast.
    stored = scratch_dir(pages.sparkSession, "page-templates")
    deduce_templates(pages.select("page_id", "host", "html")).write.parquet(stored)
    main = pages.sparkSession.read.parquet(stored).select("host", "main")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), root or "") for html, root in zip(batch.column("html"), batch.column("main").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(main, "host", "left").select("page_id", "url", "html", "main").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long")
