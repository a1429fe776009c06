"""The main text of web pages, found by agreement among a host's pages.

Every page's containers are scored by the text that stands in them outside
links, and the page votes for its best one.  A vote names the container by its
path of tags and classes, with numbers generalised, so that pages made from one
template vote alike.  Spark counts the votes by host; all pages of a host are
then read again at the path that won, which also serves pages whose own text
is too short to tell.  What stands around that container and belongs to the
article, such as a heading or a lead with a container of its own, is read too.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.llm.words import slices

TAG = re.compile(
    # A quote opens a value only behind "=".  A "<" ends what only looked like a tag.
    r"<!--.*?(?:-->|$)|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>", re.DOTALL
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements whose content is not text of the page.
SILENT = {"head", "iframe", "noscript", "object", "script", "style", "svg", "template", "textarea", "title"}
#: Those of them that hold no tags, whatever looks like one, with what ends them.
RAW = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
#: Elements around the main text that are never part of it.
ASIDE = {"aside", "button", "dialog", "footer", "form", "menu", "nav", "select"}
CONTAINERS = {"article", "body", "center", "div", "header", "html", "main", "section", "table", "tbody", "td", "tr"} | ASIDE
BLOCKS = CONTAINERS | {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2",
    "h3", "h4", "h5", "h6", "hr", "li", "ol", "p", "pre", "summary", "th", "thead", "ul",
}
#: Words in a class, id or role that mark what surrounds an article.
NOISE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|search|"
    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)
#: Those of them, and the elements, that surround a site's pages rather than stand in an article.
FRAME = re.compile(
    r"(?<![a-z])(?:banner|breadcrumbs?|complementary|contentinfo|footer|masthead|menu|nav|navbar|navigation|sidebar|"
    r"toolbar)(?![a-z])"
)
FRAMES = {"aside", "footer", "header", "menu", "nav"}
BESIDE, FRAMING = 1, 2
#: What text counts in the vote when a noise word marks a container around it that may yet hold the article.
DOUBTED = 0.05


class Block(NamedTuple):
    """A block of text: the path of its container, whether it is beside the
    main text (0, ``BESIDE`` or, in a site's frame, ``FRAMING``), and how many
    of its characters are in links.  ``marks`` are the containers around it
    that a noise word marks, each as its number and the length of its path."""

    path: str
    noise: int
    text: str
    linked: int
    marks: tuple[tuple[int, int], ...] = ()

    @property
    def plain(self) -> int:
        """What the text outside links is worth."""
        return 0 if self.noise else max(len(self.text) - 2 * self.linked, 0)

    def inside(self, path: str) -> bool:
        return f"{self.path}/".startswith(f"{path}/")


def blocks(page: str) -> list[Block]:
    """Every block of text in a page, in page order.

    A noise word makes noise of its container, unless that is or holds an
    article or main element, or has most of the page's text outside links."""
    levels: dict[tuple[int, int], int] = {}
    spared: set[tuple[int, int]] = set()
    found = list(_parsed(page, levels, spared))
    if levels:
        worth: dict[tuple[int, int], int] = defaultdict(int)
        for block in found:
            for mark in block.marks:
                worth[mark] += block.plain
        total = sum(block.plain for block in found)
        noisy = {mark: level for mark, level in levels.items() if mark not in spared and 2 * worth[mark] <= total}
        found = [b._replace(noise=max([b.noise, *[noisy.get(mark, 0) for mark in b.marks]])) for b in found]
    return found


def _parsed(page: str, levels: dict[tuple[int, int], int], spared: set[tuple[int, int]]) -> Iterator[Block]:
    """The blocks with only their elements judged.  Adds to ``levels`` what
    each mark would make of its container, and to ``spared`` the marks of
    containers that are or hold an article or main element.

    Elements that were never closed end with their container."""
    stack: list[tuple[str, str, int, tuple[tuple[int, int], ...]]] = [("", "", 0, ())]
    parts: list[str] = []
    linked, in_link, at, silent = 0, False, 0, None

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(stack[-1][1], stack[-1][2], text, linked, stack[-1][3])

    while found := TAG.search(page, at):
        if silent is None and found.start() > at:
            parts.append(page[at : found.start()])
            linked += (found.start() - at) * in_link
        at = found.end()
        if found[2] is None:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag in RAW and not closing and not found[3].endswith("/") and (end := RAW[tag].search(page, at)):
            at = end.start()
        if silent is not None:
            if closing and tag == silent or tag == "body":
                silent = None
            if tag != "body":
                continue
        if tag in SILENT:
            if not closing and not found[3].endswith("/"):
                silent = tag
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            yield from block()
            parts, linked, in_link = [], 0, False
            if tag in CONTAINERS and not closing:
                names = " ".join(x[2].strip("\"'").lower() for x in NAMES.finditer(found[3]))
                classes = [x[2].strip("\"'").lower() for x in NAMES.finditer(found[3]) if x[1].lower() == "class"]
                step = ".".join([tag, *sorted(re.sub(r"[0-9]+", "0", " ".join(classes)).split())])
                in_article = any(name in ("article", "main") for name, *_ in stack)
                path, noise, marks = f"{stack[-1][1]}/{step}", stack[-1][2], stack[-1][3]
                level = FRAMING if tag in FRAMES or FRAME.search(names) else BESIDE
                marked = tag not in ("html", "body") and NOISE.search(names)
                if tag in ASIDE or tag == "header" and not in_article:
                    noise = max(noise, level)
                elif marked:
                    marks = (*marks, (len(levels), len(path)))
                    levels[marks[-1]] = level
                # A marked article among others in a marked container is a comment or a teaser.
                if tag in ("article", "main") and (not marked or len(marks) == 1):
                    spared.update(marks)
                stack.append((tag, path, noise, marks))
            elif tag in CONTAINERS and any(name == tag for name, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
    if silent is None:
        parts.append(page[at:])
    yield from block()


def best_container(found: list[Block]) -> tuple[str, int]:
    """The path of the container with most text outside links, and how much.
    Half of a container's score also counts for the one around it, which
    brings together an article whose parts have containers of their own."""
    own: dict[str, float] = defaultdict(float)
    for block in found:
        if not block.noise:
            value = block.plain * (DOUBTED if block.marks else 1)
            own[block.path] += value
            own[block.path.rpartition("/")[0]] += value / 2
    own.pop("", None)
    if not own:
        return "", 0
    path = max(own, key=lambda p: (own[p], p))
    return path, int(own[path])


def widened(found: list[Block], path: str) -> str:
    """The outermost container around ``path`` that only adds to the article:
    an article element, or one that holds neither a part of the site's frame
    nor mostly links besides."""
    around, free = path, True
    while around := around.rpartition("/")[0]:
        others = [block for block in found if block.inside(around) and not block.inside(path)]
        plain = [block for block in others if not block.noise]
        free = free and all(block.noise != FRAMING for block in others)
        free = free and 2 * sum(block.linked for block in plain) <= sum(len(block.text) for block in plain)
        if plain and (free or re.match(r"article(?:\.|$)", around.rpartition("/")[2])):
            path = around
    return path


def judged(found: list[Block], path: str) -> list[Block]:
    """The blocks as seen from the containers at ``path``: marks around these
    no longer count, and all others make noise of their containers."""
    around = {
        frozenset(mark for mark in block.marks if mark[1] <= len(path))
        for block in found
        if block.inside(path) and not block.noise
    }
    fewest = frozenset().union(*[marks for marks in around if not any(other < marks for other in around)])
    return [block if fewest.issuperset(block.marks) else block._replace(noise=block.noise or BESIDE) for block in found]


def text_at(found: list[Block], path: str) -> str:
    """The blocks of the article that the containers at ``path`` belong to,
    one to a line; nothing where the page has no text at ``path``."""
    if not any(block.inside(path) and not block.noise for block in found):
        return ""
    found = judged(found, path)
    path = widened(found, path)
    return "\n".join(block.text for block in found if block.inside(path) and not block.noise)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url,
    html; further columns are ignored).

    A page without the path that won on its host, or with no text there, is
    read at its own best container; so is a page without a host.  Null and
    empty pages have an empty text."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", F.when(host != "", host).alias("host"), F.col("html").alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                votes = [best_container(blocks(page or "")) for page in part.column("text").to_pylist()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*votes, strict=True), (pa.string(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("host"), *columns], names=["host", "path", "score"])

    votes = rows.where("host is not null").select("host", "text").mapInArrow(vote, "host string, path string, score bigint")
    counted = votes.where("path <> ''").groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("score").alias("score")
    )
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("path"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = []
                for page, path in zip(part.column("text").to_pylist(), part.column("path").to_pylist(), strict=True):
                    found = blocks(page or "")
                    text = text_at(found, path) if path else ""
                    texts.append(text or text_at(found, best_container(found)[0]))
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    placed = rows.join(winners, "host", "left").select("page_id", "url", "path", "text")
    return placed.mapInArrow(extract, placed.select("page_id", "url", "text").schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages, with its length in characters."""
    texts = extract_pages(spark.read.parquet(os.path.join(root, "pages.parquet")))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
