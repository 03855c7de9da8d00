"""Main text of web pages by the container that a host's pages agree on.

Each page scores its containers by the share of its running text they hold.
The pages of a host vote for generalised tag and class paths (numbers left
out), and the deepest path that holds most of the host's text wins. Pages are
then read again: their text is that of the winning container, with the titles,
leads and other running text around it. Link lists there, and what the host
repeats from page to page, are left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import slices
from ordertide.session import run_folder
from ordertide.sources.tables import read_table

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+|[^>]*+)>""", re.S
)
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
_CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
CONTAINERS = {"body", "main", "article", "section", "div", "table", "td", "center"}
LEFT_OUT = {"nav", "header", "footer", "aside", "button", "select", "menu", "dialog"}
BLOCKS = CONTAINERS | LEFT_OUT | set(
    "form html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr th tbody thead tfoot caption blockquote pre hr figure figcaption address details summary fieldset".split()
)
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Words in a class, id or role that mark a part which isn't the article, unless it holds most of the page.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice popup modal overlay "
    "newsletter subscribe subscription signup login search sidebar aside menu nav navbar navigation breadcrumb breadcrumbs pagination "
    "footer comment comments disqus replies related recommended share sharing social widget complementary contentinfo".split()
)
#: Of those, words for what readers write, which can be longer than the article.
READER_WORDS = {"comment", "comments", "disqus", "replies"}

class Block(NamedTuple):
    """A block of text, the container and the innermost marked element around it."""

    container: int
    mark: int
    text: str
    linked: int  # characters inside links

    @property
    def running(self) -> int:
        return max(0, len(self.text) - self.linked)


class Place(NamedTuple):
    """Where an open element stands."""

    tag: str = ""
    container: int = 0
    aside: bool = False
    mark: int = -1
    articles: int = 0  # article and main elements around it, itself included


class Containers:
    """The containers of a page, each with its parent, depth and a key of its path; the first is the page itself."""

    def __init__(self):
        self.parent, self.depth, self.key, self.article = [0], [0], [0], [False]

    def add(self, parent: int, name: str, classes: list[str]) -> int:
        label = ".".join([name, *sorted({re.sub(r"\d+", "", c) for c in classes})])
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.key.append(xxhash.xxh64_intdigest(label, self.key[parent]) >> 1)
        self.article.append(self.article[parent] or name in ("article", "main"))
        return len(self.parent) - 1

    def inside(self, path: int) -> list[bool]:
        """Whether each container is one with the key ``path`` or lies in one."""
        found = []
        for key, parent in zip(self.key, self.parent):
            found.append(key == path or (len(found) > 0 and found[parent]))
        return found


class Marks:
    """Forms, and elements with an aside's name, each with what it must hold to be the article's."""

    def __init__(self):
        self.parent: list[int] = []
        self.share: list[float] = []
        self.around: list[int] = []  # articles around each
        self.within: list[int] = []  # articles in each
        self.articles = 0

    def add(self, parent: int, share: float, articles: int) -> int:
        self.parent.append(parent)
        self.share.append(share)
        self.around.append(articles)
        self.within.append(0)
        return len(self.parent) - 1

    def add_article(self, mark: int) -> None:
        self.articles += 1
        if mark >= 0:
            self.within[mark] += 1

    def asides(self, found: list[Block]) -> list[bool]:
        """Which of them lie in an aside, and not only in wrappers of the article or the article itself.

        A wrapper holds most of the page's running text. With an article
        element elsewhere on the page, it must hold one too.
        """
        size, within = [0] * len(self.parent), list(self.within)
        for b in found:
            if b.mark >= 0:
                size[b.mark] += b.running
        for m in range(len(size) - 1, -1, -1):  # an element comes after those around it
            if self.parent[m] >= 0:
                size[self.parent[m]] += size[m]
                within[self.parent[m]] += within[m]
        total, asides = sum(b.running for b in found), []
        for m, parent in enumerate(self.parent):
            elsewhere = self.articles - within[m] - self.around[m] > 0
            aside = size[m] <= self.share[m] * total or (elsewhere and not within[m])
            asides.append(aside or (parent >= 0 and asides[parent]))
        return asides


def _classes(attributes: str) -> list[str]:
    return [a or b or c for a, b, c in _CLASSES.findall(attributes)] if "=" in attributes else []


def read_page(html: str) -> tuple[list[Block], Containers]:
    """The text blocks of a page outside menus, adverts and other asides, and the page's containers.

    Takes broken markup as it comes: a closing tag closes the nearest open
    element of its name, an unclosed comment or tag at the end is left out.
    Reads forward once, however deep elements lie in each other.
    """
    found: list[Block] = []
    containers, marks = Containers(), Marks()
    stack, opened = [Place()], Counter()
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0
    last = html.rfind(">") + 1  # no tag ends beyond it

    def end_block():
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text and not stack[-1].aside:
                found.append(Block(stack[-1].container, stack[-1].mark, text, linked))
            parts.clear()
        linked = 0

    while True:
        tag = _MARKUP.search(html, at, last) if at < last else None
        text = html[at : tag.start() if tag else len(html)]
        if not tag:
            text = _CUT_TAG.sub("", text)
        if text:
            parts.append(text)
            linked += len(text) * bool(in_link)
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            if at == last and html.startswith("<!--", tag.start()) and not html.endswith("-->", tag.start() + 4, at):
                at = last = len(html)  # an unclosed comment
            continue
        name = name.lower()
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(html, at, last)
                at = end.end() if end else len(html)
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in BLOCKS:
            end_block()
            in_link = 0
            if closing:
                while opened[name]:
                    tag_closed = stack.pop().tag
                    opened[tag_closed] -= 1
                    if tag_closed == name:
                        break
            elif name in CONTAINERS or name in LEFT_OUT or name == "form" or "=" in attributes:
                _, container, aside, mark, articles = stack[-1]
                names = _classes(attributes)
                aside = aside or (name in LEFT_OUT and not (name == "header" and containers.article[container]))
                words = {w.lower() for n in names for w in _NAMES.findall(n)} & ASIDE_WORDS if name != "body" else set()
                if (words or name == "form") and name not in VOID and not aside:
                    mark = marks.add(mark, 0.9 if words & READER_WORDS else 0.5, articles)
                if name in ("article", "main") and not aside:
                    articles += 1
                    marks.add_article(mark)
                if name in CONTAINERS:
                    container = containers.add(container, name, [c for n in names for c in n.split()])
                if name not in VOID:
                    stack.append(Place(name, container, aside, mark, articles))
                    opened[name] += 1
    end_block()
    asides = marks.asides(found)
    return [b for b in found if b.mark < 0 or not asides[b.mark]], containers


def blocks(html: str) -> list[Block]:
    """The text blocks of a page outside asides."""
    return read_page(html)[0]


def votes(found: list[Block], containers: Containers) -> dict[tuple[int, int], float]:
    """The share of a page's running text (text less its links) that each container path (depth, key) holds, (0, 0) being the page."""
    size = [0] * len(containers.parent)
    for b in found:
        size[b.container] += b.running
    for k in range(len(size) - 1, 0, -1):  # a container comes after those around it
        size[containers.parent[k]] += size[k]
    shares: dict[tuple[int, int], float] = defaultdict(float)
    if size[0]:
        for path, n in zip(zip(containers.depth, containers.key), size):
            if n:
                shares[path] += n / size[0]
    return shares


def _text_key(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def article(html: str, winner: int | None, repeated: Container[int] = ()) -> str:
    """The blocks inside the winning container, and running text outside it that isn't ``repeated`` (keys) on the host.

    All blocks where the page has no such container.
    """
    found, containers = read_page(html)
    inside = containers.inside(winner) if winner else []
    if not any(inside[b.container] for b in found if inside):
        return "\n".join(b.text for b in found)
    return "\n".join(b.text for b in found if inside[b.container] or (b.running > b.linked and _text_key(b.text) not in repeated))


def host_paths(pages: DataFrame, agreement: float = 0.7, repeats: float = 0.2) -> DataFrame:
    """host, path and repeated: the deepest container path with ``agreement`` of the votes of the host's pages, and its boilerplate.

    ``repeated`` has the keys of texts outside their page's main container
    that a share of ``repeats`` of the pages has, and three pages at least.
    """

    def vote(batches):
        for batch in slices(batches, "html"):
            total: dict[tuple[str, int | None, int | None, int | None], float] = defaultdict(float)
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found, containers = read_page(html)
                shares = votes(found, containers)
                for path, share in shares.items():
                    total[host, *path, None] += share
                _, main = max((p for p, share in shares.items() if share >= agreement), default=(0, 0))
                inside = containers.inside(main)
                for key in {_text_key(b.text) for b in found if not inside[b.container]}:
                    total[host, None, None, key] += 1
            if total:
                hosts, *numbers = zip(*total)
                columns = [pa.array(hosts), *[pa.array(n, pa.int64()) for n in numbers], pa.array(list(total.values()))]
                yield pa.RecordBatch.from_arrays(columns, ["host", "depth", "path", "text_key", "votes"])

    cast = pages.filter("host != ''").select("host", "html").mapInArrow(vote, "host string, depth long, path long, text_key long, votes double")
    cast = cast.groupBy("host", "depth", "path", "text_key").agg(F.sum("votes").alias("votes"))
    # The page itself has one vote from every page with text.
    rank = F.when(F.col("path").isNotNull(), F.struct("depth", F.round("votes", 6), "path"))
    best = cast.filter("depth = 0").select("host", F.col("votes").alias("pages"))
    wins = (F.col("votes") >= agreement * F.col("pages")) & (F.col("depth") > 0)
    again = F.col("text_key").isNotNull() & (F.col("votes") >= F.greatest(F.lit(3.0), repeats * F.col("pages")))
    return (
        cast.join(best, "host").filter(F.coalesce(wins, F.lit(False)) | again)
        .groupBy("host").agg(F.max_by("path", rank).alias("path"), F.collect_list("text_key").alias("repeated"))
    )


def extract(pages: DataFrame, folder: str) -> DataFrame:
    """page_id, url, text and n_chars (code points) of the main text of pages (page_id, url, html).

    A null or empty html gives an empty text. Pages without a host read all
    their blocks outside asides. The winning paths are written under
    ``folder`` first, so that Spark knows their size when it joins.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.coalesce(host, F.lit("")).alias("host"))
    host_paths(pages).write.parquet(f"{folder}/paths")
    paths = pages.sparkSession.read.schema("host string, path long, repeated array<long>").parquet(f"{folder}/paths")

    def read(batches):
        for batch in slices(batches, "html"):
            repeated = [set(r or ()) for r in batch.column("repeated").to_pylist()]
            text = [article(*page) for page in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), repeated)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])

    joined = pages.join(paths, "host", "left").select("page_id", "url", "html", "path", "repeated")
    return joined.mapInArrow(read, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract(read_table(spark, data_dir, "pages"), run_folder(spark, "page_text"))
