"""The main text of web pages, without the parts that a site repeats on its pages.

Some parts go by what they are: menus, headers, footers, forms, adverts, comments. Others are found by counting:
every element is hashed with all that it holds, Spark counts the hashes for each host, and an element that stands on
many of a host's pages belongs to the site's template. Articles quote and copy each other, so a paragraph in an article
must recur on more pages than a menu beside it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from zlib import adler32, crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.skew import spread_join
from cadenza.llm.graph import saved
from cadenza.session import job_dir

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never main text, and names in class, id or role that mark such parts.
DROPPED = frozenset("head nav header footer aside form script style noscript template iframe svg canvas object button select textarea dialog menu title".split())
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary contentinfo cookie cookies disclaimer disqus footer header masthead menu menubar nav navbar navigation newsletter notice notices popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in one name, as in ``site-header`` or ``main-nav``. ``no-sidebar`` marks nothing.
BESIDE = frozenset("area bar block bottom box container content global inner left links list main page primary right secondary section site text top wrap wrapper".split())
#: What a new element of this kind ends: open elements of these kinds, up to the nearest container.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDS = frozenset("ul ol dl table article section div main body aside nav form blockquote".split())
#: Elements that hold whole blocks of a page, such as a menu or a box; others are single paragraphs, items or cells.
BLOCKS = frozenset("ul ol dl table section div aside nav header footer form center details fieldset figure".split())


class Page:
    """The elements of a page as ``[tag, attributes, start, end, depth]``, and its texts and tags in order."""

    def __init__(self, html: str) -> None:
        self.html, self.elements, self.parts = html, [], []
        stack: list[int] = []
        at = 0

        def end(depth: int, place: int) -> None:
            for i in stack[depth:]:
                self.elements[i][3] = place
            del stack[depth:]

        while at < len(html):
            start = html.find("<", at)
            tag = _TAG.match(html, start) if start >= 0 else None
            if start < 0 or tag is None:
                stop = len(html) if start < 0 else start + 1
                self.parts.append((at, html[at:stop], None))
                at = stop
                continue
            if start > at:
                self.parts.append((at, html[at:start], None))
            at = tag.end()
            if tag[2] is None:
                continue
            name = tag[2].lower()
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if self.elements[stack[i]][0] == name), None)
                if depth is not None:
                    end(depth, at)
                self.parts.append((start, None, name))
                continue
            if name not in INLINE and name not in EMPTY:
                closes = _ENDS.get(name, ()) + ("p",)
                for i in range(len(stack) - 1, -1, -1):
                    own = self.elements[stack[i]][0]
                    if own in closes:
                        end(i, start)
                    elif own in _HOLDS:
                        break
            self.parts.append((start, None, name))
            if name in EMPTY:
                continue
            self.elements.append([name, tag[3], start, len(html), len(stack)])
            if name in RAW:
                close = re.compile(f"</{name}[^>]*>?", re.IGNORECASE).search(html, at)
                self.elements[-1][3] = at = close.end() if close else len(html)
            else:
                stack.append(len(self.elements) - 1)

    def boilerplate(self) -> list[tuple[int, int]]:
        """Where the elements stand that aren't main text by their tag or by a name in class, id or role.

        Wrappers of an article never go by their name, nor, on pages without one, do those of most of the text. Words in
        a sentence don't either, and an article keeps the header with its headline.
        """
        bodies = [(start, end) for tag, attributes, start, end, _ in self.elements if tag in ("article", "main") and not _COMMENT.search(attributes)]
        headlines = [start for tag, _, start, _, _ in self.elements if re.fullmatch("h[1-6]", tag)]
        places, sizes = [], [0]
        for start, text, _ in self.parts:
            if text is not None:
                places.append(start)
                sizes.append(sizes[-1] + len(text.strip()))
        held = lambda start, end: sizes[bisect_left(places, end)] - sizes[bisect_left(places, start)]
        found = []
        for tag, attributes, start, end, _ in self.elements:
            if tag in ("html", "body", "main"):
                continue
            if tag == "article":
                marked = _COMMENT.search(attributes)
            elif tag == "header" and any(a <= start < b for a, b in bodies):
                marked = bisect_left(headlines, start) == bisect_left(headlines, end)
            elif tag in DROPPED and tag != "form":
                marked = True
            else:
                marked = tag == "form" or attributes and tag not in INLINE and _marked(attributes)
                if marked and (any(start < a < end for a, _ in bodies) or not bodies and 2 * held(start, end) > sizes[-1]):
                    marked = False
            if marked:
                found.append((start, end))
        return found

    def subtrees(self) -> list[tuple[int, int, int]]:
        """``(hash, start, end)`` of every element; the hash covers its own text and the hashes of what it holds.

        Its last two bits count what speaks for content: standing in an article or the main part, and not being a block.
        """
        found, upto, open_ = [], 0, []

        def add(top: list, piece: bytes, at: int) -> None:
            top[1:4] = at, crc32(piece, top[2]), adler32(piece, top[3])

        def close(place: float) -> None:
            while open_ and self.elements[open_[-1][0]][3] <= place:
                top = open_.pop()
                tag, _, start, end, _ = self.elements[top[0]]
                add(top, self.html[top[1] : end].rstrip().encode("utf-8", "surrogatepass"), end)
                if tag not in ("html", "body", "article", "main") and tag not in INLINE:
                    found.append(((top[2] << 31 ^ top[3]) & ~3 | top[4] + (tag not in BLOCKS), start, end))
                if open_:
                    add(open_[-1], b"%d,%d" % (top[2], top[3]), end)

        for i, (tag, _, start, end, _) in enumerate(self.elements):
            close(start)
            if open_:
                add(open_[-1], self.html[open_[-1][1] : start].encode("utf-8", "surrogatepass"), start)
            open_.append([i, start, 0, 1, start < upto])
            if tag in ("article", "main"):
                upto = max(upto, end)
        close(math.inf)
        return found

    def text(self, dropped: list[tuple[int, int]]) -> str:
        """The text outside the dropped parts; of the articles, or else of the main part, if the page has any."""
        dropped = sorted(dropped)
        inside = lambda start: any(a <= start < b for a, b in dropped)
        wanted = [(0, len(self.html))]
        for kind in ("article", "main"):
            own = [(start, end) for tag, _, start, end, _ in self.elements if tag == kind and not inside(start)]
            if own:
                wanted = own
                break
        out, skip, i, upto, j = [], 0, 0, -1, 0
        for start, text, tag in self.parts:
            while i < len(dropped) and dropped[i][0] <= start:
                skip, i = max(skip, dropped[i][1]), i + 1
            while j < len(wanted) and wanted[j][0] <= start:
                upto, j = max(upto, wanted[j][1]), j + 1
            if start < skip or start >= upto:
                out.append(" ")
            elif text is not None:
                out.append(text)
            elif tag not in INLINE:
                out.append(" ")
        return " ".join(unescape("".join(out)).split())


_COMMENT = re.compile("comment", re.IGNORECASE)


def _marked(attributes: str) -> bool:
    """Whether a name in class, id or role says that the element isn't main text."""
    names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower().split()
    words = [re.split("[-_]+", name) for name in names]
    return any(not MARKS.isdisjoint(own) and all(w in MARKS or w in BESIDE for w in own) for own in words)


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z]+://", "", (url or "").lower()).split("/")[0]


def site_templates(pages: DataFrame, shares: tuple[float, float, float] = (0.1, 0.3, 0.6), chance: int = 2) -> DataFrame:
    """``(host, parts)``: hashes of the elements that a host repeats on many of its pages.

    An element must stand on more than a share of the pages, and on ``chance`` pages more, as a few pages are alike by
    chance; so a host needs three pages. ``shares`` are for blocks outside articles, for blocks in articles and single
    paragraphs outside, and for paragraphs in articles. Pages with equal main text count once, so that copies of an
    article don't make it a template.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, marks, parts = [], [], []
            for url, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = Page(html or "")
                text = page.text(page.boilerplate()).encode("utf-8", "surrogatepass")
                hosts.append(_host(url))
                marks.append(crc32(text) << 31 ^ adler32(text))
                parts.append(sorted({h for h, _, _ in page.subtrees()}))
            yield pa.RecordBatch.from_arrays([pa.array(hosts), pa.array(marks, pa.int64()), pa.array(parts, pa.list_(pa.int64()))], ["host", "mark", "parts"])

    held = saved(pages.select("url", "html").mapInArrow(read, "host string, mark long, parts array<long>"))
    once = held.select("host", "mark").distinct().groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") > chance)
    seen = held.select("host", "mark", F.explode("parts").alias("part")).distinct().groupBy("host", "part").agg(F.count("*").alias("n")).where(F.col("n") > chance)
    share = F.element_at(F.array(*[F.lit(s) for s in shares]), F.col("part").bitwiseAND(3).cast("int") + 1)
    return seen.join(once, "host").where(F.col("n") > share * F.col("pages") + chance).groupBy("host").agg(F.collect_list("part").alias("parts"))


def main_text(pages: DataFrame, broadcast_parts: int = 2_000_000) -> DataFrame:
    """``(page_id, url, text)``: the main text of each page, its blocks joined by one space.

    White space within a block becomes one space, character references are decoded. A null or empty page, and one
    without main text, gives an empty text. Pages without url count as one host. Repeated rows stay repeated. Up to
    ``broadcast_parts`` elements of templates go to every task; more are joined by host, large hosts in several tasks.
    """
    templates, folder = site_templates(pages), job_dir(pages.sparkSession, "templates")
    templates.write.parquet(folder)
    templates = pages.sparkSession.read.schema(templates.schema).parquet(folder)
    host = F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), "^[a-z]+://", "")
    known = pages.select("page_id", "url", "html", F.substring_index(host, "/", 1).alias("host"))
    if (templates.agg(F.sum(F.size("parts"))).first()[0] or 0) <= broadcast_parts:
        known = known.join(F.broadcast(templates), "host", "left")
    else:
        known = spread_join(known, templates, "host", how="left", salt_from="url", hot_from=known)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                page, parts = Page(html or ""), frozenset(parts or ())
                repeated = [(start, end) for h, start, end in page.subtrees() if h in parts] if parts else []
                texts.append(page.text(page.boilerplate() + repeated))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return known.select(F.col("page_id").cast("long"), "url", "html", "parts").mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    found = main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
