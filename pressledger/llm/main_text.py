"""Main text of web pages, by their own markup and by what neighbouring pages repeat.

Menus, notices and other furniture recur on the pages of a site, most reliably
on those whose addresses are alike. So pages are put in the order of their URL
paths within each host, each is compared with the next and the previous one, and
lines that both pages have in the same order (longest common subsequence) are
deleted. In a declared ``article`` or ``main`` element that takes more: articles
quote each other, so only lines are deleted there that all near pages repeat.
Text outside such an element, and elements that are furniture by name, are
dropped even if no other page has them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from pressledger.llm.tables import numbered, read_table, stored

# Pages without this many characters of their own are copies of one article and say nothing about furniture.
OWN_CHARS = 25
# Pages on each side among which one that isn't a copy is sought.
NEIGHBOURS = 4
# Pages in a row that one task compares at a time.
BLOCK = 256

LINES = pa.list_(pa.struct([("line", pa.int64()), ("n_chars", pa.int64()), ("main", pa.bool_())]))

# Elements without readable text of the page.
SILENT = frozenset("script style template noscript head title svg math iframe object canvas audio video select textarea button".split())
# Elements that are never part of an article.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
# Elements that continue a line.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out: a new one ends an open one.
CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

# Words in a class, id or role that mark furniture.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|footer|gdpr|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo\w*|recommended|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects the text blocks of a page outside its furniture, and whether each is in a declared article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []

    def _end_line(self) -> None:
        line = SPACE.sub(" ", "".join(self.parts)).strip()
        if line:
            self.lines.append((line, bool(self.open) and self.open[-1][2]))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        if tag in CLOSED_BY_NEXT:
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if name in CLOSED_BY_NEXT[tag]:
                    del self.open[at:]
                    break
                if name not in INLINE:
                    break
        if tag in VOID:
            return
        dropped, declared = self.open[-1][1:] if self.open else (False, False)
        given = dict(attrs)
        names = " ".join(given.get(name) or "" for name in ("class", "id", "role"))
        hidden = "hidden" in given or (given.get("aria-hidden") or "").lower() == "true"
        page_header = tag == "header" and not declared
        furniture = tag in SILENT or tag in FURNITURE or page_header or hidden
        if tag not in ("html", "body", "article", "main"):
            furniture = furniture or bool(names.strip() and FURNITURE_NAME.search(names))
        self.open.append((tag, dropped or furniture, declared or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def page_lines(html: str | None) -> tuple[list[tuple[str, bool]], bool]:
    """Text blocks of a page in order, each with whether it may be main text, and whether the page declares an article.

    Where it does, only the blocks inside may be main text.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    declared = any(inside for _, inside in parser.lines)
    return [(line, inside or not declared) for line, inside in parser.lines], declared


def _common_lengths(page: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``page`` with each start of ``other``."""
    row = np.zeros(len(other) + 1, np.int32)
    for line in page:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (other == line)))
    return row


def common_lines(page: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which lines of ``page`` are in a longest common subsequence with ``other``.

    The page is halved until single lines are left (Hirschberg's method), so memory
    follows the number of lines, not its square.
    """
    rows = np.flatnonzero(np.isin(page, other))
    shared = np.zeros(len(page), bool)
    if len(rows) < 2:
        shared[rows] = True
        return shared
    own, other = page[rows], other[np.isin(other, page)]
    middle = len(own) // 2
    ends = _common_lengths(own[middle:][::-1], other[::-1])[::-1]
    cut = int((_common_lengths(own[:middle], other) + ends).argmax())
    shared[rows[:middle]] = common_lines(own[:middle], other[:cut])
    shared[rows[middle:]] = common_lines(own[middle:], other[cut:])
    return shared


@F.arrow_udf(StructType().add("declared", BooleanType()).add("lines", ArrayType(StructType().add("line", LongType()).add("n_chars", LongType()).add("main", BooleanType()))))
def hashed_lines(html: pa.Array) -> pa.Array:
    """Whether each page declares an article, and of each of its lines a hash, the length and whether it may be main text."""
    out = []
    for page in html:
        lines, declared = page_lines(page.as_py())
        out.append({"declared": declared, "lines": [{"line": xxhash.xxh64_intdigest(line) - (1 << 63), "n_chars": len(line), "main": main} for line, main in lines]})
    return pa.array(out, pa.struct([("declared", pa.bool_()), ("lines", LINES)]))


class Page(NamedTuple):
    """A page as its neighbours see it: one entry per line."""

    host: str
    declared: bool
    lines: np.ndarray
    n_chars: np.ndarray
    main: np.ndarray


def repeated_lines(page: Page, before: list[Page], after: list[Page]) -> np.ndarray:
    """Places, among the lines that may be main text, of those that neighbours repeat; nearest neighbours come first.

    Two pages are copies if what either has for itself is shorter than a sentence;
    they aren't compared. Without a declared article, lines go that the nearest
    page before or after has too. Inside one, articles may quote the same sentence,
    so only lines go that all near pages have, and at least two.
    """
    own, n_chars = page.lines[page.main], page.n_chars[page.main]
    drop, compared = np.full(len(own), page.declared), 0
    for side in (before, after):
        for other in side:
            shared = common_lines(own, other.lines)
            if min(n_chars[~shared].sum(), other.n_chars[other.main & ~np.isin(other.lines, own)].sum()) < OWN_CHARS:
                continue
            compared += 1
            if not page.declared:
                drop |= shared
                break
            drop &= shared
            if not drop.any():
                return np.flatnonzero(drop)
    return np.flatnonzero(drop) if compared > page.declared else np.array([], np.int64)


def block_repeats(block: pa.Table) -> pa.Table:
    """``host``, ``content`` and the places of repeated lines (``dropped``) of the pages of one block that have any.

    The block also holds the pages next to its ends (not ``inside``), which are only compared with.
    """
    block = block.sort_by("position")
    listed = block["lines"].combine_chunks()
    ends = listed.offsets.to_numpy()
    columns = [listed.values.field(name).to_numpy(zero_copy_only=False) for name in ("line", "n_chars", "main")]
    pages = [
        Page(host, declared, *(column[start:end] for column in columns))
        for host, declared, start, end in zip(block["host"].to_pylist(), block["declared"].to_pylist(), ends[:-1], ends[1:])
    ]
    rows, dropped = [], []
    for at in np.flatnonzero(block["inside"].to_numpy()):
        before, after = pages[max(at - NEIGHBOURS, 0) : at][::-1], pages[at + 1 : at + 1 + NEIGHBOURS]
        places = repeated_lines(pages[at], *([other for other in side if other.host == pages[at].host] for side in (before, after)))
        if len(places):
            rows.append(at)
            dropped.append(places)
    found = block.select(["host", "content"]).take(pa.array(rows, pa.int64()))
    return found.append_column("dropped", pa.array(dropped, pa.list_(pa.int64())))


@F.arrow_udf(StringType())
def kept_text(html: pa.Array, dropped: pa.Array) -> pa.Array:
    """The lines of each page without the dropped ones, joined by spaces."""
    out = []
    for page, places in zip(html, dropped):
        skip = set(places.as_py() or ())
        lines = [line for line, main in page_lines(page.as_py())[0] if main]
        out.append(" ".join(line for i, line in enumerate(lines) if i not in skip))
    return pa.array(out, pa.string())


def url_path(url: str = "url"):
    """Host and path of a URL column without scheme, ``www.`` or ``m.``, query and fragment; empty for null."""
    rest = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:www\.|m\.)?|[?#].*$", "")
    return F.lower(F.substring_index(rest, "/", 1)), F.regexp_replace(rest, r"^[^/]*|/$", "")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    White space inside a block becomes one space and blocks are joined by one.
    A null or empty page, and one that is all furniture, has an empty text. A
    page without a URL is compared with others without one. Only hashes of lines
    are sorted and compared; the pages themselves are read again at the end.
    """
    host, path = url_path()
    # stored before any use, as each use and each of its fields would parse the pages again
    parsed = stored(pages.select("page_id", host.alias("host"), path.alias("path"), hashed_lines("html").alias("page")), "page-lines")
    hashed = parsed.select("page_id", "host", "path", "page.*").where(F.size("lines") > 0).withColumn("content", F.xxhash64("declared", "lines"))
    # of equal pages one is compared, so that its neighbours are others
    different = hashed.groupBy("host", "content").agg(F.min_by(F.struct("path", "declared", "lines"), "path").alias("page")).select("host", "content", "page.*")
    placed = numbered(different, ["host", "path", "content"], "page-order")
    # pages near the end of a block are in the next one too
    first, last = (F.floor((F.col("position") + reach) / BLOCK) for reach in (-NEIGHBOURS, NEIGHBOURS))
    blocks = placed.drop("path").withColumn("block", F.explode(F.sequence(first, last))).withColumn("inside", F.floor(F.col("position") / BLOCK) == F.col("block"))
    repeated = blocks.groupBy("block").applyInArrow(block_repeats, "host string, content bigint, dropped array<bigint>")
    dropped = hashed.select("page_id", "host", "content").join(repeated, ["host", "content"])
    # stored, so that Spark knows its size: if few pages repeat anything, the pages needn't be shuffled to join them
    once = stored(dropped.groupBy("page_id").agg(F.first("dropped").alias("dropped")), "page-repeats")
    rows = pages.select("page_id", "url", "html").join(once, "page_id", "left")
    return rows.select("page_id", "url", kept_text("html", "dropped").alias("text"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    found = main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
