"""Main text of web pages from the text-to-tag ratio of their lines.

A streaming parser turns a page into lines, one per block element.  Lines in
elements that never hold the article (menus, footers, adverts, comments) are left
out.  Forms, and elements with a name like ``cookie-notice`` or ``has-sidebar``,
are left out unless they hold the headline or half of the text.  Every other
line's ratio of text to tags is smoothed along its region with a Gaussian, and a
two-cluster threshold over the page's regions keeps those that are dense in text.
Sparse ones beside or within these, such as table cells or a short last
paragraph, stay too unless they are mostly links.  A kept region keeps all its lines.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose text is never part of the article.
LEFT_OUT = frozenset(
    "aside button dialog footer head header iframe menu nav noscript object script select style svg template textarea title".split()
)
# Whole classes, ids and roles that say the same.  Names that only contain such a word leave it in doubt.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
# Elements that hold the article whatever they are called.
NEVER_LEFT_OUT = frozenset("article body html main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset("article body div main section td".split())
# An open element of the first kind ends where one of the second begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SMOOTHING = 1.0


class Element(NamedTuple):
    """An open element."""

    name: str
    out: bool = False
    region: int = 0
    doubts: tuple[int, ...] = ()  # the doubtful elements around its text
    linked: bool = False


class Line(NamedTuple):
    text: str
    tags: int
    linked: int  # characters inside links
    region: int
    doubts: tuple[int, ...]


class PageLines(HTMLParser):
    """Collects ``lines`` of text with the number of tags among them and the region that they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = self.linked = self.doubts = 0
        self.around = [0]  # the region around each region
        self.headed: set[int] = set()  # doubtful elements with a headline

    @property
    def inner(self) -> Element:
        return self.open[-1] if self.open else Element("")

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, self.linked, self.inner.region, self.inner.doubts))
            self.tags = 0
        self.linked = 0
        self.text.clear()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            self.tags += not self.inner.out
            self.text.append(" " if tag == "br" else "")
            return
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k].name
            if tag in CLOSED_BY.get(name, ()):
                del self.open[k:]
                break
            if name in BLOCKS:
                break
        _, out, region, doubts, linked = self.inner
        if not out and tag not in NEVER_LEFT_OUT:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            out = tag in LEFT_OUT or not LEFT_OUT_NAMES.isdisjoint(names.split())
            if not out and (tag == "form" or not LEFT_OUT_NAMES.isdisjoint(re.split(r"[\s_-]+", names))):
                self.doubts += 1
                doubts += (self.doubts,)
        self.tags += not out
        if tag == "h1" and not out:
            self.headed.update(doubts)
        if tag in REGIONS and not any(e.name in ("article", "main") for e in self.open):
            self.around.append(region)
            region = len(self.around) - 1
        self.open.append(Element(tag, out, region, doubts, linked or tag == "a"))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += not self.inner.out
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].name == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        if not self.inner.out:
            self.text.append(data)
            self.linked += len(data) if self.inner.linked else 0

    def undoubted_lines(self) -> list[Line]:
        """Lines outside doubtful elements that have neither a headline nor half of the text."""
        size = dict.fromkeys(range(1, self.doubts + 1), 0)
        for line in self.lines:
            for doubt in line.doubts:
                size[doubt] += len(line.text)
        whole = sum(len(line.text) for line in self.lines)
        out = {d for d, n in size.items() if d not in self.headed and 2 * n < whole}
        return [line for line in self.lines if out.isdisjoint(line.doubts)]


def dense_regions(lines: list[Line]) -> set[int]:
    """Regions whose smoothed text-to-tag ratio falls into the upper of two clusters; all, if there is one cluster."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    region = np.array([line.region for line in lines])
    ratio = np.array([len(line.text) / max(1, line.tags) for line in lines])
    names = np.unique(region)
    peak = np.zeros(len(names))
    for k, name in enumerate(names):
        own = ratio[region == name]
        peak[k] = (np.convolve(own, kernel)[3:-3] / np.convolve(np.ones(len(own)), kernel)[3:-3]).max()
    level = np.sort(np.log1p(peak))
    if len(level) == 1 or level[-1] - level[0] < np.log(4):
        return set(names.tolist())
    spread = [level[:k].var() * k + level[k:].var() * (len(level) - k) for k in range(1, len(level))]
    return set(names[np.log1p(peak) >= level[1 + int(np.argmin(spread))]].tolist())


def article_regions(lines: list[Line], around: list[int]) -> set[int]:
    """Dense regions, and those beside or within them that aren't mostly links."""
    kept = dense_regions(lines)
    size: dict[int, int] = {}
    for line in lines:
        size[line.region] = size.get(line.region, 0) + len(line.text) - 2 * line.linked
    homes = kept | {around[r] for r in kept}
    for region in sorted(size):  # a region's number is larger than that of the one around it
        above = around[region]
        while above and above not in homes and above not in size:
            above = around[above]
        if size[region] > 0 and above in homes:
            kept.add(region)
            homes.add(region)
    return kept


def main_text(html: str | None) -> str:
    """The article's blocks, one per line."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.undoubted_lines()
    if not lines:
        return ""
    kept = article_regions(lines, parser.around)
    return "\n".join(line.text for line in lines if line.region in kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A page without html or article has an empty text.  Every row gives one row, also if it is repeated or has no
    ``page_id``; other columns are ignored, and an empty table gives no rows.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string, n_chars long")
