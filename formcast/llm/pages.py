"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events into lines, one for each
block element, and into a bare tree of those elements. Lines within navigation, page
headers and footers, sidebars, forms, scripts and styles are left out by element or
role; adverts, notices, comments and the like by class name or id, unless such an
element wraps the whole page. Of the rest, each line's ratio of text to tags is
smoothed with a Gaussian over its neighbours, and a threshold parts content from other
lines. The smallest container around all content is returned as a whole, so short
paragraphs inside it stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.storage import table

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("script style noscript template svg math iframe object canvas audio video head title".split())
_ASIDE = frozenset("nav footer aside form menu dialog button select textarea".split())
_REGIONS = frozenset(("article", "main"))
_CONTAINERS = frozenset(("body", "div", "section", "td", *_REGIONS))
_HEADINGS = frozenset(("h1", "h2", "h3"))
_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
#: Words in class names and ids that mark something other than the article.
_NAMES = re.compile(r"""(?:^|[\s_-])(?:ad|ads|advert\w*|adbox|adsense|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|
    gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pager|pagination|popup|promo\w*|recommend\w*|
    related|replies|respond|share|sharing|sidebar|signup|site-header|page-header|skip-link|social|sponsor\w*|subscribe|toolbar|
    widget)(?:$|[\s_-])""", re.I | re.X)
#: Names that tell how a page is laid out, not what an element holds.
_LAYOUT = re.compile(r"(?<![\w-])(?:has|no|with|without)[_-][\w-]+", re.I)
#: A named element that holds more than half of a page's text wraps the page, if the
#: paragraphs outside of all such elements hold less than this share of it.
_REST = 0.05


class _Page(HTMLParser):
    """Collects the lines of a page and a tree of its elements. A line is its text,
    the tags since the line before, its element, and whether that is a heading. An
    element is its tag, its parent, and whether its name marks it as something else."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.elements: list[tuple[str, int, bool]] = [("html", 0, False)]
        self._stack: list[tuple[str, int, bool]] = [("html", 0, False)]  # tag, element, left out
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = 0

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                tag, element, _ = self._stack[-1]
                self.lines.append((text, self._tags, element, tag in _HEADINGS))
                self._tags = 0
            self._parts = []

    def _pop(self) -> None:
        tag, _, left_out = self._stack[-1]
        if tag not in _INLINE or left_out:
            self.end_line()
        self._stack.pop()
        self._open[tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag not in _INLINE
        if block:
            while self._stack[-1][0] in _INLINE or self._stack[-1][0] == "p" or tag == "li" == self._stack[-1][0]:
                self._pop()  # its end tag was omitted
            self.end_line()
        _, parent, left_out = self._stack[-1]
        self._tags += not left_out
        if tag in _VOID:
            return
        other, named = self._other(tag, attrs), tag not in ("body", "html") and self._is_named(attrs)
        if not (block or other or named):
            return
        if other or named:
            self.end_line()
        if left_out and tag in _REGIONS and not other and not any(self._open[t] for t in _UNSEEN):
            left_out = False  # the element before was never closed
        self._stack.append((tag, len(self.elements), left_out or other))
        self._open[tag] += 1
        self.elements.append((tag, parent, named))

    def _other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _UNSEEN or tag in _ASIDE or (tag == "header" and not any(self._open[t] for t in _REGIONS)):
            return True
        if tag in ("body", "html"):
            return False
        return any(v and k == "role" and v.lower() in _ROLES or k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)

    @staticmethod
    def _is_named(attrs: list[tuple[str, str | None]]) -> bool:
        return any(v and k in ("class", "id") and _NAMES.search(_LAYOUT.sub("", v)) for k, v in attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += not self._stack[-1][2]
        if tag not in _INLINE:
            self.end_line()
        if self._open[tag]:
            while self._stack[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1][2]:
            self._parts.append(data)


def smoothed(ratios: np.ndarray, deviation: float = 1.0) -> np.ndarray:
    """Gaussian-weighted mean of each line's ratio and its neighbours'."""
    reach = int(3 * deviation)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel, "full")[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel, "full")[reach:reach + len(ratios)] / weight


def main_text(html: str) -> str:
    """The article text of a page; empty if it has none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    texts, tags, at, heading = zip(*page.lines, strict=True)
    sizes, own = np.array([len(t) for t in texts]), [0] * len(page.elements)
    for size, e in zip(sizes.tolist(), at, strict=True):
        own[e] += size
    within = list(own)  # characters in an element and all below it
    for e in range(len(within) - 1, 0, -1):
        within[page.elements[e][1]] += within[e]
    under, rest = [False] * len(own), 0
    for e, (tag, parent, named) in enumerate(page.elements):
        under[e] = named or under[parent]
        rest += own[e] * (tag == "p" and not under[e])
    wraps = rest < _REST * within[0]
    gone = [False] * len(own)
    for e, (_, parent, named) in enumerate(page.elements):
        gone[e] = gone[parent] or named and not (wraps and 2 * within[e] > within[0])
    left = np.array([i for i, e in enumerate(at) if not gone[e]], int)
    if not len(left):
        return ""
    ratios = smoothed(sizes[left] / np.maximum(np.array(tags)[left], 1))
    content = left[ratios >= min(ratios.std(), ratios.max())]
    around, e = set(), at[content[0]]
    while e:
        around.add(e)
        e = page.elements[e][1]
    region = at[content[-1]]
    while region and (region not in around or page.elements[region][0] not in _CONTAINERS):
        region = page.elements[region][1]
    inside = [not region] + [False] * (len(own) - 1)
    for e, (_, parent, _) in enumerate(page.elements):
        inside[e] = e == region or inside[parent]
    kept = [i for i in left if inside[at[i]]]
    above = [i for i in left[left < kept[0]][-1:] if heading[i]]  # a title right above the region
    return " ".join(texts[i] for i in above + kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py() or "") for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row per input row: ``page_id``, ``url``, ``text`` and its length
    ``n_chars`` in code points. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by one space in page
    order. NULL or empty html, and pages without an article, give an empty text.
    """
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, root, "pages"))
