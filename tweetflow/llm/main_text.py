"""Main text of web pages: the article, without what surrounds it.

The standard library's parser streams a page's events into blocks, the lines of the page as it
is shown.  Each block has a text-to-tag ratio: its characters outside links and page furniture
(menus, footers, forms, adverts, comments and the like) for each of its tags.  The ratios are
smoothed by a Gaussian, so that short paragraphs rise with their neighbours, and blocks above
the threshold form the content regions.  The regions are then completed to the element that
holds them, so that no short line of an article is lost and none beside it is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Blocks on either side, in standard deviations of the Gaussian.
SMOOTHING = 1.0
# Share of the selected text that an element must hold to be taken for the article.
MOST_TEXT = 0.9

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block.
_BLOCKS = _HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot "
    "thead title tr ul".split()
)
_CELLS = {"td", "th"}
# Elements that a start tag closes where their own end tag is missing, up to the list or table around them.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": _CELLS, "th": _CELLS}
_LISTS_AND_TABLES = set("dir dl menu ol table ul".split())

# Elements whose text is never part of an article.
_FURNITURE = set(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noembed noframes noscript object "
    "script search select style svg template textarea title video".split()
)
_FURNITURE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# First or last words of class names and ids that name page furniture.
_FURNITURE_NAMES = set(
    "ad ads adsense advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Names that say what an element has or lacks, such as "has-sidebar", don't name the element itself.
_STATES = set("has is no not with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open element, and what it passes on to those inside it."""

    tag: str
    number: int
    furniture: str  # the tag that makes it furniture, or ''
    in_article: bool
    in_link: bool


@dataclass
class Block:
    """One line of a page as it is shown; ``holder`` is the number of the element that it lies in."""

    holder: int
    heading: bool
    pieces: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0
    has_furniture: bool = False
    text: str = ""

    @property
    def ratio(self) -> float:
        return max(0, len(self.text) - self.linked) / self.tags


class PageParser(HTMLParser):
    """Streams a page into ``blocks``; ``parents`` and ``tags`` describe its elements by number."""

    def __init__(self, page: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags = [0], [""]
        self.open = [Element("", 0, "", False, False)]
        self.blocks = [Block(0, False)]
        self.feed(page)
        self.close()
        self._start_block()
        self.blocks = [b for b in self.blocks if b.text or b.has_furniture]

    def _start_block(self) -> None:
        self.blocks[-1].text = " ".join("".join(self.blocks[-1].pieces).split())
        self.blocks.append(Block(self.open[-1].number, self.open[-1].tag in _HEADINGS))

    def handle_data(self, data: str) -> None:
        block, inner = self.blocks[-1], self.open[-1]
        if inner.furniture:
            block.has_furniture |= not data.isspace()
            return
        block.pieces.append(data)
        if inner.in_link:
            block.linked += len(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end({"p"}, _BLOCKS)
        if tag in _ENDED_BY:
            self._end(_ENDED_BY[tag], _LISTS_AND_TABLES)
        if tag not in _VOID:
            outer = self.open[-1]
            article = tag in ("article", "main")
            # Some sites put the whole page into one form.
            inherited = "" if article and outer.furniture == "form" else outer.furniture
            furniture = inherited or (tag if _is_furniture(tag, attrs, outer.in_article) else "")
            self.open.append(Element(tag, len(self.tags), furniture, outer.in_article or article, outer.in_link or tag == "a"))
            self.parents.append(outer.number)
            self.tags.append(tag)
        if tag in _BLOCKS:
            self._start_block()
        elif tag == "br" or tag in _CELLS:
            self.blocks[-1].pieces.append(" ")
        self.blocks[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS and tag != "p":
            self._end({tag}, set() if tag in _ENDED_BY or tag in _LISTS_AND_TABLES else _CELLS)
        else:
            self._end({tag}, _LISTS_AND_TABLES if tag in _CELLS else _BLOCKS)

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``within`` lies between."""
        at = len(self.open) - 1
        while at and self.open[at].tag not in tags:
            if self.open[at].tag in within:
                return
            at -= 1
        if at:
            ended = any(e.tag in _BLOCKS for e in self.open[at:])
            del self.open[at:]
            if ended:
                self._start_block()


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in _FURNITURE or tag == "header" and not in_article:
        return True
    for name, value in attrs:
        if name == "hidden" or name == "role" and (value or "").lower() in _FURNITURE_ROLES:
            return True
        if name in ("class", "id") and tag not in ("html", "body", "main"):
            for one in (value or "").split():
                words = [w.lower() for w in _NAME_WORD.findall(one)]
                ends = {*words[:1], *words[-1:]}
                if not _STATES & {*words} and (ends & _FURNITURE_NAMES or "header" in ends and not in_article and tag != "article"):
                    return True
    return False


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian means of the ratios around each one."""
    reach = int(np.ceil(3 * SMOOTHING))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    total, weight = (np.convolve(v, weights)[reach:-reach] for v in (ratios, np.ones(len(ratios))))
    return total / weight


def _regions(page: PageParser, selected: list[int]) -> tuple[set[int], bool]:
    """The elements that hold the selected characters of each block, and whether the page marks them as articles."""
    held = [0] * len(page.tags)
    for block, size in zip(page.blocks, selected, strict=True):
        held[block.holder] += size
    for i in range(len(held) - 1, 0, -1):  # inner elements have higher numbers
        held[page.parents[i]] += held[i]
    for tag in ("article", "main"):
        inside, tops = [False] * len(held), set()
        for i in range(1, len(held)):
            inside[i] = inside[page.parents[i]] or page.tags[i] == tag
            if inside[i] and not inside[page.parents[i]] and held[i]:
                tops.add(i)
        if tops and 2 * sum(held[i] for i in tops) >= held[0]:
            return tops, True
    return {max(i for i in range(len(held)) if held[i] >= MOST_TEXT * held[0])}, False


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two line breaks between them; '' if there is none."""
    page = PageParser(html or "")
    blocks = page.blocks
    if not any(b.text for b in blocks):
        return ""
    ratios = smoothed(np.array([b.ratio for b in blocks]))
    dense = ratios >= ratios.std()
    selected = [len(b.text) if d else 0 for b, d in zip(blocks, dense.tolist(), strict=True)]
    regions, marked = _regions(page, selected if any(selected) else [len(b.text) for b in blocks])
    inside = [False] * len(page.tags)
    for i in range(len(inside)):
        inside[i] = i in regions or inside[page.parents[i]]
    kept = [inside[b.holder] for b in blocks]
    if not marked:
        # Lists of links are menus, and headings right above the region belong to it.
        kept = [k and (size > 0 or b.linked < len(b.text)) for k, size, b in zip(kept, selected, blocks, strict=True)]
        first = kept.index(True) if True in kept else 0
        while first and blocks[first - 1].heading:
            first -= 1
            kept[first] = True
    return "\n\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k and b.text)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, which has ``page_id``, ``url`` and ``html``.

    Character references are decoded, and white space inside a block is one space.  Null and
    empty pages, and pages without any text outside menus and the like, have an empty text.
    Repeated rows stay.  Broken markup is read as far as it goes: an element left open ends
    with the one around it.  A page is handled whole, whatever its length.
    """
    rows = pages.select("page_id", "url", "html")
    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return rows.mapInArrow(_extract, ", ".join([*kinds, "text string"]))
