"""Main text of web pages by two passes over their text blocks.

Parsing cuts a page into blocks at block-level tags. Text in menus, page headers and footers,
sidebars, forms, scripts, adverts, notices and reader comments (by tag, or by a word in an
element's class, id or role) is left out. The first pass decides the remaining blocks by
length, link density and density of function words; where a text is in none of the languages
whose function words are listed, length and link density decide. Blocks that this leaves open,
mostly short ones, take the label of the nearest decided neighbour in the second pass.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.llm.common import WIDE, map_slices

#: frequent function words of English, German, French and Spanish
FUNCTION_WORDS = frozenset(
    """a about after all an and are as at be been but by can do for from had has have he her his if in is it its
    more not of on one or our out she so some than that the their there they this to up was we were what when which
    who will with would you
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer es für hat ich im ist
    mit nach nicht noch nur oder sich sie sind über um und uns von vor war wenn wie wir wird zu zum zur
    au aux avec ce ces cette dans de du elle en est et être il ils je la le les leur lui mais ne nous ont ou par pas
    plus pour qui que sa se ses son sont sur un une vous
    al como con cuando del el ella entre era esta este fue ha hay las lo los más muy no nos o para pero por
    porque se ser si sin sobre su sus también una y ya""".split()
)

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th
    thead title tr ul""".split()
)
#: elements whose text is never part of an article
LEFT_OUT_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: elements that close with their own end tag, so what lies inside them is known
CONTAINERS = LEFT_OUT_TAGS | frozenset(
    "article blockquote details div dl fieldset figure header main ol section span table td tr ul".split()
)
#: elements without content, and lists, which an item never closes
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
LISTS = frozenset("dl menu ol ul".split())
_NAMES = """ads? adsby[a-z]+ advert[a-z]* banner breadcrumbs? comments? complementary contentinfo cookies? disclaimer disqus footer menu nav
    navbar navigation newsletter notices? pagination popup promo[a-z]* related replies share sharing sidebar social
    sponsor[a-z]* subscribe toolbar widget"""
_BEFORE = """[a-z] article blog bottom dfp div email entry gdpr global google gpt js left legal main mobile page post primary privacy
    reader right secondary site sticky sub text top user"""
_AFTER = """[0-9]+[a-z0-9]* area articles? bar block body bottom box buttons? consent container content form icons? info inner items? label
    law left links? list message overlay policy posts? primary right secondary section signup slot stories text this thread title
    top unit widgets wrap wrapper"""
#: a whole class, id or role that names such a part, alone or with words that only say where or what it is:
#: ``post-comments`` and ``sidebar-left``, but not ``no-sidebar`` or ``comments-open``
LEFT_OUT_NAMES = re.compile(
    r"(?<!\S)(?:(?:{1})[_-]+)*(?:{0})(?:[_-]+(?:{0}|{2}))*(?!\S)".format(*("|".join(part.split()) for part in (_NAMES, _BEFORE, _AFTER))),
    re.IGNORECASE,
)

LONG_BLOCK = 140
SHORT_BLOCK = 70
MOST_LINKED = 0.5
FEW_FUNCTION_WORDS, MANY_FUNCTION_WORDS = 0.08, 0.15
#: characters of scripts that no listed function word is written in
OTHER_SCRIPTS = re.compile(r"[\u0370-\u1dff\u2e80-\ud7ff]")


class _Open(NamedTuple):
    """An open element and what holds for text in it, so that no text looks at all elements around it."""

    tag: str
    article: int  # number of the outermost article around it, or 0
    enclosed: bool  # whether that article stands in an element to leave out
    left_out: bool  # whether the text is, judged from that article on


class _Blocks(HTMLParser):
    """Collects ``(text, linked characters, inside an article)`` for each block not left out.

    Blocks of an article that stands in an element to leave out are kept apart, by article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool]] = []
        self.enclosed: dict[int, list[tuple[str, int, bool]]] = defaultdict(list)
        self.open: list[_Open] = []
        self.tags: Counter[str] = Counter()  # of the open elements
        self.articles = 0
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False

    @property
    def at(self) -> _Open:
        return self.open[-1] if self.open else _Open("", 0, False, False)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            (self.enclosed[self.at.article] if self.at.enclosed else self.blocks).append((text, self.linked, self.at.article > 0))
        self.parts, self.linked = [], 0

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost ``tag`` and all in it, unless it is beyond an element of ``within``."""
        if self.tags[tag]:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag == tag:
                    self.tags.subtract(o.tag for o in self.open[at:])
                    del self.open[at:]
                    break
                if self.open[at].tag in within:
                    break

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            if self.at.tag == "p":  # ends where the next block begins
                self._close("p")
            if tag in ("li", "dt", "dd"):
                self._close(tag, LISTS)
        elif tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.in_link = True
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        named = bool(names and LEFT_OUT_NAMES.search(names)) and tag not in ("main", "body", "html")
        if tag in CONTAINERS or named and tag not in VOID_TAGS:
            around = self.at
            left_out = tag in LEFT_OUT_TAGS or named or (tag == "header" and not around.article)
            begins = tag in ("article", "main") and not named
            self.articles += begins
            if begins and not around.article:  # what it stands in no longer counts
                self.open.append(_Open(tag, self.articles, around.left_out, False))
            else:
                self.open.append(_Open(tag, around.article, around.enclosed, around.left_out or left_out))
            self.tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self.in_link = False
        if self.tags[tag]:
            self._close(tag)
            self.in_link = False

    def handle_data(self, data):
        if self.at.left_out:
            return
        self.parts.append(data)
        if self.in_link:
            self.linked += len("".join(data.split()))

    def close(self):
        super().close()
        self._end_block()


def _length(text: str) -> int:
    return len(text) if text.isascii() else len(text) + 2 * len(WIDE.findall(text))


def _density(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in FUNCTION_WORDS for w in words) / len(words)


def _decided(text: str, linked: int, in_article: bool, density: float, listed: bool) -> bool | None:
    """Whether a block is main text; None where its own measures leave it open.

    ``listed`` tells whether the page is in a language with listed function words.
    """
    if linked > MOST_LINKED * len(text):
        return None if in_article else False
    length = _length(text)
    if length >= LONG_BLOCK and density >= FEW_FUNCTION_WORDS or length >= SHORT_BLOCK and density >= MANY_FUNCTION_WORDS:
        return True
    if length < SHORT_BLOCK:
        return None
    if not listed or 2 * len(OTHER_SCRIPTS.findall(text)) > len(text.replace(" ", "")):
        return True
    return None if in_article or density >= FEW_FUNCTION_WORDS else False


def _labels(blocks: list[tuple[str, int, bool]]) -> list[bool | None]:
    densities = [_density(text) for text, _, _ in blocks]
    prose = [(len(text), d) for (text, linked, _), d in zip(blocks, densities) if linked <= MOST_LINKED * len(text) and len(text) >= SHORT_BLOCK]
    listed = sum(n * d for n, d in prose) >= MANY_FUNCTION_WORDS * sum(n for n, _ in prose)
    return [_decided(*b, d, listed) for b, d in zip(blocks, densities)]


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by an empty line.

    Where a page marks its article with ``<article>`` or ``<main>``, only that part counts. If all
    such parts stand in elements to leave out, the longest is the article, unless the rest of the
    page has a longer text: teasers and reader comments are often marked in the same way.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    inside = [b for b in parser.blocks if b[2]]
    if inside:
        return _joined(inside)
    return max([_joined(parser.blocks), *map(_joined, parser.enclosed.values())], key=len)


def _joined(blocks: list[tuple[str, int, bool]]) -> str:
    """The blocks that are main text.

    One left open with no decided neighbour is kept if it stands in an article.
    """
    first = _labels(blocks)
    before: list[tuple[int, bool] | None] = []
    near = None
    for at, label in enumerate(first):
        near = (at, label) if label is not None else near
        before.append(near)
    kept, near = [], None
    for at in range(len(blocks) - 1, -1, -1):
        near = (at, first[at]) if first[at] is not None else near
        sides = [side for side in (before[at], near) if side]
        # equally near neighbours that disagree keep the block
        label = min(sides, key=lambda side: (abs(side[0] - at), not side[1]))[1] if sides else blocks[at][2]
        if label:
            kept.append(blocks[at][0])
    return "\n\n".join(reversed(kept))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text)``, one row per page; ``text`` is empty for a null or empty page.

    Repeated pages, null ids and null addresses are returned as they are.
    """
    schema = StructType([StructField(c, pages.schema[c].dataType) for c in (id_col, url_col)] + [StructField("text", StringType(), False)])
    return map_slices(
        pages.select(id_col, url_col, html_col), lambda: lambda ids, urls, htmls: (ids, urls, [main_text(h) for h in htmls]), schema
    )
