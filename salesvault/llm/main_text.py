"""The main text of web pages, by the density of text among their tags.

The parser's events cut a page into lines at block elements.  Each line's
ratio of text to tags is smoothed along the page with a Gaussian, and a
threshold separates dense from sparse lines.  Content comes in regions, so a
region with a dense line is taken whole, short paragraphs included.  A region
is an article; on a page without one, menus part the page, and the smallest
element that holds all dense lines between two menus is the region.

Elements that hold no article text by their tag, class, id or role stay out:
menus, headers and footers of the page, sidebars, adverts, notices, forms,
scripts and comments.  A name counts as a whole, so that ``has-sidebar`` or
``market-share`` says nothing.  Names can still mislead, and tags stay unclosed:
an element that holds the page's ``main`` part, or its only article and most
of its text, is content whatever it is called.  Where the text has no title of
its own, the one right before it belongs to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
LEFT_OUT = frozenset("button head iframe noscript object script select style svg template textarea title".split())
# Elements that hold none unless most of the page is in them.
ASIDE = frozenset("aside dialog footer form menu nav".split())

# Words that say the same in a class, id or role, if the rest of the name is made of PLAIN_WORDS.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disclaimer footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
PLAIN_WORDS = frozenset(
    "area bar block bottom box button buttons container footer form group header inner item items left link links list main page panel "
    "post posts primary right secondary section site top widget widgets wrap wrapper".split()
)
COMMENTS = frozenset(("comment", "comments"))

# Elements that stand inside a line.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset(("article", "main"))
# Elements that a new one of their kind closes.
SIBLINGS = frozenset(("p", "li", "option", "tr", "td", "th", "dt", "dd"))

SMOOTHING = 1.0
# A line is dense from this share of the page's mean smoothed ratio.
DENSE = 0.5
# More characters per tag make a line no denser, so that a very long paragraph doesn't outweigh ordinary ones.
FULL = 200
# So many links in a row, without other text, are a menu.
MENU_LINKS = 3

# On a page without article or main, an element called a menu or the like is only content from so many characters on.
MOST_OF_PAGE = 100

_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@lru_cache(10_000)
def _named_aside(names: str) -> set[str]:
    """The words by which any of these names tells that an element holds no article text."""
    found: set[str] = set()
    for name in names.lower().split():
        words = set(_WORDS.findall(name))
        if words <= LEFT_OUT_WORDS | PLAIN_WORDS:
            found |= words & LEFT_OUT_WORDS
    return found


class _Line:
    """A block's text parts ``(aside, text, linked)``, its tags and links, its region, and whether it is a title."""

    def __init__(self, region: int = 0) -> None:
        self.parts: list[tuple[int, str, bool]] = []
        self.tags, self.links, self.region, self.title = 0, [], region, False


class _Lines(HTMLParser):
    """Collects a page's lines, its regions, and the elements that may stand aside from its text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines = [_Line()]
        self.open: list[tuple[str, int, int]] = []  # name, innermost element aside (-1: left out for good), region
        self.count: Counter[str] = Counter()
        self.parents = [0]  # of each region, numbered in page order
        self.landmarks: set[int] = set()
        self.asides = [0]  # the element aside around each of them; 0 is the page
        self.comments: set[int] = set()
        self.content: set[int] = {0}  # elements aside that hold the main part
        self.articles: list[int] = []  # the element aside around each article

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def _line(self) -> None:
        region = self.open[-1][2] if self.open else 0
        if self.lines[-1].parts:
            self.lines.append(_Line(region))
        self.lines[-1].region, self.lines[-1].title = region, False

    def around(self, aside: int) -> Iterator[int]:
        """An element aside and all that it stands in, up to the page."""
        while aside:
            yield aside
            aside = self.asides[aside]
        yield 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "br" or tag == "hr":
                self.handle_data(" ")
            self.lines[-1].tags += 1
            return
        if tag == "body" and self.count["head"]:
            self.handle_endtag("head")
        if tag in SIBLINGS and self.count[tag]:
            for name, _, _ in reversed(self.open):
                if name == tag:
                    self.handle_endtag(tag)
                if name not in INLINE:
                    break
        aside, region = (self.open[-1][1], self.open[-1][2]) if self.open else (0, 0)
        if tag in LEFT_OUT:
            aside = -1
        elif aside >= 0 and tag not in ("html", "body", "main"):
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            said = _named_aside(named) if named else set()
            if said or tag in ASIDE or (tag == "header" and region not in self.landmarks):
                self.asides.append(aside)
                aside = len(self.asides) - 1
                if said & COMMENTS:
                    self.comments.add(aside)
        if tag in REGIONS or (tag not in INLINE and tag in ("section", "div", "td", "body") and region not in self.landmarks):
            self.parents.append(region)
            region = len(self.parents) - 1
            if tag in REGIONS and aside >= 0:
                self.landmarks.add(region)
                self.articles.append(aside)
                if tag == "main":
                    self.content.update(self.around(aside))
        self.open.append((tag, aside, region))
        self.count[tag] += 1
        if tag not in INLINE:
            self._line()
            self.lines[-1].title = tag == "h1"
        self.lines[-1].tags += 1
        if tag == "a" and aside >= 0:
            self.lines[-1].links.append(aside)

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        name = ""
        while name != tag:
            name = self.open.pop()[0]
            self.count[name] -= 1
        if tag not in INLINE:
            self._line()

    def handle_data(self, data: str) -> None:
        aside = self.open[-1][1] if self.open else 0
        if aside >= 0:
            self.lines[-1].parts.append((aside, data, self.count["a"] > 0))

    def kept_lines(self) -> list[tuple]:
        """Lines with text, without what stands aside: ``(text, tags, region, links, characters in links, title)``."""
        if len(self.asides) > 1:
            chars = [0] * len(self.asides)
            for line in self.lines:
                for aside, text, _ in line.parts:
                    chars[aside] += 0 if text.isspace() else len(text)
            for aside in range(len(self.asides) - 1, 0, -1):
                chars[self.asides[aside]] += chars[aside]
            for aside in range(1, len(self.asides)):
                most = 2 * chars[aside] > chars[0] and (self.articles or chars[aside] >= MOST_OF_PAGE)
                if most and aside not in self.comments and all(aside in self.around(a) for a in self.articles):
                    self.content.add(aside)
        kept = {a for a in range(len(self.asides)) if self.content.issuperset(self.around(a))}
        found = []
        for line in self.lines:
            if not line.parts:
                continue
            parts = [(text, linked) for aside, text, linked in line.parts if aside in kept]
            text = _SPACE.sub(" ", "".join(text for text, _ in parts)).strip()
            if text:
                links = sum(aside in kept for aside in line.links)
                found.append((text, line.tags, line.region, links, sum(len(text) for text, linked in parts if linked), line.title))
        return found


def _linked(line: tuple) -> bool:
    return 2 * line[4] > len(line[0])


def _titles(lines: list[tuple], kept: set[int], parents: list[int]) -> set[int]:
    """The title right before kept lines, in an element around them; none if they have their own."""
    if any(lines[i][5] for i in kept):
        return set()
    for i in range(len(lines) - 1):
        if lines[i][5] and i + 1 in kept:
            region = lines[i + 1][2]
            while region > lines[i][2]:
                region = parents[region]
            if region == lines[i][2]:
                return {i}
    return set()


def _with_neighbours(lines: list[tuple], dense: np.ndarray, taken: set[int], parents: list[int]) -> list[bool]:
    """Which lines lie in a region in ``taken``, or with dense lines in one element and between the same menus."""
    last = list(range(len(parents)))  # the last region within each region
    for region in range(len(parents) - 1, 0, -1):
        last[parents[region]] = max(last[parents[region]], last[region])
    kept = [line[2] in taken for line in lines]

    def take(start: int, end: int) -> None:
        held = [lines[i][2] for i in range(start, end) if dense[i]]
        if held:
            # Regions are numbered in page order, so an ancestor of the last one that starts before the first holds all.
            around = max(held)
            while around > min(held):
                around = parents[around]
            # An element for a single paragraph belongs with its neighbours.
            if sum(around <= lines[i][2] <= last[around] for i in range(start, end)) == 1:
                around = parents[around]
            for i in range(start, end):
                kept[i] = kept[i] or around <= lines[i][2] <= last[around]

    start = 0
    for linked, group in groupby(range(len(lines)), lambda i: not kept[i] and _linked(lines[i])):
        group = list(group)
        if linked and sum(lines[i][3] for i in group) >= MENU_LINKS:
            take(start, group[0])
            start = group[-1] + 1
    take(start, len(lines))
    return kept


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in page order, joined by one space; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    found = parser.kept_lines()
    marked = [i for i, line in enumerate(found) if line[2] in parser.landmarks]
    places = marked or range(len(found))
    lines = [found[i] for i in places]
    if not lines:
        return ""
    ratio = np.array([min(len(line[0]) / max(line[1], 1), FULL) for line in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    least = DENSE * smooth.mean()
    if marked:
        taken = {lines[i][2] for i in np.flatnonzero(smooth >= least)}
        kept = [line[2] in taken for line in lines]
    else:
        # Short links beside a long paragraph are dense by smoothing only.
        taken = {lines[i][2] for i in np.flatnonzero(smooth >= least) if ratio[i] >= least or not _linked(lines[i])}
        kept = _with_neighbours(lines, np.minimum(ratio, smooth) >= least, taken, parser.parents)
    chosen = {i for i, keep in zip(places, kept) if keep}
    return " ".join(found[i][0] for i in sorted(chosen | _titles(found, chosen, parser.parents)))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col`` and with ``text`` and ``n_chars``, replacing columns of these names.

    A null or empty page has an empty text.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    text = F.pandas_udf(extract, "string")(F.coalesce(html_col, F.lit("")))
    return pages.select(*kept, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
