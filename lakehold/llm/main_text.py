"""The main text of web pages.

A streaming parser turns a page into lines, one for each block of text, and counts
the tags of each. Long text with few tags is content. The text-to-tag ratios are
smoothed with a Gaussian, so that a short paragraph among long ones counts with them,
and the lines above a threshold form the content. They select the region of the page
to return: the article around them, or the smallest container that holds all of them, with its headings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose text is never part of an article.
DROPPED = frozenset("head script style noscript template nav footer aside button select option textarea iframe object svg canvas audio video dialog menu".split())
#: Words in an element's class, id or role that mark it as page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer gdpr header login menu menubar modal nav navbar"
    " navigation newsletter notice notification pager pagination popup promo promotion related reply replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks that never mean anything else.
CERTAIN = frozenset(
    "ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer form gdpr hidden aria-hidden menu menubar modal nav navbar navigation"
    " newsletter pager pagination related replies sidebar sponsored".split()
)
#: Words that tell the header of a text from the page's.
TITLED = frozenset("article blog content entry news post section story".split())
#: Marks that say what a layout has or lacks, such as has-sidebar or no-banner.
LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end where the next of them starts.
UNCLOSED = frozenset("p li dt dd tr td th".split())
ARTICLES = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that are a part of a text, never the whole of it.
PARTS = frozenset((*HEADINGS, *"p li dt dd ul ol dl blockquote pre figure figcaption caption summary address tr thead tbody tfoot".split()))
#: Elements in which whatever is inline belongs to the text.
TEXT_BLOCKS = frozenset((*HEADINGS, *"p dd blockquote pre figcaption caption summary".split()))
#: Characters a tag from which a block is text for certain. More don't count, or one long paragraph would make the others look like none.
FULL = 80


class _Lines(HTMLParser):
    """A page's elements, each with its parent, and its blocks of text in page order.

    Elements are numbered as they start, so a parent always comes before its children.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names, self.parents, self.dropped = ["page"], [0], [False]
        self.marked: dict[int, bool] = {}  # elements that look like furniture, and whether they surely are
        self.open = [0]
        self.is_open = Counter[str]()
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, characters outside links, element
        self.text: list[str] = []
        self.tags = 0
        self.in_link = False
        self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.lines.append((text, self.tags, max(0, len(text) - self.linked), self.open[-1]))
                self.tags = 0
            self.linked = 0

    def close_last(self) -> None:
        self.is_open[self.names[self.open.pop()]] -= 1

    def in_text(self) -> bool:
        """Whether a block of text is under way, so that an inline element belongs to it."""
        return self.names[self.open[-1]] in TEXT_BLOCKS or any(t and not t.isspace() for t in self.text)

    def marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """Why an element looks like furniture. An article may have a header of its own."""
        if tag == "form":
            return {"form"}
        if tag != "header" and not attrs or tag in ("html", "body", "main"):
            return set()
        words = {w for k, v in attrs if v and k in ("class", "id", "role") for w in re.split(r"[^a-z]+", LAYOUT.sub(" ", v.lower()))}
        found = words & FURNITURE
        if tag == "header" or found == {"header"}:
            return set() if words & TITLED or any(self.is_open[t] for t in ARTICLES) else {"header"}
        return found or {k for k, v in attrs if k == "hidden" or k == "aria-hidden" and v == "true"}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        inline = tag in INLINE and (tag != "label" or not self.is_open["form"])
        if tag in INLINE and self.in_text():
            inline, marks = True, set()
        else:
            marks = set() if tag in DROPPED else self.marks(tag, attrs)
        if inline and not marks:
            if tag == "br":
                self.text.append(" ")
            elif tag == "a":
                self.in_link = any(k == "href" for k, _ in attrs)
            return
        self.flush()
        if tag in VOID:
            return
        while (last := self.names[self.open[-1]]) in UNCLOSED and last in (tag, "p"):
            self.close_last()
        number = len(self.names)
        self.names.append(tag)
        self.parents.append(self.open[-1])
        self.dropped.append(tag in DROPPED or tag == "label" or self.dropped[self.open[-1]])
        self.open.append(number)
        self.is_open[tag] += 1
        if marks:
            self.marked[number] = bool(marks & CERTAIN)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        known = self.is_open[tag] > 0
        if known or tag not in INLINE:
            self.flush()
        if tag == "a" or tag not in INLINE:  # a link that was never closed ends with its block
            self.in_link = False
        if known:
            while self.names[self.open[-1]] != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.in_link:
            self.linked += len(" ".join(data.split()))

    def summed(self, own: dict[int, int] | Counter[int]) -> list[int]:
        """For every element the sum of ``own`` over it and all elements in it."""
        total = [own.get(n, 0) for n in range(len(self.names))]
        for n in range(len(total) - 1, 0, -1):
            total[self.parents[n]] += total[n]
        return total

    def within(self, elements: Container[int]) -> list[bool]:
        """For every element whether it is, or lies in, one of ``elements``."""
        inside = [0 in elements]
        for n in range(1, len(self.names)):
            inside.append(n in elements or inside[self.parents[n]])
        return inside


def _furniture(page: _Lines) -> set[int]:
    """The marked elements that don't hold the page's text.

    A marked element that does is a wrapper and stays; only the furniture in it goes. It holds more
    text than all that is left without it, and the title or an article of that length. Without these,
    nothing else on the page may be a paragraph. Long reader comments and notices do not pass for
    wrappers, as they stand beside a text or are short. A mark that can mean other things as well
    doesn't outweigh two paragraphs.
    """
    marked = page.marked
    if not marked:
        return set()
    nearest = [0]  # the innermost marked element around each, or 0
    for n in range(1, len(page.names)):
        nearest.append(n if n in marked else nearest[page.parents[n]])
    plain_of, full_of, own, own_full = Counter[int](), Counter[int](), Counter[int](), Counter[int]()
    for _, _, plain, n in page.lines:
        if not page.dropped[n]:
            own[nearest[n]] += plain
            own_full[nearest[n]] += plain >= FULL
            plain_of[n] += plain
            full_of[n] += plain >= FULL
    weight, paragraphs = page.summed(plain_of), page.summed(full_of)
    kept = lambda *tags: page.summed({n: 1 for n, name in enumerate(page.names) if name in tags and not page.dropped[n]})
    titles, mains = kept("h1"), kept("main")
    article = [0] * len(page.names)  # the longest article in each element
    for n in range(len(article) - 1, 0, -1):
        longest = max(article[n], weight[n] if page.names[n] == "article" else 0)
        article[page.parents[n]] = max(article[page.parents[n]], longest)

    text, full, wrappers = own[0], own_full[0], {0}
    # An element never weighs more than those around it, so these are judged first.
    for n in sorted((n for n in marked if weight[n]), key=lambda n: (-weight[n], n)):
        alone = not full and paragraphs[n] >= (1 if page.names[n] == "form" else 3)
        holds = titles[n] and paragraphs[n] or alone or article[n] > text
        if mains[n] or weight[n] > text and holds or not marked[n] and paragraphs[n] >= 2:
            if nearest[page.parents[n]] in wrappers:
                wrappers.add(n)
                text, full = text + own[n], full + own_full[n]
    return marked.keys() - wrappers


def main_text(html: str | None, radius: int = 2, threshold: float = 0.5) -> str:
    """The article of one page: its blocks in order, joined by line feeds; empty if there is none.

    ``radius`` is the Gaussian's, in lines; ``threshold`` is in standard deviations of the ratios.
    The time taken grows in proportion to the page, however its elements are nested.
    """
    if not html:
        return ""
    page = _Lines()
    try:
        page.feed(html)
        page.close()
    except AssertionError:  # a marked section that the parser doesn't know
        page = _Lines()
        page.feed(html.replace("<![", "&lt;!["))
        page.close()
    page.flush()
    furniture = page.within(_furniture(page))
    gone = [page.dropped[n] or furniture[n] for n in range(len(page.names))]
    if all(gone[n] for *_, n in page.lines):
        return ""
    ratio = np.array([0.0 if gone[n] else min(FULL, plain / max(1, tags)) for _, tags, plain, n in page.lines])
    kernel = np.exp(-(np.arange(-radius, radius + 1) ** 2) / (2 * (radius / 2) ** 2)) if radius else np.ones(1)
    smooth = np.convolve(np.pad(ratio, radius), kernel / kernel.sum(), "valid")
    least = threshold * ratio.std()
    live = [line for line in page.lines if not gone[line[3]]]
    content = [line for line, s in zip(page.lines, smooth, strict=True) if s >= least and not gone[line[3]]] or live

    weight = _weights(page, content)
    paragraphs = page.summed(Counter(n for _, _, plain, n in content if plain >= FULL))
    articles = {n for n, name in enumerate(page.names) if name in ARTICLES and weight[n]}
    inner = page.within(articles)
    outermost = [n for n in articles if not inner[page.parents[n]]]
    headed = page.within({n for n, name in enumerate(page.names) if name in HEADINGS})
    if 2 * sum(weight[n] for n in outermost) >= weight[0]:
        # An article without a paragraph only announces another page.
        whole = [n for n in outermost if paragraphs[n]] or [max(outermost, key=lambda n: weight[n])]
        core = set(whole)
        region = whole[0] if len(whole) == 1 else _smallest(page, page.summed(dict.fromkeys(whole, 1)), len(whole))
    else:
        # A menu beside a paragraph is smoothed up with it, so here a line needs text of its own.
        own = [line for line, r, s in zip(page.lines, ratio, smooth, strict=True) if min(r, s) >= least and not gone[line[3]]] or content
        region, core = _container(page, live, headed, own, 1.0), {_container(page, live, headed, own, 0.9)}
    # Outside the core, blocks that are nothing but links are menus.
    in_region, in_core = page.within({region}), page.within(core)
    return "\n".join(text for text, _, plain, n in live if in_region[n] and (in_core[n] or plain or headed[n]))


def _weights(page: _Lines, lines: list[tuple[str, int, int, int]]) -> list[int]:
    """Characters of ``lines`` in each element; 0 is the page."""
    own = Counter[int]()
    for text, _, _, n in lines:
        own[n] += len(text)
    return page.summed(own)


def _smallest(page: _Lines, total: list[int], least: float) -> int:
    """The innermost element whose ``total`` is at least ``least``, more than half of all."""
    return max(n for n in range(len(total)) if total[n] >= least)


def _container(page: _Lines, live: list[tuple[str, int, int, int]], headed: list[bool], content: list[tuple[str, int, int, int]], share: float) -> int:
    """The smallest element that can hold a whole text and holds ``share`` of ``content``, with headings that stand around it."""
    names, weight = page.names, _weights(page, content)
    region = _smallest(page, weight, share * weight[0])
    cells = {n for *_, n in content if names[n] in ("td", "th")}  # cells of text, not of a layout
    while region and (names[region] in PARTS or region in cells):
        region = page.parents[region]
    blocks = page.summed(Counter(n for *_, n in live if not headed[n]))
    while (outer := page.parents[region]) and blocks[outer] == blocks[region]:
        region = outer
    return region


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    go. Character references are decoded, white space within a block becomes one blank, and blocks
    are joined by a line feed. Null and empty pages, and those without an article, give empty text.
    Input columns named like the new ones are replaced.
    """
    kept: list[Column | str] = [c for c in pages.columns if c.lower() not in ("text", "n_chars", html.lower())]
    return pages.select(*kept, _main_texts(F.col(html)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
