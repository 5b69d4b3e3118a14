"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides each
block by stop-word density, length and link density: prose is long and full of
stop words, menus are mostly links. Where most of a page's long text has few
stop words, it is in a language without a list here, and length and link density
decide alone. Blocks that say too little by themselves, mostly short ones, stay open. In the second pass they inherit the label of the
nearest decided block of the same article.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts and
reader comments are recognised by their element or by the words in its class
or id, and take no part in either pass. Forms and such words also stand on
wrappers of whole articles, so they do not count where they would take most of
the article away.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LONG_CHARS = 80
PROSE_DENSITY = 0.2  # of stop words among a block's words
LIST_DENSITY = 0.5  # of linked characters among a block's characters

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has he in is it its not of on or that the this to was were will with
    aber als am auf aus bei das dem den der des die du ein eine er es für ich im ist mit nicht sich sie sind und von war wie zu
    au aux avec ce dans de elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sur un une vous
    al como con del el ella esta fue las lo los más no para pero por se sin su sus una y""".split()
)

OUTSIDE_TAGS = frozenset("nav footer aside head script style noscript template button select textarea iframe svg dialog menu".split())
OUTSIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner sponsored sponsor promo promotion sidebar aside menu nav navbar navigation breadcrumb
    breadcrumbs footer masthead cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login share
    sharing social related recommended comment comments disqus reply replies widget form""".split()
)
COMMENT_NAMES = frozenset("comment comments disqus reply replies".split())
TITLE_TAGS = frozenset({"h1", "h2"})
ARTICLE_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SECTION_TAGS = frozenset(
    "html body div section article main nav aside header footer form table ul ol dl figure blockquote dialog menu template".split()
)
BLOCK_TAGS = SECTION_TAGS | frozenset(
    "address caption center dd details dt fieldset figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre summary tbody tfoot thead title tr".split()
)

_NAME = re.compile(r"[a-z]+")
_WORD = re.compile(r"\w+")


class _Blocks(HTMLParser):
    """Collects ``(text, linked characters, article number)`` of the blocks of one page.

    Article 0 is everything outside of article elements. Blocks in outside
    elements are not collected. ``names`` has the outside names of each element
    with any, and ``within`` the numbers of those elements around each block.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.within: list[tuple[int, ...]] = []
        self.names: list[frozenset[str]] = []
        self.open: list[tuple[str, bool, int, bool, tuple[int, ...]]] = [("", False, 0, False, ())]  # tag, outside, article, in a link, within
        self.articles = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.open[-1][2]))
            self.within.append(self.open[-1][4])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.pop("p")  # a paragraph ends where the next block starts
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, outside, article, link, within = self.open[-1]
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in _NAME.findall(v.lower())}
        named = OUTSIDE_NAMES & (names | {tag}) if tag not in ("html", "body") else frozenset()
        outside = outside or tag in OUTSIDE_TAGS or (tag == "header" and not article)
        if (outside or named) and not self.open[-1][1]:
            self.end_block()
        if named and not outside:
            within += (len(self.names),)
            self.names.append(named)
        if tag in ARTICLE_TAGS and not outside and not article:
            self.articles += 1
            article = self.articles
        if tag == "a":
            link = self._lists_links(article)
        elif tag in TITLE_TAGS:
            link = False
        self.open.append((tag, outside, article, link, within))

    def _lists_links(self, article: int) -> bool:
        """Whether a link here speaks for a menu: not in a title, and inside an article only in a list."""
        around = {tag for tag, *_ in self.open}
        return TITLE_TAGS.isdisjoint(around) and (not article or "li" in around)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self.pop(tag)

    def pop(self, tag: str) -> None:
        """Close the innermost open ``tag``; inner tags close with it, sections only by their own end."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                if self.open[at][1] and not self.open[at - 1][1]:
                    self.parts, self.linked = [], 0
                elif self.open[-1][4] != self.open[at - 1][4]:
                    self.end_block()
                del self.open[at:]
                return
            if self.open[at][0] in SECTION_TAGS and tag not in SECTION_TAGS:
                return

    def handle_data(self, data: str) -> None:
        _, outside, _, link, _ = self.open[-1]
        if not outside:
            self.parts.append(data)
            self.linked += link * len(data.strip())


def _named_outside(page: _Blocks) -> set[int]:
    """Numbers of the elements that are outside by their names.

    An element with more than half of the article is a wrapper, whatever its
    name, and a name on elements that together hold so much says nothing on
    this page. The article is the longest article element or, without any, the
    page. Reader comments may be longer; they follow what they are about.
    """
    sized = [(len(text) * (linked <= LIST_DENSITY * len(text)), article, within) for (text, linked, article), within in zip(page.blocks, page.within)]
    first = next((within for size, _, within in sized if size >= LONG_CHARS), ())
    comments = {k for k, names in enumerate(page.names) if names & COMMENT_NAMES and k not in first}
    sized = [block for block in sized if comments.isdisjoint(block[2])]
    articles: Counter[int] = Counter()
    for size, article, _ in sized:
        articles[article] += size if article else 0
    longest = max(articles, key=articles.__getitem__, default=0)
    body = [(size, within) for size, article, within in sized if article == longest or not articles[longest]]
    half = sum(size for size, _ in body) / 2
    held: Counter[int] = Counter()
    for size, within in body:
        held.update(dict.fromkeys(within, size))
    outside = {k for k in range(len(page.names)) if held[k] <= half}
    named: Counter[str] = Counter()
    for size, within in body:
        named.update(dict.fromkeys(frozenset().union(*(page.names[k] for k in within if k in outside)), size))
    vague = {name for name, size in named.items() if size > half} - COMMENT_NAMES
    return {k for k in outside if page.names[k] - vague}


def _has_stop_words(text: str) -> bool:
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) >= PROSE_DENSITY * max(1, len(words))


def _decide(blocks: list[tuple[str, int, int]]) -> list[bool | None]:
    """True for prose, False for boilerplate, None where the block alone does not tell."""
    labels: list[bool | None] = [False if linked > LIST_DENSITY * len(text) else None for text, linked, _ in blocks]
    long = {k: _has_stop_words(text) for k, (text, _, _) in enumerate(blocks) if labels[k] is None and len(text) >= LONG_CHARS}
    listed = 2 * sum(len(blocks[k][0]) for k, has in long.items() if has) >= sum(len(blocks[k][0]) for k in long)
    for k, has in long.items():
        labels[k] = True if has or not listed else None
    return labels


def _inherit(labels: list[bool | None], articles: list[int]) -> list[bool]:
    """The labels, with each undecided block taking that of the nearest decided one of the same article.

    Of two equally near ones, text wins. Where the whole article is undecided,
    text inside an article element stays, and so does all text of a page that has
    no prose to go by.
    """
    nearest: dict[int, tuple[int, bool]] = {}
    for order in (range(len(labels)), reversed(range(len(labels)))):
        decided: dict[int, int] = {}
        for k in order:
            if labels[k] is not None:
                decided[articles[k]] = k
            elif articles[k] in decided:
                at = decided[articles[k]]
                nearest[k] = min(nearest.get(k, (len(labels), True)), (abs(k - at), not labels[at]))
    if True not in labels:
        return [label is None for label in labels]
    return [(not nearest[k][1] if k in nearest else articles[k] > 0) if label is None else label for k, label in enumerate(labels)]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by empty lines."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    outside = _named_outside(page) if page.names else set()
    blocks = [block for block, within in zip(page.blocks, page.within) if outside.isdisjoint(within)]
    articles = [article for _, _, article in blocks]
    keep = _inherit(_decide(blocks), articles)
    return "\n\n".join(text for (text, _, _), kept in zip(blocks, keep) if kept)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_main_text(html: Column) -> Column:
    """Main text of a page; empty for NULL, for empty pages and for pages without an article.

    Repeated rows get equal texts, and an empty table stays empty.
    """
    return _main_text(F.coalesce(html, F.lit("")))
