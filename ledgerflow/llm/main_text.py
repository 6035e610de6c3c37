"""Main text of web pages by their line-block distribution.

With markup stripped, a page is a column of lines: menus and footers are short
lines far apart, an article is many long lines close together.  Text lengths
are summed over a sliding window of lines; the text between a surge of these
sums and the next dive is kept, and so is unlinked text between two such
stretches.  Lines that markup itself calls a menu, an advert and the like count
as empty, and lines inside an article element count as long, however short
their text is.  Once articles hold running text, all other lines count as empty.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

WINDOW = 3       # lines summed on either side of a line, itself included
SURGE = 80       # summed characters at which text begins
ARTICLE_LINE = SURGE

UNSEEN = "script|style|noscript|template|svg|math|iframe|object|canvas|textarea|select|title"
SIDE_PARTS = frozenset("nav footer aside form button menu dialog head".split())
# Names in class, id or role that mark a part as not being the article.  A name
# counts as a whole: "site-footer" does, "has-sidebar" doesn't.
SIDE = ("nav|navbar|navigation|menu|breadcrumbs?|sidebar|aside|footer|masthead|banner|cookies?|consent|notices?|"
        "alert|ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo|comments?|replies|respond|disqus|discussion|"
        "share|sharing|social|related|recommended|newsletter|subscribe|subscription|popup|modal|widget|pagination|pager|"
        "login|signup|search|complementary|contentinfo|skip")
HEADER = "header|topbar"
PLACE = ("site|main|global|top|bottom|left|right|primary|secondary|inner|box|bar|list|links?|buttons?|icons?|form|slot|unit|"
         "section|area|block|posts?|articles|stories|container|wrapper|x")


def _names(words: str) -> re.Pattern:
    """Whole names made of `words` and of words for a place or a kind of box."""
    return re.compile(rf"(?<!\S)(?:(?:page|{PLACE})[-_\d]+)*(?:{words})(?:[-_\d]+(?:{words}|{PLACE}))*[-_\d]*(?!\S)", re.I)


SIDE_NAMES, HEADER_NAMES = _names(SIDE), _names(HEADER)
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<name>{UNSEEN})\b[^>]*>.*?(?:</(?P=name)\s*>|\Z)", re.I | re.S)
TAG = re.compile(r"""<(?:(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>)""")


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """Lines of a page, their unlinked characters and whether they are in an article.

    Block elements end a line; borders of other than paragraph-like elements
    add an empty one.  A heading counts at least one character, also if it is
    all a link.  Side parts are left out.  An
    article is no side part, whatever its names, nor is a part that holds one;
    only elements such as aside stay side parts unless they hold a main element.
    """
    page = HIDDEN.sub(" ", page)
    lines: list[tuple[str, int, bool]] = []
    sides: list[list | None] = []  # innermost possible side part of each line
    parts: list[str] = []
    linked = 0
    # Name, innermost possible side part, inside an article.  A side part is
    # [the one around it, whether its element says so, whether it holds an article].
    open_tags: list[tuple[str, list | None, bool]] = []
    still_open: Counter[str] = Counter()
    side, article = None, False
    in_link = False

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            heading = bool(open_tags) and open_tags[-1][0] in HEADINGS
            lines.append((text, max(len(text) - linked, int(heading)), article))
            sides.append(side)
        parts.clear()
        linked = 0

    at = 0
    for tag in TAG.finditer(page):
        text = page[at:tag.start()]
        parts.append(text)
        linked += len(text) * in_link
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE or name in VOID:
            continue
        end_line()
        if tag[1]:
            while still_open[name]:
                closed = open_tags.pop()[0]
                still_open[closed] -= 1
                if closed == name:
                    break
        else:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()  # their end tags may be left out
                still_open[name] -= 1
            names = " ".join(a or b or c for key, a, b, c in ATTRIBUTE.findall(tag[3])
                             if key.lower() in ("class", "id", "role")) if tag[3] else ""
            now_side, base_article = open_tags[-1][1:] if open_tags else (None, False)
            if name in ("article", "main"):
                around = now_side
                while around:
                    around[2] |= name == "main" or not around[1]
                    around = around[0]
            elif name in SIDE_PARTS or names and name not in ("html", "body") and SIDE_NAMES.search(names) or not base_article and (
                    name == "header" or names and name not in ("html", "body") and HEADER_NAMES.search(names)):
                now_side = [now_side, name in SIDE_PARTS and name != "form", False]
            open_tags.append((name, now_side, base_article or name in ("article", "main")))
            still_open[name] += 1
        if name not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "ul", "ol", "pre"):
            lines.append(("", 0, False))
            sides.append(None)
        side, article = open_tags[-1][1:] if open_tags else (None, False)
    parts.append(page[at:])
    end_line()
    return [line for line, side in zip(lines, sides) if not _left_out(side)]


def _left_out(side: list | None) -> bool:
    while side and side[2]:
        side = side[0]
    return side is not None


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by an empty line; "" if none."""
    lines = lines_of(page)
    marked = sum(size for _, size, article in lines if article) >= SURGE
    sizes = [max(size, ARTICLE_LINE) if article and text else 0 if marked else size for text, size, article in lines]
    half = WINDOW // 2
    sums = [sum(sizes[max(0, i - half):i + half + 1]) for i in range(len(sizes))]
    dense, start = [False] * len(sizes), None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= SURGE:
            start = i
        elif start is not None and total < SURGE and (i == len(sums) or sizes[i] == 0):
            sized = [j for j in range(start, i) if sizes[j]]  # links before and after the text aren't part of it
            dense[sized[0]:sized[-1] + 1] = [True] * (sized[-1] + 1 - sized[0])
            start = None
    # A page without a surge is one of a few short lines.
    first, last = (dense.index(True), len(dense) - dense[::-1].index(True)) if any(dense) else (0, len(dense))
    return "\n\n".join(lines[i][0] for i in range(first, last) if lines[i][0] and (dense[i] or sizes[i]))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each (page_id, url, html).

    A null or empty page, or one without an article, gives an empty text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})
    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")
