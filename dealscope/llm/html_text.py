"""Main text of web pages, found by the structure of each page.

The text in the article (or main part, or body if there is none) is taken, without
elements whose name, class or role marks them as navigation, adverts, forms,
comments and the like. An element around the article is never left out, whatever
its class says, nor is a form around most of the page. A page's text depends on
that page alone, and takes time in proportion to its length.

Null and empty pages have an empty text; repeated rows get equal ones.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|([^<]+|<)", re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that stand in a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside form menu button select dialog head".split())
#: Words in a class, id or role that mark text beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies disclaimer discussion footer masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted promotion related replies reply responses search "
    "share sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split())
MAIN = ("article", "main")
#: Class names that start so tell what an element has, not what it is.
STATES = frozenset("has no not with without".split())
#: Articles whose class starts so are answers to the article.
ANSWERS = frozenset("comment comments reply replies response responses".split())


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, content) of open and close tags and texts; scripts and the like are left out."""
    # The added end closes a tag that the page leaves open, so it is read once.
    for m in TOKEN.finditer(page + ">"):
        if m[3]:
            yield ("close" if m[2] else "open"), m[3].lower(), m[4]
        elif m[5]:
            yield "text", "", m[5] if m.end() <= len(page) else m[5][:-1]


class Open:
    """Open elements, each a tuple that starts with its name."""

    def __init__(self) -> None:
        self.elements: list[tuple] = []
        self.names: Counter[str] = Counter()

    def add(self, *element) -> None:
        self.elements.append(element)
        self.names[element[0]] += 1

    def close(self, name: str) -> list[tuple]:
        """Close the innermost element of that name and all within it; none if there is none."""
        if not self.names[name]:
            return []
        at = len(self.elements) - 1
        while self.elements[at][0] != name:
            at -= 1
        closed = self.elements[at:]
        del self.elements[at:]
        self.names.subtract(element[0] for element in closed)
        return closed

    def begin(self, name: str) -> list[tuple]:
        """What a new element closes by itself: a paragraph ends the one before."""
        return self.close("p") if name == "p" and self.elements and self.elements[-1][0] == "p" else []


def marks(attributes: str) -> Iterator[list[str]]:
    """Words of each class, id and role."""
    if "=" in attributes:
        for m in MARKS.finditer(attributes):
            for mark in "".join(filter(None, m.groups())).lower().split():
                yield re.split(r"[^a-z]+", mark)


def answers(name: str, attributes: str) -> bool:
    return name == "article" and any(words[0] in ANSWERS for words in marks(attributes))


def marked_aside(name: str, attributes: str, within: bool) -> bool:
    if name in ASIDE or name == "header" and not within:
        return True
    if name in MAIN or name in ("html", "body"):
        return answers(name, attributes)
    return any(words[0] not in STATES and not ASIDE_WORDS.isdisjoint(words) for words in marks(attributes))


def holders(page: list[tuple[str, str, str]]) -> set[int]:
    """Numbers of the open tags around the first article and most text, and of forms around most text.

    Text in elements that are beside the article by their name does not count.
    """
    opened = Open()  # name, number, text and articles before, whether beside
    closed: list[tuple[int, int]] = []  # number, text inside
    text = articles = 0

    def done(elements: list[tuple]) -> None:
        closed.extend((number, text - t) for name, number, t, a, _ in elements if name == "form" or a == 0 < articles)

    for number, (kind, name, content) in enumerate(page):
        above = opened.elements[-1] if opened.elements else None
        if kind == "text":
            if not (above and above[4]):
                text += len(content.strip())
        elif name in INLINE or name in EMPTY:
            continue
        elif kind == "close":
            done(opened.close(name))
        elif not content.endswith("/"):
            done(opened.begin(name))
            above = opened.elements[-1] if opened.elements else None
            beside = bool(above and above[4]) or name in ASIDE and name != "form"
            opened.add(name, number, text, articles, beside)
            articles += name in MAIN and not answers(name, content)
    done(opened.elements)
    return {number for number, t in closed if 2 * t > text}


def clean(text: str) -> str:
    return " ".join(entities.unescape(text).split())


def main_blocks(page: str) -> list[str]:
    """Blocks of the main text in page order."""
    opened = Open()  # name, whether beside the text, whether in the article
    blocks: dict[bool, list[str]] = {True: [], False: []}
    line: list[str] = []
    aside = within = False
    parts = [*pieces(page)]
    around = holders(parts)

    def end_block() -> None:
        if text := clean("".join(line)):
            blocks[within].append(text)
        line.clear()

    for number, (kind, name, content) in enumerate(parts):
        if kind == "text":
            if not aside:
                line.append(content)
            continue
        if name in INLINE:
            if name == "br":
                line.append(" ")
            # Others are only followed beside the text, to find the end of what holds them.
            if name in EMPTY or kind == "open" and not aside and not marked_aside(name, content, within):
                continue
        elif not aside:
            end_block()
        if kind == "open" and name not in EMPTY and not content.endswith("/"):
            opened.begin(name)
            beside = number not in around and marked_aside(name, content, within)
            opened.add(name, aside or beside, within or name in MAIN)
        elif kind == "close":
            opened.close(name)
        now_aside, now_within = opened.elements[-1][1:] if opened.elements else (False, False)
        if now_within != within:
            end_block()
        aside, within = now_aside, now_within
    end_block()
    return blocks[True] or blocks[False]


def extracted(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page."""

    @F.arrow_udf("string")
    def text(found: pa.Array) -> pa.Array:
        return pa.array(["\n\n".join(main_blocks(page.as_py() or "")) for page in found], pa.string())

    return pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), text(html).alias("text"))
