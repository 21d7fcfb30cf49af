"""The main text of a web page, by rules over its blocks.

First pass: blocks inside menus, page headers, footers, adverts, forms or
reader comments are boilerplate, and so are blocks made of links.  Long blocks
of the page's article are main text, and so are long blocks elsewhere that read
like running text: by their small words in the languages listed here, by their
sentences in any other.  Second pass: short blocks, which say too little by
themselves, take the label of the nearest decided block.

Time grows in proportion to the page, broken markup included.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Blocks of fewer characters are undecided at first.
SHORT_CHARS = 70

#: A block with more of its characters in links is boilerplate.
MAX_LINK_SHARE = 0.5

#: Running text has at least this share of stop words, or ends sentences.
MIN_STOP_SHARE = 0.15

#: Words of more characters on average: a script that puts no spaces between
#: words, and in some languages no marks between sentences.
UNSPACED_CHARS = 20

#: Frequent small words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für ist mit nicht sich und von zu "
    "al como con del el es la las lo los no para por que se su una y".split()
)

#: Elements whose text is never the article.
BOILERPLATE_TAGS = frozenset("head title nav menu aside footer form button select option textarea label dialog iframe".split())

#: Elements that hold the article; a header inside them belongs to it.
ARTICLE_TAGS = frozenset(("article", "main"))

#: Elements that start a new block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)

#: Words in class, id or role that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification popup "
    "promo promoted promotion related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)

#: Beside a boilerplate name these tell how the page is laid out (has-sidebar,
#: comment-open), not what the element is.
STATE_WORDS = frozenset("has have with without no open opened closed enabled disabled active".split())

#: Elements that hold the article whatever their names say.
UNNAMED_TAGS = ARTICLE_TAGS | {"html", "body"}

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# The empty groups tell a comment or script that never ends.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<hidden>script|style|noscript|template|svg)(?=[\s/>]).*?(?:</(?P=hidden)\s*>|(?P<open_hidden>\Z))"
    r"|<[!?][^>]*>"
    r"|<(?P<closing>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?>\"[^\"<]*\"|'[^'<]*'|[^>])*)>",
    re.S | re.I,
)
_SENTENCE_END = re.compile(r"[.!?\u2026\u0964\u061f\u06d4\u1362](?=[\s\"')\u00bb\u201d\u2019]|\Z)|[\u3002\uff01\uff1f]")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    link_chars: int
    boilerplate: bool
    article: bool


def _marks_boilerplate(attributes: str) -> bool:
    names = " ".join(next(filter(None, m.groups()), "") for m in _NAMED.finditer(attributes)).lower()
    words = (_NAME_WORD.findall(name) for name in names.split())
    return any(not BOILERPLATE_NAMES.isdisjoint(own) and STATE_WORDS.isdisjoint(own) for own in words)


def page_blocks(source: str) -> list[Block]:
    """Blocks of text in page order, white space and references resolved."""
    blocks: list[Block] = []
    pieces: list[str] = []
    # Open elements with what holds inside them: (name, boilerplate, article).
    open_elements: list[tuple[str, bool, bool]] = []
    open_names: Counter[str] = Counter()
    links, link_chars, at = 0, 0, 0

    def close_block():
        nonlocal link_chars
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, boilerplate, article = open_elements[-1] if open_elements else ("", False, False)
            blocks.append(Block(text, link_chars, boilerplate, article))
        pieces.clear()
        link_chars = 0

    # Every tag that starts before the last ">" ends, so none is read twice.
    for markup in _MARKUP.finditer(source, 0, source.rfind(">") + 1):
        text = source[at : markup.start()]
        pieces.append(text)
        link_chars += len(text) if links else 0
        at = markup.end()
        if markup["open_comment"] is not None or markup["open_hidden"] is not None:
            at = len(source)
        if not markup["name"]:
            continue
        closing, name, attributes = markup["closing"], markup["name"].lower(), markup["attributes"]
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            pieces.append(" ")
        if name in BLOCK_TAGS or name in BOILERPLATE_TAGS:
            close_block()
        named = not closing and bool(attributes) and name not in _VOID | UNNAMED_TAGS and _marks_boilerplate(attributes)
        if named and name not in BLOCK_TAGS:
            close_block()
        if name in _VOID or name in ("p", "html", "body") and not named:
            continue
        if closing:
            if open_names[name]:
                depth = next(i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name)
                if open_elements[-1][1] != (open_elements[depth - 1][1] if depth else False):
                    close_block()
                open_names.subtract(element[0] for element in open_elements[depth:])
                del open_elements[depth:]
        elif name in BLOCK_TAGS or name in BOILERPLATE_TAGS or named:
            _, boilerplate, article = open_elements[-1] if open_elements else ("", False, False)
            boilerplate |= name in BOILERPLATE_TAGS or named or name == "header" and not article
            open_elements.append((name, boilerplate, article or name in ARTICLE_TAGS))
            open_names[name] += 1
    pieces.append(source[at:])
    close_block()
    return blocks


def reads_like_text(text: str) -> bool:
    """Whether a long block is running text, not a list of names or numbers."""
    words = text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
    return stops >= MIN_STOP_SHARE * len(words) or len(text) > UNSPACED_CHARS * len(words) or bool(_SENTENCE_END.search(text))


def _first_label(block: Block) -> bool | None:
    if block.boilerplate or block.link_chars > MAX_LINK_SHARE * len(block.text):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    return block.article or reads_like_text(block.text)


def _nearest(places: list[int], at: int) -> int:
    """The one of the sorted ``places`` nearest to ``at``, the earlier of two."""
    after = bisect(places, at)
    return min(places[max(after - 1, 0) : after + 1], key=lambda place: abs(place - at))


def main_text(source: str | None) -> str:
    """The main text of an HTML page, blocks joined by one space."""
    blocks = page_blocks(source or "")
    labels = [_first_label(b) for b in blocks]
    # Neighbours outside the page's furniture decide about short blocks, first those on the same side of the article's edge.
    decided = [i for i, b in enumerate(blocks) if labels[i] is not None and not b.boilerplate]
    sides = {side: [i for i in decided if blocks[i].article == side] for side in (False, True)}
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            if own := sides[block.article]:
                label = labels[_nearest(own, i)]
            else:
                label = block.article or not decided or labels[_nearest(decided, i)]
        if label:
            kept.append(block.text)
    return " ".join(kept)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_main_text(page: Column) -> Column:
    """The main text of a column of HTML; empty for NULL and for pages without any."""
    return _main_text(F.coalesce(page, F.lit("")))
