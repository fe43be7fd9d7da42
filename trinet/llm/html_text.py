"""Main text of web pages from flat text blocks.

A page is cut into text blocks.  A decision tree, trained on a small labelled
table of blocks, keeps or drops each block by its words, its share of linked
words, those of its neighbours, and the kind of page part it stands in.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trinet.llm.batches import row_slices, texts
from trinet.llm.tables import with_fields

# A comment, an element whose content is no text, a tag, or a declaration.  Without an end tag,
# only the elements that hold raw text reach to the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:(svg)(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|(script|style|title|textarea)(?=[\s/>])[^>]*+>.*?(?:</\2\s*>|\Z)"
    r"|(noscript|template|svg|iframe|select|button)(?=[\s/>])[^>]*+>(?:[^<]++|<(?!/?\3[\s/>]))*+</\3\s*>)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
# Elements that don't end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Page parts that hold no main text: by element, or by a whole word of the class or role or the whole id.
_SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
_SIDE_WORDS = re.compile(
    r"(?:(?:site|page|main)[-_])?(?:ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|disclaimer|"
    r"footer|login|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|search|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|widget|(comments?|related|reply|replies|respond))"
)
# Names such as "has-sidebar" or "comments-wrapper" may belong to what holds the whole page.
_LAYOUT_WORDS = frozenset("body col column columns container content has layout main no page site with without wrap wrapper".split())
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
# Their ids are link targets within a text and say nothing about the part.
_ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd pre blockquote figure tr td th".split())
# How surely a part is a side part.  An article inside a wrapper is main text all the same.
_WRAPPER, _SIDE = 1, 2

# Blocks labelled by hand.  Columns: words and linked share (per cent) of the block, of the
# one before and of the one after; inside an article; inside a side part; main text.
LABELLED_BLOCKS = """
words links | before | after | article side | main
120  0 |  80  0 |  60  0 | 1 0 | 1
 60  2 | 120  0 |  40  5 | 1 0 | 1
  2  0 |  90  0 |  70  0 | 1 0 | 1
  1  0 |   1  0 |   1  0 | 1 0 | 1
  8  0 |   1 100 |  90  0 | 1 0 | 1
  9  0 |  12  0 | 100  0 | 1 0 | 1
 12 90 |  70  0 |  50  0 | 1 0 | 1
  5 100 |  60  0 |  80  0 | 1 0 | 1
 30  0 |   4  0 |  10  0 | 1 0 | 1
  3  0 |  40  0 |   9  0 | 1 0 | 1
  8  0 |   1 100 |   0  0 | 1 0 | 1
  6  0 |   4 100 |   2 100 | 1 0 | 1
  1 100 |   1 100 |   1 100 | 1 0 | 1
 20  0 |  15  0 |   8 60 | 1 0 | 1
  7  0 |   9  0 |   5 40 | 1 0 | 1
 10  0 |  30  0 |   6  0 | 1 0 | 1
  4 100 |  12 50 |  14 80 | 1 0 | 1
  2  0 |   5  0 |   3 100 | 1 0 | 1
 70  0 |   3 100 |   7 70 | 1 0 | 1
  5  0 |   0  0 |   0  0 | 1 0 | 1
 16 40 |   6  0 |   4  0 | 1 0 | 1
  1  0 |   2 50 |   9 30 | 1 0 | 1
 40  0 |  80  0 |  20  0 | 1 1 | 0
 90  0 |  60  0 |  70  0 | 1 1 | 0
  3 100 |  50  0 |   3 100 | 1 1 | 0
 15  0 |  70  0 |   6  0 | 1 1 | 0
150  0 |  90  0 | 110  0 | 0 0 | 1
 70  3 |  60  0 |   5  0 | 0 0 | 1
 45  5 |   7  0 |  80  0 | 0 0 | 1
 28  0 |  50  0 |  60  0 | 0 0 | 1
 24 10 |  90  0 |  33  0 | 0 0 | 1
 10  0 |  75  0 |  64  0 | 0 0 | 1
  6  0 |  60  0 |  90  0 | 0 0 | 1
 14  0 |  44  4 |  51  0 | 0 0 | 1
150  0 |   3  0 |  60  0 | 0 0 | 1
 90  0 |   5  0 |   0  0 | 0 0 | 1
300  0 |   4  0 |  45  0 | 0 0 | 1
 60  0 |   0  0 |   0  0 | 0 0 | 1
 45  0 |   6  0 |   4  0 | 0 0 | 1
 35  0 |  12  0 |  20  0 | 0 0 | 1
 25  0 |   5  0 |  18  0 | 0 0 | 1
 30  0 |  20  0 |   0  0 | 0 0 | 1
 80  4 |   1 100 |   2 100 | 0 0 | 1
 40  0 |   3 100 |   1 100 | 0 0 | 1
200 10 |   8  0 |  10 50 | 0 0 | 1
 55 20 |   7  0 |   9  0 | 0 0 | 1
  5  0 |   0  0 | 120  0 | 0 0 | 1
  4  0 |   2 100 |  40  0 | 0 0 | 1
  7  0 |  35  0 |  50  0 | 0 0 | 1
  1 100 |   1 100 |   1 100 | 0 0 | 0
  4 100 |   3 100 |  70  0 | 0 0 | 0
 35 80 |  60  0 |   8  0 | 0 0 | 0
 60 70 |  20 90 |  30 90 | 0 0 | 0
  5  0 |   2 100 |   3 100 | 0 0 | 0
  7  0 |   4  0 |   0  0 | 0 0 | 0
  9  0 |   0  0 |   2 50 | 0 0 | 0
 12  0 |   8 40 |   6  0 | 0 0 | 0
  1 100 |   1 100 |   1 100 | 0 1 | 0
 10  0 |   1 100 |   8  0 | 0 1 | 0
 50  0 |  70  0 |  60  0 | 0 1 | 0
130  0 |  90  0 |  80  0 | 0 1 | 0
 11  0 |  85  0 |   0  0 | 0 1 | 0
 25 30 |  90  0 |   5  0 | 0 1 | 0
"""


@dataclass
class Node:
    """A leaf with ``main``, or a test of one feature against a limit."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None


def fit_tree(features: np.ndarray, main: np.ndarray, depth: int = 6) -> Node:
    """A decision tree that splits where the Gini impurity falls most."""
    leaf = Node(bool(main.mean() >= 0.5))
    if depth == 0 or main.min() == main.max():
        return leaf

    def impurity(part: np.ndarray) -> float:
        return 2 * part.mean() * (1 - part.mean()) * len(part)

    best = (impurity(main) - 1e-9, -1, 0.0)
    for f in range(features.shape[1]):
        values = np.unique(features[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, f] < limit
            best = min(best, (impurity(main[low]) + impurity(main[~low]), f, limit))
    _, f, limit = best
    if f < 0:
        return leaf
    low = features[:, f] < limit
    return Node(leaf.main, f, limit, fit_tree(features[low], main[low], depth - 1),
                fit_tree(features[~low], main[~low], depth - 1))


def default_tree() -> Node:
    """The tree of :data:`LABELLED_BLOCKS`."""
    rows = [line.replace("|", " ").split() for line in LABELLED_BLOCKS.strip().splitlines()[1:]]
    table = np.array(rows, float)
    return fit_tree(table[:, :-1], table[:, -1])


def _side_part(tag: str, attributes: str, in_article: bool, after_article: bool) -> int:
    """Whether an element is a side part: 0, ``_WRAPPER`` or ``_SIDE``."""
    if tag in ("body", "html", "article", "main"):
        return 0
    if tag in _SIDE_TAGS and tag != "form":
        return _SIDE
    found = _WRAPPER if tag == "form" or (tag == "header" and not in_article) else 0
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "id" and (tag in _ANCHORS or (tag == "section" and in_article)):
            continue
        for word in value.split() if name in ("class", "id", "role") else ():
            side = _SIDE_WORDS.fullmatch(word)
            if not side and tag not in _ANCHORS and (name == "class" or not in_article):
                # "cookie-notice", "user-comments": one word of the name is enough.
                words = re.split("[-_]+", word)
                if _LAYOUT_WORDS.isdisjoint(words):
                    side = next(filter(None, map(_SIDE_WORDS.fullmatch, words)), None)
            if side:
                # Comments and related pages that follow an article are often articles themselves.
                found = max(found, _SIDE if side[1] and after_article else _WRAPPER)
    return found


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Blocks of a page in order: text, words, linked words, inside an article, inside a side part."""
    blocks: list[tuple[str, int, int, bool, bool]] = []
    parts: list[str] = []
    linked = links = 0
    # Open elements: tag, whether one is within an article there, and how surely within a side part.
    open_tags: list[tuple[str, bool, int]] = [("", False, 0)]
    after_article = False

    def text(upto: int) -> None:
        nonlocal linked
        if upto > at:
            parts.append(html.unescape(page[at:upto]))
            if links:
                linked += len(parts[-1].split())

    def end_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), open_tags[-1][1], open_tags[-1][2] > 0))
        parts.clear()
        linked = 0

    # No tag ends behind the last ">": what looks like one there is text, and is not searched for its end.
    last = page.rfind(">") + 1
    page = page[:last] + re.sub("<(?!!--)", "&lt;", page[last:])
    at = 0
    for m in _MARKUP.finditer(page):
        text(m.start())
        at = m.end()
        tag = (m[5] or m[8] or "").lower()
        closing = m[4] or m[7]
        if not tag:
            if m[1] or m[2] or m[3]:
                parts.append(" ")
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if tag in _EMPTY:
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                del open_tags[depth:]
            continue
        if open_tags[-1][0] == "p" or open_tags[-1][0] == tag == "li":
            open_tags.pop()  # its end tag may be left out
        _, article, side = open_tags[-1]
        if tag == "main" or (tag == "article" and side == _WRAPPER):
            side = 0
        side = max(side, _side_part(tag, m[6] or m[9] or "", article, after_article))
        article = article or tag in ("article", "main")
        after_article = after_article or tag == "article"
        open_tags.append((tag, article, side))
    text(len(page))
    end_block()
    return blocks


def main_text(page: str, tree: Node) -> str:
    """The blocks that the tree keeps, joined by an empty line."""
    blocks = text_blocks(page)
    shape = [(0, 0.0), *((words, 100 * linked / words) for _, words, linked, _, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, _, _, article, side) in enumerate(blocks):
        features = (*shape[i + 1], *shape[i], *shape[i + 2], article, side)
        node = tree
        while node.below:
            node = node.below if features[node.feature] < node.limit else node.above
        if node.main:
            kept.append(text)
    return "\n\n".join(kept)


def with_main_text(df: DataFrame, page: str = "html", name: str = "text", tree: Node | None = None) -> DataFrame:
    """Replace the column ``page`` by the page's main text, called ``name``.

    Pages that are null, empty or without main text give the empty text.  An
    existing column ``name`` is replaced.
    """
    tree = tree or default_tree()
    df = df.drop(name) if name != page else df
    others = [c for c in df.columns if c != page]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, page):
                found = pa.array([main_text(p, tree) for p in texts(rows, page)], pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), found], [*others, name])

    return df.mapInArrow(extract, with_fields(df.drop(page), f"`{name}` string"))
