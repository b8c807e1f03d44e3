"""Main text of web pages by tag-path ratios.

A page's text nodes are grouped by their root-to-leaf tag path. Each path gets two ratios:
characters of text per node, and punctuation marks per node. Content sits on paths
with long, punctuated nodes; menus and link lists sit on paths with many short ones. Both
ratios are smoothed along the page, so that a short paragraph between long ones keeps their
weight, fused by multiplication, and compared with a threshold from their spread.
The selected nodes show which element holds the article. All else in that element belongs to
it too, short list items and table cells included, except links before and after the text.

Elements that never hold an article (menus, forms, scripts, comments and the like, by
element name or by the words of their class and id) are left out beforehand. One that is
only named so, but wraps the article, stays.

Defined results: a null or blank page has an empty text; unclosed and misnested elements are
read as browsers do for paragraphs and lists; rows with null or repeated ``page_id`` are
extracted like any other; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a block of text; they neither end it nor count as part of its path.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr br".split())
# Elements that a new element of the same group closes.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                  "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                  "option": {"option"}}
# Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr main menu nav ol pre section table ul".split())
NEVER_CONTENT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe "
    "object svg canvas menu dialog".split())
NEVER_CONTENT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
# Neighbours on each side that smoothing looks at, and their weights from the middle out.
WEIGHTS = np.array([0.4, 0.24, 0.06])
# Share of the ratios' standard deviation that a content node must reach.
THRESHOLD = 0.2
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：¿¡]")
_WORDS = re.compile(r"[a-z]+|[0-9]+")
# Class names that tell of something elsewhere on the page, or of its absence.
_ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|no|not|with|without|hide|show)[-_]\S+")
# Elements whose text counts at the edges of an article that has no element of its own.
TEXT_ELEMENTS = frozenset("p li dt dd td th pre blockquote figcaption caption".split())


@dataclass
class Block:
    path: str
    inside: list[int]  # numbers of the elements around it, from the root
    named: list[int]   # those of them whose class or id names no content
    parts: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links


class BlockParser(HTMLParser):
    """Collects the text blocks of a page with their tag paths, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Element name, whether to skip inside, number, and whether its class names no content.
        self.open: list[tuple[str, bool, int, bool]] = []
        self.elements = 0
        self.current: Block | None = None
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            if not self._names_no_content(attrs) or tag in VOID:
                return
        self.current = None
        if tag in VOID:
            return
        if self.open:
            closes = CLOSED_BY_NEXT.get(tag, ())
            if self.open[-1][0] in closes or self.open[-1][0] == "p" and tag in ENDS_PARAGRAPH:
                self.open.pop()
        skip = bool(self.open and self.open[-1][1]) or tag in NEVER_CONTENT \
            or any(name == "hidden" for name, _ in attrs) \
            or (tag == "header" and not any(e[0] in ("article", "main") for e in self.open))
        named = tag not in ("html", "body", "article", "main") and self._names_no_content(attrs)
        self.elements += 1
        self.open.append((tag, skip, self.elements, named))

    @staticmethod
    def _names_no_content(attrs: list) -> bool:
        return any(name in ("class", "id", "role") and value
                   and not NEVER_CONTENT_WORDS.isdisjoint(_WORDS.findall(
                       _ABOUT_OTHERS.sub("", value.lower())))
                   or name == "hidden" for name, value in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        names = [e[0] for e in self.open]
        if tag in names:
            del self.open[len(names) - 1 - names[::-1].index(tag):]
            self.current = None

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        if self.current is None:
            if not data.strip():
                return
            self.current = Block("/".join(e[0] for e in self.open), [e[2] for e in self.open],
                                 [e[2] for e in self.open if e[3]])
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if self.links:
            self.current.linked += len(data.strip())


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean of each value and its neighbours; edges use the weights they have."""
    kernel = np.concatenate([WEIGHTS[:0:-1], WEIGHTS])
    reach = len(WEIGHTS) - 1
    total = np.convolve(values, kernel)[reach:reach + len(values)]
    return total / np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]


def select_content(blocks: list[Block], texts: list[str]) -> np.ndarray:
    """Which blocks are content, by the fused ratios of their tag paths."""
    paths = np.unique([b.path for b in blocks], return_inverse=True)[1]
    own = np.array([len(t) - b.linked for t, b in zip(texts, blocks)], float).clip(0)
    marks = np.array([len(PUNCTUATION.findall(t)) for t in texts], float)
    nodes = np.bincount(paths)
    length = (np.bincount(paths, own) / nodes)[paths]
    punctuation = (np.bincount(paths, marks) / nodes)[paths]
    fused = _smooth(length) * _smooth(punctuation + 0.1)
    # A heading's path is short by nature, so it follows the content it stands before.
    heading = np.array([re.search(r"(^|/)h[1-6]$", b.path) is not None for b in blocks])
    chosen = (fused >= THRESHOLD * fused.std()) & (own > 0)
    plain = chosen & ~heading
    after = np.append(np.flatnonzero(plain), -1)[np.searchsorted(
        np.flatnonzero(plain), np.arange(len(blocks)))] if plain.any() else np.full(len(blocks), -1)
    return np.where(heading & (own > 0), after >= 0, chosen)


def outside_boilerplate(blocks: list[Block], texts: list[str]) -> list[bool]:
    """Which blocks are in no element named as boilerplate, unless it wraps the article.

    Such a wrapper holds much of the page's text, and the page's title if there is one.
    """
    sizes: Counter[int] = Counter()
    titled, title_elsewhere = set(), False
    for block, text in zip(blocks, texts):
        for element in block.named:
            sizes[element] += len(text) - block.linked
        if re.search(r"(^|/)h1$", block.path):
            titled.update(block.named)
            title_elsewhere |= not block.named
    total = sum(len(t) - b.linked for b, t in zip(blocks, texts))
    wrappers = {e for e, size in sizes.items() if e in titled and 3 * size > total
                or not titled and not title_elsewhere and 2 * size > total}
    return [wrappers.issuperset(block.named) for block in blocks]


def fill_article(blocks: list[Block], texts: list[str], chosen: np.ndarray) -> np.ndarray:
    """Add the other blocks of the element that holds the chosen ones."""
    at = np.flatnonzero(chosen)
    if len(at) == 0:
        return chosen
    # The deepest element with nearly all chosen text; a stray block elsewhere doesn't widen it.
    held: Counter[int] = Counter()
    for i in at:
        held.update(dict.fromkeys(blocks[i].inside, len(texts[i])))
    total = sum(len(texts[i]) for i in at)
    article = max((e for e, size in held.items() if 10 * size >= 9 * total), default=0)
    within = [i for i in at if not article or article in blocks[i].inside]
    result = chosen.copy()
    for i, block in enumerate(blocks):
        if article and article not in block.inside:
            continue
        names = block.path.split("/")
        own = names[block.inside.index(article)] not in ("html", "body") if article else False
        linked = block.linked >= len(texts[i])
        result[i] |= within[0] < i < within[-1] or not linked and (
            own or not TEXT_ELEMENTS.isdisjoint(names))
    return result


def main_text(html: str | None) -> str:
    """The article text of a page, its blocks separated by an empty line."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    texts = [" ".join("".join(b.parts).split()) for b in parser.blocks]
    kept = outside_boilerplate(parser.blocks, texts)
    blocks = [block for block, keep in zip(parser.blocks, kept) if keep]
    texts = [text for text, keep in zip(texts, kept) if keep]
    if not texts:
        return ""
    chosen = fill_article(blocks, texts, select_content(blocks, texts))
    return "\n\n".join(text for text, keep in zip(texts, chosen) if keep and text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``pages`` (page_id, url, html), without the markup."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")) \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
