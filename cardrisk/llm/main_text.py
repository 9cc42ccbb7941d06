"""Main text of web pages by composite text density.

Every block of a page gets the characters it holds per tag, lowered for text inside links.
The subtree whose child blocks have the largest sum of densities shows where the article is.
All text of the article or main element around it belongs to the article, whatever its
density, as headings and leads are short; page furniture is left out. The least density on
the way up to the page's body is the bar that parts outside that element must reach. On a
page without such an element, everything but furniture and lists of links is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources.tables import read_table

#: What stands between a tag's name and its end. Quotes count only after an equals sign, and an
#: unfinished tag ends where the next begins, so that no text is read twice.
ATTRIBUTES = r"(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>])*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|noscript|template|textarea|iframe)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?/][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without article text that a page may forget to close; the next block ends them.
BRIEF = frozenset("button select svg math object".split())
#: Elements that never hold article text.
APART = BRIEF | frozenset("nav footer aside form dialog menu head fieldset".split())
#: Parts of an article whose id is a target for links and says nothing about their kind.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figure figcaption table".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "comment comments disqus replies nav navigation navbar menu breadcrumb breadcrumbs sidebar complementary related "
    "recommended share sharing social newsletter subscribe subscription popup modal overlay notice alert dialog search "
    "footer contentinfo masthead widget pagination pager".split()
)
#: Words that add nothing to one of the above, as in "share-buttons".
PLAIN_WORDS = frozenset("article articles area bar block box button buttons container form link links list post posts section wrapper".split())
COPYRIGHT = re.compile(r"(?:copyright\b|©|\(c\))", re.IGNORECASE)
#: A start tag that ends an open element of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that an implied end doesn't reach beyond.
SCOPE = frozenset("html body article section main div table ul ol dl blockquote".split())


@dataclass(slots=True, eq=False)
class Block:
    """A block element: its text runs and child blocks in page order, and what they add up to."""

    tag: str
    apart: bool = False
    parts: list = field(default_factory=list)
    characters: int = 0
    tags: int = 0
    link_characters: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def blocks(self) -> list[Block]:
        return [part for part in self.parts if isinstance(part, Block) and not part.apart]


def _is_furniture(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in APART or (tag == "header" and not inside_article):
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, names = name.lower(), "".join(values).lower().split()
        if name == "hidden" or (name == "role" and FURNITURE.intersection(names)):
            return True
        if inside_article and name == "id" and tag in TEXT_BLOCKS:
            continue
        for words in (set(re.findall(r"[a-z]+", own)) for own in names):
            # Inside an article "comments" is furniture, but "related-work" is not.
            if words & FURNITURE and (not inside_article or words <= FURNITURE | PLAIN_WORDS):
                return True
    return False


def parse(html: str) -> Block:
    """Tree of block elements; inline elements only count as tags of the block around them."""
    root = Block("html")
    open_blocks, open_tags = [root], ["html"]  # every open element; inline ones share their block
    opened = Counter()  # how many elements of each tag are open, so that most searches can be spared
    at = 0

    def close(count: int) -> None:
        opened.subtract(open_tags[count:])
        del open_tags[count:], open_blocks[count:]

    def close_last(tags: set[str], scope: frozenset[str]) -> None:
        """Close the latest open element of ``tags``, unless one of ``scope`` lies above it."""
        if any(opened[tag] for tag in tags):
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k] in tags:
                    return close(k)
                if open_tags[k] in scope:
                    return None

    def add_text(text: str) -> None:
        if text and (text := unescape(text)):
            block = open_blocks[-1]
            block.parts.append(text)
            size = len("".join(text.split()))
            block.characters += size
            block.link_characters += size if opened["a"] else 0

    for found in MARKUP.finditer(html):
        add_text(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            close_last({tag}, frozenset())
            continue
        inline = tag in INLINE
        if tag in TEXT_BLOCKS or tag in SCOPE:
            close_last(BRIEF, frozenset())
        close_last(ENDS.get(tag, set()) | (set() if inline or tag in BRIEF else {"p"}), SCOPE)
        block = open_blocks[-1]
        if inline:
            block.tags += 1
            block.link_tags += tag == "a"
            if tag == "br":
                block.parts.append(" ")
        else:
            block = Block(tag, _is_furniture(tag, found["attributes"], bool(opened["article"] or opened["main"])))
            open_blocks[-1].parts.append(block)
        if tag not in VOID and not (tag in BRIEF and found["attributes"].endswith("/")):
            open_tags.append(tag)
            open_blocks.append(block)
            opened[tag] += 1
    add_text(html[at:])
    return root


def _in_order(root: Block) -> list[Block]:
    found, waiting = [], [root]
    while waiting:
        block = waiting.pop()
        found.append(block)
        waiting += reversed(block.blocks())
    return found


def _measure(root: Block) -> list[Block]:
    """Fill in densities bottom-up; returns the blocks in page order."""
    found = _in_order(root)
    for block in reversed(found):
        for child in block.blocks():
            block.characters += child.characters
            block.tags += child.tags + 1
            block.link_characters += child.link_characters
            block.link_tags += child.link_tags
    linked = root.link_characters / max(1, root.characters)
    for block in reversed(found):
        size, tags = block.characters, max(1, block.tags)
        links, link_tags = max(1, block.link_characters), max(1, block.link_tags)
        if size:
            base = log(size * links / max(1, size - block.link_characters) + linked * size + e)
            block.density = size / tags * max(0.0, log(size * tags / (links * link_tags))) / log(base)
        block.density_sum = sum(child.density for child in block.blocks()) or block.density
    return found


def _texts(block: Block) -> list[str]:
    """Text of each block below, in page order, white space made single."""
    found, run, waiting = [], [], [block]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        if run:
            found.append(" ".join("".join(run).split()))
            run = []
        if part is not None and not part.apart:
            waiting.append(None)  # the block's end also ends the run
            waiting += reversed(part.parts)
    return [text for text in found if text]


def _is_link_list(block: Block) -> bool:
    return block.link_tags > 1 and 2 * block.link_characters > block.characters


def main_text(html: str | None) -> str:
    """The article's blocks joined by empty lines; empty if the page has no text."""
    root = parse(html or "")
    blocks = _measure(root)
    best = max(blocks, key=lambda block: block.density_sum)
    if not best.characters:
        return ""
    above = {child: block for block in blocks for child in block.blocks()}
    way = [best]
    while way[-1] in above:
        way.append(above[way[-1]])
    bar = min(block.density for block in way)
    on_way = set(way)
    article = next((block for block in reversed(way) if block.tag in ("article", "main")), None)
    if article is None:
        for block in way[1:]:
            for child in block.blocks():
                child.apart = child not in on_way and child.density < bar and _is_link_list(child)
        texts = _texts(root)
        while texts and COPYRIGHT.match(texts[-1]):  # a footer that no tag or class marks
            texts.pop()
        return "\n\n".join(texts)
    chosen, waiting = [], [root]
    while waiting:
        block = waiting.pop()
        if block is article or (block not in on_way and block.density >= bar):
            chosen += _texts(block)
        elif block in on_way:
            waiting += reversed(block.blocks())
    return "\n\n".join(chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every whole ``html``.

    Returns ``row`` (all input columns, whatever their names) and ``text``, which is empty
    for null pages and pages without text.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(html) for html in pages], dtype="object")

    return pages.select(F.struct("*").alias("row"), extract("html").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
