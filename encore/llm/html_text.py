"""Main text of web pages by tag-path ratios.

Text of one kind stands on one path of tags: paragraphs on ``html/body/div/p``, menu entries
on ``html/body/ul/li/a``.  Per path, the length of text and the number of punctuation marks
are summed and divided by the path's number of blocks.  Both ratios are smoothed over
neighbouring blocks in page order and multiplied.  Paths that reach a share of the page's
mean score hold content.  The closest element around all of it is the article: it also holds
headings and short paragraphs that have a low score of their own.  A title or a short text just
outside the article belongs to it too, unless it consists of links, as menus do.

Elements whose tag names a menu, script or the like never count.  Those whose class, id or role
names reader comments or a notice are left out however long they are, unless they hold the page's
title or there is no other text.  Forms, and elements named after an advert, sidebar or the like,
count only if they hold most of the page's content: then the name tells of the layout around an
article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from encore.session import ship_with_udfs
from encore.sources.tables import read_table

# A path counts as content from this share of the mean score of a page's characters on.
CONTENT_SHARE = 0.1

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
OTHER_TAGS = frozenset(
    "aside button canvas datalist dialog footer head header iframe input menu nav noscript "
    "object option script select style svg template textarea title".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer header menu modal nav navbar navigation "
    "newsletter notice notices popup promo promoted related replies sidebar share sharing social "
    "sponsor sponsored subscribe toolbar widget".split())
# Elements that end at the start of the next one of their kind; p ends at any block element.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
LIST_ROOTS = frozenset("ul ol dl table".split())
# Readers' comments and notices can be longer than the article.
REMARK_NAMES = frozenset("comment comments consent cookie cookies disqus notice notices replies".split())
# Any other element counts in spite of its name from this share of the content on.
NAMED_SHARE = 0.5
# Elements that are parts of an article, never a whole one.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figure figcaption".split())
PART_TAGS = TEXT_TAGS | LIST_ROOTS | frozenset("thead tbody tfoot tr th".split())

PUNCTUATION = re.compile(r"[,.;:!?，。；：！？、]")
# Words such as has-comments or no-sidebar, which tell of another element.
OTHER_ELEMENT = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]+[a-z]+", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Comments, scripts and styles with their content, tags, declarations, and a tag cut off at the
# end.  Groups: slash of an end tag, tag name, attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?:script|style)\b[^>]*>.*?(?:</(?:script|style)\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |<[!/?a-z][^>]*>
    |<[!/?a-z][^<>]*\Z""", re.DOTALL | re.IGNORECASE | re.VERBOSE)


class Block(NamedTuple):
    """Text between two block-level tags, with the numbers of the elements around it."""

    text: str
    path: str
    elements: tuple[int, ...]
    is_link: bool  # at least half of the text is in links


class Blocks:
    """Splits a page into blocks of text, each with its tag path and chain of elements.

    ``remarks`` gets the numbers of comments and notices, ``named`` those of forms and other elements
    with a listed name.  Text in elements listed in ``left_out`` is skipped.
    """

    def __init__(self, html: str, left_out: Container[int] = ()) -> None:
        self.remarks: set[int] = set()
        self.named: set[int] = set()
        self.left_out = left_out
        self.stack: list[tuple[str, int, bool]] = []  # tag, element number, excluded
        self.elements = 0
        self.parts: list[str] = []
        self.linked = 0  # characters of the parts that are in links
        self.found: list[Block] = []
        start = 0
        for markup in MARKUP.finditer(html):
            self.add_text(html[start:markup.start()])
            start = markup.end()
            if markup[2]:
                (self.end_tag if markup[1] else self.start_tag)(markup[2].lower(), markup[3])
        self.add_text(html[start:])
        self.end_block()

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join(unescape("".join(self.parts)).split())
        linked, self.parts, self.linked = self.linked, [], 0
        if text:
            own = [(tag, number) for tag, number, _ in self.stack if tag not in INLINE_TAGS]
            self.found.append(Block(text, "/".join(tag for tag, _ in own),
                                    tuple(number for _, number in own), 2 * linked >= len(text)))

    def pop_to(self, depth: int) -> None:
        if any(tag not in INLINE_TAGS for tag, _, _ in self.stack[depth:]):
            self.end_block()
        del self.stack[depth:]

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag not in INLINE_TAGS:
            closed = SIBLINGS.get(tag, ())
            for depth in range(len(self.stack) - 1, -1, -1):
                if self.stack[depth][0] in closed or self.stack[depth][0] == "p":
                    self.pop_to(depth)
                    if tag not in SIBLINGS:
                        break
                elif self.stack[depth][0] in LIST_ROOTS:
                    break
            self.end_block()
        if tag not in VOID_TAGS:
            self.elements += 1
            names = {name for _, value in ATTRIBUTE.findall(attributes)
                     for name in re.split(r"[^a-z]+", OTHER_ELEMENT.sub(" ", value).lower())
                     } & OTHER_NAMES if attributes else set()
            # The header of an article holds its title.
            in_article = (tag == "header" or "header" in names) and any(
                outer == "article" for outer, _, _ in self.stack)
            if in_article:
                names -= {"header"}
            if names & REMARK_NAMES and tag not in ("html", "body", "main"):
                self.remarks.add(self.elements)
            elif tag == "form" or names and tag not in ("html", "body", "article", "main"):
                self.named.add(self.elements)
            excluded = bool(self.stack and self.stack[-1][2] or self.elements in self.left_out
                            or tag in OTHER_TAGS and not (tag == "header" and in_article))
            self.stack.append((tag, self.elements, excluded))

    def end_tag(self, tag: str, attributes: str) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self.pop_to(depth)
                break

    def add_text(self, text: str) -> None:
        if text and not (self.stack and self.stack[-1][2]):
            self.parts.append(text)
            if any(tag == "a" for tag, _, _ in self.stack):
                self.linked += len(text.strip())


def path_scores(blocks: list[Block]) -> dict[str, float]:
    """Fused length and punctuation ratio of every tag path of a page."""
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for text, path, *_ in blocks:
        for at, value in enumerate((len(text), len(PUNCTUATION.findall(text)), 1)):
            sums[path][at] += value
    ratios = np.array([[sums[path][0] / sums[path][2], sums[path][1] / sums[path][2]]
                       for _, path, *_ in blocks])
    padded = np.concatenate([ratios[:1], ratios, ratios[-1:]])
    smooth = 0.25 * padded[:-2] + 0.5 * ratios + 0.25 * padded[2:]
    fused = smooth[:, 0] * (1 + smooth[:, 1])
    scores: dict[str, list[float]] = defaultdict(list)
    for (_, path, *_), score in zip(blocks, fused.tolist()):
        scores[path].append(score)
    return {path: sum(own) / len(own) for path, own in scores.items()}


def content_places(blocks: list[Block]) -> list[int]:
    """Which blocks of a page hold content, by the scores of their paths."""
    scores = path_scores(blocks)
    total = sum(len(block.text) for block in blocks)
    mean = sum(scores[block.path] * len(block.text) for block in blocks) / total
    content = [at for at, block in enumerate(blocks)
               if scores[block.path] >= CONTENT_SHARE * mean]
    # Links take a high score from a paragraph next to them.
    return [at for at in content if not blocks[at].is_link] or content


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page outside of adverts, comments and the like."""
    page = Blocks(html)
    if not page.found or not (page.named or page.remarks):
        return page.found
    title = next((block.elements for block in page.found if block.path.endswith("h1")), ())
    left_out = page.remarks.difference(title)
    blocks = [block for block in page.found if left_out.isdisjoint(block.elements)]
    if all(block.is_link for block in blocks):
        left_out, blocks = set(), page.found
    content = [blocks[at] for at in content_places(blocks)]
    # Where the page marks its article, named elements that neither hold it nor lie in it are others.
    marked = [block.elements for block in blocks if "article" in block.path.split("/")]
    if marked:
        left_out |= page.named.difference(*marked)
    content = [block for block in content if left_out.isdisjoint(block.elements)]
    inside: dict[int, int] = defaultdict(int)  # characters of content by element
    for block in content:
        for element in block.elements:
            inside[element] += len(block.text)
    most = NAMED_SHARE * sum(len(block.text) for block in content)
    left_out |= {element for element in page.named if inside[element] <= most}
    # Where every piece of the content has such a name, as in a list of comments, names tell nothing.
    return Blocks(html, left_out).found or page.found


def article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of a page that belong to its article."""
    content = content_places(blocks)
    article = commonprefix([blocks[at].elements for at in content])
    tags = blocks[content[0]].path.split("/")[:len(article)]
    if "article" in tags:
        size = len(tags) - tags[::-1].index("article")
    else:
        size = len(tags)
        if tags and tags[-1] == "td" and any(blocks[at].elements == article for at in content):
            size -= 1
        while size and tags[size - 1] in PART_TAGS:
            size -= 1
    inside = [block.elements[:size] == article[:size] for block in blocks]
    whole_page = not size or tags[size - 1] in ("html", "body")
    if whole_page:
        inside = [content[0] <= at <= content[-1] for at in range(len(blocks))]
    # What stands around the article in the closest element that holds more than it.
    outer = size
    while outer and sum(block.elements[:outer] == article[:outer] for block in blocks) <= sum(inside):
        outer -= 1
    on_page = not outer or tags[outer - 1] in ("html", "body")
    return [block for block, within in zip(blocks, inside)
            if within or not block.is_link and block.elements[:outer] == article[:outer]
            and (not on_page or block.path.rpartition("/")[2] in TEXT_TAGS)]


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    blocks = page_blocks(html)
    return "\n\n".join(block.text for block in article_blocks(blocks)) if blocks else ""


@arrow_udf(StringType())
def extract_text(pages: pa.Array) -> pa.Array:
    """:func:`main_text` of each page; a null page is empty."""
    return pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each whole page in ``text`` and its length in ``n_chars``.

    Columns of these names are replaced.  Null and empty pages have an empty text.
    """
    return pages.withColumn("text", extract_text(html_col)).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars")


ship_with_udfs(__name__)
