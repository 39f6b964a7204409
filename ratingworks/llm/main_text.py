"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score positive and tags negative,
and one linear scan finds the contiguous region with the highest sum. The weights are
learned from labelled pages, those whose author marked the article with ``<article>`` or
``<main>``: a word's score depends on how often words under the same element lie in the
article, and a tag's cost on how often that tag lies outside it. Text that is mostly links
counts as an element of its own, so menus in lists don't speak against lists of sentences.
Where a page marks its own article, everything in it scores positive.

Elements beside the article (menus, footers, forms, adverts, comments and the like) are left
out before the scan, so that they are removed from inside the region too. Forms, and elements
that only their class, id or role marks, may also stand around the article; those are read
like any other element.
"""

import html
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that the weights are learned from at most, chosen by hash of their id.
MAX_TRAINING_PAGES = 2_000

#: Elements whose content is never text of the page.
RAW_ELEMENTS = {"script", "style", "noscript", "template", "svg", "textarea", "title", "iframe", "object", "canvas"} | {
    # Formulas are text, but not the source code that some carry along.
    "annotation",
    "annotation-xml",
}
#: Elements that hold navigation, controls or notes beside the article, and never the article.
SIDE_ELEMENTS = {"nav", "aside", "footer", "button", "select", "dialog", "menu", "head"}
#: Elements that start and end a block of text.
BLOCK_ELEMENTS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_ELEMENTS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose own class or id never marks them as an aside.
MAIN_ELEMENTS = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE_ELEMENTS = {"article", "main"}

#: Parts of class names, ids and roles of menus, notices, adverts and reader comments.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments commentlist consent "
    "contentinfo cookie cookies disqus gdpr menu nav navbar navigation newsletter notice notification pagination popup promo "
    "promoted promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Names that mark an aside only when they are the whole class name, id or role.
SIDE_NAMES = set(
    "footer header complementary site-footer site-header page-footer page-header comments-area comment-list related-posts "
    "related-articles related-stories newsletter-signup".split()
)
#: Names of reader comments and consent notices, which can be longer than the article.
NOTE_WORDS = set("comment comments commentlist consent cookie cookies disqus gdpr replies respond".split())
#: A name that starts with one of these tells what else is on the page, as ``has-sidebar`` does.
NAME_MODIFIERS = {"has", "no", "with", "without"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>|[^<]+|<",
    re.S,
)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Where the article is, by the first of these that a page has.
_ARTICLE_STARTS = [re.compile(rf"<{name}(?=[\s/>])", re.I) for name in ("main", "article", "h1")]
#: Everything but running text: tags, comments, links and raw elements.
_NOT_RUNNING_TEXT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW_ELEMENTS))}|a)(?=[\s>])[^>]*>.*?(?:</\1\s*>|\Z)|<[^<>]*>", re.S | re.I
)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)(?=[\s/>])")
_WORD = re.compile(r"\S+")
_OPEN_COMMENT = re.compile(r"<[!?/a-zA-Z].*", re.S)


@dataclass
class Weights:
    """Score of a word by the element it stands in, and cost of a tag; both have defaults."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)


@dataclass
class Block:
    """A run of text between block tags: the element around it, and the tags since the last one."""

    text: str
    element: str
    tags: list[str]
    in_article: bool


def _side_names(name: str, attributes: str, in_article: bool) -> set[str]:
    """The words in an element's class, id and role that mark an aside.

    Inside an article a name must consist of such words alone: "ad-banner" does, "market-share" doesn't.
    """
    found: set[str] = set()
    if not attributes or name in MAIN_ELEMENTS or name in VOID_ELEMENTS:
        return found
    for match in _ATTRIBUTE.finditer(attributes):
        for value in (match[2] or match[3] or match[4] or "").lower().split():
            parts = re.split(r"[-_:]+", value)
            if value in SIDE_NAMES:
                found.update(parts)
            elif name == "section" and match[1].lower() == "id":
                # The id of a section is often made from its heading, such as "related-work".
                found.update(SIDE_WORDS & {value})
            elif parts[0] not in NAME_MODIFIERS and (not in_article or SIDE_WORDS.issuperset(parts)):
                found.update(SIDE_WORDS.intersection(parts))
    return found


class _Page:
    """Tells which elements of a page stand around its article."""

    def __init__(self, page: str):
        self.page = page

    @cached_property
    def article_start(self) -> int:
        return next((found.start() for tag in _ARTICLE_STARTS if (found := tag.search(self.page))), -1)

    @cached_property
    def ends(self) -> dict[int, int]:
        """Where each element ends, by the place of its opening tag; unclosed ones are missing."""
        found: dict[int, int] = {}
        unclosed: dict[str, list[int]] = {}
        for tag in _TAG.finditer(self.page):
            begun = unclosed.setdefault(tag[2].lower(), [])
            if not tag[1]:
                begun.append(tag.start())
            elif begun:
                end = self.page.find(">", tag.end())
                found[begun.pop()] = end + 1 if end >= 0 else len(self.page)
        return found

    @cached_property
    def word_starts(self) -> list[int]:
        """The places of all words of running text."""
        starts, at = [], 0
        for skipped in [*_NOT_RUNNING_TEXT.finditer(self.page), None]:
            until = skipped.start() if skipped else len(self.page)
            starts += [word.start() for word in _WORD.finditer(self.page, at, until)]
            at = skipped.end() if skipped else until
        return starts

    def has_article(self, start: int, end: int, by_words: bool) -> bool:
        """Whether the article starts in this range or, ``by_words``, most running text lies in it."""
        if start <= self.article_start < end:
            return True
        inside = bisect_left(self.word_starts, end) - bisect_left(self.word_starts, start)
        return by_words and 2 * inside > len(self.word_starts)


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without raw and side elements."""
    blocks: list[Block] = []
    text: list[str] = []
    tags: list[str] = []
    element, articles, links, link_words, at = "body", 0, 0, 0, 0
    whole = _Page(page)
    last_tag = page.rfind(">") + 1

    def close_block() -> None:
        nonlocal tags, link_words
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            blocks.append(Block(" ".join(words), "a" if 2 * link_words > len(words) else element, tags, articles > 0))
            tags = []
        link_words = 0

    while token := _TOKEN.match(page, at, last_tag):
        at = token.end()
        name = (token[2] or token[5] or "").lower()
        if not name:
            if not token[0].startswith(("<!", "<?")):
                text.append(token[0])
                link_words += len(token[0].split()) if links else 0
            continue
        closing = bool(token[1] or token[4])
        if name in BLOCK_ELEMENTS:
            close_block()
        elif name == "br":
            text.append(" ")
        if not closing and name not in VOID_ELEMENTS:
            attributes = token[3] or token[6] or ""
            always = name in RAW_ELEMENTS or name in SIDE_ELEMENTS or (name == "header" and articles == 0)
            names = set() if always else _side_names(name, attributes, articles > 0)
            if always or names or name == "form":
                end = None if attributes.endswith("/") else whole.ends.get(token.start())
                if end is None and name in RAW_ELEMENTS and not attributes.endswith("/"):
                    end = len(page)
                if always or end is None or not whole.has_article(at, end, by_words=names.isdisjoint(NOTE_WORDS)):
                    at = end or at
                    tags.append(name)
                    continue
        tags.append(name)
        if name == "a":
            links = 0 if closing else 1
        if name in ARTICLE_ELEMENTS:
            articles = max(articles + (-1 if closing else 1), 0)
        if name in BLOCK_ELEMENTS:
            element = "body" if closing else name
    # After the last tag there is only text, but for a comment that is never closed.
    text.append(_OPEN_COMMENT.sub("", page[max(at, last_tag) :]))
    close_block()
    return blocks


def block_scores(blocks: list[Block], weights: Weights) -> list[tuple[float, float]]:
    """What the tags before each block cost, and what its words add."""
    scores = []
    for block in blocks:
        n_words, weight = len(block.text.split()), weights.words.get(block.element, 1.0)
        if block.in_article:
            scores.append((0.0, n_words * max(weight, 1.0)))
        else:
            scores.append((sum(weights.tags.get(tag, 0.1) for tag in block.tags), n_words * weight))
    return scores


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the best contiguous region, one per line; empty if nothing scores above zero."""
    blocks = page_blocks(page or "")
    best, best_range = 0.0, (0, 0)
    total, start = 0.0, 0
    for i, (cost, gain) in enumerate(block_scores(blocks, weights)):
        total -= cost
        if total <= 0:
            total, start = 0.0, i
        total += gain
        if total > best:
            best, best_range = total, (start, i + 1)
    return "\n".join(block.text for block in blocks[slice(*best_range)])


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = MAX_TRAINING_PAGES) -> Weights:
    """Learn word and tag weights from the pages that mark their article.

    At most ``max_pages`` labelled pages are used. Without any, all weights are defaults.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                for block in page_blocks(page):
                    known = block.element if block.element in BLOCK_ELEMENTS or block.element == "a" else "body"
                    counts["word", known, block.in_article] += len(block.text.split())
                    for tag in block.tags:
                        if tag in BLOCK_ELEMENTS:
                            counts["tag", tag, block.in_article] += 1
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["kind", "name", "inside", "n"])

    labelled = (
        pages.where(F.col(html_col).rlike("(?i)<(?:article|main)[\\s>]"))
        .select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_pages)
    )
    rows = (
        labelled.select("html")
        .mapInPandas(count, "kind string, name string, inside boolean, n long")
        .groupBy("kind", "name")
        .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))))
        .collect()
    )
    weights = Weights()
    for kind, name, inside, outside in rows:
        if kind == "word":
            weights.words[name] = max(-2.0, min(2.0, math.log((inside + 1) / (outside + 1))))
        else:
            weights.tags[name] = 0.05 + 0.95 * outside / (inside + outside + 1)
    # Article text scores at least one per word, so that no short paragraph costs more than it earns.
    weights.words = {name: max(score, 1.0) if score > 0 else score for name, score in weights.words.items()}
    return weights


def with_main_text(pages: DataFrame, weights: Weights, html_col: str = "html") -> DataFrame:
    """Add ``main_text`` to the pages, keeping every row and column.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line feed. Null and empty pages, and pages without text, give
    an empty text. A column already called ``main_text`` is replaced.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([main_text(page, weights) for page in column], dtype="object")

    return pages.withColumn("main_text", F.pandas_udf(extract, "string")(F.col(html_col)))
