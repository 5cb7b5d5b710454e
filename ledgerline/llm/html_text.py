"""Main-text extraction from raw HTML by a maximum-scoring subsequence.

Words score positive and tags negative, with weights from pages whose content is marked; one
linear scan finds the contiguous region with the highest sum. Elements that are never content
(menus, adverts, forms, scripts, comments and the like) are left out before the scan.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import text_of

# Marked pages, about, that the weights are taken from.
FIT_PAGES = 2000
MARKED = ("article", "main")
WORDS = "words"
LEAST = 0.01  # of any weight, up for words and down for tags

# A head needs no end tag and may itself be left out, so its title is taken out alone; nothing else in it has text.
UNREAD = re.compile(r"<!--.*?(?:-->|\Z)|<title\b[^>]*>(?:(?!</title|</head|<body|<script|<style|<meta|<link).)*(?:</title\s*>)?|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[/!?a-zA-Z][^<>]*(?:>|\Z)""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3",
          "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
          "tr", "ul"}
INLINE = {"a", "abbr", "b", "br", "cite", "code", "em", "i", "img", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end may be left out: tags of the first set end them, unless one of the second set is open inside.
ENDED_BY = {"p": (BLOCKS | {"nav", "footer", "aside", "form", "menu", "dialog", "header"}) - {"html", "body", "caption", "summary"},
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
HELD_BY = {"p": BLOCKS | {"button", "object"}, "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}}
# Elements that are never content, by name and by their whole class names, id and role.
SKIPPED = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "header"}
SKIPPED_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                 "cookie", "cookies", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                 "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
                 "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "comment-list", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice",
                 "main-nav", "nav-menu", "newsletter-signup", "related-articles", "related-posts", "search-form", "share-buttons", "site-footer",
                 "site-nav", "social-links", "social-share"}
SKIPPED_KINDS = re.compile(r"(?:ads?|adverts?|comments?|cookies?|newsletter|promo|sidebar)-.+|"
                           r"(?:site|page|global|top|bottom)-(?:header|footer|nav|navigation|menu|sidebar|banner)")

Part = tuple[str, str]  # a tag's name and "", or WORDS and the text


def is_skipped(name: str, attributes: str, in_marked: bool) -> bool:
    if name in ("html", "body", *MARKED):
        return False
    if name in SKIPPED:
        return not (name == "header" and in_marked)  # an article's own header holds its title
    return any(word in SKIPPED_NAMES or SKIPPED_KINDS.fullmatch(word) for m in NAMED.finditer(attributes) for word in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split())


def ends_of(tags: list[re.Match]) -> tuple[dict[int, int], list[bool]]:
    """The tag that ends each element whose end is known, by the number of its first tag; and whether a marked element is open after each tag."""
    ends, inside, marked = {}, [], 0
    names, begins = [], []

    def close(depth: int, at: int) -> None:
        nonlocal marked
        for name, begin in zip(names[depth:], begins[depth:]):
            marked -= name in MARKED
            if name in ENDED_BY:
                ends[begin] = at
        del names[depth:], begins[depth:]

    for i, tag in enumerate(tags):
        name = (tag[2] or "").lower()
        if tag[1]:
            if name in names:
                depth = len(names) - 1 - names[::-1].index(name)
                ends[begins[depth]] = i
                close(depth, i)
        elif name:
            for ended, by in ENDED_BY.items():
                if name in by:
                    depth = next((d for d in range(len(names) - 1, -1, -1) if names[d] == ended or names[d] in HELD_BY[ended]), None)
                    if depth is not None and names[depth] == ended:
                        close(depth, i)
            if name not in VOID:
                names.append(name)
                begins.append(i)
                marked += name in MARKED
        inside.append(marked > 0)
    return ends, inside


def parts_of(html: str) -> Iterator[tuple[str, str, bool]]:
    """Tags and texts in page order outside skipped elements, and whether a marked element holds them.

    An element without a known end is kept, and so is one that holds a marked element. One that is
    skipped for its class, id or role must not hold a heading of a marked element either.
    """
    html = UNREAD.sub(" ", html)
    tags = list(TAG.finditer(html))
    ends, inside = ends_of(tags)
    opened = [not t[1] and (t[2] or "").lower() for t in tags]
    marks = [i for i, name in enumerate(opened) if name in MARKED]
    titles = [i for i, name in enumerate(opened) if name in HEADINGS and inside[i]]
    holds = lambda places, begin, end: bisect_left(places, begin) < bisect_left(places, end)
    i = at = 0
    while i < len(tags):
        tag, name = tags[i], (tags[i][2] or "").lower()
        if tag.start() > at:
            yield WORDS, html[at:tag.start()], i > 0 and inside[i - 1]
        at = tag.end()
        end = ends.get(i)
        if end is not None and is_skipped(name, tag[3], inside[i]) and not holds(marks, i, end) and (name in SKIPPED or not holds(titles, i, end)):
            own = tags[end][1] and tags[end][2].lower() == name
            i, at = (end + 1, tags[end].end()) if own else (end, tags[end].start())
            continue
        if name:
            yield name, "", inside[i] and (bool(tag[1]) or inside[i - 1] and i > 0)
        i += 1
    if at < len(html):
        yield WORDS, html[at:], bool(tags) and inside[-1]


def known_name(name: str) -> str:
    return name if name in BLOCKS or name in INLINE else "other"


def fit_weights(pages: DataFrame, html_col: str = "html", fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """Weight of words and of each tag: how much more often they stand inside marked content than outside.

    Counted over about ``fit_pages`` pages with an article or main element, chosen by the hash of
    their text. One count per tag name of HTML reaches the driver.
    """
    marked = pages.select(F.col(html_col).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, fit_pages / max(marked.count(), 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                for name, text, inside in parts_of(html.as_py()):
                    counts[known_name(name) if name != WORDS else WORDS, inside] += len(text.split()) if name == WORDS else 1
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.bool_()),
                                          pa.array(counts.values(), pa.int64())], ["name", "inside", "n"])

    rows = marked.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000).mapInArrow(
        count, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n").alias("n")).collect()
    counts = {(r["name"], r["inside"]): r["n"] for r in rows}
    odds = lambda name: log((counts.get((name, True), 0) + 1) / (counts.get((name, False), 0) + 1))
    weights = {name: min(-LEAST, odds(name)) for name in (*BLOCKS, *INLINE, "other")}
    return weights | {WORDS: max(LEAST * 10, odds(WORDS))}


def main_text(html: str, weights: dict[str, float]) -> str:
    """The text of the best region: white space within a block is one space, blocks are joined by a line end."""
    parts = [(name, text) for name, text, _ in parts_of(html)]
    best, region, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (name, text) in enumerate(parts):
        total += weights[WORDS] * len(text.split()) if name == WORDS else weights[known_name(name)]
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, region = total, (begin, i + 1)
    blocks, current = [], []
    for name, text in parts[slice(*region)]:
        if name == WORDS:
            current.append(text)
        elif name not in INLINE:
            blocks.append(current)
            current = []
        elif name == "br":
            current.append(" ")
    joined = (" ".join(unescape("".join(b)).split()) for b in [*blocks, current])
    return "\n".join(b for b in joined if b)


def extracted_pages(pages: DataFrame, html_col: str = "html", carry: tuple[str, ...] = ("page_id", "url"),
                    weights: dict[str, float] | None = None) -> DataFrame:
    """The ``carry`` columns and ``text``, the main text, of every row; empty for null, blank or wordless pages.

    ``weights`` defaults to those fitted on the pages themselves. Repeated rows repeat.
    """
    fitted = weights or fit_weights(pages, html_col)
    read = pages.select(*carry, text_of(html_col).alias("_html"))
    schema = read.drop("_html").selectExpr("*", "'' AS text").schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), fitted) for html in batch.column(len(carry))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.names)

    return read.mapInArrow(extract, schema)
