"""Main text of web pages by tag-path ratios.

Every piece of text stands at a tag path, from the root to its innermost
element. For each path of a page, the length of its text and its punctuation
are divided by the number of pieces: articles have long, punctuated pieces,
link lists and labels short and bare ones. Both ratios are smoothed over
neighbouring paths, since headings and captions stand among paragraphs, and
multiplied. Paths above the page's threshold are content. The page's main
element is the innermost one that holds all text of the content paths and the
headings above it, or the article or main element with most of that text. Its
whole text is returned, with the page's title if that stands elsewhere, but for
the parts that never belong to an article: menus, headers and footers of the
page, sidebars, notices, adverts, forms, scripts, styles and reader comments,
which tags and class names tell. Names count on containers only. Where a name may
also be a subject, as "navigation" or "social-history", the text decides, and an
element around the article stays whatever its name.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined by a line break. Null and empty pages have the
empty text. Markup may be broken: missing end tags, cut-off pages.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tags end as in browsers: a quote counts only where a value begins, and a tag or quote that nothing closes takes the rest of the page.
_VALUE = r"""=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+"""
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|{_VALUE})*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|([^<]++|<)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+))?""")
_UNQUOTED_END = re.compile(r"""=\s*[^\s"'][^\s]*\Z""")
_WORDS = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")

# Elements whose content is not text of the page.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "canvas", "annotation", "annotation-xml"}
_NEVER = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
           "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "semantics"}
_SECTIONS = {"html", "body", "main", "article", "section", "div", "td", "center"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class, id or role that mark parts outside the article: reader comments, other parts, and words that are also subjects of articles.
_COMMENTS = {"comment", "comments", "disqus"}
_PARTS = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent",
          "contentinfo", "cookie", "cookies", "footer", "modal", "newsletter", "notice", "popup", "promo", "recommended", "related", "share", "sharing",
          "sidebar", "sponsor", "sponsored", "subscribe"}
_SUBJECTS = {"menu", "nav", "navbar", "navigation", "search", "social"}
_OUTSIDE = _COMMENTS | _PARTS | _SUBJECTS
# Words that only say what kind of container a name like "comment-list" is for, or where it stands.
_CONTAINERS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "icons", "inner", "items", "left", "links",
               "list", "main", "page", "panel", "posts", "right", "section", "site", "stories", "thread", "top", "widget", "wrap", "wrapper"}
# A start tag of the key ends an open element of the value.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


# How an element stands to the article: part of it, to be told by its text, outside unless it holds the article, outside.
PART, DOUBTFUL, UNLIKELY, OUTSIDE = range(4)


def _standing(tag: str, attributes: str, inside_article: bool) -> int:
    """How an element stands to the article, by its tag and names."""
    if tag in _NEVER or (tag == "header" and not inside_article):
        return OUTSIDE
    if tag in ("html", "body", "main", "article") or "=" not in attributes and "hidden" not in attributes.lower():
        return UNLIKELY if tag == "form" else PART
    found = {name.lower(): value.strip("\"'").lower() for name, value in reversed(_ATTRIBUTE.findall(attributes))}
    if "hidden" in found or found.get("aria-hidden") == "true":
        return OUTSIDE
    if tag in _INLINE or tag in _HEADINGS or tag in ("p", "pre"):
        return PART
    most = UNLIKELY if tag == "form" else PART
    for name in " ".join(found.get(key, "") for key in ("class", "id", "role")).split():
        words = set(_WORDS.findall(name))
        if marks := words & _OUTSIDE:
            if words - _OUTSIDE - _CONTAINERS:  # "social-history" may be a part of an article, "has-sidebar" may hold it
                most = max(most, PART if inside_article else DOUBTFUL)
            else:
                most = max(most, OUTSIDE if marks & _COMMENTS else UNLIKELY if marks & _PARTS else DOUBTFUL)
    return most


def _blocks(page: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, str]], dict[int, int]]:
    """Blocks of text but for parts surely outside, as (element, path, text), (parent, tag) of each element, and the standing of elements that isn't sure."""
    elements: list[tuple[int, str]] = [(-1, "")]
    paths: dict[tuple[int, str], int] = {}
    stack = [(0, "", 0, False)]  # element, tag, path, outside
    blocks, unsure, parts, at = [], {}, [], 0
    opened = Counter()  # tags on the stack

    def close_block() -> None:
        if parts:
            text = " ".join("".join(p[2] for p in parts).split())
            if text:
                blocks.append((parts[0][0], parts[0][1], text))
            parts.clear()

    while token := _TOKEN.match(page, at):
        at = token.end()
        closing, tag, attributes, text = token.groups()
        if text:
            if not stack[-1][3]:
                parts.append((stack[-1][0], stack[-1][2], unescape(text)))
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE and tag not in _RAW:
            close_block()
        elif tag == "br" and parts:
            parts.append((*parts[-1][:2], " "))
        if closing:
            while opened[tag]:
                opened[last := stack.pop()[1]] -= 1
                if last == tag:
                    break
        elif tag == "svg" and attributes.endswith("/") and not _UNQUOTED_END.search(attributes):
            pass  # empty: it may close itself
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not attributes.rstrip().endswith("/"):
            if tag not in _INLINE:
                ended = [t for t in (*_ENDS.get(tag, ()), "p") if opened[t]]
                for i in range(len(stack) - 1, 0, -1) if ended else ():
                    if stack[i][1] in ended:
                        opened.subtract(x[1] for x in stack[i:])
                        del stack[i:]
                    elif stack[i][1] in _SECTIONS or stack[i][1] in ("ul", "ol", "table", "dl"):
                        break
            parent, _, path, outside = stack[-1]
            path = paths.setdefault((path, tag), len(paths) + 1)
            standing = _standing(tag, attributes, opened["article"] + opened["main"] > 0)
            if standing in (DOUBTFUL, UNLIKELY):
                unsure[len(elements)] = standing
            stack.append((len(elements), tag, path, outside or standing == OUTSIDE))
            opened[tag] += 1
            elements.append((parent, tag))
    close_block()
    return blocks, elements, unsure


def _path_ratios(blocks: list[tuple[int, int, str]]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The paths, and the text and the punctuation of each by its number of blocks."""
    order = {path: i for i, path in enumerate(dict.fromkeys(b[1] for b in blocks))}
    sums = np.zeros((3, len(order)))
    for _, path, text in blocks:
        sums[:, order[path]] += (len(text), len(_PUNCTUATION.findall(text)), 1)
    return list(order), sums[0] / sums[2], (sums[1] + 0.5) / sums[2]


def _content_paths(blocks: list[tuple[int, int, str]], others: list[tuple[int, int, str]] = ()) -> set[int]:
    """Paths whose smoothed text and punctuation ratios, multiplied, reach the page's threshold.

    `others` don't count for the threshold; their paths are held against it one by one.
    """
    paths, text, punctuation = _path_ratios(blocks)
    smooth = lambda ratio: np.convolve(np.pad(ratio, 1, "edge"), (0.25, 0.5, 0.25), "valid")
    fused = np.sqrt(smooth(text) * smooth(punctuation))
    threshold = min(fused.std() + fused.mean() / 2, fused.max())
    content = {path for path, ratio in zip(paths, fused) if ratio >= threshold}
    if others:
        more, text, punctuation = _path_ratios(others)
        content |= {path for path, ratio in zip(more, np.sqrt(text * punctuation)) if ratio >= threshold and path not in paths}
    return content


def _within(elements: list[tuple[int, str]], roots: list[int]) -> np.ndarray:
    """Which elements are one of `roots` or stand in one."""
    within = np.zeros(len(elements), bool)
    within[roots] = True
    for element in range(1, len(elements)):  # children come after their parents
        within[element] |= within[elements[element][0]]
    return within


def _block_of(elements: list[tuple[int, str]], element: int) -> int:
    """The innermost element around that is not an inline one."""
    while elements[element][1] in _INLINE:
        element = elements[element][0]
    return element


def _without_outside(blocks: list[tuple[int, int, str]], elements: list[tuple[int, str]], unsure: dict[int, int]) -> list[tuple[int, int, str]]:
    """The blocks, less those of unsure elements that turn out to stand outside the article.

    An element around the page's title or article, or around most of its text where
    it has neither, is a frame and stays, but for one that only seems to be: an
    unlikely element must also hold most of the text that reads like content. Of
    the others, doubtful ones stay if most of their text reads like the rest of the
    page's content.
    """
    headings = [e for e in (_block_of(elements, block[0]) for block in blocks) if elements[e][1] in _HEADINGS]
    title = min(headings, key=lambda e: elements[e][1], default=None)
    end = list(range(1, len(elements) + 1))  # an element's parts follow it
    for element in range(len(elements) - 1, 0, -1):
        end[elements[element][0]] = max(end[elements[element][0]], end[element])

    def held(weights: np.ndarray) -> dict[int, int]:
        """Sum of the weights within each unsure element."""
        sums = np.append(0, np.cumsum(weights))
        return {e: sums[end[e]] - sums[e] for e in unsure}

    def lengths(blocks: list[tuple[int, int, str]]) -> np.ndarray:
        sums = np.zeros(len(elements), np.int64)
        for element, _, text in blocks:
            sums[element] += len(text)
        return sums

    total = lengths(blocks)
    every, centre = held(total), np.array([e == title or tag in ("article", "main") for e, (_, tag) in enumerate(elements)])
    around = held(centre)
    frames = {e for e in unsure if (around[e] > 0 if centre.any() else 2 * every[e] > total.sum())}
    apart = _within(elements, [e for e in unsure if e not in frames])
    content = _content_paths([b for b in blocks if not apart[b[0]]] or blocks, [b for b in blocks if apart[b[0]]])
    like = lengths([b for b in blocks if b[1] in content])
    alike = held(like)
    outside = [e for e, standing in unsure.items() if (
        standing == UNLIKELY and (e not in frames or 2 * alike[e] <= like.sum()) or standing == DOUBTFUL and e not in frames and 2 * alike[e] < every[e]
    )]
    within = _within(elements, outside)
    return [b for b in blocks if not within[b[0]]] or blocks


def _article(blocks: list[tuple[int, int, str]], elements: list[tuple[int, str]]) -> list[int]:
    """The element that holds the article and, if it stands elsewhere, the one that holds its title."""
    content, held = _content_paths(blocks), np.zeros(len(elements), np.int64)
    for element, path, text in blocks:
        if path in content:
            held[element] += len(text)
    marked = _within(elements, [e for e, (_, tag) in enumerate(elements) if tag in ("article", "main")])
    if 2 * held[marked].sum() >= held.sum():
        held[~marked] = 0
    first = np.flatnonzero(held)[0]
    for element in range(len(elements) - 1, 0, -1):
        held[elements[element][0]] += held[element]
    root = max(e for e in np.flatnonzero(held == held[0]).tolist() if e == 0 or elements[e][1] in _SECTIONS)
    above = [root]
    while above[-1] > 0:
        above.append(elements[above[-1]][0])
    root = max((e for e in above if elements[e][1] in ("article", "main")), key=above.index, default=root)

    # Headings before the article that rank above its own: beside it they widen it, elsewhere only the page's title counts.
    headings = {e: int(elements[e][1][1]) for e in (_block_of(elements, block[0]) for block in blocks) if elements[e][1] in _HEADINGS}
    inside = _within(elements, [root])
    inner, top = min((rank for e, rank in headings.items() if inside[e]), default=7), min(headings.values(), default=7)
    for heading, rank in reversed(headings.items()):
        if heading < first and rank < inner:
            holder = _block_of(elements, elements[heading][0])
            if holder in above and elements[root][1] in ("article", "main"):
                return [root, heading]
            if holder in above:
                root, inner = holder, rank
            elif rank == top:
                return [root, holder]
    return [root]


def main_text(page: str | None) -> str:
    """Main text of one page, its blocks joined by line breaks."""
    blocks, elements, unsure = _blocks(page or "")
    if blocks and unsure:
        blocks = _without_outside(blocks, elements, unsure)
    if not blocks:
        return ""
    inside = _within(elements, _article(blocks, elements))
    return "\n".join(text for element, _, text in blocks if inside[element])


def extract_main_text(column: str = "html") -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extract(column)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in code points: page_id, url, text, n_chars."""
    return pages.select("page_id", "url", extract_main_text().alias("text")).withColumn("n_chars", F.length("text").cast("long"))
