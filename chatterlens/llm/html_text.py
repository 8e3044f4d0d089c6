"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block with text is a line. Summing text lengths
over a sliding window of lines gives a curve that surges where the article starts
and dives where it ends; all text between the first surge and the last dive is
kept, short paragraphs included. Text of links does not count for the
curve, so lists of links around the article stay outside.

Menus, adverts and the like, told by their element or its class, leave no lines.
A class is a hint only: an element that holds much of the page's text is not
left out for a word in its name. Article elements weigh in: their text and the
text around them have curves of their own, and if the longest stretch lies in
one, the text of all of them is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.session import ship_package

WINDOW = 5
# Characters in a window from which on it is part of the article.
SURGE = 40
# The text around article elements, or an article beside a longer text, counts if it has this share of the longest.
LEAST_SHARE = 0.3
# An element with so many characters and half of the page's text is not beside the article.
MUCH_TEXT = 250

# What holds no markup. Without an end, all that follows is a comment or code too.
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<![^>]*>|<\?[^>]*>")
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is no text of the page.
HIDDEN = {"title", "noscript", "template", "iframe", "svg"}
# Elements beside the article.
BESIDE = set("nav aside footer menu dialog button select textarea".split())
# Words in an element's class, id or role that mark it as such. The first ones
# mean it, unless the page's main heading is inside; the others also occur in names of the page's frame.
NEVER_ARTICLE = set("""
ad ads advert adverts advertisement sponsored promo cookie cookies consent comment comments disqus newsletter subscribe
""".split())
SELDOM_ARTICLE = set("""
notice sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social related popup modal
contentinfo complementary search
""".split())
# These also name the head of an article, if it is inside one or its name says so.
HEADS = {"header", "masthead", "banner"}
ARTICLE_NAMES = set("article entry post story headline".split())
WITHIN_LINE = set("""
a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup
time tt u var wbr
""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = {"article", "main"}


HEADINGS = {f"h{n}" for n in range(1, 7)}


def _is_beside(name: str, attributes: str, in_article: bool, much_text: bool, main_heading: bool) -> bool:
    """Whether an element lies beside the article, given what it holds."""
    if name in HIDDEN or name in BESIDE:
        return True
    if name in ("header", "form"):
        return not much_text and not (name == "header" and in_article)
    if name in ("html", "body", "main") or "=" not in attributes:
        return False
    words = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())}
    if name == "article":
        return bool(words & {"comment", "comments"})
    if words & NEVER_ARTICLE:
        return not main_heading
    if words & HEADS and not in_article and not words & ARTICLE_NAMES:
        return not much_text
    return bool(words & SELDOM_ARTICLE) and not much_text and not main_heading


class Line(NamedTuple):
    text: str
    # Number of the outermost article element around the line, 0 outside of all.
    article: int
    headline: bool
    # Characters outside links; those of a heading all count.
    weight: int


def _end_tags(tags: list[re.Match]) -> dict[int, int]:
    """The place of the end tag of each start tag that has one."""
    started, ends = defaultdict(list), {}
    for i, tag in enumerate(tags):
        name = (tag[2] or "").lower()
        if not tag[1]:
            if not (tag[3] or "").endswith("/"):
                started[name].append(i)
        elif started[name]:
            ends[started[name].pop()] = i
    return ends


def text_lines(html: str) -> list[Line]:
    """The text of each block in page order, without blocks that have none.

    Of an element beside the article that has no end tag, only the first line is
    left out, and nothing of a hidden one.
    """
    html = RAW.sub(" ", html)
    tags = list(TAG.finditer(html))
    ends = _end_tags(tags)
    # Characters outside links, and main headings, before each tag.
    before, headings, at, link = [0], [0], 0, 0
    for i, tag in enumerate(tags):
        name = (tag[2] or "").lower()
        before.append(before[-1] + (len(html[at:tag.start()].strip()) if i > link else 0))
        headings.append(headings[-1] + (name in ("h1", "main") and not tag[1]))
        at = tag.end()
        if name == "a" and not tag[1] or name in HIDDEN and not tag[1]:
            link = max(link, ends.get(i, 0))

    def beside(i: int, name: str, attributes: str) -> bool:
        end = ends.get(i, i)
        return _is_beside(name, attributes, bool(article), before[end + 1] - before[i + 1] >= max(MUCH_TEXT, before[-1] / 2),
                          headings[end + 1] > headings[i + 1])

    lines, line, at = [], [], 0
    article, articles = 0, 0
    # The next tag that counts, and the first one with text before it that does.
    resumed = shown = 0
    hidden = link = 0  # the ends of hidden content and of a link
    weight = 0

    def end_line(heading: str = "") -> None:
        nonlocal weight
        text = " ".join("".join(line).split())
        if text:
            lines.append(Line(text, articles if article else 0, heading == "h1", len(text) if heading else weight))
        line.clear()
        weight = 0

    for i, tag in enumerate(tags):
        if i >= shown:
            line.append(unescape(html[at:tag.start()]))
            weight += len(line[-1].strip()) if i > link or not link else 0
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in HIDDEN and not closing:
            hidden = max(hidden, ends.get(i, 0))
        if i < resumed:
            # A visible article is never part of what lies beside it.
            if closing or name not in ARTICLE or i < hidden or beside(i, name, attributes):
                continue
            resumed, shown = i, i + 1
        if name in WITHIN_LINE:
            if name == "br":
                line.append(" ")
            if name == "a" and not closing:
                link = ends.get(i, link)
            if closing or "=" not in attributes or not beside(i, name, attributes):
                continue
        end_line(name if closing and name in HEADINGS else "")
        if not closing and name not in VOID and beside(i, name, attributes):
            # A paragraph ends where the next block starts, whatever end tags follow.
            if i in ends and name != "p":
                resumed = shown = ends[i] + 1
            elif name not in HIDDEN:
                resumed = next((j for j in range(i + 1, len(tags)) if tags[j][2]
                                and tags[j][2].lower() not in WITHIN_LINE), len(tags))
                shown = resumed + 1
        elif name in ARTICLE:
            articles += not closing and not article
            article = max(0, article - 1) if closing else article + 1
    if len(tags) >= shown:
        line.append(unescape(html[at:]))
        weight += len(line[-1].strip())
    end_line()
    return lines


def main_stretch(weights: list[int], surge: int = SURGE) -> tuple[int, int]:
    """The lines from the first surge of the text curve to its last dive; all lines if it never surges.

    Every line of a window that is full enough belongs to it, but for lists of links at both ends.
    """
    window = np.convolve(np.pad(weights, WINDOW // 2), np.ones(WINDOW, int), "valid")
    inside = np.convolve(window >= surge, np.ones(WINDOW, int), "same")[:len(weights)] if len(weights) > WINDOW else window
    lines = np.flatnonzero((inside > 0) & (np.array(weights) > 0))
    return (int(lines[0]), int(lines[-1]) + 1) if len(lines) else (0, len(weights))


def main_text(html: str | None) -> str:
    """The article's blocks, joined by one space."""
    lines = text_lines(html or "")
    places = defaultdict(list)
    for i, line in enumerate(lines):
        places[line.article].append(i)
    found = []
    for article, own in places.items():
        # An article element shows by itself where the article is, so any text in it is enough.
        first, end = main_stretch([lines[i].weight for i in own], 1 if article else SURGE)
        found.append((sum(lines[i].weight for i in own[first:end]), article, own[first:end]))
    if not found:
        return ""
    longest, in_article, _ = max(found)
    kept = {i for n, article, own in found if n >= LEAST_SHARE * longest or in_article and article for i in own}
    if not any(lines[i].headline for i in kept):
        # The headline may stand apart from its article.
        kept.update(i for i in places[0] if lines[i].headline)
    return " ".join(lines[i].text for i in sorted(kept))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, the main ``text`` and its length ``n_chars`` of every page.

    White space in a block becomes one space and character references are
    decoded. A null page, or one without text, gives an empty text. Pages are
    read whole, whatever their length; repeated rows give repeated results, an
    empty table none, and further columns are ignored.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    found = pages.select(F.col(id_col), F.col(url_col), extracted(F.coalesce(html_col, F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
