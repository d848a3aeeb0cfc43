"""The main text of web pages."""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw text up to its end tag, a comment or declaration, or a tag with its name and attributes. Quotes
# count only after an equals sign, and a tag ends before the next one at the latest, so that damaged
# pages take no longer than others.
_MARKUP = re.compile(
    r"<(script|style|noscript|template|textarea|title|svg|iframe)\b[^<>]*+>.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[!?][^<>]*+>"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^<>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+")

# Elements that never hold article text.
ASIDE_TAGS = frozenset("nav header footer aside form button select dialog menu".split())
# Words in a class, id or role that say the same of any other element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsored promo banner cookie cookies consent notice popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary header footer contentinfo search "
    "comment comments disqus replies related share social newsletter subscribe gdpr paywall privacy signup toast".split())
# Elements that are mostly text themselves: only a whole name marks them, as a story may well have
# paragraphs called share-price.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption a b em i span strong".split())
# Elements that do not end the block of text around them.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
PAGE_TAGS = frozenset(("html", "body", "main", "article"))

# Text lengths are summed over so many lines; text of this length is a surge.
WINDOW, SURGE = 3, 80


def is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS:
        return True
    split = str.split if tag in TEXT_TAGS else _NAME_PART.findall
    names = {part for found in _NAMED.findall(attributes) for part in split("".join(found).lower())}
    return bool(names & ({"comment", "comments"} if tag == "article" else ASIDE_NAMES)) and (
        tag == "article" or tag not in PAGE_TAGS)


def text_lines(html: str) -> list[tuple[str, int, bool]]:
    """Strip markup: one line per block of text, with its length and whether it is marked as article.

    Asides are left out with all they hold. Link text adds nothing to the length.
    """
    tags = list(_MARKUP.finditer(html))
    ends: dict[int, int] = {}
    open_tags: dict[str, list[int]] = {}
    for at, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if name and not tag[2]:
            open_tags.setdefault(name, []).append(at)
        elif open_tags.get(name):
            ends[open_tags[name].pop()] = at
    lines, parts, linked = [], [], 0
    in_link, article_until, position, skip_to = False, -1, 0, -1

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append((text, max(0, len(text) - linked), article_until >= 0))
        parts.clear()
        linked = 0

    for at, tag in enumerate([*tags, None]):
        if at > skip_to:
            piece = html[position:tag.start() if tag else len(html)]
            parts.append(piece)
            linked += len(piece) if in_link else 0
        position = tag.end() if tag else len(html)
        if tag is None or at <= skip_to:
            continue
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if not name or name in INLINE_TAGS and not (not tag[2] and at in ends and is_aside(name, tag[4])):
            parts.append(" " if name == "br" else "")
            continue
        end_line()
        in_link = False
        if article_until == at:
            article_until = -1
        if not tag[2] and is_aside(name, tag[4]) and at in ends:
            skip_to = ends[at]
        elif not tag[2] and name == "article" and article_until < 0:
            article_until = ends.get(at, len(tags))
    end_line()
    return lines


def main_text(html: str) -> str:
    """The article of a page by line-block distribution.

    Text lengths are summed over windows of ``WINDOW`` lines. Lines form a stretch until a sum falls
    to nothing. Every stretch in which a sum surges to ``SURGE`` is kept, with its short lines: a
    title before the surge, a last remark after it. Lines marked as article are kept in any case. A
    page without a surge is short: all its text is kept, and its links too if no article is marked.
    """
    lines = text_lines(html)
    sizes = [size for _, size, _ in lines]
    keep = [inside for _, _, inside in lines]
    marked, surged, start = any(keep), False, None
    filled = [at for at, size in enumerate(sizes) if size]
    for at, after in zip(filled, [*filled[1:], None]):
        start = at if start is None else start
        if after is None or after - at > WINDOW:
            if any(sum(sizes[first:first + WINDOW]) >= SURGE for first in range(start, at + 1)):
                keep[start:at + 1] = [True] * (at + 1 - start)
                surged = True
            start = None
    if not surged:
        keep = [inside or size > 0 or not marked for _, size, inside in lines]
    return "\n".join(text for (text, _, _), kept in zip(lines, keep) if kept)


def extracted(html: Column) -> Column:
    """The main text of a page's whole HTML; empty for null or text-free pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page or "") for page in pages], dtype=object)

    return extract(html)
