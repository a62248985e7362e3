"""Main text of web pages."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|$)|<(?=[a-zA-Z/!?])([/!?]?)([a-zA-Z][\w:-]*|)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*)>?", re.S | re.I)
_CLASSES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
_SPACE = re.compile(r"\s+")

#: Elements that stand within a line; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements that hold no article text wherever they stand, and names of such parts in class, id or role.
ASIDE = frozenset("nav header footer aside form button menu dialog iframe object title".split())
_ASIDE_WORD = r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|login|menu|nav\w*|newsletter|notice|popup|promo\w*|related|reply|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
#: Words that say which part or kind of an aside is meant; with any other word, as in share-price, a name is no aside's.
_PART_WORD = r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|form|global|group|icons?|inner|items?|left|links?|list|main|media|outer|page|posts?|primary|right|secondary|section|site|slot|top|unit|wrap(?:per)?|\d+)"
ASIDE_NAMES = re.compile(rf"(?:^|\s)(?:{_PART_WORD}[_-]+)*{_ASIDE_WORD}(?:[_-]+(?:{_PART_WORD}|{_ASIDE_WORD}))*(?=\s|$)", re.I)
#: Elements that no class, id or role makes an aside.
WHOLE = frozenset("html body main article".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _parts(html: str) -> Iterator[tuple[str, str, bool]]:
    """Tag names with attributes ("/" before those that close; "" for comments and the like) and the text between them."""
    end = 0
    for m in _TOKENS.finditer(html):
        if m.start() > end:
            yield "", html[end : m.start()], True
        end = m.end()
        if m[3] and m[2] != "!":
            yield ("/" if m[2] == "/" else "") + m[3].lower(), m[4] or "", False
    if end < len(html):
        yield "", html[end:], True


def _is_named_aside(attributes: str) -> bool:
    return bool(attributes) and any(ASIDE_NAMES.search(x) for x in _CLASSES.findall(attributes))


def _asides(parts: list[tuple[str, str, bool]]) -> tuple[set[int], bool]:
    """Places of the tags that begin an aside, and whether an article is marked outside of them.

    Names such as "has-sidebar" also stand on wrappers of the whole page, and a form can be one. So
    neither is an aside if it holds the longest marked article, or else the main element, or
    else the first heading and most words of the page.
    """
    found, maybe, places = set(), [], defaultdict(list)
    ends, opened, words, hidden = {}, defaultdict(list), [0], 0
    for i, (name, content, is_text) in enumerate(parts):
        words.append(words[-1] + (len(content.split()) if is_text else 0))
        tag, fixed = name.strip("/"), name.strip("/") in ASIDE and name.strip("/") != "form"
        if not tag or tag in VOID:
            continue
        if name != tag:
            if opened[tag]:
                ends[opened[tag].pop()] = i
                hidden -= fixed
            continue
        opened[tag].append(i)
        hidden += fixed
        if fixed:
            found.add(i)
        elif tag == "form" or tag not in WHOLE and _is_named_aside(content):
            maybe.append(i)
        if not hidden and tag in ("article", "main", "h1"):
            places[tag].append(i)
    end = lambda i: ends.get(i, len(parts))
    size = lambda i: words[end(i)] - words[i]
    article = max(places["article"], key=lambda i: (not _is_named_aside(parts[i][1]), size(i)), default=None)
    core = next((i for i in (article, *places["main"][:1], *places["h1"][:1]) if i is not None), len(parts))
    least = 0 if places["article"] or places["main"] else words[-1] / 2
    found.update(i for i in maybe if not (i < core < end(i) and size(i) >= least))
    return found, article is not None


def tag_weights(pages: list[str], smoothing: float = 1.0) -> dict[str, float]:
    """How much each tag speaks against article text, from pages that mark theirs with one ``article`` element.

    A tag's weight is the logarithm of how much more often it stands outside the article than in it,
    for the same number of words; at least 0.
    """
    counts, words = (Counter(), Counter()), [smoothing, smoothing]
    for html in pages:
        if html.lower().count("<article") != 1:
            continue
        inside = False
        for name, content, is_text in _parts(html):
            if is_text:
                words[inside] += len(content.split())
            elif name.strip("/") == "article":
                inside = name == "article"
            else:
                counts[inside][name.strip("/")] += 1
    rate = lambda tag, inside: (counts[inside][tag] + smoothing) / words[inside]
    return {tag: max(0.0, math.log(rate(tag, 0) / rate(tag, 1))) for tag in set(counts[0]) | set(counts[1])}


def main_text(html: str, weights: dict[str, float], word: float = 1.0) -> str:
    """The blocks of the contiguous region with the highest score, joined by line breaks.

    Words count ``word`` each and tags minus their weight; one pass finds the best region. Words in
    menus, forms, comments and other asides count nothing and are left out. If the page marks an
    article, so are those outside it, and tags within it cost nothing.
    """
    parts = list(_parts(html))
    asides, marks = _asides(parts)
    blocks: list[list[str]] = [[]]
    scores, aside, depth = [0.0], [], 0
    for i, (name, content, is_text) in enumerate(parts):
        if is_text:
            if not aside and (depth or not marks):
                text = unescape(content)
                blocks[-1].append(text)
                scores[-1] += word * len(text.split())
            continue
        tag = name.strip("/")
        if aside:
            if name == aside[0]:
                aside.append(name)
            elif name == "/" + aside[0]:
                aside.pop()
        elif i in asides:
            aside.append(tag)
        elif tag == "article":
            depth = max(0, depth + (1 if name == tag else -1))
        if tag not in INLINE:
            blocks.append([])
            scores.append(0.0)
        elif tag in ("br", "img"):
            blocks[-1].append(" ")
        if not depth:
            scores[-1] -= weights.get(tag, 0.0)
    best, low, high, total, start = 0.0, 0, 0, 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, low, high = total, start, k + 1
    texts = (_SPACE.sub(" ", "".join(x)).strip() for x in blocks[low:high])
    return "\n".join(x for x in texts if x)


def extract_main_text(pages: DataFrame, fit_pages: int = 500, key: str = "page_id", html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points; all other columns stay but ``html``.

    Tag weights are fitted on at most ``fit_pages`` pages that mark their article. White space within
    a block becomes one space, blocks are joined by line breaks. A null, empty or textless page has
    an empty text. Columns named ``text`` or ``n_chars`` are replaced.
    """
    marked = pages.where(F.col(html).contains("<article")).select(html).limit(fit_pages)
    weights = tag_weights([row[0] for row in marked.collect()])

    @F.pandas_udf("string")
    def extract(column):
        return column.map(lambda x: main_text(x or "", weights), na_action=None)

    return pages.withColumn("text", extract(html)).withColumn("n_chars", F.length("text").cast("long")).drop(html)
