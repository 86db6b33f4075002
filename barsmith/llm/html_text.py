"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score positive, tags
negative, with weights learned from labelled pages: pages whose markup names the
main part (``article`` or ``main``) say which tags stand inside it and which
outside. One linear scan finds the contiguous stretch with the highest sum.

Words inside navigation, adverts, forms, comments and the like count against a
stretch and are never part of the text. Nothing inside an element that names the
main part counts against a stretch, so none is cut short; an article in several
such elements, or outside of them, is kept whole as well.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--(?:.*?)(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
                   |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)
                   |(?P<text>[^<]+|<)""", re.S | re.X)
#: Elements whose content is not markup, and is never shown as page text.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not break a line: words on both sides of their tags belong together.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("nav aside footer form button select dialog menu svg math object video audio canvas head".split())
NAMED = frozenset(("article", "main"))
#: Words in class, id or role that mark an element as not part of the article.
MARKED = re.compile(r"""(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|copyright
                    |disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|share
                    |sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])""", re.X | re.I)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
NAME = re.compile(r"""[^\s"']+""")
HEADERS = frozenset(("header",))


class Piece(NamedTuple):
    """A tag (with its name) or a run of text; ``aside``: inside something that is no article text."""

    tag: str | None
    text: str
    aside: bool
    part: bool | None  # inside an article or main element: whether that one is clear of asides
    hint: int | None = None  # the innermost element that makes it an aside, if only parts of names do so, as in with-sidebar


def pieces(page: str, hints: dict[int, int | None], spared: frozenset[int] = frozenset()) -> Iterator[Piece]:
    """Read a page in one pass; tags left open end with the element around them.

    Elements are known by the place of their tag. Those where part of a name hints at an aside are
    put into ``hints`` with the one around them. The names of those in ``spared`` don't count.
    """
    opened: list[tuple[str, bool]] = []
    asides: list[int | None] = []  # the open ones: an element with a mere hint, or None
    sure = sure_around = 0  # those without hints
    around, part, part_depth = 0, None, None  # around: asides that the named part stands in
    at, end = 0, len(page)
    while at < end and (token := TOKEN.match(page, at)):
        at = token.end()
        if token["text"] is not None:
            yield Piece(None, token["text"], len(asides) > around, part, asides[-1] if len(asides) > around and sure == sure_around else None)
            continue
        if not token["name"]:
            continue
        name = token["name"].lower()
        if token["end"]:
            yield Piece(name, "", len(asides) > around, part)
            if any(n == name for n, _ in reversed(opened)):
                while True:
                    closed, aside = opened.pop()
                    if aside:
                        sure -= asides.pop() is None
                    if closed == name:
                        break
                if part_depth is not None and len(opened) <= part_depth:
                    part, part_depth, around, sure_around = None, None, 0, 0
            continue
        if name in RAW:
            closing = re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(page, at)
            at = closing.end() if closing else end
            yield Piece(name, "", True, part)
            continue
        if name in NAMED and part is None:
            around, sure_around, part, part_depth = len(asides), sure, not asides, len(opened)
        yield Piece(name, "", len(asides) > around, part)
        if name in VOID or token["rest"].endswith("/") and name in ("path", "use"):
            continue
        marks = " ".join(ATTRIBUTE.findall(token["rest"])) if token["rest"] else ""
        aside = name in ASIDE or (name in HEADERS and part is None)
        named = not aside and name not in ("html", "body", *NAMED) and token.start() not in spared and bool(marks) and bool(MARKED.search(marks))
        opened.append((name, aside or named))
        if aside or named:
            if named and not any(map(MARKED.fullmatch, NAME.findall(marks))):
                hints[token.start()] = asides[-1] if asides else None
                asides.append(token.start())
            else:
                asides.append(None)
                sure += 1


def read_page(page: str) -> list[Piece]:
    """All pieces; an article inside an aside counts as aside if another one is clear of them.

    If none is, the aside was probably left open, and does not swallow the article. Names such
    as with-sidebar or no-comments may also stand on an element around the article: where one
    holds four fifths of the words that are left, its name is passed over.
    """
    hints: dict[int, int | None] = {}
    read = list(pieces(page, hints))
    if hints:
        own, clear = Counter(), 0
        for p in read:
            if p.hint is not None:
                own[p.hint] += len(p.text.split())
            elif not p.tag and not p.aside:
                clear += len(p.text.split())
        total, inner = Counter(own), defaultdict(list)
        for place, outer in sorted(hints.items(), reverse=True):
            inner[outer].append(place)
            total[outer] += total[place]
        widest, spared = [(-total[place], place) for place in inner[None]], set()
        heapify(widest)
        while widest and -widest[0][0] > 4 * clear:
            _, place = heappop(widest)
            spared.add(place)
            clear += own[place]
            for below in inner[place]:
                heappush(widest, (-total[below], below))
        if spared:
            read = list(pieces(page, {}, frozenset(spared)))
    if {True, False} <= {p.part for p in read}:
        read = [p._replace(aside=True, part=None) if p.part is False else p for p in read]
    return read


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Score per tag, and per word under the empty name, from pages with a named main part.

    A tag costs more the more often it stands outside; a word earns more the more of
    all words stand inside. Tags never seen cost as much as the average one.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        read = read_page(page)
        if any(p.part is not None for p in read):
            for p in read:
                where = outside if p.part is None or p.aside or p.tag in NAMED else inside
                where[p.tag or ""] += 1 if p.tag else len(p.text.split())
    tags = {t for t in inside | outside if t}
    weights = {t: -max(0.25, math.log((outside[t] + 1) / (inside[t] + 1))) for t in tags}
    weights[""] = min(2.0, max(0.5, math.log((inside[""] + 1) / (outside[""] + 1))))
    weights["?"] = sum(weights[t] for t in tags) / len(tags) if tags else -1.0
    return weights


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """[start, end) of the contiguous stretch with the highest positive sum; the first and longest of equals."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or (total == best and start == found[0] and best > 0):
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article's text: references decoded, blocks joined by one space; empty if there is none."""
    read = read_page(page or "")
    word, other = weights[""], weights["?"]

    def score(p: Piece) -> float:
        if p.part is not None and (p.tag or p.aside):
            return 0.0
        return weights.get(p.tag, other) if p.tag else len(p.text.split()) * (-word if p.aside else word)

    first, stop = best_stretch([score(p) for p in read])
    shown = "".join([(" " if p.tag not in INLINE else "") if p.tag else html.unescape(p.text) for p in read[first:stop] if p.tag or not p.aside])
    return " ".join(shown.split())


def extracted(pages: DataFrame, sample_pages: int = 2000, seed: int = 7) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html; others are ignored).

    Weights are learned from at most about ``sample_pages`` pages with a named main
    part, chosen by a hash of their id and cut to 20,000 characters; every page is
    then read whole. Null and empty pages give an empty text; repeated rows are read
    each; an empty table gives an empty result.
    """
    named = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    total = named.count()
    share = min(1.0, sample_pages / total) if total else 0.0
    chosen = F.pmod(F.xxhash64("page_id", "url", F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = [r[0] for r in named.where(chosen).select(F.substring("html", 1, 20_000)).limit(2 * sample_pages).collect()]
    weights = learn_weights(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(t.as_py(), weights) for t in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(read, "page_id long, url string, text string")
