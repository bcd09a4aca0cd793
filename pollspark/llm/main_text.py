"""The main text of web pages: the best contiguous region of words and tags.

A page is a sequence of words, which score for or against the region by the
elements they stand in, and tags, which score against it. One linear scan
finds the region with the highest sum. How much elements and tags weigh is
learned from pages that mark their article.
"""

from __future__ import annotations

import html
import math
import re
import sys
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE = 400             # labelled pages that the weights are learned from
LABEL = "article"        # the element that marks the main text on those pages

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>"
                   r".*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)|"
                   r"<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
                   re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# Elements that run within a line of text, and those that have no content.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
             "sub sup time tt u var wbr img".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Elements and words in class, id or role names that stand for page furniture.
FURNITURE_TAGS = set("nav header footer aside form button select menu dialog head".split())
FURNITURE = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                "cookie cookies consent disqus footer header login masthead menu modal navbar navigation nav "
                "newsletter notice notices popup promo promoted promotion related respond search share sharing "
                "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that only say what kind of box a name stands for, as in "comment-list".
BOXES = set("area article articles bar block body box button buttons container content form frame grid group icons "
            "inner item items link links list main outer panel post posts section slot stories story text title "
            "unit wrap wrapper zone".split())
OUTGROWING = set("comment comments disqus respond".split())      # often longer than the main text
MAIN = ("article", "main")


@dataclass
class Weights:
    """Score of a word by the features of the elements around it (log-odds of
    standing in the main text), and the cost of a tag."""

    features: dict[str, float] = field(default_factory=dict)
    tag: float = 1.0


@dataclass
class Block:
    """Text between two block tags, the elements around it, and tags before."""

    text: str
    path: tuple
    tags: int


def features(tag: str, rest: str) -> tuple[str, ...]:
    names = " ".join(m.strip("\"'") for m in NAMES.findall(rest)).lower()
    return (tag, *(f".{n}" for n in re.findall("[a-z]+", names)))


def whole_names(rest: str) -> tuple[str, ...]:
    """Class, id and role names that stand for furniture as a whole, such as
    "comment-list", but not "entry-header"."""
    names = " ".join(m.strip("\"'") for m in NAMES.findall(rest)).lower().split()
    words = [set(re.findall("[a-z]+", n)) for n in names]
    return tuple(n for n, w in zip(names, words) if w & FURNITURE - {"header"} and not w - FURNITURE - BOXES)


def blocks(page: str) -> list[Block]:
    """The page's blocks in order. ``path`` holds (number, features, furniture
    names) of each open element; an end tag closes its element and all left open inside."""
    out, stack, text, tags, number, at = [], [], [], 0, 0, 0

    def flush():
        nonlocal tags
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            out.append(Block(found, tuple(stack), tags))
            tags = 0

    for m in TOKEN.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        tags += 1
        if m["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][1][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][1][0] not in INLINE:
                    break
        elif tag not in EMPTY:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):   # these close one left open
                inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][1][0] not in INLINE), -1)
                if inner >= 0 and stack[inner][1][0] == tag:
                    del stack[inner:]
            number += 1
            stack.append((number, features(tag, m["rest"]), whole_names(m["rest"])))
    text.append(page[at:])
    flush()
    return out


def find_furniture(found: list[Block]) -> tuple[set[int], set[int]]:
    """Numbers of the elements that are page furniture, and of wrappers: those
    that look like it but hold the main text, as <div class="has-sidebar"> or
    <form> around a whole page.

    Judged by the words in article and main elements, or else by all, without
    menus, comments and the like, which may outgrow the main text. While less
    than a quarter of these words stand outside furniture, the outermost
    element that holds most of them is a wrapper.
    """
    furniture, outgrowing, within = set(), set(), {None: False}     # within: whether in an article or main element
    for block in found:
        path = block.path
        new = next((i for i in range(len(path), 0, -1) if path[i - 1][0] in within), 0)
        outer = path[new - 1][0] if new else None
        for number, (tag, *names), whole in path[new:]:
            by_tag = tag in FURNITURE_TAGS and not (tag == "header" and within[outer])
            called = {n[1:] for n in names} & FURNITURE if tag not in ("html", "body", *MAIN) else set()
            if within[outer] and not whole:          # in an article only whole names count
                called = set()
            if by_tag or called:
                furniture.add(number)
            if by_tag and tag != "form" or called & OUTGROWING:
                outgrowing.add(number)
            within[number] = within[outer] or tag in MAIN
            outer = number
    sized = [(b.text.count(" ") + 1, [n for n, *_ in b.path], b.path != () and within[b.path[-1][0]]) for b in found]
    free = [x for x in sized if outgrowing.isdisjoint(x[1])]
    asked = [x for x in free if x[2]] or max(free, [x for x in sized if x[2]], key=lambda some: sum(x[0] for x in some))
    total, wrappers = sum(x[0] for x in asked), set()
    while True:
        held = Counter()
        for size, path, _ in asked:
            held[None if furniture.isdisjoint(path) else next(n for n in path if n in furniture)] += size
        if 4 * held.pop(None, 0) >= total or 2 * max(held.values(), default=0) <= total:
            return furniture, wrappers
        number = max(held, key=held.get)
        furniture.remove(number)
        wrappers.add(number)


def word_score(weights: Weights, block: Block, furniture: set[int], wrappers: set[int]) -> float:
    """Against the region in furniture; else by the elements' learned odds,
    without what only makes a wrapper look like furniture."""
    if any(number in furniture for number, *_ in block.path):
        return -1.0
    odds = sum(weights.features.get(f, 0.0) for number, names, _ in block.path for f in names
               if f != LABEL and not (number in wrappers and (f in FURNITURE_TAGS or f[1:] in FURNITURE)))
    return 1.0 if odds >= 0 else -1.0 / (1.0 + math.exp(odds))


def best_region(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous part with the highest sum; empty if none is
    positive. One pass; of equal sums the first."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def main_text(weights: Weights, page: str | None) -> str:
    """Text of the articles that hold the best region, or else of the smallest
    element around it, without furniture."""
    found = blocks(page or "")
    furniture, wrappers = find_furniture(found)
    scores = [word_score(weights, b, furniture, wrappers) for b in found]
    start, end = best_region([len(b.text.split()) * s - weights.tag * b.tags * (i > 0)
                              for i, (b, s) in enumerate(zip(found, scores))])
    if start == end:                                 # short pages: whatever isn't furniture
        start, end = 0, len(found)
        scope = ()
    else:
        heart = max(range(start, end), key=lambda i: scores[i] * len(found[i].text))
        marked = [e for e in found[heart].path if e[1][0] in MAIN]
        articles = {next((e for e in reversed(found[i].path) if e[1][0] == LABEL), None)
                    for i in range(start, end) if scores[i] > 0} - {None}
        shared = [e for e in found[start].path if e in found[heart].path and e in found[end - 1].path]
        around = [e for e in shared if e[1][0] not in INLINE and e[1][0] not in ("p", "li", "ul", "ol", "h1", "h2")]
        # Neighbouring articles that the region spans belong together.
        scope = articles if len(articles) > 1 else marked[-1:] or around[-1:]
    return " ".join(b.text for b in found if not any(e[0] in furniture for e in b.path)
                    and (not scope or any(e in b.path for e in scope)))


def learn_weights(pages: DataFrame, text: str = "html", key: str = "page_id", sample: int = SAMPLE) -> Weights:
    """Weights from at most ``sample`` pages that mark their article, chosen by
    a hash of their key. Without such pages, words count 1 and tags cost 1."""
    marked = pages.where(F.lower(F.col(text)).contains(f"<{LABEL}"))
    inside, outside, words, tags = Counter(), Counter(), [0, 0], [0, 0]
    chosen = [r[0] for r in marked.select(key).distinct().orderBy(F.xxhash64(F.col(key)), key).limit(sample).collect()]
    for row in marked.where(F.col(key).isin(chosen)).select(text).toLocalIterator():
        for block in blocks(row[0]):
            kept = any(f[0] == LABEL for _, f, _ in block.path)
            size = len(block.text.split())
            words[kept] += size
            tags[kept] += block.tags
            for name in {f for _, names, _ in block.path for f in names}:
                (inside if kept else outside)[name] += size
    if not words[0] or not words[1]:
        return Weights()
    odds = {f: math.log((inside[f] + 1) / (words[1] + 2)) - math.log((outside[f] + 1) / (words[0] + 2))
            for f in {*inside, *outside}}
    # Halfway, on a log scale, between words per tag in and out of articles.
    return Weights(odds, min(5.0, math.sqrt(words[0] / max(1, tags[0]) * words[1] / max(1, tags[1]))))


def extract_main_text(pages: DataFrame, weights: Weights, source: str = "html") -> DataFrame:
    """``pages`` with a string column ``main_text``.

    Holds the main content without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles, markup and reader comments; character
    references decoded, white space within a block and between blocks one
    space. A null, empty or wordless page gives an empty text; broken markup
    is read as far as it goes. A column named ``main_text`` is replaced.
    """
    columns = [c for c in pages.columns if c != "main_text"]

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [main_text(weights, p.as_py()) for p in part.column(source)]
                yield pa.record_batch([part.column(c) for c in columns] + [pa.array(texts, pa.string())],
                                      columns + ["main_text"])

    added = StructType.fromDDL("main_text string").fields
    return pages.select(*columns).mapInArrow(run, StructType([pages.schema[c] for c in columns] + added))
