"""The main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks: runs of text with no block element inside.
Features of a block are the tags and class words of its ancestors and a few
traits of its text.  The field also learns how labels follow each other, and
Viterbi's algorithm picks the best labelling of the whole page.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page and no markup either: they end at the
#: first closing tag.
RAW = set("script style noscript iframe textarea title".split())
#: Elements whose content is never text of the page, but markup that can hold more of them.
NESTED = set("template svg select object canvas".split())
#: Elements that don't break a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
             "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that divide a page into regions.
REGIONS = set("article main aside nav header footer form section div ul ol".split())
HEADINGS = {f"<h{k}>" for k in range(1, 7)}
VOID = set("area base col embed hr img input link meta param source track".split())
#: Elements that end when the next of their kind begins.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th",
                  "th": "td th", "option": "option"}
ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^'\">])*+"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>|<[!?/][^>]*>", re.S)
#: Tags that hidden elements without a closing tag end at; <a> and <font> also exist in drawings.
CONTENT = re.compile("</?(?:" + "|".join(sorted(
    REGIONS | INLINE - {"a", "font"} | set("html head body p h1 h2 h3 h4 h5 h6 dl dt dd li table "
                                           "blockquote pre figure address hr img".split())))
    + r")(?=[\s/>])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")


def tokens(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Begin, end, whether it closes, name and attributes of each tag in order.

    Comments and hidden elements count as one tag without a name.  A hidden
    element that is never closed ends before the next content element; only
    scripts and styles go on to the end of the page, since all of it is code.
    """
    closed: dict[str, dict[int, int]] = {}
    never: set[str] = set()

    def pairs(name: str) -> dict[int, int]:
        """Where the elements of this name end, by the end of their opening tags."""
        found, opened = {}, []
        for tag in re.finditer(rf"<(/?){name}(?=[\s/>]){ATTRIBUTES}>", page, re.I):
            if not tag[1] and not (name == "svg" and tag[0].endswith("/>")):
                opened.append(tag.end())
            elif tag[1] and opened:
                found[opened.pop()] = tag.end()
        return found

    def hidden_end(name: str, at: int) -> int:
        if name in NESTED:
            if name not in closed:
                closed[name] = pairs(name)
            if at in closed[name]:
                return closed[name][at]
        elif name not in never:
            if end := re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at):
                return end.end()
            never.add(name)
        following = None if name in ("script", "style") else CONTENT.search(page, at)
        return following.start() if following else len(page)

    at = 0
    while match := TOKEN.search(page, at):
        at, name = match.end(), (match[2] or "").lower()
        if not match[1] and (name in RAW or name in NESTED):
            if name != "svg" or not match[3].endswith("/"):
                at = hidden_end(name, at)
            name = ""
        yield match.start(), at, bool(match[1]), name, match[3] or ""


def blocks(page: str) -> Iterator[tuple[str, tuple[str, ...], float]]:
    """(text, features of the ancestors, share of linked text) of each leaf block in order.

    A heading belongs to what it leads to, so it also has the region of the next block.
    """
    found = list(_leaves(page))
    for (text, path, linked), (_, following, _) in zip(found, [*found[1:], ("", (), 0.0)]):
        if not HEADINGS.isdisjoint(path):
            path += tuple(f"before {f}" for f in following if f.startswith("in "))
        yield text, path, linked


def _leaves(page: str) -> Iterator[tuple[str, tuple[str, ...], float]]:
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            nearest = next((own for name, own in reversed(stack) if name in REGIONS), ())
            path = [f for _, own in stack for f in own] + [f"in {f}" for f in nearest]
            yield text, tuple(path), linked / max(len(text), 1)

    for begin, end, closes, name, attributes in [*tokens(page), (len(page), len(page), False, "", "")]:
        piece = page[at:begin]
        parts.append(piece)
        linked += len(piece) * in_link
        at = end
        if not name or name in INLINE:
            in_link = not closes if name == "a" else in_link
            parts.append(" " * (name == "br"))
            continue
        yield from block()
        parts, linked = [], 0
        if closes:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            stack = stack if place is None else stack[:place]
            continue
        if name in VOID or name == "head":  # a head ends by itself where content begins
            continue
        if stack and stack[-1][0] in CLOSED_BY_NEXT.get(name, "").split():
            stack.pop()
        words = [w.lower() for names in NAMES.findall(attributes) for w in WORD.findall("".join(names))]
        stack.append((name, (f"<{name}>", *(f".{w}" for w in words))))
    yield from block()


def traits(text: str, linked: float) -> list[str]:
    """Features of a block's own text."""
    found = [f"links {round(linked * 3)}"]
    if text[-1] in ".!?:\"'”»…":
        found.append("sentence end")
    if "©" in text or "|" in text:
        found.append("sign")
    return found


class Field:
    """Weights of a field with two labels: 0 for the rest of the page, 1 for main text."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.follow = np.zeros((2, 2))
        self.seen: dict[tuple[str, ...], float] = {}

    def label(self, page: list[tuple[str, tuple[str, ...], float]]) -> list[int]:
        """The best labelling of a page's blocks (Viterbi)."""
        stay, enter, leave, inside = (self.follow[0, 0], self.follow[0, 1], self.follow[1, 0],
                                      self.follow[1, 1])
        rest = main = 0.0
        back = []
        for i, (text, path, linked) in enumerate(page):
            if path not in self.seen:
                self.seen[path] = sum(self.weights.get(f, 0.0) for f in {*path, "block"})
            score = self.seen[path] + sum(self.weights.get(f, 0.0) for f in traits(text, linked))
            if i:
                back.append((int(main + leave > rest + stay), int(main + inside > rest + enter)))
                rest, main = max(rest + stay, main + leave), max(rest + enter, main + inside)
            main += score
        labels = [int(main > rest)]
        for pointers in reversed(back):
            labels.append(pointers[labels[-1]])
        return labels[::-1] if page else []

    def main_text(self, page: str) -> str:
        """The blocks of the main text, one on each line."""
        found = list(blocks(page))
        return "\n".join(b[0] for b, main in zip(found, self.label(found)) if main)


def fit(pages: Iterable[tuple[str, str]], steps: int = 150) -> Field:
    """Fit a field on (html, main text) pairs by gradient ascent on the log-likelihood."""
    sequences = []
    for page, main in pages:
        lines = set(main.split("\n"))
        if found := list(blocks(page)):
            sequences.append([({*path, "block", *traits(text, linked)}, text in lines)
                              for text, path, linked in found])
    names = sorted({f for s in sequences for features, _ in s for f in features})
    number = {f: i for i, f in enumerate(names)}
    n, longest = len(sequences), max(map(len, sequences))
    x = np.zeros((longest, n, len(names)), dtype=np.float32)
    y, real = np.zeros((longest, n), dtype=int), np.zeros((longest, n), dtype=bool)
    for j, sequence in enumerate(sequences):
        for i, (features, main) in enumerate(sequence):
            x[i, j, [number[f] for f in features]] = 1
            y[i, j], real[i, j] = main, True
    weights, follow = np.zeros(len(names)), np.zeros((2, 2))
    pairs = real[1:]
    seen = np.array([[((y[:-1] == a) & (y[1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    speed = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6)]
    for _ in range(steps):
        score = np.stack([np.zeros(real.shape), x @ weights], axis=-1)
        ahead, behind = score.copy(), np.zeros_like(score)
        for i in range(1, longest):
            step = np.logaddexp.reduce(ahead[i - 1][:, :, None] + follow, axis=1) + score[i]
            ahead[i] = np.where(real[i][:, None], step, ahead[i - 1])
        for i in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce((behind[i + 1] + score[i + 1])[:, None, :] + follow, axis=2)
            behind[i] = np.where(real[i + 1][:, None], step, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total) * real
        both = np.exp(ahead[:-1, :, :, None] + follow + (score + behind)[1:, :, None, :]
                      - total[:, None, None]) * pairs[:, :, None, None]
        slopes = [np.einsum("ijk,ij->k", x, (y - chance) * real) / n - 0.002 * weights,
                  (seen - both.sum((0, 1))) / n - 0.002 * follow]
        for value, slope, size in zip((weights, follow), slopes, speed):
            size += slope ** 2
            value += 0.5 * slope / np.sqrt(size)
    field = Field()
    field.weights, field.follow = dict(zip(names, weights.tolist())), follow
    return field


#: Regions of the training pages: opening tags, as websites commonly write them.  The text may
#: also stand in a plain element, or in none at all.
MAIN = ("article", "main", 'div class="content"', 'div class="post-body"', 'div id="story"',
        'div class="entry content"', 'section class="article-text"', 'div role="main"',
        'article class="post hentry"', 'div class="story-body"', "div", "section", "", "")
REST = {
    "menu": ("nav", 'div class="menu"', 'ul class="navigation"', 'div id="navbar"', 'div class="breadcrumb"'),
    "header": ("header", 'div class="header"', 'div id="masthead"', 'div class="site-header top"'),
    "advert": ('div class="ad"', 'div class="advert"', 'aside class="sponsored"', 'div class="ads banner"',
               'div class="promo"', 'div id="advertisement"'),
    "notice": ('div class="cookie-notice"', 'div class="notice"', 'div id="consent"', 'div role="alert"',
               'div class="cookie banner"', 'div class="popup"'),
    "sidebar": ("aside", 'div class="sidebar"', 'div id="related"', 'div class="widget"'),
    "form": ("form", 'form class="newsletter"', 'div class="subscribe"', 'form id="search"'),
    "comments": ('section class="comments"', 'div id="comments"', 'div class="comment-list"',
                 'ol class="comment"', 'div class="reader-comments"', 'section id="disqus_thread"',
                 'div id="respond"', 'div class="responses"', 'section class="replies"',
                 'div class="discussion"'),
    "footer": ("footer", 'div class="footer"', 'div id="site-footer"', 'div class="copyright"'),
}


def example_pages(count: int = 500, seed: int = 1) -> Iterator[tuple[str, str]]:
    """Invented labelled pages: regions in common order and markup, with made-up words."""
    pick = random.Random(seed)

    def text(most: int) -> str:
        words = ["".join(pick.choices("abdeginorstu", k=pick.randint(2, 9)))
                 for _ in range(pick.randint(1, most))]
        return " ".join(words).capitalize() + pick.choice([".", ".", "", "!"])

    def region(tag: str, inner: str) -> str:
        return f"<{tag}>{inner}</{tag.split()[0]}>" if tag else inner

    def rest(kind: str) -> str:
        linked = "".join(f"<li><a href='#'>{text(2)}</a></li>" for _ in range(pick.randint(1, 7)))
        prose = pick.choice(["{}", "<p>{}</p>", "<h3>{}</h3><p>{}</p>", "<p>{}</p><p>{}</p>"])
        prose = re.sub(r"\{\}", lambda _: text(30), prose)
        if kind == "menu" or kind == "sidebar" and pick.random() < 0.5:
            prose = f"<ul>{linked}</ul>"
        if kind == "footer":
            prose = "&copy; " * (pick.random() < 0.6) + prose
        title = f"<h{pick.randint(2, 4)}>{text(6)}" * (kind in ("comments", "sidebar") and pick.random() < 0.3)
        return (title and title + f"</{title[1:3]}>") + region(pick.choice(REST[kind]), prose)

    for _ in range(count):
        lines, inner = [], []
        for tag in ["h1"] * (pick.random() < 0.8) + pick.choices(
                ["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"], k=pick.randint(1, 12)):
            lines.append(text(pick.choice([3, 60])))
            inner.append(f"<{tag}>{lines[-1]}" + f"</{tag}>" * (tag != "p" or pick.random() < 0.9))
            if pick.random() < 0.1:
                inner.append(rest(pick.choice(["advert", "form", "sidebar"])))
        before = [k for k in ("notice", "header", "menu", "advert", "sidebar") if pick.random() < 0.5]
        after = [k for k in ("advert", "sidebar", "form", "comments", "notice", "footer") if pick.random() < 0.5]
        page = "".join(map(rest, before)) + region(pick.choice(MAIN), "".join(inner)) \
            + "".join(map(rest, after))
        for wrapper in pick.choices(["", "div", 'div class="page"', 'div id="wrapper"'], k=2):
            page = region(wrapper, page) if wrapper else page
        yield f"<html><body>{page}</body></html>", "\n".join(lines)


def extract(pages: DataFrame, field: Field) -> DataFrame:
    """Add ``text``, the main text, to rows with ``html``, in place of a column of that name.

    Character references are decoded and white space inside a block is one
    blank.  A NULL or empty page, or one without main text, gives ''.
    """
    pages = pages.drop("text")
    shared = pages.sparkSession.sparkContext.broadcast(field)  # as large as the training pages' names
    names = pages.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.main_text(p or "") for p in batch.column(names.index("html")).to_pylist()]
            shared.value.seen.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             [*names, "text"])
    added = pages.sparkSession.createDataFrame([], "text string").schema
    return pages.mapInArrow(run, type(pages.schema)([*pages.schema, *added]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, fit(example_pages())).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
