"""The main text of web pages: boosted trees over the nodes of the page's tree.

Every block element gets the log odds that it belongs to the article, from its
own text, its subtree's density, the words in its attributes, its depth and its
siblings.  Elements are then decided together: the most probable choice in
which nothing below a dropped element is kept.

The trees are trained on a bounded sample of pages.  Their labels come from
pages that mark their parts (``article``, ``nav``, class names and the like).
Since one site's template would teach only that template, each sampled page is
also used in variants: with other element and class names, and with reader
comments, notices, forms, sidebars and headers whose text is taken from the
page itself.

A null page gives an empty text.  If no sampled page marks its parts, nothing
can be learned, and all visible text is kept.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.llm import boosting
from kelvin.llm.dom import Node, Page
from kelvin.session import ship_package

TAG_GROUPS = (
    {"article", "main"}, {"nav", "menu"}, {"header", "hgroup"}, {"footer", "address"},
    {"aside", "dialog"}, {"form", "fieldset", "button", "select", "option", "textarea", "legend"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre", "figcaption"},
    {"ul", "ol", "li", "dl", "dt", "dd"},
    {"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"},
    {"body", "html"}, {"div", "section", "center", "details", "summary", "figure"},
)
GROUP_OF = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group}
FURNITURE_TAGS = frozenset().union(*TAG_GROUPS[1:6])

# Words in class names, ids and roles of elements that hold the article.
ARTICLE_WORDS = frozenset("article articlebody blogpost content entry main post story".split())
# Words in class names, ids and roles of page furniture.
FURNITURE_WORDS = frozenset((
    "ad ads advert advertisement adverts alert author banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright discussion "
    "disqus footer form gdpr header login masthead menu menubar meta modal nav navbar navigation "
    "newsletter notice notification pager pagination popup privacy promo promotion recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe tags toolbar widget widgets").split())


def features(page: Page) -> np.ndarray:
    """One row of numbers per node."""
    nodes = page.nodes
    size = len(nodes)
    chars, linked = ([getattr(n, a) for n in nodes] for a in ("chars", "linked"))
    below = [1] * size
    paragraphs = [int(GROUP_OF.get(n.tag) == 7) for n in nodes]
    for i in range(size - 1, 0, -1):
        for total in (chars, linked, below, paragraphs):
            total[nodes[i].parent] += total[i]
    every = max(1, chars[0])
    out = np.zeros((size, len(TAG_GROUPS) + 17), np.float32)
    # What the elements above say, handed down: article tag, furniture tag, words of either.
    above = [(0, 0, 0, 0)] * size
    before = [0] * size
    for i, node in enumerate(nodes):
        group = GROUP_OF.get(node.tag)
        own = (group == 0, node.tag in FURNITURE_TAGS, not ARTICLE_WORDS.isdisjoint(node.words),
               not FURNITURE_WORDS.isdisjoint(node.words))
        at, read = before[i], node.chars
        for child in node.children:
            above[child] = tuple(int(a or b) for a, b in zip(above[i], own, strict=True))
            before[child] = at
            at += chars[child]
        family = nodes[node.parent].children if i else [0]
        if group is not None:
            out[i, group] = 1
        out[i, len(TAG_GROUPS):] = (
            *own[1:], *above[i], node.depth, read, chars[i], linked[i] / max(1, chars[i]),
            chars[i] / below[i], paragraphs[i], len(family), chars[i] / every,
            before[i] / every, (chars[node.parent] if i else every) / len(family))
    return out


def decide(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The most probable set of kept nodes in which every kept node's parent is kept."""
    keep = -np.logaddexp(0, -odds)
    drop = -np.logaddexp(0, odds)
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and keep[i] > drop[i]
    return kept


def labels(page: Page) -> np.ndarray:
    """Which nodes hold article text, on a page that marks its parts."""
    nodes = page.nodes
    out = np.zeros(len(nodes), bool)
    furniture = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes[1:], 1):
        # Nothing below page furniture is part of the article, whatever its name says.
        furniture[i] = (furniture[node.parent] or node.tag in FURNITURE_TAGS
                        or not FURNITURE_WORDS.isdisjoint(node.words))
        out[i] = not furniture[i] and (out[node.parent] or GROUP_OF.get(node.tag) == 0
                                       or not ARTICLE_WORDS.isdisjoint(node.words))
    for i in range(len(nodes) - 1, 0, -1):
        out[nodes[i].parent] |= out[i]
    return out


def variant(html: str, choose: random.Random) -> str:
    """The page in another template, with more furniture made of its own sentences."""
    sentences = re.findall(r"[^<>.]{20,300}\.", html) or ["Read more."]
    some = partial(choose.choice, sentences)

    def block(tag: str, name: str, inner: str) -> str:
        return f'<{tag} class="{name}">{inner}</{tag}>'

    def several(tag: str, most: int) -> str:
        return "".join(f"<{tag}>{some()}</{tag}>" for _ in range(choose.randint(1, most)))

    comments = block(choose.choice(("section", "div")), choose.choice(
        ("comments", "comment-list", "discussion", "replies")), "<h3>Comments</h3>" + "".join(
            block("div", "comment", several("p", 3)) for _ in range(choose.randint(1, 5))))
    notice = block("div", choose.choice(("cookie-notice", "consent", "alert banner", "gdpr")),
                   several("p", 2))
    sidebar = block(choose.choice(("aside", "div")), choose.choice(
        ("sidebar", "widget", "related")), "<h4>More</h4>" + several("p", 3)
        + f"<ul>{several('li', 6)}</ul>")
    form = block("form", choose.choice(("newsletter", "search", "login")),
                 several("p", 1) + "<button>Send</button>")
    top = block(choose.choice(("header", "div")), choose.choice(("header", "masthead")),
                several(choose.choice(("h2", "p")), 2))
    within = "".join(x for x in (comments, form, sidebar) if choose.random() < 0.3)
    after = "".join(x for x in (comments, sidebar, form, notice) if choose.random() < 0.4)
    before = "".join(x for x in (top, notice, sidebar) if choose.random() < 0.4)
    html = html.replace("<article", before + "<article", 1)
    html = html.replace("</article>", within + "</article>" + after, 1)
    renamed = {"article": ("main", "section class='post'", "div class='entry-content'",
                           "div id='content'", "div class='story'"),
               "nav": ("div class='menu'", "div class='navbar'"),
               "footer": ("div class='footer'", "div id='site-footer'")}
    for tag, names in renamed.items():
        if choose.random() < 0.6:
            name = choose.choice(names)
            html = re.sub(rf"<{tag}\b", f"<{name}", html)
            html = html.replace(f"</{tag}>", f"</{name.split()[0]}>")
    return html


def train(pages: DataFrame, html: str = "html", sample: int = 150,
          variants: int = 2) -> boosting.Trees:
    """Fit the trees to ``sample`` different pages, chosen by a hash of their content.

    Pages of more than 100,000 characters are not used for training.  Only the
    chosen pages come to the driver.
    """
    code = F.xxhash64(html)
    usable = pages.where(F.length(html).between(1, 100_000)).select(html)
    first = usable.select(code.alias("code")).distinct().orderBy("code").limit(sample)
    chosen = [row["code"] for row in first.collect()]
    rows = usable.where(code.isin(chosen)).distinct().orderBy(code, html).collect()
    choose = random.Random(7)
    read = [Page(x) for (text,) in rows
            for x in (text, *(variant(text, choose) for _ in range(variants)))]
    marked = [(features(p), labels(p)) for p in read]
    marked = [(x, y) for x, y in marked if y.any()]
    if not marked:
        return boosting.Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), 1.0)
    return boosting.fit(*(np.concatenate(part) for part in zip(*marked, strict=True)))


def main_texts(htmls: Iterable[str | None], trees: boosting.Trees) -> list[str]:
    """Kept texts of each page, joined by one space in page order."""
    pages = [Page(x or "") for x in htmls]
    if not pages:
        return []
    odds = trees.log_odds(np.concatenate([features(p) for p in pages]))
    out, first = [], 0
    for page in pages:
        kept = decide(page.nodes, odds[first:first + len(page.nodes)])
        first += len(page.nodes)
        out.append(" ".join(text for node, text in page.texts if kept[node]))
    return out


def extract(pages: DataFrame, trees: boosting.Trees, html: str = "html", text: str = "text",
            together: int = 100) -> DataFrame:
    """Add each page's main text as ``text``; a column of that name is replaced."""
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees)

    def read(column: pa.Array) -> pa.Array:
        return pa.array([text for first in range(0, len(column), together) for text in
                         main_texts(column[first:first + together].to_pylist(), shared.value)],
                        pa.string())

    keep = [F.col(c) for c in pages.columns if c != text]
    return pages.select(*keep, F.arrow_udf(read, T.StringType())(F.col(html)).alias(text))
