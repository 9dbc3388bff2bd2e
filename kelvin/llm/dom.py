"""Web pages as trees of block elements.

The parser keeps what a browser would show: scripts, styles, comments and the
head are left out, and character references are decoded.  Inline elements such
as ``b`` or ``a`` are part of the text around them.  Unclosed and misplaced
tags are accepted: an end tag closes whatever is still open inside its element,
hidden elements included, and an open head ends where something follows that
cannot be in one.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

BLOCKS = frozenset((
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html iframe legend "
    "li main menu nav ol option p pre search section select summary table tbody td textarea "
    "tfoot th thead tr ul").split())
HIDDEN = frozenset("canvas head noscript object script style svg template title video".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that end an open paragraph or list item of the same kind when a new one starts.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAMING = ("class", "id", "role", "itemprop", "aria-label")


class Node:
    """A block element: tag, words of its naming attributes, place in the tree, text sizes."""

    __slots__ = ("tag", "words", "parent", "depth", "children", "chars", "linked", "texts")

    def __init__(self, tag: str, words: frozenset[str], parent: int, depth: int) -> None:
        self.tag, self.words, self.parent, self.depth = tag, words, parent, depth
        self.children: list[int] = []
        self.chars = self.linked = self.texts = 0


class Page(HTMLParser):
    """``nodes`` in page order, the first of which is the page; ``texts``: (node, text)."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", frozenset(), -1, 0)]
        self.texts: list[tuple[int, str]] = []
        self._stack = [0]
        self._run: list[str] = []
        self._links = self._linked = 0
        # Open hidden elements: tag, and how many blocks were open around it.
        self._hidden: list[tuple[str, int]] = []
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            node = self.nodes[self._stack[-1]]
            node.chars += len(text)
            node.linked += min(self._linked, len(text))
            node.texts += 1
            self.texts.append((self._stack[-1], text))
        self._run, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._hidden.clear()
        elif tag not in IN_HEAD:
            self._end_head()
        if tag in HIDDEN:
            self._hidden.append((tag, len(self._stack)))
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._run.append(" ")
        if tag not in BLOCKS:
            return
        self._flush()
        top = self.nodes[self._stack[-1]].tag
        if len(self._stack) > 1 and (top == "p" or top in SELF_CLOSING.get(tag, ())):
            self._stack.pop()
        named = " ".join(v for k, v in attrs if k in NAMING and v)
        words = frozenset(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named))
        parent = self._stack[-1]
        self.nodes[parent].children.append(len(self.nodes))
        self._stack.append(len(self.nodes))
        self.nodes.append(Node(tag, words, parent, self.nodes[parent].depth + 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._hidden) - 1, -1, -1):
            if self._hidden[at][0] == tag:
                del self._hidden[at:]
                break
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in BLOCKS:
            self._flush()
            for at in range(len(self._stack) - 1, 0, -1):
                if self.nodes[self._stack[at]].tag == tag:
                    del self._stack[at:]
                    self._hidden = [h for h in self._hidden if h[1] <= at]
                    break

    def _end_head(self) -> None:
        if self._hidden and self._hidden[-1][0] == "head":
            self._hidden.pop()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._hidden:
            self._run.append(data)
            if self._links:
                self._linked += len(data)
