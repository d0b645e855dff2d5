"""Parse HTML into a tree of block elements, keyed so that pages from the same site can be merged."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import xxhash

# HTML elements grouped by their role in the text flow. All other elements start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rb rp rt ruby s"
    " samp small span strike strong sub sup time tt u var".split()
)
IGNORED = frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)
NON_CONTENT = frozenset(
    "audio button canvas iframe map noscript object script select style svg template textarea title video".split()
)
BREAKS = frozenset(["body", "br", "hr"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout elements. Siblings with the same tag and name are distinguished by position.
LAYOUT = frozenset("div section table td tr".split())
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_STRIP_DIGITS = str.maketrans("", "", "0123456789")


@dataclass(eq=False)
class Element:
    """A block element. ``node`` is its key in the site's tree, and ``kind`` is the position-independent key."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    name: str = ""
    children: list[Element] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    node: int = 0
    kind: int = 0


class Page(HTMLParser):
    """A parsed page, with ``elements`` in pre-order and ``blocks`` as (element, text) pairs in document order."""

    def __init__(self, html: str, host: str):
        super().__init__()
        root = Element("body", {}, None, node=_hash(host))
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._unseen_from = None
        self._in_link = False
        self._parts = []
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()
        self._assign_keys()

    def outline(self) -> list[tuple[int, int, int]]:
        """Return ``(node, feature, chars)`` for each node's style (chars = 0) and each distinct text directly in it."""
        styles = {
            element.node: _style_hash(element) for element in reversed(self.elements)
        }
        texts = {
            (element.node, _hash(text), len(text)) for element, text in self.blocks
        }
        return [*((node, style, 0) for node, style in styles.items()), *texts]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IGNORED:
            return
        if tag in BREAKS:
            return self._end_block()
        attributes = dict(attrs)
        is_hidden = (
            tag in NON_CONTENT
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if tag in INLINE and not is_hidden:
            self._in_link |= tag == "a" and "href" in attributes
            return
        if tag not in INLINE and tag not in NON_CONTENT:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()

        element = Element(tag, attributes, self._open[-1])
        if self._unseen_from is None and is_hidden:
            self._unseen_from = element
        if self._unseen_from is None:
            if names := (attributes.get("class") or attributes.get("id") or "").split():
                element.name = names[0].translate(_STRIP_DIGITS)
            element.parent.children.append(element)
            self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in INLINE and tag not in NON_CONTENT and tag not in IGNORED:
            self._end_block()
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._pop()
        elif self._open_tags.get(tag):
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unseen_from is None:
            self._parts.append(data)
            if self._in_link:
                self._open[-1].link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse marked sections as comments, as browsers do. The base class fails on unknown section types."""
        return self.parse_bogus_comment(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused here and costs an extra pass over the page."""
        return j

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._unseen_from:
            self._unseen_from = None
        elif element.link_chars:
            self._in_link = False
        return element

    def _end_block(self) -> None:
        if self._parts and self._unseen_from is None:
            if text := " ".join("".join(self._parts).split()):
                self._open[-1].chars += len(text)
                self.blocks.append((self._open[-1], text))
            self._parts = []

    def _assign_keys(self) -> None:
        for parent in self.elements:
            children_by_selector = {}
            for child in parent.children:
                children_by_selector.setdefault(f"{child.tag}.{child.name}", []).append(
                    child
                )
            for selector, children in children_by_selector.items():
                node = _hash(selector, parent.node)
                kind = _hash(selector, parent.kind)
                use_position = len(children) > 1 and children[0].tag in LAYOUT
                for position, child in enumerate(children):
                    child.node, child.kind = (
                        _hash(f"{position}/{len(children)}", node)
                        if use_position
                        else node
                    ), kind


def _style_hash(element: Element) -> int:
    """Hash the sequence of an element's child selectors, collapsing consecutive duplicates."""
    if not element.children:
        return 0
    return _hash(
        " ".join(
            selector
            for selector, _ in groupby(
                f"{child.tag}.{child.name}" for child in element.children
            )
        )
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
