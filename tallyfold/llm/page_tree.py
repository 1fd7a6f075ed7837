"""A lenient HTML parser that builds a tree of containers and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

from tallyfold.llm import markup

# Inline elements occur within a text block. Void elements never have content.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object select svg template video".split()
)

# Elements with optional end tags: tag -> (open tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Container:
    """An element that contains text blocks. ``parent`` is the index of its parent container."""

    tag: str
    attributes: dict[str, str]
    parent: int = 0
    in_article: bool = False
    in_main: bool = False


@dataclass(slots=True)
class Block:
    """A run of text in the container at index ``owner``, with ``linked`` characters of link text."""

    text: str
    owner: int
    linked: int
    links: int


@dataclass
class Page:
    """A page's containers and text blocks in document order. The first container is the root."""

    containers: list[Container] = field(default_factory=lambda: [Container("", {})])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str | None, should_skip: Callable[[Container], bool]) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and inferring missing ones.

    Skips hidden elements, and inline elements for which ``should_skip`` returns true.
    """
    parser = _PageParser(should_skip)
    for tag, is_end, raw_attrs, text in markup.tokens(html or ""):
        if tag and not is_end:
            parser.start(tag, markup.attributes(raw_attrs) if raw_attrs else {})
        if is_end or tag in _SKIPPED_TAGS and raw_attrs.endswith("/"):
            parser.end(tag)
        if text:
            parser.read(text)
    parser.close_from(0)
    return parser.page


class _PageParser:
    def __init__(self, should_skip: Callable[[Container], bool]) -> None:
        self.page = Page()
        self._is_unwanted = should_skip
        self._open = [0]
        self._depths_of: defaultdict[str, list[int]] = defaultdict(list, {"": [0]})
        self._unread_from: int | None = None
        self._in_link = False
        self._pieces: list[str] = []
        self._linked = self._links = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        """Handle a start tag."""
        element = Container(tag, attributes)
        skip = tag in _SKIPPED_TAGS
        if attributes and not skip:
            skip = (
                _is_hidden(attributes)
                or tag in _INLINE_TAGS
                and self._is_unwanted(element)
            )
        if tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag not in _INLINE_TAGS:
                self._end_block()
            return
        if tag in _INLINE_TAGS and not skip and self._unread_from is None:
            return
        if not skip and self._unread_from is None:
            self._end_block()
        if tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
            self._supply_end_tags(tag)
        if skip and self._unread_from is None:
            self._unread_from = len(self._open)
        element.parent, element.in_article = self._open[-1], bool(
            self._depths_of["article"]
        )
        element.in_main = bool(self._depths_of["main"])
        self._depths_of[tag].append(len(self._open))
        self.page.containers.append(element)
        self._open.append(len(self.page.containers) - 1)

    def end(self, tag: str) -> None:
        """Handle an end tag."""
        self._in_link &= tag != "a"
        if self._depths_of[tag]:
            self.close_from(self._depths_of[tag][-1])
        elif tag in ("p", "br"):
            self._end_block()

    def read(self, text: str) -> None:
        """Handle the text between two tags."""
        if self._unread_from is None:
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def close_from(self, depth: int) -> None:
        """Close all open elements at ``depth`` or deeper."""
        while len(self._open) > depth:
            self._end_block()
            container = self.page.containers[self._open.pop()]
            self._depths_of[container.tag].pop()
            self._in_link &= container.tag not in ("li", "nav", "ul")
            if self._unread_from == len(self._open):
                self._unread_from = None

    def _supply_end_tags(self, tag: str) -> None:
        if self.page.containers[self._open[-1]].tag == "p":
            self.close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max((self._depths_of[name] or [0])[-1] for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self.close_from(close_depth)

    def _end_block(self) -> None:
        if self._unread_from is not None or not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            link_chars = min(self._linked, len(text))
            self.page.blocks.append(
                Block(text, self._open[-1], link_chars, self._links)
            )
        self._pieces, self._linked, self._links = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
