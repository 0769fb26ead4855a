"""Parse an HTML page into a sequence of leaf blocks: runs of visible text, each with its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-comments" or "category-legal" describe an element's state or topic, not its role in the page.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its class, id and role tokens (``names``) and text statistics for its subtree."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    hidden: bool = False
    chars: int = 0
    linked_chars: float = 0
    has_title: bool = False


class Block(NamedTuple):
    """Whitespace-normalised ``text``, its innermost block-level ``element``, and its link density (``linked``)."""

    text: str
    element: Element
    linked: float


class Page(NamedTuple):
    """A parsed page: all block-level ``elements``, parents before children, and the ``blocks`` in document order."""

    elements: list[Element]
    blocks: list[Block]

    def is_frame(self, element: Element) -> bool:
        """Return whether the element is a page wrapper.

        A wrapper's tag or name, such as a form or "sidebar-left", says nothing about its content.
        """
        return element.tag in ("html", "body") or (
            element.has_title and 2 * element.chars > self.elements[0].chars
        )


def read_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing open elements at the end of the input."""
    parser = _BlockParser()
    # Marked sections are the only construct that can make HTMLParser raise. Browsers treat them as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    for block in parser.page.blocks:
        block.element.chars += len(block.text)
        block.element.linked_chars += len(block.text) * block.linked
    for element in parser.page.elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.linked_chars += element.linked_chars
        element.parent.has_title |= element.has_title or element.tag == "h1"
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        self.page = Page([root], [])
        # Stack of open elements, each paired with the block-level element that its text belongs to.
        self._open = [(root, root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_suppressed = (
            self._open[-1][0].hidden and tag != "p" and tag not in _IMPLIED_END_TAGS
        )
        continues_block = is_suppressed or tag in _INLINE_TAGS or tag in _INVISIBLE_TAGS
        if not continues_block:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while not continues_block and (enclosing_tag := self._open[-1][1].tag) in (
            "p",
            "head",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(enclosing_tag)
        (parent, block_element), attributes = self._open[-1], dict(attrs)
        hidden = (
            parent.hidden
            or tag in _INVISIBLE_TAGS
            or (tag not in ("html", "body") and _is_hidden(attributes))
        )
        element = Element(tag, hidden=hidden)
        if not continues_block:
            element.names, element.parent = (
                _extract_name_tokens(attributes) if attributes else ()
            ), block_element
            self.page.elements.append(block_element := element)
        self._open.append((element, block_element))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1][1].tag in _HEADING_TAGS:
            tag = self._open[-1][1].tag
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._end_block()
        elif (
            tag in _INLINE_TAGS
            and self._open[-1][0].tag != tag
            and not self._open[-1][0].hidden
        ):
            # A misnested inline end tag must not close nested blocks, but </a> must still stop counting link text.
            self._open_tags[tag] -= 1
        else:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][0].hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        while len(self._open) > 1:
            element, block_element = self._open[-1]
            if element is block_element:
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] = max(0, self._open_tags[element.tag] - 1)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(text, self._open[-1][1], min(1.0, self._linked / len(text)))
                )
            self._pieces, self._linked = [], 0


def _extract_name_tokens(attributes: dict[str, str | None]) -> tuple[str, ...]:
    raw_names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return tuple(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", raw_names))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )
