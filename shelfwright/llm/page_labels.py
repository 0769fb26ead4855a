"""Training labels for the block labeller, derived from unannotated pages.

Pages whose markup identifies the article are labelled from that markup. Their text is then rendered in many synthetic
layouts, with and without semantic tags and descriptive class names, and with extra boilerplate around and inside the
article. These labels are known by construction, so the model learns to recognise article blocks from their position
and neighbouring blocks when the markup gives no signal.
"""

import random
import re
import string
from collections.abc import Sequence
from html import escape
from typing import Any

from shelfwright.llm.html_blocks import Element, Page, read_page

# Maps each kind of boilerplate to its semantic HTML tag, if any, and the names commonly given to such elements.
_BOILERPLATE = {
    "menu": (
        "nav",
        "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar topbar",
    ),
    "header": ("header", "banner brand header logo masthead"),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies disclaimer gdpr modal notice overlay popup",
    ),
    "advert": ("aside", "ad ads advert advertisement promo sponsor sponsored"),
    "form": ("form", "form login newsletter search signup subscribe"),
    "sharing": ("menu", "share sharing social tags"),
    "comments": ("", "comment comments discussion replies reply responses thread"),
}
_BOILERPLATE_TAGS = frozenset(tag for tag, _ in _BOILERPLATE.values() if tag)
BOILERPLATE_NAMES = frozenset(
    name for _, names in _BOILERPLATE.values() for name in names.split()
)
ARTICLE_NAMES = ("article", "body", "content", "entry", "main", "post", "story", "text")
_NEUTRAL_NAMES = (
    "block",
    "box",
    "col",
    "container",
    "inner",
    "item",
    "page",
    "row",
    "site",
    "wrap",
    "wrapper",
)
_POSITION_NAMES = (
    "area",
    "bar",
    "left",
    "links",
    "list",
    "panel",
    "right",
    "section",
    "slot",
    "sub",
    "top",
    "user",
)
_KNOWN_NAME_PATTERN = "|".join(
    [*sorted(BOILERPLATE_NAMES), *ARTICLE_NAMES, *_NEUTRAL_NAMES, *_POSITION_NAMES]
)
_COMPOUND_NAME_PATTERN = re.compile(f"({_KNOWN_NAME_PATTERN})({_KNOWN_NAME_PATTERN})")

# A private-use character that marks article blocks in a generated page. It is stripped after parsing.
_MARK = ""


def tokenize_element_names(element: Element) -> list[str]:
    """Tokenize an element's names, splitting compounds of two known words: "commentlist", but not "commentary"."""
    tokens: list[str] = []
    for name in element.names:
        compound = name not in BOILERPLATE_NAMES and _COMPOUND_NAME_PATTERN.fullmatch(
            name
        )
        tokens += compound.groups() if compound else [name]
    return tokens


def infer_labels_from_markup(page: Page) -> list[bool] | None:
    """Flag the non-boilerplate blocks inside ``article``, falling back to ``main``. Return None if there are none."""
    for container in ("article", "main"):
        in_container, in_boilerplate = {None: False}, {None: False}
        for element in page.elements:
            in_container[element] = (
                in_container[element.parent] or element.tag == container
            )
            names = tokenize_element_names(element)
            is_article_header = in_container[element] and "header" in (
                element.tag,
                *names,
            )
            is_boilerplate = (
                element.tag in _BOILERPLATE_TAGS
                or not BOILERPLATE_NAMES.isdisjoint(names)
            )
            in_boilerplate[element] = in_boilerplate[element.parent] or (
                is_boilerplate and not (is_article_header or page.is_frame(element))
            )
        labels = [
            in_container[block.element] and not in_boilerplate[block.element]
            for block in page.blocks
        ]
        if any(labels):
            return labels
    return None


class SyntheticPage:
    """A randomly generated page around an article's ``paragraphs``, with boilerplate text sampled from ``phrases``."""

    def __init__(
        self, rng: random.Random, paragraphs: Sequence[str], phrases: Sequence[str]
    ):
        self._chance = rng
        self._paragraphs = paragraphs
        self._phrases = phrases
        # This page's probabilities of using a semantic tag and a descriptive class name, respectively.
        self._semantic, self._telling = rng.choice(
            [(1, 1), (1, 0.3), (0.5, 0.8), (0, 1), (0, 0.5), (0, 0)]
        )

    def labelled(self) -> tuple[Page, list[bool]]:
        """Generate the page and labels marking its article blocks. A few pages contain only boilerplate."""
        top = self._some(notice=0.3, header=0.6, menu=0.8, advert=0.3)
        main_column = self._some(menu=0.2, advert=0.15) + self._article() * self._often(
            0.93
        )
        main_column += self._some(
            sharing=0.25, form=0.15, sidebar=0.2, advert=0.15
        ) + self._some(comments=0.45)
        middle = (
            self._some(sidebar=0.2)
            + self._wrapped(main_column, "main")
            + self._some(sidebar=0.4, advert=0.15)
        )
        bottom = self._some(form=0.1, footer=0.85) + self._some(notice=0.2)
        body = (
            self._article()
            if self._often(0.08)
            else self._wrapped(top + self._wrapped(middle) + bottom)
        )
        page = read_page(
            f"<html><body>{body}</body></html>" if self._often(0.9) else body
        )
        labels = [_MARK in block.text for block in page.blocks]
        page.blocks[:] = [
            block._replace(text=block.text.replace(_MARK, "")) for block in page.blocks
        ]
        return page, labels

    def _article(self) -> str:
        title = self._tag(
            self._pick("h1", "h1", "h1", "h2"), _MARK + self._words(2, 12)
        ) * self._often(0.85)
        tag = (
            self._pick("article", "article", "article", "main")
            if self._often(self._semantic)
            else ""
        )
        parts = [
            (
                self._tag("header", title)
                if tag == "article" and self._often(0.2)
                else title
            )
        ]
        paragraph_tag = self._pick("p", "p", "p", "p", "div", "br")
        has_rich_content = self._often(0.5)
        paragraphs = (
            [self._words(1, 8)] if self._often(0.08) else map(escape, self._paragraphs)
        )
        link_probability = self._pick(0, 0.15, 0.4)
        for paragraph in paragraphs:
            text = _MARK + (
                self._partly_linked(paragraph)
                if self._often(link_probability)
                else paragraph
            )
            parts.append(
                f"{text}<br>"
                if paragraph_tag == "br"
                else self._tag(paragraph_tag, text)
            )
            if has_rich_content and self._often(0.3):
                parts.append(self._feature())
            if has_rich_content and self._often(0.12):
                parts.append(
                    self._furniture(
                        self._pick(
                            "advert", "advert", "sharing", "sidebar", "form", "notice"
                        )
                    )
                )
        if self._often(0.4):
            parts[1:] = [
                self._box(
                    "section" * self._often(0.3), ARTICLE_NAMES, "".join(parts[1:])
                )
            ]
        return self._box(
            tag,
            ARTICLE_NAMES,
            "".join(parts) + self._some(sharing=0.1, footer=0.08, comments=0.08),
        )

    def _partly_linked(self, paragraph: str) -> str:
        words = paragraph.split()
        length = min(len(words), self._chance.randint(1, self._pick(4, 80)))
        start = self._chance.randint(0, len(words) - length)
        return " ".join(
            [
                *words[:start],
                "<a>",
                *words[start : start + length],
                "</a>",
                *words[start + length :],
            ]
        )

    def _feature(self) -> str:
        """Generate a subheading, quotation, code block, caption, list or table that is part of the article."""
        outer_tag, inner_tag = self._pick(
            *[("", tag) for tag in ("h2", "h2", "h3", "h4", "blockquote", "pre")],
            *[
                ("blockquote", "p"),
                ("figure", "figcaption"),
                ("ul", "li"),
                ("ul", "li"),
                ("ol", "li"),
                ("dl", "dd"),
            ],
            *[("tr", "td"), ("tr", "th")],
        )
        max_words = self._pick(2, 8, 25)
        items = "".join(
            self._tag(inner_tag, _MARK + self._words(1, max_words))
            for _ in self._times(1, 5 if outer_tag else 1)
        )
        return self._tag("table" * (outer_tag == "tr"), self._tag(outer_tag, items))

    def _furniture(self, kind: str) -> str:
        heading = self._tag(
            self._pick("h2", "h3", "h4", "div"), self._words(1, 4)
        ) * self._often(0.5)
        text = self._tag(
            self._pick("p", "div", ""), self._words(2, self._pick(12, 25, 60))
        )
        match kind:
            case "menu" | "sharing":
                content = self._links(2)
            case "header":
                content = self._tag(
                    self._pick("h1", "div"), self._pick(self._link, self._words)(1, 3)
                )
                content += self._tag("p", self._words(2, 10)) * self._often(
                    0.4
                ) + self._links(2) * self._often(0.6)
            case "sidebar":
                content = heading + self._pick(
                    self._links(10), self._links(10), text + self._links(6), text
                )
            case "footer":
                content = self._links(2) * self._often(0.4) + self._pick(
                    text, f"<p>&copy; {self._words(2, 20)}</p>"
                )
            case "form":
                content = (
                    heading
                    + text * self._often(0.5)
                    + self._tag("label", self._words(1, 6))
                    + "<input>"
                )
            case "comments":
                content = heading + self._comments()
            case _:
                content = self._pick(
                    text, text, f"{text} {self._link(1, 3)}", self._link(3, 12)
                )
        tag, class_names = _BOILERPLATE[kind]
        use_semantic_tag = self._often(
            self._semantic * (0.3 if kind in ("advert", "notice", "sharing") else 1)
        )
        return self._box(
            (tag or "section") * use_semantic_tag, class_names.split(), content
        )

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article" if self._semantic else "div")
        opening_tag = self._opening(tag, ["comment"])
        make_author = self._pick(self._link, self._words)
        author_tag = self._pick("div", "p", "h4", "")
        text_tag = self._pick("p", "div")
        return "".join(
            f"{opening_tag}{self._tag(author_tag, make_author(1, 4)) * bool(author_tag)}{self._tag(text_tag, self._words(4, 70))}</{tag}>"
            for _ in self._times(1, 6)
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in self._times(2, 7)]
        item_tag = self._pick("li", "li", "div", "")
        return self._tag(
            "ul" if item_tag == "li" else "div",
            " ".join(self._tag(item_tag, link) for link in links),
        )

    def _some(self, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._often(probability)
        ]
        if self._often(0.3):
            self._chance.shuffle(kinds)
        return "".join(map(self._furniture, kinds))

    def _wrapped(self, content: str, semantic_tag: str = "") -> str:
        if self._often(0.5):
            return content
        if self._often(0.1):
            return f"<table><tr><td>{content}</td></tr></table>"
        return self._box(
            semantic_tag * self._often(self._semantic),
            [*_NEUTRAL_NAMES, "main", "content"],
            content,
        )

    def _box(self, tag: str, class_names: Sequence[str], content: str) -> str:
        omit_class = tag not in ("", "section") and self._often(0.6)
        return (
            self._tag(tag, content)
            if omit_class
            else f"{self._opening(tag or 'div', class_names)}{content}</{tag or 'div'}>"
        )

    def _opening(self, tag: str, class_names: Sequence[str]) -> str:
        random_name = "".join(
            self._chance.choices(string.ascii_lowercase, k=self._chance.randint(1, 5))
        )
        class_name = (
            self._pick(*class_names)
            if self._often(self._telling)
            else self._pick("", random_name)
        )
        return f'<{tag} class="{class_name} {self._pick("", "", random_name, self._pick(*_NEUTRAL_NAMES))}">'

    def _link(self, min_words: int, max_words: int) -> str:
        return self._tag("a", self._words(min_words, max_words))

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._chance.choice(self._phrases).split()
        num_words = self._chance.randint(min_words, max_words)
        return escape(" ".join(self._pick(words[:num_words], words[-num_words:])))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._chance.randint(min_count, max_count))

    def _often(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _pick(self, *options: Any) -> Any:
        return self._chance.choice(options)

    @staticmethod
    def _tag(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>" if tag else content


def generate_filler_paragraphs(rng: random.Random, count: int) -> list[str]:
    """Generate paragraphs of random words, as a fallback when no page provides article text."""

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    return [
        " ".join(random_word() for _ in range(rng.randint(2, 90))).capitalize() + "."
        for _ in range(count)
    ]
