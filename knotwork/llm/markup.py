"""Tokenize HTML pages for template detection.

A token is a block element's start tag, its end tag, or the text of one block. Its key includes
the DOM path from the root, so the same tag or text under a different path is a different token.
Unclosed, unmatched and truncated tags are repaired much as they would be in a browser.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Elements that can contain a whole article.
CONTAINERS = {"article", "main", "div", "td", "center"}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_BOILERPLATE_WORDS = set(
    """navigation banner contentinfo complementary search dialog alert nav navbar menu breadcrumb
    breadcrumbs pagination masthead topbar header footer sidebar widget related share social ad ads
    advert adverts advertisement sponsor sponsored promo cookie cookies consent notice popup modal
    newsletter subscribe signup login comment comments reply replies""".split()
)

# Maps each block tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(CONTAINERS | _BOILERPLATE_TAGS, {"p"}),
    **dict.fromkeys(_HEADINGS, _HEADINGS | {"p"}),
    **dict.fromkeys(
        """p section ul ol dl table blockquote pre figure figcaption address details summary
        fieldset hgroup caption""".split(),
        {"p"},
    ),
    "li": {"p", "li"},
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr", "caption"},
}

# Elements whose content is excluded from text extraction.
_SKIPPED_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|button|object"
)

_MAX_DEPTH = 256

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_SKIPPED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_CLASS_ID_ROLE_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN = re.compile(
    r"""display\s*:\s*none|aria-hidden=["']?true|\shidden(?=[\s=]|$)"""
)

# Class names that describe the page's features or topic rather than the element's role.
_MODIFIER_CLASSES = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `path` hashes its tag and first class name, and those of its ancestors."""

    tag: str
    path: int
    parent: "Element | None" = None
    is_furniture: bool = False
    in_article: bool = False

    @property
    def is_prose(self) -> bool:
        """True for headings and article paragraphs, which are content even if pages repeat them."""
        return self.tag in _HEADINGS or self.tag == "p" and self.parent.tag == "article"


class Token(NamedTuple):
    """A tag, or a text block if `text` is set. `link_chars` counts the characters inside links."""

    key: int
    element: Element
    text: str = ""
    link_chars: int = 0


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a page, decoding HTML entities and collapsing whitespace."""
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.read_text(parts[0])
    for tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if tag:
            parser.read_tag(tag.lower(), attributes)
        if text:
            parser.read_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._tokens = []
        self._stack = [Element("", 0)]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def read_text(self, raw_text: str) -> None:
        self._pieces.append(text := _decode_entities(raw_text))
        if self._in_link:
            self._link_chars += len(text.strip())

    def read_tag(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_block()
            while (
                self._stack[-1].tag in _IMPLIED_END_TAGS[tag]
                or len(self._stack) > _MAX_DEPTH
            ):
                self._close()
            self._stack.append(
                element := _create_child_element(
                    self._stack[-1], tag, attributes.lower()
                )
            )
            self._open[tag] += 1
            self._tokens.append(Token(element.path, element))
        elif tag in ("a", "/a"):
            self._in_link = "href" in attributes.lower()
        elif tag[0] == "/" and tag[1:] in _IMPLIED_END_TAGS or tag in ("br", "hr"):
            self._end_block()
            n_open = self._open[tag[1:]]
            while self._open[tag[1:]] == n_open > 0:
                self._close()

    def finish(self) -> list[Token]:
        self._end_block()
        while len(self._stack) > 1:
            self._close()
        return self._tokens

    def _close(self) -> None:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._tokens.append(Token(element.path ^ 1, element))
        self._in_link = False

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1]
            link_chars = min(self._link_chars, len(text))
            self._tokens.append(
                Token(_hash(f" {text}", element.path), element, text, link_chars)
            )
        self._pieces, self._link_chars = [], 0


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    names = attributes and _MODIFIER_CLASSES.sub(
        "", " ".join(_CLASS_ID_ROLE_ATTRIBUTES.findall(attributes))
    )
    words = set(re.findall("[a-z]+", names)) if names else set()
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if parent.in_article:
        boilerplate_markers.discard("header")
    is_main = tag == "main" or "main" in words and "role=" in attributes
    is_hidden = attributes and _HIDDEN.search(attributes)
    is_boilerplate = not is_main and bool(
        parent.is_furniture or boilerplate_markers or is_hidden
    )
    first_name = re.sub("[^a-z]", "", names.partition(" ")[0]) if names else ""
    path = _hash(f"{tag}.{first_name}", parent.path)
    return Element(
        tag, path, parent, is_boilerplate, parent.in_article or tag == "article"
    )


def _decode_entities(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Python rejects integer strings with thousands of digits, which are invalid code points anyway.
    return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))


def _hash(value: str, seed: int) -> int:
    return xxh3_64_intdigest(value.encode(), seed) >> 1
