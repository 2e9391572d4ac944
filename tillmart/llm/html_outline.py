"""Tokenise an HTML page into an outline: a sequence of block start tags, block end tags and text blocks.

Each token hashes its content together with its role, the path of ancestor tags and class names. The same text
therefore yields different tokens in a menu and in an article. Malformed HTML is parsed in linear time and never raises.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Sentinel tokens at the start and end of every outline. Markup tokens are even and text tokens are odd.
PAGE_START, PAGE_END = 0, 2

# HTML tags grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_AND_DOCUMENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words that mark a class, id or ARIA role as boilerplate, and layout words that cancel the match (e.g. "has-sidebar").
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_LAYOUT_NAMES = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <[!?][^>]*>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LETTERS = re.compile("[a-z]+")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An element and its inherited state. ``region`` is the role of the enclosing article, falling back to main."""

    tag: str
    role: int
    excluded: bool = False
    in_form: bool = False
    in_link: bool = False
    in_article: bool = False
    region: int | None = None

    @property
    def is_furniture(self) -> bool:
        return self.excluded or self.in_form


class Block(NamedTuple):
    """A text block with its ``position`` in the outline, its link character count and its enclosing block element."""

    position: int
    text: str
    link_chars: int
    element: Element


class Outline:
    """A page's ``tokens`` and text ``blocks``. ``roles`` maps each block element's role to its tag and parent role."""

    def __init__(self, html: str):
        self.tokens = [PAGE_START]
        self.blocks: list[Block] = []
        self.roles: dict[int, tuple[str, int]] = {}
        self._open = [Element("", PAGE_START)]
        self._block_depths = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[tuple[str, Element]] = []

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag and (tag := tag.lower()) not in _VOID_AND_DOCUMENT_TAGS:
                if tag in _LINE_BREAK_TAGS:
                    self._end_block()
                elif slash:
                    self._close(tag)
                elif tag in _BLOCK_TAGS or not attributes.endswith("/") or tag == "a":
                    self._start(tag, attributes)
            self._add_text(text)
        self._close_from(1)
        self._end_block()
        self.tokens.append(PAGE_END)

    def _add_text(self, text: str) -> None:
        if "&#" in text:
            # Truncate to eight digits: that is already beyond Unicode, and int() rejects thousands of digits.
            text = _OVERLONG_CHAR_REF.sub(r"&#\1", text)
        if text:
            self._pending.append((unescape(text), self._open[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[self._block_depths[-1]].tag in tags_to_close:
                self._close_from(self._block_depths[-1])
        element = self._child(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.tokens.append(element.role)
            self.roles[element.role] = tag, self._open[-1].role
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _child(self, tag: str, attributes: str) -> Element:
        parent = self._open[-1]
        label, has_boilerplate_name, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        role = (
            _hash_content(f"{tag} {label}", parent.role)
            if tag in _BLOCK_TAGS
            else parent.role
        )
        inherits_exclusion = parent.excluded
        in_article = parent.in_article
        region = parent.region
        is_boilerplate = has_boilerplate_name or tag in _BOILERPLATE_TAGS
        in_form = parent.in_form or tag == "form"
        if tag == "article" and in_article:
            # By HTML convention, nested articles are reader comments.
            is_boilerplate = True
        elif tag in ("article", "main") and not in_article:
            # Some sites wrap the whole page in a form, and <main> is content regardless of its ancestors.
            inherits_exclusion = inherits_exclusion and tag == "article"
            in_form = False
            in_article, region = tag == "article", role
        elif (
            tag == "h1"
            and in_article
            and self._open[self._block_depths[-1]].tag == "header"
        ):
            # Keep the article title even though its enclosing header is excluded.
            inherits_exclusion = self._open[self._block_depths[-1] - 1].excluded
        in_link = parent.in_link or tag == "a"
        return Element(
            tag,
            role,
            inherits_exclusion or is_boilerplate or is_hidden,
            in_form,
            in_link,
            in_article,
            region,
        )

    def _close(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or depths[-1] > self._block_depths[-1]
            or self._open[depths[-1]].is_furniture
        ):
            self._close_from(depths[-1])
        elif tag == "p":
            self._end_block()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_block()
                self.tokens.append(element.role | PAGE_END)
                self._block_depths.pop()
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if not self._pending:
            return
        container = self._open[self._block_depths[-1]]
        fragments = [
            fragment
            for fragment in self._pending
            if container.is_furniture or not fragment[1].is_furniture
        ]
        self._pending = []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            link_chars = sum(
                [
                    len(fragment.strip())
                    for fragment, element in fragments
                    if element.in_link
                ]
            )
            self.blocks.append(Block(len(self.tokens), text, link_chars, container))
            self.tokens.append(_hash_content(text, container.role) | 1)


def _hash_content(content: str, role: int) -> int:
    """Return a hash that fits in a bigint, with the two lowest bits reserved for flags."""
    return xxh64_intdigest(content.encode(), role) >> 3 << 2


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return a tag's role label, whether its attributes mark it as boilerplate, and whether it is hidden.

    The label is the first class or the id with digits removed, since additional classes and numbers vary across pages.
    """
    values = {
        name: "".join(captures)
        for name, *captures in _ATTRIBUTE.findall(attributes.lower())
    }
    names = [
        _LETTERS.findall(name)
        for key in ("class", "id", "role")
        if key in values
        for name in values[key].split()
    ]
    is_boilerplate = any(
        _LAYOUT_NAMES.isdisjoint(words) and not _BOILERPLATE_NAMES.isdisjoint(words)
        for words in names
    )
    is_hidden = "hidden" in values or (
        "style" in values and bool(_HIDDEN_STYLE.search(values["style"]))
    )
    return "-".join(names[0]) if names else "", is_boilerplate, is_hidden
