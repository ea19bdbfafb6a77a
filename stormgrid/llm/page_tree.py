"""Parse a possibly malformed HTML page into a tree of its visible blocks."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
    "h6 hgroup hr legend li menu ol p pre summary table th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Open elements implicitly closed by each start tag. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert announcement aside banner "
    "breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie "
    "cookies copyright crumbs disclaimer discussion feedback foot footer gdpr header legal login "
    "masthead menu meta modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination popup promo rail recommended related replies reply respond responses search share "
    "side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar widget "
    "widgets".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class MarkupHint(IntEnum):
    """Whether an element's markup suggests boilerplate, main content or neither."""

    NONE = 0
    CLUTTER = 1
    CONTENT = 2


class Node(NamedTuple):
    """An element, or a text node if ``tag`` is empty. Text nodes in one ``block`` form one line."""

    parent: int
    depth: int
    tag: str
    hint: MarkupHint = MarkupHint.NONE
    is_container: bool = False
    style: str = ""
    text: str = ""
    linked: int = 0
    block: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, root first, with character references decoded."""
    parser = _PageParser()
    # HTMLParser fails on an unrecognized "<![" section, whereas browsers treat it as a comment.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_run()
    return parser.nodes


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_link: bool
    is_unseen: bool
    block_at: int


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, 0, "html", is_container=True)]
        self._stack = [_OpenElement("", 0, False, False, 0)]
        self._open_tags = Counter()
        self._run = []
        self._linked = 0
        self._block = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not parent.is_unseen:
                self._line_break(ends_block=is_block or self._after_break)
            return
        hint = _get_markup_hint(tag, attributes)
        hides_text = tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if not (is_block or hint or hides_text or tag == "a" or self._open_tags[tag]):
            return
        node_idx = parent.node
        is_hidden = hides_text or parent.is_unseen
        if (is_block or hint) and not is_hidden:
            self.end_run(ends_block=is_block)
            depth = self.nodes[node_idx].depth + 1
            css_class = attributes.get("class", "")
            self.nodes.append(
                Node(node_idx, depth, tag, hint, tag in _CONTAINER_TAGS, css_class)
            )
            node_idx = len(self.nodes) - 1
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        block_idx = (
            len(self._stack) if is_block or tag in _NON_TEXT_TAGS else parent.block_at
        )
        self._stack.append(_OpenElement(tag, node_idx, is_link, is_hidden, block_idx))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unseen:
            self._run.append(data)
            self._linked += len(data.strip()) if element.is_link else 0
            self._after_break &= data.isspace()

    def end_run(self, ends_block: bool = True) -> None:
        text = "".join(self._run)
        parent_idx = self._stack[-1].node
        if text and not (ends_block and text.isspace()):
            position = parent_idx, self.nodes[parent_idx].depth + 1
            self.nodes.append(
                Node(*position, "", text=text, linked=self._linked, block=self._block)
            )
        self._run, self._linked = [], 0
        self._block += ends_block

    def _line_break(self, ends_block: bool) -> None:
        """Treat one ``<br>`` as whitespace, and two in a row or an ``<hr>`` as a paragraph break."""
        self._run.append(" ")
        self._after_break = True
        if ends_block:
            self.end_run()

    def _end_implied(self, tag: str) -> None:
        tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
        while (innermost := self._stack[self._stack[-1].block_at].tag) in tags_to_close:
            self.handle_endtag(innermost)

    def _pop(self) -> str:
        tag = self._stack[-1].tag
        if self._stack[-1].node != self._stack[-2].node:
            self.end_run(ends_block=tag in _BLOCK_TAGS)
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag


def _get_markup_hint(tag: str, attributes: dict[str, str]) -> MarkupHint:
    words = set()
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower()
            for word in _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", attr_text))
        }
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return MarkupHint.CLUTTER
    if tag in ("article", "main") or (tag in _BLOCK_TAGS and words & _CONTENT_WORDS):
        return MarkupHint.CONTENT
    return MarkupHint.NONE


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
