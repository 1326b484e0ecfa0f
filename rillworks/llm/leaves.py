"""Parse a web page into a sequence of leaves: the runs of text between block-level tags."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Container
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Elements that delimit a block of text, and void elements, which never have content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label "
    "legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br", "button", "label", "option", "select"},
    "head": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# A modifier class such as "has-sidebar" describes what an element contains, not what it is.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_]\S*", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(r"\shidden\b|display:\s*none", re.IGNORECASE)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

SHAPE_FEATURE_COUNT = 8


class Leaf(NamedTuple):
    """A block's ``text``, the tag and class names on its DOM ``path``, and ``shape`` features."""

    text: str
    path: frozenset[str]
    shape: tuple[float, ...]


class _Element:
    """An open or closed element spanning the leaves from ``first`` to ``end`` (exclusive)."""

    __slots__ = (
        "tag",
        "attributes",
        "parent",
        "block",
        "depth",
        "first",
        "end",
        "path",
    )

    def __init__(self, tag: str, attributes: str, parent: _Element | None, first: int):
        self.tag = tag
        self.attributes = attributes
        self.first = first
        self.parent = parent or self
        self.block = parent.block if parent and tag not in BLOCK_TAGS else self
        self.depth = parent.depth + 1 if parent else 0
        self.end: int | None = None
        self.path: frozenset[str] | None = None if parent else frozenset()


class _Outline:
    """Collects a page's text blocks, each with the innermost element that fully contains it."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.holders: list[_Element] = []
        self.link_shares: list[float] = []
        self._current = _Element("", "", None, 0)
        self._open: dict[str, int] = {}
        self._parts: list[str] = []
        self._holder = self._current
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not text.isspace():
            if not self._parts:
                self._holder = self._current
            while self._holder.end is not None:
                self._holder = self._holder.parent
            if self._open.get("a"):
                self._linked += len(text)
        elif not self._parts:
            return
        self._parts.append(text)

    def add_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if is_closing and not self._open.get(tag) and tag not in ("br", "p"):
            return
        if self._parts and tag in BLOCK_TAGS:
            self._end_leaf()
        if is_closing or tag == "a":
            self._close(tag)
        if not is_closing:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block.tag)
            if tag not in VOID_TAGS:
                self._current = _Element(
                    tag, attributes, self._current, len(self.texts)
                )
                self._open[tag] = self._open.get(tag, 0) + 1

    def finish(self) -> None:
        if self._parts:
            self._end_leaf()
        while self._current.end is None:
            self._current.end, self._current = len(self.texts), self._current.parent

    def headlines(self) -> list[int]:
        return [
            index
            for index, container in enumerate(self.holders)
            if container.block.tag == "h1"
        ]

    def _close(self, tag: str) -> None:
        remaining = self._open.get(tag, 0) - 1
        while 0 <= remaining < self._open[tag]:
            self._open[self._current.tag] -= 1
            self._current.end, self._current = len(self.texts), self._current.parent

    def _end_leaf(self) -> None:
        text = "".join(self._parts)
        self.texts.append(" ".join(text.split()))
        self.holders.append(self._holder)
        self.link_shares.append(self._linked / len(text))
        self._parts, self._linked = [], 0


def extract_leaves(html: str, known: Container[str] | None = None) -> list[Leaf]:
    """Extract leaves from possibly malformed ``html``, decoding entities and collapsing whitespace.

    Each path includes names from every depth, restricted to ``known`` if given. Pass ``known`` for
    untrusted pages, so that cost stays linear in page length despite deeply nested unique names.
    """
    outline = _parse_outline(html)
    if not outline.texts:
        return []
    leaf_count = len(outline.texts)
    headline_indexes = outline.headlines()
    paths = [
        _build_path(container, leaf_count, headline_indexes, known)
        | {f"<{container.block.tag}>"}
        for container in outline.holders
    ]
    return list(map(Leaf, outline.texts, paths, _compute_shape_features(outline)))


def extract_path_names(html: str) -> set[str]:
    """Return all names on the page's leaf paths, without building each path."""
    outline = _parse_outline(html)
    leaf_count = len(outline.texts)
    headline_indexes = outline.headlines()
    names, visited = set(), set()
    for element in outline.holders:
        names.add(f"<{element.block.tag}>")
        while element.depth and element not in visited:
            visited.add(element)
            if not _is_page_wrapper(element, leaf_count, headline_indexes):
                names.update(
                    [element.tag],
                    element.attributes and _extract_names(element.attributes),
                )
            element = element.parent
    return names


def _parse_outline(html: str) -> _Outline:
    outline = _Outline()
    parts = _MARKUP_PATTERN.split(html) + [None] * 4
    for text, _, closing_slash, tag, attributes in zip(*[iter(parts)] * 5):
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        if text:
            outline.add_text(text)
        if tag:
            outline.add_tag(tag.lower(), attributes, bool(closing_slash))
    outline.finish()
    return outline


def _build_path(
    container: _Element,
    leaf_count: int,
    headline_indexes: list[int],
    known: Container[str] | None,
) -> frozenset[str]:
    uncached_elements = []
    while container.path is None:
        uncached_elements.append(container)
        container = container.parent
    path = container.path
    for element in reversed(uncached_elements):
        if not _is_page_wrapper(element, leaf_count, headline_indexes):
            names = (
                element.tag,
                *(element.attributes and _extract_names(element.attributes)),
            )
            filtered_names = [name for name in names if known is None or name in known]
            if not path.issuperset(filtered_names):
                path = path.union(filtered_names)
        element.path = path
    return path


def _is_page_wrapper(
    element: _Element, leaf_count: int, headline_indexes: list[int]
) -> bool:
    """Return whether the element only wraps the page, so its names cannot distinguish leaves.

    Some sites wrap the page in a form. Unlike an input form, such a form contains the headline.
    """
    contains_all_leaves = element.end - element.first == leaf_count > 1
    if element.tag == "form":
        has_headline = bisect_left(headline_indexes, element.first) < bisect_left(
            headline_indexes, element.end
        )
        return contains_all_leaves or has_headline
    return (
        element.tag in ("html", "body") or contains_all_leaves and element.tag == "div"
    )


def _extract_names(attributes: str) -> list[str]:
    attribute_values = _MODIFIER_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    names = [part.lower() for part in _NAME_PART_PATTERN.findall(attribute_values)]
    return [*names, "hidden"] if _HIDDEN_PATTERN.search(attributes) else names


def _compute_shape_features(outline: _Outline) -> list[tuple[float, ...]]:
    """Compute length, link density, punctuation and DOM context features for each leaf."""
    blocks = [container.block for container in outline.holders]
    non_link_lengths = [
        len(text) * (1 - link_density)
        for text, link_density in zip(outline.texts, outline.link_shares)
    ]
    prefix_sums = [0, *accumulate(non_link_lengths)]
    length_by_parent: dict[_Element, float] = {}
    for block, length in zip(blocks, non_link_lengths):
        length_by_parent[block.parent] = length_by_parent.get(block.parent, 0) + length
    largest_parent = max(length_by_parent, key=length_by_parent.get)
    headline_parents = {block.parent for block in blocks if block.tag == "h1"}
    return [
        (
            math.log(len(text)) / 3 - 1,
            outline.link_shares[index],
            text[-1] in ".!?",
            (prefix_sums[block.parent.end] - prefix_sums[block.parent.first])
            / (prefix_sums[-1] + 1),
            largest_parent.first <= index < largest_parent.end,
            block.parent in headline_parents,
            index > 0 and block.parent is blocks[index - 1].parent,
            math.tanh((block.depth - blocks[max(index - 1, 0)].depth) / 2),
        )
        for index, (text, block) in enumerate(zip(outline.texts, blocks))
    ]
