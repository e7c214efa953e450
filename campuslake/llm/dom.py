"""Parse web pages into trees of block elements and align them using simple tree matching (Yang, 1991)."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tree structure without text: (label, child shapes).
Shape = tuple[str, tuple["Shape", ...]]
# Maps each matched child's index to (child index in the other tree, matching of their subtrees).
Matching = dict[int, tuple[int, "Matching"]]

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption address".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
LAYOUT_TAGS = frozenset("div center table thead tbody tfoot tr td th".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | LAYOUT_TAGS
    | frozenset("main article section hgroup fieldset details summary".split())
)
INVISIBLE_TAGS = frozenset(
    "noscript template svg canvas iframe object audio video button select".split()
)
FORMATTING_TAGS = frozenset(
    "html head body b i u s em strong font small big tt code".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner promo sponsor sponsored cookie cookies consent notice popup modal nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary "
    "widget related share social newsletter subscribe comment comments reply replies".split()
)

# Text beyond the depth limit is added to an ancestor. Siblings over these limits are treated as records, not layout.
MAX_DEPTH = 100
MAX_LAYOUT_SIBLINGS = 8
MAX_CHILD_LABELS = 64

# Longer attribute strings, such as inline images, are not worth caching.
MAX_CACHED_CHARS = 500

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea)(?![^\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(slots=True)
class Node:
    """A block element or a group of merged siblings. ``blocks`` holds its direct text as (page order, text) pairs."""

    tag: str
    label: str
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    unlinked_chars: int = 0
    repeats: int = 1

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def weights(self, max_repeats: int = 1) -> Iterator[int]:
        """Yield a main-content score for each node's direct text, in pre-order.

        Link text is excluded, and text spread across repeated containers, such as reader comments, is down-weighted.
        """
        if self.children and self.tag != "section":
            max_repeats = max(max_repeats, self.repeats)
        yield math.ceil(self.unlinked_chars / math.sqrt(max_repeats))
        for child in self.children:
            yield from child.weights(max_repeats)

    def shape(self) -> Shape:
        return self.label, tuple(child.shape() for child in self.children)


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    depth: int
    hidden: bool
    in_link: bool


class _TreeBuilder:
    """Builds a block tree from start and end tags, tolerating unclosed and unmatched tags as a browser does."""

    def __init__(self) -> None:
        self.root = Node("body", "body")
        self._open = [_OpenElement("", self.root, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._blocks = 0

    def text(self, raw_text: str) -> None:
        if not (current := self._open[-1]).hidden:
            self._pending.append(text := _decode_entities(raw_text))
            current.node.unlinked_chars += 0 if current.in_link else len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in FORMATTING_TAGS
            or (tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/"))
        ):
            return
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._open[-1].node.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        classify = (
            _classify_element
            if len(attributes) > MAX_CACHED_CHARS
            else _classify_element_cached
        )
        label, is_boilerplate, is_hidden = classify(tag, attributes)
        _, node, depth, is_parent_hidden, in_link = self._open[-1]
        if tag in BLOCK_TAGS and depth < MAX_DEPTH:
            node.children.append(Node(tag, label, is_boilerplate))
            node, depth = node.children[-1], depth + 1
        self._open.append(
            _OpenElement(
                tag, node, depth, is_parent_hidden or is_hidden, in_link or tag == "a"
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "p":
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._open[-1].node.blocks.append((self._blocks, text))
                self._blocks += 1
            self._pending.clear()


def parse(html: str) -> Node:
    """Parse HTML into a block tree, merging repeated siblings so that its shape is independent of article length."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    _merge_repeated_children(builder.root)
    return builder.root


def match_trees(shape: Shape, other: Shape) -> tuple[int, Matching]:
    """Return the size and node pairs of the maximum top-down matching that preserves labels and sibling order."""
    (label, children), (other_label, other_children) = shape, other
    if label != other_label:
        return 0, {}
    child_matches = [
        [match_trees(child, candidate) for candidate in other_children]
        for child in children
    ]
    scores = [[0] * (len(other_children) + 1) for _ in range(len(children) + 1)]
    for i in reversed(range(len(children))):
        for j in reversed(range(len(other_children))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + child_matches[i][j][0],
            )

    matching: Matching = {}
    i = j = 0
    while scores[i][j]:
        size, subtree_matching = child_matches[i][j]
        if size and scores[i][j] == scores[i + 1][j + 1] + size:
            matching[i] = j, subtree_matching
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return scores[0][0] + 1, matching


def _merge_repeated_children(node: Node) -> None:
    """Recursively merge children that have the same label.

    Small groups of anonymous layout elements are kept separate, since only their position distinguishes them.
    """
    if len(node.children) > 1:
        label_counts = Counter(child.label for child in node.children)
        merged: dict[object, Node] = {}
        for index, child in enumerate(node.children):
            if len(label_counts) > MAX_CHILD_LABELS:
                child.label = child.tag + "!" * child.furniture
            keep_separate = (
                child.label in LAYOUT_TAGS
                and 0 < label_counts[child.label] <= MAX_LAYOUT_SIBLINGS
            )
            target = merged.setdefault(
                (
                    index
                    if keep_separate and len(label_counts) <= MAX_CHILD_LABELS
                    else child.label
                ),
                child,
            )
            if target is not child:
                target.children += child.children
                target.blocks += child.blocks
                target.unlinked_chars += child.unlinked_chars
                target.repeats += 1
        node.children = list(merged.values())
    for child in node.children:
        _merge_repeated_children(child)


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(label, is_boilerplate, is_hidden)`` for an element.

    The label omits digits and all but the first class, since those often identify the article, not the container.
    """
    attr_values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes = attr_values.get("class", "").split()
    id_and_role = [
        attr_values[name] for name in ("id", "role") if attr_values.get(name)
    ]
    names = " ".join(
        name
        for name in classes + id_and_role
        if not name.startswith(("has-", "no-", "with-", "without-"))
    )
    has_boilerplate_keyword = (
        tag not in HEADING_TAGS
        and not BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", names))
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or has_boilerplate_keyword
    label = (
        ".".join(
            [tag, *(re.sub("[0-9]+", "", name) for name in classes[:1] + id_and_role)]
        )
        + "!" * is_boilerplate
    )
    is_hidden = (
        tag in INVISIBLE_TAGS
        or "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "")
    )
    return label, is_boilerplate, is_hidden


_classify_element_cached = lru_cache(maxsize=4096)(_classify_element)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating oversized numeric references that would overflow the integer parser."""
    if "&#" in text:
        text = re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)
