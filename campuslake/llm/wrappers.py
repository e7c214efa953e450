"""Extract the main text of web pages using per-host wrapper induction.

Every page is aligned with its host's most common DOM shape by simple tree matching, which assigns each node a
slot. Slots with constant text are template, and slots with varying text are content. Adverts and comments vary
too, so the article is the region that contains most of the varying text, excluding nodes marked as boilerplate.

Pages are never shuffled for induction: each task pre-aggregates its pages by host and shape. Wrappers are
broadcast if they are small enough, and otherwise joined with skewed hosts salted.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from campuslake.llm import dom
from campuslake.llm.execution import Batches, split_batches_by_size, map_batches, staged
from campuslake.operators.frames import project, summarise
from campuslake.operators.joins import lookup

# A slot is learned if at least this many pages, and this share of its host's pages, have text in it. The share also
# bounds the wrapper size to at most four times as many slots as the host's average page.
MIN_PAGES = 3
MIN_SHARE = 0.25

# The article is narrowed to a container that has the title or DOMINANCE_RATIO times the varying text of any sibling,
# unless sibling paragraphs or containers with the same label account for at least SIBLING_SHARE of the varying text.
DOMINANCE_RATIO = 1.5
SIBLING_SHARE = 0.15

SLICE_BYTES = 1 << 23

_HOST_EXPR = "nullif(lower(regexp_extract(url, '://([^/?#]*)', 1)), '')"
_HEADER_PATTERN = re.compile("header|masthead|banner|nav")
# Common headings of the boilerplate sections around an article.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a \w+"
    r"|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
_NODE_AGGREGATIONS = {"filled": "sum", "low": "min", "high": "max", "chars": "sum"}
_NODES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("node", *_NODE_AGGREGATIONS)])
)


class _Region(NamedTuple):
    """A DOM node scored by the wrapper, with the expected size of the varying and constant text in its subtree."""

    node: dom.Node
    is_template: bool
    varying: float
    constant: float
    parts: list["_Region"]

    def walk(self) -> Iterator["_Region"]:
        yield self
        for subregion in self.parts:
            yield from subregion.walk()


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce one ``wrapper`` per ``host`` from all its pages, omitting hosts with no learned slots.

    A wrapper is JSON: the host's ``layout`` (its most common shape, the smallest on a tie) and its ``slots``, each
    with ``is_template`` and its mean ``chars``. Pages without a host are ignored.
    """
    host_pages = project(pages, host=_HOST_EXPR, html="coalesce(html, '')").filter(
        "host IS NOT NULL"
    )
    node_fields = ", ".join(f"{name}: long" for name in ("node", *_NODE_AGGREGATIONS))
    shape_stats = staged(
        map_batches(
            host_pages,
            _collect_shape_stats,
            f"host string, shape string, pages long, nodes array<struct<{node_fields}>>",
        )
    )
    shape_counts = summarise(shape_stats, "host", "shape", pages="sum(pages)")
    host_layouts = staged(
        summarise(
            shape_counts,
            "host",
            layout="min(struct(-pages, length(shape), shape)).shape",
            n="sum(pages)",
        )
    )

    with_layout = lookup(shape_stats, host_layouts, "host", "inner").select(
        "host", "nodes", "shape", "layout"
    )
    aligned = map_batches(
        with_layout, _align_shapes, "host string, nodes {nodes}, slots array<long>"
    )
    node_stats = project(
        aligned.selectExpr("host", "slots", "inline(nodes)"),
        "host",
        *_NODE_AGGREGATIONS,
        slot="slots[node]",
    )
    slot_stats = summarise(
        node_stats,
        "host",
        "slot",
        **{
            name: f"{agg_func}({name})" for name, agg_func in _NODE_AGGREGATIONS.items()
        },
    )
    candidate_slots = lookup(
        slot_stats.filter(f"filled >= {MIN_PAGES}"),
        host_layouts,
        "host",
        "inner",
        keys_like=shape_stats,
    )
    slot_expr = "struct(slot, low = high AS is_template, chars / filled AS chars)"
    wrapper_expr = f"to_json(struct(min(layout) AS layout, sort_array(collect_list({slot_expr})) AS slots))"
    return staged(
        summarise(
            candidate_slots.filter(f"filled >= {MIN_SHARE} * n"),
            "host",
            wrapper=wrapper_expr,
        )
    )


def extract(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each input row.

    Wrappers are induced from the same pages unless existing ones are given. Blocks end at block elements and at
    ``<br>``; they are decoded, their whitespace is collapsed, and they are joined by line breaks in document order.
    Every slot is treated as varying when there is no wrapper (e.g. a null URL or a host with one or two pages) or
    when the pages are duplicates. Null or empty HTML yields an empty string. Duplicate rows and null ids are
    treated like any other row, and an empty table gives an empty result.
    """
    host_pages = project(
        pages, "page_id", "url", host=_HOST_EXPR, html="coalesce(html, '')"
    )
    with_wrapper = lookup(
        host_pages, induce_wrappers(pages) if wrappers is None else wrappers, "host"
    )
    return map_batches(
        with_wrapper, _extract_main_texts, "page_id {page_id}, url {url}, text string"
    )


def main_text(html: str, wrapper: str | None = None) -> str:
    """Extract the article text from a single page."""
    root = dom.parse(html)
    layout, learned_slots = _parse_wrapper(wrapper)
    default_stats = [(False, weight) for weight in root.weights()]
    page = (
        _score_region(
            root,
            map(learned_slots.get, _assign_slots(root.shape(), layout), default_stats),
        )
        if layout
        else None
    )
    if not page or not page.varying:
        page = _score_region(root, iter(default_stats))

    article, titles = page, []
    while subregion := _find_article_subregion(article):
        # The title is often in a sibling of the container that has the paragraphs.
        sibling_regions = (
            region
            for child in article.parts
            if child is not subregion
            for region in child.walk()
        )
        titles = [
            region.node
            for region in sibling_regions
            if region.node.tag == "h1" and region.varying
        ] or titles
        article = subregion
    # Treat a mostly constant article as content duplicated across the host's pages, not as template.
    is_duplicate = article.constant > article.varying
    content_nodes = [
        region.node
        for region in article.walk()
        if (is_duplicate or not region.is_template or region.node.tag == "h1")
        and not _is_menu(region.node)
    ]
    if article.node.tag != "article" and not any(
        node.tag == "h1" for node in content_nodes
    ):
        content_nodes += titles
    return "\n".join(
        text
        for _, text in sorted(block for node in content_nodes for block in node.blocks)
    )


def _score_region(
    node: dom.Node, slot_stats: Iterator[tuple[bool, float]], in_article: bool = False
) -> _Region:
    """Score a subtree from its slot statistics, given in preorder, and prune boilerplate."""
    is_template, chars = next(slot_stats)
    in_article = in_article or node.tag in ("article", "main")
    subregions = []
    for child in node.children:
        subregion = _score_region(child, slot_stats, in_article)
        if not _is_boilerplate(child):
            subregions.append(subregion)
        elif in_article and "header" in child.label:
            subregions += [
                region
                for region in subregion.walk()
                if region.node.tag in dom.HEADING_TAGS
            ]
    varying = sum(subregion.varying for subregion in subregions) + (
        0 if is_template else chars
    )
    constant = sum(subregion.constant for subregion in subregions) + (
        chars if is_template else 0
    )
    return _Region(node, is_template, varying, constant, subregions)


def _is_boilerplate(node: dom.Node) -> bool:
    """Return whether a node's markup, or a caption such as "3 comments", identifies it as boilerplate.

    A form, or a container with a name like "sidebar-layout", may wrap the whole page, so it is kept if it
    contains the title.
    """
    if not node.furniture and not _has_boilerplate_caption(node):
        return False
    tags = {descendant.tag for descendant in node.walk()}
    may_wrap_page = node.tag in (
        "div",
        "section",
        "article",
        "form",
    ) and not _HEADER_PATTERN.search(node.label)
    return not ("main" in tags or (may_wrap_page and "h1" in tags))


def _has_boilerplate_caption(node: dom.Node) -> bool:
    if (
        not node.children
        or (caption := node.children[0]).tag not in dom.HEADING_TAGS
        or len(caption.blocks) != 1
    ):
        return False
    return (
        node.tag != "article"
        and node.repeats == 1
        and bool(_BOILERPLATE_CAPTION_PATTERN.fullmatch(caption.blocks[0][1]))
    )


def _is_menu(node: dom.Node) -> bool:
    return (
        not node.unlinked_chars and node.tag != "p" and node.tag not in dom.HEADING_TAGS
    )


def _find_article_subregion(region: _Region) -> _Region | None:
    """Return the child region that contains the article, or None if the region cannot be narrowed further."""
    if region.node.tag == "article" or not region.parts:
        return None
    largest, *siblings = sorted(region.parts, key=lambda child: -child.varying)
    has_title = any(descendant.node.tag == "h1" for descendant in largest.walk())
    semantic_regions = [
        child
        for child in (largest, *siblings)
        if child.node.tag in ("article", "main") and child.varying
    ]
    if (
        semantic_regions
        and largest.node.tag not in dom.PROSE_TAGS
        and (semantic_regions[0] is largest or not has_title)
    ):
        return semantic_regions[0]
    is_dominant = (
        has_title
        or not siblings
        or largest.varying > DOMINANCE_RATIO * siblings[0].varying
    )
    if largest.node.tag in dom.PROSE_TAGS or not largest.varying or not is_dominant:
        return None
    unrelated_chars = sum(
        child.varying
        for child in region.parts
        if child.node.tag == "h1"
        or (
            child.node.tag not in dom.PROSE_TAGS
            and child.node.label != largest.node.label
        )
    )
    return (
        largest
        if region.varying - largest.varying - unrelated_chars
        < SIBLING_SHARE * region.varying
        else None
    )


@lru_cache(maxsize=256)
def _assign_slots(shape: dom.Shape, layout: dom.Shape) -> list[int]:
    """Return the slot id of each node in preorder.

    The id is a hash of the parent's slot and the matching layout node, or of the parent's slot and the node's
    label and occurrence number if it is unmatched.
    """

    def assign(subtree: dom.Shape, slot: int, matching: dom.Matching) -> Iterator[int]:
        yield slot
        unmatched_counts: Counter[str] = Counter()
        for index, child in enumerate(subtree[1]):
            unmatched_counts[child[0]] += index not in matching
            slot_key, child_matching = matching.get(
                index, ((child[0], unmatched_counts[child[0]]), {})
            )
            yield from assign(child, _hash_text(f"{slot}/{slot_key}"), child_matching)

    return list(assign(shape, 0, dom.match_trees(shape, layout)[1]))


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


@lru_cache(maxsize=256)
def _parse_shape(shape_json: str) -> dom.Shape:
    def to_tuple(label: str, children: list) -> dom.Shape:
        return label, tuple(to_tuple(*child) for child in children)

    return to_tuple(*json.loads(shape_json))


@lru_cache(maxsize=256)
def _parse_wrapper(
    wrapper: str | None,
) -> tuple[dom.Shape | None, dict[int, tuple[bool, float]]]:
    if wrapper is None:
        return None, {}
    parsed = json.loads(wrapper)
    return _parse_shape(parsed["layout"]), {
        slot["slot"]: (slot["is_template"], slot["chars"]) for slot in parsed["slots"]
    }


def _collect_shape_stats(batches: Batches) -> Batches:
    """Compute partial page counts and node statistics per host and shape.

    Node statistics are the number of pages with text, the min and max text hash, and the total text size.
    """
    for batch in split_batches_by_size(batches, "html", SLICE_BYTES):
        page_counts: Counter[tuple[str, dom.Shape]] = Counter()
        shape_stats: dict[tuple[str, dom.Shape], dict[int, tuple[int, ...]]] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            root = dom.parse(html)
            page_counts[key := (host, root.shape())] += 1
            node_stats = shape_stats.setdefault(key, {})
            for index, (node, weight) in enumerate(zip(root.walk(), root.weights())):
                if node.blocks:
                    digest = _hash_text("\n".join(text for _, text in node.blocks))
                    _, text_count, min_hash, max_hash, chars = node_stats.get(
                        index, (index, 0, digest, digest, 0)
                    )
                    node_stats[index] = (
                        index,
                        text_count + 1,
                        min(min_hash, digest),
                        max(max_hash, digest),
                        chars + weight,
                    )
        yield pa.record_batch(
            {
                "host": [host for host, _ in page_counts],
                "shape": [
                    json.dumps(shape, separators=(",", ":")) for _, shape in page_counts
                ],
                "pages": list(page_counts.values()),
                "nodes": pa.array(
                    [list(shape_stats[key].values()) for key in page_counts],
                    _NODES_ARROW_TYPE,
                ),
            }
        )


def _align_shapes(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(batch["shape"].to_pylist(), batch["layout"].to_pylist())
        slots = [
            _assign_slots(_parse_shape(shape), _parse_shape(layout))
            for shape, layout in pairs
        ]
        yield batch.select(["host", "nodes"]).append_column(
            "slots", pa.array(slots, pa.list_(pa.int64()))
        )


def _extract_main_texts(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "html", SLICE_BYTES):
        texts = map(main_text, batch["html"].to_pylist(), batch["wrapper"].to_pylist())
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
