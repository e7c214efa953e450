"""Connected components for grouping records that are transitively linked by shared values."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from campuslake.functions.quoting import quoted
from campuslake.operators.frames import project, summarise
from campuslake.operators.joins import lookup
from campuslake.runtime import materialise


def group_linked_records(
    df: DataFrame, key: str, link_columns: Sequence[str]
) -> DataFrame:
    """Return each record's ``key``, ``group_id`` (the smallest key in its group) and ``group_size``.

    Two records are linked if they have the same string value in any one of ``link_columns``. Nulls and empty
    strings never match.
    """
    components = connected_components(_build_edges(df, key, link_columns))
    groups = summarise(
        components, "component", group_id="min(node)", group_size="count(*)"
    )
    linked_df = lookup(components, groups, "component").withColumnRenamed("node", key)
    return project(
        df.select(key).join(linked_df, key, "left"),
        quoted(key),
        group_id=f"coalesce(group_id, {quoted(key)})",
        group_size="coalesce(group_size, 1L)",
    )


def _build_edges(df: DataFrame, key: str, link_columns: Sequence[str]) -> DataFrame:
    """Link records sharing a value to the one with the smallest key, giving n - 1 edges instead of O(n^2) pairs."""
    exprs = (
        f"'{index}:' || nullif(string({quoted(column)}), '')"
        for index, column in enumerate(link_columns)
    )
    values = project(
        df, a=quoted(key), value=f"explode(array({', '.join(exprs)}))"
    ).filter("value IS NOT NULL")
    shared_values = summarise(values, "value", b="min(a)", holders="count(*)").filter(
        "holders > 1"
    )
    return (
        lookup(values, shared_values, "value", "inner")
        .filter("a != b")
        .select("a", "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected graph with edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into a nearby
    node with a small hash, which shrinks the graph by a constant factor in expectation. A chain of n records takes
    about log n iterations, each on less data than the last. Every iteration is materialised in the shared folder,
    which truncates the lineage and limits recomputation after an executor failure to that executor's tasks.
    """
    merge_mappings = []
    remaining_edges = materialise(edges)
    for seed in count():
        merge_mappings.append(materialise(_find_merge_targets(remaining_edges, seed)))
        remaining_edges = materialise(
            _contract_edges(remaining_edges, merge_mappings[-1])
        )
        if remaining_edges.isEmpty():
            break

    # A fully contracted component is absent from later iterations, so its last merge target becomes its label.
    labels = merge_mappings.pop()
    for mapping_df in reversed(merge_mappings):
        final_labels = project(labels, target="node", final="target")
        labels = project(
            lookup(mapping_df, final_labels, "target"),
            "node",
            target="coalesce(final, target)",
        )
    return materialise(project(labels, "node", component="target"))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find the merge ``target`` of each node.

    The target is the node's minimum-hash neighbour or that neighbour's own minimum-hash neighbour, whichever has the
    smaller hash. The second hop lets a star of any size converge on one target in a single iteration.
    """
    bidirectional_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_df = summarise(
        bidirectional_edges,
        "node",
        near=f"min_by(neighbour, xxhash64({seed}, neighbour))",
    )
    two_hop_df = lookup(
        one_hop_df, project(one_hop_df, near="node", far="near"), "near"
    )
    return project(
        two_hop_df,
        "node",
        target=f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far)",
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace edge endpoints with their merge targets, then drop self-loops and duplicate edges."""
    df = lookup(edges, project(targets, a="node", new_a="target"), "a")
    df = lookup(
        df, project(targets, b="node", new_b="target"), "b", keys_like=edges
    ).filter("new_a != new_b")
    return project(df, a="least(new_a, new_b)", b="greatest(new_a, new_b)").distinct()
