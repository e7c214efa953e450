"""Tests for connected components against a pure-Python union-find. All emails and phone numbers are synthetic."""

import random
from collections import Counter

from campuslake.operators.components import group_linked_records
from campuslake.operators.frames import create_literal_table

SCHEMA = "id bigint, email string, phone string"


def brute_force_components(rows):
    parent = {row[0]: row[0] for row in rows}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    first_node_by_key = {}
    for node, *link_values in rows:
        for link_key in enumerate(link_values):
            if link_key[1]:
                min_root, max_root = sorted(
                    (find(node), find(first_node_by_key.setdefault(link_key, node)))
                )
                parent[max_root] = min_root
    component_sizes = Counter(map(find, parent))
    return sorted((node, find(node), component_sizes[find(node)]) for node in parent)


def test_components_match_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = [
        (n, f"chain{n // 2}@mail.example", f"+999 {(n + 1) // 2}") for n in range(300)
    ]
    star = [(n, "none@mail.example", f"+998 {n}") for n in range(1_000, 1_400)]
    random_graph = [
        (-n, f"t{rng.randrange(400)}", f"t{rng.randrange(400)}") for n in range(1, 300)
    ]
    isolated = [
        (5_000, None, None),
        (5_001, "", ""),
        (5_002, "", None),
        (5_003, "NONE@mail.example", " +998 1000"),
    ]
    rows = chain + star + random_graph + isolated + [(2**63 - 1, None, "+998 1399")]

    components_df = group_linked_records(
        create_literal_table(spark, rows, SCHEMA).repartition(3),
        "id",
        ("email", "phone"),
    )
    assert sorted(map(tuple, components_df.collect())) == brute_force_components(rows)
