"""Tests for graph algorithms on topologies missing from the sample data: long chains, hubs and indirect paths."""

import random

import pytest

from tests.support import create_df, values
from tillbook.operators import graphs
from tillbook.operators.graphs import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)
from tillbook.runtime.staging import application_folder


def create_edges_df(spark, rows, extra_column_ddl=""):
    columns = ["source", "target", *extra_column_ddl.split()[:1]]
    schema = ", ".join(filter(None, ["source string, target string", extra_column_ddl]))
    return create_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def test_connected_components_of_long_chain_hub_and_cycle(spark):
    chain = [f"c{i}" for i in range(600)]
    random.Random(4).shuffle(chain)
    spokes = [f"h{i}" for i in range(200)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("hub", spoke) for spoke in spokes),
    ]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("x", "y"), ("alone", "alone")]

    nodes_by_component = {}
    for node, component in connected_components(
        create_edges_df(spark, edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        sorted([*spokes, "hub"]),
        ["x", "y", "z"],
    ]


def test_earliest_arrivals_respect_time_order_and_prefer_earlier_over_shorter_paths(
    spark,
):
    edges = [
        ("seed", "too_early", 1),
        ("seed", "same_instant", 2),
        ("seed", "goal", 9),
        ("seed", "detour", 3),
        ("detour", "goal", 4),
        ("goal", "beyond", 5),
        ("beyond", "seed", 6),
        (None, "unsent", 7),
    ]
    seeds_df = create_df(
        spark,
        [{"node": "seed", "reached_at": time} for time in (2, 8)],
        "node string, reached_at int",
    )
    arrivals_df = find_earliest_arrivals(
        create_edges_df(spark, edges, "moment int"), seeds_df
    )
    assert values(arrivals_df) == [
        ("beyond", 5),
        ("detour", 3),
        ("goal", 4),
        ("seed", 2),
    ]


def test_long_traversal_leaves_only_edges_and_result_in_staging(spark):
    chain_df = create_edges_df(
        spark, [(f"n{hop}", f"n{hop + 1}", hop + 1) for hop in range(12)], "moment int"
    )
    staged_before = set(application_folder(spark).names())
    arrivals_df = find_earliest_arrivals(
        chain_df,
        create_df(
            spark, [{"node": "n0", "reached_at": 0}], "node string, reached_at int"
        ),
    )
    assert dict(values(arrivals_df)) == {f"n{hop}": hop for hop in range(13)}
    assert len(set(application_folder(spark).names()) - staged_before) == 2


@pytest.mark.parametrize("links_per_lane", [1, graphs.LINKS_PER_LANE])
def test_page_rank_matches_reference_power_iteration(
    spark, monkeypatch, links_per_lane
):
    monkeypatch.setattr(graphs, "LINKS_PER_LANE", links_per_lane)
    edges = [
        ("a", "b", 3),
        ("a", "b", 1),
        ("a", "c", 4),
        ("b", "c", 2),
        ("c", "a", 1),
        ("c", "sink", 1),
        ("d", "a", 5),
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(nodes, ranks["sink"] / len(nodes))
        for source, target, weight in edges:
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}

    result = page_rank(
        create_edges_df(spark, edges, "weight int"), iterations=7, damping=0.85
    )
    assert dict(values(result, "node", "rank")) == pytest.approx(ranks, rel=1e-12)
