"""Test hub centrality and fastest routes against dense-matrix reference implementations."""

import numpy as np
import pytest

from scanhouse.operators.graph import shortest_paths, page_rank
from scanhouse.plans import network, load_reference_sql
from scanhouse.schemas import BIGINT, DOUBLE, build_schema
from tests.support import connect_duckdb, make_df

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]
# A long chain ending in a zero-cost cycle, a high-cost direct edge, a dangling node and a disconnected pair.
CORNER_CASE_EDGES = {(node, node + 1): 1.0 for node in range(8)} | {
    (8, 9): 0.0,
    (9, 8): 0.0,
    (0, 9): 50.0,
    (3, 15): 2.0,
}
CORNER_CASE_EDGES |= {(20, 21): 1.0, (21, 20): 3.0}


def make_edge_df(spark, edges, weight_column):
    schema = build_schema(source=BIGINT, target=BIGINT, **{weight_column: DOUBLE})
    return make_df(
        spark,
        [dict(zip(schema.names, (*pair, value))) for pair, value in edges.items()],
        schema,
    )


def query_lanes(data_dir, measure):
    query = f"SELECT from_hub_id, to_hub_id, {measure} FROM ({load_reference_sql('hub_lane_flows')})"
    return {
        (source, target): value
        for source, target, value in connect_duckdb(data_dir).execute(query).fetchall()
    }


def build_adjacency_matrix(nodes, edges, absent):
    return np.array(
        [[edges.get((source, target), absent) for target in nodes] for source in nodes],
        dtype=float,
    )


def solve_pagerank(nodes, edges):
    if not nodes:
        return {}
    weights = build_adjacency_matrix(nodes, edges, absent=0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                [0.15 / len(nodes)] * len(nodes),
            ),
        )
    )


def assert_shortest_paths(routes, edges):
    """Assert that ``routes`` holds the (source, target, cost, first hop) of a shortest path for each reachable pair."""
    nodes = sorted({node for pair in edges for node in pair})
    costs = build_adjacency_matrix(
        nodes, edges | {(node, node): 0 for node in nodes}, absent=np.inf
    )
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    min_costs = {
        (nodes[i], nodes[j]): cost
        for (i, j), cost in np.ndenumerate(costs)
        if cost < np.inf
    }

    assert sorted(route[:2] for route in routes) == sorted(
        pair for pair in min_costs if pair[0] != pair[1]
    )
    for source, target, cost, first_hop in routes:
        assert (
            cost
            == pytest.approx(min_costs[source, target])
            == edges[source, first_hop] + min_costs[first_hop, target]
        )


def test_page_rank_handles_dangling_nodes_cycles_and_isolated_nodes(spark):
    edges = {pair: cost + 1 for pair, cost in CORNER_CASE_EDGES.items()}
    nodes = sorted({99, *(node for pair in edges for node in pair)})
    nodes_df = make_df(
        spark, [{"node": node} for node in nodes], build_schema(node=BIGINT)
    )

    scores_df = page_rank(nodes_df, make_edge_df(spark, edges, "weight"))

    assert dict(scores_df.collect()) == pytest.approx(
        solve_pagerank(nodes, edges), abs=1e-8
    )


def test_shortest_paths_handles_long_chains_and_zero_cost_cycles(spark):
    paths_df = shortest_paths(make_edge_df(spark, CORNER_CASE_EDGES, "cost"))
    assert_shortest_paths(
        paths_df.select("source", "target", "cost", "first_hop").collect(),
        CORNER_CASE_EDGES,
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_hub_importance_matches_reference_page_rank(spark, request, folder):
    folder = request.getfixturevalue(folder)
    hubs = connect_duckdb(folder).execute(
        "SELECT DISTINCT hub_id FROM fact_shipment_events WHERE hub_id IS NOT NULL"
    )
    expected = solve_pagerank(
        [hub for (hub,) in hubs.fetchall()], query_lanes(folder, "move_count")
    )

    assert dict(network.hub_importance(spark, folder).collect()) == pytest.approx(
        expected, abs=1e-8
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_fastest_routes_are_shortest_paths_over_lanes(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lanes = query_lanes(folder, "mean_hours")
    routes = network.fastest_hub_routes(spark, folder).collect()

    assert_shortest_paths([(*route[:3], route.next_hub_id) for route in routes], lanes)
    assert {
        route[:2]: route.direct_hours
        for route in routes
        if route.direct_hours is not None
    } == pytest.approx(lanes)
