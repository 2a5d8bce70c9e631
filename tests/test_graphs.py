"""Tests that compare the graph operators with pure-Python reference implementations."""

from random import Random
from unittest.mock import patch

from tests.support import at, to_multiset, column
from trailkeeper.operators import graphs
from trailkeeper.replication.backlog import gate_polls
from trailkeeper.workspace import create_small_dataframe


def shortest_hop_counts(start, edges):
    hops, frontier, depth = {}, {start}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for source, target in edges if source in frontier
        } - hops.keys(), depth + 1
    return hops


def make_edge_case_graph():
    """Build an edge list with a long chain and its shortcut, a cycle, a hub, an isolated self-loop and duplicates."""
    edges = [(n, n + 1) for n in range(40)] + [
        (3, 9),
        (50, 51),
        (51, 52),
        (52, 50),
        (60, 60),
        (3, 9),
    ]
    return edges + [(n, 70) for n in range(71, 99)] + [(70, 52)]


def test_shortest_paths(spark):
    edges = make_edge_case_graph()
    expected = {
        (a, b, hops): 1
        for a, _ in edges
        for b, hops in shortest_hop_counts(a, edges).items()
        if a != b
    }
    assert (
        to_multiset(
            graphs.shortest_paths(
                create_small_dataframe(spark, edges, "source int, target int")
            )
        )
        == expected
    )


def test_connected_components_without_collecting(spark):
    edges = make_edge_case_graph()
    undirected_edges = edges + [(b, a) for a, b in edges]
    edges_df = create_small_dataframe(spark, edges, "source int, target int")
    with patch.object(
        type(edges_df), "collect", side_effect=AssertionError("rows were collected")
    ):
        components_df = graphs.connected_components(edges_df)
    rows = components_df.collect()
    assert sorted(node for node, _ in rows) == sorted(
        {node for node, _ in undirected_edges}
    )
    for node, component in rows:
        members = {other for other, label in rows if label == component}
        assert component in members
        assert members == shortest_hop_counts(node, undirected_edges).keys()


def test_find_reachable_nodes_traverses_only_from_seed_nodes(spark):
    nodes = [(n, n + 3 if n < 57 else None, n in (0, 40)) for n in range(60)]
    reachable_df = graphs.find_reachable_nodes(
        create_small_dataframe(spark, nodes, "node int, successor int, reached boolean")
    )
    assert column(reachable_df, "node") == sorted([*range(0, 60, 3), *range(40, 60, 3)])


def test_gate_polls_matches_sequential_processing(spark):
    rng = Random(5)
    watermark = at(minutes=20)
    polls = []
    expected = {}
    for poll_id in range(300):
        start_minute = poll_id + rng.randrange(-2, 3)
        time_range = at(minutes=start_minute), at(
            minutes=start_minute + rng.randrange(2, 9)
        )
        polls.append((at(minutes=poll_id // 2), poll_id, *time_range))
        admitted = time_range[0] > watermark
        watermark = time_range[1] if admitted else watermark
        expected[poll_id, admitted, watermark] = 1
    schema = "polled_at timestamp_ntz, poll_id long, oldest timestamp_ntz, newest timestamp_ntz"
    result_df = gate_polls(create_small_dataframe(spark, polls, schema), at(minutes=20))
    assert to_multiset(result_df, "poll_id", "admitted", "mark_after") == expected
