"""Test connected components and k-core against sequential reference implementations."""

from collections import Counter, defaultdict

from reelrank.operators import graph
from reelrank.operators.relational import create_local_dataframe
from reelrank.queries import profiling
from tests.helpers import read_rows, get_usable_triples

EDGE_SCHEMA = "user_id bigint, movie_id bigint, rating float"


def build_adjacency(triples: list[tuple]) -> dict[tuple, set]:
    adjacency = defaultdict(set)
    for user, movie, _ in triples:
        adjacency["user", user].add(("movie", movie))
        adjacency["movie", movie].add(("user", user))
    return adjacency


def components(triples: list[tuple]) -> list[tuple]:
    adjacency, rows = build_adjacency(triples), []
    while adjacency:
        members, frontier = set(), {next(iter(adjacency))}
        while frontier:
            members |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - members
        sizes = Counter(side for side, _ in members)
        component_id = min(key for side, key in members if side == "user")
        rows += [
            (*member, component_id, sizes["user"], sizes["movie"]) for member in members
        ]
    return sorted(rows)


def compute_k_core(triples: list[tuple], k: int) -> list[tuple]:
    adjacency = build_adjacency(triples)
    while pruned := {node for node, nbrs in adjacency.items() if len(nbrs) < k}:
        adjacency = {
            node: nbrs - pruned
            for node, nbrs in adjacency.items()
            if node not in pruned
        }
    return sorted((*node, len(nbrs)) for node, nbrs in adjacency.items())


def test_connected_components_match_reference(spark, data_dir):
    expected = components(get_usable_triples(read_rows(data_dir, "ratings")))
    assert sorted(profiling.rating_components(spark, data_dir).collect()) == expected


def test_long_path_graph_is_one_component(spark, monkeypatch):
    monkeypatch.setattr("reelrank.operators.components.BUCKET_EDGES", 300)
    edges = [(n // 2, (n + 1) // 2, 3.0) for n in range(4000)]
    result = graph.connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA)
    )
    assert sorted(result.collect()) == components(edges)


def test_k_core_matches_reference(spark, data_dir):
    expected = compute_k_core(get_usable_triples(read_rows(data_dir, "ratings")), 10)
    assert sorted(profiling.dense_core(spark, data_dir).collect()) == expected


def test_k_core_prunes_until_convergence(spark):
    core_edges = [(user, movie, 3.0) for user in (0, -1) for movie in (0, -1)]
    edges = core_edges + [(n // 2, (n + 1) // 2, 3.0) for n in range(12)]
    result = graph.find_k_core(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), min_partners=2
    )
    assert sorted(result.collect()) == compute_k_core(core_edges, 2)
