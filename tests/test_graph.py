import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support.compare import index_by_key, get_physical_plan
from tests.support.tables import run_sql
from walletwatch.functions.literals import create_literal_df
from walletwatch.investigations.money_graph import account_risk_rank
from walletwatch.operators import graph


def make_edges_df(spark, edges):
    return create_literal_df(spark, edges, {"source": "bigint", "target": "bigint"})


def make_vertices_df(spark, vertices):
    return create_literal_df(spark, zip(vertices), {"vertex": "bigint"})


def compute_exact_pagerank(edges, origins) -> dict[int, float]:
    """Compute the personalized PageRank stationary distribution by solving a linear system."""
    vertices = sorted({vertex for edge in edges for vertex in edge})
    vertex_index = {vertex: index for index, vertex in enumerate(vertices)}
    transitions = np.zeros((len(vertices), len(vertices)))
    for source, target in edges:
        transitions[vertex_index[target], vertex_index[source]] += 1
    transitions /= np.maximum(transitions.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(vertices)) - 0.85 * transitions,
        [float(vertex in origins) for vertex in vertices],
    )
    return dict(zip(vertices, scores / scores.sum()))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(2).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 600)),
        (-1, 2**62),
        (2**62, -1),
        (900, 900),
    ]
    components = {}
    for vertex, row in index_by_key(
        graph.connected_components(make_edges_df(spark, edges)), "vertex"
    ).items():
        components.setdefault(row["component"], set()).add(vertex)
    assert sorted(components.values(), key=len) == [
        {-1, 2**62},
        set(range(500, 600)),
        set(chain),
    ]


def test_nearest_origin_search_breaks_ties_by_lowest_id(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_UNION_INPUTS", 2)
    edges = [(9, 20), (5, 20), (1, 21), (21, 20), (20, 22), (22, 23), (23, 5), (30, 1)]
    reachable_df = graph.find_nearest_origins(
        make_edges_df(spark, edges), make_vertices_df(spark, [1, 5, 9, 9, 77])
    )
    assert sorted(reachable_df.collect()) == [
        (1, 0, 1),
        (5, 0, 5),
        (9, 0, 9),
        (20, 1, 5),
        (21, 1, 1),
        (22, 2, 5),
        (23, 3, 5),
        (77, 0, 77),
    ]


def test_pagerank_is_accurate_when_high_degree_vertex_is_salted(spark, as_if_large):
    edges = [(0, target) for target in range(1, 1_200)] + [
        (1, 2),
        (1, 2),
        (1, 0),
        (5_000, 1),
    ]
    origins = set(range(0, 1_200, 2))
    ranks = index_by_key(
        graph.personalized_pagerank(
            make_edges_df(spark, edges), make_vertices_df(spark, origins)
        ),
        "vertex",
    )
    assert (
        sum(
            abs(ranks[vertex]["rank"] - exact_rank)
            for vertex, exact_rank in compute_exact_pagerank(edges, origins).items()
        )
        <= 0.001
    )
    assert ranks[5_000]["rank"] == 0


def test_large_edge_tables_are_shuffled_only_on_first_iteration(spark, as_if_large):
    with graph.Adjacency(make_edges_df(spark, [(1, 2), (2, 3)])) as adjacency:
        assert [
            edge.target
            for edge in adjacency.leaving(make_vertices_df(spark, [1])).collect()
        ] == [2]
        plan = get_physical_plan(adjacency.leaving(make_vertices_df(spark, [2])))
    plan_above_cache_scan = plan.partition("InMemoryTableScan")[0]
    assert (
        "SortMergeJoin" in plan_above_cache_scan
        and "Exchange" not in plan_above_cache_scan
    )


def test_pagerank_is_zero_without_origins(spark):
    ranks_df = graph.personalized_pagerank(
        make_edges_df(spark, [(1, 2)]), make_vertices_df(spark, [])
    )
    assert sorted(ranks_df.collect()) == [(1, False, 0), (2, False, 0)]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_account_risk_is_within_error_bound(spark, request, tables):
    location = request.getfixturevalue(tables)
    edges = run_sql(
        location,
        """SELECT sender_account_id AS source, receiver_account_id AS target, is_fraud
           FROM wallet_transactions LEFT JOIN fraud_labels USING (transaction_id)
           WHERE sender_account_id <> receiver_account_id""",
    )
    origins = {edge["target"] for edge in edges if edge["is_fraud"]}
    expected = compute_exact_pagerank(
        [(edge["source"], edge["target"]) for edge in edges], origins
    )
    risks = index_by_key(account_risk_rank(spark, location), "account_id")
    assert risks.keys() == expected.keys()
    assert {account for account, row in risks.items() if row["is_origin"]} == origins
    assert (
        sum(
            abs(risks[account]["risk"] - exact_rank)
            for account, exact_rank in expected.items()
        )
        <= 0.001
    )
