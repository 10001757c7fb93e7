"""Connected components against union-find on random graphs."""

import random

from feedyard.operators.components import _large_star, _small_star, connected_components


def _expected(n, edges):
    root = list(range(n))

    def find(u):
        while root[u] != u:
            u = root[u]
        return u

    for u, v in edges:
        a, b = find(u), find(v)
        root[max(a, b)] = min(a, b)
    return {u: find(u) for u in range(n)}


def _components(spark, n, edges):
    nodes = spark.range(n).withColumnRenamed("id", "node")
    return dict(connected_components(nodes, spark.createDataFrame(edges, "u long, v long")).collect())


def test_path_whose_ids_do_not_rise_is_one_component(spark):
    edges = [(1, 4), (4, 3), (3, 5), (5, 2)]
    assert _components(spark, 6, edges) == {0: 0} | dict.fromkeys(range(1, 6), 1)


def test_random_paths_and_sparse_graphs(spark):
    for seed in range(4):
        rng = random.Random(seed)
        n = 40
        ids = rng.sample(range(n), n)
        edges = [(a, b) for a, b in zip(ids, ids[1:]) if rng.random() < 0.85] + [(rng.randrange(n), rng.randrange(n)) for _ in range(3)]
        assert _components(spark, n, edges) == _expected(n, edges)


def test_a_round_gathers_no_edges_in_the_driver(spark):
    edges = spark.range(3).selectExpr("id AS u", "id + 1 AS v")
    for step in (_large_star, _small_star):
        assert "Broadcast" not in step(edges)._jdf.queryExecution().executedPlan().toString()
