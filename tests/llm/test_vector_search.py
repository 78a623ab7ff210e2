"""Vector search against the inner products of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tramline.llm import vector_search
from tramline.llm.vector_search import best_of_shard, nearest_vectors, scaled


def expected(vectors: dict[int, list[int]], asked, k: int) -> set[tuple]:
    def score(a, b):
        return max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    found = set()
    for q in asked:
        best = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("shard", [7, 50, 10_000])
def test_neighbours_equal_all_pairs(spark, monkeypatch, shard):
    rng = random.Random(shard)
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "QUERIES", 9)
    vectors = {i: [rng.randint(-30, 30) for _ in range(12)] for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 340)}  # ties
    vectors |= {400: [], 401: [3], 402: [0] * 12, 403: [2**31] * 12, 404: [-2**40] * 12}
    table = spark.createDataFrame([(i, list(map(float, v))) for i, v in vectors.items()], "id long, weights array<double>")
    asked = [i for i in vectors if i % 10 == 0 or i > 399]
    got = nearest_vectors(table, table.filter(F.col("id").isin(asked)), 5).collect()
    assert {tuple(r) for r in got} == expected(vectors, asked, 5)


def test_pruned_search_keeps_every_tie():
    rng = np.random.default_rng(1)
    postings = rng.integers(-3, 4, (40, 2000)).astype(float)
    ids, query = np.arange(2000), rng.integers(-3, 4, 40).astype(float)
    scores = query @ postings
    least = np.sort(scores)[-5]
    found, values = best_of_shard(query, -1, ids, postings, np.array([postings.min(1), postings.max(1)]), 5, least)
    order = np.lexsort((ids, -scores))[:5]
    assert found.tolist() == order.tolist() and values.tolist() == scores[order].tolist()


def test_few_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [-0.001, 1.0])]
    table = (spark.createDataFrame(rows, "id long, vec array<float>")
             .select("id", scaled("vec").alias("weights")).filter("weights IS NOT NULL"))
    got = [tuple(r) for r in nearest_vectors(table, table.filter("id = 0"), 5).collect()]
    assert got == [(0, 1, 5, 256 * -1 + 128 * 256)]
    assert nearest_vectors(table.limit(0), table.limit(0), 5).count() == 0


def test_queries_reach_the_shards_without_a_broadcast(spark):
    table = spark.range(40).selectExpr("id", "array(double(id), 1.0) AS weights")
    found = nearest_vectors(table, table.filter("id % 10 = 0"), 2)
    assert found.count() == 8
    plan = found._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin" in plan.toString() and "Broadcast" not in plan.toString()
