"""Exact search for the vectors with the highest inner products, by MaxScore.

Each dimension is a term: a vector weighs it by its component, and so does a query. The search treats shards of
vectors one by one. Where a query's weakest terms together can't lift a vector to the lowest score it still keeps,
they are non-essential: all vectors are scored on the essential terms only, and the others are probed, strongest
first, for those vectors that can still compete. Embeddings have a weight in nearly every dimension, so the postings
of a term are a plain row with a component for each vector of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256  # components are compared as whole multiples of 1/256
SHARD = 16_384  # vectors of a shard; its postings take 8 MB with 64 dimensions
QUERIES = 1_024  # queries that visit a shard together
SEEDS = 1_024  # vectors that are scored on all terms first, to learn how high a score must be
PROBED = 8  # terms that are probed before vectors are dropped again
EXACT = 2.0**53  # whole numbers below have no rounding as doubles


def scaled(vector: str) -> Column:
    """Components as whole multiples of 1/``SCALE``; NULL for vectors with a null or non-finite one."""
    parts = F.transform(vector, lambda x: SCALE * x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, parts)


def packed(vectors: DataFrame, groups: int, name: str) -> DataFrame:
    """(``name``, ids, dims, postings): vectors (id, weights) in ``groups`` groups of about equal size.

    ``postings`` holds a row of doubles for each dimension, in order of ``ids``; a shorter vector weighs 0 there.
    """

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        postings = np.zeros((max(map(len, rows["weights"])), len(rows)))
        for i, weights in enumerate(rows["weights"]):
            postings[:len(weights), i] = np.floor(weights)
        return pd.DataFrame({name: rows[name].iloc[:1], "ids": [rows["id"].to_numpy()], "dims": len(postings),
                             "postings": [postings.astype("<f8").tobytes()]})

    return (vectors.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).groupBy(name)
            .applyInPandas(pack, f"{name} int, ids array<long>, dims int, postings binary"))


def best_of_shard(query: np.ndarray, own_id: int, ids: np.ndarray, postings: np.ndarray, ranges: np.ndarray, k: int,
                  least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` vectors with the highest inner products with ``query``, ties to smaller ids.

    ``postings`` has a row for each component of ``query``, best the strongest first, and ``ranges`` the lowest and
    highest weight of each. ``least`` is a score that ``k`` vectors are known to reach.
    """
    high = (query * ranges).max(axis=0)  # the most that each term can add
    if np.abs(query * ranges).max(axis=0).sum() >= EXACT:
        scores = np.array([sum(int(q) * int(x) for q, x in zip(query, column)) for column in postings.T], object)
        scores, found = np.clip(scores, -2**63, 2**63 - 1), np.arange(len(ids))
    else:
        rest = np.append(np.cumsum(high[::-1])[::-1], 0)  # the most that the terms from each place on can add
        essential = int(np.argmax(rest < least)) if (rest < least).any() else len(query)
        scores, found = query[:essential] @ postings[:essential], np.arange(len(ids))
        for start in range(essential, len(query) + PROBED, PROBED):
            competing = np.flatnonzero(scores + rest[min(start, len(query))] >= least)
            scores, found = scores[competing], found[competing]
            scores = scores + query[start:start + PROBED] @ postings[start:start + PROBED].take(found, axis=1)
    others = ids[found] != own_id
    found, scores = ids[found][others], scores[others].astype(np.int64)
    order = np.lexsort((found, ~scores))[:k]  # ~ reverses the order as - does, but has no overflow
    return found[order], scores[order]


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                postings = np.frombuffer(row.postings, "<f8").reshape(row.dims, -1)
                queries = np.frombuffer(row.query_postings, "<f8").reshape(row.query_dims, -1)
                both = min(len(postings), len(queries))  # a component that one side lacks counts as 0
                spread = np.abs(queries[:both]).sum(axis=1) * np.ptp(postings[:both], axis=1)
                strongest = np.argsort(-spread)
                postings, queries = postings[strongest], queries[strongest].T
                seeds = queries @ postings[:, :SEEDS]
                seeds[row.query_ids[:, None] == row.ids[None, :SEEDS]] = -np.inf
                enough = seeds.shape[1] > k
                least = np.partition(seeds, -k, axis=1)[:, -k] if enough else np.full(len(queries), -np.inf)
                ranges = np.array([postings.min(axis=1), postings.max(axis=1)])
                best = [best_of_shard(query, query_id, row.ids, postings, ranges, k, reached)
                        for query_id, query, reached in zip(row.query_ids, queries, least)]
                ids, scores = map(np.concatenate, zip(*best))
                yield pd.DataFrame({"query_id": np.repeat(row.query_ids, [len(x) for x, _ in best]), "vec_id": ids, "score": scores})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` best vectors other than itself, best first.

    Both tables are (id, weights), ids being unique; weights are rounded down to whole numbers. Where vectors differ
    in length, missing components count as 0. Equal scores go to the smaller id, and scores beyond 64 bits stop at
    their ends. Every block of queries visits every shard, and only its ``k`` best of each shard go on.
    """
    shards, blocks = (max(1, -(-table.count() // size)) for table, size in ((vectors, SHARD), (queries, QUERIES)))
    asked = (packed(queries, blocks, "block").select(*(F.col(c).alias(f"query_{c}") for c in ("ids", "dims", "postings")))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    # Spark estimates the blocks without their copies for every shard, and would broadcast them all through the driver.
    found = (asked.hint("merge").join(packed(vectors, shards, "shard"), "shard")
             .mapInPandas(_search(k), "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of each embedding whose vec_id is divisible by ``every``.

    Vectors that are null or hold a null or non-finite component are neither asked for nor found.
    """
    vectors = (spark.read.parquet(f"{folder}/embeddings.parquet")
               .select(F.col("vec_id").alias("id"), scaled("embedding").alias("weights")).filter("weights IS NOT NULL"))
    return nearest_vectors(vectors, vectors.filter(F.col("id") % every == 0), k)
