"""Near-duplicate detection on SimHash fingerprints by multi-index hashing.

Of two 64-bit fingerprints that differ in at most ``d`` bits, one of the two
32-bit halves differs in at most ``d // 2``. So each half has a table, and each
fingerprint is entered there under every value of a small Hamming ball around
its half. The balls are half as wide as the distance to find, since those of
both partners meet midway. Fingerprints that meet under one value are compared
over all 64 bits.

Equal fingerprints are one entry, however many documents have them. Within a
table value, only links that join parts not yet joined are given out: fewer than
its fingerprints, where all pairs would be their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.session import materialize

from .components import connected_components

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
BLOCK = 1 << 16  # shingles whose bits are counted at once, so that memory does not follow the text's length


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the XXH64 of all word shingles, as a signed 64-bit integer.

    Words are parted by ASCII white space, and A-Z are lower-cased. A shorter text is one shingle; without a word, 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    ends = starts[min(shingle_words, len(words)) :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs of indices that join all values within ``max_distance`` bits of each other, directly or in steps.

    A walk over the values: each visited value takes its neighbours out of those not yet reached.
    """
    links, rest = [], np.arange(len(values))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= max_distance
            links += [(int(at), int(i)) for i in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _links_by_value(max_distance: int):
    """A function over partitions sorted by ``value``: the links among the fingerprints of each value."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [np.empty(0, np.int64)] * 3  # rows of the last value, which the next batch may go on with
        for batch in _and_end(batches):
            if batch is not None:
                own = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                left = [np.concatenate(x) for x in zip(left, own)]
            value, print_, node = left
            if not len(value):
                continue
            starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
            ends = np.r_[starts[1:], len(value)]
            whole = len(starts) if batch is None else len(starts) - 1
            a, b = [], []
            for i in np.flatnonzero(ends[:whole] - starts[:whole] > 1):
                here = slice(starts[i], ends[i])
                for x, y in spanning_links(print_[here].view(np.uint64), max_distance):
                    a.append(node[here][x])
                    b.append(node[here][y])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            keep = starts[-1] if batch is not None else len(value)
            left = [x[keep:] for x in left]

    return find


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between the nodes of distinct fingerprints (``fingerprint, node``), enough to join all that are near."""
    radius = -(-(max_distance // 2) // 2)
    ball = [sum(1 << i for i in flipped) for k in range(radius + 1) for flipped in combinations(range(32), k)]
    halves = F.array(
        F.shiftrightunsigned("fingerprint", 32),
        F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1)).bitwiseOR(F.lit(1 << 32)),  # the second table's values stand apart
    )
    entries = (
        prints.select("fingerprint", "node", F.explode(halves).alias("half"))
        .select("fingerprint", "node", "half", F.explode(F.lit(ball).cast("array<bigint>")).alias("flip"))
        .select(F.col("half").bitwiseXOR(F.col("flip")).alias("value"), "fingerprint", "node")
    )
    return entries.repartition("value").sortWithinPartitions("value").mapInArrow(_links_by_value(max_distance), "a long, b long")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included; two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits. Null, empty and blank texts have fingerprint zero and are
    linked like any other. Rows with one ``doc_id`` count as one document with
    several texts. A row whose ``doc_id`` is null belongs to the component of its
    fingerprint, or to none if no other row has that. Other columns are ignored.
    """
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64"), "long")
    prints = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), hashed(F.col(text)).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    same_id = prints.dropna().join(nodes, "fingerprint").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    repeated = prints.dropna().distinct().groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("a"))
    links = fingerprint_links(nodes.dropna(), max_distance).unionByName(same_id.join(repeated, "a", "left_semi"))
    roots = connected_components(links).select(F.col("a").alias("node"), F.col("b").alias("root"))
    labelled = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal digits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return simhash_components(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``, once. Rows without a ``doc_id`` stay."""
    first = simhash_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))
