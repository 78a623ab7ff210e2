"""Benchmark decontamination by spaced-seed hashing.

A copied test item with a few words changed shares no long run of words with its
source. So windows of twelve words are hashed under fixed masks that ignore some of
the positions: a changed word under an ignored position leaves the hash as it was.
Test and training hashes are equi-joined. Each hit lays the item against one place of the
document. There all words of the item are compared one by one, and only an overlap with
enough equal words counts.

Most training windows hit nothing. A bitmap of the test hashes, of fixed size, keeps
them out of the join; what it lets through by chance, the join drops. Another bitmap, of
the documents with a hit, keeps the texts of all others from being moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.session import materialize

MASKS = ("110110101101", "101101110011", "111001011011", "110100010111")  # 1: the word counts, 0: it is ignored
SPAN = len(MASKS[0])
MIN_WORDS = 13  # equal words of an overlap
MIN_SHARE = 0.8  # of an overlap's words that are equal
BITMAP_BUCKETS = 256  # of 32,768 bits each: 1 MB

_PARTS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 1, 1 << 64) for i in range(SPAN)], np.uint64)
WINDOWS = "id long, start long, hash long, size long"  # size: words of the text


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word: ASCII letters lower-cased, parted by all other ASCII characters but digits."""
    words = (text or "").encode("utf-8", "replace").translate(_PARTS).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of every window under every mask: one row for each mask."""
    n = max(len(words) - SPAN + 1, 0)
    out = np.zeros((len(MASKS), n), np.uint64)
    for k, mask in enumerate(MASKS):
        for i in (i for i, c in enumerate(mask) if c == "1"):
            out[k] += (words[i : i + n] ^ np.uint64(k + 1)) * _FACTORS[i]
        out[k] ^= out[k] >> np.uint64(29)
        out[k] *= _FACTORS[1]
    return out.view(np.int64)


def overlap(x: np.ndarray, y: np.ndarray, min_share: float = MIN_SHARE) -> tuple[int, int, int]:
    """First word, words and equal words of the stretch with most equal words among those with a share of ``min_share``; of equals, the first."""
    equal = np.r_[0, np.cumsum(x == y)]
    # A stretch from i to j has the share if the balance at j is not below that at i.
    balance = equal - min_share * np.arange(len(equal))
    highest = np.maximum.accumulate(balance[::-1])  # from each place to the end, the last place first
    last = len(balance) - 1 - np.searchsorted(highest, balance - 1e-9)
    first = int(np.argmax(equal[last] - equal))
    n = int(equal[last[first]] - equal[first])
    if not n:
        return 0, 0, 0
    # Unequal words at its ends are not part of it.
    start, end = np.searchsorted(equal, [equal[first] + 1, equal[last[first]]])
    return int(start) - 1, int(end - start) + 1, n


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.uint64) % np.uint64(8 * len(bitmap))
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def seed_windows(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """``WINDOWS`` of ``texts`` (``id, text``): those whose hash the bitmap has, or all."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, text in zip(batch["id"], batch["text"]):
                words = word_hashes(text)
                hashes = seed_hashes(words)
                hit = np.ones(hashes.shape, bool) if bitmap is None else in_bitmap(hashes, bitmap)
                rows += [(id_, int(start), int(hashes[k, start]), len(words)) for k, start in zip(*np.nonzero(hit))]
            yield pd.DataFrame(rows, columns=["id", "start", "hash", "size"])

    return texts.mapInPandas(find, WINDOWS)


def text_words(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """``id, words`` of ``texts`` (``id, text``): four bytes for each word. With a bitmap, only of ids whose hash it has."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if bitmap is not None:
                batch = batch[in_bitmap(batch["hash"].to_numpy(np.int64), bitmap)]
            yield pd.DataFrame({"id": batch["id"], "words": [word_hashes(t).astype("<u4").tobytes() for t in batch["text"]]})

    return texts.select("id", F.xxhash64("id").alias("hash"), "text").mapInPandas(find, "id long, words binary")


def hash_bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for each hash of ``windows``, by its remainder: ``BITMAP_BUCKETS`` rows at most reach the driver."""
    size = BITMAP_BUCKETS * 32768
    # The remainder of the hash as an unsigned number; the size is a power of two.
    bit = F.col("hash").bitwiseAND(F.lit(size - 1)) + 1
    parts = windows.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(size // 8, np.uint8)
    for row in parts.collect():
        out[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, n_equal``: where documents repeat test items.

    One row for each document and item, with the overlap of most equal words; of
    equals, the first. Words are counted from 0. ``docs`` has ``doc_id`` and ``text``,
    ``benchmark`` has ``item_id`` and ``text``, both ids being numbers; other columns are ignored. Rows with a
    null id or text, and texts under twelve words, have no leaks. Repeated rows count
    once.
    """
    tests = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").dropna().distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna()
    items = seed_windows(tests)
    hits = seed_windows(texts, hash_bitmap(items))
    # ``shift``: the word of the document at which the item would begin.
    places = materialize(hits.alias("d").join(items.alias("i"), "hash").select(
        F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), (F.col("d.start") - F.col("i.start")).alias("shift"), "i.size").distinct())
    near = text_words(texts, hash_bitmap(places.select(F.xxhash64("doc_id").alias("hash"))))
    first = F.greatest("shift", F.lit(0))
    beside = places.join(near.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", "item_id", "shift", "size", first.alias("first"),
        F.substring("words", (4 * first + 1).cast("int"), (4 * (F.col("shift") + F.col("size") - first)).cast("int")).alias("part"))

    def compare(parts: pd.Series, items: pd.Series, skipped: pd.Series) -> pd.DataFrame:
        rows = []
        for part, item, skip in zip(parts, items, skipped):
            x, y = np.frombuffer(part, "<u4"), np.frombuffer(item, "<u4")[skip:]
            n = min(len(x), len(y))
            rows.append(overlap(x[:n], y[:n], min_share))
        return pd.DataFrame(rows, columns=["start", "words", "equal"])

    compared = beside.join(text_words(tests).withColumnRenamed("id", "item_id"), "item_id").select(
        "doc_id", "item_id", "first", F.pandas_udf(compare, "start long, words long, equal long")("part", "words", F.col("first") - F.col("shift")).alias("o"))
    best = F.max(F.struct(F.col("o.equal").alias("n_equal"), (-F.col("first") - F.col("o.start")).alias("before"), F.col("o.words").alias("n_words")))
    return (
        compared.where(F.col("o.equal") >= min_words)
        .groupBy("doc_id", "item_id").agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.n_equal")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the place."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no test item. Rows without a ``doc_id`` stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
