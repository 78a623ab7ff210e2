"""Mixture-controlled packing of token streams into training windows.

Each source is a queue of tokens. Every queue gets its share of each window; what
rounding withholds from it is carried to the next windows as its deficit. So a source
with less than a token for each window sends one whenever its deficit has grown to that.
The shares are those of the whole corpus, the one mixture that all windows can have if
every token is used once.

The sources are the leaves of a binary tree, and at each fork the tokens sent so far are
parted in proportion to the two sides' totals. Both sides together always fill the
windows, and neither ever takes a token back. A source is never further from its share
than one token for each fork on its way. What a source has sent by the end of any
window thus follows from the forks on its way alone. So the windows need not be filled one
after the other, a document's pieces can be found on any executor and in any order, and no
task knows all sources.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.session import materialize

from .tokens import word_tokens

WINDOW = 4096
END_OF_DOCUMENT = 2
TOKENS = "doc_id long, source string, part long, before long, n_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def place(window: int, every: int, forks: list[tuple[bool, int, int]], position: int) -> tuple[int, int, int]:
    """Window, offset there, and how many tokens of the queue follow there without a gap, the one at ``position`` included.

    ``every`` counts the tokens of all queues. ``forks`` lead from all queues to this one: whether
    it lies on the second side, the tokens of the first side, and those of both.
    """
    at = position  # among the tokens of both sides, up to all queues
    for second, first, both in reversed(forks):
        at = at * both // (both - first) if second else -(-(at + 1) * both // first) - 1
    k, full = at // window, every // window
    start, end = k * window, (k + 1) * window
    if k == full:  # the rest goes to windows of falling powers of two, which need no padding
        rest, end = every - start, start
        k -= 1
        while end <= at:
            start, size = end, 1 << rest.bit_length() - 1
            k, end, rest = k + 1, end + size, rest - size
    offset = 0
    for second, first, both in forks:
        a, b = start * first // both, end * first // both
        if second:
            offset += b - a
            start, end = start - a, end - b
        else:
            start, end = a, b
    return k, offset + position - start, end - position


@dataclass(frozen=True)
class Mixture:
    """Where each token of each queue goes, for queues whose totals are at hand."""

    window: int
    totals: list[int]

    @property
    def full(self) -> int:
        return sum(self.totals) // self.window

    def place(self, queue: int, position: int) -> tuple[int, int, int]:
        forks, low, high = [], 0, len(self.totals)
        while high - low > 1:
            middle = (low + high) // 2
            forks.append((queue >= middle, sum(self.totals[low:middle]), sum(self.totals[low:high])))
            low, high = (middle, high) if queue >= middle else (low, middle)
        return place(self.window, sum(self.totals), [f for f in forks if 0 < f[1] < f[2]], position)


def source_forks(sizes: DataFrame) -> DataFrame:
    """``queue, forks`` of ``sizes`` (``queue, n``): the tree parts the queues by the bits of their numbers. A single queue has no row."""
    steps = sizes.select("queue", "n", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("depth")).select(
        "queue", "n", "depth", F.expr("shiftrightunsigned(shiftrightunsigned(queue, 63 - depth), 1)").alias("above"),
        F.expr("shiftrightunsigned(queue, 63 - depth) & 1 = 1").alias("second"))
    forks = steps.groupBy("depth", "above").agg(F.sum(F.when(F.col("second"), 0).otherwise(F.col("n"))).alias("first"), F.sum("n").alias("both"))
    return steps.join(forks.where("first > 0 AND first < both"), ["depth", "above"]).groupBy("queue").agg(
        F.sort_array(F.collect_list(F.struct("depth", "second", "first", "both"))).alias("forks"))


def tokenize(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT, special: bool = False) -> DataFrame:
    """``TOKENS`` of ``docs`` (``doc_id, source, text``): each document's ids and, of its source, the tokens before it in this partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, sent = word_tokens(tokenizer), TaskContext.get().partitionId(), {}
        last = np.array([end], words.dtype).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                doc_ids, sources, texts = (batch.column(i).slice(start, 500).to_pylist() for i in range(3))
                ids = [words.text(t, special) + last for t in texts]
                counts, before = [len(i) // words.dtype.itemsize for i in ids], []
                for source, count in zip(sources, counts):
                    before.append(sent.get(source, 0))
                    sent[source] = before[-1] + count
                columns = [pa.array(doc_ids, pa.int64()), pa.array(sources, pa.string()), pa.array([part] * len(ids), pa.int64()),
                           pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "part", "before", "n_tokens", "ids"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"), "text")
    return chosen.mapInArrow(encode, TOKENS)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END_OF_DOCUMENT, special: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id, source, text``) into windows: one row for each piece of a document.

    ``tokens`` holds the piece's ids as little-endian 32-bit numbers. ``start`` counts the
    document's ids before it and ``doc_tokens`` all of them, the closing ``end`` included.
    ``sequence_id`` and ``offset`` say where the piece stands. All sequences are full but the
    last few, whose lengths are falling powers of two.

    With ``special``, strings such as ``<|endoftext|>`` in a text become the tokenizer's special
    tokens. By default they are ordinary text, so that no document can end itself early.

    ``doc_id`` is a number. Null and empty texts consist of ``end`` alone. A null source counts as an empty one.
    Repeated rows are packed each. An empty table has no pieces. Other columns are ignored.
    """
    tokens = materialize(tokenize(docs, tokenizer, end, special))
    groups = materialize(tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n")))
    every = groups.agg(F.sum("n")).first()[0] or 0
    queued = groups.withColumn("queue", F.xxhash64("source"))
    before = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.select("source", "part", "queue", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")).join(
        source_forks(queued.groupBy("queue").agg(F.sum("n").alias("n"))), "queue", "left")
    placed = tokens.join(starts, ["source", "part"]).select(
        "doc_id", "queue", (F.col("ahead") + F.col("before")).alias("position"), "n_tokens", "ids", "forks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows, known = [], {}
                for k, (doc_id, queue, position, count, ids) in enumerate(zip(*(batch.column(i).slice(first, 500).to_pylist() for i in range(5)))):
                    if queue not in known:
                        known[queue] = [(f["second"], f["first"], f["both"]) for f in batch.column(5)[first + k].as_py() or []]
                    wide = np.frombuffer(ids, np.dtype(f"<u{len(ids) // count}")).astype("<u4").tobytes()
                    start = 0
                    while start < count:
                        sequence, offset, room = place(window, every, known[queue], position + start)
                        length = min(room, count - start)
                        rows.append((doc_id, start, length, wide[4 * start : 4 * (start + length)], count, sequence, offset))
                        start += length
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                names = [x.split()[0] for x in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return placed.mapInArrow(cut, PIECES)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer of that name in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training windows, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_path(), special=True).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
