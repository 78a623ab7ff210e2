"""Removal of long strings that a corpus holds more than once.

Every string of 200 bytes has an anchor: of the 64-byte strings within it, the one with the
smallest hash. Equal strings have equal anchors. So the corpus falls into groups, one for each
anchor, that can be searched apart. A stretch of neighbouring strings with one anchor is a
passage; equal passages are one entry with a count, however many documents hold them.

Within a group, a run-length index finds what passages share: a run-compressed
Burrows-Wheeler transform gives the matching statistics at the ends of its runs, and those
long enough mark what is repeated.

Most anchors occur once. A bitmap of those that occur again, of fixed size, keeps the rest of
the corpus where it is; what it lets through by chance finds no partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .runs import SEPARATOR, repeated_spans

LEAST = 200  # bytes of a repeated string
ANCHOR = 64
PIECE = 1 << 20  # strings of a text whose anchors are found at once
BLOCK = 1 << 20  # bytes that are indexed together; a larger group is indexed alone
BITMAP_BUCKETS = 4096  # of 32,768 bits each: 16 MB

SPANS = "array<struct<first:int,last:int>>"


def passages(text: bytes, least: int = LEAST) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors, starts and ends of a text's passages, and whether a passage may repeat a string within itself.

    They come by pieces of the text. Each string of ``least`` bytes is in one passage.
    """
    for first in range(0, max(len(text) - least + 1, 0), PIECE):
        part = np.frombuffer(text, np.uint8, min(PIECE + least - 1, len(text) - first), first)
        eight = part.astype(np.uint64)
        for k in (1, 2, 4):
            eight = eight[:-k] | eight[k:] << np.uint64(8 * k)
        # A hash of 64 bytes from its eight words, joined in pairs.
        hashes = eight
        for k, factor in ((8, 0x9E3779B97F4A7C15), (16, 0xC2B2AE3D27D4EB4F), (32, 0x165667B19E3779F9)):
            hashes = (hashes[:-k] * np.uint64(factor)) ^ (hashes[k:] + np.uint64(k))
            hashes ^= hashes >> np.uint64(29)
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        width, least_of = least - ANCHOR + 1, 1
        smallest = hashes
        while 2 * least_of <= width:
            smallest = np.minimum(smallest[:-least_of], smallest[least_of:])
            least_of *= 2
        n = len(part) - least + 1
        smallest = np.minimum(smallest[:n], smallest[width - least_of :][:n])
        starts = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
        ends = np.r_[starts[1:], n]
        # If two strings of a passage are equal, the anchor opens one of its strings and, further on, closes another.
        opens = np.r_[np.flatnonzero(hashes[:n] == smallest), len(part)]
        closes = np.r_[-1, np.flatnonzero(hashes[width - 1 :][:n] == smallest) + width - 1]
        opening, closing = opens[np.searchsorted(opens, starts)], closes[np.searchsorted(closes, ends + width - 1) - 1]
        within = (opening < ends) & (closing >= starts + width - 1) & (opening < closing)
        yield smallest[starts].view(np.int64), starts + first, ends + first + least - 1, within


def _encoded(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    return (x.as_py() or b"" for x in column.cast(pa.binary()))


def repeated_anchors(docs: DataFrame, least: int = LEAST) -> np.ndarray:
    """A bit for each anchor that may occur more than once in ``docs`` (``text``): ``BITMAP_BUCKETS`` rows at most reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.r_[a, a[within]] for text in _encoded(batch.column("text")) for a, _, _, within in passages(text, least)]
            if found:
                anchors, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(np.minimum(n, 2))], ["anchor", "n"])

    bit = F.col("anchor").bitwiseAND(F.lit(BITMAP_BUCKETS * 32768 - 1)) + 1
    again = docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    parts = again.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(BITMAP_BUCKETS * 4096, np.uint8)
    for row in parts.toLocalIterator():
        out[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def _in_bitmap(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = anchors & (len(bitmap) * 8 - 1)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _group_spans(group: list[tuple[int, bytes, int]], least: int) -> Iterator[tuple[int, int, list[dict]]]:
    """Anchor, hash and repeated spans of each passage that has any, from whole groups of (anchor, passage, count)."""
    partners = {a for a, _, n in group if n == 1}
    for anchor, passage, n in group:
        if n > 1:
            yield anchor, _hash(passage), [{"first": 0, "last": len(passage)}]
    # What has a copy needs no index, unless it is a partner for what has none.
    indexed = [(a, p, n) for a, p, n in group if a in partners]
    if not indexed:
        return
    ends = np.cumsum([len(p) + 1 for _, p, _ in indexed])
    text = np.frombuffer(bytes([SEPARATOR]) + b"".join(p + bytes([SEPARATOR]) for _, p, _ in indexed), np.uint8)
    first, last = repeated_spans(text, least)
    # Matches may run over separators: each counts in every passage of which it covers enough.
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order]) if len(first) else last
    starts = np.r_[1, ends[:-1] + 1]
    for (anchor, passage, n), a, b in zip(indexed, starts.tolist(), ends.tolist()):
        if n > 1:
            continue
        i, j = np.searchsorted(last, a, "right"), np.searchsorted(first, b)
        x, y = np.maximum(first[i:j], a) - a, np.minimum(last[i:j], b) - a
        found = y - x >= least
        if found.any():
            yield anchor, _hash(passage), [{"first": int(p), "last": int(q)} for p, q in merged(x[found], y[found])]


def _hash(passage: bytes) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(passage)).view(np.int64))


def merged(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """The union of spans, as spans apart from each other, in order."""
    if not len(first):
        return []
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.r_[True, first[1:] > last[:-1]])
    return list(zip(first[new].tolist(), last[np.r_[new[1:] - 1, len(last) - 1]].tolist()))


def passage_spans(docs: DataFrame, bitmap: np.ndarray, least: int = LEAST) -> DataFrame:
    """``anchor, passage_hash, spans`` of every passage of ``docs`` (``text``) that holds a repeated string."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found: list[tuple[int, bytes]] = []
                for text in _encoded(batch.column("text").slice(first, 500)):
                    for anchors, starts, ends, _ in passages(text, least):
                        ok = _in_bitmap(bitmap, anchors)
                        found += [(a, text[s:e]) for a, s, e in zip(anchors[ok].tolist(), starts[ok].tolist(), ends[ok].tolist())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.binary()))], ["anchor", "passage"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(block: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
            rows = list(zip(*_group_spans(block, least))) or [[], [], []]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], ["anchor", "passage_hash", "spans"])

        block: list[tuple[int, bytes, int]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BLOCK and block[-1][0] != row[0]:
                    yield spans(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[1])
        yield spans(block)

    entries = docs.select("text").mapInArrow(find, "anchor long, passage binary").groupBy("anchor", "passage").agg(F.count("*").alias("n"))
    by_anchor = entries.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(index, f"anchor long, passage_hash long, spans {SPANS}")


def mark_repeats(docs: DataFrame, least: int = LEAST, text: str = "text") -> DataFrame:
    """Add ``repeats``, ``unrepeated`` and ``unrepeated_text`` to each row of ``docs``.

    ``repeats`` are the maximal spans (``first``, and ``last`` excluded, in bytes of the UTF-8
    text) that strings of ``least`` bytes cover which start at another place too, in the same
    document or any other. ``unrepeated`` holds the remaining bytes and ``unrepeated_text`` their
    text, without letters that a cut has split. All copies are marked.

    Matches never cross documents. Null texts count as empty; those under ``least`` bytes have
    no repeats. Repeated rows repeat each other. Columns of ``docs`` with the names of the
    added columns are replaced.
    """
    if least < ANCHOR:
        raise ValueError(f"repeats of less than {ANCHOR} bytes have no anchor")
    own = docs.select(*[c for c in docs.columns if c not in ("repeats", "unrepeated", "unrepeated_text")])
    texts = docs.select(F.col(text).alias("text")).dropna()
    bitmap = repeated_anchors(texts, least)
    spans = passage_spans(texts, bitmap, least)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for a, b, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _encoded(batch.column(2))):
                for anchors, starts, ends, _ in passages(value, least):
                    ok = _in_bitmap(bitmap, anchors)
                    rows = starts[ok].tolist()
                    for column, more in zip(columns, ([a] * len(rows), [b] * len(rows), rows, anchors[ok].tolist(), [_hash(value[s:e]) for s, e in zip(rows, ends[ok].tolist())])):
                        column += more
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key_a", "key_b", "start", "anchor", "passage_hash"])

    # Two hashes of the text name it: equal texts have equal repeats, whatever their other columns.
    keys = [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]
    found = docs.select(*keys, F.col(text).alias("text")).dropna().mapInArrow(occurrences, "key_a long, key_b long, start long, anchor long, passage_hash long")
    placed = found.join(spans, ["anchor", "passage_hash"]).select("key_a", "key_b", F.explode("spans").alias("s"), "start").select(
        "key_a", "key_b", (F.col("start") + F.col("s.first")).alias("first"), (F.col("start") + F.col("s.last")).alias("last"))
    by_text = placed.distinct().groupBy("key_a", "key_b").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    @F.pandas_udf("spans array<struct<first:long,last:long>>, kept binary, text string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        spans_, kept = [], []
        for value, first, last in zip(texts, firsts, lasts):
            if value is None:
                spans_.append([])
                kept.append(None)
                continue
            found_, raw = merged(np.asarray(first), np.asarray(last)), value.encode("utf-8")
            spans_.append([{"first": a, "last": b} for a, b in found_])
            kept.append(b"".join(raw[a:b] for a, b in zip([0, *(y for _, y in found_)], [*(x for x, _ in found_), len(raw)])))
        return pd.DataFrame({"spans": spans_, "kept": kept, "text": [k if k is None else k.decode("utf-8", "ignore") for k in kept]})

    # Texts without repeats don't pass through Python.
    marked = own.select("*", *[k.alias(f"_{n}") for k, n in zip(keys, ("a", "b"))]).join(
        by_text.select(F.col("key_a").alias("_a"), F.col("key_b").alias("_b"), "firsts", "lasts"), ["_a", "_b"], "left")
    cutting: Column = cut(F.when(F.col("firsts").isNotNull(), F.col(text)), "firsts", "lasts")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return marked.withColumn("_cut", cutting).select(
        *own.columns, F.col("_cut.spans").alias("repeats"), F.coalesce("_cut.kept", whole).alias("unrepeated"),
        F.coalesce(F.col("_cut.text"), F.col(text), F.lit("")).alias("unrepeated_text"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the corpus holds elsewhere too, and a digest of what is left of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit("")))
    return mark_repeats(docs).select(
        "doc_id", n_bytes.cast("long").alias("n_bytes"), (n_bytes - F.octet_length("unrepeated")).cast("long").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2("unrepeated", 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; null texts become empty.

    Every copy is cut, the first included. A passage that two documents share, such as a notice or a
    quotation, is thus gone from the corpus; drop copies of whole documents first, so that one of each stays.
    """
    # Other columns may have the names of the added ones, so the documents travel whole.
    whole = docs.select(F.struct(*docs.columns).alias("_document"), "text")
    return mark_repeats(whole).select(*[F.col("unrepeated_text").alias("text") if c == "text" else F.col(f"_document.`{c}`").alias(c) for c in docs.columns])
