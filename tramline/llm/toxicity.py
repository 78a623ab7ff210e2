"""Toxicity scores from two Kneser-Ney language models, one for each class.

Both models give the likelihood of each letter after up to seven others of its word. The
toxic model has counted texts labelled toxic, the ordinary one those labelled otherwise. For
rare expressions both fall back to the same counts: after how many different letters an
expression stands, over all texts of the corpus, with or without a label. So the two differ only
where a class has evidence of its own, and an inflected insult still counts by its stem.
Where neither class has seen an expression more often than the discount takes off, the shared
likelihood cancels out. Such expressions need no entry in the model, and none is left out otherwise.

A text is compared by the difference of its two log-likelihoods: per letter over the whole
text, so that its length doesn't matter, and per letter of the word that speaks most for
toxicity, since a long text may insult once. A logistic regression turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.session import materialize

ORDER = 8
DISCOUNT = 2  # of a class's counts: what a class has seen once or twice may be chance
SHARED_DISCOUNT = 0.75
LABELLED_DOCUMENTS = 200_000  # of each class that the class models count, by the hash of the id; the corpus counts have no such bound
CALIBRATION_DOCUMENTS = 2000  # of each class at most
THRESHOLD = 0.3
SHORT_WORD = 3  # letters added to each word's length, so that a word of one letter can't speak for a text
PIECE = 1 << 20  # bytes that are scored at once; longer texts are scored in pieces
GROUPS = 5  # ordinary and toxic texts for the trial, the same for its calibration, and texts without a label

_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
SPACE = 32


def folded(text: str | None) -> bytes:
    """Lower-cased words of letters, with one space before each and one at the end."""
    return b" ".join([b"", *(text or "").encode("utf-8", "replace").translate(_LETTERS).split(), b""])


def expressions(text: bytes) -> np.ndarray:
    """For each byte but the first, it and up to seven before it, back to the space before its word, as one number."""
    b = np.frombuffer(text, np.uint8)
    out, inside = b[1:].astype(np.uint64), np.ones(max(len(b) - 1, 0), bool)
    for k in range(1, min(ORDER, len(b))):
        if k > 1:  # the byte taken last was the space before the word
            inside[k - 1 :] &= b[1 : len(b) - k + 1] != SPACE
            inside[: k - 1] = False
        out[k - 1 :] |= np.where(inside[k - 1 :], b[: len(b) - k], 0).astype(np.uint64) << np.uint64(8 * k)
    return out


def _suffix(column: str, letters: int) -> Column:
    """The last ``letters`` of an expression; shorter ones stay."""
    return F.col(column).bitwiseAND((1 << 8 * letters) - 1) if letters < 8 else F.col(column)


def shared_backoff(expressions_: DataFrame, wanted: DataFrame) -> pd.DataFrame:
    """(suffix, after, total, different) for each proper suffix of the ``wanted`` expressions.

    ``after`` counts the letters that stand before the suffix in any of ``expressions_``; ``total`` sums this over all
    letters that can end the suffix instead of its own, and ``different`` is the number of these.
    """
    def suffixes(least: int) -> Column:
        """Suffixes of ``least`` letters and more, each with the one that is a letter shorter."""
        pairs = [F.when(F.shiftrightunsigned("expression", 8 * (k - 1)) != 0,
                        F.struct(_suffix("expression", k).alias("longer"), _suffix("expression", k - 1).alias("suffix")))
                 for k in range(least, ORDER + 1)]
        return F.inline(F.filter(F.array(*pairs), lambda p: p.isNotNull()))

    after = expressions_.select(suffixes(2)).distinct().groupBy("suffix").agg(F.count("*").alias("after"))
    ended = F.shiftright("suffix", 8)
    totals = after.groupBy(ended.alias("context")).agg(F.sum("after").alias("total"), F.count("*").alias("different"))
    asked = wanted.select(suffixes(2)).select("suffix").distinct()
    return after.join(asked, "suffix").withColumn("context", ended).join(totals, "context").drop("context").toArrow().to_pandas()


def _shared(seen: np.ndarray, backoff: pd.DataFrame) -> np.ndarray:
    """For each expression the probability of its last letter by the counts of its proper suffixes, shortest first."""
    backoff = backoff.sort_values("suffix")
    suffixes, after, total, different = (backoff[c].to_numpy() for c in ("suffix", "after", "total", "different"))
    found = np.full(len(seen), 1 / 256)
    for k in range(1, ORDER):
        longer = np.flatnonzero(seen >> np.uint64(8 * k) > 0)
        i = np.searchsorted(suffixes, (seen[longer] & np.uint64((1 << 8 * k) - 1)).astype(np.int64))
        found[longer] = (np.maximum(after[i] - SHARED_DISCOUNT, 0) + SHARED_DISCOUNT * different[i] * found[longer]) / total[i]
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """What each expression, and each beginning that goes on otherwise, adds to the toxic log-likelihood over the ordinary one."""

    seen: np.ndarray
    gain: np.ndarray
    contexts: np.ndarray
    context_gain: np.ndarray
    weights: np.ndarray  # of 1, the mean gain and the largest gain per letter of a word

    @classmethod
    def from_counts(cls, seen: np.ndarray, shared: np.ndarray, counts: np.ndarray, contexts: np.ndarray, totals: np.ndarray,
                    discounted: np.ndarray, weights: np.ndarray = np.zeros(3)) -> ToxicityModel:
        """``seen`` and ``contexts`` have each expression and each beginning once, in order.

        The other arrays have a row for each class, the ordinary one first: the ``counts`` of the expressions, and for
        each beginning the ``totals`` of its continuations and what the discount takes off them.
        """
        if not len(seen):
            return cls(*[np.zeros(1, t) for t in ("u8", "f4", "u8", "f4")], weights)
        rest = np.where(totals > 0, discounted / np.maximum(totals, 1), 1)
        at = np.searchsorted(contexts, seen >> np.uint64(8))
        likelihood = np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[:, at] + rest[:, at] * shared)
        return cls(seen, np.diff(likelihood, axis=0)[0].astype("f4"), contexts, np.diff(np.log(rest), axis=0)[0].astype("f4"), weights)

    def gains(self, text: bytes) -> np.ndarray:
        """The gain of each byte of a folded text but the first."""
        found = expressions(text)
        i = np.minimum(np.searchsorted(self.seen, found), len(self.seen) - 1)
        known = self.seen[i] == found
        out = np.where(known, self.gain[i], 0)
        new = np.flatnonzero(~known)
        context = found[new] >> np.uint64(8)
        j = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        out[new] = np.where(self.contexts[j] == context, self.context_gain[j], 0)
        return out

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Of each text, the mean gain of its letters and the largest gain per letter of a word; zeros without a word."""
        total, size, top = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts))
        pieces: list[tuple[int, bytes]] = []

        def flush() -> None:
            joined = b"".join(p[:-1] for _, p in pieces) + b" "
            gains = self.gains(joined)
            ends = np.flatnonzero(np.frombuffer(joined, np.uint8)[1:] == SPACE)
            words = np.add.reduceat(gains, np.r_[0, ends[:-1] + 1])
            letters = np.diff(ends, prepend=-1)
            owner = np.repeat([i for i, _ in pieces], [p.count(b" ") - 1 for _, p in pieces])
            np.add.at(total, owner, words)
            np.maximum.at(top, owner, words / (letters + SHORT_WORD))
            for i, p in pieces:
                size[i] += len(p) - 1
            pieces.clear()

        waiting = 0
        for i, text in enumerate(texts):
            rest = folded(text)
            while len(rest) > 2:
                cut = len(rest) - 1 if len(rest) <= PIECE else max(rest.rfind(b" ", 1, PIECE), 0) or rest.find(b" ", 1)
                pieces.append((i, rest[: cut + 1]))
                waiting += cut
                rest = rest[cut:]
                if waiting >= PIECE:
                    flush()
                    waiting = 0
        if pieces:
            flush()
        return np.stack([np.ones(len(texts)), total / np.maximum(size, 1), top], axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _regression(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return weights


def _sum_counts(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each expression once, in order, with the sum of its rows of ``counts``."""
    order = np.argsort(found, kind="stable")
    found, counts = found[order], counts[order]
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    return found[starts], np.add.reduceat(counts, starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The expressions of (group, text), each with its count in each group, summed over up to a million expressions."""
    texts: list[list[bytes]] = [[] for _ in range(GROUPS)]
    sums: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def add_texts() -> None:
        for group, pieces in enumerate(texts):
            if pieces:
                found, n = np.unique(expressions(b"".join(pieces) + b" "), return_counts=True)
                counts = np.zeros((len(found), GROUPS), np.int64)
                counts[:, group] = n
                sums.append((found, counts))
                pieces.clear()
        if len(sums) > 1:
            sums[:] = [_sum_counts(np.concatenate([f for f, _ in sums]), np.concatenate([c for _, c in sums]))]

    def taken() -> pa.RecordBatch:
        found, counts = sums.pop()
        return pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), *[pa.array(counts[:, k]) for k in range(GROUPS)]], ["expression", *[f"n{k}" for k in range(GROUPS)]])

    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            piece = folded(text.as_py())
            if len(piece) > 2:
                texts[group].append(piece[:-1])
                waiting += len(piece)
            if waiting > 8 * PIECE:
                add_texts()
                waiting = 0
                if len(sums[0][0]) > PIECE:
                    yield taken()
    add_texts()
    if sums:
        yield taken()


def _labelled(labels: DataFrame, documents: int) -> DataFrame:
    """Ids with their class: all of a class with up to ``documents``, else about so many, by the hash of the id."""
    known = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    steps = 1 << 30
    return known.where(" OR ".join(
        f"toxic = {toxic} AND pmod(xxhash64(doc_id), {steps}) < {min(steps, steps * documents // size)}" for toxic, size in sizes.items()) or "false")


def train_toxicity(docs: DataFrame, labels: DataFrame, calibration: Column, documents: int = CALIBRATION_DOCUMENTS,
                   labelled: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learn from all ``docs`` (``doc_id, text``) and from ``labels`` (``doc_id, toxic``: 0 or 1) of some of them.

    All texts count for the shared backoff, and up to about ``labelled`` texts of each class for its
    model; so the labels in use are few enough to meet the texts where they lie.
    ``calibration`` is a condition on ``doc_id``. A model of the other labels scores at most
    ``documents`` of those for which it holds, of each class, and the regression is fitted to these
    scores; the final model has counted all. Null texts and labels are left out. Without documents
    of both classes, every score is one half.
    """
    known = _labelled(labels, labelled)
    group = F.coalesce(F.col("toxic") + 2 * calibration.cast("int"), F.lit(GROUPS - 1)).cast("int")
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(known), "doc_id", "left")
    names = [f"n{k}" for k in range(GROUPS)]
    counted = texts.select(group.alias("group"), "text").mapInArrow(_count, f"expression long, {', '.join(f'{n} long' for n in names)}")
    counts = materialize(counted.groupBy("expression").agg(*[F.sum(n).alias(n) for n in names]))
    # Ordinary and toxic counts of the trial, then those of the final model.
    classes = counts.select("expression", *[F.expr(e).alias(f"c{k}") for k, e in enumerate(("n0", "n1", "n0 + n2", "n1 + n3"))])
    evident = classes.where(f"c2 > {DISCOUNT} OR c3 > {DISCOUNT}")
    begun = (classes.groupBy(F.shiftrightunsigned("expression", 8).alias("context"))
             .agg(*[F.sum(f"c{k}").alias(f"total{k}") for k in range(4)], *[F.sum(F.least(f"c{k}", F.lit(DISCOUNT))).alias(f"less{k}") for k in range(4)])
             .where("total2 > less2 OR total3 > less3"))
    kept, beginnings, backoff = evident.toArrow().to_pandas(), begun.toArrow().to_pandas().sort_values("context"), shared_backoff(counts, evident)
    seen = kept.pop("expression").to_numpy(np.int64).view(np.uint64)
    order = np.argsort(seen)
    seen, of_classes, contexts = seen[order], kept.to_numpy(float).T[:, order], beginnings["context"].to_numpy(np.int64).view(np.uint64)
    totals, less = (beginnings[[f"{c}{k}" for k in range(4)]].to_numpy(float).T for c in ("total", "less"))
    shared = _shared(seen, backoff)

    def model(first: int, weights: np.ndarray = np.zeros(3)) -> ToxicityModel:
        both = slice(first, first + 2)
        return ToxicityModel.from_counts(seen, shared, of_classes[both], contexts, totals[both], less[both], weights)

    trial = model(0)
    x, y = [], []
    for toxic in (0, 1):
        chosen = known.where(calibration & (F.col("toxic") == toxic)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).select("doc_id")
        held = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
        features = F.pandas_udf(lambda s: pd.DataFrame(trial.features(s.tolist()), columns=["one", "mean", "top"]), "one double, mean double, top double")
        rows = held.select(features("text").alias("f")).select("f.*").collect()
        x += [tuple(r) for r in rows]
        y += [toxic] * len(rows)
    weights = _regression(np.array(x), np.array(y)) if len(set(y)) == 2 else np.zeros(3)
    return model(2, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to each row of ``docs``.

    Null and empty texts get the score of a text without any evidence. Repeated rows
    stay. A column ``toxicity`` of ``docs`` is replaced.
    """
    return docs.withColumn("toxicity", F.pandas_udf(lambda s: pd.Series(model.scores(s.tolist()), dtype=float), "double")(F.col(text)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of a quarter of them, by a checksum of the id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    held_out = fold == 2
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out), fold == 3)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
