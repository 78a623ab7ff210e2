"""Quality rules: a linear-chain conditional random field labels the lines of a text.

Each line is content or boilerplate. Its own look speaks for one of them (symbols,
capitals, repeated words, missing sentence ends), and so do its neighbours, since
boilerplate comes in stretches. Viterbi decoding finds the likeliest labels of the
whole text. A document is kept if enough of its words stand in content lines.

The field is trained on documents labelled good or bad as a whole. All lines of good
ones are content. Those of bad ones start as boilerplate and are then labelled anew
by the field itself, since a bad document may hold good lines too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows
MIN_CONTENT = 0.5  # share of words in content lines
TRAINING_DOCUMENTS = 300  # of each kind at most
TRAINING_LINES = 64  # lines in a training stretch; longer documents are trained on as several stretches

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
PUNCTUATION = b"!\"'(),-./:;=?@[\\]^_`{}~"
SENTENCE_END = (b".", b"!", b"?", b":", b"\xe2\x80\xa6", b'."')
FEATURES = 10


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of features for each line: shares of its characters and words, and whether it ends a sentence or stood before."""
    rows, seen = [], set()
    for line in lines:
        words, size = line.split(), max(len(line), 1)
        rows.append((
            1.0,
            10 * (len(line) - len(line.translate(None, SYMBOLS))) / size,
            3 * (len(line) - len(line.translate(None, CAPITALS))) / size,
            3 * (len(line) - len(line.translate(None, DIGITS))) / size,
            5 * (len(line) - len(line.translate(None, PUNCTUATION))) / size,
            1 - len(set(words)) / max(len(words), 1),
            float(line.rstrip().endswith(SENTENCE_END)),
            min(np.log1p(len(words)) / 3, 2.0),
            float(len(words) < 3),
            float(line in seen),
        ))
        seen.add(line)
    return np.array(rows, float).reshape(-1, FEATURES)


@dataclass(frozen=True)
class LineField:
    """A field over two labels: 0 is content, 1 boilerplate."""

    weights: np.ndarray  # of the features, for boilerplate against content
    steps: np.ndarray  # score of going from one label to the next

    def viterbi(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights
        (a, b), (c, d) = self.steps.tolist()
        content, boilerplate, came = 0.0, 0.0, []
        for i, score in enumerate(scores.tolist()):
            if i:
                to_content, to_boilerplate = (content + a, boilerplate + c), (content + b, boilerplate + d)
                came.append((to_content[1] > to_content[0], to_boilerplate[1] > to_boilerplate[0]))
                content, boilerplate = max(to_content), max(to_boilerplate)
            boilerplate += score
        labels = [int(boilerplate > content)] if len(scores) else []
        for back in reversed(came):
            labels.append(int(back[labels[-1]]))
        return np.array(labels[::-1], np.int8)

    @classmethod
    def fit(cls, stretches: list[np.ndarray], labels: list[np.ndarray], start: LineField | None = None, rounds: int = 100, penalty: float = 1e-3) -> LineField:
        """Maximise the likelihood of the labels by gradient ascent over all stretches at once."""
        n, longest = len(stretches), max(map(len, stretches))
        x, y, there = np.zeros((n, longest, FEATURES)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for i, (a, b) in enumerate(zip(stretches, labels)):
            x[i, : len(a)], y[i, : len(b)], there[i, : len(a)] = a, b, True
        both = there[:, 1:] & there[:, :-1]
        seen_steps = np.array([[np.sum(both & (y[:, :-1] == i) & (y[:, 1:] == j)) for j in (0, 1)] for i in (0, 1)], float)
        seen = np.einsum("ntf,nt->f", x, y * there)
        weights, steps = (start.weights.copy(), start.steps.copy()) if start else (np.zeros(FEATURES), np.zeros((2, 2)))
        moments = [np.zeros(FEATURES), np.zeros((2, 2)), np.zeros(FEATURES), np.zeros((2, 2))]
        for k in range(1, rounds + 1):
            score = np.stack([np.zeros((n, longest)), x @ weights], axis=2)
            forward, backward = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
            forward[:, 0] = score[:, 0]
            for t in range(1, longest):
                onward = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + score[:, t]
                forward[:, t] = np.where(there[:, t, None], onward, forward[:, t - 1])
            for t in range(longest - 2, -1, -1):
                onward = np.logaddexp.reduce(steps + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(there[:, t + 1, None], onward, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            likely = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * there
            pairs = np.exp(forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
            size = there.sum()
            slopes = [(seen - np.einsum("ntf,nt->f", x, likely)) / size - penalty * weights, (seen_steps - pairs.sum((0, 1))) / size - penalty * steps]
            for j, (value, slope) in enumerate(zip((weights, steps), slopes)):  # Adam
                moments[j] = 0.9 * moments[j] + 0.1 * slope
                moments[j + 2] = 0.99 * moments[j + 2] + 0.01 * slope**2
                value += 0.1 * moments[j] / (1 - 0.9**k) / (np.sqrt(moments[j + 2] / (1 - 0.99**k)) + 1e-9)
        return cls(weights, steps)


CONTENT_ONLY = LineField(np.r_[-1.0, np.zeros(FEATURES - 1)], np.zeros((2, 2)))


def text_lines(text: str) -> list[bytes]:
    """The lines with a word."""
    return [x for x in text.encode("utf-8", "replace").split(b"\n") if x and not x.isspace()]


def fit_line_field(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, relabelled: int = 2) -> LineField:
    """Train on at most ``documents`` documents labelled good and as many labelled bad, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). Without
    documents of both kinds, every line is content.
    """
    known = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)").distinct()
    lines = F.udf(lambda text: line_features(text_lines(text)).astype("<f4").tobytes(), "binary")
    stretches, bad = [], []
    for quality in (1, 0):
        chosen = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
        texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").orderBy("doc_id", "text")
        for row in texts.select(lines("text").alias("features")).collect():
            features = np.frombuffer(row.features, "<f4").reshape(-1, FEATURES).astype(float)
            for i in range(0, len(features), TRAINING_LINES):
                stretches.append(features[i : i + TRAINING_LINES])
                bad.append(quality == 0)
    if len(set(bad)) < 2:
        return CONTENT_ONLY
    labels_now = [np.full(len(s), int(b)) for s, b in zip(stretches, bad)]
    field = LineField.fit(stretches, labels_now)
    for _ in range(relabelled):
        for i in np.flatnonzero(bad):
            labels_now[i] = field.viterbi(stretches[i])
        if not any(x.any() for x in labels_now):
            break
        field = LineField.fit(stretches, labels_now, field, rounds=40)
    return field


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that the text has twice or more."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    found = np.flatnonzero(count[window] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[found + k] = True
    return int(inside.sum())


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_words long, line_labels string"


def measure(text: str | None, field: LineField) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.split(), text_lines(text)
    labels = field.viterbi(line_features(lines))
    spaces = len(raw) - len(raw.translate(None, b" \t\n\r\x0b\x0c"))
    return (
        len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
        sum(len(line.split()) for line, label in zip(lines, labels) if not label), "".join("CB"[i] for i in labels),
    )


def judge_quality(docs: DataFrame, field: LineField, min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED, min_content: float = MIN_CONTENT) -> DataFrame:
    """Add the struct ``quality`` to each row of ``docs``: counts, line labels and verdict.

    ``line_labels`` has a ``C`` (content) or ``B`` (boilerplate) for each line with a word.
    ``base_failed`` is true for texts under ``min_words`` words and for those with more
    than ``max_repeated`` of their words in repeated three-word windows; ``kept`` is true
    for all others with at least ``min_content`` of their words in content lines.

    Null, empty and blank texts have no words and fail. Rows are judged one by one, so
    repeated rows stay. A column ``quality`` of ``docs`` is replaced.
    """
    names = [x.split()[0] for x in MEASURES.split(", ")]
    measured = F.pandas_udf(lambda texts: pd.DataFrame([measure(t, field) for t in texts], columns=names), MEASURES)
    m = F.col("_measures")
    failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > max_repeated * m["n_words"])
    kept = ~failed & (m["content_words"] >= min_content * m["n_words"])
    out = docs.withColumn("_measures", measured("text"))
    quality = F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), kept.alias("kept"))
    return out.withColumn("quality", quality).drop("_measures")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    field = fit_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, field).select(
        "doc_id", *[f"quality.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words", "line_labels")])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality verdict is to keep them."""
    field = fit_line_field(docs, labels)
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return judge_quality(whole, field).where("quality.kept").select("document.*")
