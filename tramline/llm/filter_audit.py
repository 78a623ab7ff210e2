"""Interaction of document filters: what each one removes, in every order they can be applied.

A filter that looks strict may only repeat another one's work, and one that looks harmless may be the only one
to lose good documents. Both depend on the order. The audit therefore reduces the corpus to cells, the numbers of
documents that fail the same filters, and walks through all orders on the cells alone: a recursive query extends
each prefix of filters by every unused one. The corpus is read once, however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  # per cent of the words
MOST_CAPITALS = 10  # per cent of the characters

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails the filters that look at nothing else."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MOST_CAPITALS * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each language by the set of filters they fail.

    Bit i of ``mask`` stands for the i-th filter of ``text_failures``; the next one is set for copies: texts that a
    document with a smaller doc_id holds too. Copies are found by a 256-bit digest. They share all other bits, so
    the documents of a text are first counted by language, and only these counts meet to find the smallest id.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures(text).values())), F.lit(0))
    copy = 1 << len(text_failures(text))
    facts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                             mask.alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    good, toxic = (F.coalesce(c, F.lit(0)) for c in ("good", "toxic"))
    texts = (facts.join(marks, "doc_id", "left").groupBy("digest", "part", "mask")
             .agg(F.count("*").alias("n"), F.sum(good).alias("good"), F.sum(toxic).alias("toxic"),
                  F.min(F.struct("doc_id", "part", good.alias("good"), toxic.alias("toxic"))).alias("first"))
             .groupBy("digest", "mask").agg(F.min("first").alias("first"),
                                            F.collect_list(F.struct("part", "n", "good", "toxic")).alias("parts")))

    def cell(part: Column, bit: int, n: Column, good: Column, toxic: Column) -> Column:
        return F.struct(part.alias("part"), (F.col("mask") + bit).alias("mask"), n.alias("n"), good.alias("good"),
                        toxic.alias("toxic"))

    copies = F.transform("parts", lambda p: cell(p["part"], copy, p["n"], p["good"], p["toxic"]))
    # The first document of a text is no copy: it moves from one cell to the other.
    first = F.col("first")
    moved = F.array(*(cell(first["part"], bit, F.lit(n).cast("long"), n * first["good"], n * first["toxic"])
                      for bit, n in ((0, 1), (copy, -1))))
    return (texts.select(F.inline(F.concat(copies, moved))).groupBy("part", "mask")
            .agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))))


# Level k of the recursion holds every sequence of k different filters with what its last filter does. ``cells``
# has a row for each part, which holds its masks, 32 at most, with their counts.
ORDERED_STEPS = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS filters, 0 AS applied, 0 AS step, 0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails,
         0L AS good_lost, 0L AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT part, concat(filters, letter), applied | bit, step + 1,
         aggregate(masks, 0L, (s, m) -> s + if(m.mask & (applied | bit) = 0, m.n, 0L)),
         aggregate(masks, 0L, (s, m) -> s + if(m.mask & applied = 0 AND m.mask & bit <> 0, m.n, 0L)),
         aggregate(masks, 0L, (s, m) -> s + if(m.mask & applied <> 0 AND m.mask & bit <> 0, m.n, 0L)),
         aggregate(masks, 0L, (s, m) -> s + if(m.mask = bit, m.n, 0L)),
         aggregate(masks, 0L, (s, m) -> s + if(m.mask & applied = 0 AND m.mask & bit <> 0, m.good, 0L)),
         aggregate(masks, 0L, (s, m) -> s + if(m.mask & applied = 0 AND m.mask & bit <> 0, m.toxic, 0L))
  FROM (SELECT s.part, filters, applied, step, masks, inline(filter(unused, f -> applied & f.bit = 0))
        FROM steps s JOIN {cells} c ON s.part = c.part)
)
SELECT * FROM steps WHERE step > 0
"""


def filter_interactions(cells: DataFrame, letters: str) -> DataFrame:
    """(part, filter_order, step, ``COUNTS``, shapley) for every order of the filters in ``letters``.

    ``cells`` is (part, mask, n, good, toxic), the i-th bit of ``mask`` for the i-th letter. ``shapley`` is what a
    step's filter removes, summed over all orders. A table without rows has no parts and gives no rows.
    """
    unused = F.array(*(F.struct(F.lit(c).alias("letter"), F.lit(1 << i).alias("bit")) for i, c in enumerate(letters)))
    grouped = materialize(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
                          .withColumn("unused", unused))
    steps = materialize(cells.sparkSession.sql(ORDERED_STEPS, cells=grouped))
    orders = (steps.filter(F.col("step") == len(letters))
              .select("part", F.col("filters").alias("filter_order"), F.explode(F.sequence(F.lit(1), "step")).alias("step"))
              .withColumn("filters", F.expr("left(filter_order, step)")))
    in_all_orders = F.sum("removed").over(Window.partitionBy("part", F.expr("right(filters, 1)")))
    return (orders.join(steps.drop("step"), ["part", "filters"])
            .select("part", "filter_order", "step", *COUNTS, in_all_orders.alias("shapley")))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five common quality filters remove from the documents of each language, in all 120 orders.

    One row per part, ``filter_order`` and ``step``, with the number of documents that the step keeps, removes, or
    fails although an earlier step removed them (``redundant``); that no other filter would remove
    (``unique_fails``); and that it removes although they are labelled good or toxic. Null texts count as empty
    and null languages as ''. Empty texts have no words: they fail A and, being equal, all but the first fail E.
    Labels given twice count once; should a doc_id occur twice with one text, one of its rows counts as the copy.
    """
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return filter_interactions(failure_cells(documents, labels), "ABCDE")
