"""From raw documents to packed training windows, in five stages.

1. Quality rules drop documents that are too short, repetitive or mostly boilerplate.
2. SimHash near-dedup keeps one document of each group of near copies.
3. Suffix-array dedup cuts long strings that the remaining documents share.
4. Benchmark decontamination drops documents that repeat test items.
5. Packing fills training windows with tokens of all sources in proportion.

Each stage takes what its predecessor kept, written as Parquet and read again, so that a
lost executor never costs more than one stage. A stage's output goes once the next one is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.decontamination import drop_leaks
from tramline.llm.packing import pack_documents, tokenizer_path
from tramline.llm.quality import keep_good
from tramline.llm.repeats import drop_repeats
from tramline.llm.simhash import drop_near_duplicates
from tramline.session import delete_folder, shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_dedup),
    ("suffix-array dedup", suffix_array_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each run writes to a new place in the shared folder."""
    to = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{k}")
        docs = spark.read.parquet(f"{to}/{k}")
        if k:
            delete_folder(spark, f"{to}/{k - 1}")
    return docs
