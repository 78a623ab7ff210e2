"""Snapshots: derived tables stored as Parquet folders.

A snapshot is written whole with ``mode("overwrite")``: Spark's commit
protocol writes task output to a staging area and publishes it at job
commit, so a rerun after an interrupted run replaces partial output instead
of adding to it, and a lost executor only re-runs its tasks. Readers of a
snapshot see the stored rows, which also cuts the lineage of long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLES


def snapshot_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_snapshot(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    path = snapshot_path(folder, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored snapshot; model tables are read with their declared schema."""
    path = snapshot_path(folder, name)
    if name in TABLES:
        # Folder partition columns (such as a day split) are not part of the table.
        return spark.read.schema(TABLES[name].schema).parquet(path).select(*TABLES[name].column_names)
    return spark.read.parquet(path)


def store_all(spark: SparkSession, folder: str, frames: dict[str, DataFrame],
              count_column: str = "row_count") -> DataFrame:
    """Write each frame as a snapshot and return (dataset, count) of what was stored.

    The counts are read back from the stored files, so they describe what a
    later job will find there.
    """
    for name, df in frames.items():
        write_snapshot(df, folder, name)
    return stored_counts(spark, folder, list(frames), count_column)


def stored_counts(spark: SparkSession, folder: str, names: list[str], count_column: str = "row_count") -> DataFrame:
    parts = [spark.read.parquet(snapshot_path(folder, n)).groupBy()
             .agg(F.count(F.lit(1)).cast("long").alias(count_column))
             .select(F.lit(n).alias("dataset"), count_column) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
