"""Data-quality jobs over the operational tables.

Every check returns ``(table_name, rule, row_key)`` violations (plus the
offending value or row count where it helps); only a FALSE test is a
violation, so NULL passes every rule except not-null rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import integrity
from ..session import output_dir
from ..sources.schemas import OPERATIONAL_TABLES
from ..sources.snapshots import snapshot_path, write_snapshot
from ..sources.tables import ALL_TABLES, load_tables, typed_row_counts
from .reports import REPORTING_MOMENT

# The tables with activity rows that the quarantine splits.
ACTIVITY_TABLES = ("trip", "stop_time", "ticket", "payment", "delay_log", "capacity_log", "vehicle_log",
                   "fuel_log")


def load_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the twelve tables with their declared schemas and count their rows."""
    return typed_row_counts(spark, root)


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in not-null columns and strings longer than their declared maximum."""
    return integrity.check_columns(load_tables(spark, root), OPERATIONAL_TABLES)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding each."""
    return integrity.check_primary_keys(load_tables(spark, root), OPERATIONAL_TABLES)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose links to routes, stops, vehicles, shapes, trips or tickets point at nothing."""
    return integrity.check_foreign_keys(load_tables(spark, root), OPERATIONAL_TABLES)


def check_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Values that break their declared pattern (vehicle registration numbers)."""
    return integrity.check_patterns(load_tables(spark, root), OPERATIONAL_TABLES)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Status and category values outside their declared value lists."""
    return integrity.check_domains(load_tables(spark, root), OPERATIONAL_TABLES)


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Numbers below their declared lower bounds (non-negative or positive)."""
    return integrity.check_ranges(load_tables(spark, root), OPERATIONAL_TABLES)


def validate_all(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of every table, once per (table, rule, row key), as stored for later jobs."""
    out = output_dir(spark, "violations", root)
    write_snapshot(integrity.validate(load_tables(spark, root), OPERATIONAL_TABLES), out, "violations")
    return spark.read.parquet(snapshot_path(out, "violations"))


def validate_registers(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Every violation in registers, rosters and stored records and of the links between them and the other tables,
    once per (table, rule, row key), as stored for later jobs."""
    out = output_dir(spark, "register_violations", root)
    write_snapshot(integrity.validate_registers(load_tables(spark, root, names=ALL_TABLES), as_of), out, "violations")
    return spark.read.parquet(snapshot_path(out, "violations"))
