"""Analytical jobs over a folder of transit tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions, olap
from ..sources.tables import load_tables


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Hourly calendar from 2024-01-01 to 2026-12-31 00:00 (26,281 rows)."""
    return dimensions.time_dimension(spark)


def fact_transport(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per trip with calendar parts, passengers, revenue, delay and
    occupancy, with the established join multipliers on the totals."""
    return olap.fact_transport(load_tables(spark, root), olap.REFERENCE)


def fact_transport_corrected(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per trip with each child table's own totals."""
    return olap.fact_transport(load_tables(spark, root), olap.CORRECTED)


def transport_cube(spark: SparkSession, root: str) -> DataFrame:
    """All 128 groupings of the trip fact over route, month, year, hour, day
    type, time slot and status."""
    return olap.transport_cube(olap.fact_transport(load_tables(spark, root)))


def schedule_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lateness by route name, start hour and day type (rollup), with the share
    of chronically late trips and a schedule status."""
    return olap.schedule_mismatch(olap.fact_transport(load_tables(spark, root)))


def overcrowding_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy by route, month, hour, day type and time slot (rollup), with
    overcrowding counts and a capacity recommendation."""
    return olap.overcrowding_analysis(olap.fact_transport(load_tables(spark, root)))


def optimization_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Service recommendations pairing overcrowding and lateness rows, repeats included."""
    return olap.optimization_recommendations(olap.fact_transport(load_tables(spark, root)), olap.REFERENCE)


def optimization_recommendations_corrected(spark: SparkSession, root: str) -> DataFrame:
    """One service recommendation per route name, start hour and day type."""
    return olap.optimization_recommendations(olap.fact_transport(load_tables(spark, root)), olap.CORRECTED)


def stop_demand(spark: SparkSession, root: str) -> DataFrame:
    """Stop demand cube (32 groupings) with trip-wide boardings and loads per call."""
    return olap.stop_demand(load_tables(spark, root), olap.REFERENCE)


def stop_demand_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Stop demand cube crediting each stop only with what happened there."""
    return olap.stop_demand(load_tables(spark, root), olap.CORRECTED)


def stop_demand_approx(spark: SparkSession, root: str) -> DataFrame:
    """Stop demand cube with sketch-estimated distinct trips, for very large schedules."""
    return olap.stop_demand_approx(load_tables(spark, root))


def ride_shift_detection(spark: SparkSession, root: str) -> DataFrame:
    """Delayed route-date-hour slots compared with the other delayed slots of the route and hour."""
    return olap.ride_shift_detection(load_tables(spark, root), olap.REFERENCE)


def ride_shift_detection_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Delayed slots compared with the undelayed slots of the same route and hour."""
    return olap.ride_shift_detection(load_tables(spark, root), olap.CORRECTED)
