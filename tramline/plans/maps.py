"""Map dataset jobs: stop status points, demand profiles, shape samples and
route polylines, each over all stops or shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import maps, olap
from ..sources.tables import load_tables

SAMPLE_SIZE = 300
SAMPLE_SEED = 0


def stop_status_map(spark: SparkSession, root: str) -> DataFrame:
    """Every stops row with each demand status its stop id's cells carry (OK when none)."""
    db = load_tables(spark, root)
    return maps.stop_status_map(db, olap.stop_demand(db, olap.REFERENCE, ("stop_id", "month", "hour_of_day", "day_type")),
                                olap.REFERENCE)


def stop_status_map_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Every stops row with the most frequent status of its finest corrected demand cells."""
    db = load_tables(spark, root)
    return maps.stop_status_map(db, olap.stop_demand(db, olap.CORRECTED, olap.DEMAND_DIMENSIONS), olap.CORRECTED)


def stop_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stop, 24 zero-filled hours counting its demand rows on weekdays and weekends."""
    return maps.stop_hourly_profile(
        olap.stop_demand(load_tables(spark, root), present=("stop_id", "hour_of_day", "day_type")))


def stop_monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stop and month present, the number of its demand rows."""
    return maps.stop_monthly_profile(olap.stop_demand(load_tables(spark, root), present=("stop_id", "month")))


def stop_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per stop, the number of its demand rows in each status."""
    return maps.stop_status_breakdown(olap.stop_demand(load_tables(spark, root), present=("stop_id",)))


def stop_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """One nested demand document per stop id: hourly, monthly and status lists."""
    db = load_tables(spark, root)
    return maps.stop_demand_profile(db, olap.stop_demand(db, present=("stop_id",)))


def stop_demand_profile_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Per-stop documents over finest-grain corrected demand cells: hourly and
    monthly boardings (WORKDAY feeding weekday) and the status of each cell."""
    db = load_tables(spark, root)
    return maps.stop_demand_profile(db, olap.stop_demand(db, olap.CORRECTED, olap.DEMAND_DIMENSIONS),
                                    semantics=olap.CORRECTED)


def sample_shapes(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """All points of ``n`` shapes picked repeatably for a seed, in sequence order."""
    return maps.sample_shapes(load_tables(spark, root), n, seed)


def route_geometries(spark: SparkSession, root: str) -> DataFrame:
    """One polyline per shape with the route it shows and how many trips use it."""
    return maps.route_geometries(load_tables(spark, root))


def route_map(spark: SparkSession, root: str) -> DataFrame:
    """Route polylines with the shown route's average occupancy and delay and a recommendation."""
    db = load_tables(spark, root)
    return maps.route_map(db, olap.fact_transport(db))
