"""Jobs for service planners: section loads, reach of fare zones, crowding ahead, and the timetable for trip planners."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast, gtfs, journeys
from ..session import output_dir
from ..sources.snapshots import read_snapshot, write_snapshot
from ..sources.tables import load_tables
from .reports import REPORTING_MOMENT


def route_section_loads(spark: SparkSession, root: str) -> DataFrame:
    """How many ticket holders ride between every two neighbouring stops of each route."""
    return journeys.section_loads(load_tables(spark, root))


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """For every service date, how early each stop can be reached from each fare zone by riders who start at 08:00."""
    return journeys.zone_travel_times(load_tables(spark, root))


def crowding_forecast(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """How full each coming trip will be, with advice where to add service."""
    return forecast.crowding_forecast(load_tables(spark, root), as_of.date())


def export_gtfs_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the timetable as a GTFS feed and return its calls, one for each line of ``stop_times``.

    Each file of the feed is a folder such as ``stops.txt``, whose parts all begin with the header line.
    """
    out = out or output_dir(spark, "gtfs_feed", root)
    db = load_tables(spark, root)
    write_snapshot(gtfs.feed_calls(db), f"{out}/_work", "calls")
    calls = read_snapshot(spark, f"{out}/_work", "calls")
    for name, rows in gtfs.feed_files(db, calls).items():
        rows.write.mode("overwrite").csv(f"{out}/{name}.txt", header=True, escape='"', emptyValue="")
    return calls
