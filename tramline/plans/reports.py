"""Report jobs over a folder of transit tables.

Jobs that depend on the clock take ``as_of``; it defaults to the reporting
moment of the delivered extract.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import olap, reports, rules
from ..session import output_dir
from ..sources.snapshots import write_snapshot
from ..sources.tables import load_tables, table_path

# The moment the delivered extract describes; reports "as of now" use it.
REPORTING_MOMENT = datetime(2024, 2, 15, 8, 0, 0)


def active_trips(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled and in-progress trips of any date with route and vehicle details."""
    return reports.active_trips(load_tables(spark, root))


def route_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Every planned stop call with trip, route and stop, each trip's calls together and in order."""
    return reports.ordered_timetable(load_tables(spark, root))


def trip_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per delayed trip: record count, total, mean and maximum delay, and its distinct reasons."""
    return reports.trip_delays(load_tables(spark, root))


def vehicle_current_location(spark: SparkSession, root: str) -> DataFrame:
    """Latest GPS position of each vehicle with its trip, route and nearby stop names."""
    return reports.vehicle_current_location(load_tables(spark, root))


def ticket_details(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket with price, status, route and boarding and alighting stop names."""
    return reports.ticket_details(load_tables(spark, root))


def revenue_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Ticket revenue per route, a ticket counted once per payment row."""
    return reports.revenue_by_route(load_tables(spark, root), olap.REFERENCE)


def revenue_by_route_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Ticket revenue per route, each ticket counted once."""
    return reports.revenue_by_route(load_tables(spark, root), olap.CORRECTED)


def vehicle_occupancy_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle with load readings: mean and maximum passengers and reading count."""
    return reports.vehicle_occupancy_stats(load_tables(spark, root))


def upcoming_trips_by_stop(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Departure board of all stops: today's active trips from now on, with minutes to go."""
    return reports.upcoming_trips_by_stop(load_tables(spark, root), as_of)


def fuel_consumption(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Per vehicle: refuels, fuel and cost totals and means, last refuel, and the last 30 days."""
    return reports.fuel_consumption(load_tables(spark, root), as_of)


def upcoming_trips_for_stops(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Departure boards for every stop id at once."""
    return reports.upcoming_trips_for_stops(load_tables(spark, root), as_of)


def guard_vehicle_deletes(spark: SparkSession, root: str) -> DataFrame:
    """For every vehicle, whether an active trip blocks deleting it."""
    db = load_tables(spark, root)
    return rules.guard_vehicle_deletes(db, db.vehicle)


def expire_tickets(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Store the ticket table with stale tickets expired; returns the tickets that changed."""
    tickets = load_tables(spark, root).ticket
    write_snapshot(rules.expire_tickets(tickets, as_of), output_dir(spark, "expired_tickets", root), "ticket")
    return rules.expired_ticket_changes(tickets, as_of)


def tickets_basic(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket of a known type with the type's name."""
    types = (spark.read.parquet(table_path(root, "lookup")).filter("kind = 'ticket_type'")
             .select("ticket_type_id", F.col("name").alias("ticket_type")))
    return load_tables(spark, root).ticket.join(types, "ticket_type_id").select(
        "ticket_id", "passenger_id", "trip_id", "ticket_type", "price", "status", "purchase_date")


def require_active_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose known vehicle is not ACTIVE, which the write rule would reject."""
    db = load_tables(spark, root)
    return rules.require_active_vehicle(db, db.trip)


def delay_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One pending delay notice per delay record and distinct valid ticket holder."""
    db = load_tables(spark, root)
    return rules.delay_notifications(db.unique("delay_log", "trip_id", "delay_minutes", "delay_reason"), db.ticket)
