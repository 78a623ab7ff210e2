"""Jobs over the registers of people, fares, rosters and stored records, and the requests that change them.

Jobs that depend on the clock take ``as_of``; it defaults to the reporting moment of the delivered extract.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import integrity, olap, operations, reports, rules
from ..session import output_dir
from ..sources.registers import as_stored, read_requests
from ..sources.snapshots import read_snapshot, write_snapshot
from ..sources.tables import ALL_TABLES, Tables, load_tables, table_path
from .reports import REPORTING_MOMENT
from .stores import store_outcome


def _load(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root, names=ALL_TABLES)


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_requests(spark, table_path(root, "request"), kind)


# --------------------------------------------------------------------------- reports

def staff_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Driver and conductor rosters with staff, shift, trip, route and vehicle."""
    return reports.staff_schedule(_load(spark, root))


def active_trips_with_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Active trips of registered drivers, with the driver's name and licence."""
    return reports.active_trips_with_drivers(_load(spark, root))


def trip_manifests(spark: SparkSession, root: str) -> DataFrame:
    """One document per active trip with its driver, vehicle and the named holders of valid tickets."""
    return reports.trip_manifests(_load(spark, root))


def named_ticket_details(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with the names of passenger, type, discount, route and stops."""
    return reports.named_ticket_details(_load(spark, root))


def passenger_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Every passenger with their complaints' number and latest date."""
    return reports.passenger_complaints(_load(spark, root))


def passenger_complaints_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The complaint summary stored as a table, replaced whole on each refresh."""
    folder = output_dir(spark, "materialized_reports", root)
    write_snapshot(passenger_complaints(spark, root), folder, "passenger_complaints")
    return read_snapshot(spark, folder, "passenger_complaints")


def passenger_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Stored notifications with the recipient's name."""
    return reports.passenger_notifications(_load(spark, root))


def passenger_active_passes(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Current passes with holder, zone and days remaining."""
    return reports.passenger_active_passes(_load(spark, root), as_of)


def has_active_pass(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """For every ticket holder, whether they also hold an active pass."""
    db = _load(spark, root)
    return reports.has_active_pass(db, db.ticket.select("passenger_id").distinct(), as_of)


def ticket_prices(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT,
                  semantics: str = olap.REFERENCE) -> DataFrame:
    """The price of every ticket request by its fare rule and discount."""
    db = _load(spark, root)
    requests = _requests(spark, root, "ticket_request").select("request_id", "fare_rule_id", "discount_id")
    return operations.ticket_prices(db.fare_rule, db.discount, requests, as_of, semantics)


def ticket_prices_corrected(spark: SparkSession, root: str) -> DataFrame:
    """As ``ticket_prices``, with unknown, expired and future discounts as 0%."""
    return ticket_prices(spark, root, semantics=olap.CORRECTED)


# --------------------------------------------------------------------------- checks and rules

def check_periods(spark: SparkSession, root: str) -> DataFrame:
    """Discounts, officers, rosters, fares, passes and grants that start after their end."""
    return integrity.check_periods(_load(spark, root), ["discount", "discount_officer", "driver_schedule", "conductor_schedule",
                                                        "fare_rule", "subscription_pass", "passenger_discount"])


def check_not_future(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Hire, birth and registration dates after the as-of date."""
    return integrity.check_not_future(_load(spark, root), ["employee", "passenger"], as_of)


def expire_passes(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Store the pass register with ended passes expired; returns the passes that changed."""
    passes = _load(spark, root).subscription_pass
    write_snapshot(rules.expire_passes(passes, as_of), output_dir(spark, "expired_passes", root), "subscription_pass")
    return rules.expired_pass_changes(passes, as_of)


def driver_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Roster requests for a driver who is already booked, or requested twice, on that date."""
    rows = _requests(spark, root, "roster_request").withColumn("driver_schedule_id", F.lit(None).cast("long"))
    return (rules.driver_double_bookings(_load(spark, root).driver_schedule, rows)
            .select("request_id", "driver_id", "trip_id", "schedule_date"))


# --------------------------------------------------------------------------- requests and notices

def buy_tickets(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Sell the requested tickets; returns each request with its outcome."""
    outcome = operations.buy_tickets(_load(spark, root), _requests(spark, root, "ticket_request"), as_of)
    return store_outcome(spark, outcome, output_dir(spark, "buy_tickets", root)).select(
        "request_id", "ticket_id", "passenger_id", "trip_id", "outcome")


def assign_discounts(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Grant the requested discounts; returns each request with its outcome."""
    outcome = operations.assign_discounts(_load(spark, root), _requests(spark, root, "discount_request"), as_of)
    return store_outcome(spark, outcome, output_dir(spark, "assign_discounts", root)).select(
        "request_id", "passenger_id", "discount_id", "officer_id", "outcome")


def schedule_drivers(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Roster drivers as requested; returns each request with its outcome."""
    outcome = operations.schedule_drivers(_load(spark, root), _requests(spark, root, "roster_request"), as_of)
    return store_outcome(spark, outcome, output_dir(spark, "schedule_drivers", root)).select(
        "request_id", "driver_id", "trip_id", "schedule_date", "outcome")


def store_disruption_notices(spark: SparkSession, root: str, as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Append the notices of all delays and severe-delay cancellations to the stored records.

    Both the new notices, which are returned, and the record table with them replace those of an earlier run.
    """
    db, out = _load(spark, root), output_dir(spark, "disruption_notices", root)
    write_snapshot(operations.disruption_notices(db, as_of), out, "notification")
    notices, records = read_snapshot(spark, out, "notification"), db.file("record")
    write_snapshot(records.unionByName(as_stored("notification", notices, records)), out, "record")
    return notices.select("notification_id", "passenger_id", "trip_id", "delay_log_id", "message", "notification_type",
                          "sent_time", "status")
