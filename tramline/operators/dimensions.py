"""Dimension tables: the hourly calendar and the vehicle, stop and route lookups
the reports join to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import day_type, time_slot, wall_clock
from ..sources.tables import Tables

CALENDAR_START = datetime(2024, 1, 1)
CALENDAR_END = datetime(2026, 12, 31)


def time_dimension(spark: SparkSession, start: datetime = CALENDAR_START,
                   end: datetime = CALENDAR_END) -> DataFrame:
    """One row per hour from ``start`` to ``end`` inclusive, zone-free.

    Built from ``spark.range`` so the hours are generated in parallel on the
    executors; the month name is right-padded to 9 characters.
    """
    hours = int((end - start).total_seconds() // 3600) + 1
    base = wall_clock(start)
    ts = F.timestamp_add("HOUR", F.col("id"), base)
    return (spark.range(hours).select(ts.alias("date_key"))
            .select(
                "date_key",
                F.year("date_key").alias("year"),
                F.month("date_key").alias("month"),
                F.rpad(F.date_format("date_key", "MMMM"), 9, " ").alias("month_name"),
                F.quarter("date_key").alias("quarter"),
                F.hour("date_key").alias("hour_of_day"),
                day_type(F.to_date("date_key")).alias("day_type"),
                time_slot(F.hour("date_key")).alias("time_slot"),
            ))


def vehicle_info(db: Tables) -> DataFrame:
    """Vehicles with their registration, model, status and the name of their type, NULL for an unknown one."""
    types = db.vehicle_type.select("vehicle_type_id", F.col("type_name").alias("vehicle_type"))
    return (db.vehicle.join(types, "vehicle_type_id", "left")
            .select("vehicle_id", "registration_number", F.col("model").alias("vehicle_model"), "vehicle_type",
                    F.col("status").alias("vehicle_status")))


def driver_info(db: Tables, employed: str = "inner") -> DataFrame:
    """Drivers with their name (first name, a space, last name) and licence.

    With ``employed="left"``, drivers without a known employee stay, without a name.
    """
    employee = db.employee.select("employee_id", "first_name", "last_name")
    return (db.driver.join(employee, "employee_id", employed)
            .select("driver_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("driver_name"),
                    "license_number"))


def stop_info(db: Tables) -> DataFrame:
    """Stops by full key with coordinates and, when the zone register is there, the zone name."""
    stops = db.stops.select("stop_id", "vehicle_type_id", "stop_name", "latitude", "longitude", "zone_id")
    if db.has("zone"):
        return (stops.join(db.zone.select("zone_id", "zone_name"), "zone_id", "left")
                .select("stop_id", "vehicle_type_id", "stop_name", "latitude", "longitude", "zone_name"))
    return stops.select("stop_id", "vehicle_type_id", "stop_name", "latitude", "longitude",
                        F.lit(None).cast("string").alias("zone_name"))
