"""Occupancy forecast of coming trips, from the load readings of earlier ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_type, hour_of_day, time_slot
from ..functions.status import occupancy_recommendation
from ..sources.tables import Tables
from .journeys import not_cancelled

# From coarse to fine, each with the weight of the forecast before it, in trips. Routes differ far more from each other
# than the times of day on one route do.
LEVELS = ((["route_id"], 1), (["route_id", "day_type", "time_slot"], 20))


def trip_occupancy(db: Tables) -> DataFrame:
    """(trip_id, occupancy): the mean load of each trip with readings, in percent of its own vehicle's capacity."""
    loads = (db.unique("capacity_log", "trip_id", "passenger_count").groupBy("trip_id")
             .agg(F.avg("passenger_count").alias("load")).filter("load IS NOT NULL"))
    capacity = db.vehicle.filter("capacity > 0").select("vehicle_id", "capacity")
    return (loads.join(db.trip.select("trip_id", "vehicle_id"), "trip_id").join(capacity, "vehicle_id")
            .select("trip_id", (100 * F.col("load") / F.col("capacity")).alias("occupancy")))


def crowding_forecast(db: Tables, as_of: date) -> DataFrame:
    """The expected occupancy of every trip from ``as_of`` on, and what to do about it.

    A trip is expected to be as full as earlier trips of its route at such times. The fewer those are, the more the mean
    of the whole route counts, and likewise the mean of all trips for a route with few. Without any history the forecast
    is 0.
    """
    trips = db.trip.select("trip_id", "route_id", "trip_date", "status", day_type("trip_date").alias("day_type"),
                           time_slot(hour_of_day("start_time")).alias("time_slot"))
    past = trips.filter(F.col("trip_date") < F.lit(as_of)).join(trip_occupancy(db), "trip_id")
    # One row for each route, day type and time slot; the coarser sums are taken from these.
    cells = past.groupBy(*LEVELS[-1][0]).agg(F.sum("occupancy").alias("total"), F.count("*").alias("n"))
    overall = cells.agg(F.sum("total") / F.sum("n")).scalar()
    forecast = trips.filter((F.col("trip_date") >= F.lit(as_of)) & not_cancelled()).withColumn("expected", overall)
    for level, prior in LEVELS:
        known = cells.groupBy(*level).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        nearer = (F.col("total") + prior * F.col("expected")) / (F.col("n") + prior)
        forecast = forecast.join(known, level, "left").withColumn("expected", F.coalesce(nearer, "expected")).drop("total", "n")
    expected = F.greatest(F.coalesce("expected", F.lit(0.0)), F.lit(0.0))
    return forecast.select("trip_id", expected.alias("predicted_occupancy"), occupancy_recommendation(expected).alias("recommendation"))
