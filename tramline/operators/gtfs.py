"""The timetable as a GTFS feed (General Transit Feed Specification), the format that trip planners read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import format_time_of_day
from ..sources.tables import Tables
from .journeys import not_cancelled

# GTFS route types by vehicle type: bus, tram, trolleybus, minibus.
ROUTE_TYPES = {1: 3, 2: 0, 3: 11, 4: 3}
BUS = 3


def feed_stop_id(stop: str, vehicle_type: str) -> Column:
    """A stop serves each vehicle type at a place of its own, so both make up its id."""
    return F.concat_ws("_", stop, vehicle_type)


def service_time(time_of_day: str, start: str = "start_time") -> Column:
    """A time as ``HH:MM:SS`` from midnight of the trip's date; what lies before its start belongs to the next day. NULL stays."""
    t = F.col(time_of_day)
    return F.when(t.isNotNull(), format_time_of_day(t + F.when(t < F.col(start), 86400).otherwise(0)))


def feed_calls(db: Tables) -> DataFrame:
    """The calls of all trips that a planner can use: dated, on a known route, with two or more calls at known stops."""
    stops = db.stops.select("stop_id", F.col("vehicle_type_id").alias("stop_vt")).distinct()
    calls = (db.stop_time.filter("stop_sequence IS NOT NULL")
             .select("stop_time_id", "trip_id", "stop_id", "stop_vt", "stop_sequence", "arrival_time", "departure_time")
             .join(stops, ["stop_id", "stop_vt"], "left_semi"))
    served = calls.groupBy("trip_id").agg(F.count("*").alias("n")).filter("n > 1").select("trip_id")
    trips = (db.trip.filter(not_cancelled() & F.col("trip_date").isNotNull() & F.col("start_time").isNotNull())
             .join(db.route, "route_id", "left_semi").join(served, "trip_id", "left_semi").select("trip_id", "start_time"))
    return calls.join(trips, "trip_id").select(
        "stop_time_id", "trip_id", feed_stop_id("stop_id", "stop_vt").alias("stop_id"), "stop_sequence",
        service_time("arrival_time").alias("arrival_time"), service_time("departure_time").alias("departure_time"))


def feed_files(db: Tables, calls: DataFrame) -> dict[str, DataFrame]:
    """The feed's files by name, for the stored result of ``feed_calls``. They hold what its trips use and nothing else.

    A trip whose shape has no points names none.
    """
    trips = db.trip.join(calls.select("trip_id").distinct(), "trip_id", "left_semi")
    shapes = db.shape_point.dropDuplicates(["shape_id", "shape_pt_sequence"]).join(trips, "shape_id", "left_semi")
    drawn = shapes.select("shape_id", F.col("shape_id").alias("drawn")).distinct()
    day = F.date_format("trip_date", "yyyyMMdd")
    stop = db.stops.dropDuplicates(["stop_id", "vehicle_type_id"]).select(
        feed_stop_id("stop_id", "vehicle_type_id").alias("stop_id"), F.trim("stop_name").alias("stop_name"),
        F.col("latitude").alias("stop_lat"), F.col("longitude").alias("stop_lon"), "zone_id")
    types = F.create_map(*[F.lit(x) for pair in ROUTE_TYPES.items() for x in pair])
    return {
        "stops": stop.join(calls, "stop_id", "left_semi"),
        "routes": db.route.join(trips, "route_id", "left_semi").select(
            "route_id", F.trim("route_name").alias("route_long_name"),
            F.coalesce(F.try_element_at(types, "vehicle_type_id"), F.lit(BUS)).alias("route_type")),
        "trips": trips.join(drawn, "shape_id", "left").select(
            "route_id", day.alias("service_id"), "trip_id", "trip_headsign", "direction_id", F.col("drawn").alias("shape_id"),
            F.when(F.col("wheelchair_accessible") == 1, 1).when(F.col("wheelchair_accessible") == 0, 2).otherwise(0).alias("wheelchair_accessible")),
        "stop_times": calls.select("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
        "shapes": shapes.select("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"),
        "calendar_dates": trips.select(day.alias("service_id"), day.alias("date"), F.lit(1).alias("exception_type")).distinct(),
    }
