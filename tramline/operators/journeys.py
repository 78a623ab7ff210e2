"""How riders move through the timetable: the load of each section of a line, and how early stops can be reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import Tables
from .olap import counted_ticket

START_TIME = 8 * 3600


def not_cancelled(status: str = "status") -> Column:
    """Every status but exactly CANCELLED, an unknown one included."""
    return ~F.col(status).eqNullSafe(F.lit("CANCELLED"))


def section_loads(db: Tables) -> DataFrame:
    """Riders between every two neighbouring stops of each route, directions kept apart.

    A ticket rides from the trip's first call at its boarding stop to the first later call at its alighting stop. Each
    trip's tickets are counted by their pair of stops before they meet its calls, so a crowded trip costs no more than
    its pairs.
    """
    call = F.struct("stop_sequence", "stop_time_id", "stop_id")
    calls = (db.stop_time.filter("stop_sequence IS NOT NULL").groupBy("trip_id")
             .agg(F.array_sort(F.collect_list(call)).getField("stop_id").alias("stops")).filter(F.size("stops") > 1))
    rides = (db.ticket.filter(counted_ticket() & F.col("start_stop_id").isNotNull() & F.col("end_stop_id").isNotNull())
             .groupBy("trip_id", "start_stop_id", "end_stop_id").agg(F.count("*").alias("n"))
             .groupBy("trip_id").agg(F.collect_list(F.struct("start_stop_id", "end_stop_id", "n")).alias("rides")))
    trips = (db.trip.filter(not_cancelled()).select("trip_id", "route_id").join(calls, "trip_id").join(rides, "trip_id", "left"))
    # Calls count from 1. A ride without a later call at its alighting stop ends where it begins.
    boards = lambda r: F.array_position("stops", r["start_stop_id"])
    lasts = lambda r: F.array_position(F.slice("stops", boards(r) + 1, F.size("stops")), r["end_stop_id"])
    placed = trips.withColumn("rides", F.transform(
        F.filter(F.coalesce("rides", F.array()), lambda r: boards(r) > 0),
        lambda r: F.struct(boards(r).alias("first"), (boards(r) + lasts(r)).alias("end"), r["n"].alias("n"))))
    runs = placed.select("route_id", "stops", "rides", F.explode(F.sequence(F.lit(1), F.size("stops") - 1)).alias("at")).select(
        "route_id", F.element_at("stops", F.col("at")).alias("from_stop_id"), F.element_at("stops", F.col("at") + 1).alias("to_stop_id"),
        F.aggregate("rides", F.lit(0).cast("long"), lambda n, r: n + F.when(F.col("at").between(r["first"], r["end"] - 1), r["n"]).otherwise(0))
        .alias("on_board"))
    return runs.groupBy("route_id", "from_stop_id", "to_stop_id").agg(
        F.count("*").alias("runs"), F.sum("on_board").alias("riders"), F.avg("on_board").alias("avg_riders"),
        F.max("on_board").alias("max_riders"))


def zone_travel_times(db: Tables, start: int = START_TIME) -> DataFrame:
    """The earliest arrival at every stop for riders who leave a fare zone at ``start``, per service date.

    Each round takes one more ride: from the stops that the last round reached earlier than before, riders board every
    later trip and leave it at each of its further calls. It ends when no stop is reached earlier. So there are as many
    rounds as the best journey with most changes has rides, and each is a join on the stops and trips concerned.
    """
    trips = db.trip.filter(not_cancelled() & F.col("trip_date").isNotNull()).select("trip_id", "trip_date")
    calls = materialize(db.stop_time.filter("stop_sequence IS NOT NULL AND stop_id IS NOT NULL")
                        .select("trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time").join(trips, "trip_id"))
    zones = db.stops.filter("zone_id IS NOT NULL").select("zone_id", "stop_id").distinct()
    key = ["trip_date", "zone_id", "stop_id"]
    # ``step``: the round in which the stop was first reached that early.
    reached = materialize(calls.select("trip_date", "stop_id").distinct().join(zones, "stop_id")
                          .select(*key, F.lit(start).alias("at"), F.lit(0).alias("step")))
    departures = calls.filter(F.col("departure_time") >= start).select("trip_date", "stop_id", "trip_id", "stop_sequence", "departure_time")
    arrivals = calls.filter(F.col("arrival_time") >= start).select("trip_date", "stop_id", "trip_id", "stop_sequence", "arrival_time")
    step = 0
    while not (newly := reached.filter(F.col("step") == step)).isEmpty():
        step += 1
        boarded = (newly.join(departures, ["trip_date", "stop_id"]).filter("departure_time >= at")
                   .groupBy("zone_id", "trip_id").agg(F.collect_set(F.struct("stop_sequence", "departure_time")).alias("boarded")))
        left = boarded.join(arrivals, "trip_id").filter(F.exists("boarded", lambda b: (
            b["stop_sequence"] < F.col("stop_sequence")) & (b["departure_time"] <= F.col("arrival_time"))))
        found = left.select(*key, F.col("arrival_time").alias("at"), F.lit(step).alias("step"))
        reached = materialize(reached.unionByName(found).groupBy(*key).agg(F.min(F.struct("at", "step")).alias("best")).select(*key, "best.*"))
    return reached.filter("step > 0").select(*key, F.col("at").alias("earliest_arrival"))
