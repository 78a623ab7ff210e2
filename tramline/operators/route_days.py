"""Totals per route and service day, kept current as feeds arrive.

Tickets, delays and load readings arrive in daily batches, often for trips of other days. A refresh adds up only what
arrived since the last one and carries on from the stored totals, so its cost doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import union_all
from ..sources.tables import Tables
from .olap import counted_ticket

KEY = ("route_id", "trip_date")
# What a batch adds to a day. A mean can't be continued, its sum and number can.
SUMS = {"passengers": "bigint", "revenue": "decimal(20,2)", "delay_minutes": "bigint", "load": "bigint", "readings": "bigint"}
STATE = f"route_id string, trip_date date, {', '.join(f'{c} {t}' for c, t in SUMS.items())}, last_batch date"


def arrivals(db: Tables) -> DataFrame:
    """(trip_id, batch, ``SUMS``): what each feed row adds to its trip, by the date on which it arrived.

    Repeated feed rows carry one timestamp, so they arrive in one batch and are dropped there.
    """
    delays, readings = db.unique("delay_log", "trip_id", "delay_minutes", "reported_time"), db.unique(
        "capacity_log", "trip_id", "passenger_count", "recorded_time")
    counted = F.coalesce(counted_ticket(), F.lit(False))
    parts = [
        (db.ticket, F.col("purchase_date"), {"passengers": F.when(counted, 1), "revenue": F.when(counted, F.col("price"))}),
        (delays, F.to_date("reported_time"), {"delay_minutes": F.col("delay_minutes")}),
        (readings, F.to_date("recorded_time"), {"load": F.col("passenger_count"),
                                                "readings": F.when(F.col("passenger_count").isNotNull(), 1)})]
    return union_all([rows.select("trip_id", batch.alias("batch"), *(added.get(c, F.lit(None)).cast(t).alias(c) for c, t in SUMS.items()))
                      for rows, batch, added in parts])


def refreshed(db: Tables, arrived: DataFrame, state: DataFrame) -> DataFrame:
    """(``STATE``, batch): the new totals of every day that a batch of ``arrived`` changes, after each such batch.

    ``state`` holds the totals before these batches, one row per changed route and day. Undated rows come first.
    Rows of unknown trips count nowhere.
    """
    sums = [F.sum(c).cast(t).alias(c) for c, t in SUMS.items()]
    added = (arrived.groupBy("trip_id", "batch").agg(*sums).join(db.trip.select("trip_id", *KEY), "trip_id")
             .groupBy(*KEY, "batch").agg(*sums).withColumn("last_batch", F.col("batch")))
    steps = (added.withColumn("new", F.lit(True))
             .unionByName(state.withColumns({"batch": F.lit(None).cast("date"), "new": F.lit(False)})))
    so_far = Window.partitionBy(*KEY).orderBy("new", F.asc_nulls_first("batch")).rowsBetween(Window.unboundedPreceding, 0)
    return (steps.withColumns({c: F.sum(c).over(so_far).cast(t) for c, t in SUMS.items()} | {"last_batch": F.max("last_batch").over(so_far)})
            .filter("new").drop("new"))


def latest(state: DataFrame, changes: DataFrame) -> DataFrame:
    """``state`` after ``changes``: of each day the totals after its last batch."""
    rows = changes.withColumn("new", F.lit(1)).unionByName(state.withColumns({"batch": F.lit(None).cast("date"), "new": F.lit(0)}))
    newest = F.max_by(F.struct(*SUMS, "last_batch"), F.struct("new", "batch")).alias("totals")
    return rows.groupBy(*KEY).agg(newest).select(*KEY, "totals.*")


def route_days(db: Tables, state: DataFrame) -> DataFrame:
    """One row per route and service day of the timetable, with its totals in ``state``."""
    days = db.trip.groupBy(*KEY).agg(F.count("*").alias("trips"))
    stored = state.withColumnsRenamed({c: f"_{c}" for c in KEY})
    same_day = (F.col("route_id") == F.col("_route_id")) & F.col("trip_date").eqNullSafe(F.col("_trip_date"))
    return days.join(stored, same_day, "left").select(
        *KEY, "trips", F.coalesce("passengers", F.lit(0)).cast("long").alias("passengers"), "revenue",
        F.coalesce("delay_minutes", F.lit(0)).cast("long").alias("delay_minutes"),
        (F.col("load") / F.nullif("readings", F.lit(0))).alias("avg_load"), "last_batch")
