"""Write-time business rules as set-based transformations.

Each rule runs over a whole table (or a batch of new rows) at once; the bulk
operations apply them to the rows they write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .reports import active_trip

# Notice texts. The delay notice exists in the local language (Macedonian)
# and in English; a NULL minute count or reason makes the whole text NULL.
DELAY_NOTICE_LOCAL = ("Возењето доцни ", " мин. Причина: ")
DELAY_NOTICE_ENGLISH = ("Your trip is delayed by ", " min. Reason: ")
CANCELLATION_NOTICE = "Your trip has been cancelled. Reason: "

SEVERE_DELAY = 60  # minutes after which a trip is cancelled


def delay_message(minutes, reason, template=DELAY_NOTICE_LOCAL):
    return F.concat(F.lit(template[0]), F.col(minutes).cast("string"), F.lit(template[1]), F.col(reason))


def expire_tickets(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """The ticket table with VALID tickets bought before yesterday set to EXPIRED."""
    stale = (F.col("status") == "VALID") & (F.col("purchase_date") < F.date_sub(F.lit(as_of.date()), 1))
    return tickets.withColumn("status", F.when(F.coalesce(stale, F.lit(False)), F.lit("EXPIRED"))
                              .otherwise(F.col("status")))


def expired_ticket_changes(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """The tickets that ``expire_tickets`` changes: ticket_id, old_status, new_status."""
    stale = (F.col("status") == "VALID") & (F.col("purchase_date") < F.date_sub(F.lit(as_of.date()), 1))
    return tickets.filter(stale).select("ticket_id", F.col("status").alias("old_status"),
                                        F.lit("EXPIRED").alias("new_status"))


def _ended(as_of: datetime) -> Column:
    return (F.col("status") == "ACTIVE") & (F.col("end_date") < F.lit(as_of.date()))


def expire_passes(passes: DataFrame, as_of: datetime) -> DataFrame:
    """The pass table with ACTIVE passes that ended before the as-of date set to EXPIRED."""
    return passes.withColumn("status", F.when(F.coalesce(_ended(as_of), F.lit(False)), F.lit("EXPIRED"))
                             .otherwise(F.col("status")))


def expired_pass_changes(passes: DataFrame, as_of: datetime) -> DataFrame:
    """The passes that ``expire_passes`` changes: pass_id, old_status, new_status."""
    return passes.filter(_ended(as_of)).select("pass_id", F.col("status").alias("old_status"), F.lit("EXPIRED").alias("new_status"))


def guard_vehicle_deletes(db: Tables, vehicle_ids: DataFrame) -> DataFrame:
    """For each requested vehicle id: blocked when an active trip uses it."""
    busy = db.trip.filter(active_trip()).select("vehicle_id").distinct().withColumn("busy", F.lit(True))
    return (vehicle_ids.select("vehicle_id").join(busy, "vehicle_id", "left")
            .select("vehicle_id", F.coalesce(F.col("busy"), F.lit(False)).alias("blocked")))


def require_active_vehicle(db: Tables, trips: DataFrame) -> DataFrame:
    """Trips whose vehicle is known but not ACTIVE (a NULL status passes)."""
    vehicle = db.vehicle.select("vehicle_id", F.col("status").alias("vehicle_status"))
    return (trips.select("trip_id", "vehicle_id").join(vehicle, "vehicle_id")
            .filter(F.col("vehicle_status").isNotNull() & (F.col("vehicle_status") != "ACTIVE"))
            .select("trip_id", "vehicle_id", "vehicle_status"))


def valid_holders(tickets: DataFrame) -> DataFrame:
    """Distinct (trip_id, passenger_id) pairs holding a ticket of exactly VALID status."""
    return tickets.filter(F.col("status") == "VALID").select("trip_id", "passenger_id").distinct()


def delay_notifications(delays: DataFrame, tickets: DataFrame,
                        template=DELAY_NOTICE_LOCAL) -> DataFrame:
    """One PENDING DELAY notice per delay record and distinct valid ticket holder of its trip.

    The holders are made distinct per (trip, passenger) before the fan-out
    join, so the output is exactly one row per notice.
    """
    return (delays.select("delay_id", "trip_id", "delay_minutes", "delay_reason")
            .join(valid_holders(tickets), "trip_id")
            .select("delay_id", "passenger_id", "trip_id",
                    F.lit("DELAY").alias("notification_type"), F.lit("PENDING").alias("status"),
                    delay_message("delay_minutes", "delay_reason", template).alias("message")))


def severe_delay_cancellations(delays: DataFrame) -> DataFrame:
    """(trip_id, reason): a cancellation for each trip with a delay of ``SEVERE_DELAY`` minutes or more."""
    return (delays.filter(F.col("delay_minutes") >= SEVERE_DELAY).select("trip_id").distinct()
            .withColumn("reason", F.lit("Severe delay")))


def cancellation_notifications(cancelled: DataFrame, tickets: DataFrame) -> DataFrame:
    """``cancelled`` (trip_id, reason, ...) with one PENDING CANCELLATION notice per distinct valid ticket holder."""
    return (cancelled.join(valid_holders(tickets), "trip_id")
            .withColumns({"notification_type": F.lit("CANCELLATION"), "status": F.lit("PENDING"),
                          "message": F.concat(F.lit(CANCELLATION_NOTICE), F.col("reason"))}))


def driver_double_bookings(existing: DataFrame, rows: DataFrame, id_col: str = "driver_schedule_id") -> DataFrame:
    """New roster rows rejected because another row (of the table or the batch)
    with a different id has the same driver and date. A row without an id differs
    from every other. NULL dates never clash."""
    key = ["driver_id", "schedule_date"]
    pool = (existing.select(id_col, *key).unionByName(rows.select(id_col, *key))
            .filter(F.col("schedule_date").isNotNull()))
    per_key = pool.groupBy(*key).agg((F.count_distinct(id_col) + F.count_if(F.col(id_col).isNull())).alias("ids"))
    return rows.join(per_key.filter(F.col("ids") > 1), key, "left_semi")
