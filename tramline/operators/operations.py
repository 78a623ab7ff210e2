"""Bulk operations: batches of requests applied as set-based DataFrame jobs.

Every operation takes the current tables and a DataFrame of requests, each
with a ``request_seq`` that fixes the order in which a clerk would have
applied them one at a time, and returns an :class:`Outcome`: the changed
tables as new DataFrames and one result row per request. A rejected request
changes nothing and carries the first reason that applies.

Batch equals sequential: for every conflict key the winner is the lowest
``request_seq`` that passes every other check; later requests for the key see
it taken, and an invalid request never blocks a later valid one. Conflict
resolution is a grouped ``min`` per key (partially aggregated), never a sort
of the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import union_all
from ..functions.calendar import wall_clock
from ..session import materialize
from ..sources.registers import REGISTERS
from ..sources.schemas import TABLES
from ..sources.tables import Tables
from .olap import CORRECTED, REFERENCE, _check_semantics
from .reports import seconds_of_day
from .rules import (
    DELAY_NOTICE_ENGLISH,
    DELAY_NOTICE_LOCAL,
    cancellation_notifications,
    delay_message,
    delay_notifications,
    severe_delay_cancellations,
    valid_holders,
)

ACCEPTED = "accepted"


@dataclass
class Outcome:
    """Result of a bulk operation: new table snapshots and per-request results."""

    tables: dict[str, DataFrame]
    results: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def rejected(self) -> DataFrame:
        return self.results.filter(F.col("outcome") != ACCEPTED)


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is true, else NULL."""
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def resolve_conflicts(requests: DataFrame, key: list[str], own_failure: Column, taken: Column,
                      taken_reason: str) -> DataFrame:
    """Outcome per request when requests compete for ``key``.

    ``taken`` marks a key already held before the batch; ``own_failure`` is the
    first failing check that does not depend on the batch. The winner for a
    key is its lowest ``request_seq`` that is not taken and has no failure;
    every later request for the key is rejected with ``taken_reason``.
    """
    r = requests.withColumn("_own", own_failure).withColumn("_taken", F.coalesce(taken, F.lit(False)))
    winners = (r.filter(F.col("_own").isNull() & ~F.col("_taken"))
               .groupBy(*key).agg(F.min("request_seq").alias("_winner")))
    r = r.join(winners, key, "left")
    later = F.col("_winner").isNotNull() & (F.col("request_seq") > F.col("_winner"))
    outcome = (F.when(F.col("_taken") | later, F.lit(taken_reason))
               .when(F.col("_own").isNotNull(), F.col("_own"))
               .otherwise(F.lit(ACCEPTED)))
    # The judged batch feeds both the results and every changed table.
    return materialize(r.withColumn("outcome", outcome).drop("_own", "_taken", "_winner"))


def assign_ids(existing: DataFrame, rows: DataFrame, id_col: str, order_col: str = "request_seq",
               buckets: int | None = None, existing_col: str | None = None) -> DataFrame:
    """Give ``rows`` distinct ids (column ``id_col``) above the current maximum
    of ``existing`` (column ``existing_col``, default ``id_col``), in
    ``order_col`` order.

    Rows are range-partitioned on the order column into buckets (as many as the
    session has shuffle partitions); each bucket numbers its rows and adds the
    count of rows in earlier buckets, so no single task ever numbers the whole
    batch. The bucketed rows are stored first: range bounds come from a sample,
    so computing them twice could put a row into two different buckets.
    """
    buckets = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The current maximum enters as bucket -1, so each bucket's running offset
    # starts above it.
    base = existing.agg(F.coalesce(F.max(existing_col or id_col), F.lit(0)).cast("long").alias("_size")) \
        .select(F.lit(-1).alias("_bucket"), "_size")
    ranged = materialize(rows.repartitionByRange(buckets, order_col).withColumn("_bucket", F.spark_partition_id()))
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).cast("long").alias("_size"))
    offsets = (sizes.unionByName(base)
               .select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_offset"))
               .filter(F.col("_bucket") >= 0))
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    return (ranged.join(offsets, "_bucket")
            .withColumn(id_col, (F.col("_offset") + rn).cast("long"))
            .drop("_bucket", "_offset"))


def _numbered(db: Tables, table: str, rows: DataFrame, order_col: str = "request_seq") -> DataFrame:
    """``rows`` with new ids for ``table``. Registers that are stored in one file share their ids."""
    key = TABLES[table].key[0]
    if table in REGISTERS and not db.supplied(table):
        file, stored = REGISTERS[table]
        return assign_ids(db.file(file), rows, key, order_col, existing_col=stored[key])
    return assign_ids(db[table], rows, key, order_col)


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns in order, typed as declared."""
    cols = []
    for c in TABLES[table].columns:
        if c.name in df.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def apply_defaults(table: str, rows: DataFrame, as_of: datetime) -> DataFrame:
    """Complete new rows that omit columns: declared defaults fill omitted
    columns (``today``/``now`` from ``as_of``); explicit NULLs stay NULL."""
    cols = []
    for c in TABLES[table].columns:
        if c.name in rows.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.has_default and c.default == "now":
            cols.append(wall_clock(as_of).cast(c.dtype).alias(c.name))
        elif c.has_default:
            value = as_of.date() if c.default == "today" else c.default
            cols.append(F.lit(value).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def _flag(df: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
    """Left-join a presence flag for ``keys`` (deduplicated) onto ``df``."""
    return df.join(keys.select(*on).distinct().withColumn(name, F.lit(True)), on, "left") \
        .withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _queued(db: Tables, notices: DataFrame, *order: str) -> dict[str, DataFrame]:
    """The notification table with ``notices`` appended under new ids, in ``order``; nothing where that table is absent."""
    if not db.has("notification"):
        return {}
    numbered = _numbered(db, "notification", notices.withColumn("_order", F.struct(*order)), "_order")
    return {"notification": _conform(db.notification, "notification").unionByName(_conform(numbered, "notification"))}


# --------------------------------------------------------------------------- trips

def add_trips(db: Tables, requests: DataFrame, as_of: datetime) -> Outcome:
    """Append new SCHEDULED trips.

    Checks in order: trip_exists (the id is taken, by the table or an earlier
    accepted request), no_route, no_vehicle, no_driver, vehicle_not_active (a
    known status other than exactly ACTIVE). Accepted trips get no shape and
    no vehicle type.
    """
    r = _flag(requests, db.trip.select("trip_id"), ["trip_id"], "_exists")
    r = _flag(r, db.route.select("route_id"), ["route_id"], "_route")
    r = _flag(r, db.driver.select("driver_id"), ["driver_id"], "_driver")
    vehicles = db.vehicle.select("vehicle_id", F.col("status").alias("_vstatus")).withColumn("_vehicle", F.lit(True))
    r = r.join(vehicles, "vehicle_id", "left").withColumn("_vehicle", F.coalesce(F.col("_vehicle"), F.lit(False)))
    own = first_failure([
        ("no_route", ~F.col("_route")),
        ("no_vehicle", ~F.col("_vehicle")),
        ("no_driver", ~F.col("_driver")),
        ("vehicle_not_active", F.col("_vstatus").isNotNull() & (F.col("_vstatus") != "ACTIVE")),
    ])
    judged = resolve_conflicts(r, ["trip_id"], own, F.col("_exists"), "trip_exists")
    accepted = judged.filter(F.col("outcome") == ACCEPTED)
    given = [c for c in ("trip_date", "start_time", "end_time", "trip_headsign") if c in requests.columns]
    new_trips = apply_defaults("trip", accepted.select(
        "trip_id", "route_id", "vehicle_id", "driver_id", *given, F.lit("SCHEDULED").alias("status")), as_of)
    trip = _conform(db.trip, "trip").unionByName(new_trips)
    keep = [c for c in requests.columns]
    return Outcome({"trip": trip}, judged.select(*keep, "outcome"))


def complete_trips(db: Tables, requests: DataFrame, as_of: datetime) -> Outcome:
    """Complete IN_PROGRESS trips: status COMPLETED, end time now, and their
    VALID tickets become USED. A second request for the same trip finds it
    completed and is rejected as not_in_progress."""
    status = db.trip.select("trip_id", F.col("status").alias("_status"))
    r = requests.join(status, "trip_id", "left")
    own = first_failure([("not_in_progress", F.coalesce(F.col("_status") != "IN_PROGRESS", F.lit(True)))])
    judged = resolve_conflicts(r, ["trip_id"], own, F.lit(False), "not_in_progress")
    done = judged.filter(F.col("outcome") == ACCEPTED).select("trip_id").distinct().withColumn("_done", F.lit(True))
    trip = (db.trip.join(done, "trip_id", "left")
            .withColumn("status", F.when(F.col("_done"), F.lit("COMPLETED")).otherwise(F.col("status")))
            .withColumn("end_time", F.when(F.col("_done"), F.lit(seconds_of_day(as_of))).otherwise(F.col("end_time")))
            .drop("_done"))
    t = db.ticket.join(done, "trip_id", "left")
    used = F.coalesce(F.col("_done"), F.lit(False)) & (F.col("status") == "VALID")
    t = t.withColumn("_used", used)
    ticket = t.withColumn("status", F.when(F.col("_used"), F.lit("USED")).otherwise(F.col("status"))) \
        .drop("_done", "_used")
    counts = t.filter("_used").groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
    results = (judged.join(counts, "trip_id", "left")
               .select(*requests.columns, "outcome",
                       F.when(F.col("outcome") == ACCEPTED, F.coalesce(F.col("_n"), F.lit(0)))
                       .otherwise(F.lit(0)).cast("long").alias("tickets_used")))
    return Outcome({"trip": _conform(trip, "trip"), "ticket": _conform(ticket, "ticket")}, results)


def cancel_trips(db: Tables, requests: DataFrame, as_of: datetime) -> Outcome:
    """Cancel trips and queue a PENDING CANCELLATION notice per distinct VALID
    ticket holder. No checks: an unknown trip changes nothing. Tickets stay
    VALID, so every request notifies again. The notices are appended to the
    notification table where it is supplied."""
    known = _flag(requests, db.trip.select("trip_id"), ["trip_id"], "applied")
    hit = requests.select("trip_id").distinct().withColumn("_hit", F.lit(True))
    trip = (db.trip.join(hit, "trip_id", "left")
            .withColumn("status", F.when(F.col("_hit"), F.lit("CANCELLED")).otherwise(F.col("status")))
            .drop("_hit"))
    notices = (cancellation_notifications(requests.select("request_seq", "trip_id", "reason"), db.ticket)
               .select("request_seq", "passenger_id", "trip_id", F.lit(None).cast("long").alias("delay_log_id"), "message",
                       "notification_type", wall_clock(as_of).alias("sent_time"), "status"))
    per_request = notices.groupBy("request_seq").agg(F.count(F.lit(1)).alias("_n"))
    results = (known.join(per_request, "request_seq", "left")
               .select(*requests.columns, "applied",
                       F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("notices")))
    return Outcome({"trip": _conform(trip, "trip"), **_queued(db, notices, "request_seq", "passenger_id")}, results,
                   {"new_notifications": notices})


# --------------------------------------------------------------------------- delays

def report_delays(db: Tables, requests: DataFrame, as_of: datetime, semantics: str = REFERENCE) -> Outcome:
    """Record delays, set their trips DELAYED and notify VALID ticket holders.

    Checks in order: no_trip, no_stop (stop id NULL or unknown under any
    vehicle type). ``reference`` notifies each holder twice, first in the
    local language (the write rule on the delay log) and then in English
    (the procedure); ``corrected`` sends the English notice once. The notices
    are appended to the notification table where it is supplied.
    """
    _check_semantics(semantics)
    r = _flag(requests, db.trip.select("trip_id"), ["trip_id"], "_trip")
    r = _flag(r, db.stops.select("stop_id"), ["stop_id"], "_stop")
    r = r.withColumn("outcome", F.coalesce(first_failure([
        ("no_trip", ~F.col("_trip")),
        ("no_stop", F.col("stop_id").isNull() | ~F.col("_stop")),
    ]), F.lit(ACCEPTED))).drop("_trip", "_stop")
    r = materialize(r)
    accepted = r.filter(F.col("outcome") == ACCEPTED)
    new_delays = materialize(assign_ids(db.delay_log, accepted, "new_delay_id", existing_col="delay_id"))
    delay_rows = new_delays.select(
        F.col("new_delay_id").alias("delay_id"), "trip_id", "stop_id", "stop_vt", "delay_minutes", "delay_reason",
        wall_clock(as_of).alias("reported_time"))
    delay_log = _conform(db.delay_log, "delay_log").unionByName(_conform(delay_rows, "delay_log"))
    hit = accepted.select("trip_id").distinct().withColumn("_hit", F.lit(True))
    trip = (db.trip.join(hit, "trip_id", "left")
            .withColumn("status", F.when(F.col("_hit"), F.lit("DELAYED")).otherwise(F.col("status")))
            .drop("_hit"))
    holders = valid_holders(db.ticket)
    templates = [(0, DELAY_NOTICE_LOCAL), (1, DELAY_NOTICE_ENGLISH)] if semantics == REFERENCE \
        else [(1, DELAY_NOTICE_ENGLISH)]
    texts = F.array(*(F.struct(F.lit(order).alias("notice_order"), delay_message("delay_minutes", "delay_reason", template).alias("message"))
                      for order, template in templates))
    notices = (new_delays.select("request_seq", "trip_id", F.col("new_delay_id").alias("delay_log_id"), texts.alias("texts"))
               .join(holders, "trip_id").select("*", F.inline("texts"))
               .select("request_seq", "notice_order", "passenger_id", "trip_id", "delay_log_id", "message",
                       F.lit("DELAY").alias("notification_type"), wall_clock(as_of).alias("sent_time"),
                       F.lit("PENDING").alias("status")))
    # A request's notices are as many as the holders of its trip, so they needn't be written out to be counted.
    per_trip = holders.groupBy("trip_id").agg((len(templates) * F.count(F.lit(1))).alias("_n"))
    notified = F.when(F.col("outcome") == ACCEPTED, F.col("_n"))
    results = (r.join(per_trip, "trip_id", "left")
               .select(*requests.columns, "outcome", F.coalesce(notified, F.lit(0)).cast("long").alias("notices")))
    queued = _queued(db, notices, "request_seq", "notice_order", "passenger_id")
    return Outcome({"delay_log": delay_log, "trip": _conform(trip, "trip"), **queued}, results,
                   {"new_notifications": notices, "new_delays": delay_rows})


def disruption_notices(db: Tables, as_of: datetime) -> DataFrame:
    """New notification rows for every delay record and for every trip that a severe delay cancels.

    Each valid ticket holder gets one notice per delay record and one per cancellation. Repeated records count once.
    The ids follow the highest one given, without gaps.
    """
    delays = db.unique("delay_log", "trip_id", "delay_minutes", "delay_reason")
    delayed = delay_notifications(delays, db.ticket).withColumnRenamed("delay_id", "delay_log_id")
    cancelled = (cancellation_notifications(severe_delay_cancellations(delays), db.ticket).drop("reason")
                 .withColumn("delay_log_id", F.lit(None).cast("long")))
    notices = delayed.unionByName(cancelled).withColumn("sent_time", wall_clock(as_of))
    order = F.struct("notification_type", "delay_log_id", "trip_id", "passenger_id")
    return _conform(_numbered(db, "notification", notices.withColumn("_order", order), "_order"), "notification")


# --------------------------------------------------------------------------- tickets

def refund_tickets(db: Tables, requests: DataFrame) -> Outcome:
    """Refund VALID tickets: the ticket and every payment of it, whatever its
    status, become REFUNDED; the refunded amount is the ticket's price."""
    tix = db.ticket.select("ticket_id", F.col("status").alias("_status"), F.col("price").alias("_price"))
    r = requests.join(tix, "ticket_id", "left")
    own = first_failure([("not_valid", F.coalesce(F.col("_status") != "VALID", F.lit(True)))])
    judged = resolve_conflicts(r, ["ticket_id"], own, F.lit(False), "not_valid")
    done = judged.filter(F.col("outcome") == ACCEPTED).select("ticket_id").distinct().withColumn("_done", F.lit(True))
    ticket = (db.ticket.join(done, "ticket_id", "left")
              .withColumn("status", F.when(F.col("_done"), F.lit("REFUNDED")).otherwise(F.col("status")))
              .drop("_done"))
    p = db.payment.join(done, "ticket_id", "left")
    payment = (p.withColumn("payment_status", F.when(F.col("_done"), F.lit("REFUNDED"))
                            .otherwise(F.col("payment_status"))).drop("_done"))
    counts = p.filter(F.col("_done")).groupBy("ticket_id").agg(F.count(F.lit(1)).alias("_n"))
    ok = F.col("outcome") == ACCEPTED
    results = (judged.join(counts, "ticket_id", "left")
               .select(*requests.columns, "outcome",
                       F.when(ok, F.col("_price")).cast("decimal(8,2)").alias("amount"),
                       F.when(ok, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
                       .alias("payments_refunded")))
    return Outcome({"ticket": _conform(ticket, "ticket"), "payment": _conform(payment, "payment")}, results)


def ticket_prices(fares: DataFrame, discounts: DataFrame, requests: DataFrame, as_of: datetime,
                  semantics: str = REFERENCE) -> DataFrame:
    """Price per request: the fare less an optional percentage discount,
    rounded half up to 2 places; NULL for an unknown fare.

    A discount applies while ``valid_to`` is NULL or not past. ``reference``
    prices a request whose discount is unknown or expired as NULL;
    ``corrected`` treats an unknown, expired or not yet valid discount as 0%.
    """
    _check_semantics(semantics)
    today = F.lit(as_of.date())
    f = fares.select("fare_rule_id", F.col("price").alias("_fare"))
    d = discounts.select("discount_id", F.col("discount_percentage").alias("_pct"),
                         F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    r = requests.join(f, "fare_rule_id", "left").join(d, "discount_id", "left")
    current = F.col("_to").isNull() | (F.col("_to") >= today)
    if semantics == REFERENCE:
        pct = F.when(F.col("discount_id").isNull(), F.lit(0)).when(current, F.col("_pct"))
    else:
        started = F.col("_from").isNull() | (F.col("_from") <= today)
        pct = F.coalesce(F.when(current & started, F.col("_pct")), F.lit(0))
    pct = pct.cast("decimal(5,2)")
    price = F.round(F.col("_fare") * (F.lit(100) - pct) / F.lit(100), 2).cast("decimal(8,2)")
    return r.select(*requests.columns, price.alias("price"))


def buy_tickets(db: Tables, requests: DataFrame, as_of: datetime, semantics: str = REFERENCE) -> Outcome:
    """Sell tickets: checks ticket_exists (taken by the table or an earlier
    accepted request), no_passenger, no_trip; the trip's status is not
    checked. Accepted tickets are VALID, bought today, with no stops and no
    payment. ``reference`` stores no price; ``corrected`` prices the ticket
    from its fare rule and discount."""
    _check_semantics(semantics)
    r = _flag(requests, db.ticket.select("ticket_id"), ["ticket_id"], "_exists")
    r = _flag(r, db.passenger.select("passenger_id"), ["passenger_id"], "_passenger")
    r = _flag(r, db.trip.select("trip_id"), ["trip_id"], "_trip")
    own = first_failure([("no_passenger", ~F.col("_passenger")), ("no_trip", ~F.col("_trip"))])
    judged = resolve_conflicts(r, ["ticket_id"], own, F.col("_exists"), "ticket_exists")
    accepted = judged.filter(F.col("outcome") == ACCEPTED)
    if semantics == CORRECTED:
        accepted = ticket_prices(db.fare_rule, db.discount, accepted, as_of, CORRECTED)
    else:
        accepted = accepted.withColumn("price", F.lit(None).cast("decimal(8,2)"))
    new = apply_defaults("ticket", accepted.select(
        "ticket_id", "passenger_id", "trip_id", "ticket_type_id", "fare_rule_id", "discount_id", "price",
        F.lit(as_of.date()).alias("purchase_date"), F.lit("VALID").alias("status")), as_of)
    ticket = _conform(db.ticket, "ticket").unionByName(new)
    return Outcome({"ticket": ticket}, judged.select(*requests.columns, "outcome"))


def assign_discounts(db: Tables, requests: DataFrame, as_of: datetime) -> Outcome:
    """Grant discounts: checks no_passenger, no_discount, no_officer and
    already_active (the passenger already holds that discount ACTIVE, whatever
    its expiry; an earlier accepted request in the batch counts). Accepted
    grants are ACTIVE and dated today."""
    active = db.passenger_discount.filter(F.col("status") == "ACTIVE").select("passenger_id", "discount_id")
    r = _flag(requests, active, ["passenger_id", "discount_id"], "_active")
    r = _flag(r, db.passenger.select("passenger_id"), ["passenger_id"], "_passenger")
    r = _flag(r, db.discount.select("discount_id"), ["discount_id"], "_discount")
    r = _flag(r, db.discount_officer.select("officer_id"), ["officer_id"], "_officer")
    own = first_failure([("no_passenger", ~F.col("_passenger")), ("no_discount", ~F.col("_discount")),
                         ("no_officer", ~F.col("_officer"))])
    judged = resolve_conflicts(r, ["passenger_id", "discount_id"], own, F.col("_active"), "already_active")
    accepted = judged.filter(F.col("outcome") == ACCEPTED)
    rows = _numbered(db, "passenger_discount", accepted)
    new = apply_defaults("passenger_discount", rows.select(
        "passenger_discount_id", "passenger_id", "discount_id", "officer_id", "expiry_date",
        F.lit(as_of.date()).alias("assigned_date"), F.lit("ACTIVE").alias("status")), as_of)
    grants = _conform(db.passenger_discount, "passenger_discount").unionByName(new)
    return Outcome({"passenger_discount": grants}, judged.select(*requests.columns, "outcome"))


def schedule_drivers(db: Tables, requests: DataFrame, as_of: datetime) -> Outcome:
    """Roster drivers: checks no_driver, no_trip, no_shift and
    already_scheduled (the driver already has a roster row that date, from
    the table or an earlier accepted request). The test is per date, not
    interval overlap."""
    booked = db.driver_schedule.filter(F.col("schedule_date").isNotNull()).select("driver_id", "schedule_date")
    r = _flag(requests, booked, ["driver_id", "schedule_date"], "_booked")
    r = _flag(r, db.driver.select("driver_id"), ["driver_id"], "_driver")
    r = _flag(r, db.trip.select("trip_id"), ["trip_id"], "_trip")
    r = _flag(r, db.shift.select("shift_id"), ["shift_id"], "_shift")
    own = first_failure([("no_driver", ~F.col("_driver")), ("no_trip", ~F.col("_trip")),
                         ("no_shift", ~F.col("_shift"))])
    # A NULL date never clashes, so such requests compete under their own seq.
    key_date = F.coalesce(F.col("schedule_date").cast("string"), F.concat(F.lit("#"), F.col("request_seq")))
    judged = resolve_conflicts(r.withColumn("_date_key", key_date), ["driver_id", "_date_key"], own,
                               F.col("_booked"), "already_scheduled").drop("_date_key")
    accepted = judged.filter(F.col("outcome") == ACCEPTED)
    rows = _numbered(db, "driver_schedule", accepted)
    new = apply_defaults("driver_schedule", rows.select(
        "driver_schedule_id", "driver_id", "trip_id", "shift_id", "shift_start", "shift_end", "schedule_date"), as_of)
    roster = _conform(db.driver_schedule, "driver_schedule").unionByName(new)
    return Outcome({"driver_schedule": roster}, judged.select(*requests.columns, "outcome"))


# --------------------------------------------------------------------------- deletes

def delete_trips(db: Tables, keys: DataFrame) -> Outcome:
    """Delete trips unless a ticket refers to them (blocked_by_ticket).

    A deleted trip takes its stop calls, delay records, load readings and GPS
    pings with it (repeated rows included); notices that pointed at a deleted
    trip or delay record keep their row with the link set to NULL.
    """
    k = keys.select("trip_id").distinct()
    blocked = db.ticket.select("trip_id").join(k, "trip_id", "left_semi").distinct()
    k = _flag(k, blocked, ["trip_id"], "_blocked")
    gone = k.filter(~F.col("_blocked")).select("trip_id")
    tables = {"trip": db.trip.join(gone, "trip_id", "left_anti")}
    counts = {}
    for child, label in (("stop_time", "stop_times_removed"), ("delay_log", "delays_removed"),
                         ("capacity_log", "readings_removed"), ("vehicle_log", "pings_removed")):
        tables[child] = db[child].join(gone, "trip_id", "left_anti")
        counts[label] = db[child].join(gone, "trip_id", "left_semi").groupBy("trip_id") \
            .agg(F.count(F.lit(1)).alias(label))
    if db.has("notification"):
        dead_delays = db.delay_log.join(gone, "trip_id", "left_semi").select(F.col("delay_id").alias("delay_log_id"))
        n = db.notification
        n = _flag(n, gone, ["trip_id"], "_t")
        n = _flag(n, dead_delays, ["delay_log_id"], "_d")
        tables["notification"] = (n.withColumn("trip_id", F.when(F.col("_t"), None).otherwise(F.col("trip_id")))
                                  .withColumn("delay_log_id", F.when(F.col("_d"), None).otherwise(F.col("delay_log_id")))
                                  .drop("_t", "_d"))
    res = k
    for label, c in counts.items():
        res = res.join(c, "trip_id", "left")
    results = res.select(
        "trip_id", F.when(F.col("_blocked"), F.lit("blocked_by_ticket")).otherwise(F.lit("deleted")).alias("outcome"),
        *[F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in counts])
    return Outcome(tables, results)


def delete_vehicles(db: Tables, keys: DataFrame) -> Outcome:
    """Delete vehicles unless something still refers to them. Reasons, first
    match wins: active_trip, referenced_by_trip, referenced_by_log."""
    k = keys.select("vehicle_id").distinct()
    active = db.trip.filter(F.col("status").isin("SCHEDULED", "IN_PROGRESS")).select("vehicle_id")
    logs = (db.capacity_log.select("vehicle_id").unionByName(db.vehicle_log.select("vehicle_id"))
            .unionByName(db.fuel_log.select("vehicle_id")))
    k = _flag(k, active.join(k, "vehicle_id", "left_semi"), ["vehicle_id"], "_active")
    k = _flag(k, db.trip.select("vehicle_id").join(k, "vehicle_id", "left_semi"), ["vehicle_id"], "_trip")
    k = _flag(k, logs.join(k, "vehicle_id", "left_semi"), ["vehicle_id"], "_log")
    outcome = F.coalesce(first_failure([("active_trip", F.col("_active")), ("referenced_by_trip", F.col("_trip")),
                                        ("referenced_by_log", F.col("_log"))]), F.lit("deleted"))
    results = k.select("vehicle_id", outcome.alias("outcome"))
    gone = results.filter(F.col("outcome") == "deleted").select("vehicle_id")
    return Outcome({"vehicle": db.vehicle.join(gone, "vehicle_id", "left_anti")}, results)


def _referring_links(db: Tables, table: str) -> list[tuple[str, object]]:
    """(child, link) for every available table whose link points at ``table``'s key."""
    key = tuple(TABLES[table].key)
    return [(child, link) for child in TABLES if db.has(child) for link in TABLES[child].links
            if link.parent == table and tuple(link.parent_columns) == key]


def delete_rows(db: Tables, table: str, keys: DataFrame) -> Outcome:
    """Delete rows of ``table`` by key, honouring every link's delete action.

    A requested key is blocked (``blocked_by_<child>``, the first restricting
    child in declaration order) when a row that would be removed, the key's
    own row or any row reached through cascading links, is still referred to
    by a restricting link. Otherwise its row and all cascaded rows go, and
    links with the set-NULL action that pointed at removed rows become NULL.
    Each removed row carries the requested key it descends from (``_root``),
    so a blocked key keeps its whole subtree.
    """
    key = list(TABLES[table].key)
    roots = keys.select(*key).distinct().withColumn("_root", F.struct(*key))
    reach = {table: [roots]}
    blocked = []
    order = 0
    frontier = [(table, roots)]
    while frontier:
        parent, prows = frontier.pop(0)
        pkey = list(TABLES[parent].key)
        for child, link in _referring_links(db, parent):
            m = prows.select(*[F.col(p).alias(c) for p, c in zip(pkey, link.columns)], "_root")
            hits = db[child].join(m, list(link.columns))
            if link.on_delete == "restrict":
                blocked.append(hits.select("_root", F.lit(order).alias("_order"),
                                           F.lit(f"blocked_by_{child}").alias("outcome")))
                order += 1
            elif link.on_delete == "cascade":
                rows = hits.select(*TABLES[child].key, "_root")
                reach.setdefault(child, []).append(rows)
                frontier.append((child, rows))
    verdict = roots.select("_root", *key)
    if blocked:
        first = (union_all(blocked).groupBy("_root")
                 .agg(F.min(F.struct("_order", "outcome")).alias("_b")).select("_root", "_b.outcome"))
        verdict = verdict.join(first, "_root", "left")
    else:
        verdict = verdict.withColumn("outcome", F.lit(None).cast("string"))
    verdict = materialize(verdict.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("deleted"))))
    gone_roots = verdict.filter(F.col("outcome") == "deleted").select("_root")
    tables: dict[str, DataFrame] = {}
    removed: dict[str, DataFrame] = {}
    for name, parts in reach.items():
        k = list(TABLES[name].key)
        gone = union_all(parts).join(gone_roots, "_root", "left_semi").select(*k).distinct()
        removed[name] = gone
        tables[name] = db[name].join(gone, k, "left_anti")
    for name, gone in removed.items():
        pkey = list(TABLES[name].key)
        for child, link in _referring_links(db, name):
            if link.on_delete != "set_null":
                continue
            base = tables.get(child, db[child])
            m = gone.select(*[F.col(p).alias(c) for p, c in zip(pkey, link.columns)]).withColumn("_null", F.lit(True))
            j = base.join(m, list(link.columns), "left")
            for c in link.columns:
                j = j.withColumn(c, F.when(F.col("_null"), F.lit(None)).otherwise(F.col(c)))
            tables[child] = j.drop("_null").select(*base.columns)
    return Outcome(tables, verdict.select(*key, "outcome"), {f"removed_{n}": df for n, df in removed.items()})


# --------------------------------------------------------------------------- keys

def _mapped(df: DataFrame, cols: list[str], mapping: DataFrame, key: list[str]) -> DataFrame:
    """``df`` with the values of ``cols`` that ``mapping`` lists as old values of ``key`` changed to the new ones."""
    m = mapping.select(*[F.col(f"old_{k}").alias(c) for k, c in zip(key, cols)],
                       *[F.col(f"new_{k}").alias(f"_new_{c}") for k, c in zip(key, cols)])
    hit = F.col(f"_new_{cols[0]}").isNotNull()
    changed = {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols}
    return df.join(m, cols, "left").select(*[changed[c].alias(c) if c in changed else c for c in df.columns])


def rekey(db: Tables, table: str, mapping: DataFrame, table_names) -> Outcome:
    """Change key values of ``table`` by an (old → new) mapping and carry each
    change into every referring column of the other tables.

    ``mapping`` has ``old_<col>`` and ``new_<col>`` for each key column. A
    composite key changes only links that use all of its parts. Where a changed
    link is part of the referring table's own key (the vehicle type of a stop),
    the change goes on to the tables that refer to that one.
    """
    key = list(TABLES[table].key)
    tables = {table: _mapped(db[table], key, mapping, key)}
    pending = [(table, mapping)]
    while pending:
        parent, changes = pending.pop(0)
        pkey = list(TABLES[parent].key)
        for child in table_names:
            for link in TABLES[child].links:
                if link.parent != parent or list(link.parent_columns) != pkey:
                    continue
                base, cols, ckey = tables.get(child, db[child]), list(link.columns), list(TABLES[child].key)
                tables[child] = _mapped(base, cols, changes, pkey)
                if set(cols) <= set(ckey):
                    keys = base.select(*ckey, *[F.col(c).alias(f"old_{c}") for c in ckey]).distinct()
                    moved = _mapped(keys, cols, changes, pkey).filter(" OR ".join(f"{c} <> old_{c}" for c in ckey))
                    pending.append((child, moved.withColumnsRenamed({c: f"new_{c}" for c in ckey})))
    changed = mapping.select(F.lit(table).alias("table_name"), *[f"old_{c}" for c in key], *[f"new_{c}" for c in key])
    return Outcome(tables, changed.withColumn("outcome", F.lit(ACCEPTED)))
