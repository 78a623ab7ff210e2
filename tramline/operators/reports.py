"""Operational reports: trips, timetables, delays, vehicle positions, tickets,
revenue, occupancy, departure boards and fuel.

Small registers (routes, vehicles, stops) are joined without hints: Spark's
size-checked automatic broadcast (``spark.sql.autoBroadcastJoinThreshold``
and its adaptive runtime check) ships them when they are small and falls back
to a sort-merge join when they are not. Activity tables are aggregated to the
join key before they meet another large table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .dimensions import driver_info, vehicle_info
from .olap import CORRECTED, REFERENCE, _check_semantics, at_least_one, counted_ticket

ACTIVE_TRIP_STATUSES = ("SCHEDULED", "IN_PROGRESS")


def active_trip(status: Column | str = "status") -> Column:
    """A trip that is still to run or running: exactly SCHEDULED or IN_PROGRESS."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*ACTIVE_TRIP_STATUSES)


def seconds_of_day(moment: datetime) -> int:
    return moment.hour * 3600 + moment.minute * 60 + moment.second


def _mean(col: str) -> Column:
    """Mean of a decimal column as a double: exact decimal sum divided once."""
    return F.sum(col).cast("double") / F.count(col)


def _stop_name(db: Tables, id_col: str, vt_col: str, alias: str) -> DataFrame:
    return db.stops.select(F.col("stop_id").alias(id_col), F.col("vehicle_type_id").alias(vt_col),
                           F.col("stop_name").alias(alias))


def active_trips(db: Tables) -> DataFrame:
    """Scheduled and in-progress trips of any date with route and vehicle details."""
    route = db.route.select("route_id", "route_name")
    vehicle = db.vehicle.select("vehicle_id", "registration_number",
                                F.col("model").alias("vehicle_model"), "vehicle_type_id")
    return (db.trip.filter(active_trip())
            .select("trip_id", "trip_date", "start_time", "end_time", "status", "trip_headsign",
                    "route_id", "vehicle_id", "driver_id")
            .join(route, "route_id").join(vehicle, "vehicle_id")
            .select("trip_id", "trip_date", "start_time", "end_time", "status", "trip_headsign",
                    "route_id", "route_name", "vehicle_id", "registration_number", "vehicle_model",
                    "vehicle_type_id", "driver_id"))


def active_trips_with_drivers(db: Tables) -> DataFrame:
    """Active trips of registered drivers, with the driver's name and licence number."""
    return active_trips(db).join(driver_info(db), "driver_id")


def trip_manifests(db: Tables) -> DataFrame:
    """One document per active trip for its crew: vehicle, driver and the named holders of VALID tickets.

    Every lookup is optional, so an unknown driver, passenger or type leaves a NULL and loses neither trip nor
    ticket. ``tickets`` is in order of ticket_id, and empty for a trip without any.
    """
    trips = db.trip.filter(active_trip()).select("trip_id", "trip_date", "route_id", "vehicle_id", "driver_id")
    types = db.ticket_type.select("ticket_type_id", F.col("name").alias("ticket_type"))
    holders = (db.ticket.filter(F.col("status") == "VALID").join(trips.select("trip_id"), "trip_id", "left_semi")
               .join(db.passenger.select("passenger_id", _person_name().alias("passenger_name")), "passenger_id", "left")
               .join(types, "ticket_type_id", "left")
               .join(db.discount.select("discount_id", "discount_name"), "discount_id", "left")
               .join(_stop_name(db, "start_stop_id", "start_stop_vt", "from_stop"), ["start_stop_id", "start_stop_vt"], "left")
               .join(_stop_name(db, "end_stop_id", "end_stop_vt", "to_stop"), ["end_stop_id", "end_stop_vt"], "left"))
    ticket = F.struct("ticket_id", "passenger_name", "ticket_type", "discount_name", "from_stop", "to_stop")
    of_trips = holders.groupBy("trip_id").agg(F.array_sort(F.collect_list(ticket)).alias("tickets"))
    vehicles = vehicle_info(db).select("vehicle_id", "registration_number", "vehicle_type")
    return (trips.join(db.route.select("route_id", "route_name"), "route_id", "left").join(vehicles, "vehicle_id", "left")
            .join(driver_info(db, employed="left"), "driver_id", "left").join(of_trips, "trip_id", "left")
            .select("trip_id", "trip_date", "route_name", "registration_number", "vehicle_type", "driver_name", "license_number",
                    F.coalesce("tickets", F.array().cast(of_trips.schema["tickets"].dataType)).alias("tickets")))


def route_timetable(db: Tables) -> DataFrame:
    """Every planned stop call with its trip, route and stop (matched on the full stop key)."""
    trips = db.trip.select("trip_id", "trip_date", "direction_id", "route_id")
    route = db.route.select("route_id", "route_name")
    stops = db.stops.select("stop_id", F.col("vehicle_type_id").alias("stop_vt"), "stop_name",
                            "latitude", "longitude", "zone_id")
    calls = db.stop_time.select("stop_time_id", "trip_id", "stop_id", "stop_vt", "stop_sequence",
                                "arrival_time", "departure_time")
    return (calls.join(trips, "trip_id").join(route, "route_id").join(stops, ["stop_id", "stop_vt"])
            .select("stop_time_id", "route_id", "route_name", "trip_id", "trip_date", "direction_id",
                    "stop_id", "stop_name", "latitude", "longitude", "stop_sequence", "arrival_time",
                    "departure_time", "zone_id"))


def ordered_timetable(db: Tables) -> DataFrame:
    """The timetable with each trip's calls together, in order of their sequence (unknown ones last)."""
    return (route_timetable(db).repartition("trip_id")
            .sortWithinPartitions("route_id", "trip_id", F.asc_nulls_last("stop_sequence")))


def trip_delays(db: Tables) -> DataFrame:
    """Per trip with delay records: counts, total, mean, maximum and distinct reasons."""
    delays = db.unique("delay_log", "trip_id", "delay_minutes", "delay_reason")
    per_trip = (delays.groupBy("trip_id")
                .agg(F.count(F.lit(1)).alias("total_delay_records"),
                     F.sum("delay_minutes").cast("long").alias("total_delay_minutes"),
                     F.avg("delay_minutes").alias("avg_delay_minutes"),
                     F.max("delay_minutes").alias("max_delay_minutes")))
    # Distinct reasons are made distinct per (trip, reason) first, so a trip
    # with many records only ever collects its distinct reasons.
    reasons = (delays.filter(F.col("delay_reason").isNotNull())
               .select("trip_id", "delay_reason").distinct()
               .groupBy("trip_id")
               .agg(F.array_join(F.array_sort(F.collect_list("delay_reason")), "; ").alias("delay_reasons")))
    trips = db.trip.select("trip_id", "trip_date", "route_id", "vehicle_id", "driver_id")
    route = db.route.select("route_id", "route_name")
    vehicle = db.vehicle.select("vehicle_id", "registration_number")
    return (per_trip.join(trips, "trip_id").join(route, "route_id").join(vehicle, "vehicle_id")
            .join(reasons, "trip_id", "left")
            .select("trip_id", "trip_date", "route_name", "registration_number", "driver_id",
                    "total_delay_records", "total_delay_minutes", "avg_delay_minutes",
                    "max_delay_minutes", "delay_reasons"))


_PING_FIELDS = ("recorded_at", "vehicle_log_id", "trip_id", "route_name", "latitude", "longitude",
                "speed_kmh", "occupancy_status", "congestion_level", "current_stop_id",
                "current_stop_vt", "next_stop_id", "next_stop_vt", "distance_to_next_stop_m")


def _routed_trips(db: Tables) -> DataFrame:
    return (db.trip.select("trip_id", "route_id")
            .join(db.route.select("route_id", "route_name"), "route_id")
            .select("trip_id", "route_name"))


def last_moment_pings(db: Tables) -> DataFrame:
    """The pings of each vehicle's last moment on a known trip: one, or a few that tie.

    The moments come from three narrow columns, reduced per vehicle and trip
    before they meet the trips, so the feed itself is neither sorted nor joined
    to the trip table.
    """
    last = (db.vehicle_log.groupBy("vehicle_id", "trip_id").agg(F.max("recorded_at").alias("moment"))
            .join(_routed_trips(db).select("trip_id"), "trip_id")
            .groupBy(F.col("vehicle_id").alias("vehicle")).agg(F.max("moment").alias("moment")))
    return db.vehicle_log.join(last, (F.col("vehicle_id") == F.col("vehicle"))
                               & F.col("recorded_at").eqNullSafe(F.col("moment")), "left_semi")


def latest_pings(pings: DataFrame, db: Tables) -> DataFrame:
    """Per vehicle, the latest candidate ping: latest ``recorded_at``, ties to
    the higher ``vehicle_log_id``.

    A candidate ping names a known vehicle and a known trip whose route
    exists. The choice is a ``max`` over a struct led by the ordering fields,
    which Spark aggregates partially before the shuffle, so a vehicle that
    sends a large share of all pings costs one row per task.
    """
    vehicles = db.vehicle.select("vehicle_id")
    cand = (pings.join(vehicles, "vehicle_id", "left_semi").join(_routed_trips(db), "trip_id"))
    return (cand.groupBy("vehicle_id")
            .agg(F.max(F.struct(*_PING_FIELDS)).alias("p"))
            .select("vehicle_id", "p.*"))


def locate_vehicles(latest: DataFrame, db: Tables) -> DataFrame:
    """Decorate each vehicle's latest ping with vehicle details and stop names."""
    vehicle = db.vehicle.select("vehicle_id", "registration_number", "vehicle_type_id",
                                F.col("status").alias("vehicle_status"))
    cur = _stop_name(db, "current_stop_id", "current_stop_vt", "current_stop")
    nxt = _stop_name(db, "next_stop_id", "next_stop_vt", "next_stop")
    return (latest.join(vehicle, "vehicle_id")
            .join(cur, ["current_stop_id", "current_stop_vt"], "left")
            .join(nxt, ["next_stop_id", "next_stop_vt"], "left")
            .select("vehicle_id", "registration_number", "vehicle_type_id", "vehicle_status", "trip_id",
                    "route_name", "latitude", "longitude", "speed_kmh", "occupancy_status",
                    "congestion_level", "current_stop", "next_stop", "distance_to_next_stop_m",
                    "recorded_at"))


def vehicle_current_location(db: Tables) -> DataFrame:
    """Latest GPS position of each vehicle with trip, route and nearby stop names."""
    return locate_vehicles(latest_pings(last_moment_pings(db), db), db)


def ticket_details(db: Tables) -> DataFrame:
    """Every ticket with its route and boarding and alighting stop names (all lookups optional)."""
    trips = db.trip.select("trip_id", "route_id")
    route = db.route.select("route_id", "route_name")
    frm = _stop_name(db, "start_stop_id", "start_stop_vt", "from_stop")
    to = _stop_name(db, "end_stop_id", "end_stop_vt", "to_stop")
    return (db.ticket.join(trips, "trip_id", "left").join(route, "route_id", "left")
            .join(frm, ["start_stop_id", "start_stop_vt"], "left")
            .join(to, ["end_stop_id", "end_stop_vt"], "left")
            .select("ticket_id", "passenger_id", "ticket_type_id", "price", "discount_id", "route_name",
                    "from_stop", "to_stop", "purchase_date", "status"))


def named_ticket_details(db: Tables) -> DataFrame:
    """Ticket details with the names of passenger, ticket type and discount.

    Tickets of unknown passengers or types are left out; a ticket without a known discount stays.
    """
    types = db.ticket_type.select("ticket_type_id", F.col("name").alias("ticket_type"))
    discounts = db.discount.select("discount_id", "discount_name", "discount_percentage")
    return (ticket_details(db)
            .join(db.passenger.select("passenger_id", _person_name().alias("passenger_name")), "passenger_id")
            .join(types, "ticket_type_id").join(discounts, "discount_id", "left")
            .select("ticket_id", "passenger_name", "ticket_type", "price", "discount_name", "discount_percentage",
                    "route_name", "from_stop", "to_stop", "purchase_date", "status"))


def revenue_by_route(db: Tables, semantics: str = REFERENCE) -> DataFrame:
    """Ticket revenue per route.

    ``reference`` counts a ticket once per payment row (once if it has none),
    so gross revenue and tickets sold grow with the number of payments;
    ``corrected`` counts each ticket once. Payments are aggregated per ticket
    before the ticket join, and tickets per trip before the trip join, so the
    distinct trip count is a plain row count per route.
    """
    _check_semantics(semantics)
    pays = (db.payment.groupBy("ticket_id")
            .agg(F.count(F.lit(1)).alias("n_pay"),
                 F.sum(F.when(F.col("payment_status") == "COMPLETED", F.col("amount"))).alias("collected")))
    tix = (db.ticket.filter(counted_ticket()).select("ticket_id", "trip_id", "price")
           .join(pays, "ticket_id", "left"))
    weight = at_least_one(F.col("n_pay")) if semantics == REFERENCE else F.lit(1).cast("long")
    per_trip = (tix.groupBy("trip_id")
                .agg(F.sum(weight).alias("sold"),
                     F.sum(F.col("price") * weight).alias("gross"),
                     F.sum(F.when(F.col("price").isNotNull(), weight)).alias("priced"),
                     F.sum("collected").alias("collected")))
    trips = db.trip.select("trip_id", "route_id")
    route = db.route.select("route_id", "route_name", "agency_id")
    per_route = (per_trip.join(trips, "trip_id")
                 .groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("sold").alias("sold"),
                      F.sum("gross").alias("gross"), F.sum("priced").alias("priced"),
                      F.sum("collected").alias("collected")))
    return (per_route.join(route, "route_id")
            .select("route_id", "route_name", "agency_id",
                    F.col("total_trips").cast("long").alias("total_trips"),
                    F.col("sold").cast("long").alias("tickets_sold"),
                    F.col("gross").cast("decimal(20,2)").alias("gross_revenue"),
                    F.coalesce(F.col("collected"), F.lit(0)).cast("decimal(20,2)").alias("collected_revenue"),
                    (F.col("gross").cast("double") / F.col("priced")).alias("avg_ticket_price")))


def vehicle_occupancy_stats(db: Tables) -> DataFrame:
    """Per known vehicle with load readings (by the reading's own vehicle id)."""
    per_vehicle = (db.unique("capacity_log", "vehicle_id", "passenger_count").groupBy("vehicle_id")
                   .agg(F.avg("passenger_count").alias("avg_passengers"),
                        F.max("passenger_count").alias("max_passengers"),
                        F.count(F.lit(1)).alias("records")))
    return (per_vehicle.join(db.vehicle.select("vehicle_id", "registration_number"), "vehicle_id")
            .select("vehicle_id", "registration_number", "avg_passengers", "max_passengers",
                    F.col("records").cast("long").alias("records")))


def _todays_departures(db: Tables, as_of: datetime) -> DataFrame:
    """Calls of today's active trips departing at or after the as-of time."""
    now = seconds_of_day(as_of)
    trips = (db.trip.filter(active_trip() & (F.col("trip_date") == F.lit(as_of.date())))
             .select("trip_id", "route_id", "vehicle_id", "trip_date", "trip_headsign", "direction_id",
                     F.col("status").alias("trip_status"), "vehicle_type_id"))
    calls = (db.stop_time.filter(F.col("departure_time") >= F.lit(now))
             .select("trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"))
    return calls.join(trips, "trip_id")


def upcoming_trips_by_stop(db: Tables, as_of: datetime) -> DataFrame:
    """Departure board for all stops: today's active trips from now on.

    Each call is shown at every stops row with its stop id, so a stop served
    by several vehicle types repeats it.
    """
    now = seconds_of_day(as_of)
    route = db.route.select("route_id", "route_name")
    vehicle = db.vehicle.select("vehicle_id", "registration_number")
    stops = db.stops.select("stop_id", "stop_name", "latitude", "longitude", "zone_id")
    return (_todays_departures(db, as_of).join(route, "route_id").join(vehicle, "vehicle_id")
            .join(stops, "stop_id")
            .select("stop_id", "stop_name", "latitude", "longitude", "zone_id", "route_id", "route_name",
                    "trip_id", "trip_date", "trip_headsign", "direction_id", "stop_sequence",
                    "arrival_time", "departure_time", "vehicle_type_id", "registration_number",
                    "trip_status",
                    ((F.col("departure_time") - F.lit(now)) / F.lit(60.0)).alias("minutes_until_departure")))


def upcoming_trips_for_stops(db: Tables, as_of: datetime, stop_ids: DataFrame | None = None) -> DataFrame:
    """Departure boards for many stops at once (default: every stop id).

    Today's active trips leaving each requested stop from the as-of time on;
    the rows of a stop lie together, ordered by departure. A stop id served by several vehicle
    types shows each call once; stops without departures give no rows.
    """
    requested = (stop_ids if stop_ids is not None else db.stops).select("stop_id").distinct()
    route = db.route.select("route_id", "route_name")
    return (_todays_departures(db, as_of).join(requested, "stop_id", "left_semi").join(route, "route_id")
            .select("stop_id", "route_name", "departure_time", F.col("trip_headsign").alias("headsign"),
                    F.col("trip_status").alias("status"))
            .repartition("stop_id").sortWithinPartitions("stop_id", "departure_time"))


def fuel_consumption(db: Tables, as_of: datetime) -> DataFrame:
    """Per vehicle, refuels, fuel and cost totals and the last 30 days' figures.

    The window starts 30 days before the as-of date and has no upper bound.
    """
    cutoff = F.date_sub(F.lit(as_of.date()), 30)
    fuel = db.fuel_log.select("vehicle_id", "fuel_log_id", "fuel_amount", "fuel_cost", "fuel_date")
    recent = F.col("fuel_date") >= cutoff
    per_vehicle = (fuel.groupBy("vehicle_id")
                   .agg(F.count("fuel_log_id").alias("total_refuels"),
                        F.sum("fuel_amount").alias("total_fuel_l"),
                        _mean("fuel_amount").alias("avg_fuel_per_refuel_l"),
                        F.sum("fuel_cost").alias("total_fuel_cost"),
                        _mean("fuel_cost").alias("avg_fuel_cost"),
                        F.max("fuel_date").alias("last_refuel_date"),
                        F.sum(F.when(recent, F.col("fuel_amount")).otherwise(0)).alias("fuel_30"),
                        F.sum(F.when(recent, F.col("fuel_cost")).otherwise(0)).alias("cost_30")))
    vehicle = db.vehicle.select("vehicle_id", "registration_number", "vehicle_type_id",
                                F.col("status").alias("vehicle_status"))
    joined = vehicle.join(per_vehicle, "vehicle_id", "left")
    has_logs = F.col("total_refuels").isNotNull()
    return joined.select(
        "vehicle_id", "registration_number", "vehicle_type_id", "vehicle_status",
        F.coalesce(F.col("total_refuels"), F.lit(0)).cast("long").alias("total_refuels"),
        F.col("total_fuel_l").cast("decimal(18,2)").alias("total_fuel_l"),
        F.col("avg_fuel_per_refuel_l").cast("double").alias("avg_fuel_per_refuel_l"),
        F.col("total_fuel_cost").cast("decimal(20,2)").alias("total_fuel_cost"),
        F.col("avg_fuel_cost").cast("double").alias("avg_fuel_cost"),
        "last_refuel_date",
        F.when(has_logs, F.col("fuel_30")).otherwise(0).cast("decimal(18,2)").alias("fuel_l_last_30_days"),
        F.when(has_logs, F.col("cost_30")).otherwise(0).cast("decimal(20,2)").alias("cost_last_30_days"),
    )


def _person_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a space, last name (NULL if either part is NULL)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def staff_schedule(db: Tables) -> DataFrame:
    """Driver and conductor rosters stacked (repeated roster rows kept).

    Shift times come from the shift register, not the roster row; trip,
    route and vehicle details are joined once after the two rosters are
    stacked.
    """
    employee = db.employee.select("employee_id", "first_name", "last_name", "phone")
    drivers = (db.driver_schedule.join(db.driver.select("driver_id", "employee_id"), "driver_id")
               .select(F.lit("DRIVER").alias("role"), "schedule_date", "employee_id", "shift_id", "trip_id"))
    conductors = (db.conductor_schedule.join(db.conductor.select("conductor_id", "employee_id"), "conductor_id")
                  .select(F.lit("CONDUCTOR").alias("role"), "schedule_date", "employee_id", "shift_id", "trip_id"))
    shift = db.shift.select("shift_id", "shift_name", F.col("start_time").alias("shift_from"),
                            F.col("end_time").alias("shift_to"))
    trips = db.trip.select("trip_id", "route_id", "vehicle_id")
    return (drivers.unionByName(conductors)
            .join(employee, "employee_id").join(shift, "shift_id").join(trips, "trip_id")
            .join(db.route.select("route_id", "route_name"), "route_id")
            .join(db.vehicle.select("vehicle_id", "registration_number"), "vehicle_id")
            .select("role", "schedule_date", _person_name().alias("staff_name"), "phone", "shift_name",
                    "shift_from", "shift_to", "trip_id", "route_name", "registration_number"))


def passenger_complaints(db: Tables) -> DataFrame:
    """Every passenger with their complaint count and latest complaint date
    (0 and NULL without complaints). Complaints are counted per passenger
    before the join, so the passenger register is joined once."""
    per = (db.complaint.groupBy("passenger_id")
           .agg(F.count("complaint_id").alias("total_complaints"), F.max("complaint_date").alias("last_complaint_date")))
    return (db.passenger.join(per, "passenger_id", "left")
            .select("passenger_id", _person_name().alias("passenger_name"),
                    F.coalesce(F.col("total_complaints"), F.lit(0)).cast("long").alias("total_complaints"),
                    "last_complaint_date"))


def passenger_notifications(db: Tables) -> DataFrame:
    """Stored notifications with the recipient's id and name."""
    return (db.notification.join(db.passenger.select("passenger_id", "first_name", "last_name"), "passenger_id")
            .select("passenger_id", _person_name().alias("passenger_name"), "notification_type", "message",
                    "status", "sent_time"))


def _active_pass(as_of: datetime) -> Column:
    """ACTIVE and ending on or after the as-of date (a pass without an end date is not active)."""
    return (F.col("status") == "ACTIVE") & (F.col("end_date") >= F.lit(as_of.date()))


def passenger_active_passes(db: Tables, as_of: datetime) -> DataFrame:
    """ACTIVE passes ending today or later, with holder, zone and days remaining."""
    passes = db.subscription_pass.filter(_active_pass(as_of))
    zone = db.zone.select("zone_id", "zone_name")
    return (passes.join(db.passenger.select("passenger_id", "first_name", "last_name"), "passenger_id")
            .join(zone, "zone_id", "left")
            .select("pass_id", "passenger_id", _person_name().alias("passenger_name"), "pass_type", "zone_name",
                    "start_date", "end_date",
                    F.datediff(F.col("end_date"), F.lit(as_of.date())).alias("days_remaining"), "status", "price"))


def has_active_pass(db: Tables, passengers: DataFrame, as_of: datetime) -> DataFrame:
    """For each requested passenger: true if they hold an active pass, else false (never NULL)."""
    holders = (db.subscription_pass.filter(_active_pass(as_of)).select("passenger_id").distinct()
               .withColumn("_has", F.lit(True)))
    return (passengers.select("passenger_id").join(holders, "passenger_id", "left")
            .select("passenger_id", F.coalesce(F.col("_has"), F.lit(False)).alias("has_active_pass")))
