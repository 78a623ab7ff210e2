"""The analytical layer: trip fact, cubes, rollups, stop demand, ride shift and
service recommendations.

Design notes for large inputs:

* Every child table (tickets, delay records, load readings) is aggregated to
  one row per trip *before* it meets the trip, so no job ever builds the
  tickets × delays × readings product per trip. Where the established figures
  multiply counts (``semantics="reference"``), the multipliers are applied
  arithmetically to the per-trip aggregates.
* Cubes and rollups first aggregate to their finest grain and only then expand
  into grouping sets, so the ``Expand`` operator copies grain cells, not trips.
* Distinct trip counts in the stop-demand cube use the fact that a trip has a
  single date: distinct counts are computed for the 8 grouping sets over stop
  and hour, then rolled up over month and day type by plain sums.
* Aggregations are partial (map-side) before every shuffle, so a hot trip or
  route costs one row per task, not one task per key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_type, hour_of_day, time_slot
from ..functions.status import (
    demand_status,
    final_recommendation,
    measured,
    occupancy_recommendation,
    schedule_status,
    shift_status,
)
from ..sources.tables import Tables

REFERENCE = "reference"
CORRECTED = "corrected"

FACT_DIMENSIONS = ("route_name", "month", "year", "hour_of_day", "day_type", "time_slot", "trip_status")
SCHEDULE_DIMENSIONS = ("route_name", "hour_of_day", "day_type")
OVERCROWDING_DIMENSIONS = ("route_name", "month", "hour_of_day", "day_type", "time_slot")
DEMAND_DIMENSIONS = ("stop_id", "stop_name", "month", "hour_of_day", "day_type")

OVERCROWDED_PCT = 85
OVER_CAPACITY_PCT = 100
CHRONIC_DELAY_MIN = 10

CALLS_PER_TASK = 50_000  # stop calls that one task of the stop-demand cube expands into grouping sets
TRIPS_PER_TASK = 10_000  # trips whose cells one task of the transport cube expands into grouping sets


def _check_semantics(semantics: str) -> None:
    if semantics not in (REFERENCE, CORRECTED):
        raise ValueError(f"semantics must be {REFERENCE!r} or {CORRECTED!r}")


def counted_ticket(status: Column | str = "status") -> Column:
    """A ticket that counts as sold: a status other than CANCELLED or REFUNDED."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin("CANCELLED", "REFUNDED")


def at_least_one(c: Column) -> Column:
    return F.greatest(F.coalesce(c, F.lit(0)), F.lit(1)).cast("long")


def round_half_up_ratio(numerator: Column, denominator: Column, places: int, precision: int = 10) -> Column:
    """``numerator / denominator`` of two integers rounded half away from zero,
    computed exactly with integer arithmetic; NULL when the denominator is 0."""
    scale = 10 ** places
    n = numerator.cast("decimal(38,0)") * F.lit(scale)
    d = denominator.cast("decimal(38,0)")
    q = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})")
    return F.when(d != 0, value)


def _parts(rows: DataFrame, per_task: int) -> int:
    """How many tasks share the rows, so that a task's memory doesn't grow with them."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // per_task))


# --------------------------------------------------------------------------- fact

def _trip_frame(db: Tables) -> DataFrame:
    """Trips whose route and vehicle exist, with the attributes the fact needs."""
    route = db.route.select("route_id", "route_name")
    vehicle = db.vehicle.select("vehicle_id", "capacity")
    return (db.trip
            .select("trip_id", "route_id", "vehicle_id", "driver_id", "trip_date", "start_time",
                    F.col("status").alias("trip_status"))
            .join(route, "route_id")
            .join(vehicle, "vehicle_id"))


def _ticket_totals(db: Tables) -> DataFrame:
    return (db.ticket.filter(counted_ticket())
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("n_tickets"), F.sum("price").alias("price_sum")))


def _delay_totals(db: Tables) -> DataFrame:
    return (db.unique("delay_log", "trip_id", "delay_minutes")
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("n_delays"),
                 F.sum("delay_minutes").alias("delay_sum"),
                 F.avg("delay_minutes").alias("delay_avg")))


def _reading_totals(db: Tables) -> DataFrame:
    return (db.unique("capacity_log", "trip_id", "passenger_count")
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.sum("passenger_count").alias("load_sum"),
                 F.count("passenger_count").alias("load_n"),
                 F.max("passenger_count").alias("load_max")))


def fact_transport(db: Tables, semantics: str = REFERENCE) -> DataFrame:
    """One row per trip (of any status) whose route and vehicle exist.

    ``reference`` reproduces the established figures, in which passengers and
    revenue are multiplied by the trip's delay and reading counts and the
    delay total by its ticket and reading counts (each at least 1).
    ``corrected`` reports each child table's own totals.
    """
    _check_semantics(semantics)
    f = (_trip_frame(db)
         .join(_ticket_totals(db), "trip_id", "left")
         .join(_delay_totals(db), "trip_id", "left")
         .join(_reading_totals(db), "trip_id", "left"))
    has_room = F.col("capacity") > 0
    occ_avg = F.when(has_room & (F.col("load_n") > 0), F.lit(100.0) * F.col("load_sum") / F.col("load_n") / F.col("capacity"))
    occ_max = F.when(has_room, F.lit(100.0) * F.col("load_max") / F.col("capacity"))
    t = F.coalesce(F.col("n_tickets"), F.lit(0)).cast("long")
    if semantics == REFERENCE:
        passengers = t * at_least_one(F.col("n_delays")) * at_least_one(F.col("n_readings"))
        revenue = F.col("price_sum") * at_least_one(F.col("n_delays")) * at_least_one(F.col("n_readings"))
        delay_total = (F.col("delay_sum").cast("long") * at_least_one(F.col("n_tickets"))
                       * at_least_one(F.col("n_readings")))
    else:
        passengers = t
        revenue = F.col("price_sum")
        delay_total = F.col("delay_sum").cast("long")
    hour = hour_of_day("start_time")
    return f.select(
        "trip_id", "route_id", "route_name", "vehicle_id", "driver_id", "trip_date",
        F.month("trip_date").alias("month"),
        F.year("trip_date").alias("year"),
        hour.alias("hour_of_day"),
        day_type("trip_date").alias("day_type"),
        time_slot(hour).alias("time_slot"),
        "trip_status",
        passengers.cast("long").alias("passengers"),
        revenue.cast("decimal(20,2)").alias("revenue"),
        F.coalesce(delay_total, F.lit(0)).cast("long").alias("total_delay_min"),
        F.coalesce(F.col("delay_avg"), F.lit(0.0)).cast("double").alias("avg_delay_min"),
        F.coalesce(occ_avg, F.lit(0.0)).cast("double").alias("avg_occupancy_pct"),
        F.coalesce(occ_max, F.lit(0.0)).cast("double").alias("max_occupancy_pct"),
    )


# --------------------------------------------------------------------------- fact cubes

def _grain_cells(fact: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """Pre-aggregate the fact to its finest grain, carrying additive measures."""
    return (fact.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("passengers").alias("passengers_sum"),
        F.sum("revenue").alias("revenue_sum"),
        F.sum("avg_delay_min").alias("delay_avg_sum"),
        F.max("total_delay_min").alias("delay_total_max"),
        F.sum("avg_occupancy_pct").alias("occ_avg_sum"),
        F.max("max_occupancy_pct").alias("occ_max_max"),
        F.count_if(F.col("avg_occupancy_pct") > OVERCROWDED_PCT).alias("n_overcrowded"),
        F.count_if(F.col("avg_occupancy_pct") > OVER_CAPACITY_PCT).alias("n_over_capacity"),
        F.count_if(F.col("avg_delay_min") > CHRONIC_DELAY_MIN).alias("n_delayed"),
    ))


def _rolled(cells: DataFrame, dims: tuple[str, ...], kind: str):
    grouped = cells.cube(*dims) if kind == "cube" else cells.rollup(*dims)
    return grouped.agg(
        F.grouping_id().alias("grouping_id"),
        F.sum("n").alias("n"),
        F.sum("passengers_sum").alias("passengers_sum"),
        F.sum("revenue_sum").alias("revenue_sum"),
        F.sum("delay_avg_sum").alias("delay_avg_sum"),
        F.max("delay_total_max").alias("delay_total_max"),
        F.sum("occ_avg_sum").alias("occ_avg_sum"),
        F.max("occ_max_max").alias("occ_max_max"),
        F.sum("n_overcrowded").alias("n_overcrowded"),
        F.sum("n_over_capacity").alias("n_over_capacity"),
        F.sum("n_delayed").alias("n_delayed"),
    )


def transport_cube(fact: DataFrame) -> DataFrame:
    """CUBE of the fact over seven dimensions (128 grouping sets).

    The cells are dealt in ranges, so that a task's memory doesn't grow with
    their number and most of a route's subtotals are complete within a task.
    """
    parts = _parts(fact, TRIPS_PER_TASK)
    cells = _grain_cells(fact, FACT_DIMENSIONS).repartitionByRange(parts, *FACT_DIMENSIONS)
    r = _rolled(cells, FACT_DIMENSIONS, "cube")
    return r.select(
        F.col("grouping_id").cast("long").alias("grouping_id"), *FACT_DIMENSIONS,
        F.col("n").cast("long").alias("total_trips"),
        F.col("passengers_sum").cast("long").alias("total_passengers"),
        F.col("revenue_sum").cast("decimal(30,2)").alias("total_revenue"),
        (F.col("delay_avg_sum") / F.col("n")).alias("avg_delay_min"),
        F.col("delay_total_max").cast("long").alias("max_delay_min"),
        (F.col("occ_avg_sum") / F.col("n")).alias("avg_occupancy_pct"),
        F.col("occ_max_max").alias("max_occupancy_pct"),
        F.col("n_overcrowded").cast("long").alias("overcrowded_trips"),
        F.col("n_delayed").cast("long").alias("delayed_trips"),
    )


def schedule_mismatch(fact: DataFrame) -> DataFrame:
    """ROLLUP of lateness by route name, start hour and day type (4 sets)."""
    r = _rolled(_grain_cells(fact, SCHEDULE_DIMENSIONS), SCHEDULE_DIMENSIONS, "rollup")
    avg_delay = F.col("delay_avg_sum") / F.col("n")
    return r.select(
        F.col("grouping_id").cast("long").alias("grouping_id"), *SCHEDULE_DIMENSIONS,
        F.col("n").cast("long").alias("total_trips"),
        avg_delay.alias("avg_delay"),
        F.col("delay_total_max").cast("long").alias("max_delay"),
        F.col("n_delayed").cast("long").alias("chronic_delay_trips"),
        round_half_up_ratio(F.col("n_delayed") * 100, F.col("n"), 2, 5).alias("chronic_delay_pct"),
        schedule_status(avg_delay).alias("schedule_status"),
    )


def overcrowding_analysis(fact: DataFrame) -> DataFrame:
    """ROLLUP of occupancy by route, month, hour, day type and time slot (6 sets)."""
    r = _rolled(_grain_cells(fact, OVERCROWDING_DIMENSIONS), OVERCROWDING_DIMENSIONS, "rollup")
    avg_occ = F.col("occ_avg_sum") / F.col("n")
    return r.select(
        F.col("grouping_id").cast("long").alias("grouping_id"), *OVERCROWDING_DIMENSIONS,
        avg_occ.alias("avg_occupancy"),
        F.col("occ_max_max").alias("peak_occupancy"),
        F.col("n").cast("long").alias("total_trips"),
        F.col("n_overcrowded").cast("long").alias("overcrowded_trips"),
        F.col("n_over_capacity").cast("long").alias("over_capacity_trips"),
        occupancy_recommendation(avg_occ).alias("recommendation"),
    )


def _recommend(df: DataFrame) -> DataFrame:
    return (df.filter((measured("avg_occupancy") > 60) | (measured("avg_delay") > 5))
            .select("route_name", "hour_of_day", "day_type", "avg_occupancy",
                    "occupancy_recommendation", "delay_recommendation", "avg_delay",
                    final_recommendation("avg_occupancy", "avg_delay").alias("final_recommendation")))


def optimization_recommendations(fact: DataFrame | None = None, semantics: str = REFERENCE,
                                 overcrowding: DataFrame | None = None,
                                 mismatch: DataFrame | None = None) -> DataFrame:
    """Service recommendations from occupancy and lateness.

    ``reference`` pairs every overcrowding row with every schedule-mismatch row
    on equal route name, hour and day type (subtotal rows, whose keys are NULL,
    never match), so each month contributes two identical rows. ``corrected``
    computes occupancy and delay once per (route name, hour, day type).
    Stored overcrowding and mismatch results may be passed in to avoid
    recomputing them.
    """
    _check_semantics(semantics)
    if semantics == CORRECTED:
        g = (fact.filter(F.col("route_name").isNotNull() & F.col("hour_of_day").isNotNull()
                         & F.col("day_type").isNotNull())
             .groupBy(*SCHEDULE_DIMENSIONS)
             .agg(F.avg("avg_occupancy_pct").alias("avg_occupancy"),
                  F.avg("avg_delay_min").alias("avg_delay")))
        g = g.select(*SCHEDULE_DIMENSIONS, "avg_occupancy", "avg_delay",
                     occupancy_recommendation("avg_occupancy").alias("occupancy_recommendation"),
                     schedule_status("avg_delay").alias("delay_recommendation"))
        return _recommend(g)
    oc = overcrowding if overcrowding is not None else overcrowding_analysis(fact)
    sm = mismatch if mismatch is not None else schedule_mismatch(fact)
    keys = list(SCHEDULE_DIMENSIONS)
    oc = oc.select(*keys, "avg_occupancy", F.col("recommendation").alias("occupancy_recommendation"))
    sm = sm.select(*keys, "avg_delay", F.col("schedule_status").alias("delay_recommendation"))
    nonnull = F.col("route_name").isNotNull() & F.col("hour_of_day").isNotNull() & F.col("day_type").isNotNull()
    return _recommend(oc.filter(nonnull).join(sm.filter(nonnull), keys))


# --------------------------------------------------------------------------- ride shift

def ride_shift_detection(db: Tables, semantics: str = REFERENCE) -> DataFrame:
    """Delayed (route, date, start hour) slots whose ridership fell.

    A slot is delayed when the mean of its delay records exceeds 10 minutes.
    ``reference`` compares each delayed slot with the mean ridership of the
    delayed slots of its route and hour; ``corrected`` compares it with the
    slots of that route and hour that were not delayed.
    """
    _check_semantics(semantics)
    trips = (db.trip.select("trip_id", "route_id", "trip_date", hour_of_day("start_time").alias("hour_of_day"))
             .filter(F.col("route_id").isNotNull() & F.col("trip_date").isNotNull()
                     & F.col("hour_of_day").isNotNull()))
    slot = ["route_id", "trip_date", "hour_of_day"]
    delays = (db.unique("delay_log", "trip_id", "delay_minutes")
              .groupBy("trip_id").agg(F.sum("delay_minutes").alias("d_sum"),
                                      F.count("delay_minutes").alias("d_n")))
    tickets = (db.ticket.filter(counted_ticket()).groupBy("trip_id")
               .agg(F.count(F.lit(1)).alias("t_n")))
    slots = (trips.join(delays, "trip_id", "left").join(tickets, "trip_id", "left")
             .groupBy(*slot)
             .agg(F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n"),
                  F.coalesce(F.sum("t_n"), F.lit(0)).cast("long").alias("actual_passengers")))
    # Exact test of mean > 10 on integers.
    delayed = (F.col("d_n") > 0) & (F.col("d_sum") > F.col("d_n") * CHRONIC_DELAY_MIN)
    slots = slots.withColumn("is_delayed", F.coalesce(delayed, F.lit(False)))
    if semantics == REFERENCE:
        base = slots.filter("is_delayed")
    else:
        base = slots.filter(~F.col("is_delayed"))
    baseline = (base.groupBy("route_id", "hour_of_day")
                .agg(F.sum("actual_passengers").alias("b_sum"), F.count(F.lit(1)).alias("b_n")))
    route = db.route.select("route_id", "route_name")
    rows = (slots.filter("is_delayed").join(route, "route_id")
            .join(baseline, ["route_id", "hour_of_day"], "left"))
    a = F.col("actual_passengers")
    drop_num = F.col("b_sum") - a * F.col("b_n")
    return rows.select(
        "route_name", "trip_date", "hour_of_day",
        (F.col("d_sum") / F.col("d_n")).alias("avg_delay"),
        a.alias("actual_passengers"),
        (F.col("b_sum") / F.col("b_n")).alias("avg_passengers_no_delay"),
        round_half_up_ratio(drop_num * 100, F.col("b_sum"), 2, 10).alias("passenger_drop_pct"),
        F.when(drop_num > F.col("b_n") * 20, "LIKELY_RIDE_SHIFT").otherwise("NORMAL").alias("shift_status"),
    )


# --------------------------------------------------------------------------- stop demand

def _subsets(cols: tuple[str, ...], present: tuple[str, ...] = ()) -> list[list[str]]:
    """All subsets of ``cols`` that hold those of them that must be ``present``."""
    held = set(cols) & set(present)
    return [list(c) for k in range(len(cols), -1, -1) for c in combinations(cols, k) if held <= set(c)]


def _expanded(rows: DataFrame, cols: list[str], sets: list[list[str]], bits: str) -> DataFrame:
    """Each row once per grouping set, with the other ``cols`` NULL and the set's grouping id in ``bits``.

    Unlike ``groupingSets`` this leaves the remaining columns as they are, so a
    grouping that includes the trip can use the partitioning of a join on it.
    """
    ids = [sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s) for s in sets]
    rolled_up = {c: F.shiftright(bits, len(cols) - 1 - i).bitwiseAND(1) == 1 for i, c in enumerate(cols)}
    return (rows.withColumn(bits, F.explode(F.array(*[F.lit(g) for g in ids])))
            .withColumns({c: F.when(~rolled_up[c], F.col(c)) for c in cols}))


def _demand_calls(db: Tables, semantics: str, parts: int) -> DataFrame:
    """Stop calls paired with stops rows, with per-(stop row, call) measures.

    Columns: stop_id, stop_name, month, hour_of_day, day_type, trip_id, the
    pair identity (k_stop_id, k_vt) and the measures boardings, load_sum,
    load_n (already weighted as the semantics require). Tickets and readings
    are counted in ``parts`` tasks, before the map side could fill its memory.
    """
    trips = db.trip.select("trip_id", F.month("trip_date").alias("month"),
                           day_type("trip_date").alias("day_type"))
    calls = (db.stop_time.select("trip_id", "stop_id", "stop_vt",
                                 hour_of_day("departure_time").alias("hour_of_day"))
             .join(trips, "trip_id"))
    place = () if semantics == REFERENCE else ("stop_id", "stop_vt")
    readings = db.unique("capacity_log", "trip_id", "passenger_count", *place)
    if semantics == REFERENCE:
        stops = db.stops.select("stop_id", "stop_name", F.col("vehicle_type_id").alias("k_vt"))
        tix = db.ticket.select("trip_id").repartition(parts, "trip_id").groupBy("trip_id").agg(F.count(F.lit(1)).alias("a"))
        rd = readings.groupBy("trip_id").agg(F.count(F.lit(1)).alias("c"),
                                             F.sum("passenger_count").alias("pc_sum"),
                                             F.count("passenger_count").alias("pc_n"))
        w = (calls.join(stops, "stop_id").join(tix, "trip_id", "left").join(rd, "trip_id", "left"))
        a1 = at_least_one(F.col("a"))
        return w.select(
            "stop_id", "stop_name", "month", "hour_of_day", "day_type", "trip_id",
            F.col("stop_id").alias("k_stop_id"), "k_vt",
            (F.coalesce(F.col("a"), F.lit(0)) * at_least_one(F.col("c"))).cast("long").alias("boardings"),
            (F.coalesce(F.col("pc_sum"), F.lit(0)) * a1).cast("long").alias("load_sum"),
            (F.coalesce(F.col("pc_n"), F.lit(0)) * a1).cast("long").alias("load_n"))
    stops = db.stops.select("stop_id", "stop_name", F.col("vehicle_type_id").alias("stop_vt"))
    pairs = (calls.join(stops, ["stop_id", "stop_vt"])
             .select("trip_id", "stop_id", "stop_vt", "stop_name", "month", "hour_of_day", "day_type")
             .repartition(parts, "trip_id", "stop_id", "stop_vt").distinct())
    boardings = (db.ticket.filter(counted_ticket())
                 .select("trip_id", F.col("start_stop_id").alias("stop_id"),
                         F.col("start_stop_vt").alias("stop_vt"))
                 .repartition(parts, "trip_id", "stop_id", "stop_vt")
                 .groupBy("trip_id", "stop_id", "stop_vt").agg(F.count(F.lit(1)).alias("b")))
    loads = (readings.select("trip_id", "stop_id", "stop_vt", "passenger_count")
             .groupBy("trip_id", "stop_id", "stop_vt")
             .agg(F.sum("passenger_count").alias("pc_sum"), F.count("passenger_count").alias("pc_n")))
    w = pairs.join(boardings, ["trip_id", "stop_id", "stop_vt"], "left") \
             .join(loads, ["trip_id", "stop_id", "stop_vt"], "left")
    return w.select(
        "stop_id", "stop_name", "month", "hour_of_day", "day_type", "trip_id",
        F.col("stop_id").alias("k_stop_id"), F.col("stop_vt").alias("k_vt"),
        F.coalesce(F.col("b"), F.lit(0)).cast("long").alias("boardings"),
        F.coalesce(F.col("pc_sum"), F.lit(0)).cast("long").alias("load_sum"),
        F.coalesce(F.col("pc_n"), F.lit(0)).cast("long").alias("load_n"))


def _demand_result(df: DataFrame) -> DataFrame:
    avg = F.when(F.col("load_n") > 0, F.col("load_sum") / F.col("load_n"))
    return df.select(
        F.col("grouping_id").cast("long").alias("grouping_id"), *DEMAND_DIMENSIONS,
        F.col("trips").cast("long").alias("total_trips_through"),
        F.col("boardings").cast("long").alias("total_boardings"),
        avg.alias("avg_passengers_at_stop"),
        demand_status("trips", "boardings", avg).alias("demand_status"))


def stop_demand(db: Tables, semantics: str = REFERENCE, present: tuple[str, ...] = ()) -> DataFrame:
    """CUBE of stop demand over stop id, stop name, month, departure hour and day type.

    ``reference`` pairs each stops row with every call at its stop id
    (ignoring vehicle type) and credits each pair with all of the trip's
    tickets and readings. ``corrected`` matches the full stop key and credits
    a stop only with the boardings and readings that happened there, each
    (trip, stop) pair once per cube cell. ``present`` names dimensions that
    every wanted grouping set has; only those sets are computed.
    """
    _check_semantics(semantics)
    parts = _parts(db.stop_time, CALLS_PER_TASK)
    # All of a trip's calls are in one part, and ``part`` among the keys keeps the groupings up to step 2 inside it.
    calls = (_demand_calls(db, semantics, parts).withColumn("part", F.pmod(F.hash("trip_id"), F.lit(parts)))
             .repartitionById(parts, F.col("part")))
    inner = ["stop_id", "stop_name", "hour_of_day"]
    fixed = ["part", "month", "day_type", "trip_id"]
    totals = [F.sum(c).alias(c) for c in ("boardings", "load_sum", "load_n")]
    # 1. Per trip and cell of the 8 sets over (stop, name, hour), keeping the
    #    trip-level month and day type. In corrected mode a (trip, stop) pair
    #    contributes once per cell even if it calls at several hours.
    per_trip = _expanded(calls, inner, _subsets(tuple(inner), present), "g_inner")
    if semantics == CORRECTED:
        per_trip = (per_trip.groupBy("g_inner", *inner, *fixed, "k_stop_id", "k_vt")
                    .agg(*[F.max(c).alias(c) for c in ("boardings", "load_sum", "load_n")]))
    per_trip = per_trip.groupBy("g_inner", *inner, *fixed).agg(*totals)
    # 2. Distinct trips per cell at (month, day type) grain, within each part and then over all.
    cells = (per_trip.groupBy("part", "g_inner", *inner, "month", "day_type").agg(F.count(F.lit(1)).alias("trips"), *totals)
             .repartition(parts, "g_inner", *inner)
             .groupBy("g_inner", *inner, "month", "day_type").agg(F.sum("trips").alias("trips"), *totals))
    # 3. A trip has one date, so distinct trips add up over month and day type.
    outer = ["month", "day_type"]
    rolled = (_expanded(cells, outer, _subsets(tuple(outer), present), "g_outer")
              .groupBy("g_inner", *inner, "g_outer", *outer).agg(F.sum("trips").alias("trips"), *totals))
    # Dimension order (stop_id, stop_name, month, hour_of_day, day_type), first bit most significant.
    gi, go = F.col("g_inner"), F.col("g_outer")
    gid = (F.shiftleft(F.shiftright(gi, 2).bitwiseAND(1), 4)
           + F.shiftleft(F.shiftright(gi, 1).bitwiseAND(1), 3)
           + F.shiftleft(F.shiftright(go, 1).bitwiseAND(1), 2)
           + F.shiftleft(gi.bitwiseAND(1), 1)
           + go.bitwiseAND(1))
    return _demand_result(rolled.withColumn("grouping_id", gid))


def stop_demand_approx(db: Tables, lg_config_k: int = 12) -> DataFrame:
    """Stop demand cube with the distinct trip count estimated by HLL sketches.

    Sketches are built once per finest cell and merged up the 32 grouping
    sets, so no (cell, trip) pairs are shuffled per grouping set. Boardings and
    loads stay exact. With ``lg_config_k = 12`` the relative standard error is
    about 1.6%; small counts are held as exact coupon lists.
    """
    calls = _demand_calls(db, REFERENCE, _parts(db.stop_time, CALLS_PER_TASK))
    dims = list(DEMAND_DIMENSIONS)
    cells = (calls.groupBy(*dims)
             .agg(F.hll_sketch_agg("trip_id", lg_config_k).alias("sketch"),
                  F.sum("boardings").alias("boardings"), F.sum("load_sum").alias("load_sum"),
                  F.sum("load_n").alias("load_n")))
    cubed = (cells.cube(*dims)
             .agg(F.grouping_id().alias("grouping_id"),
                  F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("trips"),
                  F.sum("boardings").alias("boardings"), F.sum("load_sum").alias("load_sum"),
                  F.sum("load_n").alias("load_n")))
    return _demand_result(cubed)
