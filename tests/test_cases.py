"""Hand-worked cases for the quirks, thresholds and NULL rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import sf_dir
from tests.tables import AS_OF, TODAY, frame, make_db, one_trip_world
from tramline.functions.status import occupancy_recommendation, schedule_status
from tramline.operators import maps, olap, operations, reports, rules
from tramline.plans.stores import write_clustered_tables
from tramline.sources.tables import SchemaMismatch, load_tables


def _one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def _fanout_db(spark):
    tickets = [{"ticket_id": f"K{i}", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1,
                "price": p, "status": "VALID"} for i, p in enumerate([4.00, 6.00])]
    tickets.append({"ticket_id": "K9", "passenger_id": "P2", "trip_id": "T1", "ticket_type_id": 1,
                    "price": 9.0, "status": "CANCELLED"})
    delays = [{"delay_id": i, "trip_id": "T1", "delay_minutes": m} for i, m in enumerate([5, 10, 15])]
    delays.append(dict(delays[0]))  # a repeated feed row counts once
    loads = [{"capacity_log_id": i, "trip_id": "T1", "vehicle_id": "V1", "passenger_count": c}
             for i, c in enumerate([20, 40])]
    return make_db(spark, **one_trip_world(ticket=tickets, delay_log=delays, capacity_log=loads))


def test_fact_fan_out_reference_and_corrected(spark):
    db = _fanout_db(spark)
    ref = _one(olap.fact_transport(db, "reference"))
    assert (ref.passengers, ref.revenue, ref.total_delay_min) == (12, Decimal("60.00"), 120)
    cor = _one(olap.fact_transport(db, "corrected"))
    assert (cor.passengers, cor.revenue, cor.total_delay_min) == (2, Decimal("10.00"), 30)
    for r in (ref, cor):
        assert r.avg_delay_min == 10.0 and r.avg_occupancy_pct == 60.0 and r.max_occupancy_pct == 80.0
        assert (r.hour_of_day, r.day_type, r.time_slot, r.month, r.year) == (8, "WORKDAY", "MORNING_PEAK", 2, 2024)


def test_bare_trip(spark):
    world = one_trip_world()
    world["trip"][0].update(trip_date=None, start_time=None)
    r = _one(olap.fact_transport(make_db(spark, **world)))
    assert (r.passengers, r.revenue, r.total_delay_min, r.avg_delay_min) == (0, None, 0, 0.0)
    assert (r.avg_occupancy_pct, r.max_occupancy_pct, r.day_type, r.time_slot) == (0.0, 0.0, "WORKDAY", "OFF_PEAK")


def test_zero_capacity_gives_no_occupancy(spark):
    world = one_trip_world(capacity_log=[{"capacity_log_id": 1, "trip_id": "T1", "vehicle_id": "V1",
                                          "passenger_count": 10}])
    world["vehicle"][0]["capacity"] = 0
    assert _one(olap.fact_transport(make_db(spark, **world))).avg_occupancy_pct == 0.0


def test_time_slot_edges(spark):
    from tramline.functions.calendar import time_slot
    hours = [6, 7, 9, 10, 15, 16, 18, 19, 22, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int").select("h", time_slot("h").alias("s"))
    got = {r.h: r.s for r in df.collect()}
    assert [got[h] for h in hours] == ["OFF_PEAK", "MORNING_PEAK", "MORNING_PEAK", "MIDDAY", "MIDDAY",
                                       "EVENING_PEAK", "EVENING_PEAK", "EVENING", "EVENING", "OFF_PEAK", "OFF_PEAK"]


def test_cube_sizes_for_one_fact_row(spark):
    fact = olap.fact_transport(_fanout_db(spark))
    assert olap.transport_cube(fact).count() == 128
    assert olap.schedule_mismatch(fact).count() == 4
    assert olap.overcrowding_analysis(fact).count() == 6
    grand = olap.transport_cube(fact).filter(F.col("grouping_id") == 127).collect()[0]
    assert grand.total_passengers == 12 and grand.total_trips == 1


def test_empty_fact_gives_empty_cube(spark):
    fact = olap.fact_transport(make_db(spark))
    assert olap.transport_cube(fact).count() == 0


def _demand_world(day: date):
    world = one_trip_world()
    world["trip"][0]["trip_date"] = day
    world["stops"] = [{"stop_id": "S1", "stop_name": "Centre", "latitude": 41.99, "longitude": 21.43,
                       "vehicle_type_id": 1}]
    world["stop_time"] = [{"stop_time_id": "ST1", "trip_id": "T1", "stop_id": "S1", "stop_vt": 1,
                           "departure_time": 8 * 3600}]
    world["ticket"] = [{"ticket_id": f"K{i}", "passenger_id": f"P{i}", "trip_id": "T1", "ticket_type_id": 1,
                        "status": "VALID", "start_stop_id": "S1", "start_stop_vt": 1} for i in range(60)]
    world["capacity_log"] = [{"capacity_log_id": i, "trip_id": "T1", "vehicle_id": "V1", "passenger_count": 30,
                              "stop_id": "S1", "stop_vt": 1} for i in range(2)]
    return world


def test_stop_demand_reference_weights(spark):
    db = make_db(spark, **_demand_world(date(2024, 2, 17)))
    demand = olap.stop_demand(db)
    assert demand.count() == 32
    finest = demand.filter(F.col("grouping_id") == 0).collect()[0]
    assert (finest.total_boardings, finest.total_trips_through, finest.demand_status) == (120, 1, "NEW_ROUTE_NEEDED")
    corrected = olap.stop_demand(db, "corrected").filter(F.col("grouping_id") == 0).collect()[0]
    assert (corrected.total_boardings, corrected.avg_passengers_at_stop) == (60, 30.0)


def test_stop_profiles_count_cube_rows(spark):
    demand = olap.stop_demand(make_db(spark, **_demand_world(date(2024, 2, 17))))  # a Saturday
    hourly = {r.hour: (r.weekday, r.weekend) for r in maps.stop_hourly_profile(demand).collect()}
    assert len(hourly) == 24 and hourly[8] == (0, 4) and hourly[7] == (0, 0)
    assert _one(maps.stop_monthly_profile(demand)).asDict() == {"stop_id": "S1", "month": 2, "count": 8}
    assert _one(maps.stop_status_breakdown(demand)).asDict() == {"stop_id": "S1", "status": "NEW ROUTE NEEDED",
                                                                 "count": 16}
    monday = olap.stop_demand(make_db(spark, **_demand_world(date(2024, 2, 19))))
    assert {r.hour: (r.weekday, r.weekend) for r in maps.stop_hourly_profile(monday).collect()}[8] == (0, 0)


def test_stop_demand_approx_matches_exact(spark):
    db = make_db(spark, **_demand_world(date(2024, 2, 17)))
    exact = {tuple(r[:6]): r for r in olap.stop_demand(db).collect()}
    approx = olap.stop_demand_approx(db).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[:6])]
        assert (r.total_trips_through, r.total_boardings, r.demand_status) == \
               (e.total_trips_through, e.total_boardings, e.demand_status)


def _ride_world(rows: list[tuple[date, int, int]]):
    """One route and start hour; per day a delay (minutes) and a rider count."""
    world = one_trip_world(trip=[], ticket=[], delay_log=[])
    for i, (day, minutes, riders) in enumerate(rows):
        world["trip"].append({"trip_id": f"T{i}", "route_id": "R1", "vehicle_id": "V1", "driver_id": "D1",
                              "trip_date": day, "start_time": 8 * 3600, "status": "COMPLETED"})
        world["delay_log"].append({"delay_id": i, "trip_id": f"T{i}", "delay_minutes": minutes})
        world["ticket"] += [{"ticket_id": f"K{i}-{j}", "passenger_id": f"P{j}", "trip_id": f"T{i}",
                             "ticket_type_id": 1, "status": "USED"} for j in range(riders)]
    return world


def test_ride_shift_baselines(spark):
    db = make_db(spark, **_ride_world([(date(2024, 1, 1), 20, 10), (date(2024, 1, 2), 30, 60),
                                       (date(2024, 1, 3), 2, 100)]))
    ref = {r.actual_passengers: r for r in olap.ride_shift_detection(db).collect()}
    assert ref[10].avg_passengers_no_delay == 35.0
    assert (ref[10].passenger_drop_pct, ref[10].shift_status) == (Decimal("71.43"), "LIKELY_RIDE_SHIFT")
    assert (ref[60].passenger_drop_pct, ref[60].shift_status) == (Decimal("-71.43"), "NORMAL")
    cor = {r.actual_passengers: r for r in olap.ride_shift_detection(db, "corrected").collect()}
    assert cor[10].avg_passengers_no_delay == 100.0
    assert (cor[10].passenger_drop_pct, cor[60].passenger_drop_pct) == (Decimal("90.00"), Decimal("40.00"))
    assert {r.shift_status for r in cor.values()} == {"LIKELY_RIDE_SHIFT"}


def test_recommendation_rows(spark):
    world = one_trip_world(delay_log=[{"delay_id": 1, "trip_id": "T1", "delay_minutes": 12}],
                           capacity_log=[{"capacity_log_id": 1, "trip_id": "T1", "vehicle_id": "V1",
                                          "passenger_count": 95}])
    world["vehicle"][0]["capacity"] = 100
    fact = olap.fact_transport(make_db(spark, **world))
    ref = olap.optimization_recommendations(fact, "reference").collect()
    assert [r.final_recommendation for r in ref] == ["FULL_REVISION", "FULL_REVISION"]
    assert [r.final_recommendation for r in olap.optimization_recommendations(fact, "corrected").collect()] == \
           ["FULL_REVISION"]


def test_revenue_counts_payments(spark):
    world = one_trip_world(
        ticket=[{"ticket_id": "K1", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1, "price": 5.0,
                 "status": "VALID"}],
        payment=[{"payment_id": "Y1", "ticket_id": "K1", "passenger_id": "P1", "amount": 5.0,
                  "payment_status": "FAILED"},
                 {"payment_id": "Y2", "ticket_id": "K1", "passenger_id": "P1", "amount": 5.0,
                  "payment_status": "COMPLETED"}])
    db = make_db(spark, **world)
    ref = _one(reports.revenue_by_route(db, "reference"))
    assert (ref.tickets_sold, ref.gross_revenue, ref.collected_revenue) == (2, Decimal("10.00"), Decimal("5.00"))
    cor = _one(reports.revenue_by_route(db, "corrected"))
    assert (cor.tickets_sold, cor.gross_revenue, cor.collected_revenue) == (1, Decimal("5.00"), Decimal("5.00"))


def test_ticket_price_discounts(spark):
    fares = spark.createDataFrame([(1, Decimal("4.50"))], "fare_rule_id int, price decimal(8,2)")
    discounts = spark.createDataFrame(
        [(1, Decimal("15.00"), None, None), (2, Decimal("10.00"), None, date(2024, 1, 31))],
        "discount_id int, discount_percentage decimal(5,2), valid_from date, valid_to date")
    reqs = spark.createDataFrame([(1, 1, None), (2, 1, 1), (3, 1, 2), (4, 9, None)],
                                 "request_seq int, fare_rule_id int, discount_id int")
    ref = {r.request_seq: r.price for r in operations.ticket_prices(fares, discounts, reqs, AS_OF).collect()}
    assert ref == {1: Decimal("4.50"), 2: Decimal("3.83"), 3: None, 4: None}
    cor = {r.request_seq: r.price for r in operations.ticket_prices(fares, discounts, reqs, AS_OF, "corrected").collect()}
    assert cor[3] == Decimal("4.50")


def test_ticket_expiry(spark):
    t = frame(spark, "ticket", [
        {"ticket_id": "A", "passenger_id": "P", "trip_id": "T", "ticket_type_id": 1, "status": "VALID",
         "purchase_date": date(2024, 2, 14)},
        {"ticket_id": "B", "passenger_id": "P", "trip_id": "T", "ticket_type_id": 1, "status": "VALID",
         "purchase_date": date(2024, 2, 13)},
        {"ticket_id": "C", "passenger_id": "P", "trip_id": "T", "ticket_type_id": 1, "status": "VALID"}])
    got = {r.ticket_id: r.status for r in rules.expire_tickets(t, AS_OF).collect()}
    assert got == {"A": "VALID", "B": "EXPIRED", "C": "VALID"}


def test_pass_activity(spark):
    passes = frame(spark, "subscription_pass", [
        {"pass_id": "A", "passenger_id": "P1", "status": "ACTIVE", "end_date": date(2024, 2, 15)},
        {"pass_id": "B", "passenger_id": "P2", "status": "ACTIVE", "end_date": date(2024, 2, 14)},
        {"pass_id": "C", "passenger_id": "P3", "status": "ACTIVE"}])
    db = make_db(spark, subscription_pass=[r.asDict() for r in passes.collect()])
    asked = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("P4",)], "passenger_id string")
    got = {r.passenger_id: r.has_active_pass for r in reports.has_active_pass(db, asked, AS_OF).collect()}
    assert got == {"P1": True, "P2": False, "P3": False, "P4": False}
    expired = {r.pass_id: r.status for r in rules.expire_passes(passes, AS_OF).collect()}
    assert expired == {"A": "ACTIVE", "B": "EXPIRED", "C": "ACTIVE"}


def test_fuel_window(spark):
    world = one_trip_world(fuel_log=[
        {"fuel_log_id": 1, "vehicle_id": "V1", "fuel_amount": 10.0, "fuel_date": date(2024, 1, 16)},
        {"fuel_log_id": 2, "vehicle_id": "V1", "fuel_amount": 20.0, "fuel_date": date(2024, 1, 15)}])
    world["vehicle"].append({"vehicle_id": "V2", "vehicle_type_id": 1, "registration_number": "SK-0002-AA"})
    got = {r.vehicle_id: r for r in reports.fuel_consumption(make_db(spark, **world), AS_OF).collect()}
    assert (got["V1"].total_fuel_l, got["V1"].fuel_l_last_30_days, got["V1"].total_refuels) == \
           (Decimal("30.00"), Decimal("10.00"), 2)
    assert (got["V2"].total_refuels, got["V2"].total_fuel_l, got["V2"].fuel_l_last_30_days) == (0, None, Decimal("0.00"))


def test_departures_from_now_on(spark):
    world = one_trip_world(stops=[{"stop_id": "S1", "stop_name": "A", "latitude": 1.0, "longitude": 2.0,
                                   "vehicle_type_id": 1}],
                           stop_time=[{"stop_time_id": f"X{i}", "trip_id": "T1", "stop_id": "S1", "stop_vt": 1,
                                       "departure_time": d} for i, d in enumerate([28799, 28800, 28890])])
    got = sorted(r.minutes_until_departure for r in reports.upcoming_trips_by_stop(make_db(spark, **world), AS_OF).collect())
    assert got == [0.0, 1.5]


def test_delay_notices_per_holder(spark):
    tickets = [{"ticket_id": "A", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1, "status": "VALID"},
               {"ticket_id": "B", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1, "status": "VALID"},
               {"ticket_id": "C", "passenger_id": "P2", "trip_id": "T1", "ticket_type_id": 1, "status": "USED"}]
    world = one_trip_world(ticket=tickets, stops=[{"stop_id": "S1", "stop_name": "A", "latitude": 1.0,
                                                   "longitude": 2.0, "vehicle_type_id": 1}])
    db = make_db(spark, **world)
    reqs = spark.createDataFrame([(1, 1, "T1", "S1", 1, 7, "rain")],
                                 "request_seq long, delay_id long, trip_id string, stop_id string, stop_vt int, "
                                 "delay_minutes int, delay_reason string")
    ref = operations.report_delays(db, reqs, AS_OF, "reference")
    notes = ref.extra["new_notifications"].collect()
    assert {n.passenger_id for n in notes} == {"P1"} and len(notes) == 2
    assert {n.message for n in notes} == {"Возењето доцни 7 мин. Причина: rain", "Your trip is delayed by 7 min. Reason: rain"}
    assert _one(ref.results).notices == 2
    assert _one(ref.tables["trip"]).status == "DELAYED"
    assert _one(operations.report_delays(db, reqs, AS_OF, "corrected").results).notices == 1
    null_reason = reqs.withColumn("delay_reason", F.lit(None).cast("string"))
    assert {n.message for n in operations.report_delays(db, null_reason, AS_OF).extra["new_notifications"].collect()} == {None}


def test_batch_order_for_one_new_trip(spark):
    db = make_db(spark, **one_trip_world(), driver=[{"driver_id": "D1", "employee_id": "E1", "license_number": "L1"}])
    reqs = spark.createDataFrame(
        [(1, "TN", "RX", "V1", "D1"), (2, "TN", "R1", "V1", "D1"), (3, "TN", "R1", "V1", "D1"),
         (4, "T1", "R1", "V1", "D1")],
        "request_seq int, trip_id string, route_id string, vehicle_id string, driver_id string") \
        .withColumn("trip_date", F.lit(date(2024, 2, 16))).withColumn("start_time", F.lit(3600)) \
        .withColumn("end_time", F.lit(7200))
    out = operations.add_trips(db, reqs, AS_OF)
    got = {r.request_seq: r.outcome for r in out.results.collect()}
    assert got == {1: "no_route", 2: "accepted", 3: "trip_exists", 4: "trip_exists"}
    new = out.tables["trip"].filter("trip_id = 'TN'").collect()
    assert len(new) == 1 and new[0].status == "SCHEDULED" and new[0].shape_id is None


def test_batch_equals_sequential_completion(spark):
    world = one_trip_world()
    world["trip"][0]["status"] = "IN_PROGRESS"
    world["ticket"] = [{"ticket_id": "A", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1, "status": "VALID"}]
    db = make_db(spark, **world)
    reqs = spark.createDataFrame([(1, "T1"), (2, "T1"), (3, "TX")], "request_seq int, trip_id string")
    out = operations.complete_trips(db, reqs, AS_OF)
    got = {r.request_seq: (r.outcome, r.tickets_used) for r in out.results.collect()}
    assert got == {1: ("accepted", 1), 2: ("not_in_progress", 0), 3: ("not_in_progress", 0)}
    t = _one(out.tables["trip"])
    assert (t.status, t.end_time) == ("COMPLETED", 28800)
    assert _one(out.tables["ticket"]).status == "USED"


def test_delete_blocked_and_cascading(spark):
    world = one_trip_world()
    world["trip"].append(dict(world["trip"][0], trip_id="T2"))
    world["ticket"] = [{"ticket_id": "A", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1}]
    world["delay_log"] = [{"delay_id": 5, "trip_id": "T2", "delay_minutes": 3}]
    world["notification"] = [{"notification_id": 1, "passenger_id": "P1", "trip_id": "T2", "delay_log_id": 5}]
    db = make_db(spark, **world)
    keys = spark.createDataFrame([("T1",), ("T2",)], "trip_id string")
    out = operations.delete_trips(db, keys)
    got = {r.trip_id: (r.outcome, r.delays_removed) for r in out.results.collect()}
    assert got == {"T1": ("blocked_by_ticket", 0), "T2": ("deleted", 1)}
    assert [r.trip_id for r in out.tables["trip"].collect()] == ["T1"]
    n = _one(out.tables["notification"])
    assert (n.trip_id, n.delay_log_id) == (None, None)


def test_generic_delete_follows_link_actions(spark):
    world = one_trip_world()
    world["trip"].append(dict(world["trip"][0], trip_id="T2"))
    world["ticket"] = [{"ticket_id": "A", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1}]
    world["delay_log"] = [{"delay_id": 5, "trip_id": "T2", "delay_minutes": 3}]
    world["stop_time"] = [{"stop_time_id": "S", "trip_id": "T2", "stop_id": "X"},
                          {"stop_time_id": "U", "trip_id": "T1", "stop_id": "X"}]
    world["notification"] = [{"notification_id": 1, "passenger_id": "P1", "trip_id": "T2", "delay_log_id": 5}]
    db = make_db(spark, **world)
    keys = spark.createDataFrame([("T1",), ("T2",)], "trip_id string")
    out = operations.delete_rows(db, "trip", keys)
    assert {r.trip_id: r.outcome for r in out.results.collect()} == {"T1": "blocked_by_ticket", "T2": "deleted"}
    assert [r.stop_time_id for r in out.tables["stop_time"].collect()] == ["U"]
    assert out.tables["delay_log"].count() == 0
    n = _one(out.tables["notification"])
    assert (n.trip_id, n.delay_log_id) == (None, None)
    vehicles = operations.delete_rows(db, "vehicle", spark.createDataFrame([("V1",)], "vehicle_id string"))
    assert _one(vehicles.results).outcome == "blocked_by_trip"


def test_assign_ids_above_maximum_in_order(spark):
    existing = spark.createDataFrame([(7,), (41,)], "delay_id long")
    rows = spark.range(500).select((F.col("id") * 3).alias("request_seq"))
    got = operations.assign_ids(existing, rows, "delay_id", buckets=7).orderBy("request_seq").collect()
    assert [r.delay_id for r in got] == list(range(42, 542))


def test_driver_double_bookings(spark):
    cols = "driver_schedule_id long, driver_id string, schedule_date date"
    existing = spark.createDataFrame([(1, "D1", date(2024, 2, 1))], cols)
    new = spark.createDataFrame([(2, "D1", date(2024, 2, 1)), (3, "D1", date(2024, 2, 2)), (4, "D2", None),
                                 (5, "D2", None)], cols)
    assert sorted(r.driver_schedule_id for r in rules.driver_double_bookings(existing, new).collect()) == [2]


@pytest.mark.parametrize("seed", [0, 7])
def test_sample_shapes(spark, seed):
    pts = [{"shape_id": f"SH{s}", "shape_pt_sequence": q, "shape_pt_lat": 1.0, "shape_pt_lon": 2.0}
           for s in range(20) for q in (3, 1, 2)]
    db = make_db(spark, shape_point=pts)
    got = maps.sample_shapes(db, 5, seed).collect()
    shapes = {r.shape_id for r in got}
    assert len(shapes) == 5 and len(got) == 15
    shuffled = make_db(spark, shape_point=list(reversed(pts)))
    assert {r.shape_id for r in maps.sample_shapes(shuffled, 5, seed).collect()} == shapes
    assert len(maps.sample_shapes(db, 300, seed).collect()) == 60


def test_route_geometry_of_unused_shape(spark):
    pts = [{"shape_id": "SH1", "shape_pt_sequence": q, "shape_pt_lat": float(q), "shape_pt_lon": 0.5}
           for q in (2, 1, 5)]
    r = _one(maps.route_geometries(make_db(spark, shape_point=pts)))
    assert (r.route_id, r.route_name, r.trip_count) == (None, "Route SH1", 0)
    assert [float(p[0]) for p in r.points] == [1.0, 2.0, 5.0]


def test_ids_of_a_large_batch_are_distinct_and_without_gaps(spark):
    rows = spark.range(3_000_000).select(F.hash("id").alias("request_seq"), F.repeat(F.lit("x"), 20).alias("payload"))
    existing = spark.createDataFrame([(41,)], "row_id long")
    ids = operations.assign_ids(existing, rows, "row_id")
    assert ids.agg(F.count_distinct("row_id"), F.min("row_id"), F.max("row_id")).first() == (3_000_000, 42, 3_000_041)


def test_means_on_a_threshold_take_the_lower_class(spark):
    # Binary fractions put these sums of thirds and sevenths above the whole number they stand for.
    noisy = spark.createDataFrame([(10.000000000000002, 60.00000000000001, 75.00000000000001, 90.00000000000001)], "d double, a double, b double, c double")
    got = noisy.select(schedule_status("d"), *[occupancy_recommendation(x) for x in "abc"]).first()
    assert tuple(got) == ("MODERATE", "OK", "MONITOR", "INCREASE_FREQUENCY")


def test_vehicle_log_copies_are_ordered_in_every_file(spark, tmp_path):
    write_clustered_tables(spark, sf_dir("sf0.001"), str(tmp_path))
    files = [f for f in spark.read.parquet(f"{tmp_path}/vehicle_log.parquet").inputFiles()]
    assert files
    for file in files[:20]:
        rows = [(r.vehicle_id, -r.recorded_at.timestamp()) for r in spark.read.parquet(file).coalesce(1).select("vehicle_id", "recorded_at").collect()]
        assert rows == sorted(rows)


def test_a_replaced_file_is_checked_again(spark, tmp_path):
    routes = load_tables(spark, sf_dir("sf0.001")).route
    routes.write.parquet(f"{tmp_path}/route.parquet")
    assert load_tables(spark, str(tmp_path)).route.count()
    routes.drop("route_name").write.mode("overwrite").parquet(f"{tmp_path}/route.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, str(tmp_path)).route


def test_changed_vehicle_type_reaches_every_stop_link(spark):
    world = one_trip_world()
    world["vehicle_type"] = [{"vehicle_type_id": 1, "type_name": "Bus"}, {"vehicle_type_id": 2, "type_name": "Tram"}]
    world["stops"] = [{"stop_id": "A", "vehicle_type_id": 1, "stop_name": "A"}, {"stop_id": "A", "vehicle_type_id": 2, "stop_name": "A"}]
    world["stop_time"] = [{"stop_time_id": str(vt), "trip_id": "T1", "stop_id": "A", "stop_vt": vt} for vt in (1, 2, None)]
    db = make_db(spark, **world)
    mapping = spark.createDataFrame([(1, 9)], "old_vehicle_type_id int, new_vehicle_type_id int")
    out = operations.rekey(db, "vehicle_type", mapping, ("stops", "vehicle", "trip", "stop_time")).tables
    assert {r.vehicle_type_id for r in out["stops"].collect()} == {9, 2}
    assert _one(out["vehicle"]).vehicle_type_id == 9
    assert {r.stop_time_id: r.stop_vt for r in out["stop_time"].collect()} == {"1": 9, "2": 2, "None": None}


def test_notices_join_the_stored_ones_under_new_ids(spark):
    world = one_trip_world(stops=[{"stop_id": "A", "vehicle_type_id": 1, "stop_name": "A"}])
    world["ticket"] = [{"ticket_id": p, "passenger_id": p, "trip_id": "T1", "ticket_type_id": 1, "status": "VALID"} for p in ("P1", "P2")]
    world["notification"] = [{"notification_id": 5, "passenger_id": "P1"}]
    db = make_db(spark, **world)
    delays = spark.createDataFrame([(1, "T1", "A", 1, 12, "snow")],
                                   "request_seq int, trip_id string, stop_id string, stop_vt int, delay_minutes int, delay_reason string")
    late = operations.report_delays(db, delays, AS_OF).tables["notification"].orderBy("notification_id").collect()
    assert [(r.notification_id, r.passenger_id, r.notification_type) for r in late] == [
        (5, "P1", None), (6, "P1", "DELAY"), (7, "P2", "DELAY"), (8, "P1", "DELAY"), (9, "P2", "DELAY")]
    cancelled = operations.cancel_trips(db, spark.createDataFrame([(1, "T1", "snow")], "request_seq int, trip_id string, reason string"), AS_OF)
    assert {r.notification_id for r in cancelled.tables["notification"].collect()} == {5, 6, 7}


def _people_world() -> dict:
    # The people here are made up for the tests.
    world = one_trip_world(stops=[{"stop_id": "A", "vehicle_type_id": 1, "stop_name": "Square"}])
    world["passenger"] = [{"passenger_id": "P1", "first_name": "Ana", "last_name": "One"}, {"passenger_id": "P2", "first_name": "Bo", "last_name": "Two"}]
    world["employee"] = [{"employee_id": "E1", "first_name": "Di", "last_name": "Driver", "phone": "1"},
                         {"employee_id": "E2", "first_name": "Co", "last_name": "Conductor", "phone": "2"}]
    world["driver"] = [{"driver_id": "D1", "employee_id": "E1", "license_number": "L1"}]
    return world


def test_reports_name_drivers_and_passengers(spark):
    world = _people_world()
    world["trip"].append(dict(world["trip"][0], trip_id="T2", driver_id="unknown"))
    world["ticket"] = [{"ticket_id": "K1", "passenger_id": "P1", "trip_id": "T1", "ticket_type_id": 1, "discount_id": 3, "start_stop_id": "A", "start_stop_vt": 1},
                       {"ticket_id": "K2", "passenger_id": "P2", "trip_id": "TX", "ticket_type_id": 1},
                       {"ticket_id": "K3", "passenger_id": "PX", "trip_id": "T1", "ticket_type_id": 1}]
    world["ticket_type"] = [{"ticket_type_id": 1, "name": "Single"}]
    world["discount"] = [{"discount_id": 3, "discount_name": "Student", "discount_percentage": 50.0}]
    db = make_db(spark, **world)
    trip = _one(reports.active_trips_with_drivers(db))
    assert (trip.trip_id, trip.driver_name, trip.license_number, trip.route_name) == ("T1", "Di Driver", "L1", "Line 1")
    got = {r.ticket_id: (r.passenger_name, r.ticket_type, r.discount_name, r.route_name, r.from_stop) for r in reports.named_ticket_details(db).collect()}
    assert got == {"K1": ("Ana One", "Single", "Student", "Line 1", "Square"), "K2": ("Bo Two", "Single", None, None, None)}


def test_rosters_of_drivers_and_conductors(spark):
    world = _people_world()
    world["conductor"] = [{"conductor_id": "C1", "employee_id": "E2"}]
    world["shift"] = [{"shift_id": 1, "shift_name": "Morning", "start_time": 14400, "end_time": 43200}]
    row = {"trip_id": "T1", "shift_id": 1, "schedule_date": date(2024, 2, 15)}
    world["driver_schedule"] = [{"driver_schedule_id": k, "driver_id": "D1", **row} for k in (1, 2)]
    world["conductor_schedule"] = [{"conductor_schedule_id": 1, "conductor_id": "C1", **row}, {"conductor_schedule_id": 2, "conductor_id": "CX", **row}]
    got = sorted((r.role, r.staff_name, r.phone, r.shift_name, r.shift_from, r.trip_id) for r in reports.staff_schedule(make_db(spark, **world)).collect())
    assert got == [("CONDUCTOR", "Co Conductor", "2", "Morning", 14400, "T1")] + [("DRIVER", "Di Driver", "1", "Morning", 14400, "T1")] * 2


def test_complaints_notices_and_passes_of_passengers(spark):
    world = _people_world()
    world["complaint"] = [{"complaint_id": k, "passenger_id": "P1", "complaint_date": date(2024, 2, k)} for k in (3, 9)]
    world["notification"] = [{"notification_id": 1, "passenger_id": "P2", "message": "m"}, {"notification_id": 2, "passenger_id": "PX"}]
    world["zone"] = [{"zone_id": "Z", "zone_name": "Centre"}]
    ends = {"today": TODAY, "over": date(2024, 2, 14), "open": None, "later": date(2024, 2, 25)}
    world["subscription_pass"] = [{"pass_id": k, "passenger_id": "P1", "zone_id": "Z" if k == "today" else None, "end_date": d, "status": "ACTIVE"}
                                  for k, d in ends.items()]
    db = make_db(spark, **world)
    assert {tuple(r) for r in reports.passenger_complaints(db).collect()} == {("P1", "Ana One", 2, date(2024, 2, 9)), ("P2", "Bo Two", 0, None)}
    notice = _one(reports.passenger_notifications(db))
    assert (notice.passenger_name, notice.message) == ("Bo Two", "m")
    got = {r.pass_id: (r.passenger_name, r.zone_name, r.days_remaining) for r in reports.passenger_active_passes(db, AS_OF).collect()}
    assert got == {"today": ("Ana One", "Centre", 0), "later": ("Ana One", None, 10)}
