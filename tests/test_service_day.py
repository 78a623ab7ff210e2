"""The jobs of a service day see what the jobs before them did, and leave other days' files alone."""

import os
from datetime import date

from tests.tables import AS_OF, TODAY, make_db, one_trip_world
from tramline.plans.service_day import rewrite_changed_days, run_service_day

OTHER_DAY = date(2024, 2, 10)


def files(path) -> dict:
    return {day: sorted(os.listdir(path / day)) for day in os.listdir(path) if "=" in day}


def test_only_changed_days_are_rewritten(spark, tmp_path):
    trips = [{"trip_id": f"T{i}", "trip_date": d, "status": "SCHEDULED"} for i, d in enumerate((TODAY, TODAY, OTHER_DAY, None, None))]
    before = make_db(spark, trip=trips).trip
    after = make_db(spark, trip=[t | {"status": "DELAYED"} if t["trip_id"] in ("T0", "T3") else t for t in trips]).trip
    before.write.partitionBy("trip_date").parquet(str(tmp_path / "trip"))
    old = files(tmp_path / "trip")
    rewrite_changed_days(before, after, str(tmp_path / "trip"))
    new = files(tmp_path / "trip")
    assert {day for day in old if new[day] == old[day]} == {f"trip_date={OTHER_DAY}"}
    stored = {r.trip_id: (r.trip_date, r.status) for r in spark.read.parquet(str(tmp_path / "trip")).collect()}
    assert stored == {r.trip_id: (r.trip_date, r.status) for r in after.collect()}


def test_jobs_build_on_each_other(spark, tmp_path):
    world = one_trip_world(
        trip=[{"trip_id": f"T{i}", "route_id": "R1", "vehicle_id": "V1", "trip_date": TODAY, "status": "IN_PROGRESS"} for i in (1, 2)],
        stops=[{"stop_id": "S1", "vehicle_type_id": 1}],
        ticket=[{"ticket_id": "K1", "passenger_id": "P1", "trip_id": "T1", "purchase_date": OTHER_DAY, "status": "VALID"}])
    empty = {n: [] for n in ("subscription_pass", "passenger_discount", "discount", "discount_officer", "driver", "shift", "driver_schedule", "notification")}
    db = make_db(spark, **world, **empty, passenger=[{"passenger_id": "P1"}, {"passenger_id": "P2"}])
    requests = {
        "buy_tickets": spark.createDataFrame([(1, "K2", "P2", "T1"), (2, "K3", "P2", "T2"), (3, "K3", "P1", "T2")],
                                             "request_seq long, ticket_id string, passenger_id string, trip_id string")
        .selectExpr("*", "1 AS ticket_type_id", "CAST(NULL AS INT) AS fare_rule_id", "CAST(NULL AS INT) AS discount_id"),
        "assign_discounts": spark.createDataFrame([], "request_seq long, passenger_id string, discount_id long, officer_id string, expiry_date date"),
        "schedule_drivers": spark.createDataFrame([], "request_seq long, driver_id string, trip_id string, shift_id long, shift_start timestamp_ntz, "
                                                      "shift_end timestamp_ntz, schedule_date date"),
        "report_delays": spark.createDataFrame([(1, "T1", "S1", 1, 70, "ice")], "request_seq long, trip_id string, stop_id string, stop_vt int, "
                                                                                "delay_minutes int, delay_reason string"),
        "cancel_trips": spark.createDataFrame([("T?", "T?", "ice")], "request_seq string, trip_id string, reason string"),
        "complete_trips": spark.createDataFrame([("T1", "T1"), ("T2", "T2")], "request_seq string, trip_id string")}
    got = {(r.job, r.outcome): (r.requests, r.effects) for r in run_service_day(db, requests, AS_OF, str(tmp_path)).collect()}
    assert got == {
        ("expire_tickets", "EXPIRED"): (1, 0), ("buy_tickets", "accepted"): (2, 0), ("buy_tickets", "ticket_exists"): (1, 0),
        ("report_delays", "accepted"): (1, 2),  # the new ticket's holder in two languages, the expired one's not
        ("cancel_trips", "not_applied"): (1, 0), ("complete_trips", "not_in_progress"): (1, 0), ("complete_trips", "accepted"): (1, 1)}
    assert {r.trip_id: r.status for r in spark.read.parquet(str(tmp_path / "trip.parquet")).collect()} == {"T1": "DELAYED", "T2": "COMPLETED"}
    assert spark.read.parquet(str(tmp_path / "report_delays" / "notification.parquet")).count() == 2
