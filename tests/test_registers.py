"""Registers, their audit, and the jobs that people, fares and rosters take part in, by hand-worked cases.

All people, phones and addresses are made up for the tests.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalise, sf_dir
from tests.tables import AS_OF, TODAY, make_db, one_trip_world
from tramline.operators import integrity, operations, reports, rules
from tramline.operators.dimensions import stop_info, vehicle_info
from tramline.plans import registers
from tramline.session import output_dir
from tramline.sources.registers import as_stored, register_rows
from tramline.sources.schemas import TABLES
from tramline.sources.snapshots import snapshot_path

LATER, EARLIER = date(2024, 3, 1), date(2024, 1, 1)

# One register of each kind that the jobs below look up.
PEOPLE = {
    "passenger": [{"passenger_id": p, "first_name": p, "last_name": None if p == "P3" else "Test"} for p in ("P1", "P2", "P3")],
    "employee": [{"employee_id": "E1", "first_name": "Ana", "last_name": "Test", "phone": "+389 70 000 000", "hire_date": LATER}],
    "driver": [{"driver_id": "D1", "employee_id": "E1", "license_number": "L-1"}, {"driver_id": "D2", "employee_id": "E9", "license_number": "L-2"}],
    "vehicle_type": [{"vehicle_type_id": 1, "type_name": "bus"}], "ticket_type": [{"ticket_type_id": 1, "name": "single"}],
    "discount": [{"discount_id": 1, "discount_name": "youth", "discount_percentage": 25.0, "valid_from": TODAY, "valid_to": EARLIER}],
    "discount_officer": [{"officer_id": "O1", "employee_id": "E1"}], "passenger_discount": [], "shift": [{"shift_id": 1}],
}


def ticket(number: int, passenger="P1", trip="T1", **more) -> dict:
    return {"ticket_id": f"K{number}", "passenger_id": passenger, "trip_id": trip, "ticket_type_id": 1, "status": "VALID", **more}


def outcomes(outcome) -> dict:
    return {r.request_seq: r.outcome for r in outcome.results.collect()}


def requests(spark, rows, schema):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)], f"request_seq long, {schema}")


# ---- manifests

def test_manifests_lose_no_trip_and_no_ticket(spark):
    world = one_trip_world(
        trip=[{"trip_id": t, "route_id": r, "vehicle_id": v, "driver_id": d, "status": s} for t, r, v, d, s in (
            ("T1", "R1", "V1", "D1", "SCHEDULED"), ("T2", "R?", "V?", "D?", "IN_PROGRESS"), ("T3", "R1", "V1", "D2", "SCHEDULED"),
            ("T4", "R1", "V1", "D1", "CANCELLED"))],
        stops=[{"stop_id": "S1", "stop_name": "tram stop", "vehicle_type_id": 2}, {"stop_id": "S1", "stop_name": "bus stop", "vehicle_type_id": 1}],
        ticket=[ticket(2, discount_id=1, start_stop_id="S1", start_stop_vt=1), ticket(1, "P?", ticket_type_id=9, discount_id=9),
                ticket(3, "P3", end_stop_id="S1", end_stop_vt=2), ticket(4, status="Valid"), ticket(5, trip="T4")])
    got = {r.trip_id: r for r in reports.trip_manifests(make_db(spark, **world, **PEOPLE)).collect()}
    assert set(got) == {"T1", "T2", "T3"}
    assert [tuple(t) for t in got["T1"].tickets] == [
        ("K1", None, None, None, None, None), ("K2", "P1 Test", "single", "youth", "bus stop", None), ("K3", None, "single", None, None, "tram stop")]
    assert (got["T1"].driver_name, got["T1"].license_number, got["T1"].vehicle_type) == ("Ana Test", "L-1", "bus")
    assert tuple(got["T2"])[2:] == (None, None, None, None, None, [])
    assert (got["T3"].driver_name, got["T3"].license_number) == (None, "L-2")


def test_vehicles_and_stops_keep_unknown_types_and_zones(spark):
    db = make_db(spark, vehicle=[{"vehicle_id": "V1", "vehicle_type_id": 1}, {"vehicle_id": "V2", "vehicle_type_id": 7}],
                 stops=[{"stop_id": "S1", "zone_id": "Z1"}, {"stop_id": "S2", "zone_id": "Z9"}],
                 zone=[{"zone_id": "Z1", "zone_name": "centre"}], vehicle_type=PEOPLE["vehicle_type"])
    assert {r.vehicle_id: r.vehicle_type for r in vehicle_info(db).collect()} == {"V1": "bus", "V2": None}
    assert {r.stop_id: r.zone_name for r in stop_info(db).collect()} == {"S1": "centre", "S2": None}


# ---- notices

@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_disruption_notices_are_stored_once(spark, name):
    folder = sf_dir(name)
    first = normalise(registers.store_disruption_notices(spark, folder).drop("notification_id").collect())
    notices = registers.store_disruption_notices(spark, folder)
    given = spark.read.parquet(f"{folder}/record.parquet")
    top, n = given.agg(F.max("record_id")).first()[0], notices.count()
    assert n and normalise(notices.drop("notification_id").collect()) == first
    assert sorted(r[0] for r in notices.select("notification_id").collect()) == list(range(top + 1, top + n + 1))
    stored = spark.read.parquet(snapshot_path(output_dir(spark, "disruption_notices", folder), "record"))
    assert stored.count() == given.count() + n
    assert normalise(stored.filter(F.col("record_id") <= top).collect()) == normalise(given.collect())


def test_notices_of_delays_and_cancellations(spark):
    delay = {"delay_id": 4, "trip_id": "T1", "delay_minutes": 60, "delay_reason": "ice"}
    db = make_db(spark, delay_log=[delay, delay, delay | {"delay_id": 5, "delay_minutes": None}], notification=[{"notification_id": 8}],
                 ticket=[ticket(1), ticket(2), ticket(3, "P2"), ticket(4, "P3", status="USED")])
    got = operations.disruption_notices(db, AS_OF).collect()
    assert sorted(r.notification_id for r in got) == [9, 10, 11, 12, 13, 14]
    assert {(r.passenger_id, r.delay_log_id, r.message) for r in got if r.passenger_id == "P1"} == {
        ("P1", 4, "Возењето доцни 60 мин. Причина: ice"), ("P1", 5, None), ("P1", None, "Your trip has been cancelled. Reason: Severe delay")}


# ---- requests

def test_tickets_are_sold_in_order(spark):
    rows = [("K1", "P1", "T1"), ("K2", "P?", "T1"), ("K2", "P1", "T1"), ("K2", "P2", "T1"), ("K3", None, "T1"), ("K4", "P1", "T?")]
    asked = requests(spark, [(*r, 1, None, None) for r in rows],
                     "ticket_id string, passenger_id string, trip_id string, ticket_type_id long, fare_rule_id long, discount_id long")
    sold = operations.buy_tickets(make_db(spark, **one_trip_world(ticket=[ticket(1)]), **PEOPLE), asked, AS_OF)
    assert outcomes(sold) == {1: "ticket_exists", 2: "no_passenger", 3: "accepted", 4: "ticket_exists",
                              5: "no_passenger", 6: "no_trip"}
    new = sold.tables["ticket"].filter("ticket_id = 'K2'").first()
    assert (new.passenger_id, new.status, new.purchase_date, new.price) == ("P1", "VALID", TODAY, None)


def test_a_discount_is_granted_once(spark):
    held = {"passenger_discount": [{"passenger_discount_id": 3, "passenger_id": "P2", "discount_id": 1, "status": "ACTIVE"}]}
    asked = requests(spark, [("P1", 1, "O?", None), ("P1", 1, "O1", LATER), ("P1", 1, "O1", LATER), ("P2", 1, "O1", None), ("P3", 2, "O1", None)],
                     "passenger_id string, discount_id long, officer_id string, expiry_date date")
    granted = operations.assign_discounts(make_db(spark, **(PEOPLE | held)), asked, AS_OF)
    assert outcomes(granted) == {1: "no_officer", 2: "accepted", 3: "already_active", 4: "already_active", 5: "no_discount"}
    assert sorted(r[0] for r in granted.tables["passenger_discount"].select("passenger_discount_id").collect()) == [3, 4]


def test_a_driver_is_rostered_once_a_day(spark):
    roster = [{"driver_schedule_id": 1, "driver_id": "D1", "schedule_date": EARLIER}]
    rows = [("D1", "T1", 1, EARLIER), ("D1", "T1", 1, TODAY), ("D1", "T1", 1, TODAY), ("D1", "T1", 1, None), ("D1", "T1", 1, None),
            ("D?", "T1", 1, TODAY), ("D2", "T1", 9, TODAY)]
    asked = requests(spark, [(*r[:3], None, None, r[3]) for r in rows],
                     "driver_id string, trip_id string, shift_id long, shift_start timestamp_ntz, shift_end timestamp_ntz, schedule_date date")
    db = make_db(spark, **one_trip_world(), **PEOPLE, driver_schedule=roster)
    assert outcomes(operations.schedule_drivers(db, asked, AS_OF)) == {
        1: "already_scheduled", 2: "accepted", 3: "already_scheduled", 4: "accepted", 5: "accepted", 6: "no_driver", 7: "no_shift"}


def test_refunds_reach_every_payment(spark):
    payments = [{"payment_id": f"Y{i}", "ticket_id": "K1", "payment_status": s} for i, s in enumerate(("COMPLETED", "FAILED", None))]
    db = make_db(spark, ticket=[ticket(1, price=2.5), ticket(2, status="USED")], payment=payments)
    done = operations.refund_tickets(db, requests(spark, [("K1",), ("K1",), ("K2",), ("K?",)], "ticket_id string"))
    assert {r.request_seq: (r.outcome, r.payments_refunded) for r in done.results.collect()} == {
        1: ("accepted", 3), 2: ("not_valid", 0), 3: ("not_valid", 0), 4: ("not_valid", 0)}
    assert {r.payment_status for r in done.tables["payment"].collect()} == {"REFUNDED"}


def test_vehicles_in_use_are_not_deleted(spark):
    world = one_trip_world(vehicle=[{"vehicle_id": f"V{i}"} for i in range(1, 5)], fuel_log=[{"fuel_log_id": 1, "vehicle_id": "V3"}])
    world["trip"] = world["trip"] + [{"trip_id": "T2", "vehicle_id": "V2", "status": "COMPLETED"}]
    db = make_db(spark, **world)
    done = operations.delete_vehicles(db, db.vehicle)
    assert {r.vehicle_id: r.outcome for r in done.results.collect()} == {
        "V1": "active_trip", "V2": "referenced_by_trip", "V3": "referenced_by_log", "V4": "deleted"}


def test_omitted_columns_get_defaults_and_nulls_stay(spark):
    rows = spark.createDataFrame([("T1", None)], "trip_id string, status string")
    got = operations.apply_defaults("trip", rows, AS_OF).first()
    assert (got.trip_date, got.status, got.route_id) == (TODAY, None, None)


def test_ended_passes_expire(spark):
    rows = [{"pass_id": i, "status": s, "end_date": e} for i, s, e in (
        ("1", "ACTIVE", EARLIER), ("2", "ACTIVE", TODAY), ("3", "ACTIVE", None), ("4", "Active", EARLIER))]
    passes = make_db(spark, subscription_pass=rows).subscription_pass
    assert {r.pass_id: r.status for r in rules.expire_passes(passes, AS_OF).collect()} == {"1": "EXPIRED", "2": "ACTIVE", "3": "ACTIVE", "4": "Active"}
    assert [tuple(r) for r in rules.expired_pass_changes(passes, AS_OF).collect()] == [("1", "ACTIVE", "EXPIRED")]


# ---- the audit

def test_register_rules_and_links(spark):
    db = make_db(spark, **one_trip_world(ticket=[ticket(1, "P9", discount_id=1), ticket(2, "P1", trip="T?", discount_id=None)]),
                 **(PEOPLE | {"shift": [{"shift_id": 1}, {"shift_id": 1}]}),
                 driver_schedule=[{"driver_schedule_id": 5, "driver_id": "D1", "trip_id": "T?", "shift_id": 1,
                                   "shift_start": datetime(2024, 2, 2), "shift_end": datetime(2024, 2, 1)}])
    got = {tuple(r) for r in integrity.validate_registers(db, AS_OF).collect() if not r.rule.startswith("not_null")}
    assert got == {
        ("driver", "fk:employee_id", "D2"), ("discount", "period:valid_from", "1"), ("employee", "not_future:hire_date", "E1"),
        ("shift", "primary_key", "1"), ("driver_schedule", "fk:trip_id", "5"), ("driver_schedule", "period:shift_start", "5"),
        ("ticket", "fk:passenger_id", "K1")}  # the unknown trip of K2 is no matter of the registers


def test_periods_and_future_dates(spark):
    db = make_db(spark, **PEOPLE)
    assert [tuple(r) for r in integrity.check_periods(db, ["discount"]).collect()] == [
        ("discount", "period:valid_from", "1", f"{TODAY}|{EARLIER}")]
    assert [r.row_key for r in integrity.check_not_future(db, ["employee", "passenger"], AS_OF).collect()] == ["E1"]


@pytest.mark.parametrize("value,passes", [("AB-12\n", True), ("AB\x0b12", True), ("A", False), ("ab-12", False), ("A" * 21, False), (None, True)])
def test_registration_numbers(spark, value, passes):
    db = make_db(spark, vehicle=[{"vehicle_id": "V1", "registration_number": value}])
    assert integrity.check_patterns(db, ["vehicle"]).count() == (not passes)


def test_register_rows_survive_storage(spark):
    file = spark.read.parquet(f"{sf_dir('sf0.001')}/record.parquet")
    for name in ("notification", "subscription_pass", "complaint"):
        rows = register_rows(name, file)
        assert rows.columns == TABLES[name].column_names
        assert normalise(as_stored(name, rows, file).collect()) == normalise(file.filter(F.col("kind") == name).collect())
