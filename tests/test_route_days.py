"""Stored totals per route and service day: batches taken in one by one give what a full count gives."""

from datetime import date, datetime

from tests.tables import make_db
from tramline.operators.route_days import STATE, arrivals, latest, refreshed, route_days

DAYS = [None, date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)]


def test_batches_equal_a_full_count(spark):
    db = make_db(
        spark, trip=[{"trip_id": "T1", "route_id": "R1", "trip_date": DAYS[2]}, {"trip_id": "T2", "route_id": "R1", "trip_date": DAYS[2]},
                     {"trip_id": "T3", "route_id": "R1"}, {"trip_id": "T4", "route_id": "R2", "trip_date": DAYS[1]}],
        ticket=[{"ticket_id": f"K{i}", "trip_id": t, "purchase_date": DAYS[d], "price": p, "status": s} for i, (t, d, p, s) in enumerate((
            ("T1", 1, 2.5, "VALID"), ("T2", 3, 1.5, "USED"), ("T2", 3, 9.0, "REFUNDED"), ("T3", 0, None, "VALID"), ("T?", 1, 5.0, "VALID")))],
        delay_log=2 * [{"delay_id": 1, "trip_id": "T1", "delay_minutes": 7, "reported_time": datetime(2024, 1, 2, 9)}],
        capacity_log=[{"capacity_log_id": i, "trip_id": "T1", "passenger_count": n, "recorded_time": datetime(2024, 1, 1 + i, 9)}
                      for i, n in enumerate((10, None, 25))])
    arrived, nothing = arrivals(db), spark.createDataFrame([], STATE)
    state, changed = nothing, []
    for day in DAYS:
        changes = refreshed(db, arrived.filter("batch IS NULL" if day is None else f"batch = DATE'{day}'"), state)
        changed.append({(r.route_id, r.trip_date) for r in changes.collect()})
        state = latest(state, changes)
    got = {(r.route_id, r.trip_date): tuple(r)[2:] for r in route_days(db, state).collect()}
    assert got == {(r.route_id, r.trip_date): tuple(r)[2:] for r in route_days(db, latest(nothing, refreshed(db, arrived, nothing))).collect()}
    assert {k: (v[0], v[1], v[2] and float(v[2]), *v[3:]) for k, v in got.items()} == {
        ("R1", DAYS[2]): (2, 2, 4.0, 7, 17.5, DAYS[3]), ("R1", None): (1, 1, None, 0, None, None), ("R2", DAYS[1]): (1, 0, None, 0, None, None)}
    assert changed == [{("R1", None)}, {("R1", DAYS[2])}, {("R1", DAYS[2])}, {("R1", DAYS[2])}]
