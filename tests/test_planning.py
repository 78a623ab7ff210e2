"""Planning jobs: hand-worked journeys and section loads, the feed's inner links, and how good the forecast is."""

from datetime import timedelta
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, sf_dir
from tests.tables import TODAY, make_db
from tramline.operators import forecast, gtfs, journeys
from tramline.plans import planning
from tramline.sources.tables import load_tables


def trip(trip_id, **columns):
    return {"trip_id": trip_id, "route_id": "R1", "vehicle_id": "V1", "driver_id": "D1", "trip_date": TODAY, "start_time": 8 * 3600} | columns


def calls(trip_id, *stops):
    """(stop, minutes after eight, or None) in order."""
    return [{"stop_time_id": f"{trip_id}-{i}", "trip_id": trip_id, "stop_id": s, "stop_vt": 1, "stop_sequence": i,
             "arrival_time": m if m is None else 8 * 3600 + 60 * m, "departure_time": m if m is None else 8 * 3600 + 60 * m}
            for i, (s, m) in enumerate(stops)]


def stop(stop_id, zone=None):
    return {"stop_id": stop_id, "stop_name": f"{stop_id} ", "latitude": Decimal("42.5"), "longitude": Decimal("23.3"), "vehicle_type_id": 1, "zone_id": zone}


def test_riders_leave_at_the_first_later_call(spark):
    loop = calls("T1", ("A", 0), ("B", 1), ("A", 2), ("C", 3), ("B", 4))
    sold = [("A", "B", "VALID"), ("A", "C", "USED"), ("B", "A", "VALID"), ("B", "B", "VALID"), ("C", "A", "VALID"), ("A", "C", "REFUNDED"), ("A", "X", "VALID")]
    tickets = [{"ticket_id": f"K{i}", "trip_id": "T1", "start_stop_id": a, "end_stop_id": b, "status": s} for i, (a, b, s) in enumerate(sold)]
    db = make_db(spark, trip=[trip("T1"), trip("T2", status="CANCELLED"), trip("T3", status=None)], ticket=tickets,
                 stop_time=loop + calls("T2", ("A", 0), ("B", 1)) + calls("T3", ("A", 0), ("B", 1)))
    got = {(r.from_stop_id, r.to_stop_id): (r.runs, r.riders, r.avg_riders, r.max_riders) for r in journeys.section_loads(db).collect()}
    assert got == {("A", "B"): (2, 2, 1.0, 2), ("B", "A"): (1, 3, 3.0, 3), ("A", "C"): (1, 2, 2.0, 2), ("C", "B"): (1, 1, 1.0, 1)}


def test_changing_can_be_faster(spark):
    lines = (calls("SLOW", ("A", 5), ("B", 10), ("C", 60)) + calls("FAST", ("B", 10), ("C", 20), ("D", 30)) + calls("MISSED", ("B", 9), ("D", 12))
             + calls("EARLY", ("A", -5), ("D", 1)) + calls("OFF", ("A", 1), ("D", 2)) + calls("UNDATED", ("A", 1), ("D", 2)) + calls("GAP", ("A", None), ("E", 3)))
    db = make_db(spark, stops=[stop("A", "Z1"), stop("B", "Z2"), stop("C"), stop("D", "Z2"), stop("E")], stop_time=lines,
                 trip=[trip(t) for t in ("SLOW", "FAST", "MISSED", "EARLY", "GAP")] + [trip("OFF", status="CANCELLED"), trip("UNDATED", trip_date=None)])
    got = {(r.zone_id, r.stop_id): (r.earliest_arrival - 8 * 3600) // 60 for r in journeys.zone_travel_times(db).collect()}
    assert got == {("Z1", "B"): 10, ("Z1", "C"): 20, ("Z1", "D"): 30, ("Z2", "C"): 20}
    assert journeys.zone_travel_times(make_db(spark)).count() == 0


def test_calls_after_midnight_stay_on_the_service_day(spark):
    late = calls("T1", ("A", 0), ("B", None), ("A", -7 * 60 - 55))
    db = make_db(spark, route=[{"route_id": "R1", "agency_id": 1, "route_name": "Line 1"}], stops=[stop("A"), stop("B")],
                 trip=[trip("T1"), trip("T2"), trip("T3", route_id="R?")], stop_time=late + calls("T2", ("A", 0), ("X", 5)) + calls("T3", ("A", 0), ("B", 5)))
    got = {r.stop_time_id: (r.stop_id, r.arrival_time) for r in gtfs.feed_calls(db).collect()}
    assert got == {"T1-0": ("A_1", "08:00:00"), "T1-1": ("B_1", None), "T1-2": ("A_1", "24:05:00")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_link_of_the_feed_leads_somewhere(spark, tmp_path, folder):
    rows = planning.export_gtfs_feed(spark, sf_dir(folder), str(tmp_path)).count()
    con = duckdb.connect()
    files = ("stops", "routes", "trips", "stop_times", "shapes", "calendar_dates")
    for name in files:
        con.execute(f"CREATE TABLE {name} AS FROM read_csv('{tmp_path}/{name}.txt/*.csv', header = true, all_varchar = true, union_by_name = true)")
    links = [("trips", "route_id", "routes"), ("trips", "service_id", "calendar_dates"), ("trips", "shape_id", "shapes"),
             ("stop_times", "trip_id", "trips"), ("stop_times", "stop_id", "stops")]
    for child, key, parent in links:
        for a, b in ((child, parent), (parent, child)):  # nothing dangles, and nothing is there that no trip uses
            assert con.sql(f"SELECT count(*) FROM {a} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {b} WHERE {key} IS NOT NULL)").fetchall() == [(0,)]
    for name, key in (("stops", "stop_id"), ("routes", "route_id"), ("trips", "trip_id"), ("calendar_dates", "service_id")):
        assert con.sql(f"SELECT count(*) - count(DISTINCT {key}) FROM {name}").fetchall() == [(0,)]
    assert con.sql("SELECT count(*) FROM stop_times").fetchall() == [(rows,)] and rows


def test_forecast_beats_the_overall_mean(spark):
    folder = sf_dir("sf0.01")
    got = {r.trip_id: r.predicted_occupancy for r in planning.crowding_forecast(spark, folder).collect()}
    seen = duck(folder).sql("""
        SELECT t.trip_id, t.trip_date < DATE '2024-02-15', avg(100.0 * c.passenger_count / v.capacity)
        FROM (SELECT DISTINCT * FROM capacity_log) c JOIN trip t USING (trip_id) JOIN vehicle v ON v.vehicle_id = t.vehicle_id
        WHERE c.passenger_count IS NOT NULL AND v.capacity > 0 AND t.trip_date IS NOT NULL GROUP BY ALL""").fetchall()
    past = [o for _, earlier, o in seen if earlier]
    coming = [(got[t], o) for t, _, o in seen if t in got]
    mean = sum(past) / len(past)
    assert len(coming) > 200
    assert sum(abs(p - o) for p, o in coming) < 0.65 * sum(abs(mean - o) for _, o in coming)


def test_forecast_learns_from_earlier_trips_only(spark):
    db = load_tables(spark, sf_dir("sf0.001"))
    later = db.trip.filter(F.col("trip_date") >= TODAY).select("trip_id")
    changed = db.replace(capacity_log=db.capacity_log.join(later, "trip_id", "left_anti"))
    rows = lambda tables: sorted(map(tuple, forecast.crowding_forecast(tables, TODAY).collect()))
    assert rows(db) == rows(changed)


def test_forecast_without_history(spark):
    day = TODAY - timedelta(days=7)
    world = dict(vehicle=[{"vehicle_id": "V1", "vehicle_type_id": 1, "capacity": 50}],
                 trip=[trip("NEW", vehicle_id="V?"), trip("OTHER", route_id="R?", start_time=None), trip("OFF", status="CANCELLED"), trip("OLD", trip_date=day)])
    assert {tuple(r) for r in forecast.crowding_forecast(make_db(spark, **world), TODAY).collect()} == {("NEW", 0.0, "OK"), ("OTHER", 0.0, "OK")}
    read = [{"capacity_log_id": 1, "trip_id": "OLD", "vehicle_id": "V1", "passenger_count": 48}] * 2
    got = {r.trip_id: (round(r.predicted_occupancy, 6), r.recommendation) for r in forecast.crowding_forecast(make_db(spark, capacity_log=read, **world), TODAY).collect()}
    assert got == {"NEW": (96.0, "URGENT"), "OTHER": (96.0, "URGENT")}
