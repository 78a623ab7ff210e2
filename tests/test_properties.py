"""Properties: a batch equals its requests applied one by one, and results do
not depend on how the data is partitioned."""

import random
from datetime import date

import pytest

from tests.helpers import normalise, sf_dir
from tests.tables import AS_OF, make_db
from tramline.operators import olap, operations
from tramline.sources.tables import load_tables

ROUTES = ["R1", "R2"]
VEHICLES = {"V1": "ACTIVE", "V2": "MAINTENANCE", "V3": None}
DRIVERS = ["D1", "D2"]


def _sequential_add_trips(existing, requests):
    """The one-at-a-time rule, written as a plain loop."""
    taken, out = set(existing), {}
    for seq, trip_id, route, vehicle, driver in sorted(requests):
        if trip_id in taken:
            out[seq] = "trip_exists"
        elif route not in ROUTES:
            out[seq] = "no_route"
        elif vehicle not in VEHICLES:
            out[seq] = "no_vehicle"
        elif driver not in DRIVERS:
            out[seq] = "no_driver"
        elif VEHICLES[vehicle] is not None and VEHICLES[vehicle] != "ACTIVE":
            out[seq] = "vehicle_not_active"
        else:
            out[seq] = "accepted"
            taken.add(trip_id)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_add_trips_batch_equals_sequential(spark, seed):
    rng = random.Random(seed)
    existing = ["T0", "T1"]
    requests = [(seq, rng.choice(["T0", "T5", "T6", "T7"]), rng.choice(ROUTES + ["RX"]),
                 rng.choice(list(VEHICLES) + ["VX"]), rng.choice(DRIVERS + ["DX"])) for seq in range(40)]
    db = make_db(
        spark,
        route=[{"route_id": r, "agency_id": 1, "route_name": r} for r in ROUTES],
        vehicle=[{"vehicle_id": v, "vehicle_type_id": 1, "registration_number": "AB-1", "status": s}
                 for v, s in VEHICLES.items()],
        trip=[{"trip_id": t, "route_id": "R1", "vehicle_id": "V1", "driver_id": "D1"} for t in existing],
        driver=[{"driver_id": d, "employee_id": "E", "license_number": "L"} for d in DRIVERS])
    frame = spark.createDataFrame(requests, "request_seq int, trip_id string, route_id string, vehicle_id string, "
                                            "driver_id string")
    out = operations.add_trips(db, frame.selectExpr("*", "date'2024-02-20' AS trip_date"), AS_OF)
    got = {r.request_seq: r.outcome for r in out.results.collect()}
    assert got == _sequential_add_trips(existing, requests)
    accepted = sum(1 for v in got.values() if v == "accepted")
    assert out.tables["trip"].count() == len(existing) + accepted


def test_results_do_not_depend_on_partitioning(spark):
    folder = sf_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            db = load_tables(spark, folder)
            fact = olap.fact_transport(db)
            results.append((normalise(fact.collect()), normalise(olap.stop_demand(db).collect()),
                            normalise(olap.transport_cube(fact).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sketch_demand_against_exact(spark, folder):
    """Sketch counts are exact below 100 trips and within 5% elsewhere;
    boardings, loads and keys equal the exact cube."""
    db = load_tables(spark, sf_dir(folder))
    keys = ["grouping_id", "stop_id", "stop_name", "month", "hour_of_day", "day_type"]
    exact = {tuple(r[k] for k in keys): r for r in olap.stop_demand(db).collect()}
    approx = olap.stop_demand_approx(db).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[k] for k in keys)]
        assert (r.total_boardings, r.avg_passengers_at_stop) == (e.total_boardings, e.avg_passengers_at_stop)
        if e.total_trips_through < 100:
            assert r.total_trips_through == e.total_trips_through
        else:
            assert abs(r.total_trips_through - e.total_trips_through) <= 0.05 * e.total_trips_through


def test_cube_grand_total_equals_fact_totals(spark):
    db = load_tables(spark, sf_dir("sf0.001"))
    fact = olap.fact_transport(db, "corrected")
    grand = olap.transport_cube(fact).filter("grouping_id = 127").collect()[0]
    totals = fact.selectExpr("count(*) AS n", "sum(passengers) AS p", "sum(revenue) AS r").collect()[0]
    assert (grand.total_trips, grand.total_passengers, grand.total_revenue) == (totals.n, totals.p, totals.r)
    counted = db.ticket.filter("status IS NOT NULL AND status NOT IN ('CANCELLED', 'REFUNDED')") \
        .join(fact.select("trip_id"), "trip_id", "left_semi").count()
    assert grand.total_passengers == counted
    assert date(2024, 1, 1) <= fact.agg({"trip_date": "min"}).collect()[0][0]
