"""Large tables: tasks hold a bounded share of the rows, and whole rows are shuffled once."""

import re
from datetime import date, datetime

import pytest

from tests.tables import make_db
from tramline.operators import integrity, olap
from tramline.streaming import feeds


def calls_of(spark, trips: int):
    return make_db(
        spark, stops=[{"stop_id": f"S{i}", "stop_name": f"Stop {i % 3}", "vehicle_type_id": 1} for i in range(5)],
        trip=[{"trip_id": f"T{i}", "trip_date": date(2024, 1 + i % 2, 1 + i % 9)} for i in range(trips)],
        stop_time=[{"stop_time_id": f"C{i}-{j}", "trip_id": f"T{i}", "stop_id": f"S{j % 5}", "stop_vt": 1,
                    "departure_time": 3600 * (7 + j % 3)} for i in range(trips) for j in range(6)],
        ticket=[{"ticket_id": f"K{i}", "trip_id": f"T{i % trips}", "start_stop_id": "S1", "start_stop_vt": 1, "status": "VALID"}
                for i in range(2 * trips)])


@pytest.mark.parametrize("semantics", [olap.REFERENCE, olap.CORRECTED])
def test_stop_demand_spreads_the_calls_over_more_tasks(spark, monkeypatch, semantics):
    db = calls_of(spark, 40)
    whole = sorted(map(str, olap.stop_demand(db, semantics).collect()))
    monkeypatch.setattr(olap, "CALLS_PER_TASK", 5)
    split = olap.stop_demand(db, semantics)
    assert sorted(map(str, split.collect())) == whole
    assert split.rdd.getNumPartitions() == 48


def test_transport_cube_spreads_the_trips_over_more_tasks(spark, monkeypatch):
    db = make_db(
        spark, route=[{"route_id": f"R{i}", "route_name": f"Line {i}"} for i in range(5)], vehicle=[{"vehicle_id": "V1", "capacity": 50}],
        trip=[{"trip_id": f"T{i}", "route_id": f"R{i % 5}", "vehicle_id": "V1", "trip_date": date(2024, 1 + i % 2, 1 + i % 9),
               "start_time": 3600 * (7 + i % 4)} for i in range(60)],
        delay_log=[{"delay_id": i, "trip_id": f"T{i}", "delay_minutes": i} for i in range(0, 60, 3)])
    fact = olap.fact_transport(db)
    whole = sorted(map(str, olap.transport_cube(fact).collect()))
    monkeypatch.setattr(olap, "TRIPS_PER_TASK", 5)
    split = olap.transport_cube(fact)
    assert sorted(map(str, split.collect())) == whole
    assert re.search(r"rangepartitioning\(.*, 12\)", split._jdf.queryExecution().toString())


def test_quarantine_shuffles_whole_rows_once(spark, monkeypatch):
    judged = []
    monkeypatch.setattr(integrity, "materialize", lambda df: judged.append(df) or df)
    db = make_db(spark, payment=[{"payment_id": "Y1", "ticket_id": "K1", "passenger_id": "P1", "amount": 1.5}])
    _, bad = integrity.quarantine(db, "payment")
    assert [r.reason for r in bad.collect()] == ["fk:ticket_id"]
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    nodes = judged[0]._jdf.queryExecution().explainString(mode).split("\n\n")
    assert sum(") Exchange" in node and "payment_method" in node for node in nodes) == 1


def test_validated_ingest_shuffles_whole_pings_once(spark, monkeypatch, tmp_path):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    judge, shuffles = feeds.materialize, []

    def judged(df):
        nodes = df._jdf.queryExecution().explainString(mode).split("\n\n")
        shuffles.append(sum(") Exchange" in node and "recorded_at" in node for node in nodes))
        return judge(df)

    monkeypatch.setattr(feeds, "materialize", judged)

    def ping(i, vehicle="V1", trip="T1"):
        return {"vehicle_log_id": i, "vehicle_id": vehicle, "trip_id": trip, "latitude": 42.0, "longitude": 21.0,
                "recorded_at": datetime(2024, 1, 1, 8)}

    db = make_db(spark, vehicle=[{"vehicle_id": "V1"}], trip=[{"trip_id": "T1"}])
    feed, checkpoint, out = (str(tmp_path / name) for name in ("feed", "checkpoint", "out"))
    # Made-up pings: repeats within and across batches, unknown vehicles and trips, and two rows that share a key.
    for batch in ([ping(1), ping(1), ping(2, vehicle="V9")], [ping(1), ping(2), ping(3), ping(4, trip="T9"),
                   ping(6), ping(6, trip="T9"), ping(7), ping(7, vehicle="V9")]):
        make_db(spark, vehicle_log=batch).vehicle_log.coalesce(1).write.mode("append").parquet(feed)
        feeds.stream_validated_ingest(spark, feed, db, checkpoint, out).awaitTermination()
    found = sorted((r.vehicle_log_id, r.reason) for r in feeds.read_ingest_output(spark, out, "quarantine").collect())
    # Of two rows with one key, one is judged on its own links and the other is a clash.
    assert found == [(1, "duplicate_row"), (1, "duplicate_row"), (2, "fk:vehicle_id"), (2, "primary_key"), (4, "fk:trip_id"),
                     (6, "fk:trip_id"), (6, "primary_key"), (7, "primary_key")]
    assert sorted(r.vehicle_log_id for r in feeds.read_ingest_output(spark, out, "clean").collect()) == [1, 3, 7]
    assert shuffles == [1, 1]
