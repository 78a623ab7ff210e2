"""Round trips of the storing jobs, typed loading, and streams against their batch forms."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalise, sf_dir
from tramline.operators import integrity, reports, rules
from tramline.plans import maps as map_jobs
from tramline.plans import stores
from tramline.sources.schemas import TABLES
from tramline.sources.snapshots import read_snapshot
from tramline.sources.tables import SchemaMismatch, load_tables, read_table
from tramline.streaming import feeds

SMALL = "sf0.001"


def test_mistyped_column_fails(spark, tmp_path):
    good = load_tables(spark, sf_dir(SMALL)).route
    bad_path = str(tmp_path / "route.parquet")
    good.withColumn("agency_id", F.col("agency_id").cast("string")).write.parquet(bad_path)
    with pytest.raises(SchemaMismatch, match="agency_id"):
        read_table(spark, bad_path, "route")
    missing = str(tmp_path / "route2.parquet")
    good.drop("route_name").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column route_name"):
        read_table(spark, missing, "route")


def test_olap_layer_rerun_replaces(spark, tmp_path):
    out = str(tmp_path / "olap")
    first = {r.dataset: r.row_count for r in stores.build_olap_layer(spark, sf_dir(SMALL), out).collect()}
    second = {r.dataset: r.row_count for r in stores.build_olap_layer(spark, sf_dir(SMALL), out).collect()}
    assert first == second and len(first) == 8 and first["time_dimension"] == 26281


def test_map_documents_read_back(spark, tmp_path):
    out = str(tmp_path / "maps")
    counts = {r.dataset: r.documents for r in stores.export_map_datasets(spark, sf_dir(SMALL), out).collect()}
    profile = map_jobs.stop_demand_profile(spark, sf_dir(SMALL))
    back = stores.read_documents(spark, f"{out}/stop_demand_profile.json", profile.schema)
    assert counts["stop_demand_profile"] == profile.count()
    assert normalise(back.collect()) == normalise(profile.collect())
    route_map = map_jobs.route_map(spark, sf_dir(SMALL))
    back = stores.read_documents(spark, f"{out}/route_map.json", route_map.schema)
    assert normalise(back.collect()) == normalise(route_map.collect())


def test_clustered_copies_keep_every_row(spark, tmp_path):
    out = str(tmp_path / "clustered")
    result = {r.table_name: (r.rows_in, r.rows_out) for r in
              stores.write_clustered_tables(spark, sf_dir(SMALL), out).collect()}
    db = load_tables(spark, sf_dir(SMALL))
    for name in ("trip", "stop_time", "ticket", "vehicle_log"):
        assert result[name][0] == result[name][1]
        copy = read_snapshot(spark, out, name)
        assert copy.schema == TABLES[name].schema
        assert normalise(copy.collect()) == normalise(db[name].collect())
    assert glob.glob(f"{out}/vehicle_log.parquet/recorded_day=*")


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_quarantine_accounts_for_every_row(spark, folder):
    db = load_tables(spark, sf_dir(folder))
    for name in ("delay_log", "vehicle_log", "ticket"):
        clean, bad = integrity.quarantine(db, name)
        assert clean.count() + bad.count() == db[name].count()
        assert clean.count() == clean.distinct().count()


_KIND = {"not_null": 0, "length": 0, "primary_key": 1, "fk": 2, "pattern": 3, "domain": 4, "range": 5}


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_quarantine_reason_is_first_audited_rule(spark, folder):
    """Outside key clashes, a quarantined row's reason is its first rule in the
    audit, kinds in order and names ascending within a kind."""
    db = load_tables(spark, sf_dir(folder))
    audit = {}
    for r in integrity.validate(db, list(TABLES_CHECKED)).collect():
        audit.setdefault((r.table_name, r.row_key), []).append(r.rule)
    for name in ("trip", "ticket", "payment", "fuel_log"):
        _, bad = integrity.quarantine(db, name)
        for r in bad.filter(F.col("reason") != "duplicate_row").collect():
            rules_found = [x for x in audit[(name, r.row_key)] if x != "primary_key"]
            if "primary_key" in audit[(name, r.row_key)] and not rules_found:
                continue
            first = min(rules_found, key=lambda x: (_KIND[x.split(":")[0]], x))
            assert r.reason in (first, "primary_key"), (name, r.row_key, r.reason, first)
            if r.reason != "primary_key":
                assert r.reason == first


TABLES_CHECKED = ("route", "stops", "vehicle", "shape_point", "trip", "stop_time", "ticket", "payment",
                  "delay_log", "capacity_log", "vehicle_log", "fuel_log")


def _split_feed(spark, df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` files, one append per file."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id()).repartitionByRange(parts, "_pos") \
        .withColumn("_chunk", F.spark_partition_id())
    staged = folder + "_staged"
    ordered.drop("_pos").write.partitionBy("_chunk").parquet(staged)
    chunks = sorted(glob.glob(f"{staged}/_chunk=*"))
    return [(lambda c=c: spark.read.parquet(c).coalesce(1).write.mode("append").parquet(folder)) for c in chunks]


def test_vehicle_locations_stream_restarts(spark, tmp_path):
    db = load_tables(spark, sf_dir(SMALL))
    feed, cp, out = (str(tmp_path / x) for x in ("feed", "cp", "out"))
    deliveries = _split_feed(spark, db.vehicle_log.unionByName(db.vehicle_log.limit(50)), feed, 4)
    for d in deliveries[:2]:
        d()
    feeds.stream_vehicle_locations(spark, feed, db, cp, out).awaitTermination()
    for d in deliveries[2:]:
        d()
    feeds.stream_vehicle_locations(spark, feed, db, cp, out).awaitTermination()
    got = feeds.read_vehicle_locations(spark, out)
    assert normalise(got.collect()) == normalise(reports.vehicle_current_location(db).collect())


def test_delay_notice_stream_is_exactly_once(spark, tmp_path):
    db = load_tables(spark, sf_dir(SMALL))
    feed, cp, out = (str(tmp_path / x) for x in ("feed", "cp", "out"))
    repeated = db.delay_log.unionByName(db.delay_log)
    deliveries = _split_feed(spark, repeated, feed, 3)
    deliveries[0]()
    feeds.stream_delay_notifications(spark, feed, db.ticket, cp, out).awaitTermination()
    for d in deliveries[1:]:
        d()
    feeds.stream_delay_notifications(spark, feed, db.ticket, cp, out).awaitTermination()
    got = spark.read.parquet(out)
    want = rules.delay_notifications(db.unique("delay_log"), db.ticket)
    assert normalise(got.collect()) == normalise(want.collect())
    assert os.path.isdir(cp)
