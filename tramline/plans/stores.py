"""Jobs that store their results: the analytical layer, the materialized
reports, the map documents, clustered copies, quarantines and the outcomes
of bulk operations.

Outputs go to a folder in the cluster's shared storage (by default under
``spark.checkpoint.dir``). Each dataset is a snapshot replaced whole on every
run; dependants read the stored snapshot, not the plan that produced it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import integrity, maps, olap, reports, route_days
from ..operators.dimensions import time_dimension
from ..operators.operations import Outcome
from ..session import output_dir
from ..sources.snapshots import read_snapshot, snapshot_path, store_all, stored_counts, write_snapshot
from ..sources.tables import load_tables
from .integrity import ACTIVITY_TABLES
from .reports import REPORTING_MOMENT


def build_olap_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the analytical layer in reference semantics.

    The trip fact is stored first; the cubes, rollups and recommendations read
    the stored fact. Returns one row per stored dataset with its row count.
    """
    out = out or output_dir(spark, "olap_layer", root)
    db = load_tables(spark, root)
    write_snapshot(time_dimension(spark), out, "time_dimension")
    write_snapshot(olap.fact_transport(db, olap.REFERENCE), out, "fact_transport")
    fact = read_snapshot(spark, out, "fact_transport")
    write_snapshot(olap.transport_cube(fact), out, "transport_cube")
    write_snapshot(olap.schedule_mismatch(fact), out, "schedule_mismatch")
    write_snapshot(olap.overcrowding_analysis(fact), out, "overcrowding_analysis")
    write_snapshot(olap.stop_demand(db, olap.REFERENCE), out, "stop_demand")
    write_snapshot(olap.ride_shift_detection(db, olap.REFERENCE), out, "ride_shift_detection")
    write_snapshot(olap.optimization_recommendations(
        semantics=olap.REFERENCE, overcrowding=read_snapshot(spark, out, "overcrowding_analysis"),
        mismatch=read_snapshot(spark, out, "schedule_mismatch")), out, "optimization_recommendations")
    names = ["time_dimension", "fact_transport", "transport_cube", "schedule_mismatch", "overcrowding_analysis",
             "stop_demand", "ride_shift_detection", "optimization_recommendations"]
    return stored_counts(spark, out, names)


def refresh_materialized_reports(spark: SparkSession, root: str, out: str | None = None,
                                 as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Rebuild the stored operational reports; the fuel window is frozen at ``as_of``."""
    out = out or output_dir(spark, "materialized_reports", root)
    db = load_tables(spark, root)
    return store_all(spark, out, {
        "fuel_consumption": reports.fuel_consumption(db, as_of),
        "revenue_by_route": reports.revenue_by_route(db, olap.REFERENCE),
        "trip_delays": reports.trip_delays(db),
        "vehicle_occupancy_stats": reports.vehicle_occupancy_stats(db),
    })


def refresh_route_days(spark: SparkSession, root: str, out: str | None = None,
                       as_of: datetime = REPORTING_MOMENT) -> DataFrame:
    """Totals per route and service day, carried on from refresh to refresh.

    The first refresh takes in all batches before the as-of date, the second those since. Each stores the totals after
    every batch (``changes``, by batch) and the state from which the next one goes on; neither reads older feed rows.
    """
    out = out or output_dir(spark, "route_days", root)
    db = load_tables(spark, root)
    arrived, earlier = route_days.arrivals(db), F.coalesce(F.col("batch") < F.lit(as_of.date()), F.lit(True))
    state = spark.createDataFrame([], route_days.STATE)
    for name, batches in (("backlog", earlier), ("current", ~earlier)):
        write_snapshot(route_days.refreshed(db, arrived.filter(batches), state), f"{out}/changes", name, partition_by=["batch"])
        changes = spark.read.schema(f"{route_days.STATE}, batch date").parquet(snapshot_path(f"{out}/changes", name))
        write_snapshot(route_days.latest(state, changes), f"{out}/state", name)
        state = read_snapshot(spark, f"{out}/state", name)
    return route_days.route_days(db, state)


def json_documents(df: DataFrame) -> DataFrame:
    """One JSON object per row, NULL fields written as ``null`` and decimals as numbers."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def export_map_datasets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the stop status map, the per-stop demand profiles and the route map as JSON lines."""
    out = out or output_dir(spark, "map_datasets", root)
    db = load_tables(spark, root)
    demand_dir = f"{out}/_work"
    write_snapshot(olap.stop_demand(db, olap.REFERENCE), demand_dir, "stop_demand")
    demand = read_snapshot(spark, demand_dir, "stop_demand")
    docs = {
        "stop_status_map": maps.stop_status_map(db, demand),
        "stop_demand_profile": maps.stop_demand_profile(db, demand),
        "route_map": maps.route_map(db, olap.fact_transport(db)),
    }
    for name, df in docs.items():
        json_documents(df).write.mode("overwrite").text(f"{out}/{name}.json")
    parts = [spark.read.text(f"{out}/{n}.json").groupBy().agg(F.count(F.lit(1)).cast("long").alias("documents"))
             .select(F.lit(n).alias("dataset"), "documents") for n in docs]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON documents back with the schema of the rows they were written from."""
    return spark.read.schema(schema).json(path)


def write_clustered_tables(spark: SparkSession, root: str, out: str | None = None,
                           partitions: int | None = None) -> DataFrame:
    """Rewrite trip, stop_time, ticket and vehicle_log clustered by their lookup keys.

    trip: range-partitioned by date, sorted by status within each file;
    stop_time: clustered by trip, sorted by sequence; ticket: range-partitioned
    and sorted by passenger; vehicle_log: one folder per calendar day of the
    ping, sorted by vehicle then newest first. Range partitioning samples the
    key, so a hot day or passenger is split across files rather than landing
    in one task. Copies go to a new folder; the input is never overwritten.
    """
    out = out or output_dir(spark, "clustered_tables", root)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    db = load_tables(spark, root)
    trip = db.trip.repartitionByRange(n, "trip_date", "status").sortWithinPartitions("status", "trip_date")
    stop_time = db.stop_time.repartition(n, "trip_id").sortWithinPartitions("trip_id", "stop_sequence")
    ticket = db.ticket.repartitionByRange(n, "passenger_id").sortWithinPartitions("passenger_id")
    day = F.to_date("recorded_at").alias("recorded_day")
    vehicle_log = (db.vehicle_log.withColumn("recorded_day", day)
                   .repartitionByRange(n, "recorded_day", "vehicle_id", F.desc("recorded_at"))
                   .sortWithinPartitions("recorded_day", "vehicle_id", F.desc("recorded_at")))
    write_snapshot(trip, out, "trip")
    write_snapshot(stop_time, out, "stop_time")
    write_snapshot(ticket, out, "ticket")
    write_snapshot(vehicle_log, out, "vehicle_log", partition_by=["recorded_day"])
    parts = []
    for name in ("trip", "stop_time", "ticket", "vehicle_log"):
        tagged = (db[name].select(F.lit(1).alias("i"), F.lit(0).alias("o"))
                  .unionByName(read_snapshot(spark, out, name).select(F.lit(0).alias("i"), F.lit(1).alias("o"))))
        parts.append(tagged.groupBy().agg(F.sum("i").cast("long").alias("rows_in"),
                                          F.sum("o").cast("long").alias("rows_out"))
                     .select(F.lit(name).alias("table_name"), "rows_in", "rows_out"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def quarantine_invalid_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split each activity table into a clean snapshot and quarantined rows.

    Returns the quarantine (table_name, row_key, reason), read back from storage.
    """
    out = out or output_dir(spark, "quarantine", root)
    db = load_tables(spark, root)
    bad_parts = []
    for name in ACTIVITY_TABLES:
        clean, bad = integrity.quarantine(db, name)
        write_snapshot(clean, f"{out}/clean", name)
        write_snapshot(bad.select("table_name", "row_key", "reason"), f"{out}/quarantine", name)
        bad_parts.append(spark.read.parquet(snapshot_path(f"{out}/quarantine", name)))
    result = bad_parts[0]
    for p in bad_parts[1:]:
        result = result.unionByName(p)
    return result


def store_outcome(spark: SparkSession, outcome: Outcome, out: str) -> DataFrame:
    """Write an operation's per-request results, changed tables and extra
    outputs (for example new notices), and return the stored results."""
    write_snapshot(outcome.results, out, "_results")
    results = spark.read.parquet(snapshot_path(out, "_results"))
    if "outcome" in results.columns:
        write_snapshot(results.filter(F.col("outcome") != "accepted"), out, "_rejected")
    for name, df in outcome.tables.items():
        write_snapshot(df, out, name)
    for name, df in outcome.extra.items():
        write_snapshot(df, out, name)
    return results
