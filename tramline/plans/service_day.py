"""A service day's jobs in sequence, each on the tables that the jobs before it left."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import union_all
from ..operators import operations, rules
from ..operators.operations import Outcome
from ..session import materialize
from ..sources.registers import REGISTERS, as_stored
from ..sources.schemas import TABLES
from ..sources.snapshots import read_snapshot, snapshot_path, write_snapshot
from ..sources.tables import Tables
from .stores import store_outcome


def _stored_trips(db: Tables, out: str) -> DataFrame:
    """The trips as stored: one folder for each service day."""
    return (db.spark.read.schema(TABLES["trip"].schema).parquet(snapshot_path(out, "trip"))
            .select(*TABLES["trip"].column_names))


def rewrite_changed_days(before: DataFrame, after: DataFrame, path: str) -> None:
    """Store ``after`` over ``before``, touching only the folders of service days on which a trip differs."""
    values = [c for c in TABLES["trip"].column_names if c != "trip_id"]
    old = before.select("trip_id", F.struct(*values).alias("_before"))
    days = (after.join(old, "trip_id").filter(~F.struct(*values).eqNullSafe(F.col("_before")))
            .select(F.col("trip_date").alias("_day")).distinct())
    changed = materialize(after.join(days, F.col("trip_date").eqNullSafe(F.col("_day")), "left_semi"))
    (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trip_date").parquet(path))


def _after(db: Tables, tables: dict[str, DataFrame], out: str, job: str) -> Tables:
    """``db`` with the tables that ``job`` changed, as they are now stored."""
    frames, records = {}, {}
    for name, df in tables.items():
        if name == "trip":
            rewrite_changed_days(db.trip, df, snapshot_path(out, "trip"))
            frames[name] = _stored_trips(db, out)
        elif name in REGISTERS and not db.supplied(name):
            records[name] = df
        else:
            frames[name] = read_snapshot(db.spark, f"{out}/{job}", name)
    changed = db.replace(**frames)
    if records:  # these registers share a file, and so their ids
        file = db.file("record")
        rows = union_all([file.filter(~F.col("kind").isin(list(records))), *(as_stored(n, df, file) for n, df in records.items())])
        write_snapshot(rows, f"{out}/{job}", "record")
        changed = changed.with_files(record=db.spark.read.parquet(snapshot_path(f"{out}/{job}", "record")))
    return changed


def run_service_day(db: Tables, requests: dict[str, DataFrame], as_of: datetime, out: str) -> DataFrame:
    """Expire passes and tickets, then apply the day's ``requests`` (job -> requests) in the order given below.

    Returns (job, outcome, requests, effects): how many requests of a job ended in an outcome, and the notices they
    sent or the tickets they used. Every job's folder in ``out`` holds its results, its rejected requests with their
    reasons, and the tables that it changed. Trips are stored by service day, and days without a change stay as they are.
    """
    def outcome(column: Column, effects: str | None = None):
        return lambda results: results.select(column.alias("outcome"), (F.col(effects) if effects else F.lit(0)).alias("effects"))

    def expired(table: str, rule, changes) -> Outcome:
        return Outcome({table: rule(db[table], as_of)}, changes(db[table], as_of).withColumn("outcome", F.col("new_status")))

    ended = F.col("outcome")
    jobs = {
        "expire_passes": (lambda _: expired("subscription_pass", rules.expire_passes, rules.expired_pass_changes), outcome(ended)),
        "expire_tickets": (lambda _: expired("ticket", rules.expire_tickets, rules.expired_ticket_changes), outcome(ended)),
        "buy_tickets": (lambda r: operations.buy_tickets(db, r, as_of), outcome(ended)),
        "assign_discounts": (lambda r: operations.assign_discounts(db, r, as_of), outcome(ended)),
        "schedule_drivers": (lambda r: operations.schedule_drivers(db, r, as_of), outcome(ended)),
        "report_delays": (lambda r: operations.report_delays(db, r, as_of), outcome(ended, "notices")),
        "cancel_trips": (lambda r: operations.cancel_trips(db, r, as_of),
                         outcome(F.when(F.col("applied"), "applied").otherwise("not_applied"), "notices")),
        "complete_trips": (lambda r: operations.complete_trips(db, r, as_of), outcome(ended, "tickets_used")),
    }
    db.trip.write.mode("overwrite").partitionBy("trip_date").parquet(snapshot_path(out, "trip"))
    db = db.replace(trip=_stored_trips(db, out))
    parts = []
    for job, (run, counted) in jobs.items():
        done = run(requests.get(job))
        others = {name: df for name, df in done.tables.items() if name != "trip" and (name not in REGISTERS or db.supplied(name))}
        results = store_outcome(db.spark, Outcome(others, done.results), f"{out}/{job}")
        parts.append(counted(results).groupBy("outcome").agg(F.count("*").alias("requests"), F.sum("effects").cast("long").alias("effects"))
                     .select(F.lit(job).alias("job"), "outcome", "requests", "effects"))
        db = _after(db, done.tables, out, job)
    return union_all(parts)
