"""Structured Streaming jobs over the telemetry feeds.

Each stream reuses the batch operators on every micro-batch, so the final
result equals the batch job over the whole feed. Progress lives in the
query's checkpoint; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writes keyed by batch id, so a replayed batch after a
restart overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import integrity, reports, rules
from ..session import materialize
from ..sources.schemas import TABLES
from ..sources.snapshots import snapshot_path
from ..sources.tables import Tables


def read_feed(spark: SparkSession, source: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A table's feed folder as a stream with the declared schema, a few files per micro-batch."""
    return (spark.readStream.schema(TABLES[table].schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --------------------------------------------------------------------------- vehicle positions

def stream_vehicle_locations(spark: SparkSession, source: str, db: Tables, checkpoint: str, out: str,
                             available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep each vehicle's latest GPS position current as pings arrive.

    The state is one row per vehicle: the ``max`` of a struct led by
    (recorded_at, vehicle_log_id), so a late ping never replaces a later one
    and a repeated ping changes nothing. Each micro-batch writes the whole
    current table (update of the state, complete output) as a snapshot.
    """
    pings = read_feed(spark, source, "vehicle_log", files_per_batch)
    latest = reports.latest_pings(pings, db)

    def publish(batch: DataFrame, batch_id: int) -> None:
        reports.locate_vehicles(batch, db).write.mode("overwrite").parquet(snapshot_path(out, "current"))

    return _run(latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(publish), available_now)


def read_vehicle_locations(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(snapshot_path(out, "current"))


# --------------------------------------------------------------------------- delay notices

def stream_delay_notifications(spark: SparkSession, source: str, tickets: DataFrame, checkpoint: str, out: str,
                               available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Emit delay notices as delay records arrive, each delay id once.

    Repeats of a delay id are dropped by streaming deduplication (its state
    holds the ids seen); the notices come from a stream-static join with the
    valid ticket holders as loaded when the stream starts. The file sink is
    exactly-once across restarts.
    """
    delays = read_feed(spark, source, "delay_log", files_per_batch).dropDuplicates(["delay_id"])
    notices = rules.delay_notifications(delays, tickets)
    return _run(notices.writeStream.outputMode("append").format("parquet")
                .option("checkpointLocation", checkpoint).option("path", out), available_now)


# --------------------------------------------------------------------------- validated ingest

def _seen_keys(spark: SparkSession, out: str, key: list[str], batch_id: int) -> DataFrame | None:
    """Keys (with the fingerprint of their first row) recorded by earlier batches.

    Only batches before ``batch_id`` are read, so replaying a batch sees the
    same history as its first run.
    """
    try:
        seen = spark.read.parquet(f"{out}/_seen")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # the folder does not exist before the first batch
    return seen.filter(F.col("batch") < batch_id).select(*key, F.col("_fp").alias("_seen_fp"))


def stream_validated_ingest(spark: SparkSession, source: str, db: Tables, checkpoint: str, out: str,
                            table: str = "vehicle_log", available_now: bool = True,
                            files_per_batch: int = 1) -> StreamingQuery:
    """Validate arriving rows into clean and quarantine outputs.

    A row whose key was seen in an earlier batch, or that repeats another row
    of its batch, is a ``duplicate_row`` (a different row under a seen key is
    a ``primary_key`` clash). Every first copy is checked against the
    single-row rules and the links to the static tables and gets its first
    failed rule, or goes to the clean output. The keys seen so far are kept
    in a table partitioned by batch id next to the outputs; each batch reads
    only earlier batches' keys and overwrites its own outputs, so replaying a
    batch after a restart changes neither output.
    """
    t = TABLES[table]
    cols = t.column_names
    key = list(t.key)
    rows = read_feed(spark, source, table, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Whole rows are shuffled once, by key; their copies, the keys seen and the dangling links then meet there.
        copies = (batch.repartition(*key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_fp", F.sha2(F.to_json(F.struct(*cols)), 256)))
        seen = _seen_keys(spark, out, key, batch_id)
        if seen is not None:
            copies = copies.join(seen, key, "left")
        else:
            copies = copies.withColumn("_seen_fp", F.lit(None).cast("string"))
        # The first row of a new key: the smallest fingerprint among its distinct rows.
        new = reduce(and_, [F.col(c).isNotNull() for c in key]) & F.col("_seen_fp").isNull()
        copies = copies.withColumn("_first_fp", F.min(F.when(new, F.col("_fp"))).over(Window.partitionBy(*key)))
        is_first = F.coalesce(new & (F.col("_fp") == F.col("_first_fp")), F.lit(False))
        again = F.when(F.coalesce(F.col("_seen_fp"), F.col("_first_fp")) == F.col("_fp"), F.lit("duplicate_row")) \
            .otherwise(F.lit("primary_key"))
        copies = (copies.withColumns({"_is_first": is_first, "_again": again, "_pk": F.lit(False)})
                  .drop("_seen_fp", "_first_fp"))
        judged = materialize(integrity.first_failures(db, table, copies, batch))
        firsts = judged.filter("_is_first")
        extra = judged.select(*key, F.when(F.col("_is_first"), F.col("_n") - 1).otherwise(F.col("_n")).alias("_k"),
                              F.col("_again").alias("reason"))
        repeats = (extra.filter(F.col("_k") > 0)
                   .select(*key, "reason", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i")).drop("_i"))
        bad = firsts.filter(F.col("_first").isNotNull()).select(*key, F.col("_first.rule").alias("reason"))
        firsts.filter(F.col("_first").isNull()).select(*cols).write.mode("overwrite").parquet(f"{out}/clean/batch={batch_id}")
        bad.unionByName(repeats).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        firsts.select(*key, "_fp").write.mode("overwrite").parquet(f"{out}/_seen/batch={batch_id}")
        batch.unpersist()

    return _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink), available_now)


def read_ingest_output(spark: SparkSession, out: str, part: str) -> DataFrame:
    """The clean or quarantine output of all batches written so far."""
    return spark.read.parquet(f"{out}/{part}").drop("batch")
