"""Map-ready datasets: stop status points, per-stop demand profiles, shape
samples and route polylines with performance figures.

Every dataset is built for all stops or shapes in one job. Per-group lists
(24 hours, at most 12 months, a handful of statuses, the points of one
polyline) are bounded by the shape of the result itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.status import DEMAND_SEVERITY, display_label, final_recommendation
from ..sources.tables import Tables
from .olap import CORRECTED, REFERENCE, _check_semantics

WEEKDAY_LABEL_REFERENCE = "WEEKDAY"  # the label the established profile looks up (never present)
WEEKDAY_LABEL_CORRECTED = "WORKDAY"


def _stop_points(db: Tables) -> DataFrame:
    return db.stops.select("stop_id", "stop_name", F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"), "vehicle_type_id")


def _severity_rank(status: Column) -> Column:
    """Higher for more severe demand statuses."""
    expr = F.lit(0)
    for rank, code in enumerate(reversed(DEMAND_SEVERITY)):
        expr = F.when(status == code, F.lit(rank)).otherwise(expr)
    return expr


def stop_status_map(db: Tables, demand: DataFrame, semantics: str = REFERENCE) -> DataFrame:
    """Map points for every stops row with the demand status of its cells.

    Cells are stop-demand rows with stop, month, hour and day type present.
    ``reference`` gives one row per distinct status among the stop id's cells;
    ``corrected`` uses only finest-grain cells and gives the single most
    frequent status, ties to the more severe. A stop without cells is OK.
    """
    _check_semantics(semantics)
    cells = demand.filter(F.col("stop_id").isNotNull() & F.col("month").isNotNull()
                          & F.col("hour_of_day").isNotNull() & F.col("day_type").isNotNull())
    points = _stop_points(db)
    if semantics == REFERENCE:
        statuses = cells.select("stop_id", F.col("demand_status").alias("status")).distinct()
    else:
        counts = (cells.filter(F.col("grouping_id") == 0)
                  .groupBy("stop_id", "demand_status").agg(F.count(F.lit(1)).alias("n")))
        statuses = (counts.groupBy("stop_id")
                    .agg(F.max(F.struct("n", _severity_rank(F.col("demand_status")).alias("rank"),
                                        "demand_status")).alias("best"))
                    .select("stop_id", F.col("best.demand_status").alias("status")))
    return (points.join(statuses, "stop_id", "left")
            .select("stop_id", "stop_name", "lat", "lon", "vehicle_type_id",
                    display_label(F.coalesce(F.col("status"), F.lit("OK"))).alias("status")))


def stop_hourly_profile(demand: DataFrame, semantics: str = REFERENCE) -> DataFrame:
    """Per stop id and hour 0-23, weekday and weekend counts, zero-filled.

    ``reference`` counts stop-demand rows (subtotals included) and looks up
    weekdays under a label the data never holds, so weekday is always 0.
    ``corrected`` sums boardings of finest-grain cells, WORKDAY feeding weekday.
    """
    _check_semantics(semantics)
    rows = demand.filter(F.col("stop_id").isNotNull() & F.col("hour_of_day").isNotNull()
                         & F.col("day_type").isNotNull())
    if semantics == REFERENCE:
        weekday_label, measure = WEEKDAY_LABEL_REFERENCE, F.lit(1)
    else:
        rows = rows.filter(F.col("grouping_id") == 0)
        weekday_label, measure = WEEKDAY_LABEL_CORRECTED, F.col("total_boardings")
    per_hour = (rows.groupBy("stop_id", F.col("hour_of_day").alias("hour"))
                .agg(F.sum(F.when(F.col("day_type") == weekday_label, measure).otherwise(0)).alias("weekday"),
                     F.sum(F.when(F.col("day_type") == "WEEKEND", measure).otherwise(0)).alias("weekend")))
    hours = (rows.select("stop_id").distinct()
             .select("stop_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    return (hours.join(per_hour, ["stop_id", "hour"], "left")
            .select("stop_id", F.col("hour").cast("int").alias("hour"),
                    F.coalesce(F.col("weekday"), F.lit(0)).cast("long").alias("weekday"),
                    F.coalesce(F.col("weekend"), F.lit(0)).cast("long").alias("weekend")))


def stop_monthly_profile(demand: DataFrame, semantics: str = REFERENCE) -> DataFrame:
    """Per stop id and month present, the number of stop-demand rows
    (``corrected``: boardings of finest-grain cells). No zero fill."""
    _check_semantics(semantics)
    rows = demand.filter(F.col("stop_id").isNotNull() & F.col("month").isNotNull())
    if semantics == REFERENCE:
        agg = F.count(F.lit(1))
    else:
        rows = rows.filter(F.col("grouping_id") == 0)
        agg = F.sum("total_boardings")
    return rows.groupBy("stop_id", "month").agg(agg.cast("long").alias("count"))


def stop_status_breakdown(demand: DataFrame, semantics: str = REFERENCE) -> DataFrame:
    """Per stop id, the number of stop-demand rows in each status."""
    _check_semantics(semantics)
    rows = demand.filter(F.col("stop_id").isNotNull())
    if semantics == CORRECTED:
        rows = rows.filter(F.col("grouping_id") == 0)
    return (rows.groupBy("stop_id", "demand_status").agg(F.count(F.lit(1)).alias("count"))
            .select("stop_id", display_label("demand_status").alias("status"), "count"))


def stop_demand_profile(db: Tables, demand: DataFrame, stop_ids: DataFrame | None = None,
                        semantics: str = REFERENCE) -> DataFrame:
    """One nested demand document per requested stop (default: every stop id).

    hourly holds 24 (hour, weekday, weekend) entries in hour order, monthly the
    (month, count) entries by month and status_breakdown the (status, count)
    entries by status; a stop without demand rows gets 24 zero hours and
    empty lists.
    """
    _check_semantics(semantics)
    requested = (stop_ids if stop_ids is not None else db.stops).select("stop_id").distinct()
    rows = demand.filter(F.col("stop_id").isNotNull())
    if semantics == REFERENCE:
        weekday_label, measure = WEEKDAY_LABEL_REFERENCE, F.lit(1).cast("long")
    else:
        rows = rows.filter(F.col("grouping_id") == 0)
        weekday_label, measure = WEEKDAY_LABEL_CORRECTED, F.col("total_boardings").cast("long")
    # One aggregation with three grouping sets gives the hourly, monthly and
    # status counts of every stop in a single shuffle; each stop's lists are
    # then bounded by the dimension sizes (hours × day types, months, statuses).
    sets = [["stop_id", "hour_of_day", "day_type"], ["stop_id", "month"], ["stop_id", "demand_status"]]
    cells = (rows.groupingSets(sets, "stop_id", "hour_of_day", "day_type", "month", "demand_status")
             .agg(F.sum(measure).alias("m"), F.count(F.lit(1)).alias("n"),
                  F.grouping("hour_of_day").alias("g_hour"), F.grouping("month").alias("g_month")))
    is_hourly = (F.col("g_hour") == 0) & F.col("hour_of_day").isNotNull() & F.col("day_type").isNotNull()
    is_monthly = (F.col("g_month") == 0) & F.col("month").isNotNull()
    is_status = (F.col("g_hour") == 1) & (F.col("g_month") == 1)
    per_stop = cells.groupBy("stop_id").agg(
        F.collect_list(F.when(is_hourly, F.struct(
            F.col("hour_of_day").alias("hour"),
            F.when(F.col("day_type") == weekday_label, F.col("m")).otherwise(0).alias("weekday"),
            F.when(F.col("day_type") == "WEEKEND", F.col("m")).otherwise(0).alias("weekend")))).alias("h"),
        F.collect_list(F.when(is_monthly, F.struct("month", F.col("m").alias("count")))).alias("mo"),
        F.collect_list(F.when(is_status, F.struct(F.col("demand_status").alias("status"),
                                                  F.col("n").alias("count")))).alias("st"))

    def total(items, key, value, k):
        return F.aggregate(F.filter(items, lambda p: p[key] == k), F.lit(0).cast("long"),
                           lambda acc, p: acc + p[value])

    hourly = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hr: F.struct(
        hr.alias("hour"), total(F.col("h"), "hour", "weekday", hr).alias("weekday"),
        total(F.col("h"), "hour", "weekend", hr).alias("weekend")))
    monthly = F.transform(F.array_sort(F.array_distinct(F.transform("mo", lambda p: p["month"]))),
                          lambda mo: F.struct(mo.alias("month"), total(F.col("mo"), "month", "count", mo).alias("count")))
    statuses = F.transform(F.array_sort(F.array_distinct(F.transform("st", lambda p: p["status"]))),
                           lambda s: F.struct(display_label(s).alias("status"),
                                              total(F.col("st"), "status", "count", s).alias("count")))
    zero_hours = F.transform(F.sequence(F.lit(0), F.lit(23)),
                             lambda h: F.struct(h.alias("hour"), F.lit(0).cast("long").alias("weekday"),
                                                F.lit(0).cast("long").alias("weekend")))
    empty_months = F.array().cast("array<struct<month:int,count:bigint>>")
    empty_statuses = F.array().cast("array<struct<status:string,count:bigint>>")
    docs = per_stop.select("stop_id", hourly.alias("hourly"), monthly.alias("monthly"),
                           statuses.alias("status_breakdown"))
    return (requested.join(docs, "stop_id", "left")
            .select("stop_id",
                    F.coalesce(F.col("hourly"), zero_hours).alias("hourly"),
                    F.coalesce(F.col("monthly"), empty_months).alias("monthly"),
                    F.coalesce(F.col("status_breakdown"), empty_statuses).alias("status_breakdown")))


def sample_shapes(db: Tables, n: int = 300, seed: int = 0) -> DataFrame:
    """All points of ``min(n, shapes)`` distinct shapes picked by a seeded hash.

    The pick depends only on the seed and the shape ids. The chosen ids are at
    most ``n`` rows, so they are broadcast to the point scan.
    """
    shapes = db.shape_point.select("shape_id").distinct()
    chosen = (shapes.orderBy(F.xxhash64(F.lit(seed), F.col("shape_id")), "shape_id").limit(n))
    return (db.shape_point.join(F.broadcast(chosen), "shape_id", "left_semi")
            .select("shape_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon")
            .orderBy("shape_id", "shape_pt_sequence"))


def route_geometries(db: Tables, shapes: DataFrame | None = None) -> DataFrame:
    """One polyline per shape with the route it shows and how many trips use it.

    The shown route is the lowest route id among the shape's trips whose route
    exists; an unused shape is labelled ``Route <shape_id>``.
    """
    points = db.shape_point
    if shapes is not None:
        points = points.join(shapes.select("shape_id").distinct(), "shape_id", "left_semi")
    lines = (points.groupBy("shape_id")
             .agg(F.array_sort(F.collect_list(F.struct("shape_pt_sequence", "shape_pt_lat", "shape_pt_lon")))
                  .alias("pts"))
             .select("shape_id", F.transform("pts", lambda p: F.array(p["shape_pt_lat"], p["shape_pt_lon"]))
                     .alias("points")))
    route = db.route.select("route_id", "route_name")
    usage = (db.trip.filter(F.col("shape_id").isNotNull()).select("shape_id", "route_id")
             .join(route.select("route_id"), "route_id")
             .groupBy("shape_id").agg(F.count(F.lit(1)).alias("trip_count"), F.min("route_id").alias("route_id")))
    return (lines.join(usage, "shape_id", "left").join(route, "route_id", "left")
            .select("shape_id", "route_id",
                    F.when(F.col("route_id").isNull(), F.concat(F.lit("Route "), F.col("shape_id")))
                    .otherwise(F.col("route_name")).alias("route_name"),
                    F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count"),
                    "points"))


def route_map(db: Tables, fact: DataFrame, shapes: DataFrame | None = None) -> DataFrame:
    """Route polylines with the shown route's average occupancy and delay and
    a service recommendation."""
    perf = (fact.groupBy("route_id")
            .agg(F.avg("avg_occupancy_pct").alias("avg_occupancy"), F.avg("avg_delay_min").alias("avg_delay")))
    return (route_geometries(db, shapes).join(perf, "route_id", "left")
            .select("shape_id", "route_id", "route_name", "trip_count", "points", "avg_occupancy", "avg_delay",
                    final_recommendation("avg_occupancy", "avg_delay").alias("recommendation")))
