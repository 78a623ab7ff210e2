"""Plain-SQL statements (DuckDB) of what the storing jobs report: the row
count of every stored dataset, computed from the datasets' own statements."""

from .analytics_sql import (
    FACT_TRANSPORT,
    OPTIMIZATION_RECOMMENDATIONS,
    OVERCROWDING_ANALYSIS,
    RIDE_SHIFT_DETECTION,
    SCHEDULE_MISMATCH,
    STOP_DEMAND,
    TIME_DIMENSION,
    TRANSPORT_CUBE,
)
from .maps_sql import ROUTE_MAP, STOP_DEMAND_PROFILE, STOP_STATUS_MAP
from .reports_sql import FUEL_CONSUMPTION, REVENUE_BY_ROUTE, TRIP_DELAYS, VEHICLE_OCCUPANCY_STATS


def _counts(column: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS dataset, count(*)::BIGINT AS {column} FROM ({sql})"
                                for name, sql in parts.items())


BUILD_OLAP_LAYER = _counts("row_count", {
    "time_dimension": TIME_DIMENSION,
    "fact_transport": FACT_TRANSPORT,
    "transport_cube": TRANSPORT_CUBE,
    "schedule_mismatch": SCHEDULE_MISMATCH,
    "overcrowding_analysis": OVERCROWDING_ANALYSIS,
    "stop_demand": STOP_DEMAND,
    "ride_shift_detection": RIDE_SHIFT_DETECTION,
    "optimization_recommendations": OPTIMIZATION_RECOMMENDATIONS,
})

REFRESH_MATERIALIZED_REPORTS = _counts("row_count", {
    "fuel_consumption": FUEL_CONSUMPTION,
    "revenue_by_route": REVENUE_BY_ROUTE,
    "trip_delays": TRIP_DELAYS,
    "vehicle_occupancy_stats": VEHICLE_OCCUPANCY_STATS,
})

EXPORT_MAP_DATASETS = _counts("documents", {
    "stop_status_map": STOP_STATUS_MAP,
    "stop_demand_profile": STOP_DEMAND_PROFILE,
    "route_map": ROUTE_MAP,
})

WRITE_CLUSTERED_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_in, count(*)::BIGINT AS rows_out FROM {t}"
    for t in ("trip", "stop_time", "ticket", "vehicle_log"))

# A full count of all rows, without batches.
REFRESH_ROUTE_DAYS = """
WITH t AS (
  SELECT trip_id, count(*) FILTER (counted) AS passengers, sum(price) FILTER (counted) AS revenue, max(purchase_date) AS last_batch
  FROM (SELECT *, coalesce(status NOT IN ('CANCELLED', 'REFUNDED'), false) AS counted FROM ticket) GROUP BY trip_id),
d AS (SELECT trip_id, sum(delay_minutes) AS minutes, max(reported_time)::DATE AS last_batch
      FROM (SELECT DISTINCT * FROM delay_log) GROUP BY trip_id),
c AS (SELECT trip_id, sum(passenger_count) AS load, count(passenger_count) AS readings, max(recorded_time)::DATE AS last_batch
      FROM (SELECT DISTINCT * FROM capacity_log) GROUP BY trip_id)
SELECT route_id, trip_date, count(*)::BIGINT AS trips, coalesce(sum(passengers), 0)::BIGINT AS passengers,
       sum(revenue)::DECIMAL(20, 2) AS revenue, coalesce(sum(minutes), 0)::BIGINT AS delay_minutes,
       sum(load) / nullif(sum(readings), 0) AS avg_load, max(greatest(t.last_batch, d.last_batch, c.last_batch)) AS last_batch
FROM trip LEFT JOIN t USING (trip_id) LEFT JOIN d USING (trip_id) LEFT JOIN c USING (trip_id)
GROUP BY route_id, trip_date
"""
