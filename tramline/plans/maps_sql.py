"""Plain-SQL statements of the map dataset jobs (DuckDB dialect), used to
cross-check them over the raw tables registered as views."""

from .analytics_sql import FACT_TRANSPORT, STOP_DEMAND, STOP_DEMAND_CORRECTED

STOP_STATUS_MAP = f"""
WITH d AS ({STOP_DEMAND}),
c AS (SELECT DISTINCT stop_id, demand_status FROM d
      WHERE stop_id IS NOT NULL AND month IS NOT NULL AND hour_of_day IS NOT NULL AND day_type IS NOT NULL)
SELECT s.stop_id, s.stop_name, s.latitude AS lat, s.longitude AS lon, s.vehicle_type_id,
       replace(coalesce(c.demand_status, 'OK'), '_', ' ') AS status
FROM stops s LEFT JOIN c USING (stop_id)
"""

STOP_STATUS_MAP_CORRECTED = f"""
WITH d AS ({STOP_DEMAND_CORRECTED}),
n AS (SELECT stop_id, demand_status, count(*) AS n FROM d
      WHERE grouping_id = 0 AND stop_id IS NOT NULL AND month IS NOT NULL AND hour_of_day IS NOT NULL
        AND day_type IS NOT NULL
      GROUP BY ALL),
b AS (SELECT stop_id, arg_max(demand_status, n * 10 + CASE demand_status WHEN 'NEW_ROUTE_NEEDED' THEN 2
                                        WHEN 'HIGHER_FREQUENCY_NEEDED' THEN 1 ELSE 0 END) AS status
      FROM n GROUP BY stop_id)
SELECT s.stop_id, s.stop_name, s.latitude AS lat, s.longitude AS lon, s.vehicle_type_id,
       replace(coalesce(b.status, 'OK'), '_', ' ') AS status
FROM stops s LEFT JOIN b USING (stop_id)
"""

STOP_HOURLY_PROFILE = f"""
WITH d AS (SELECT * FROM ({STOP_DEMAND}) WHERE stop_id IS NOT NULL AND hour_of_day IS NOT NULL AND day_type IS NOT NULL),
h AS (SELECT DISTINCT d.stop_id, g.hour FROM d, range(24) g(hour))
SELECT h.stop_id, h.hour::INT AS hour,
       count(d.stop_id) FILTER (WHERE d.day_type = 'WEEKDAY')::BIGINT AS weekday,
       count(d.stop_id) FILTER (WHERE d.day_type = 'WEEKEND')::BIGINT AS weekend
FROM h LEFT JOIN d ON d.stop_id = h.stop_id AND d.hour_of_day = h.hour
GROUP BY h.stop_id, h.hour
"""

STOP_MONTHLY_PROFILE = f"""
SELECT stop_id, month, count(*)::BIGINT AS count FROM ({STOP_DEMAND})
WHERE stop_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
"""

STOP_STATUS_BREAKDOWN = f"""
SELECT stop_id, replace(demand_status, '_', ' ') AS status, count(*)::BIGINT AS count FROM ({STOP_DEMAND})
WHERE stop_id IS NOT NULL GROUP BY ALL
"""

STOP_DEMAND_PROFILE = f"""
WITH req AS (SELECT DISTINCT stop_id FROM stops),
h AS (SELECT stop_id, list({{'hour': hour, 'weekday': weekday, 'weekend': weekend}} ORDER BY hour) AS hourly
      FROM ({STOP_HOURLY_PROFILE}) GROUP BY stop_id),
m AS (SELECT stop_id, list({{'month': month, 'count': count}} ORDER BY month) AS monthly
      FROM ({STOP_MONTHLY_PROFILE}) GROUP BY stop_id),
b AS (SELECT stop_id, list({{'status': status, 'count': count}} ORDER BY status) AS status_breakdown
      FROM ({STOP_STATUS_BREAKDOWN}) GROUP BY stop_id)
SELECT req.stop_id,
       coalesce(h.hourly, (SELECT list({{'hour': g::INT, 'weekday': 0::BIGINT, 'weekend': 0::BIGINT}} ORDER BY g)
                           FROM range(24) r(g))) AS hourly,
       coalesce(m.monthly, []) AS monthly, coalesce(b.status_breakdown, []) AS status_breakdown
FROM req LEFT JOIN h USING (stop_id) LEFT JOIN m USING (stop_id) LEFT JOIN b USING (stop_id)
"""

ROUTE_GEOMETRIES = """
WITH l AS (SELECT shape_id, list([shape_pt_lat, shape_pt_lon] ORDER BY shape_pt_sequence) AS points
           FROM shape_point GROUP BY shape_id),
u AS (SELECT t.shape_id, count(*) AS trip_count, min(t.route_id) AS route_id
      FROM trip t JOIN route r USING (route_id) WHERE t.shape_id IS NOT NULL GROUP BY t.shape_id)
SELECT l.shape_id, u.route_id, CASE WHEN u.route_id IS NULL THEN 'Route ' || l.shape_id ELSE r.route_name END AS route_name,
       coalesce(u.trip_count, 0)::BIGINT AS trip_count, l.points
FROM l LEFT JOIN u USING (shape_id) LEFT JOIN route r ON r.route_id = u.route_id
"""

ROUTE_MAP = f"""
WITH g AS ({ROUTE_GEOMETRIES}),
p AS (SELECT route_id, avg(avg_occupancy_pct) AS avg_occupancy, avg(avg_delay_min) AS avg_delay
      FROM ({FACT_TRANSPORT}) GROUP BY route_id)
SELECT g.*, p.avg_occupancy::DOUBLE AS avg_occupancy, p.avg_delay::DOUBLE AS avg_delay,
       CASE WHEN round(p.avg_occupancy, 9) > 90 AND round(p.avg_delay, 9) > 10 THEN 'FULL_REVISION'
            WHEN round(p.avg_occupancy, 9) > 90 THEN 'INCREASE_FREQUENCY' WHEN round(p.avg_delay, 9) > 10 THEN 'ADJUST_SCHEDULE'
            ELSE 'NO_URGENT_ACTION' END AS recommendation
FROM g LEFT JOIN p USING (route_id)
"""
