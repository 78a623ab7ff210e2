"""Plain-SQL statements of the planning jobs (DuckDB dialect), used to cross-check them."""

ROUTE_SECTION_LOADS = """
WITH calls AS (
  SELECT t.route_id, st.trip_id, st.stop_id,
         row_number() OVER (PARTITION BY st.trip_id ORDER BY st.stop_sequence, st.stop_time_id) AS pos
  FROM stop_time st JOIN trip t USING (trip_id)
  WHERE st.stop_sequence IS NOT NULL AND t.status IS DISTINCT FROM 'CANCELLED'),
boarded AS (
  SELECT k.ticket_id, k.trip_id, k.end_stop_id, min(c.pos) AS first
  FROM ticket k JOIN calls c ON c.trip_id = k.trip_id AND c.stop_id = k.start_stop_id
  WHERE k.status IS NOT NULL AND k.status NOT IN ('CANCELLED', 'REFUNDED') GROUP BY ALL),
rides AS (
  SELECT b.ticket_id, b.trip_id, b.first, min(c.pos) AS last
  FROM boarded b JOIN calls c ON c.trip_id = b.trip_id AND c.stop_id = b.end_stop_id AND c.pos > b.first GROUP BY ALL),
runs AS (
  SELECT a.route_id, a.trip_id, a.pos, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(r.ticket_id) AS riders
  FROM calls a JOIN calls b ON b.trip_id = a.trip_id AND b.pos = a.pos + 1
  LEFT JOIN rides r ON r.trip_id = a.trip_id AND a.pos >= r.first AND a.pos < r.last GROUP BY ALL)
SELECT route_id, from_stop_id, to_stop_id, count(*)::BIGINT AS runs, sum(riders)::BIGINT AS riders,
       avg(riders)::DOUBLE AS avg_riders, max(riders)::BIGINT AS max_riders
FROM runs GROUP BY ALL
"""

ZONE_TRAVEL_TIMES = """
WITH RECURSIVE zones AS (SELECT DISTINCT zone_id, stop_id FROM stops WHERE zone_id IS NOT NULL),
calls AS (
  SELECT t.trip_date, st.* FROM stop_time st JOIN trip t USING (trip_id)
  WHERE t.trip_date IS NOT NULL AND t.status IS DISTINCT FROM 'CANCELLED'),
reached AS (
  SELECT DISTINCT c.trip_date, z.zone_id, c.stop_id, 28800 AS reached_at FROM calls c JOIN zones z USING (stop_id)
  UNION
  SELECT r.trip_date, r.zone_id, b.stop_id, b.arrival_time
  FROM reached r
  JOIN calls a ON a.trip_date = r.trip_date AND a.stop_id = r.stop_id AND a.departure_time >= r.reached_at
  JOIN calls b ON b.trip_id = a.trip_id AND b.stop_sequence > a.stop_sequence AND b.arrival_time >= a.departure_time)
SELECT trip_date, zone_id, stop_id, min(reached_at)::INT AS earliest_arrival
FROM reached ANTI JOIN zones USING (zone_id, stop_id) GROUP BY ALL
"""

EXPORT_GTFS_FEED = """
WITH calls AS (
  SELECT * FROM stop_time st
  WHERE stop_sequence IS NOT NULL
    AND EXISTS (FROM stops s WHERE s.stop_id = st.stop_id AND s.vehicle_type_id = st.stop_vt)),
timed AS (
  SELECT c.*, c.arrival_time + CASE WHEN c.arrival_time < t.start_time THEN 86400 ELSE 0 END AS a,
         c.departure_time + CASE WHEN c.departure_time < t.start_time THEN 86400 ELSE 0 END AS d
  FROM calls c JOIN trip t USING (trip_id)
  WHERE t.trip_date IS NOT NULL AND t.start_time IS NOT NULL AND t.status IS DISTINCT FROM 'CANCELLED'
    AND t.route_id IN (SELECT route_id FROM route)
  QUALIFY count(*) OVER (PARTITION BY c.trip_id) > 1)
SELECT stop_time_id, trip_id, stop_id || '_' || stop_vt AS stop_id, stop_sequence,
       CASE WHEN a IS NOT NULL THEN printf('%02d:%02d:%02d', a // 3600, a // 60 % 60, a % 60) END AS arrival_time,
       CASE WHEN d IS NOT NULL THEN printf('%02d:%02d:%02d', d // 3600, d // 60 % 60, d % 60) END AS departure_time
FROM timed
"""
