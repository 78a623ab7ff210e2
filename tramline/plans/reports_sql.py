"""Plain-SQL statements of the report jobs (DuckDB dialect), used to
cross-check them. Tables are registered as views under their own names; the
clock is the extract's reporting moment, 2024-02-15 08:00:00."""

_COUNTED = "status IS NOT NULL AND status NOT IN ('CANCELLED', 'REFUNDED')"

ACTIVE_TRIPS = """
SELECT t.trip_id, t.trip_date, t.start_time, t.end_time, t.status, t.trip_headsign, t.route_id, r.route_name,
       t.vehicle_id, v.registration_number, v.model AS vehicle_model, v.vehicle_type_id, t.driver_id
FROM trip t JOIN route r USING (route_id) JOIN vehicle v USING (vehicle_id)
WHERE t.status IN ('SCHEDULED', 'IN_PROGRESS')
"""

ROUTE_TIMETABLE = """
SELECT st.stop_time_id, t.route_id, r.route_name, t.trip_id, t.trip_date, t.direction_id, st.stop_id,
       s.stop_name, s.latitude, s.longitude, st.stop_sequence, st.arrival_time, st.departure_time, s.zone_id
FROM stop_time st JOIN trip t USING (trip_id) JOIN route r ON r.route_id = t.route_id
JOIN stops s ON s.stop_id = st.stop_id AND s.vehicle_type_id = st.stop_vt
ORDER BY t.route_id, t.trip_id, st.stop_sequence NULLS LAST
"""

TRIP_DELAYS = """
WITH dl AS (SELECT DISTINCT * FROM delay_log),
g AS (SELECT trip_id, count(*)::BIGINT AS total_delay_records, sum(delay_minutes)::BIGINT AS total_delay_minutes,
             avg(delay_minutes)::DOUBLE AS avg_delay_minutes, max(delay_minutes)::INT AS max_delay_minutes,
             nullif(array_to_string(list_sort(list(DISTINCT delay_reason) FILTER (WHERE delay_reason IS NOT NULL)), '; '), '')
               AS delay_reasons
      FROM dl GROUP BY trip_id)
SELECT g.trip_id, t.trip_date, r.route_name, v.registration_number, t.driver_id, g.total_delay_records,
       g.total_delay_minutes, g.avg_delay_minutes, g.max_delay_minutes, g.delay_reasons
FROM g JOIN trip t USING (trip_id) JOIN route r ON r.route_id = t.route_id JOIN vehicle v ON v.vehicle_id = t.vehicle_id
"""

VEHICLE_CURRENT_LOCATION = """
WITH c AS (
  SELECT vl.*, r.route_name,
         row_number() OVER (PARTITION BY vl.vehicle_id ORDER BY vl.recorded_at DESC, vl.vehicle_log_id DESC) AS rn
  FROM vehicle_log vl JOIN trip t ON t.trip_id = vl.trip_id JOIN route r ON r.route_id = t.route_id
  WHERE vl.vehicle_id IN (SELECT vehicle_id FROM vehicle))
SELECT c.vehicle_id, v.registration_number, v.vehicle_type_id, v.status AS vehicle_status, c.trip_id, c.route_name,
       c.latitude, c.longitude, c.speed_kmh, c.occupancy_status, c.congestion_level,
       cs.stop_name AS current_stop, ns.stop_name AS next_stop, c.distance_to_next_stop_m, c.recorded_at
FROM c JOIN vehicle v USING (vehicle_id)
LEFT JOIN stops cs ON cs.stop_id = c.current_stop_id AND cs.vehicle_type_id = c.current_stop_vt
LEFT JOIN stops ns ON ns.stop_id = c.next_stop_id AND ns.vehicle_type_id = c.next_stop_vt
WHERE c.rn = 1
"""

TICKET_DETAILS = """
SELECT tk.ticket_id, tk.passenger_id, tk.ticket_type_id, tk.price, tk.discount_id, r.route_name,
       fs.stop_name AS from_stop, ts.stop_name AS to_stop, tk.purchase_date, tk.status
FROM ticket tk LEFT JOIN trip t USING (trip_id) LEFT JOIN route r ON r.route_id = t.route_id
LEFT JOIN stops fs ON fs.stop_id = tk.start_stop_id AND fs.vehicle_type_id = tk.start_stop_vt
LEFT JOIN stops ts ON ts.stop_id = tk.end_stop_id AND ts.vehicle_type_id = tk.end_stop_vt
"""

REVENUE_BY_ROUTE = f"""
SELECT r.route_id, r.route_name, r.agency_id, count(DISTINCT t.trip_id)::BIGINT AS total_trips,
       count(tk.ticket_id)::BIGINT AS tickets_sold, sum(tk.price)::DECIMAL(20,2) AS gross_revenue,
       sum(CASE WHEN p.payment_status = 'COMPLETED' THEN p.amount ELSE 0 END)::DECIMAL(20,2) AS collected_revenue,
       avg(tk.price)::DOUBLE AS avg_ticket_price
FROM route r JOIN trip t ON t.route_id = r.route_id JOIN ticket tk ON tk.trip_id = t.trip_id
LEFT JOIN payment p ON p.ticket_id = tk.ticket_id
WHERE tk.status IS NOT NULL AND tk.status NOT IN ('CANCELLED', 'REFUNDED')
GROUP BY r.route_id, r.route_name, r.agency_id
"""

REVENUE_BY_ROUTE_CORRECTED = f"""
WITH pay AS (SELECT ticket_id, sum(amount) FILTER (WHERE payment_status = 'COMPLETED') AS c
             FROM payment GROUP BY ticket_id)
SELECT r.route_id, r.route_name, r.agency_id, count(DISTINCT t.trip_id)::BIGINT AS total_trips,
       count(tk.ticket_id)::BIGINT AS tickets_sold, sum(tk.price)::DECIMAL(20,2) AS gross_revenue,
       coalesce(sum(pay.c), 0)::DECIMAL(20,2) AS collected_revenue, avg(tk.price)::DOUBLE AS avg_ticket_price
FROM route r JOIN trip t ON t.route_id = r.route_id JOIN ticket tk ON tk.trip_id = t.trip_id
LEFT JOIN pay ON pay.ticket_id = tk.ticket_id
WHERE tk.status IS NOT NULL AND tk.status NOT IN ('CANCELLED', 'REFUNDED')
GROUP BY r.route_id, r.route_name, r.agency_id
"""

VEHICLE_OCCUPANCY_STATS = """
SELECT v.vehicle_id, v.registration_number, avg(c.passenger_count)::DOUBLE AS avg_passengers,
       max(c.passenger_count)::INT AS max_passengers, count(*)::BIGINT AS records
FROM vehicle v JOIN (SELECT DISTINCT * FROM capacity_log) c ON c.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_id, v.registration_number
"""

UPCOMING_TRIPS_BY_STOP = """
SELECT s.stop_id, s.stop_name, s.latitude, s.longitude, s.zone_id, r.route_id, r.route_name, t.trip_id, t.trip_date,
       t.trip_headsign, t.direction_id, st.stop_sequence, st.arrival_time, st.departure_time, t.vehicle_type_id,
       v.registration_number, t.status AS trip_status, (st.departure_time - 28800) / 60.0::DOUBLE AS minutes_until_departure
FROM stop_time st JOIN trip t USING (trip_id) JOIN route r ON r.route_id = t.route_id
JOIN vehicle v ON v.vehicle_id = t.vehicle_id JOIN stops s ON s.stop_id = st.stop_id
WHERE t.status IN ('SCHEDULED', 'IN_PROGRESS') AND t.trip_date = DATE '2024-02-15' AND st.departure_time >= 28800
"""

FUEL_CONSUMPTION = """
SELECT v.vehicle_id, v.registration_number, v.vehicle_type_id, v.status AS vehicle_status,
       count(f.fuel_log_id)::BIGINT AS total_refuels, sum(f.fuel_amount)::DECIMAL(18,2) AS total_fuel_l,
       avg(f.fuel_amount)::DOUBLE AS avg_fuel_per_refuel_l, sum(f.fuel_cost)::DECIMAL(20,2) AS total_fuel_cost,
       avg(f.fuel_cost)::DOUBLE AS avg_fuel_cost, max(f.fuel_date) AS last_refuel_date,
       sum(CASE WHEN f.fuel_date >= DATE '2024-01-16' THEN f.fuel_amount ELSE 0 END)::DECIMAL(18,2) AS fuel_l_last_30_days,
       sum(CASE WHEN f.fuel_date >= DATE '2024-01-16' THEN f.fuel_cost ELSE 0 END)::DECIMAL(20,2) AS cost_last_30_days
FROM vehicle v LEFT JOIN fuel_log f ON f.vehicle_id = v.vehicle_id
GROUP BY ALL
"""

UPCOMING_TRIPS_FOR_STOPS = """
SELECT st.stop_id, r.route_name, st.departure_time, t.trip_headsign AS headsign, t.status
FROM stop_time st JOIN trip t USING (trip_id) JOIN route r ON r.route_id = t.route_id
WHERE st.stop_id IN (SELECT stop_id FROM stops)
  AND t.status IN ('SCHEDULED', 'IN_PROGRESS') AND t.trip_date = DATE '2024-02-15' AND st.departure_time >= 28800
ORDER BY st.stop_id, st.departure_time
"""

GUARD_VEHICLE_DELETES = """
SELECT v.vehicle_id, EXISTS (SELECT 1 FROM trip t WHERE t.vehicle_id = v.vehicle_id
                             AND t.status IN ('SCHEDULED', 'IN_PROGRESS')) AS blocked
FROM vehicle v
"""

EXPIRE_TICKETS = """
SELECT ticket_id, status AS old_status, 'EXPIRED' AS new_status FROM ticket
WHERE status = 'VALID' AND purchase_date < DATE '2024-02-14'
"""

REQUIRE_ACTIVE_VEHICLE = """
SELECT t.trip_id, t.vehicle_id, v.status AS vehicle_status
FROM trip t JOIN vehicle v USING (vehicle_id) WHERE v.status IS NOT NULL AND v.status <> 'ACTIVE'
"""

DELAY_NOTIFICATIONS = """
WITH h AS (SELECT DISTINCT trip_id, passenger_id FROM ticket WHERE status = 'VALID')
SELECT d.delay_id, h.passenger_id, d.trip_id, 'DELAY' AS notification_type, 'PENDING' AS status,
       'Возењето доцни ' || d.delay_minutes || ' мин. Причина: ' || d.delay_reason AS message
FROM (SELECT DISTINCT * FROM delay_log) d JOIN h USING (trip_id)
"""

TICKETS_BASIC = """
SELECT t.ticket_id, t.passenger_id, t.trip_id, l.name AS ticket_type, t.price, t.status, t.purchase_date
FROM lookup l JOIN ticket t ON t.ticket_type_id = l.ticket_type_id WHERE l.kind = 'ticket_type'
"""
