"""Plain-SQL statements of the register jobs (DuckDB dialect), used to cross-check them."""

from ..sources.registers import REGISTERS
from ..sources.schemas import TABLES
from .integrity_sql import DELIVERED_LINKS

# Columns that were declared but not delivered.
_MISSING = {"description", "eligibility_criteria", "password_hash", "certification_code", "resolution_notes"}


def _columns(name: str) -> list[str]:
    return [c for c in TABLES[name].column_names if c not in _MISSING]


def _register(name: str) -> str:
    file, stored = REGISTERS[name]
    return f"{name} AS (SELECT {', '.join(f'{stored.get(c, c)} AS {c}' for c in _columns(name))} FROM {file} WHERE kind = '{name}')"


def _with(*names: str) -> str:
    return "WITH " + ",\n".join(map(_register, names)) + "\n"


HAS_ACTIVE_PASS = _with("subscription_pass") + """
SELECT DISTINCT passenger_id, EXISTS (SELECT 1 FROM subscription_pass p WHERE p.passenger_id = t.passenger_id
                                      AND p.status = 'ACTIVE' AND p.end_date >= DATE '2024-02-15') AS has_active_pass
FROM ticket t
"""

PASSENGER_COMPLAINTS = _with("passenger", "complaint") + """
SELECT p.passenger_id, first_name || ' ' || last_name AS passenger_name, count(complaint_id)::BIGINT AS total_complaints,
       max(complaint_date) AS last_complaint_date
FROM passenger p LEFT JOIN complaint c USING (passenger_id) GROUP BY ALL
"""

PASSENGER_ACTIVE_PASSES = _with("passenger", "subscription_pass", "zone") + """
SELECT pass_id::VARCHAR AS pass_id, passenger_id, first_name || ' ' || last_name AS passenger_name, pass_type, zone_name,
       start_date, end_date, (end_date - DATE '2024-02-15')::INTEGER AS days_remaining, status, price
FROM subscription_pass JOIN passenger USING (passenger_id) LEFT JOIN zone USING (zone_id)
WHERE status = 'ACTIVE' AND end_date >= DATE '2024-02-15'
"""

STAFF_SCHEDULE = _with("driver", "conductor", "employee", "shift", "driver_schedule", "conductor_schedule") + """,
roster AS (
  SELECT 'DRIVER' AS role, schedule_date, employee_id, shift_id, trip_id FROM driver_schedule JOIN driver USING (driver_id)
  UNION ALL
  SELECT 'CONDUCTOR', schedule_date, employee_id, shift_id, trip_id FROM conductor_schedule JOIN conductor USING (conductor_id))
SELECT role, schedule_date, first_name || ' ' || last_name AS staff_name, phone, shift_name, s.start_time AS shift_from,
       s.end_time AS shift_to, trip_id, route_name, registration_number
FROM roster JOIN employee USING (employee_id) JOIN shift s USING (shift_id) JOIN trip t USING (trip_id)
JOIN route USING (route_id) JOIN vehicle USING (vehicle_id)
"""

TICKET_PRICES = _with("fare_rule", "discount") + """
SELECT request_id, q.fare_rule_id, q.discount_id,
       round(f.price * (100 - CASE WHEN q.discount_id IS NULL THEN 0
                                   WHEN d.valid_to IS NULL OR d.valid_to >= DATE '2024-02-15' THEN discount_percentage END)
             / 100 + 1e-9, 2)::DECIMAL(8, 2) AS price
FROM request q LEFT JOIN fare_rule f USING (fare_rule_id) LEFT JOIN discount d ON d.discount_id = q.discount_id
WHERE q.kind = 'ticket_request'
"""

TRIP_MANIFESTS = _with("driver", "employee", "passenger", "vehicle_type", "ticket_type", "discount") + """,
holder AS (
  SELECT trip_id, list({'ticket_id': ticket_id, 'passenger_name': first_name || ' ' || last_name, 'ticket_type': y.name,
                        'discount_name': discount_name, 'from_stop': a.stop_name, 'to_stop': b.stop_name} ORDER BY ticket_id) AS tickets
  FROM ticket t LEFT JOIN passenger USING (passenger_id) LEFT JOIN ticket_type y USING (ticket_type_id)
  LEFT JOIN discount USING (discount_id) LEFT JOIN stops a ON a.stop_id = start_stop_id AND a.vehicle_type_id = start_stop_vt
  LEFT JOIN stops b ON b.stop_id = end_stop_id AND b.vehicle_type_id = end_stop_vt
  WHERE t.status = 'VALID' GROUP BY trip_id)
SELECT t.trip_id, trip_date, route_name, registration_number, type_name AS vehicle_type,
       first_name || ' ' || last_name AS driver_name, license_number, coalesce(tickets, []) AS tickets
FROM trip t LEFT JOIN route r USING (route_id) LEFT JOIN vehicle v USING (vehicle_id)
LEFT JOIN vehicle_type y ON y.vehicle_type_id = v.vehicle_type_id LEFT JOIN driver USING (driver_id)
LEFT JOIN employee USING (employee_id) LEFT JOIN holder USING (trip_id)
WHERE t.status IN ('SCHEDULED', 'IN_PROGRESS')
"""

# A request's own failure does not depend on the others; of those without one, the first for a key takes it.
BUY_TICKETS = _with("passenger") + """,
judged AS (
  SELECT *, ticket_id IN (SELECT ticket_id FROM ticket) AS taken,
         CASE WHEN passenger_id IS NULL OR passenger_id NOT IN (SELECT passenger_id FROM passenger) THEN 'no_passenger'
              WHEN trip_id IS NULL OR trip_id NOT IN (SELECT trip_id FROM trip) THEN 'no_trip' END AS failure
  FROM request WHERE kind = 'ticket_request')
SELECT request_id, ticket_id, passenger_id, trip_id,
       CASE WHEN taken OR request_id > min(request_id) FILTER (failure IS NULL AND NOT taken) OVER (PARTITION BY ticket_id)
            THEN 'ticket_exists' ELSE coalesce(failure, 'accepted') END AS outcome
FROM judged
"""

ASSIGN_DISCOUNTS = _with("passenger", "discount", "discount_officer", "passenger_discount") + """,
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM passenger_discount g WHERE g.passenger_id = q.passenger_id AND g.discount_id = q.discount_id
                    AND g.status = 'ACTIVE') AS taken,
         CASE WHEN NOT EXISTS (SELECT 1 FROM passenger p WHERE p.passenger_id = q.passenger_id) THEN 'no_passenger'
              WHEN NOT EXISTS (SELECT 1 FROM discount d WHERE d.discount_id = q.discount_id) THEN 'no_discount'
              WHEN NOT EXISTS (SELECT 1 FROM discount_officer o WHERE o.officer_id = q.officer_id) THEN 'no_officer' END AS failure
  FROM request q WHERE kind = 'discount_request')
SELECT request_id, passenger_id, discount_id, officer_id,
       CASE WHEN taken OR request_id > min(request_id) FILTER (failure IS NULL AND NOT taken) OVER (PARTITION BY passenger_id, discount_id)
            THEN 'already_active' ELSE coalesce(failure, 'accepted') END AS outcome
FROM judged
"""

SCHEDULE_DRIVERS = _with("driver", "shift", "driver_schedule") + """,
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM driver_schedule s WHERE s.driver_id = q.driver_id AND s.schedule_date = q.schedule_date) AS taken,
         CASE WHEN NOT EXISTS (SELECT 1 FROM driver d WHERE d.driver_id = q.driver_id) THEN 'no_driver'
              WHEN NOT EXISTS (SELECT 1 FROM trip t WHERE t.trip_id = q.trip_id) THEN 'no_trip'
              WHEN NOT EXISTS (SELECT 1 FROM shift s WHERE s.shift_id = q.shift_id) THEN 'no_shift' END AS failure
  FROM request q WHERE kind = 'roster_request')
SELECT request_id, driver_id, trip_id, schedule_date,
       CASE WHEN taken OR (schedule_date IS NOT NULL AND request_id > min(request_id) FILTER (failure IS NULL AND NOT taken)
                                                                     OVER (PARTITION BY driver_id, schedule_date))
            THEN 'already_scheduled' ELSE coalesce(failure, 'accepted') END AS outcome
FROM judged
"""


# ---- the audit: one SELECT for each rule of each register, and one for each link

# The value patterns in this dialect's syntax.
_PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "phone": r"\+?[0-9\s\x0B()-]{7,20}", "license_number": "[A-Z0-9-]{3,30}"}


def _key(name: str, alias: str = "") -> str:
    return " || '|' || ".join(f"coalesce(CAST({alias}{k} AS VARCHAR), '')" for k in TABLES[name].key)


def _rules(name: str) -> dict[str, str]:
    t, known = TABLES[name], set(_columns(name))
    rules = {f"not_null:{c.name}": f"{c.name} IS NULL" for c in t.columns if c.not_null}
    rules |= {f"length:{c.name}": f"length({c.name}) > {c.max_len}" for c in t.columns if c.max_len and c.name in known
              and c.name != "pass_id"}
    rules |= {f"pattern:{c}": f"NOT regexp_full_match({c}, '{_PATTERNS[c]}')" for c in t.patterns}
    rules |= {f"domain:{c}": f"{c} NOT IN {values}" for c, values in t.domains.items()}
    rules |= {f"range:{c}": f"{c} {'<' if closed else '<='} {low}" + (f" OR {c} > {high}" if high else "")
              for c, (low, closed, high, _) in t.ranges.items()}
    rules |= {f"period:{start}": f"{start} > {end}" for start, end in t.periods}
    return rules | {f"not_future:{c}": f"{c} > DATE '2024-02-15'" for c in t.not_future}


def _audit() -> str:
    parts = [f"SELECT '{n}' AS table_name, '{rule}' AS rule, {_key(n)} AS row_key FROM {n} WHERE {failed}"
             for n in REGISTERS for rule, failed in _rules(n).items()]
    parts += [f"SELECT '{n}', 'primary_key', {_key(n)} FROM {n} GROUP BY ALL HAVING count(*) > 1" for n in REGISTERS]
    for child, column, parent, key in DELIVERED_LINKS:
        parts.append(f"SELECT '{child}', 'fk:{column}', {_key(child, 'c.')} FROM {child} c "
                     f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + ")"


VALIDATE_REGISTERS = _with(*REGISTERS) + _audit()
