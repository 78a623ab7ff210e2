"""Plain-SQL statements of the data-quality checks (DuckDB dialect), used to
cross-check them. The statements are spelled out table by table from the
declared column rules, one SELECT per rule."""

from ..sources.schemas import OPERATIONAL_TABLES, TABLES

_RE2_PATTERNS = {
    # In this dialect \s leaves out the vertical tab.
    ("vehicle", "registration_number"): "regexp_full_match(registration_number, '[A-Z0-9\\s\\x0B-]{2,20}')",
}


def _key(table: str) -> str:
    parts = [f"coalesce(CAST({k} AS VARCHAR), '')" for k in TABLES[table].key]
    return " || '|' || ".join(parts)


def _columns_sql() -> list[str]:
    out = []
    for name in OPERATIONAL_TABLES:
        t = TABLES[name]
        for c in t.columns:
            if c.not_null:
                out.append(f"SELECT '{name}' AS table_name, 'not_null:{c.name}' AS rule, {_key(name)} AS row_key "
                           f"FROM {name} WHERE {c.name} IS NULL")
            if c.max_len is not None:
                out.append(f"SELECT '{name}', 'length:{c.name}', {_key(name)} FROM {name} "
                           f"WHERE length({c.name}) > {c.max_len}")
    return out


CHECK_COLUMNS = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_columns_sql()) + "\n)"

CHECK_PRIMARY_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, 'primary_key' AS rule, {_key(n)} AS row_key, count(*)::BIGINT AS rows "
    f"FROM {n} GROUP BY {', '.join(TABLES[n].key)} HAVING count(*) > 1"
    for n in OPERATIONAL_TABLES)

# Links among the operational tables (a shape exists when it has points).
_LINKS = [
    ("trip", ["route_id"], "route", ["route_id"]),
    ("trip", ["vehicle_id"], "vehicle", ["vehicle_id"]),
    ("trip", ["shape_id"], "shape_point", ["shape_id"]),
    ("stop_time", ["trip_id"], "trip", ["trip_id"]),
    ("ticket", ["trip_id"], "trip", ["trip_id"]),
    ("delay_log", ["trip_id"], "trip", ["trip_id"]),
    ("capacity_log", ["trip_id"], "trip", ["trip_id"]),
    ("vehicle_log", ["trip_id"], "trip", ["trip_id"]),
    ("payment", ["ticket_id"], "ticket", ["ticket_id"]),
    ("capacity_log", ["vehicle_id"], "vehicle", ["vehicle_id"]),
    ("vehicle_log", ["vehicle_id"], "vehicle", ["vehicle_id"]),
    ("fuel_log", ["vehicle_id"], "vehicle", ["vehicle_id"]),
    ("route", ["start_stop_id", "start_stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("route", ["end_stop_id", "end_stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("stop_time", ["stop_id", "stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("ticket", ["start_stop_id", "start_stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("ticket", ["end_stop_id", "end_stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("delay_log", ["stop_id", "stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("capacity_log", ["stop_id", "stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("vehicle_log", ["current_stop_id", "current_stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
    ("vehicle_log", ["next_stop_id", "next_stop_vt"], "stops", ["stop_id", "vehicle_type_id"]),
]


# Links from or to a register: child, column, parent, key.
DELIVERED_LINKS = [
    ("stops", "zone_id", "zone", "zone_id"),
    ("stops", "vehicle_type_id", "vehicle_type", "vehicle_type_id"),
    ("route", "vehicle_type_id", "vehicle_type", "vehicle_type_id"),
    ("shape_point", "vehicle_type_id", "vehicle_type", "vehicle_type_id"),
    ("vehicle", "vehicle_type_id", "vehicle_type", "vehicle_type_id"),
    ("trip", "vehicle_type_id", "vehicle_type", "vehicle_type_id"),
    ("stop_time", "vehicle_type_id", "vehicle_type", "vehicle_type_id"),
    ("trip", "driver_id", "driver", "driver_id"),
    ("driver", "employee_id", "employee", "employee_id"),
    ("conductor", "employee_id", "employee", "employee_id"),
    ("discount_officer", "employee_id", "employee", "employee_id"),
    ("driver_schedule", "driver_id", "driver", "driver_id"),
    ("driver_schedule", "trip_id", "trip", "trip_id"),
    ("driver_schedule", "shift_id", "shift", "shift_id"),
    ("conductor_schedule", "conductor_id", "conductor", "conductor_id"),
    ("conductor_schedule", "trip_id", "trip", "trip_id"),
    ("conductor_schedule", "shift_id", "shift", "shift_id"),
    ("fare_rule", "zone_id", "zone", "zone_id"),
    ("fare_rule", "ticket_type_id", "ticket_type", "ticket_type_id"),
    ("fare_rule", "route_id", "route", "route_id"),
    ("ticket", "passenger_id", "passenger", "passenger_id"),
    ("ticket", "ticket_type_id", "ticket_type", "ticket_type_id"),
    ("ticket", "fare_rule_id", "fare_rule", "fare_rule_id"),
    ("ticket", "discount_id", "discount", "discount_id"),
    ("payment", "passenger_id", "passenger", "passenger_id"),
    ("subscription_pass", "passenger_id", "passenger", "passenger_id"),
    ("subscription_pass", "ticket_type_id", "ticket_type", "ticket_type_id"),
    ("subscription_pass", "zone_id", "zone", "zone_id"),
    ("notification", "passenger_id", "passenger", "passenger_id"),
    ("notification", "trip_id", "trip", "trip_id"),
    ("notification", "delay_log_id", "delay_log", "delay_id"),
    ("passenger_discount", "passenger_id", "passenger", "passenger_id"),
    ("passenger_discount", "discount_id", "discount", "discount_id"),
    ("passenger_discount", "officer_id", "discount_officer", "officer_id"),
    ("complaint", "passenger_id", "passenger", "passenger_id"),
    ("complaint", "trip_id", "trip", "trip_id"),
    ("complaint", "employee_id", "employee", "employee_id"),
]


def _fk(child, cols, parent, pcols) -> str:
    present = " AND ".join(f"c.{c} IS NOT NULL" for c in cols)
    match = " AND ".join(f"p.{p} = c.{c}" for c, p in zip(cols, pcols))
    key = _key(child).replace("coalesce(CAST(", "coalesce(CAST(c.")
    return (f"SELECT '{child}' AS table_name, 'fk:{cols[0]}' AS rule, {key} AS row_key FROM {child} c "
            f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})")


CHECK_FOREIGN_KEYS = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_fk(*x) for x in _LINKS) + "\n)"

CHECK_PATTERNS = (f"SELECT 'vehicle' AS table_name, 'pattern:registration_number' AS rule, vehicle_id AS row_key, "
                  f"registration_number AS value FROM vehicle "
                  f"WHERE NOT ({_RE2_PATTERNS[('vehicle', 'registration_number')]})")


def _domains_sql() -> list[str]:
    out = []
    for name in OPERATIONAL_TABLES:
        for col, values in TABLES[name].domains.items():
            listed = ", ".join(f"'{v}'" for v in values)
            out.append(f"SELECT '{name}' AS table_name, 'domain:{col}' AS rule, {_key(name)} AS row_key, "
                       f"{col} AS value FROM {name} WHERE {col} NOT IN ({listed})")
    return out


CHECK_DOMAINS = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_domains_sql()) + "\n)"


def _ranges_sql() -> list[str]:
    out = []
    for name in OPERATIONAL_TABLES:
        for col, (lo, lo_inc, hi, hi_inc) in TABLES[name].ranges.items():
            bad = f"{col} < {lo}" if lo_inc else f"{col} <= {lo}"
            if hi is not None:
                bad += f" OR {col} > {hi}" if hi_inc else f" OR {col} >= {hi}"
            out.append(f"SELECT '{name}' AS table_name, 'range:{col}' AS rule, {_key(name)} AS row_key, "
                       f"CAST({col} AS VARCHAR) AS value FROM {name} WHERE {bad}")
    return out


CHECK_RANGES = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_ranges_sql()) + "\n)"

VALIDATE_ALL = f"""
SELECT DISTINCT table_name, rule, row_key FROM (
  SELECT table_name, rule, row_key FROM ({CHECK_COLUMNS})
  UNION ALL SELECT table_name, rule, row_key FROM ({CHECK_PRIMARY_KEYS})
  UNION ALL SELECT table_name, rule, row_key FROM ({CHECK_FOREIGN_KEYS})
  UNION ALL SELECT table_name, rule, row_key FROM ({CHECK_PATTERNS})
  UNION ALL SELECT table_name, rule, row_key FROM ({CHECK_DOMAINS})
  UNION ALL SELECT table_name, rule, row_key FROM ({CHECK_RANGES}))
"""

LOAD_TYPED_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count FROM {n}" for n in OPERATIONAL_TABLES)
