"""Small typed tables built by the tests themselves."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tramline.sources.schemas import TABLES
from tramline.sources.tables import Tables

AS_OF = datetime(2024, 2, 15, 8, 0, 0)
TODAY = date(2024, 2, 15)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name`` with its declared schema; omitted columns are NULL."""
    cols = TABLES[name].column_names
    data = [tuple(_coerce(r.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, TABLES[name].schema)


def _coerce(v):
    if isinstance(v, float):
        return Decimal(str(v))
    return v


def make_db(spark, **tables: list[dict]) -> Tables:
    """Tables from row lists; every operational table not given is empty."""
    names = ("route", "stops", "vehicle", "shape_point", "trip", "stop_time", "ticket", "payment", "delay_log",
             "capacity_log", "vehicle_log", "fuel_log")
    frames = {n: frame(spark, n, tables.get(n, [])) for n in names}
    for n, rows in tables.items():
        if n not in frames:
            frames[n] = frame(spark, n, rows)
    return Tables(spark, None, frames=frames, names=tuple(frames))


def one_trip_world(**overrides) -> dict:
    """A route, an ACTIVE vehicle of capacity 50 and one trip on a Thursday at 08:30."""
    world = {
        "route": [{"route_id": "R1", "agency_id": 1, "route_name": "Line 1"}],
        "vehicle": [{"vehicle_id": "V1", "vehicle_type_id": 1, "registration_number": "SK-0001-AA",
                     "capacity": 50, "status": "ACTIVE"}],
        "trip": [{"trip_id": "T1", "route_id": "R1", "vehicle_id": "V1", "driver_id": "D1",
                  "trip_date": date(2024, 2, 15), "start_time": 8 * 3600 + 1800, "status": "SCHEDULED"}],
    }
    world.update(overrides)
    return world
