"""Registers: small tables of one subject each, delivered several to a file.

The rows of a register are those of its ``kind``. Most columns have their declared names; the others are listed
here. Columns that a file lacks were not delivered. Integer keys are ``long``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLES


class Register(NamedTuple):
    file: str
    stored: dict[str, str]  # declared column -> column of the file, where the names differ


REGISTERS = {
    "zone": Register("lookup", {"zone_name": "name"}),
    "vehicle_type": Register("lookup", {"type_name": "name"}),
    "ticket_type": Register("lookup", {}),
    "fare_rule": Register("lookup", {"zone_id": "fare_zone_id", "ticket_type_id": "fare_ticket_type_id"}),
    "discount": Register("lookup", {"discount_name": "name"}),
    "shift": Register("lookup", {"shift_name": "name"}),
    "passenger": Register("person", {"passenger_id": "person_id"}),
    "employee": Register("person", {"employee_id": "person_id"}),
    "driver": Register("person", {"driver_id": "person_id"}),
    "conductor": Register("person", {"conductor_id": "person_id"}),
    "discount_officer": Register("person", {"officer_id": "person_id"}),
    "subscription_pass": Register("record", {"pass_id": "record_id"}),
    "passenger_discount": Register("record", {"passenger_discount_id": "record_id"}),
    "complaint": Register("record", {"complaint_id": "record_id"}),
    "notification": Register("record", {"notification_id": "record_id"}),
    "driver_schedule": Register("record", {"driver_schedule_id": "record_id"}),
    "conductor_schedule": Register("record", {"conductor_schedule_id": "record_id"}),
}


def stored_columns(name: str, file: DataFrame) -> dict[str, str]:
    """Declared column -> column of ``file``, for the delivered columns of a register."""
    names = {c: REGISTERS[name].stored.get(c, c) for c in TABLES[name].column_names}
    return {declared: stored for declared, stored in names.items() if stored in file.columns}


def register_rows(name: str, file: DataFrame) -> DataFrame:
    """The rows of one register with its declared columns; those not delivered are NULL."""
    stored = stored_columns(name, file)
    return file.filter(F.col("kind") == name).select(
        *((F.col(stored[c.name]) if c.name in stored else F.lit(None)).cast(c.dtype).alias(c.name)
          for c in TABLES[name].columns))


def as_stored(name: str, rows: DataFrame, file: DataFrame) -> DataFrame:
    """Rows of a register as rows of its ``file``."""
    stored = {column: declared for declared, column in stored_columns(name, file).items()} | {"kind": None}
    return rows.select(*((F.lit(name) if f.name == "kind" else F.col(stored[f.name]) if f.name in stored else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in file.schema))


def read_requests(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The requests of one kind; ``request_seq`` is the order in which they were made."""
    return spark.read.parquet(path).filter(F.col("kind") == kind).withColumn("request_seq", F.col("request_id"))
