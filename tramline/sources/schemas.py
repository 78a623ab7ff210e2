"""Declared schemas and constraints of the transit data model.

Each table is declared once as a list of column specs. A spec reads
``name type [!] [<=n] [=default]``: ``!`` marks NOT NULL, ``<=n`` a maximum
string length in characters, ``=value`` a default applied to omitted columns
(``today`` and ``now`` take the reporting moment). Time of day columns
(``tod``) are ``int`` seconds since midnight.

The twelve operational tables (network, service, telemetry and sales) have a
file each; ``registers`` tells where the others (people, fares, rosters,
notices) are stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "str": T.StringType(),
    "int": T.IntegerType(),
    "tod": T.IntegerType(),
    "long": T.LongType(),
    "date": T.DateType(),
    "ts": T.TimestampNTZType(),
    "bool": T.BooleanType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_len: int | None = None
    default: object = None
    has_default: bool = False
    time_of_day: bool = False


@dataclass(frozen=True)
class Link:
    """A foreign key: ``columns`` of the child point at ``parent_columns``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "restrict"  # restrict | cascade | set_null


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    links: tuple[Link, ...] = ()
    domains: dict = field(default_factory=dict)
    ranges: dict = field(default_factory=dict)
    patterns: dict = field(default_factory=dict)
    periods: tuple = ()
    not_future: tuple = ()
    serial: str | None = None
    feed: bool = False

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name}.{name}")


def _dtype(text: str) -> T.DataType:
    if text.startswith("dec("):
        p, s = text[4:-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[text]


def _parse_default(text: str):
    if text in ("today", "now"):
        return text
    if text.startswith("'"):
        return text.strip("'")
    if "." in text:
        from decimal import Decimal
        return Decimal(text)
    return int(text)


def _col(spec: str) -> Column:
    default = None
    has_default = False
    if " =" in spec:
        spec, raw = spec.split(" =", 1)
        default, has_default = _parse_default(raw.strip()), True
    parts = spec.split()
    name, kind = parts[0], parts[1]
    flags = parts[2:]
    max_len = None
    for f in flags:
        if f.startswith("<="):
            max_len = int(f[2:])
    return Column(name, _dtype(kind), "!" in flags, max_len, default, has_default, kind == "tod")


def _table(name, specs, key, **kw) -> Table:
    return Table(name, tuple(_col(s) for s in specs), tuple(key), **kw)


def _link(cols, parent, pcols, on_delete="restrict") -> Link:
    return Link(tuple(cols.split(",")), parent, tuple(pcols.split(",")), on_delete)


# Value lists of the status and category columns, as declared by the model.
VEHICLE_STATUS = ("ACTIVE", "INACTIVE", "MAINTENANCE", "DECOMMISSIONED")
EMPLOYEE_STATUS = ("ACTIVE", "INACTIVE", "ON_LEAVE", "TERMINATED")
TRIP_STATUS = ("SCHEDULED", "IN_PROGRESS", "COMPLETED", "CANCELLED", "DELAYED")
OCCUPANCY_STATUS = ("EMPTY", "MANY_SEATS_AVAILABLE", "FEW_SEATS_AVAILABLE", "STANDING_ROOM_ONLY",
                    "CRUSHED_STANDING_ONLY", "FULL", "NOT_ACCEPTING_PASSENGERS")
CONGESTION_LEVEL = ("RUNNING_SMOOTHLY", "STOP_AND_GO", "CONGESTION", "SEVERE_CONGESTION")
PASSENGER_TYPE = ("REGULAR", "STUDENT", "SENIOR", "DISABLED", "CHILD")
TICKET_STATUS = ("VALID", "USED", "EXPIRED", "CANCELLED", "REFUNDED")
PAYMENT_METHOD = ("CASH", "CARD", "CONTACTLESS", "MOBILE", "ONLINE", "VOUCHER")
PAYMENT_STATUS = ("PENDING", "COMPLETED", "FAILED", "REFUNDED", "CANCELLED")
PASS_STATUS = ("ACTIVE", "EXPIRED", "SUSPENDED", "CANCELLED")
PASS_TYPE = ("DAILY", "WEEKLY", "MONTHLY", "ANNUAL", "STUDENT", "SENIOR")
NOTIFICATION_TYPE = ("GENERAL", "DELAY", "CANCELLATION", "PROMO", "REMINDER", "ALERT")
NOTIFICATION_STATUS = ("PENDING", "SENT", "FAILED", "READ")
GRANT_STATUS = ("ACTIVE", "EXPIRED", "REVOKED", "PENDING")
COMPLAINT_STATUS = ("OPEN", "IN_PROGRESS", "RESOLVED", "CLOSED", "REJECTED")

# Whole-value patterns (Java regex, anchored with ^ and \z, so that a trailing
# line break counts as any other white space).
EMAIL_PATTERN = r"^(?i)[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
PHONE_PATTERN = r"^\+?[0-9\s()-]{7,20}\z"
REGISTRATION_PATTERN = r"^[A-Z0-9\s-]{2,20}\z"
LICENSE_PATTERN = r"^[A-Z0-9-]{3,30}\z"

# Numeric bounds: (lower, lower_inclusive, upper, upper_inclusive); None is open.
AT_LEAST_ZERO = (0, True, None, False)
ABOVE_ZERO = (0, False, None, False)
PERCENT = (0, True, 100, True)


TABLES: dict[str, Table] = {}


def _add(t: Table) -> None:
    TABLES[t.name] = t


# ----------------------------------------------------------------- network
_add(_table("agency", [
    "agency_id int !", "agency_name str ! <=100 ='Unknown Agency'", "agency_url str <=255",
    "agency_timezone str ! <=50 ='UTC'", "agency_lang str <=10 ='en'", "agency_phone str <=30",
    "agency_email str <=100", "agency_fare_url str <=255",
], ["agency_id"], patterns={"agency_email": EMAIL_PATTERN, "agency_phone": PHONE_PATTERN},
    serial="agency_id"))
_add(_table("discount", [
    "discount_id long !", "discount_name str ! <=100 ='General Discount'",
    "discount_percentage dec(5,2) ! =0.00", "description str", "eligibility_criteria str",
    "valid_from date =today", "valid_to date",
], ["discount_id"], ranges={"discount_percentage": PERCENT}, periods=(("valid_from", "valid_to"),),
    serial="discount_id"))
_add(_table("zone", [
    "zone_id str ! <=50", "zone_name str ! <=100 ='Unnamed Zone'", "zone_number int", "description str",
], ["zone_id"], ranges={"zone_number": AT_LEAST_ZERO}))
_add(_table("vehicle_type", [
    "vehicle_type_id long !", "type_name str ! <=50 ='Unknown Type'", "description str",
], ["vehicle_type_id"], serial="vehicle_type_id"))
_add(_table("stops", [
    "stop_id str ! <=50", "stop_name str ! <=100 ='Unnamed Stop'", "latitude dec(10,7) !",
    "longitude dec(10,7) !", "zone_id str <=50", "vehicle_type_id int !",
], ["stop_id", "vehicle_type_id"], links=(
    _link("zone_id", "zone", "zone_id", "set_null"),
    _link("vehicle_type_id", "vehicle_type", "vehicle_type_id"),
)))
_add(_table("route", [
    "route_id str ! <=50", "agency_id int !", "start_stop_id str <=50", "start_stop_vt int",
    "end_stop_id str <=50", "end_stop_vt int", "route_name str ! <=100 ='Unnamed Route'",
    "distance_km dec(8,2)", "estimated_duration int", "vehicle_type_id int",
], ["route_id"], links=(
    _link("agency_id", "agency", "agency_id"),
    _link("start_stop_id,start_stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
    _link("end_stop_id,end_stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
    _link("vehicle_type_id", "vehicle_type", "vehicle_type_id", "set_null"),
)))
_add(_table("route_stop", [
    "route_stop_id int !", "route_id str ! <=50", "stop_id str ! <=50", "stop_vt int !",
    "stop_sequence int !", "distance_traveled dec(8,2)", "timepoint int =1",
], ["route_stop_id"], links=(
    _link("route_id", "route", "route_id", "cascade"),
    _link("stop_id,stop_vt", "stops", "stop_id,vehicle_type_id"),
), domains={"timepoint": (0, 1)}, ranges={"stop_sequence": AT_LEAST_ZERO,
                                          "distance_traveled": AT_LEAST_ZERO},
    serial="route_stop_id"))
_add(_table("shape", [
    "shape_id str ! <=50", "description str <=100", "vehicle_type_id int",
], ["shape_id"], links=(_link("vehicle_type_id", "vehicle_type", "vehicle_type_id", "set_null"),)))
_add(_table("shape_point", [
    "shape_id str ! <=50", "shape_pt_sequence int !", "shape_pt_lat dec(10,7) !",
    "shape_pt_lon dec(10,7) !", "shape_dist_traveled dec(8,2)", "vehicle_type_id int",
], ["shape_id", "shape_pt_sequence"], links=(
    _link("shape_id", "shape", "shape_id", "cascade"),
    _link("vehicle_type_id", "vehicle_type", "vehicle_type_id", "set_null"),
)))
_add(_table("transfer", [
    "transfer_id int !", "from_stop_id str ! <=50", "from_stop_vt int !", "to_stop_id str ! <=50",
    "to_stop_vt int !", "from_route_id str <=50", "to_route_id str <=50", "vehicle_type_id int",
], ["transfer_id"], links=(
    _link("from_stop_id,from_stop_vt", "stops", "stop_id,vehicle_type_id"),
    _link("to_stop_id,to_stop_vt", "stops", "stop_id,vehicle_type_id"),
    _link("from_route_id", "route", "route_id", "set_null"),
    _link("to_route_id", "route", "route_id", "set_null"),
    _link("vehicle_type_id", "vehicle_type", "vehicle_type_id", "set_null"),
), serial="transfer_id"))

# ----------------------------------------------------------------- fleet and staff
_add(_table("vehicle", [
    "vehicle_id str ! <=50", "vehicle_type_id int !", "registration_number str ! <=30",
    "model str <=100 ='Unknown Model'", "manufacturer str <=100 ='Unknown Manufacturer'",
    "capacity int", "year_of_manufacture int", "status str <=20 ='ACTIVE'",
], ["vehicle_id"], links=(_link("vehicle_type_id", "vehicle_type", "vehicle_type_id"),),
    domains={"status": VEHICLE_STATUS}, ranges={"capacity": ABOVE_ZERO},
    patterns={"registration_number": REGISTRATION_PATTERN}))
_add(_table("employee", [
    "employee_id str ! <=50", "first_name str ! <=50 ='Unknown'", "last_name str ! <=50 ='Unknown'",
    "phone str <=30", "email str <=100", "hire_date date =today", "position str <=50",
    "status str <=20 ='ACTIVE'", "password_hash str <=255",
], ["employee_id"], domains={"status": EMPLOYEE_STATUS},
    patterns={"email": EMAIL_PATTERN, "phone": PHONE_PATTERN}, not_future=("hire_date",)))
_add(_table("discount_officer", [
    "officer_id str ! <=50", "employee_id str ! <=50", "assigned_region str <=100 ='General'",
    "certification_code str <=50", "authorized_from date =today", "authorized_to date",
], ["officer_id"], links=(_link("employee_id", "employee", "employee_id"),),
    periods=(("authorized_from", "authorized_to"),)))
_add(_table("discount_officer_discount", [
    "id int !", "officer_id str ! <=50", "discount_id int !", "assigned_date date =today", "notes str",
], ["id"], links=(
    _link("officer_id", "discount_officer", "officer_id", "cascade"),
    _link("discount_id", "discount", "discount_id"),
), serial="id"))
_add(_table("driver", [
    "driver_id str ! <=50", "employee_id str ! <=50", "license_number str ! <=50",
    "license_category str <=10 ='D'", "license_expiry_date date", "years_experience int =0",
], ["driver_id"], links=(_link("employee_id", "employee", "employee_id"),),
    ranges={"years_experience": AT_LEAST_ZERO}, patterns={"license_number": LICENSE_PATTERN}))
_add(_table("conductor", [
    "conductor_id str ! <=50", "employee_id str ! <=50", "certification_number str <=50",
    "hire_role_date date =today",
], ["conductor_id"], links=(_link("employee_id", "employee", "employee_id"),)))
_add(_table("shift", [
    "shift_id long !", "shift_name str ! <=50 ='Regular Shift'", "start_time tod !", "end_time tod !",
    "description str",
], ["shift_id"], serial="shift_id"))

# ----------------------------------------------------------------- service
_add(_table("trip", [
    "trip_id str ! <=50", "route_id str ! <=50", "vehicle_id str ! <=50", "driver_id str ! <=50",
    "shape_id str <=50", "trip_headsign str <=100", "start_time tod", "end_time tod",
    "direction_id int", "wheelchair_accessible int", "trip_date date =today",
    "status str <=20 ='SCHEDULED'", "vehicle_type_id int",
], ["trip_id"], links=(
    _link("route_id", "route", "route_id"),
    _link("vehicle_id", "vehicle", "vehicle_id"),
    _link("driver_id", "driver", "driver_id"),
    _link("shape_id", "shape", "shape_id", "set_null"),
    _link("vehicle_type_id", "vehicle_type", "vehicle_type_id", "set_null"),
), domains={"status": TRIP_STATUS}))
_add(_table("stop_time", [
    "stop_time_id str ! <=50", "trip_id str ! <=50", "stop_id str ! <=50", "stop_vt int",
    "route_stop_id int", "arrival_time tod", "departure_time tod", "stop_sequence int",
    "shape_dist_traveled dec(8,2)", "vehicle_type_id int",
], ["stop_time_id"], links=(
    _link("trip_id", "trip", "trip_id", "cascade"),
    _link("stop_id,stop_vt", "stops", "stop_id,vehicle_type_id"),
    _link("route_stop_id", "route_stop", "route_stop_id", "set_null"),
    _link("vehicle_type_id", "vehicle_type", "vehicle_type_id", "set_null"),
), ranges={"stop_sequence": AT_LEAST_ZERO}))

# ----------------------------------------------------------------- telemetry feeds
_add(_table("delay_log", [
    "delay_id long !", "trip_id str ! <=50", "stop_id str <=50", "stop_vt int", "delay_minutes int",
    "delay_reason str", "reported_time ts =now",
], ["delay_id"], links=(
    _link("trip_id", "trip", "trip_id", "cascade"),
    _link("stop_id,stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
), ranges={"delay_minutes": AT_LEAST_ZERO}, serial="delay_id", feed=True))
_add(_table("capacity_log", [
    "capacity_log_id long !", "trip_id str ! <=50", "vehicle_id str ! <=50", "stop_id str <=50",
    "stop_vt int", "passenger_count int", "recorded_time ts =now",
], ["capacity_log_id"], links=(
    _link("trip_id", "trip", "trip_id", "cascade"),
    _link("vehicle_id", "vehicle", "vehicle_id"),
    _link("stop_id,stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
), ranges={"passenger_count": AT_LEAST_ZERO}, serial="capacity_log_id", feed=True))
_add(_table("vehicle_log", [
    "vehicle_log_id long !", "vehicle_id str ! <=50", "trip_id str ! <=50", "latitude dec(10,7) !",
    "longitude dec(10,7) !", "speed_kmh dec(6,2)", "heading dec(5,2)", "recorded_at ts ! =now",
    "occupancy_status str <=30", "congestion_level str <=20", "current_stop_id str <=50",
    "current_stop_vt int", "next_stop_id str <=50", "next_stop_vt int",
    "distance_to_next_stop_m dec(8,2)",
], ["vehicle_log_id"], links=(
    _link("vehicle_id", "vehicle", "vehicle_id"),
    _link("trip_id", "trip", "trip_id", "cascade"),
    _link("current_stop_id,current_stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
    _link("next_stop_id,next_stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
), domains={"occupancy_status": OCCUPANCY_STATUS, "congestion_level": CONGESTION_LEVEL},
    serial="vehicle_log_id", feed=True))
_add(_table("fuel_log", [
    "fuel_log_id long !", "vehicle_id str ! <=50", "fuel_amount dec(8,2)", "fuel_cost dec(10,2)",
    "fuel_date date =today", "mileage dec(10,2)",
], ["fuel_log_id"], links=(_link("vehicle_id", "vehicle", "vehicle_id"),),
    ranges={"fuel_amount": ABOVE_ZERO, "fuel_cost": ABOVE_ZERO, "mileage": AT_LEAST_ZERO},
    serial="fuel_log_id"))

# ----------------------------------------------------------------- rosters
_add(_table("driver_schedule", [
    "driver_schedule_id long !", "driver_id str ! <=50", "trip_id str ! <=50", "shift_id long !",
    "shift_start ts", "shift_end ts", "schedule_date date =today",
], ["driver_schedule_id"], links=(
    _link("driver_id", "driver", "driver_id"),
    _link("trip_id", "trip", "trip_id", "cascade"),
    _link("shift_id", "shift", "shift_id"),
), periods=(("shift_start", "shift_end"),), serial="driver_schedule_id"))
_add(_table("conductor_schedule", [
    "conductor_schedule_id long !", "conductor_id str ! <=50", "trip_id str ! <=50", "shift_id long !",
    "shift_start ts", "shift_end ts", "schedule_date date =today",
], ["conductor_schedule_id"], links=(
    _link("conductor_id", "conductor", "conductor_id"),
    _link("trip_id", "trip", "trip_id", "cascade"),
    _link("shift_id", "shift", "shift_id"),
), periods=(("shift_start", "shift_end"),), serial="conductor_schedule_id"))

# ----------------------------------------------------------------- customers and fares
_add(_table("passenger", [
    "passenger_id str ! <=50", "first_name str ! <=50 ='Unknown'", "last_name str ! <=50 ='Unknown'",
    "email str <=100", "phone str <=30", "date_of_birth date", "registration_date date =today",
    "passenger_type str <=20 ='REGULAR'", "password_hash str <=255",
], ["passenger_id"], domains={"passenger_type": PASSENGER_TYPE},
    patterns={"email": EMAIL_PATTERN, "phone": PHONE_PATTERN},
    not_future=("date_of_birth", "registration_date")))
_add(_table("ticket_type", [
    "ticket_type_id long !", "name str ! <=50 ='Standard Ticket'", "description str",
    "validity_duration int", "base_price dec(8,2)",
], ["ticket_type_id"], ranges={"validity_duration": ABOVE_ZERO, "base_price": AT_LEAST_ZERO},
    serial="ticket_type_id"))
_add(_table("fare_rule", [
    "fare_rule_id long !", "zone_id str ! <=50", "ticket_type_id long !", "agency_id long !",
    "route_id str <=50", "price dec(8,2) ! =0.00", "valid_from date =today", "valid_to date",
], ["fare_rule_id"], links=(
    _link("zone_id", "zone", "zone_id"),
    _link("ticket_type_id", "ticket_type", "ticket_type_id"),
    _link("agency_id", "agency", "agency_id"),
    _link("route_id", "route", "route_id", "set_null"),
), ranges={"price": AT_LEAST_ZERO}, periods=(("valid_from", "valid_to"),), serial="fare_rule_id"))
_add(_table("ticket", [
    "ticket_id str ! <=50", "passenger_id str ! <=50", "trip_id str ! <=50", "ticket_type_id int !",
    "fare_rule_id int", "discount_id int", "start_stop_id str <=50", "start_stop_vt int",
    "end_stop_id str <=50", "end_stop_vt int", "purchase_date date =today", "price dec(8,2)",
    "status str <=20 ='VALID'",
], ["ticket_id"], links=(
    _link("passenger_id", "passenger", "passenger_id"),
    _link("trip_id", "trip", "trip_id"),
    _link("ticket_type_id", "ticket_type", "ticket_type_id"),
    _link("fare_rule_id", "fare_rule", "fare_rule_id", "set_null"),
    _link("discount_id", "discount", "discount_id", "set_null"),
    _link("start_stop_id,start_stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
    _link("end_stop_id,end_stop_vt", "stops", "stop_id,vehicle_type_id", "set_null"),
), domains={"status": TICKET_STATUS}, ranges={"price": AT_LEAST_ZERO}))
_add(_table("payment", [
    "payment_id str ! <=50", "ticket_id str ! <=50", "passenger_id str ! <=50", "amount dec(10,2) !",
    "payment_method str <=20 ='CASH'", "payment_date ts =now", "payment_status str <=20 ='PENDING'",
    "transaction_reference str <=100",
], ["payment_id"], links=(
    _link("ticket_id", "ticket", "ticket_id"),
    _link("passenger_id", "passenger", "passenger_id"),
), domains={"payment_method": PAYMENT_METHOD, "payment_status": PAYMENT_STATUS},
    ranges={"amount": ABOVE_ZERO}))
_add(_table("subscription_pass", [
    "pass_id str ! <=50", "passenger_id str ! <=50", "ticket_type_id long", "zone_id str <=50",
    "pass_type str <=50 ='MONTHLY'", "start_date date =today", "end_date date", "price dec(8,2)",
    "status str <=20 ='ACTIVE'",
], ["pass_id"], links=(
    _link("passenger_id", "passenger", "passenger_id"),
    _link("ticket_type_id", "ticket_type", "ticket_type_id", "set_null"),
    _link("zone_id", "zone", "zone_id", "set_null"),
), domains={"status": PASS_STATUS, "pass_type": PASS_TYPE}, ranges={"price": AT_LEAST_ZERO},
    periods=(("start_date", "end_date"),)))
_add(_table("notification", [
    "notification_id long !", "passenger_id str ! <=50", "trip_id str <=50", "delay_log_id long",
    "message str", "notification_type str <=50 ='GENERAL'", "sent_time ts =now",
    "status str <=20 ='PENDING'",
], ["notification_id"], links=(
    _link("passenger_id", "passenger", "passenger_id"),
    _link("trip_id", "trip", "trip_id", "set_null"),
    _link("delay_log_id", "delay_log", "delay_id", "set_null"),
), domains={"notification_type": NOTIFICATION_TYPE, "status": NOTIFICATION_STATUS},
    serial="notification_id"))
_add(_table("passenger_discount", [
    "passenger_discount_id long !", "passenger_id str ! <=50", "discount_id long !", "officer_id str <=50",
    "assigned_date date =today", "expiry_date date", "status str <=20 ='ACTIVE'",
], ["passenger_discount_id"], links=(
    _link("passenger_id", "passenger", "passenger_id"),
    _link("discount_id", "discount", "discount_id"),
    _link("officer_id", "discount_officer", "officer_id", "set_null"),
), domains={"status": GRANT_STATUS}, periods=(("assigned_date", "expiry_date"),),
    serial="passenger_discount_id"))
_add(_table("complaint", [
    "complaint_id long !", "passenger_id str ! <=50", "trip_id str ! <=50", "employee_id str <=50",
    "complaint_text str", "complaint_date date =today", "status str <=20 ='OPEN'",
    "resolution_notes str",
], ["complaint_id"], links=(
    _link("passenger_id", "passenger", "passenger_id"),
    _link("trip_id", "trip", "trip_id"),
    _link("employee_id", "employee", "employee_id", "set_null"),
), domains={"status": COMPLAINT_STATUS}, serial="complaint_id"))

# The tables delivered as operational extracts, in dependency order.
OPERATIONAL_TABLES = ("route", "stops", "vehicle", "shape_point", "trip", "stop_time", "ticket",
                      "payment", "delay_log", "capacity_log", "vehicle_log", "fuel_log")

# Feeds may deliver the same record more than once; a repeat is a whole-row copy.
FEED_TABLES = tuple(n for n, t in TABLES.items() if t.feed)
