"""Calendar columns shared by the analytical jobs.

Times of day are ``int`` seconds since midnight; the hour is the integer
division by 3600. Day types and time slots are the service-planning buckets
the reports group by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKEND = "WEEKEND"
WORKDAY = "WORKDAY"

# Service time slots by hour of day (inclusive bounds); every other hour,
# and an unknown hour, is off-peak.
TIME_SLOTS = (
    ("MORNING_PEAK", 7, 9),
    ("MIDDAY", 10, 15),
    ("EVENING_PEAK", 16, 18),
    ("EVENING", 19, 22),
)
OFF_PEAK = "OFF_PEAK"


def wall_clock(moment) -> Column:
    """A zone-free timestamp literal with the wall-clock value of ``moment``,
    whatever the session or process time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hour_of_day(time_of_day: Column | str) -> Column:
    """Hour (0-23, or more past midnight) of a seconds-since-midnight value."""
    c = F.col(time_of_day) if isinstance(time_of_day, str) else time_of_day
    return F.floor(c / F.lit(3600)).cast("int")


def day_type(date: Column | str) -> Column:
    """WEEKEND on Saturday and Sunday, otherwise WORKDAY (also for an unknown date)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(F.dayofweek(d).isin(1, 7), F.lit(WEEKEND)).otherwise(F.lit(WORKDAY))


def time_slot(hour: Column | str) -> Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    expr = None
    for name, lo, hi in TIME_SLOTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OFF_PEAK))


def format_time_of_day(seconds: Column | str) -> Column:
    """``HH:mm:ss`` text of a seconds-since-midnight value (hours may pass 23)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("int"),
                           F.floor((s % 3600) / 60).cast("int"), (s % 60).cast("int"))
