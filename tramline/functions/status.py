"""Status and recommendation codes derived from analytical measures.

Each rule takes the first matching class; a NULL measure fails every test
and falls through to the last class. A value exactly on a threshold takes
the lower class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def measured(x: Column | str) -> Column:
    """A mean as it is compared with a threshold: without the last digits, where binary fractions put an exact 10 above 10."""
    return F.round(_c(x), 9)


def schedule_status(avg_delay: Column | str) -> Column:
    """Lateness class of an average delay in minutes."""
    d = measured(avg_delay)
    return (F.when(d > 15, "CRITICAL").when(d > 10, "PROBLEMATIC")
            .when(d > 5, "MODERATE").otherwise("OK"))


def occupancy_recommendation(avg_occupancy: Column | str) -> Column:
    """Capacity advice from an average occupancy percentage."""
    o = measured(avg_occupancy)
    return (F.when(o > 90, "URGENT").when(o > 75, "INCREASE_FREQUENCY")
            .when(o > 60, "MONITOR").otherwise("OK"))


def demand_status(trips: Column | str, boardings: Column | str, avg_load: Column | str) -> Column:
    """Stop demand class: few trips with many boardings call for a new route,
    a handful of busy trips for a higher frequency."""
    t, b, a = _c(trips), _c(boardings), measured(avg_load)
    return (F.when((t < 5) & (b > 100), "NEW_ROUTE_NEEDED")
            .when(t.between(5, 10) & (a > 40), "HIGHER_FREQUENCY_NEEDED")
            .otherwise("OK"))


def final_recommendation(avg_occupancy: Column | str, avg_delay: Column | str) -> Column:
    o, d = measured(avg_occupancy), measured(avg_delay)
    return (F.when((o > 90) & (d > 10), "FULL_REVISION")
            .when(o > 90, "INCREASE_FREQUENCY")
            .when(d > 10, "ADJUST_SCHEDULE")
            .otherwise("NO_URGENT_ACTION"))


def shift_status(baseline: Column | str, actual: Column | str) -> Column:
    """A drop of more than 20 passengers below the baseline suggests riders moved away."""
    return F.when((_c(baseline) - _c(actual)) > 20, "LIKELY_RIDE_SHIFT").otherwise("NORMAL")


def display_label(code: Column | str) -> Column:
    """Status code as shown on maps: underscores become spaces."""
    return F.regexp_replace(_c(code), "_", " ")


# Severity order of demand statuses, most severe first (used to break ties).
DEMAND_SEVERITY = ("NEW_ROUTE_NEEDED", "HIGHER_FREQUENCY_NEEDED", "OK")
