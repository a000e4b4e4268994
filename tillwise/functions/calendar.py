"""Calendar functions for timezone-naive timestamps. None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names in the order of Spark's ``weekday``: Monday is 0.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(weekday: Column | str) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), weekday)


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def hour_label(hour: Column | str) -> Column:
    return F.format_string("%02d", hour)


def whole_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps. ``datediff`` would count date boundaries instead."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def time_parts(timestamp: Column | str, *parts: str) -> dict[str, Column]:
    """Extract the requested parts: any of ``year``, ``month``, ``day_name``, ``hour`` and ``iso_week``."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day_name": lambda value: weekday_name(F.weekday(value)),
        "hour": F.hour,
        "iso_week": F.weekofyear,
    }
    return {part: extractors[part](timestamp) for part in parts}
