"""Time zone conversions and calendar fields for TIMESTAMP_NTZ columns.

Spark's formatting and truncation functions first convert these timestamps through the session time
zone, which shifts times that fall in its daylight saving gap. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    make_date,
    pmod,
    split,
    timestamp_micros,
    unix_micros,
    year,
)

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOURS = tuple(str(hour) for hour in range(24))

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_local(utc_ts: Column, timezone: str) -> Column:
    """Convert a UTC timestamp to local time. Avoids `convert_timezone`, which looks up the zone for every row."""
    return to_utc_ntz(
        from_utc_timestamp(timestamp_micros(epoch_micros(utc_ts)), timezone)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a Spark TIMESTAMP to TIMESTAMP_NTZ in UTC. A cast would use the session time zone instead."""
    return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)


def local_midnight(day: date, timezone: str) -> Column:
    """Return the UTC start of `day` in `timezone`. It is constant-folded, which allows predicate pushdown."""
    return convert_timezone(
        lit(timezone), lit("UTC"), lit(day.isoformat()).cast("timestamp_ntz")
    )


def month_name_from_number(month: Column) -> Column:
    """Return the English name for a month number from 1 to 12."""
    return get(_string_array(MONTHS), month - 1)


def month_name(local_ts: Column | str) -> Column:
    return month_name_from_number(F.month(local_ts))


def weekday_name_from_number(weekday: Column) -> Column:
    """Return the English name for a weekday number from 0 (Monday) to 6."""
    return get(_string_array(WEEKDAYS), weekday)


def weekday_name(local_ts: Column | str) -> Column:
    return weekday_name_from_number(F.weekday(local_ts))


def month_index(local_ts: Column | str) -> Column:
    """Return the months since January of year 0, so that subtracting two indices gives a number of months."""
    return year(local_ts) * 12 + F.month(local_ts) - 1


def month_start_from_index(index: Column) -> Column:
    """Return the first day of the month for a `month_index` value."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))


def epoch_micros(timestamp: Column) -> Column:
    """Return the exact number of microseconds since the Unix epoch."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity, using integer arithmetic to avoid floating-point error."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _string_array(names: tuple[str, ...]) -> Column:
    return split(lit(",".join(names)), ",")
