"""UTC date and time helpers that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def start_of_day(day: datetime.date | str) -> Column:
    """Return the midnight UTC timestamp for a date or a ``YYYY-MM-DD`` string."""
    return lit(f"{day}T00:00:00Z").cast("timestamp")


def period_index(epoch_micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``epoch_micros``, counted from the Unix epoch."""
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        period_index(unix_micros(instant), DAY_MICROS).cast("int")
    )


def month_start(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(date(instant), "month")


def week_start(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's week in UTC."""
    return trunc(date(instant), "week")


def hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(unix_micros(instant), HOUR_MICROS), lit(24)).cast("int")
