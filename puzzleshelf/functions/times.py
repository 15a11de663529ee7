"""Duration and UTC period helpers that use arithmetic to avoid the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    unix_micros,
)

from puzzleshelf.functions import ColumnLike, as_column

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function(
        "div", as_column(dividend) - pmod(dividend, divisor), lit(divisor)
    )


def ceil_minutes(seconds: ColumnLike) -> Column:
    """Convert seconds to whole minutes, rounding up."""
    seconds = as_column(seconds)
    return call_function("div", seconds, lit(MINUTE)) + (seconds % MINUTE > 0).cast(
        "bigint"
    )


def clock(seconds: ColumnLike) -> Column:
    """Format seconds as an ``HH:MM:SS`` time of day, wrapping at 24 hours."""
    hh, mm, ss = (
        lpad(floor_div(pmod(seconds, period), unit).cast("string"), 2, "0")
        for period, unit in ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, 1))
    )
    return concat(hh, lit(":"), mm, lit(":"), ss)


def period_index(timestamp: ColumnLike, seconds: int) -> Column:
    """Count the whole periods of length ``seconds`` between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def utc_hour(timestamp: ColumnLike) -> Column:
    return timestamp_seconds(period_index(timestamp, HOUR) * HOUR)


def utc_day(timestamp: ColumnLike) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY))
