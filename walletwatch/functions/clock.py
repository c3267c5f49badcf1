"""Date and time arithmetic on timezone-naive (`timestamp_ntz`) columns.

`date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone and shift timestamps
that fall into a daylight-saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofweek, hour, lit, month, timestamp_add, trunc

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

# Peak hours for wallet fraud: midday and evening.
PEAK_HOURS = (12, 13, 18, 19, 20, 21, 22, 23)
# Peak hours for ledger fraud: overnight.
NIGHT_HOURS = (0, 1, 2, 3, 4, 22, 23)
# Sunday and Saturday, as numbered by `extract_time_parts`.
WEEKEND_DAYS = (0, 6)


def moment(timestamp_str: str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(timestamp_str).cast("timestamp_ntz")


def extract_time_parts(col_name: str) -> dict[str, Column]:
    """Extract hour (0 to 23), day_of_week (Sunday is 0) and month (1 to 12) from a timestamp column."""
    return {
        "hour": hour(col_name),
        "day_of_week": dayofweek(col_name) - 1,
        "month": month(col_name),
    }


def period_start(col_name: str, grain: str) -> Column:
    """Truncate a timestamp or date column to the start date of its 'day', 'month', 'quarter' or 'year'."""
    date_col = col(col_name).cast("date")
    return date_col if grain == "day" else trunc(date_col, grain)


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return timestamp_add(
        "HOUR", hour(col_name), period_start(col_name, "day").cast("timestamp_ntz")
    )


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `timestamp`."""
    return timestamp + lit(seconds).cast("interval second")


def to_epoch_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch. SECOND, HOUR and DAY use the same unit."""
    elapsed = col(col_name) - moment("1970-01-01")
    # Casting an interval to an integer truncates it to whole seconds.
    seconds = elapsed.cast("bigint")
    return seconds * SECOND + (
        (elapsed - seconds.cast("interval second")) * SECOND
    ).cast("bigint")
