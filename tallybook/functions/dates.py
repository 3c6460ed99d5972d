"""UTC date and time arithmetic, computed on epoch values to be independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    format_string,
    from_utc_timestamp,
    last_day,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)
from pyspark.sql.types import TimestampType

from tallybook.functions.columns import ColumnOrName, column
from tallybook.functions.exact import integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spreadsheet serial dates count days from this epoch; the maximum serial is 9999-12-31.
SERIAL_DATE_EPOCH = "1899-12-30"
MAX_SERIAL_DATE = 2_958_465

PERIODS = ("day", "week", "iso_week", "month")


def _floor_micros(timestamp: ColumnOrName, step_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(step_micros))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    days = integer_divide(_floor_micros(timestamp, MICROS_PER_DAY), MICROS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def column_to_date(df: DataFrame, name: str) -> Column:
    """Convert a timestamp, timestamp_ntz, date or ISO date string column to a date."""
    return (
        utc_day(name)
        if isinstance(df.schema[name].dataType, TimestampType)
        else col(name).cast("date")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def utc_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_MINUTE))


def to_local_timestamp(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a timestamp to a timestamp_ntz in `time_zone`, accounting for daylight saving time."""
    local_micros = unix_micros(from_utc_timestamp(timestamp, time_zone))
    return timestamp_add(
        "MICROSECOND", local_micros, lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's UTC time of day with microsecond precision."""
    # date_format would use the session time zone and shift times that fall in its daylight saving gap.
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))
    seconds = integer_divide(micros, 1_000_000)
    fields = [
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        seconds % 60,
        micros % 1_000_000,
    ]
    return when(micros.isNotNull(), format_string("%02d:%02d:%02d.%06d", *fields))


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods between two timestamps, truncating toward zero."""
    return integer_divide(unix_micros(end) - unix_micros(start), MICROS_PER_DAY)


def period_start(day: ColumnOrName, period: str) -> Column:
    """Truncate `day` to the start of its period. A "week" starts on Sunday, an "iso_week" on Monday."""
    match period:
        case "day":
            return column(day)
        case "week":
            return date_sub(day, dayofweek(day) - 1)
        case "iso_week":
            return date_sub(day, weekday(day))
        case "month":
            return trunc(day, "month")
    raise ValueError(f"period must be one of {PERIODS}, not {period!r}")


def utc_period(timestamp: ColumnOrName, period: str) -> Column:
    """Return the first day of the UTC period containing a timestamp."""
    return period_start(utc_day(timestamp), period)


def periods_between(start: ColumnOrName, end: ColumnOrName, period: str) -> Column:
    """Count the period boundaries between two dates."""
    if period == "month":
        return (year(end) - year(start)) * 12 + month(end) - month(start)
    days = datediff(period_start(end, period), period_start(start, period))
    return days if period == "day" else integer_divide(days, 7).cast("int")


def months_and_days_between(
    start: ColumnOrName, end: ColumnOrName
) -> tuple[Column, Column]:
    """Return the interval between two dates as whole months and remaining days.

    The days in a partial final month are computed using the length of the month of `start`.
    """
    day_difference = dayofmonth(end) - dayofmonth(start)
    borrow = (day_difference < 0).cast("int")
    months = periods_between(start, end, "month") - borrow
    return months, day_difference + borrow * dayofmonth(last_day(start))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd string. Return null unless it is eight ASCII digits that form a valid date."""
    text = column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def serial_to_date(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a date, or null if outside the range that spreadsheets support."""
    serial = column(serial)
    return when(
        serial.between(0, MAX_SERIAL_DATE),
        date_add(lit(SERIAL_DATE_EPOCH).cast("date"), serial.cast("int")),
    )
