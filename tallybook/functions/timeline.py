"""Convert dates, timestamps and integers to integer ticks, so that time-based operators support all three."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date, unix_micros
from pyspark.sql.types import DateType, IntegralType, TimestampType

Duration = timedelta | int

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Timeline:
    """A time axis whose unit, `tick`, is a day for dates, a microsecond for timestamps and 1 for integers."""

    tick: Duration

    @classmethod
    def of(cls, *columns: tuple[DataFrame, str]) -> "Timeline":
        """Infer the timeline from (DataFrame, column name) pairs. Types can't be mixed, as no time zone is assumed."""
        dtypes = [df.schema[col_name].dataType for df, col_name in columns]
        for expected_type, tick in (
            (DateType, DAY),
            (TimestampType, MICROSECOND),
            (IntegralType, 1),
        ):
            if all(isinstance(dtype, expected_type) for dtype in dtypes):
                return cls(tick)
        type_names = ", ".join(dtype.simpleString() for dtype in dtypes)
        raise TypeError(
            f"times must be all dates, all timestamps or all whole numbers, not {type_names}"
        )

    def ticks(self, col_name: str) -> Column:
        """Convert a column to ticks, as a bigint."""
        convert = {DAY: unix_date, MICROSECOND: unix_micros, 1: col}[self.tick]
        return convert(col_name).cast("bigint")

    def length(self, duration: Duration) -> int:
        """Return the number of whole ticks in a duration."""
        if (ticks := duration // self.tick) < 0:
            raise ValueError(f"a duration can't be negative: {duration}")
        return ticks
