"""As-of join: match each row to the nearest row in time from another table, without generating candidate pairs.

Both tables are unioned and sorted by join key and time, and the right rows are forward-filled along that order.
The data is range-partitioned evenly, so a hot key is spread across tasks in proportion to its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallybook.functions.columns import all_not_null
from tallybook.functions.timeline import Duration, Timeline
from tallybook.operators.joins import Key, key_columns
from tallybook.operators.ordering import with_running_aggregates

BACKWARD, FORWARD, NEAREST = DIRECTIONS = ("backward", "forward", "nearest")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Key,
    left_time: str,
    right_time: str,
    direction: str = BACKWARD,
    tolerance: Duration | None = None,
    same_time: bool = True,
) -> DataFrame:
    """Return each left row once, joined to the nearest right row in `direction` with the same key, or to nulls.

    Time columns may be dates, timestamps or integers. Matches must be within `tolerance`, and exact time matches are
    allowed only if `same_time` is true. Right rows with the same time are ordered by their other columns, nulls last,
    and the first is used. If two rows are equally near, the earlier is used. Null keys and times never match, and
    one right row may match many left rows. The join key may be empty, and non-key columns must have distinct names.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    join_keys = key_columns(key)
    timeline = Timeline.of((left, left_time), (right, right_time))
    right_columns = [name for name in right.columns if name not in join_keys]
    if duplicate_columns := sorted(set(right_columns) & set(left.columns)):
        raise ValueError(f"both sides have {', '.join(duplicate_columns)}")

    valid_right = right.filter(all_not_null(*join_keys, right_time)).withColumn(
        "_tick", timeline.ticks(right_time)
    )
    candidates = valid_right.select(
        *join_keys, "_tick", struct("_tick", *right_columns).alias("_offer")
    )
    left_rows = left.withColumn("_tick", timeline.ticks(left_time))
    scan_directions = (BACKWARD, FORWARD) if direction == NEAREST else (direction,)
    for scan_direction in scan_directions:
        combined = left_rows.unionByName(candidates, allowMissingColumns=True)
        filled = with_running_aggregates(
            combined,
            _asof_sort_order(scan_direction, right_columns, same_time),
            join_keys,
            carries={f"_{scan_direction}": "_offer"},
        )
        left_rows = filled.filter(~all_not_null("_offer")).select(
            *left_rows.columns, f"_{scan_direction}"
        )

    def distance(match: Column) -> Column:
        return F.abs(match["_tick"] - col("_tick"))

    match = col(f"_{scan_directions[0]}")
    if direction == NEAREST:
        forward_match = col(f"_{FORWARD}")
        match = when(
            match.isNull() | (distance(forward_match) < distance(match)), forward_match
        ).otherwise(match)
    if tolerance is not None:
        match = when(distance(match) <= timeline.length(tolerance), match)
    return left_rows.select(
        *left.columns, *(match[name].alias(name) for name in right_columns)
    )


def _asof_sort_order(
    direction: str, right_columns: Sequence[str], same_time: bool
) -> list[Column]:
    """Return the sort order in which each left row's match is the last preceding right row. Null times sort first."""
    tick = col("_tick")
    is_right_row = all_not_null("_offer")
    return [
        tick.asc_nulls_first() if direction == BACKWARD else tick.desc_nulls_first(),
        is_right_row.desc() if same_time else is_right_row.asc(),
        *(col("_offer")[name].desc_nulls_first() for name in right_columns),
    ]
