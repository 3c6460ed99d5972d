"""Compare rows with the overall or per-group average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    when,
)

from tallybook.functions.columns import descending, all_not_null
from tallybook.functions.exact import cents, cents_to_amount, integer_divide
from tallybook.operators.joins import lookup_join, with_totals
from tallybook.operators.ordering import top_rows_per_group
from tallybook.storage import materialize


def with_speed_comparisons(
    runs: DataFrame, seconds_col: str, distance: float
) -> DataFrame:
    """Add each run's speed and compare it with two definitions of average speed.

    pooled_speed is the distance divided by the mean duration. mean_speed is the mean of the speeds, and is never
    lower. Runs without a positive, finite duration are excluded from both the output and the averages.
    """
    duration = col(seconds_col)
    speed = col("speed")
    valid_runs = runs.filter((duration > 0) & (duration < float("inf"))).withColumn(
        "speed", distance / duration
    )
    averages = valid_runs.agg(
        (distance / avg(duration)).alias("pooled_speed"), avg(speed).alias("mean_speed")
    )
    return with_totals(valid_runs, averages).withColumns(
        {
            "reaches_pooled": speed >= col("pooled_speed"),
            "speed_if_above": when(speed > col("pooled_speed"), speed),
            "beats_mean": speed > col("mean_speed"),
        }
    )


def top_above_mean(
    df: DataFrame, group_col: str, amount_col: str, k: int = 3
) -> DataFrame:
    """Return the top `k` amounts for each group that has more than `k` rows at or above its mean.

    Amounts are compared in integer cents, so a row exactly at the mean always qualifies.
    """
    rows = df.filter(all_not_null(group_col, amount_col)).select(
        group_col, cents(amount_col).alias("cents")
    )
    totals = rows.groupBy(group_col).agg(
        F.sum("cents").alias("cents"), count("*").alias("rows")
    )
    # Round the mean up to whole cents. Materialize the thresholds so their actual size determines the join strategy.
    round_up = pmod(-col("cents"), "rows")
    thresholds = totals.select(
        group_col, integer_divide(col("cents") + round_up, col("rows")).alias("least")
    )
    counts = (
        lookup_join(rows, materialize(thresholds, "group-means"), group_col)
        .filter(col("cents") >= col("least"))
        .groupBy(group_col, "cents")
        .agg(count("*").alias("copies"))
    )
    eligible = (
        counts.groupBy(group_col)
        .agg(F.sum("copies").alias("qualifying_rows"))
        .filter(col("qualifying_rows") > k)
    )
    # Tied amounts get separate ranks, so each amount needs up to k copies.
    repeated_cents = explode(
        array_repeat("cents", least("copies", lit(k)).cast("int"))
    ).alias("cents")
    top_k = top_rows_per_group(
        counts.select(group_col, repeated_cents), [group_col], descending("cents"), k
    )
    return top_k.join(eligible, group_col).select(
        group_col, "place", cents_to_amount("cents").alias("amount"), "qualifying_rows"
    )
