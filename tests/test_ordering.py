"""Test range-partitioned operators against reference implementations, across range boundaries and with many ties."""

import statistics
from itertools import groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, ntile, row_number

from tallybook.functions.columns import ascending, descending
from tallybook.operators import quantiles
from tallybook.operators.nesting import concat_in_order, nest, nest_in_pages
from tallybook.operators.ordering import (
    RANGE,
    with_running_aggregates,
    sort_into_ranges,
    with_position,
    with_tile,
)
from tallybook.operators.series import backfill
from tests.support import assert_rows_equal

few_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
groups = st.sampled_from(["hot", "hot", "hot", "", "b", None])
values = st.none() | st.integers(-3, 3)
grouped_values_strategy = st.lists(st.tuples(groups, values), min_size=30, max_size=120)


def make_numbered_df(spark, pairs):
    """Return numbered (n, g, v) records and a DataFrame of the same rows, deliberately not sorted by n."""
    records = [(n, group, value) for n, (group, value) in enumerate(pairs)]
    return records, spark.createDataFrame(
        records[1::2] + records[::2], "n long, g string, v long"
    )


def group_records(records):
    return [
        list(rows)
        for _, rows in groupby(
            sorted(records, key=lambda r: repr(r[1])), key=lambda r: r[1]
        )
    ]


@few_examples
@given(grouped_values_strategy)
@example([])
def test_running_aggregates_include_all_preceding_rows_in_group(as_if_large, pairs):
    records, df = make_numbered_df(as_if_large, pairs)
    expected = []
    for rows in group_records(records):
        for index, (n, _, _) in enumerate(rows):
            prior_values = [value for _, _, value in rows[:index] if value is not None]
            expected.append(
                (
                    n,
                    sum(prior_values),
                    sum(value or 0 for _, _, value in rows),
                    prior_values[-1] if prior_values else None,
                )
            )
    result_df = with_running_aggregates(
        df, ascending("n"), ["g"], sums=["v"], carries={"previous": "v"}
    )
    assert_rows_equal(
        result_df.select("n", "v_before", "v_total", "previous"), expected
    )


@few_examples
@given(grouped_values_strategy)
@example([("a", None)] * 90 + [("a", 7)] + [("a", None)] * 30)
@example([("a", value) for value in (None, 2, None, None, 5, None)])
def test_backfill_uses_next_non_null_value_across_long_gaps(as_if_large, pairs):
    records, df = make_numbered_df(as_if_large, pairs)
    expected = [
        (n + 1, next((v for _, _, v in records[n:] if v is not None), None))
        for n, _, _ in records
    ]
    assert_rows_equal(
        backfill(df, "v", ["n"], "filled").select("row_no", "filled"), expected
    )


def test_backfill_stays_within_group(as_if_large):
    _, df = make_numbered_df(
        as_if_large, [("a", None), (None, None), ("b", 1), (None, 2), ("b", None)]
    )
    filled_df = backfill(df, "v", ["n"], "filled", by=["g"]).select(
        "n", "row_no", "filled"
    )
    assert_rows_equal(
        filled_df, [(0, 1, None), (1, 1, 2), (2, 1, 1), (3, 2, 2), (4, 2, None)]
    )


@few_examples
@given(grouped_values_strategy)
def test_positions_equal_row_number(as_if_large, pairs):
    df = make_numbered_df(as_if_large, pairs)[1].drop("n")
    sort_cols = descending("v") + ascending("g")
    assert_rows_equal(
        with_position(df, sort_cols, "p"),
        df.withColumn("p", row_number().over(Window.orderBy(*sort_cols))),
    )


@pytest.mark.parametrize("count, tiles", [(3, 10), (10, 10), (57, 10), (1937, 100)])
def test_tiles_equal_ntile(as_if_large, count, tiles):
    df = as_if_large.range(count)
    assert_rows_equal(
        with_tile(df, ascending("id"), tiles),
        df.withColumn("tile", ntile(tiles).over(Window.orderBy("id"))),
    )


def test_duplicate_rows_are_spread_across_range_partitions(as_if_large):
    skewed_df = as_if_large.range(8000, numPartitions=16).select(
        lit("hot").alias("g"), least("id", lit(1)).alias("v")
    )
    result_df = with_running_aggregates(skewed_df, ascending("v"), ["g"], sums=["v"])
    assert result_df.groupBy(RANGE).count().agg(F.max("count")).first()[0] <= 2000
    assert result_df.select("v_before").distinct().count() == 7999


@few_examples
@given(
    st.lists(
        st.tuples(groups, values, st.none() | st.integers(-1, 6)),
        min_size=30,
        max_size=120,
    )
)
def test_weighted_median_matches_median_of_expanded_rows(as_if_large, records):
    expanded = {}
    for group, value, weight in records:
        if value is not None and weight and weight > 0:
            expanded.setdefault(group, []).extend([float(value)] * weight)
    df = as_if_large.createDataFrame(records, "g string, v long, w int")
    expected = [
        (group, len(samples), statistics.median(samples))
        for group, samples in expanded.items()
    ]
    assert_rows_equal(quantiles.weighted_median(df, "v", "w", ["g"]), expected)


def test_weighted_median_handles_large_weights_without_expanding_rows(spark):
    df = spark.createDataFrame([(1.0, 10**15), (2.0, 10**15)], "v double, w long")
    assert_rows_equal(quantiles.weighted_median(df, "v", "w"), [(2 * 10**15, 1.5)])


@few_examples
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=80))
@example([1, 2, 3, 4])
def test_quantile_interpolation_matches_numpy(as_if_large, numbers):
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    df = as_if_large.createDataFrame(
        [(float(number),) for number in numbers], "v double"
    )
    cumulative_df = quantiles.with_cumulative_weights(
        quantiles.build_frequency_table(df, "v"), "v"
    )
    result_df = cumulative_df.agg(
        array(*(quantiles.quantile("v", probability) for probability in probabilities))
    )
    assert_rows_equal(result_df, [(np.quantile(numbers, probabilities).tolist(),)])


@few_examples
@given(grouped_values_strategy)
def test_concat_preserves_order_across_range_partitions(as_if_large, pairs):
    records, df = make_numbered_df(as_if_large, pairs)
    result_df = concat_in_order(
        sort_into_ranges(df, ["g", "n"]), ["g"], col("v").cast("string"), ">"
    ).drop("texts")
    expected = [
        (rows[0][1], ">".join(str(v) for _, _, v in rows if v is not None) or None)
        for rows in group_records(records)
    ]
    assert_rows_equal(result_df, expected)


def test_concatenated_pages_match_unpaginated_array(as_if_large):
    _, df = make_numbered_df(
        as_if_large,
        [("hot" if n % 4 else None, None if n % 7 == 0 else n % 5) for n in range(60)],
    )
    bucket = floor(col("v") / 2)
    unpaginated = {
        row.g: [entry.v for entry in row.entries]
        for row in nest(df, ["g"], ["v"], "entries", bucket).collect()
    }
    paginated = {}
    for row in (
        nest_in_pages(df, ["g"], ["v"], "entries", bucket, page_size=8)
        .orderBy("page")
        .collect()
    ):
        assert len(row.entries) <= 8
        paginated.setdefault(row.g, []).extend(entry.v for entry in row.entries)
    assert paginated == unpaginated
    assert unpaginated["hot"][0] == 0 and unpaginated["hot"][-1] is None
