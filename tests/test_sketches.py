"""Test that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import coalesce, col, lit, when

from tallybook.jobs.active_users import upsert_daily_sketches, read_active_users
from tallybook.operators import sketches
from tallybook.plans.catalog import get_all_reports, read_sql_definition
from tallybook.sources.events import read_events
from tests.support import assert_rows_equal, rows, run_sql

REPORTS = get_all_reports()
FLAT_EVENTS_SQL = read_sql_definition("flat_events")


def assert_count_is_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_rank_is_close(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def assert_active_users_are_close(estimates_df, data_dir):
    users_by_period = {}
    for row in run_sql(
        data_dir,
        f"SELECT DISTINCT user_pseudo_id, event_day, event_week FROM ({FLAT_EVENTS_SQL})",
    ).to_pylist():
        user, day, week = row.values()
        if user is not None and day is not None:
            for period in [
                ("day", day),
                ("week", week),
                ("month", day.replace(day=1)),
                ("all", None),
            ]:
                users_by_period.setdefault(period, set()).add(user)
    estimates_by_period = {
        (grain, start): users for grain, start, users in rows(estimates_df)
    }
    assert estimates_by_period.keys() == users_by_period.keys()
    for period, users in users_by_period.items():
        assert_count_is_close(estimates_by_period[period], len(users))


def test_approx_active_users(spark, large_or_odd_dir):
    assert_active_users_are_close(
        REPORTS["approx_active_users"](spark, large_or_odd_dir), large_or_odd_dir
    )


def test_daily_sketch_upsert_handles_overlapping_batches(spark, odd_dir, tmp_path):
    events = read_events(spark, odd_dir)
    event_name = coalesce("event_name", lit(""))
    for batch in (
        events.filter(event_name <= "purchase"),
        events.filter(event_name >= "page_view"),
    ):
        upsert_daily_sketches(batch, str(tmp_path))
    assert_active_users_are_close(read_active_users(spark, str(tmp_path)), odd_dir)


def test_approx_ltv_percentiles(spark, large_or_odd_dir):
    values = sorted(
        run_sql(large_or_odd_dir, read_sql_definition("buyer_totals"))["ltv"]
        .drop_null()
        .to_pylist()
    )
    result = rows(REPORTS["approx_ltv_percentiles"](spark, large_or_odd_dir))
    assert [row[:2] for row in result] == [(pct, len(values)) for pct in range(1, 100)]
    assert [row[2] for row in result] == sorted(row[2] for row in result)
    for pct, _, value in result:
        assert_rank_is_close(value, values, pct / 100)


def test_percentiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    count = 3_000_000
    for pct, _, value in rows(
        sketches.percentiles(spark.range(count, numPartitions=300), "id")
    ):
        assert_rank_is_close(value, range(count), pct / 100)


def test_approx_retail_profile(spark, large_or_odd_dir):
    transactions = run_sql(large_or_odd_dir, "FROM store_transactions")
    profile = REPORTS["approx_retail_profile"](spark, large_or_odd_dir).collect()
    assert {row.column_name for row in profile} == set(transactions.column_names) - {
        "prod_name"
    }
    for row in profile:
        values = sorted(transactions[row.column_name].drop_null().to_pylist())
        assert (row.value_count, row.minimum, row.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_count_is_close(row.distinct_values, len(set(values)))
        for value, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank_is_close(value, values, quantile)


def test_heavy_hitters_are_exact_on_long_tailed_data(spark):
    row_id = col("id")
    key = (
        when(row_id < 1000, -1)
        .when(row_id < 1999, -2)
        .when(row_id < 35_000, -3)
        .when(row_id < 100_000, row_id)
    )
    result = sketches.heavy_hitters(
        spark.range(120_000).select(key.alias("k")), "k", share=0.01
    )
    assert_rows_equal(result, [(-1, 1000, 100_000), (-3, 33_001, 100_000)])
