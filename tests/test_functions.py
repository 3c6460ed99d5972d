"""Test column expressions on hand-picked cases and against Python reference implementations."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import array, col, least, lit, when

from tallybook.functions import columns, dates, exact, params, text
from tests.odd_tables import param
from tests.support import settings


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on each input row. By convention, columns are named a and b."""

    def evaluate_expression(expression, schema, inputs):
        records = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return (
            spark.createDataFrame(records, schema)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def test_cents_rounds_decimal_value_half_away_from_zero(evaluate):
    rng = random.Random(3)
    amounts = [1.005, -1.005, 2.675, 0.004, -0.0, 1e13, 90071992547409.91, 5e-324]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), rng.randint(0, 4))
        for _ in range(3000)
    ]
    expected = [
        int((Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate(exact.cents("a"), "a double", [*amounts, None]) == [*expected, None]


def test_cents_raises_on_overflow_instead_of_returning_null(evaluate):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        evaluate(exact.cents("a"), "a double", [1e300])


def test_ratios_round_exactly(evaluate):
    pairs = [
        (n, d)
        for n in (*range(-30, 31), 201, 10**15 + 5)
        for d in (-8, -3, 1, 3, 8, 200, 1000)
    ]
    expected = [
        int((Decimal(n) * 100 / d).quantize(1, ROUND_HALF_UP)) for n, d in pairs
    ]
    assert (
        evaluate(exact.scaled_ratio("a", "b", 2), "a long, b long", pairs) == expected
    )
    assert evaluate(
        exact.percent("a", "b"), "a long, b long", [(1, 0), (None, 2), (1, 800)]
    ) == [None, None, 0.13]


def test_midpoint_is_exact_for_decimals_and_handles_extreme_values(evaluate):
    pairs = [(-1.1, 4.1), (3.84, 3.85), (1e308, 1e308), (1e-30, 1e-30)]
    assert evaluate(
        exact.decimal_midpoint(col("a"), col("b")), "a double, b double", pairs
    ) == [1.5, 3.845, 1e308, 1e-30]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_datetime_functions_ignore_session_time_zone(spark, evaluate, zone):
    timestamps = [
        utc_datetime(1969, 12, 31, 23, 59, 59, 999999),
        utc_datetime(2020, 11, 1, 6, 30),
        utc_datetime(2020, 11, 1, 7, 30),
    ]
    los_angeles_dst_gap = utc_datetime(2021, 3, 14, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(dates.utc_day("a"), "a timestamp", timestamps) == [
            ts.date() for ts in timestamps
        ]
        hours = evaluate(dates.utc_hour("a"), "a timestamp", timestamps[:2])
        assert hours == [utc_datetime(1969, 12, 31, 23), utc_datetime(2020, 11, 1, 6)]
        dst_overlap_times = evaluate(
            dates.to_local_timestamp("a", "America/Chicago"),
            "a timestamp",
            timestamps[1:],
        )
        assert dst_overlap_times == [datetime(2020, 11, 1, 1, 30)] * 2
        assert evaluate(
            dates.utc_time_of_day("a"), "a timestamp", [los_angeles_dst_gap]
        ) == ["02:30:00.000000"]


@pytest.mark.parametrize(
    "period, apart", [("day", 1), ("week", 1), ("iso_week", 0), ("month", 0)]
)
def test_periods_between_saturday_and_sunday(evaluate, period, apart):
    date_pairs = [(date(2024, 1, 6), date(2024, 1, 7))]
    assert evaluate(
        dates.periods_between("a", "b", period), "a date, b date", date_pairs
    ) == [apart]


def test_period_start_rejects_unknown_period():
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("a", "fortnight")


def test_whole_days_truncate_toward_zero(evaluate):
    start = utc_datetime(2021, 1, 1, 23)
    after_2h = utc_datetime(2021, 1, 2, 1)
    after_24h = utc_datetime(2021, 1, 2, 23)
    intervals = [
        (start, after_2h),
        (after_2h, start),
        (start, after_24h),
        (after_24h, start),
    ]
    assert evaluate(
        dates.whole_days_between("a", "b"), "a timestamp, b timestamp", intervals
    ) == [0, 0, 1, -1]


def test_partial_month_uses_start_month_length(evaluate):
    intervals = [
        (date(2022, 2, 20), date(2022, 5, 3)),
        (date(2022, 1, 31), date(2022, 3, 1)),
        (date(2020, 2, 29),) * 2,
    ]
    durations = evaluate(
        array(*dates.months_and_days_between("a", "b")), "a date, b date", intervals
    )
    assert durations == [[2, 11], [1, 1], [0, 0]]


def test_parse_compact_date_accepts_only_valid_yyyymmdd(evaluate):
    strings = [
        "20200229",
        "20210229",
        "2021011",
        "202101011",
        "2021-1-1",
        "20210101\n",
        "+2021011",
        "00000101",
        "",
        None,
    ]
    assert (
        evaluate(dates.parse_compact_date("a"), "a string", strings)
        == [date(2020, 2, 29)] + [None] * 9
    )


def test_serial_to_date_covers_excel_date_range(evaluate):
    actual = evaluate(
        dates.serial_to_date("a"), "a int", [0, 44378, 2958465, 2958466, -1]
    )
    assert actual == [
        date(1899, 12, 30),
        date(2021, 7, 1),
        date(9999, 12, 31),
        None,
        None,
    ]


def test_percent_decode_matches_urllib_unquote(evaluate):
    # The synthetic inputs deliberately include malformed escape sequences.
    tokens = ["a", "é", "+", " ", "%", "%2", "%zz", "%25", "%41", "%2B"]
    tokens += ["%d0%AF", "%D0", "%FF", "%F0%9F%8E", "%-1", "$1"]
    rng = random.Random(5)
    strings = ["", "a+b%20%2541%zz"] + [
        "".join(rng.choices(tokens, k=5)) for _ in range(2000)
    ]
    assert evaluate(text.percent_decode("a"), "a string", [*strings, None]) == [
        *map(unquote, strings),
        None,
    ]


def test_extracts_page_name_and_path_from_url(evaluate):
    base_url = "https://shop.example"
    urls = [
        base_url,
        f"{base_url}/a/b/",
        "http://shop.example/a?x=/y",
        f"{base_url}/a\n",
        "a/b",
    ]
    assert evaluate(text.extract_page_name("a"), "a string", urls) == [
        None,
        "b",
        "y",
        None,
        "b",
    ]
    assert evaluate(text.extract_page_path("a"), "a string", urls) == [
        "/",
        "/a/b/",
        "/a",
        "/a\n",
        None,
    ]


@pytest.mark.parametrize("separator", [";", "|", ".", "\\", "*+"])
def test_separators_are_literal(evaluate, separator):
    delimited = separator.join(["a", "", "b", ""])
    assert evaluate(text.pieces("a", separator), "a string", [delimited, "", None]) == [
        ["a", "", "b", ""],
        None,
        None,
    ]


def test_param_lookup_uses_first_matching_key(table):
    param_lists = [
        [
            None,
            param(None, int_value=1),
            param("k", int_value=2),
            param("k", int_value=3),
        ],
        [{"key": "k"}, param("k", int_value=3)],
        [param("k", "4")],
        [param("K", int_value=5)],
        [],
        None,
    ]
    events_df = table(
        "web_events", [{"event_params": entries} for entries in param_lists]
    )
    actual = [
        tuple(row)
        for row in events_df.select(
            params.has_param("k"), params.int_param("k")
        ).collect()
    ]
    assert actual == [
        (True, 2),
        (True, None),
        (True, None),
        (False, None),
        (False, None),
        (False, None),
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 2), (2, 4), (3, None)], 1.0),
        ([(1, 7), (2, 7)], None),
        ([(1, 2)], None),
        ([(None, 2)], None),
    ],
)
def test_correlation_is_null_when_undefined(evaluate, pairs, expected):
    assert evaluate(columns.correlation("a", "b"), "a long, b long", pairs) == [
        expected
    ]


@pytest.mark.parametrize("rows", [392, 400, 800, 1500])
def test_correlation_with_constant_column_is_null_regardless_of_partial_aggregation(
    as_if_large, rows
):
    row_id = col("id")
    input_cols = (
        (row_id * 0 + 1000).alias("constant"),
        when(row_id > 0, row_id % 3).alias("varying"),
        least(row_id, lit(1)).alias("flag"),
    )
    df = as_if_large.range(rows).select(row_id, *input_cols).repartition(8, row_id)
    pairs = [("constant", "varying"), ("varying", "constant"), ("flag", "varying")]
    assert df.agg(*(columns.correlation(*pair) for pair in pairs)).first() == (
        None,
        None,
        None,
    )


def test_arg_max_breaks_ties_by_smallest_key(evaluate):
    arg_max_expr = columns.arg_max("a", "b")
    assert evaluate(
        arg_max_expr,
        "a string, b double",
        [(None, 2.0), ("z", 2.0), ("y", 2.0), ("a", None)],
    ) == ["y"]
    assert evaluate(arg_max_expr, "a string, b double", [(None, 3.0), ("y", 2.0)]) == [
        None
    ]
