"""Compare interval and as-of joins with nested-loop references on data with nulls, ties and duplicates."""

import random
import re
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit

from tallybook.analytics.payer_activity import (
    activity_around_payments,
    last_event_before_payments,
)
from tallybook.operators.asof import DIRECTIONS, asof_join
from tallybook.operators.intervals import Span, overlap_join, with_overlap_totals
from tests.support import assert_rows_equal, get_max_partition_share, get_physical_plan

SKEWED_JOIN_KEYS = ["hot", "hot", "hot", "a", "b", "", None]
LEFT = "k string, a bigint, b bigint"
RIGHT = "k string, c bigint, d bigint"


def spans(seed):
    rng = random.Random(seed)
    starts = [rng.randrange(-300, 300) for _ in range(150)]
    records = [
        (
            rng.choice(SKEWED_JOIN_KEYS),
            start,
            start + rng.choice([-1, 0, 0, 1, 3, 4, 15, 16, 700]),
        )
        for start in starts
    ]
    return [
        *records,
        *records[:9],
        ("hot", None, 5),
        ("hot", 5, None),
        ("a", -(2**63), 2**63 - 1),
        ("hot", 0, 2**62),
    ]


def overlap(left_row, right_row):
    return None not in (*left_row[1:], *right_row[1:]) and max(
        left_row[1], right_row[1]
    ) <= min(left_row[2], right_row[2])


def utc_datetime(*fields):
    return datetime(2022, *fields, tzinfo=timezone.utc)


class TestOverlapJoin:
    @pytest.fixture
    def sides(self, as_if_large):
        return as_if_large.createDataFrame(spans(1), LEFT), as_if_large.createDataFrame(
            spans(2), RIGHT
        )

    def test_returns_each_overlapping_pair_once_using_equi_join(self, sides):
        joined = overlap_join(*sides, "k", Span("a", "b"), Span("c", "d"))
        pairs = [
            (left_row, right_row)
            for left_row in spans(1)
            for right_row in spans(2)
            if None is not left_row[0] == right_row[0]
        ]
        assert_rows_equal(
            joined,
            [
                left_row + right_row[1:]
                for left_row, right_row in pairs
                if overlap(left_row, right_row)
            ],
        )
        assert not re.search(
            "NestedLoop|Cartesian|Broadcast", get_physical_plan(joined)
        )

    @pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
    def test_left_join_types_match_spark_range_join(self, sides, how):
        left, right = sides
        expected = left.join(
            right,
            (left.k == right.k) & expr("a <= d AND c <= b AND a <= b AND c <= d"),
            how,
        )
        assert_rows_equal(
            overlap_join(left, right, "k", Span("a", "b"), Span("c", "d"), how),
            expected.drop(right.k),
        )

    def test_full_join_keeps_unmatched_rows_from_both_sides(self, sides):
        left, right = sides
        expected = left.join(
            right,
            (left.k == right.k) & expr("a <= d AND c <= b AND a <= b AND c <= d"),
            "full",
        )
        joined = overlap_join(left, right, "k", Span("a", "b"), Span("c", "d"), "full")
        assert_rows_equal(joined, expected.select(coalesce(left.k, right.k), *"abcd"))

    def test_matches_points_to_intervals_without_join_key(self, sides):
        joined = overlap_join(
            sides[0].select("a"), sides[1], [], Span.point("a"), Span("c", "d")
        )
        assert_rows_equal(
            joined,
            [
                (a, *right_row)
                for _, a, _ in spans(1)
                for right_row in spans(2)
                if overlap((None, a, a), right_row)
            ],
        )

    def test_totals_keep_every_left_row(self, sides):
        def count_overlaps(left_row):
            return (
                sum(
                    None is not left_row[0] == right_row[0]
                    and overlap(left_row, right_row)
                    for right_row in spans(2)
                )
                or None
            )

        left, right = sides
        join_args = "k", Span("a", "b"), Span("c", "d"), [count("*").alias("partners")]
        assert_rows_equal(
            with_overlap_totals(left, right, *join_args),
            [(*row, count_overlaps(row)) for row in spans(1)],
        )
        assert_rows_equal(
            with_overlap_totals(left, right.limit(0), *join_args),
            [(*row, None) for row in spans(1)],
        )

    def test_partitions_hot_key_by_time(self, as_if_large):
        points = as_if_large.range(20_000).select(
            lit("guest").alias("k"), col("id").alias("c")
        )
        intervals = points.select("k", col("c").alias("a"), (col("c") + 6).alias("b"))
        assert (
            get_max_partition_share(
                overlap_join(intervals, points, "k", Span("a", "b"), Span.point("c"))
            )
            < 0.2
        )

    def test_very_long_interval_does_not_cause_partition_skew(self, as_if_large):
        points = as_if_large.range(8_000).select(
            lit("guest").alias("k"), col("id").alias("c")
        )
        long_interval = as_if_large.range(1).selectExpr(
            "'guest' AS k", "id AS a", f"id + {2**62} AS b"
        )
        joined = overlap_join(
            long_interval,
            points,
            "k",
            Span("a", "b"),
            Span.point("c"),
            rows_per_task=100,
        )
        assert_rows_equal(
            joined, [("guest", 0, 2**62, point) for point in range(8_000)]
        )
        assert get_max_partition_share(joined) < 0.3

    def test_rejects_mixed_date_and_timestamp_bounds(self, spark):
        dates = spark.sql("SELECT current_date() AS a")
        timestamps = spark.sql("SELECT now() AS c")
        with pytest.raises(TypeError, match="all dates"):
            overlap_join(dates, timestamps, [], Span.point("a"), Span.point("c"))


class TestAsofJoin:
    @pytest.mark.parametrize("direction", DIRECTIONS)
    @pytest.mark.parametrize("tolerance, same_time", [(None, True), (2, False)])
    def test_matches_brute_force_search(self, spark, direction, tolerance, same_time):
        choice = random.Random(3).choice
        records = [
            (
                choice(SKEWED_JOIN_KEYS),
                choice([None, *range(-20, 20)]),
                choice([None, 1, 2]),
            )
            for _ in range(420)
        ]
        left_rows = records[:300]
        right_rows = records[300:]
        allowed_distances = range(0 if same_time else 1, (tolerance or 99) + 1)

        def find_match(key, time):
            candidates = [
                (c - time, c, d)
                for k, c, d in right_rows
                if None not in (key, time, c) and k == key
            ]
            sign = {"backward": -1, "forward": 1, "nearest": 0}[direction]
            eligible = [
                row
                for row in candidates
                if row[0] * sign >= 0 and abs(row[0]) in allowed_distances
            ]
            return min(
                eligible,
                key=lambda row: (abs(row[0]), row[1], row[2] or 9),
                default=[None] * 3,
            )[1:]

        sides = spark.createDataFrame(left_rows, LEFT), spark.createDataFrame(
            right_rows, RIGHT
        )
        joined = asof_join(*sides, "k", "a", "c", direction, tolerance, same_time)
        assert_rows_equal(joined, [(*row, *find_match(*row[:2])) for row in left_rows])

    def test_splits_hot_key_and_propagates_match_across_partitions(self, spark):
        left = spark.range(1, 40_000).select(
            lit("guest").alias("k"), greatest("id", lit(20_000)).alias("a")
        )
        joined = asof_join(
            left, spark.createDataFrame([("guest", 0, 7)], RIGHT), "k", "a", "c"
        )
        assert_rows_equal(joined.groupBy("c", "d").count(), [(0, 7, 39_999)])
        assert get_max_partition_share(joined) < 0.3

    def test_rejects_ambiguous_columns_and_invalid_direction(self, spark):
        ids = spark.range(1)
        with pytest.raises(ValueError, match="both sides have id"):
            asof_join(ids, ids, [], "id", "id")
        with pytest.raises(ValueError, match="direction"):
            asof_join(ids, ids.toDF("other"), [], "id", "other", "sideways")


class TestAroundPayments:
    @pytest.fixture
    def payments(self, spark):
        records = [("a", date(2022, 3, 10))] * 2 + [
            ("a", date(2022, 4, 17)),
            ("a", date(2022, 4, 18)),
            (None, None),
        ]
        return spark.createDataFrame(records, "user_id string, payment_date date")

    @pytest.fixture
    def activity(self, table):
        timestamps = [
            utc_datetime(3, 2, 23, 59),
            utc_datetime(3, 3),
            utc_datetime(3, 10),
            utc_datetime(3, 11),
            utc_datetime(3, 11, 9),
            utc_datetime(3, 17, 23, 59),
            utc_datetime(3, 18),
        ]
        events = [
            *(("post", ts) for ts in timestamps),
            ("login", utc_datetime(3, 18)),
            (None, utc_datetime(3, 18)),
        ]
        return table(
            "product_events",
            [
                {"user_id": "a", "event": name, "event_timestamp": ts}
                for name, ts in events
            ],
        )

    def test_weekly_windows_end_at_utc_midnight(self, payments, activity):
        weekly_activity = activity_around_payments(payments, activity).drop(
            "user_id", "payment_date"
        )
        assert_rows_equal(
            weekly_activity,
            [(1, 3, 2, utc_datetime(3, 11), utc_datetime(3, 17, 23, 59))] * 2
            + [(0, 0, 0, None, None)] * 3,
        )

    def test_last_event_is_strictly_before_payment_and_within_30_days(
        self, payments, activity
    ):
        last_events = last_event_before_payments(payments, activity).drop(
            "user_id", "payment_date"
        )
        assert_rows_equal(
            last_events,
            [("post", utc_datetime(3, 3), 168.0)] * 2
            + [("login", utc_datetime(3, 18), 720.0)]
            + [(None,) * 3] * 2,
        )
