"""Compare three-valued membership, full outer join and bag operations with Spark's built-ins, which don't scale."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
)

from tallybook.analytics.retail import CARD_KEY
from tallybook.operators import bags
from tallybook.operators.joins import full_join
from tallybook.operators.membership import not_in, with_membership
from tallybook.sources.tables import read_tables
from tests.support import assert_rows_equal, get_max_partition_share, get_physical_plan


class TestMembership:
    SCHEMA, COLUMNS = "a int, b string, c double", ["a", "b", "c"]

    @staticmethod
    def triples(seed, count, null_rate):
        rng = random.Random(seed)
        choices = range(9), ["", "x", "X", "y"], [0.0, -0.0, 1.5, 2.5]
        records = (map(rng.choice, choices) for _ in range(count))
        return [
            tuple(None if rng.random() < null_rate else value for value in row)
            for row in records
        ]

    @staticmethod
    def is_in(row, right_rows):
        candidates = [
            other
            for other in right_rows
            if all(None in pair or pair[0] == pair[1] for pair in zip(row, other))
        ]
        return any(None not in row + other for other in candidates) or (
            None if candidates else False
        )

    @pytest.mark.parametrize(
        "count, nulls, seen",
        [(25, 0.1, {True, False, None}), (0, 0, {False}), (2, 1, {None})],
    )
    def test_follows_three_valued_logic(self, as_if_large, count, nulls, seen):
        left_rows = self.triples(1, 400, 0.2)
        right_rows = self.triples(2, count, nulls)
        sides = (
            as_if_large.createDataFrame(rows, self.SCHEMA)
            for rows in (left_rows, right_rows * 2)
        )
        result = with_membership(*sides, self.COLUMNS, "is_in")
        assert_rows_equal(
            result, [(*row, self.is_in(row, right_rows)) for row in left_rows]
        )
        assert {self.is_in(row, right_rows) for row in left_rows} == seen

    @pytest.mark.parametrize("columns", [["a"], COLUMNS])
    def test_not_in_matches_sql_without_broadcast(self, as_if_large, columns):
        left, right = (
            as_if_large.createDataFrame(self.triples(n, n, 0.2), self.SCHEMA)
            for n in (300, 6)
        )
        column_list = ", ".join(columns)
        query = f"SELECT * FROM {{own}} WHERE ({column_list}) NOT IN (SELECT {column_list} FROM {{others}})"
        expected = as_if_large.sql(query, own=left, others=right)
        assert_rows_equal(result := not_in(left, right, columns), expected)
        assert "Broadcast" in get_physical_plan(expected) and not re.search(
            "Broadcast|Cartesian", get_physical_plan(result)
        )

    def test_does_not_broadcast_highly_compressible_input(self, spark):
        df = spark.range(20_000).select(
            (col("id") % 100).alias("a"), expr("repeat(id div 100, 50)").alias("b")
        )
        result = with_membership(df, df.filter("a < 25"), ["a", "b"], "is_in")
        assert Counter(row.is_in for row in result.collect()) == {
            True: 5_000,
            False: 15_000,
        }
        assert "Broadcast" not in get_physical_plan(result)


class TestFullJoin:
    @pytest.fixture
    def sides(self, as_if_large):
        """Join inputs with null keys and hot keys: left (0), right (1), both sides (2) and unmatched (3, 4)."""
        left_counts = {
            0: 12_000,
            1: 2,
            2: 160,
            3: 2_000,
            None: 6_000,
            **dict.fromkeys(range(10, 200), 1),
        }
        right_counts = {
            0: 2,
            1: 1_500,
            2: 160,
            4: 2_000,
            None: 2_000,
            **dict.fromkeys(range(100, 300), 2),
        }
        copy_index = explode(sequence(lit(1), "n"))
        count_dfs = (
            as_if_large.createDataFrame(list(counts.items()), "k int, n int")
            for counts in (left_counts, right_counts)
        )
        return [
            df.select("k", copy_index.alias(name)) for df, name in zip(count_dfs, "xy")
        ]

    def test_matches_unsalted_join_and_reduces_skew(self, sides):
        unsalted = sides[0].join(sides[1], "k", "full")
        salted = full_join(*sides, "k", rows_per_salt=50)
        assert_rows_equal(salted, unsalted.select("*", isnotnull("x"), isnotnull("y")))
        assert (
            get_max_partition_share(unsalted) > 0.35
            and get_max_partition_share(salted) < 0.2
        )

    def test_salt_buckets_left_empty_by_duplicates_add_no_unmatched_rows(self, sides):
        left, right = (df.select("k").filter("k IN (1, 2, 3)") for df in sides)
        counts = (
            full_join(left, right, "k", rows_per_salt=20)
            .groupBy("k", "in_left", "in_right")
            .count()
        )
        assert_rows_equal(
            counts,
            [(1, True, True, 3_000), (2, True, True, 160**2), (3, True, False, 2_000)],
        )

    def test_splits_hot_card_key_in_sample_data(self, as_if_large, data_root):
        transactions, cards = read_tables(
            as_if_large, str(data_root / "sf0.1"), "store_transactions", "loyalty_cards"
        )
        joined = full_join(transactions, cards, CARD_KEY, rows_per_salt=200).drop(
            "in_left", "in_right"
        )
        assert_rows_equal(joined, transactions.join(cards, CARD_KEY, "full"))
        card_counts = (
            joined.groupBy(CARD_KEY, spark_partition_id())
            .count()
            .groupBy(CARD_KEY)
            .agg(F.sum("count"), F.max("count"))
        )
        _, hot_key_rows, max_partition_rows = max(
            card_counts.collect(), key=lambda row: row[1]
        )
        assert max_partition_rows < hot_key_rows / 2

    def test_empty_left_side_returns_each_right_row_once(self, sides):
        left, right = sides
        assert_rows_equal(
            full_join(left.limit(0), right, "k", rows_per_salt=50).select("k", "y"),
            right,
        )


class TestBags:
    SCHEMA = "a int, b int, x double, tags array<string>"

    @pytest.fixture
    def deliveries(self, spark):
        common = [(n % 900, n % 3, n % 4 / 2, ["x"]) for n in range(2_000)] + [
            (None,) * 4
        ] * 1_000
        old = [
            *common,
            (None, 1, 0.5, None),
            (5, 5, -0.0, []),
            (6, 6, 1.0, [None, "a"]),
            *[(None,) * 4] * 3,
        ]
        new = [
            *common[1:],
            (1, None, 0.5, None),
            (5, 5, 0.0, []),
            (6, 6, 1.0, ["a", None]),
            common[7],
            common[7],
        ]
        return spark.createDataFrame(old, self.SCHEMA), spark.createDataFrame(
            new[::-1], self.SCHEMA
        )

    @pytest.mark.parametrize("buckets", [1, 500])
    def test_matches_spark_except_all_and_intersect_all(self, deliveries, buckets):
        old, new = deliveries
        assert_rows_equal(bags.bag_except(old, new, buckets), old.exceptAll(new))
        assert_rows_equal(bags.bag_intersect(old, new, buckets), old.intersectAll(new))

    def test_difference_matches_reference_counts_regardless_of_column_order(
        self, deliveries
    ):
        old, new = (Counter(map(tuple, df.drop("tags").collect())) for df in deliveries)
        counters = old, new, old & new, new - old, old - new
        expected = [
            (*row, *(counter[row] for counter in counters))
            for row in old | new
            if old[row] != new[row]
        ]
        assert_rows_equal(
            bags.bag_difference(
                deliveries[0].drop("tags"), deliveries[1].select("x", "b", "a")
            ),
            expected,
        )

    def test_counts_only_rows_in_changed_buckets(self, deliveries, monkeypatch):
        monkeypatch.setattr(bags, "_counted", count_spy := Mock(wraps=bags._counted))
        old, new = (df.dropna("all") for df in deliveries)
        assert (
            bags.bag_difference(old, new).count() == 6
            and bags.bag_difference(old, old).isEmpty()
        )
        row_counts = [call.args[0].count() for call in count_spy.call_args_list]
        assert row_counts[0] < 40 and row_counts[1] == 0

    def test_rejects_mismatched_columns(self, deliveries):
        with pytest.raises(ValueError, match="tags"):
            bags.bag_difference(deliveries[0], deliveries[1].drop("tags"))
