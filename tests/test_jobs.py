"""Tests for batch job outputs, idempotency and failure recovery."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybook.analytics.revenue import revenue_ledger
from tallybook.jobs import daily_totals, dashboard, extract, ledger, retail
from tallybook.operators.rows import expand_duplicates
from tallybook.plans.catalog import read_sql_definition
from tallybook.plans.settings import YEAR_2020, YEAR_2021
from tallybook.sources.batched import batch_path, list_batches
from tallybook.sources.delimited import write_csv
from tallybook.sources.events import DayRange
from tallybook.sources.schemas import SchemaMismatchError
from tallybook.sources.tables import read_table, read_tables, table_path
from tests.odd_tables import event
from tests.support import assert_matches_sql, assert_rows_equal, inject_failure, run_sql
from tests.workbook_maker import HEADERS, make_workbook


def test_extract_filters_by_date_range_and_event_names(table, tmp_path):
    events_df = table(
        "web_events",
        [event(name, name, f"2021-01-0{day}") for name in "ab" for day in (1, 2, 3, 4)],
    )
    date_range = DayRange(date(2021, 1, 2), date(2021, 1, 3))
    published_df = extract.publish_extract(
        events_df, str(tmp_path / "extract"), date_range, ["b"]
    )
    assert_rows_equal(
        published_df.select("event_name", "event_date"),
        [("b", date_range.first), ("b", date_range.last)],
    )


class TestDashboard:
    def test_restart_writes_only_incomplete_table(
        self, spark, odd_dir, tmp_path, monkeypatch
    ):
        events_path = table_path(odd_dir, "web_events")
        output_dir = str(tmp_path)
        original_report = dashboard.buyers_by_channel
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(
                dashboard,
                "buyers_by_channel",
                lambda events: inject_failure(original_report(events)),
            )
            dashboard.refresh_dashboard(spark, events_path, output_dir, YEAR_2020)
        committed_files = set(tmp_path.glob("[a-z]*/*.parquet"))
        assert (
            len({path.parent for path in committed_files}) == 3
            and not (tmp_path / "buyers_by_channel").exists()
        )

        counts_df = dashboard.refresh_dashboard(
            spark, events_path, output_dir, YEAR_2020
        )
        changed_files = set(tmp_path.glob("[a-z]*/*.parquet")) ^ committed_files
        assert {path.parent.name for path in changed_files} == {"buyers_by_channel"}
        for row in counts_df.collect():
            assert_matches_sql(
                spark.read.parquet(f"{output_dir}/{row.report}"),
                odd_dir,
                read_sql_definition(row.report),
            )
        with pytest.raises(ValueError, match="other days"):
            dashboard.refresh_dashboard(spark, events_path, output_dir, YEAR_2021)

    def test_restart_rejects_different_event_log(
        self, spark, odd_dir, empty_dir, tmp_path
    ):
        dashboard.refresh_dashboard(
            spark, table_path(empty_dir, "web_events"), str(tmp_path), YEAR_2020
        )
        with pytest.raises(ValueError, match="other events"):
            dashboard.refresh_dashboard(
                spark, table_path(odd_dir, "web_events"), str(tmp_path), YEAR_2020
            )

    def test_schema_mismatch_fails_before_writing(self, spark, odd_dir, tmp_path):
        read_table(spark, odd_dir, "web_events").drop("items").write.parquet(
            str(tmp_path / "log")
        )
        with pytest.raises(SchemaMismatchError, match="items is missing"):
            dashboard.refresh_dashboard(
                spark, str(tmp_path / "log"), str(tmp_path / "out"), YEAR_2020
            )
        assert not (tmp_path / "out").exists()


def test_daily_totals_are_unaffected_by_batching_replays_and_failures(
    spark, odd_dir, tmp_path
):
    events_df = read_table(spark, odd_dir, "web_events")
    output_dir = str(tmp_path)
    shard_date = col("event_date")
    daily_totals.merge_shards(events_df.filter(shard_date < "20201201"), output_dir)
    with pytest.raises(Exception, match="stopped on purpose"):
        daily_totals.merge_shards(inject_failure(events_df), output_dir)
    daily_totals.merge_shards(events_df.filter(shard_date > "20210110"), output_dir)
    for _ in range(2):
        daily_totals.merge_shards(events_df, output_dir)
    assert_matches_sql(
        daily_totals.read_daily_totals(spark, output_dir),
        odd_dir,
        read_sql_definition("late_event_daily_merge"),
    )
    assert len(list_batches(spark, output_dir)) == 3


class TestLedger:
    @staticmethod
    def payment(user_id, month, amount):
        return {
            "user_id": user_id,
            "payment_date": date(2022, month, 9),
            "revenue_amount_usd": Decimal(amount),
        }

    def test_late_payment_retracts_churn_and_reactivation(self, spark, table, tmp_path):
        def read_mrr_movements():
            movements_df = ledger.read_ledger(spark, str(tmp_path)).filter(
                "user_id = 'a' AND revenue_type <> 'MRR'"
            )
            return movements_df.select(
                F.month("revenue_month"), "revenue_type", "amount"
            )

        on_time_payments = [
            self.payment("a", 1, 10),
            self.payment("a", 3, 10),
            self.payment("b", 1, 1),
        ]
        ledger.merge_payment_batch(
            table("game_payments", on_time_payments), str(tmp_path), "on-time"
        )
        unchanged_rows = [(1, "New MRR", 10), (4, "Churned revenue", -10)]
        assert_rows_equal(
            read_mrr_movements(),
            [
                *unchanged_rows,
                (2, "Churned revenue", -10),
                (3, "back_from_churn_revenue", 10),
            ],
        )

        ledger.merge_payment_batch(
            table("game_payments", [self.payment("a", 2, 15)]), str(tmp_path), "late"
        )
        assert_rows_equal(
            read_mrr_movements(),
            [*unchanged_rows, (2, "Expansion MRR", 5), (3, "Contraction MRR", -5)],
        )
        rewritten_df = spark.read.parquet(
            batch_path(str(tmp_path), list_batches(spark, str(tmp_path))[-1])
        )
        assert_rows_equal(
            rewritten_df.select("user_id", F.month("revenue_month")).distinct(),
            [("a", 2), ("a", 3), ("a", 4)],
        )

    def test_incremental_merge_with_replays_and_failures_matches_full_recompute(
        self, spark, odd_dir, tmp_path
    ):
        payments_df = read_table(spark, odd_dir, "game_payments")
        output_dir = str(tmp_path)
        batches = [
            spark.read.parquet(path) for path in sorted(payments_df.inputFiles())
        ]
        ledger.merge_payment_batch(batches[2], output_dir, "part-2")
        with pytest.raises(Exception, match="stopped on purpose"):
            ledger.merge_payment_batch(inject_failure(batches[0]), output_dir, "part-0")
        for index in (0, 2, 1, 0):
            ledger.merge_payment_batch(batches[index], output_dir, f"part-{index}")
            ledger.ledger_table(spark, output_dir).compact()
        assert_rows_equal(
            ledger.read_ledger(spark, output_dir), revenue_ledger(payments_df)
        )


def test_cleaning_reports_row_counts_per_stage(spark, odd_dir, tmp_path):
    inputs = read_tables(spark, odd_dir, "store_transactions", "loyalty_cards")
    tables = retail.clean_transactions(*inputs, str(tmp_path))
    joined_count = run_sql(odd_dir, read_sql_definition("joined_lines")).num_rows
    duplicate_count = run_sql(
        odd_dir, read_sql_definition("retail_duplicate_lines")
    ).num_rows
    expected = [
        ("raw", inputs[0].count()),
        ("joined", joined_count),
        ("distinct", joined_count - duplicate_count),
    ]
    assert_rows_equal(tables["cleaning_counts"], expected)


def test_retail_job_restart_requires_unchanged_input(
    spark, odd_dir, empty_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    csv_path = tmp_path / "cards.csv"
    table_names = ("store_transactions", "loyalty_cards")
    csv_path.write_text("LYLTY_CARD_NBR,LIFESTAGE,PREMIUM_CUSTOMER\n1,SENIORS,Saver\n")
    for _ in range(2):
        retail.clean_transactions(
            *read_tables(spark, empty_dir, *table_names), output_dir
        )
        retail.ingest_cards(spark, str(csv_path), output_dir)
    with pytest.raises(ValueError, match="other lines"):
        retail.clean_transactions(
            *read_tables(spark, odd_dir, *table_names), output_dir
        )
    csv_path.write_text(csv_path.read_text() + "2,SENIORS,Saver\n")
    with pytest.raises(ValueError, match="other csv"):
        retail.ingest_cards(spark, str(csv_path), output_dir)


def test_sales_review_matches_reports_on_same_transactions(
    spark, table, odd_tables, odd_dir, tmp_path
):
    transactions = [
        list(record.values()) for record in odd_tables["store_transactions"]
    ]
    files = [
        {"file_name": str(n), "content": make_workbook([HEADERS, *transactions[n::3]])}
        for n in range(3)
    ]
    write_csv(read_table(spark, odd_dir, "loyalty_cards"), str(tmp_path / "csv"))
    tables = retail.review_sales(
        table("store_workbooks", files), str(tmp_path / "csv"), str(tmp_path / "out")
    )

    assert_matches_sql(
        tables["clean_lines"].drop("copies"),
        odd_dir,
        read_sql_definition("retail_clean_transactions"),
    )
    duplicates_df = expand_duplicates(tables["repeated_lines"].drop("sale_date"))
    assert_matches_sql(
        duplicates_df, odd_dir, read_sql_definition("retail_duplicate_lines")
    )
    assert_matches_sql(
        tables["numeric_profile"],
        odd_dir,
        read_sql_definition("retail_numeric_profile"),
    )
    assert_matches_sql(
        tables["card_coverage"], odd_dir, read_sql_definition("retail_key_coverage")
    )

    sales = {}
    for record in run_sql(odd_dir, read_sql_definition("lines_in_cents")).to_pylist():
        dimension_members = {
            "tier": record["premium_customer"],
            "lifestage": record["lifestage"],
            "product": record["prod_name"],
            "customer": record["lylty_card_nbr"],
            "store": record["store_nbr"],
            "month": record["sale_date"] and record["sale_date"].month,
            "day": record["sale_date"],
        }
        for dimension, member in dimension_members.items():
            if member is not None:
                totals = sales.setdefault(dimension, {})
                totals[member] = totals.get(member, 0) + record["cents"]
    expected_sales = [
        (dimension, str(member), cents / 100)
        for dimension, totals in sales.items()
        for member, cents in totals.items()
    ]
    assert_rows_equal(
        tables["sales"].select("dimension", "member", "total_sales"), expected_sales
    )

    del sales["day"]
    expected_extremes = [
        (
            dimension,
            label,
            str(agg_func(sorted(totals), key=totals.get)),
            agg_func(totals.values()) / 100,
        )
        for dimension, totals in sales.items()
        for label, agg_func in (("best", max), ("worst", min))
    ]
    assert_rows_equal(tables["best_and_worst"], expected_extremes)
