"""Test that streaming results match batch results regardless of micro-batch boundaries, failures and restarts."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tallybook.plans.catalog import read_sql_definition
from tallybook.sources.events import flatten
from tallybook.sources.tables import read_table, stream_table, table_path
from tallybook.streaming import rollups
from tallybook.streaming.sinks import STATE_STORE_CONF
from tests.odd_tables import event, write_tables
from tests.support import assert_matches_sql, assert_rows_equal

EVENT_ROLLUPS = {
    "stream_hourly_funnel": rollups.hourly_funnel,
    "stream_session_rollup": rollups.session_rollup,
    "stream_buyer_totals": rollups.buyer_totals,
}


@pytest.mark.parametrize("name", [*EVENT_ROLLUPS, "stream_retail_segment_sales"])
def test_restarts_do_not_lose_or_duplicate_rows(spark, odd_dir, tmp_path, name):
    source = "web_events" if name in EVENT_ROLLUPS else "store_transactions"
    input_dir = Path(table_path(str(tmp_path), source))
    output_dir = str(tmp_path / "totals")
    input_dir.mkdir()
    # Each file spans the full time range and contains duplicates of rows in the other files.
    first_file, second_file, third_file = sorted(
        Path(table_path(odd_dir, source)).iterdir()
    )

    def build_rollup():
        stream = stream_table(spark, str(tmp_path), source, files_per_batch=1)
        if name in EVENT_ROLLUPS:
            return EVENT_ROLLUPS[name](flatten(stream), output_dir)
        return rollups.segment_sales(
            stream, read_table(spark, odd_dir, "loyalty_cards"), output_dir
        )

    def run_until_failure(fail_after):
        def process_and_fail(batch_df, batch_id):
            fail_after(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        with pytest.raises(Exception, match="stopped on purpose"):
            replace(build_rollup(), store=process_and_fail).catch_up()

    shutil.copy(first_file, input_dir)
    build_rollup().catch_up()
    shutil.copy(second_file, input_dir)
    shutil.copy(third_file, input_dir)
    run_until_failure(fail_after=lambda batch_df, batch_id: batch_df.count())
    run_until_failure(fail_after=build_rollup().store)
    build_rollup().table.compact()
    build_rollup().catch_up()
    assert_matches_sql(build_rollup().catch_up(), odd_dir, read_sql_definition(name))


def test_stream_uses_rocksdb_state_store_and_restores_session_conf(
    spark, odd_dir, tmp_path
):
    rollup = rollups.hourly_funnel(
        flatten(stream_table(spark, odd_dir, "web_events")), str(tmp_path)
    )
    query = rollup.start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert any(
        metric.startswith("rocksdb")
        for metric in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
    assert_matches_sql(
        rollup.table.read(), odd_dir, read_sql_definition("stream_hourly_funnel")
    )


def test_segment_sales_handles_empty_card_lookup(spark, odd_dir, empty_dir, tmp_path):
    transactions = stream_table(spark, odd_dir, "store_transactions", files_per_batch=2)
    cards = read_table(spark, empty_dir, "loyalty_cards")
    assert (
        rollups.segment_sales(transactions, cards, str(tmp_path)).catch_up().isEmpty()
    )


def test_deduplication_uses_state_instead_of_processing_time(spark, tmp_path, capsys):
    duplicate_events = [
        event("a", "purchase", "2021-01-01", amount=amount)
        for amount in (0.0, -0.0, None, 2.5) * 3
    ]
    stream = stream_table(
        spark,
        write_tables(tmp_path, {"web_events": duplicate_events}),
        "web_events",
        files_per_batch=1,
    )
    rollup = rollups.buyer_totals(flatten(stream), str(tmp_path / "totals"))
    rollup.changes.explain(extended=True)
    assert "current_" not in capsys.readouterr().out
    assert_rows_equal(rollup.catch_up().select("purchases", "revenue"), [(3, 2.5)])
