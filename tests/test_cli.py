"""End-to-end tests for each CLI command, from arguments to printed output."""

from datetime import datetime
from pathlib import Path

import pytest

from tallybook.cli import main
from tallybook.plans.catalog import get_all_reports
from tests.odd_tables import EdgeCaseTableGenerator, event, write_tables


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    tables = EdgeCaseTableGenerator(seed=2, size=40).tables()
    input_dir = Path(write_tables(tmp_path_factory.mktemp("inputs"), tables, files=1))
    (input_dir / "books").mkdir()
    for workbook in tables["store_workbooks"]:
        (input_dir / "books" / workbook["file_name"]).write_bytes(workbook["content"])
    (input_dir / "cards.csv").write_text(
        "LYLTY_CARD_NBR,LIFESTAGE,PREMIUM_CUSTOMER\n7000000000,SENIORS,Saver\n"
    )
    return input_dir


def test_list_describes_every_report(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert (
        all(f"  {name}: " in output for name in get_all_reports())
        and ": None" not in output
    )


@pytest.mark.parametrize(
    "command, printed",
    [
        ("report country_summary {data} --out {out}", "sessions"),
        ("load-shards {log} {out} --delivery first", "late_rows"),
        (
            "extract-events {log} {out} --days 2020-01-01 2021-12-31 --events purchase",
            "purchase",
        ),
        (
            "refresh-dashboard {log} {out} --days 2020-01-01 2020-12-31",
            "weekly_cohort_index",
        ),
        ("merge-shards {log} {out}", "session_start"),
        ("sketch-users {log} {out}", "week"),
        (
            "apply-payments {data}/game_payments.parquet {out} --delivery first",
            "2022-03-01",
        ),
        ("ingest-workbooks {data}/books {out}", "till-3.xlsx"),
        ("ingest-cards {data}/cards.csv {out} --infer-types --split-files", "SENIORS"),
        (
            "clean-transactions {data}/store_transactions.parquet {data}/loyalty_cards.parquet {out}",
            "joined",
        ),
        ("review-sales {data}/books {data}/cards.csv {out}", "Saver"),
        ("stream buyer-totals {data} {out}", "hot"),
        ("stream segment-sales {data} {out} --files-per-batch 1", "line_count"),
        ("watch stalled-onboardings {data} {out}", "furthest_step"),
        ("watch abandoned-carts {data} {out} --replay", "abandoned"),
        (
            "report session_sequence_matches {data} --patterns bought=P+ --out {out}",
            "bought",
        ),
        (
            "diff-deliveries {data}/loyalty_cards.parquet {data}/loyalty_cards.parquet {out}",
            "removed",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_prints_result_and_writes_parquet(
    inputs, tmp_path, capsys, command, printed
):
    output_dir = tmp_path / "out"
    main(
        [
            arg.format(data=inputs, log=inputs / "web_events.parquet", out=output_dir)
            for arg in command.split()
        ]
    )
    assert printed in capsys.readouterr().out
    assert list(output_dir.rglob("*.parquet"))


def test_compact_writes_snapshot(inputs, tmp_path):
    for delivery in ("first", "second"):
        main(
            [
                "apply-payments",
                f"{inputs}/game_payments.parquet",
                str(tmp_path),
                "--delivery",
                delivery,
            ]
        )
    main(["compact", "ledger", str(tmp_path)])
    assert list(tmp_path.glob("_snapshots/batch=*-second/*.parquet"))


def test_printed_report_is_sorted(inputs, capsys):
    main(["report", "monthly_kpi_scorecard", str(inputs)])
    periods = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ][1:]
    assert periods == sorted(periods) and periods[-1] == "total"


@pytest.fixture(scope="module")
def later_year(spark, tmp_path_factory):
    cup = [{"item_name": "cup"}]
    pen = [{"item_name": "pen"}]
    events = [
        event("ann", "purchase", "2024-05-01", medium="mail", amount=9.0, items=cup),
        event("bo", "purchase", "2024-05-02", medium="ads", amount=1.0, items=pen),
        event("bo", "select_item", "2024-05-02", items=pen + cup),
        event("cy", "select_item", "2024-05-03", items=cup),
    ]
    activity = [
        {"user_id": "ann", "event_timestamp": datetime(2024, month, 9)}
        for month in (5, 7)
    ]
    return write_tables(
        tmp_path_factory.mktemp("later"),
        {"web_events": events, "product_events": activity},
        files=1,
    )


@pytest.mark.parametrize(
    "request_words, expected",
    [
        ("buyers_by_channel", []),
        ("buyers_by_channel --days 2024-05-02 2024-05-02", ["ads NULL NULL"]),
        (
            "closed_funnel_by_item --days 2024-01-01 2024-12-31 --item pen",
            ["all NULL 1", "item pen 1"],
        ),
        (
            "funnel_item_flags --days 2024-01-01 2024-12-31 --item pen",
            ["bo pen purchase", "bo pen select_item"],
        ),
        ("top_buyer_history", ["1 ann 2024-05-01 00:00:00"]),
        ("top_buyer_history --buyer bo", ["1 bo 2024-05-02 00:00:00"]),
        (
            "single_cohort_retention --month 2024-07",
            ["2024-05-01 1 1.0", "2024-07-01 1 1.0"],
        ),
    ],
)
def test_report_accepts_days_item_buyer_and_month_options(
    later_year, capsys, request_words, expected
):
    name, *options = request_words.split()
    main(["report", name, later_year, *options])
    rows = [
        line.split("|")[1:4]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ][1:]
    assert [" ".join(cell.strip() for cell in row) for row in rows] == expected


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("report country_summary {data} --buyer ann", "takes no buyer"),
        ("report country_summary {data}/nowhere", "PATH_NOT_FOUND"),
        ("report country_summary {data} --out {data}", "already exists"),
        (
            "extract-events {data}/web_events.parquet {data}/out --days 2021-01-05 2021-01-01",
            "holds no days",
        ),
        (
            "merge-shards {data}/game_payments.parquet {data}/out",
            "event_date is missing",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(inputs, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([arg.format(data=inputs) for arg in command.split()])
    assert not (inputs / "out").exists()
