"""Tests for workbook and CSV ingestion. All files, valid or corrupt, are synthetic."""

import pytest

from tallybook.jobs.retail import (
    TRANSACTION_SHEET_COLUMNS,
    ingest_cards,
    ingest_workbooks,
)
from tallybook.plans.retail import reports
from tallybook.sources.delimited import read_csv, write_csv
from tallybook.sources.schemas import SCHEMAS
from tallybook.sources.workbooks import (
    filter_accepted_rows,
    read_sheets,
    read_workbook_files,
)
from tests.odd_tables import EDGE_CASE_LABELS, write_tables
from tests.support import assert_rows_equal
from tests.workbook_maker import HEADERS, RawCell, make_workbook

TRANSACTION_ROW = [44378, 1, 7_000_000_001, "Dip", 2, 4.5]
LOYALTY_CARDS_SCHEMA = SCHEMAS["loyalty_cards"]


@pytest.fixture
def lines_of(table):
    def read_accepted_rows(content):
        files_df = table("store_workbooks", [{"file_name": "f", "content": content}])
        return filter_accepted_rows(
            read_sheets(files_df, TRANSACTION_SHEET_COLUMNS)
        ).drop("file_name")

    return read_accepted_rows


def test_workbook_round_trip_preserves_transactions(spark, odd_tables, tmp_path):
    transactions = [
        list(record.values()) for record in odd_tables["store_transactions"]
    ]
    rows_by_file = {f"{index}.xlsx": transactions[index::4] for index in range(4)}
    files = [
        {
            "file_name": name,
            "content": make_workbook([HEADERS, *rows], shared_strings=name < "2"),
        }
        for name, rows in rows_by_file.items()
    ]
    expected = [
        (name, row_no, *row)
        for name, rows in rows_by_file.items()
        for row_no, row in enumerate(rows, 2)
    ]
    assert_rows_equal(
        reports.retail_workbook_ingest(
            spark, write_tables(tmp_path, {"store_workbooks": files})
        ),
        expected,
    )


def test_resolves_columns_by_header_and_skips_blank_rows(lines_of):
    padding = [None] * 27
    rows = [
        ["NOTE", *padding, *HEADERS[::-1]],
        [],
        ["only a note"],
        [None, *padding, *TRANSACTION_ROW[::-1]],
    ]
    assert_rows_equal(lines_of(make_workbook(rows)), [(4, *TRANSACTION_ROW)])


def test_cell_and_row_references_are_optional(lines_of):
    assert_rows_equal(
        lines_of(
            make_workbook([HEADERS, TRANSACTION_ROW, TRANSACTION_ROW], addresses=False)
        ),
        [(2, *TRANSACTION_ROW), (3, *TRANSACTION_ROW)],
    )


def test_cells_with_mismatched_types_are_null(lines_of):
    rows = [
        ["44378", 1.5, RawCell("b", "<v>1</v>"), 7, 2**31, "4.5"],
        [44378.0, RawCell("n", "<v>1.2E3</v>"), 2**53 + 1, "", -(2**31), 3],
        [
            RawCell("e", "<v>#N/A</v>"),
            2**63,
            1e300,
            RawCell("str", "<f>A1</f><v>made</v>"),
            1e-30,
            float("nan"),
        ],
    ]
    expected = [
        (2, None, None, None, None, None, None),
        (3, 44378, 1200, 2**53 + 1, "", -(2**31), 3.0),
        (4, None, None, None, "made", None, None),
    ]
    assert_rows_equal(lines_of(make_workbook([HEADERS, *rows])), expected)


def test_rich_text_is_read_as_plain_text(lines_of):
    rich_text = RawCell(
        "inlineStr",
        "<is><r><t>a </t></r><r><t>b_x000D__x005F_x000A_</t></r><rPh><t>hint</t></rPh></is>",
    )
    assert_rows_equal(
        lines_of(make_workbook([HEADERS, [None, None, None, rich_text]])).select(
            "prod_name"
        ),
        [("a b\r_x000A_",)],
    )


def test_invalid_files_are_reported_and_produce_no_rows(spark, tmp_path):
    valid_workbook = make_workbook([HEADERS, TRANSACTION_ROW])
    files = {
        "good one.xlsx": valid_workbook,
        "again.XLSX": valid_workbook,
        "headers only.xlsx": make_workbook([HEADERS]),
        "cut.xlsx": valid_workbook[:-40],
        "breaks off.xlsx": make_workbook(
            [HEADERS, *[TRANSACTION_ROW] * 500], damage=lambda xml: xml[:-60]
        ),
        "row out of range.xlsx": make_workbook(
            [HEADERS, TRANSACTION_ROW],
            damage=lambda xml: xml.replace('r="2"', 'r="9999999999"'),
        ),
        "short.xlsx": make_workbook([HEADERS[:-1], TRANSACTION_ROW]),
        "late headers.xlsx": make_workbook([[], HEADERS, TRANSACTION_ROW]),
        "readme.txt": b"not a workbook",
        "zero.xlsx": b"",
        "_jan.xlsx": valid_workbook,
        ".feb.xlsx": valid_workbook,
        "_zero.xlsx": b"",
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    for _ in range(2):
        tables = ingest_workbooks(
            read_workbook_files(spark, str(input_dir)), str(tmp_path / "out")
        )
    assert_rows_equal(
        tables["till_lines"],
        [
            (name, 2, *TRANSACTION_ROW)
            for name, content in files.items()
            if content == valid_workbook
        ],
    )
    reasons = dict(tables["rejected_files"].collect())
    assert reasons.pop("zero.xlsx") == reasons.pop("_zero.xlsx") == "empty file"
    assert reasons.pop("readme.txt") == "not an .xlsx file"
    assert reasons.pop("short.xlsx") == "missing headers: TOT_SALES"
    assert reasons.pop("late headers.xlsx") == f"missing headers: {', '.join(HEADERS)}"
    assert set(reasons) == {"cut.xlsx", "breaks off.xlsx", "row out of range.xlsx"}
    assert all(reason.startswith("unreadable") for reason in reasons.values())


def test_rejected_workbooks_report(spark, odd_dir):
    assert_rows_equal(
        reports.retail_rejected_workbooks(spark, odd_dir).select("file_name"),
        [("till-3.xlsx",)],
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    strings = [*EDGE_CASE_LABELS, None, "\\", '\\"', '""', '"', "\\N", "#x"]
    strings += ["\r", "\r\n", "\n", "\t", "\x00", "\ufeff", "LIFESTAGE"]
    records = [
        (card, lifestage, tier)
        for lifestage in strings
        for card, tier in zip([None, -(2**63), 1] * 9, strings)
    ]
    cards_df = spark.createDataFrame(records * 2, LOYALTY_CARDS_SCHEMA)
    write_csv(cards_df, str(tmp_path / "csv"))
    assert_rows_equal(
        ingest_cards(spark, str(tmp_path / "csv"), str(tmp_path / "out"))[
            "loyalty_cards"
        ],
        cards_df,
    )


def test_csv_schema_inference(spark, tmp_path):
    (tmp_path / "cards.csv").write_bytes(
        b'CARD,TIER,SHARE\r\n7000000000,"a,b",0.5\r\n,"",\r\n'
    )
    cards_df = ingest_cards(
        spark, str(tmp_path / "cards.csv"), str(tmp_path), infer_types=True
    )["loyalty_cards"]
    assert cards_df.dtypes == [
        ("card", "bigint"),
        ("tier", "string"),
        ("share", "double"),
    ]
    assert_rows_equal(cards_df, [(7_000_000_000, "a,b", 0.5), (None, "", None)])


@pytest.mark.parametrize(
    "content",
    [
        "LYLTY_CARD_NBR,PREMIUM_CUSTOMER,LIFESTAGE\n1,a,b\n",
        "LYLTY_CARD_NBR,LIFESTAGE,PREMIUM_CUSTOMER\nx,a,b\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "cards.csv").write_text(content)
    with pytest.raises(Exception, match="cards.csv"):
        read_csv(spark, str(tmp_path), LOYALTY_CARDS_SCHEMA).collect()
