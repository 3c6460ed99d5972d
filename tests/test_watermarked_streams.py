"""Test that watermarked streams emit each row exactly once when the watermark passes it, even after a crash."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook.sources.events import flatten
from tallybook.sources.tables import stream_table, table_path
from tallybook.streaming.carts import abandoned_carts
from tallybook.streaming.onboarding import StallRules, stalled_onboardings
from tests.odd_tables import make_arrow_table, event
from tests.support import assert_rows_equal, settings

STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


@pytest.fixture(autouse=True)
def few_stores(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2", **STATE_ROW_TRACKING_CONF}
    ):
        yield


def write_input_batch(data_dir, table_name, records):
    input_dir = Path(table_path(str(data_dir), table_name))
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def simulate_crash_before_last_commit(output_dir):
    """Delete the checkpoint's latest commit, as if the query crashed after writing the batch's rows."""
    commits_dir = Path(output_dir, "_stream", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def make_shopping_event(user, event_name, day_time, *items, **columns):
    return event(
        user,
        event_name,
        f"2021-01-{day_time}",
        items=[{"item_name": item} for item in items],
        **columns,
    )


def january_datetime(day_time):
    return datetime.fromisoformat(f"2021-01-{day_time}")


def test_later_batches_finalize_carts_once_and_evict_state(spark, tmp_path):
    output_dir = str(tmp_path / "carts")

    def run_batch(*records):
        write_input_batch(tmp_path, "web_events", records)
        stream = abandoned_carts(
            flatten(stream_table(spark, str(tmp_path), "web_events")), output_dir
        )
        (query := stream.start()).awaitTermination()
        state_operators = json.loads(query.lastProgress.json)["stateOperators"]
        return stream.read(), sum(
            operator["numRowsTotal"] for operator in state_operators
        )

    kiosk_events = [
        make_shopping_event("kiosk", "add_to_cart", f"01T{hour:02}:00", "cup")
        for hour in range(20)
    ]
    duplicate_event = make_shopping_event(
        "ann", "add_to_cart", "01T10:30", "cup", "pen", "ink", "cup", None
    )
    result_df, initial_state_rows = run_batch(
        *kiosk_events, duplicate_event, duplicate_event
    )
    assert result_df.isEmpty()

    result_df, _ = run_batch(
        make_shopping_event(
            "ann", "purchase", "02T10:30", "cup", event_date="20210104"
        ),
        make_shopping_event(
            "ann", "purchase", "02T10:30:00.000001", "pen", event_date="20210104"
        ),
        make_shopping_event(
            "ann", "purchase", "01T11:00", "ink", event_date="20210104"
        ),
        make_shopping_event(
            "kiosk", "purchase", "01T02:00", "cup", event_date="20210103"
        ),
        make_shopping_event(
            "kiosk", "purchase", "01T03:59", "cup", event_date="20210103"
        ),
        make_shopping_event("bo", "add_to_cart", "09T00:00", "pen"),
    )
    purchase_times = dict.fromkeys(range(3), january_datetime("01T02:00")) | {
        3: january_datetime("01T03:59")
    }
    expected = [
        (
            "kiosk",
            january_datetime(f"01T{hour:02}:00"),
            "cup",
            purchase_times.get(hour),
            hour > 3,
        )
        for hour in range(20)
    ]
    expected += [
        (
            "ann",
            january_datetime("01T10:30"),
            "cup",
            january_datetime("02T10:30"),
            False,
        )
    ]
    expected += [
        ("ann", january_datetime("01T10:30"), item, None, True)
        for item in ("pen", "ink")
    ]
    assert_rows_equal(result_df, expected)

    simulate_crash_before_last_commit(output_dir)
    result_df, final_state_rows = run_batch(
        make_shopping_event("cy", "purchase", "20T00:00", "pen")
    )
    assert_rows_equal(
        result_df, [*expected, ("bo", january_datetime("09T00:00"), "pen", None, True)]
    )
    assert final_state_rows <= 2 < 20 < initial_state_rows


def step(user, event_name, offset_hours):
    return {"user_id": user, "event": event_name, "event_timestamp": hour(offset_hours)}


def hour(offset_hours):
    return datetime(2022, 3, 1, tzinfo=timezone.utc) + timedelta(hours=offset_hours)


def test_stalled_users_are_reported_once_as_watermark_advances(spark, tmp_path):
    output_dir = str(tmp_path / "alerts")

    def run_batch(*records):
        write_input_batch(tmp_path, "product_events", records)
        return stalled_onboardings(
            stream_table(spark, str(tmp_path), "product_events"), output_dir
        ).catch_up()

    registrations = [
        step(user, "registration", 5)
        for user in ("silent", "in time", "slow", "paid", None)
    ]
    assert run_batch(
        *registrations,
        step("paid", "first-payment", 1),
        step("silent", "trial-start", 5),
    ).isEmpty()

    second_batch = [
        step("silent", "registration", 30),
        step("in time", "trial-start", 77),
        step("slow", "registration", 2),
    ]
    expected = [
        ("silent", hour(5), hour(77), 2, "trial-start"),
        ("slow", hour(2), hour(74), 1, "registration"),
    ]
    assert_rows_equal(run_batch(*second_batch, step("other", "login", 110)), expected)

    simulate_crash_before_last_commit(output_dir)
    expected.append(("in time", hour(77), hour(149), 2, "trial-start"))
    expected.append(("slow", hour(120), hour(192), 2, "setup-completion"))
    assert_rows_equal(
        run_batch(step("slow", "setup-completion", 120), step("other", "post", 999)),
        expected,
    )


def test_users_share_state_rows_but_keep_individual_deadlines(spark, tmp_path):
    def run_batch(*records):
        write_input_batch(tmp_path, "product_events", records)
        events_df = stream_table(spark, str(tmp_path), "product_events")
        stream = stalled_onboardings(events_df, str(tmp_path / "alerts"))
        (query := stream.start()).awaitTermination()
        return (
            stream.read(),
            json.loads(query.lastProgress.json)["stateOperators"][0]["numRowsTotal"],
        )

    registration_hours = {f"user{i}": i % 20 for i in range(3_000)}
    expected = [
        (user, hour(offset), hour(offset + 72), 1, "registration")
        for user, offset in registration_hours.items()
    ]
    result_df, state_rows = run_batch(
        *(
            step(user, "registration", offset)
            for user, offset in registration_hours.items()
        ),
        step("other", "post", 105.5),
    )
    assert state_rows < len(registration_hours) / 5
    assert_rows_equal(
        result_df, [alert for alert in expected if registration_hours[alert[0]] < 10]
    )

    result_df, _ = run_batch(
        *(step(f"payer{i}", "first-payment", 500) for i in range(1_000))
    )
    assert_rows_equal(result_df, expected)


def test_stalled_user_is_reported_while_others_in_state_group_are_active(
    table, tmp_path
):
    history = [step(f"user{i}", "registration", 100 * i) for i in range(9)]
    stream = stalled_onboardings(
        table("product_events", history), str(tmp_path), StallRules(groups=1)
    )
    assert_rows_equal(
        stream.catch_up().select("user_id"), [(f"user{i}",) for i in range(8)]
    )


def test_replay_reports_deadlines_strictly_before_latest_event(table, tmp_path):
    history = [
        step(user, "registration", offset)
        for user, offset in [("ancient", -900_000), ("just", -1e-9), ("not yet", 0)]
    ]
    stream = stalled_onboardings(
        table("product_events", [*history, step("other", None, 72)]), str(tmp_path)
    )
    assert_rows_equal(stream.catch_up().select("user_id"), [("ancient",), ("just",)])
    assert len(list(tmp_path.glob("_stream/commits/[0-9]"))) > 2
