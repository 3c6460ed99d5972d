"""Detect stalled onboardings using per-user state and event-time timeouts.

Each user's state holds the first timestamp of each step, the time up to which alerts are finalized, and the next
timeout. The timeout fires when the watermark passes a deadline, so users who send no further events are also reported.
State is never evicted, because repeating a step later must not count as progress.

Transferring one key's state to Python costs far more than evaluating a user. Users are therefore hashed into groups,
and each group's states are stored under a single key and evaluated with vectorized array operations.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallybook.analytics.funnels import ONBOARDING_STEPS
from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import MICROS_PER_DAY, utc_day
from tallybook.functions.timeline import MICROSECOND
from tallybook.streaming.replay import replay
from tallybook.streaming.sinks import LiveLog

# Cap event time at about the year 2250, just below the upper bound of pandas timestamps.
_MAX_EVENT_TIME_MICROS = 280 * 365 * MICROS_PER_DAY
_NEVER_MICROS = 2**63 - 1
# Approximate maximum number of step events per group, used to choose the group count for a replay.
STEPS_PER_GROUP = 2**14


@dataclass(frozen=True)
class StallRules:
    """Configuration for stall detection.

    A user who has not reached the last of `steps` is stalled after `patience` elapses without a new step. `delay` is
    the watermark delay for late events. The number of hash `groups` does not affect the alerts. Aim for a few thousand
    users per group, and do not change the count across restarts of a stream.
    """

    steps: Sequence[str] = ONBOARDING_STEPS
    patience: timedelta = timedelta(hours=72)
    delay: timedelta = timedelta(days=1)
    groups: int = 512


def stalled_onboardings(
    activity: DataFrame, root: str, rules: StallRules = StallRules()
) -> LiveLog:
    """Emit one alert per user_id and stalled_since, with the missed deadline, steps_done and furthest_step.

    `activity` must have user_id, event and event_timestamp, and may be a streaming or batch DataFrame. Batch input is
    replayed and only yields alerts for deadlines before its latest event. Steps may be skipped or occur in any order,
    and only the first occurrence of each counts. Rows with a null user or timestamp are ignored, and later progress
    does not retract an alert.
    """
    events = activity.where(all_not_null("user_id", "event_timestamp")).select(
        "user_id", "event", "event_timestamp"
    )
    if events.isStreaming:
        return LiveLog(_build_stall_alerts(events, rules), root)
    is_step = col("event").isin(*rules.steps)
    max_micros, num_step_events = events.agg(
        unix_micros(F.max("event_timestamp")), count_if(is_step)
    ).first()
    rules = replace(rules, groups=max(rules.groups, num_step_events // STEPS_PER_GROUP))
    stream = replay(
        events.where(is_step), utc_day("event_timestamp"), "event_timestamp"
    )
    return LiveLog(
        _build_stall_alerts(stream, rules).where(
            unix_micros("deadline") < lit(max_micros)
        ),
        root,
    )


def _get_first_step_times(events: DataFrame, rules: StallRules) -> DataFrame:
    """Return the earliest time (micros) per user_id and step in each Arrow batch, with a watermark over all events.

    Pre-aggregating limits skew: a hot user's events are not all shuffled to the one task that holds their state.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = (
                pa.table(batch)
                .group_by(["user_id", "step"])
                .aggregate([("micros", "min"), ("micros", "max")])
            )
            yield from bounds.rename_columns(
                ["user_id", "step", "micros", "latest"]
            ).to_batches()

    step_index = array_position(lit(list(rules.steps)), col("event")) - 1
    user_id = when(step_index >= 0, col("user_id"))
    indexed_df = events.select(
        user_id, step_index, unix_micros("event_timestamp")
    ).toDF("user_id", "step", "micros")
    # The watermark starts at the Unix epoch. Clamp earlier events so they neither advance it nor count as late.
    event_time = least(
        greatest("latest", lit(max(rules.delay // MICROSECOND, 1))),
        lit(_MAX_EVENT_TIME_MICROS),
    )
    return (
        indexed_df.mapInArrow(
            pre_aggregate, "user_id string, step bigint, micros bigint, latest bigint"
        )
        .withColumn("clock", timestamp_micros(event_time))
        .withWatermark("clock", f"{rules.delay // MICROSECOND} microseconds")
        # Referencing `clock` prevents predicate pushdown below the watermark, which non-step events must also advance.
        .where(when(all_not_null("user_id"), unix_micros("clock")) > 0)
    )


def _detect_stalls(
    step_times: np.ndarray, finalized: np.ndarray, now: int, timeout: int
) -> tuple[tuple, np.ndarray]:
    """Return new alerts and each user's next deadline, given one row of step times per user.

    The alerts are a tuple of arrays: row index, since, steps_done and step.
    """
    sorted_times = np.sort(step_times, axis=1)
    since = sorted_times[:, :-1]
    next_times = sorted_times[:, 1:]
    is_waiting = (since < next_times) & (since < step_times[:, -1:])
    deadlines = np.where(is_waiting, since, 0) + timeout
    is_stall = is_waiting & (finalized[:, None] < deadlines) & (deadlines < next_times)
    row_idx, col_idx = np.nonzero(is_stall & (deadlines <= now))
    is_done = step_times[row_idx] <= since[row_idx, col_idx, None]
    alerts = (
        row_idx,
        since[row_idx, col_idx],
        col_idx + 1,
        (is_done * np.arange(step_times.shape[1])).max(axis=1),
    )
    return alerts, deadlines.min(
        axis=1, where=is_stall & (deadlines > now), initial=_NEVER_MICROS
    )


def _build_stall_alerts(events: DataFrame, rules: StallRules) -> DataFrame:
    timeout = rules.patience // MICROSECOND
    state_dtype = np.dtype(
        [
            ("reached", "<i8", (len(rules.steps),)),
            ("settled", "<i8"),
            ("wake_ms", "<i8"),
        ]
    )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        user_ids, state_bytes = state.get if state.exists else ([], b"")
        index_by_id = {user_id: i for i, user_id in enumerate(user_ids)}
        users = np.frombuffer(state_bytes, state_dtype)
        watermark_ms = state.getCurrentWatermarkMs()
        users, due_idx = users.copy(), np.flatnonzero(users["wake_ms"] < watermark_ms)
        for pdf in batches:
            if not state.hasTimedOut:
                user_idx = np.array(
                    [
                        index_by_id.setdefault(uid, len(index_by_id))
                        for uid in pdf["user_id"].tolist()
                    ],
                    int,
                )
                new_users = np.array(
                    [(_NEVER_MICROS, -_NEVER_MICROS, _NEVER_MICROS)], state_dtype
                ).repeat(len(index_by_id) - len(users))
                users, due_idx = np.concatenate([users, new_users]), np.union1d(
                    due_idx, user_idx
                )
                np.minimum.at(
                    users["reached"],
                    (user_idx, pdf["step"].to_numpy(int)),
                    pdf["micros"].to_numpy(),
                )

        now = watermark_ms * 1000 or -_NEVER_MICROS
        (stalled_idx, *alerts), deadlines = _detect_stalls(
            users["reached"][due_idx], users["settled"][due_idx], now, timeout
        )
        users["settled"][due_idx] = now
        users["wake_ms"][due_idx] = np.where(
            deadlines < _NEVER_MICROS, np.maximum(deadlines // 1000, 1), _NEVER_MICROS
        )
        state.update((user_ids := list(index_by_id), users.tobytes()))
        if (next_timeout_ms := int(users["wake_ms"].min())) < _NEVER_MICROS:
            state.setTimeoutTimestamp(next_timeout_ms)
        if len(stalled_idx):
            columns = [user_ids[i] for i in due_idx[stalled_idx].tolist()], *alerts
            yield pd.DataFrame(
                dict(zip(["user_id", "since", "steps_done", "step"], columns))
            )

    schemas = (
        "user_id string, since bigint, steps_done int, step int",
        "user_ids array<string>, users binary",
    )
    group_key = pmod(xxhash64("user_id"), lit(rules.groups))
    grouped = (
        _get_first_step_times(events, rules)
        .withColumn("group", group_key)
        .groupBy("group")
    )
    return grouped.applyInPandasWithState(
        update_state, *schemas, "append", GroupStateTimeout.EventTimeTimeout
    ).select(
        "user_id",
        timestamp_micros("since").alias("stalled_since"),
        timestamp_micros(col("since") + timeout).alias("deadline"),
        "steps_done",
        get(lit(list(rules.steps)), "step").alias("furthest_step"),
    )
