"""Funnel analysis for item purchases and user onboarding."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from tallybook.functions.columns import all_not_null, coalesce_zero
from tallybook.functions.dates import (
    MICROS_PER_HOUR,
    column_to_date,
    period_start,
    utc_period,
)
from tallybook.operators.joins import lookup_join
from tallybook.operators.quantiles import weighted_median
from tallybook.operators.rows import with_empty_groups
from tallybook.sources.events import (
    ADD_TO_CART,
    PURCHASE,
    SELECT_ITEM,
    USER,
    VIEW_ITEM,
    has_event_name,
)
from tallybook.storage import materialize

# Ordered steps of each funnel. ITEM_STEPS maps each count column name to its event name.
ITEM_STEPS = {
    "selected": SELECT_ITEM,
    "viewed": VIEW_ITEM,
    "carted": ADD_TO_CART,
    "purchased": PURCHASE,
}
ONBOARDING_STEPS = (
    "registration",
    "email-verification",
    "profile-completion",
    "setup-completion",
    "trial-start",
    "first-payment",
)


def most_purchased_item(events: DataFrame) -> DataFrame:
    """Return the most frequent item_name in purchases, as at most one row. Ties are broken by ascending name."""
    line_items = (
        events.filter(has_event_name(PURCHASE))
        .select(explode("items.item_name").alias("item_name"))
        .dropna()
    )
    return (
        line_items.groupBy("item_name")
        .count()
        .orderBy(desc("count"), "item_name")
        .limit(1)
        .select("item_name")
    )


def item_flags(
    events: DataFrame,
    steps: Mapping[str, str] = ITEM_STEPS,
    item: Column | str | None = None,
) -> DataFrame:
    """Explode funnel events into one row per item with a 0/1 flag per step, optionally filtered to one `item`."""
    flags = [has_event_name(step).cast("int").alias(step) for step in steps.values()]
    item_events = events.filter(has_event_name(*steps.values())).select(
        USER, explode("items.item_name").alias("item_name"), "event_name", *flags
    )
    return item_events if item is None else item_events.filter(col("item_name") == item)


def closed_item_funnel(
    events: DataFrame,
    steps: Mapping[str, str] = ITEM_STEPS,
    item: Column | str | None = None,
) -> DataFrame:
    """Count the users who completed each step and all preceding steps, regardless of event order.

    Scope "item" has one row per item, based on the events that contain it. Scope "all" is a single row in which
    the steps may involve different items. If `item` is set, both scopes are restricted to that item.
    """
    item_names = col("items.item_name")
    if item is not None:
        events = events.filter(array_contains(item_names, item))
        item_names = array(lit(item))
    # Prepend a null to each event's item names as the grouping key for the "all" scope.
    scopes = concat(array(lit(None).cast("string")), item_names)
    item_events = (
        events.filter(
            has_event_name(*steps.values())
            & all_not_null(USER)
            & (array_size("items.item_name") > 0)
        )
        .withColumn("scopes", scopes)
        .select(USER, "event_name", posexplode("scopes").alias("entry", "item_name"))
        .filter((col("entry") == 0) | all_not_null("item_name"))
    )
    step_flags = item_events.groupBy("item_name", USER).agg(
        *(F.max(has_event_name(step)).alias(name) for name, step in steps.items())
    )

    counts, reached_step = [], lit(True)
    for name in steps:
        reached_step = reached_step & col(name)
        counts.append(count_if(reached_step).alias(name))
    scoped_flags = step_flags.withColumn(
        "scope", when(all_not_null("item_name"), "item").otherwise("all")
    )
    return (
        with_empty_groups(scoped_flags, {"scope": "all"})
        .groupBy("scope", "item_name")
        .agg(*counts)
    )


def pivot_step_counts(
    activity: DataFrame,
    time_col: str,
    step_col: str,
    steps: Sequence[str] = ONBOARDING_STEPS,
    period: str = "month",
) -> DataFrame:
    """Return one row per period with any activity, with a row count column for each step."""
    counts = [
        count_if(col(step_col) == name).alias(name.replace("-", "_")) for name in steps
    ]
    period_key = period_start(column_to_date(activity, time_col), period).alias(
        f"event_{period}"
    )
    return activity.filter(all_not_null(time_col)).groupBy(period_key).agg(*counts)


def step_completion_times(
    activity: DataFrame, steps: Sequence[str] = ONBOARDING_STEPS
) -> DataFrame:
    """Return cohort_month, step_no, the `reached` timestamp and `micros` since the previous step, per user and step.

    A step is completed by its first event at or after the previous step; only completed steps are returned. Each
    step uses one join and one min aggregation, so a user's events never have to be collected in a single task.
    """
    events = activity.filter(
        col("event").isin(*steps) & all_not_null("user_id", "event_timestamp")
    )
    events = materialize(
        events.select("user_id", "event", col("event_timestamp").alias("taken")),
        "step-events",
    )
    first_ts = F.min("taken")
    first_step_by_user = events.filter(col("event") == steps[0]).groupBy("user_id")
    cohort = utc_period(first_ts, "month").alias("cohort_month")
    completions = [
        materialize(
            first_step_by_user.agg(
                cohort, first_ts.alias("reached"), lit(0).alias("micros")
            ),
            "arrivals",
        )
    ]
    for step in steps[1:]:
        step_completions = (
            lookup_join(events.filter(col("event") == step), completions[-1], "user_id")
            .filter(col("taken") >= col("reached"))
            .groupBy("user_id", "cohort_month")
            .agg(
                first_ts.alias("reached"),
                F.min(unix_micros("taken") - unix_micros("reached")).alias("micros"),
            )
        )
        completions.append(materialize(step_completions, "arrivals"))
    return reduce(
        DataFrame.union,
        (
            df.withColumn("step_no", lit(step_no))
            for step_no, df in enumerate(completions, 1)
        ),
    )


def cohort_funnel_metrics(
    activity: DataFrame, steps: Sequence[str] = ONBOARDING_STEPS
) -> DataFrame:
    """Return the user count and median hours since the previous step, per monthly cohort and step.

    step_pct is the conversion rate from the previous step, and overall_pct is the rate from the first step.
    """
    completions = step_completion_times(activity, steps).withColumn("users", lit(1))
    medians = weighted_median(
        completions, "micros", "users", ["cohort_month", "step_no"]
    )
    stats_by_step = map_from_entries(
        collect_list(struct("step_no", struct("total_weight", "median")))
    )
    cohort_steps = (
        medians.groupBy("cohort_month")
        .agg(stats_by_step.alias("by_step"))
        .select(
            "cohort_month",
            "by_step",
            posexplode(lit(list(steps))).alias("before", "step"),
        )
    )
    step_index = col("before")
    current, previous, first = (
        try_element_at("by_step", step_no)
        for step_no in (step_index + 1, step_index, lit(1))
    )
    users = coalesce_zero(current["total_weight"])
    return cohort_steps.select(
        "cohort_month",
        (step_index + 1).alias("step_no"),
        "step",
        users.alias("users"),
        (100 * users / previous["total_weight"]).alias("step_pct"),
        (100 * users / first["total_weight"]).alias("overall_pct"),
        when(step_index > 0, current["median"] / MICROS_PER_HOUR).alias("median_hours"),
    )
