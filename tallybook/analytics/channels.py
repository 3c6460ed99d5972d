"""Traffic channel conversion and attribution. `events` is the flattened events DataFrame throughout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    substr,
    try_divide,
    unix_micros,
    when,
)

from tallybook.analytics.sessions import session_landings
from tallybook.functions.columns import ascending, all_not_null, total
from tallybook.functions.dates import utc_day
from tallybook.functions.exact import percent
from tallybook.operators.joins import lookup_join, with_totals
from tallybook.operators.markov import compute_removal_effects
from tallybook.operators.nesting import concat_in_order
from tallybook.operators.ordering import with_running_aggregates
from tallybook.sources.events import (
    ADD_PAYMENT_INFO,
    ADD_TO_CART,
    PURCHASE,
    SESSION_START,
    USER,
    filter_buyer_purchases,
    count_events_by_name,
    has_event_name,
)
from tallybook.storage import materialize

DAY_CHANNEL_KEYS = ("event_day", "source", "medium", "campaign")
UNKNOWN_CHANNEL = "(unknown)"
PATH_SEPARATOR = " > "

# States of the attribution Markov chain. Channel names are prefixed so they cannot collide with the reserved states.
_START = "start"
_BOUGHT = "bought"
_LOST = "lost"
_CHANNEL_MARK = "@"


def channel_conversion(
    events: DataFrame, checkout_event: str = ADD_PAYMENT_INFO
) -> DataFrame:
    """Count sessions, users, cart adds, checkouts and purchases per UTC day and channel, with conversion rates.

    Rates are events per 100 users, so they can exceed 100.
    """
    steps = {
        "cart_adds": ADD_TO_CART,
        "checkouts": checkout_event,
        "purchases": PURCHASE,
    }
    # Each session belongs to one user, so aggregate in two stages to avoid duplicating the input per distinct count.
    per_user = (
        events.withColumn("event_day", utc_day("event_ts"))
        .groupBy(*DAY_CHANNEL_KEYS, USER)
        .agg(
            count_distinct("session_id").alias("sessions"), *count_events_by_name(steps)
        )
    )
    counts = per_user.groupBy(*DAY_CHANNEL_KEYS).agg(
        total(when(all_not_null(USER), col("sessions"))).alias("sessions"),
        count(USER).alias("users"),
        *(F.sum(name).alias(name) for name in steps),
    )
    rates = {
        "cart_pct": "cart_adds",
        "checkout_pct": "checkouts",
        "purchase_pct": "purchases",
    }
    return counts.withColumns(
        {rate_col: percent(count_col, "users") for rate_col, count_col in rates.items()}
    )


def session_conversion(
    events: DataFrame, checkout_event: str = ADD_PAYMENT_INFO
) -> DataFrame:
    """Count sessions with a cart add, checkout and purchase, grouped by session start day and channel.

    Unlike `channel_conversion`, each session is counted once and attributed to its start, so rates cannot exceed 100.
    """
    steps = {"cart": ADD_TO_CART, "checkout": checkout_event, "purchase": PURCHASE}
    sessions = session_landings(
        events.withColumn("event_day", utc_day("event_ts")), DAY_CHANNEL_KEYS, steps
    )
    counts = sessions.groupBy(*DAY_CHANNEL_KEYS).agg(
        count("*").alias("sessions"),
        *(count_if(col(step) > 0).alias(f"{step}_sessions") for step in steps),
    )
    return counts.withColumns(
        {f"{step}_pct": percent(f"{step}_sessions", "sessions") for step in steps}
    )


def buyers_by_channel(events: DataFrame) -> DataFrame:
    """Count distinct buyers per medium, campaign and source. Buyers count in every channel they purchased through."""
    purchases = events.filter(has_event_name(PURCHASE))
    return purchases.groupBy("medium", "campaign", "source").agg(
        count_distinct(USER).alias("buyers")
    )


def build_journeys(events: DataFrame, channel_col: str = "medium") -> DataFrame:
    """Return each visitor's session starts in order, up to and including a row for their first purchase.

    `channel` is null on the purchase row. `previous` is the previous row's channel, and `is_last` flags the
    end of a non-converting journey. A high-volume visitor's rows are spread across tasks to avoid skew.
    """
    touchpoints = (
        events.filter(
            has_event_name(SESSION_START, PURCHASE) & all_not_null(USER, "event_ts")
        )
        .select(
            USER,
            unix_micros("event_ts").alias("micros"),
            when(
                has_event_name(SESSION_START),
                coalesce(channel_col, lit(UNKNOWN_CHANNEL)),
            ).alias("channel"),
        )
        .withColumns(
            {"marks": lit(1), "purchases": col("channel").isNull().cast("int")}
        )
    )
    # Null channels sort last, so a session start precedes a purchase with the same timestamp.
    ordered = with_running_aggregates(
        touchpoints,
        ascending("micros", "channel"),
        [USER],
        sums=["marks", "purchases"],
        carries={"previous": "channel"},
    )
    is_last = all_not_null("channel") & (col("marks_before") + 1 == col("marks_total"))
    return ordered.filter(col("purchases_before") == 0).withColumn("is_last", is_last)


def filter_to_first_purchase(
    events: DataFrame, channel_col: str = "medium"
) -> DataFrame:
    """Return each buyer's session starts and purchases at or before their first purchase timestamp."""
    first_purchases = (
        filter_buyer_purchases(events)
        .groupBy(USER)
        .agg(F.min("event_ts").alias("first_purchase"))
    )
    touchpoints = events.filter(
        has_event_name(SESSION_START, PURCHASE) & all_not_null(USER)
    ).select(USER, "event_ts", "event_name", channel_col)
    return lookup_join(touchpoints, first_purchases, USER).filter(
        col("event_ts") <= col("first_purchase")
    )


def _is_channel_change() -> Column:
    return ~col("channel").eqNullSafe(col("previous"))


def paths_to_purchase(events: DataFrame, channel_col: str = "medium") -> DataFrame:
    """Count buyers per conversion path, the sequence of channels before their first purchase.

    Consecutive visits from the same channel are collapsed. Buyers with no prior visit have a null path.
    """
    buyer_journeys = build_journeys(
        filter_to_first_purchase(events, channel_col), channel_col
    )
    paths = concat_in_order(
        buyer_journeys,
        [USER],
        when(_is_channel_change(), col("channel")),
        PATH_SEPARATOR,
    )
    return paths.groupBy(col("joined").alias("path")).agg(count("*").alias("buyers"))


def channel_moves(events: DataFrame, channel_col: str = "medium") -> DataFrame:
    """Count transitions per (from_state, to_state). A state is "start", "bought", "lost" or "@<channel>"."""

    def state_expr(col_name: str, default_state: str) -> Column:
        return coalesce(concat(lit(_CHANNEL_MARK), col_name), lit(default_state))

    def transition_struct(source: Column, target: Column) -> Column:
        return struct(source.alias("from_state"), target.alias("to_state"))

    current_state = state_expr("channel", _BOUGHT)
    incoming = when(
        _is_channel_change(),
        transition_struct(state_expr("previous", _START), current_state),
    )
    drop_off = when(col("is_last"), transition_struct(current_state, lit(_LOST)))
    transitions = (
        build_journeys(events, channel_col)
        .select(inline(array(incoming, drop_off)))
        .filter(all_not_null("from_state"))
    )
    return transitions.groupBy("from_state", "to_state").agg(count("*").alias("moves"))


def removal_effect_attribution(
    events: DataFrame, channel_col: str = "medium"
) -> DataFrame:
    """Attribute buyers to channels in proportion to each channel's removal effect.

    All journeys together define a first-order Markov chain. A channel's removal_effect is the relative drop in
    conversion probability (base_probability) when every transition into that channel is redirected to "lost".
    """
    transitions = materialize(channel_moves(events, channel_col), "channel-moves")
    effects = compute_removal_effects(transitions, _START, _BOUGHT)
    effects = with_totals(
        effects, effects.agg(F.sum("removal_effect").alias("all_effects"))
    )
    effects = with_totals(
        effects,
        transitions.filter(col("to_state") == _BOUGHT).agg(
            F.sum("moves").alias("buyers")
        ),
    )
    return effects.select(
        substr("state", lit(len(_CHANNEL_MARK) + 1)).alias("channel"),
        "base_probability",
        "removal_effect",
        try_divide(col("buyers") * col("removal_effect"), "all_effects").alias(
            "credited_buyers"
        ),
    )
