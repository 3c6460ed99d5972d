"""Monthly recurring revenue (MRR) from payments.

`payments` has user_id, game_name, payment_date and revenue_amount_usd. A subscription is keyed by user and game,
and a month counts as paid if it has any payment, regardless of amount. Payments are aggregated by month first, so
each subscription's window partition has at most one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    product,
    struct,
    trunc,
    try_divide,
    when,
)

from tallybook.functions.columns import all_not_null, coalesce_zero, sort_key
from tallybook.functions.dates import periods_between
from tallybook.operators.joins import with_totals
from tallybook.operators.series import with_date_gaps

SUBSCRIPTION_KEYS = ("user_id", "game_name")
PROFILE_COLUMNS = ("language", "has_older_device_model", "age")

# The ledger's revenue types.
MRR = "MRR"
NEW = "New MRR"
REACTIVATION = "back_from_churn_revenue"
EXPANSION = "Expansion MRR"
CONTRACTION = "Contraction MRR"
CHURNED = "Churned revenue"


def monthly_revenue(
    payments: DataFrame, keys: Sequence[str] = SUBSCRIPTION_KEYS
) -> DataFrame:
    """Sum payments into `amount` by `keys` and revenue_month. Payments with a null user, date or amount are ignored."""
    return (
        payments.filter(all_not_null("user_id", "payment_date", "revenue_amount_usd"))
        .groupBy(*keys, trunc("payment_date", "month").alias("revenue_month"))
        .agg(F.sum("revenue_amount_usd").alias("amount"))
    )


def deduplicate_profiles(
    profiles: DataFrame, attributes: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Keep the first profile per user, ordered by `attributes`, so that joins cannot double-count revenue."""
    deduped = (
        profiles.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.min(sort_key(*attributes)).alias("first"))
    )
    return deduped.select(
        "user_id", *(col("first")[name].alias(name) for name in attributes)
    )


def _lapses(keys: Sequence[str]) -> Column:
    """Return whether the next calendar month is unpaid. Always true for the last month in the data."""
    next_paid_month = lead("revenue_month").over(
        Window.partitionBy(*keys).orderBy("revenue_month")
    )
    return ~next_paid_month.eqNullSafe(add_months("revenue_month", 1))


def compute_mrr_movements(
    monthly: DataFrame, keys: Sequence[str] = SUBSCRIPTION_KEYS
) -> DataFrame:
    """Convert `monthly_revenue` output into ledger rows with a revenue_type. Extra columns are passed through.

    Each paid month emits an MRR row, plus a new, reactivation, expansion or contraction row for any change from
    the previous month. A month that is not renewed also emits a churn row dated the following month.
    """
    subscription_window = Window.partitionBy(*keys).orderBy("revenue_month")
    month = col("revenue_month")
    amount = col("amount")
    window_cols = {
        "_previous_month": lag(month).over(subscription_window),
        "_change": (amount - lag(amount).over(subscription_window)).cast(
            monthly.schema["amount"].dataType
        ),
        "_lapses": _lapses(keys),
    }
    change = col("_change")

    def build_entry(
        revenue_type: str, value: Column, entry_month: Column = month
    ) -> Column:
        return struct(
            entry_month.alias("revenue_month"),
            lit(revenue_type).alias("revenue_type"),
            value.alias("amount"),
        )

    movement_entry = (
        when(col("_previous_month").isNull(), build_entry(NEW, amount))
        .when(
            add_months("_previous_month", 1) < month, build_entry(REACTIVATION, amount)
        )
        .when(change > 0, build_entry(EXPANSION, change))
        .when(change < 0, build_entry(CONTRACTION, change))
    )
    churn_entry = when(
        col("_lapses"), build_entry(CHURNED, -amount, add_months(month, 1))
    )
    passthrough_cols = [
        name
        for name in monthly.columns
        if name not in (*keys, "revenue_month", "amount")
    ]
    return (
        monthly.withColumns(window_cols)
        .select(
            *keys,
            *passthrough_cols,
            inline(array(build_entry(MRR, amount), movement_entry, churn_entry))
        )
        .filter(all_not_null("revenue_type"))
        .select("revenue_month", *keys, "revenue_type", "amount", *passthrough_cols)
    )


def revenue_ledger(
    payments: DataFrame,
    profiles: DataFrame | None = None,
    keys: Sequence[str] = SUBSCRIPTION_KEYS,
) -> DataFrame:
    """Build the `compute_mrr_movements` ledger from payments, adding payer attributes if `profiles` is given."""
    monthly = monthly_revenue(payments, keys)
    if profiles is not None:
        # Joining before the window lets both steps share one shuffle by user.
        monthly = monthly.join(deduplicate_profiles(profiles), "user_id", "left")
    return compute_mrr_movements(monthly, keys)


def _sum_amount_where(condition: Column) -> Column:
    return coalesce_zero(F.sum(when(condition, col("amount"))))


def mrr_bridge(ledger: DataFrame) -> DataFrame:
    """Summarize a ledger by month into opening MRR, the five movement types and closing MRR."""
    revenue_types = {
        "new_mrr": NEW,
        "returned_mrr": REACTIVATION,
        "expansion_mrr": EXPANSION,
        "contraction_mrr": CONTRACTION,
        "churned_mrr": CHURNED,
        "mrr": MRR,
    }
    monthly = ledger.groupBy("revenue_month").agg(
        *(
            _sum_amount_where(col("revenue_type") == revenue_type).alias(name)
            for name, revenue_type in revenue_types.items()
        )
    )
    # lag is safe across gaps: the month after a paid month always has a row, so the row before a gap has zero MRR.
    opening_mrr = coalesce_zero(lag("mrr").over(Window.orderBy("revenue_month")))
    return monthly.select(
        "revenue_month", opening_mrr.alias("opening_mrr"), *revenue_types
    )


def churn_by_segment(
    payments: DataFrame, profiles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute payer count, MRR, revenue per payer and next-month churn by month and payer segment.

    Revenue is aggregated across games, so switching games does not count as churn.
    """
    monthly = monthly_revenue(payments, ["user_id"]).join(
        deduplicate_profiles(profiles, by), "user_id", "left"
    )
    payer_count = count("*")
    churn_count = count_if("lapses")
    return (
        monthly.withColumn("lapses", _lapses(["user_id"]))
        .groupBy("revenue_month", *by)
        .agg(
            payer_count.alias("payers"),
            F.sum("amount").alias("mrr"),
            (F.sum("amount").cast("double") / payer_count).alias("arppu"),
            churn_count.alias("churning_payers"),
            _sum_amount_where(col("lapses")).alias("churning_mrr"),
            (churn_count * 100 / payer_count).alias("churn_pct"),
        )
    )


def payer_tenure(payments: DataFrame) -> DataFrame:
    """Return each payer's first and last payment dates and the tenure between them, in days and in months plus days."""
    date_ranges = (
        payments.filter(all_not_null("user_id", "payment_date"))
        .groupBy("user_id")
        .agg(
            F.min("payment_date").alias("first_date"),
            F.max("payment_date").alias("last_date"),
        )
    )
    return with_date_gaps(date_ranges, "first_date", "last_date")


def survival_curves(
    payments: DataFrame, by: Sequence[str] = ("game_name",)
) -> DataFrame:
    """Compute Kaplan-Meier curves for spells (a user's consecutive paid months) by group and month_no.

    `spells` counts the spells reaching that month and `arppu` is their mean revenue in it. `ended` counts those that
    then churn; `running` counts those right-censored in the data's last month, which are not churn. `survival` is the
    probability of reaching the month, and expected_revenue is a new spell's expected cumulative revenue through it.
    """
    monthly = monthly_revenue(payments, ["user_id", *by])
    monthly = with_totals(
        monthly, monthly.agg(F.max("revenue_month").alias("last_month"))
    )
    user_window = Window.partitionBy("user_id", *by).orderBy("revenue_month")
    month = col("revenue_month")
    is_spell_start = ~lag(month).over(user_window).eqNullSafe(add_months(month, -1))
    spell_start_month = F.max(when(col("begins"), month)).over(user_window)
    is_censored = month == col("last_month")
    life_table = (
        monthly.withColumns(
            {"begins": is_spell_start, "lapses": _lapses(["user_id", *by])}
        )
        .withColumn("month_no", periods_between(spell_start_month, month, "month") + 1)
        .groupBy(*by, "month_no")
        .agg(
            count("*").alias("spells"),
            count_if(col("lapses") & ~is_censored).alias("ended"),
            count_if(is_censored).alias("running"),
            (F.sum("amount").cast("double") / count("*")).alias("arppu"),
        )
    )
    curve_window = Window.partitionBy(*by).orderBy("month_no")
    renewal_rate = 1 - try_divide("ended", col("spells") - col("running"))
    survival = coalesce(
        product(renewal_rate).over(
            curve_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(1.0),
    )
    expected_revenue = F.sum(col("survival") * col("arppu")).over(curve_window)
    return life_table.withColumn("survival", survival).withColumn(
        "expected_revenue", expected_revenue
    )
