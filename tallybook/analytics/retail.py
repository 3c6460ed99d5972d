"""Retail sales: clean line items and rank segments, products, customers, stores and days.

`transactions` holds raw line items, `cards` maps loyalty cards to segments, and `lines` is the output of `clean_lines`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    month,
    struct,
    try_divide,
    when,
)

from tallybook.functions.columns import ascending, descending, all_not_null, total
from tallybook.functions.dates import serial_to_date
from tallybook.functions.exact import cents, cents_to_amount, sum_money
from tallybook.operators.joins import full_join, lookup_join, with_totals
from tallybook.operators.ordering import top_rows, top_rows_per_group, with_position
from tallybook.operators.profiling import key_coverage
from tallybook.operators.rows import COPIES, count_copies
from tallybook.operators.series import fill_short_gaps, trailing_days
from tallybook.storage import materialize

CARD_KEY = "lylty_card_nbr"
TRANSACTION_COLUMNS = (
    "date_serial",
    "store_nbr",
    CARD_KEY,
    "prod_name",
    "prod_qty",
    "tot_sales",
)
SEGMENT_COLUMNS = ("lifestage", "premium_customer")
SEGMENTS = {"tier": "premium_customer", "lifestage": "lifestage"}


def join_cards_with_counts(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Join distinct line items to distinct card segments, with `copies` as the row count a plain join would produce.

    Both sides are deduplicated before the join, so duplicates cannot cause row fan-out.
    """
    lines = count_copies(
        transactions.filter(all_not_null(CARD_KEY)).select(*TRANSACTION_COLUMNS),
        "line_copies",
    )
    segments = count_copies(
        cards.filter(all_not_null(CARD_KEY)).select(CARD_KEY, *SEGMENT_COLUMNS),
        "card_copies",
    )
    copies = (col("line_copies") * col("card_copies")).alias(COPIES)
    return lookup_join(lines, segments, CARD_KEY, raw_facts=transactions).select(
        *TRANSACTION_COLUMNS, *SEGMENT_COLUMNS, copies
    )


def clean_lines(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Deduplicate line items and enrich them with customer segments. Outliers and returns are kept.

    Lines with no matching card are dropped. If a card has two distinct segment rows, its lines appear twice.
    """
    return join_cards_with_counts(transactions, cards).drop(COPIES)


def cleaning_counts(transactions: DataFrame, lines_with_counts: DataFrame) -> DataFrame:
    """Return the row_count at each cleaning `stage`: "raw", "joined" and "distinct"."""
    raw_count = transactions.agg(
        lit("raw").alias("stage"), count("*").alias("row_count")
    )
    stage_counts = lines_with_counts.agg(
        total(COPIES).alias("joined"), count("*").alias("distinct")
    )
    return raw_count.union(
        stage_counts.unpivot([], ["joined", "distinct"], "stage", "row_count")
    )


def card_coverage(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Summarize join key coverage between transactions and customer records in one row."""
    return key_coverage(transactions, cards, CARD_KEY).withColumnsRenamed(
        {
            "left_keys": "transaction_cards",
            "right_keys": "customer_cards",
            "matched_keys": "matched_cards",
            "left_only": "transaction_only",
            "right_only": "customer_only",
            "repeated_right_keys": "repeated_customer_cards",
            "unmatched_left_rows": "unmatched_lines",
        }
    )


def reconcile_cards(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Full outer join line items to card records, keeping duplicates, and label each row's match status.

    `status` is "matched", "no_card" or "unknown_card" for a line, and "unused_card" for an unmatched card record.
    """
    status = (
        when(~col("in_left"), "unused_card")
        .when(col("in_right"), "matched")
        .when(all_not_null(CARD_KEY), "unknown_card")
        .otherwise("no_card")
    )
    lines = transactions.select(*TRANSACTION_COLUMNS)
    joined = full_join(lines, cards.select(CARD_KEY, *SEGMENT_COLUMNS), CARD_KEY)
    return joined.select(
        status.alias("status"),
        CARD_KEY,
        *lines.drop(CARD_KEY).columns,
        *SEGMENT_COLUMNS,
    )


def sale_date() -> Column:
    """Convert date_serial to a date, or null if it is missing or invalid."""
    return serial_to_date("date_serial").alias("sale_date")


def sales_aggregations() -> list[Column]:
    """Return aggregate expressions for line_count and total_sales, which is summed in integer cents."""
    return [count("*").alias("line_count"), sum_money("tot_sales").alias("total_sales")]


def aggregate_sales_by(lines: DataFrame, group_key: Column | str) -> DataFrame:
    """Aggregate line count and sales for each non-null value of a column or aliased expression."""
    sales = lines.groupBy(group_key).agg(*sales_aggregations())
    return sales.filter(all_not_null(sales.columns[0]))


def segment_sales(
    lines: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Aggregate line count and sales per segment for each `dimension: column` in `segments`, in a single pass."""
    dimension_cols = [
        col(name).alias(dimension) for dimension, name in segments.items()
    ]
    unpivoted = lines.unpivot(["tot_sales"], dimension_cols, "dimension", "segment")
    return (
        unpivoted.filter(all_not_null("segment"))
        .groupBy("dimension", "segment")
        .agg(*sales_aggregations())
    )


def sales_drivers(lines: DataFrame) -> DataFrame:
    """Decompose sales into customers * frequency * quantity * price for each tier, life stage, product and store.

    The last three factors are also indexed to the chain-wide value (1). Lines with a null quantity or amount are ignored.
    """
    dimensions = {**SEGMENTS, "product": "prod_name", "store": "store_nbr"}
    dimension_cols = [
        col(name).cast("string").alias(dimension)
        for dimension, name in dimensions.items()
    ]
    metrics = (
        lines.filter(all_not_null("prod_qty", "tot_sales"))
        .withColumn("cents", cents("tot_sales"))
        .unpivot(
            [CARD_KEY, "prod_qty", "cents"],
            [*dimension_cols, lit("").alias("chain")],
            "dimension",
            "member",
        )
        .filter(all_not_null("member"))
        .groupBy("dimension", "member")
        .agg(
            count_distinct(CARD_KEY).alias("customers"),
            F.sum("prod_qty").alias("units"),
            cents_to_amount(F.sum("cents")).alias("total_sales"),
            (count("*") / count_distinct(CARD_KEY)).alias("lines_per_customer"),
            (F.sum("prod_qty") / count("*")).alias("units_per_line"),
            try_divide(cents_to_amount(F.sum("cents")), F.sum("prod_qty")).alias(
                "price_per_unit"
            ),
        )
    )
    metrics = materialize(metrics, "sales-drivers")
    is_chain = col("dimension") == "chain"
    factors = {
        "frequency": "lines_per_customer",
        "quantity": "units_per_line",
        "price": "price_per_unit",
    }
    chain_metrics = metrics.filter(is_chain).select(
        *(col(name).alias(factor) for factor, name in factors.items())
    )
    indexes = (
        try_divide(name, factor).alias(f"{factor}_index")
        for factor, name in factors.items()
    )
    return with_totals(metrics.filter(~is_chain), chain_metrics).select(
        *metrics.columns, *indexes
    )


def top_lines_by_amount(lines: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` lines by amount for outlier inspection. Ties are broken by the remaining columns."""
    tiebreakers = [name for name in lines.columns if name != "tot_sales"]
    return top_rows(lines, descending("tot_sales") + ascending(*tiebreakers), k)


def rank_by_sales(lines: DataFrame, by: str, k: int, worst: bool = False) -> DataFrame:
    """Return the top `k` values of `by` by sales, or the bottom `k` if `worst`. Ties are broken by ascending `by`."""
    direction = ascending if worst else descending
    return top_rows(
        aggregate_sales_by(lines, by), direction("total_sales") + ascending(by), k
    )


def top_customer_lines(
    transactions: DataFrame, cards: DataFrame, k: int = 1
) -> DataFrame:
    """Return all cleaned lines for the top `k` cards by sales.

    The top card numbers are collected and used to filter both scans, so only their lines are cleaned a second time.
    """
    top_cards = (
        rank_by_sales(clean_lines(transactions, cards), CARD_KEY, k)
        .agg(collect_list(CARD_KEY))
        .first()[0]
    )
    is_top_card = col(CARD_KEY).isin(top_cards)
    return clean_lines(transactions.filter(is_top_card), cards.filter(is_top_card))


def product_rankings(lines: DataFrame, k: int = 15) -> DataFrame:
    """Return three rankings of `k` products: "most_lines", "top_sales" and "bottom_sales".

    line_count is the number of lines with a non-null quantity, not the number of units.
    """
    products = (
        lines.filter(all_not_null("prod_name"))
        .groupBy("prod_name")
        .agg(
            count("prod_qty").alias("line_count"),
            total(cents("tot_sales")).alias("cents"),
        )
    )
    sales = col("cents")
    scores = [
        col("line_count").alias("most_lines"),
        sales.alias("top_sales"),
        (-sales).alias("bottom_sales"),
    ]
    scored = products.unpivot(products.columns, scores, "ranking", "score")
    ranked = top_rows_per_group(
        scored, ["ranking"], descending("score") + ascending("prod_name"), k
    )
    return ranked.select(
        "ranking",
        "place",
        "prod_name",
        "line_count",
        cents_to_amount("cents").alias("total_sales"),
    )


def rank_all_by_sales(lines: DataFrame, by: str) -> DataFrame:
    """Return sales for every value of `by`, with its descending rank (place) and ascending rank (place_from_bottom).

    In both rankings, ties are broken by ascending `by`.
    """
    sales = aggregate_sales_by(lines, by).drop("line_count")
    ranked_desc = with_position(
        sales, descending("total_sales") + ascending(by), "place"
    )
    return with_position(ranked_desc, ascending("total_sales", by), "place_from_bottom")


def daily_sales_vs_baseline(
    lines: DataFrame, baseline_days: int = 28, max_gap_days: int = 7
) -> DataFrame:
    """Compare each day's sales with the moving average of the preceding `baseline_days`.

    Gaps of up to `max_gap_days` are treated as closures and filled with 0; longer gaps are treated as missing data.
    Window functions run on one row per day, regardless of the number of lines.
    """
    daily = (
        lines.groupBy(sale_date())
        .agg(total(cents("tot_sales")).alias("cents"))
        .filter(all_not_null("sale_date"))
    )
    gap_filled = fill_short_gaps(daily, "sale_date", "cents", max_gap_days)
    baseline = avg("cents").over(
        trailing_days("sale_date", baseline_days, by=[], lag=1)
    )
    return gap_filled.select(
        "sale_date",
        cents_to_amount("cents").alias("total_sales"),
        cents_to_amount(baseline).alias("baseline"),
        try_divide("cents", baseline).alias("ratio"),
    )


def sales_by_dimension(lines: DataFrame) -> DataFrame:
    """Aggregate line count and sales by tier, life stage, product, customer, store, month of year and day in one pass.

    `member` is the dimension value as a string. For numeric dimensions, `number` holds the same value as a sort key.
    """
    string_dims = {
        "tier": "premium_customer",
        "lifestage": "lifestage",
        "product": "prod_name",
        "day": "sale_date",
    }
    numeric_dims = {
        "customer": CARD_KEY,
        "store": "store_nbr",
        "month": "month_of_year",
    }
    dimension_structs = [
        struct(
            lit(dimension).alias("dimension"),
            col(name).cast("string").alias("member"),
            (col(name) if dimension in numeric_dims else lit(None))
            .cast("long")
            .alias("number"),
        )
        for dimension, name in {**string_dims, **numeric_dims}.items()
    ]
    lines_with_dates = lines.withColumn("sale_date", sale_date()).withColumn(
        "month_of_year", month("sale_date")
    )
    return (
        lines_with_dates.select("tot_sales", inline(array(*dimension_structs)))
        .filter(all_not_null("member"))
        .groupBy("dimension", "member", "number")
        .agg(*sales_aggregations())
    )


def best_and_worst(sales: DataFrame) -> DataFrame:
    """Return the members with the highest and lowest sales in each dimension of `sales_by_dimension`."""
    scores = [col("total_sales").alias("best"), (-col("total_sales")).alias("worst")]
    scored = sales.unpivot(sales.columns, scores, "side", "score")
    extremes = top_rows_per_group(
        scored,
        ["dimension", "side"],
        descending("score") + ascending("number", "member"),
        1,
    )
    return extremes.select("dimension", "side", "member", "total_sales")
