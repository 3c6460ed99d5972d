"""Market basket analysis. `events` is the flattened events DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    explode,
    posexplode,
    size,
)

from tallybook.operators.joins import lookup_join, with_totals
from tallybook.operators.partitioning import repartition_evenly
from tallybook.operators.rows import COPIES, count_copies
from tallybook.sources.events import PURCHASE, has_event_name
from tallybook.storage import materialize


def item_affinities(events: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, confidence in both directions and lift for each pair of co-purchased items.

    A basket is the set of item names in a purchase. Identical baskets are aggregated before pairs are generated.
    """
    item_names = array_sort(array_distinct(array_compact("items.item_name"))).alias(
        "names"
    )
    purchases = (
        events.filter(has_event_name(PURCHASE))
        .select(item_names)
        .filter(size("names") > 0)
    )
    baskets = materialize(count_copies(purchases), "baskets")
    item_counts = (
        baskets.select(explode("names").alias("item"), COPIES)
        .groupBy("item")
        .agg(F.sum(COPIES).alias("baskets"))
    )
    item_counts = materialize(item_counts, "item-baskets")

    remaining_items = F.slice("names", col("place") + 2, size("names"))
    pairs = (
        repartition_evenly(baskets, "names")
        .select("names", COPIES, posexplode("names").alias("place", "item_a"))
        .select("item_a", explode(remaining_items).alias("item_b"), COPIES)
        .groupBy("item_a", "item_b")
        .agg(F.sum(COPIES).alias("together"))
    )
    pair_stats = pairs
    for side in "ab":
        pair_stats = lookup_join(
            pair_stats,
            item_counts.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
            raw_facts=pairs,
        )
    confidence_a_to_b = col("together") / col("baskets_a")
    confidence_b_to_a = col("together") / col("baskets_b")
    return with_totals(
        pair_stats, baskets.agg(F.sum(COPIES).alias("all_baskets"))
    ).select(
        "item_a",
        "item_b",
        "together",
        "baskets_a",
        "baskets_b",
        confidence_a_to_b.alias("a_to_b"),
        confidence_b_to_a.alias("b_to_a"),
        (confidence_a_to_b * col("all_baskets") / col("baskets_b")).alias("lift"),
    )
