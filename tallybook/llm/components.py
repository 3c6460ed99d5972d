"""Connected components of a graph given as a (doc_id, other_id) edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, when

from tallybook.operators.joins import lookup_join
from tallybook.storage import Materializer


def find_forest_roots(forest: DataFrame, store: Materializer) -> DataFrame:
    """Resolve each doc_id to its root in a materialized forest where other_id is the parent.

    Uses pointer jumping, which halves the depth on each iteration.
    """
    while True:
        parents = forest.select(
            col("doc_id").alias("other_id"), col("other_id").alias("above")
        )
        with_grandparents = store(lookup_join(forest, parents, "other_id", "left"))
        if with_grandparents.filter(col("above").isNotNull()).isEmpty():
            return forest
        forest = with_grandparents.select(
            "doc_id", coalesce("above", "other_id").alias("other_id")
        )


def connected_components(raw_edges: DataFrame, store: Materializer) -> DataFrame:
    """Return doc_id and component_id (the smallest reachable id) for every node except each component's smallest.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a star forest. Neither step
    increases the edge count or collects a node's neighbours in a single task.
    """
    endpoints = greatest("doc_id", "other_id").alias("high"), F.least(
        "doc_id", "other_id"
    ).alias("low")
    high = col("high")
    low = col("low")
    least = col("least")
    edges = store(raw_edges.select(*endpoints).filter(high != low).distinct())
    while not _is_star_forest(edges):
        minima = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = store(
            lookup_join(edges, minima, "low", "left").select(
                high, coalesce(least, low).alias("low")
            )
        )
        small_star = lookup_join(
            large_star, _min_neighbours(large_star), "high"
        ).select(
            when(low == least, high).otherwise(low).alias("high"), least.alias("low")
        )
        edges = store(small_star.distinct())
    return edges.select(high.alias("doc_id"), low.alias("component_id"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
