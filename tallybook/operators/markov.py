"""Removal effects in an absorbing first-order Markov chain.

Let V[a, b] be the expected number of visits to b on a path starting at a. Redirecting all transitions into state c to
failure loses exactly the paths that reach c and then succeed, with probability V[start, c] / V[c, c] * V[c, success].
These three entries per state therefore determine every removal effect.

V is the fundamental matrix, the inverse of I minus the transition matrix. It is computed in tiles, so each task holds
only the transitions between two bounded sets of states, and the result is exact even for cycles with a very low exit
probability. The cost is quadratic in the number of states, or cubic if the matrix is dense.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, try_divide, when

from tallybook.functions.columns import total
from tallybook.operators.joins import lookup_join, with_totals
from tallybook.operators.ordering import with_position
from tallybook.operators.rows import with_empty_groups
from tallybook.operators.tiles import identity_minus, invert
from tallybook.storage import materialize, scratch_space

STATES_PER_TILE = 512

_START, _SUCCESS = 0, 1
_INVERSE_ENTRY_COLUMNS = ("from_start", "from_itself", "to_success")


def compute_removal_effects(
    transitions: DataFrame,
    start: str,
    success: str,
    states_per_tile: int = STATES_PER_TILE,
) -> DataFrame:
    """Return the base_probability of success and, per intermediate state, its relative drop if that state is removed.

    `transitions` has one row per from_state and to_state (both strings), with the transition count over completed
    paths in `moves`. removal_effect is null if no path succeeds. `states_per_tile` must be at least 2 and does not
    affect the result.
    """
    state = col("state")
    outgoing = transitions.select(col("from_state").alias("state"), "moves")
    by_state = with_empty_groups(
        outgoing, {"state": start}, {"state": success}
    ).groupBy("state")
    # The most frequent states are eliminated last, which delays fill-in of the tiles of rare states.
    sort_order = [state != start, state != success, desc("departures"), state]
    with scratch_space(transitions.sparkSession, "markov") as checkpoint:
        ranked = with_position(
            by_state.agg(F.sum("moves").alias("departures")), sort_order, "number"
        )
        states = checkpoint(ranked.withColumn("number", col("number") - 1))
        tile_size = min(num_states := states.count(), states_per_tile)
        with_source = lookup_join(
            transitions, states.toDF("from_state", "departures", "row"), "from_state"
        )
        probs = lookup_join(
            with_source,
            states.select("state", "number").toDF("to_state", "column"),
            "to_state",
        )
        probs, grid_size = probs.withColumn(
            "value", col("moves") / col("departures")
        ), ceil(num_states / tile_size)
        inverse = invert(
            checkpoint(identity_minus(probs, tile_size, grid_size)),
            tile_size,
            grid_size,
            checkpoint,
        )
        visits = materialize(
            _extract_inverse_entries(inverse, tile_size).join(states, "number"),
            "visits",
        )
    baseline = visits.where(col("number") == _START).agg(
        total("to_success").alias("base_probability")
    )
    lost_probability = col("from_start") / col("from_itself") * col("to_success")
    return with_totals(visits.where(col("number") > _SUCCESS), baseline).select(
        "state",
        "base_probability",
        try_divide(lost_probability, "base_probability").alias("removal_effect"),
    )


def _extract_inverse_entries(inverse: DataFrame, tile_size: int) -> DataFrame:
    """Extract the start-row, diagonal and success-column entries of the inverse for each state `number`."""

    def extract_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, j, tile_bytes in batch.itertuples(index=False):
                tile = np.frombuffer(tile_bytes).reshape(tile_size, tile_size)
                slices = (
                    (i == 0, j, tile[_START]),
                    (i == j, i, tile.diagonal()),
                    (j == 0, i, tile[:, _SUCCESS]),
                )
                for entry_name, (in_tile, tile_index, values) in zip(
                    _INVERSE_ENTRY_COLUMNS, slices
                ):
                    if in_tile:
                        state_ids = tile_index * tile_size + np.arange(tile_size)
                        yield pd.DataFrame(
                            {"number": state_ids, "figure": entry_name, "value": values}
                        )

    tiles = inverse.where((col("i") == col("j")) | (least("i", "j") == 0))
    aggs = (
        total(when(col("figure") == name, col("value"))).alias(name)
        for name in _INVERSE_ENTRY_COLUMNS
    )
    return (
        tiles.mapInPandas(extract_entries, "number bigint, figure string, value double")
        .groupBy("number")
        .agg(*aggs)
    )
