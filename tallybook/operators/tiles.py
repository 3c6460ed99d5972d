"""Distributed matrix inversion by block Gauss-Jordan elimination over square tiles.

A tile DataFrame has the columns i, j and `numbers`, the tile's doubles in row-major order. All-zero tiles are omitted,
so a sparse matrix stays cheap until elimination causes fill-in. A task operates on at most three tiles at a time.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tallybook.functions.exact import integer_divide
from tallybook.operators.partitioning import task_count
from tallybook.storage import Materializer

_TILES_SCHEMA = "i bigint, j bigint, numbers binary"


def identity_minus(
    entries_df: DataFrame, tile_size: int, tiles_per_side: int
) -> DataFrame:
    """Build the tiles of I - M, each `tile_size` rows square, from the (row, column, value) entries of M."""

    def build_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        tile = np.eye(tile_size) * (key[0] == key[1])
        np.subtract.at(
            tile, (pdf["row"] % tile_size, pdf["column"] % tile_size), pdf["value"]
        )
        return pd.DataFrame([(*key, tile.tobytes())])

    diagonal_zeros_df = entries_df.sparkSession.range(
        0, tiles_per_side * tile_size, tile_size, numPartitions=1
    ).select("id", "id", lit(0.0))
    tile_indices = {
        "i": integer_divide(col("row"), tile_size),
        "j": integer_divide(col("column"), tile_size),
    }
    indexed_df = (
        entries_df.select("row", "column", "value")
        .union(diagonal_zeros_df)
        .withColumns(tile_indices)
    )
    return indexed_df.groupBy("i", "j").applyInPandas(build_tile, _TILES_SCHEMA)


def invert(
    tiles_df: DataFrame, tile_size: int, tiles_per_side: int, store: Materializer
) -> DataFrame:
    """Invert a matrix that needs no pivoting, such as I - M where M holds a Markov chain's transition probabilities.

    Runs one elimination step per diagonal tile, from last to first. A singular matrix fails the job.
    """

    def normalize(pivot: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        return np.linalg.inv(pivot) if own is None else np.linalg.solve(pivot, own)

    def eliminate(
        own: np.ndarray | float = 0.0,
        left: np.ndarray | None = None,
        top: np.ndarray | None = None,
    ):
        return own if left is None or top is None else own - left @ top

    i = col("i")
    j = col("j")
    all_indices = explode(sequence(lit(0), lit(tiles_per_side - 1).cast("bigint")))
    for k in reversed(range(tiles_per_side)):
        pivot_row_df = tiles_df.where(i == k)
        other_rows_df = tiles_df.where(i != k)
        pivots_df = (
            pivot_row_df.where(j == k)
            .withColumn("j", all_indices)
            .join(pivot_row_df.select("j"), "j", "left_semi")
        )
        tiles_df = pivot_row_df = store(
            _combine_tiles(
                normalize,
                tile_size,
                tiles_per_side,
                pivot=pivots_df,
                own=pivot_row_df.where(j != k),
            )
        )
        if tiles_per_side > 1:
            left_df = other_rows_df.where(j == k).withColumn("j", all_indices)
            top_df = pivot_row_df.withColumn("i", all_indices).where(i != k)
            tiles_df = pivot_row_df.union(
                store(
                    _combine_tiles(
                        eliminate,
                        tile_size,
                        tiles_per_side,
                        own=other_rows_df.where(j != k),
                        left=left_df,
                        top=top_df,
                    )
                )
            )
    return tiles_df


def _combine_tiles(
    func: Callable[..., np.ndarray],
    tile_size: int,
    tiles_per_side: int,
    **tiles_by_role: DataFrame
) -> DataFrame:
    """Apply `func` at each (i, j), passing the input tiles at that position as keyword arguments named by role."""

    def combine(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        operands = {
            role: np.frombuffer(buffer).reshape(tile_size, tile_size)
            for role, buffer in zip(pdf["role"], pdf["numbers"])
        }
        tile = func(**operands)
        return pd.DataFrame(
            [(*key, tile.tobytes())] if np.any(tile) else [],
            columns=["i", "j", "numbers"],
        )

    tagged_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("role", lit(role)) for role, df in tiles_by_role.items()),
    )
    partitioned_df = tagged_df.repartition(
        min(tiles_per_side**2, task_count(tagged_df.sparkSession)), "i", "j"
    )
    return partitioned_df.groupBy("i", "j").applyInPandas(combine, _TILES_SCHEMA)
