"""Collect rows into sorted arrays and explode delimited strings into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    flatten,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tallybook.functions.columns import ascending, coalesce_zero, sort_key
from tallybook.functions.exact import integer_divide
from tallybook.functions.text import pieces
from tallybook.operators.ordering import RANGE, SEQUENCE


def _collect_sorted(fields: Sequence[str]) -> Column:
    sorted_structs = sort_array(collect_list(sort_key(*fields)))
    return arrays_zip(*(sorted_structs[name].alias(name) for name in fields))


def collect_sorted_parts(
    df: DataFrame, by: Sequence[str], fields: Sequence[str], part: Column
) -> DataFrame:
    """Collect the rows of each group and `part` into `entries`, a struct array sorted by `fields`, nulls last.

    `part` splits a large group across tasks and must ascend with `fields`, e.g. the minute of an event.
    """
    return df.groupBy(*by, part.alias("part")).agg(
        _collect_sorted(fields).alias("entries")
    )


def nest(
    df: DataFrame,
    by: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    part: Column,
) -> DataFrame:
    """Concatenate the arrays from `collect_sorted_parts` into one sorted array per group.

    Each group must fit in a single value. Use `nest_in_pages` for groups that may be too large.
    """
    sorted_parts = sort_array(collect_list(struct(sort_key("part"), "entries")))
    return (
        collect_sorted_parts(df, by, fields, part)
        .groupBy(*by)
        .agg(flatten(sorted_parts["entries"]).alias(output_col))
    )


def nest_in_pages(
    df: DataFrame,
    by: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    part: Column,
    page_size: int,
) -> DataFrame:
    """Like `nest`, but paginate each group's entries into one row per `page`.

    Each entry starts with entry_no, its position in the group: its row number within its part plus the sizes of all
    preceding parts. No task or row has to hold an entire large group, and no entries are dropped.
    """
    # Wrap the join key in a struct so that null group keys still match.
    keyed_df = df.select(
        struct(struct(*by).alias("group"), part.alias("part")).alias("_key"), *fields
    )
    group_window = Window.partitionBy("_key.group").orderBy(*ascending("_key.part"))
    offset = coalesce_zero(
        F.sum("count").over(group_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    offsets_df = (
        keyed_df.groupBy("_key").count().select("_key", offset.alias("_offset"))
    )
    position_in_part = row_number().over(
        Window.partitionBy("_key").orderBy(*ascending(*fields))
    )
    entry_no = (col("_offset") + position_in_part).alias("entry_no")
    numbered_df = keyed_df.join(offsets_df, "_key").select(
        "_key.group.*", entry_no, *fields
    )
    page = integer_divide(col("entry_no") - 1, page_size) + 1
    return numbered_df.groupBy(*by, page.alias("page")).agg(
        _collect_sorted(["entry_no", *fields]).alias(output_col)
    )


def concat_in_order(
    sorted_df: DataFrame, by: Sequence[str], text: Column, separator: str
) -> DataFrame:
    """Concatenate each group's non-null `text` values in the order assigned by `sort_into_ranges`.

    Returns their count as `texts` and the string as `joined`, which is null if there are no values. Each range is
    concatenated first, so the final task merges only a few partial strings even for a large group.
    """

    def concat_sorted(order_col: str, value: Column) -> Column:
        entries = collect_list(
            when(value.isNotNull(), struct(order_col, value.alias("piece")))
        )
        return when(
            count(value) > 0, array_join(sort_array(entries)["piece"], separator)
        ).alias("joined")

    partials_df = sorted_df.groupBy(*by, RANGE).agg(
        count(text).alias("texts"), concat_sorted(SEQUENCE, text)
    )
    return partials_df.groupBy(*by).agg(
        F.sum("texts").alias("texts"), concat_sorted(RANGE, col("joined"))
    )


def explode_delimited(
    df: DataFrame, delimited_col: str, separator: str, output_col: str
) -> DataFrame:
    """Return one row per token of a delimited column, with a 1-based piece_no and the untrimmed token in `output_col`."""
    other_cols = [name for name in df.columns if name != delimited_col]
    exploded_df = df.select(
        *other_cols,
        posexplode(pieces(delimited_col, separator)).alias("piece_no", output_col)
    )
    return exploded_df.withColumn("piece_no", col("piece_no") + 1)
