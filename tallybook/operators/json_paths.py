"""Discover the paths and types in JSON documents of unknown schema, using Spark's VARIANT type.

Each document is parsed once and traversed breadth-first within its row, so only the final counts are shuffled.
Each pass expands a few nesting levels, and only documents with deeper nesting continue to the next pass.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    exists,
    flatten,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    variant_get,
    when,
)

from tallybook.storage import materialize, scratch_space

ROOT = "$"
# Types reported for null and unparseable documents.
MISSING, MALFORMED = "missing", "malformed"

# Each pass expands twice as many levels as the previous one, capped to limit the query plan size.
_FIRST_LEVELS, _MOST_LEVELS = 2, 16
# Maps the first four letters of a VARIANT type to its JSON type name. All other types are numbers.
_JSON_TYPES = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
}


def parse_strict_json(text: Column) -> Column:
    """Parse `text` as a VARIANT. Return null unless it is exactly one JSON value with no duplicate object keys."""

    # The parser ignores content after the first value, but no trailing content can close both an array and an object.
    def parse_wrapped(prefix: str, suffix: str) -> Column:
        return try_parse_json(concat(lit(prefix), text, lit(suffix)))

    return when(
        parse_wrapped("[", "]").isNotNull(),
        variant_get(parse_wrapped('{"value":', "}"), "$.value", "variant"),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a VARIANT value."""
    type_names = create_map(
        *(lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return coalesce(
        try_element_at(type_names, schema_of_variant(value).substr(1, 4)), lit("number")
    )


def count_entries(df: DataFrame, by: Sequence[str], entries_col: str) -> DataFrame:
    """Count each distinct struct in the array `entries_col` per group: total `occurrences` and `row_count`."""

    def tag_entries(entries: Column, is_distinct: bool) -> Column:
        return arrays_zip(
            entries.alias("_entry"),
            array_repeat(lit(is_distinct), size(entries)).alias("_once"),
        )

    arrays = df.select(
        *by,
        col(entries_col).alias("_all"),
        array_distinct(entries_col).alias("_distinct")
    )
    return (
        arrays.select(
            *by,
            inline(
                concat(
                    tag_entries(col("_all"), False), tag_entries(col("_distinct"), True)
                )
            )
        )
        .groupBy(*by, "_entry")
        .agg(
            count_if(~col("_once")).alias("occurrences"),
            count_if("_once").alias("row_count"),
        )
        .select(*by, "_entry.*", "occurrences", "row_count")
    )


def json_catalog(df: DataFrame, json_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count JSON values (`occurrences`) and rows containing them (`row_count`) per group, path and value_type.

    Paths of any depth start at ROOT and append ".key" for an object member or "[]" for an array element. Identical
    path strings are merged. Objects and arrays are counted too, as are duplicate rows. Null input is reported as
    MISSING and input rejected by `parse_strict_json` as MALFORMED, both at ROOT only.
    """
    value = col("_value")
    root_type = (
        when(col("_is_missing"), MISSING)
        .when(value.isNull(), MALFORMED)
        .otherwise(json_type(value))
    )
    parsed = df.select(
        *by,
        col(json_col).isNull().alias("_is_missing"),
        parse_strict_json(col(json_col)).alias("_value")
    )
    pending = parsed.select(
        *by, array(_make_node(lit(ROOT), value, root_type)).alias("_open")
    )
    pending = pending.withColumn("_found", _drop_node_values(col("_open")))
    finished = []
    levels = _FIRST_LEVELS
    has_containers = exists(
        "_open", lambda node: node["value_type"].isin("object", "array")
    )
    with scratch_space(df.sparkSession, "json-paths") as checkpoint:
        while not (finished and pending.isEmpty()):
            for _ in range(levels):
                pending = pending.withColumn(
                    "_open", flatten(transform("_open", _children))
                )
                pending = pending.withColumn(
                    "_found", concat("_found", _drop_node_values(col("_open")))
                )
            expanded = checkpoint(
                pending.withColumn("_open", when(has_containers, col("_open")))
            )
            finished.append(expanded.filter(col("_open").isNull()).drop("_open"))
            pending, levels = expanded.filter(col("_open").isNotNull()), min(
                2 * levels, _MOST_LEVELS
            )
        return materialize(
            count_entries(reduce(DataFrame.union, finished), by, "_found"),
            "json-catalog",
        )


def _make_node(path: Column, value: Column, value_type: Column) -> Column:
    return struct(
        path.alias("path"), value_type.alias("value_type"), value.alias("value")
    )


def _drop_node_values(nodes: Column) -> Column:
    return transform(nodes, lambda node: node.dropFields("value"))


def _children(node: Column) -> Column:
    def make_child(path_suffix: Column, value: Column) -> Column:
        return _make_node(concat(node["path"], path_suffix), value, json_type(value))

    entries = map_entries(node["value"].cast("map<string, variant>"))
    members = transform(
        entries,
        lambda entry: make_child(concat(lit("."), entry["key"]), entry["value"]),
    )
    elements = transform(
        node["value"].cast("array<variant>"),
        lambda element: make_child(lit("[]"), element),
    )
    value_type = node["value_type"]
    return (
        when(value_type == "object", members)
        .when(value_type == "array", elements)
        .otherwise(array())
    )
