"""Profile event properties and their types by event name, for tracking audits and schema design."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    lit,
    size,
    struct,
    transform,
    when,
)

from tallybook.functions.params import PARAMS_COLUMN
from tallybook.operators.json_paths import count_entries, json_catalog

VALUE_FIELDS = ("string_value", "int_value", "float_value")


def profile_json_payload(
    events: DataFrame, name_col: str, payload_col: str
) -> DataFrame:
    """Profile a JSON string column, returning event_name, path, value_type, occurrences and event_count."""
    payloads = events.select(
        col(name_col).alias("event_name"), col(payload_col).alias("payload")
    )
    return json_catalog(payloads, "payload", ["event_name"]).withColumnRenamed(
        "row_count", "event_count"
    )


def parameter_properties(events: DataFrame) -> DataFrame:
    """Profile parameters like `profile_json_payload`: path is the key, value_type a populated value field or "null"."""

    def to_properties(param: Column) -> Column:
        populated = array_compact(
            array(
                *(
                    when(param["value"][field].isNotNull(), field)
                    for field in VALUE_FIELDS
                )
            )
        )
        types = when(size(populated) > 0, populated).otherwise(array(lit("null")))
        return transform(
            types,
            lambda value_type: struct(
                param["key"].alias("path"), value_type.alias("value_type")
            ),
        )

    properties = events.select(
        "event_name",
        flatten(transform(array_compact(PARAMS_COLUMN), to_properties)).alias(
            "properties"
        ),
    )
    return count_entries(properties, ["event_name"], "properties").withColumnRenamed(
        "row_count", "event_count"
    )
