"""Lookups in an event's array of key/value parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, get, lit

PARAMS_COLUMN = "event_params"

# Parameter keys that the tracker sends.
SESSION_ID = "ga_session_id"
SESSION_ENGAGED = "session_engaged"
ENGAGEMENT_TIME = "engagement_time_msec"
PAGE_LOCATION = "page_location"


def _position(key: str) -> Column:
    return array_position(col(PARAMS_COLUMN)["key"], key)


def _slot(key: str, value_field: str) -> Column:
    # Projecting the field before indexing lets the scan prune the other nested fields, including long page
    # URLs. Unlike a higher-order function over the array, this also supports whole-stage codegen.
    return get(
        col(PARAMS_COLUMN)["value"][value_field], (_position(key) - 1).cast("int")
    )


def has_param(key: str) -> Column:
    """Check whether the event has a parameter named `key`, even if its value is null."""
    return coalesce(_position(key) > 0, lit(False))


def string_param(key: str) -> Column:
    """Return the string value of the first parameter named `key`."""
    return _slot(key, "string_value")


def int_param(key: str) -> Column:
    """Return the integer value of the first parameter named `key`."""
    return _slot(key, "int_value")


def float_param(key: str) -> Column:
    """Return the floating-point value of the first parameter named `key`."""
    return _slot(key, "float_value")
