"""Declared schemas of the input tables. All columns are nullable."""

from pyspark.sql.types import ArrayType, DataType, StructType

_AD_METRICS = "spend bigint, impressions bigint, reach bigint, clicks bigint, leads bigint, value bigint"

SCHEMAS = {
    # E-commerce event log. event_date (yyyyMMdd) is the daily shard a row landed in, so it is later than the event for
    # late-arriving rows. Timestamps are epoch microseconds. The four monetary fields are populated independently.
    "web_events": """
        event_date string,
        event_timestamp bigint,
        event_name string,
        event_params array<struct<
            key: string, value: struct<string_value: string, int_value: bigint, float_value: double>>>,
        event_value_in_usd double,
        user_pseudo_id string,
        user_first_touch_timestamp bigint,
        user_ltv struct<revenue: double>,
        device struct<category: string>,
        geo struct<country: string>,
        traffic_source struct<name: string, medium: string, source: string>,
        ecommerce struct<purchase_revenue: double, purchase_revenue_in_usd: double>,
        items array<struct<item_name: string, quantity: bigint, price: double>>
    """,
    # One row per payment (refunds are negative), and the profiles of paying users, who are also the members.
    "game_payments": "user_id string, game_name string, payment_date date, revenue_amount_usd decimal(18,2)",
    "game_paid_users": "user_id string, language string, has_older_device_model boolean, age int",
    # Account onboarding steps and subsequent activity.
    "product_events": "user_id string, event string, event_timestamp timestamp",
    # Daily ad set metrics for two platforms, and the social platform's lookup tables (one row per ID).
    "social_ads_daily": f"ad_date date, url_parameters string, adset_id string, campaign_id string, {_AD_METRICS}",
    "search_ads_daily": f"ad_date date, url_parameters string, adset_name string, campaign_name string, {_AD_METRICS}",
    "social_adsets": "adset_id string, adset_name string",
    "social_campaigns": "campaign_id string, campaign_name string",
    # Point-of-sale line items with spreadsheet serial dates, more line items in raw .xlsx files, and customer segments.
    "store_transactions": """
        date_serial int, store_nbr bigint, lylty_card_nbr bigint, prod_name string, prod_qty int, tot_sales double
    """,
    "store_workbooks": "file_name string, content binary",
    "loyalty_cards": "lylty_card_nbr bigint, lifestage string, premium_customer string",
    # Business listings in insertion order. categories is semicolon-delimited and weekly_visits is comma-delimited.
    "business_listings": """
        listing_id bigint, description string, rating double, categories string, review_count int,
        weekly_visits string
    """,
    # Timed runs, where value is the duration in seconds and props is a JSON payload.
    "events": "event_id bigint, event_type string, value double, props string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _find_schema_differences(
    actual: DataType, expected: DataType, path: str
) -> list[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        differences = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                differences += _find_schema_differences(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                differences.append(f"{field_path} is missing")
        return differences
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_schema_differences(actual.elementType, expected.elementType, path)
    return (
        []
        if actual == expected
        else [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    )


def require_schema(actual: StructType, expected_ddl: str) -> None:
    """Validate `actual`, raising SchemaMismatchError with every missing or mistyped column and nested field."""
    differences = _find_schema_differences(actual, StructType.fromDDL(expected_ddl), "")
    if differences:
        raise SchemaMismatchError("; ".join(differences))
