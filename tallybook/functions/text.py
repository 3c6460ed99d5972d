"""Parsing helpers for URLs and delimited strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)

from tallybook.functions.columns import ColumnOrName, column

# Patterns for a URL's campaign tag, page name and path, and for numbers in delimited strings.
CAMPAIGN_TAG_PATTERN = r"utm_campaign=([^&#$]+)"
PAGE_NAME_PATTERN = r"/([a-zA-Z0-9_-]+)/?\z"
PAGE_PATH_PATTERN = r"\Ahttps?://[^/?#]+([^?#]*)"
DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match, returning null rather than an empty string if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def extract_campaign_tag(url: ColumnOrName) -> Column:
    """Extract a URL's utm_campaign value without decoding it."""
    return regexp_extract_or_null(url, CAMPAIGN_TAG_PATTERN)


def extract_page_name(url: ColumnOrName) -> Column:
    """Extract a URL's last segment, or null unless it contains only ASCII letters, digits, "_" and "-"."""
    return regexp_extract_or_null(url, PAGE_NAME_PATTERN)


def extract_page_path(url: ColumnOrName) -> Column:
    """Extract a URL's path without the host, query string or fragment. Return "/" if the path is empty."""
    return regexp_replace(regexp_extract_or_null(url, PAGE_PATH_PATTERN), r"\A\z", "/")


def percent_decode(text: ColumnOrName) -> Column:
    """Decode %XX escapes once as UTF-8, preserving "+" and malformed escapes. Invalid bytes become U+FFFD."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def pieces(text: ColumnOrName, separator: str) -> Column:
    """Split a string on a literal separator, keeping empty tokens. Return null for null or empty input."""
    text = column(text)
    return when(text != "", split(text, re.escape(separator), -1))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string, optionally negative or space-padded, as a double; null for "NaN", "1e3", etc."""
    text = column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
