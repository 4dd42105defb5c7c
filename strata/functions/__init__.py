"""Column expressions shared by the jobs: dates, money, keys and orderings."""

from strata.functions.columns import (
    ISO_DATE_PATTERN,
    broadcast_if_few,
    cents,
    customer_key,
    first_by_order,
    first_of_repeated,
    number_text,
    parse_iso_date,
    utc_date,
    utc_timestamp,
)

__all__ = [
    "ISO_DATE_PATTERN",
    "broadcast_if_few",
    "cents",
    "customer_key",
    "first_by_order",
    "first_of_repeated",
    "number_text",
    "parse_iso_date",
    "utc_date",
    "utc_timestamp",
]
