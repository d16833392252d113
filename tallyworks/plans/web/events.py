"""Clickstream event types."""

from pyspark.sql import Column
from pyspark.sql.functions import col

PAGE_VIEW, CART_ADD, PURCHASE, AD_IMPRESSION, AD_CLICK = range(1, 6)

# Deduplication key: rows that match on these columns represent the same event.
EVENT_KEY = ("visit_id", "sequence_number")


def is_event(event_type: int) -> Column:
    """Return a predicate that matches events of the given type."""
    return col("event_type") == event_type
