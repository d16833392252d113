"""Build the ledger by deduplicating the reporting feed, which may deliver a transaction more than once."""

from pyspark.sql import DataFrame

from tallyworks.functions.text import has_text
from tallyworks.operators.dedup import keep_first


def transactions(feed: DataFrame, *columns: str) -> DataFrame:
    """Select `transaction_id` and the given columns, keeping the first record for each transaction."""
    projected = feed.select("transaction_id", "line_no", *columns)
    return keep_first(projected, ["transaction_id"], ["line_no"]).drop("line_no")


def customer_transactions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated transactions with `customer_id`, excluding those whose first record has no customer."""
    return transactions(feed, "customer_id", *columns).filter(has_text("customer_id"))
