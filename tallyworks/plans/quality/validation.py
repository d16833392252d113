"""Validation rules: deduplicate records, normalize dates and channels, and flag remaining issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyworks.functions.columns import first_match, holds
from tallyworks.functions.dates import parse_typed_date
from tallyworks.functions.text import canonical_label, has_text
from tallyworks.operators.dedup import keep_first
from tallyworks.operators.lookup import join_dimension

DEDUP_KEY = ("transaction_id", "customer_id", "value_date", "amount", "channel")
FLAG_COLUMNS = (
    "missing_amount_flag",
    "missing_customer_flag",
    "negative_amount_flag",
    "orphan_flag",
)

# Canonical payment channel names.
CHANNELS = ("UPI", "NEFT", "IMPS", "Card", "Cash", "Net Banking")

# Validation statuses for a date or channel value.
VALID = "valid"
REPAIRED = "repaired"
UNREADABLE = "unreadable"


def validate_feed(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean a feed. Only duplicates are dropped; records that cannot be repaired are kept and flagged.

    Deduplication uses the raw values, so two records that differ only in spelling are both kept. Besides
    the feed's columns and `FLAG_COLUMNS`, each row has `copies`, `date_state` and `channel_state`. These
    record how the row was cleaned, so the audit does not need to rescan the raw feed.
    """
    deduplicated = keep_first(feed, DEDUP_KEY, ["line_no"], count_as="copies")
    customer_lookup = customers.select("customer_id", lit(True).alias("_known"))
    enriched = join_dimension(
        deduplicated,
        customer_lookup,
        ["customer_id"],
        spread_by="line_no",
        sample_from=feed,
    ).withColumns(
        {
            "_date": parse_typed_date("value_date").cast("string"),
            "_channel": canonical_label("channel", CHANNELS),
        }
    )
    flag_conditions = {
        "missing_amount_flag": col("amount").isNull(),
        "missing_customer_flag": ~has_text("customer_id"),
        "negative_amount_flag": holds(col("amount") < 0),
        "orphan_flag": has_text("customer_id") & col("_known").isNull(),
    }
    cleaned = enriched.withColumns(
        {
            "date_state": _validation_status("value_date", "_date"),
            "channel_state": _validation_status("channel", "_channel"),
            "value_date": coalesce("_date", "value_date"),
            "channel": coalesce("_channel", "channel"),
            **{
                flag: condition.cast("int")
                for flag, condition in flag_conditions.items()
            },
        }
    )
    return cleaned.select(
        *feed.columns, *FLAG_COLUMNS, "copies", "date_state", "channel_state"
    )


def _validation_status(raw_col: str, normalized_col: str) -> Column:
    return first_match(
        [
            (col(normalized_col).isNull(), UNREADABLE),
            (col(normalized_col) == col(raw_col), VALID),
        ],
        REPAIRED,
    )
