"""Payment feature expressions shared by the fraud reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour

from tallyworks.functions.columns import bucketize, first_match, holds

# Amounts one unit under the common payment limits.
LIMIT_AMOUNTS = (4999, 9999)

# Half-open ranges around those limits. They take precedence over the size bands.
LIMIT_BANDS = {
    "near 5000": (4900, 4999),
    "over 5000": (5001, 5101),
    "near 10000": (9900, 9999),
    "over 10000": (10001, 10101),
}

# Lower bounds of the amount and hour buckets. Values below the first bound map to 'micro' and 'Late Night'.
SIZE_BANDS = {500: "low", 2001: "medium", 10001: "high", 25001: "very high"}
DAY_PARTS = {5: "Morning", 12: "Afternoon", 17: "Evening", 21: "Night"}


def is_fraud() -> Column:
    """Return true for confirmed fraud. Unreviewed payments are treated as legitimate."""
    return holds(col("is_fraud") == 1)


def time_of_day() -> Column:
    """Bucket the transaction hour into a time-of-day label."""
    return bucketize(hour("txn_time"), "Late Night", DAY_PARTS)


def amount_band() -> Column:
    """Bucket the payment amount, with separate bands for amounts at or near the payment limits."""
    amount = col("amount")
    at_limit_cases = [(amount == limit, f"exactly {limit}") for limit in LIMIT_AMOUNTS]
    near_limit_cases = [
        ((amount >= low) & (amount < high), name)
        for name, (low, high) in LIMIT_BANDS.items()
    ]
    return first_match(
        [*at_limit_cases, *near_limit_cases], bucketize(amount, "micro", SIZE_BANDS)
    )
