"""Statistics on account reallocation between storage nodes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    datediff,
    posexplode_outer,
    struct,
)

from tallyworks.operators.distribution import describe

# Sentinel end date for an allocation that is still active.
OPEN_END_DATE = date(9999, 12, 31)


def reallocation_stats(profiles: DataFrame) -> DataFrame:
    """Count customers and nodes by region, and summarize completed allocation days per customer and node."""
    allocations = profiles.select(
        struct("bank_region").alias("region"),
        "customer_id",
        posexplode_outer(array_distinct("node_stays")).alias("stay_no", "stay"),
    ).select("region", "customer_id", "stay_no", "stay.*")
    region_counts = allocations.groupBy("region").agg(
        count_if(col("stay_no").isNull() | (col("stay_no") == 0)).alias("customers"),
        count_distinct("node_no").alias("nodes"),
    )

    completed = allocations.dropna(subset=["node_no", "start_date"]).filter(
        col("end_date") != OPEN_END_DATE
    )
    days_on_node = completed.groupBy("region", "customer_id", "node_no").agg(
        F.sum(datediff("end_date", "start_date")).alias("days")
    )
    percentiles = {"median_days": 0.5, "p80_days": 0.8, "p95_days": 0.95}
    duration_stats = describe(days_on_node, ["region"], "days", percentiles)
    # Wrapping the join key in a struct makes the join null-safe, so a null region still matches.
    return region_counts.join(duration_stats, "region", "left").select(
        "region.bank_region",
        "customers",
        "nodes",
        col("mean").alias("avg_days"),
        *percentiles
    )
