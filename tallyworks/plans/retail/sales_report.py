"""Recurring sales report. Line items are aggregated by product before joining the product dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    create_map,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tallyworks.functions.columns import sums
from tallyworks.functions.dates import month_start, month_text
from tallyworks.functions.numeric import ratio
from tallyworks.functions.stats import correlation
from tallyworks.operators.reshape import union_by_name

UNKNOWN = "unknown"

# Sections that list a measure for every label of a dimension, as (section, dimension, measure).
_REPORT_SECTIONS = (
    ("total_revenue", "all", "revenue"),
    ("total_units", "all", "units"),
    ("avg_discount", "all", "avg_discount"),
    ("category_revenue", "category", "revenue"),
    ("category_units", "category", "units"),
    ("month_revenue", "month", "revenue"),
)


def compute_sales_totals(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute net revenue, units and average discount per `dimension` and `label`.

    The dimensions are 'product', 'category', 'month' and 'all'.
    """
    aggregates = [*sums("net", "quantity", "discount_pct"), count("*").alias("lines")]
    totals = (
        line_items.withColumn("month", month_start("shipped_at"))
        .groupingSets([["product_id"], ["month"]], "product_id", "month")
        .agg(grouping("month").alias("per_product"), *aggregates)
        .join(products, "product_id", "left")
    )
    product_labels = create_map(lit("product"), "product", lit("category"), "category")
    month_labels = create_map(lit("month"), month_text("month"), lit("all"), lit("all"))
    labels = when(col("per_product") == 1, product_labels).otherwise(month_labels)
    labelled_totals = totals.select("*", explode(labels).alias("dimension", "label"))
    return labelled_totals.groupBy(
        "dimension", coalesce("label", lit(UNKNOWN)).alias("label")
    ).agg(
        F.sum("net").alias("revenue"),
        F.sum("quantity").alias("units"),
        ratio(F.sum("discount_pct"), F.sum("lines")).alias("avg_discount"),
    )


def build_sales_report(totals: DataFrame, top_n: int = 5) -> DataFrame:
    """Reshape the output of `compute_sales_totals` into a report with one `value` per `section` and `label`."""

    def build_section_entry(section: str, dimension: str, measure: str) -> Column:
        entry = struct(
            lit(section).alias("section"), "label", col(measure).alias("value")
        )
        return when(col("dimension") == dimension, entry)

    def build_ranked_section(
        section: str, df: DataFrame, measure: str, limit: int, ascending: bool = False
    ) -> DataFrame:
        # Round so that floating-point summation order does not affect ties.
        sort_key = F.round(measure, 8)
        ranked = df.orderBy(
            sort_key.asc() if ascending else sort_key.desc(), "label"
        ).limit(limit)
        return ranked.select(
            lit(section).alias("section"), "label", col(measure).alias("value")
        )

    product_totals = totals.filter(col("dimension") == "product")
    monthly_totals = totals.filter(
        (col("dimension") == "month") & (col("label") != UNKNOWN)
    )
    return union_by_name(
        totals.select(
            inline(
                array_compact(
                    array(*(build_section_entry(*spec) for spec in _REPORT_SECTIONS))
                )
            )
        ),
        build_ranked_section("top_product", product_totals, "revenue", top_n),
        build_ranked_section("top_discount", product_totals, "avg_discount", top_n),
        build_ranked_section("best_month", monthly_totals, "revenue", 1),
        build_ranked_section(
            "worst_month", monthly_totals, "revenue", 1, ascending=True
        ),
    )


def compute_product_discount_metrics(
    line_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the category, unweighted average discount and net revenue of each product sold."""
    product_sales = line_items.groupBy("product_id").agg(
        avg("discount_pct").alias("avg_discount_pct"),
        F.sum("net").alias("total_revenue"),
    )
    return products.select("product_id", "product", "category").join(
        product_sales, "product_id"
    )


def compute_discount_correlation(
    line_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the correlation between products' average discount and net revenue within each category."""
    return (
        compute_product_discount_metrics(line_items, products)
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            avg("avg_discount_pct").alias("avg_discount_pct"),
            F.sum("total_revenue").alias("total_revenue"),
            correlation("avg_discount_pct", "total_revenue").alias("correlation"),
        )
    )
