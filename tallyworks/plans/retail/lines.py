"""Map source order lines and products to the schema used by the retail reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.functions.numeric import is_finite


def filter_priced_lines(lineitem: DataFrame) -> DataFrame:
    """Return the order lines with a finite price and discount."""
    valid_lines = lineitem.filter(
        is_finite("l_extendedprice") & is_finite("l_discount")
    )
    return valid_lines.select(
        col("l_orderkey").alias("order_id"),
        col("l_partkey").alias("product_id"),
        col("l_shipdate").alias("shipped_at"),
        col("l_quantity").alias("quantity"),
        col("l_extendedprice").alias("gross"),
        (col("l_extendedprice") * (1 - col("l_discount"))).alias("net"),
        (col("l_extendedprice") * col("l_discount")).alias("discount"),
        (100 * col("l_discount")).alias("discount_pct"),
    )


def filter_complete_lines(lineitem: DataFrame) -> DataFrame:
    """Return the rows from `filter_priced_lines` that also have a finite quantity, for reports that count units."""
    return filter_priced_lines(lineitem).filter(is_finite("quantity"))


def build_product_catalogue(part: DataFrame) -> DataFrame:
    """Return each product's ID, name, category and segment within that category."""
    return part.select(
        col("p_partkey").alias("product_id"),
        col("p_name").alias("product"),
        col("p_type").alias("category"),
        col("p_brand").alias("segment"),
    )
