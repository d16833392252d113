"""Flatten the category, segment and style hierarchy into a product table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.operators.lookup import join_dimension


def flatten_product_hierarchy(
    hierarchy: DataFrame,
    prices: DataFrame,
    levels: Sequence[str] = ("style", "segment", "category"),
) -> DataFrame:
    """Return each priced product with its ancestor's id and name at every level, or null for missing levels.

    `hierarchy` has `id`, `parent_id` and `level_text`. `prices` has `product_id`, `price` and the `id` of the
    node at `levels[0]`. For a hierarchy of unknown depth, use `operators.hierarchy.flatten`.
    """
    products = prices.select("product_id", "price", col("id").alias("_above"))
    columns = ["product_id", "price"]
    for level in levels:
        id_col, name_col = f"{level}_id", f"{level}_name"
        nodes = hierarchy.select("id", "level_text", "parent_id").toDF(
            id_col, name_col, "_above"
        )
        products = join_dimension(
            products.withColumnRenamed("_above", id_col),
            nodes,
            [id_col],
            spread_by="product_id",
        )
        columns += [id_col, name_col]
    return products.select(*columns)
