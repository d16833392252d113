"""Dish and ingredient reports. Every function takes the output of `cleansing.clean_portions`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    transform,
    when,
)

from tallyworks.functions.numeric import or_zero
from tallyworks.functions.text import list_entries, join_sorted_distinct

INGREDIENT_LIST_COLUMNS = ("recipe", "exclusions", "extras")


def _with_ingredients(portions: DataFrame) -> DataFrame:
    """Parse the ingredient lists into arrays and add `served`, with one element per ingredient unit served."""
    parsed = portions.withColumns(
        {name: list_entries(name) for name in INGREDIENT_LIST_COLUMNS}
    )
    return parsed.withColumn(
        "served", concat(array_except("recipe", "exclusions"), "extras")
    )


def count_portions_by_dish(portions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ordered and delivered portions per dish, optionally also grouping on the `by` columns."""
    portions_with_dish = portions.filter(col("dish").isNotNull())
    return portions_with_dish.groupBy(*by, "dish").agg(
        count("*").alias("portions_ordered"),
        count_if("delivered").alias("portions_delivered"),
    )


def get_recipe_versions(portions: DataFrame) -> DataFrame:
    """Return one row per dish and recipe version, with its standard ingredients and ordered portion count."""
    raw_recipe_counts = (
        portions.filter(col("dish").isNotNull()).groupBy("dish", "recipe").count()
    )
    return raw_recipe_counts.groupBy(
        "dish", join_sorted_distinct(list_entries("recipe")).alias("ingredients")
    ).agg(F.sum("count").alias("portions"))


def compute_ingredient_usage(portions: DataFrame) -> DataFrame:
    """Count how often each ingredient is added or excluded, and the units used in delivered dishes.

    Portions are pre-aggregated by their ingredient lists, so each combination is parsed only once.
    """
    combination_counts = portions.groupBy(*INGREDIENT_LIST_COLUMNS).agg(
        count("*").alias("ordered"), count_if("delivered").alias("delivered")
    )
    exploded_ingredients = (
        _with_ingredients(combination_counts)
        .withColumn("exclusions", array_distinct("exclusions"))
        .unpivot(
            ["ordered", "delivered"],
            [*INGREDIENT_LIST_COLUMNS, "served"],
            "list",
            "entries",
        )
        .withColumn("ingredient", explode("entries"))
    )

    def sum_for_list(list_name: str, portions_column: str) -> Column:
        return or_zero(F.sum(when(col("list") == list_name, col(portions_column))))

    return exploded_ingredients.groupBy("ingredient").agg(
        sum_for_list("extras", "ordered").alias("times_extra"),
        sum_for_list("exclusions", "ordered").alias("times_excluded"),
        sum_for_list("served", "delivered").alias("quantity_delivered"),
    )


def build_kitchen_tickets(portions: DataFrame) -> DataFrame:
    """Build a kitchen ticket for each portion, listing its customizations and ingredient quantities."""

    def format_customizations(label: str, list_column: str) -> Column:
        return when(
            array_size(list_column) > 0,
            concat(lit(f"{label} "), join_sorted_distinct(list_column)),
        )

    def format_with_quantity(ingredient: Column) -> Column:
        quantity = array_size("served") - array_size(array_remove("served", ingredient))
        return when(
            quantity > 1, concat(quantity.cast("string"), lit("x"), ingredient)
        ).otherwise(ingredient)

    parsed = _with_ingredients(portions.filter(col("dish").isNotNull()))
    has_duplicates = array_size("names") < array_size("served")
    ingredients = when(
        has_duplicates, transform("names", format_with_quantity)
    ).otherwise(col("names"))
    return parsed.withColumn("names", sort_array(array_distinct("served"))).select(
        "order_id",
        "portion_no",
        concat_ws(
            " - ",
            "dish",
            format_customizations("Exclude", "exclusions"),
            format_customizations("Extra", "extras"),
        ).alias("order_item"),
        concat("dish", lit(": "), array_join(ingredients, ", ")).alias(
            "ingredient_list"
        ),
    )
