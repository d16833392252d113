"""Customer profiles and membership analysis.

Orders may be heavily skewed by customer. Portions are therefore pre-aggregated by dish or by day,
so a single task only receives those counts, which are bounded by the number of dishes and dates.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    posexplode_outer,
    struct,
    to_date,
    when,
)

from tallyworks.functions.columns import sums
from tallyworks.functions.numeric import or_zero
from tallyworks.functions.text import join_sorted_distinct
from tallyworks.operators.lookup import join_dimension


@dataclass(frozen=True)
class PointsScheme:
    """Loyalty points per unit of spend, doubled for the promoted dish or during a member's welcome period."""

    per_unit: int = 10
    promoted_dish: str = "Ember Roll"
    welcome_days: int = 7

    def points(self, spend: Column, welcome: Column | bool = False) -> Column:
        """Return the points earned for `spend` on the row's `dish`."""
        is_doubled = (col("dish") == self.promoted_dish) | welcome
        return spend.cast("bigint") * self.per_unit * when(is_doubled, 2).otherwise(1)


def _prepare_customer_orders(orders: DataFrame) -> DataFrame:
    customer_orders = orders.filter(col("customer_id").isNotNull())
    order_items = arrays_zip("dishes.dish", "dishes.price")
    return customer_orders.select(
        "order_id",
        "customer_id",
        to_date("order_time").alias("order_date"),
        order_items.alias("bought"),
    )


def _explode_portions(customer_orders: DataFrame) -> DataFrame:
    """Explode orders into one row per non-null dish, with `portion_no`, `dish` and `price`."""
    exploded = customer_orders.select(
        "*", posexplode_outer("bought").alias("position", "portion")
    )
    portions = exploded.select(
        "*", (col("position") + 1).alias("portion_no"), "portion.*"
    )
    return portions.filter(col("dish").isNotNull()).drop(
        "bought", "position", "portion"
    )


def build_customer_profiles(
    orders: DataFrame, scheme: PointsScheme = PointsScheme()
) -> DataFrame:
    """Return each customer's spend, visit days, first-day dishes, favourite dishes (including ties) and points."""
    portions = _explode_portions(_prepare_customer_orders(orders)).withColumn(
        "visit_day", col("order_date")
    )
    dish_keys = ["customer_id", "dish"]
    day_keys = ["customer_id", "visit_day"]
    is_dish_row = col("dish").isNotNull()
    dish_and_day_totals = portions.groupingSets(
        [dish_keys, day_keys], *dish_keys, "visit_day"
    ).agg(
        when(is_dish_row, count("*")).alias("portions"),
        or_zero(when(is_dish_row, F.sum("price"))).alias("total_spend"),
        F.min("order_date").alias("first_ordered"),
    )
    customer_window = Window.partitionBy("customer_id")
    enriched = dish_and_day_totals.withColumns(
        {
            "first_dish": when(
                col("first_ordered") == F.min("first_ordered").over(customer_window),
                col("dish"),
            ),
            "favourite": when(
                col("portions") == F.max("portions").over(customer_window), col("dish")
            ),
            "points": scheme.points(col("total_spend")),
        }
    )
    profiles = enriched.groupBy("customer_id").agg(
        *sums("total_spend", "points"),
        count("visit_day").alias("visit_days"),
        join_sorted_distinct(collect_list("first_dish")).alias("first_dishes"),
        join_sorted_distinct(collect_list("favourite")).alias("favourite_dishes"),
        F.max("portions").alias("favourite_count"),
    )
    return profiles.select(
        "customer_id",
        "total_spend",
        "visit_days",
        "first_dishes",
        "favourite_dishes",
        "favourite_count",
        "points",
    )


def get_most_ordered_dish(orders: DataFrame) -> DataFrame:
    """Return the dish that customers ordered most often, breaking ties by name."""
    dish_counts = (
        _explode_portions(_prepare_customer_orders(orders))
        .groupBy("dish")
        .agg(count("*").alias("portions"))
    )
    return dish_counts.orderBy(desc("portions"), "dish").limit(1)


def summarize_member_purchases(
    orders: DataFrame,
    members: DataFrame,
    points_until: date,
    scheme: PointsScheme = PointsScheme(),
) -> DataFrame:
    """Summarize purchases before and after joining, and points earned since, per member (`customer_id`, `join_date`)."""
    portions = _explode_portions(
        join_dimension(
            _prepare_customer_orders(orders),
            members,
            ["customer_id"],
            "order_id",
            how="inner",
        )
    )
    days_since_join = datediff("order_date", "join_date")

    def get_dish_nearest_join_date(condition: Column) -> Column:
        return F.min(when(condition, struct(F.abs(days_since_join), "dish")))["dish"]

    earns_points = (days_since_join >= 0) & (col("order_date") <= points_until)
    points = scheme.points(col("price"), welcome=days_since_join < scheme.welcome_days)
    purchases = portions.groupBy("customer_id").agg(
        count_if(days_since_join < 0).alias("portions_before"),
        F.sum(when(days_since_join < 0, col("price"))).alias("spend_before"),
        get_dish_nearest_join_date(days_since_join < 0).alias("last_dish_before"),
        get_dish_nearest_join_date(days_since_join > 0).alias("first_dish_after"),
        F.sum(when(earns_points, points)).alias("member_points"),
    )
    all_members = members.join(purchases, "customer_id", "left")
    return all_members.fillna(0, ["portions_before", "spend_before", "member_points"])


def rank_member_purchases(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Return every portion, with member purchases flagged 'Y' and ranked by date. Same-day portions share a rank."""
    customer_orders = _prepare_customer_orders(orders)
    member_daily_counts = (
        _explode_portions(customer_orders)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("portions"))
        .join(members, "customer_id")
        .filter(col("order_date") >= col("join_date"))
    )
    running_total = F.sum("portions").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    ranks = member_daily_counts.select(
        "customer_id",
        "order_date",
        (running_total - col("portions") + 1).alias("ranking"),
    )
    return _explode_portions(
        join_dimension(
            customer_orders, ranks, ["customer_id", "order_date"], spread_by="order_id"
        )
    ).select(
        "order_id",
        "portion_no",
        "customer_id",
        "order_date",
        "dish",
        "price",
        when(col("ranking").isNull(), "N").otherwise("Y").alias("is_member"),
        "ranking",
    )
