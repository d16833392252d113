"""Parse manually entered delivery records into typed columns. Malformed values become null and never fail a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrays_zip, col, posexplode

from tallyworks.functions.columns import holds
from tallyworks.functions.dates import minutes_between, parse_wall_time
from tallyworks.functions.numeric import or_zero, ratio
from tallyworks.functions.text import first_number, value_or_null

PORTION_FIELDS = ("dish", "price", "recipe", "exclusions", "extras")


def clean_deliveries(orders: DataFrame) -> DataFrame:
    """Return one typed row per order, retaining `dishes`. Orders with a positive distance count as delivered."""
    parsed = orders.select(
        "order_id",
        "customer_id",
        "runner_id",
        "order_time",
        parse_wall_time("pickup_time").alias("pickup_at"),
        first_number("distance").alias("distance_km"),
        first_number("duration").alias("duration_min"),
        value_or_null("cancellation").alias("cancellation"),
        "dishes",
    )
    return parsed.withColumns(
        {
            "delivered": holds(col("distance_km") > 0),
            # Take the array size from one small nested field so Spark can prune the others.
            "portions": or_zero(array_size("dishes.price")),
            "wait_minutes": minutes_between("order_time", "pickup_at"),
            "speed_kmh": ratio(60 * col("distance_km"), "duration_min"),
        }
    )


def clean_portions(
    deliveries: DataFrame, fields: Sequence[str] = PORTION_FIELDS
) -> DataFrame:
    """Explode cleaned deliveries into portions numbered from 1, normalizing empty exclusions and extras to null.

    Pass only the `fields` you need: Spark does not prune the nested fields of an exploded array.
    """
    items = arrays_zip(*(f"dishes.{field}" for field in fields))
    exploded = deliveries.select(
        "order_id",
        "customer_id",
        "delivered",
        posexplode(items).alias("position", "item"),
    )
    portion_no = (col("position") + 1).alias("portion_no")
    portions = exploded.select(
        "order_id", portion_no, "customer_id", "delivered", "item.*"
    )
    return portions.withColumns(
        {
            name: value_or_null(name)
            for name in ("exclusions", "extras")
            if name in fields
        }
    )
