"""Decode customer segment codes such as C1 or F3."""

from pyspark.sql import Column
from pyspark.sql.functions import substring

from tallyworks.functions.columns import decode

# The first character of a segment code encodes the demographic, and the last encodes the age band.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
UNKNOWN = "unknown"


def customer_group_columns() -> dict[str, Column]:
    """Return expressions that derive `age_band` and `demographic` from the `segment` column."""
    return {
        "age_band": decode(substring("segment", -1, 1), AGE_BANDS, UNKNOWN),
        "demographic": decode(substring("segment", 1, 1), DEMOGRAPHICS, UNKNOWN),
    }
