"""Generate billing charges and monthly revenue from subscription plan changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from tallyworks.functions.columns import decode
from tallyworks.functions.dates import month_number, month_start
from tallyworks.functions.numeric import money_total
from tallyworks.plans.subscriptions.lifecycle import BASIC, PRO_ANNUAL, PRO_MONTHLY


@dataclass(frozen=True)
class Tariff:
    """A plan's price and billing period in months."""

    plan_code: int
    price: Decimal
    months: int = 1


TARIFFS = (
    Tariff(BASIC, Decimal("9.90")),
    Tariff(PRO_MONTHLY, Decimal("19.90")),
    Tariff(PRO_ANNUAL, Decimal("199.00"), months=12),
)


def generate_charges(
    subscriptions: DataFrame, last_day: date, tariffs: Sequence[Tariff] = TARIFFS
) -> DataFrame:
    """Return all charges due through `last_day`, numbered per customer. Plans without a tariff are free.

    A plan is charged in full on its start date and at the start of each subsequent billing period, until the
    next plan starts. If a customer starts several plans on the same day, the highest plan code is used.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("start_date")
    start_date = col("start_date")
    plan_periods = subscriptions.groupBy("customer_id", "start_date").agg(
        F.max("plan_code").alias("plan_code")
    )
    plan_periods = plan_periods.withColumn(
        "end_date",
        least(date_sub(lead(start_date).over(customer_window), 1), lit(last_day)),
    )

    billing_months = decode(
        "plan_code", {tariff.plan_code: tariff.months for tariff in tariffs}
    )
    price = decode(
        "plan_code", {tariff.plan_code: str(tariff.price) for tariff in tariffs}
    ).cast("decimal(12,2)")
    month_offsets = sequence(
        lit(0), month_number("end_date") - month_number(start_date), billing_months
    )
    charges = (
        plan_periods.filter(
            billing_months.isNotNull() & (start_date <= col("end_date"))
        )
        .withColumn("elapsed", explode(month_offsets))
        .withColumn("payment_date", add_months(start_date, "elapsed"))
        .filter(col("payment_date") <= col("end_date"))
    )
    payment_no = row_number().over(
        Window.partitionBy("customer_id").orderBy("payment_date")
    )
    return charges.select(
        "customer_id",
        "payment_date",
        "plan_code",
        price.alias("amount"),
        payment_no.alias("payment_no"),
    )


def compute_monthly_revenue(ledger: DataFrame) -> DataFrame:
    """Aggregate the output of `generate_charges` into payment counts and revenue per month and plan."""
    by_month_and_plan = ledger.groupBy(
        month_start("payment_date").alias("month_start"), "plan_code"
    )
    return by_month_and_plan.agg(
        count("*").alias("payments"), money_total("amount").alias("revenue")
    )
