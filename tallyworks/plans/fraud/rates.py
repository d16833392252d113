"""Fraud rates by segment and over time. Each report aggregates payments once; windows run only on aggregates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    grouping_id,
    hour,
    lag,
    lit,
    min_by,
    percentile_approx,
    rank,
    to_date,
    unix_date,
    when,
)

from tallyworks.functions.columns import decode, alias_columns, sums
from tallyworks.functions.dates import (
    month_start,
    month_text,
    weekday_name,
    weekday_number,
)
from tallyworks.functions.numeric import (
    MONEY_TOTAL_TYPE,
    decimal_mean,
    money_ratio,
    money_total,
    or_zero,
    percent,
    percent_change,
    ratio,
)
from tallyworks.operators.reshape import top, totals_by_dimension, global_window
from tallyworks.plans.fraud.features import amount_band, is_fraud, time_of_day


def _count_aggregates() -> dict[str, Column]:
    return {"transactions": count("*"), "frauds": count_if(is_fraud())}


def _count_and_rate_aggregates() -> list[Column]:
    return alias_columns(
        {
            **_count_aggregates(),
            "fraud_rate_pct": percent(count_if(is_fraud()), count("*")),
        }
    )


def _fraud_amount() -> Column:
    return when(is_fraud(), col("amount"))


def compute_segment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate by time of day, app, payment type and device for `summarize_fraud` and `compute_rates_by_segment`."""
    return payments.groupBy(
        time_of_day().alias("time_of_day"), "upi_app", "transaction_type", "device_type"
    ).agg(
        *alias_columns(_count_aggregates()),
        money_total("amount").alias("amount"),
        money_total(_fraud_amount()).alias("fraud_amount"),
        F.min("txn_time").alias("first_time"),
        F.max("txn_time").alias("last_time"),
    )


def summarize_fraud(segment_totals: DataFrame) -> DataFrame:
    """Return a single row with the date range, payment and fraud totals, and the overall fraud rate."""
    return segment_totals.agg(
        or_zero(F.sum("transactions")).alias("transactions"),
        to_date(F.min("first_time")).alias("first_date"),
        to_date(F.max("last_time")).alias("last_date"),
        or_zero(F.sum("frauds")).alias("frauds"),
        percent(F.sum("frauds"), F.sum("transactions")).alias("fraud_rate_pct"),
        money_total("amount").alias("total_amount"),
        money_total("fraud_amount").alias("fraud_amount"),
    )


def compute_rates_by_segment(segment_totals: DataFrame) -> DataFrame:
    """Compute the fraud rate, share, lift and rank for each time of day, app, payment type and device."""
    dimensions = ("time_of_day", "upi_app", "transaction_type", "device_type")
    aggregates = {
        name: F.sum(name)
        for name in ("transactions", "frauds", "amount", "fraud_amount")
    }
    dimension_window = Window.partitionBy("dimension")
    fraud_rate = percent("frauds", "transactions")
    return totals_by_dimension(
        segment_totals, {name: name for name in dimensions}, aggregates
    ).select(
        "dimension",
        "label",
        "transactions",
        "frauds",
        fraud_rate.alias("fraud_rate_pct"),
        money_ratio("amount", "transactions").alias("avg_amount"),
        money_ratio("fraud_amount", "frauds").alias("avg_fraud_amount"),
        col("fraud_amount").cast(MONEY_TOTAL_TYPE),
        percent("frauds", F.sum("frauds").over(dimension_window)).alias(
            "fraud_share_pct"
        ),
        ratio(fraud_rate, _rate_over(dimension_window)).alias("lift"),
        rank().over(dimension_window.orderBy(fraud_rate.desc())).alias("risk_rank"),
    )


def _rate_over(window: WindowSpec) -> Column:
    return percent(F.sum("frauds").over(window), F.sum("transactions").over(window))


def compute_rates_by_amount_band(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate and mean amount per amount band."""
    return payments.groupBy(amount_band().alias("amount_band")).agg(
        *_count_and_rate_aggregates(), decimal_mean("amount").alias("avg_amount")
    )


def build_amount_histogram(payments: DataFrame, bin_width: int = 500) -> DataFrame:
    """Count payments and frauds in equal-width amount bins; `amount_to` is exclusive."""
    bin_start = floor(col("amount") / bin_width).cast("bigint") * bin_width
    bins = payments.groupBy(
        bin_start.alias("amount_from"), (bin_start + bin_width).alias("amount_to")
    )
    return bins.agg(*_count_and_rate_aggregates())


def estimate_amount_percentiles(payments: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate amount percentiles by payment type and fraud flag, with a relative rank error of 1 / `accuracy`."""
    percentiles = {
        "p25_amount": 0.25,
        "p50_amount": 0.5,
        "p75_amount": 0.75,
        "p90_amount": 0.9,
    }
    estimates = percentile_approx("amount", list(percentiles.values()), accuracy)
    return payments.groupBy("transaction_type", is_fraud().alias("fraud")).agg(
        count("*").alias("transactions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )


def compute_new_receiver_odds(payments: DataFrame) -> DataFrame:
    """Compute relative risk and odds ratio for new and known receivers, with the lower-risk group as the baseline."""
    receiver_type = decode("is_new_receiver", {1: "New Receiver", 0: "Known Receiver"})
    valid_payments = payments.filter(col("is_new_receiver").isin(0, 1))
    receiver_rates = valid_payments.groupBy(receiver_type.alias("receiver_type")).agg(
        *_count_and_rate_aggregates()
    )
    odds = ratio("frauds", col("transactions") - col("frauds"))
    return receiver_rates.withColumns(
        {
            "relative_risk": ratio(
                "fraud_rate_pct", F.min("fraud_rate_pct").over(global_window())
            ),
            "odds_ratio": ratio(
                odds, min_by(odds, "fraud_rate_pct").over(global_window())
            ),
        }
    )


def get_riskiest_city_pairs(
    payments: DataFrame, min_payments: int = 20, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` sender and receiver city pairs by fraud rate, excluding same-city payments."""
    pair_keys = ["sender_city", "receiver_city"]
    pair_rates = (
        payments.filter(col("sender_city") != col("receiver_city"))
        .groupBy(*pair_keys)
        .agg(
            *_count_and_rate_aggregates(),
            decimal_mean(_fraud_amount()).alias("avg_fraud_amount"),
        )
        .filter(col("transactions") >= min_payments)
    )
    top_pairs = top(pair_rates, top_n, [desc("fraud_rate_pct"), *pair_keys])
    return top_pairs.select(
        *pair_keys,
        "place",
        "transactions",
        "frauds",
        "fraud_rate_pct",
        "avg_fraud_amount",
    )


def compute_type_subtotals(payments: DataFrame) -> DataFrame:
    """Roll up payments by fraud type and payment type; `grain` distinguishes subtotals from null grouping keys."""
    grain = decode(grouping_id(), {0: "detail", 1: "subtotal"}, "total")
    aggregates = {
        "transactions": count("*"),
        "total_amount": money_total("amount"),
        "avg_amount": decimal_mean("amount"),
    }
    rolled_up = payments.rollup("fraud_type", "transaction_type").agg(
        grain.alias("grain"), *alias_columns(aggregates)
    )
    return rolled_up.select("grain", "fraud_type", "transaction_type", *aggregates)


def compute_fraud_type_shares(payments: DataFrame) -> DataFrame:
    """Compute each fraud type's count, amount and share of confirmed frauds."""
    fraud_type_totals = (
        payments.filter(col("is_fraud") == 1)
        .groupBy("fraud_type")
        .agg(count("*").alias("frauds"), money_total("amount").alias("fraud_amount"))
    )
    return fraud_type_totals.withColumn(
        "share_pct", percent("frauds", F.sum("frauds").over(global_window()))
    )


def build_hour_weekday_matrix(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate for all 168 weekday and hour combinations, zero-filling those with no payments."""
    group_keys = {
        "weekday_no": weekday_number("txn_time"),
        "hour_of_day": hour("txn_time"),
    }
    hourly_counts = payments.groupBy(*alias_columns(group_keys)).agg(
        *alias_columns(_count_aggregates())
    )
    zero_counts = payments.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (floor(col("id") / 24) + 1).cast("int").alias("weekday_no"),
        (col("id") % 24).cast("int").alias("hour_of_day"),
        lit(0).alias("transactions"),
        lit(0).alias("frauds"),
    )
    filled_counts = (
        hourly_counts.unionByName(zero_counts)
        .groupBy(*group_keys)
        .agg(*sums("transactions", "frauds"))
    )
    return filled_counts.select(
        *group_keys,
        weekday_name("weekday_no").alias("weekday_name"),
        "transactions",
        "frauds",
        or_zero(percent("frauds", "transactions")).alias("fraud_rate_pct"),
    )


def compute_monthly_trend(payments: DataFrame) -> DataFrame:
    """Compute the monthly fraud rate and its percent change from the previous month with payments."""
    monthly_rates = payments.groupBy(month_start("txn_time").alias("month")).agg(
        *_count_and_rate_aggregates()
    )
    prev_rate = lag("fraud_rate_pct").over(global_window().orderBy("month"))
    return monthly_rates.select(
        month_text("month").alias("year_month"),
        "transactions",
        "frauds",
        "fraud_rate_pct",
        prev_rate.alias("prev_rate_pct"),
        percent_change("fraud_rate_pct", prev_rate).alias("change_pct"),
    )


def compute_daily_totals(payments: DataFrame) -> DataFrame:
    """Compute daily payment and fraud counts, fraud amount and fraud rate. Supports batch and streaming input."""
    daily_totals = payments.groupBy(to_date("txn_time").alias("txn_date")).agg(
        *alias_columns(_count_aggregates()),
        money_total(_fraud_amount()).alias("fraud_amount"),
    )
    return daily_totals.withColumn("fraud_rate_pct", percent("frauds", "transactions"))


def compute_rolling_rate(payments: DataFrame, days: int = 7) -> DataFrame:
    """The daily fraud rate smoothed over the last `days` dates with payments, and over calendar days."""
    date_window = global_window().orderBy(unix_date("txn_date"))
    row_window = date_window.rowsBetween(1 - days, 0)
    calendar_window = date_window.rangeBetween(1 - days, 0)
    return compute_daily_totals(payments).select(
        "txn_date",
        "transactions",
        "frauds",
        col("fraud_rate_pct").alias("daily_rate_pct"),
        F.sum("transactions").over(row_window).alias("rolling_transactions"),
        F.sum("frauds").over(row_window).alias("rolling_frauds"),
        _rate_over(row_window).alias("rolling_rate_pct"),
        _rate_over(calendar_window).alias("calendar_rate_pct"),
    )
