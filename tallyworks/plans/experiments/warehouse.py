"""Warehouse tables for exposures and their monthly summary, both partitioned by experiment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from tallyworks.functions.columns import sums
from tallyworks.functions.numeric import or_zero, ratio
from tallyworks.sources import files
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_path, assert_no_nulls
from tallyworks.sources.schemas import AB_EVENTS
from tallyworks.sources.workspace import run_concurrently

EVENTS_TABLE = "experiment_events"
SUMMARY_TABLE = "experiment_monthly_summary"
ARM_TOTALS_TABLE = "experiment_arm_totals"
MANIFEST = "_experiment_warehouse_manifest"


@dataclass(frozen=True)
class Warehouse:
    """The stored events and summary tables. Filtering on `experiment_id` enables partition pruning."""

    events: DataFrame
    summary: DataFrame


def build_monthly_summary(events: DataFrame) -> DataFrame:
    """Aggregate exposures, clicks, conversions and revenue by experiment, month, variant and channel."""
    totals = events.groupBy(
        "experiment_id", "experiment_name", "exposure_month", "variant", "channel"
    ).agg(
        count("*").alias("n_users"),
        F.sum("clicked").alias("n_clicked"),
        F.sum("converted").alias("n_converted"),
        F.sum("revenue").alias("total_revenue"),
    )
    return _with_rates(totals)


def compute_arm_totals(summary: DataFrame) -> DataFrame:
    """Roll up the monthly summary to one row per experiment and variant."""
    totals = sums("n_users", "n_clicked", "n_converted", "total_revenue")
    return _with_rates(summary.groupBy("experiment_id", "variant").agg(*totals))


def _with_rates(totals: DataFrame) -> DataFrame:
    rate_numerators = {
        "ctr": "n_clicked",
        "conv_rate": "n_converted",
        "avg_revenue": "total_revenue",
    }
    return totals.withColumns(
        {
            rate: ratio(numerator, "n_users")
            for rate, numerator in rate_numerators.items()
        }
    )


def get_latest_experiment_names(summary: DataFrame) -> DataFrame:
    """Return one name per experiment, using the name from its latest month if it was renamed."""
    latest_name = max_by("experiment_name", struct("exposure_month", "experiment_name"))
    return summary.groupBy("experiment_id").agg(latest_name.alias("experiment_name"))


def load(source_path: str, folder: OutputFolder) -> Warehouse:
    """Overwrite the warehouse tables from the exposures at `source_path` and reconcile row counts.

    The manifest is written last and fingerprints both the source and the stored files, so an
    interrupted load or a later change to the source causes a mismatch.
    """
    exposures = read_path(folder.spark, source_path, AB_EVENTS)
    events = _register_table(
        EVENTS_TABLE,
        folder.write_table(EVENTS_TABLE, assert_no_nulls(exposures), "experiment_id"),
    )
    summary = _register_table(
        SUMMARY_TABLE,
        folder.write_table(
            SUMMARY_TABLE,
            build_monthly_summary(events),
            "experiment_id",
            small_partitions=True,
        ),
    )

    _, source_count, stored_count, manifest = run_concurrently(
        folder.spark,
        lambda: folder.write_table(ARM_TOTALS_TABLE, compute_arm_totals(summary)),
        exposures.count,
        lambda: summary.agg(or_zero(F.sum("n_users"))).first()[0],
        lambda: _compute_load_fingerprint(source_path, folder),
    )
    if stored_count != source_count:
        raise RuntimeError(
            f"{source_path} has {source_count} exposures, but {stored_count} were read back from {folder.root}"
        )
    files.write_text(folder.spark, folder.path(MANIFEST), manifest)
    return Warehouse(events, summary)


def open_or_load(source_path: str, folder: OutputFolder) -> Warehouse:
    """Return the stored tables if they are complete and up to date; otherwise reload from `source_path`."""
    if not is_current(source_path, folder):
        return load(source_path, folder)
    exposures = read_path(folder.spark, source_path, AB_EVENTS)
    return Warehouse(
        _register_table(
            EVENTS_TABLE, folder.read_table(EVENTS_TABLE, exposures.schema)
        ),
        _register_table(
            SUMMARY_TABLE,
            folder.read_table(SUMMARY_TABLE, build_monthly_summary(exposures).schema),
        ),
    )


def is_current(source_path: str, folder: OutputFolder) -> bool:
    """Return whether the manifest matches the current fingerprint of the source and both tables."""
    spark = folder.spark
    if not all(
        files.exists(spark, folder.path(name))
        for name in (MANIFEST, EVENTS_TABLE, SUMMARY_TABLE)
    ):
        return False
    return files.read_text(spark, folder.path(MANIFEST)) == _compute_load_fingerprint(
        source_path, folder
    )


def _compute_load_fingerprint(source_path: str, folder: OutputFolder) -> str:
    return files.fingerprint(
        folder.spark, source_path, folder.path(EVENTS_TABLE), folder.path(SUMMARY_TABLE)
    )


def _register_table(name: str, df: DataFrame) -> DataFrame:
    """Register a temp view, restoring empty experiment IDs that partition discovery reads back as null."""
    table = df.fillna({"experiment_id": ""})
    table.createOrReplaceTempView(name)
    return table
