"""A/B testing jobs. Jobs that use the same output folder share one warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.plans.experiments import effect_model, significance, warehouse
from tallyworks.plans.experiments.significance import ALPHA
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import resolve_table_path, read_table
from tallyworks.sources.schemas import AB_EVENTS
from tallyworks.sources.workspace import checkpoint, run_concurrently

VERDICT_COLUMNS = (
    "experiment_id",
    "n_control",
    "n_treatment",
    "conv_lift_pp",
    "ctr_lift_pp",
    "rev_lift",
    "chi2_conv",
    "p_conv",
    "p_ctr",
    "t_revenue",
    "p_revenue",
    "significant",
    "verdict",
    "recommended_action",
)


def _write_results(
    moments: DataFrame,
    summary: DataFrame,
    folder: OutputFolder,
    alpha: float,
    prefix: str = "experiment",
) -> DataFrame:
    test_results = significance.compare_moments(moments, ["experiment_id"], alpha)
    results = checkpoint(
        warehouse.get_latest_experiment_names(summary).join(
            test_results, "experiment_id"
        )
    )
    evidence = significance.build_evidence_matrix(results)
    folder.publish(
        csv={
            f"{prefix}_results": results.orderBy("experiment_id"),
            f"{prefix}_evidence": evidence,
        }
    )
    return results


def _write_readout(moments: DataFrame, folder: OutputFolder, alpha: float) -> DataFrame:
    readout = checkpoint(significance.build_monthly_readout(moments, alpha))
    folder.write_csv("experiment_monthly_readout", readout.orderBy("exposure_month"))
    return readout


def ab_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exposures partitioned by experiment and return the stored monthly summary. Nulls fail the load."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return warehouse.load(
        resolve_table_path(spark, data_dir, AB_EVENTS), folder
    ).summary


def ab_significance_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = ALPHA,
    experiment_id: str | None = None,
) -> DataFrame:
    """Return a verdict and recommended action for every experiment, or only for `experiment_id` if given.

    The results file also includes each experiment's name, arm rates, relative lift and confidence. A
    single-experiment run writes to separate files and does not overwrite the full results.
    """
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    tables = warehouse.open_or_load(
        resolve_table_path(spark, data_dir, AB_EVENTS), folder
    )
    moments = significance.compute_arm_moments(tables.events)
    if experiment_id is None:
        return _write_results(moments, tables.summary, folder, alpha).select(
            *VERDICT_COLUMNS
        )
    is_selected = col("experiment_id") == experiment_id
    results = _write_results(
        moments.filter(is_selected),
        tables.summary.filter(is_selected),
        folder,
        alpha,
        "selected_experiment",
    )
    return results.select(*VERDICT_COLUMNS)


def ab_monthly_readout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Write and return monthly counts of experiments with a positive, negative or no significant effect."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    tables = warehouse.open_or_load(
        resolve_table_path(spark, data_dir, AB_EVENTS), folder
    )
    return _write_readout(
        significance.compute_arm_moments(tables.events), folder, alpha
    )


def ab_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Load the warehouse, write the results and the monthly readout, and return the executive summary."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    tables = warehouse.load(resolve_table_path(spark, data_dir, AB_EVENTS), folder)
    moments = checkpoint(significance.compute_arm_moments(tables.events))
    results, _ = run_concurrently(
        spark,
        lambda: _write_results(moments, tables.summary, folder, alpha),
        lambda: _write_readout(moments, folder, alpha),
    )
    return significance.build_executive_summary(results)


def ab_arm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's sample size and rates, to detect imbalanced or single-arm experiments before testing."""
    return warehouse.compute_arm_totals(
        warehouse.build_monthly_summary(read_table(spark, data_dir, AB_EVENTS))
    )


def ab_evidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strength of evidence, as -log10(p), for each experiment and metric."""
    results = significance.compare_arms(
        read_table(spark, data_dir, AB_EVENTS), ["experiment_id"]
    )
    return significance.build_evidence_matrix(results)


def ab_treatment_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each treatment's effect on the odds of conversion, adjusted for channel."""
    return effect_model.estimate_treatment_effects(
        read_table(spark, data_dir, AB_EVENTS)
    )
