"""Test A/B significance results, the treatment effect model and the experiment warehouse."""

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyworks.plans.experiments import jobs, significance, warehouse
from tallyworks.plans.experiments.effect_model import estimate_treatment_effects
from tallyworks.sources.schemas import AB_EVENTS
from tests.helpers import (
    make_dataframe,
    get_physical_plan,
    read_csv_output,
    record_plans,
    values,
    write_tables,
)
from tests.statistics_by_hand import (
    fit_logistic_regression,
    chi_square_p_value,
    welch_p_value,
)


def make_arm_exposures(
    experiment: str,
    variant: str,
    size: int,
    conversions: int,
    channel="email",
    revenue=0.0,
) -> list[dict]:
    """Build one arm's exposures. The first `conversions` rows convert; revenue alternates between `revenue` and `revenue + 1`."""
    labels = {
        "experiment_id": experiment,
        "experiment_name": experiment,
        "variant": variant,
        "channel": channel,
    }
    base_row = {**labels, "user_id": "u", "exposure_month": "2025-10", "clicked": 0}
    return [
        {**base_row, "converted": int(n < conversions), "revenue": revenue + n % 2}
        for n in range(size)
    ]


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def metric_values_by_arm(rows: list[dict], metric_fn) -> list[list]:
    return [
        [metric_fn(row) for row in rows if row["variant"] == variant]
        for variant in ("treatment", "control")
    ]


def reference_p_values(rows: list[dict]) -> list[float | None]:
    return [
        chi_square_p_value(
            *metric_values_by_arm(rows, lambda row: row["converted"] == 1)
        ),
        chi_square_p_value(
            *metric_values_by_arm(rows, lambda row: row["clicked"] == 1)
        ),
        welch_p_value(*metric_values_by_arm(rows, lambda row: row["revenue"])),
    ]


@pytest.fixture(params=["sample", "awkward"])
def exposures(request, data_root, awkward_dir) -> tuple[str, list[dict]]:
    data_dir = awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")
    return data_dir, pq.read_table(f"{data_dir}/ab_events.parquet").to_pylist()


def test_significance_results_match_reference(spark, exposures):
    data_dir, rows = exposures
    experiments = group_rows(rows, "experiment_id")
    results = jobs.ab_significance_results(spark, data_dir).collect()
    evidence = {
        row.experiment_id: row[1:]
        for row in jobs.ab_evidence_matrix(spark, data_dir).collect()
    }
    assert sorted((result.experiment_id,) for result in results) == sorted(experiments)
    for result in results:
        experiment_rows = experiments[(result.experiment_id,)]
        expected = reference_p_values(experiment_rows)
        expected_approx = [
            None if p is None else pytest.approx(p, rel=1e-7, abs=0) for p in expected
        ]
        assert [result.p_conv, result.p_ctr, result.p_revenue] == expected_approx
        assert list(evidence[result.experiment_id]) == pytest.approx(
            [p and -math.log10(p) for p in expected]
        )
        assert result.significant == any(p < 0.05 for p in expected if p is not None)
        treatment, control = metric_values_by_arm(
            experiment_rows, lambda row: row["converted"] == 1
        )
        assert (result.n_treatment, result.n_control) == (len(treatment), len(control))
        lift = (
            100 * (np.mean(treatment) - np.mean(control))
            if treatment and control
            else None
        )
        assert result.conv_lift_pp == pytest.approx(lift)


def test_monthly_readout_matches_reference(spark, exposures):
    data_dir, rows = exposures
    expected = {row["exposure_month"]: [0, 0, 0] for row in rows}
    for (month, _), experiment_rows in group_rows(
        rows, "exposure_month", "experiment_id"
    ).items():
        if len(experiment_rows) < 500:
            continue
        if any(p < 0.05 for p in reference_p_values(experiment_rows) if p is not None):
            treatment, control = metric_values_by_arm(
                experiment_rows, lambda row: row["converted"] == 1
            )
            expected[month][0 if np.mean(treatment) > np.mean(control) else 1] += 1
        else:
            expected[month][2] += 1

    readout = {
        row.exposure_month: tuple(row[1:])
        for row in jobs.ab_monthly_readout(spark, data_dir).collect()
    }
    assert readout.keys() == expected.keys()
    for month, (wins, losses, not_significant) in expected.items():
        total = wins + losses + not_significant
        assert readout[month] == pytest.approx(
            (
                total,
                wins + losses,
                wins,
                losses,
                not_significant,
                100 * wins / (total or 1),
            )
        )


def test_compare_arms_assigns_verdicts_and_recommended_actions(spark):
    treatments = {
        "win": (300, 0),
        "loss": (100, 5),
        "revenue": (200, 5),
        "same": (200, 0),
        "on the edge": (201, 0),
    }
    rows = make_arm_exposures("no treatment", "control", 50, 10)
    for name, (conversions, revenue) in treatments.items():
        rows += make_arm_exposures(name, "control", 2000, 200) + make_arm_exposures(
            name, "treatment", 2000, conversions, revenue=revenue
        )
    results_df = significance.compare_arms(
        make_dataframe(spark, AB_EVENTS, rows), ["experiment_id"]
    )
    assert values(results_df, "experiment_id", "verdict", "recommended_action") == [
        ("loss", "Significant negative effect", "Stop campaign immediately"),
        ("no treatment", "Inconclusive (underpowered)", "Extend experiment"),
        ("on the edge", "Inconclusive (underpowered)", "Extend experiment"),
        ("revenue", "Significant revenue lift only", "Monitor and extend"),
        ("same", "No significant difference", "Stop (no effect)"),
        ("win", "Significant lift", "Scale campaign"),
    ]


def test_effect_model_matches_row_level_regression(spark, exposures):
    data_dir, rows = exposures
    experiments = group_rows(
        [row for row in rows if row["variant"] in ("control", "treatment")],
        "experiment_id",
    )
    fitted_count = 0
    for result in jobs.ab_treatment_effect_model(spark, data_dir).collect():
        channels = group_rows(experiments[(result.experiment_id,)], "channel")
        eligible_channels = [
            name
            for (name,), group in channels.items()
            if len({row["converted"] == 1 for row in group}) == 2
        ]
        model_rows = [row for name in eligible_channels for row in channels[(name,)]]
        outcome = np.array([row["converted"] == 1 for row in model_rows], float)
        assert result.n_rows == len(model_rows)
        if (
            min(outcome.sum(), (1 - outcome).sum()) < 10
            or len({row["variant"] for row in model_rows}) < 2
        ):
            assert result[2:] == (None,) * 4
            continue
        design = [
            [
                row["variant"] == "treatment",
                *(row["channel"] == name for name in eligible_channels),
            ]
            for row in model_rows
        ]
        (coef, *_), (std_error, *_) = fit_logistic_regression(
            np.array(design, float), outcome
        )
        expected = (
            coef,
            math.exp(coef),
            std_error,
            math.erfc(abs(coef / std_error) / math.sqrt(2)),
        )
        assert result[2:] == pytest.approx(expected, rel=1e-9)
        fitted_count += 1
    assert fitted_count >= 4


def test_effect_model_controls_for_channel_and_returns_null_on_separation(spark):
    rows = [
        # Simpson's paradox: treatment doubles the odds in each channel but has a lower overall conversion rate.
        *make_arm_exposures("confounded", "control", 200, 100, "strong"),
        *make_arm_exposures("confounded", "treatment", 30, 20, "strong"),
        *make_arm_exposures("confounded", "control", 21, 1, "weak"),
        *make_arm_exposures("confounded", "treatment", 220, 20, "weak"),
        *make_arm_exposures("separated", "control", 50, 0),
        *make_arm_exposures("separated", "treatment", 50, 20),
        *make_arm_exposures("own channels", "control", 50, 20, "first"),
        *make_arm_exposures("own channels", "treatment", 50, 30, "second"),
    ]
    effects = dict(
        values(
            estimate_treatment_effects(make_dataframe(spark, AB_EVENTS, rows)),
            "experiment_id",
            "odds_ratio",
        )
    )
    assert effects == {
        "confounded": pytest.approx(2, rel=1e-12),
        "separated": None,
        "own channels": None,
    }


class TestWarehouse:
    ROWS = (
        make_arm_exposures("a", "control", 300, 30)
        + make_arm_exposures("a", "treatment", 300, 49)
        + make_arm_exposures("b", "control", 10, 1)
    )

    @pytest.fixture
    def folders(self, spark, tmp_path):
        return (
            write_tables(tmp_path / "data", {"ab_events": self.ROWS}),
            tmp_path / "out",
        )

    def test_full_run_can_be_rerun_with_different_alpha(self, spark, folders):
        data_dir, output_dir = folders
        assert jobs.ab_full_run(spark, data_dir, str(output_dir)).first().n_wins == 1
        assert (
            jobs.ab_full_run(spark, data_dir, str(output_dir), alpha=0.01)
            .first()
            .n_wins
            == 0
        )

        assert spark.table(warehouse.EVENTS_TABLE).count() == len(self.ROWS)
        assert values(spark.table(warehouse.ARM_TOTALS_TABLE), "n_users") == [
            10,
            300,
            300,
        ]
        for table in (warehouse.EVENTS_TABLE, warehouse.SUMMARY_TABLE):
            assert sorted(path.name for path in (output_dir / table).glob("*=*")) == [
                "experiment_id=a",
                "experiment_id=b",
            ]
        results = read_csv_output(output_dir / "experiment_results.csv")
        assert [record["experiment_name"] for record in results] == ["a", "b"]
        assert float(results[0]["conv_relative_lift_pct"]) == pytest.approx(
            100 * 19 / 30
        )
        readout = read_csv_output(output_dir / "experiment_monthly_readout.csv")
        assert [record["n_experiments"] for record in readout] == ["1"]

    def test_experiment_filter_uses_partition_pruning(self, spark, folders):
        data_dir, output_dir = folders
        results_df = jobs.ab_significance_results(
            spark, data_dir, str(output_dir), experiment_id="b"
        )
        assert (
            values(results_df, "n_control") == [10]
            and not (output_dir / "experiment_results.csv").exists()
        )
        plan = get_physical_plan(
            spark.table(warehouse.EVENTS_TABLE).filter("experiment_id = 'b'")
        )
        assert "experiment_id" in plan.partition("PartitionFilters")[2].splitlines()[0]

    def test_load_is_reused_unless_incomplete_or_stale(self, spark, folders, tmp_path):
        data_dir, output_dir = folders

        def compute_control_sizes() -> list[int]:
            return values(
                jobs.ab_significance_results(spark, data_dir, str(output_dir)),
                "n_control",
            )

        def list_event_files() -> list:
            return sorted((output_dir / warehouse.EVENTS_TABLE).glob("*/part-*"))

        jobs.ab_warehouse_load(spark, data_dir, str(output_dir))
        initial_files = list_event_files()
        assert (
            compute_control_sizes() == [10, 300] and list_event_files() == initial_files
        )

        initial_files[0].unlink()
        assert compute_control_sizes() == [10, 300]

        write_tables(tmp_path / "data", {"ab_events": self.ROWS[:-3]})
        assert compute_control_sizes() == [7, 300]

    def test_same_size_file_change_in_source_directory_triggers_reload(
        self, spark, tmp_path
    ):
        source_path = tmp_path / "ab_events.csv" / "part.csv"
        source_path.parent.mkdir()
        for conversions, verdict in [
            ((30, 60), significance.WIN),
            ((60, 30), significance.LOSS),
        ]:
            rows = make_arm_exposures(
                "a", "control", 300, conversions[0]
            ) + make_arm_exposures("a", "treatment", 300, conversions[1])
            source_path.write_text(
                "\n".join(
                    ",".join(map(str, line))
                    for line in [rows[0], *(r.values() for r in rows)]
                )
            )
            assert values(
                jobs.ab_significance_results(spark, str(tmp_path)), "verdict"
            ) == [verdict]

    def test_results_and_readout_share_single_events_scan(
        self, spark, folders, monkeypatch
    ):
        plans = record_plans(spark, monkeypatch)
        jobs.ab_full_run(spark, folders[0], str(folders[1]))
        # Expect the shared scan, plus one each for the load and the monthly summary.
        assert (
            len(re.findall(r"FileScan parquet \[[^]]*\bconverted#", "".join(plans)))
            == 3
        )

    def test_load_rejects_nulls_and_preserves_previous_load(
        self, spark, folders, tmp_path
    ):
        data_dir, output_dir = folders
        jobs.ab_warehouse_load(spark, data_dir, str(output_dir))
        invalid_data_dir = write_tables(
            tmp_path / "faulty", {"ab_events": [{**self.ROWS[0], "channel": None}]}
        )
        with pytest.raises(PySparkException, match="channel must not be null"):
            jobs.ab_warehouse_load(spark, invalid_data_dir, str(output_dir))
        assert spark.read.parquet(
            str(output_dir / warehouse.EVENTS_TABLE)
        ).count() == len(self.ROWS)
