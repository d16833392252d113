"""Tests for the pay equity audit against a reference OLS regression with one-hot encoded controls."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyworks.plans.pay.equity import CONTROL_SETS
from tallyworks.plans.pay.jobs import pay_equity_audit
from tests.helpers import write_tables


def reference_regression(staff: pd.DataFrame, controls: tuple[str, ...]) -> tuple:
    covariates = np.hstack(
        [
            np.ones((len(staff), 1)),
            *(pd.get_dummies(staff[name].map(repr)) for name in controls),
        ]
    )
    design = np.column_stack([staff.gender == "Female", covariates])
    log_pay = np.log(staff.pay.to_numpy())
    pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
    coefficients = pseudoinverse @ log_pay
    variance = ((log_pay - design @ coefficients) ** 2).sum() / (
        len(staff) - np.linalg.matrix_rank(design)
    )
    std_error = math.sqrt(variance * pseudoinverse[0] @ pseudoinverse[0])
    return len(staff), coefficients[0], std_error, 100 * (1 - math.exp(coefficients[0]))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_audit_matches_row_level_ols(spark, data_root, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / "sf0.01")
    staff = pq.read_table(f"{data_dir}/employees.parquet").to_pandas()
    staff["pay"] = staff.base_salary.astype(float) + staff.bonus.astype(float).fillna(0)
    staff = staff[staff.gender.isin(["Male", "Female"]) & (staff.pay > 0)]
    expected = {
        name: pytest.approx(reference_regression(staff, CONTROL_SETS[name]), rel=1e-8)
        for name in CONTROL_SETS
    }
    assert {
        row.controls: row[1:] for row in pay_equity_audit(spark, data_dir).collect()
    } == expected


def test_collinear_coefficient_and_std_error_with_zero_degrees_of_freedom_are_null(
    spark, tmp_path
):
    staff = [
        ("Male", "clerk", "north", 10),
        ("Female", "clerk", "south", 8),
        ("Male", None, "north", 10),
    ]
    rows = [
        {"gender": g, "job_role": role, "city": city, "base_salary": Decimal(pay)}
        for g, role, city, pay in staff
    ]
    audit_df = pay_equity_audit(spark, write_tables(tmp_path, {"employees": rows}))
    assert {row.controls: row[1:] for row in audit_df.collect()} == {
        "none": pytest.approx((3, math.log(0.8), 0, 20), abs=1e-7),
        "role_experience": pytest.approx((3, math.log(0.8), None, 20)),
        "full": (3, None, None, None),
    }


def test_empty_input_returns_one_row_per_control_set(spark, empty_dir):
    assert pay_equity_audit(spark, empty_dir).collect() == [
        (name, 0, None, None, None) for name in CONTROL_SETS
    ]
