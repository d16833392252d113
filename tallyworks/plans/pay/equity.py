"""Estimate the adjusted gender pay gap with a fixed-effects regression.

Log pay is regressed on a female indicator and one fixed effect per level of each control. Spark groups employees
with identical covariates and aggregates the normal equations. The highest-cardinality control is absorbed by
demeaning within its groups, so it may have any number of levels; only the remaining effects are solved for.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expm1,
    inline,
    isnull,
    lit,
    log,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tallyworks.functions.columns import sums
from tallyworks.operators.reshape import union_by_name
from tallyworks.sources.workspace import run_concurrently, stage

CONTROL_SETS = {
    "none": (),
    "role_experience": ("job_role", "experience_years"),
    "full": ("job_role", "experience_years", "education", "city", "company_type"),
}
# The normal equations need memory quadratic in this limit. Exceeding it raises an error; effects are never dropped.
MAX_EFFECTS = 5000

_FEMALE, _LOG_PAY = 0, 1
_RANK_TOLERANCE = 1e-11
_AUDIT_SCHEMA = (
    "controls string, headcount bigint, female_coef double, std_error double"
)


def audit_pay_equity(
    employees: DataFrame, control_sets: Mapping[str, Sequence[str]] = CONTROL_SETS
) -> DataFrame:
    """Estimate the female coefficient, its standard error and the implied percentage gap for each control set.

    All three are null if the coefficient is not identifiable given the controls and the data.
    """
    controls = list(
        dict.fromkeys(name for names in control_sets.values() for name in names)
    )
    eligible = employees.filter(col("gender").isin("Male", "Female") & (col("pay") > 0))
    cells = stage(
        eligible.groupBy(*controls, (col("gender") == "Female").alias("female")).agg(
            count("*").alias("headcount"),
            avg(log("pay")).alias("log_pay"),
            (var_pop(log("pay")) * count("*")).alias("scatter"),
        )
    )
    cardinalities = (approx_count_distinct(name).alias(name) for name in controls)
    global_stats = cells.agg(
        *sums("headcount", "scatter"), avg("log_pay").alias("log_pay"), *cardinalities
    ).first()
    centred = cells.withColumn("log_pay", col("log_pay") - lit(global_stats.log_pay))

    def fit_model(name: str) -> tuple:
        if not global_stats.headcount:
            return name, 0, None, None
        by_cardinality = sorted(
            control_sets[name], key=global_stats.asDict().get, reverse=True
        )
        equations = _build_normal_equations(
            centred, absorbed=by_cardinality[:1], controls=by_cardinality[1:]
        )
        return (
            name,
            global_stats.headcount,
            *_estimate_female_effect(
                *equations, global_stats.headcount, global_stats.scatter
            ),
        )

    estimates = run_concurrently(
        employees.sparkSession, *(partial(fit_model, name) for name in control_sets)
    )
    return employees.sparkSession.createDataFrame(estimates, _AUDIT_SCHEMA).withColumn(
        "gap_pct", -100 * expm1("female_coef")
    )


def _design_matrix_entry(term: Column | int, value: Column) -> Column:
    return struct(
        lit(term).cast("bigint").alias("term"), value.cast("double").alias("value")
    )


def _build_normal_equations(
    cells: DataFrame, absorbed: Sequence[str], controls: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the term IDs, within-group Gram matrix, raw sums of squares and number of absorbed groups."""
    effects = (
        _design_matrix_entry(xxhash64(lit(name), isnull(name), name), lit(1))
        for name in controls
    )
    entries = array(
        _design_matrix_entry(_FEMALE, col("female")),
        _design_matrix_entry(_LOG_PAY, col("log_pay")),
        *effects,
    )
    group_key = struct(*absorbed) if absorbed else lit(0)
    design_rows = cells.select(
        group_key.alias("group"),
        col("headcount").alias("weight"),
        entries.alias("entries"),
    )
    by_term = design_rows.select("group", "weight", inline("entries")).groupBy(
        "group", "term"
    )
    totals = stage(
        by_term.agg(F.sum(col("weight") * col("value")).alias("value"), *sums("weight"))
    )
    term_count, group_count = totals.agg(
        count_distinct("term"), count_if(col("term") == _FEMALE)
    ).first()
    if term_count > MAX_EFFECTS:
        raise ValueError(
            f"{', '.join(controls)} have {term_count} values between them; group some of them first"
        )

    # Demeaned cross-products = raw cross-products - cross-products of the group totals / group size.
    group_corrections = totals.groupBy("group").agg(
        (-1 / F.max("weight")).alias("weight"),
        collect_list(struct("term", "value")).alias("entries"),
    )
    pairs = (
        union_by_name(design_rows, group_corrections)
        .withColumn("left", explode("entries"))
        .withColumn("right", explode("entries"))
    )
    product = col("weight") * col("left.value") * col("right.value")
    cross_products = pairs.groupBy(
        col("left.term").alias("row"), col("right.term").alias("column")
    ).agg(
        F.sum(product).alias("within"),
        F.sum(when(col("weight") > 0, product).otherwise(0)).alias("plain"),
    )
    row_terms, column_terms, *products = (
        values.to_numpy() for values in cross_products.toArrow().columns
    )
    terms = np.unique(row_terms)
    matrices = np.zeros((2, term_count, term_count))
    matrices[
        :, np.searchsorted(terms, row_terms), np.searchsorted(terms, column_terms)
    ] = products
    return terms, matrices[0], matrices[1].diagonal(), group_count


def _estimate_female_effect(
    terms: np.ndarray,
    within_gram: np.ndarray,
    raw_ss: np.ndarray,
    group_count: int,
    headcount: int,
    within_cell_ss: float,
) -> tuple[float | None, float | None]:
    """Regress log pay on the female indicator after partialling the controls out of both (Frisch-Waugh-Lovell)."""
    main_idx = np.searchsorted(terms, [_FEMALE, _LOG_PAY])
    control_idx = np.flatnonzero(~np.isin(terms, [_FEMALE, _LOG_PAY]))
    scale = np.sqrt(raw_ss[control_idx])
    eigenvalues, eigenvectors = np.linalg.eigh(
        within_gram[np.ix_(control_idx, control_idx)] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    projection = (
        within_gram[np.ix_(main_idx, control_idx)]
        / scale
        @ eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
    )
    (female_ss, cross_product), (_, pay_ss) = (
        within_gram[np.ix_(main_idx, main_idx)] - projection @ projection.T
    ).tolist()
    if female_ss <= _RANK_TOLERANCE * raw_ss[main_idx[0]]:
        return None, None
    dof = headcount - group_count - is_nonzero.sum() - 1
    residual_ss = max(within_cell_ss + pay_ss - cross_product**2 / female_ss, 0)
    return cross_product / female_ss, (
        math.sqrt(residual_ss / dof / female_ss) if dof > 0 else None
    )
