"""Reference statistics in plain Python and NumPy for validating the Spark expressions."""

import math

import numpy as np


def student_p(statistic: float, dof: float) -> float:
    """Return the two-sided p-value by numerically integrating the tail of the Student's t density."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    unit_nodes = (nodes + 1) / 2
    t = abs(statistic) + unit_nodes / (1 - unit_nodes)
    log_scale = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    density = np.exp(log_scale - (dof + 1) / 2 * np.log1p(t * t / dof))
    return float(np.sum(weights * density / (1 - unit_nodes) ** 2))


def chi_square_p_value(group_a: list[bool], group_b: list[bool]) -> float | None:
    """Return the p-value of Pearson's chi-square test, or None if any observed cell count is below five."""
    observed = np.array(
        [[sum(group), len(group) - sum(group)] for group in (group_a, group_b)]
    )
    if observed.min() < 5:
        return None
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return math.erfc(math.sqrt(((observed - expected) ** 2 / expected).sum() / 2))


def welch_p_value(group_a: list[float], group_b: list[float]) -> float | None:
    """Return the p-value of Welch's t-test, or None if either group has under 30 values or both have zero variance."""
    groups = (group_a, group_b)
    if min(map(len, groups)) < 30 or all(len(set(group)) == 1 for group in groups):
        return None
    mean_variances = [np.var(group, ddof=1) / len(group) for group in groups]
    dof = sum(mean_variances) ** 2 / sum(
        var**2 / (len(group) - 1) for var, group in zip(mean_variances, groups)
    )
    return student_p(
        (np.mean(group_a) - np.mean(group_b)) / math.sqrt(sum(mean_variances)), dof
    )


def fit_logistic_regression(
    design: np.ndarray, outcome: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum likelihood coefficients and their standard errors, using Newton's method on row-level data."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        fisher_information = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        )
        coefficients += np.linalg.solve(
            fisher_information, design.T @ (outcome - probabilities)
        )
    return coefficients, np.sqrt(np.diag(np.linalg.inv(fisher_information)))
