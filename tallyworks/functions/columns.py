"""Helpers for building column lists and conditional labelling expressions."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key, for `select`, `groupBy` or `agg`."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def sums(*names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


def holds(condition: Column) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) rules, evaluated in order."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def decode(
    code: ColumnOrName, labels: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Map a code to its label using a small lookup map. The code is evaluated once, not once per label."""
    lookup_map = create_map(*(lit(item) for pair in labels.items() for item in pair))
    return coalesce(try_element_at(lookup_map, as_column(code)), lit(otherwise))


def label_sort_key(label: ColumnOrName, order: Sequence[str]) -> Column:
    """Return a sort key that follows the given label order, with unlisted labels and nulls last."""
    return first_match(
        ((as_column(label) == value, index) for index, value in enumerate(order)),
        len(order),
    )


def bucketize(
    value: ColumnOrName, lowest_label: Any, labels_by_bound: Mapping[float, Any]
) -> Column:
    """Assign a number to a labelled bucket, using half-open intervals so there are no gaps.

    `labels_by_bound` maps each bucket's inclusive lower bound to its label. Values below all bounds get
    `lowest_label`, and nulls stay null.
    """
    number = as_column(value)
    rules = [
        (number >= bound, labels_by_bound[bound])
        for bound in sorted(labels_by_bound, reverse=True)
    ]
    return first_match([*rules, (number.isNotNull(), lowest_label)])


def count_labels(column: ColumnOrName, labels: Mapping[str, Any]) -> dict[str, Column]:
    """Map each output name to an aggregate that counts the rows matching its label."""
    return {
        name: count_if(as_column(column) == label) for name, label in labels.items()
    }
