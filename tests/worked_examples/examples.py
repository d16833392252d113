"""Helpers for testing jobs on small synthetic datasets against hand-calculated results."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallyworks.catalog import get_all_jobs
from tallyworks.sources.schemas import Table
from tests.helpers import make_arrow_table, assert_same_rows


@dataclass(frozen=True)
class Example:
    """A job's expected output rows, optionally filtered by `where`. Dates and timestamps are given as strings."""

    job: str
    rows: list[tuple]
    where: str = "true"
    settings: Mapping[str, object] = field(default_factory=dict)

    def check(self, spark: SparkSession, data_dir: str) -> None:
        actual_rows = (
            get_all_jobs()[self.job](spark, data_dir, **self.settings)
            .filter(self.where)
            .collect()
        )
        assert_same_rows(
            *(
                [tuple(map(_normalize_value, row)) for row in rows]
                for rows in (actual_rows, self.rows)
            )
        )


def parametrize_examples(*examples: Example):
    return pytest.mark.parametrize("example", examples, ids=lambda example: example.job)


def make_rows(table: Table, columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build row dicts from tuples and shared defaults, casting strings to each column's type."""
    schema = make_arrow_table(table, []).schema
    return [
        {
            name: (
                pa.scalar(value).cast(schema.field(name).type).as_py()
                if isinstance(value, str)
                else value
            )
            for name, value in {
                **defaults,
                **dict(zip(columns.split(), row, strict=True)),
            }.items()
        }
        for row in rows
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return float(value)
    return str(value) if isinstance(value, date) else value
