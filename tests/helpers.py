"""Helpers for building test inputs and comparing results."""

import csv
import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources import schemas
from tallyworks.sources.schemas import Table

ALL_TABLES = [table for table in vars(schemas).values() if isinstance(table, Table)]


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.ddl)))


def make_dataframe(
    spark: SparkSession, table: Table, rows: list[dict], **defaults
) -> DataFrame:
    """Build a DataFrame from partial rows, using `defaults` for columns that a row omits."""
    return spark.createDataFrame(
        make_arrow_table(table, [{**defaults, **row} for row in rows]), table.ddl
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def read_csv_output(folder: Path) -> list[dict[str, str]]:
    """Read the records of a CSV output directory in file order, without Spark."""
    records = []
    for part_path in sorted(folder.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the DataFrame's largest partition."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def record_plans(spark: SparkSession, monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of each DataFrame subsequently written or checkpointed."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    return plans


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(left) == len(right) and all(map(_values_match, left, right))
        assert rows_match, f"{tuple(left)} differs from {tuple(right)}"


def _sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
