"""Tests for reading tables from Parquet and CSV."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import (
    FULL_INSPECTION_MAX_FILES,
    union_feeds,
    read_stream,
    read_table,
)
from tallyworks.sources.schemas import AML_ALERTS, SUBSCRIPTIONS
from tests.helpers import ALL_TABLES, make_arrow_table, values


@pytest.mark.parametrize("table", ALL_TABLES, ids=lambda table: table.name)
def test_csv_round_trip_preserves_schema_and_rows(spark, awkward_dir, tmp_path, table):
    original_df = read_table(spark, awkward_dir, table)
    OutputFolder(spark, str(tmp_path)).write_csv(table.name, original_df)
    reloaded_df = read_table(spark, str(tmp_path), table)
    assert reloaded_df.dtypes == original_df.dtypes
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


def test_csv_columns_are_matched_by_name_and_malformed_values_become_null(
    spark, tmp_path
):
    # The malformed values are synthetic.
    csv_text = (
        "Alert_Date,note,alert_id,resolution_days\n2020-03-01,x,a,7\nsoon,y,b,many\n"
    )
    (tmp_path / "aml_alerts.csv").write_text(csv_text)
    alerts_df = read_table(spark, str(tmp_path), AML_ALERTS)
    rows = values(alerts_df, "alert_id", "alert_date", "resolution_days", "alert_type")
    assert rows == [("a", date(2020, 3, 1), 7, None), ("b", None, None, None)]


@pytest.mark.parametrize("good_files", [0, 2, FULL_INSPECTION_MAX_FILES + 1])
def test_parquet_missing_required_column_raises_with_file_and_column_name(
    spark, tmp_path, good_files
):
    table_dir = tmp_path / "odd name 100%" / "subscriptions.parquet"
    table_dir.mkdir(parents=True)
    arrow_table = make_arrow_table(
        SUBSCRIPTIONS,
        [{"customer_id": 1, "plan_code": 0, "start_date": date(2020, 1, 1)}],
    )
    for i in range(good_files):
        pq.write_table(arrow_table, table_dir / f"{i}.parquet")
    pq.write_table(
        arrow_table.rename_columns(["customer", "plan_code", "start_date"]),
        table_dir / "renamed.parquet",
    )
    for read in (read_table, read_stream):
        with pytest.raises(ValueError, match="renamed.parquet lacks .*: customer_id"):
            read(spark, str(table_dir.parent), SUBSCRIPTIONS)

    pq.write_table(
        arrow_table.rename_columns(["Customer_ID", "plan_code", "start_date"]),
        table_dir / "renamed.parquet",
    )
    assert values(
        read_table(spark, str(table_dir.parent), SUBSCRIPTIONS), "customer_id"
    ) == [1] * (good_files + 1)


def test_csv_missing_required_column_raises_with_column_name(spark, tmp_path):
    (tmp_path / "subscriptions.csv").write_text(
        "customer_id,start_date\n7,2020-03-01\n"
    )
    with pytest.raises(ValueError, match="requires: plan_code"):
        read_table(spark, str(tmp_path), SUBSCRIPTIONS)


def test_missing_table_raises_with_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="subscriptions.parquet"):
        read_table(spark, str(tmp_path), SUBSCRIPTIONS)


def test_feeds_are_unioned_by_name_and_tagged_with_source(spark):
    feeds = {
        "first": spark.createDataFrame([(1, "Aston")], "id int, city string"),
        "second": spark.createDataFrame([("wrong", 2)], "source string, id int"),
    }
    combined_df = union_feeds(feeds, "source")
    assert values(combined_df, "id", "city", "source") == [
        (1, "Aston", "first"),
        (2, None, "second"),
    ]
