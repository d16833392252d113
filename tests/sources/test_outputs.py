"""Tests for output folders and shared storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tallyworks.sources.outputs import DATABASE_SETTING, OutputFolder
from tallyworks.sources.workspace import get_shared_folder, run_concurrently, stage
from tests.helpers import read_csv_output, session_settings, values

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def make_monthly_df(spark, *rows):
    return spark.createDataFrame(list(rows), "month date, amount int")


def test_rerun_overwrites_whole_table_and_preserves_sibling_files(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep")
    folder.write_table(
        "totals",
        make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2)),
        partition_by="month",
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        output_df = folder.write_table(
            "totals", make_monthly_df(spark, (FEBRUARY, 3)), partition_by="month"
        )
    assert [tuple(row) for row in output_df.collect()] == [(FEBRUARY, 3)]
    assert values(spark.sql("SELECT * FROM totals"), "amount") == [3]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_overwrite_preserves_existing_outputs(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    valid_df = make_monthly_df(spark, (JANUARY, 1)).coalesce(1)
    writers = [
        lambda df: folder.write_table("plain", df),
        lambda df: folder.write_period("by_month", df, "month", JANUARY),
        lambda df: folder.write_csv("text", df),
    ]
    for write in writers:
        write(valid_df)
        with pytest.raises(Exception, match="broken for the test"):
            write(
                valid_df.withColumn(
                    "amount", raise_error("broken for the test").cast("int")
                )
            )
    assert [
        values(spark.read.parquet(folder.path(name)), "amount")
        for name in ("plain", "by_month")
    ] == [[1], [1]]
    assert read_csv_output(tmp_path / "text.csv") == [
        {"month": "2026-01-01", "amount": "1"}
    ]


def test_write_period_overwrites_only_target_partition_even_with_empty_input(
    spark, tmp_path
):
    folder = OutputFolder(spark, str(tmp_path))
    folder.write_table(
        "totals",
        make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2)),
        partition_by="month",
    )
    assert folder.write_period(
        "totals", make_monthly_df(spark), "month", FEBRUARY
    ).isEmpty()
    assert values(spark.table("totals"), "month", "amount") == [(JANUARY, 1)]


def test_catalog_tables_are_visible_to_other_sessions(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    spark.sql("CREATE DATABASE reporting")
    with session_settings(spark, {DATABASE_SETTING: "reporting"}):
        folder.write_table("plain", make_monthly_df(spark, (JANUARY, 5)))
        folder.write_table(
            "by_month", make_monthly_df(spark, (JANUARY, 1)), partition_by="month"
        )
        folder.write_period(
            "by_month", make_monthly_df(spark, (FEBRUARY, 2)), "month", FEBRUARY
        )
    other_session = spark.newSession()
    assert values(other_session.table("reporting.plain"), "amount") == [5]
    assert values(other_session.table("reporting.by_month"), "month", "amount") == [
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_staged_results_and_default_outputs_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in path for path in stage(spark.range(3)).inputFiles())
    assert OutputFolder.for_data(spark, "some/data", None).root.startswith(shared_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "k8s://https://head:443"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
