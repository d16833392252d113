"""Tests that streaming jobs match the batch result regardless of arrival order, batch size and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyworks.catalog import get_equivalent_sql
from tallyworks.sources.schemas import (
    BANK_TRANSACTIONS,
    SUBSCRIPTIONS,
    UPI_TRANSACTIONS,
    Table,
)
from tallyworks.sources.workspace import run_concurrently
from tallyworks.streaming import jobs, monitors
from tallyworks.streaming.append_log import AppendLog
from tallyworks.streaming.retry_alerts import RetryAlertStore
from tallyworks.streaming.upsert_table import UpsertTable
from tests.helpers import make_arrow_table, assert_matches_sql, record_plans, values

MONITORS = [
    pytest.param(
        jobs.stream_daily_fraud_rate,
        UPI_TRANSACTIONS,
        UpsertTable,
        "upsert",
        id="daily fraud rate",
    ),
    pytest.param(
        jobs.stream_current_plan,
        SUBSCRIPTIONS,
        UpsertTable,
        "upsert",
        id="current plan",
    ),
    pytest.param(
        jobs.stream_structuring_alerts,
        BANK_TRANSACTIONS,
        UpsertTable,
        "upsert",
        id="structuring",
    ),
    pytest.param(
        jobs.stream_retry_alerts,
        UPI_TRANSACTIONS,
        RetryAlertStore,
        "add_batch",
        id="retries",
    ),
]


def append_input_file(data_dir: Path, table: Table, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so writing then renaming keeps a running stream from reading a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(("job", "table", "sink", "write"), MONITORS)
def test_matches_batch_result_after_late_data_and_crash(
    spark, awkward_rows, tmp_path, monkeypatch, job, table, sink, write
):
    rows = random.Random(3).sample(
        awkward_rows[table.name], len(awkward_rows[table.name])
    )
    data_dir = tmp_path / "data"

    def run_job():
        return job(spark, str(data_dir), str(tmp_path / "out"), files_per_batch=1)

    append_input_file(data_dir, table, rows[0::3])
    assert_matches_sql(run_job(), get_equivalent_sql(job), str(data_dir))

    write_batch = getattr(sink, write)

    def crash_before_commit(self, batch_df, batch_id):
        write_batch(self, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    append_input_file(data_dir, table, rows[1::3])
    append_input_file(data_dir, table, rows[2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(sink, write, crash_before_commit)
        run_job()

    resumed_df = run_job()
    assert not resumed_df.isEmpty()
    assert_matches_sql(resumed_df, get_equivalent_sql(job), str(data_dir))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_structuring_alerts, BANK_TRANSACTIONS),
        (jobs.stream_retry_alerts, UPI_TRANSACTIONS),
    ],
    ids=["structuring", "retries"],
)
def test_splitting_hot_keys_in_history_preserves_results(
    spark, awkward_rows, tmp_path, job, table
):
    for offset in (0, 1):
        append_input_file(tmp_path, table, awkward_rows[table.name][offset::2])
    assert_matches_sql(
        job(spark, str(tmp_path), files_per_batch=1),
        get_equivalent_sql(job),
        str(tmp_path),
    )


def test_late_arriving_failure_from_previous_month_raises_one_alert(spark, tmp_path):
    attempts = [
        ("success", "Success", datetime(2024, 2, 1, 0, 1)),
        ("first failure", "Failed", datetime(2024, 1, 31, 23, 58)),
        ("irrelevant", "Pending", datetime(2024, 1, 31, 23, 59)),
        ("second failure", "Failed", datetime(2024, 2, 1, 0, 0)),
    ]
    for txn_id, status, txn_time in attempts:
        row = {
            "transaction_id": txn_id,
            "transaction_status": status,
            "txn_time": txn_time,
        }
        append_input_file(
            tmp_path, UPI_TRANSACTIONS, [{**row, "sender_id": "s", "receiver_id": "r"}]
        )
        alerts_df = jobs.stream_retry_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert values(alerts_df, "transaction_id") == (
            [] if txn_id == "success" else ["success"]
        )


def make_attempt(txn_id: str | None, status: str, minute: int, **overrides) -> dict:
    row = {
        "transaction_id": txn_id,
        "transaction_status": status,
        "txn_time": datetime(2024, 2, 1, 0, minute),
    }
    return {**row, "sender_id": "s", "receiver_id": "r", **overrides}


def test_retry_detection_runs_once_per_batch(spark, tmp_path, monkeypatch):
    plans = record_plans(spark, monkeypatch)
    append_input_file(
        tmp_path, UPI_TRANSACTIONS, [make_attempt("success", "Success", 2)]
    )
    append_input_file(
        tmp_path, UPI_TRANSACTIONS, [make_attempt("failure", "Failed", 1)]
    )
    assert values(
        jobs.stream_retry_alerts(spark, str(tmp_path), files_per_batch=1),
        "transaction_id",
    ) == ["success"]
    assert [plan.count("posexplode") for plan in plans if "posexplode" in plan] == [
        1,
        1,
    ]


def test_retry_alerts_across_batches_with_null_keys_and_duplicate_ids(spark, tmp_path):
    def ingest_and_get_alert_ids(*rows: dict) -> list:
        append_input_file(tmp_path, UPI_TRANSACTIONS, list(rows))
        return values(
            jobs.stream_retry_alerts(spark, str(tmp_path), str(tmp_path / "out")),
            "transaction_id",
        )

    resent = make_attempt("resent", "Success", 6)
    unmatched_success = make_attempt("waiting", "Success", 20)
    null_sender_rows = [
        make_attempt("x", "Failed", 1, sender_id=None),
        make_attempt("y", "Success", 2, sender_id=None),
    ]
    first_batch = [
        make_attempt("failure", "Failed", 4),
        resent,
        unmatched_success,
        make_attempt(None, "Success", 5),
        *null_sender_rows,
    ]
    assert ingest_and_get_alert_ids(*first_batch) == [None, "resent"]

    # Alerts are deduplicated by ID against earlier batches only, so null IDs and duplicates within a batch are kept.
    second_batch = [
        resent,
        unmatched_success,
        make_attempt("new", "Success", 7),
        make_attempt("late failure", "Failed", 19),
        *null_sender_rows,
    ]
    expected = [None, None, "new", "resent", "waiting", "waiting"]
    assert (
        ingest_and_get_alert_ids(*second_batch, make_attempt("resent", "Success", 21))
        == expected
    )
    assert ingest_and_get_alert_ids() == expected


def test_polling_job_updates_table_while_running(spark, tmp_path):
    table = monitors.current_plan_table(spark, str(tmp_path / "out"))

    def change_plan(plan_code: int) -> None:
        append_input_file(
            tmp_path,
            SUBSCRIPTIONS,
            [
                {
                    "customer_id": 1,
                    "plan_code": plan_code,
                    "start_date": date(2020, 1, 1 + plan_code),
                }
            ],
        )

    def wait_for_plan(plan_code: int) -> None:
        deadline = time.monotonic() + 60
        while values(table.read(), "plan_code") != [plan_code]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    change_plan(0)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_current_plan,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            poll_seconds=1,
        )
        try:
            wait_for_plan(0)
            change_plan(3)
            wait_for_plan(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 1


def test_csv_files_can_be_streamed(spark, tmp_path):
    (tmp_path / "subscriptions.csv").write_text(
        "customer_id,plan_code,start_date\n1,4,2020-05-01\n1,0,2020-01-01\n"
    )
    assert values(
        jobs.stream_current_plan(spark, str(tmp_path)), "plan_code", "churned"
    ) == [(4, True)]


def test_upsert_table_compacts_and_ignores_uncommitted_batches(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, version int")

    def get_latest_versions(df):
        return df.groupBy("key").agg(F.max("version").alias("version"))

    table = UpsertTable(
        spark, str(tmp_path), make_df().schema, get_latest_versions, compact_after=2
    )
    assert table.read().isEmpty()
    for batch_id, key in [(0, "a"), (1, "b"), (2, "a"), (2, "a")]:
        table.upsert(make_df((key, batch_id)), batch_id)
    make_df(("a", 99)).write.parquet(str(tmp_path / "1-changes-1"))
    (tmp_path / "_pointer-1").write_text("[3, [")

    assert values(table.read(), "key", "version") == [("a", 2), ("b", 1)]
    assert all("1-whole" in path for path in table.read().inputFiles())


def test_compaction_limits_directory_count_over_many_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), fan_in=2)
    table = UpsertTable(
        spark,
        str(tmp_path / "table"),
        "id bigint",
        lambda df: df.distinct(),
        compact_after=3,
    )
    for batch_id in [*range(14), 13]:
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        run_concurrently(
            spark,
            partial(log.append, batch_df, batch_id),
            partial(table.upsert, batch_df, batch_id),
        )
        assert len(log.folders()) == (batch_id + 1).bit_count()
    assert (
        values(spark.read.parquet(*log.folders()), "id")
        == values(table.read(), "id")
        == list(range(14))
    )
    assert [
        len(list((tmp_path / name).glob("*/_SUCCESS"))) for name in ("log", "table")
    ] == [7, 6]
    with pytest.raises(RuntimeError, match="ends at batch 13"):
        log.append(batch_df, 0)


@pytest.mark.parametrize(("job", "table", "sink", "write"), MONITORS[2:])
def test_alert_monitors_read_each_batch_once(
    spark, awkward_rows, tmp_path, monkeypatch, job, table, sink, write
):
    plans = record_plans(spark, monkeypatch)
    append_input_file(tmp_path, table, awkward_rows[table.name])
    job(spark, str(tmp_path))
    assert len(plans) >= 2 and all("InMemoryTableScan" in plan for plan in plans)
