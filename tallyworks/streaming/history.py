"""Parquet-backed stream history for monitors that need unbounded lookback.

Keeping this history on executors would cause unbounded state growth. Instead, each batch reads only nearby dates.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, to_date

from tallyworks.functions.dates import month_start
from tallyworks.sources.readers import read_existing
from tallyworks.streaming.append_log import AppendLog


def _partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.sortWithinPartitions("month", "day").write.partitionBy("month")


@dataclass(frozen=True)
class HistoryTable:
    """A table partitioned by the month of its `time` column and sorted by day to enable row group skipping."""

    path: str
    time: str

    def _log(self, batch: DataFrame) -> AppendLog:
        return AppendLog(batch.sparkSession, self.path, _partitioned_writer)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch. Call this last so that an interrupted batch does not read its own rows on replay."""
        day = to_date(self.time)
        self._log(batch).append(
            batch.withColumns({"day": day, "month": month_start(day)}), batch_id
        )

    def near(self, batch: DataFrame, days: int) -> DataFrame:
        """Return historical rows dated within `days` days of any row in the batch."""
        batch_with_day = batch.withColumn("day", to_date(self.time))
        folders = self._log(batch).folders()
        # Safe to collect: at most one row per calendar day reaches the driver.
        batch_days = (
            [row.day for row in batch_with_day.select("day").distinct().collect()]
            if folders
            else []
        )
        lookup_days = sorted(
            {
                day + timedelta(days=offset)
                for day in batch_days
                for offset in range(-days, days + 1)
            }
        )
        partition_paths = sorted(
            {
                f"{folder}/month={day.replace(day=1)}"
                for folder in folders
                for day in lookup_days
            }
        )
        history_df = read_existing(
            batch.sparkSession, partition_paths, batch_with_day.schema
        )
        return history_df.filter(col("day").isin(lookup_days)).select(*batch.columns)
