"""Writers for job outputs. Each output is a named subfolder that is overwritten by a successful rerun."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import StructType

from tallyworks.sources import files
from tallyworks.sources.workspace import get_shared_folder, run_concurrently

log = logging.getLogger(__name__)

DATABASE_SETTING = "spark.tallyworks.database"
# Overwritten outputs are archived in this subfolder. Cleanup is left to the storage retention policy.
PREVIOUS_VERSIONS_FOLDER = "_replaced"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class OutputFolder:
    """The root folder for a job's outputs.

    Written tables are registered as temp views in the current session. If `spark.tallyworks.database`
    is set, they are also registered in the catalog under that database for use by other sessions.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_data(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "OutputFolder":
        """Return an OutputFolder at `output_dir`, defaulting to a shared storage path derived from `data_dir`."""
        default_subpath = f"tallyworks/outputs/{files.short_digest(str(data_dir))}"
        return cls(
            spark, str(output_dir or f"{get_shared_folder(spark)}/{default_subpath}")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read an output table and register it as a temp view under its name."""
        df = (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )
        df.createOrReplaceTempView(name)
        return df

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        small_partitions: bool = False,
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back.

        A partitioned table gets one file per small partition, and skewed partitions are split across tasks.
        Set `small_partitions` for summary tables, where a single task would otherwise write every file.
        """
        if not partition_by:
            writer = df.write
        elif small_partitions:
            num_tasks = self.spark.sparkContext.defaultParallelism
            writer = df.repartition(num_tasks, F.hash(partition_by)).write.partitionBy(
                partition_by
            )
        else:
            writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        self._replace(name, writer.parquet)
        self._enter_in_catalog(name, df.schema, partition_by)
        return self.read_table(name, df.schema)

    def write_period(
        self, name: str, df: DataFrame, partition_by: str, period: date
    ) -> DataFrame:
        """Overwrite only the partition for `period` and read it back."""
        in_period = col(partition_by) == period
        writer = df.filter(in_period).drop(partition_by).write
        self._replace(f"{name}/{partition_by}={period.isoformat()}", writer.parquet)
        self._enter_in_catalog(name, df.schema, partition_by)
        return self.read_table(name, df.schema).filter(in_period)

    def _replace(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write to a staging path, then swap it into place only if the write succeeds."""
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        target_path = self.path(name)
        staging_path = self.path(f"_draft-{version}")
        try:
            write_fn(staging_path)
        except Exception:
            files.delete_on_exit(self.spark, staging_path)
            raise
        if files.exists(self.spark, target_path):
            files.rename(
                self.spark,
                target_path,
                self.path(f"{PREVIOUS_VERSIONS_FOLDER}/{version}/{name}"),
            )
        files.rename(self.spark, staging_path, target_path)
        log.info("wrote %s", target_path)

    def _enter_in_catalog(
        self, name: str, schema: StructType, partition_by: str | None
    ) -> None:
        database = self.spark.conf.get(DATABASE_SETTING, None)
        if not database:
            return
        table = f"{database}.{name}"
        location = self.path(name).replace("'", "\\'")
        ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partitioning = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet {partitioning} LOCATION '{location}'"
        )
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite the `<name>.csv` folder. Files include a header and preserve the DataFrame's row order."""
        nested_cols = [
            column
            for column, data_type in df.dtypes
            if data_type.startswith(("array", "struct"))
        ]
        serialized_df = df.withColumns(
            {column: to_json(column) for column in nested_cols}
        )
        self._replace(f"{name}.csv", serialized_df.write.options(**_CSV_OPTIONS).csv)

    def publish(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        csv: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent outputs concurrently and return the written tables by name."""
        tables, csv = tables or {}, csv or {}
        results = run_concurrently(
            self.spark,
            *(partial(self.write_table, name, df) for name, df in tables.items()),
            *(partial(self.write_csv, name, df) for name, df in csv.items()),
        )
        return dict(zip(tables, results))
