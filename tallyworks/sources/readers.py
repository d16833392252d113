"""Batch and streaming readers for input tables.

Each table is stored in the data folder as `<name>.parquet` or `<name>.csv`, either a single file or a folder.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, isnull, lit, raise_error
from pyspark.sql.types import StructType

from tallyworks.sources import files
from tallyworks.sources.schemas import Table

# Limit micro-batch size so that a stream emits results and checkpoints progress while processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20

# Up to this many files, reading footers sequentially is faster than running a Spark job.
FULL_INSPECTION_MAX_FILES = 8

# Standard CSV with doubled quotes. The NUL sentinel distinguishes empty strings ("") from nulls.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "nullValue": "\0",
}


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the table's path in `data_dir`, preferring Parquet over CSV."""
    for extension in ("parquet", "csv"):
        path = f"{data_dir}/{table.name}.{extension}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{data_dir} holds neither {table.name}.parquet nor {table.name}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data folder with its declared schema."""
    return read_path(spark, resolve_table_path(spark, data_dir, table), table)


def read_path(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV (a path ending in .csv) or Parquet with a table's declared schema.

    Columns are matched by name, and undeclared ones are ignored. A missing required column raises an
    error; missing optional columns are null. In CSV, arrays and structs are parsed from JSON, and values
    that cannot be cast become null.
    """
    if not path.endswith(".csv"):
        df = spark.read.schema(table.ddl).parquet(path)
        for file in _files_to_inspect(df, table):
            _require_columns(table, files.read_parquet_columns(spark, file), file)
        return df
    raw_df = spark.read.options(multiLine=table.multiline, **_CSV_OPTIONS).csv(path)
    file_cols = {name.lower() for name in raw_df.columns}
    if file_cols:
        _require_columns(table, file_cols, path)
    return raw_df.select(
        *(
            _cast_from_string(
                col(name) if name in file_cols else lit(None).cast("string"), data_type
            ).alias(name)
            for name, data_type in table.columns.items()
        )
    )


def _files_to_inspect(df: DataFrame, table: Table) -> list[str]:
    """Return the files to check for required columns.

    For inputs with many files, return only those with a null in a required column. Parquet statistics
    let Spark skip the rest without scanning them.
    """
    if not table.required:
        return []
    if len(df._jdf.inputFiles()) <= FULL_INSPECTION_MAX_FILES:
        return df.inputFiles()
    incomplete_df = df.filter(reduce(operator.or_, map(isnull, table.required)))
    return [
        row.file_path
        for row in incomplete_df.select("_metadata.file_path").distinct().collect()
    ]


def _require_columns(table: Table, file_cols: Collection[str], path: str) -> None:
    if missing_cols := [name for name in table.required if name not in file_cols]:
        raise ValueError(
            f"{path} lacks columns that {table.name} requires: {', '.join(missing_cols)}"
        )


def _cast_from_string(column: Column, data_type: str) -> Column:
    if data_type.startswith(("array", "struct")):
        return from_json(column, data_type)
    return column.try_cast(data_type)


def read_existing(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read the Parquet paths that exist, or return an empty DataFrame if none do."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*existing_paths)
        .select(*schema.names)
    )


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. CSV files must have the declared columns in order.

    Parquet files are checked for the required columns when the stream starts.
    """
    path = resolve_table_path(spark, data_dir, table)
    folder, _, name = path.rpartition("/")
    # By default Spark skips files a week older than the newest. Raise the limit to include late-arriving files.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source requires a folder or a glob; a glob also supports single-file tables.
    glob_pattern = f"{folder}/{{{name}}}"
    if name.endswith(".csv"):
        return reader.options(multiLine=table.multiline, **_CSV_OPTIONS).csv(
            glob_pattern
        )
    read_path(spark, path, table)
    return reader.parquet(glob_pattern)


def assert_no_nulls(df: DataFrame) -> DataFrame:
    """Add lazy not-null checks that fail the job on the first null read, without an extra scan."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in df.columns
        }
    )


def union_feeds(feeds: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union feeds by column name, recording each row's source feed in the column named by `tag`."""
    if not feeds:
        raise ValueError("at least one feed is needed")
    tagged_feeds = (feed.withColumn(tag, lit(name)) for name, feed in feeds.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_feeds,
    )
