"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/tallyworks/scratch/{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    path = new_scratch_path(spark)
    files.make_folder(spark, path)
    files.delete_on_exit(spark, path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate so that multiple outputs share a single scan of the fact table."""
    spark = frame.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Write a large intermediate result as Parquet and read it back.

    Unlike a checkpoint, the staged data is compressed, supports column pruning and gives downstream
    joins accurate size statistics. It is deleted when the application exits.
    """
    path = new_scratch_path(frame.sparkSession)
    frame.write.mode("errorifexists").parquet(path)
    files.delete_on_exit(frame.sparkSession, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage_all(*frames: DataFrame) -> list[DataFrame]:
    """Run `stage` on independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(stage, frame) for frame in frames)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run Spark actions concurrently, since running small jobs sequentially underutilizes the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
