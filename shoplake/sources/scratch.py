"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from shoplake.sources import files

# A Spark local property, so that threads started for a step inherit it.
_STEP_SCRATCH_PROPERTY = "shoplake.scratch.step"


def _get_shared_root(spark: SparkSession, fallback: str | None) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if (
        root := sc.getLocalProperty(_STEP_SCRATCH_PROPERTY)
        or checkpoint_dir
        or fallback
    ):
        return root.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return Path(SparkFiles.getRootDirectory()).parent.as_uri()
    return spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(
    spark: SparkSession, purpose: str, fallback: str | None = None
) -> str:
    """A new empty folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Without that setting it lies under ``fallback``, or else in the cluster's warehouse. A local
    session uses Spark's own working folder instead.
    """
    path = f"{_get_shared_root(spark, fallback)}/shoplake-{purpose}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, path)
    return path


@contextmanager
def step_space(spark: SparkSession, fallback: str | None = None) -> Iterator[None]:
    """Store the block's scratch tables in a new folder that is deleted on exit."""
    folder = create_scratch_folder(spark, "work", fallback)
    try:
        with _use_scratch_root(spark, folder):
            yield
    finally:
        files.release_temporary_folder(spark, folder)


def create_app_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder that outlives any enclosing ``step_space``."""
    with _use_scratch_root(spark, None):
        return create_scratch_folder(spark, purpose)


@contextmanager
def _use_scratch_root(spark: SparkSession, folder: str | None) -> Iterator[None]:
    sc = spark.sparkContext
    previous_root = sc.getLocalProperty(_STEP_SCRATCH_PROPERTY)
    sc.setLocalProperty(_STEP_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_STEP_SCRATCH_PROPERTY, previous_root)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and return a scan of it.

    This truncates the lineage, gives all later readers the same rows, and gives the optimizer
    accurate size statistics. To clean up the table yourself, pass an empty scratch ``folder``.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
