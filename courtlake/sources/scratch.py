"""Checkpoint and stage intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from courtlake.sources import files
from courtlake.sources.tables import PARQUET_CODEC


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="courtlake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, truncating their lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, enabling column pruning and accurate size estimates for joins."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` like ``stage_as_parquet``, but delete the files on exit."""
    with temporary_folder(spark, "temporary") as path:
        rows.write.parquet(path, compression=PARQUET_CODEC)
        yield spark.read.schema(rows.schema).parquet(path)
