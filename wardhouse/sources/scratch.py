"""Materializes intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.files import StoragePath


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wardhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named in `spark.checkpoint.dir`. Only a single-machine session may leave that unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    spark_context = df.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


class Scratch:
    """A uniquely named temporary directory that this object creates and can therefore safely delete.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: StoragePath | None = None) -> None:
        self.spark = spark
        self._folder = (
            parent or StoragePath(spark, get_checkpoint_dir(spark))
        ) / f"wardhouse-{uuid4().hex}"
        self._folder.make_folder()

    @property
    def folder(self) -> StoragePath:
        """Return the path of the scratch directory."""
        return self._folder

    def store(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back, so downstream steps benefit from column pruning."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the scratch directory and its contents."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
