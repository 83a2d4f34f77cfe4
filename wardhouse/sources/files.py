"""Path utilities for Hadoop-compatible file systems, and helpers for sizing, listing and scanning table files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.session import session_defaults, get_task_slots

_MIN_ROWS_PER_FILE = 5_000
_MIN_FILE_COUNT = 24
_LARGE_FILE_BYTES = 512 * 1024


class StoragePath:
    """A file or directory path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.text = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.text)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self.text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names matching a glob pattern. Return an empty list if the directory does not exist."""
        return [
            entry.getPath().getName()
            for entry in self.file_system.globStatus((self / pattern).hadoop_path) or []
        ]

    def partitions(
        self, column: str, values: Iterable[object] | None = None
    ) -> list[str]:
        """Return the existing partition directories for `column`, optionally restricted to `values`."""
        pattern = "*" if values is None else "{" + ",".join(map(str, values)) + "}"
        return [f"{self}/{name}" for name in self.names(f"{column}={pattern}")]

    def write_options(self) -> dict[str, str]:
        """Return options for writing many Parquet files here. On a local file system they disable checksum files."""
        no_checksum_options = {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
        return no_checksum_options if self.uri().startswith("file:") else {}

    def read_text(self) -> str:
        """Return the content of a small file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file, which must not exist yet."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "StoragePath") -> None:
        """Rename the file to `target`."""
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self} to {target}")


def compute_rows_per_file(
    total_rows: int, num_partitions: int, max_rows_per_file: int
) -> int:
    """Compute a per-file row count that splits a large partition into files no larger than an average partition.

    Writes with few partitions are also split so that they can be read back in parallel.
    """
    return min(
        max_rows_per_file,
        max(_MIN_ROWS_PER_FILE, total_rows // max(num_partitions, _MIN_FILE_COUNT)),
    )


def split_scan_by_file_size(df: DataFrame) -> DataFrame:
    """Scan a table's large and small files separately to avoid task skew.

    Spark bin-packs files into tasks in size order. With many small daily partitions, all the files of a large
    partition would otherwise go to the first task.
    """
    is_large = F.col("_metadata.file_size") >= _LARGE_FILE_BYTES
    return df.filter(is_large).select("*").union(df.filter(~is_large).select("*"))


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Run partition discovery with one task per core. Spark's default of one per directory is mostly overhead."""
    with session_defaults(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_slots(
                spark
            )
        },
    ):
        yield


@contextmanager
def parallel_small_writes(spark: SparkSession) -> Iterator[None]:
    """Keep small writes on all cores. AQE would coalesce them into one task, but file count dominates their cost."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        yield
