"""Read tables from a corpus directory and define the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.session import get_task_slots
from wardhouse.sources.files import StoragePath

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

# A file in this size range benefits from parallelism, but may be a single row group, which only one task can read.
_REPARTITION_FILE_SIZE_RANGE = range(2 * 1024 * 1024, 128 * 1024 * 1024)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across the cluster if it is a single small file."""
    path = StoragePath(spark, f"{data_dir}/{table_name}.parquet")
    df = spark.read.schema(TABLES[table_name]).parquet(str(path))
    status = path.file_system.getFileStatus(path.hadoop_path)
    return (
        df.repartition(get_task_slots(spark))
        if status.isFile() and status.getLen() in _REPARTITION_FILE_SIZE_RANGE
        else df
    )


def is_held_out() -> Column:
    """Flag the third of the documents held out from all model training. Rows with a null `doc_id` are also held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True)
    )
