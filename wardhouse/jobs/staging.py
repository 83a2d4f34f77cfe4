"""Load data from the lake into daily staging."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import chain, count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from wardhouse.functions.json_text import has_duplicate_field_name
from wardhouse.operators.records import parse_records
from wardhouse.session import session_defaults
from wardhouse.sources.lake import parse_lines
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INFERRED_STAGING = "inferred_staging"


@dataclass(frozen=True)
class StagingReport:
    """Counts of staged rows and of lake lines that could not be parsed."""

    staged_rows: int
    unreadable_lines: int


def stage_from_lake(
    warehouse: Warehouse, days: Iterable[date] | None = None
) -> StagingReport:
    """Overwrite daily staging with the parseable lake lines for the given days (all days by default).

    All columns are strings, which preserves leading zeros in postal codes and retains fields missing from an entire day.
    """
    is_readable = F.col("readable")
    observation = Observation()
    parsed_df = parse_lines(warehouse.lake.lines(days)).observe(
        observation,
        F.count_if(is_readable).alias("staged_rows"),
        F.count_if(~is_readable).alias("unreadable_lines"),
    )
    warehouse.daily_staging.overwrite(parsed_df.filter(is_readable))
    report = StagingReport(**observation.get)
    log.info(
        "staged %d rows and skipped %d unreadable lines",
        report.staged_rows,
        report.unreadable_lines,
    )
    return report


def stage_with_inferred_schema(
    warehouse: Warehouse, days: Iterable[date] | None = None
) -> DataFrame:
    """Overwrite the inferred staging table with the parseable lake lines for `days` (all by default) and return it.

    The schema is `folder_day` plus every field in the records, including nested fields. Fields with conflicting types
    become strings, and names that differ from another only by case get a numeric suffix.
    """
    spark = warehouse.spark
    path = warehouse.path(INFERRED_STAGING)
    line = F.col("line")
    # Schema inference would create two columns for a duplicate JSON key. A variant round trip keeps only the last value.
    deduplicated_json = F.when(
        has_duplicate_field_name(line), F.to_json(F.parse_json(line))
    ).otherwise(line)
    envelope = F.format_string(
        '{"day": "%s", "record": %s}',
        F.col("folder_day").cast("string"),
        deduplicated_json,
    )
    valid_df = parse_records(warehouse.lake.lines(days), line, []).filter("readable")

    inference_conf = {
        "spark.sql.caseSensitive": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    with Scratch(spark) as scratch, session_defaults(spark, inference_conf):
        # Schema inference scans its input twice and would add a corrupt record column, so run it on a clean copy.
        clean_path = str(scratch.folder / "lines")
        valid_df.select(envelope).write.text(clean_path, lineSep="\n")
        inferred_df = spark.read.json(clean_path, lineSep="\n")
        day = F.col("day") if inferred_df.columns else F.lit(None)
        fields = ["record.*"] if "record" in inferred_df.columns else []
        struct_df = inferred_df.select(
            F.struct(day.cast("date").alias("folder_day"), *fields).alias("row")
        )
        schema = _deduplicate_field_names(struct_df.schema["row"].dataType)
        struct_df.select(F.col("row").cast(schema).alias("row")).select(
            "row.*"
        ).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _deduplicate_field_names(data_type: DataType) -> DataType:
    """Recursively add numeric suffixes to field names that collide case-insensitively. Lowercase names take priority."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    names, used_names = {}, set()
    for position, name in sorted(
        enumerate(data_type.names), key=lambda entry: entry[1] != entry[1].lower()
    ):
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        names[position] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(names[position].lower())
    return StructType(
        [
            StructField(names[i], _deduplicate_field_names(field.dataType))
            for i, field in enumerate(data_type)
        ]
    )
