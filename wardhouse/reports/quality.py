"""Data quality reports on the lake, staged feeds and fact table that flag missing, unparseable or misplaced data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from wardhouse.days import DayRange
from wardhouse.functions.json_text import (
    JSON_TYPES,
    infer_field_types,
    normalize_json_literals,
)
from wardhouse.functions.parsing import parse_as
from wardhouse.functions.times import day_of, resolution_hours, utc_date, ntz_to_micros
from wardhouse.operators.calendar import CALENDAR_DAYS
from wardhouse.operators.gates import check_staging
from wardhouse.operators.records import parse_records
from wardhouse.operators.series import most_frequent
from wardhouse.schemas import (
    CLUSTER_COLUMNS,
    KEY_COLUMN,
    PARSED_COLUMNS,
    EXTRACTED_AT_COLUMN,
    STREAMING_SOURCE,
)
from wardhouse.session import create_local_df
from wardhouse.sources.lake import parse_lines
from wardhouse.sources.scratch import checkpoint

CATEGORY_COLUMNS = (
    *CLUSTER_COLUMNS,
    "descriptor",
    "location_type",
    "city",
    "community_board",
)

_LOAD_DAY = "source_partition_date"


def check_lake_days(lines_df: DataFrame) -> DataFrame:
    """Run the staging checks on every day in the lake's date range, expecting one row per line."""
    line_counts_df = lines_df.groupBy("folder_day").count()
    date_range_df = line_counts_df.agg(
        F.sequence(F.min("folder_day"), F.max("folder_day")).alias("days")
    )
    expected_df = (
        date_range_df.select(F.explode("days").alias("folder_day"))
        .join(line_counts_df, "folder_day", "left")
        .select("folder_day", F.zeroifnull("count").alias("expected_rows"))
    )
    return check_staging(
        parse_lines(lines_df, [KEY_COLUMN]).filter("readable"),
        expected_df,
        "folder_day",
    )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Report the record count and JSON types of every observed field for each lake day, and flag type changes."""
    parsed_df = parse_records(lines_df, F.col("line"), []).filter("readable")
    # Nearly all records share a few structures, so aggregate by structure before inferring field types.
    structures_df = parsed_df.groupBy(
        "folder_day", normalize_json_literals(F.col("line")).alias("outline")
    ).count()
    schemas_df = checkpoint(
        structures_df.select(
            "folder_day", "count", infer_field_types(F.col("outline")).alias("fields")
        )
    )

    field_names = F.col("fields.name")
    deduplicated_fields = F.filter(
        "fields",
        lambda field, index: F.array_position(F.reverse(field_names), field["name"])
        == F.size(field_names) - index,
    )
    observed_types = F.concat_ws(
        ",",
        *(
            F.when(F.bool_or(F.col("kind") == json_type), json_type)
            for json_type in JSON_TYPES
        )
    )
    field_stats_df = (
        schemas_df.select("folder_day", "count", F.inline(deduplicated_fields))
        .groupBy("folder_day", F.col("name").alias("field_name"))
        .agg(F.sum("count").alias("records_with_field"), observed_types.alias("kinds"))
    )

    daily_counts_df = schemas_df.groupBy("folder_day").agg(
        F.sum("count").alias("day_records")
    )
    all_days = daily_counts_df.agg(
        F.collect_list(F.struct(*daily_counts_df.columns))
    ).scalar()
    grid_df = (
        field_stats_df.select("field_name")
        .distinct()
        .withColumn("days", all_days)
        .select(F.inline("days"), "field_name")
    )
    filled_df = grid_df.join(
        field_stats_df, ["folder_day", "field_name"], "left"
    ).fillna({"records_with_field": 0, "kinds": ""})
    previous_types = F.lag("kinds").over(
        Window.partitionBy("field_name").orderBy("folder_day")
    )
    return filled_df.withColumn(
        "changed", F.coalesce(F.col("kinds") != previous_types, F.lit(False))
    )


def count_cast_failures(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, parseable and unparseable raw values per feed and typed column, with the top unparseable value."""
    cast_results = [
        F.struct(
            F.lit(column.raw).alias("column_name"),
            F.col(column.raw).isNull().alias("is_null"),
            F.when(
                parse_as(F.col(column.raw), column.kind).isNull(), F.col(column.raw)
            ).alias("unreadable"),
        )
        for column in PARSED_COLUMNS
    ]
    result_dfs = [
        raw_df.select(F.lit(feed).alias("feed"), F.inline(F.array(*cast_results)))
        for feed, raw_df in feeds.items()
    ]
    counts_df = (
        reduce(DataFrame.union, result_dfs)
        .groupBy("feed", "column_name", "is_null", "unreadable")
        .count()
    )
    zero_count_rows = [
        (feed, column.raw, True, None, 0) for feed in feeds for column in PARSED_COLUMNS
    ]

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        counts_df.union(
            create_local_df(counts_df.sparkSession, zero_count_rows, counts_df.schema)
        )
        .groupBy("feed", "column_name")
        .agg(
            sum_counts_if(F.col("is_null")).alias("null_values"),
            sum_counts_if(~F.col("is_null") & F.col("unreadable").isNull()).alias(
                "readable_values"
            ),
            sum_counts_if(F.col("unreadable").isNotNull()).alias("unreadable_values"),
            most_frequent("unreadable", "count").alias("top_unreadable"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts per column, plus empty count and max length for strings, in a single scan."""

    def cast_to_string(field: StructField) -> Column:
        # Equal values must map to equal strings and distinct values to distinct strings, in any time zone.
        value = F.col(field.name)
        if field.dataType == TimestampType():
            value = F.unix_micros(value)
        elif field.dataType == TimestampNTZType():
            value = ntz_to_micros(field.name)
        elif field.dataType == DoubleType():
            value = value + 0.0
        return value.cast("string").alias(field.name)

    unpivoted_df = df.select(*map(cast_to_string, df.schema)).unpivot(
        [], df.columns, "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    zero_counts_df = create_local_df(
        df.sparkSession, [(name, None, 0) for name in df.columns], counts_df.schema
    )
    is_string = F.col("column_name").isin(
        [field.name for field in df.schema if field.dataType == StringType()]
    )
    value, count = F.col("value"), F.col("count")
    return (
        counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_values"),
            F.count(value).alias("distinct_values"),
            F.when(is_string, F.sum(F.when(value == "", count).otherwise(0))).alias(
                "empty_values"
            ),
            F.when(is_string, F.max(F.length(value)).cast("long")).alias("max_length"),
        )
    )


def find_load_gaps(fact_df: DataFrame, days: DayRange) -> DataFrame:
    """Find the date ranges that have no rows from the daily load and need a backfill."""
    coverage_df = (
        fact_df.filter(days.holds(F.col(_LOAD_DAY)))
        .groupBy(F.col(_LOAD_DAY).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(~F.col("ingestion_source").eqNullSafe(STREAMING_SOURCE)).alias(
                "covered"
            ),
        )
    )
    missing_days_df = (
        days.frame(fact_df.sparkSession, "day")
        .join(coverage_df, "day", "left")
        .filter("covered IS NOT TRUE")
    )
    # Gaps and islands: day minus row number is constant for consecutive days. The window has at most one row per day.
    gap_key = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return (
        missing_days_df.withColumn("stretch", gap_key)
        .groupBy("stretch")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").alias("gap_days"),
            F.zeroifnull(F.sum("rows")).alias("streamed_rows"),
        )
        .drop("stretch")
    )


def audit_load_days(
    fact_df: DataFrame, calendar_days: DayRange = CALENDAR_DAYS
) -> DataFrame:
    """Count rows by feed and load day finding, to show which would be misattributed in reports by load day."""
    load_day = F.col(_LOAD_DAY)
    finding = (
        F.when(load_day.isNull(), "no_load_day")
        .when(F.col("created_at").isNull(), "no_created_at")
        .when(load_day != day_of("created_at"), "days_differ")
        .when(~calendar_days.holds(load_day), "outside_calendar")
        .otherwise("ok")
    )
    return fact_df.groupBy("ingestion_source", finding.alias("finding")).agg(
        F.count("*").alias("row_count"),
        F.min(load_day).alias("first_load_day"),
        F.max(load_day).alias("last_load_day"),
    )


def find_spelling_variants(fact_df: DataFrame) -> DataFrame:
    """List categorical values that differ from a more frequent value only in case, padding or Unicode form."""
    unpivoted_df = fact_df.unpivot(
        [], list(CATEGORY_COLUMNS), "column_name", "spelling"
    )
    spelling_counts_df = unpivoted_df.groupBy("column_name", "spelling").agg(
        F.count("*").alias("requests")
    )
    variant_window = Window.partitionBy(
        "column_name", F.collate(F.trim("spelling"), "UNICODE_CI")
    )
    canonical_spelling = F.first("spelling").over(
        variant_window.orderBy(F.desc("requests"), "spelling")
    )
    return spelling_counts_df.withColumn("usual_spelling", canonical_spelling).filter(
        "spelling != usual_spelling"
    )


def audit_closures(fact_df: DataFrame) -> DataFrame:
    """Count requests by agency and closure finding, with the resolution hours they contribute to the agency's mean.

    A closure is future-dated if it falls more than a day after the row was extracted or loaded, which no time zone
    offset can explain. The load time is also checked because the extraction timestamp may be null or future-dated.
    """
    closed_at = F.col("closed_at")
    has_closed_status = F.lower(F.trim("status")) == "closed"
    as_of_date = F.least(utc_date(EXTRACTED_AT_COLUMN), utc_date("etl_loaded_at"))
    finding = (
        F.when(closed_at < F.col("created_at"), "closed_before_created")
        .when(F.datediff(day_of("closed_at"), as_of_date) > 1, "closed_in_future")
        .when(has_closed_status & closed_at.isNull(), "closed_without_time")
        .when(~has_closed_status & closed_at.isNotNull(), "open_with_time")
        .otherwise("ok")
    )
    return fact_df.groupBy("agency", finding.alias("finding")).agg(
        F.count("*").alias("requests"), F.sum(resolution_hours()).alias("total_hours")
    )
