"""The dashboard's view of the fact table, its measures and its daily summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.times import day_of, hour_boundaries_sql

HOURS_COLUMN = "resolution_hours"

# The columns and filter are defined once as SQL to keep the stored view and its DataFrame equivalent in sync.
VIEW_COLUMNS = (
    "unique_key",
    "complaint_type",
    "agency",
    "agency_name",
    "borough",
    "status",
    "created_at",
    "closed_at",
    f"{hour_boundaries_sql('created_at', 'closed_at')} AS {HOURS_COLUMN}",
    "source_partition_date",
)
VIEW_CONDITION = "created_at IS NOT NULL"

SUMMARY_SCHEMA = "created_day date, agency string, complaint_type string, requests bigint, resolved bigint, total_hours bigint"


def dashboard(fact: DataFrame) -> DataFrame:
    """Return requests with a non-null `created_at`, including their resolution hours. Negative hours are kept."""
    return fact.filter(VIEW_CONDITION).selectExpr(*VIEW_COLUMNS)


def volume_measures() -> list[Column]:
    """Return aggregations of dashboard rows for the additive measures `requests`, `resolved` and `total_hours`."""
    total_hours = F.coalesce(F.sum(HOURS_COLUMN), F.lit(0))
    return [
        F.count("*").alias("requests"),
        F.count(HOURS_COLUMN).alias("resolved"),
        total_hours.alias("total_hours"),
    ]


def rollup_measures() -> list[Column]:
    """Return aggregations that roll up the results of `volume_measures` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("requests", "resolved", "total_hours")]


def mean_hours() -> Column:
    """Return the mean resolution hours derived from the measures, or null if no requests are resolved."""
    return F.try_divide("total_hours", "resolved").alias("mean_hours")


def daily_summary(fact: DataFrame) -> DataFrame:
    """Return the measures by creation day, agency and complaint type."""
    grouped = dashboard(fact).groupBy(
        day_of("created_at").alias("created_day"), "agency", "complaint_type"
    )
    return grouped.agg(*volume_measures())
