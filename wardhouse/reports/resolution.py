"""Resolution time reports by agency. A request is resolved if `closed_at` is set, regardless of its status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    midnight,
    month_of,
    utc_date,
    ntz_to_micros,
)
from wardhouse.operators.dashboard import (
    HOURS_COLUMN,
    dashboard,
    mean_hours,
    rollup_measures,
    volume_measures,
)
from wardhouse.operators.series import histogram, median_of, percentile_of
from wardhouse.schemas import CLUSTER_COLUMNS, EXTRACTED_AT_COLUMN
from wardhouse.sources.files import batched_listing

PERCENTILES = (50, 90, 99)


def agency_resolution_stats(fact_df: DataFrame) -> DataFrame:
    """Return total, resolved and negative-duration request counts and mean resolution hours per agency."""
    negative_count = F.count_if(F.col(HOURS_COLUMN) < 0).alias("negative_requests")
    stats_df = (
        dashboard(fact_df).groupBy("agency").agg(*volume_measures(), negative_count)
    )
    return stats_df.select(
        "agency", "requests", "resolved", mean_hours(), "negative_requests"
    )


def agency_complaint_resolution_stats(view_df: DataFrame) -> DataFrame:
    """Aggregate the dashboard view into request volume and resolution hours per agency and complaint type."""
    stats_df = view_df.groupBy("agency", "complaint_type").agg(*volume_measures())
    total_hours = F.when(F.col("resolved") > 0, F.col("total_hours"))
    return stats_df.withColumn("total_hours", total_hours).select("*", mean_hours())


def build_filter_cube(fact_df: DataFrame) -> DataFrame:
    """Compute request volume and mean resolution hours for every combination of dashboard filters.

    `totalled` is the grouping ID, with one bit per rolled-up column, and distinguishes subtotals from null groups.
    Rows are pre-aggregated to the finest grain, so the cube's 16x expansion applies to groups rather than requests.
    """
    preaggregated_df = (
        dashboard(fact_df).groupBy(*CLUSTER_COLUMNS).agg(*volume_measures())
    )
    cube_df = preaggregated_df.cube(*CLUSTER_COLUMNS).agg(
        F.grouping_id().cast("long").alias("totalled"), *rollup_measures()
    )
    return cube_df.select(
        "totalled", *CLUSTER_COLUMNS, "requests", "resolved", mean_hours()
    )


def exact_percentiles(fact_df: DataFrame) -> DataFrame:
    """Compute exact percentiles and the maximum of resolution hours per agency and complaint type."""
    group_columns = ["agency", "complaint_type"]
    histogram_df = histogram(
        dashboard(fact_df).filter("closed_at IS NOT NULL"), group_columns, HOURS_COLUMN
    )
    return histogram_df.groupBy(*group_columns).agg(
        F.sum("weight").alias("resolved"),
        *(
            percentile_of(HOURS_COLUMN, percent).alias(f"p{percent}_hours")
            for percent in PERCENTILES
        ),
        F.max(HOURS_COLUMN).alias("max_hours"),
    )


def approximate_percentiles(fact_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate resolution percentiles per agency and borough, and per agency, in one pass with mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most `1 / accuracy`.
    """
    resolved_df = dashboard(fact_df).filter("closed_at IS NOT NULL")
    percentiles_df = resolved_df.groupingSets(
        [["agency", "borough"], ["agency"]], "agency", "borough"
    ).agg(
        (F.grouping("borough") == 1).alias("all_boroughs"),
        F.count("*").alias("resolved"),
        F.percentile_approx(
            HOURS_COLUMN, [percent / 100 for percent in PERCENTILES], accuracy
        ).alias("hours"),
    )
    estimates = (
        F.col("hours")[index].alias(f"p{percent}_hours")
        for index, percent in enumerate(PERCENTILES)
    )
    return percentiles_df.select(
        "agency", "all_boroughs", "borough", "resolved", *estimates
    )


def monthly_scorecard(fact_df: DataFrame) -> DataFrame:
    """Rank agencies by median resolution hours in each creation month, with the month-over-month change."""
    group_columns = ["agency", "month_start"]
    histogram_df = histogram(
        dashboard(fact_df).withColumn("month_start", month_of("created_at")),
        group_columns,
        HOURS_COLUMN,
    )
    monthly_df = histogram_df.groupBy(*group_columns).agg(
        F.sum("weight").alias("requests"),
        (F.max("total") / F.sum("weight")).alias("resolved_share"),
        median_of(HOURS_COLUMN).alias("median_hours"),
    )
    median = F.col("median_hours")
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(median.asc_nulls_last())
    )
    agency_window = Window.partitionBy("agency").orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(agency_window), 1
    ) == F.col("month_start")
    return monthly_df.withColumns(
        {
            "speed_rank": F.when(median.isNotNull(), rank.cast("long")),
            "median_change": F.when(
                is_consecutive_month, median - F.lag(median).over(agency_window)
            ),
        }
    )


def deadline_compliance(fact_df: DataFrame, report_day: date) -> DataFrame:
    """Compute monthly deadline compliance per agency for requests due before `report_day`."""
    closed_at = F.col("closed_at")
    due_at = F.col("due_at")
    hours_late = (
        ntz_to_micros("closed_at") - ntz_to_micros("due_at")
    ) / MICROS_PER_HOUR
    return (
        fact_df.filter(due_at < midnight(report_day))
        .groupBy("agency", month_of("due_at").alias("due_month"))
        .agg(
            F.count("*").alias("due_requests"),
            F.count_if(closed_at <= due_at).alias("on_time"),
            F.count_if(closed_at > due_at).alias("closed_late"),
            F.count_if(closed_at.isNull()).alias("unclosed"),
            (F.count_if(closed_at <= due_at) / F.count("*")).alias("on_time_share"),
            F.avg(F.when(closed_at > due_at, hours_late)).alias("mean_hours_late"),
        )
    )


def survival_curve(fact_df: DataFrame) -> DataFrame:
    """Estimate the share of each agency's requests still open by days since creation (Kaplan and Meier, 1958).

    Open requests are right-censored at their extraction date, so slow requests are not excluded as they would be
    from a mean over resolved requests.
    """
    duration = F.datediff(
        F.coalesce(day_of("closed_at"), utc_date(EXTRACTED_AT_COLUMN)),
        day_of("created_at"),
    ).cast("long")
    durations_df = (
        fact_df.filter(duration >= 0)
        .groupBy("agency", duration.alias("duration_days"))
        .agg(F.count("*").alias("ended"), F.count("closed_at").alias("closed"))
    )
    agency_window = Window.partitionBy("agency")
    at_risk = F.sum("ended").over(agency_window.orderBy(F.desc("duration_days")))
    events_df = durations_df.select(
        "agency", "duration_days", at_risk.alias("at_risk"), "closed"
    ).filter("closed > 0")
    conditional_survival = 1 - F.col("closed") / F.col("at_risk")
    return events_df.withColumn(
        "share_still_open",
        F.product(conditional_survival).over(agency_window.orderBy("duration_days")),
    )


def period_resolution_stats(
    spark: SparkSession, view_name: str, first_day: date | str, last_day: date | str
) -> DataFrame:
    """Query the dashboard view for volume and mean hours over a creation date range, scanning only matching files."""
    days = DayRange.of(first_day, last_day)
    query = """
        SELECT :first AS first_day, :last AS last_day, agency, complaint_type,
               count(*) AS requests, count(closed_at) AS resolved, avg(resolution_hours) AS mean_hours
        FROM IDENTIFIER(:view) WHERE created_day >= :first AND created_day <= :last
        GROUP BY agency, complaint_type
    """
    with batched_listing(spark):
        return spark.sql(
            query, {"view": view_name, "first": days.first, "last": days.last}
        )
