"""Plans for the dashboard view and resolution time reports."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans import sql
from wardhouse.plans.snapshot import REPORT_DAY, read_fact, restore_warehouse
from wardhouse.reports import resolution
from wardhouse.sources.warehouse import DASHBOARD_VIEW, publish_dashboard_view

# A storm day, the month containing it, and a week spanning a year boundary.
PERIODS = (
    ("2025-08-12", "2025-08-12"),
    ("2025-08-01", "2025-08-31"),
    ("2024-12-30", "2025-01-05"),
)


def dashboard_view_publish(
    spark: SparkSession, data_dir: str, view: str = DASHBOARD_VIEW
) -> DataFrame:
    """Publish the dashboard view over the snapshot's fact table and query it."""
    publish_dashboard_view(
        spark, view, f"{data_dir}/fact_requests.parquet", stored_by_day=False
    )
    return spark.table(view).drop("created_day")


DASHBOARD_VIEW_SQL = f"""
SELECT unique_key, complaint_type, agency, agency_name, borough, status, created_at, closed_at,
       hours AS resolution_hours, source_partition_date
FROM {sql.DASHBOARD}
"""


def dashboard_date_filter(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[str, str]] = PERIODS
) -> DataFrame:
    """Write the fact table, publish its view and query each (first day, last day) period with partition pruning."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    warehouse.publish_dashboard()
    return reduce(
        DataFrame.union,
        (
            resolution.period_resolution_stats(spark, warehouse.view, *period)
            for period in periods
        ),
    )


DASHBOARD_DATE_FILTER_SQL = f"""
SELECT first_day, last_day, agency, complaint_type,
       count(*) AS requests, count(closed_at) AS resolved, avg(hours) AS mean_hours
FROM (VALUES {", ".join(f"(DATE '{first}', DATE '{last}')" for first, last in PERIODS)}) periods(first_day, last_day)
JOIN {sql.DASHBOARD} ON created_at::DATE BETWEEN first_day AND last_day GROUP BY ALL
"""


def agency_resolution_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count, resolved count and mean resolution time for each agency."""
    return resolution.agency_resolution_stats(read_fact(spark, data_dir))


AGENCY_RESOLUTION_SPEED_SQL = f"""
SELECT agency, count(*) AS requests, count(hours) AS resolved, avg(hours) AS mean_hours,
       count(*) FILTER (hours < 0) AS negative_requests
FROM {sql.DASHBOARD} GROUP BY agency
"""


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute request volume and mean resolution time for every combination of dashboard filters."""
    return resolution.build_filter_cube(read_fact(spark, data_dir))


DASHBOARD_FILTER_TOTALS_SQL = f"""
SELECT grouping(borough, agency, complaint_type, status) AS totalled, borough, agency, complaint_type, status,
       count(*) AS requests, count(hours) AS resolved, avg(hours) AS mean_hours
FROM {sql.DASHBOARD} GROUP BY CUBE (borough, agency, complaint_type, status) HAVING requests > 0
"""


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail resolution times for each agency and complaint type."""
    return resolution.exact_percentiles(read_fact(spark, data_dir))


RESOLUTION_PERCENTILES_SQL = f"""
SELECT agency, complaint_type, resolved, sorted[(resolved * 50 + 99) // 100] AS p50_hours,
       sorted[(resolved * 90 + 99) // 100] AS p90_hours, sorted[(resolved * 99 + 99) // 100] AS p99_hours,
       sorted[-1] AS max_hours
FROM (
    SELECT agency, complaint_type, count(*) AS resolved, list(hours ORDER BY hours) AS sorted
    FROM {sql.DASHBOARD} WHERE hours IS NOT NULL GROUP BY ALL
)
"""


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times per agency and borough, and per agency overall."""
    return resolution.approximate_percentiles(read_fact(spark, data_dir))


def agency_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by median resolution time in each month."""
    return resolution.monthly_scorecard(read_fact(spark, data_dir))


AGENCY_MONTHLY_SCORECARD_SQL = f"""
WITH months AS (
    SELECT agency, date_trunc('month', created_at)::DATE AS month_start, count(*) AS requests,
           count(hours) / count(*) AS resolved_share, median(hours::DOUBLE) AS median_hours
    FROM {sql.DASHBOARD} GROUP BY ALL
)
SELECT this.*,
       CASE WHEN this.median_hours IS NOT NULL THEN (
           SELECT 1 + count(*) FROM months WHERE month_start = this.month_start AND median_hours < this.median_hours
       ) END AS speed_rank,
       this.median_hours - previous.median_hours AS median_change
FROM months this LEFT JOIN months previous
ON this.agency IS NOT DISTINCT FROM previous.agency AND this.month_start = previous.month_start + INTERVAL 1 MONTH
"""


def due_date_compliance(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Report each agency's monthly on-time rate and the mean delay of its late closures."""
    return resolution.deadline_compliance(read_fact(spark, data_dir), report_day)


DUE_DATE_COMPLIANCE_SQL = """
SELECT agency, date_trunc('month', due_at)::DATE AS due_month, count(*) AS due_requests,
       count(*) FILTER (closed_at <= due_at) AS on_time, count(*) FILTER (closed_at > due_at) AS closed_late,
       count(*) - count(closed_at) AS unclosed, on_time / due_requests AS on_time_share,
       avg((epoch_us(closed_at) - epoch_us(due_at)) / 3600e6) FILTER (closed_at > due_at) AS mean_hours_late
FROM fact_requests WHERE due_at < TIMESTAMP '2025-12-01' GROUP BY agency, due_month
"""


def resolution_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each agency's requests still open after a given number of days (Kaplan-Meier)."""
    return resolution.survival_curve(read_fact(spark, data_dir))


RESOLUTION_SURVIVAL_CURVE_SQL = """
WITH durations AS (
    SELECT agency, closed_at,
           coalesce(closed_at, timezone('UTC', etl_extracted_at))::DATE - created_at::DATE AS duration_days
    FROM fact_requests WHERE duration_days >= 0
),
steps AS (
    SELECT agency, duration_days,
           (SELECT count(*) FROM durations
            WHERE agency IS NOT DISTINCT FROM this.agency AND duration_days >= this.duration_days) AS at_risk,
           count(*) AS closed
    FROM durations this WHERE closed_at IS NOT NULL GROUP BY agency, duration_days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY duration_days) AS share_still_open FROM steps
"""
