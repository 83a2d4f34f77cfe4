"""Plans for the date dimension and for volume and backlog reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.days import DayRange
from wardhouse.operators.calendar import build_date_dimension, join_calendar
from wardhouse.plans import sql
from wardhouse.plans.snapshot import REPORT_DAY, read_fact, restore_warehouse
from wardhouse.reports import backlog, volume

BACKLOG_DAYS = DayRange(date(2024, 1, 1), date(2025, 11, 30))

_CALENDAR = f"""(
    SELECT row_number() OVER (ORDER BY d) AS dt_id, d AS dt_y_m_d, year(d) AS dt_year, month(d) AS dt_month,
           day(d) AS dt_day, count(*) OVER in_year AS dt_days_in_year, dayofyear(d) AS dt_day_of_year,
           max(d) OVER in_year - d AS dt_days_left_in_year, min(d) OVER in_year AS dt_year_start_dt,
           max(d) OVER in_year AS dt_year_end_dt, strftime(d, '%Y%m') AS dt_year_month,
           min(d) OVER in_month AS dt_month_start_dt, max(d) OVER in_month AS dt_month_end_dt,
           count(*) OVER in_month AS dt_days_in_month, monthname(d) AS dt_month_name,
           left(monthname(d), 3) AS dt_month_name_short, count(DISTINCT year(d)) OVER so_far AS dt_year_id,
           count(DISTINCT last_day(d)) OVER so_far AS dt_month_id, dayofweek(d) AS dt_iso_weekday,
           dayname(d) AS dt_iso_dow_full, left(dayname(d), 3) AS dt_iso_dow_short,
           (isodow(d) <= 5)::BIGINT AS dt_is_weekday, (isodow(d) > 5)::BIGINT AS dt_is_weekend,
           d + (1 - isodow(d))::INT AS dt_week_start_dt, d + (7 - isodow(d))::INT AS dt_week_end_dt,
           printf('%dW%02d', isoyear(d), week(d)) AS dt_iso_weeknumber,
           count(DISTINCT yearweek(d)) OVER so_far AS dt_iso_week_id,
           round(dayofyear(d) / count(*) OVER in_year, 2) AS dt_pct_of_year,
           pi() / 2 - 2 * pi() * dt_pct_of_year AS dt_viz_pct_year_radians,
           cos(dt_viz_pct_year_radians) AS dt_viz_pct_x_pos, sin(dt_viz_pct_year_radians) AS dt_viz_pct_y_pos
    FROM {sql.date_series("2020-01-01", "2030-12-31", "d")}
    WINDOW in_year AS (PARTITION BY year(d)), in_month AS (PARTITION BY last_day(d)), so_far AS (ORDER BY d)
)"""
_FACT_WITH_CALENDAR = (
    f"fact_requests LEFT JOIN {_CALENDAR} calendar ON source_partition_date = dt_y_m_d"
)


def rows_by_ingestion_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows last written by each feed."""
    return volume.count_rows_by_source(read_fact(spark, data_dir))


ROWS_BY_INGESTION_SOURCE_SQL = (
    "SELECT ingestion_source, count(*) AS total_rows FROM fact_requests GROUP BY ALL"
)


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent complaint types."""
    return volume.top_complaints(read_fact(spark, data_dir))


TOP_COMPLAINT_TYPES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, complaint_type NULLS LAST) AS complaint_rank, complaint_type,
       count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM {sql.DASHBOARD} GROUP BY complaint_type QUALIFY complaint_rank <= 10
"""


def top_complaints_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five complaint types per borough and month."""
    return volume.borough_top_complaints(read_fact(spark, data_dir))


TOP_COMPLAINTS_BY_BOROUGH_MONTH_SQL = f"""
SELECT borough, month_start,
       row_number() OVER (PARTITION BY borough, month_start ORDER BY requests DESC, complaint_type) AS complaint_rank,
       complaint_type, requests, requests / sum(requests) OVER (PARTITION BY borough, month_start) AS share,
       share * sum(requests) OVER (PARTITION BY month_start)
             / sum(requests) OVER (PARTITION BY month_start, complaint_type) AS city_ratio
FROM (
    SELECT borough, date_trunc('month', created_at)::DATE AS month_start, complaint_type, count(*) AS requests
    FROM {sql.DASHBOARD} GROUP BY ALL
)
QUALIFY complaint_rank <= 5
"""


def calendar_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with the request count for each source partition date."""
    return volume.daily_volume(read_fact(spark, data_dir), build_date_dimension(spark))


CALENDAR_DAILY_VOLUME_SQL = f"""
SELECT *, (SELECT count(*) FROM fact_requests WHERE source_partition_date = dt_y_m_d) AS requests FROM {_CALENDAR}
"""

_JOINED_COLUMNS = (
    "unique_key",
    "source_partition_date",
    "dt_id",
    "dt_year_month",
    "dt_month_name",
    "dt_iso_weekday",
    "dt_iso_dow_full",
    "dt_is_weekend",
    "dt_week_start_dt",
    "dt_iso_weeknumber",
)


def fact_calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, and join it to the fact table on the source partition date."""
    warehouse = restore_warehouse(spark, data_dir)
    warehouse.build_calendar()
    return join_calendar(read_fact(spark, data_dir), warehouse.calendar()).select(
        *_JOINED_COLUMNS
    )


FACT_CALENDAR_JOIN_SQL = (
    f"SELECT {', '.join(_JOINED_COLUMNS)} FROM {_FACT_WITH_CALENDAR}"
)


def weekday_weekend_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend complaint volume."""
    return volume.volume_by_day_type(
        read_fact(spark, data_dir), build_date_dimension(spark)
    )


WEEKDAY_WEEKEND_VOLUME_SQL = f"""
SELECT dt_is_weekend, count(*) AS requests, count(DISTINCT dt_y_m_d) AS active_days,
       requests / nullif(active_days, 0) AS requests_per_day
FROM {_FACT_WITH_CALENDAR} GROUP BY dt_is_weekend
"""


def monthly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume with month-over-month and year-over-year comparisons."""
    return volume.monthly_trend(read_fact(spark, data_dir), build_date_dimension(spark))


MONTHLY_VOLUME_TREND_SQL = f"""
WITH months AS (SELECT dt_year_month, dt_month_id, count(*) AS requests FROM {_FACT_WITH_CALENDAR} GROUP BY ALL)
SELECT this.dt_year_month, this.requests,
       if(this.dt_month_id IS NULL, NULL, coalesce(previous.requests, 0)) AS previous_month_requests,
       if(this.dt_month_id IS NULL, NULL, coalesce(year_ago.requests, 0)) AS year_ago_requests
FROM months this
LEFT JOIN months previous ON previous.dt_month_id = this.dt_month_id - 1
LEFT JOIN months year_ago ON year_ago.dt_month_id = this.dt_month_id - 12
"""


def weekly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume by ISO week, with a four-week moving average."""
    return volume.weekly_trend(read_fact(spark, data_dir), build_date_dimension(spark))


WEEKLY_VOLUME_TREND_SQL = f"""
SELECT dt_iso_weeknumber, dt_week_start_dt, count(*) AS requests,
       sum(count(dt_id)) OVER (ORDER BY dt_iso_week_id RANGE 3 PRECEDING)
           / if(dt_iso_week_id IS NULL, NULL, 4) AS four_week_mean
FROM {_FACT_WITH_CALENDAR} GROUP BY dt_iso_weeknumber, dt_week_start_dt, dt_iso_week_id
"""


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's request volume by hour of the week."""
    return volume.demand_by_hour_of_week(read_fact(spark, data_dir))


HOUR_OF_WEEK_DEMAND_SQL = f"""
SELECT grid.agency, slot // 24 AS weekday_number, slot % 24 AS hour_of_day, count(created_at) AS requests,
       count(created_at) / any_value(total) AS share
FROM (SELECT agency, count(*) AS total, unnest(range(168)) AS slot FROM {sql.DASHBOARD} GROUP BY agency) grid
LEFT JOIN fact_requests fact
ON grid.agency IS NOT DISTINCT FROM fact.agency AND slot = dayofweek(created_at) * 24 + hour(created_at)
GROUP BY grid.agency, slot
"""


def complaint_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a complaint type's volume spikes above its rolling baseline."""
    return volume.spike_days(read_fact(spark, data_dir))


COMPLAINT_SPIKE_DAYS_SQL = f"""
WITH days AS (
    SELECT complaint_type, created_at::DATE AS created_day, count(*) AS requests FROM {sql.DASHBOARD} GROUP BY ALL
),
baselines AS (
    SELECT this.*, coalesce(sum(past.requests), 0) AS total, coalesce(sum(past.requests * past.requests), 0) AS squares
    FROM days this LEFT JOIN days past
    ON this.complaint_type IS NOT DISTINCT FROM past.complaint_type
       AND this.created_day - past.created_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT complaint_type, created_day, requests, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_deviation
FROM baselines
WHERE requests >= 5 AND 28 * requests > total
  AND (28 * requests - total) * (28 * requests - total) > 9 * (28 * squares - total * total)
"""


def daily_open_backlog(
    spark: SparkSession, data_dir: str, days: DayRange = BACKLOG_DAYS
) -> DataFrame:
    """Return each agency's daily opened and closed request counts and end-of-day backlog."""
    return backlog.daily_backlog_by_agency(read_fact(spark, data_dir), days)


DAILY_OPEN_BACKLOG_SQL = f"""
SELECT agency, backlog_day, count(*) FILTER (opens = backlog_day) AS opened,
       count(*) FILTER (closes = backlog_day) AS closed,
       count(*) FILTER (opens <= backlog_day AND (closes IS NULL OR closes > backlog_day)) AS open_at_end
FROM (
    SELECT agency, created_at::DATE AS opens, if(closed_at < created_at, created_at, closed_at)::DATE AS closes,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-11-30', INTERVAL 1 DAY))::DATE AS backlog_day
    FROM {sql.DASHBOARD}
)
GROUP BY ALL
"""


def open_request_aging(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return age buckets and overdue counts for open requests, per agency and borough."""
    return backlog.backlog_aging(read_fact(spark, data_dir), report_day)


OPEN_REQUEST_AGING_SQL = """
SELECT agency, borough, count(*) AS open_requests, count(*) FILTER (age < 7) AS days_0_6,
       count(*) FILTER (age BETWEEN 7 AND 29) AS days_7_29, count(*) FILTER (age BETWEEN 30 AND 89) AS days_30_89,
       count(*) FILTER (age >= 90) AS days_90_plus, count(*) FILTER (due_at < TIMESTAMP '2025-12-01') AS overdue,
       first(unique_key ORDER BY created_at, unique_key) AS oldest_key
FROM (SELECT *, (epoch_us(TIMESTAMP '2025-12-01') - epoch_us(created_at)) // 86400000000 AS age FROM fact_requests)
WHERE created_at < TIMESTAMP '2025-12-01' AND (closed_at IS NULL OR closed_at >= TIMESTAMP '2025-12-01')
GROUP BY ALL
"""
