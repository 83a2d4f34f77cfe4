"""Request volume reports by complaint type and time period."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.times import day_of, month_of, weekday_number
from wardhouse.operators.calendar import CALENDAR_KEY, join_calendar
from wardhouse.operators.dashboard import dashboard
from wardhouse.operators.series import fill_gaps

_LOAD_DAY = "source_partition_date"


def _count_requests(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    return df.groupBy(*group_columns).agg(F.count("*").alias("requests"))


def _request_count_ordering() -> list[Column]:
    return [F.desc("requests"), F.asc_nulls_last("complaint_type")]


def count_rows_by_source(fact_df: DataFrame) -> DataFrame:
    """Count the fact rows last written by each feed."""
    return fact_df.groupBy("ingestion_source").agg(F.count("*").alias("total_rows"))


def top_complaints(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the most frequent complaint types, each with its share of all requests."""
    counts_df = _count_requests(dashboard(fact_df), "complaint_type")
    top_df = counts_df.orderBy(*_request_count_ordering()).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*_request_count_ordering()))
    share = F.col("requests") / counts_df.agg(F.sum("requests")).scalar()
    return top_df.select(
        rank.cast("long").alias("complaint_rank"),
        "complaint_type",
        "requests",
        share.alias("share"),
    )


def borough_top_complaints(fact_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the top complaint types per borough and month, and compare their share with the citywide share."""

    def sum_monthly_requests(*group_columns: str) -> Column:
        return F.sum("requests").over(Window.partitionBy("month_start", *group_columns))

    counts_df = _count_requests(
        dashboard(fact_df),
        "borough",
        month_of("created_at").alias("month_start"),
        "complaint_type",
    )
    rank = F.row_number().over(
        Window.partitionBy("month_start", "borough").orderBy(*_request_count_ordering())
    )
    share = F.col("requests") / sum_monthly_requests("borough")
    ranked_df = counts_df.select(
        "borough",
        "month_start",
        rank.cast("long").alias("complaint_rank"),
        "complaint_type",
        "requests",
        share.alias("share"),
        (
            share / (sum_monthly_requests("complaint_type") / sum_monthly_requests())
        ).alias("city_ratio"),
    )
    return ranked_df.filter(F.col("complaint_rank") <= top_n)


def _count_by_load_day(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Count requests by load day before joining the calendar, so the join handles only one row per day."""
    return join_calendar(_count_requests(fact_df, _LOAD_DAY), calendar_df)


def daily_volume(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the full calendar with the number of requests loaded for each day."""
    counts_df = _count_requests(fact_df, F.col(_LOAD_DAY).alias(CALENDAR_KEY))
    return (
        calendar_df.join(counts_df, CALENDAR_KEY, "left")
        .select(*calendar_df.columns, "requests")
        .fillna(0, ["requests"])
    )


def volume_by_day_type(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compare weekday and weekend volume by load day. Rows with no matching calendar day form a null group."""
    by_day_type = _count_by_load_day(fact_df, calendar_df).groupBy("dt_is_weekend")
    totals_df = by_day_type.agg(
        F.sum("requests").alias("requests"), F.count(CALENDAR_KEY).alias("active_days")
    )
    return totals_df.withColumn(
        "requests_per_day", F.try_divide("requests", "active_days")
    )


def _aggregate_with_lags(
    daily_counts_df: DataFrame,
    label_column: str,
    start_column: str,
    add_periods: Callable[[str, int], Column],
    lags: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Sum requests by period, adding a column per entry in `lags` that totals the periods at those lag offsets.

    Each day is exploded to the later periods that use it as a lag, so empty periods need no gap filling.
    """
    all_offsets = sorted({0}.union(*lags.values()))
    target_periods = F.array(
        *(
            F.struct(
                F.lit(offset).alias("step"),
                add_periods(start_column, offset).alias(start_column),
            )
            for offset in all_offsets
        )
    )

    def sum_requests_at(offsets: Sequence[int]) -> Column:
        return F.sum(
            F.when(F.col("step").isin(*offsets), F.col("requests")).otherwise(0)
        )

    periods_df = (
        daily_counts_df.select(label_column, "requests", F.inline(target_periods))
        .groupBy(start_column)
        .agg(
            F.max(F.when(F.col("step") == 0, F.col(label_column))).alias(label_column),
            sum_requests_at([0]).alias("requests"),
            *(
                F.when(F.col(start_column).isNotNull(), sum_requests_at(offsets)).alias(
                    name
                )
                for name, offsets in lags.items()
            ),
        )
    )
    return periods_df.filter("requests > 0").select(
        label_column, start_column, "requests", *lags
    )


def monthly_trend(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Count requests by load month, alongside the previous month and the same month a year earlier."""
    lags = {"previous_month_requests": [1], "year_ago_requests": [12]}
    monthly_df = _aggregate_with_lags(
        _count_by_load_day(fact_df, calendar_df),
        "dt_year_month",
        "dt_month_start_dt",
        F.add_months,
        lags,
    )
    return monthly_df.drop("dt_month_start_dt")


def weekly_trend(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Count requests by ISO week of their load day, with a trailing four-week moving average."""

    def add_weeks(date_column: str, weeks: int) -> Column:
        return F.date_add(date_column, 7 * weeks)

    weekly_df = _aggregate_with_lags(
        _count_by_load_day(fact_df, calendar_df),
        "dt_iso_weeknumber",
        "dt_week_start_dt",
        add_weeks,
        {"four": range(4)},
    )
    return weekly_df.withColumn("four_week_mean", F.col("four") / 4).drop("four")


def demand_by_hour_of_week(fact_df: DataFrame) -> DataFrame:
    """Compute each agency's request distribution over all 168 wall-clock hours of the week, from Sunday 00:00."""
    hour_of_week = (
        weekday_number(day_of("created_at")) * 24 + F.hour("created_at")
    ).alias("hour")
    hourly_counts_df = _count_requests(dashboard(fact_df), "agency", hour_of_week)
    filled_df = fill_gaps(hourly_counts_df, ["agency"], "hour", F.lit(0), F.lit(167))
    return filled_df.select(
        "agency",
        F.floor(F.col("hour") / 24).alias("weekday_number"),
        (F.col("hour") % 24).alias("hour_of_day"),
        "requests",
        (
            F.col("requests") / F.sum("requests").over(Window.partitionBy("agency"))
        ).alias("share"),
    )


def spike_days(
    fact_df: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_requests: int = 5,
) -> DataFrame:
    """Find days when a complaint type's volume is over `z_threshold` standard deviations above its trailing mean.

    Days without requests count as zero. The comparison is scaled by the baseline length and squared to keep the
    arithmetic in integers, so rounding error never flags a day that is exactly at the threshold.
    """
    daily_counts_df = _count_requests(
        dashboard(fact_df), "complaint_type", day_of("created_at").alias("created_day")
    )
    baseline_window = (
        Window.partitionBy("complaint_type")
        .orderBy(F.unix_date("created_day"))
        .rangeBetween(-baseline_days, -1)
    )
    requests = F.col("requests").cast("decimal(15, 0)")
    total = F.coalesce(F.sum(requests).over(baseline_window), F.lit(0)).cast(
        "decimal(17, 0)"
    )
    sum_of_squares = F.coalesce(
        F.sum(requests * requests).over(baseline_window), F.lit(0)
    )
    scored_df = daily_counts_df.withColumns(
        {
            "total": total,
            "excess": requests * baseline_days - total,
            "spread": sum_of_squares * baseline_days - total * total,
        }
    )
    excess = F.col("excess")
    exceeds_threshold = (excess > 0) & (
        excess * excess > F.col("spread") * z_threshold**2
    )
    is_spike = exceeds_threshold & (F.col("requests") >= min_requests)
    return scored_df.filter(is_spike).select(
        *daily_counts_df.columns,
        (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt("spread") / baseline_days).alias("baseline_deviation"),
    )


def published_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Count published fact rows by feed, along with those matched in the date dimension and the dashboard view.

    Uses only catalog names, so the result also shows what is visible to other sessions that share the catalog.
    """
    return spark.sql(f"""
        SELECT ingestion_source, count(*) AS total_rows, count(dt_y_m_d) AS calendar_rows,
               count(shown.unique_key) AS view_rows, count(shown.closed_at) AS resolved_rows
        FROM {database}.fact_service_requests fact
        LEFT JOIN {database}.dim_date ON fact.source_partition_date = dt_y_m_d
        LEFT JOIN {database}.vw_dashboard_service_requests shown ON fact.unique_key = shown.unique_key
        GROUP BY ingestion_source
        """)
