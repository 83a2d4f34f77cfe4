"""Backlog reports. A request is considered open until its `closed_at` timestamp, regardless of its status."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.times import day_of, midnight
from wardhouse.operators.dashboard import dashboard
from wardhouse.operators.series import fill_gaps
from wardhouse.schemas import KEY_COLUMN


def daily_backlog_by_agency(fact_df: DataFrame, days: DayRange) -> DataFrame:
    """Return each agency's opened, closed and backlog counts for every day in a range, including days with no activity.

    A request whose `closed_at` precedes its `created_at` is treated as closed on its creation date.
    """
    day_before_range = F.lit(days.first - timedelta(days=1))
    day_after_range = F.lit(days.last + timedelta(days=1))

    def build_event(day: Column, opened: int) -> Column:
        # Clamp events outside the range to the day just before or after it.
        clamped_day = F.least(F.greatest(day, day_before_range), day_after_range)
        return F.struct(
            clamped_day.alias("backlog_day"),
            F.lit(opened).alias("opened"),
            F.lit(1 - opened).alias("closed"),
        )

    opened_day = day_of("created_at")
    closed_day = F.when(F.col("closed_at").isNull(), day_after_range).otherwise(
        F.greatest(opened_day, day_of("closed_at"))
    )
    daily_counts_df = (
        dashboard(fact_df)
        .select(
            "agency",
            F.inline(F.array(build_event(opened_day, 1), build_event(closed_day, 0))),
        )
        .groupBy("agency", "backlog_day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    running_backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.partitionBy("agency").orderBy("backlog_day")
    )
    gap_filled_df = fill_gaps(
        daily_counts_df, ["agency"], "backlog_day", day_before_range, day_after_range
    )
    return gap_filled_df.withColumn("open_at_end", running_backlog).filter(
        days.holds(F.col("backlog_day"))
    )


def backlog_aging(fact_df: DataFrame, report_day: date) -> DataFrame:
    """Count requests open at the start of `report_day` by age bucket, per agency and borough."""
    as_of = midnight(report_day)

    def has_min_age(days: int) -> Column:
        return F.col("created_at") <= midnight(report_day - timedelta(days=days))

    is_open = (F.col("created_at") < as_of) & (
        F.col("closed_at").isNull() | (F.col("closed_at") >= as_of)
    )
    return (
        fact_df.filter(is_open)
        .groupBy("agency", "borough")
        .agg(
            F.count("*").alias("open_requests"),
            F.count_if(~has_min_age(7)).alias("days_0_6"),
            F.count_if(has_min_age(7) & ~has_min_age(30)).alias("days_7_29"),
            F.count_if(has_min_age(30) & ~has_min_age(90)).alias("days_30_89"),
            F.count_if(has_min_age(90)).alias("days_90_plus"),
            F.count_if(F.col("due_at") < as_of).alias("overdue"),
            F.min(F.struct("created_at", KEY_COLUMN))[KEY_COLUMN].alias("oldest_key"),
        )
    )
