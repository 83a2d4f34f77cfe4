"""Build the date dimension and join it to requests on their load date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from wardhouse.days import DayRange
from wardhouse.functions.times import weekday_number
from wardhouse.operators.joins import broadcast_if_small

CALENDAR_DAYS = DayRange(date(2020, 1, 1), date(2030, 12, 31))
CALENDAR_KEY = "dt_y_m_d"


def build_date_dimension(
    spark: SparkSession, days: DayRange = CALENDAR_DAYS
) -> DataFrame:
    """Return the 31 date dimension columns for every day in the range, in date order."""
    attributes = calendar_attributes(F.col(CALENDAR_KEY), days.first)
    date_dim = days.frame(spark, CALENDAR_KEY).select(
        *(expr.alias(name) for name, expr in attributes.items())
    )
    int_cols = [
        field.name for field in date_dim.schema if field.dataType == IntegerType()
    ]
    return date_dim.withColumns({name: F.col(name).cast("long") for name in int_cols})


def calendar_attributes(day: Column, first_day: date) -> dict[str, Column]:
    """Return the date dimension's column expressions for a date, in schema order.

    Day, year, month and week ids start at 1 on `first_day` and are computed as offsets, which avoids a sort.
    Despite its name, `dt_iso_weekday` runs from Sunday (0) to Saturday (6), although weeks start on Monday. The
    `dt_viz` columns map the rounded fraction of the year onto the unit circle, clockwise from the top.
    """
    start_date = F.lit(first_day)
    year_end = F.make_date(F.year(day), F.lit(12), F.lit(31))
    year_offset = F.year(day) - first_day.year
    week_start = F.trunc(day, "week")
    is_weekend = F.when(F.weekday(day) >= 5, 1).otherwise(0)
    year_fraction = F.round(F.dayofyear(day) / F.dayofyear(year_end), 2)
    angle = F.pi() / 2 - 2 * F.pi() * year_fraction
    return {
        "dt_id": F.datediff(day, start_date) + 1,
        "dt_y_m_d": day,
        "dt_year": F.year(day),
        "dt_month": F.month(day),
        "dt_day": F.dayofmonth(day),
        "dt_days_in_year": F.dayofyear(year_end),
        "dt_day_of_year": F.dayofyear(day),
        "dt_days_left_in_year": F.datediff(year_end, day),
        "dt_year_start_dt": F.trunc(day, "year"),
        "dt_year_end_dt": year_end,
        "dt_year_month": year_month(day),
        "dt_month_start_dt": F.trunc(day, "month"),
        "dt_month_end_dt": F.last_day(day),
        "dt_days_in_month": F.dayofmonth(F.last_day(day)),
        "dt_month_name": F.date_format(day, "MMMM"),
        "dt_month_name_short": F.monthname(day),
        "dt_year_id": year_offset + 1,
        "dt_month_id": year_offset * 12 + F.month(day) - first_day.month + 1,
        "dt_iso_weekday": weekday_number(day),
        "dt_iso_dow_full": F.date_format(day, "EEEE"),
        "dt_iso_dow_short": F.dayname(day),
        "dt_is_weekday": 1 - is_weekend,
        "dt_is_weekend": is_weekend,
        "dt_week_start_dt": week_start,
        "dt_week_end_dt": F.date_add(week_start, 6),
        "dt_iso_weeknumber": F.format_string(
            "%04dW%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day)
        ),
        "dt_iso_week_id": (
            F.datediff(week_start, F.trunc(start_date, "week")) / 7
        ).cast("int")
        + 1,
        "dt_pct_of_year": year_fraction,
        "dt_viz_pct_year_radians": angle,
        "dt_viz_pct_x_pos": F.cos(angle),
        "dt_viz_pct_y_pos": F.sin(angle),
    }


def year_month(day: Column) -> Column:
    """Format a date as yyyyMM, e.g. 202401."""
    return F.format_string("%04d%02d", F.year(day), F.month(day))


def join_calendar(
    df: DataFrame, date_dim: DataFrame, date_col: str = "source_partition_date"
) -> DataFrame:
    """Left join the date dimension. Rows with a null or out-of-range date get null dimension columns."""
    return df.join(
        broadcast_if_small(date_dim), F.col(date_col) == F.col(CALENDAR_KEY), "left"
    )
