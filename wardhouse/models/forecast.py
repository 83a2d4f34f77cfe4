"""Daily request volume forecasts per agency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.times import day_of, midnight
from wardhouse.operators.series import fill_gaps

HISTORY_WEEKS = 52
LEVEL_HALF_LIFE_WEEKS = 4
PROFILE_HALF_LIFE_WEEKS = 26

# Pseudo-count added to every weekday, which smooths the weekday profile of low-volume agencies towards uniform.
_PRIOR_REQUESTS = 10

# An agency's history starts once its daily volume is sustained at this fraction of its trailing four-week mean.
# The history always covers at least two weeks.
_SUSTAINED_SHARE = 0.25
_RECENT = timedelta(weeks=4)
_SHORTEST_HISTORY = timedelta(weeks=2)


def forecast_daily_volume(fact: DataFrame, days: DayRange) -> DataFrame:
    """Return forecast and actual daily request counts over `days` for every agency seen before that range.

    The forecast is a recent level times a slower-moving weekday profile, both estimated from the preceding year.
    High outliers are clipped first, so a one-off spike is not treated as weekly seasonality. Days before an agency's
    sustained activity are excluded, so a short history is not diluted with zeros, even if it has a few old records.
    """
    cutoff_day = days.first - timedelta(weeks=HISTORY_WEEKS, days=1)
    # Clamp older requests to the day before the lookback period. They only establish that the agency exists.
    daily_counts = (
        fact.filter(F.col("created_at") < midnight(days.last + timedelta(days=1)))
        .groupBy(
            "agency", F.greatest(day_of("created_at"), F.lit(cutoff_day)).alias("day")
        )
        .agg(F.count("*").alias("requests"))
    )
    series = fill_gaps(
        daily_counts, ["agency"], "day", F.lit(cutoff_day), F.lit(days.last)
    )

    day, requests = F.col("day"), F.col("requests")
    in_lookback = (day > F.lit(cutoff_day)) & (day < F.lit(days.first))
    by_agency = Window.partitionBy("agency")
    by_weekday = Window.partitionBy("agency", F.dayofweek(day))

    def clip_outliers(in_baseline: Column, quantile: float) -> Column:
        return F.least(
            requests,
            2 * F.percentile(F.when(in_baseline, requests), quantile).over(by_agency)
            + 2,
        )

    lookback_volume = F.when(in_lookback, F.col("usual"))
    activity_threshold = _SUSTAINED_SHARE * F.avg(
        F.when(day >= F.lit(days.first - _RECENT), lookback_volume)
    ).over(by_agency)
    change_point = F.min(
        F.when(day < F.lit(days.first - _SHORTEST_HISTORY), F.struct("balance", "day"))
    ).over(by_agency)
    in_history = F.col("in_history")
    clipped = (
        series.withColumn("usual", clip_outliers(in_lookback, 0.98))
        .withColumn("surplus", F.zeroifnull(lookback_volume - activity_threshold))
        .withColumn("balance", F.sum("surplus").over(by_agency.orderBy(day)))
        .withColumn("in_history", in_lookback & (day > change_point["day"]))
        # Relax the cap using the active history: against a year of zeros, one week of data would look like a spike.
        .withColumn("usual", F.greatest("usual", clip_outliers(in_history, 0.75)))
    )

    def decay_weight(half_life_weeks: int) -> Column:
        weeks_ago = F.floor((F.datediff(F.lit(days.first), day) - 1) / 7)
        return F.when(in_history, F.pow(0.5, weeks_ago / half_life_weeks))

    level_weight = decay_weight(LEVEL_HALF_LIFE_WEEKS)
    profile_weight = decay_weight(PROFILE_HALF_LIFE_WEEKS)
    level = F.sum(level_weight * F.col("usual")).over(by_agency) / F.sum(
        level_weight
    ).over(by_agency)
    volume = F.sum(profile_weight * F.col("usual"))
    uniform_volume = (
        volume.over(by_agency)
        * F.sum(profile_weight).over(by_weekday)
        / F.sum(profile_weight).over(by_agency)
    )
    profile = (volume.over(by_weekday) + _PRIOR_REQUESTS) / (
        uniform_volume + _PRIOR_REQUESTS
    )
    forecasts = clipped.select(
        "agency",
        day.alias("forecast_day"),
        requests.alias("actual_requests"),
        (level * profile).alias("forecast_requests"),
        F.sum(F.when(day < F.lit(days.first), requests)).over(by_agency).alias("seen"),
    )
    return forecasts.filter(
        days.holds(F.col("forecast_day")) & (F.col("seen") > 0)
    ).drop("seen")
