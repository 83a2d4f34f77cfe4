"""Predict resolution time and missed deadlines from the features available when a request is created.

Both models are additive and fitted stagewise: each feature is fitted to the residuals of the previous stages. Each
stage takes one aggregation, and its effects stay in a checkpointed table regardless of the feature's cardinality.
Unseen feature values have an effect of zero.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import plain_spelling
from wardhouse.functions.times import (
    day_of,
    hour_boundaries,
    midnight,
    resolution_hours,
)
from wardhouse.operators.joins import broadcast_if_small
from wardhouse.schemas import KEY_COLUMN
from wardhouse.sources.scratch import Scratch, checkpoint

# Features in fitting order, each with its shrinkage prior: the row count at which a value's effect is shrunk by half.
# The creation day absorbs one-off events such as storms, then complaint type is refitted with that effect removed.
_STAGES = (
    ("complaint", 2),
    ("day", 50),
    ("complaint", 20),
    ("detail", 30),
    ("board", 30),
    ("weekday", 200),
    ("agency_deadline", 200),
)

Statistic = Callable[[Column], Column]


def request_features() -> dict[str, Column]:
    """Return the hashed categorical features of a request. None depends on closure, status, resolution or lineage."""
    complaint = plain_spelling(F.col("complaint_type"))
    deadline_bucket = F.round(2 * F.asinh(hour_boundaries("created_at", "due_at")))
    return {
        "complaint": F.xxhash64(complaint),
        "day": F.xxhash64(day_of("created_at")),
        "detail": F.xxhash64(complaint, "descriptor"),
        "board": F.xxhash64("community_board"),
        "weekday": F.xxhash64(F.dayofweek(day_of("created_at"))),
        "agency_deadline": F.xxhash64("agency", deadline_bucket),
    }


@dataclass
class AdditiveModel:
    """An additive model with an intercept (`typical`), the label range and a (feature, effects) pair per stage."""

    typical: float
    lowest: float
    highest: float
    stages: list[tuple[str, DataFrame]] = field(default_factory=list)

    @classmethod
    def fit(
        cls, requests: DataFrame, label: Column, statistic: Statistic
    ) -> "AdditiveModel":
        """Fit a model that estimates the given statistic of the label, such as its mean or median."""
        with Scratch(requests.sparkSession) as scratch:
            train_df = scratch.store(
                requests.withColumns(request_features()).select(
                    *request_features(), label.alias("label")
                )
            )
            label_stats = train_df.agg(
                statistic(F.col("label")), F.min("label"), F.max("label")
            ).first()
            model = cls(*(value or 0.0 for value in label_stats))
            for feature, prior_count in _STAGES:
                effect = (
                    statistic(F.col("label") - F.col("estimate"))
                    * F.count("*")
                    / (F.count("*") + prior_count)
                )
                effects = checkpoint(
                    model._estimate(train_df)
                    .groupBy(feature)
                    .agg(effect.alias("effect"))
                )
                model.stages.append((feature, broadcast_if_small(effects)))
        return model

    def score(self, requests: DataFrame) -> DataFrame:
        """Add an `estimate` column, clipped to the range of the training labels."""
        clipped = F.least(
            F.greatest("estimate", F.lit(self.lowest)), F.lit(self.highest)
        )
        return self._estimate(requests.withColumns(request_features())).select(
            *requests.columns, clipped.alias("estimate")
        )

    def _estimate(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("estimate", F.lit(self.typical))
        for feature, effects in self.stages:
            df = df.join(effects, feature, "left")
            df = df.withColumn(
                "estimate", F.col("estimate") + F.zeroifnull("effect")
            ).drop("effect")
        return df


def predict_resolution_hours(fact: DataFrame, split_day: date) -> DataFrame:
    """Train on resolved requests created before `split_day` and predict resolution hours for those from that day on.

    The model estimates the median of log hours, so it is robust to closure dates that are off by decades.
    """
    train_df, test_df = _split_train_test(
        fact.filter("closed_at >= created_at"), split_day
    )
    model = AdditiveModel.fit(train_df, F.log1p(resolution_hours()), _median)
    return model.score(test_df).select(
        KEY_COLUMN,
        resolution_hours().alias("actual_hours"),
        F.expm1("estimate").alias("predicted_hours"),
    )


def predict_missed_deadlines(
    fact: DataFrame, split_day: date, report_day: date
) -> DataFrame:
    """Train on requests created before `split_day` and predict the missed-deadline probability from that day on.

    Only requests due before `report_day` are included, because the outcome of the others is not yet known.
    """
    missed = F.coalesce(F.col("closed_at") > F.col("due_at"), F.lit(True))
    train_df, test_df = _split_train_test(
        fact.filter(F.col("due_at") < midnight(report_day)), split_day
    )
    model = AdditiveModel.fit(train_df, missed.cast("double"), F.avg)
    return model.score(test_df).select(
        KEY_COLUMN, missed.alias("missed"), F.col("estimate").alias("miss_probability")
    )


def _median(value: Column) -> Column:
    """Return the median after rounding to two decimals, which limits Spark's per-value counts to a few thousand."""
    return F.median(F.rint(value * 100)) / 100


def _split_train_test(
    requests: DataFrame, split_day: date
) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("created_at") < midnight(split_day)
    return requests.filter(is_train), requests.filter(~is_train)
