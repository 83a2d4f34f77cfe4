"""Community board effects on resolution time, adjusted for complaint type mix."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.times import resolution_hours
from wardhouse.sources.scratch import checkpoint

# Limit the total cardinality, because the regression holds one coefficient per complaint type and board in memory.
MOST_LEVELS = 1_000_000

_FACTORS = ["complaint_type", "community_board"]


def board_effects(fact: DataFrame) -> DataFrame:
    """Return each board's raw and adjusted resolution time multiplier. Above 1 means slower than the city average.

    The adjustment is a ridge regression of log hours with one effect per complaint type and one per board. It needs
    only the row count and mean for each (complaint type, board) pair, so the fact table is scanned once.
    """
    resolved = fact.filter("closed_at >= created_at").dropna(subset=_FACTORS)
    group_stats = checkpoint(
        resolved.groupBy(*_FACTORS).agg(
            F.count("*").alias("rows"),
            F.sum(F.log1p(resolution_hours())).alias("total"),
        )
    )
    city_mean, num_levels = group_stats.agg(
        F.sum("total") / F.sum("rows"), sum(map(F.count_distinct, _FACTORS))
    ).first()
    if num_levels > MOST_LEVELS:
        raise ValueError(
            f"there are {num_levels} complaint types and boards, and at most {MOST_LEVELS} can be fitted"
        )
    boards = group_stats.groupBy("community_board").agg(
        F.sum("rows").alias("resolved"),
        F.exp(F.sum("total") / F.sum("rows") - city_mean).alias("raw_factor"),
    )
    if city_mean is None:
        return boards.withColumn("adjusted_factor", F.col("raw_factor"))

    train_df = group_stats.select(
        *_FACTORS, "rows", (F.col("total") / F.col("rows") - city_mean).alias("label")
    )
    # Apply the ridge penalty through data augmentation: add one pseudo-observation per level, with a label of zero.
    for factor in _FACTORS:
        penalty_rows = group_stats.select(
            factor, F.lit(1).alias("rows"), F.lit(0.0).alias("label")
        ).distinct()
        train_df = train_df.unionByName(penalty_rows, allowMissingColumns=True)
    model = _build_additive_pipeline().fit(checkpoint(train_df))

    effects = model.transform(
        boards.withColumn("complaint_type", F.lit(None).cast("string"))
    )
    mean_effect = effects.agg(
        F.sum(F.col("prediction") * F.col("resolved")) / F.sum("resolved")
    ).scalar()
    return effects.select(
        *boards.columns,
        F.exp(F.col("prediction") - mean_effect).alias("adjusted_factor"),
    )


def _build_additive_pipeline() -> Pipeline:
    """Build a weighted least squares pipeline with one coefficient per level. A null level is encoded as all zeros."""
    levels, indices, indicators = (
        [f"{name}_{suffix}" for name in _FACTORS]
        for suffix in ("level", "number", "indicator")
    )
    # OneHotEncoder rejects an empty string as a category name, so prefix every value.
    prefix_sql = ", ".join(
        f"concat('=', {name}) AS {level}"
        for name, level in zip(_FACTORS, levels, strict=True)
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {prefix_sql} FROM __THIS__"),
            StringIndexer(
                inputCols=levels,
                outputCols=indices,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=indices, outputCols=indicators, dropLast=True),
            VectorAssembler(inputCols=indicators, outputCol="features"),
            LinearRegression(
                weightCol="rows", fitIntercept=False, maxIter=2000, tol=1e-15
            ),
        ]
    )
