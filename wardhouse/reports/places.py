"""Geospatial reports on complaint locations and related requests. Only requests with valid coordinates are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.geo import COORDINATE_COLUMNS, has_valid_coordinates
from wardhouse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    month_of,
    ntz_to_micros,
    micros_to_ntz,
)
from wardhouse.operators.proximity import cluster_points
from wardhouse.operators.running import preceding_min, with_running_aggregates
from wardhouse.operators.series import most_frequent
from wardhouse.schemas import KEY_COLUMN

# Requests that match on these columns refer to the same issue.
_ISSUE_KEY = ("complaint_type", *COORDINATE_COLUMNS)


def filter_valid_coordinates(fact_df: DataFrame) -> DataFrame:
    """Keep requests with valid coordinates. Adding zero normalizes -0.0 to 0.0, giving each location one representation."""
    return fact_df.filter(has_valid_coordinates()).withColumns(
        {name: F.col(name) + 0.0 for name in COORDINATE_COLUMNS}
    )


def _filter_matchable_requests(fact_df: DataFrame) -> DataFrame:
    return filter_valid_coordinates(fact_df).filter(
        F.col("created_at").isNotNull() & F.col("complaint_type").isNotNull()
    )


def hotspot_cells(fact_df: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Count requests per grid cell, and flag cells with more requests than each of their eight neighbours."""
    cell_y, cell_x = (
        F.floor(F.col(name) * cells_per_degree) for name in COORDINATE_COLUMNS
    )
    cells_df = (
        filter_valid_coordinates(fact_df)
        .groupBy(cell_y.alias("y"), cell_x.alias("x"), "complaint_type")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("closed_at").isNull()).alias("open_requests"),
        )
        .groupBy("y", "x")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("open_requests").alias("open_requests"),
            most_frequent("complaint_type", "requests").alias("top_complaint"),
        )
    )
    # Explode each cell into its 3x3 neighbourhood, which needs one shuffle where self-joins would need eight.
    offsets = [
        F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    ]
    is_centre = (F.col("dy") == 0) & (F.col("dx") == 0)
    neighbourhoods_df = (
        cells_df.select("*", F.inline(F.array(*offsets)))
        .groupBy(
            (F.col("y") + F.col("dy")).alias("cell_y"),
            (F.col("x") + F.col("dx")).alias("cell_x"),
        )
        .agg(
            *(
                F.max(F.when(is_centre, F.col(name))).alias(name)
                for name in cells_df.drop("y", "x").columns
            ),
            F.sum("requests").alias("area_requests"),
            F.max(F.when(is_centre, 0).otherwise(F.col("requests"))).alias(
                "busiest_neighbour"
            ),
        )
    )
    flagged_df = neighbourhoods_df.withColumn(
        "is_peak", F.col("requests") > F.col("busiest_neighbour")
    )
    return flagged_df.filter("requests IS NOT NULL").drop("busiest_neighbour")


def find_duplicate_reports(fact_df: DataFrame, within_hours: int = 168) -> DataFrame:
    """Find requests created while an earlier one for the same issue was open, each with the earliest such original.

    A reverse chronological sweep avoids a self-join. A request can be matched until it closes or exceeds
    `within_hours` in age. The sweep adds it as a candidate at that time, and picks the earliest candidate at each creation.
    """
    created_micros = ntz_to_micros("created_at")
    active_until_micros = F.least(
        created_micros + within_hours * MICROS_PER_HOUR, ntz_to_micros("closed_at") - 1
    )

    def build_event(event_micros: Column, is_creation: bool) -> Column:
        return F.struct(
            (-event_micros).alias("time_back"), F.lit(is_creation).alias("asks")
        )

    events_df = _filter_matchable_requests(fact_df).select(
        *_ISSUE_KEY,
        "created_at",
        KEY_COLUMN,
        F.inline(
            F.array(
                build_event(active_until_micros, False),
                build_event(created_micros, True),
            )
        ),
    )
    request = F.struct("created_at", KEY_COLUMN)
    earliest_candidate = preceding_min(F.when(~F.col("asks"), request))
    with_original_df = with_running_aggregates(
        events_df,
        _ISSUE_KEY,
        ["time_back", "asks", KEY_COLUMN],
        original=earliest_candidate,
    )
    return with_original_df.filter(
        F.col("asks") & (F.col("original") < request)
    ).select(
        KEY_COLUMN,
        "complaint_type",
        "created_at",
        F.col(f"original.{KEY_COLUMN}").alias("original_key"),
        F.col("original.created_at").alias("original_created_at"),
    )


def recurrence_rates(fact_df: DataFrame, within_hours: int = 720) -> DataFrame:
    """Compute the recurrence rate and mean time to recurrence of closed issues, per agency and complaint type.

    A reverse chronological sweep over each issue's events matches every closure to the next creation after it.
    """

    def build_event(timestamp_column: str, is_creation: bool) -> Column:
        return F.struct(
            (-ntz_to_micros(timestamp_column)).alias("time_back"),
            F.lit(is_creation).alias("is_creation"),
        )

    closure_event = F.when(
        F.col("closed_at") >= F.col("created_at"), build_event("closed_at", False)
    )
    events_df = _filter_matchable_requests(fact_df).select(
        *_ISSUE_KEY,
        "agency",
        KEY_COLUMN,
        F.inline(F.array(build_event("created_at", True), closure_event)),
    )
    event_micros = -F.col("time_back")
    next_creation = preceding_min(F.when(F.col("is_creation"), event_micros))
    with_next_df = with_running_aggregates(
        events_df.dropna(subset="time_back"),
        _ISSUE_KEY,
        ["time_back", "is_creation", KEY_COLUMN],
        next=next_creation,
    )

    gap_micros = F.col("next") - event_micros
    hours_to_recurrence = F.when(
        gap_micros <= within_hours * MICROS_PER_HOUR, gap_micros / MICROS_PER_HOUR
    )
    return (
        with_next_df.filter(~F.col("is_creation"))
        .groupBy("agency", "complaint_type")
        .agg(
            F.count("*").alias("closures"),
            F.count(hours_to_recurrence).alias("recurred"),
            (F.count(hours_to_recurrence) / F.count("*")).alias("recurrence_share"),
            F.avg(hours_to_recurrence).alias("mean_hours_to_return"),
        )
    )


def cluster_incidents(
    fact_df: DataFrame, radius_metres: float = 100, within_minutes: int = 60
) -> DataFrame:
    """Cluster requests of the same complaint type that are close in space and time, directly or transitively."""
    points_df = _filter_matchable_requests(fact_df).select(
        F.col(KEY_COLUMN).alias("key"),
        F.col("complaint_type").alias("kind"),
        *COORDINATE_COLUMNS,
        ntz_to_micros("created_at").alias("time"),
    )
    return cluster_points(
        points_df, radius_metres, within_minutes * MICROS_PER_MINUTE
    ).select(
        F.col("key").alias(KEY_COLUMN),
        F.col("cluster").alias("incident_key"),
        F.col("size").alias("incident_size"),
        micros_to_ntz(F.col("start")).alias("incident_start"),
    )


def distinct_spots(fact_df: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate the number of distinct locations per complaint type, by month and overall (null `month_start`).

    The monthly HyperLogLog sketches are merged for the overall estimate. At 13 bits the relative error is about 1%.
    """
    monthly_sketches_df = (
        filter_valid_coordinates(fact_df)
        .filter(F.col("created_at").isNotNull())
        .groupBy("complaint_type", month_of("created_at").alias("month_start"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg(F.xxhash64(*COORDINATE_COLUMNS), sketch_bits).alias(
                "sketch"
            ),
        )
    )
    group_columns = ["complaint_type", "month_start"]
    return monthly_sketches_df.groupingSets(
        [group_columns, ["complaint_type"]], *group_columns
    ).agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_spots"),
    )


def find_chronic_locations(
    fact_df: DataFrame, share_threshold: float = 0.0005
) -> DataFrame:
    """Find locations that account for more than `share_threshold` of all requests with valid coordinates.

    The counts are exact. Map-side partial aggregation already reduces the shuffle, so a sketch would save little.
    """
    location_counts_df = (
        filter_valid_coordinates(fact_df)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.count("*").alias("estimated_requests"))
    )
    with_total_df = location_counts_df.withColumn(
        "located_requests", location_counts_df.agg(F.sum("estimated_requests")).scalar()
    )
    return with_total_df.filter(
        F.col("estimated_requests") > F.col("located_requests") * share_threshold
    )
