"""Plans for geospatial complaint reports."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans import sql
from wardhouse.plans.snapshot import read_fact
from wardhouse.reports import places

_REPORTS = f"reports AS (SELECT * FROM {sql.GEOLOCATED_REQUESTS} WHERE created_at IS NOT NULL AND complaint_type IS NOT NULL)"


def complaint_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per grid cell and flag the local maxima."""
    return places.hotspot_cells(read_fact(spark, data_dir))


COMPLAINT_HOTSPOT_CELLS_SQL = f"""
WITH placed AS (
    SELECT *, floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x,
           count(complaint_type) OVER (PARTITION BY cell_y, cell_x, complaint_type) AS alike
    FROM {sql.GEOLOCATED_REQUESTS}
),
cells AS (
    SELECT cell_y, cell_x, count(*) AS requests, count(*) - count(closed_at) AS open_requests,
           first(complaint_type ORDER BY alike DESC, complaint_type) AS top_complaint
    FROM placed GROUP BY ALL
)
SELECT this.*, sum(near.requests)::BIGINT AS area_requests,
       count(*) FILTER (near.requests >= this.requests) = 1 AS is_peak
FROM cells this JOIN cells near
ON near.cell_y BETWEEN this.cell_y - 1 AND this.cell_y + 1 AND near.cell_x BETWEEN this.cell_x - 1 AND this.cell_x + 1
GROUP BY ALL
"""


def likely_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that likely duplicate an open complaint of the same type at the same location."""
    return places.find_duplicate_reports(read_fact(spark, data_dir))


LIKELY_DUPLICATE_REPORTS_SQL = f"""
WITH {_REPORTS}
SELECT later.unique_key, complaint_type, later.created_at, earlier.unique_key AS original_key,
       earlier.created_at AS original_created_at
FROM reports later JOIN reports earlier USING (complaint_type, latitude, longitude)
WHERE (earlier.created_at, earlier.unique_key) < (later.created_at, later.unique_key)
  AND earlier.created_at >= later.created_at - INTERVAL 168 HOUR
  AND (earlier.closed_at IS NULL OR earlier.closed_at > later.created_at)
QUALIFY row_number() OVER (PARTITION BY later.unique_key ORDER BY earlier.created_at, earlier.unique_key) = 1
"""


def recurrence_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a closed complaint recurs at the same location within 30 days."""
    return places.recurrence_rates(read_fact(spark, data_dir))


RECURRENCE_AFTER_CLOSURE_SQL = f"""
WITH {_REPORTS},
closures AS (
    SELECT done.unique_key, done.agency, done.complaint_type,
           min(epoch_us(again.created_at) - epoch_us(done.closed_at)) / 3600e6 AS hours
    FROM reports done LEFT JOIN reports again
    ON again.complaint_type = done.complaint_type
       AND again.latitude = done.latitude AND again.longitude = done.longitude
       AND again.created_at > done.closed_at AND again.created_at <= done.closed_at + INTERVAL 720 HOUR
    WHERE done.closed_at >= done.created_at GROUP BY ALL
)
SELECT agency, complaint_type, count(*) AS closures, count(hours) AS recurred,
       count(hours) / count(*) AS recurrence_share, avg(hours) AS mean_hours_to_return
FROM closures GROUP BY ALL
"""


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into incidents by spatial and temporal proximity."""
    return places.cluster_incidents(read_fact(spark, data_dir))


INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_REPORTS},
links AS (
    SELECT a.unique_key AS one, b.unique_key AS other
    FROM reports a JOIN reports b
    ON a.complaint_type = b.complaint_type
       AND b.created_at BETWEEN a.created_at - INTERVAL 60 MINUTE AND a.created_at + INTERVAL 60 MINUTE
    WHERE sin(radians(a.latitude - b.latitude) / 2) ** 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
          <= sin(100 / 6371000 / 2) ** 2
),
reached AS (
    SELECT unique_key, unique_key AS origin FROM reports
    UNION
    SELECT other, origin FROM reached JOIN links ON unique_key = one WHERE origin < other
)
SELECT unique_key, incident_key, count(*) OVER incident AS incident_size,
       min(created_at) OVER incident AS incident_start
FROM reports JOIN (SELECT unique_key, min(origin) AS incident_key FROM reached GROUP BY ALL) named USING (unique_key)
WINDOW incident AS (PARTITION BY incident_key)
"""


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations per complaint type, by month and overall."""
    return places.distinct_spots(read_fact(spark, data_dir))


def approx_chronic_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter locations that account for a disproportionate share of all complaints."""
    return places.find_chronic_locations(read_fact(spark, data_dir))


CHRONIC_LOCATIONS_SQL = f"""
SELECT latitude, longitude, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS located_requests
FROM {sql.GEOLOCATED_REQUESTS} GROUP BY latitude, longitude QUALIFY estimated_requests * 2000 > located_requests
"""
