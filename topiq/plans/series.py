"""Daily topic series jobs: counting, gap filling, splitting, scaling, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiq.operators import series
from topiq.plans import common


def daily(spark: SparkSession, base: str) -> DataFrame:
    content = common.content_rows(spark, base)
    return series.topic_daily_series(content, common.clean_assignments(spark, base, content))


def long_rows(spark: SparkSession, base: str, min_points: int = 20) -> DataFrame:
    return series.long_series(daily(spark, base), min_points)


def topic_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Chunks per topic and posted day at every level."""
    return daily(spark, base)


def calendar_fill(spark: SparkSession, base: str) -> DataFrame:
    """Topic series completed with zero days between their first and last day."""
    return series.calendar_fill(daily(spark, base)).select(
        "project_id", "content_group", "content_topic_clusters", "content_topic", "day",
        "count", "filled")


def long_series_only(spark: SparkSession, base: str) -> DataFrame:
    """Gap-filled series of at least 20 days."""
    return long_rows(spark, base)


def series_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Long series and their rows per import and level."""
    return series.series_level_counts(long_rows(spark, base))


def temporal_split(spark: SparkSession, base: str) -> DataFrame:
    """Train part and last nine test days of each long series."""
    return series.temporal_split(long_rows(spark, base), 9)


def min_max_scale(spark: SparkSession, base: str) -> DataFrame:
    """Each gap-filled series scaled to [0, 1] by its own range."""
    return series.min_max_scale(series.calendar_fill(daily(spark, base)))


def sliding_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Ten-day windows of scaled series with the next day as target."""
    scaled = series.min_max_scale(series.calendar_fill(daily(spark, base)))
    return series.sliding_sequences(scaled)


# Reference SQL (DuckDB) stating what the series jobs return.
_DAILY_CTES_SQL = common.CHUNKS_CTES_SQL + """,
daily AS (
  SELECT a.project_id, a.content_group, a.content_topic_clusters, a.content_topic,
         CAST(c.dim_2 AS DATE) AS day, count(*) AS count
  FROM clean a JOIN chunks c USING (content_group, line_no, line)
  WHERE c.dim_2 IS NOT NULL GROUP BY ALL),
bounds AS (
  SELECT project_id, content_group, content_topic_clusters, content_topic,
         min(day) AS lo, max(day) AS hi
  FROM daily GROUP BY ALL),
filled AS (
  SELECT b.project_id, b.content_group, b.content_topic_clusters, b.content_topic,
         CAST(g.d AS DATE) AS day, COALESCE(d.count, 0) AS count, d.count IS NULL AS filled,
         CAST(date_diff('day', b.lo, b.hi) + 1 AS INTEGER) AS n_points
  FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
  LEFT JOIN daily d ON d.content_group = b.content_group
    AND d.content_topic_clusters = b.content_topic_clusters
    AND d.content_topic = b.content_topic AND d.day = CAST(g.d AS DATE))
"""

TOPIC_DAILY_SERIES_SQL = "WITH " + _DAILY_CTES_SQL + "SELECT * FROM daily"

CALENDAR_FILL_SQL = "WITH " + _DAILY_CTES_SQL + """
SELECT project_id, content_group, content_topic_clusters, content_topic, day, count, filled
FROM filled
"""

LONG_SERIES_ONLY_SQL = "WITH " + _DAILY_CTES_SQL + """
SELECT project_id, content_group, content_topic_clusters, content_topic, day, count, n_points
FROM filled WHERE n_points >= 20
"""

SERIES_LEVEL_COUNTS_SQL = "WITH " + _DAILY_CTES_SQL + """
SELECT project_id, content_group, content_topic_clusters,
       count(DISTINCT content_topic) AS n_series, count(*) AS n_rows
FROM filled WHERE n_points >= 20 GROUP BY ALL
"""

TEMPORAL_SPLIT_SQL = "WITH " + _DAILY_CTES_SQL + """
SELECT content_group, content_topic_clusters, content_topic, day, count,
       CAST(row_number() OVER (PARTITION BY content_group, content_topic_clusters, content_topic
                               ORDER BY day) AS INTEGER) AS position,
       CASE WHEN row_number() OVER (PARTITION BY content_group, content_topic_clusters,
                                    content_topic ORDER BY day DESC) <= 9
            THEN 'test' ELSE 'train' END AS part
FROM filled WHERE n_points >= 20
"""

MIN_MAX_SCALE_SQL = "WITH " + _DAILY_CTES_SQL + """,
mm AS (SELECT *, min(count) OVER w AS lo, max(count) OVER w AS hi FROM filled
       WINDOW w AS (PARTITION BY content_group, content_topic_clusters, content_topic))
SELECT content_group, content_topic_clusters, content_topic, day,
       CASE WHEN hi > lo THEN (count - lo) / (hi - lo) ELSE 0.0 END AS scaled, lo, hi
FROM mm
"""
