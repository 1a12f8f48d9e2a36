"""Sensor reading jobs: corrections, hourly and daily means, lags, regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiq.operators import forecast, series
from topiq.sources.tables import read_table


def _latest(spark: SparkSession, base: str) -> DataFrame:
    return series.latest_readings(read_table(spark, base, "readings"))


def reading_hourly_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean per series and clock hour over the latest correction of each reading."""
    return series.hourly_mean(_latest(spark, base))


def reading_hourly_filled(spark: SparkSession, base: str) -> DataFrame:
    """Complete hourly grid per series, filled forward then backward."""
    return series.hourly_filled(series.hourly_mean(_latest(spark, base)))


def reading_daily_mean(spark: SparkSession, base: str) -> DataFrame:
    """Daily means over the table's whole day range, empty days 0."""
    return series.daily_mean(_latest(spark, base))


def autoregression_lags(spark: SparkSession, base: str) -> DataFrame:
    """Hourly values with five lags, first difference and its lags."""
    return series.autoregression_lags(reading_hourly_filled(spark, base), 5)


def linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Regression of each hourly value on its three previous values."""
    return series.linear_fit(series.autoregression_lags(reading_hourly_filled(spark, base), 3), 3)


def hourly_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Ten-hour AR(5)-on-differences forecast per sensor series."""
    filled = reading_hourly_filled(spark, base)
    return forecast.ar_forecast(filled, ["series_id"], "hour", "value", p=5, h=10,
                                step="hour").withColumnRenamed("day", "hour")


# Reference SQL (DuckDB) stating what the sensor jobs return.
_LATEST_CTES_SQL = """
latest AS (
  SELECT series_id, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
                                 ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
    FROM readings) WHERE rn = 1)
"""

READING_HOURLY_MEAN_SQL = "WITH " + _LATEST_CTES_SQL + """
SELECT series_id, date_trunc('hour', ts) AS hour, avg(value) AS mean, count(*) AS n,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM latest GROUP BY ALL
"""

READING_DAILY_MEAN_SQL = "WITH " + _LATEST_CTES_SQL + """,
rng AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM latest),
grid AS (SELECT s.series_id, CAST(g.d AS DATE) AS day
         FROM (SELECT DISTINCT series_id FROM latest) s, rng,
              LATERAL (SELECT unnest(generate_series(rng.lo, rng.hi, INTERVAL 1 DAY)) AS d) g),
m AS (SELECT series_id, CAST(ts AS DATE) AS day, avg(value) AS m FROM latest GROUP BY ALL)
SELECT g.series_id, g.day, COALESCE(m.m, 0.0) AS mean, m.m IS NOT NULL AS has_data
FROM grid g LEFT JOIN m USING (series_id, day)
"""
