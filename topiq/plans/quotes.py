"""Quote jobs: load, watch list, periods, groups, positions, gains, candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiq.operators import quotes as q
from topiq.sources.tables import read_table


def _loaded(spark: SparkSession, base: str) -> DataFrame:
    return q.load_quotes(read_table(spark, base, "quotes"))


def load_quotes(spark: SparkSession, base: str) -> DataFrame:
    """One bar per (ticker, date) with repeats merged and conflicts dropped."""
    return _loaded(spark, base)


def watchlist_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Bars of the watch-listed tickers."""
    return q.watchlist_quotes(_loaded(spark, base), read_table(spark, base, "watchlist"))


def quote_periods(spark: SparkSession, base: str) -> DataFrame:
    """Sliding three-month holding periods."""
    return q.quote_periods(_loaded(spark, base))


def ticker_groups(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Ten seeded random groups of the tickers quoted on each period's first day."""
    loaded = _loaded(spark, base)
    return q.ticker_groups(loaded, q.quote_periods(loaded), seed=seed)


def open_positions(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Whole-lot positions of the liquid tickers of each group."""
    loaded = _loaded(spark, base)
    periods = q.quote_periods(loaded)
    return q.open_positions(loaded, periods, q.ticker_groups(loaded, periods, seed=seed))


def period_gains(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Value, gain and gain percent of the held positions per period."""
    loaded = _loaded(spark, base)
    periods = q.quote_periods(loaded)
    pos = q.open_positions(loaded, periods, q.ticker_groups(loaded, periods, seed=seed))
    return q.period_gains(loaded, periods, pos)


def best_candidate(spark: SparkSession, base: str) -> DataFrame:
    """The liquid ticker giving the most whole-lot shares on each date."""
    return q.best_candidate(_loaded(spark, base))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Counts, moments, extremes and exact quartiles of the bar columns."""
    return q.column_profile(read_table(spark, base, "quotes"))


# Reference SQL (DuckDB) stating what the quote jobs return.
_LOADED_CTES_SQL = """
ok AS (
  SELECT DISTINCT ticker, try_strptime(date, '%Y-%m-%d')::DATE AS date, open, high, low, close,
         volume
  FROM quotes
  WHERE ticker IS NOT NULL AND trim(ticker) <> ''
    AND regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
loaded AS (
  SELECT * FROM ok WHERE (ticker, date) IN (
    SELECT (ticker, date) FROM ok GROUP BY ticker, date HAVING count(*) = 1))
"""

LOAD_QUOTES_SQL = "WITH " + _LOADED_CTES_SQL + "SELECT * FROM loaded"

WATCHLIST_QUOTES_SQL = "WITH " + _LOADED_CTES_SQL + """
SELECT * FROM loaded WHERE upper(trim(ticker)) IN (
  SELECT upper(trim(symbol)) FROM watchlist
  WHERE symbol IS NOT NULL AND trim(symbol) <> '')
"""

BEST_CANDIDATE_SQL = "WITH " + _LOADED_CTES_SQL + """,
q AS (SELECT date, ticker, open,
             least(40000, CAST(100 * floor(5000.0 / open / 100) AS BIGINT)) AS qty
      FROM loaded WHERE volume > 1000000 AND open > 0)
SELECT date, ticker, open, qty, 5000.0 - qty * open AS balance FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY qty DESC, ticker) AS rn
  FROM q WHERE qty > 0) WHERE rn = 1
"""

QUOTE_PERIODS_SQL = "WITH " + _LOADED_CTES_SQL + """,
m AS (SELECT strftime(date, '%Y-%m') AS month, min(date) AS lo, max(date) AS hi
      FROM loaded GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY month) AS i,
             lead(month, 3) OVER (ORDER BY month) AS "end" FROM m)
SELECT CAST(a.i AS INTEGER) AS period_no, a.month AS start, a."end",
       min(b.lo) AS first_day, max(b.hi) AS last_day
FROM r a JOIN r b ON b.month >= a.month AND b.month < a."end"
WHERE a."end" IS NOT NULL GROUP BY ALL
"""

COLUMN_PROFILE_SQL = """
WITH long AS (
  SELECT 'open' AS column_name, CAST(open AS DOUBLE) AS v FROM quotes
  UNION ALL SELECT 'high', CAST(high AS DOUBLE) FROM quotes
  UNION ALL SELECT 'low', CAST(low AS DOUBLE) FROM quotes
  UNION ALL SELECT 'close', CAST(close AS DOUBLE) FROM quotes
  UNION ALL SELECT 'volume', CAST(volume AS DOUBLE) FROM quotes)
SELECT column_name, count(v) AS n, count(*) FILTER (WHERE v IS NULL) AS nulls, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min,
       quantile_disc(v, 0.25) AS q25, quantile_disc(v, 0.5) AS q50,
       quantile_disc(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
"""
