"""Daily quote bars: loading, watch list, holding periods, groups, positions, gains.

Quotes are one long table keyed by (ticker, date).  Periods are three-month
sliding windows; the month table behind them is bounded by the calendar, not
by data volume.  Quote rows are matched to periods by exploding each period
into its months and joining on the month (an equi-join, no range join).
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiq.session import checkpointed

BAR_COLS = ["open", "high", "low", "close", "volume"]
AMOUNT, MAX_QTY, MIN_VOLUME, N_GROUPS = 5000.0, 40000, 1000000, 10


def _parsed(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("_day", F.try_to_date(F.col("date"), "yyyy-MM-dd"))


def load_quotes(quotes: DataFrame) -> DataFrame:
    """One bar per (ticker, date); exact repeats count once, conflicting keys are dropped."""
    q = (_parsed(quotes)
         .where(F.col("ticker").isNotNull() & (F.trim("ticker") != "") & F.col("_day").isNotNull())
         .select("ticker", F.col("_day").alias("date"),
                 *[F.col(c).cast("double") for c in BAR_COLS[:4]],
                 F.col("volume").cast("bigint")).distinct())
    g = q.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_n"),
                                        F.first(F.struct(*BAR_COLS)).alias("_b"))
    return g.where("_n = 1").select("ticker", "date", *[F.col(f"_b.{c}").alias(c) for c in BAR_COLS])


def quote_quarantine(quotes: DataFrame) -> DataFrame:
    """Rows with a bad ticker or date, and keys with conflicting bars."""
    p = _parsed(quotes)
    bad = (p.where(F.col("ticker").isNull() | (F.trim("ticker") == "") | F.col("_day").isNull())
           .select("ticker", "date", F.lit("bad_ticker_or_date").alias("reason")))
    q = p.where(~(F.col("ticker").isNull() | (F.trim("ticker") == "") | F.col("_day").isNull()))
    conflicts = (q.select("ticker", "_day", *BAR_COLS).distinct()
                 .groupBy("ticker", "_day").agg(F.count(F.lit(1)).alias("_n"),
                                                F.first("_day").alias("_d"))
                 .where("_n > 1")
                 .select("ticker", F.date_format("_day", "yyyy-MM-dd").alias("date"),
                         F.lit("conflicting_bars").alias("reason")))
    return bad.unionByName(conflicts)


def _symbols(watchlist: DataFrame) -> DataFrame:
    s = F.upper(F.trim("symbol"))
    return watchlist.select(s.alias("_sym")).where(F.col("_sym").isNotNull() & (F.col("_sym") != "")).distinct()


def watchlist_quotes(loaded: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of the tickers named in the watch list (trimmed, upper-cased match)."""
    return (loaded.join(_symbols(watchlist), F.upper(F.trim("ticker")) == F.col("_sym"), "left_semi"))


def unquoted_symbols(loaded: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Listed symbols that have no quote."""
    t = loaded.select(F.upper(F.trim("ticker")).alias("_sym")).distinct()
    return _symbols(watchlist).join(t, "_sym", "left_anti").withColumnRenamed("_sym", "symbol")


def quote_periods(loaded: DataFrame, size: int = 3) -> DataFrame:
    """Sliding periods of ``size`` months: start = m_i, end = m_(i+size), end exclusive.

    The month table has one row per calendar month present; its single-partition
    window is bounded by the calendar.
    """
    months = (loaded.groupBy(F.date_format("date", "yyyy-MM").alias("month"))
              .agg(F.min("date").alias("mfirst"), F.max("date").alias("mlast")))
    w = Window.orderBy("month")
    m = (months.withColumn("period_no", F.row_number().over(w))
         .withColumn("end", F.lead("month", size).over(w))
         .withColumn("span", F.collect_list(F.struct("month", "mfirst", "mlast"))
                     .over(w.rowsBetween(0, size - 1))))
    return (m.where(F.col("end").isNotNull())
            .select(F.col("period_no").cast("int"), F.col("month").alias("start"), "end",
                    F.array_min(F.transform("span", lambda s: s["mfirst"])).alias("first_day"),
                    F.array_max(F.transform("span", lambda s: s["mlast"])).alias("last_day")))


def ticker_groups(loaded: DataFrame, periods: DataFrame, n_groups: int = N_GROUPS,
                  seed: int = 7) -> DataFrame:
    """Random near-equal groups of the tickers quoted on each period's first day."""
    t = (periods.select("period_no", F.col("first_day").alias("date"))
         .join(loaded.select("ticker", "date"), "date"))
    r = F.xxhash64("ticker", "period_no", F.lit(seed))
    w = Window.partitionBy("period_no").orderBy(r, "ticker")
    g = t.withColumn("grp", (F.ntile(n_groups).over(w) - 1).cast("int"))
    ws = Window.partitionBy("period_no", "grp").orderBy(F.xxhash64("ticker", F.lit(seed + 1)), "ticker")
    return g.select(F.col("period_no").cast("int"), "ticker", "grp",
                    F.row_number().over(ws).cast("int").alias("seq"))


def lot_size(open_: Column, amount: float = AMOUNT, max_qty: int = MAX_QTY) -> Column:
    """Whole lots of 100 that ``amount`` buys at ``open_``, capped at ``max_qty``."""
    return F.least(F.lit(max_qty).cast("bigint"),
                   (F.floor(F.lit(amount) / open_ / 100) * 100).cast("bigint"))


def liquid(df: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    return df.where((F.col("volume") > min_volume) & (F.col("open") > 0))


def open_positions(loaded: DataFrame, periods: DataFrame, groups: DataFrame,
                   amount: float = AMOUNT, max_qty: int = MAX_QTY,
                   min_volume: int = MIN_VOLUME) -> DataFrame:
    """A position of whole lots per liquid ticker of each group on the first day."""
    bars = (periods.select("period_no", F.col("first_day").alias("date"))
            .join(loaded, "date"))
    x = liquid(groups.join(bars, ["period_no", "ticker"]), min_volume)
    qty = lot_size(F.col("open"), amount, max_qty)
    return (x.withColumn("qty", qty).where(F.col("qty") > 0)
            .select("period_no", "grp", "ticker", "seq", "open", "qty",
                    (F.lit(amount) - F.col("qty") * F.col("open")).alias("balance")))


def period_months(periods: DataFrame) -> DataFrame:
    """(period_no, month) for each calendar month in [start, end)."""
    start = F.to_date(F.concat(F.col("start"), F.lit("-01")))
    last = F.add_months(F.to_date(F.concat(F.col("end"), F.lit("-01"))), -1)
    return periods.select("period_no", F.explode(F.transform(
        F.sequence(start, last, F.expr("interval 1 month")),
        lambda d: F.date_format(d, "yyyy-MM"))).alias("month"))


def period_gains(loaded: DataFrame, periods: DataFrame, positions: DataFrame,
                 amount: float = AMOUNT, n_groups: int = N_GROUPS) -> DataFrame:
    """Buy-and-hold value of one position per group at each period's end."""
    held = (positions.groupBy("period_no", "grp")
            .agg(F.min_by(F.struct("ticker", "qty", "balance"), "seq").alias("h"))
            .select("period_no", "grp", "h.*"))
    in_period = (loaded.where(F.col("open").isNotNull())
                 .withColumn("month", F.date_format("date", "yyyy-MM"))
                 .join(period_months(periods), "month")
                 .join(held.select("period_no", "ticker"), ["period_no", "ticker"], "left_semi"))
    last = in_period.groupBy("period_no", "ticker").agg(F.max_by("open", "date").alias("last"))
    worth = (held.join(last, ["period_no", "ticker"], "left")
             .groupBy("period_no").agg(
                 F.sum(F.col("qty") * F.col("last") + F.col("balance")).alias("held_value"),
                 F.count(F.lit(1)).alias("n_held")))
    total = F.lit(amount * n_groups)
    value = (F.coalesce("held_value", F.lit(0.0))
             + (F.lit(n_groups) - F.coalesce("n_held", F.lit(0))) * F.lit(amount))
    gain = F.col("value") - total
    return (periods.join(worth, "period_no", "left")
            .withColumn("value", value)
            .select("period_no", "start", "end", "value", gain.alias("gain"),
                    (F.round(gain * 100 / total * 100, 6).cast("bigint") / 100).alias("gain_pct")))


def total_gain(gains: DataFrame) -> DataFrame:
    """The summed gain over all periods (one row)."""
    return gains.agg(F.sum("gain").alias("total_gain"), F.count(F.lit(1)).alias("periods"))


def best_candidate(loaded: DataFrame, amount: float = AMOUNT, max_qty: int = MAX_QTY,
                   min_volume: int = MIN_VOLUME) -> DataFrame:
    """Per date: the liquid ticker whose whole-lot purchase gives the most shares."""
    x = liquid(loaded, min_volume).withColumn("qty", lot_size(F.col("open"), amount, max_qty))
    x = x.where(F.col("qty") > 0)
    best = x.groupBy("date").agg(F.min(F.struct((-F.col("qty")).alias("nq"), "ticker", "open",
                                                 "qty")).alias("b"))
    return best.select("date", "b.ticker", "b.open", "b.qty",
                       (F.lit(amount) - F.col("b.qty") * F.col("b.open")).alias("balance"))


SPLITS = 1000  # ranges that a round of the quartile search cuts each remaining range into
LARGEST = sys.float_info.max


def _ranked_values(values: DataFrame, ranks: dict[tuple[str, float], int]) -> dict:
    """The value at each rank, counted from 1, of a column's values in ascending order.

    ``values`` holds each distinct value ``v`` of a ``column_name`` with its count ``n``, and
    ``ranks`` is keyed by (column, share).  Every round counts the values in equal ranges
    between the least and the largest that may have the rank, and goes on in the range that
    holds it.  Only these counts reach the driver, and no task holds a column.
    """
    ends = {row.column_name: (row.low, row.high) for row in values.groupBy("column_name").agg(
        F.min("v").alias("low"), F.max("v").alias("high")).collect()}
    # Least and largest value that may have the rank, and the number of values before them.
    found = {key: (*ends[key[0]], 0) for key in ranks}
    finite = lambda x: min(max(x, -LARGEST), LARGEST) if x == x else LARGEST
    v = F.greatest(F.least(F.col("v"), F.lit(LARGEST)), F.lit(-LARGEST))
    while unsettled := [key for key, (low, high, _) in found.items()
                        if not (low == high or low != low)]:
        ranges = []
        for column, share in unsettled:
            low, high, _ = found[column, share]
            # Halves, since the difference of the ends may be beyond a double.
            start, width = finite(low) / 2, finite(high) / 2 - finite(low) / 2
            place = F.floor((v / 2 - start) / (width or 1.0) * SPLITS)
            ranges.append(F.when(
                (F.col("column_name") == column) & F.col("v").between(low, high),
                F.struct(F.lit(share).alias("share"),
                         F.when(F.col("v") == low, -1).otherwise(place).alias("place"))))
        counts = values.select("column_name", "v", "n", F.explode(F.array_compact(
            F.array(*ranges))).alias("at")).groupBy("column_name", "at.share", "at.place").agg(
                F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        before = {key: found[key][2] for key in unsettled}
        for row in sorted(counts.collect(), key=lambda row: row.place):
            key = row.column_name, row.share
            if before[key] < ranks[key] <= before[key] + row.n:
                found[key] = row.low, row.high, before[key]
            before[key] += row.n
    return {key: low for key, (low, _, _) in found.items()}


def column_profile(quotes: DataFrame, cols=tuple(BAR_COLS)) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, exact quartiles and max per column.

    A quartile q is the value at rank ceil(q * n) of the n non-null values.
    """
    long = quotes.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in cols])).alias("x")).select("x.*")
    summary = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.count(F.when(F.col("v").isNull(), 1)).alias("nulls"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
        F.max("v").alias("max")).collect()
    values = checkpointed(long.where("v is not null").groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("n")))
    shares = (0.25, 0.5, 0.75)
    ranked = _ranked_values(values, {(row.column_name, share): math.ceil(share * row.n)
                                     for row in summary if row.n for share in shares})
    return quotes.sparkSession.createDataFrame(
        [(row.column_name, row.n, row.nulls, row.mean, row.stddev, row.min,
          *[ranked.get((row.column_name, share)) for share in shares], row.max) for row in summary],
        "column_name string, n bigint, nulls bigint, mean double, stddev double, min double, "
        "q25 double, q50 double, q75 double, max double")
