"""Daily topic series and hourly sensor series: counting, gap filling, shaping.

A topic series is one (content_group, level, topic); its points are days.
Filled series are contiguous, so positions and lengths come from day
arithmetic against the series' first and last day instead of extra windows.
Calendars are generated per series with ``sequence`` + ``explode``; a series
spans a bounded stretch of time, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiq.operators.assignments import KEY, LEVEL

SERIES = ["content_group", LEVEL, "content_topic"]


def topic_daily_series(contents: DataFrame, clean: DataFrame, day_col: str = "dim_2") -> DataFrame:
    """Chunks per topic and posted day at every level (days with a chunk only)."""
    days = contents.select(*KEY, F.to_date(F.col(day_col)).alias("day")).where(
        F.col("day").isNotNull())
    a = clean.select("project_id", *KEY, LEVEL, "content_topic")
    return (a.join(days, KEY).groupBy("project_id", *SERIES, "day")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("project_id", "content_group", F.col(LEVEL).cast("int"),
                    F.col("content_topic").cast("int"), "day", F.col("count").cast("bigint")))


def series_bounds(daily: DataFrame, keys=SERIES) -> DataFrame:
    """First day, last day and filled length of each series."""
    return (daily.groupBy(*[k for k in ["project_id"] if k in daily.columns], *keys)
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .withColumn("n_points", (F.datediff("last_day", "first_day") + 1).cast("int")))


def calendar_fill(daily: DataFrame, keys=SERIES, bounds: DataFrame | None = None) -> DataFrame:
    """Every day from each series' first to last day; absent days count 0."""
    b = bounds if bounds is not None else series_bounds(daily, keys)
    grid = b.select(*[c for c in b.columns if c not in ("first_day", "last_day")],
                    F.explode(F.sequence("first_day", "last_day", F.expr("interval 1 day")))
                    .alias("day"))
    return (grid.join(daily.select(*keys, "day", "count"), [*keys, "day"], "left")
            .withColumn("filled", F.col("count").isNull())
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))


def long_series(daily: DataFrame, min_points: int = 20) -> DataFrame:
    """Gap-filled series with at least ``min_points`` days, with their length."""
    b = series_bounds(daily).where(F.col("n_points") >= min_points)
    return calendar_fill(daily, bounds=b).select(
        "project_id", "content_group", LEVEL, "content_topic", "day", "count", "n_points")


def series_level_counts(long_rows: DataFrame) -> DataFrame:
    """Long series and their rows per (content_group, level)."""
    return (long_rows.groupBy("project_id", "content_group", LEVEL)
            .agg(F.countDistinct("content_topic").alias("n_series"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("project_id", "content_group", F.col(LEVEL).cast("int"),
                    F.col("n_series").cast("bigint"), F.col("n_rows").cast("bigint")))


def temporal_split(long_rows: DataFrame, h: int = 9) -> DataFrame:
    """Mark the last ``h`` days of each series as test, the rest as train."""
    first = F.min("day").over(Window.partitionBy(*SERIES))
    pos = (F.datediff("day", first) + 1).cast("int")
    return (long_rows.withColumn("position", pos)
            .withColumn("part", F.when(F.col("position") > F.col("n_points") - h, "test")
                        .otherwise("train"))
            .select("content_group", LEVEL, "content_topic", "day", "count", "position", "part"))


def min_max_scale(filled: DataFrame) -> DataFrame:
    """Scale each series to [0, 1] by its own minimum and maximum."""
    w = Window.partitionBy(*SERIES)
    lo, hi = F.min("count").over(w), F.max("count").over(w)
    return (filled.withColumn("lo", lo).withColumn("hi", hi)
            .select("content_group", LEVEL, "content_topic", "day",
                    F.when(F.col("hi") > F.col("lo"),
                           (F.col("count") - F.col("lo")) / (F.col("hi") - F.col("lo")))
                    .otherwise(0.0).alias("scaled"),
                    F.col("lo").cast("bigint"), F.col("hi").cast("bigint")))


def sliding_sequences(scaled: DataFrame, steps: int = 10, train_share: float = 0.8) -> DataFrame:
    """Windows of ``steps`` consecutive values with the next value as target."""
    w = Window.partitionBy(*SERIES).orderBy("day")
    ahead = w.rowsBetween(0, steps - 1)
    x = (scaled.withColumn("x", F.collect_list("scaled").over(ahead))
         .withColumn("y", F.lead("scaled", steps).over(w))
         .withColumn("i", F.row_number().over(w))
         .where(F.col("y").isNotNull()))
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    return (x.withColumn("m", n)
            .select("content_group", LEVEL, "content_topic", F.col("day").alias("start_day"),
                    "x", "y",
                    F.when(F.col("i") <= F.floor(F.col("m") * train_share), "train")
                    .otherwise("test").alias("part")))


def unpivot_panel(wide: DataFrame, id_cols=("content_group", "day"), prefix: str = "k20_") -> DataFrame:
    """Wide panel (one column per class) to long rows (class, day, value)."""
    value_cols = [c for c in wide.columns if c.startswith(prefix)]
    long = wide.unpivot(list(id_cols), value_cols, "column", "value")
    return long.select(
        "content_group",
        F.substring_index("column", "_", -1).cast("int").alias("class"),
        "day", F.col("value").cast("bigint"))


# ---------------------------------------------------------------- sensors

def latest_readings(readings: DataFrame) -> DataFrame:
    """One reading per (series_id, ts): the latest correction wins.

    Ties on received_at go to the larger value, nulls last.
    """
    pick = F.max(F.struct("received_at", F.col("value").isNotNull().alias("_nn"), "value"))
    return (readings.groupBy("series_id", "ts").agg(pick.alias("_w"))
            .select("series_id", "ts", F.col("_w.value").alias("value")))


def hourly_mean(latest: DataFrame) -> DataFrame:
    """Mean per series and UTC clock hour, with counts of readings and nulls."""
    return (latest.groupBy("series_id", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("n_null")))


def hourly_filled(hourly: DataFrame) -> DataFrame:
    """Complete hourly grid per series, filled forward then backward."""
    b = hourly.groupBy("series_id").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"),
                                        F.count("mean").alias("_nn")).where("_nn > 0")
    grid = b.select("series_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour")))
                    .alias("hour"))
    g = grid.join(hourly.select("series_id", "hour", "mean"), ["series_id", "hour"], "left")
    w = Window.partitionBy("series_id").orderBy("hour")
    fwd = F.last("mean", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.first("mean", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return g.select("series_id", "hour", F.coalesce(fwd, bwd).alias("value"),
                    F.col("mean").isNull().alias("filled"))


def daily_mean(latest: DataFrame) -> DataFrame:
    """Daily means over the whole table's day range; days without data are 0.

    The day range is one aggregated row joined to every series (broadcast).
    """
    d = latest.withColumn("day", F.to_date("ts"))
    rng = d.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).withColumn("_k", F.lit(1))
    series = d.select("series_id").distinct().withColumn("_k", F.lit(1))
    grid = series.join(F.broadcast(rng), "_k").select(
        "series_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    means = d.groupBy("series_id", "day").agg(F.avg("value").alias("m"))
    return (grid.join(means, ["series_id", "day"], "left")
            .select("series_id", "day", F.coalesce("m", F.lit(0.0)).alias("mean"),
                    F.col("m").isNotNull().alias("has_data")))


def autoregression_lags(filled: DataFrame, p: int = 5, key: str = "series_id",
                        time_col: str = "hour") -> DataFrame:
    """Values with their previous p values, first difference and its p lags."""
    w = Window.partitionBy(key).orderBy(time_col)
    x = filled.withColumn("diff", F.col("value") - F.lag("value", 1).over(w))
    return x.select(key, time_col, "value",
                    F.array(*[F.lag("value", i).over(w) for i in range(1, p + 1)]).alias("lags"),
                    "diff",
                    F.array(*[F.lag("diff", i).over(w) for i in range(1, p + 1)])
                    .alias("diff_lags"))


def linear_fit(lagged: DataFrame, p: int = 3) -> DataFrame:
    """Least-squares regression of the value on its p previous values (MLlib)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = [f"lag{i}" for i in range(1, p + 1)]
    x = lagged.select("series_id", "hour", "value",
                      *[F.col("lags")[i - 1].alias(f"lag{i}") for i in range(1, p + 1)])
    x = x.dropna(subset=feats + ["value"])
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(x)
    model = LinearRegression(featuresCol="features", labelCol="value", regParam=0.0,
                             solver="normal", standardization=False).fit(data)
    b = [float(model.intercept)] + [float(c) for c in model.coefficients]
    pred = model.transform(data)
    return pred.select("series_id", "hour", "value", "prediction",
                       (F.col("value") - F.col("prediction")).alias("residual"),
                       F.array(*[F.lit(v) for v in b]).alias("b"))
