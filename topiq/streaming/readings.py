"""Hourly sensor means maintained from a stream of readings in arrival order.

Each micro-batch adds its readings to a log partitioned by day, then computes the
hours it touched anew from all their logged readings, the latest correction of
each reading winning.  A reading therefore counts however late it arrives, and no
state has to be kept or expired.  The recomputed hours go to an idempotent change
log; the current hourly table is that log compacted per (series_id, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.operators.series import hourly_mean, latest_readings
from topiq.streaming.changelog import batch_writer, compact

READING_SCHEMA = "series_id bigint, ts timestamp, value double, received_at timestamp"


def hourly_mean_writer(log_path: str):
    """A ``foreachBatch`` function that logs readings and the hours they change."""
    readings_log = f"{log_path.rstrip('/')}/readings"

    def touched_hours(batch: DataFrame) -> DataFrame:
        touched = batch.select("series_id", F.to_date("ts").alias("day"),
                               F.date_trunc("hour", "ts").alias("hour")).distinct()
        logged = (batch.sparkSession.read
                  .schema(f"{READING_SCHEMA}, batch_id bigint, day date").parquet(readings_log)
                  .withColumn("hour", F.date_trunc("hour", "ts")))
        return hourly_mean(latest_readings(
            logged.join(touched, ["series_id", "day", "hour"], "left_semi")))

    write_hours = batch_writer(f"{log_path.rstrip('/')}/hours", touched_hours)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy("day")
         .parquet(f"{readings_log}/batch_id={batch_id}"))
        write_hours(batch, batch_id)

    return write


def run_hourly_mean_stream(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                           max_files_per_trigger: int = 1, fmt: str = "parquet") -> None:
    """Process every reading file available under ``source`` and stop.

    The checkpoint folder keeps the offsets, so a later call resumes where the
    previous one stopped.
    """
    stream = (spark.readStream.format(fmt).schema(READING_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).load(source))
    q = (stream.writeStream.foreachBatch(hourly_mean_writer(log_path))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def hourly_mean_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The current hourly means: the latest emitted row of each (series_id, hour)."""
    return compact(spark, f"{log_path.rstrip('/')}/hours", ["series_id", "hour"],
                   keep="last").select("series_id", "hour", "mean", "n", "n_null")
