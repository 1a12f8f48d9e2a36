"""An idempotent change log as the sink of a streaming job.

Each micro-batch writes its rows under ``<path>/batch_id=<n>``.  A batch that
is replayed after a restart (Structured Streaming replays the last uncommitted
batch with the same id) overwrites only its own folder, so no row is lost or
doubled.  The current table is the log compacted per key: the row of the
latest batch wins (``keep='last'``) or of the first (``keep='first'``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame]
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def compact(spark: SparkSession, path: str, keys: Sequence[str], keep: str = "last") -> DataFrame:
    """The current rows: one per key, from the latest (or first) batch holding it."""
    log = spark.read.option("mergeSchema", True).parquet(path)
    cols = [c for c in log.columns if c != "batch_id"]
    order = F.col("batch_id") if keep == "last" else -F.col("batch_id")
    pick = F.max_by(F.struct(*[c for c in cols if c not in keys]), order)
    return log.groupBy(*keys).agg(pick.alias("_r")).select(*keys, "_r.*")
