"""Session settings suited to the jobs of this library."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "topiq", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or get a session with the library defaults (caller's ``conf`` wins)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names a shared folder and is used as given.  Only
    when it is unset (local runs, tests) a fresh private folder is made.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="topiq-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate written table under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, name)


def checkpointed(df):
    """``df`` written once to the checkpoint folder and read back.

    Used where one intermediate feeds several branches of a plan: it is
    computed once, and its lineage is cut so a lost executor re-reads it
    rather than recomputing everything before it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *cols):
    """``df`` hash-partitioned on ``cols`` into the session's shuffle partition count.

    Used before Python-heavy groups.  Adaptive execution merges shuffle
    partitions by bytes, and a few small input rows (a series of daily counts)
    may stand for much CPU work, so the layout is fixed by count instead; the
    grouping that follows reuses it without another shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)
