"""Bounded samples of labelled rows, the same ones on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiq.session import checkpointed

FEW_LABELS = 10_000
_RANGE = 1 << 40


def sample_ids(labelled: DataFrame, size: int, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of ``size`` rows of each label, or of all where there are fewer.

    Rows are drawn by a hash of their id.  A range of hashes that holds about four
    times the rows wanted is taken first, so that what is ranked doesn't grow with the
    table.  Rows without a label are never drawn.
    """
    rows = labelled.select("doc_id", label, F.pmod(
        F.xxhash64("doc_id"), F.lit(_RANGE)).alias("place")).filter(F.col(label).isNotNull())
    counts = checkpointed(rows.groupBy(F.col(label).alias("of_label")).count())
    # With few labels no row moves before the range is taken, however common its label is.
    few = counts.count() <= FEW_LABELS
    near = rows.join(F.broadcast(counts) if few else counts, F.col(label) == F.col("of_label")).filter(
        F.col("place") * F.col("count") <= F.lit(4.0 * size * _RANGE))
    order = Window.partitionBy(label).orderBy("place", "doc_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= size).select("doc_id", label)
