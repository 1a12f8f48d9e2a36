"""The import pipeline fed by a stream of post rows in arrival order.

Each micro-batch is turned into content chunks exactly as the batch job does,
with the attachments read whole at that batch.  Chunks are written to an
idempotent change log and the content table is the log compacted per
(content_group, line_no, line), the first delivery winning: a post delivered
again later leaves its chunks unchanged.  Posts whose import has no valid
configuration yet are logged as they are and become contents as soon as there is
one.  Dimension-value counts are computed from the compacted chunks, so they
always equal the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiq.operators import contents
from topiq.sources.config import resolve_import_config
from topiq.streaming.changelog import batch_writer, compact

POST_SCHEMA = ("project_id string, import_id string, line_no bigint, original_id string, "
               "text string, author string, posted_at string, lang string, "
               "imported_at timestamp")
KEY = ["content_group", "line_no", "line"]


def run_import_stream(spark: SparkSession, source: str, attachments_path: str, log_path: str,
                      checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Import every post file available under ``source`` and stop (resumable)."""

    def config() -> DataFrame:
        return resolve_import_config(spark.read.parquet(attachments_path))

    write_chunks = batch_writer(f"{log_path}/chunks",
                                lambda batch: contents.content_chunks(batch, config()))
    write_waiting = batch_writer(
        f"{log_path}/waiting",
        lambda batch: batch.join(config().where("attachment_id is not null"), "import_id",
                                 "left_anti"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_chunks(batch, batch_id)
        write_waiting(batch, batch_id)

    stream = (spark.readStream.schema(POST_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def content_table(spark: SparkSession, log_path: str, attachments_path: str) -> DataFrame:
    """Current content chunks: one row per key, from its first delivery.

    Waiting posts are read with the configurations that ``attachments_path`` holds now.
    """
    waiting = compact(spark, f"{log_path}/waiting", ["import_id", "line_no"], keep="first")
    late = contents.content_chunks(
        waiting, resolve_import_config(spark.read.parquet(attachments_path)))
    done = compact(spark, f"{log_path}/chunks", KEY, keep="first")
    # A line delivered again after its configuration came is in both.
    late = late.join(done, KEY, "left_anti")
    rows = done.unionByName(late, allowMissingColumns=True)
    return rows.select("project_id", *KEY, "original_id", "content",
                       *[f"dim_{k}" for k in contents.dimension_numbers(rows)])


def dimension_table(spark: SparkSession, log_path: str, attachments_path: str) -> DataFrame:
    """Dimension values and counts over the current content chunks."""
    return contents.dimension_values(content_table(spark, log_path, attachments_path))
