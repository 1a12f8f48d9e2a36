"""Inputs shared by the jobs, each derived from the Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiq.operators import assignments, contents
from topiq.sources.config import resolve_import_config
from topiq.sources.tables import read_table


def posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "posts")


def config(spark: SparkSession, base: str) -> DataFrame:
    """Each import's valid configuration (see ``resolve_import_config``)."""
    return resolve_import_config(read_table(spark, base, "attachments"))


def content_rows(spark: SparkSession, base: str) -> DataFrame:
    """Normalised content chunks of every configured import."""
    return contents.content_chunks(posts(spark, base), config(spark, base))


def clean_assignments(spark: SparkSession, base: str,
                      content: DataFrame | None = None) -> DataFrame:
    """Topic assignments of existing content chunks, one per chunk and level."""
    c = content if content is not None else content_rows(spark, base)
    return assignments.clean_assignments(read_table(spark, base, "topic_assignments"), c)


# Reference SQL (DuckDB dialect) over views named after the tables.  These
# common table expressions state the import rules in plain SQL; the tests use
# them to check the DataFrame jobs.  They cover the three date patterns the
# exports use and read mapping entries by position (text, original id,
# author, date, language).
CONFIG_CTES_SQL = """
att AS (
  SELECT *, CASE WHEN json_valid(params) AND json_type(params) = 'OBJECT'
                 THEN COALESCE(json_type(params, '$.format') = 'OBJECT'
                               AND json_type(params, '$.mapping') = 'ARRAY', false)
                 ELSE false END AS valid
  FROM attachments),
cfg AS (
  SELECT import_id, project_id, attachment_id, params,
         json_extract_string(params, '$.mapping[1].input') AS orig_col,
         json_extract_string(params, '$.mapping[3].format') AS date_pattern
  FROM (SELECT *, row_number() OVER (PARTITION BY import_id
                                     ORDER BY created_at DESC, attachment_id DESC) AS rn
        FROM att WHERE valid)
  WHERE rn = 1),
posts_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY import_id, line_no ORDER BY imported_at) AS rn
    FROM posts) WHERE rn = 1),
dated AS (
  SELECT p.*, c.attachment_id IS NOT NULL AS has_config, c.orig_col,
    CASE
      WHEN c.date_pattern IN ('dd/MM/yyyy HH:mm', 'dd/MM/yyyy hh:mm')
           AND regexp_full_match(p.posted_at, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
        THEN CAST(try_strptime(p.posted_at, '%d/%m/%Y %H:%M') AS DATE)
      WHEN c.date_pattern = 'yyyy-MM-dd HH:mm:ss'
           AND regexp_full_match(p.posted_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
        THEN CAST(try_strptime(p.posted_at, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS day
  FROM posts_d p LEFT JOIN cfg c USING (import_id))
"""

CHUNKS_CTES_SQL = CONFIG_CTES_SQL + """,
chunks AS (
  SELECT d.project_id, d.import_id AS content_group, d.line_no, CAST(g.i AS INTEGER) AS line,
         CASE WHEN d.orig_col <> '' THEN d.original_id ELSE CAST(d.line_no AS VARCHAR) END
           AS original_id,
         substr(d.text, CAST(g.i * 3072 + 1 AS BIGINT), 3072) AS content,
         d.author AS dim_1, strftime(d.day, '%Y-%m-%d') AS dim_2, d.lang AS dim_3
  FROM dated d, LATERAL (SELECT unnest(range(0, CAST(ceil(length(d.text) / 3072.0) AS BIGINT)))
                         AS i) g
  WHERE d.has_config AND length(d.text) > 0),
clean AS (
  SELECT c.project_id, a.import_id AS content_group, a.line_no, a.line,
         a.content_topic_clusters,
         min(a.content_topic) AS content_topic,
         arg_min_null(a.content_topic_ancestor,
                 CAST(a.content_topic AS BIGINT) * 10000000
                 + COALESCE(a.content_topic_ancestor + 1, 0))
           AS content_topic_ancestor
  FROM topic_assignments a
  JOIN chunks c ON c.content_group = a.import_id AND c.line_no = a.line_no AND c.line = a.line
  GROUP BY ALL),
dims AS (
  SELECT project_id, content_group, line_no, line, 1 AS dimension, dim_1 AS value FROM chunks
  UNION ALL SELECT project_id, content_group, line_no, line, 2, dim_2 FROM chunks
  UNION ALL SELECT project_id, content_group, line_no, line, 3, dim_3 FROM chunks)
"""
