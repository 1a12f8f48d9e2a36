"""Topic jobs over assignments: sizes, cut table, validation, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.operators import assignments, clustering, describe, embed, peaks, vectors
from topiq.plans import common
from topiq.session import checkpointed
from topiq.sources import config as cfg
from topiq.sources.tables import read_table


def topic_hierarchy_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Chunks per topic and level with ancestor, level total and group total."""
    return assignments.hierarchy_sizes(common.clean_assignments(spark, base))


def topic_cut_table(spark: SparkSession, base: str) -> DataFrame:
    """Every finest topic with its label at each coarser level."""
    return assignments.cut_table(common.clean_assignments(spark, base))


def orphan_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Assignment rows without a chunk, out of range or with a wrong ancestor."""
    return assignments.orphan_assignments(read_table(spark, base, "topic_assignments"),
                                          common.content_rows(spark, base))


def export_topics(spark: SparkSession, base: str) -> DataFrame:
    """Topics as a flat table with a replayable identifier."""
    return export_rows(assignments.hierarchy_sizes(common.clean_assignments(spark, base)))


def export_rows(t: DataFrame) -> DataFrame:
    """Topic sizes as rows of the export.

    id = SHA-256 of the scope and topic key: unique, and the same on every
    rerun with the same input (unlike a random UUID).
    """
    ident = F.sha2(F.concat_ws("\u0001", "project_id", "content_group",
                               F.col("content_topic_clusters").cast("string"),
                               F.col("content_topic").cast("string")), 256)
    return t.select(ident.alias("id"), "project_id", "content_group", "content_topic_clusters",
                    "content_topic", "content_topic_ancestor", "topic_size", "total_size")


# ------------------------------------------------- samples, layers, descriptions

PROMPT_PARAMETERS = {"large": "topic_label_prompt", "medium": "topic_medium_label_prompt",
                     "small": "topic_small_label_prompt"}


def _sizes_and_inputs(spark: SparkSession, base: str):
    content = common.content_rows(spark, base)
    clean = common.clean_assignments(spark, base, content)
    # every level of the hierarchy reads the sizes, which hold one row per topic
    return content, clean, checkpointed(assignments.hierarchy_sizes(clean))


def topic_samples(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Seeded sample of up to seven chunks per topic with their joined texts."""
    content, clean, sizes = _sizes_and_inputs(spark, base)
    return describe.topic_samples(content, clean, sizes, 7, seed)


def topic_layers(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Sample texts rolled up the hierarchy: a coarser topic joins its children's."""
    content, clean, sizes = _sizes_and_inputs(spark, base)
    # Topics with topics below them get their texts from these, so theirs are not read.
    lowest = clean.join(describe.lowest_topics(sizes), describe.TOPIC, "left_semi")
    return describe.topic_layers(describe.topic_samples(content, lowest, sizes, 7, seed), sizes)


def topic_prompts(spark: SparkSession, base: str) -> DataFrame:
    """Per project, the latest large, medium and small description prompts."""
    conf = cfg.project_config(read_table(spark, base, "config_params"))
    names = list(PROMPT_PARAMETERS.values())
    wide = conf.where(F.col("parameter").isin(names)).groupBy("project_id").pivot(
        "parameter", names).agg(F.first("value"))
    return wide.select("project_id", *[F.col(v).alias(k) for k, v in PROMPT_PARAMETERS.items()])


def describe_topics(spark: SparkSession, base: str, model=None, seed: int = 42) -> DataFrame:
    """Large, medium and small descriptions of every topic, rolled up the levels."""
    content, clean, sizes = _sizes_and_inputs(spark, base)
    samples = describe.topic_samples(content, clean, sizes, 7, seed)
    return describe.describe_hierarchy(samples, sizes, topic_prompts(spark, base), model=model)


def topic_peak_days(spark: SparkSession, base: str) -> DataFrame:
    """The day each topic was discussed most, with that day's authors and terms."""
    content = checkpointed(common.content_rows(spark, base))
    return peaks.peak_days(content, checkpointed(common.clean_assignments(spark, base, content)))


def kmeans_topics(spark: SparkSession, base: str, k: int = 20, seed: int = 1) -> DataFrame:
    """Flat k-means topics of each import's chunk vectors."""
    return clustering.kmeans_topics(vectors.clean_vectors(read_table(spark, base, "chunk_vectors")),
                                    k, seed)


def build_topic_hierarchy(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Nested topics at levels 20, 60, 180 and 500 of each import's chunk vectors."""
    return clustering.topic_hierarchy(
        vectors.clean_vectors(read_table(spark, base, "chunk_vectors")), seed=seed)


def embed_contents(spark: SparkSession, base: str, model_factory=None) -> DataFrame:
    """Dense vector of every content chunk (caller's model, else hashed tf-idf)."""
    return embed.embed_contents(common.content_rows(spark, base), model_factory)


def assemble_clusterings(spark: SparkSession, base: str) -> DataFrame:
    """Per chunk and level: topic, ancestor, 2-D position and cosine distance to its topic.

    The topic's description vector is stood in for by the mean vector of its
    chunks; the position is the chunk's place on the import's principal axes.
    """
    clean_v = vectors.clean_vectors(read_table(spark, base, "chunk_vectors"))
    a = assignments.dedupe_assignments(read_table(spark, base, "topic_assignments"))
    a = a.join(clean_v.select("content_group", "line_no", "line"),
               ["content_group", "line_no", "line"], "left_semi")
    pos = vectors.project_2d(clean_v)
    score = vectors.topic_centroid_cosine(clean_v, a)
    keys = ["content_group", "line_no", "line"]
    return (a.join(pos, keys, "left")
            .join(score.select(*keys, "content_topic_clusters", "dist"),
                  keys + ["content_topic_clusters"], "left")
            .select("project_id", *keys, "content_topic_clusters", "content_topic",
                    "content_topic_ancestor", "v1", "v2", "dist"))


# Reference SQL (DuckDB) stating what the size job returns.
TOPIC_HIERARCHY_SIZES_SQL = "WITH " + common.CHUNKS_CTES_SQL + """,
anc AS (
  SELECT content_group, content_topic_clusters, content_topic, content_topic_ancestor,
         count(*) AS n
  FROM clean GROUP BY ALL),
t AS (
  SELECT content_group, content_topic_clusters, content_topic, sum(n) AS topic_size,
         arg_max(content_topic_ancestor, CAST(n AS BIGINT) * 1000000 - content_topic_ancestor)
           FILTER (WHERE content_topic_ancestor IS NOT NULL) AS content_topic_ancestor
  FROM anc GROUP BY ALL),
lv AS (SELECT content_group, content_topic_clusters, sum(topic_size) AS level_rows
       FROM t GROUP BY ALL),
tot AS (SELECT content_group, level_rows AS total_size FROM (
          SELECT *, row_number() OVER (PARTITION BY content_group
                                       ORDER BY content_topic_clusters) AS rn FROM lv)
        WHERE rn = 1),
proj AS (SELECT DISTINCT content_group, project_id FROM chunks)
SELECT p.project_id, t.content_group, t.content_topic_clusters, t.content_topic,
       t.content_topic_ancestor, t.topic_size, lv.level_rows, tot.total_size
FROM t JOIN lv USING (content_group, content_topic_clusters)
JOIN tot USING (content_group) JOIN proj p USING (content_group)
"""
