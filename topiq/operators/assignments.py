"""Topic assignments: cleaning, sizes, cut table and validation.

An assignment puts one content chunk into a topic at one hierarchy level
(``content_topic_clusters`` = number of topics at that level).  Coarser levels
have fewer topics; ``content_topic_ancestor`` is the chunk's topic one level up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["content_group", "line_no", "line"]
LEVEL = "content_topic_clusters"


def _pick_row():
    return F.min(F.struct(
        F.col("content_topic"),
        F.col("content_topic_ancestor").isNotNull().alias("_nn"),
        F.col("content_topic_ancestor")))


def dedupe_assignments(assign: DataFrame) -> DataFrame:
    """One assignment per (chunk, level) without checking the chunk exists."""
    a = assign.select("project_id", F.col("import_id").alias("content_group"), "line_no", "line",
                      LEVEL, "content_topic", "content_topic_ancestor")
    return (a.groupBy("project_id", *KEY, LEVEL).agg(_pick_row().alias("_w"))
            .select("project_id", *KEY, LEVEL,
                    F.col("_w.content_topic").alias("content_topic"),
                    F.col("_w.content_topic_ancestor").alias("content_topic_ancestor")))


def clean_assignments(assign: DataFrame, contents: DataFrame) -> DataFrame:
    """Assignments of existing content chunks, one row per (chunk, level).

    Repeated rows count once; conflicting rows of one chunk and level keep the
    smallest topic, then the smallest ancestor with nulls first.  The join and
    the de-duplication share one hash partitioning on the chunk key.  Assignments
    take far less room in files than in memory, so they are never broadcast.
    """
    a = assign.select(F.col("import_id").alias("content_group"), "line_no", "line",
                      LEVEL, "content_topic", "content_topic_ancestor")
    keys = contents.select("project_id", *KEY)
    joined = a.join(keys.hint("merge"), KEY, "inner")
    pick = F.min(F.struct(
        F.col("content_topic"),
        F.col("content_topic_ancestor").isNotNull().alias("_nn"),
        F.col("content_topic_ancestor")))
    return (joined.groupBy("project_id", *KEY, LEVEL).agg(pick.alias("_w"))
            .select("project_id", *KEY, LEVEL,
                    F.col("_w.content_topic").alias("content_topic"),
                    F.col("_w.content_topic_ancestor").alias("content_topic_ancestor")))


def hierarchy_sizes(clean: DataFrame) -> DataFrame:
    """Chunks per topic and level, with the topic's ancestor and group totals.

    The ancestor is the one its chunks carry most often (ties to the smaller).
    ``level_rows`` counts the chunks assigned at the level and ``total_size``
    those assigned at the coarsest level of the content group.  Windows run
    over the per-topic aggregate, which holds at most one row per topic.
    """
    per_anc = (clean.groupBy("project_id", "content_group", LEVEL, "content_topic",
                             "content_topic_ancestor").agg(F.count(F.lit(1)).alias("n")))
    topics = per_anc.groupBy("project_id", "content_group", LEVEL, "content_topic").agg(
        F.sum("n").alias("topic_size"),
        F.max_by("content_topic_ancestor",
                 F.when(F.col("content_topic_ancestor").isNotNull(),
                        F.struct(F.col("n"), -F.col("content_topic_ancestor"))))
        .alias("content_topic_ancestor"))
    lvl = Window.partitionBy("content_group", LEVEL)
    grp = Window.partitionBy("content_group")
    t = (topics.withColumn("level_rows", F.sum("topic_size").over(lvl))
         .withColumn("_coarsest", F.min(LEVEL).over(grp)))
    total = (t.where(F.col(LEVEL) == F.col("_coarsest"))
             .groupBy("content_group").agg(F.sum("topic_size").alias("total_size")))
    return (t.join(total, "content_group", "left")
            .select("project_id", "content_group", F.col(LEVEL).cast("int"),
                    F.col("content_topic").cast("int"),
                    F.col("content_topic_ancestor").cast("int"),
                    F.col("topic_size").cast("bigint"), F.col("level_rows").cast("bigint"),
                    F.coalesce("total_size", F.lit(0)).cast("bigint").alias("total_size")))


def cut_table(clean: DataFrame, levels=(20, 60, 180, 500)) -> DataFrame:
    """One row per finest topic with its most frequent label at each coarser level."""
    finest, coarser = levels[-1], list(levels[:-1])
    fine = clean.where(F.col(LEVEL) == finest).select(
        "project_id", *KEY, F.col("content_topic").alias("fine"))
    others = (clean.where(F.col(LEVEL).isin(coarser))
              .select(*KEY, LEVEL, "content_topic"))
    pairs = (fine.join(others, KEY, "left")
             .groupBy("project_id", "content_group", "fine", LEVEL, "content_topic")
             .agg(F.count(F.lit(1)).alias("n")))
    sizes = fine.groupBy("project_id", "content_group", "fine").agg(
        F.count(F.lit(1)).alias("n_chunks"))
    per_level = (pairs.where(F.col(LEVEL).isNotNull())
                 .groupBy("content_group", "fine", LEVEL).agg(
                     F.max_by("content_topic", F.struct("n", -F.col("content_topic")))
                     .alias("label"),
                     F.max("n").alias("top_n"), F.count(F.lit(1)).alias("n_labels")))
    wide = per_level.groupBy("content_group", "fine").pivot(LEVEL, coarser).agg(
        F.first("label").alias("label"), F.first("top_n").alias("top_n"),
        F.first("n_labels").alias("n_labels"))
    out = sizes.join(wide, ["content_group", "fine"], "left")
    consistent = None
    for k in coarser:
        ok = (F.col(f"{k}_n_labels") == 1) & (F.col(f"{k}_top_n") == F.col("n_chunks"))
        ok = F.coalesce(ok, F.lit(False))
        consistent = ok if consistent is None else consistent & ok
    return out.select(
        "project_id", "content_group", F.col("fine").cast("int").alias(f"k{finest}"),
        *[F.col(f"{k}_label").cast("int").alias(f"k{k}") for k in reversed(coarser)],
        F.col("n_chunks").cast("bigint"), consistent.alias("consistent"))


def orphan_assignments(assign: DataFrame, contents: DataFrame) -> DataFrame:
    """Distinct assignment rows failing a check, with the first failed reason.

    Reasons in order: no_content, out_of_range, bad_ancestor.  The coarser
    level of a row is the next smaller level present among its import's rows.
    """
    a = assign.select("project_id", F.col("import_id").alias("content_group"), "line_no",
                      "line", LEVEL, "content_topic", "content_topic_ancestor").distinct()
    levels = a.select("content_group", LEVEL).distinct()
    w = Window.partitionBy("content_group").orderBy(LEVEL)
    levels = levels.withColumn("coarser", F.lag(LEVEL).over(w))
    keys = contents.select(*KEY).withColumn("_has", F.lit(True))
    # the chunk's label at each of its levels (smallest topic where rows
    # conflict) and at the next coarser level it has a row for
    cw = Window.partitionBy(*KEY).orderBy(LEVEL)
    labels = (a.groupBy(*KEY, LEVEL).agg(F.min("content_topic").alias("_label"))
              .withColumn("up_label", F.lag("_label").over(cw)).drop("_label"))
    x = (a.join(levels, ["content_group", LEVEL], "left")
         .join(keys, KEY, "left")
         .join(labels, KEY + [LEVEL], "left"))
    topic, anc, k = F.col("content_topic"), F.col("content_topic_ancestor"), F.col(LEVEL)
    out_of_range = ((topic < 0) | (topic >= k)
                    | (anc.isNotNull() & F.col("coarser").isNotNull()
                       & ((anc < 0) | (anc >= F.col("coarser")))))
    bad_anc = (F.when(F.col("coarser").isNull(), anc.isNotNull())
               .otherwise(anc.isNull() | (F.col("up_label").isNotNull()
                                          & (anc != F.col("up_label")))))
    reason = (F.when(F.col("_has").isNull(), "no_content")
              .when(out_of_range, "out_of_range")
              .when(bad_anc, "bad_ancestor"))
    return (x.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("project_id", "content_group", "line_no", "line",
                    k.cast("int").alias(LEVEL), topic.cast("int").alias("content_topic"),
                    anc.cast("int").alias("content_topic_ancestor"), "reason"))
