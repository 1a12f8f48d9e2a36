"""Topic samples, hierarchy roll-up of texts, and topic descriptions.

Descriptions are written by a *describer*.  The in-box describer is
extractive and runs on built-in functions: the large description is the
sentence of the topic's text that holds most of its leading terms, the medium
one its ten leading terms, the small one its three leading terms.  A caller
can pass a model instead (any ``(prompts, texts) -> texts`` function over
pandas Series); it runs in Arrow batches through a pandas UDF and is applied
as a cascade large -> medium -> small, each from the previous description.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiq.functions.text import word_terms
from topiq.operators.assignments import KEY, LEVEL
from topiq.session import checkpointed

TOPIC = ["content_group", LEVEL, "content_topic"]
JOINER = " . "


def topic_samples(contents: DataFrame, clean: DataFrame, sizes: DataFrame, n: int = 7,
                  seed: int = 42) -> DataFrame:
    """Seeded sample of up to n chunks per topic, texts joined in (line_no, line) order.

    The draw ranks chunks by a seeded hash of their key, so it is uniform,
    replayable and independent of partitioning.  ``row_number() <= n`` is
    planned as a group limit that also runs before the shuffle, so a huge topic
    sends only n rows per task.
    """
    a = clean.select(*KEY, LEVEL, "content_topic")
    r = F.xxhash64(F.lit(seed), "content_group", LEVEL, "line_no", "line")
    w = Window.partitionBy(*TOPIC).orderBy(r, "line_no", "line")
    picked = (a.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
              .join(contents.select(*KEY, "content"), KEY))
    agg = picked.groupBy(*TOPIC).agg(
        F.count(F.lit(1)).alias("n_sampled"),
        F.array_sort(F.collect_list(F.struct("line_no", "line", "content"))).alias("_s"))
    return (sizes.join(agg, TOPIC)
            .select("project_id", "content_group", F.col(LEVEL).cast("int"),
                    F.col("content_topic").cast("int"), F.col("n_sampled").cast("int"),
                    "topic_size", "total_size",
                    F.concat_ws(JOINER, F.transform("_s", lambda x: x["content"])).alias("text")))


def lowest_topics(sizes: DataFrame, levels: Sequence[int] = (20, 60, 180, 500)) -> DataFrame:
    """Topics without a finer topic below them, whose own samples a roll-up starts from."""
    levels = sorted(levels)
    coarser = F.create_map(*[F.lit(x) for pair in zip(levels[1:], levels) for x in pair])
    parents = sizes.select("content_group", coarser[F.col(LEVEL)].alias(LEVEL),
                           F.col("content_topic_ancestor").alias("content_topic"))
    return sizes.select(*TOPIC).join(parents, TOPIC, "left_anti")


def roll_up(leaf: DataFrame, sizes: DataFrame, levels: Sequence[int], text_col: str = "text"
            ) -> DataFrame:
    """Texts per topic at every level: a coarser topic joins its children's texts.

    ``leaf``: TOPIC + text_col at the finest level.  Each pass reads the finished
    finer level, so finer levels complete before the coarser ones.  A topic
    with no children keeps its own leaf text when it has one.
    """
    levels = sorted(levels, reverse=True)
    s = sizes.select("project_id", *TOPIC, "content_topic_ancestor", "topic_size")
    leaf = checkpointed(leaf)  # every level reads it
    finest = levels[0]
    # each finished level is written once: the next level and the final union
    # both read it, so nothing finer is recomputed per coarser level
    cur = checkpointed(s.where(F.col(LEVEL) == finest)
                       .join(leaf.select(*TOPIC, text_col), TOPIC)
                       .withColumn("n_parts", F.lit(1)))
    out = [cur]
    for lvl in levels[1:]:
        kids = (cur.groupBy("content_group", F.col("content_topic_ancestor").alias("content_topic"))
                .agg(F.array_sort(F.collect_list(F.struct("content_topic", text_col)))
                     .alias("_k"), F.sum("n_parts").alias("_np")))
        own = leaf.where(F.col(LEVEL) == lvl).select(
            "content_group", "content_topic", F.col(text_col).alias("_own"))
        nxt = (s.where(F.col(LEVEL) == lvl)
               .join(kids, ["content_group", "content_topic"], "left")
               .join(own, ["content_group", "content_topic"], "left")
               .select("project_id", *TOPIC, "content_topic_ancestor", "topic_size",
                       F.coalesce(F.when(F.col("_k").isNotNull(), F.concat_ws(
                           JOINER, F.transform("_k", lambda x: x[text_col]))),
                           F.col("_own")).alias(text_col),
                       F.coalesce(F.col("_np"), F.lit(1)).cast("int").alias("n_parts"))
               .where(F.col(text_col).isNotNull()))
        nxt = checkpointed(nxt)
        out.append(nxt)
        cur = nxt
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def topic_layers(samples: DataFrame, sizes: DataFrame, levels=(20, 60, 180, 500)) -> DataFrame:
    """Roll the finest sample texts up the hierarchy, with part and character counts."""
    leaf = samples.select(*TOPIC, "text")
    r = roll_up(leaf, sizes, levels)
    return r.select("project_id", "content_group", F.col(LEVEL).cast("int"),
                    F.col("content_topic").cast("int"),
                    F.col("content_topic_ancestor").cast("int"), "topic_size",
                    F.col("n_parts").cast("int"),
                    F.length("text").cast("bigint").alias("text_chars"), "text")


# ------------------------------------------------------------- describers

SENTENCE_SPLIT = r"(?<=[.!?])\s+|\s+\.\s+|\n+"


def extractive_descriptions(df: DataFrame, text_col: str = "text", n_terms: int = 10
                            ) -> DataFrame:
    """Large, medium and small extractive descriptions of each row's text."""
    terms = word_terms(F.col(text_col), 3)
    with_id = df.withColumn("_tid", F.xxhash64(*TOPIC))
    counts = (with_id.select("_tid", F.explode(terms).alias("term"))
              .groupBy("_tid", "term").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("_tid").orderBy(F.col("n").desc(), "term")
    top = (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n_terms)
           .groupBy("_tid").agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
           .select("_tid", F.transform("_t", lambda x: x["term"]).alias("top_terms")))
    x = with_id.join(top, "_tid", "left").withColumn(
        "top_terms", F.coalesce("top_terms", F.array().cast("array<string>")))
    sentences = F.filter(F.split(F.col(text_col), SENTENCE_SPLIT), lambda s: F.length(F.trim(s)) > 0)
    scored = F.transform(sentences, lambda s: F.struct(
        F.size(F.filter(word_terms(s, 3), lambda t: F.array_contains(F.col("top_terms"), t)))
        .alias("score"), (-F.length(s)).alias("short"), s.alias("s")))
    best = F.array_max(scored)["s"]
    return (x.withColumn("description", F.trim(best))
            .withColumn("medium_description", F.concat_ws(", ", "top_terms"))
            .withColumn("small_description", F.concat_ws(" ", F.slice("top_terms", 1, 3)))
            .drop("_tid", "top_terms"))


def model_descriptions(df: DataFrame, model: Callable[[pd.Series, pd.Series], pd.Series],
                       prompts: Sequence[Column], text_col: str = "text") -> DataFrame:
    """Cascade large -> medium -> small with a caller's model in a pandas UDF."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def run(prompt: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series(model(prompt, text)).astype(object)

    large = df.withColumn("description", run(prompts[0], F.col(text_col)))
    medium = large.withColumn("medium_description", run(prompts[1], F.col("description")))
    return medium.withColumn("small_description", run(prompts[2], F.col("medium_description")))


def describe_hierarchy(samples: DataFrame, sizes: DataFrame, prompts: DataFrame | None = None,
                       levels=(20, 60, 180, 500), model=None) -> DataFrame:
    """Descriptions at every level; a coarser topic is described from its children's.

    ``prompts``: optional (project_id, large, medium, small) prompt texts; they
    are carried on the rows and handed to the model when one is given.
    """
    levels = sorted(levels, reverse=True)
    s = sizes.select("project_id", *TOPIC, "content_topic_ancestor", "topic_size", "total_size")
    cur_in = samples.select("project_id", *TOPIC, "text")
    if prompts is not None:
        cur_in = cur_in.join(prompts, "project_id", "left")
    else:
        cur_in = cur_in.select("*", *[F.lit(None).cast("string").alias(c)
                                      for c in ("large", "medium", "small")])
    cur_in = checkpointed(cur_in)  # every level reads it

    def describe(x: DataFrame) -> DataFrame:
        if model is None:
            return extractive_descriptions(x)
        return model_descriptions(x, model, [F.col("large"), F.col("medium"), F.col("small")])

    # each described level is written once (a model runs once per topic):
    # the next level and the final union both read it
    cur = checkpointed(describe(cur_in.where(F.col(LEVEL) == levels[0])).join(
        s.select(*TOPIC, "content_topic_ancestor"), TOPIC))
    out = [cur]
    for lvl in levels[1:]:
        kids = (cur.groupBy("project_id", "content_group",
                            F.col("content_topic_ancestor").alias("content_topic"),
                            "large", "medium", "small")
                .agg(F.array_sort(F.collect_list(F.struct("content_topic", "description")))
                     .alias("_k"))
                .select("project_id", "content_group", "content_topic", "large", "medium",
                        "small", F.concat_ws(JOINER, F.transform("_k", lambda k: k["description"]))
                        .alias("text"))
                .withColumn(LEVEL, F.lit(lvl)))
        # A topic without a described child is described from its own sample.
        alone = cur_in.where(F.col(LEVEL) == lvl).join(
            kids.select("content_group", "content_topic"), ["content_group", "content_topic"],
            "left_anti")
        kids = kids.unionByName(alone)
        cur = checkpointed(describe(kids).join(s.select(*TOPIC, "content_topic_ancestor"), TOPIC))
        out.append(cur)
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return (res.join(s.select(*TOPIC, "topic_size", "total_size"), TOPIC)
            .select("project_id", "content_group", F.col(LEVEL).cast("int"),
                    F.col("content_topic").cast("int"),
                    F.col("content_topic_ancestor").cast("int"), "topic_size", "total_size",
                    "description", "medium_description", "small_description"))
