"""Topic descriptions written by an outside text model, exchanged as files.

Requests go out as files with an id each, and the model's raw replies come back in any
order.  A raw reply repeats its request between the model's own marks; since the request
is known, exactly that beginning is cut off, whatever marks its text may hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiq.operators.terms import TOPIC
from topiq.session import checkpointed

SIZES = {"large": "topic_label_prompt", "medium": "topic_medium_label_prompt",
         "small": "topic_small_label_prompt"}
BEFORE, BETWEEN, END = "<|user|>\n", "\n<|assistant|>\n", "</s>"
ATTEMPTS = 3

# Sends the request files of one folder to the model and has its replies written to another:
# requests have the columns id and request, replies id and raw.
Ask = Callable[[str, str], None]


def prompt_texts(config: DataFrame) -> DataFrame:
    """The three prompts of each project (folded parameters); null where one is missing.

    A JSON string counts as the text it holds.
    """
    parsed = F.try_parse_json("value")
    kind = F.schema_of_variant(parsed)
    text = (F.when(F.col("value_is_json") & (kind == "STRING"),
                   F.try_variant_get(parsed, "$", "string"))
            .when(F.col("value_is_json") & (kind == "VOID"), None).otherwise(F.col("value")))
    names = list(SIZES.values())
    return config.groupBy("project_id").agg(*[
        F.max(F.when(F.col("parameter") == name, text)).alias(size)
        for size, name in zip(SIZES, names)])


def projects_without_prompt(prompts: DataFrame, topics: DataFrame) -> DataFrame:
    """Projects with topics that lack one of the three prompts, and so get no descriptions."""
    whole = prompts.where(" and ".join(f"{size} is not null" for size in SIZES))
    return topics.select("project_id").distinct().join(whole, "project_id", "left_anti")


def reply_text(raw: Column, request: Column) -> Column:
    """The model's answer alone; null if ``raw`` doesn't repeat the request or isn't finished."""
    start = F.concat(F.lit(BEFORE), request, F.lit(BETWEEN))
    length = F.char_length(raw) - F.char_length(start) - len(END)
    return F.when(F.startswith(raw, start) & F.endswith(raw, F.lit(END)) & (length >= 0),
                  F.substr(raw, F.char_length(start) + 1, length))


def replies(requests: DataFrame, folder: str, ask: Ask) -> DataFrame:
    """``requests`` (id, request) with the model's ``reply``, null where none was usable.

    Only requests without a usable reply are sent again, ``ATTEMPTS`` times in all.
    """
    spark, found, left = requests.sparkSession, None, requests
    for attempt in range(ATTEMPTS):
        out, back = f"{folder}/requests-{attempt}", f"{folder}/replies-{attempt}"
        left.select("id", "request").write.json(out)
        ask(out, back)
        raw = spark.read.schema("id string, raw string").json(back)
        answers = checkpointed(left.select("id", "request").join(raw, "id").select(
            "id", reply_text(F.col("raw"), F.col("request")).alias("reply")).where(
                "reply is not null").groupBy("id").agg(F.min("reply").alias("reply")))
        found = answers if found is None else found.unionByName(answers)
        left = checkpointed(left.join(answers, "id", "left_anti"))
        if left.isEmpty():
            break
    return requests.join(found, "id", "left")


def described_topics(topics: DataFrame, prompts: DataFrame, folder: str, ask: Ask) -> DataFrame:
    """Requests and replies of every topic (``text``) in three sizes.

    The large description is asked for the topic's text, each smaller one for the reply
    before it.  Topics of projects that lack a prompt give no rows.
    """
    whole = prompts.where(" and ".join(f"{size} is not null" for size in SIZES))
    current = topics.select("project_id", *TOPIC, F.col("text").alias("content")).join(
        whole, "project_id")
    rows = None
    for size in SIZES:
        request = F.concat(F.col(size), F.lit(": "), F.col("content"))
        key = F.sha2(F.to_json(F.struct(*TOPIC, F.lit(size).alias("size"))), 256)
        asked = checkpointed(current.withColumns({"id": key, "request": request}).where(
            "request is not null"))
        answered = checkpointed(replies(asked, f"{folder}/{size}", ask))
        part = answered.select("project_id", *TOPIC, F.lit(size).alias("size"), "request", "reply")
        rows = part if rows is None else rows.unionByName(part)
        current = answered.withColumn("content", F.col("reply")).drop("id", "request", "reply")
    return rows
