"""Exact duplicates: rows grouped by a 128-bit hash of their text, then compared byte by byte.

Hashes are counted without the texts.  Texts are then moved once, and only
those whose hash occurs more than once go on: each is compared with the first
one of its group by an equi-join, which adaptive execution splits when one text
makes up a large part of the table.  No group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Text with A to Z, and no other letters, in lower case."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """The group of equal texts that each row belongs to.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the ``keep``, "smallest"
    or "largest", id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  A null text equals an empty one.
    Ids are expected to be unique; rows that repeat an id and text count each and
    are kept or dropped together.  A null id survives only where its group has no
    other.  Other columns are left out; an empty table gives no rows.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Lower-casing all letters is quicker and only makes more texts meet.
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                       F.md5(F.lower(text)).alias("hash"))
    shared = (rows.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
              .filter("n > 1").select("hash", "first_id", F.lit(True).alias("shared")))
    rows = rows.withColumn("text", normalised(F.col("text"))).join(
        shared.hint("shuffle_hash"), "hash", "left")
    rows = checkpointed(rows.select("doc_id", "hash", "first_id", "shared",
                                    F.when(F.col("shared"), F.col("text")).alias("text"),
                                    F.sha2("text", 256).alias("text_sha256")))

    members = rows.filter("shared")
    first = (members.filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .dropDuplicates(["hash"]).select("hash", F.col("text").alias("first_text")))
    # A text that differs from the first one under its hash forms a group of its own.
    compared = members.join(first, "hash").select(
        "doc_id", "hash", "text_sha256",
        F.when(F.col("text") != F.col("first_text"), F.col("text")).alias("other_text"))
    groups = compared.groupBy("hash", "other_text").agg(
        best("doc_id").alias("keep_id"), F.count("*").alias("group_size")).alias("groups")
    grouped = compared.alias("rows").join(
        groups, (F.col("rows.hash") == F.col("groups.hash"))
        & F.col("rows.other_text").eqNullSafe(F.col("groups.other_text")))

    single = rows.filter("shared is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return (grouped.select(single.columns).unionByName(single)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of each group of equal texts, the one with the preferred id.

    Of rows that repeat an id and text one stays.
    """
    own_id = lambda column: F.coalesce(F.col(column).cast("long"), F.lit(-1 << 63))
    text = normalised(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    key = ["_kept_id", "_kept_text"]
    kept = exact_groups(docs, id_column, text_column, keep).filter("kept").select(
        own_id("doc_id").alias(key[0]), F.col("text_sha256").alias(key[1]))
    return docs.withColumns({key[0]: own_id(id_column), key[1]: F.sha2(text, 256)}).join(
        kept, key, "leftsemi").dropDuplicates(key).drop(*key)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of the documents of ``folder``; the latest id stays."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
