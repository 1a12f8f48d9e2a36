"""Training-data pipeline over a documents table: filter, deduplicate, mask and pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  Ids are unique but for rows
that are repeated as a whole, of which one stays.  A document without an id gets one in
the first stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm.exact_dedup import drop_exact_duplicates
from topiq.llm.near_dedup import near_duplicate_groups
from topiq.llm.packing import pack
from topiq.llm.pseudonyms import pseudonymise, session_key
from topiq.llm.quality import judged
from topiq.llm.tokens import WordTokenizer, tokenizer_file
from topiq.session import scratch_path


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose verdict is to keep them."""
    return docs.join(verdicts.filter("kept").select("doc_id"), "doc_id", "leftsemi")


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with an id from 2 ** 62 up, a hash of the other columns, where one has none.

    The id is larger than usual ones, so that of equal documents one with an own id stays.
    """
    others = [F.to_json(F.struct(*[name for name in docs.columns if name != "doc_id"]))]
    hashed = F.shiftrightunsigned(F.xxhash64(*others), 2) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), hashed))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    docs = _identified(docs)
    return _only(docs, judged(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _only(docs, near_duplicate_groups(docs))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pseudonymise(docs, session_key(spark))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs, WordTokenizer(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("personal data", masked_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed sequences' pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
