"""Token counts of whole texts, most words being known to be one token.

Before any text is read, every string of the vocabulary is encoded alone: those
that give a single token are proven whole.  A text is split as the tokenizer
splits it, each part that is a whole token counts as one, and only the other
parts are merged, once for as long as they are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm.tokens import VocabularyTokenizer, tokenizer_file

LIMIT = 512  # tokens a document may have before it counts as over the limit


def whole_tokens(tokenizer: VocabularyTokenizer) -> list[str]:
    """The strings of the vocabulary that are encoded as one token when they stand alone."""
    encoding, whole = tokenizer.encoding, []
    for token in tokenizer.ranks:
        try:
            text = token.decode()
        except UnicodeDecodeError:  # a part of a character is never a part of a split text
            continue
        if len(encoding.encode_ordinary(text)) == 1:
            whole.append(text)
    return whole


class PartCounts(dict):
    """Number of tokens of each part of a split text."""

    LARGEST = 1 << 17  # parts remembered besides the whole tokens
    LONGEST = 64  # characters of a part that is remembered

    def __init__(self, whole: list[str], encoding):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.encoding = whole, encoding

    def __missing__(self, part: str) -> int:
        count = len(self.encoding.encode_ordinary(part))
        if len(part) <= self.LONGEST:
            if len(self) >= len(self.whole) + self.LARGEST:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[part] = count
        return count


def count_tokens(docs: DataFrame, tokenizer: VocabularyTokenizer, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    The string of a special token inside a text counts as that one token, and the
    text around it is encoded by itself.  Null and empty texts have no tokens.
    Repeated rows and null ids are kept; other columns of ``docs`` are left out.
    """
    whole = whole_tokens(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        parts = regex.compile(tokenizer.PATTERN)
        special = re.compile("|".join(map(re.escape, tokenizer.special)) or r"(?!)")
        counts = PartCounts(whole, tokenizer.encoding)
        for batch in batches:
            totals = []
            for text in batch.column(2):
                between = special.split(text.as_py())
                totals.append(len(between) - 1 + sum(
                    sum(map(counts.__getitem__, parts.findall(piece))) for piece in between))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text")).mapInArrow(
                           counted, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document of ``folder``, and whether it exceeds ``LIMIT``."""
    tokenizer = VocabularyTokenizer(tokenizer_file("byte_bpe_50k.json"))
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
