"""Byte-level BPE of whole texts by tree reduction, and back.

A text is encoded in halves, recursively.  Two encoded neighbours are joined by
encoding a window around their seam anew.  The window grows on both sides until
it ends where a non-space character meets white space: no match of the split
pattern crosses such a place, and no match looks further back, so all tokens
outside the window are those of the whole text.  Decoding is concatenation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm.tokens import ByteTokenizer, tokenizer_file

LEAF_CHARS = 4096  # longest text encoded in one go
SEAM_CHARS = 64  # first reach of the window on each side of a seam

_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")


def _last_cut(text: str) -> int:
    """Start of the shortest end of ``text`` that begins at a safe cut, else 0."""
    reach = SEAM_CHARS
    while reach < len(text):
        # One character more, to see what comes before the first place looked at.
        cuts = [match.start() for match in _SAFE_CUT.finditer(text[-reach - 1:])]
        if cuts:
            return len(text) - reach - 1 + cuts[-1]
        reach *= 2
    return 0


def _first_cut(text: str) -> int:
    """End of the shortest start of ``text`` that ends at a safe cut, else its length."""
    match = _SAFE_CUT.search(text)
    return match.start() if match else len(text)


def encode_text(text: str, encoding) -> np.ndarray:
    """Token ids of a whole text."""
    if len(text) <= LEAF_CHARS:
        return np.array(encoding.encode_ordinary(text), np.int32)
    half = len(text) // 2
    left, right = text[:half], text[half:]
    left_ids, right_ids = encode_text(left, encoding), encode_text(right, encoding)
    end, start = left[_last_cut(left):], right[:_first_cut(right)]
    before = len(left_ids) - len(encoding.encode_ordinary(end))
    after = len(encoding.encode_ordinary(start))
    seam = encoding.encode_ordinary(end + start)
    return np.concatenate([left_ids[:before], np.array(seam, np.int32), right_ids[after:]])


def decode_ids(ids: list[int], encoding) -> bytes:
    """Bytes of a list of ids: those of its first half, then those of its second half."""
    if len(ids) <= LEAF_CHARS:
        return encoding.decode_bytes(ids)
    half = len(ids) // 2
    return decode_ids(ids[:half], encoding) + decode_ids(ids[half:], encoding)


Batches = Iterator[pa.RecordBatch]


def _encode_batches(batches: Batches, tokenizer: ByteTokenizer) -> Batches:
    encoding = tokenizer.encoding
    for batch in batches:
        ids = [encode_text(text or "", encoding) for text in batch.column(1).to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The lists of a column one by one, since Python integers take much room."""
    values = column.flatten().to_numpy()
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return (values[start:end].tolist() for start, end in zip([0, *ends], ends))


def _decode_batches(batches: Batches, tokenizer: ByteTokenizer) -> Batches:
    encoding = tokenizer.encoding
    for batch in batches:
        texts = [decode_ids(ids, encoding) for ids in _lists(batch.column(1))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                         names=["doc_id", "ids", "decoded"])


def _digest_batches(batches: Batches, tokenizer: ByteTokenizer) -> Batches:
    decimal = [str(i) for i in range(max(tokenizer.ranks.values()) + 1)]
    for batch in batches:
        joined = (" ".join(map(decimal.__getitem__, ids)) for ids in _lists(batch.column(1)))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1).value_lengths().cast(pa.int64()),
            pa.array([sha256(text.encode()).hexdigest() for text in joined], pa.string()),
            pa.array([sha256(text).hexdigest() for text in batch.column(2).to_pylist()],
                     pa.string()),
        ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _id_and_text(docs: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))


def encode(docs: DataFrame, tokenizer: ByteTokenizer, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``.

    Special tokens' strings are ordinary text.  A null or empty text has no ids.
    Repeated rows are kept; other columns of ``docs`` are left out.
    """
    return _id_and_text(docs, id_column, text_column).mapInArrow(
        lambda batches: _encode_batches(batches, tokenizer), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of every row that ``encode`` gave."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode_batches(batches, tokenizer),
        "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    Texts are encoded, decoded and digested in one pass, so ids never leave the task.
    """
    tokenizer = ByteTokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))

    def digests(batches: Batches) -> Batches:
        encoded = _encode_batches(batches, tokenizer)
        return _digest_batches(_decode_batches(encoded, tokenizer), tokenizer)

    return _id_and_text(spark.read.parquet(f"{folder}/documents.parquet")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
