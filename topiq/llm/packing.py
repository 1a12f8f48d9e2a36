"""Packing of tokenised documents into training sequences of near-equal length.

Each task packs the documents it reads: no shuffle, and memory for one group of
windows only.  A group is dealt out by multiway differencing: every piece
starts as a partition of its own, and the two partitions with the largest
spread are merged again and again, the fullest windows of one with the emptiest
of the other.  If a window still exceeds its capacity, the group gets one
window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm.tokens import WordTokenizer, tokenizer_file

WINDOW = 4096
END_OF_DOCUMENT = 2
GROUP_WINDOWS = 128  # windows dealt out together

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def _merge(a, b, n_windows: int, children: list):
    """Merge two partial partitions (sums descending, slots), opposing their imbalances."""
    (a_sums, a_slots), (b_sums, b_slots) = a, b
    shared = max(0, len(a_sums) + len(b_sums) - n_windows)
    if shared:
        # Only the smallest sums of each side meet: the larger ones join empty windows.
        i, j = len(a_sums) - shared, len(b_sums) - shared
        met = np.arange(len(children), len(children) + shared)
        children.extend(zip(a_slots[i:].tolist(), b_slots[j:][::-1].tolist(), strict=True))
        sums = np.concatenate([a_sums[:i], a_sums[i:] + b_sums[j:][::-1], b_sums[:j]])
        slots = np.concatenate([a_slots[:i], met, b_slots[:j]])
    else:
        sums, slots = np.concatenate([a_sums, b_sums]), np.concatenate([a_slots, b_slots])
    order = np.argsort(-sums, kind="stable")
    return sums[order], slots[order]


def difference(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Partition ``sizes`` into ``n_windows`` lists of indices with near-equal sums.

    Largest first.  Ties go to the lower index, so the result is repeatable.
    """
    children: list = [None] * len(sizes)
    heap = [(-size, i, (np.array([size]), np.array([i]))) for i, size in enumerate(sizes)]
    if n_windows == 1:
        return [list(range(len(sizes)))]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        sums, slots = _merge(a, b, n_windows, children)
        least = sums[-1] if len(sums) == n_windows else 0
        heapq.heappush(heap, (int(least - sums[0]), tie, (sums, slots)))
    windows = []
    for slot in heap[0][2][1].tolist() if heap else []:
        stack, members = [slot], []
        while stack:
            node = stack.pop()
            if children[node] is None:
                members.append(node)
            else:
                stack.extend(children[node])
        windows.append(sorted(members))
    return windows


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, as few as differencing fits the sizes into."""
    n_windows = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, n_windows)
        if all(sum(sizes[i] for i in members) <= capacity for members in windows):
            return windows
        n_windows += 1


def _cut(documents: list, capacity: int) -> tuple[list, list]:
    """Full windows of long documents, and the rests, as (document, start, length)."""
    full, rests = [], []
    for i, (_, ids) in enumerate(documents):
        whole = len(ids) // capacity * capacity
        full += [(i, start, capacity) for start in range(0, whole, capacity)]
        if len(ids) > whole:
            rests.append((i, whole, len(ids) - whole))
    return full, rests


def _pack_group(documents: list, capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Rows of the pieces of one group, and how many sequences they fill."""
    full, rests = _cut(documents, capacity)
    windows = [[piece] for piece in full]
    windows += [[rests[i] for i in members]
                for members in fill_windows([length for *_, length in rests], capacity) if members]
    rows = []
    for sequence, window in enumerate(windows, first_sequence):
        offset = 0
        for i, start, length in window:
            doc_id, ids = documents[i]
            rows.append((doc_id, start, length, len(ids), sequence, offset,
                         ids[start:start + length].astype("<u4").tobytes()))
            offset += length
    columns = list(zip(*rows, strict=True))
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        names=[part.split()[0] for part in PIECES.split(", ")]), len(windows)


def pack(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = WINDOW,
         end_id: int = END_OF_DOCUMENT, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is
    that one id.  Only documents longer than a sequence are cut.  One row per
    piece: where it starts in its document, its length, the document's length,
    its sequence, its offset there, and its ids as little-endian 32-bit
    integers.  Repeated rows are packed as often as they occur.  Other columns
    of ``docs`` are ignored; an empty table gives no rows.
    """
    group_tokens = GROUP_WINDOWS * capacity

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        waiting, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = np.append(tokenizer.encode(text or ""), np.uint32(end_id))
                waiting.append((doc_id, ids))
                tokens += len(ids)
                # The last group is filled before it is split off, so none is left small.
                if tokens >= 2 * group_tokens:
                    half, size = 0, 0
                    while size < group_tokens:
                        size += len(waiting[half][1])
                        half += 1
                    out, used = _pack_group(waiting[:half], capacity, sequence)
                    waiting, tokens, sequence = waiting[half:], tokens - size, sequence + used
                    yield out
        if waiting:
            yield _pack_group(waiting, capacity, sequence)[0]

    columns = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return columns.mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents of ``folder`` lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(docs, WordTokenizer(tokenizer_file("word_bpe_49k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
