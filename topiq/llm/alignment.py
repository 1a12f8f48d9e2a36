"""Alignment of the tokens that two tokenizers give the same text.

Both tokenizers read a whole text first.  Wherever a token of each ends and the
next one begins with a space, the text is cut: the tokens between two such
anchors, usually one word, form a window that is aligned by itself.  Words repeat,
so a window is aligned once and looked up by its token ids from then on.

How many documents link two token ids is a statistic of the whole corpus.  To
bring it back to the documents without one row per document and link, documents
are dealt into blocks of bounded size: only the distinct links of a block meet the
corpus-wide counts, and the answers return to the block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiq.llm.tokens import PieceTokenizer, VocabularyTokenizer, tokenizer_file
from topiq.session import scratch_path

BLOCK_LINKS = 1 << 20  # distinct links per document, summed over a block
CHUNK_CHARS = 1 << 20  # of texts aligned in one go


def interleaved(first: np.ndarray, second: np.ndarray, first_cuts: np.ndarray,
                second_cuts: np.ndarray) -> np.ndarray:
    """Parts of two arrays in turn; the cuts hold the start of each part, and the end."""
    both = np.empty(len(first) + len(second), first.dtype)
    both[np.arange(len(first)) + np.repeat(second_cuts[:-1], np.diff(first_cuts))] = first
    both[np.arange(len(second)) + np.repeat(first_cuts[1:], np.diff(second_cuts))] = second
    return both


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + length`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Windows:
    """Aligned windows of token ids, numbered in the order in which they were first met.

    A group of tokens ends where tokens of both lists end; overlapping tokens are
    linked.  Of each window the groups are kept as text (``a1,a2|b1;a3|b2;``), and the
    links as numbers (``a << 32 | b``).  Token ids of the second list are held behind
    those of the first, so that the ids of a window in one run tell both lists apart.
    """

    LARGEST = 1 << 21  # links remembered

    def __init__(self, first_bytes: list[bytes], second_bytes: list[bytes]):
        tokens = [*first_bytes, *second_bytes]
        self.second_from = len(first_bytes)
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.after_space = np.array([token[:1] == b" " for token in tokens])
        # Each id as text within a group, and as the last one of its list there.
        ids = [*range(len(first_bytes)), *range(len(second_bytes))]
        lasts = "|" * len(first_bytes) + ";" * len(second_bytes)
        self.written = [f"{i}," for i in ids] + [f"{i}{last}" for i, last in zip(ids, lasts)]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.group_counts = np.empty(0, np.int64)
        self.link_cuts = np.zeros(1, np.int64)
        self.links = np.empty(0, np.int64)

    def _learn(self, first: np.ndarray, second: np.ndarray, first_cuts: np.ndarray,
               second_cuts: np.ndarray) -> None:
        """Align windows that were not met before."""
        ends = [np.cumsum(self.sizes[ids]) for ids in (first, second)]
        # Between two neighbouring ends of either list lies one overlap of two tokens.
        overlaps = np.union1d(*ends)
        places = [np.searchsorted(own, overlaps) for own in ends]
        links = first[places[0]] << 32 | second[places[1]] - self.second_from
        shared = (ends[0][places[0]] == overlaps) & (ends[1][places[1]] == overlaps)
        lasts = [own[shared] for own in places]  # tokens that end a group
        for ids, last in zip((first, second), lasts):
            ids[last] += len(self.sizes)
        tokens = interleaved(first, second, *(np.append(0, last + 1) for last in lasts))
        words = list(map(self.written.__getitem__, tokens.tolist()))
        cuts = (first_cuts + second_cuts).tolist()
        self.texts += ["".join(words[i:j]) for i, j in zip(cuts, cuts[1:])]
        window_ends = np.searchsorted(overlaps, ends[0][first_cuts[1:] - 1]) + 1
        groups = np.cumsum(shared)[window_ends - 1]
        self.group_counts = np.append(self.group_counts, np.diff(groups, prepend=0))
        self.link_cuts = np.append(self.link_cuts, len(self.links) + window_ends)
        self.links = np.append(self.links, links)

    def of(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows of two token lists over the same bytes, and their first tokens."""
        if len(self.links) > self.LARGEST:
            self.clear()
        if not len(first):
            return first, first
        second = second + self.second_from
        first_ends, second_ends = (np.cumsum(self.sizes[ids]) for ids in (first, second))
        starts = np.flatnonzero(self.after_space[first[1:]]) + 1
        places = np.searchsorted(second_ends, first_ends[starts - 1])
        shared = second_ends[places] == first_ends[starts - 1]
        first_cuts = np.concatenate([[0], starts[shared], [len(first)]])
        second_cuts = np.concatenate([[0], places[shared] + 1, [len(second)]])

        ids = interleaved(first, second, first_cuts, second_cuts).astype(np.uint32).tobytes()
        cuts = (4 * (first_cuts + second_cuts)).tolist()
        windows = [ids[i:j] for i, j in zip(cuts, cuts[1:])]
        known = len(self.numbers)
        numbers = np.array([self.numbers.setdefault(window, len(self.numbers))
                            for window in windows], np.int64)
        found, places = np.unique(numbers, return_index=True)
        new = places[found >= known]
        if len(new):
            counts = [np.diff(own)[new] for own in (first_cuts, second_cuts)]
            self._learn(first[spans(first_cuts[new], counts[0])],
                        second[spans(second_cuts[new], counts[1])],
                        *(np.append(0, np.cumsum(count)) for count in counts))
        return numbers, first_cuts[:-1]

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of a text's windows, each once, and how often they occur."""
        starts = self.link_cuts[numbers]
        links = self.links[spans(starts, self.link_cuts[numbers + 1] - starts)]
        return np.unique(links, return_counts=True)


def _chunks(texts: pa.StringArray, chars: int) -> Iterator[list[str]]:
    """The texts in runs of about ``chars`` characters; null texts are empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


PLAIN_TYPES = [pa.int64(), pa.bool_(), *[pa.int64()] * 5, pa.string()]
ALIGNED = ("block long, is_sum boolean, doc_id long, n_a long, n_b long, n_groups long, "
           "n_links long, groups_sha256 string, links array<long>, times array<long>")
DIGESTS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ``ALIGNED``, whose last two values are arrays."""
    *plain, links, times = zip(*rows)
    ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, plain, PLAIN_TYPES),
         *(pa.ListArray.from_arrays(ends, np.concatenate(lists)) for lists in (links, times))],
        names=[field.split()[0] for field in ALIGNED.split(", ")])


def align(docs: DataFrame, first: VocabularyTokenizer, second: PieceTokenizer,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's alignment, in blocks, and one row that sums up each block.

    A document's row holds its numbers of tokens, groups and links, the digest of its
    groups, and its distinct ``links`` with how many ``times`` each occurs.  In the row
    of a block, ``times`` is the number of its documents that hold a link.
    """
    first_bytes = [b""] * (max(first.ranks.values()) + 1)
    for token, rank in first.ranks.items():
        first_bytes[rank] = token

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        second_bytes = second.token_bytes()
        windows = Windows(first_bytes, second_bytes)
        encoding, encode_pieces = first.encoding, second.processor.encode
        nothing = np.empty(0, np.int64)
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
            """Ids by both tokenizers; none if either of them does not spell the text."""
            content = " " + text
            ids, pieces = encoding.encode_ordinary(content), encode_pieces(text)
            spelt = encoding.decode_bytes(ids), b"".join(map(second_bytes.__getitem__, pieces))
            if not text or {*spelt} != {content.encode()}:
                return nothing, nothing
            return np.array(ids, np.int64), np.array(pieces, np.int64)

        def summed() -> pa.RecordBatch:
            links, times = np.unique(np.concatenate(held), return_counts=True)
            return _rows([(block, True, None, 0, 0, 0, 0, "", links, times)])

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in _chunks(batch.column(1), CHUNK_CHARS):
                both = [tokens(text) for text in texts]
                numbers, starts = windows.of(*map(np.concatenate, zip(*both)))
                cuts = np.searchsorted(starts, np.cumsum([0, *(len(a) for a, _ in both)]))
                rows = []
                for (a, b), start, end in zip(both, cuts, cuts[1:]):
                    own = numbers[start:end]
                    links, times = windows.links_of(own)
                    groups = "".join(map(windows.texts.__getitem__, own.tolist()))[:-1].encode()
                    rows.append((block, False, next(ids), len(a), len(b),
                                 int(windows.group_counts[own].sum()), int(times.sum()),
                                 sha256(groups).hexdigest() if groups else "", links, times))
                    held.append(links)
                    size += len(links)
                yield _rows(rows)
                if size >= BLOCK_LINKS:
                    yield summed()
                    block, held, size = block + 1, [], 0
        if held:
            yield summed()

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(aligned, ALIGNED)


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """The documents of ``align`` with what the corpus says about their links.

    A link's count is the number of documents that hold it.  ``count_sum`` adds it up
    over a document's links, and ``n_best`` is the number of its links whose count is
    the highest of their first token.  ``aligned`` is read more than once and should be
    a stored table.
    """
    in_blocks = aligned.filter("is_sum").select(
        "block", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    counts = in_blocks.groupBy("link").agg(F.sum("times").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("link", 32)))
    counts = counts.withColumn("best", F.col("documents") == highest)
    answers = in_blocks.join(counts, "link").select(
        F.col("block").alias("answered"), "link", "documents", "best")

    def counted(docs: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(known := answers.column("link").to_numpy())
        lists = docs.column("links").combine_chunks()
        places = order[np.searchsorted(known, lists.flatten().to_numpy(), sorter=order)]
        times = docs.column("times").combine_chunks().flatten().to_numpy()
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * values[places])])[ends])
                for values in (answers.column("best").to_numpy().astype(np.int64),
                               answers.column("documents").to_numpy())]
        return docs.select(DIGESTS).append_column("n_best", pa.array(sums[0])).append_column(
            "count_sum", pa.array(sums[1]))

    return aligned.filter("not is_sum").groupBy("block").cogroup(
        answers.groupBy("answered")).applyInArrow(
            counted, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                     "groups_sha256 string, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers align on every document of ``folder``."""
    aligned = align(spark.read.parquet(f"{folder}/documents.parquet"),
                    VocabularyTokenizer(tokenizer_file("byte_bpe_50k.json")),
                    PieceTokenizer(tokenizer_file("piece_bpe_32k.model")))
    path = scratch_path(spark, f"alignment-{uuid.uuid4().hex}")
    aligned.write.option("compression", "zstd").parquet(path)
    return with_corpus_counts(spark.read.parquet(path))
