"""Language identification by unigram piece models summed over all segmentations.

The pieces are those of a fixed public vocabulary.  Each language gives every
piece a probability, learnt by expectation maximisation.  The probability of a
word is the sum over all ways to cut it into pieces, found by the forward
algorithm for all distinct words of a chunk at once, and a text is as probable
as its words together.  A word is a run of letters of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm.chars import Spans, runs, spaced_chunks
from topiq.llm.sampling import sample_ids
from topiq.llm.tokens import tokenizer_file
from topiq.session import checkpointed

TRAINING_ROWS = 500  # bound of the texts learnt from in each language, drawn by a hash of the id
ROUNDS = 4  # of expectation maximisation
SHORT_WORD = 32  # longest word that is scored together with others of its length
BLOCK_LETTERS = 1 << 14  # of a longer word, whose pieces are looked up in one go
UNKNOWN_LETTER = 1e-7  # probability of a letter that is no piece
UNKNOWN = "und"

_LETTERS = np.array([chr(code).isalpha() for code in range(0x110000)])
FILTER_BITS = 20


class Pieces:
    """The vocabulary's pieces of letters, found by hash: first in a word, or within it."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
        first = sorted(p[1:] for p in pieces if p[0] == "▁" and p[1:].isalpha())
        within = sorted(p for p in pieces if p.isalpha())
        self.tables, self.size = [], 0
        self.longest = max(map(len, within))
        for names in (first, within):
            hashes = np.array([Spans(np.array([*map(ord, name)], np.uint32)).hashes(
                np.array([0]), np.array([len(name)]))[0] for name in names], np.uint64)
            order = np.argsort(hashes)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((hashes[order], order + self.size, maybe))
            self.size += len(names)

    def find(self, hashes: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the hashes that are pieces, and which pieces they are."""
        known, ids, maybe = self.tables[0 if first else 1]
        rows = np.flatnonzero(maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(known, hashes[rows]), len(known) - 1)
        found = known[at] == hashes[rows]
        return rows[found], ids[at[found]]


def _segments(spans: Spans, starts: np.ndarray, length: int, pieces: Pieces):
    """Every (from, to, words, pieces) by which words of one length can be cut."""
    for begin in range(length):
        for end in range(begin + 1, min(length, begin + pieces.longest) + 1):
            hashes = spans.hashes(starts + begin, starts + end)
            if begin == 0:
                yield 0, end, *pieces.find(hashes, first=True)
            yield begin, end, *pieces.find(hashes, first=False)


def _forward(segments: list, n_words: int, length: int, probabilities: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each word's first letters: letters x words x languages."""
    sums = np.zeros((length + 1, n_words, probabilities.shape[1]))
    sums[0] = 1.0
    done = 0
    for begin, end, words, ids in segments:
        for at in range(done, begin):
            sums[at + 1] += sums[at] * UNKNOWN_LETTER
        done = max(done, begin)
        sums[end, words] += sums[begin, words] * probabilities[ids]
    for at in range(done, length):
        sums[at + 1] += sums[at] * UNKNOWN_LETTER
    return sums


def _steps(spans: Spans, start: int, places: np.ndarray, pieces: Pieces,
           probabilities: np.ndarray) -> np.ndarray:
    """Probability of the pieces that end at each place of a long word, by their length.

    The result is places x lengths x languages; places count from 1.
    """
    steps = np.zeros((len(places), pieces.longest, probabilities.shape[1]))
    steps[:, 0] = UNKNOWN_LETTER
    for size in range(1, pieces.longest + 1):
        rows = np.flatnonzero(places >= size)
        for first in (False, True):
            some = rows[places[rows] == size] if first else rows
            hashes = spans.hashes(start + places[some] - size, start + places[some])
            found, ids = pieces.find(hashes, first)
            np.add.at(steps, (some[found], size - 1), probabilities[ids])
    return steps


def _long_sums(spans: Spans, start: int, length: int, pieces: Pieces, probabilities: np.ndarray,
               backward: bool = False) -> np.ndarray:
    """Logs of the summed probabilities of a long word's beginnings, or ends: letters x languages.

    Only the sums that one more piece can reach are held beside the result, and they are
    scaled as they shrink.
    """
    languages, longest = probabilities.shape[1], pieces.longest
    logs, scale = np.zeros((length + 1, languages)), np.zeros(languages)
    near = np.zeros((longest, languages))  # the last sums, the latest first
    near[0] = 1.0
    for block in range(1, length + 1, BLOCK_LETTERS):
        done = np.arange(block, min(block + BLOCK_LETTERS, length + 1))
        if backward:
            # A piece of a size that begins at a place ends that size further on.
            ends = (length - done)[:, None] + np.arange(1, longest + 1)
            places = np.arange(ends.min(), min(ends.max(), length) + 1)
            table = _steps(spans, start, places, pieces, probabilities)
            inside = np.minimum(ends, length) - places[0]
            steps = table[inside, np.arange(longest)] * (ends <= length)[..., None]
        else:
            steps = _steps(spans, start, done, pieces, probabilities)
        for at, step in zip(done.tolist(), steps):
            total = (near * step).sum(0)
            if total.min() < 1e-100:
                scale += np.log(total)
                near /= total
                total = np.ones(languages)
            near[1:] = near[:-1]
            near[0] = total
            logs[at] = np.log(total) + scale
    return logs


def _long_counts(spans: Spans, start: int, length: int, pieces: Pieces,
                 probabilities: np.ndarray) -> np.ndarray:
    """Expected pieces of a long word in one language."""
    table, counts = probabilities[:, None], np.zeros(pieces.size)
    before = _long_sums(spans, start, length, pieces, table)[:, 0]
    after = _long_sums(spans, start, length, pieces, table, backward=True)[::-1, 0]
    for size in range(1, min(pieces.longest, length) + 1):
        for first in (False, True):
            begins = np.arange(1 if first else length - size + 1)
            found, ids = pieces.find(spans.hashes(start + begins, start + begins + size), first)
            share = np.exp(before[begins[found]] + after[begins[found] + size] - before[-1])
            counts += np.bincount(ids, share * probabilities[ids], pieces.size)
    return counts


def text_scores(texts: list[str | None], pieces: Pieces,
                probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each text in each language, and its number of words."""
    scores, n_words = np.zeros((len(texts), probabilities.shape[1])), np.zeros(len(texts), np.int64)
    for first, codes, cuts in spaced_chunks([text and text.lower() for text in texts]):
        starts, ends = runs(_LETTERS[codes])
        spans = Spans(codes)
        _, one, word = np.unique(spans.hashes(starts, ends), return_index=True, return_inverse=True)
        logs = np.empty((len(one), probabilities.shape[1]))
        lengths = (ends - starts)[one]
        for i in np.flatnonzero(lengths > SHORT_WORD):
            logs[i] = _long_sums(spans, int(starts[one[i]]), int(lengths[i]), pieces,
                                 probabilities)[-1]
        for length in np.unique(lengths[lengths <= SHORT_WORD]):
            same = np.flatnonzero(lengths == length)
            segments = _segments(spans, starts[one[same]], int(length), pieces)
            logs[same] = np.log(_forward(segments, len(same), int(length), probabilities)[-1])
        text = np.searchsorted(cuts, starts, "right") - 1
        for language in range(logs.shape[1]):
            scores[first:first + len(cuts) - 1, language] = np.bincount(
                text, logs[word, language], len(cuts) - 1)
        n_words[first:first + len(cuts) - 1] = np.bincount(text, minlength=len(cuts) - 1)
    return scores, n_words


def _expected_counts(texts: list[str], pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece occurs, over all segmentations by their probability."""
    counts = np.zeros(pieces.size)
    for _, codes, _ in spaced_chunks([text and text.lower() for text in texts]):
        starts, ends = runs(_LETTERS[codes])
        spans = Spans(codes)
        _, one, often = np.unique(spans.hashes(starts, ends), return_index=True, return_counts=True)
        lengths = (ends - starts)[one]
        for i in np.flatnonzero(lengths > SHORT_WORD):
            counts += often[i] * _long_counts(spans, int(starts[one[i]]), int(lengths[i]), pieces,
                                              probabilities)
        for length in np.unique(lengths[lengths <= SHORT_WORD]):
            same = np.flatnonzero(lengths == length)
            segments = list(_segments(spans, starts[one[same]], int(length), pieces))
            before = _forward(segments, len(same), int(length), probabilities[:, None])[..., 0]
            after = np.zeros_like(before)
            after[-1] = often[same] / before[-1]
            done = int(length)
            for begin, end, words, ids in sorted(segments, key=lambda s: -s[0]):
                for at in range(done, begin, -1):
                    after[at - 1] += after[at] * UNKNOWN_LETTER
                done = min(done, begin)
                share = probabilities[ids] * after[end, words]
                after[begin, words] += share
                counts += np.bincount(ids, before[begin, words] * share, pieces.size)
    return counts


def train(labelled: DataFrame, pieces: Pieces) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of each piece in each, from rows of text and lang.

    ``labelled`` must be a sample of bounded size per language.
    """
    languages = [row[0] for row in labelled.select("lang").distinct().orderBy("lang").collect()]
    probabilities = np.full((pieces.size, len(languages)), 1 / pieces.size)
    for _ in range(ROUNDS if languages else 0):
        current = probabilities

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = np.array(batch.column("text").to_pylist(), object)
                spoken = np.array(batch.column("lang").to_pylist(), object)
                for i, language in enumerate(languages):
                    own = texts[spoken == language].tolist()
                    if own:
                        counts = _expected_counts(own, pieces, current[:, i])
                        ids = np.flatnonzero(counts)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(counts[ids])],
                            names=["language", "piece", "n"])

        counts = labelled.mapInArrow(expected, "language long, piece long, n double")
        found = counts.groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
        table = np.full(probabilities.shape, 0.01)
        table[found["piece"], found["language"]] += found["n"]
        probabilities = table / table.sum(0)
    return languages, probabilities


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], pieces: Pieces,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its posterior probability, of every row.

    Whole texts are read.  A text without a letter, or a model without a
    language, gives ``und`` with score 0.
    """
    languages, probabilities = model

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, n_words = text_scores(batch.column(1).to_pylist(), pieces, probabilities)
            if languages:
                best = scores.argmax(1)
                odds = np.exp(scores - scores.max(1, keepdims=True)).sum(1)
                named = [languages[i] if n else UNKNOWN for i, n in zip(best, n_words, strict=True)]
                sure = np.where(n_words > 0, 1 / odds, 0.0)
            else:
                named, sure = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named, pa.string()), pa.array(sure)],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
                           identified, "doc_id long, lang_pred string, score double")


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``, learnt from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sample = sample_ids(docs.filter(~held_out(F.col("doc_id"))), TRAINING_ROWS, "lang")
    labelled = checkpointed(docs.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id").repartition(
            spark.sparkContext.defaultParallelism))
    pieces = Pieces(tokenizer_file("piece_bpe_32k.model"))
    return identify(docs, train(labelled, pieces), pieces).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
