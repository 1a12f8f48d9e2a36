"""Near duplicates by weighted minwise hashing of word shingles.

A text is a bag of shingles of five words.  Its signature holds, for each of
its components, the first point of a Poisson process whose rate is the bag's
total weight, so two signatures agree in a share of components that is, on
average, the weighted Jaccard similarity of the bags.  Bags that agree in a
whole band of components are compared exactly, and linked texts form groups.

Within a band's bucket all texts are first compared with one of them only.
What that links needs no more comparing among itself.  Buckets whose texts are
still apart then go through a second round, which compares those outside the largest
group with all others in blocks of bounded size, and gives only the links that join groups.  So a
bucket of n copies costs n comparisons, and no group is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm.chars import Spans, mix, runs, spaced_chunks
from topiq.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 26, 5  # misses 3 in 100,000 pairs of similarity 0.8
COMPONENTS = BANDS * BAND_ROWS
BLOCK = 500  # texts of a bucket that are compared with as many others in one task
SPARE_POINTS = 4.0  # so many times COMPONENTS points more than the fewest that may fill a signature

_WORD = np.array([chr(code).isalnum() for code in range(0x110000)])
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_bags(codes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle and count of every distinct shingle of the texts of a chunk, sorted by text.

    A text of one to four words is one shingle.
    """
    starts, ends = runs(_WORD[codes])
    words = mix(Spans(codes).hashes(starts, ends))
    text = np.searchsorted(cuts, starts, "right") - 1
    n = len(words)
    shingles = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        at = np.minimum(np.arange(n) + i, n - 1)
        inside = (text[at] == text) & (np.arange(n) + i < n)
        shingles = shingles * np.uint64(0x2545F4914F6CDD1D) + np.where(inside, words[at], 0)
    first = np.searchsorted(text, text)
    last = np.searchsorted(text, text, "right")
    full = np.arange(n) <= np.maximum(first, last - SHINGLE_WORDS)
    text, shingles = text[full], mix(shingles[full])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (shingles[1:] != shingles[:-1]))
                         if len(text) else np.empty(0, bool))
    return text[new], shingles[new], np.diff(np.append(new, len(text)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1."""
    return ((bits >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53


def signatures(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray,
               n_texts: int) -> np.ndarray:
    """First points of the component processes of each text: texts x COMPONENTS.

    The weights from 0 up are divided into the levels [0, 1), [1, 2), [2, 4),
    [4, 8) and so on.  Every level of every shingle has one process, the same in
    all texts, whose points carry a weight within the level and a component.  A
    text sees the points below its own count.  Points are drawn in order up to a
    time at which a signature is most likely full; the few that are not draw on.
    """
    least = np.full((n_texts, COMPONENTS), np.inf)
    weight = np.bincount(text, counts, n_texts)
    points = COMPONENTS * (np.log(COMPONENTS) + SPARE_POINTS)
    until = points / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        level, low = 0, 0
        while True:
            size = max(1, low)
            here = np.flatnonzero((counts > low) & todo[text])
            if not len(here):
                break
            state = mix(shingles[here] ^ np.uint64(level))
            own, time = here, np.zeros(len(here))
            while len(own):
                state = mix(state + _GOLDEN)
                time = time - np.log(_uniform(state)) / size
                alive = time <= until[text[own]]
                own, time, state = own[alive], time[alive], state[alive]
                draw = mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                component = (draw & np.uint64(0xFFFFFFFF)) * np.uint64(COMPONENTS) >> np.uint64(32)
                seen = low + (draw >> np.uint64(32)) % np.uint64(size) < counts[own]
                np.minimum.at(least.reshape(-1), text[own[seen]] * COMPONENTS
                              + component[seen].astype(np.int64), time[seen])
            level, low = level + 1, size if level == 0 else 2 * low
        todo &= np.isinf(least).any(1)
        until *= 2
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = least.view(np.uint64).reshape(len(least), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * _GOLDEN + bits[:, :, i])
    return keys.view(np.int64)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, codes, cuts in spaced_chunks(batch.column(1).to_pylist()):
            n = len(cuts) - 1
            text, shingles, counts = shingle_bags(codes, cuts)
            keys = band_keys(signatures(text, shingles, counts, n))
            # Equal bags have equal sums of their members' hashes.
            sums = np.zeros((2, n), np.uint64)
            weighed = mix(shingles) * counts.astype(np.uint64)
            np.add.at(sums[0], text, weighed)
            np.add.at(sums[1], text, mix(weighed))
            empty = np.bincount(text, minlength=n) == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n),
                 *[pa.array(s.view(np.int64), mask=empty) for s in sums],
                 _lists(keys.reshape(-1), np.arange(1, n + 1) * BANDS)],
                names=["doc_id", "bag_1", "bag_2", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bag as a set: the i-th occurrence of a shingle is a member of its own."""
    for batch in batches:
        for first, codes, cuts in spaced_chunks(batch.column(1).to_pylist()):
            text, shingles, counts = shingle_bags(codes, cuts)
            occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            members = mix(np.repeat(shingles, counts) + occurrence.astype(np.uint64) * _GOLDEN)
            ends = np.cumsum(np.bincount(text, counts, len(cuts) - 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(cuts) - 1),
                 _lists((members >> np.uint64(32)).astype(np.uint32).view(np.int32), ends)],
                names=["doc_id", "bag"])


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id it is linked with, of all ends of ``links`` (a, b).

    Labels pass along links and then along themselves, until none changes.
    """
    links = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(links.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("a"), F.min("b")).alias("label")))
    while True:
        near = links.join(labels, links["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(
            F.min("label").alias("near"))
        moved = labels.join(near, "id").select("id", F.least("label", "near").alias("label"), F.col(
            "label").alias("last"))
        ahead = moved.select(F.col("id").alias("label"), F.col("label").alias("ahead"))
        moved = checkpointed(moved.join(ahead, "label").select(
            "id", F.least("label", "ahead").alias("label"), "last"))
        settled = moved.filter("label < last").isEmpty()
        labels = moved.select("id", "label")
        if settled:
            return labels


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose bags overlap enough."""
    one = bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a"))
    other = bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b"))
    # Sizes alone bound the overlap, and rule many pairs out.
    small, large = (f(F.size("bag_a"), F.size("bag_b")) for f in (F.least, F.greatest))
    both = F.size(F.array_intersect("bag_a", "bag_b"))
    return pairs.join(one, "a").join(other, "b").filter(small >= SIMILARITY * large).filter(
        both >= SIMILARITY * (F.size("bag_a") + F.size("bag_b") - both)).select("a", "b")


def _joining_links(texts: pa.Table) -> pa.Table:
    """Links between texts (doc_id, label, bag) of different labels that join their groups."""
    ids, labels = (texts.column(name).to_numpy().copy() for name in ("doc_id", "label"))
    bags = texts.column("bag").combine_chunks()
    sizes = bags.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    names, members = np.unique(bags.flatten().to_numpy(), return_inverse=True)
    own, links = np.zeros(len(names), np.int32), []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        if (labels[rest] == labels[i]).all():
            continue
        bag = members[starts[i]:starts[i + 1]]
        own[bag] = 1
        both = np.add.reduceat(own[members[starts[i + 1]:]], starts[rest] - starts[i + 1])
        own[bag] = 0
        for j in np.flatnonzero(both >= SIMILARITY * (sizes[i] + sizes[rest] - both)) + i + 1:
            if labels[j] != labels[i]:
                links.append((ids[i], ids[j]))
                labels[labels == labels[j]] = labels[i]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _in_blocks(apart: DataFrame) -> DataFrame:
    """Texts that share a band (band, doc_id, label) in pairs of blocks, ``one`` and ``two``.

    The texts of a bucket's largest label need no comparing among themselves, so their
    blocks meet only those of the other texts, and all of these meet each other.  A few
    texts beside n copies make about n rows.
    """
    labels = apart.groupBy("band", "label").agg(F.count("*").alias("n"))
    mixed = labels.groupBy("band").agg(F.max(F.struct("n", "label")).alias("largest"),
                                       F.sum("n").alias("n")).filter("largest.n < n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    placed = apart.join(mixed.select(
        "band", F.col("largest.label").alias("largest"),
        blocks(F.col("n") - F.col("largest.n")).alias("others"),
        blocks(F.col("largest.n")).alias("own")), "band")
    hashed, inside = F.xxhash64("doc_id"), F.col("label") == F.col("largest")
    placed = placed.withColumn("block", F.when(
        inside, F.col("others") + F.pmod(hashed, "own")).otherwise(F.pmod(hashed, "others")).cast("int"))
    met = F.when(inside, F.sequence(F.lit(0), F.col("others") - 1)).otherwise(F.array_remove(
        F.sequence(F.lit(0), F.col("others") + F.col("own") - 1), F.col("block")))
    return placed.withColumn("other", F.explode(met)).select(
        "band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "doc_id", "label")


def _second_links(apart: DataFrame, bags: DataFrame) -> DataFrame:
    """Links between texts that share a band but no label yet."""
    return _in_blocks(apart).join(bags, "doc_id").groupBy("band", "one", "two").applyInArrow(
        _joining_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``doc_id``, ``group_id`` and ``kept`` of every row of ``docs``.

    Texts are linked if the multisets of their shingles (five words, letters in
    lower case, punctuation ignored) have a Jaccard similarity of at least 0.8;
    linked texts share a group.  ``group_id`` is the group's smallest id, and that
    document is the one kept.  Texts without a word, null ones too, are groups of
    their own.  Ids must be unique and not null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.lower(F.col(text_column).cast("string")).alias("text"))
    sketches = checkpointed(texts.mapInArrow(
        _sketches, "doc_id long, bag_1 long, bag_2 long, bands array<long>"))
    # Equal bags are one text from here on.
    equal = sketches.groupBy("bag_1", "bag_2").agg(F.min("doc_id").alias("first_id"))
    members = checkpointed(sketches.join(equal, ["bag_1", "bag_2"], "left").select(
        "doc_id", F.coalesce("first_id", "doc_id").alias("first_id"),
        F.when(F.col("first_id") == F.col("doc_id"), F.col("bands")).alias("bands")))

    entries = members.select("doc_id", F.explode("bands").alias("band"))
    sizes = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    entries = checkpointed(entries.join(sizes, "band"))
    # The text that meets most others is the likeliest to be close to all of them.
    met = entries.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leads = entries.join(met, "doc_id").groupBy("band").agg(
        F.max(F.struct("met", -F.col("doc_id"))).alias("lead"))
    entries = checkpointed(entries.join(leads, "band").select(
        "band", "doc_id", (-F.col("lead.col2")).alias("lead")))
    wanted = entries.select("doc_id").distinct()
    bags = checkpointed(texts.join(wanted.hint("shuffle_hash"), "doc_id", "leftsemi").mapInArrow(
        _bags, "doc_id long, bag array<int>"))

    first = checkpointed(entries.filter("doc_id <> lead").select(
        F.least("lead", "doc_id").alias("a"), F.greatest("lead", "doc_id").alias("b")).distinct())
    labels = components(_similar(first, bags))
    apart = checkpointed(entries.join(labels, entries["doc_id"] == labels["id"], "left").select(
        "band", "doc_id", F.coalesce("label", "doc_id").alias("label")))
    second = _second_links(apart, bags)

    # Groups of the first round are joined by the links of the second.
    own = labels.filter("id > label").select(F.col("label").alias("a"), F.col("id").alias("b"))
    groups = components(own.union(second))
    return members.join(groups, members["first_id"] == groups["id"], "left").select(
        "doc_id", F.coalesce("label", "first_id").alias("group_id")).withColumn(
            "kept", F.col("doc_id") == F.col("group_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of ``folder``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
