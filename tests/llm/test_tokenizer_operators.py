"""Token counts and token alignment on small hand-built rows, against the vocabularies' libraries."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from topiq.llm import alignment, token_counts
from topiq.llm.tokens import PieceTokenizer, VocabularyTokenizer, tokenizer_file

TEXTS = [None, "", " ", "word", "It's 5's 'the ,'s x\x1cy é ½² \r\n..' 日本語のテキスト",
         "before<|endoftext|>after <|endoftext|> <|endoftext|>", "a▁b", "tab\tand  spaces   ",
         "unhappily misspelt wrods repeat, misspelt wrods repeat", "ﬁne \x00 ​ text",
         "longunbrokenrun" * 5000, "many words in one text " * 4000, "word"]
SCHEMA = "doc_id long, text string, n_tokens string, links string, block string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a", "b", "c") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "", "", ""), rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return VocabularyTokenizer(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    return PieceTokenizer(tokenizer_file("piece_bpe_32k.model"))


def _library(vocabulary, special_as_text):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary.path)
    library.encode_special_tokens = special_as_text
    return lambda text: library.encode(text, add_special_tokens=False).ids


def test_counts_equal_those_of_the_vocabulary_library(docs, vocabulary):
    encode = _library(vocabulary, special_as_text=False)
    found = token_counts.count_tokens(docs, vocabulary).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in found) == sorted(
        (r.doc_id or -1, len((r.text or "").encode()), len(encode(r.text or "")))
        for r in docs.collect())
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_whole_tokens_are_proven_and_the_rest_is_merged(vocabulary):
    encode = _library(vocabulary, special_as_text=True)
    whole = token_counts.whole_tokens(vocabulary)
    assert len(whole) > 0.95 * len(vocabulary.ranks)
    assert all(len(encode(text)) == 1 for text in whole[::97])
    counts = token_counts.PartCounts(whole[:3], vocabulary.encoding)
    counts.LARGEST = 2
    for part in [" misspelt", " wrods", " unhappily", " misspelt", "y" * 100]:
        assert counts[part] == len(encode(part))
        assert len(counts) <= 5 and set(whole[:3]) <= set(counts)


def _plain_alignment(first, second):
    """Groups and links of two lists of (id, bytes), byte by byte."""
    owners = [[i for i, (_, token) in enumerate(side) for _ in token] for side in (first, second)]
    links = [(first[i][0], second[j][0]) for i, j in dict.fromkeys(zip(*owners))]
    groups, sides = [], ([], [])
    for at in range(len(owners[0])):
        ended = [at + 1 == len(owner) or owner[at + 1] != owner[at] for owner in owners]
        for side, tokens, owner, end in zip(sides, (first, second), owners, ended):
            if end:
                side.append(str(tokens[owner[at]][0]))
        if all(ended):
            groups.append("|".join(map(",".join, sides)))
            sides = ([], [])
    return groups, links


def test_alignment_equals_a_byte_by_byte_comparison(docs, vocabulary, pieces, spark, tmp_path):
    encode, bytes_of = _library(vocabulary, special_as_text=True), pieces.token_bytes()
    token_of = {rank: token for token, rank in vocabulary.ranks.items()}
    plain = []
    for row in docs.collect():
        first = [(i, token_of[i]) for i in encode(" " + (row.text or ""))]
        second = [(i, bytes_of[i]) for i in pieces.processor.encode(row.text or "")]
        spelt = {b"".join(token for _, token in side) for side in (first, second)}
        if row.text and spelt == {(" " + row.text).encode()}:
            plain.append((row.doc_id, first, second, *_plain_alignment(first, second)))
        else:
            plain.append((row.doc_id, [], [], [], []))
    holding = Counter(link for *_, links in plain for link in set(links))
    highest = defaultdict(int)
    for (token, _), count in holding.items():
        highest[token] = max(highest[token], count)
    expected = [(doc_id or -1, len(first), len(second), len(groups), len(links),
                 sha256(";".join(groups).encode()).hexdigest() if groups else "",
                 sum(holding[link] == highest[link[0]] for link in links),
                 sum(holding[link] for link in links))
                for doc_id, first, second, groups, links in plain]
    assert sum(row[1] == 0 for row in expected) == 3  # null, empty, and the space mark as text

    aligned = alignment.align(docs, vocabulary, pieces)
    aligned.write.parquet(f"{tmp_path}/aligned")
    counted = alignment.with_corpus_counts(spark.read.parquet(f"{tmp_path}/aligned"))
    assert sorted((row[0] or -1, *row[1:]) for row in counted.collect()) == sorted(expected)


def test_blocks_are_bounded_and_do_not_change_the_counts(docs, vocabulary, pieces, spark,
                                                         tmp_path, monkeypatch):
    results = []
    for links in (1 << 20, 5):
        monkeypatch.setattr(alignment, "BLOCK_LINKS", links)
        monkeypatch.setattr(alignment, "CHUNK_CHARS", links)
        alignment.align(docs.coalesce(1), vocabulary, pieces).write.parquet(f"{tmp_path}/{links}")
        stored = spark.read.parquet(f"{tmp_path}/{links}")
        results.append(sorted(map(str, alignment.with_corpus_counts(stored).collect())))
        blocks = stored.filter("is_sum").count()
        assert blocks == 1 if links > 5 else blocks > 5
    assert results[0] == results[1]


def test_forgotten_windows_are_aligned_anew():
    windows = alignment.Windows([b" a", b" ab", b"b"], [b" ", b"a", b"b", b" ab"])
    windows.LARGEST = 1
    for _ in range(2):
        numbers, starts = windows.of(np.array([1, 0, 2, 0]), np.array([0, 1, 2, 3, 0, 1]))
        assert [windows.texts[i] for i in numbers] == ["1|0,1,2;", "0,2|3;", "0|0,1;"]
        assert starts.tolist() == [0, 1, 3]
        links, times = windows.links_of(numbers)
        assert dict(zip(links.tolist(), times.tolist())) == {
            a << 32 | b: n for a, b, n in [(1, 0, 1), (1, 1, 1), (1, 2, 1), (0, 3, 1), (2, 3, 1),
                                           (0, 0, 1), (0, 1, 1)]}
        assert len(windows.texts) == 3


def test_an_empty_table_aligns_to_an_empty_one(docs, vocabulary, pieces, spark, tmp_path):
    alignment.align(docs.limit(0), vocabulary, pieces).write.parquet(f"{tmp_path}/none")
    assert alignment.with_corpus_counts(spark.read.parquet(f"{tmp_path}/none")).count() == 0
