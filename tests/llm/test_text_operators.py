"""Tokenising, packing, languages, toxicity and pseudonyms on small hand-built rows."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiq.llm import bpe, language_id, packing, pseudonyms, toxicity
from topiq.llm.tokens import ByteTokenizer, WordTokenizer, tokenizer_file

ODD_TEXTS = [None, "", "   ", "word", "it's 5's 'the ,'s ΑΣ x\x1cy é ½² <|endoftext|>\r\n..' 日本",
             "long words " * 3000]
SCHEMA = "doc_id long, text string, start string, length string, score string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "a", "b", "c") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def test_word_ids_equal_those_of_the_vocabulary_library():
    from tokenizers import Tokenizer

    ours = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    theirs = Tokenizer.from_file(ours.path)
    theirs.encode_special_tokens = True
    for text in ODD_TEXTS[1:]:
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_every_id_is_packed_once_and_without_gaps(odd_docs):
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    pieces = packing.pack(odd_docs, tokenizer, capacity=64).collect()
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == i)
        ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "").tolist(), 2] * (2 if i == 3 else 1)
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence),
                            key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 64
    assert packing.pack(odd_docs.limit(0), tokenizer).count() == 0


def test_differencing_balances_windows():
    rng = random.Random(5)
    sizes = [min(4096, 1 + int(rng.expovariate(1 / 700))) for _ in range(600)]
    windows = packing.fill_windows(sizes, 4096)
    assert sorted(i for window in windows for i in window) == list(range(600))
    sums = [sum(sizes[i] for i in window) for window in windows]
    assert max(sums) <= 4096 and sum(sums) > 0.97 * 4096 * len(windows)
    parts = packing.difference([8, 7, 6, 5, 4], 2)
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in part) for part in parts) == [14, 16]


def test_tree_reduction_equals_direct_encoding(spark, odd_docs, monkeypatch):
    tokenizer = ByteTokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))
    rng = random.Random(1)
    parts = ["a", "b's", "'ll", " ", "  ", "\n", " é", "12", "!!", "　", "日本", "\x1c", "' s"]
    monkeypatch.setattr(bpe, "LEAF_CHARS", 5)
    monkeypatch.setattr(bpe, "SEAM_CHARS", 2)
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 50)))
        ids = bpe.encode_text(text, tokenizer.encoding).tolist()
        assert ids == tokenizer.encoding.encode_ordinary(text)
        assert bpe.decode_ids(ids, tokenizer.encoding) == text.encode()
    decoded = bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer).collect()
    assert len(decoded) == len(ODD_TEXTS) + 1
    assert all(bytes(row.decoded).decode() == (ODD_TEXTS[row.doc_id] or "") for row in decoded)


def test_forward_sums_all_segmentations():
    pieces = language_id.Pieces(tokenizer_file("piece_bpe_32k.model"))
    table = np.random.default_rng(0).random((pieces.size, 1)) / pieces.size

    def chance(word, first=True):
        if not word:
            return 1.0
        total = 0.0
        for n in range(1, len(word) + 1):
            codes = np.array([*map(ord, word[:n])], np.uint32)
            hashes = language_id.Spans(codes).hashes(np.array([0]), np.array([n]))
            ids = [i for place in ([True, False] if first else [False])
                   for i in pieces.find(hashes, place)[1]]
            step = table[ids].sum() + (language_id.UNKNOWN_LETTER if n == 1 else 0)
            total += step * chance(word[n:], False)
        return total

    for word in ("the", "letters", "été", "ж", "zzzq"):
        assert np.isclose(language_id.text_scores([word], pieces, table)[0][0, 0],
                          np.log(chance(word)))


def test_long_words_are_scored_like_short_ones(monkeypatch):
    pieces = language_id.Pieces(tokenizer_file("piece_bpe_32k.model"))
    table = np.random.default_rng(1).random((pieces.size, 2)) / pieces.size
    texts = ["internationalisation of administration", "x" * 25, "ж", None]
    results = []
    for longest, block in ((32, 1 << 14), (0, 1 << 14), (4, 5)):
        monkeypatch.setattr(language_id, "SHORT_WORD", longest)
        monkeypatch.setattr(language_id, "BLOCK_LETTERS", block)
        results.append((language_id.text_scores(texts, pieces, table)[0],
                        language_id._expected_counts(texts, pieces, table[:, 0])))
    for scores, counts in results[1:]:
        assert np.allclose(scores, results[0][0]) and np.allclose(counts, results[0][1])
    scores, words = language_id.text_scores(["ab" * 100_000], pieces, table)
    assert np.isfinite(scores).all() and words == [1]


def test_languages_of_held_out_documents(spark, sf_dir):
    found = language_id.document_languages(spark, f"{sf_dir}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    right = found.filter("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !!"), (4, "the")],
                                 "doc_id long, text string")
    pieces = language_id.Pieces(tokenizer_file("piece_bpe_32k.model"))
    model = (["en"], np.full((pieces.size, 1), 1 / pieces.size))
    rows = {r.doc_id: (r.lang_pred, r.score) for r in
            language_id.identify(docs, model, pieces).collect()}
    assert rows == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("en", 1.0)}
    empty = ([], np.empty((pieces.size, 0)))
    assert {r.lang_pred for r in language_id.identify(docs, empty, pieces).collect()} == {"und"}


def test_toxic_words_are_learnt(spark):
    # Made-up insults and neutral sentences for the test.
    rng = random.Random(2)
    words = ["apple", "river", "stone", "green", "table", "walks", "seven"]
    rows = [(" ".join(rng.choices(words, k=12) + ["you idiot"] * (i % 3 == 0)), int(i % 3 == 0))
            for i in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(1, "The river. IDIOT!"), (2, "a green stone"), (3, None), (4, "")],
                                 "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3]) and scores[3] == scores[4]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_features_are_the_distinct_ngrams():
    texts = ["abcabcab", None, "", "ab", "A b\u00e9", "abc"]
    found = list(toxicity.DocumentFeatures().of(texts))
    for text, features in zip(texts, found, strict=True):
        text = (text or "").lower()
        ngrams = {text[i:i + n] for n in toxicity.SIZES for i in range(len(text) - n + 1)}
        assert len(features) == len(set(features.tolist())) == len(ngrams)
    assert set(found[5].tolist()) < set(found[0].tolist())


def test_every_ngram_of_the_training_texts_has_a_weight():
    # Made-up texts: one class says "bad", the other "good", each among words of its own.
    texts = [f"{'bad' if i % 2 else 'good'} w{i}w" for i in range(40)]
    labels = [i % 2 for i in range(40)]
    model = toxicity.fit(texts, labels)
    features = np.unique(np.concatenate(list(toxicity.DocumentFeatures().of(texts))))
    assert (model.weights[features] != 0).mean() > 0.95 and (model.weights != 0).sum() <= len(features)
    scores = [model.score(f) for f in toxicity.DocumentFeatures().of(["bad", "good"])]
    assert scores[0] > 0.5 > scores[1]
    assert toxicity.fit(["x"], [1]).bias > 0 > toxicity.fit(["x"], [0]).bias
    assert toxicity.fit([], []).bias < 0


def test_samples_are_bounded_and_ignore_other_columns(spark, monkeypatch):
    rows = spark.range(30_000).selectExpr("id as doc_id", "'text' as text", "'other' as label",
                                          "if(id % 100 = 0, 1, if(id % 7 = 0, null, 0)) as toxic")
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 50)
    sample = toxicity.training_sample(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert sample.groupBy("label").count().orderBy("label").collect() == [(0, 50), (1, 50)]
    monkeypatch.setattr(toxicity, "TRAINING_CHARS", 40)
    sample = toxicity.training_sample(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert sample.count() == 10


KEY = b"k" * 32


def test_permutations_are_one_to_one():
    for size in (1, 2, 97, 1000):
        assert sorted(pseudonyms.permute(i, size, KEY, "x") for i in range(size)) == [*range(size)]


def test_pseudonyms_keep_formats_and_links():
    # Made-up personal data in usual formats, and numbers that only look like it.
    text = ("4111 1111 1111 1111, 4111111111111111; 2001-02-28 28.02.2001 DE89 3704 0044 0532 0130 00"
            " Ann.34@mail7.example.com +1 (017) 555-7713 97.51.17.173")
    new = pseudonyms.replace_personal_data(text, KEY)
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d+", "9", t)))
    assert shape(new) == shape(text).replace("example", "aaaaaaa")
    assert not set(re.findall(r"\d{4,}|\w+@\w+", text)) & set(re.findall(r"\d{4,}|\w+@\w+", new))
    spaced, plain = re.match(r"([\d ]+), (\d+);", new).groups()
    assert spaced.replace(" ", "") == plain and pseudonyms.luhn_digit(plain[:-1]) == plain[-1]
    day, month, year = re.search(r"(\d\d)\.(\d\d)\.(\d{4})", new).groups()
    assert f"{year}-{month}-{day}" in new
    for text in ("4111111111111112", "2001-02-30", "300.1.1.1", "version 3. BY-NC 4.0", ""):
        assert pseudonyms.replace_personal_data(text, KEY) == text


def test_equal_numbers_stay_linked_however_they_are_written():
    # Made-up phone numbers and dates.
    replaced = lambda text: pseudonyms.replace_personal_data(text, KEY)
    digits = lambda text: re.sub(r"\D", "", replaced(text))
    for phones in (["+12025550123", "+1 202-555-0123", "+1 (202) 555-0123"],
                   ["+442079460958", "+44 20 7946 0958"], ["+37251234567", "+372 5123 4567"]):
        assert len({digits(phone) for phone in phones}) == 1
        assert digits(phones[0]) != phones[0][1:]
    short, full = replaced("1.2.2001"), replaced("01.02.2001")
    assert re.fullmatch(r"[1-9]\d?\.[1-9]\d?\.\d{4}", short)
    assert [*map(int, short.split("."))] == [*map(int, full.split("."))]


def test_long_unbroken_text_takes_time_in_proportion():
    for part in ("a", "a.", "a1", "1", "a@", "1.", "+1"):
        started = time.monotonic()
        pseudonyms.replace_personal_data("x@ 1 " + part * (200_000 // len(part)), KEY)
        assert time.monotonic() - started < 20


def test_account_numbers_end_before_the_next_word():
    # Made-up account numbers with valid checksums.
    for number in ("ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201"):
        alone = pseudonyms.replace_personal_data(number, KEY)
        assert alone != number
        for after in (" and", " was paid", ", then", " 2024 it"):
            assert pseudonyms.replace_personal_data(number + after, KEY) == alone + after
    # A made-up address behind words that only look like an account number.
    new = pseudonyms.replace_personal_data("FY24 mail from john@acme.com", KEY)
    assert new.startswith("FY24 mail from ") and "john@acme" not in new


def test_phone_numbers_end_before_the_next_number():
    # Made-up phone numbers, and made-up numbers of other kinds behind them.
    replaced = lambda text: pseudonyms.replace_personal_data(text, KEY)
    phones = ("+1 (826) 555-4081", "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 123456",
              "+372 5123 4567", "+12025550123", "+49 (0)30 123456-78")
    others = ("190.137.223.204", "4111 1111 1111 1111", "4111111111111111", "2001-02-28",
              "28.02.2001", "123-45-6789", "826-555-4082", "+1 (826) 555-4082")
    for phone in phones:
        assert replaced(phone) != phone
        for other in others:
            assert replaced(f"{phone} {other}") == f"{replaced(phone)} {replaced(other)}"
    assert replaced(f"{phones[0]} 42 people") == f"{replaced(phones[0])} 42 people"


def test_other_columns_and_null_texts_stay(odd_docs):
    rows = pseudonyms.pseudonymise(odd_docs, KEY).collect()
    assert sorted(rows, key=str) == sorted(odd_docs.collect(), key=str)
