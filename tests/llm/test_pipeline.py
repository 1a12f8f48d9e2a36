"""The whole training-data pipeline on small rows whose survivors are known."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from topiq.llm.tokens import WordTokenizer, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(n):
    rng = random.Random(7)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "t")]
    return [" ".join(rng.choices(words, k=120)) + "." for _ in range(n)]


def _rows():
    """Made-up documents: 150 good ones, then copies and rows that are odd or too short."""
    good = _texts(152)
    rows = [(i, text, "en", "web") for i, text in enumerate(good[:150])]
    rows += [(200, good[3].capitalize(), "en", "web"), (201, good[4] + " one more", None, "web"), rows[5],
             rows[5], (202, "too short", "en", "web"), (203, None, "en", None), (204, "", None, None),
             (None, good[150], "en", "web"), (None, good[151] + " call +1 202-555-0123", "en", "web"),
             (None, good[6], "en", "web")]
    return [(*row, 0) for row in rows]


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    survivors = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            survivors.append(docs.count())
    # 158 rows are long enough; three of them copy another's text and two repeat a row.
    assert survivors == [157, 153, 152, 152]
    masked = spark.read.parquet(f"{tmp_path}/personal data")
    assert masked.filter("doc_id is null").count() == 0
    assert masked.filter(F.col("text").contains("555-0123")).count() == 0
    assert masked.filter(F.col("doc_id") >= 1 << 62).count() == 2
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    lengths = {r.doc_id: r.n for r in docs.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert lengths == {r.doc_id: len(tokenizer.encode(r.text)) + 1 for r in masked.collect()}


def test_a_run_reads_the_documents_of_a_folder(spark, tmp_path):
    for name, rows in (("some", _rows()[:120]), ("none", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/some").select("doc_id").distinct().count() == 120
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
