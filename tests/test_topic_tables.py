"""Tables about topics and chunks on small hand-built rows: cuts, loadings, texts, positions.

All texts and ids below are made up for the tests.
"""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from topiq.operators import (assignments, describe, embed, quotes, series
                             )

KEY = "project_id string, content_group string, line_no bigint, line int, "
CLEAN = KEY + "content_topic_clusters int, content_topic int, content_topic_ancestor int"


def test_cut_table_names_the_most_frequent_label_of_each_level(spark):
    fine = [0, 0, 0, 1, 1]
    middle, coarse = [4, 4, 3, 2, None], [1, 0, 0, 1, 1]
    rows = [("p", "g", i, 0, level, label, None) for level, labels in (
        (9, fine), (5, middle), (2, coarse)) for i, label in enumerate(labels) if label is not None]
    found = assignments.cut_table(spark.createDataFrame(rows, CLEAN), levels=(2, 5, 9))
    assert sorted(map(tuple, found.collect())) == [("p", "g", 0, 4, 0, 3, False),
                                                   ("p", "g", 1, 2, 1, 2, False)]
    whole = found.sparkSession.createDataFrame([r for r in rows if r[2] == 3], CLEAN)
    assert assignments.cut_table(whole, levels=(2, 5, 9)).first().consistent


def test_wide_panels_become_long(spark):
    wide = spark.createDataFrame([("g", "2024-01-01", 3, None)],
                                 "content_group string, day string, k20_0 bigint, k20_17 bigint")
    assert sorted(map(tuple, series.unpivot_panel(wide).collect())) == [
        ("g", 0, "2024-01-01", 3), ("g", 17, "2024-01-01", None)]


def test_descriptions_cascade_and_roll_up(spark):
    topic = "project_id string, content_group string, content_topic_clusters int, content_topic int, "
    samples = spark.createDataFrame([("p", "g", 5, 0, "a"), ("p", "g", 5, 1, "b"), ("p", "g", 2, 0, "x"),
                                     ("p", "g", 2, 1, "alone")], topic + "text string")
    sizes = spark.createDataFrame(
        [("p", "g", 5, 0, 0, 4, 9), ("p", "g", 5, 1, 0, 5, 9), ("p", "g", 2, 0, None, 9, 9),
         ("p", "g", 2, 1, None, 1, 9)],
        topic + "content_topic_ancestor int, topic_size bigint, total_size bigint")
    prompts = spark.createDataFrame([("p", "L", "M", "S")],
                                    "project_id string, large string, medium string, small string")
    model = lambda prompt, text: prompt + "(" + text + ")"
    rows = {(r.content_topic_clusters, r.content_topic): r for r in describe.describe_hierarchy(
        samples, sizes, prompts, levels=(2, 5), model=model).collect()}
    assert rows[5, 0].small_description == "S(M(L(a)))"
    assert rows[2, 0].description == f"L(L(a){describe.JOINER}L(b))"
    assert rows[2, 1].medium_description == "M(L(alone))"


def test_a_model_is_fed_in_batches_and_the_default_gives_unit_vectors(spark):
    contents = spark.createDataFrame([("p", "g", i, 0, "word " * i + "end") for i in range(5)],
                                     KEY + "content string")

    def load():
        return lambda texts: np.array([[len(text), 1.0] for text in texts], np.float32)

    rows = embed.embed_contents(contents, load, batch_size=2).collect()
    assert {r.line_no: r.embedding for r in rows} == {i: [5.0 * i + 3, 1.0] for i in range(5)}
    same = embed.embed_contents(contents, dim=16).toPandas()["embedding"]
    assert np.allclose(np.linalg.norm(np.vstack(same[1:]), axis=1), 1)


def test_quartiles_are_values_at_their_rank(spark, monkeypatch):
    monkeypatch.setattr(quotes, "SPLITS", 3)
    rng = np.random.default_rng(2)
    odd = [1e308, -1e308, float("inf"), 0.1, 0.1 + 1e-17, None, None]
    columns = {"open": [*rng.normal(size=200).tolist(), *odd], "high": [7.0] * 207,
               "low": [None] * 207, "close": [float(i % 4) for i in range(207)]}
    table = spark.createDataFrame(pd.DataFrame({k: pd.Series(v, dtype=object)
                                                for k, v in columns.items()}),
                                  "open double, high double, low double, close double")
    rows = {r.column_name: r for r in quotes.column_profile(table, tuple(columns)).collect()}
    for name, values in columns.items():
        known = sorted(v for v in values if v is not None)
        row = rows[name]
        assert (row.n, row.nulls) == (len(known), len(values) - len(known))
        expected = [known[-(-len(known) * q // 4) - 1] if known else None for q in (1, 2, 3)]
        assert [row.q25, row.q50, row.q75] == expected


@pytest.mark.parametrize("query", [describe.describe_hierarchy, describe.topic_layers])
def test_samples_are_read_once_for_all_levels(spark, query):
    topic = "project_id string, content_group string, content_topic_clusters int, content_topic int, "
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    rows = [("p", "g", 5, 0, "one text"), ("p", "g", 5, 1, "two texts"), ("p", "g", 2, 0, "both")]
    samples = spark.createDataFrame(rows, topic + "text string").withColumn(
        "text", F.udf(counted, "string").asNondeterministic()("text"))
    sizes = spark.createDataFrame(
        [("p", "g", 5, 0, 0, 4, 9), ("p", "g", 5, 1, 0, 5, 9), ("p", "g", 2, 0, None, 9, 9)],
        topic + "content_topic_ancestor int, topic_size bigint, total_size bigint")
    assert query(samples, sizes, levels=(2, 5)).count() == 3
    assert read.value == 3
