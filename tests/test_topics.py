"""Topic jobs: clustering laws, samples, roll-up texts, validation and scoped writes."""

from __future__ import annotations

import functools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiq.operators import assignments, describe
from topiq.plans import topics
from topiq.sources.tables import replace_scopes


def test_samples_and_layers(spark, small_dir):
    s1 = {(r[1], r[2], r[3]): r for r in topics.topic_samples(spark, small_dir, seed=1).collect()}
    s1b = {(r[1], r[2], r[3]): r for r in topics.topic_samples(spark, small_dir, seed=1).collect()}
    s2 = {(r[1], r[2], r[3]): r for r in topics.topic_samples(spark, small_dir, seed=2).collect()}
    assert s1 == s1b
    assert all(r["n_sampled"] == min(7, r["topic_size"]) for r in s1.values())
    assert any(s1[k]["text"] != s2[k]["text"] for k in s1 if s1[k]["topic_size"] > 7)
    layers = topics.topic_layers(spark, small_dir, seed=1).collect()
    by = {(r["content_group"], r["content_topic_clusters"], r["content_topic"]): r for r in layers}
    for k, r in by.items():
        assert r["text_chars"] == len(r["text"])
        if k[1] == 500:
            assert r["n_parts"] == 1 and r["text"] == s1[k]["text"]
    kids = {}
    for k, r in by.items():
        if k[1] != 20:
            coarser = {500: 180, 180: 60, 60: 20}[k[1]]
            kids.setdefault((k[0], coarser, r["content_topic_ancestor"]), []).append(r)
    for k, ch in kids.items():
        if k in by:
            assert by[k]["text_chars"] == sum(c["text_chars"] for c in ch) + 3 * (len(ch) - 1)
            assert by[k]["n_parts"] == sum(c["n_parts"] for c in ch)


def test_orphan_reasons(spark):
    # made-up assignment rows and chunk keys for the test
    a = spark.createDataFrame([
        ("p", "g", 1, 0, 20, 3, None), ("p", "g", 1, 0, 60, 7, 3), ("p", "g", 1, 0, 60, 7, 3),
        ("p", "g", 2, 0, 20, 25, None), ("p", "g", 2, 0, 60, 8, 4),
        ("p", "g", 3, 0, 20, 1, 5), ("p", "g", 9, 0, 20, 1, None)],
        "project_id string, import_id string, line_no bigint, line int, "
        "content_topic_clusters int, content_topic int, content_topic_ancestor int")
    c = spark.createDataFrame([("p", "g", n, 0) for n in (1, 2, 3)],
                              "project_id string, content_group string, line_no bigint, line int")
    got = {(r["line_no"], r["content_topic_clusters"]): r["reason"]
           for r in assignments.orphan_assignments(a, c).collect()}
    assert got == {(2, 20): "out_of_range", (2, 60): "bad_ancestor", (3, 20): "bad_ancestor",
                   (9, 20): "no_content"}


def test_replace_scopes_is_idempotent_and_clears_empty_scopes(spark, tmp_path):
    spark.sql(f"CREATE DATABASE scoped_test LOCATION '{tmp_path}'")
    table = "scoped_test.rows"
    rows = spark.createDataFrame([("p", "a", 1), ("p", "a", 2), ("p", "b", 3)],
                                 "project_id string, content_group string, x int")
    scopes = rows.select("project_id", "content_group").distinct()
    replace_scopes(spark, rows, table, ["project_id", "content_group"], scopes)
    replace_scopes(spark, rows, table, ["project_id", "content_group"], scopes)
    assert spark.table(table).count() == 3
    only_a = rows.where(F.col("content_group") == "a")
    replace_scopes(spark, only_a.limit(0), table, ["project_id", "content_group"],
                   scopes.where(F.col("content_group") == "b"))
    assert sorted(r["x"] for r in spark.table(table).collect()) == [1, 2]
    spark.sql("DROP DATABASE scoped_test CASCADE")


def _best_sse(p, k, runs=10):
    """Least sum of squared distances of several plain k-means runs."""
    best = np.inf
    for seed in range(runs):
        rng = np.random.default_rng(seed)
        c = [p[rng.integers(len(p))]]
        while len(c) < k:
            near = np.min([((p - x) ** 2).sum(1) for x in c], axis=0)
            c.append(p[rng.choice(len(p), p=near / near.sum())])
        c = np.array(c)
        for _ in range(50):
            d = ((p[:, None] - c[None]) ** 2).sum(2)
            label = d.argmin(1)
            c = np.array([p[label == j].mean(0) if (label == j).any() else c[j] for j in range(k)])
        best = min(best, d.min(1).sum())
    return best


def _sse(p, label):
    return sum(((p[label == j] - p[label == j].mean(0)) ** 2).sum() for j in np.unique(label))


def _quality(rows, vecs, level=lambda r: 20, least=3):
    """Sum of squares over the best one, for every (import, level) with spare chunks."""
    groups = {}
    for r in rows:
        groups.setdefault((r["content_group"], level(r)), []).append(r)
    ratios = {}
    for (g, k), rs in sorted(groups.items()):
        p = np.array([vecs[g, r["line_no"], r["line"]] for r in rs])
        label = np.array([r["content_topic"] for r in rs])
        assert len(set(label)) == min(k, len(np.unique(p, axis=0)))
        if len(p) > 1.2 * k and sum(1 for x in ratios if x[1] == k) < least:
            ratios[g, k] = _sse(p, label) / _best_sse(p, k)
    return ratios


def test_only_topics_without_finer_ones_are_lowest(spark):
    sizes = spark.createDataFrame(
        [("g", 20, 0, None), ("g", 20, 1, None), ("g", 60, 5, 0), ("g", 60, 6, 0), ("g", 180, 7, 5),
         ("h", 20, 0, None)],
        "content_group string, content_topic_clusters int, content_topic int, "
        "content_topic_ancestor int")
    assert sorted(map(tuple, describe.lowest_topics(sizes).collect())) == [
        ("g", 20, 1), ("g", 60, 6), ("g", 180, 7), ("h", 20, 0)]
