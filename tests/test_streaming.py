"""Streams fed with late rows, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from topiq.streaming import posts, readings

T0 = dt.datetime(2024, 5, 1, 10, 0)


def test_readings_count_however_late_they_arrive(spark, tmp_path):
    source, log, checkpoint = (str(tmp_path / name) for name in ("in", "log", "checkpoint"))
    day = dt.timedelta(days=1)
    arrivals = [[(1, T0, 2.0, T0)], [(1, T0 + 60 * day, 5.0, T0 + 60 * day)],
                [(1, T0 + dt.timedelta(minutes=5), 4.0, T0 + 61 * day), (1, T0, 6.0, T0 + 61 * day)]]
    for rows in arrivals:
        spark.createDataFrame(rows, readings.READING_SCHEMA).coalesce(1).write.mode(
            "append").parquet(source)
        readings.run_hourly_mean_stream(spark, source, log, checkpoint)
    got = {r["hour"]: (r["mean"], r["n"]) for r in readings.hourly_mean_table(spark, log).collect()}
    assert got == {T0: (5.0, 2), T0 + 60 * day: (5.0, 1)}


def test_posts_wait_for_their_configuration(spark, tmp_path):
    source, log, checkpoint, attachments = (
        str(tmp_path / name) for name in ("in", "log", "checkpoint", "attachments"))
    columns = "attachment_id bigint, import_id string, project_id string, params string, created_at timestamp"
    spark.createDataFrame([], columns).write.parquet(attachments)
    spark.createDataFrame([("p", "a", 1, "7", "hello", "ann", None, "en", T0)],
                          posts.POST_SCHEMA).write.parquet(source)
    posts.run_import_stream(spark, source, attachments, log, checkpoint)
    assert posts.content_table(spark, log, attachments).count() == 0
    params = json.dumps({"format": {}, "mapping": [{"type": "text", "input": c}
                                                   for c in ("text", "original_id", "author")]})
    spark.createDataFrame([(1, "a", "p", params, T0)], columns).write.mode("append").parquet(attachments)
    row, = posts.content_table(spark, log, attachments).collect()
    assert (row["content"], row["original_id"], row["dim_1"]) == ("hello", "7", "ann")
