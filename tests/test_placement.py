"""New contents placed in topics, and exports published in one switch, on hand-built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from topiq.sources.tables import publish

VECTORS = "import_id string, line_no bigint, line int, embedding array<float>"


def test_readers_see_the_old_or_the_new_export(spark, tmp_path):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/db'")
    view, place = "published.topics", f"{tmp_path}/versions"
    ids = lambda table: sorted(r.id for r in table.collect())
    publish(spark.range(3), view, place)
    opened = spark.table(view)
    publish(spark.range(5, 7), view, place)
    assert ids(opened) == [0, 1, 2] and ids(spark.table(view)) == [5, 6]
    broken = spark.range(100).withColumn("id", F.when(F.col("id") == 99, F.raise_error(
        F.lit("interrupted")).cast("bigint")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="interrupted"):
        publish(broken, view, place)
    assert ids(spark.table(view)) == [5, 6]
    publish(spark.range(1), view, place)
    assert ids(spark.table(view)) == [0]
    spark.sql("DROP DATABASE published CASCADE")
