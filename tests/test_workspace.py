"""Result tables replaced import by import, on small hand-built imports.

All post texts, authors and ids below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from topiq.plans import workspace as ws
from topiq.sources.tables import append_rows, ensure_table

POSTS = ("project_id string, import_id string, line_no bigint, original_id string, text string, "
         "author string, posted_at string, lang string, imported_at timestamp")
ATTACHMENTS = ("attachment_id bigint, import_id string, project_id string, params string, "
               "created_at timestamp")
ASSIGNED = ("project_id string, import_id string, line_no bigint, line int, "
            "content_topic_clusters int, content_topic int, content_topic_ancestor int")
IMPORTS = [("p1", "one"), ("p1", "One"), ("p2", "it's \\ odd")]
T0 = dt.datetime(2024, 5, 1)
PARAMS = json.dumps({"format": {"delimiter": ";"}, "mapping": [
    {"type": "text", "input": "text"}, {"type": "text", "input": "original_id"},
    {"type": "text", "input": "author"},
    {"type": "date", "input": "posted_at", "format": "yyyy-MM-dd HH:mm:ss"}]})


@pytest.fixture
def folder(spark, tmp_path):
    """Three imports of 30 posts on 30 days, one topic each; Ann wrote two posts of the first."""
    posts, assigned = [], []
    for k, (project, name) in enumerate(IMPORTS):
        for n in range(30):
            author = " ANN\t" if k == 0 and n in (4, 9) else f"author {n % 3}"
            posts.append((project, name, n, str(n), f"some words of post {n}", author,
                          f"2024-03-{n + 1:02d} 10:00:00", "en", T0))
            assigned.append((project, name, n, 0, 20, k, None))
    attachments = [(k, name, project, PARAMS, T0) for k, (project, name) in enumerate(IMPORTS)]
    for name, rows, schema in (("posts", posts, POSTS), ("attachments", attachments, ATTACHMENTS),
                               ("topic_assignments", assigned, ASSIGNED)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def workspace(spark, tmp_path):
    made = ws.create_workspace(spark, "test_results", f"{tmp_path}/results")
    yield made
    spark.sql(f"DROP DATABASE {made.name} CASCADE")


def _stored(spark, workspace):
    return {(r.table_name, r.content_group): r.rows
            for r in ws.stored_rows(spark, workspace).collect()}


def test_each_import_has_its_scope_in_every_table(spark, folder, workspace):
    inputs = ws.read_inputs(spark, folder)
    ws.store_results(spark, workspace, inputs)
    first = _stored(spark, workspace)
    assert set(first) == {(table, name) for table in ws.TABLES for _, name in IMPORTS}
    assert first["norm_contents", "one"] == 30
    # 30 actual days, of which none is 0, and nine forecast ones.
    assert first["comp_content_time_series", "One"] == 39
    ws.store_results(spark, workspace, inputs)
    assert _stored(spark, workspace) == first

    scope = spark.createDataFrame([IMPORTS[2]], "project_id string, content_group string")
    ws.store_results(spark, workspace, inputs.each(lambda table: table.limit(0)), scope)
    assert _stored(spark, workspace) == {key: n for key, n in first.items()
                                         if key[1] != IMPORTS[2][1]}


def test_an_import_is_loaded_alone(spark, folder, workspace):
    inputs = ws.read_inputs(spark, folder)
    ws.store_results(spark, workspace, ws.Inputs(
        inputs.posts.where("line_no < 25"), inputs.attachments, inputs.assignments))
    ws.reload_import(spark, folder, workspace, *IMPORTS[1])
    stored = _stored(spark, workspace)
    assert [stored["norm_contents", name] for _, name in IMPORTS] == [25, 30, 25]
    one = ws.read_inputs(spark, folder, *IMPORTS[1]).posts
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(import_id,One)" in plan[plan.index("PushedFilters"):]


def test_a_failed_computation_leaves_the_stored_rows(spark, folder, workspace):
    inputs = ws.read_inputs(spark, folder)
    ws.store_results(spark, workspace, inputs)
    first = _stored(spark, workspace)
    broken = inputs.assignments.withColumn("content_topic", F.when(
        F.col("line_no") == 7, F.raise_error(F.lit("unreadable"))).otherwise(F.col("content_topic")))
    with pytest.raises(Exception, match="unreadable"):
        ws.store_results(spark, workspace, ws.Inputs(
            inputs.posts.where("line_no < 9"), inputs.attachments, broken))
    assert _stored(spark, workspace) == first


def test_erased_authors_leave_no_trace(spark, folder, workspace):
    inputs = ws.read_inputs(spark, folder)
    ws.store_results(spark, workspace, inputs)
    first = _stored(spark, workspace)
    unknown = ws.erase_authors(spark, workspace, inputs, ["Ann ", "nobody"])
    assert [r.name for r in unknown.collect()] == ["nobody"]
    stored = _stored(spark, workspace)
    assert stored["norm_contents", "one"] == 28
    assert all(stored[key] == n for key, n in first.items() if key[1] != "one")
    values = spark.table(workspace.table("norm_content_dims")).select("value").collect()
    assert not [r.value for r in values if r.value.strip().lower() == "ann"]


def test_posts_without_an_author_are_not_erased(spark, folder, workspace):
    inputs = ws.read_inputs(spark, folder)
    nameless = ws.Inputs(inputs.posts.withColumn("author", F.when(F.col("line_no") != 5, F.col("author"))),
                         inputs.attachments, inputs.assignments)
    assert not ws.erase_authors(spark, workspace, nameless, ["ann", None]).collect()
    assert {key: n for key, n in _stored(spark, workspace).items()
            if key[0] == "norm_contents"} == {("norm_contents", "one"): 28}


def test_rows_of_a_few_imports_are_picked_without_a_shuffle(spark, folder, monkeypatch):
    scope = spark.createDataFrame([IMPORTS[1]], "project_id string, content_group string")
    few = ws.read_inputs(spark, folder).of_imports(scope)
    monkeypatch.setattr(ws, "FEW_IMPORTS", 0)
    many = ws.read_inputs(spark, folder).of_imports(scope)
    for table in ("posts", "attachments", "assignments"):
        plan = getattr(few, table)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan
        rows = sorted(map(str, getattr(few, table).collect()))
        assert rows and rows == sorted(map(str, getattr(many, table).collect()))


def test_workspace_names_tell_all_ids_apart():
    ids = ["ab", "Ab", "a_b", "a-b", "a b", "a_", "_a", "é", "5f", "_5f_", ""]
    names = [ws.workspace_name(i) for i in ids]
    assert len(set(names)) == len(ids)
    assert all(name == name.lower() and name.replace("_", "").isalnum() for name in names)


def test_tables_take_new_columns_and_rows_by_name(spark, workspace):
    table = workspace.table("kept")
    ensure_table(spark, table, "x int, y string")
    append_rows(spark.createDataFrame([("a", 1)], "y string, x int"), table)
    for _ in range(2):
        ensure_table(spark, table, "z int, X int")
    append_rows(spark.createDataFrame([(3, 2)], "z int, x int"), table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a", None), (2, None, 3)]
    with pytest.raises(ValueError, match="no column w"):
        append_rows(spark.createDataFrame([(1,)], "w int"), table)


def test_only_imports_with_another_configuration_are_read_again(spark, folder, workspace):
    inputs = ws.read_inputs(spark, folder)
    ws.import_contents(spark, workspace, inputs)
    assert ws.reimport_changed(spark, workspace, inputs).count() == 0
    spaced = F.when(F.col("import_id") == "One", F.replace("params", F.lit(": "), F.lit(" :  ")))
    other = F.when(F.col("import_id") == "one", F.replace("params", F.lit("yyyy-MM"), F.lit("yyyy/MM")))
    changed = ws.Inputs(inputs.posts, inputs.attachments.withColumn(
        "params", F.coalesce(spaced, other, "params")), inputs.assignments)
    assert [r.content_group for r in ws.reimport_changed(spark, workspace, changed).collect()] == ["one"]
    dated = spark.table(workspace.table("norm_contents")).where("dim_2 is not null")
    assert {r.content_group for r in dated.collect()} == {"One", IMPORTS[2][1]}
    assert ws.reimport_changed(spark, workspace, changed).count() == 0
