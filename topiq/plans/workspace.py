"""All results of an import in one workspace, replaced import by import.

A workspace is a database with one table per kind of result; every table holds one
scope (project and import) beside the other.  A run computes all results of the imports
it covers first and replaces their scopes afterwards, so a failed computation leaves
every table as it was, and other imports are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.operators import assignments, contents, dims, forecast, series, terms
from topiq.session import checkpointed
from topiq.sources.config import resolve_import_config
from topiq.sources.tables import SCOPE, Database, Source, ensure_table, read_table, replace_scopes

# So many imports at most are sent to every task to pick their rows.
FEW_IMPORTS = 100_000

_SCOPE = "project_id string, content_group string, "
_CHUNK = _SCOPE + "line_no bigint, line int, "
_TOPIC = _SCOPE + "content_topic_clusters int, content_topic int, "
# Columns a table has at least; wider contents add their dimensions.
TABLES = {
    "norm_contents": _CHUNK + "original_id string, content string, "
                              "dim_1 string, dim_2 string, dim_3 string",
    "norm_content_dims": _SCOPE + "dimension int, value string, dimension_id string, count bigint",
    "comp_content_clusterings": _CHUNK + "content_topic_clusters int, content_topic int, "
                                         "content_topic_ancestor int",
    "comp_content_terms": _TOPIC + "term string, count bigint, score double",
    "comp_content_topic_dims": _TOPIC + "dimension int, dimension_id string, topic_size bigint, "
                                        "total_size bigint, score double",
    "comp_content_time_series": _TOPIC + "dimension int, date string, forecast_model string, "
                                         "count int, lower_count int, upper_count int",
}


@dataclass(frozen=True)
class Inputs:
    """The raw tables that all results of an import come from."""

    posts: DataFrame
    attachments: DataFrame
    assignments: DataFrame

    def each(self, change: Callable[[DataFrame], DataFrame]) -> Inputs:
        return Inputs(change(self.posts), change(self.attachments), change(self.assignments))

    def of_imports(self, scopes: DataFrame) -> Inputs:
        """The rows of some imports; ``scopes`` is one row per import.

        A few imports are counted first and then picked where the tables are read, so
        that the rows of all others are not shuffled.
        """
        imports = scopes.select(F.col("content_group").alias("import_id"))
        if imports.limit(FEW_IMPORTS + 1).count() <= FEW_IMPORTS:
            imports = F.broadcast(imports)
        return self.each(lambda table: table.join(imports, "import_id", "left_semi"))


def read_inputs(spark: SparkSession, base: Source, project_id: str | None = None,
                import_id: str | None = None) -> Inputs:
    """The raw tables of ``base``, of one project or import where named.

    The filters reach the scans, which skip files and row groups without such rows.
    """
    wanted: list[Column] = [F.col(name) == value for name, value in (
        ("project_id", project_id), ("import_id", import_id)) if value is not None]

    def limited(table: DataFrame) -> DataFrame:
        for condition in wanted:
            table = table.where(condition)
        return table

    return Inputs(*(read_table(spark, base, name) for name in (
        "posts", "attachments", "topic_assignments"))).each(limited)


def create_workspace(spark: SparkSession, name: str, location: str | None = None) -> Database:
    """The workspace ``name`` with all its tables, created where they are missing."""
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{place}")
    workspace = Database(name)
    for table, schema in TABLES.items():
        ensure_table(spark, workspace.table(table), schema, SCOPE)
    return workspace


def compute_results(inputs: Inputs) -> dict[str, DataFrame]:
    """Rows of every result table, each computed once and stored."""
    content = checkpointed(contents.content_chunks(
        inputs.posts, resolve_import_config(inputs.attachments)))
    clean = checkpointed(assignments.clean_assignments(inputs.assignments, content))
    daily = series.long_series(series.topic_daily_series(content, clean))
    later = {
        "norm_content_dims": contents.dimension_values(content),
        "comp_content_terms": terms.topic_terms(content, clean),
        "comp_content_topic_dims": dims.topic_dim_scores(dims.dim_topic_counts(content, clean)),
        "comp_content_time_series": forecast.forecast_table(checkpointed(daily)),
    }
    return {"norm_contents": content, "comp_content_clusterings": clean} | {
        table: checkpointed(rows) for table, rows in later.items()}


def covered_scopes(posts: DataFrame) -> DataFrame:
    return posts.select("project_id", F.col("import_id").alias("content_group")).distinct()


def store_results(spark: SparkSession, workspace: Database, inputs: Inputs,
                  scopes: DataFrame | None = None) -> None:
    """Compute all results of ``inputs`` and replace the scopes of the covered imports.

    ``scopes`` names the covered imports where some may have no post left; their rows
    are cleared from every table.
    """
    results = compute_results(inputs)
    scopes = checkpointed(covered_scopes(inputs.posts) if scopes is None else scopes)
    for table, rows in results.items():
        replace_scopes(spark, rows, workspace.table(table), SCOPE, scopes)


def reload_import(spark: SparkSession, base: Source, workspace: Database, project_id: str,
                  import_id: str) -> None:
    """Compute one import alone, from its rows of ``base``, and replace its results."""
    scope = spark.createDataFrame([(project_id, import_id)],
                                  "project_id string, content_group string")
    store_results(spark, workspace, read_inputs(spark, base, project_id, import_id), scope)


CONFIGS = "import_configs"


def config_texts(attachments: DataFrame) -> DataFrame:
    """``content_group`` and ``config``: format and mapping of each import's valid configuration.

    Texts are equal where the values are, whatever the order of keys and the white space.
    """
    params = F.try_parse_json("params")
    part = lambda path: F.to_json(F.try_variant_get(params, path, "variant"))
    return resolve_import_config(attachments).where("attachment_id is not null").select(
        F.col("import_id").alias("content_group"), "attachment_id").join(
            attachments.select("attachment_id", F.concat_ws("\n", part("$.format"), part("$.mapping"))
                               .alias("config")), "attachment_id").drop("attachment_id")


def import_contents(spark: SparkSession, workspace: Database, inputs: Inputs) -> None:
    """Import the posts of ``inputs`` into the content and dimension-value tables.

    The configuration that each import was read with is kept beside them, null where
    there was no valid one.
    """
    scopes = checkpointed(covered_scopes(inputs.posts))
    content = checkpointed(contents.content_chunks(
        inputs.posts, resolve_import_config(inputs.attachments)))
    configs = checkpointed(scopes.join(config_texts(inputs.attachments), "content_group", "left"))
    for table, rows in (("norm_contents", content),
                        ("norm_content_dims", checkpointed(contents.dimension_values(content))),
                        (CONFIGS, configs)):
        replace_scopes(spark, rows, workspace.table(table), SCOPE, scopes)


def reimport_changed(spark: SparkSession, workspace: Database, inputs: Inputs) -> DataFrame:
    """Import those imports again whose configuration differs from the stored one.

    Returns their scopes.  Posts of other imports are not processed, and a second run
    finds nothing to do.
    """
    stored = spark.table(workspace.table(CONFIGS)).withColumnRenamed("config", "stored")
    now = covered_scopes(inputs.posts).join(
        config_texts(inputs.attachments), "content_group", "left")
    changed = checkpointed(now.join(stored.select("content_group", "stored", F.lit(True).alias("old")),
                                    "content_group", "left").where(
        F.col("old").isNull() | ~F.col("config").eqNullSafe(F.col("stored"))).select(*SCOPE))
    if not changed.isEmpty():
        import_contents(spark, workspace, inputs.of_imports(changed))
    return changed


def author_name(author: Column) -> Column:
    """An author's name, however it is padded or capitalised."""
    return F.lower(F.regexp_replace(author, r"^\s+|\s+$", ""))


def erase_authors(spark: SparkSession, workspace: Database, inputs: Inputs,
                  names: Iterable[str]) -> DataFrame:
    """Erase the posts of the authors ``names`` from every table of the workspace.

    Only the imports they posted in are computed again, without their posts.  Returns
    the requested names that no post has (``name``).  The names come from the caller's
    memory, so they are sent to the posts and no post is shuffled by its author.
    """
    wanted = spark.createDataFrame([(name,) for name in names], "name string").select(
        author_name(F.col("name")).alias("name")).where("name is not null").distinct()
    posts = inputs.posts.withColumn("name", author_name(F.col("author")))
    found = checkpointed(posts.join(F.broadcast(wanted), "name", "left_semi").select(
        "name", "project_id", F.col("import_id").alias("content_group")).distinct())
    scopes = found.select(*SCOPE).distinct()
    left = Inputs(posts.join(F.broadcast(wanted), "name", "left_anti").drop("name"), inputs.attachments,
                  inputs.assignments).of_imports(scopes)
    store_results(spark, workspace, left, scopes)
    return wanted.join(found, "name", "left_anti")


def stored_rows(spark: SparkSession, workspace: Database) -> DataFrame:
    """Rows that each table of the workspace holds per import."""
    counts = [spark.table(workspace.table(table)).groupBy("content_group").count().select(
        F.lit(table).alias("table_name"), "content_group", F.col("count").alias("rows"))
        for table in TABLES]
    whole = counts[0]
    for part in counts[1:]:
        whole = whole.unionByName(part)
    return whole


def score_workspace(spark: SparkSession, workspace: Database,
                    import_id: str | None = None) -> None:
    """Score dimension values against topics from the tables of a workspace, in place.

    With ``import_id`` only that import's partitions are read and replaced.
    """
    stored = [spark.table(workspace.table(table)) for table in (
        "norm_contents", "comp_content_clusterings")]
    if import_id is not None:
        stored = [table.where(F.col("content_group") == import_id) for table in stored]
    content, clean = stored
    old = spark.table(workspace.table("comp_content_topic_dims"))
    if import_id is not None:
        old = old.where(F.col("content_group") == import_id)
    scopes = content.select(*SCOPE).union(old.select(*SCOPE)).distinct()
    scores = checkpointed(dims.topic_dim_scores(dims.dim_topic_counts(content, clean)))
    replace_scopes(spark, scores, workspace.table("comp_content_topic_dims"), SCOPE,
                   checkpointed(scopes))


def workspace_name(owner: str) -> str:
    """A database name for an owner's id: other characters than a-z and 0-9 as hex codes.

    Names do not tell capitals from small letters, so capitals are coded too.
    """
    return "workspace_" + "".join(c if c.isascii() and (c.islower() or c.isdigit())
                                  else "_" + c.encode().hex() + "_" for c in owner)
