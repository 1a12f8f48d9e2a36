"""The import pipeline: raw post rows to normalised content chunks.

A post row is one data line of an uploaded export.  Its import's configuration
names which column holds the text, which the original id and which the
dimensions (author, posted date, language).  Texts are cut into fixed-width
chunks; every chunk carries the post's dimension values.  The content key is
``(content_group, line_no, line)`` with ``content_group`` the import id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiq.functions.dates import day_text, parse_day
from topiq.functions.text import CHUNK_WIDTH, chunk_pieces

# Dimension columns a content table has even when fewer are mapped.
LEAST_DIMENSIONS = 3


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per (import_id, line_no): re-delivered lines are identical copies."""
    return posts.dropDuplicates(["import_id", "line_no"])


def _pick(name: Column, columns: list[str]) -> Column:
    """The text of the post column whose name is in ``name``; null if there is none."""
    return F.coalesce(*[F.when(name == c, F.col(c).cast("string")) for c in columns])


def unreadable_imports(posts: DataFrame, config: DataFrame) -> DataFrame:
    """Configured imports whose text column the posts lack, so that they give no content."""
    return (config.where("attachment_id is not null")
            .where(~F.coalesce(F.col("text_column").isin(posts.columns), F.lit(False)))
            .select("import_id", "project_id", "text_column"))


def with_config(posts: DataFrame, config: DataFrame) -> DataFrame:
    """Attach each post's import configuration (``has_config`` flags a valid one).

    The configuration has one row per import; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and shuffles
    otherwise, so no fixed size is assumed.
    """
    cfg = config.select(
        "import_id", "original_id_column", "text_column", "date_column",
        "date_pattern", "mapping",
        F.col("attachment_id").isNotNull().alias("has_config"))
    return (posts.join(cfg, "import_id", "left")
            .withColumn("has_config", F.coalesce("has_config", F.lit(False))))


def dated_lines(posts: DataFrame, config: DataFrame) -> DataFrame:
    """Distinct post lines with text, posted day and the date parse status.

    status: 'null' (missing or ''), 'no_config', 'invalid', 'ok'.
    """
    p = with_config(dedupe_posts(posts), config)
    raw = F.coalesce(_pick(F.col("date_column"), posts.columns), F.col("posted_at"))
    day = parse_day(raw, F.col("date_pattern"))
    status = (F.when(raw.isNull() | (raw == ""), "null")
              .when(~F.col("has_config"), "no_config")
              .when(day.isNull(), "invalid")
              .otherwise("ok"))
    return p.select("project_id", "import_id", "line_no", "posted_at", "text",
                    F.when(status == "ok", day).alias("posted_day"),
                    status.alias("status"), "has_config")


def post_dates(posts: DataFrame, config: DataFrame) -> DataFrame:
    """Posted day and parse status of each distinct post line."""
    return dated_lines(posts, config).select(
        "import_id", "line_no", "posted_at", "posted_day", "status")


def chunk_posts(posts: DataFrame, width: int = CHUNK_WIDTH,
                text: str = "text") -> DataFrame:
    """One row per fixed-width piece of each distinct post's text."""
    p = dedupe_posts(posts).select("import_id", "line_no", text)
    return (p.select("import_id", "line_no",
                     F.posexplode(chunk_pieces(F.col(text), width)).alias("line", "content"))
            .select("import_id", "line_no", F.col("line").cast("int"), "content",
                    F.length("content").cast("int").alias("n_chars")))


def _dimension(k: int, columns: list[str]) -> Column:
    """Value of dimension ``k``: mapping entry k+1, read as a day for 'date' entries."""
    entry = F.get("mapping", F.lit(k + 1))
    raw = _pick(entry["input"], columns)
    return (F.when(entry.isNull(), F.lit(None).cast("string"))
            .when(entry["type"] == "date", day_text(raw, entry["format"]))
            .otherwise(raw))


def content_chunks(posts: DataFrame, config: DataFrame,
                   width: int = CHUNK_WIDTH, n_dimensions: int | None = None) -> DataFrame:
    """Normalised content chunks of every import with a valid configuration.

    Without ``n_dimensions`` there are as many dimension columns as the longest
    mapping names, three at least.

    Columns: project_id, content_group, line_no, line, original_id, content,
    dim_1..dim_n.  original_id is the mapped column when the configuration maps
    one (null and '' kept), else the line number as text.
    """
    if n_dimensions is None:
        n_dimensions = max(config.agg(F.max("n_dimensions")).first()[0] or 0, LEAST_DIMENSIONS)
    p = with_config(dedupe_posts(posts), config).where("has_config")
    text = _pick(F.col("text_column"), posts.columns)
    orig = F.when(F.col("original_id_column").isNotNull(),
                  _pick(F.col("original_id_column"), posts.columns)).otherwise(
        F.col("line_no").cast("string"))
    dims = [_dimension(k, posts.columns).alias(f"dim_{k}") for k in range(1, n_dimensions + 1)]
    staged = p.select(
        "project_id", F.col("import_id").alias("content_group"), "line_no",
        orig.alias("original_id"), chunk_pieces(text, width).alias("_pieces"), *dims)
    return staged.select(
        "project_id", "content_group", "line_no",
        F.posexplode("_pieces").alias("line", "content"),
        "original_id", *[f"dim_{k}" for k in range(1, n_dimensions + 1)],
    ).select("project_id", "content_group", "line_no", F.col("line").cast("int"),
             "original_id", "content", *[f"dim_{k}" for k in range(1, n_dimensions + 1)])


def chunk_keys(contents: DataFrame) -> DataFrame:
    """The key columns of content chunks."""
    return contents.select("project_id", "content_group", "line_no", "line")


def dimension_numbers(contents: DataFrame) -> list[int]:
    """Numbers k of the columns dim_k."""
    return sorted(int(c[4:]) for c in contents.columns if c.startswith("dim_"))


def long_dimensions(contents: DataFrame) -> DataFrame:
    """One row per (chunk, dimension) with a non-null value."""
    arr = F.array(*[F.struct(F.lit(k).alias("dimension"), F.col(f"dim_{k}").alias("value"))
                    for k in dimension_numbers(contents)])
    return (contents.select("project_id", "content_group", "line_no", "line",
                            F.inline(arr))
            .where(F.col("value").isNotNull()))


def dimension_id(value: Column) -> Column:
    """Lower-case hex SHA-1 of the value's UTF-8 bytes."""
    return F.sha1(value.cast("binary"))


def dimension_values(contents: DataFrame) -> DataFrame:
    """Distinct non-null dimension values per import with key and chunk count.

    The aggregate is partial per task before the shuffle, so a hot value (a
    bot account writing a tenth of all posts) is pre-summed on the map side.
    """
    return (long_dimensions(contents)
            .groupBy("project_id", "content_group", "dimension", "value")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("project_id", "content_group", F.col("dimension").cast("int"),
                    "value", dimension_id(F.col("value")).alias("dimension_id"), "count"))


def quality_report(posts: DataFrame, config: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    """Per import: rows, repeats, missing texts, date outcomes and chunk count.

    Raw rows are counted with a partial aggregate; everything else comes from
    one pass over the de-duplicated lines.
    """
    raw = posts.groupBy("import_id").agg(
        F.min("project_id").alias("project_id"), F.count(F.lit(1)).alias("rows"))
    n_chunks = F.when(F.length("text") > 0, F.ceil(F.length("text") / F.lit(width)))
    lines = dated_lines(posts, config).groupBy("import_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("text").isNull() | (F.col("text") == ""), 1)).alias("no_text"),
        F.coalesce(F.sum(n_chunks), F.lit(0)).alias("chunks"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"date_{s}")
          for s in ("ok", "null", "invalid", "no_config")],
        F.max("has_config").alias("config_ok"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (raw.join(lines, "import_id", "left")
            .select("import_id", "project_id", F.col("rows").cast("bigint").alias("rows"),
                    zero("lines"),
                    (F.col("rows") - F.coalesce("lines", F.lit(0))).cast("bigint").alias("repeats"),
                    zero("no_text"), zero("chunks"), zero("date_ok"), zero("date_null"),
                    zero("date_invalid"), zero("date_no_config"),
                    F.coalesce("config_ok", F.lit(False)).alias("config_ok")))
