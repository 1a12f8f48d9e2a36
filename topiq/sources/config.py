"""Import configurations and project parameters.

Each import is uploaded with one or more attachments whose ``params`` JSON names
the file format and the column mapping (text, original id, then dimensions).
Project parameters are rows of (parameter, key, idx, value) folded into one
value per parameter plus an ordered item list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARAMS_SCHEMA = (
    "struct<format: struct<encoding: string, delimiter: string, quote: string, "
    "escape: string, quoteEscape: string>, "
    "mapping: array<struct<type: string, input: string, format: string>>>"
)


def parse_params(attachments: DataFrame) -> DataFrame:
    """Attachments with the parsed ``p`` struct and a ``valid`` flag.

    Valid means: the text is a JSON object with a ``format`` object and a
    ``mapping`` array; truncated or other JSON is invalid.
    """
    p = F.from_json("params", PARAMS_SCHEMA)
    is_object = F.expr("json_object_keys(params)").isNotNull()
    return (attachments
            .withColumn("p", F.when(is_object, p))
            .withColumn("valid", F.coalesce(
                is_object & F.col("p.format").isNotNull() & F.col("p.mapping").isNotNull(),
                F.lit(False))))


def resolve_import_config(attachments: DataFrame) -> DataFrame:
    """One row per import: its valid configuration, the latest upload winning.

    Ties on ``created_at`` go to the larger ``attachment_id``.  An import whose
    uploads are all invalid keeps a row with only ``project_id`` (of its latest
    upload) and every other field null.
    """
    a = parse_params(attachments)
    order = F.struct("created_at", "attachment_id")
    best = (a.groupBy("import_id").agg(
        F.max_by(F.struct("attachment_id", "project_id", "p"),
                 F.when(F.col("valid"), order)).alias("w"),
        F.max_by("project_id", order).alias("latest_project")))
    m = F.col("w.p.mapping")
    date_entry = F.filter(m, lambda e: e["type"] == "date")
    date_entry = F.get(date_entry, F.lit(0))
    orig = F.get(m, F.lit(1))["input"]
    return best.select(
        "import_id",
        F.coalesce(F.col("w.project_id"), F.col("latest_project")).alias("project_id"),
        F.col("w.attachment_id").alias("attachment_id"),
        F.col("w.p.format.delimiter").alias("delimiter"),
        F.col("w.p.format.quote").alias("quote"),
        F.col("w.p.format.escape").alias("escape"),
        F.col("w.p.format.encoding").alias("encoding"),
        F.get(m, F.lit(0))["input"].alias("text_column"),
        F.when(orig != "", orig).alias("original_id_column"),
        date_entry["input"].alias("date_column"),
        date_entry["format"].alias("date_pattern"),
        F.when(m.isNotNull(), F.greatest(F.size(m) - 2, F.lit(0))).cast("int")
        .alias("n_dimensions"),
        m.alias("mapping"),
    )


def invalid_imports(config: DataFrame) -> DataFrame:
    """Imports none of whose uploads is valid (the report the job must give)."""
    return config.where(F.col("attachment_id").isNull()).select("import_id", "project_id")


def project_config(params: DataFrame) -> DataFrame:
    """Fold parameter rows into one value per (project, parameter).

    ``value`` is the whole-value row (null idx) with the largest param_id;
    ``items`` the indexed rows ordered by idx then param_id.
    """
    whole = F.when(F.col("idx").isNull(), F.col("param_id"))
    item = F.when(F.col("idx").isNotNull(),
                  F.struct("idx", "param_id", "key", "value"))
    g = params.groupBy("project_id", "parameter").agg(
        F.max_by("value", whole).alias("value"),
        F.array_sort(F.collect_list(item)).alias("raw_items"))
    return g.select(
        "project_id", "parameter", "value",
        # The parser stops after the first value, so the text must also fit inside others.
        F.when(F.col("value").isNotNull(),
               F.try_parse_json(F.concat(F.lit('{"v":'), "value", F.lit("}"))).isNotNull()
               & F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).isNotNull())
        .alias("value_is_json"),
        F.transform("raw_items", lambda x: F.struct(
            x["key"].alias("key"), x["idx"].alias("idx"), x["value"].alias("value")))
        .alias("items"),
    )


def latest_by(df: DataFrame, keys: list[str], order_cols: list) -> DataFrame:
    """Keep the row with the largest ``order_cols`` per ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() if isinstance(c, str) else c
                                            for c in order_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
