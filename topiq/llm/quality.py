"""Quality rules: fixed limits, then robust outliers of each language and source.

Texts are measured by a few counts.  The counts become a vector of near-normal
statistics, and each group of documents (one language from one source) gets the
mean and covariance of its tightest part: the minimum covariance determinant,
found by concentration steps over all groups at once.  A document far from its
group's centre, by Mahalanobis distance, is rejected.  Everything is built-in
column expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.session import checkpointed

WHITE_SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

CORE_SHARE = 0.75  # rows of a group that its estimate is made from
REJECT_PROBABILITY = 1e-6  # of a document of a normally distributed group
MIN_GROUP_ROWS = 100  # smaller groups are judged by that of their language, or of all documents
SETTLED = 1e-3  # largest fall of a log-determinant that ends the concentration steps

SALTS = 64  # parts that the rows of one group are dealt over when they meet its estimate

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of three words that occur at least twice."""

    def covered(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
                    .otherwise(bind(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
                                    repeated)))

    def repeated(windows: Column) -> Column:
        hash_at = lambda i: F.get(windows, i)["hash"]
        twice = F.filter(windows, lambda w, i: F.coalesce(w["hash"] == hash_at(i + 1), F.lit(False))
                         | F.coalesce(w["hash"] == F.when(i > 0, hash_at(i - 1)), F.lit(False)))
        starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
        # A window adds the words up to the next repeated window, three at most.
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at,
                                                                      F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), covered)


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts of its texts; a null text has no words."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counts = bind(words, lambda w: F.struct(
        F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
        F.char_length(F.array_join(w, "")).alias("word_chars")))
    return docs.withColumns({
        "_words": counts,
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
    }).select("*", *[F.col(f"_words.{name}").cast("long").alias(name)
                     for name in ("n_words", "word_chars", "n_repeat_words")]).drop("_words")


def statistics() -> dict[str, tuple[Column, float]]:
    """Transformed counts, near normal in good text, with the least spread each may have."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "length": (F.log(words), 0.5),
        "word_length": (F.log(chars / words), 0.1),
        "symbols": (F.sqrt(F.col("n_symbols") / chars), 0.05),
        "capitals": (F.sqrt(F.col("n_capitals") / chars), 0.05),
        "repeats": (F.sqrt(F.col("n_repeat_words") / words), 0.1),
        "repeated_lines": (F.sqrt(F.col("n_dup_lines") / words), 0.05),
    }


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(probability) * part ** 0.5) ** 3


def _whitened(estimates: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Inverse Cholesky factor ``w_i_j`` and log-determinant of each row's covariance ``c_i_j``."""
    n = range(len(names))
    total = lambda terms: reduce(lambda a, b: a + b, terms, F.lit(0.0))
    for j in n:
        below = total(F.col(f"l_{j}_{k}") ** 2 for k in range(j))
        # The floor keeps a constant statistic from making the covariance singular.
        estimates = estimates.withColumn(
            f"l_{j}_{j}", F.sqrt(F.greatest(F.col(f"c_{j}_{j}") + floors[j] ** 2 - below,
                                            F.lit(floors[j] ** 2))))
        estimates = estimates.withColumns({
            f"l_{i}_{j}": (F.col(f"c_{i}_{j}") - total(F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
                                                       for k in range(j))) / F.col(f"l_{j}_{j}")
            for i in n if i > j})
    for i in n:
        estimates = estimates.withColumns({
            f"w_{i}_{j}": (F.lit(float(i == j)) - total(
                F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)))
            / F.col(f"l_{i}_{i}") for j in range(i + 1)})
    return estimates.withColumn("log_det", 2 * total(F.log(F.col(f"l_{i}_{i}")) for i in n))


def _squared_distance(names: list[str]) -> Column:
    rows = [reduce(lambda a, b: a + b, [F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}"))
                                        for j in range(i + 1)]) for i in range(len(names))]
    return reduce(lambda a, b: a + b, [row * row for row in rows])


def _with_group(rows: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """``rows`` with the columns of their group's row, no group meeting in one place."""
    every = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return rows.join(groups.withColumn("salt", every), [group, "salt"])


def robust_distances(rows: DataFrame, names: list[str], floors: list[float],
                     group: str) -> DataFrame:
    """``rows`` with ``distance``: the squared Mahalanobis distance from its group's core.

    ``rows`` need a column ``salt``, a number below ``SALTS`` that spreads a group.

    The core is the ``CORE_SHARE`` of a group whose covariance has a (locally)
    minimal determinant.  Each concentration step keeps the rows nearest to the
    last estimate, which never raises the determinant, and the steps end when no
    group's falls by more than ``SETTLED``.  Distances are scaled so that their
    median is that of a normal distribution.
    """
    n = range(len(names))
    start = rows.groupBy(group).agg(*[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"q_{i}")
                                      for i, name in enumerate(names)])
    start = start.select(
        group, *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in n],
        *[(((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0))
          .alias(f"c_{i}_{j}") for i in n for j in range(i + 1)])
    kept = [group, "log_det", *[f"m_{i}" for i in n],
            *[f"w_{i}_{j}" for i in n for j in range(i + 1)]]
    estimates = checkpointed(_whitened(start, names, floors).select(*kept))
    first = True
    while True:
        near = _with_group(rows, estimates, group).withColumn(
            "distance", _squared_distance(names))
        near = near.select(group, "salt", "log_det", "distance", *names)
        limits = near.groupBy(group).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = _with_group(near, limits, group).filter("distance <= limit").groupBy(group).agg(
            F.first("log_det").alias("last_log_det"),
            *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in n for j in range(i + 1)])
        moved = checkpointed(_whitened(core, names, floors).select(*kept, "last_log_det"))
        fall = moved.agg(F.max(F.col("last_log_det") - F.col("log_det"))).first()[0]
        estimates = moved.drop("last_log_det")
        # The first estimate is not the covariance of a core, so its determinant says nothing.
        if not first and (fall is None or fall <= SETTLED):
            break
        first = False
    near = _with_group(rows, estimates, group).withColumn("distance", _squared_distance(names))
    scale = near.groupBy(group).agg((F.percentile_approx("distance", 0.5) / chi_square_quantile(
        0.5, len(names))).alias("scale"))
    return _with_group(near, scale, group).withColumn(
        "distance", F.col("distance") / F.greatest("scale", F.lit(1.0))).select(
            *rows.columns, "distance")


def _with_groups(rows: DataFrame, least_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """``rows`` once for each ``group`` they belong to, of ``group_rows`` rows.

    ``judges`` marks the group that judges the row: the narrowest of its language
    and source, its language and all rows that has enough rows, or all rows where
    none has.  Wider groups hold all their rows, and are left out where they judge none.
    """
    keys = [F.to_json(F.struct(F.lit(level).alias("level"), *names))
            for level, names in enumerate((["lang", "source"], ["lang"], []))]
    rows = rows.withColumn("narrow", keys[0])
    narrow = rows.groupBy("narrow", keys[1].alias("middle")).agg(F.count("*").alias("n_narrow"))
    few = lambda name: F.col(name) < least_rows
    middle = narrow.groupBy("middle").agg(F.sum("n_narrow").alias("n_middle"),
                                          F.max(few("n_narrow")).alias("middle_needed"))
    sizes = checkpointed(narrow.join(middle, "middle"))
    n_all, all_needed = sizes.agg(F.sum("n_narrow"), F.max(few("n_middle"))).first()
    level = F.when(~few("n_narrow"), 0).when(~few("n_middle"), 1).otherwise(2)
    group = lambda i, key, n: F.struct(key.alias("group"), n.cast("long").alias("group_rows"),
                                       (level == i).alias("judges"))
    groups = F.array(
        F.when(~few("n_narrow"), group(0, F.col("narrow"), F.col("n_narrow"))),
        F.when(F.col("middle_needed") & ~few("n_middle"), group(1, F.col("middle"), F.col("n_middle"))),
        F.when(F.lit(bool(all_needed)), group(2, keys[2], F.lit(n_all))))
    sizes = sizes.select("narrow", F.array_compact(groups).alias("groups"))
    return _with_group(rows, sizes, "narrow").select(*rows.columns, F.inline("groups")).drop("narrow")


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           least_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated windows; ``distance`` is null for these.  ``kept``
    is false for them and for outliers.  Null languages and sources are values
    like any other.  ``judged_by`` names the group whose estimate decided: language and
    source, or a wider one where that has fewer than ``least_rows`` rows.  Where all
    documents together are fewer, only the fixed limits decide and it is null.  Repeated
    rows and equal texts count each and are judged alike; other columns are left out.
    """
    column = lambda name: (F.col(name).cast("string") if name in docs.columns
                           else F.lit(None).cast("string")).alias(name)
    rows = text_counts(docs.select(
        F.col(id_column).cast("long").alias("doc_id"), column("lang"), column("source"),
        F.col(text_column).alias("text")), "text").drop("text")
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(SALTS)).cast("int"))
    rows = checkpointed(rows.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    measures = statistics()
    passed = checkpointed(_with_groups(rows.filter(~F.col("base_failed")), least_rows).withColumns(
        {name: value for name, (value, _) in measures.items()}))
    enough = F.col("group_rows") >= least_rows
    distances = robust_distances(passed.filter(enough), list(measures),
                                 [floor for _, floor in measures.values()], "group").filter("judges")
    limit = chi_square_quantile(1 - REJECT_PROBABILITY, len(measures))
    columns = ["doc_id", *COUNTS, "base_failed"]
    unjudged = rows.filter("base_failed").select(*columns).unionByName(
        passed.filter(~enough).select(*columns)).withColumns({
            "distance": F.lit(None).cast("double"), "judged_by": F.lit(None).cast("string")})
    return distances.select(*columns, "distance", F.col("group").alias("judged_by")).unionByName(unjudged).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document of ``folder``."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "distance", "judged_by")
