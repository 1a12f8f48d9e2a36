"""Fixity audit of web archive replicas by comparing hash trees.

Each replica's records are read once and hashed.  The records of a range of
offsets make up a node, sixteen neighbouring nodes a node of the next level,
and so on up to one root per archive file.  An audit compares the roots of two
replicas and follows only the branches that differ down to the damaged records,
so sound archives cost one comparison each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiq.session import checkpointed

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
RANGE_BYTES = 1 << 20
FAN_OUT = 16


def warc_record(url: Column, payload: Column, date: Column) -> Column:
    """A resource record, without the empty lines that end it; null parts are empty.

    ``date`` is the time of capture.  The record's id comes from its address, time and
    content, so that a replica has the same ones.
    """
    url, payload = F.coalesce(url, F.lit("")), F.coalesce(payload, F.lit(""))
    time = F.to_utc_timestamp(date, F.current_timezone())
    time = F.coalesce(F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(""))
    uuid = F.regexp_replace(F.md5(F.concat_ws("\n", url, time, payload)),
                            "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(
        F.lit(VERSION + "WARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(">\r\nWARC-Date: "), time, F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit(RECORD_END), payload)


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records`` (archive, position, record) as one compressed file per archive."""
    # A folder per archive names its file, whatever the writer calls it.
    (records.repartition("archive").sortWithinPartitions("archive", "position")
     .select("archive", "record").write.partitionBy("archive")
     .option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``archive``, ``offset``, ``length`` and ``hash`` of every record of a replica.

    Offsets count uncompressed bytes.  Files are cut where a record begins, so a
    damaged header changes the records around it and no others.  Of a file that cannot
    be decompressed to its end, the records before the damage are read.
    """
    mark = RECORD_END + VERSION
    # The folder's name, since a replica without records has no column for it.
    archive = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), "archive=([^/]*)", 1))
    rows = spark.read.option("lineSep", mark).option("ignoreCorruptFiles", True).text(path).select(
        archive.alias("archive"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.octet_length("value").cast("long").alias("length"),
        F.sha2(F.col("value").cast("binary"), 256).alias("hash"))
    before = Window.partitionBy("archive").orderBy("block", "at").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("length") + len(mark)).over(before), F.lit(0))
    return rows.select("archive", start.alias("offset"), "length", "hash")


def _node_hash(order: str) -> Column:
    """Hash of the ordered places and hashes of a node's parts, of which there are few."""
    parts = F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), "hash")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(" ", p["at"], p["hash"])),
                               "\n"), 256).alias("hash")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the tree over ``records``, from the records themselves to the archives' roots."""
    records = checkpointed(records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)))
    level = checkpointed(records.groupBy("archive", "node").agg(_node_hash("offset")))
    levels = [records, level]
    while (level.agg(F.max("node")).first()[0] or 0) > 0:
        level = checkpointed(level.withColumn("above", F.floor(F.col("node") / FAN_OUT)).groupBy(
            "archive", F.col("above").alias("node")).agg(_node_hash("node")))
        levels.append(level)
    return levels


def differing_records(one: list[DataFrame], other: list[DataFrame]) -> DataFrame:
    """Records that differ between two trees: ``archive``, ``offset`` and both lengths and hashes.

    ``status`` is ``changed``, or ``missing`` or ``added`` where only the first or
    only the second replica has a record at an offset.  What follows a record of
    another length lies elsewhere and differs too, and what follows damage that keeps a
    file from being decompressed is missing.  Equal and empty replicas give no rows.
    """
    # A shorter tree's root stands for the same ranges on every higher level.
    height = max(len(one), len(other))
    one, other = ([*tree, *[tree[-1]] * (height - len(tree))] for tree in (one, other))
    suspects = None
    for level in range(height - 1, 0, -1):
        left, right = one[level], other[level]
        if suspects is not None:
            below = suspects.withColumnRenamed("node", "above")
            left, right = (nodes.withColumn("above", F.floor(F.col("node") / FAN_OUT)).join(
                below, ["archive", "above"], "leftsemi").drop("above") for nodes in (left, right))
        suspects = checkpointed(left.alias("l").join(right.alias("r"), ["archive", "node"], "full")
                                .filter(~F.col("l.hash").eqNullSafe(F.col("r.hash")))
                                .select("archive", "node"))
    left, right = (records.join(suspects, ["archive", "node"], "leftsemi").select(
        "archive", "offset", F.col("length").alias(f"length_{i}"), F.col("hash").alias(f"hash_{i}"))
        for i, records in enumerate((one[0], other[0]), 1))
    return left.join(right, ["archive", "offset"], "full").filter(
        ~F.col("hash_1").eqNullSafe(F.col("hash_2"))).withColumn(
            "status", F.when(F.col("hash_2").isNull(), "missing")
            .when(F.col("hash_1").isNull(), "added").otherwise("changed"))


def audit_replicas(spark: SparkSession, one: str, other: str) -> DataFrame:
    """Damaged records of two replicas, each a folder that ``write_archives`` made."""
    return differing_records(*(hash_tree(read_archives(spark, path)) for path in (one, other)))
