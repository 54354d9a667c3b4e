"""Writers: delimited and plain text files, report lines, topic publishing, landing rows exactly once,
and merging changed rows into a keyed table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.formats import delimited_line


def write_delimited(df: DataFrame, path: str, sep: str = " ") -> None:
    """One line per row, fields joined by ``sep``: no header, no quoting. Fails if ``path`` exists."""
    df.select(delimited_line(*df.columns, sep=sep).alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, line_col: str, path: str, replace: bool = False) -> None:
    """Write one text line per row. With ``replace`` the caller asks for earlier output at
    ``path`` to be replaced (Spark's overwrite mode); otherwise an existing path is an error."""
    df.select(F.col(line_col).alias("value")).write.mode("overwrite" if replace else "errorifexists").text(path)


def publish_to_topic(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "message") -> None:
    """Publish ``value_col`` as keyless string messages to a Kafka topic (batch write).

    Needs the Spark Kafka connector on the classpath. Delivery is at least once.
    """
    (
        df.select(F.col(value_col).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(df: DataFrame, path: str, value_col: str = "message") -> None:
    """Publish ``value_col`` as one text line per message into ``path`` (appending)."""
    df.select(F.col(value_col).cast("string").alias("value")).write.mode("append").text(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def upsert_rows(changes: DataFrame, view: str, folder: str, key: Sequence[str], buckets: int = 32, part: Column | None = None) -> None:
    """Merge ``changes`` (one row per key) into the keyed table that everyone reads as the catalog view ``view``.

    Rows with a new key are added, the others replace the row with their key; nulls are key values like others.
    The table's files lie under ``folder`` in ``buckets`` by a hash of the key, or by ``part``, an integer that follows
    from the key, such as the hour of a window. Only buckets with changes are written anew, each time to a new subfolder, and then the view is replaced. That is one step in the
    catalog, so readers see all of the changes or none, an interrupted run leaves the table as it was, and
    running it again changes nothing. Subfolders that the view no longer names stay for readers that still
    use them. One writer at a time. The table lasts as long as the catalog does: use a metastore for more than a session.
    """
    spark, key = changes.sparkSession, list(key)
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)) if part is None else part
    placed = changes.withColumn("_bucket", bucket.cast("int")).persist()
    touched = {r[0] for r in placed.select("_bucket").distinct().collect()}
    known = {}
    if spark.catalog.tableExists(view):
        files = spark.table(view).inputFiles()
        known = {int(found[2]): found[1] for f in files if (found := re.search(r"([^/]+/_bucket=(-?\d+))/[^/]+$", f))}
    if touched:
        name, merged = uuid4().hex, placed
        if replaced := [f"{folder}/{known[b]}" for b in touched & known.keys()]:
            same = reduce(Column.__and__, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key])
            old = spark.read.schema(changes.schema).parquet(*replaced)
            kept = old.alias("old").join(placed.alias("new"), same, "left_anti")
            merged = placed.unionByName(kept.withColumn("_bucket", bucket.cast("int")))
        merged.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{folder}/{name}")
        known |= {b: f"{name}/_bucket={b}" for b in touched}
        columns = ", ".join(f"`{c}`" for c in changes.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{folder}/{{{','.join(known.values())}}}`")
    placed.unpersist()


def insert_new_rows(incoming: DataFrame, table_path: str, key: Sequence[str]) -> None:
    """Append to the Parquet table at ``table_path`` the rows of ``incoming`` whose ``key`` it does
    not hold yet, one row per key.

    For feeds whose repeated deliveries are identical this is a merge by key: running it again
    over the same or overlapping input leaves the table unchanged, also after a run that stopped
    when only some of its files had become visible. Of the table, only row groups that may hold the
    incoming range of the last key column are read, so that key should grow with arrival.
    """
    spark = incoming.sparkSession
    key = list(key)
    fresh = incoming.dropDuplicates(key)
    if table_exists(spark, table_path):
        landed = spark.read.schema(incoming.schema).parquet(table_path).select(*key)
        low, high = fresh.agg(F.min(key[-1]), F.max(key[-1])).first()
        landed = landed.where(F.col(key[-1]).between(low, high))
        fresh = fresh.join(landed, key, "left_anti")
    fresh.write.mode("append").parquet(table_path)
