"""The stored normalised tables.

Every table of a store is spread over hash buckets of its key (an export, an exam or a file). A
load writes new files of its own, ``<table>/load=<id>/bucket=<n>``, and then a manifest that
lists, for all tables together, which load's files are current in which bucket. The manifest is
the only thing that readers start from, so

* all tables switch to the new version at once, and a load that stops halfway changes nothing;
* a load only rewrites files that hold a key it replaces, or buckets that have gathered
  ``MERGE_AT`` loads; loads of new keys just add files;
* no current file holds a row of a replaced key.

Files that are no longer current stay for readers that started earlier; ``current_loads`` names
those to keep. One load runs at a time per store: of two that start from the same manifest, the
second to finish fails.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = ("students", "test_forms", "questions", "answers")

BUCKETS = 64
MERGE_AT = 8
# A bucket's rows are dealt to at most so many write tasks in one load.
PARTS = 16

# What spreads a very large export's rows over several write tasks, per table.
SPREAD = {"students": "pmod(xxhash64(student_id), 4)", "test_forms": "pmod(xxhash64(form), 4)",
          "answers": "floor(row_no / 200000)", "sittings": "floor(row_no / 200000)"}


def write_partitions(df: DataFrame, path: str, key: str, spread: list[str] | None = None) -> None:
    """Replace the partitions of ``key`` present in ``df``; keep all others.

    Rows are range-partitioned on the key and then ``spread``, so each write
    task covers a contiguous run of partitions and a very large export is
    written by several tasks instead of one.
    """
    (df.repartitionByRange(key, *(spread or [])).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _manifests(spark: SparkSession, root: str) -> dict[str, bool]:
    """Names of the manifests ever started, in order, and whether each was completed."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "manifests"))
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    paths = sorted((entry.getPath() for entry in files.listStatus(folder)), key=lambda path: path.getName())
    return {path.getName(): files.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) for path in paths}


def _manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest complete manifest: number of buckets, tables' schemas and [load, bucket] parts."""
    complete = [name for name, done in _manifests(spark, root).items() if done]
    if not complete:
        return None
    return json.loads(spark.read.text(os.path.join(root, "manifests", complete[-1]), wholetext=True).head()[0])


def _read(spark: SparkSession, root: str, name: str, manifest: dict, parts: list) -> DataFrame:
    """A table's rows in the given parts, with their load and bucket."""
    schema = StructType.fromJson(manifest["schemas"][name]).add("load", "string").add("bucket", "integer")
    if not parts:
        return spark.createDataFrame([], schema)
    folder = os.path.join(root, name)
    loads = [os.path.join(folder, f"load={load}") for load in sorted({load for load, _ in parts})]
    rows = spark.read.schema(schema).option("basePath", folder).parquet(*loads)
    return rows.where(F.concat_ws("/", "load", "bucket").isin([f"{load}/{bucket}" for load, bucket in parts]))


def _outdated(spark: SparkSession, root: str, manifest: dict, keys: DataFrame, key: str) -> list:
    """Parts to rewrite: those that hold one of ``keys``, and all of a touched bucket with many parts."""
    found = _read(spark, root, "keys", manifest, manifest["parts"]).join(keys.select(key), key, "left_semi")
    held = {(part.load, part.bucket) for part in found.select("load", "bucket").distinct().collect()}
    touched = {row.bucket for row in keys.select("bucket").distinct().collect()}
    sizes = {bucket: sum(1 for _, other in manifest["parts"] if other == bucket) for bucket in touched}
    return [[load, bucket] for load, bucket in manifest["parts"]
            if (load, bucket) in held or sizes.get(bucket, 0) >= MERGE_AT]


def _dealt(rows: DataFrame, bucket: Column, key: str, spread: str) -> DataFrame:
    """Rows brought to the tasks that write them: each has a few parts of buckets, ordered by key."""
    part = F.pmod(F.xxhash64(F.col(key), F.expr(spread)), F.lit(PARTS))
    return (rows.withColumns({"_bucket": bucket, "_part": part}).repartition("_bucket", "_part")
            .sortWithinPartitions("_bucket", key).drop("_bucket", "_part"))


def save_tables(tables: dict[str, DataFrame], root: str, keys: DataFrame, key: str = "export_id",
                buckets: int = BUCKETS, finish: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Replace what the store holds for ``keys``, one row per key of this load, by ``tables``.

    All rows of ``tables`` belong to one of ``keys``; rows and keys that are null are not stored.
    A key without rows loses those it had. ``buckets`` holds for a new store, an existing one
    keeps its number: choose it so that rewriting one bucket is cheap. Every load brings the
    same tables.

    ``finish`` has the last step of some tables, which works row by row and keeps the key. It is taken in the tasks
    that write, so a step that makes many rows of one, as the unpivot of answers does, comes after the shuffle.
    """
    spark = keys.sparkSession
    started = _manifests(spark, root)
    manifest = _manifest(spark, root) or {"buckets": buckets, "schemas": {}, "parts": []}
    if manifest["schemas"] and set(manifest["schemas"]) != {*tables, "keys"}:
        raise ValueError(f"this store holds the tables {sorted(set(manifest['schemas']) - {'keys'})}")
    bucket = bucket_of(key, manifest["buckets"])
    keys = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("bucket", bucket)
    outdated = _outdated(spark, root, manifest, keys, key) if manifest["parts"] else []

    load = uuid.uuid4().hex
    schemas = {}
    for name, df in {**tables, "keys": keys.select(key)}.items():
        rows = _dealt(df.where(F.col(key).isNotNull()), bucket, key, SPREAD.get(name, "0"))
        rows = (finish or {}).get(name, lambda finished: finished)(rows)
        if outdated:
            kept = _read(spark, root, name, manifest, outdated).drop("load", "bucket").join(keys, key, "left_anti")
            rows = rows.unionByName(_dealt(kept, bucket, key, SPREAD.get(name, "0")), allowMissingColumns=True)
        schemas[name] = json.loads(rows.schema.json())
        rows.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(os.path.join(root, name, f"load={load}"))

    written = spark.read.schema(StructType.fromJson(schemas["keys"]).add("bucket", "integer")).parquet(
        os.path.join(root, "keys", f"load={load}"))
    replaced = {tuple(part) for part in outdated}
    parts = [part for part in manifest["parts"] if tuple(part) not in replaced]
    parts += [[load, row.bucket] for row in written.select("bucket").distinct().collect()]
    text = json.dumps({"buckets": manifest["buckets"], "schemas": schemas, "parts": parts})
    number = int(max(started, default="0")) + 1
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(
        os.path.join(root, "manifests", f"{number:010d}"))


def current_loads(spark: SparkSession, root: str) -> set[str]:
    """Ids of the loads whose files are still current in some bucket."""
    manifest = _manifest(spark, root)
    return {load for load, _ in manifest["parts"]} if manifest else set()


def load_tables(spark: SparkSession, root: str, names=TABLES) -> dict[str, DataFrame]:
    """The named tables, all of the same version."""
    manifest = _manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no load has been completed in {root}")
    return {name: _read(spark, root, name, manifest, manifest["parts"]).drop("load", "bucket") for name in names}


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_tables(spark, root, (name,))[name]
