"""Continuous ingestion of uploads with Structured Streaming.

Uploads are read as a file stream.  Each micro-batch (``foreachBatch``):

1. appends its uploads' ids and fingerprints to an upload log, written as
   partition ``batch_id=N`` with overwrite, so a replayed batch after a
   restart rewrites the same partition instead of adding rows twice;
2. parses only fingerprints no earlier batch has parsed, and stores their
   normalised tables keyed by fingerprint, or why a file can't be used, and
   last their status; a replay replaces what its first run stored.

The stream's progress lives in its checkpoint.  The result is read from the
store at any time: per fingerprint, the smallest upload id and the number
of uploads come from the whole log, so late uploads and repeated bytes in
different batches give the same answer as the batch load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.plans import ingest
from examlens.sources import store
from examlens.sources.tables import UPLOADS_SCHEMA, batch_limit

STATUS_COLUMNS = ["fingerprint", "valid", "problem", "n_sittings", "n_students", "n_questions"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _process_batch(root: str):
    log_path = os.path.join(root, "upload_log")
    status_path = os.path.join(root, "upload_status")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = batch.select("upload_id", F.md5("content").alias("fingerprint"), F.lit(batch_id).alias("batch_id"))
        store.write_partitions(log, log_path, "batch_id")
        new = batch.withColumn("fingerprint", F.md5("content"))
        if _exists(spark, status_path):
            done = spark.read.parquet(status_path).filter(F.col("batch_id") < batch_id).select("fingerprint")
            new = new.join(done, "fingerprint", "left_anti")
        registry, t, texts = ingest.upload_bundle(new.drop("fingerprint"), materialise=True)
        t = t.with_saved_rows()
        ingest.quarantine_uploads(new, t, texts, root)
        keyed = {name: df.drop("upload_id") for name, df in ingest.tables_by_fingerprint(t, registry).items()}
        store.save_tables(keyed, os.path.join(root, "tables"), registry.select("fingerprint"), key="fingerprint",
                          finish=ingest.UNPIVOT)
        status = ingest.upload_status(registry, t, texts).select(*STATUS_COLUMNS) \
            .withColumn("batch_id", F.lit(batch_id))
        store.write_partitions(status, status_path, "batch_id")

    return process


def start_upload_stream(spark: SparkSession, uploads_path: str, root: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True, bytes_per_trigger: int | None = None):
    """Start the ingestion stream over the upload files at ``uploads_path``.

    With ``bytes_per_trigger``, a micro-batch takes as many files as fit in that size instead
    of a number of them.
    """
    stream = (spark.readStream.schema(UPLOADS_SCHEMA).options(**batch_limit(files_per_trigger, bytes_per_trigger))
              .parquet(uploads_path))
    writer = stream.writeStream.foreachBatch(_process_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def distinct_files(spark: SparkSession, root: str) -> DataFrame:
    """Per fingerprint seen so far: smallest upload id and number of uploads."""
    log = spark.read.parquet(os.path.join(root, "upload_log")).select("upload_id", "fingerprint").distinct()
    return log.groupBy("fingerprint").agg(F.min("upload_id").alias("upload_id"), F.count(F.lit(1)).alias("n_uploads"))


def stream_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The normalised tables loaded so far, with the smallest upload id of each exam's file."""
    ids = distinct_files(spark, root).drop("n_uploads")
    return {name: df.join(ids, "fingerprint") for name, df in store.load_tables(spark, os.path.join(root, "tables")).items()}


def stream_result(spark: SparkSession, root: str) -> DataFrame:
    """Per fingerprint loaded so far: smallest upload id, number of uploads and the file's status."""
    uploads = distinct_files(spark, root)
    status = spark.read.parquet(os.path.join(root, "upload_status")).drop("batch_id")
    return uploads.join(status, "fingerprint").select(
        "fingerprint", "upload_id", "n_uploads", "valid", "problem", "n_sittings", "n_students", "n_questions")
