"""Question difficulty kept current while exports arrive as a stream.

Headers (exports) and rows (export rows) are two file streams that are read as one, so either may
come first. Each micro-batch

1. stores what arrived as partition ``batch_id=N`` of ``arrivals``, overwritten when the batch is
   replayed after a restart, and split by hash buckets of the export;
2. recomputes the scores of the exports it touched from everything stored for them, reading only
   their buckets, and replaces these exports' scores in the store, all at once.

Rows without a header wait in ``arrivals`` until the header touches their export. A late row with a
higher row number can still change an export's question metadata, and copies of a row count once,
because every recomputation sees the export's whole set of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlens.model import ExamTables
from examlens.operators import scores
from examlens.sources import store
from examlens.sources.tables import EXPORT_ROWS_SCHEMA, EXPORTS_SCHEMA, batch_limit

HEADER_COLUMNS = [f.name for f in EXPORTS_SCHEMA]
ROW_COLUMNS = [f.name for f in EXPORT_ROWS_SCHEMA]
ARRIVALS_SCHEMA = (StructType([*EXPORTS_SCHEMA, *(f for f in EXPORT_ROWS_SCHEMA if f.name != "export_id")])
                   .add("is_header", "boolean").add("batch_id", "long").add("bucket", "integer"))


def store_arrivals(batch: DataFrame, batch_id: int, path: str, buckets: int) -> None:
    """Write a micro-batch of headers and rows; a replay overwrites what its first run wrote."""
    keyed = batch.withColumn("batch_id", F.lit(batch_id)).withColumn("bucket", store.bucket_of("export_id", buckets))
    (keyed.where("export_id IS NOT NULL").repartitionByRange("bucket", "export_id", "row_no").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "bucket").parquet(path))


def touched_exports(spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame, ExamTables]:
    """The exports of a stored micro-batch, and all that has arrived for them so far."""
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(path)
    touched = arrivals.where(F.col("batch_id") == batch_id).select("export_id", "bucket").distinct()
    buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
    keys = touched.select("export_id")
    history = (arrivals.where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets))
               .join(keys, "export_id", "left_semi"))
    return keys, ExamTables(history.where("is_header").select(HEADER_COLUMNS),
                            history.where("NOT is_header").select(ROW_COLUMNS))


def _process_batch(root: str, buckets: int):
    arrivals = os.path.join(root, "arrivals")

    def process(batch: DataFrame, batch_id: int) -> None:
        store_arrivals(batch, batch_id, arrivals, buckets)
        keys, t = touched_exports(batch.sparkSession, arrivals, batch_id)
        store.save_tables({"question_scores": scores.question_scores(t)}, os.path.join(root, "scores"), keys,
                          buckets=buckets)

    return process


def start_scores_stream(spark: SparkSession, exports_path: str, rows_path: str, root: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True, buckets: int = store.BUCKETS,
                        bytes_per_trigger: int | None = None):
    """Start the stream over the header files and row files at the two paths.

    ``buckets`` must stay the same for the life of ``root``.  With ``bytes_per_trigger``, a
    micro-batch takes as many files of each kind as fit in that size instead of a number of them.
    """
    def arriving(schema: StructType, path: str, is_header: bool) -> DataFrame:
        files = spark.readStream.schema(schema).options(**batch_limit(files_per_trigger, bytes_per_trigger)).parquet(path)
        return files.withColumn("is_header", F.lit(is_header))

    stream = arriving(EXPORTS_SCHEMA, exports_path, True).unionByName(
        arriving(EXPORT_ROWS_SCHEMA, rows_path, False), allowMissingColumns=True)
    writer = stream.writeStream.foreachBatch(_process_batch(root, buckets)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_result(spark: SparkSession, root: str) -> DataFrame:
    return store.load_table(spark, os.path.join(root, "scores"), "question_scores").select(
        "export_id", "question_id", "name", "max_points", "pct", "position")
