"""Landed tables: explicit schemas and readers.

A folder of landed data holds four Parquet tables:

* ``exports``      one row per landed export file (id, path, time, header)
* ``export_rows``  one row per CSV row of an export (id, row number, cells)
* ``uploads``      export files posted to the report form (raw bytes)
* ``cutoffs``      the pass cutoff chosen for an export

They are always read with the schemas below, never inferred, so that a
mis-typed file fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

EXPORT_ROWS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("cutoff_text", T.StringType()),
    T.StructField("sections", T.ArrayType(T.StringType())),
    T.StructField("output_format", T.StringType()),
])

CUTOFFS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("cutoff_pct", T.DoubleType()),
    T.StructField("set_at", T.TimestampType()),
    T.StructField("set_by", T.StringType()),
])

SCHEMAS = {
    "exports": EXPORTS_SCHEMA,
    "export_rows": EXPORT_ROWS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "cutoffs": CUTOFFS_SCHEMA,
}


def batch_limit(files: int, size: int | None) -> dict[str, int]:
    """Reader options for how much of a file stream one micro-batch takes: by bytes if given, else by files."""
    return {"maxBytesPerTrigger": size} if size else {"maxFilesPerTrigger": files}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exports")


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_rows")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def read_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cutoffs")
