"""Export files as raw bytes: fingerprints, decoding and CSV parsing.

Uploaded exports arrive as the bytes of a CSV file.  Identical bytes are one
exam, identified by their MD5 digest.  Each distinct file is decoded as UTF-8
(a byte-order mark is dropped; undecodable files are quarantined) and split
into records.  Record boundaries depend on the quoting state of everything
before them, so a file is parsed sequentially by one Python call with the
standard ``csv`` module inside ``mapInArrow``; Spark spreads the files over
tasks.  The parsed records take the shape of the landed ``exports`` and
``export_rows`` tables, so every job downstream is the same.

``read_export_files`` does the same for CSV files on storage, read with the
``binaryFile`` source.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The record parser runs on Python workers; ship this module's code with the
# task so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])

def fingerprints(uploads: DataFrame) -> DataFrame:
    """One row per upload: MD5 of its bytes, the smallest upload id with those bytes, and their count."""
    digests = uploads.select("upload_id", F.md5("content").alias("fingerprint"))
    groups = digests.groupBy("fingerprint").agg(F.min("upload_id").alias("exam_upload_id"),
                                                F.count(F.lit(1)).alias("n_same"))
    return digests.join(groups, "fingerprint").select("upload_id", "fingerprint", "exam_upload_id", "n_same")


def decoded(files: DataFrame, id_col: str, content_col: str = "content") -> DataFrame:
    """(file_id, text) with the BOM dropped; text is NULL when the bytes are not valid UTF-8."""
    content = F.col(content_col)
    body = F.when(F.substring(content, 1, 3) == F.lit(UTF8_BOM),
                  F.expr(f"substring({content_col}, 4)")).otherwise(content)
    return files.select(F.col(id_col).alias("file_id"),
                        F.try_validate_utf8(body.cast("string")).alias("text"))


RECORDS_PER_CHUNK = 1_000


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each file, blank lines left out, a bounded number at a time."""
    csv.field_size_limit(sys.maxsize)  # essays can be longer than the module's default
    for batch in batches:
        for file_id, text in zip(batch.column("file_id"), batch.column("text")):
            records = enumerate(filter(None, csv.reader(io.StringIO(text.as_py(), newline=""))))
            while chunk := list(islice(records, RECORDS_PER_CHUNK)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id.as_py()] * len(chunk), file_id.type), pa.array([n for n, _ in chunk], pa.int64()),
                     pa.array([cells for _, cells in chunk], pa.list_(pa.string()))], ["file_id", "record_no", "cells"])


def csv_records(texts: DataFrame) -> DataFrame:
    """Split decoded files (file_id, text) into CSV records (file_id, record_no, cells).

    Record 0 is the header; quoted cells may hold commas, doubled quotes and
    line breaks, which are kept as written.  Files are dealt to tasks first, as many small ones
    may arrive in one block of storage.
    """
    kind = texts.schema["file_id"].dataType.simpleString()
    return texts.filter(F.col("text").isNotNull()).repartition("file_id").mapInArrow(
        _parse_batches, f"file_id {kind}, record_no long, cells array<string>")


def as_landed_tables(records: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shape parsed records like the landed ``exports`` and ``export_rows`` tables.

    ``files`` has (file_id, path, received_at).  Data records are numbered
    from 1 in file order.
    """
    headers = records.filter(F.col("record_no") == 0).select("file_id", F.col("cells").alias("header"))
    exports = files.join(headers, "file_id").select(
        F.col("file_id").alias("export_id"), "path", "received_at", "header")
    rows = records.filter(F.col("record_no") > 0).select(
        F.col("file_id").alias("export_id"), F.col("record_no").alias("row_no"), "cells")
    return exports, rows


def read_export_files(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read export CSV files, or folders of them, from storage as (exports, export_rows, texts).

    An export's id is the MD5 of its file's bytes.  Equal bytes under several names are one export,
    with the first path and the earliest time; they are parsed once.  ``texts`` (file_id, path, text)
    has the decoded files, with a null text where the bytes are not UTF-8; files of zero bytes are
    passed over by Spark's reader.
    """
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select("path", F.col("modificationTime").alias("received_at"), "content", F.md5("content").alias("file_id")))
    files = found.groupBy("file_id").agg(F.min("path").alias("path"), F.min("received_at").alias("received_at"))
    texts = decoded(found.join(files.select("path"), "path", "left_semi"), "file_id")
    exports, rows = as_landed_tables(csv_records(texts), files)
    return exports, rows, texts.join(files.select("file_id", "path"), "file_id")


# Reference SQL (DuckDB) for the fingerprints, over the landed uploads table.
UPLOAD_FINGERPRINTS_SQL = """
SELECT upload_id, md5(content) AS fingerprint,
       min(upload_id) OVER (PARTITION BY md5(content)) AS exam_upload_id,
       count(*) OVER (PARTITION BY md5(content)) AS n_same
FROM uploads
"""
