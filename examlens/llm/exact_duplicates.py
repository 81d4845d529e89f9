"""Finding equal texts with keyed state that outlives each load.

Documents pass through a stream whose state keeps, for every content digest ever seen, the
document that stays, where its content lies and how many documents had it.  The state is on
disk, in checkpoints of the stream, and never expires, so a later load with the same state
folder finds copies of earlier documents.  Digests that occur more than once are hits, and
for those the full texts are compared.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.session import scratch_dir

ARRIVAL = "doc_id long, text_sha256 string, locator string"


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each state partition would otherwise reserve several MB, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All stores of an executor share these MB; each would otherwise have buffers and a cache of its own.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB instead of the executors' heap."""
    old = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def arrivals(docs: DataFrame) -> DataFrame:
    """Each document's id, the SHA-256 of its text (null: empty) and the file it was read from."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), F.input_file_name().alias("locator"))


def update_state(spark: SparkSession, arrivals_path: str, state_path: str) -> DataFrame:
    """Pass arrivals that are new in a folder through the keyed state; return the whole state.

    Columns: text_sha256, keep_id (the largest doc_id), locator and group_size.  A restart goes
    on from the last committed batch, so no arrival counts twice.
    """
    with _state_on_disk(spark):
        seen = spark.readStream.schema(ARRIVAL).parquet(arrivals_path)
        groups = seen.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "locator")), F.count("*"))
        groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_path).trigger(
            availableNow=True).start().awaitTermination()
        state = spark.read.format("statestore").load(state_path)
    last, count = state.schema["value"].dataType.names
    return state.select("key.text_sha256", F.col("value")[last]["doc_id"].alias("keep_id"),
                        F.col("value")[last]["locator"].alias("locator"), F.col("value")[count].alias("group_size"))


def _texts_of_hits(docs: DataFrame, seen: DataFrame, state: DataFrame) -> DataFrame:
    """Digest and whole text of every document whose digest occurs more than once.

    The texts are joined on doc_id, which spreads the copies of one text evenly.
    """
    hits = seen.join(state.where("group_size > 1").select("text_sha256"), "text_sha256").select("doc_id", "text_sha256")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(hits.dropDuplicates(), "doc_id").where(F.sha2("text", 256) == F.col("text_sha256"))


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document, which one of its exact copies stays.

    Returns doc_id, keep_id (the largest doc_id with the same text), group_size, kept and
    text_sha256, one row for each row of ``docs``.  A null text equals an empty one.  Rows that
    repeat a doc_id along with its text count as copies of each other and share its verdict.
    A document without an id stays only where none of its copies has one, and then with all such
    copies.  Other columns are ignored; an empty table gives no rows.

    Equal digests are confirmed on the full texts: grouping by the text combines the copies in
    each task first, so a text that a third of the documents share moves as one row per task.
    """
    spark = docs.sparkSession
    arrived, state_path = scratch_dir(spark, "arrivals"), scratch_dir(spark, "keyed-state")
    arrivals(docs).write.parquet(arrived)
    seen = spark.read.parquet(arrived)
    state = update_state(spark, arrived, state_path) if not seen.isEmpty() else seen.selectExpr(
        "text_sha256", "doc_id AS keep_id", "locator", "doc_id AS group_size")
    different = (_texts_of_hits(docs, seen, state).groupBy("text_sha256", "text").agg(F.count("*").alias("n"))
                 .groupBy("text_sha256").agg(F.count("*").alias("texts")).where("texts > 1"))
    if not different.isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    return seen.join(state, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat a doc_id, or have none, and a text, one."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_digest")).distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    joined = docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_keep_id")) & (digest == F.col("_digest")))
    return joined.dropDuplicates(["_keep_id", "_digest"]).drop("_keep_id", "_digest")
