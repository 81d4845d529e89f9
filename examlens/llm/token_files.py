"""Token ids of a corpus as compressed files, written in document order and read back.

The files are Parquet: a row is one block of whole documents, with their ids and lengths and
the range-coded token ids.  Every block decodes alone.  One table of frequencies, counted over
the whole corpus, serves all blocks and lies beside them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlens.llm.range_coder import RangeCoder, scale
from examlens.llm.word_tokens import word_encoder
from examlens.llm.workers import read_vocabulary, ship_package
from examlens.session import scratch_dir

BLOCK_TOKENS = 1 << 21  # a block is closed when it has so many; a longer document is a block of its own

_PLACE = "shard int, start long, doc_ids array<long>, lengths array<long>"


def _token_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Rows of (shard, start, doc_ids, lengths, ids): token ids of documents in ascending order.

    ``start`` counts the ids before the block in its shard, a contiguous range of documents.
    """
    vocabulary, end = read_vocabulary(tokenizer), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(vocabulary), TaskContext.get().partitionId()
        start, size, doc_ids, parts = 0, 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            small = ids.astype("<u2") if encoder.library.get_vocab_size() <= 1 << 16 else ids
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())), pa.array([small.tobytes()], pa.binary())],
                ["shard", "start", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, size, doc_ids, parts = start + size, 0, [], []
        if parts:
            yield block()

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(run, _PLACE + ", ids binary"))


def _id_counts(blocks: DataFrame, width: str, n_ids: int) -> np.ndarray:
    """How often each id occurs, summed in the tasks first; the driver gets a row per id at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=n_ids)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    counts = np.zeros(n_ids, np.int64)
    for row in blocks.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to ``path``.

    Null texts count as empty and consist of the end id.  Repeated rows are all written, next to
    each other; columns other than doc_id and text are ignored; an empty table gives files
    without blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoder = word_encoder(read_vocabulary(tokenizer))
    n_ids = max(encoder.library.get_vocab_size(), end_id + 1)
    width = "<u2" if encoder.library.get_vocab_size() <= 1 << 16 else "<u4"
    plain = scratch_dir(spark, "token-blocks")
    _token_blocks(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.parquet(plain)
    frequencies = scale(_id_counts(blocks, width, n_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), width)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, 1) for c in ("shard", "start", "doc_ids", "lengths")),
                     pa.array([coder.encode(ids)], pa.binary())], ["shard", "start", "doc_ids", "lengths", "block"])

    blocks.mapInArrow(run, _PLACE + ", block binary").write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(frequencies.tolist(),)], "frequencies array<int>").coalesce(1).write.parquet(f"{path}/table")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode the files: doc_id, start, n_tokens, ids_crc32 and, if ``with_ids``, the ids.

    ``start`` counts the ids of all documents before this one.  A damaged block raises an error.
    """
    ship_package(spark)
    frequencies = np.array(spark.read.parquet(f"{path}/table").first().frequencies, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for shard, start, doc_ids, lengths, block in zip(*map(batch.column, ("shard", "start", "doc_ids", "lengths", "block"))):
                ids, lengths = coder.decode(block.as_py()).astype("<u4"), np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                columns = {"shard": pa.array(np.full(len(parts), shard.as_py(), np.int32)), "doc_id": doc_ids.values,
                           "start": pa.array(start.as_py() + ends - lengths), "n_tokens": pa.array(lengths),
                           "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(parts, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # One row per written shard, so this ordering by one task stays small.
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    rows = blocks.mapInArrow(run, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
    return rows.join(before, "shard").withColumn("start", F.col("start") + F.col("before")).drop("shard", "before")


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the corpus's token files into a new shared folder and describe each document from them."""
    path = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, end_id, path)
    return read_token_files(docs.sparkSession, path, with_ids=False)
