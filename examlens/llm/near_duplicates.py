"""Groups of documents that share most of their five-word shingles.

Signatures (see ``prob_min_hash``) are cut into bands, and documents that agree in a band share a
bucket.  To verify them without listing all pairs of a large bucket, documents are gathered in
blocks of bounded size: those that share a bucket with the same smallest document.  Two blocks are compared as a whole if
a bucket has documents in both; a comparison reads two blocks and returns no more links than
documents.  Documents with the same shingles are compared once.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm import bloom
from examlens.llm.components import connected_components
from examlens.llm.prob_min_hash import Shingler, mixed, signatures
from examlens.llm.workers import ship_package
from examlens.session import saved

BANDS, ROWS = 20, 5  # a pair with similarity 0.8 shares a band with a probability of 0.9996
BLOCK_SHINGLES = 100_000
TEXTS_AT_A_TIME = 500


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, number of different shingles, a 128-bit key of the shingles and a hash per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(at, TEXTS_AT_A_TIME)
                # Links depend on sets alone, so a shingle weighs the same however often its text repeats it.
                sets = [(e, np.ones(len(e), np.int64)) for e, _ in (shingler.shingles(text.as_py()) for text in part.column("text"))]
                found = signatures(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mixed(bands ^ found[:, :, row])
                keys = [(int(mixed(e).sum()), int(mixed(~e).sum())) for e, _ in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(e) for e, _ in sets], pa.int64()),
                     *(pa.array(np.array([k[i] for k in keys], np.uint64).view(np.int64)) for i in (0, 1)),
                     pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "size", "key_a", "key_b", "bands"])

    return docs.mapInArrow(run, "doc_id long, size long, key_a long, key_b long, bands array<long>")


def similar_pairs(a: list[np.ndarray], b: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Pairs (i, j) of sets a[i] and b[j] whose Jaccard similarity is at least ``least``."""
    every, places = np.unique(np.concatenate(b), return_inverse=True)
    starts, sizes = np.cumsum([0, *map(len, b[:-1])]), np.array(list(map(len, b)))
    marked, out = np.zeros(len(every), np.int32), []
    for i, elements in enumerate(a):
        at = np.searchsorted(every, elements)
        at = at[at < len(every)]
        at = at[np.isin(every[at], elements, assume_unique=True)]
        marked[at] = 1
        common = np.add.reduceat(marked[places], starts)
        marked[at] = 0
        out += [(i, int(j)) for j in np.flatnonzero(common >= least * (len(elements) + sizes - common) - 1e-9)]
    return out


def _compared(pairs: DataFrame, words: int, least: float) -> DataFrame:
    """Links between the documents of each pair of blocks, as a forest: enough to connect what is alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, recent = Shingler(words), OrderedDict()

        def block(key: int, docs: pa.ListScalar) -> tuple[list[int], list[np.ndarray]]:
            if key not in recent:
                ids, texts = docs.values.field("doc_id").to_pylist(), docs.values.field("text")
                recent[key] = ids, [shingler.shingles(text.as_py())[0] for text in texts]
                if len(recent) > 8:
                    recent.popitem(last=False)
            return recent[key]

        for batch in batches:
            for row in range(batch.num_rows):
                key_a, key_b = batch.column("block_a")[row].as_py(), batch.column("block_b")[row].as_py()
                ids_a, sets_a = block(key_a, batch.column("docs_a")[row])
                ids_b, sets_b = (ids_a, sets_a) if key_a == key_b else block(key_b, batch.column("docs_b")[row])
                root = {i: i for i in (*ids_a, *ids_b)}

                def find(i: int) -> int:
                    while root[i] != i:
                        root[i] = i = root[root[i]]
                    return i

                for i, j in similar_pairs(sets_a, sets_b, least):
                    x, y = find(ids_a[i]), find(ids_b[j])
                    root[max(x, y)] = min(x, y)
                links = [(i, find(i)) for i in root if find(i) != i]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, words: int, least: float) -> DataFrame:
    """doc_id and group_id of every document."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = saved(_signed(docs, words), "signatures")
    same = signed.where("size > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = firsts.select("doc_id", "size", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", "size", F.xxhash64("band", "value").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("leader")).where("n > 1")
    members = saved(banded.join(buckets, "bucket"), "bucket-members")

    led = members.groupBy("doc_id").agg(F.min("leader").alias("leader"), F.first("size").alias("size"))
    parts = led.groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    homes = saved(led.join(parts, "leader").select(
        "doc_id", F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block")), "homes")
    # Most documents share no bucket; the filter keeps their texts out of the shuffle.
    shared = bloom.possible(docs, "doc_id", bloom.build(homes, "doc_id"))
    blocks = saved(shared.join(homes, "doc_id").dropDuplicates(["doc_id"]).groupBy("block").agg(
        F.collect_list(F.struct("doc_id", "text")).alias("docs")), "blocks")

    spans = members.join(homes, "doc_id").select("bucket", "block").distinct()
    pairs = (spans.withColumnRenamed("block", "block_a").join(spans.withColumnRenamed("block", "block_b"), "bucket")
             .where("block_a <= block_b").select("block_a", "block_b").distinct())
    of_a = blocks.select(F.col("block").alias("block_a"), F.col("docs").alias("docs_a"))
    of_b = blocks.select(F.col("block").alias("other"), F.col("docs").alias("docs_b"))
    filled = pairs.join(of_a, "block_a").join(of_b, (F.col("block_b") == F.col("other")) & (F.col("block_a") != F.col("block_b")), "left")
    groups = connected_components(_compared(filled.select("block_a", "block_b", "docs_a", "docs_b"), words, least))

    ids = signed.join(same, ["key_a", "key_b"], "left").select("doc_id", F.when(F.col("size") > 0, F.col("first_id")).alias("first_id"))
    return ids.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first_id", "doc_id").alias("group_id"))


def near_duplicates(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """The group of every document: doc_id, group_id (the smallest doc_id in it) and group_size.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``least``; groups are what links connect.  Words are separated by white space and
    compared in lower case.  Null texts and texts without words are alone in their groups.  Rows
    that repeat a doc_id get its group each; other columns are ignored; an empty table gives no rows.
    """
    grouped = _grouped(docs, words, least)
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("doc_id", "group_id", "group_size")


def one_of_each_group(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """The documents with the smallest doc_id of their group, with all their columns.

    Documents without an id stay, as groups are named by ids.  The ids of the others are saved first:
    Spark then knows how few they are, and need not shuffle all texts to leave theirs out.
    """
    others = _grouped(docs, words, least).where("doc_id <> group_id").select(F.col("doc_id").alias("_other_id")).distinct()
    others = saved(others, "other-ids")
    return docs.join(others, docs["doc_id"] == F.col("_other_id"), "left_anti")
