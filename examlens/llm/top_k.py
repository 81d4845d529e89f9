"""Exact top-k search by inner product, scoring every candidate for every query.

Candidates are kept in blocks by term: for each dimension, the postings of the candidates whose
weight is not 0.  A query walks through its own non-zero terms and scatters their weighted
postings into a dense array of scores.  The best of each block are selected by partitioning, and
merged over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.llm.workers import ship_package

QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK = 512, 8192


def quantised(vector: str | Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows packed into blocks sorted by id: ids, and weights by term and row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, weights = part.column("vec_id").to_numpy(), part.column("weights")
                lengths = np.diff(weights.offsets.to_numpy())
                matrix = np.zeros((len(ids), lengths.max()), "<i8")
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = weights.flatten().to_numpy()
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[order].astype("<i8").tobytes()]), pa.array([np.ascontiguousarray(matrix[order].T).tobytes()])],
                    ["ids", "by_term"])

    return vectors.mapInArrow(run, "ids binary, by_term binary")


def _postings(by_term: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, where the candidates are that have it, and their weights."""
    every = slice(None)
    found = ((np.flatnonzero(weights), weights) for weights in by_term)
    return [(every, weights) if len(places) == len(weights) else (places, weights[places]) for places, weights in found]


def _scores(query: np.ndarray, postings: list[tuple[np.ndarray | slice, np.ndarray]], n: int, kind: type) -> np.ndarray:
    """Inner products of one query with ``n`` candidates: each of its terms adds its weighted postings."""
    scores = np.zeros(n, kind)
    for term in np.flatnonzero(query[:len(postings)]):
        places, weights = postings[term]
        scores[places] += query[term] * weights
    return scores if kind is np.int64 else np.clip(scores, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the first places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` selects.

    ``vectors`` has vec_id and weights (array of integers, null: takes no part; missing terms
    count as 0).  Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id, and a query's own id is no candidate.  With fewer candidates than ``k`` all
    are returned.  A query row that is repeated counts once as a query, but each of its copies is a
    candidate for other queries.  Rows without an id take no part.  Scores are exact; one that does
    not fit 64 bits counts as the nearest number that does.  Other columns are ignored; an empty
    table gives no rows.

    Every query block meets every candidate block once: query blocks are sent to all slots,
    each candidate block to one.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.where(F.col("weights").isNotNull() & F.col("vec_id").isNotNull())
    queries = _blocks(rows.where(is_query).select("vec_id", "weights").distinct(), QUERIES_PER_BLOCK).select(
        F.col("ids").alias("query_ids"), F.col("by_term").alias("query_weights"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    candidates = _blocks(rows.select("vec_id", "weights"), CANDIDATES_PER_BLOCK).withColumn(
        "slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query_weights, ids, by_term = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), "<i8") for c in ("query_ids", "query_weights", "ids", "by_term"))
                by_query, by_term = query_weights.reshape(-1, len(query_ids)).T, by_term.reshape(-1, len(ids))
                # Python's integers take over where a sum might need more than 64 bits.
                terms = min(by_query.shape[1], len(by_term))
                largest = max(map(abs, (int(by_query.min(initial=0)), int(by_query.max(initial=0))))) * max(
                    map(abs, (int(by_term.min(initial=0)), int(by_term.max(initial=0))))) * terms
                kind = np.int64 if largest < 1 << 63 else object
                postings = _postings(by_term.astype(kind, copy=False))
                found = []
                for query_id, query in zip(query_ids, by_query.astype(kind, copy=False)):
                    scores = _scores(query, postings, len(ids), kind)
                    others = np.flatnonzero(ids != query_id)
                    chosen = others[_best(scores[others], k)]
                    found.append((np.full(len(chosen), query_id), ids[chosen], scores[chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["query_id", "vec_id", "score"])

    best = candidates.join(queries, "slot").drop("slot").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
