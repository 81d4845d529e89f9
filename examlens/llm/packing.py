"""Packing documents into as few fixed-length training sequences as possible.

Only the lengths matter, and there are at most as many lengths as a sequence has tokens.  So
the packing is worked out on the number of documents of each length, in two steps:

1. *Dominance reduction.*  For a document, a small set of partners is fixed for good when any
   other company it could have in its sequence can be exchanged for that set without needing
   more sequences: it fills the sequence exactly, or few other partners fit and none is larger.
2. *Best fit* for the rest, longest first, each into the fullest sequence with room for it.

Documents then take their places by their rank among those of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.llm.word_tokens import word_encoder
from examlens.llm.workers import read_vocabulary, ship_package
from examlens.session import scratch_dir


class Packing:
    """Places for ``counts[length]`` documents of each length in sequences of ``room`` tokens.

    A run gives consecutive documents of one length their places: its first rank, first
    sequence, documents per sequence and offset in each.
    """

    def __init__(self, counts: dict[int, int], room: int):
        self.room = room
        self.left = [0] * (room + 1)
        for length, n in counts.items():
            self.left[length] = n
        self.taken = [0] * (room + 1)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._fix_dominating_sets()
        self._best_fit()

    def _place(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.taken[length], sequence, each, offset))
        self.taken[length] += n
        self.left[length] -= n

    def _largest(self, most: int, without: tuple[int, ...]) -> int:
        """The largest length up to ``most`` that is left besides those in ``without``; else 0."""
        return next((x for x in range(most, 0, -1) if self.left[x] > without.count(x)), 0)

    def _smallest(self, n: int, without: int) -> int:
        """The total of the ``n`` smallest documents besides one of length ``without``."""
        total = 0
        for length in range(1, self.room + 1):
            here = min(n, self.left[length] - (length == without))
            total, n = total + max(here, 0) * length, n - max(here, 0)
            if not n:
                return total
        return self.room + 1

    def _dominating_set(self, length: int) -> tuple[int, ...]:
        free = self.room - length
        first = self._largest(free, (length,))
        if not first:
            return (length,)
        if first == free or self._smallest(2, length) > free:
            return length, first
        if self._smallest(3, length) > free:
            second = self._largest(free - first, (length, first))
            if second and second >= self._largest(free // 2, (length,)):
                return length, first, second
        return ()

    def _fix_dominating_sets(self) -> None:
        for length in range(self.room, 0, -1):
            while self.left[length] and (chosen := self._dominating_set(length)):
                n, offset = min(self.left[x] // chosen.count(x) for x in chosen), 0
                for x in sorted(set(chosen), reverse=True):
                    each = chosen.count(x)
                    self._place(x, n * each, self.sequences, each, offset)
                    offset += x * each
                self.sequences += n

    def _best_fit(self) -> None:
        open_by_room: list[list[tuple[int, int]]] = [[] for _ in range(self.room + 1)]  # first sequence, how many
        for length in range(self.room, 0, -1):
            room = length
            while self.left[length]:
                while room <= self.room and not open_by_room[room]:
                    room += 1
                if room > self.room:
                    room, first, n = self.room, self.sequences, -(-self.left[length] // (self.room // length))
                    self.sequences += n
                else:
                    first, n = open_by_room[room].pop()
                each = min(room // length, self.left[length])
                used = min(n, self.left[length] // each)
                self._place(length, used * each, first, each, self.room - room)
                open_by_room[room - each * length].append((first, used))
                if used < n:
                    open_by_room[room].append((first + used, n - used))
                room = length if self.left[length] else room

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """The runs sorted by length and first rank, and their sort keys."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        return runs, (runs[:, 0] << 48) + runs[:, 1]


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int, with_ids: bool) -> DataFrame:
    """Each document's pieces, with their rank among the pieces of that length in the same task."""
    vocabulary, end = read_vocabulary(tokenizer), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, shard = word_encoder(vocabulary), [0] * (room + 1), TaskContext.get().partitionId()
        for batch in batches:
            rows, all_ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at:at + 4 * room]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), shard, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        all_ids.append(np.frombuffer(part, "<u4"))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "nth"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = {n: pa.array(v, t) for n, v, t in zip(names, zip(*rows) if rows else [[]] * 7, kinds)}
            if with_ids:
                columns["ids"] = pa.array(all_ids, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, shard int, nth long"
             + ", ids array<long>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 2048, with_ids: bool = False) -> DataFrame:
    """Give every document a place in sequences of at most ``room`` tokens.

    Returns one row per piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32, sequence_id, offset and, if ``with_ids``, the ids.  Only documents longer than a
    sequence are cut.  A null or empty text is a document of the end id alone; repeated rows
    each get a place; other columns are ignored; an empty table gives no rows.

    The driver sees the number of pieces of each length, at most ``room`` rows.  Token ids are
    worked out once and the pieces stored in the shared folder before they are ranked.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stored = scratch_dir(spark, "pieces")
    _pieces(docs, tokenizer, end_id, room, with_ids).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    by_shard = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, keys = Packing(counts, room).lookup()
    before = by_shard.select("length", "shard", (F.sum("n").over(Window.partitionBy("length").orderBy("shard"))
                                                 - F.col("n")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            chosen = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            nth, each = rank - chosen[:, 1], chosen[:, 3]
            places = {"sequence_id": pa.array(chosen[:, 2] + nth // each), "offset": pa.array(chosen[:, 4] + nth % each * length)}
            kept = {n: batch.column(n) for n in batch.schema.names if n != "rank"}
            yield pa.RecordBatch.from_pydict(kept | places)

    ranked = pieces.join(before, ["length", "shard"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"), *["ids"] * with_ids)
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long"
                             + ", ids array<long>" * with_ids + ", sequence_id long, offset long")
