"""Byte-level BPE encoding and decoding of whole texts with a file of token ranks."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.byte_pairs import WordCache, from_ranks, split_text
from examlens.llm.workers import Vocabulary, read_vocabulary, ship_package


class TextCodec:
    """Encodes texts to ids, written as decimal numbers joined by commas, and decodes them."""

    def __init__(self, content: bytes):
        self.pairs = from_ranks(content)
        self.bytes_of = {str(i): token for token, i in self.pairs.ids.items()}
        self.words = WordCache(self._ids, lambda text: list(map(self._ids, split_text(text))))

    def _ids(self, text: str) -> str:
        return ",".join(map(str, self.pairs.encode(text)))

    def encode(self, text: str) -> str:
        return ",".join(self.words.values_of(text)) if text else ""

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))) if ids else b""


@functools.lru_cache(maxsize=2)
def _codec(vocabulary: Vocabulary) -> TextCodec:
    return TextCodec(vocabulary.content)


def encode_texts(docs: DataFrame, ranks: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text, decode the ids again and give digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256
    (of the decoded bytes) and, if ``with_ids``, the ids as an array.  A null text counts as
    empty: no ids, digests of nothing.  Repeated rows give repeated results; other columns are
    ignored.  Narrow: no shuffle, and a worker holds one batch and a bounded cache of words.
    """
    ship_package(docs.sparkSession)
    vocabulary = read_vocabulary(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            sizes, ids_digests, decoded_digests, all_ids = [], [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py())
                sizes.append(ids.count(",") + 1 if ids else 0)
                ids_digests.append(sha256(ids.encode()).hexdigest())
                decoded_digests.append(sha256(codec.decode(ids)).hexdigest())
                if with_ids:
                    all_ids.append(list(map(int, ids.split(","))) if ids else [])
            codec.pairs.trim(2_000_000)
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
                       "ids_sha256": pa.array(ids_digests), "decoded_sha256": pa.array(decoded_digests)}
            if with_ids:
                columns["ids"] = pa.array(all_ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, schema + ", ids array<int>" * with_ids)
