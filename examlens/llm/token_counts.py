"""Exact token counts of texts and of all their prefixes.

``PrefixCounter.counts`` gives the number of tokens of every prefix of a text from one pass:
the count at a position is the count where its last token starts, plus one.  With that table,
questions such as "how much of this text fits in 512 tokens" need no further encoding.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examlens.llm.byte_pairs import WordCache, from_json, split_text
from examlens.llm.workers import Vocabulary, read_vocabulary, ship_package


class PrefixCounter:
    """Token counts under a tokenizer file with a byte-level BPE model."""

    def __init__(self, content: bytes):
        self.pairs = from_json(content)
        self.library = Tokenizer.from_str(content.decode())
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.words = WordCache(self._size, lambda text: list(map(self._size, split_text(text))))

    def _size(self, text: str) -> int:
        return sum(len(self.pairs.tokens(piece.encode())) for piece in split_text(text))

    def count(self, text: str) -> int:
        """Tokens of a whole text.  One that names an added token is left to the library's rules."""
        if any(token in text for token in self.added):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        return sum(self.words.values_of(text)) if text else 0

    def counts(self, text: str) -> list[int]:
        """The number of tokens of each prefix ``text[:i]``, for i from 0 to the text's length.

        Added tokens count as ordinary text here.  Where a text is cut inside a run of white
        space or a contraction, the cut text splits differently from the whole one.
        """
        out, start, before, previous = [0], 0, 0, ""
        for piece in split_text(text):
            table, at, found = self.pairs.counts(piece.encode()), 0, []
            for letter in piece:
                at += len(letter.encode())
                found.append(start + table[at])
            if previous.isspace() and piece[0].isspace():
                found[0] = before + self.pairs.counts((previous + piece[0]).encode())[-1]
            if len(piece) == 3 and piece in ("'re", "'ve", "'ll"):
                found[1] = found[0] + 1
            out += found
            before, start, previous = start, start + table[-1], piece
        return out

    def fit(self, text: str, limit: int) -> int:
        """Characters of the longest prefix that has at most ``limit`` tokens.

        Sums over the words find the word that passes the limit; only there are single prefixes
        looked at.
        """
        words = text.split(" ")
        if None in (sizes := [self.words[w] for w in words[1:]]) or not words[0] or words[0][-1].isspace():
            counts = self.counts(text)
            return max(i for i, n in enumerate(counts) if n <= limit)
        sums = list(accumulate(sizes, initial=self._size(words[0])))
        at = bisect_right(sums, limit)
        if at == len(words):
            return len(text)
        done, word = (sums[at - 1], " " + words[at]) if at else (0, words[0])
        start = len(" ".join(words[:at]))
        return start + max(i for i, n in enumerate(self.counts(word)) if done + n <= limit)


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> PrefixCounter:
    return PrefixCounter(vocabulary.content)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Token count of every whole text, and how much of it fits in ``limit`` tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit and kept_chars (code points of the
    longest prefix of at most ``limit`` tokens).  A null text counts as empty, with 0 tokens;
    repeated rows give repeated results; other columns are ignored.  Narrow: no shuffle, and a
    worker holds one batch of texts and a bounded cache of words.
    """
    ship_package(docs.sparkSession)
    vocabulary = read_vocabulary(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            sizes, kept = [], []
            for text in batch.column("text"):
                text = text.as_py()
                sizes.append(n := counter.count(text))
                kept.append(len(text) if n <= limit else counter.fit(text, limit))
            counter.pairs.trim(2_000_000)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(sizes, pa.int64()),
                 pa.array([n > limit for n in sizes], pa.bool_()), pa.array(kept, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "kept_chars"])

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, "
             "over_limit boolean, kept_chars long")
