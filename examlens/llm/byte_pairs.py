"""Byte-pair encoding by dynamic programming over the prefixes of a piece.

For every prefix of a piece of text exactly one vocabulary token can end its encoding.  A
table with the length of that last token for each prefix therefore holds the encodings of
all prefixes at once: following it back from any position gives that prefix's tokens.  A
token ``t`` ends the prefix if the token before it, known from the table, and ``t`` stay
apart when their bytes are merged together; whether two tokens stay apart depends on the
two alone, so the answers are kept.

The table grows by appending to it.  After an edit only the entries near the edit change:
as soon as as many entries in a row as the longest token has bytes agree with the old
table, all later ones agree too.
"""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Callable

import regex

# How the byte-level vocabularies split a text before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
split_text = regex.compile(SPLIT_PATTERN).findall


class BytePairs:
    """A byte-pair vocabulary: ``ids`` by token, and the rank at which two tokens merge."""

    def __init__(self, ids: dict[bytes, int], merge_rank: Callable[[bytes, bytes], int | None]):
        self.ids = ids
        self.merge_rank = merge_rank
        self.longest = max(map(len, ids))
        self._edges: dict[bytes, tuple[list, list] | None] = {}
        self._apart: dict[tuple[bytes, bytes], bool] = {}

    def _edge_history(self, token: bytes) -> tuple[list, list] | None:
        """The parts that stood at the token's left and right edge while it was merged.

        Each part comes with the rank of the merge that made it and of the one that used it
        up.  None for a token that merging never makes.
        """
        if token in self._edges:
            return self._edges[token]
        parts, ranks = [token[i:i + 1] for i in range(len(token))], []
        while len(parts) > 2:
            ranks = [math.inf if (r := self.merge_rank(*pair)) is None else r for pair in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == math.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 1:
            found = [(token, -1, math.inf)], [(token, -1, math.inf)]
        elif len(parts) > 2 or (rank := self.merge_rank(*parts)) is None:
            found = None
        else:
            left, right = self._edge_history(parts[0]), self._edge_history(parts[1])
            whole = (token, rank, math.inf)
            found = left and right and ([*left[0][:-1], (*left[0][-1][:2], rank), whole],
                                        [*right[1][:-1], (*right[1][-1][:2], rank), whole])
        self._edges[token] = found
        return found

    def stay_apart(self, first: bytes, second: bytes) -> bool:
        """Whether merging the two tokens' bytes together gives the two tokens again."""
        a, b = self._edge_history(first), self._edge_history(second)
        if not a or not b:
            return False
        for left, left_made, left_used in a[1]:
            for right, right_made, right_used in b[0]:
                if left_made <= right_used and right_made < left_used:
                    rank = self.merge_rank(left, right)
                    if rank is not None and rank < left_used and rank <= right_used:
                        return False
        return True

    def _last_token(self, data: bytes, last: list[int], end: int) -> int:
        ids, apart = self.ids, self._apart
        for start in range(end - self.longest if end > self.longest else 0, end):
            token = data[start:end]
            if token in ids:
                pair = data[start - last[start]:start], token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(*pair) if start else bool(self._edge_history(token))
                if fits:
                    return end - start
        raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")

    def table(self, data: bytes) -> list[int]:
        """For each prefix of ``data``, the empty one first, the length of its last token."""
        return self.append(b"", [0], data)

    def append(self, data: bytes, last: list[int], more: bytes) -> list[int]:
        """The table of ``data + more``, given that of ``data``."""
        last, whole = list(last), data + more
        for end in range(len(data) + 1, len(whole) + 1):
            last.append(self._last_token(whole, last, end))
        return last

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with ``data[start:stop]`` replaced by ``new``, and its table."""
        edited, out, shift, same = data[:start] + new + data[stop:], list(last[:start + 1]), len(new) - (stop - start), 0
        for end in range(start + 1, len(edited) + 1):
            out.append(self._last_token(edited, out, end))
            behind = end - start - len(new)
            same = same + 1 if behind > 0 and out[end] == last[end - shift] else 0
            if same >= self.longest:
                out += last[end - shift + 1:]
                break
        return edited, out

    def counts(self, data: bytes) -> list[int]:
        """The number of tokens of each prefix of ``data``."""
        counts = [0]
        for end, size in enumerate(self.table(data)[1:], 1):
            counts.append(counts[end - size] + 1)
        return counts

    def tokens(self, data: bytes) -> list[bytes]:
        """The tokens of one piece, read back from its table.

        For a piece of ordinary length only the entries on the way back are filled in; each
        looks for its own predecessor, so the depth is bounded by the longest token.
        """
        end = len(data)
        last, out = ([0] * (end + 1), []) if end <= self.longest else (self.table(data), [])
        if end and not last[end]:
            self._fill(data, last, end)
        while end:
            out.append(data[end - last[end]:end])
            end -= last[end]
        return out[::-1]

    def _fill(self, data: bytes, last: list[int], end: int) -> None:
        ids, apart = self.ids, self._apart
        for start in range(end):
            token = data[start:end]
            if token in ids:
                if start and not last[start]:
                    self._fill(data, last, start)
                pair = data[start - last[start]:start], token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(*pair) if start else bool(self._edge_history(token))
                if fits:
                    last[end] = end - start
                    return
        raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, each match of the split pattern encoded separately."""
        return [self.ids[t] for piece in split_text(text) for t in self.tokens(piece.encode())]

    def trim(self, most: int) -> None:
        """Forget the kept answers if there are more than ``most``, to bound memory."""
        if len(self._apart) > most:
            self._apart.clear()


def from_ranks(content: bytes) -> BytePairs:
    """A vocabulary from lines of a base64 token and its rank; ranks are ids and merge order."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return BytePairs(ranks, lambda a, b: ranks.get(a + b))


def byte_symbols() -> dict[str, int]:
    """The printable symbol that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for the code points from 256 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def from_json(content: bytes) -> BytePairs:
    """A vocabulary from a tokenizer's JSON file with a byte-level BPE model."""
    model, symbols = json.loads(content)["model"], byte_symbols()

    def to_bytes(token: str) -> bytes:
        return bytes(symbols[c] for c in token)

    pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]]
    ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
    return BytePairs({to_bytes(t): i for t, i in model["vocab"].items()}, lambda a, b: ranks.get((a, b)))


class WordCache(dict):
    """A value for each word of a text, worked out once per distinct word.

    Keys are what stands between single spaces.  Where single spaces separate the words, no
    match of the split pattern reaches across them, so equal words have equal tokens.  Words
    that are empty or have white space at an edge get None: their texts need ``whole``.
    The cache is emptied when it holds ``most`` words, which bounds a worker's memory.
    """

    def __init__(self, value: Callable[[str], object], whole: Callable[[str], list], most: int = 1_000_000):
        super().__init__()
        self.value, self.whole, self.most = value, whole, most

    def __missing__(self, word: str):
        plain = word and not word[0].isspace() and not word[-1].isspace()
        self[word] = value = self.value(" " + word) if plain else None
        return value

    def values_of(self, text: str) -> list:
        """Values whose tokens, taken together in order, are those of ``text``."""
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        if len(self) > self.most:
            self.clear()
        found = [self.value(first), *map(self.__getitem__, rest)]
        return self.whole(text) if None in found else found
