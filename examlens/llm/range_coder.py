"""A static range asymmetric numeral system for token ids, with interleaved lanes.

All blocks share one table of frequencies.  In a block the ids are dealt over lanes in turn,
and each step codes one id in every lane at once.  A block starts with the lanes' final
states, so any block can be decoded alone, and with the ids' checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 20  # the frequencies add up to 2**20
LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63) and pass 32 bits at a time
HEADER = struct.Struct("<4sIIII")  # magic, ids, lanes, words, crc32 of the ids
MAGIC = b"TRA1"


def scale(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2**PRECISION, at least 1 for every id that occurs."""
    total, whole = int(counts.sum()), 1 << PRECISION
    if not total:
        return np.zeros(len(counts), np.int64)
    if np.count_nonzero(counts) > whole:
        raise ValueError(f"more than {whole} different ids")
    scaled = np.where(counts > 0, np.maximum(1, counts * (whole / total)).astype(np.int64), 0)
    extra = int(scaled.sum()) - whole
    if extra > 0:
        room = np.maximum(scaled - 1, 0)
        cut = (room * (extra / room.sum())).astype(np.int64)
        scaled -= cut
        left = extra - int(cut.sum())
        for i in np.argsort(-scaled, kind="stable")[:left]:
            scaled[i] -= 1
    else:
        scaled[np.argmax(scaled)] -= extra
    return scaled


class RangeCoder:
    def __init__(self, frequencies: np.ndarray, lanes: int = 8192):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self.id_of = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
        self.lanes = lanes

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = max(1, min(self.lanes, len(ids) // 64))
        state, words = np.full(lanes, LOW, np.uint64), []
        frequency, start = self.frequency[ids], self.start[ids]
        limit = frequency << np.uint64(63 - PRECISION)
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            f, x = frequency[at:at + lanes], state[:len(ids) - at]
            full = x >= limit[at:at + lanes]
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            quotient = x // f
            state[:len(x)] = (quotient << np.uint64(PRECISION)) + (x - quotient * f) + start[at:at + lanes]
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        checksum = zlib.crc32(ids.astype("<u4").tobytes())
        return (HEADER.pack(MAGIC, len(ids), lanes, len(stream), checksum)
                + state.astype("<u8").tobytes() + stream.astype("<u4").tobytes())

    def decode(self, block: bytes) -> np.ndarray:
        magic, n, lanes, n_words, checksum = HEADER.unpack_from(block)
        if magic != MAGIC or len(block) != HEADER.size + 8 * lanes + 4 * n_words:
            raise ValueError("not a whole block of token ids")
        state = np.frombuffer(block, "<u8", lanes, HEADER.size).astype(np.uint64)
        words = np.frombuffer(block, "<u4", n_words, HEADER.size + 8 * lanes).astype(np.uint64)
        ids, at, mask = np.empty(n, np.uint32), 0, np.uint64((1 << PRECISION) - 1)
        for first in range(0, n, lanes):
            x = state[:n - first]
            slot = x & mask
            found = ids[first:first + lanes] = self.id_of[slot]
            x = self.frequency[found] * (x >> np.uint64(PRECISION)) + slot - self.start[found]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
        if (state != LOW).any() or zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids is damaged")
        return ids
