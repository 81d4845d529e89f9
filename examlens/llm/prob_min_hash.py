"""ProbMinHash: signatures of weighted sets that agree as often as the sets are alike.

Every element sends arrivals at random times, as a Poisson process whose rate is the element's
weight, to random registers.  A register keeps the element that arrives first.  Two sets agree
in a register with a probability equal to their probability Jaccard similarity.  Late arrivals
can't change a full signature, so only those up to a time are generated by which all registers
are very likely taken; if one is still free, that time is doubled.
"""

from __future__ import annotations

import numpy as np
import xxhash

from examlens.llm.known_words import KnownWords

_STEP, _MIX_A, _MIX_B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit integer."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


class WordHashes(KnownWords):
    """A 64-bit hash of each word."""

    def __missing__(self, word: str) -> int:
        return self.keep(word, xxhash.xxh3_64_intdigest(word))


class Shingler:
    """Weighted shingles of a text: hashes of each ``size`` words in a row, and how often they occur.

    Words are what white space separates, in lower case.  A text with fewer words is one shingle,
    a text without words has none.
    """

    def __init__(self, size: int = 5, most_bytes: int = 80_000_000):
        self.size, self.hashes = size, WordHashes(most_bytes)

    def shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        self.hashes.make_room()
        words = text.lower().split()
        hashes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        joined = np.zeros(max(0, len(words) - size + 1) if size else 0, np.uint64)
        for at in range(size):
            joined = joined * _STEP + hashes[at:len(hashes) - size + 1 + at]
        return np.unique(mixed(joined), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """For each set a row with, for each register, the element that arrives there first; zeros for an empty set."""
    out = np.zeros((len(sets), registers), np.uint64)
    totals = np.array([weights.sum() for _, weights in sets], float)
    left, until = np.flatnonzero(totals), np.log(registers) + 2
    while len(left):
        elements = np.concatenate([sets[i][0] for i in left])
        rows = np.repeat(np.arange(len(left)), [len(sets[i][0]) for i in left])
        # Times in units in which every set has one arrival per register on average.
        pace = np.concatenate([sets[i][1] for i in left]) / totals[left][rows] * registers
        now, random = np.zeros(len(elements)), elements
        places, times, senders = [], [], []
        while len(elements):
            random = mixed(random + _STEP)
            now = now - np.log(((random >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / pace
            early = np.flatnonzero(now < until)
            elements, rows, pace, now, random = elements[early], rows[early], pace[early], now[early], random[early]
            places.append(rows * registers + (mixed(random ^ _MIX_A) % np.uint64(registers)).astype(np.int64))
            times.append(now)
            senders.append(elements)
        places, times, senders = map(np.concatenate, (places, times, senders))
        first = np.full(len(left) * registers, np.inf)
        np.minimum.at(first, places, times)
        won = times == first[places]
        found = np.zeros(len(first), np.uint64)
        found[places[won]] = senders[won]
        full = np.isfinite(first).reshape(-1, registers).all(axis=1)
        out[left[full]] = found.reshape(-1, registers)[full]
        left, until = left[~full], until * 2
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact probability Jaccard similarity of two weighted sets (sorted elements, weights)."""
    elements = np.union1d(a[0], b[0])
    x, y = np.zeros(len(elements)), np.zeros(len(elements))
    x[np.searchsorted(elements, a[0])], y[np.searchsorted(elements, b[0])] = a[1], b[1]
    ratio = np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0)
    order = np.argsort(ratio, kind="stable")
    x, y = x[order], y[order]
    from_here, before = np.cumsum(x[::-1])[::-1], np.cumsum(y) - y
    both = (x > 0) & (y > 0)
    return float((1 / (from_here[both] / x[both] + before[both] / y[both])).sum())
