"""A minimal perfect hash over line hashes, with compact arrays beside it."""

from __future__ import annotations

import pickle

import numpy as np

SPREAD = 0x9E3779B97F4A7C15
FOLD = np.uint64(0xD6E8FEB86659FD93)


def _mix(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    shift = np.uint64((level + 1) * SPREAD % (1 << 64))
    x = (high ^ (low + shift)) * FOLD
    x = (x ^ (x >> np.uint64(32))) * FOLD
    return x ^ (x >> np.uint64(32))


class LineIndex:
    """Maps each of n distinct 128-bit line hashes to its own slot in 0..n-1.

    Keys are hashed to a bit array of twice their number. A key that is alone at
    its bit owns it; the rest go on to a smaller array on the next level, until
    none is left. A key's slot is the number of set bits before its own. This
    takes about four bits a key, and the keys themselves are not kept. Three
    arrays are indexed by slot: a fingerprint, which tells lines that are not in
    the index from those that are, the number of documents holding the line, and
    the smallest doc_id among them.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, counts: np.ndarray, first: np.ndarray):
        self.levels = []
        left, slots = np.arange(len(high)), 0
        while len(left):
            words = -(-2 * len(left) // 64)
            at = (_mix(high[left], low[left], len(self.levels)) % np.uint64(64 * words)).astype(np.int64)
            alone = np.bincount(at, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            before = slots + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((bits, before[:-1]))
            slots, left = int(before[-1]), left[~alone[at]]
        self.fingerprints = np.zeros(slots, np.uint64)
        self.counts = np.zeros(slots, np.int32)
        self.first = np.zeros(slots, np.int64)
        slot = self._slots(high, low)
        self.fingerprints[slot], self.counts[slot], self.first[slot] = low, counts, first

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots = np.full(len(high), -1)
        left = np.arange(len(high))
        for level, (bits, before) in enumerate(self.levels):
            at = (_mix(high[left], low[left], level) % np.uint64(64 * len(bits))).astype(np.int64)
            word, bit = bits[at // 64], (at % 64).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            rank = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[found]] = (before[at // 64] + rank)[found]
            left = left[~found]
        return slots

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each line, -1 for lines that are not in the index."""
        slots = self._slots(high, low)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == low[known]
        return np.where(known, slots, -1)

    def drops(self, high: np.ndarray, low: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        """Whether each line is to go from its document: an indexed line, held by
        several documents, of which this is not the first."""
        slots = self.find(high, low)
        known = slots >= 0
        known[known] = (self.counts[slots[known]] > 1) & (self.first[slots[known]] != doc_id[known])
        return known

    def to_bytes(self) -> bytes:
        return pickle.dumps(self)

    @staticmethod
    def from_bytes(data: bytes) -> LineIndex:
        return pickle.loads(data)
