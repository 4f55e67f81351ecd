"""Token ids of short, often repeated stretches of text, encoded once per worker.

A tokenizer that never joins characters across certain boundaries gives the same
ids for a stretch between two boundaries wherever it stands.  Natural text repeats
most of its words, so only unseen stretches go through the tokenizer; all others
are looked up in a hash table held in numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from quarry.llm.spans import SMALL_BYTES, prefix_hashes, ragged, span_hashes


class ChunkCache:
    """Ids per stretch of text; starts afresh when more than half of ``slots`` are taken."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], slots: int = 1 << 21):
        self.encode = encode
        self._clear(slots)

    def _clear(self, slots: int) -> None:
        self.bits = slots.bit_length() - 1
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.starts = np.zeros(1 << self.bits, dtype=np.int64)
        self.counts = np.zeros(1 << self.bits, dtype=np.int32)
        self.ids = np.zeros(1 << self.bits, dtype=np.uint32)
        self.n_ids = self.n_keys = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or -1."""
        mask = len(self.keys) - 1
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        held = self.keys[at]
        out = np.where(held == hashes, at, -1)
        left = np.flatnonzero((held != hashes) & (held != 0))
        while len(left):
            at[left] = (at[left] + 1) & mask
            held = self.keys[at[left]]
            found = held == hashes[left]
            out[left[found]] = at[left[found]]
            left = left[~found & (held != 0)]
        return out

    def _add(self, hashes: np.ndarray, encoded: list[list[int]]) -> None:
        counts = np.fromiter(map(len, encoded), np.int32, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(counts.sum()))
        if self.n_ids + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.n_ids], np.zeros(len(self.ids) + len(flat), np.uint32)])
        self.ids[self.n_ids:self.n_ids + len(flat)] = flat
        starts = self.n_ids + np.cumsum(counts) - counts
        self.n_ids += len(flat)
        self.n_keys += len(hashes)
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.keys[at[left]] == 0]
            self.keys[at[free]] = hashes[free]  # of several for one slot, the last one stays
            won = free[self.keys[at[free]] == hashes[free]]
            self.starts[at[won]], self.counts[at[won]] = starts[won], counts[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            at[left] = (at[left] + 1) & (len(self.keys) - 1)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the stretches ``data[starts[i]:ends[i]]`` in order, and the number of ids of each.

        Long texts are taken a piece at a time, which bounds the memory for hashes.
        """
        cuts = np.flatnonzero(np.diff(starts // SMALL_BYTES)) + 1
        edges = [0, *cuts.tolist(), len(starts)]
        found = []
        for a, b in zip(edges, edges[1:]):
            first = starts[a] if a < b else 0
            found.append(self._lookup(data[first:ends[b - 1] if a < b else 0], starts[a:b] - first, ends[a:b] - first))
        return np.concatenate([ids for ids, _ in found]), np.concatenate([counts for _, counts in found])

    def _lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        hashes[hashes == 0] = 1
        slots = self._slots(hashes)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.n_keys + len(new) > len(self.keys) // 2:
                new, first = np.unique(hashes, return_index=True)
                missing = np.arange(len(hashes))
                self._clear(max(len(self.keys), 4 << len(new).bit_length()))
            raw = data.tobytes()
            where = missing[first]
            texts = [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())]
            self._add(new, self.encode(texts))
            slots[missing] = self._slots(hashes[missing])
        counts = self.counts[slots]
        return self.ids[ragged(self.starts[slots], counts)], counts
