"""Jaccard similarity join over one bounded block of sets, using set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join":

- Index-level skipping. Each posting list is split into blocks of equal-size sets, ordered by the
  shingle's position in each set. Once an entry fails the position filter, the rest of its block
  fails too.
- Answer-level skipping. A set that is similar to the previous probe reuses that probe's overlap
  counts and adjusts them for the shingles in which the two differ.

Each set stores only the shingles that also occur in another set, in a global order. Its unique
shingles count towards its size and are treated as sorting first.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from spoolhouse.llm.arrays import (
    find_in_sorted,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)


class Sets(NamedTuple):
    sizes: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    def first(self, count: int) -> "Sets":
        offsets = self.offsets[: count + 1]
        return Sets(self.sizes[:count], self.shingles[: offsets[-1]], offsets)

    def shingles_of(self, set_index: int) -> np.ndarray:
        return self.shingles[self.offsets[set_index] : self.offsets[set_index + 1]]


def max_candidate_size(overlap, size, threshold_percent: int):
    """Return the largest set size that can match a set of ``size`` with the given ``overlap``."""
    return overlap * (100 + threshold_percent) // threshold_percent - size


class SkippingIndex:
    """An inverted index of set prefixes. Any two matching sets share a shingle in their prefixes."""

    def __init__(self, sets: Sets, threshold_percent: int):
        set_indices = offsets_to_parent_indices(sets.offsets)
        remaining = sets.offsets[set_indices + 1] - np.arange(len(set_indices))
        prefix = np.flatnonzero(
            100 * remaining >= threshold_percent * sets.sizes[set_indices]
        )
        sizes = sets.sizes[set_indices[prefix]]
        shingles = sets.shingles[prefix]
        max_sizes = max_candidate_size(remaining[prefix], sizes, threshold_percent)
        order = np.lexsort((-max_sizes, sizes, shingles))

        self._percent = threshold_percent
        self._set_count = len(sets.sizes)
        self._owners = set_indices[prefix][order]
        self._starts = run_offsets(shingles[order], sizes[order])
        self._block_shingles = shingles[order[self._starts[:-1]]]
        self._block_sizes = sizes[order[self._starts[:-1]]]
        self._keys = (offsets_to_parent_indices(self._starts) << 32) - max_sizes[order]

    def candidates(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the indexed sets that pass the prefix, size and position filters."""
        remaining = np.arange(len(shingles), -(-self._percent * size // 100) - 1, -1)
        prefix = shingles[: len(remaining)]
        first_blocks = np.searchsorted(self._block_shingles, prefix)
        block_counts = (
            np.searchsorted(self._block_shingles, prefix, "right") - first_blocks
        )
        blocks = ranges(first_blocks, block_counts)
        max_sizes = np.repeat(
            max_candidate_size(remaining, size, self._percent), block_counts
        )
        blocks = blocks[self._block_sizes[blocks] <= max_sizes]

        starts = self._starts[blocks]
        stops = np.searchsorted(self._keys, (blocks << 32) - size, "right")
        mask = np.zeros(self._set_count, bool)
        mask[self._owners[ranges(starts, stops - starts)]] = True
        return mask


class OverlapCounter:
    """Incrementally maintains exact overlap counts between the current set and all indexed sets.

    If a shingle occurs in most sets, its posting list stores the complement: the sets that do not
    contain it. This keeps all posting lists short when the sets are near duplicates.
    """

    def __init__(self, sets: Sets):
        set_count = len(sets.sizes)
        order = np.argsort(sets.shingles)
        set_indices = offsets_to_parent_indices(sets.offsets)[order]
        offsets = run_offsets(sets.shingles[order])
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._shingles = sets.shingles[order[self._starts]]
        self._inverted = 2 * self._lengths > set_count

        starts = self._starts[self._inverted]
        lengths = self._lengths[self._inverted]
        is_absent = np.ones((len(starts), set_count), bool)
        is_absent[
            offsets_to_parent_indices(lengths_to_offsets(lengths)),
            set_indices[ranges(starts, lengths)],
        ] = False
        self._entries = np.concatenate(
            [set_indices, set_count + is_absent.nonzero()[1]]
        )
        self._starts[self._inverted] = (
            len(set_indices) + lengths_to_offsets(set_count - lengths)[:-1]
        )
        self._lengths[self._inverted] = set_count - lengths

        self._values = np.zeros(set_count, np.int64)
        self._current, self._held = np.zeros(0, np.int64), np.zeros(
            len(self._shingles), bool
        )

    def lists_of(self, shingles: np.ndarray) -> np.ndarray:
        return find_in_sorted(self._shingles, shingles)[1]

    def is_near(self, list_ids: np.ndarray) -> bool:
        """Return whether a set differs from the current one in fewer posting lists than it has."""
        return 2 * np.count_nonzero(self._held[list_ids]) > len(self._current)

    def clear(self) -> None:
        self._held[self._current] = False
        self._current, self._values[:] = self._current[:0], 0

    def move_to(self, list_ids: np.ndarray) -> np.ndarray:
        """Replace the current set and return the updated overlap counts."""
        added = list_ids[~self._held[list_ids]]
        self._held[self._current], self._held[list_ids] = False, True
        removed = self._current[~self._held[self._current]]
        self._values += self._count(added) - self._count(removed)
        self._current = list_ids
        return self._values

    def _count(self, list_ids: np.ndarray) -> np.ndarray:
        entries = self._entries[ranges(self._starts[list_ids], self._lengths[list_ids])]
        present_counts, absent_counts = np.bincount(
            entries, minlength=2 * len(self._values)
        ).reshape(2, -1)
        return (
            present_counts - absent_counts + np.count_nonzero(self._inverted[list_ids])
        )


def find_similar_sets(
    sets: Sets, indexed_count: int, probes: Iterable[int], threshold_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(probe, matches)`` for each probe with matches in the first ``indexed_count`` sets."""
    indexed_sets = sets.first(indexed_count)
    index = SkippingIndex(indexed_sets, threshold_percent)
    overlaps = OverlapCounter(indexed_sets)
    for probe in probes:
        shingles = sets.shingles_of(probe)
        size = sets.sizes[probe]
        list_ids = overlaps.lists_of(shingles)
        reuse_overlaps = overlaps.is_near(list_ids)
        is_candidate = (
            np.ones(indexed_count, bool)
            if reuse_overlaps
            else index.candidates(shingles, size)
        )
        is_candidate[probe : probe + 1] = False
        if not is_candidate.any():
            continue
        if not reuse_overlaps:
            overlaps.clear()
        is_similar = (100 + threshold_percent) * overlaps.move_to(
            list_ids
        ) >= threshold_percent * (indexed_sets.sizes + size)
        if len(matches := np.flatnonzero(is_candidate & is_similar)):
            yield probe, matches


def summarise_links(
    probe_matches: Iterable[tuple[int, np.ndarray]],
    indexed_count: int,
    doc_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's matching document count and the lowest index in its connected component."""
    link_counts = np.zeros(len(doc_counts), np.int64)
    roots = np.arange(len(doc_counts))
    for probe, matches in probe_matches:
        link_counts[probe] += doc_counts[matches].sum()
        if probe >= indexed_count:
            link_counts[matches] += doc_counts[probe]
            roots[probe] = roots[matches[0]]
        connected_roots = np.append(roots[matches], roots[probe])
        if connected_roots.min() != connected_roots.max():
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[connected_roots] = True
            roots[merge_mask[roots]] = connected_roots.min()
    return link_counts, roots
