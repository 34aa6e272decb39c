"""A SentencePiece character map, such as NFKC, applied as the normaliser's first transducer.

The model stores it as a double-array trie over bytes, followed by the leaves' replacement strings.
"""

import numpy as np
import pyarrow as pa

from spoolhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)

# Bit fields of a 32-bit trie unit. A leaf has its top bit set, so its label never matches a byte.
_LABEL, _LEAF_VALUE = 0x800000FF, 0x7FFFFFFF
_HAS_LEAF = 1 << 8
_HAS_WIDE_OFFSET = 1 << 9
_OFFSET_SHIFT = 10


class CharacterMap:
    """Replaces leftmost-longest matches and leaves unmatched bytes unchanged."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        self._units = units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        offsets = units >> _OFFSET_SHIFT << np.where(units & _HAS_WIDE_OFFSET, 8, 0)
        self._children = np.arange(len(units)) ^ offsets
        self._outputs = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._output_ends = np.flatnonzero(self._outputs == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        match_lengths, output_starts = self._longest_matches(data, offsets)
        starts = _select_leftmost_matches(match_lengths)

        # Each byte emits a span of the input or replacement buffer: itself, a replacement or nothing.
        span_starts = np.arange(len(data))
        span_lengths = np.ones(len(data), np.int64)
        span_lengths[ranges(starts, match_lengths[starts])] = 0
        output_ends = self._output_ends[
            np.searchsorted(self._output_ends, output_starts[starts])
        ]
        span_starts[starts], span_lengths[starts] = (
            len(data) + output_starts[starts],
            output_ends - output_starts[starts],
        )
        mapped = np.append(data, self._outputs)[ranges(span_starts, span_lengths)]
        return binary_array(mapped, lengths_to_offsets(span_lengths)[offsets]).cast(
            pa.large_string()
        )

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length and replacement offset of the longest match starting at each byte.

        The trie is traversed from all positions at once. Most traversals end after a step or two.
        """
        matches = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        text_ends = offsets[offsets_to_parent_indices(offsets) + 1]
        states, length = np.zeros(len(data), np.int64), 0
        while len(starts):
            next_bytes = data[starts + length]
            states = self._children[states] ^ next_bytes
            length = length + 1
            has_transition = self._units[states] & _LABEL == next_bytes
            is_match = has_transition & (self._units[states] & _HAS_LEAF > 0)
            matches[0, starts[is_match]] = length
            matches[1, starts[is_match]] = (
                self._units[self._children[states[is_match]]] & _LEAF_VALUE
            )
            is_active = has_transition & (starts + length < text_ends[starts])
            starts = starts[is_active]
            states = states[is_active]
        return matches


def _select_leftmost_matches(match_lengths: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right and return their start offsets."""
    starts = np.flatnonzero(match_lengths)
    selected = []
    last_end = 0
    for start, length in zip(starts.tolist(), match_lengths[starts].tolist()):
        if start >= last_end:
            selected.append(start)
            last_end = start + length
    return np.array(selected, np.int64)
