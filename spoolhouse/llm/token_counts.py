"""Exact token counts for byte-level BPE tokenizers, without producing the tokens.

Each word starts as a linked list with one symbol per byte. The lowest-ranked adjacent pair is
popped from a heap and merged until no merges remain. The token count is the number of symbols minus
the number of merges. The ``tokenizers`` package is used only for normalisation and
pre-tokenization, so that character classes follow its Unicode tables.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spoolhouse.llm.arrays import (
    Memo,
    split_at_mask,
    flatten_bytes,
    lengths_to_offsets,
    iter_text_slices,
)
from spoolhouse.llm.frames import sanitize_text

_WORD_CACHE_SIZE = 1_000_000

# The UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class MergeRules:
    """The parts of a ``tokenizer.json`` needed for counting: ordered merges, but no token ids."""

    merges: list[tuple[str, str]]
    word_end: str
    added_tokens: list[str]
    word_splitter: str


def read_merge_rules(path: str | Path) -> MergeRules:
    """Load a tokenizer's merge rules. Raise ``ValueError`` if its counts would not be exact."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    word_end = model.get("end_of_word_suffix") or ""
    symbols = {
        byte + suffix for byte in ByteLevel.alphabet() for suffix in ("", word_end)
    }
    if model["type"] != "BPE" or not symbols <= model["vocab"].keys():
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    options = [
        model.get(o) for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        t[o]
        for t in added_tokens
        for o in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if any(options):
        raise ValueError(
            f"{path} uses options for merges or added tokens that aren't supported"
        )

    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    empty_model_spec = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    splitter = json.dumps(spec | empty_model_spec)
    return MergeRules(
        merges, word_end, [token["content"] for token in added_tokens], splitter
    )


def count_tokens(
    documents: DataFrame, rules: MergeRules, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``n_tokens`` on every row, including duplicates.

    Null or empty text has 0 tokens. No BOS or EOS token is added and nothing is truncated. An added
    token, such as ``<|endoftext|>``, counts as one wherever it appears literally in the text. Pairs
    of equal rank merge left to right. Does not shuffle.
    """
    # Workers keep their copy of a broadcast between tasks, so the word cache is reused too.
    worker_cache = documents.sparkSession.sparkContext.broadcast([])

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_cache.value:
            worker_cache.value.append(TokenCounter(rules))
        for texts in iter_text_slices(batches):
            yield pa.array(worker_cache.value[0].count(texts))

    return documents.withColumn("n_tokens", token_count(sanitize_text(text_column)))


class TokenCounter:
    """Counts tokens, using a bounded cache of per-word counts to avoid repeating merges."""

    def __init__(self, rules: MergeRules):
        ranks = {pair: rank for rank, pair in enumerate(rules.merges)}
        splitter = Tokenizer.from_str(rules.word_splitter)
        normalise = (
            splitter.normalizer.normalize_str
            if splitter.normalizer is not None
            else str
        )
        pre_tokenize = splitter.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(rules.added_tokens, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split

        def count_word_tokens(word: str) -> int:
            symbols = list(word)
            symbols[-1] += rules.word_end
            return len(symbols) - count_merges(symbols, ranks)

        def count_segment_tokens(segment: str) -> int:
            parts = split_on_added_tokens(segment)
            count = len(parts) - 1
            for part in parts:
                for word, _ in pre_tokenize(normalise(part)):
                    count += word_token_counts[word]
            return count

        word_token_counts = Memo(count_word_tokens, _WORD_CACHE_SIZE)
        self._stretch_counts = Memo(count_segment_tokens, _WORD_CACHE_SIZE)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        Texts are split just before the last space preceding each word, since no token spans that
        boundary.
        """
        data, offsets = flatten_bytes(texts)
        split_mask = np.append(
            (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]], False
        )
        split_mask[offsets - 1] = False
        segments, segment_offsets = split_at_mask(
            data, offsets, split_mask[: len(data)]
        )
        encoded = segments.cast(pa.large_string()).dictionary_encode()
        distinct_segments = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._stretch_counts.__getitem__, distinct_segments), np.int64
        )
        return np.diff(
            lengths_to_offsets(counts[encoded.indices.to_numpy()])[segment_offsets]
        )


def count_merges(symbols: list, ranks: dict[tuple[str, str], int]) -> int:
    """Merge the symbols in place and return the number of merges."""
    get_rank, count = ranks.get, len(symbols)
    pair_ranks = map(get_rank, zip(symbols, symbols[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    # One sentinel node marks both the tail of the list and, as index -1, its head.
    symbols.append(None)
    next_indices = list(range(1, count + 2))
    prev_indices = list(range(-1, count))
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        first, second = symbols[left], symbols[right]
        if first is None or get_rank((first, second)) != rank:
            continue
        symbols[left] = merged = first + second
        symbols[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        merge_count += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return merge_count
