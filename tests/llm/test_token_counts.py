"""Tests for token counts against encoding lengths from the ``tokenizers`` package."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spoolhouse.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_tokens,
    read_merge_rules,
)
from spoolhouse.llm.vocabulary_files import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [" ", "  ", "\n", " ", " ", "'s", "'LL", "the", "Σ", "7", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@cache
def both_counters(name: str) -> tuple[TokenCounter, Tokenizer]:
    path = resolve_tokenizer_path(name)
    return TokenCounter(read_merge_rules(path)), Tokenizer.from_file(str(path))


def reference_token_count(name: str, text: str | None) -> int:
    return len(both_counters(name)[1].encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    symbols = list("aaabc")
    assert count_merges(symbols, {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2}) == 2
    assert list(filter(None, symbols)) == ["aa", "a", "bc"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_counts_match_reference_tokenizer(name, texts):
    counts = both_counters(name)[0].count(pa.array(texts))
    assert counts.tolist() == [reference_token_count(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows_and_empty_input(frame, name):
    rules = read_merge_rules(resolve_tokenizer_path(name))
    rows = count_tokens(
        with_conflicting_columns(frame, make_edge_case_rows()), rules
    ).collect()
    assert [row.n_tokens for row in rows] == [
        reference_token_count(name, text) for _, text in make_edge_case_rows()
    ]
    assert count_tokens(frame([], DOCUMENT_SCHEMA), rules).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    documents_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(
        documents_df, read_merge_rules(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    )
    assert counts_df.first().n_tokens == reference_token_count(
        TOKENIZER_FILES[0], "a�b"
    )


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    spec = json.loads(
        resolve_tokenizer_path(TOKENIZER_FILES[0]).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="aren't supported"):
        read_merge_rules(tmp_path / "random.json")
