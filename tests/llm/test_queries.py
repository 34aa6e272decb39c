"""Tests for corpus queries on sample tables against SQL, reference libraries and held-out labels."""

import base64
import hashlib
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spoolhouse.llm import queries, queries_sql
from spoolhouse.llm.vocabulary_files import resolve_tokenizer_path
from tests.llm.corpus import split_words
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return dict(run_sql(tables, "SELECT doc_id, coalesce(text, '') FROM documents")[1])


@pytest.fixture
def run(spark, tables, texts):
    """Return a function that collects a query's rows and asserts there is one per document."""

    def run_query(query) -> list:
        rows = query(spark, str(tables)).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return rows

    return run_query


def held_out(rows: list, fold: int, of: int) -> list:
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % of == fold) for row in rows
    )
    return [row for row in rows if row.held_out]


def test_benchmark_leaks(spark, tables):
    leaks_df = queries.benchmark_leaks(spark, str(tables))
    assert_matches_sql(leaks_df, tables, queries_sql.BENCHMARK_LEAKS)


def test_near_duplicate_groups(spark, tables):
    groups_df = queries.near_duplicate_groups(spark, str(tables))
    assert_matches_sql(groups_df, tables, queries_sql.NEAR_DUPLICATE_GROUPS)


def test_balanced_shards(run, texts):
    loads = Counter()
    for row in run(queries.balanced_shards):
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        loads[row.shard] += row.size
    assert sorted(loads) == list(range(16)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )


def test_document_languages(run, tables):
    labels = dict(run_sql(tables, "SELECT doc_id, lang FROM documents")[1])
    held_out_rows = held_out(run(queries.document_languages), 0, of=5)
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)


def test_document_quality(run, tables):
    labels = dict(run_sql(tables, "SELECT doc_id, quality FROM labels")[1])
    held_out_rows = held_out(run(queries.document_quality), 2, of=4)
    labelled_rows = [row for row in held_out_rows if row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in labelled_rows
    ) >= 0.96 * len(labelled_rows)


def test_document_likelihood(run, texts):
    rows = run(queries.document_likelihood)
    assert all(row.n_tokens == len(split_words(texts[row.doc_id])) + 1 for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_known for r in rows if not r.held_out)
    }
    held_out_rows = held_out(rows, 2, of=7)
    assert sum(row.score > row.base_score for row in held_out_rows) >= 0.95 * len(
        held_out_rows
    )


def test_document_pieces(run, texts):
    reference = SentencePieceProcessor(str(resolve_tokenizer_path(queries.PIECE_MODEL)))
    for row in run(queries.document_pieces):
        assert row.piece_ids == reference.encode(texts[row.doc_id]) and row.round_trip


def test_document_token_counts(run, texts):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_TOKENIZER)))
    for doc_id, *counts in run(queries.document_token_counts):
        num_tokens = len(reference.encode(texts[doc_id], add_special_tokens=False))
        assert counts == [len(texts[doc_id].encode()), num_tokens, num_tokens > 2048]


def test_archived_pages(spark, tables):
    pages = dict(
        run_sql(tables, "SELECT page_id, encode(coalesce(html, '')) FROM pages")[1]
    )
    records = queries.archived_pages(spark, str(tables)).collect()
    assert sorted(row[:3] for row in records) == [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in sorted(pages.items())
    ]
