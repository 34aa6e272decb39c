"""Tests for language identification: the n-gram kernel and accuracy on held-out texts."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spoolhouse.llm import language
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted

LABELLED_SCHEMA = "text string, lang string"


def make_examples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [10, 3, 1], k=count)
    return [(prose(rng, rng.choice([2, 10, 300]), lang), lang) for lang in languages]


@pytest.fixture(scope="module")
def model(frame):
    invalid_rows = [("no label", None), (None, "silent"), ("123", "digits")]
    return language.fit_language_model(
        frame(make_examples(1, 400) + invalid_rows, LABELLED_SCHEMA), landmarks=90
    )


@settings(deadline=None)
@given(st.lists(st.text("abAB éЖ1.\x00", max_size=12), min_size=1, max_size=5))
def test_kernel_counts_shared_ngrams_of_all_lengths(texts):
    def extract_ngrams(text: str) -> set[bytes]:
        normalized = b" %s " % re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode())
        return {
            normalized[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(normalized))
        }

    vocabulary = np.unique(language.extract_distinct_ngrams(pa.array(texts))[1])
    presence = language.multiply_presence_vectors(
        pa.array(texts), vocabulary, np.eye(len(vocabulary))
    )
    ngram_sets = [extract_ngrams(text) for text in texts]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for a in ngram_sets]
        for b in ngram_sets
    ]
    assert np.allclose(presence @ presence.T, expected)


def test_identifies_language_of_held_out_texts(frame, model):
    assert model.languages == sorted(SYLLABLES)
    predictions_df = language.identify_language(
        frame(make_examples(2, 400), LABELLED_SCHEMA), model
    )
    assert predictions_df.where("lang_pred != lang").count() <= 4


def test_prediction_uses_entire_text(model):
    rng = random.Random(3)
    text = "heim " * 50_000 + prose(rng, 500, "south")
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "south"


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(frame, model):
    rows = language.identify_language(
        with_conflicting_columns(frame, make_edge_case_rows()), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert language.identify_language(frame([], DOCUMENT_SCHEMA), model).collect() == []


def test_filter_drops_unknown_scripts_and_unselected_languages(frame, model):
    rng = random.Random(4)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300))
    texts = [prose(rng, 50), prose(rng, 50, "east"), cjk_text, "42", None]
    documents_df = with_conflicting_columns(frame, list(enumerate(texts)))
    filtered_df = language.filter_by_language(documents_df, model)
    assert filtered_df.columns == documents_df.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(0,), (1,)]
    east_df = language.filter_by_language(documents_df, model, languages=["east"])
    assert collect_sorted(east_df, "doc_id") == [(1,)]


def test_model_fit_on_empty_input_predicts_undetermined(frame):
    model = language.fit_language_model(frame([], LABELLED_SCHEMA))
    assert model.predict(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_model_fit_on_one_duplicated_text_scores_other_scripts_below_threshold(frame):
    model = language.fit_language_model(
        frame([("same", "only")] * 5000, LABELLED_SCHEMA)
    )
    known_script, unknown_script = model.predict(pa.array(["same", "иной"])).to_pylist()
    assert known_script["lang_pred"] == unknown_script["lang_pred"] == "only"
    assert known_script["score"] > 0.99 and unknown_script["score"] < language.MIN_SCORE
