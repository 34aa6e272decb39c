"""Tests that each corpus pipeline stage removes exactly the bad records seeded for it."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted

COLUMNS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
ITEMS = "item_id long, text string"
JUNK = range(100, 130)
FOREIGN = [200]
COPIES = [300, 301]
LEAKS = [400]


@pytest.fixture(scope="module")
def planted(frame, tmp_path_factory) -> str:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    languages = rng.choices(list(SYLLABLES), k=100)
    benchmark_text = prose(rng, 30)
    rows = [
        (doc_id, prose(rng, rng.randint(100, 300), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [(doc_id, junk(rng, 150), "north") for doc_id in JUNK]
    rows += [
        (
            200,
            " ".join(chr(rng.randrange(0x4E00, 0x9000)) * 3 for _ in range(900)),
            None,
        ),
        (300, *rows[0][1:]),
        (301, apply_random_edits(rng, rows[1][1], 1), rows[1][2]),
        (400, f"{prose(rng, 2000)} {benchmark_text} {prose(rng, 500)}", "north"),
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK)) for doc_id, *_ in rows if doc_id % 2 == 0
    ]
    frame(rows, COLUMNS).write.parquet(f"{corpus_dir}/documents.parquet")
    frame([*labels, (1, None)], LABELS).write.parquet(f"{corpus_dir}/labels.parquet")
    frame([(1, benchmark_text)], ITEMS).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_records(spark, planted, tmp_path):
    documents_df = spark.read.parquet(f"{planted}/documents.parquet")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK, FOREIGN, COPIES, LEAKS]
    ):
        stage(spark, documents_df, planted).write.parquet(str(tmp_path / name))
        input_rows, documents_df = collect_sorted(documents_df), spark.read.parquet(
            str(tmp_path / name)
        )
        assert collect_sorted(documents_df) == [
            row for row in input_rows if row[0] not in dropped_ids
        ], name


def test_pipeline_encodes_exactly_the_clean_documents(spark, planted):
    encoded_df = corpus_pipeline.run(spark, planted)
    assert collect_sorted(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in range(100)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, planted, name, stage
):
    rows = [
        (*row, [None, "north"][index % 2])
        for index, row in enumerate(make_edge_case_rows())
    ]
    documents_df = with_conflicting_columns(frame, rows, COLUMNS)
    output_rows = collect_sorted(stage(spark, documents_df, planted))
    assert (
        len(output_rows) == len(rows)
        if name == "encoding"
        else set() < set(output_rows) <= set(collect_sorted(documents_df))
    )
    assert stage(spark, frame([], COLUMNS), planted).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:2])
def test_filter_without_training_data_keeps_all_rows(
    spark, frame, planted, name, stage
):
    rows = [(9001, "no label and no language", None)]
    assert collect_sorted(stage(spark, frame(rows, COLUMNS), planted)) == rows
