"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and a directory containing the ``labels`` and
``benchmark`` tables. All stages but the last only filter rows, preserving all columns and values.
In every stage, null text is treated as empty, text is never truncated, duplicate rows are kept or
dropped together, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spoolhouse.llm import language, quality
from spoolhouse.llm.decontamination import ContainmentSearch
from spoolhouse.llm.jaccard import JaccardJoin
from spoolhouse.llm.queries import fit_quality_model_from_labels, pieces_with_round_trip
from spoolhouse.session import build_session
from spoolhouse.sources.folders import read_table
from spoolhouse.sources.scratch import ScratchFolder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep documents scoring at least 0.7.

    If no document is labelled, the model can't be trained and all documents are kept.
    """
    model = fit_quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model) if model.labelled_rows else docs


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Texts with no letters are dropped. If no document has a language label, all documents are kept.
    """
    model = language.fit_language_model(docs)
    return language.filter_by_language(docs, model) if model.is_trained else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Rows with no id or no words are kept."""
    return JaccardJoin().keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return ContainmentSearch().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    return pieces_with_round_trip(docs).drop("decoded_text")


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes only part of one stage. A checkpoint is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchFolder(spark, name)
        docs = checkpoint.store(stage(spark, docs, sf_dir))
        if previous_checkpoint is not None:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <table>.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
