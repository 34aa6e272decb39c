"""Queries that run the corpus operators with production settings on the tables in a folder.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Queries that fit a model hold out and flag one
fold of the documents, so the result also shows how well the model performs on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.llm import (
    archive_reader,
    archive_writer,
    language,
    likelihood,
    pieces,
    quality,
)
from spoolhouse.llm.decontamination import ContainmentSearch
from spoolhouse.llm.frames import store, sanitize_text
from spoolhouse.llm.jaccard import JaccardJoin
from spoolhouse.llm.piece_transducer import read_piece_model
from spoolhouse.llm.sharding import assign_shards
from spoolhouse.llm.token_counts import count_tokens, read_merge_rules
from spoolhouse.llm.vocabulary_files import resolve_tokenizer_path
from spoolhouse.sources.folders import Tables, read_table, read_tables
from spoolhouse.sources.scratch import ScratchFolder

SHARD_COUNT = 16
CONTEXT_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def balanced_shards(spark: SparkSession, folder: Tables) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating duplicates."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    return assign_shards(documents, SHARD_COUNT, F.col("digest"), F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: Tables) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    return ContainmentSearch().matches(
        *read_tables(spark, folder, "documents", "benchmark")
    )


def document_languages(spark: SparkSession, folder: Tables) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_in_fold(0, of=5)
    )
    model = language.fit_language_model(documents.where("NOT held_out"))
    predictions = language.identify_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: Tables) -> DataFrame:
    """Return each document's SentencePiece ids, its decoded text, and whether it round-trips."""
    return pieces_with_round_trip(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: Tables) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it matches."""
    return JaccardJoin().groups(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: Tables) -> DataFrame:
    """Predict each document's probability of being high quality. One quarter is held out."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = fit_quality_model_from_labels(
        documents.where("NOT held_out"), read_table(spark, folder, "labels")
    )
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_likelihood(spark: SparkSession, folder: Tables) -> DataFrame:
    """Compute each document's log10 probability and a unigram baseline. One seventh is held out."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=7)
    model = likelihood.fit_corpus_model(documents.where(~held_out))
    return likelihood.score_likelihood(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, folder: Tables) -> DataFrame:
    """Archive all pages, read the packages back, and return each page's record metadata."""
    pages = read_table(spark, folder, "pages")
    packages = archive_writer.write_packages(
        pages, ScratchFolder(spark, "archives").path
    )
    records = archive_reader.read_records(archive_reader.read_index(packages)).select(
        F.col("headers")[archive_writer.PAGE_ID_HEADER.lower()]
        .cast("long")
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        *["payload_digest", "record_id", "record_type", "refers_to", "url", "error"],
    )
    response_columns = ["page_id", "payload_bytes", "payload_digest"]
    resolved = archive_reader.resolve_revisits(records, response_columns)
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
        "url",
        F.isnull("error").alias("intact"),
    )


def document_token_counts(spark: SparkSession, folder: Tables) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    rules = read_merge_rules(resolve_tokenizer_path(WORD_TOKENIZER))
    return count_tokens(read_table(spark, folder, "documents"), rules).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def fit_quality_model_from_labels(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit a quality model on the documents that have a row in ``labels``."""
    with ScratchFolder(documents.sparkSession, "labels") as scratch:
        stored_labels = store(
            labels.select("doc_id", "quality").dropna().distinct(), scratch
        )
        texts = documents.select("doc_id", "text")
        return quality.fit_quality_model(
            texts.join(stored_labels.as_build_side(), "doc_id")
        )


def pieces_with_round_trip(documents: DataFrame) -> DataFrame:
    """Tokenize documents into rows ``(doc_id, n_pieces, piece_ids, decoded_text, round_trip)``."""
    encoded = pieces.encode_and_decode(
        documents, read_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    )
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "decoded_text",
        (F.col("decoded_text") == sanitize_text("text")).alias("round_trip"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
