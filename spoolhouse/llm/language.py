"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams (n = 1 to 4) shared by two
texts, normalised so that self-similarity is 1. A small set of landmark passages defines a Nystrom
approximation, on which a one-vs-rest ridge regression is fitted for each language. See Ionescu,
Popescu and Cahill, "String Kernels for Native Language Identification".
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm import arrays
from spoolhouse.llm.frames import (
    count_labels,
    sample_per_label,
    unique_column_name,
    store,
    sanitize_text,
    with_struct_fields,
)
from spoolhouse.llm.learning import log_softmax
from spoolhouse.sources.scratch import ScratchFolder

UNDETERMINED = "und"
MIN_SCORE = 0.5

_GRAM_BYTES = 4
_LANDMARK_CHARACTERS = 600
_PHRASE_CHARACTERS = 40
_FITTING_BLOCKS = 16
_MATRIX_CELLS = 2**20
# _SHARPNESS scales the regression outputs (0/1 targets) into logits. An extra "unknown language"
# class has a fixed output, so a text that is not similar to any landmark gets a low score.
_SHARPNESS, _OUTPUT_FOR_NONE = 8.0, 0.25
# Map non-letter ASCII bytes to spaces so they only act as word separators.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier over ``grams``, the landmark n-grams used by the kernel.

    A prediction is text presence x landmark presence x coefficients. ``weights`` is the precomputed
    product of the last two, so scoring needs one matrix multiplication per batch.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    @property
    def is_trained(self) -> bool:
        return len(self.grams) > 0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        outputs = multiply_presence_vectors(texts, self.grams, self.weights)
        log_probs = log_softmax(
            _SHARPNESS * np.insert(outputs, 0, _OUTPUT_FOR_NONE, axis=1)
        )[:, 1:]
        has_letter = pc.match_substring_regex(texts, r"\pL")
        labels = pa.array(self.languages, pa.string()).take(log_probs.argmax(axis=1))
        scores = np.exp(log_probs.max(axis=1)) * self.is_trained
        fields = [
            pc.if_else(has_letter, labels, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    rows_per_language: int = 500,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on a sample of at most ``rows_per_language`` distinct texts per language.

    Each text yields two training examples, the full text and a short excerpt, so that short texts
    are also recognised. Landmarks are split evenly across languages. Rows with a null label or no
    letters are dropped. If no rows remain, the model predicts ``und`` for every text.
    """
    label = column(label_column).cast("string").alias("label")
    examples_df = labelled_df.select(
        label, sanitize_text(text_column).alias("text")
    ).dropna(subset="label")
    examples_df = examples_df.where(F.col("text").rlike(r"\p{L}"))
    label_counts = count_labels(examples_df)
    untrained_model = LanguageModel(
        [UNDETERMINED], np.zeros(0, np.uint32), np.zeros((0, 1))
    )
    if not label_counts:
        return untrained_model

    with ScratchFolder(labelled_df.sparkSession, "languages") as scratch:
        sample_df = store(
            sample_per_label(examples_df, label_counts, rows_per_language), scratch
        ).rows
        passages = _select_landmark_passages(
            sample_df, max(1, landmarks // len(label_counts))
        )
        if not len(passages):
            return untrained_model
        languages = sorted(set(passages["label"].to_pylist()))
        texts = passages["text"].combine_chunks()
        ngrams = arrays.deduplicate_sorted(np.sort(extract_distinct_ngrams(texts)[1]))
        basis = np.vstack([*_iter_presence_vectors(texts, ngrams, np.float32)]).T
        products = _compute_kernel_products(sample_df, languages, ngrams, basis)

    # Nystrom features are kernel values times the inverse square root of the landmark kernel.
    eigvals, eigvecs = np.linalg.eigh((basis.T @ basis).astype(float))
    whitening = eigvecs[:, eigvals > 1e-5] / np.sqrt(eigvals[eigvals > 1e-5])
    kernel_products, target_products = np.split(
        whitening.T @ products, [len(passages)], axis=1
    )
    covariance = kernel_products @ whitening + ridge * np.eye(whitening.shape[1])
    coefficients = whitening @ np.linalg.solve(covariance, target_products)
    return LanguageModel(
        languages, ngrams, (basis @ coefficients.astype(np.float32)).astype(float)
    )


def identify_language(
    documents_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite the ``lang_pred`` column and its confidence ``score`` (0 to 1).

    Texts are never truncated. Null texts and texts with no letters get ``und`` and 0. Ties resolve
    to the first language in sort order. Duplicate rows are preserved. Does not shuffle.
    """
    return with_struct_fields(
        documents_df, _prediction(model, text_column), ["lang_pred", "score"]
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    pred_column = unique_column_name(documents_df, "_prediction")
    predicate = F.col(pred_column)["lang_pred"].isin(sorted(allowed_languages)) & (
        F.col(pred_column)["score"] >= min_score
    )
    return (
        documents_df.withColumn(pred_column, _prediction(model, text_column))
        .where(predicate)
        .drop(pred_column)
    )


def extract_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram packed into 32 bits) pairs as two parallel arrays.

    Only the longest n-grams need sorting. Shorter ones are their prefixes, so they stay in order.
    """
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    # Pad each text with spaces, and separate texts with zero bytes so no n-gram spans two of them.
    separator = np.frombuffer(b" " + bytes(_GRAM_BYTES - 1) + b" ", np.uint8)
    positions = np.repeat(offsets, len(separator))
    separators = np.tile(separator, len(offsets))
    padded = np.insert(_BYTE_NORMALIZATION_TABLE[data], positions, separators)
    padded = np.append(padded[_GRAM_BYTES:-1], np.zeros(_GRAM_BYTES - 1, np.uint8))
    longest_ngrams = np.ndarray(
        len(padded) - _GRAM_BYTES + 1, ">u4", padded, strides=(1,)
    )
    keys = (
        np.repeat(np.arange(len(texts)) << 32, np.diff(offsets) + len(separator))
        | longest_ngrams
    )
    keys = keys[padded[: len(keys)] != 0]
    keys.sort()

    keys_by_length = []
    for dropped_bits in range(0, 8 * _GRAM_BYTES, 8):
        keys = arrays.deduplicate_sorted(keys >> dropped_bits << dropped_bits)
        keys_by_length.append(keys[keys & (0xFF << dropped_bits) != 0])
    keys = np.concatenate(keys_by_length)
    return keys >> 32, keys.astype(np.uint32)


def multiply_presence_vectors(
    texts: pa.Array, ngrams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply each text's presence vector by ``matrix``, which has one row per n-gram."""
    return np.vstack(
        [
            vectors @ matrix
            for vectors in _iter_presence_vectors(texts, ngrams, matrix.dtype)
        ]
    )


def _iter_presence_vectors(
    texts: pa.Array, ngrams: np.ndarray, dtype
) -> Iterator[np.ndarray]:
    """Yield batches of presence vectors, L2-normalised before being restricted to ``ngrams``."""
    batch_size = max(1, _MATRIX_CELLS // max(1, len(ngrams)))
    for text_slice in arrays.iter_text_slices([texts], 2**18):
        for start in range(0, len(text_slice), batch_size):
            batch = text_slice[start : start + batch_size]
            text_indices, packed_ngrams = extract_distinct_ngrams(batch)
            in_vocab, ngram_indices = arrays.find_in_sorted(ngrams, packed_ngrams)
            vectors = np.zeros((len(batch), len(ngrams)), dtype)
            vectors[text_indices[in_vocab], ngram_indices] = (
                np.bincount(text_indices) ** -0.5
            )[text_indices[in_vocab]]
            yield vectors


def _sample_excerpt(max_length: int) -> Column:
    """Return a substring of ``text`` starting at a deterministic, hash-based offset."""
    num_starts = F.greatest(F.length("text") - max_length + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text", F.lit(max_length)), num_starts).cast("int") + 1
    return F.substring("text", start, max_length).alias("text")


def _select_landmark_passages(
    sample_df: DataFrame, landmarks_per_language: int
) -> pa.Table:
    passages_df = sample_df.select(
        "label", "draw", _sample_excerpt(_LANDMARK_CHARACTERS)
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    landmarks_df = passages_df.withColumn("place", row_number).where(
        F.col("place") <= landmarks_per_language
    )
    return landmarks_df.toArrow().sort_by(
        [("label", "ascending"), ("place", "ascending")]
    )


def _compute_kernel_products(
    sample_df: DataFrame, languages: list[str], ngrams: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute K' [K Y] for the example-by-landmark kernel matrix K and one-hot targets Y."""
    scales = basis.max(axis=0)
    presence_bits = np.packbits(basis > 0, axis=0)

    def compute_block_products(block: pa.Table) -> pa.Table:
        unpacked_basis = (
            np.unpackbits(presence_bits, axis=0, count=len(ngrams)) * scales
        )
        products = 0
        for batch in block.sort_by(
            [("text", "ascending"), ("label", "ascending")]
        ).to_batches(1000):
            kernel = multiply_presence_vectors(
                batch["text"], ngrams, unpacked_basis
            ).astype(float)
            targets = np.array(batch["label"])[:, None] == np.array(languages, object)
            products += kernel.T @ np.hstack([kernel, targets])
        return pa.table({"block": block["block"][:1], "products": [products.tobytes()]})

    phrases_df = sample_df.select("label", _sample_excerpt(_PHRASE_CHARACTERS))
    examples_df = sample_df.select("label", "text").unionByName(phrases_df)
    blocks_df = examples_df.withColumn(
        "block", F.pmod(F.hash("text"), F.lit(_FITTING_BLOCKS))
    )
    partial_sums = (
        blocks_df.groupBy("block")
        .applyInArrow(compute_block_products, "block int, products binary")
        .collect()
    )
    return sum(np.frombuffer(row.products) for row in sorted(partial_sums)).reshape(
        len(scales), -1
    )


def _prediction(model: LanguageModel, text_column: str) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.predict, arrays.iter_text_slices(batches))

    return predict_language(sanitize_text(text_column))
