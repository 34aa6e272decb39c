"""Score texts by their likelihood under a neural language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The output
layer is class-factored, which keeps it normalised for any vocabulary size:

    P(word | context) = P(class | context) * (count + 1) / (sum of (count + 1) over the class)

The first factor comes from ``log_bilinear``. The most frequent words each have their own class, and
the rest are grouped by prefix. Each prefix class also includes one out-of-vocabulary word with
count 0. Both factors are estimated from all training tokens.

Word counts stay in a DataFrame. A bounded lookup table of the most frequent words is sent to the
tasks, and all remaining words are resolved with a join. The join is salted to handle skew: a word
too long for the lookup table, or rare in training, may still appear in most of the scored texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm import arrays, log_bilinear
from spoolhouse.llm.frames import select_most_frequent, store, sanitize_text
from spoolhouse.llm.learning import Weights
from spoolhouse.operators.joins import salted_join

_SPELLING_CHARACTERS = 2
_MAX_LISTED_WORD_BYTES = 64
_SLICE_BYTES = 4 * 2**20
_CONTEXTS_PER_BATCH = 2048


class Tokens(NamedTuple):
    """Tokens for a batch of texts. ``words`` indexes into ``distinct``; -1 marks an end token."""

    distinct: pa.Array
    words: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class WordClasses:
    """Word classes in id order: ``own_words``, ``spellings`` (prefixes), catch-all, end token."""

    own_words: list[str]
    spellings: list[str]

    @property
    def count(self) -> int:
        return len(self.own_words) + len(self.spellings) + 2

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenise ``texts``, padding the context at the start of each with the end token."""
        words, word_offsets = arrays.split_words(texts)
        encoded = words.dictionary_encode()
        end_class = self.count - 1
        prefixes = pc.utf8_slice_codeunits(encoded.dictionary, 0, _SPELLING_CHARACTERS)
        top_word_indices = pc.index_in(
            encoded.dictionary, pa.array(self.own_words, words.type)
        )
        prefix_indices = pc.index_in(prefixes, pa.array(self.spellings, words.type))
        class_by_word = pc.coalesce(
            top_word_indices, pc.add(prefix_indices, len(self.own_words)), end_class - 1
        )

        word_indices = np.insert(encoded.indices.to_numpy(), word_offsets[1:], -1)
        classes = np.append(class_by_word.to_numpy(), end_class)[word_indices]
        lag1_classes = np.roll(classes, 1)
        lag2_classes = np.where(
            lag1_classes == end_class, end_class, np.roll(classes, 2)
        )
        offsets = word_offsets + np.arange(len(word_offsets))
        return Tokens(
            encoded.dictionary,
            word_indices,
            classes,
            lag2_classes * self.count + lag1_classes,
            offsets,
        )


@dataclass(frozen=True)
class CorpusModel:
    """Fitted model. ``word_counts`` has ``(word, count)`` rows; ``masses`` normalise each class."""

    word_counts: DataFrame
    text_count: int
    token_count: int
    distinct_tokens: int
    classes: WordClasses
    masses: np.ndarray
    weights: Weights


def fit_corpus_model(
    documents_df: DataFrame,
    text_column: str = "text",
    own_words: int = 80,
    spellings: int = 78,
    dimensions: int = 24,
    noise_ratio: int = 10,
    steps: int = 200,
    seed: int = 0,
) -> CorpusModel:
    """Fit a model on all texts, including duplicates. Null texts are treated as empty.

    Spark counts words, then class trigrams. Only the trigram counts are collected in full, and
    there are at most (``own_words`` + ``spellings`` + 2) ** 3 of them. Frequency ties are broken
    alphabetically. On empty input, an unknown word and the end token are equally likely.
    """
    texts_df = documents_df.select(sanitize_text(text_column).alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    word_counts_df, vocab_size, _ = store(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )

    short_words_df = word_counts_df.where(
        F.octet_length("word") <= _MAX_LISTED_WORD_BYTES
    )
    top_word_counts = dict(
        short_words_df.orderBy(F.desc("count"), "word").take(own_words)
    )
    other_words_df = word_counts_df.where(~F.col("word").isin(list(top_word_counts)))
    prefix = F.substring("word", 1, _SPELLING_CHARACTERS).alias("spelling")
    prefix_masses_df = other_words_df.groupBy(prefix).agg(
        F.sum(F.col("count") + 1).alias("mass")
    )
    top_prefix_masses = dict(
        prefix_masses_df.orderBy(F.desc("mass"), "spelling").take(spellings)
    )
    classes = WordClasses(list(top_word_counts), list(top_prefix_masses))

    trigram_counts = _count_class_trigrams(texts_df, classes)
    text_count = int(trigram_counts[:, -1].sum())
    token_count = int(trigram_counts.sum())
    top_word_masses = [count + 1 for count in top_word_counts.values()]
    remaining_mass = (
        token_count
        - text_count
        + vocab_size
        - sum(top_word_masses)
        - sum(top_prefix_masses.values())
    )
    masses = np.array(
        [
            *top_word_masses,
            *(mass + 1 for mass in top_prefix_masses.values()),
            remaining_mass + 1,
            text_count + 1,
        ]
    )
    weights = log_bilinear.train(trigram_counts, dimensions, noise_ratio, steps, seed)
    distinct_tokens = vocab_size + bool(text_count)
    return CorpusModel(
        word_counts_df,
        text_count,
        token_count,
        distinct_tokens,
        classes,
        masses,
        weights,
    )


def score_likelihood(
    documents_df: DataFrame,
    model: CorpusModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    listed_words: int = 250_000,
) -> DataFrame:
    """Return ``(id, n_tokens, n_known, base_score, score, perplexity)`` for each input row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the
    add-one smoothed unigram baseline. ``n_known`` counts tokens seen in training. Null and empty
    texts contain only the end token. Ids may be null or duplicated, and other columns are ignored.
    ``listed_words`` only controls how many counts come from the lookup table instead of the join.
    """
    texts_df = documents_df.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"""
        id {texts_df.schema["id"].dataType.simpleString()}, n_tokens long, n_known long,
        log_counts double, log_classes double, unlisted array<struct<word: string, times: long>>
    """
    scored_df = texts_df.mapInArrow(_make_scorer(model, listed_words), schema)
    # Materialise the generated ids so that every row, even a duplicate, has a stable unique key.
    partial_scores_df = store(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    ).rows

    sum_columns = ["n_tokens", "n_known", "log_counts", "log_classes"]
    matched_df = _join_word_counts(
        partial_scores_df.select("row", F.inline("unlisted")), model.word_counts
    )
    combined_df = partial_scores_df.drop("unlisted").unionByName(
        matched_df.selectExpr(
            "row", "times AS n_known", "times * log10(count + 1) AS log_counts"
        ),
        allowMissingColumns=True,
    )
    totals_df = combined_df.groupBy("row").agg(
        F.max("id").alias("id"), *[F.sum(name).alias(name) for name in sum_columns]
    )

    log_denominator = np.log10(model.token_count + model.distinct_tokens + 1).item()
    score = F.least(F.col("log_counts") + F.col("log_classes"), F.lit(0.0))
    return totals_df.select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_denominator).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _join_word_counts(
    occurrences_df: DataFrame, word_counts_df: DataFrame
) -> DataFrame:
    """Inner-join occurrences to their ``count``, keyed on a hash because hot words can be long."""
    hashed_occurrences_df, hashed_counts_df = (
        df.withColumn("hash", F.hash("word")) for df in (occurrences_df, word_counts_df)
    )
    vocab_df = hashed_counts_df.withColumnRenamed("word", "known")
    return salted_join(
        hashed_occurrences_df,
        vocab_df,
        ["hash"],
        condition=F.col("word") == F.col("known"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_row_slices(batches, 3 * _SLICE_BYTES):
        word_counts = arrays.split_words(batch["text"])[0].value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _count_class_trigrams(texts_df: DataFrame, classes: WordClasses) -> np.ndarray:
    """Return class trigram counts as a matrix indexed by ``[context, class]``."""
    num_classes = classes.count

    def count_partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes**3, np.int64)
        for batch in arrays.iter_row_slices(batches):
            tokens = classes.tokens(batch["text"])
            np.add.at(counts, tokens.contexts * num_classes + tokens.classes, 1)
        trigram_ids = np.flatnonzero(counts)
        yield pa.record_batch({"run": trigram_ids, "count": counts[trigram_ids]})

    partial_counts_df = texts_df.mapInArrow(
        count_partition_trigrams, "run long, count long"
    )
    totals = (
        partial_counts_df.groupBy("run").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_classes**3, np.int64)
    counts[totals["run"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(-1, num_classes)


def _make_scorer(model: CorpusModel, listed_words: int):
    """Build a partition scorer that defers counts missing from the lookup table to the join."""
    short_words_df = model.word_counts.where(
        F.octet_length("word") <= _MAX_LISTED_WORD_BYTES
    )
    lookup_table = (
        select_most_frequent(short_words_df, listed_words).toArrow().combine_chunks()
    )
    # The model holds a DataFrame, so it can't be serialised into the task closure.
    classes, weights = model.classes, model.weights
    masses = model.masses
    text_count = model.text_count

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Compute each context's distribution lazily and cache it for the rest of the task.
        log_prob_cache = np.empty((classes.count**2, classes.count))
        is_cached = np.zeros(len(log_prob_cache), bool)
        for batch in arrays.iter_row_slices(batches, _SLICE_BYTES):
            tokens = classes.tokens(batch["text"])
            new_contexts = arrays.deduplicate_sorted(
                np.sort(tokens.contexts[~is_cached[tokens.contexts]])
            )
            for contexts in np.array_split(
                new_contexts, len(new_contexts) // _CONTEXTS_PER_BATCH + 1
            ):
                log_probs = log_bilinear.log_probabilities(weights, contexts)
                log_prob_cache[contexts] = log_probs / np.log(10) - np.log10(masses)
            is_cached[new_contexts] = True

            lookup_indices = pc.index_in(
                tokens.distinct, lookup_table["word"].cast(tokens.distinct.type)
            )
            counts = np.append(
                lookup_table["count"].take(lookup_indices).fill_null(0).to_numpy(),
                text_count,
            )
            has_count = (counts > 0)[tokens.words]
            starts = tokens.offsets[:-1]
            partial_scores = {
                "n_tokens": np.diff(tokens.offsets),
                "n_known": np.add.reduceat(has_count, starts, dtype=np.int64),
                "log_counts": np.add.reduceat(
                    np.log10(counts + 1)[tokens.words], starts
                ),
                "log_classes": np.add.reduceat(
                    log_prob_cache[tokens.contexts, tokens.classes], starts
                ),
                "unlisted": _count_words_per_text(
                    tokens, ~has_count & (tokens.words >= 0)
                ),
            }
            yield pa.record_batch({"id": batch["id"], **partial_scores})

    return score_partition


def _count_words_per_text(tokens: Tokens, mask: np.ndarray) -> pa.ListArray:
    """Return per-text word counts for the tokens selected by ``mask``."""
    keys = np.sort(
        arrays.offsets_to_parent_indices(tokens.offsets)[mask] << 32
        | tokens.words[mask]
    )
    run_offsets = arrays.run_offsets(keys)
    text_indices, word_indices = np.divmod(keys[run_offsets[:-1]], 2**32)
    fields = [tokens.distinct.take(word_indices), pa.array(np.diff(run_offsets))]
    entries = pa.StructArray.from_arrays(fields, ["word", "times"])
    return arrays.list_array(
        entries, np.searchsorted(text_indices, np.arange(len(tokens.offsets)))
    )
