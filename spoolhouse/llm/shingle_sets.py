"""Per-document sets of word shingles, prepared for a similarity join.

Shingles are 64-bit hashes. They are shuffled as packed rows: each row holds, as arrays, all the
shingles from one slice of texts that belong to one bucket (the ``lane`` column). Each bucket is
then processed by a single UDF call.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.llm import arrays
from spoolhouse.llm.frames import (
    select_most_frequent,
    filter_by_keys,
    shuffle_partitions,
    store,
)
from spoolhouse.operators.joins import salted_join
from spoolhouse.sources.scratch import ScratchFolder

MAX_HOT_SHINGLES = 200_000

_SHINGLES_PER_BUCKET = 2_000_000
_MIN_DOC_FREQUENCY_IN_SLICE = 3
# Use a prime so that ids with a regular stride are still distributed across all buckets.
_ID_MODULUS = 2**31 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_SHINGLES_SCHEMA = (
    "lane long, sets array<long>, lengths array<int>, shingles array<long>"
)


class ShingleSets(NamedTuple):
    """Deduplicated shingle sets, each identified by the lowest id among its documents.

    ``members`` has one ``(id, size, set, copies)`` row per document; an empty set has a null id.
    ``shared`` has one ``(set, size, copies, shingles)`` row per set that could have a match. It
    lists the shingles that also occur in other sets, rarest first.
    """

    members: DataFrame
    shared: DataFrame


def build_shingle_sets(
    texts: DataFrame, width: int, threshold_percent: int, scratch: ScratchFolder
) -> ShingleSets:
    """Build sets from ``(id, text)`` rows. ``shared`` reads from ``scratch``; ``members`` outlives it."""
    texts = texts.withColumn("checksum", F.xxhash64("text"))
    set_stats = store(_describe(texts, width), scratch).rows
    key = F.struct("id", "checksum")
    version = F.struct("checksum", "size", "digest")
    documents = (
        set_stats.groupBy("id").agg(F.min(version).alias("v")).select("id", "v.*")
    )
    grouped = documents.where("size > 0").groupBy("digest", "size")
    sets = store(
        grouped.agg(F.min(key).alias("key"), F.count("*").alias("copies")), scratch
    ).rows
    set_lookup = sets.select("digest", F.col("key.id").alias("set"), "size", "copies")
    members = salted_join(
        documents, set_lookup.drop("size"), ["digest"], "left", like=set_stats
    )

    excluded_keys = (
        set_stats.select(key.alias("key")).distinct().join(sets, "key", "left_anti")
    )
    distinct_texts = filter_by_keys(
        texts, key, store(excluded_keys, scratch), keep=False
    )
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    bucket_count = max(
        shuffle_partitions(texts.sparkSession),
        total_shingles // _SHINGLES_PER_BUCKET + 1,
    )
    ranked_df = _rank_shingles(
        distinct_texts.drop("checksum"),
        width,
        bucket_count,
        _find_hot_shingles(set_stats),
    )
    shared = _assemble_sets(
        ranked_df, set_lookup.drop("digest"), bucket_count, threshold_percent
    )
    return ShingleSets(
        store(members.select("id", "size", "set", "copies")).rows, shared
    )


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their offsets."""
    words, word_offsets = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    word_counts = np.diff(word_offsets)
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that one with fewer than `width` words still forms a single shingle.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(word_offsets[1:], width), 0
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        window_hashes = (
            window_hashes ^ padded[step : step + len(window_hashes)]
        ) * _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32

    counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    shingles = window_hashes[arrays.ranges(starts, counts)].view(np.int64)
    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    distinct_indices = arrays.run_offsets(
        shingles, arrays.offsets_to_parent_indices(offsets)
    )[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _describe(texts: DataFrame, width: int) -> DataFrame:
    """Compute each set's size and digest. A slice's frequent shingles are listed in its first row."""

    def compute_set_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_row_slices(batches):
            shingles, offsets = distinct_shingles(rows["text"], width)
            digests = [
                xxhash.xxh3_128_digest(part)
                for part in np.split(shingles, offsets[1:-1])
            ]
            values, counts = np.unique(shingles, return_counts=True)
            is_frequent = counts >= _MIN_DOC_FREQUENCY_IN_SLICE
            fields = [values[is_frequent], counts[is_frequent]]
            recurring = pa.StructArray.from_arrays(fields, ["shingle", "count"])
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "checksum": rows["checksum"],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "recurring": arrays.list_array(
                        recurring, [0] + [len(recurring)] * len(rows)
                    ),
                }
            )

    recurring_field = "recurring array<struct<shingle: long, count: long>>"
    schema = f"id long, checksum long, size long, digest binary, {recurring_field}"
    return texts.mapInArrow(compute_set_stats, schema)


def _find_hot_shingles(set_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles too frequent to count in a single bucket, and their estimated counts."""
    by_shingle = set_stats.select(F.inline("recurring")).groupBy("shingle")
    shingle_counts = by_shingle.agg(F.sum("count").alias("count"))
    hot_stats = (
        select_most_frequent(shingle_counts, MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return hot_stats["shingle"].to_numpy(), hot_stats["count"].to_numpy()


def _rank_shingles(
    texts: DataFrame,
    width: int,
    bucket_count: int,
    hot_stats: tuple[np.ndarray, np.ndarray],
) -> DataFrame:
    """Return packed rows of the shingles that occur at least twice, with their frequency ranks.

    All occurrences of a shingle are shuffled to one bucket and counted there. To avoid skew, hot
    shingles are spread across all buckets and ranked by their precomputed counts. The output is
    bucketed by set id.
    """
    hot_shingles, hot_counts = hot_stats

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_row_slices(map(_deduplicate_by_id, batches)):
            shingles, offsets = distinct_shingles(rows["text"], width)
            set_ids = np.repeat(rows["id"].to_numpy(), np.diff(offsets))
            is_hot = arrays.find_in_sorted(hot_shingles, shingles)[0]
            buckets = np.where(is_hot, set_ids % _ID_MODULUS, shingles) % bucket_count
            yield _pack_shingles(buckets, set_ids, shingles=shingles)

    def rank_and_bucket_by_set(packed_rows: pa.Table) -> pa.Table:
        set_ids = _unpack_set_ids(packed_rows)
        shingles = arrays.flatten_values(packed_rows["shingles"])
        values, inverse_indices, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_hot, hot_indices = arrays.find_in_sorted(hot_shingles, values)
        counts[is_hot] = hot_counts[hot_indices]
        ranks = (2 * np.log2(counts)).astype(np.int8)[inverse_indices]
        set_ids = set_ids[ranks > 0]
        shingles = shingles[ranks > 0]
        ranks = ranks[ranks > 0]
        return pa.table(
            _pack_shingles(
                set_ids % _ID_MODULUS % bucket_count,
                set_ids,
                shingles=shingles,
                ranks=ranks,
            )
        )

    bucketed_df = texts.mapInArrow(bucket_by_shingle, _PACKED_SHINGLES_SCHEMA)
    return bucketed_df.groupBy("lane").applyInArrow(
        rank_and_bucket_by_set, f"{_PACKED_SHINGLES_SCHEMA}, ranks array<byte>"
    )


def _assemble_sets(
    ranked_df: DataFrame, sets: DataFrame, bucket_count: int, threshold_percent: int
) -> DataFrame:
    def assemble_bucket(packed_rows: pa.Table, set_stats: pa.Table) -> pa.Table:
        set_stats = set_stats.drop_columns("lane").sort_by("set")
        set_indices = np.searchsorted(
            set_stats["set"].to_numpy(), _unpack_set_ids(packed_rows)
        )
        shared_counts = np.bincount(set_indices, minlength=len(set_stats))
        is_candidate = (
            100 * shared_counts >= threshold_percent * set_stats["size"].to_numpy()
        )
        shingles = arrays.flatten_values(packed_rows["shingles"])[
            is_candidate[set_indices]
        ]
        ranks = arrays.flatten_values(packed_rows["ranks"])[is_candidate[set_indices]]
        set_indices = set_indices[is_candidate[set_indices]]
        order = np.lexsort((shingles, ranks, set_indices))
        order = order[arrays.run_offsets(set_indices[order], shingles[order])[:-1]]
        offsets = np.searchsorted(set_indices[order], np.arange(len(set_stats) + 1))
        shingle_lists = arrays.list_array(shingles[order], offsets)
        return set_stats.append_column("shingles", shingle_lists).filter(is_candidate)

    sets_by_bucket = sets.withColumn(
        "lane", F.pmod("set", F.lit(_ID_MODULUS)) % bucket_count
    ).groupBy("lane")
    schema = "set long, size long, copies long, shingles array<long>"
    return (
        ranked_df.groupBy("lane")
        .cogroup(sets_by_bucket)
        .applyInArrow(assemble_bucket, schema)
    )


def _deduplicate_by_id(rows: pa.RecordBatch) -> pa.RecordBatch:
    first_indices = np.unique(rows["id"].to_numpy(), return_index=True)[1]
    return rows if len(first_indices) == len(rows) else rows.take(first_indices)


def _pack_shingles(
    buckets: np.ndarray, set_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, set_ids = buckets[order], set_ids[order]
    bucket_offsets = arrays.run_offsets(buckets)
    set_offsets = arrays.run_offsets(buckets, set_ids)
    bucket_set_offsets = np.searchsorted(set_offsets, bucket_offsets)
    return pa.record_batch(
        {
            "lane": buckets[bucket_offsets[:-1]],
            "sets": arrays.list_array(set_ids[set_offsets[:-1]], bucket_set_offsets),
            "lengths": arrays.list_array(
                np.diff(set_offsets).astype(np.int32), bucket_set_offsets
            ),
            **{
                name: arrays.list_array(values[order], bucket_offsets)
                for name, values in columns.items()
            },
        }
    )


def _unpack_set_ids(packed_rows: pa.Table) -> np.ndarray:
    return np.repeat(
        arrays.flatten_values(packed_rows["sets"]),
        arrays.flatten_values(packed_rows["lengths"]),
    )
