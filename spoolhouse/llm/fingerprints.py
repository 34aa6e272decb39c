"""Document fingerprints as bottom-k sketches: the k smallest distinct hashes of the word shingles.

A sketch is a sorted ``array<long>``, computed with built-in expressions only. The sketch of a union
of shingle sets can be derived from the sets' sketches, so sketches are mergeable across text chunks
and across documents. The estimators follow Broder, "On the Resemblance and Containment of
Documents", and Beyer et al., "On Synopses for Distinct-Value Estimation". Their standard error is
about 1 / sqrt(k), and they are exact for texts with fewer than k shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm.frames import unique_column_name, sanitize_text
from spoolhouse.llm.shingles import SHINGLE_WORDS, let, shingle_hashes, whitespace_words

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches. Sketches are comparable only if built with the same settings.

    A null or blank text has an empty sketch, and a text with fewer than ``shingle_words`` words has
    one shingle. Two empty sketches have a similarity of 1. Estimates from a null sketch are null.
    """

    k: int = 128
    shingle_words: int = SHINGLE_WORDS
    part_shingles: int = 4096

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text. Long texts are sketched in chunks, which are then merged."""

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            chunk_length = self.part_shingles + self.shingle_words - 1
            return F.aggregate(
                F.sequence(F.lit(1), last_start, F.lit(self.part_shingles)),
                F.array().cast("array<long>"),
                lambda acc, start: self.merge(
                    acc,
                    shingle_hashes(
                        F.slice(words, start, chunk_length), self.shingle_words
                    ),
                ),
            )

        return let(whitespace_words(F.coalesce(text, F.lit(""))), sketch_words)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        sampled_fraction = self._reach(sketch) / float(2**64) + 0.5
        return F.when(
            F.size(sketch) >= self.k, (self.k - 1) / sampled_fraction
        ).otherwise(F.size(sketch))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets."""
        union_size = self._count_seen_by_both(F.array_union(left, right), left, right)
        overlap = F.size(F.array_intersect(left, right))
        return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
            overlap / union_size
        )

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of the shingles in ``inner`` that also occur in ``outer``.

        Returns null if ``outer`` is so much larger that its sketch's hash range covers none of them.
        """
        sample_size = self._count_seen_by_both(inner, inner, outer)
        overlap = F.size(F.array_intersect(inner, outer))
        return F.when(F.size(inner) + overlap == 0, 1.0).otherwise(
            F.try_divide(overlap, sample_size)
        )

    def fingerprint(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``sketch`` and ``distinct_shingles`` columns, replacing them if they already exist."""
        sketches = documents.withColumn(
            "sketch", self.sketch(sanitize_text(text_column))
        )
        return sketches.withColumn(
            "distinct_shingles", self.distinct_shingles(F.col("sketch"))
        )

    def merge_by(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one merged ``sketch`` per key, such as per source. Null keys form their own group.

        Each task emits only its k smallest hashes per key, so a key may have any number of rows.
        """
        group_columns = [column(key) for key in keys]
        hash_column = unique_column_name(sketches, "_hash")
        rank_column = unique_column_name(sketches, "_place")
        rank = F.dense_rank().over(
            Window.partitionBy(*group_columns).orderBy(F.asc_nulls_last(hash_column))
        )
        hashes = sketches.select(
            *group_columns, F.explode_outer("sketch").alias(hash_column)
        ).distinct()
        bottom_k = hashes.withColumn(rank_column, rank).where(
            F.col(rank_column) <= self.k
        )
        return bottom_k.groupBy(*group_columns).agg(
            F.sort_array(F.collect_list(hash_column)).alias("sketch")
        )

    def _reach(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch includes every shingle."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _count_seen_by_both(
        self, hashes: Column, left: Column, right: Column
    ) -> Column:
        threshold = F.least(self._reach(left), self._reach(right))
        return let(
            threshold,
            lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_hex(text: Column) -> Column:
    hex_hashes = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))
