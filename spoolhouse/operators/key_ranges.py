"""Range partitioning for keyed tables. Each partition is a directory of one sorted key range.

Updates tend to cluster in a few ranges, which can be identified from a batch's keys alone. Ranges
are split as they grow.
"""

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types
from pyspark.sql.types import StructField, StructType

from spoolhouse.functions.identifiers import column
from spoolhouse.operators.dedupe import has_non_null_key
from spoolhouse.operators.intervals import with_bucket_index
from spoolhouse.sources.schemas import conform_to_schema

RANGE_COLUMN = "key_range"

# Target range size as a fraction of the table, clamped to keep files at about 1 to 250 MB.
_SHARE = 1 / 8
FEWEST_KEYS = 16_000
MOST_KEYS = 4_000_000
_SAMPLES_PER_RANGE = 16


class KeyRange(NamedTuple):
    """The keys from ``start`` up to the next range's start. ``size`` tends to overestimate."""

    start: list
    size: int
    paths: list[str]


@dataclass(frozen=True)
class KeyRanges:
    """Ranges that cover all values of the ``key`` columns. The first range has an empty start."""

    key: StructType
    ranges: Sequence[KeyRange]

    def number(self, rows: DataFrame) -> DataFrame:
        """Add a column with each row's range index."""
        boundaries = [
            dict(zip(self._names, key_range.start)) for key_range in self.ranges[1:]
        ]
        if not boundaries:
            return rows.withColumn(RANGE_COLUMN, F.lit(0))
        dtypes = ("long" if _fits_in_bigint(field) else "string" for field in self.key)
        fields = ", ".join(
            f"{name}: {dtype}" for name, dtype in zip(self._names, dtypes)
        )
        boundary_array = F.from_json(
            F.lit(json.dumps(boundaries)), f"array<struct<{fields}>>"
        )
        return with_bucket_index(
            rows,
            RANGE_COLUMN,
            F.struct(*self._ordinals),
            boundary_array,
            len(boundaries),
        )

    def count_keys(self, rows: DataFrame) -> dict[int, int]:
        """Return the approximate distinct key count by range index, omitting empty ranges."""
        by_range = self.number(self._keys_of(rows)).groupBy(RANGE_COLUMN)
        return dict(
            by_range.agg(F.approx_count_distinct(self._hash, rsd=0.1)).collect()
        )

    def grown(self, added_counts: Mapping[int, int]) -> Self:
        sizes = [
            key_range.size + added_counts.get(index, 0)
            for index, key_range in enumerate(self.ranges)
        ]
        return replace(
            self, ranges=[r._replace(size=n) for r, n in zip(self.ranges, sizes)]
        )

    def overfull(self, total_rows: int) -> list[int]:
        """Return the indices of ranges whose estimated size exceeds twice the target size."""
        return [
            i
            for i, r in enumerate(self.ranges)
            if r.size > 2 * _target_range_size(total_rows)
        ]

    def cut(
        self, indices: Sequence[int], tables: Sequence[DataFrame], total_rows: int
    ) -> Self:
        """Split the given ranges evenly, using a hash-based sample of their keys in ``tables``.

        The first subrange keeps the original paths. The split points never affect results.
        """
        stride = _target_range_size(total_rows) // _SAMPLES_PER_RANGE
        keys_df = DataFrame.union(*map(self._keys_of, tables))
        sample_df = (
            keys_df.where(self._hash % stride == 0).select(self._ordinals).distinct()
        )
        starts = [key_range.start for key_range in self.ranges]
        samples_by_range = defaultdict(list)
        for key in sorted(map(list, sample_df.collect())):
            samples_by_range[bisect_right(starts, key) - 1].append(key)

        ranges = list(self.ranges)
        for index in sorted(indices, reverse=True):
            samples = samples_by_range[index]
            num_splits = max(1, round(len(samples) / _SAMPLES_PER_RANGE))
            size = stride * len(samples) // num_splits
            new_ranges = [
                KeyRange(samples[len(samples) * i // num_splits], size, [])
                for i in range(1, num_splits)
            ]
            ranges[index : index + 1] = [ranges[index]._replace(size=size), *new_ranges]
        return replace(self, ranges=ranges)

    @property
    def _names(self) -> list[str]:
        return [f"key_{index}" for index in range(len(self.key))]

    @property
    def _ordinals(self) -> list[Column]:
        return [
            _to_sort_key(field).alias(name)
            for field, name in zip(self.key, self._names)
        ]

    @property
    def _hash(self) -> Column:
        return F.xxhash64(*self._ordinals)

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.key).where(has_non_null_key(self.key.names))


def _target_range_size(total_rows: int) -> int:
    return min(max(int(total_rows * _SHARE), FEWEST_KEYS), MOST_KEYS)


def _fits_in_bigint(field: StructField) -> bool:
    """Return whether every value of the column's type can be represented as a bigint."""
    if isinstance(dtype := field.dataType, types.DecimalType):
        return dtype.scale == 0 and dtype.precision <= 18
    return isinstance(dtype, types.IntegralType | types.TimestampType)


def _to_sort_key(field: StructField) -> Column:
    """Convert a key column to a long or string that sorts the same in Spark, Python and JSON."""
    value = column(field.name)
    match field.dataType:
        case types.TimestampType():
            return F.unix_micros(value)
        case types.BinaryType():
            return F.hex(value)
        case types.FloatType() | types.DoubleType():
            # Adding zero normalizes -0.0 to 0.0, since the two match as keys.
            return (value + 0).cast("string")
    return value.cast("long" if _fits_in_bigint(field) else "string")
