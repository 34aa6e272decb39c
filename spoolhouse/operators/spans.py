"""Cover a batch's values with a few range predicates to enable data skipping.

Parquet predicate pushdown works for numeric, string and binary columns, but not ``timestamp_ntz``.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import accumulate, batched, chain
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.functions.times import literal
from spoolhouse.sources.increments import collect_aggregates

Span = tuple[Any, Any]

_MAX_SPANS = 16
_BUCKET_COUNT = 4096


def compute_spans(df: DataFrame, col_name: str) -> list[Span]:
    """Return spans covering a column's non-null values. Only integer columns get more than one."""
    value = column(col_name)
    low, high = collect_aggregates(df, F.min(value), F.max(value))
    if not isinstance(low, int):
        return [] if low is None else [(low, high)]
    bucket = F.floor((value.cast("double") - low) * (_BUCKET_COUNT / (high - low + 1)))
    bounds_df = (
        df.where(value.isNotNull()).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    return coalesce_spans(row[1:] for row in bounds_df.collect())


def coalesce_spans(spans: Iterable[Span], max_spans: int = _MAX_SPANS) -> list[Span]:
    """Merge ``spans`` into at most ``max_spans`` covering spans, preserving the widest gaps."""
    spans = sorted(spans)
    running_max = list(accumulate((high for _, high in spans), max))
    gaps = [
        (end, start) for end, (start, _) in zip(running_max, spans[1:]) if end < start
    ]
    widest_gaps = sorted(
        nlargest(
            max_spans - 1,
            gaps,
            key=lambda gap: _bytes_to_int(gap[1]) - _bytes_to_int(gap[0]),
        )
    )
    first_start = [low for low, _ in spans[:1]]
    return list(
        batched([*first_start, *chain.from_iterable(widest_gaps), *running_max[-1:]], 2)
    )


def is_within_spans(col_name: str, spans: Sequence[Span]) -> Column:
    predicates = (
        column(col_name).between(literal(low), literal(high)) for low, high in spans
    )
    return reduce(or_, predicates, F.lit(False))


def _bytes_to_int(value: Any) -> Any:
    return int.from_bytes(value) if isinstance(value, bytes | bytearray) else value
