"""Date pruning and data skipping for deduplicating a batch against stored rows.

Each stored load is labelled with its date range, and a batch reads only the loads that overlap its
own dates. Within a load, files are sorted by a sequence column such as the LSN, so the scan skips
data outside the batch's value ranges. A very late row adds only its own date and range, so the
cost of a batch doesn't grow with the table's history.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.operators.spans import Span, coalesce_spans, is_within_spans

_LABEL_PATTERN = re.compile(r"days_(\d{8})_(\d{8})")


@dataclass(frozen=True)
class Days:
    """A batch's sorted dates (null as ``date.min``) and the ranges of its ``counter`` column."""

    days: Sequence[date]
    counter: str
    spans: Sequence[Span]

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str, sequence_col: str) -> Self:
        by_day = df.groupBy(column(timestamp_col).cast("date"))
        daily_bounds = by_day.agg(
            F.min(column(sequence_col)), F.max(column(sequence_col))
        ).collect()
        spans = coalesce_spans(
            (low, high) for _, low, high in daily_bounds if low is not None
        )
        return cls(
            sorted(day or date.min for day, _, _ in daily_bounds), sequence_col, spans
        )

    @property
    def label(self) -> str:
        """The load label, built from the first and last dates."""
        date_bounds = [*self.days[:1], *self.days[-1:]]
        return "_".join(
            ["days", *[day.isoformat().replace("-", "") for day in date_bounds]]
        )

    def may_be_in(self, load_name: str) -> bool:
        """Return whether a load's range covers any of these dates. Unlabelled loads always match."""
        match = _LABEL_PATTERN.search(load_name)
        if match is None:
            return True
        start, end = map(date.fromisoformat, match.groups())
        return any(start <= day <= end for day in self.days)

    def condition(self) -> Column:
        """Return a predicate that keeps all duplicates of these rows and pushes down to Parquet."""
        return is_within_spans(self.counter, self.spans)
