"""Skew-resistant ordered window functions.

A standard window sends all rows of a key to one task. Here, hot keys are split into slices at
sampled boundaries. Each slice is evaluated as a standard window, and values are propagated between
slices through one summary row per slice. Without hot keys, this reduces to a standard window.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spoolhouse.operators.dedupe import (
    earliest_per_key,
    has_non_null_key,
    latest_per_key,
)
from spoolhouse.operators.intervals import with_bucket_index
from spoolhouse.operators.joins import MIN_HOT_KEY_SAMPLES, equi_join, sample_rows
from spoolhouse.sources.control import control_frame
from spoolhouse.sources.scratch import ScratchFolder

_SLICE, _IS_CUT = "_slice", "_is_cut"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the other rows with the same key.

    ``over`` evaluates it over a window of rows or of slice summaries. ``summarize`` aggregates a
    slice to one value. ``combine`` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the nearest non-null value in the key's preceding rows."""
    return _nearest_non_null_measure(value, "lag", F.max_by)


def next_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the nearest non-null value in the key's following rows."""
    return _nearest_non_null_measure(value, "lead", F.min_by)


def total_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the key's preceding rows, treating nulls as 0."""
    return _sum_measure(
        value, lambda name, window: _running_sum(name, window) - F.col(name)
    )


def total_after(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the key's following rows, treating nulls as 0."""

    def sum_following(name: str, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(full_window) - _running_sum(name, window)

    return _sum_measure(value, sum_following)


@dataclass(frozen=True)
class Timeline:
    """The ``rows`` of each key in ascending ``order``, nulls first.

    Rows with equal key and order values share a *point*. Reduce each point to one row, then call
    :meth:`annotate`. ``rows`` may include two helper columns, so finish with an explicit select.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool
    has_crowded_point: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Build a timeline, slicing hot keys at sampled points. ``df`` should be a plain scan.

        Slice boundaries affect only task balance, never the result. The sample size bounds the
        number of boundaries and slice summaries, so both can be broadcast.
        """
        points_df = df.select(*keys, F.array(F.struct(*order)).alias("_cuts"))
        samples_by_key = defaultdict(Counter)
        for *key, point in sample_rows(points_df):
            samples_by_key[tuple(key)].update(point)
        hot_keys = {
            key: counts
            for key, counts in samples_by_key.items()
            if counts.total() >= MIN_HOT_KEY_SAMPLES
        }
        has_hot_point = any(
            max(counts.values()) >= MIN_HOT_KEY_SAMPLES for counts in hot_keys.values()
        )

        if hot_keys:
            boundary_rows = [(*key, list(counts)) for key, counts in hot_keys.items()]
            boundaries_df = control_frame(
                df.sparkSession, boundary_rows, points_df.schema
            )
            boundaries_df = F.broadcast(
                boundaries_df.withColumn("_cuts", F.sort_array("_cuts"))
            )
            df = equi_join(df, boundaries_df, keys, "left", nulls_match=True)
            max_boundaries = max(map(len, hot_keys.values()))
            df = with_bucket_index(
                df, _SLICE, F.struct(*order), F.col("_cuts"), max_boundaries
            )
            df = df.withColumn(_IS_CUT, F.isnotnull("_cuts")).drop("_cuts")

        # The reduction and the window share one shuffle by slice. A hot point can't be split, so
        # in that case the reduction keeps its own shuffle to benefit from map-side aggregation.
        timeline = cls(df, keys, order, bool(hot_keys), has_hot_point)
        return (
            timeline
            if has_hot_point
            else replace(timeline, rows=df.repartition(*timeline._slice))
        )

    def keep_last(self, *order_by: str) -> Self:
        """Keep each point's last row by ``order_by``. If omitted, its rows must be duplicates."""
        return replace(self, rows=latest_per_key(self.rows, self._point, order_by))

    def keep_first(self, *order_by: str) -> Self:
        """Keep each point's first row by ``order_by``."""
        return replace(self, rows=earliest_per_key(self.rows, self._point, order_by))

    def aggregate(self, *aggregates: Column) -> Self:
        """Aggregate to one row per point."""
        return replace(self, rows=self.rows.groupBy(*self._point).agg(*aggregates))

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def annotate(
        self, scratch: ScratchFolder | None = None, /, **measures: WindowMeasure
    ) -> Self:
        """Add one new column per measure. Annotating again needs no further shuffle.

        Rows of sliced keys are scanned and shuffled a second time for the slice summaries. If they
        make up most of the table, pass ``scratch`` to the last call. The reduced rows are then
        materialized there once for both uses, and the result is readable while that folder exists.
        """
        values = {name: m.value for name, m in measures.items()}
        input_df = self.rows.withColumns(values)
        slice_window = Window.partitionBy(*self._slice).orderBy(*self.order)
        windowed_df = input_df.withColumns(
            {name: m.over(name, slice_window) for name, m in measures.items()}
        )
        if not self.is_sliced:
            return replace(self, rows=windowed_df)
        if scratch is not None:
            windowed_df = scratch.store(windowed_df)
            input_df = windowed_df.withColumns(values)

        sort_key = F.struct(*self.order)
        summaries_df = (
            input_df.where(_IS_CUT)
            .groupBy(*self._slice)
            .agg(
                *[
                    m.summarize(F.col(name), sort_key).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice = F.struct(
            *[m.over(name, key_window).alias(name) for name, m in measures.items()]
        )
        cross_slice_df = summaries_df.select(
            *self._slice, cross_slice.alias("_outside")
        )

        joined_df = equi_join(
            windowed_df,
            F.broadcast(cross_slice_df),
            self._slice,
            "left",
            nulls_match=True,
        )
        combined = {
            name: m.combine(F.col(name), F.col(f"_outside.{name}"))
            for name, m in measures.items()
        }
        return replace(self, rows=joined_df.withColumns(combined).drop("_outside"))

    @property
    def _slice(self) -> list[str]:
        return [*self.keys, _SLICE] if self.is_sliced else [*self.keys]

    @property
    def _point(self) -> list[str]:
        """A point's columns in window order, so the reduction and the window share one sort."""
        return [*self._slice, *self.order, *([_IS_CUT] if self.is_sliced else [])]


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each event to its key's latest version at or before the event's ``time_col``.

    Both sides have ``keys`` and ``time_col``; their other column names must not overlap. Events
    must be distinct rows. Versions may contain duplicates, and ``tie_break`` orders those with
    equal times. Nulls never match. The sides are unioned into one timeline, avoiding join fan-out.
    """
    event_cols = [name for name in events.columns if name not in (*keys, time_col)]
    version_cols = [name for name in versions.columns if name not in (*keys, time_col)]
    packed_df = versions.where(has_non_null_key([*keys, time_col])).select(
        *keys, time_col, *tie_break, F.struct(*version_cols).alias("_version")
    )
    # Versions get a null _turn, so they sort before events with the same time. The hash lets tied
    # events be split across slices, and their relative order doesn't matter.
    union_df = events.withColumn(
        "_turn", F.xxhash64(time_col, *event_cols)
    ).unionByName(packed_df, True)
    timeline = Timeline.of(union_df, keys, [time_col, "_turn", *tie_break])
    if timeline.has_crowded_point:
        timeline = replace(timeline, rows=timeline.rows.distinct())
    matched_df = timeline.annotate(_in_force=previous_non_null(F.col("_version"))).rows
    return matched_df.where(F.isnotnull("_turn")).select(*events.columns, "_in_force.*")


def _nearest_non_null_measure(
    value: Column, offset_fn: str, agg_fn: Callable[[Column, Column], Column]
) -> WindowMeasure:
    return WindowMeasure(
        value,
        over=lambda name, window: F.expr(f"{offset_fn}({name}) IGNORE NULLS").over(
            window
        ),
        summarize=lambda col, sort_key: agg_fn(col, F.when(col.isNotNull(), sort_key)),
        combine=F.coalesce,
    )


def _sum_measure(
    value: Column, over: Callable[[str, WindowSpec], Column]
) -> WindowMeasure:
    return WindowMeasure(
        F.coalesce(value, F.lit(0)),
        over=over,
        summarize=lambda amount, _: F.sum(amount),
        combine=lambda within_slice, cross_slice: within_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def _running_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
