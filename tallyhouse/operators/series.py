"""Running sums, row numbers and lag/lead over series that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.combine import union_all
from tallyhouse.operators.skew import SkewSplit
from tallyhouse.storage.scratch import materialize

SERIES, SLICE = "_series", "_slice"


class _WindowColumnSpec(NamedTuple):
    """A window column computed in three steps, chained through its ``_carry_<name>`` column."""

    name: str
    per_slice: Column
    from_other_slices: Column
    per_row: Column


@dataclass(frozen=True)
class Series:
    """Rows in ascending ``order`` within each key.

    Series known to be ``short`` use plain window functions. The rest are ``sliced`` into range
    partitions of similar size, and window functions run within each slice. State needed from
    other slices is aggregated to one carry value per slice and joined back, so a global ranking
    or a heavily skewed key is distributed across the cluster.

    Expressions passed to the ``with_`` methods can only reference columns that existed when the
    series was created or last filtered, since all columns added after that are computed together.
    """

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame | None = None
    sliced: DataFrame | None = None
    additions: tuple[_WindowColumnSpec, ...] = ()

    @classmethod
    def arrange(
        cls, df: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
    ) -> Series:
        """Range-partition into per-key or global series. ``order`` must be unique in a series."""
        sliced = df.repartitionByRange(*keys, *order).withColumns(
            {SERIES: struct(*keys) if keys else lit(0), SLICE: spark_partition_id()}
        )
        # Range bounds are sampled, so materialize to keep the slices stable for downstream steps.
        return cls(keys, order, sliced=materialize(sliced))

    @classmethod
    def per_key(cls, split: SkewSplit, order: Sequence[str], key: str) -> Series:
        """Create one series per value of the split key, slicing only the hot keys."""
        series = (
            cls.arrange(split.hot, order, [key])
            if split.hot_keys
            else cls([key], order)
        )
        return replace(series, short=split.ordinary.withColumn(SLICE, lit(0)))

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return union_all(
            df.drop(SERIES, SLICE) for df in self._extended() if df is not None
        )

    def where(self, condition: Column) -> Series:
        """Filter the series to the rows that satisfy ``condition``."""
        short, sliced = self._extended()
        return Series(
            self.keys,
            self.order,
            None if short is None else short.where(condition),
            None if sliced is None else materialize(sliced.where(condition)),
        )

    def with_running_sum(self, name: str, value: Column | str) -> Series:
        """Add the cumulative sum of ``value``, including the current row."""
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        per_row = F.sum(value).over(running_window) + coalesce(
            _carry_column_name(name), lit(0)
        )
        return self._with(
            name,
            F.sum(value),
            F.sum(_carry_column_name(name)).over(prior_slices),
            per_row,
        )

    def with_position(self, name: str) -> Series:
        """Add the 1-based row number within each series."""
        return self.with_running_sum(name, lit(1))

    def with_total(self, name: str, value: Column | str) -> Series:
        """Add the sum of ``value`` over the row's whole series."""
        series_total = F.sum(_carry_column_name(name)).over(
            _with_unbounded_frame(self._across_slices())
        )
        per_row = coalesce(
            _carry_column_name(name),
            F.sum(value).over(_with_unbounded_frame(self._within_slice())),
        )
        return self._with(name, F.sum(value), series_total, per_row)

    def with_previous(self, name: str, value: Column) -> Series:
        """Add the previous row's ``value`` (lag), or null for the first row."""
        value_struct = struct(value.alias("value"))
        last = max_by(value_struct, struct(*self.order))
        per_row = coalesce(
            lag(value_struct).over(self._within_slice()), _carry_column_name(name)
        )["value"]
        return self._with(
            name,
            last,
            lag(_carry_column_name(name)).over(self._across_slices()),
            per_row,
        )

    def with_next(self, name: str, value: Column) -> Series:
        """Add the next row's ``value`` (lead), or null for the last row."""
        value_struct = struct(value.alias("value"))
        first = min_by(value_struct, struct(*self.order))
        per_row = coalesce(
            lead(value_struct).over(self._within_slice()), _carry_column_name(name)
        )["value"]
        return self._with(
            name,
            first,
            lead(_carry_column_name(name)).over(self._across_slices()),
            per_row,
        )

    def _with(self, name: str, *exprs: Column) -> Series:
        return replace(
            self, additions=(*self.additions, _WindowColumnSpec(name, *exprs))
        )

    def _extended(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the short and sliced DataFrames with the pending window columns applied."""
        short, sliced = self.short, self.sliced
        new_columns = {spec.name: spec.per_row for spec in self.additions}
        carry_columns = dict.fromkeys(map(_carry_column_name, new_columns), lit(None))
        if new_columns and short is not None:
            short = (
                short.withColumns(carry_columns)
                .withColumns(new_columns)
                .drop(*carry_columns)
            )
        if new_columns and sliced is not None:
            sliced = (
                self._with_carries(sliced).withColumns(new_columns).drop(*carry_columns)
            )
        return short, sliced

    def _with_carries(self, sliced: DataFrame) -> DataFrame:
        carry_columns = {
            _carry_column_name(spec.name): spec.from_other_slices
            for spec in self.additions
        }
        carry_df = (
            sliced.groupBy(SERIES, SLICE)
            .agg(
                *(
                    spec.per_slice.alias(_carry_column_name(spec.name))
                    for spec in self.additions
                )
            )
            .withColumns(
                {
                    **carry_columns,
                    "_slices": count("*").over(
                        _with_unbounded_frame(self._across_slices())
                    ),
                }
            )
            .where("_slices > 1")
            .drop("_slices")
        )
        # Broadcast at most two rows per slice: only its first and last series can span slices.
        return sliced.join(broadcast(carry_df), [SERIES, SLICE], "left")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    @staticmethod
    def _across_slices() -> WindowSpec:
        return Window.partitionBy(SERIES).orderBy(SLICE)


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
