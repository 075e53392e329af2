"""Skew-resistant running aggregates and as-of joins per key.

A window partitioned by user sends all of a user's rows to one task, and a shared identity can
account for a third of a log. Regular keys use that plain window, while a hot key's timeline is
split into range slices. Each slice starts with a carry-in row holding the aggregate of all earlier
slices, so the same window produces the final result with one shuffle of the rows and no join.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidloom.functions.numeric import DEFAULT_SEED, holds, uniform
from bidloom.functions.times import epoch_micros
from bidloom.operators.binning import distinct_cuts, with_bins
from bidloom.operators.skew import DataDistribution, estimate_distribution

Fold = Callable[[str], Column]

# Cut points are doubles, which can only distinguish consecutive integers below this value.
_MAX_EXACT_INTEGER = 2**53


@dataclass(frozen=True)
class Timelines:
    """The ordering and partitioning of a table's per-key timelines.

    Attributes:
        key: The partition key column. Null is treated as a regular key.
        position: The numeric column that orders a timeline. Nulls sort first, so a row with a null
            position can supply a key's initial values.
        tiebreak: The numeric column that identifies a row and breaks ties on position.
        layout: The hot keys, and the quantiles of position and tiebreak.
    """

    key: str
    position: str
    tiebreak: str
    layout: DataDistribution

    @classmethod
    def of(
        cls,
        data: DataFrame | Sequence[DataFrame],
        key: str,
        position: str,
        tiebreak: str,
    ) -> "Timelines":
        """Estimate the timeline distribution of one or more DataFrames with two narrow scans."""
        dfs = [data] if isinstance(data, DataFrame) else data
        distribution = estimate_distribution(
            *dfs, key=key, ordered=[position, tiebreak]
        )
        return cls(key, position, tiebreak, distribution)

    @property
    def has_crowd_of_copies(self) -> bool:
        """Whether duplicates of a single row fill a slice, which no cut point can split."""
        return bool(_find_duplicate_quantiles(self.layout.quantiles[1]))

    def running(
        self,
        df: DataFrame,
        aggregations: Mapping[str, Fold],
        strictly_before: bool = False,
        drop_copies: bool = False,
        skip_current: bool = False,
    ) -> DataFrame:
        """Replace each column named in `aggregations` with its running aggregate per key.

        Args:
            df: The rows whose distribution was estimated, plus any rows with initial values.
            aggregations: An aggregate function per column. Each must be able to merge its own
                partial results, like `F.sum` or `F.max`.
            strictly_before: Aggregate only rows with a smaller integer position, instead of all
                rows up to and including the current one.
            drop_copies: Deduplicate the rows. The window's sort makes duplicates adjacent, so an
                extra shuffle is needed only when one row's duplicates fill a slice.
            skip_current: Aggregate only the rows before the current one, including ties.
        """
        if drop_copies and self.has_crowd_of_copies:
            df = df.dropDuplicates([self.key, self.tiebreak])
            drop_copies = False

        def accumulate(
            source_df: DataFrame,
            spec: WindowSpec,
            order_cols: list[str],
            frame_end: int,
        ) -> DataFrame:
            if strictly_before:
                window = spec.orderBy(order_cols[0]).rangeBetween(
                    Window.unboundedPreceding, -1
                )
            else:
                window = spec.orderBy(*order_cols).rowsBetween(
                    Window.unboundedPreceding, frame_end
                )
            return source_df.withColumns(
                {name: f(name).over(window) for name, f in aggregations.items()}
            )

        partition_cols = [self.key]
        timeline_df = df.withColumn("_carried", F.lit(False))
        if self.layout.hot_keys:
            partition_cols = [self.key, "_slice", "_part"]
            timeline_df = self._slice_hot_keys(timeline_df)
            hot_df = timeline_df.filter(self.layout.is_hot())
            hot_df = (
                hot_df.dropDuplicates([*partition_cols, self.tiebreak])
                if drop_copies
                else hot_df
            )
            slice_agg_df = hot_df.groupBy(*partition_cols).agg(
                *(f(name).alias(name) for name, f in aggregations.items())
            )
            carry_in_df = accumulate(
                slice_agg_df,
                Window.partitionBy(self.key),
                partition_cols[1:],
                frame_end=-1,
            )
            timeline_df = timeline_df.unionByName(
                carry_in_df.withColumn("_carried", F.lit(True)),
                allowMissingColumns=True,
            )

        partition_spec = Window.partitionBy(*partition_cols)
        order_cols = [self.position, self.tiebreak]
        if drop_copies:
            is_duplicate = F.lag(self.tiebreak).over(
                partition_spec.orderBy(*order_cols)
            ) == F.col(self.tiebreak)
            timeline_df = timeline_df.withColumn("_copy", holds(is_duplicate)).filter(
                "NOT _copy"
            )
        running_df = accumulate(
            timeline_df,
            partition_spec,
            order_cols,
            frame_end=-1 if skip_current else Window.currentRow,
        )
        return running_df.filter("NOT _carried").select(*df.columns)

    def _slice_hot_keys(self, df: DataFrame) -> DataFrame:
        """Add `_slice` and `_part`, which increase along a hot key's timeline and are otherwise 0.

        A position frequent enough to fill a slice gets its own, subpartitioned by tiebreak.
        """
        positions, tiebreaks = self.layout.quantiles
        hot_positions = [
            pos
            for pos in _find_duplicate_quantiles(positions)
            if abs(pos) < _MAX_EXACT_INTEGER
        ]
        cuts = distinct_cuts(
            [*positions, *(math.nextafter(pos, math.inf) for pos in hot_positions)]
        )
        is_hot_key = self.layout.is_hot()
        position = F.col(self.position)
        bins = {"_slice": (F.when(is_hot_key, position), cuts)}
        if hot_positions:
            is_hot_position = is_hot_key & position.cast("double").isin(hot_positions)
            bins["_part"] = (
                F.when(is_hot_position, F.col(self.tiebreak)),
                distinct_cuts(tiebreaks),
            )
        return with_bins(df.withColumn("_part", F.lit(0)), bins).fillna(0, list(bins))


def _find_duplicate_quantiles(quantiles: Sequence[float]) -> list[float]:
    return [value for value, count in Counter(quantiles).items() if count > 1]


def as_of_join(
    left_df: DataFrame,
    events: DataFrame,
    key: str,
    left_time_col: str,
    event_time_col: str,
    match_col: str = "match",
) -> DataFrame:
    """Join each left row to its key's latest event at or before its time, as struct `match_col`.

    The struct holds the event's non-key columns, and is null if no event matches. Timestamp ties
    are broken by the events' remaining columns, in order. Null keys never match.
    """
    event_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (key, event_time_col)),
    ]
    left_timeline_df = left_df.withColumns(
        {
            "_at": epoch_micros(left_time_col),
            "_turn": uniform(DEFAULT_SEED, "turn", *left_df.columns),
        }
    )
    # A negative `_turn` tiebreak sorts events before left rows with the same timestamp.
    event_timeline_df = events.filter(
        F.col(key).isNotNull() & F.col(event_time_col).isNotNull()
    ).select(
        key,
        epoch_micros(event_time_col).alias("_at"),
        (uniform(DEFAULT_SEED, "turn", *events.columns) - 1).alias("_turn"),
        F.struct(*event_cols).alias(match_col),
    )
    timelines = Timelines.of([left_timeline_df, event_timeline_df], key, "_at", "_turn")
    if timelines.has_crowd_of_copies:
        event_timeline_df = event_timeline_df.distinct()
    combined_df = left_timeline_df.unionByName(
        event_timeline_df, allowMissingColumns=True
    )
    matched_df = timelines.running(combined_df, {match_col: F.max})
    return matched_df.filter("_turn >= 0").select(*left_df.columns, match_col)
