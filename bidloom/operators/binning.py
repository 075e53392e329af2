"""Binning of numeric values by cut points."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numeric import ColumnLike, as_column, present


def distinct_cuts(values: Iterable[float | None]) -> list[float]:
    """Return the sorted, deduplicated finite values, for use as cut points in `with_bins`."""
    return sorted(
        {float(v) + 0.0 for v in values if v is not None and math.isfinite(v)}
    )


def double_array(values: Iterable[float]) -> Column:
    """Build a constant, non-empty double array. One string literal keeps this fast at any size."""
    text = ",".join(repr(float(value)) for value in values)
    return F.split(F.lit(text), ",").cast("array<double>")


def with_bins(
    df: DataFrame, bins: Mapping[str, tuple[ColumnLike, Sequence[float]]]
) -> DataFrame:
    """Add a bin index column per `name: (value, cuts)`: the number of cuts at or below the value.

    The index is null for null and NaN. The lookup is a binary search in the JVM, so thousands of
    cuts need neither a join nor a huge expression.
    """
    # Adding zero normalizes -0.0 to 0.0, which the binary search would otherwise treat as distinct.
    values = {
        name: present(as_column(v).cast("double")) + 0.0
        for name, (v, _) in bins.items()
    }
    bucketized_cols = [name for name, (_, cuts) in bins.items() if cuts]
    df = df.withColumns(values)
    if bucketized_cols:
        df = _build_bucketizer(
            {name: bins[name][1] for name in bucketized_cols}
        ).transform(df)
    bin_indices = {
        name: F.expr(
            f"int(`{name}_found`)" if cuts else f"if(`{name}` is null, null, 0)"
        )
        for name, (_, cuts) in bins.items()
    }
    return df.withColumns(bin_indices).drop(
        *(f"{name}_found" for name in bucketized_cols)
    )


def _build_bucketizer(cuts: Mapping[str, Sequence[float]]) -> Bucketizer:
    """Build a Bucketizer that writes the bin index of each column NAME to NAME_found.

    PySpark would make several JVM calls per cut point, so the cuts are sent as one JSON string.
    """
    bucketizer = Bucketizer(
        inputCols=list(cuts), outputCols=[f"{name}_found" for name in cuts]
    )
    splits = json.dumps(
        [["-Inf", *map(float, col_cuts), "Inf"] for col_cuts in cuts.values()]
    )
    java_bucketizer = bucketizer._java_obj
    java_bucketizer.setSplitsArray(java_bucketizer.splitsArray().jsonDecode(splits))
    return bucketizer
