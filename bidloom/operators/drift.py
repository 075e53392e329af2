"""Drift detection between current data and a baseline.

A column has drifted when its distance reaches a threshold. P-values are reported but not used to
flag drift, because with enough rows any shift is significant.
"""

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bidloom.functions.impressions import (
    BINARY_FEATURES,
    LABEL_COL,
    NUMERIC_FEATURES,
    PRICE_COL,
)
from bidloom.functions.numeric import (
    ColumnLike,
    as_column,
    finite_or_null,
    holds,
    is_finite,
)
from bidloom.functions.statistics import js_distance, js_term, ks_p_value
from bidloom.operators.binning import distinct_cuts, double_array
from bidloom.operators.distributions import (
    VALUE,
    with_cumulative_weights,
    unpivot_columns,
    sum_weights,
)
from bidloom.operators.features import select_features
from bidloom.operators.quantiles import reaches_quantile
from bidloom.operators.skew import (
    limit_sketch_partitions,
    compute_range_cuts,
    get_slice_count,
)
from bidloom.operators.two_samples import (
    BASELINE,
    CURRENT,
    MIN_SPREAD,
    SIDES,
    cdf_gap,
    compare_samples,
    unpivot_finite_values,
    compute_max_group_ks,
    union_samples,
)
from bidloom.sources.schemas import DOUBLE, INT, TEXT, columns
from bidloom.sources.tables import from_records

BINARY_COLUMNS = (*BINARY_FEATURES, LABEL_COL)

DRIFT_THRESHOLD = 0.1
DATASET_DRIFT_SHARE = 0.5

_VALUE_KIND_PREDICATES = {
    "gaps": "nanvl({}, NULL) IS NULL",
    "lowest": "{} = double('-inf')",
    "ordinary": "abs({}) < double('inf')",
    "highest": "{} = double('inf')",
}


def has_drifted(
    distance: ColumnLike = "distance", threshold: float = DRIFT_THRESHOLD
) -> Column:
    """Return whether the distance reaches the threshold, or false if it is null."""
    return holds(as_column(distance) >= threshold)


def _add_missing_features(
    features: Sequence[str], report: DataFrame, *count_cols: str
) -> DataFrame:
    """Add a row for each feature missing from the report, with `count_cols` set to zero."""
    records = ({"feature": name} for name in features)
    features_df = from_records(report.sparkSession, records, columns(feature=TEXT))
    metric_cols = [name for name in report.columns if name != "feature"]
    return (
        report.unionByName(features_df, allowMissingColumns=True)
        .coalesce(1)
        .groupBy("feature")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .fillna(0, list(count_cols))
    )


def _union_finite_values(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    return unpivot_finite_values(
        union_samples(baseline, current, *features), features, *SIDES
    )


def compute_numeric_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute `compare_distributions` metrics, KS `p_value` and `drifted` per numeric feature."""
    count_cols = ("baseline_count", "current_count")
    report = compare_samples(
        _union_finite_values(baseline, current, features), ["feature"]
    )
    drift_cols = {"p_value": ks_p_value("ks", *count_cols), "drifted": has_drifted()}
    return _add_missing_features(features, report, *count_cols).withColumns(drift_cols)


def compute_range_coverage(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], quantile: Fraction
) -> DataFrame:
    """Compute both means, `ks` and the `share_above` the baseline's `quantile` for each feature.

    Tree predictions are constant beyond the training range, so `share_above` measures how much of
    the current data a model can't distinguish. `current` is scanned once; it should have low
    cardinality or be distributed like the baseline.
    """
    cuts = compute_range_cuts(unpivot_finite_values(baseline, features), VALUE)
    values = _union_finite_values(baseline, current, features)
    share_above = F.expr("try_divide(current_total - current_upto, current_total)")
    report = (
        with_cumulative_weights(
            sum_weights(values, ["feature"], SIDES), ["feature"], SIDES, cuts
        )
        .groupBy("feature")
        .agg(
            *(
                F.expr(f"try_divide(sum({VALUE} * {s}), sum({s})) AS {s}_mean")
                for s in SIDES
            ),
            F.max(cdf_gap()).alias("ks"),
            F.max(F.when(reaches_quantile(quantile, BASELINE), share_above)).alias(
                "share_above"
            ),
        )
    )
    return _add_missing_features(features, report)


def compute_categorical_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute `categories`, `new_categories`, `chi_square`, `distance` and `drifted` per feature.

    Uses the Jensen-Shannon distance and treats null as a category. Dirty data can have as many
    categories as rows, so the counts stay distributed and only the two row totals are broadcast.
    """
    string_cols = {name: F.col(name).cast("string") for name in features}
    values = unpivot_columns(
        union_samples(baseline, current, *features), string_cols, *SIDES
    )
    counts = sum_weights(values, ["feature"], SIDES)
    n, m = (df.agg(F.count("*")).scalar() for df in (baseline, current))
    proportions = counts.withColumns({"n": n, "m": m}).selectExpr(
        "*", f"try_divide({BASELINE}, n) AS p", f"try_divide({CURRENT}, m) AS q"
    )
    report = proportions.groupBy("feature").agg(
        F.count("*").alias("categories"),
        F.count_if(F.col(BASELINE) == 0).alias("new_categories"),
        # Simplified sum of Pearson's chi-square terms for a category's two contingency table cells.
        F.expr(f"sum(pow(p - q, 2) * n * m / ({BASELINE} + {CURRENT}))").alias(
            "chi_square"
        ),
        js_distance(F.sum(js_term(F.col("p"), F.col("q")))).alias("distance"),
    )
    full_report = _add_missing_features(
        features, report, "categories", "new_categories"
    )
    return full_report.withColumn("drifted", has_drifted())


def compute_positive_rates(
    df: DataFrame, features: Sequence[str], *keys: str
) -> DataFrame:
    """Compute the positive rate (`value`) per group and `feature`, ignoring non-binary values."""
    rates = [
        F.expr(f"avg(`{f}`) FILTER (WHERE `{f}` IN (0, 1)) AS `{f}`") for f in features
    ]
    return unpivot_columns(df.groupBy(*keys).agg(*rates), features, *keys)


def binary_js_distance(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon distance between binary columns with positive rates `p` and `q`."""
    return js_distance(js_term(p, q) + js_term(1 - p, 1 - q))


def compute_binary_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute `ks` and the Jensen-Shannon `distance` for each binary feature."""
    baseline_rates = compute_positive_rates(baseline, features).withColumnRenamed(
        VALUE, "p"
    )
    current_rates = compute_positive_rates(current, features).withColumnRenamed(
        VALUE, "q"
    )
    return _compare_positive_rates(baseline_rates.join(current_rates, "feature"))


def _compare_positive_rates(rates: DataFrame) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    distance = binary_js_distance(p, q).alias("distance")
    return rates.select("feature", F.abs(p - q).alias("ks"), distance)


def compute_max_feature_ks(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    binary_features: Sequence[str] = (),
) -> float | None:
    """Return the maximum `ks` across features, using positive rates for `binary_features`."""
    numeric = [name for name in features if name not in binary_features]
    binary = [name for name in features if name in binary_features]
    max_binary_ks = (
        compute_binary_drift(baseline, current, binary).agg(F.max("ks")).first()[0]
        if binary
        else None
    )
    if numeric:
        return compute_max_group_ks(
            _union_finite_values(baseline, current, numeric), ["feature"], max_binary_ks
        )
    return max_binary_ks


def compute_histograms(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count both samples' finite values in equal-width bins over their combined range."""
    df = union_samples(baseline, current, *features)
    bounds = df.agg(
        *(F.array(F.min(finite_or_null(f)), F.max(finite_or_null(f))) for f in features)
    ).first()
    ranges = {
        name: (low, high)
        for name, (low, high) in zip(features, bounds)
        if low is not None
    }

    def assign_bin(name: str) -> Column:
        low, high = ranges.get(name, (0.0, 0.0))
        bin_index = (
            F.lit(0)
            if low == high
            else F.floor(bins * (F.col(name) - low) / (high - low))
        )
        return F.when(is_finite(name), F.least(bin_index, F.lit(bins - 1)).cast("int"))

    edges = from_records(
        df.sparkSession,
        (
            {
                "feature": name,
                "bin": i,
                "lower_edge": low + i * (high - low) / bins,
                "upper_edge": low + (i + 1) * (high - low) / bins,
            }
            for name, (low, high) in ranges.items()
            for i in range(bins)
        ),
        columns(feature=TEXT, bin=INT, lower_edge=DOUBLE, upper_edge=DOUBLE),
    )
    binned_df = unpivot_columns(
        df, {name: assign_bin(name) for name in features}, *SIDES
    )
    counts = sum_weights(binned_df, ["feature"], SIDES).withColumnRenamed(VALUE, "bin")
    return edges.join(counts, ["feature", "bin"], "left").select(
        *edges.columns,
        *(F.coalesce(side, F.lit(0)).alias(f"{side}_count") for side in SIDES),
    )


def summarize_drift(
    report: DataFrame,
    keys: Sequence[str] = (),
    min_drifted_share: float = DATASET_DRIFT_SHARE,
) -> DataFrame:
    """List each group's drifted features and flag `dataset_drift` if enough of them drifted."""
    drifted = F.col("drifted")
    drifted_features = F.sort_array(F.collect_list(F.when(drifted, F.col("feature"))))
    return (
        report.groupBy(*keys)
        .agg(
            drifted_features.alias("drifted_features"),
            F.count_if(drifted).cast("int").alias("drifted_count"),
            F.avg(drifted.cast("int")).alias("drifted_share"),
        )
        .withColumn("dataset_drift", F.col("drifted_share") >= min_drifted_share)
    )


def compute_feature_drift(
    baseline: DataFrame,
    current: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    binary: Sequence[str] = BINARY_COLUMNS,
    imputed_cols: Collection[str] = (PRICE_COL,),
) -> DataFrame:
    """Compute drift for the given numeric and binary columns, and the overall `dataset_drift` flag.

    Each input is a feature table or raw impressions, and is scanned twice: once for summary
    statistics and once for value counts. Missing values in `imputed_cols` are imputed with their
    sample's exact median, since that is what the model would see.
    """
    features = [*numeric, *binary]
    df = union_samples(
        *(select_features(sample, features) for sample in (baseline, current)),
        *features,
    )
    column_stats = _collect_column_stats(df, numeric, binary)
    rate_records = (
        {"feature": name, "p": column_stats[name][0], "q": column_stats[name][1]}
        for name in binary
    )
    positive_rates = from_records(
        df.sparkSession, rate_records, columns(feature=TEXT, p=DOUBLE, q=DOUBLE)
    )
    numeric_drift = _compute_imputed_numeric_drift(
        df, {name: column_stats[name] for name in numeric}, imputed_cols
    )
    drifted = has_drifted(threshold=threshold)
    drifted_share = F.avg(drifted.cast("int")).over(Window.partitionBy())
    return _add_missing_features(
        numeric, numeric_drift.union(_compare_positive_rates(positive_rates))
    ).withColumns(
        {"drifted": drifted, "dataset_drift": drifted_share >= DATASET_DRIFT_SHARE}
    )


def _collect_column_stats(
    df: DataFrame, numeric: Sequence[str], binary: Sequence[str]
) -> Row:
    """Collect statistics for the unioned samples in one aggregation, with a field per column.

    A binary column's field holds each sample's positive rate. A numeric column's holds quantile
    `cuts`, the baseline `mean`, and missing, -inf, finite and +inf counts for both `sides`.
    """
    num_slices = get_slice_count(df.sparkSession)
    probabilities = double_array(i / num_slices for i in range(1, num_slices))

    def build_binary_stats(name: str) -> Column:
        rates = (
            f"avg(`{name}`) FILTER (WHERE `{name}` IN (0, 1) AND {side} = 1)"
            for side in SIDES
        )
        return F.expr(f"array({', '.join(rates)}) AS `{name}`")

    def build_numeric_stats(name: str) -> Column:
        counts = (
            ", ".join(
                f"count_if({side} = 1 AND {predicate.format(f'double(`{name}`)')}) AS {kind}"
                for kind, predicate in _VALUE_KIND_PREDICATES.items()
            )
            for side in SIDES
        )
        return F.struct(
            F.percentile_approx(
                finite_or_null(name), probabilities, 2 * num_slices
            ).alias("cuts"),
            F.avg(F.when(F.col(BASELINE) == 1, finite_or_null(name))).alias("mean"),
            F.expr("array(struct({}), struct({})) AS sides".format(*counts)),
        ).alias(name)

    return (
        limit_sketch_partitions(df)
        .agg(*map(build_numeric_stats, numeric), *map(build_binary_stats, binary))
        .collect()[0]
    )


def _compute_imputed_numeric_drift(
    df: DataFrame, column_stats: Mapping[str, Row], imputed_cols: Collection[str]
) -> DataFrame:
    """Compute `ks` and `distance` in one counting pass. Missing values add weight at the median."""

    def imputed_weight_sql(side: str, raw_weight: str) -> str:
        """Return SQL for the cumulative weight after imputation, given the weight before it."""
        terms = [raw_weight]
        for name in column_stats.keys() & set(imputed_cols):
            num_missing, num_neg_inf, num_finite, num_pos_inf = column_stats[
                name
            ].sides[SIDES.index(side)]
            median_rank = (
                num_neg_inf + num_finite + num_pos_inf + 1
            ) // 2 - num_neg_inf
            if median_rank > 0:
                terms.append(
                    f"if(feature = '{name}' AND {raw_weight} >= {median_rank}, {num_missing}, 0)"
                )
        return f"({' + '.join(terms)})"

    def cdf_sql(side: str, exclusive: bool = False) -> str:
        cumulative_weight = imputed_weight_sql(
            side, f"{side}_upto - {side if exclusive else 0}"
        )
        return f"try_divide({cumulative_weight}, {imputed_weight_sql(side, f'{side}_total')})"

    cuts = distinct_cuts(
        cut for stats in column_stats.values() for cut in stats.cuts or []
    )
    counts = sum_weights(
        unpivot_finite_values(df, list(column_stats), *SIDES), ["feature"], SIDES
    )
    means = F.coalesce(
        *(
            F.when(F.col("feature") == name, F.lit(stats.mean))
            for name, stats in column_stats.items()
        )
    )
    cdf_steps = (
        with_cumulative_weights(counts, ["feature"], SIDES, cuts)
        .withColumn("mean", means)
        .selectExpr(
            "feature",
            f"abs({cdf_sql(BASELINE)} - {cdf_sql(CURRENT)}) AS gap",
            f"abs({cdf_sql(BASELINE, True)} - {cdf_sql(CURRENT, True)}) AS gap_before",
            f"coalesce({VALUE} - previous, 0) AS width",
            f"{cdf_sql(BASELINE)} - {cdf_sql(BASELINE, True)} AS mass",
            f"if({BASELINE} > 0, {VALUE} - mean, 0) AS deviation",
        )
    )
    variance = "sum(mass * deviation * deviation) - pow(sum(mass * deviation), 2)"
    stddev = f"sqrt(greatest({variance}, {MIN_SPREAD**2!r}D))"
    return cdf_steps.groupBy("feature").agg(
        F.max("gap").alias("ks"),
        F.expr(f"sum(gap_before * width) / {stddev} AS distance"),
    )
