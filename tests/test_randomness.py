"""Test the reproducibility and proportions of splits, samples and synthetic impressions."""

import math
from collections import Counter

import pytest

from bidloom.operators.sampling import assign_fold, train_test_split
from bidloom.plans.features import (
    sample_baseline,
    split_train_test,
    synthesize_impressions,
)
from bidloom.sources.synthetic import generate_impressions
from bidloom.sources.tables import load
from tests.comparing import connect_duckdb


def assert_proportion_close(count, total, fraction):
    assert (
        abs(count - fraction * total)
        <= 5 * math.sqrt(total * fraction * (1 - fraction)) + 1
    )


def test_split_is_disjoint_complete_and_stable_when_rows_are_added(spark):
    splits = train_test_split(spark.range(5000), ["id"])
    train_ids, test_ids = ({row.id for row in df.collect()} for df in splits)
    assert train_ids | test_ids == set(range(5000)) and not train_ids & test_ids
    _, larger_test_df = train_test_split(spark.range(9000).repartition(7), ["id"])
    assert {row.id for row in larger_test_df.where("id < 5000").collect()} == test_ids
    _, reseeded_df = train_test_split(spark.range(5000), ["id"], seed=1)
    assert_proportion_close(
        len({row.id for row in reseeded_df.collect()} & test_ids), 5000, 0.2 * 0.2
    )


def test_fold_sizes_are_balanced(spark):
    sizes = dict(spark.range(9000).groupBy(assign_fold(["id"], 3)).count().collect())
    assert sorted(sizes) == [0, 1, 2]
    for size in sizes.values():
        assert_proportion_close(size, 9000, 1 / 3)


def test_split_holds_out_twenty_percent_per_label_and_day(spark, data_dir):
    split_pdf = split_train_test(spark, data_dir).toPandas()
    labelled = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT impression_id, event_timestamp::DATE AS day FROM impressions"
        " WHERE is_clicked IN (0, 1)"
    )
    joined_pdf = split_pdf.merge(labelled.df(), validate="one_to_one")
    assert len(joined_pdf) == len(split_pdf) == len(labelled)
    for _, group in [*joined_pdf.groupby("is_clicked"), *joined_pdf.groupby("day")]:
        assert_proportion_close((group.subset == "test").sum(), len(group), 0.2)


def test_keyless_sampling_selects_rows_and_duplicates_independently(spark, data_dir):
    row_counts = Counter(
        map(repr, load(spark, data_dir, "impression_archive").collect())
    )
    sample, rerun = (
        Counter(map(repr, sample_baseline(spark, data_dir).collect())) for _ in range(2)
    )
    assert sample == rerun and sample <= row_counts
    assert_proportion_close(sample.total(), row_counts.total(), 0.5)
    most_common_row, frequency = row_counts.most_common(1)[0]
    assert_proportion_close(sample[most_common_row], frequency, 0.5)


def test_synthetic_rows_depend_on_seed_but_not_partitioning(spark):
    rows = generate_impressions(spark, 500, partitions=1).collect()
    assert generate_impressions(spark, 500, partitions=7).collect() == rows
    assert generate_impressions(spark, 500, seed=1).collect() != rows


def test_synthetic_impressions_match_expected_distribution(spark, odd_dir):
    pdf = synthesize_impressions(spark, odd_dir).toPandas()
    assert sorted(pdf.impression_id) == list(range(100_000))
    assert pdf.drop(columns="ad_spend_cpm").notna().all(axis=None)
    assert pdf.user_id.between(100_000, 999_998).all()
    assert pdf.ad_spend_cpm.dropna().between(1, 5, inclusive="left").all()
    assert pdf.ad_spend_cpm.mean() == pytest.approx(3, abs=0.019)
    assert_proportion_close(pdf.ad_spend_cpm.isna().sum(), len(pdf), 0.05)
    for col_name, cardinality in {
        "device_type": 4,
        "site_category": 4,
        "hour_of_day": 24,
    }.items():
        assert pdf[col_name].nunique() == cardinality
        for count in pdf[col_name].value_counts():
            assert_proportion_close(count, len(pdf), 1 / cardinality)

    segments = {
        "electronics": (0.2, 0.05, 0.15),
        "automotive": (0.2, 0.03, 0.10),
        "general": (0.6, 0.001, 0.001),
    }
    for col_name, (fraction, low, high) in segments.items():
        segment_pdf = pdf[pdf.segment == col_name]
        assert_proportion_close(len(segment_pdf), len(pdf), fraction)
        assert segment_pdf.historical_user_ctr.between(low, high).all()
        assert_proportion_close(
            segment_pdf.is_clicked.sum(),
            len(segment_pdf),
            0.7 * (low + high) / 2 + 0.02 * 5 / 24,
        )
