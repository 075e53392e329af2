"""Skew-tolerant ranking, connected components and join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators.skew import salted_left_join
from bidloom.sources.storage import stage_as_parquet

# Key tables have only a few fixed-width columns, so this many rows take tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def prepare_join_keys(keys_df: DataFrame) -> DataFrame:
    """Stage a narrow table of join keys and broadcast it if small, to avoid shuffling the texts."""
    keys_df = stage_as_parquet(keys_df)
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def with_rank(
    rows: DataFrame, group_col: str, bucket_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based `rank` within its group, and the `group_size`.

    `bucket_col` must be non-decreasing when rows are sorted by `order_cols`. Rows are numbered
    within each bucket and offset by the sizes of the preceding buckets, so no task processes an
    entire group. `group_col` and `bucket_col` must not contain nulls.
    """
    group_window = Window.partitionBy(group_col)
    bucket_offsets_df = (
        rows.groupBy(group_col, bucket_col)
        .count()
        .select(
            group_col,
            bucket_col,
            (
                F.sum("count").over(group_window.orderBy(bucket_col)) - F.col("count")
            ).alias("rank"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(group_col, bucket_col).orderBy(*order_cols)
        )
        - 1
    )
    return rows.join(bucket_offsets_df, [group_col, bucket_col]).withColumn(
        "rank", F.col("rank") + rank_in_bucket
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to a `root`, the minimum node in its connected component.

    Input edges (`node`, `root`) must satisfy root < node. Large-star and small-star steps alternate
    (Kiveris et al., 2014), so even a long chain converges in a logarithmic number of iterations.
    Root nodes have no row of their own in the output.
    """
    edges_df = stage_as_parquet(edges_df.select("node", "root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _edge_columns(node: str, root: str) -> list:
    return [F.col(node).alias("node"), F.col(root).alias("root")]


def _with_min_root(rows: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a `least` column: each node's minimum root in `edges_df`, or the node itself if none."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = salted_left_join(rows, min_roots_df, "node", row_id="root")
    return joined_df.withColumn("least", F.coalesce("least", "node"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    reversed_df = _with_min_root(
        edges_df.select(_edge_columns("root", "node")), edges_df
    )
    return stage_as_parquet(
        reversed_df.select(_edge_columns("root", "least")).distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("node", "root")).alias("node")
    relinked_df = _with_min_root(edges_df, edges_df).select(
        endpoints, F.col("least").alias("root")
    )
    return stage_as_parquet(
        relinked_df.filter(F.col("node") != F.col("root")).distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple roots or appears as both a `node` and a `root`."""
    endpoints_df = edges_df.select("node").union(edges_df.select("root").distinct())
    return endpoints_df.groupBy("node").count().filter("count > 1").isEmpty()
