"""Split a corpus into equally sized, stratified shards.

Rows in each stratum are ordered by a seeded hash and spaced evenly between 0 and 1. Sorting all
rows by that fraction interleaves the strata proportionally, so any contiguous range, whether a
shard or a training batch within one, matches the corpus distribution. Everything runs in the JVM,
and both rankings are partitioned into narrow ranges, so no task processes a whole stratum or shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numeric import DEFAULT_SEED
from bidloom.llm.columns import make_temp_column_name
from bidloom.llm.groups import with_rank
from bidloom.operators.skew import task_count
from bidloom.sources.storage import stage_as_parquet

_RANGES_PER_TASK = 8
_DOUBLE_BITS = 53


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row; with too few rows, the last shards are empty. The result
    depends on the seed, the strata and the `key` columns, not on the input partitioning. Rows with
    a null stratum form their own stratum. Rows with equal keys, including nulls, get different
    slots in unspecified order. Full rows are shuffled twice, so drop wide columns if you only need
    a manifest.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_ranges = _RANGES_PER_TASK * task_count(df.sparkSession)
    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.struct(F.col(stratum).alias("name")).alias("stratum"),
        F.xxhash64(F.lit(seed), *key).alias("draw"),
    ).withColumn("range", F.floor(_hash_to_unit_interval(F.col("draw")) * num_ranges))
    ranked_df = with_rank(hashed_df, "stratum", "range", ["draw"])

    # A per-stratum offset prevents small strata from clustering in the middle shard.
    stratum_offset = _hash_to_unit_interval(F.xxhash64(F.lit(seed), "stratum"))
    fraction = ((F.col("rank") + stratum_offset) / F.col("group_size")).alias(
        "fraction"
    )
    staged_df = stage_as_parquet(ranked_df.select("row", "stratum", fraction))
    bucketed_df = staged_df.withColumns(
        {"corpus": F.lit(0), "range": F.floor(F.col("fraction") * num_ranges)}
    )
    interleaved_df = with_rank(bucketed_df, "corpus", "range", ["fraction", "stratum"])

    temp_col = make_temp_column_name(df, "place")
    assigned_df = interleaved_df.select(
        "row.*", _rank_to_shard_slot(num_shards).alias(temp_col)
    )
    return assigned_df.withColumns(
        {name: F.col(temp_col)[name] for name in ("shard", "slot")}
    ).drop(temp_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    num_tasks = task_count(sharded_df.sparkSession)
    partitioned_df = sharded_df.repartitionByRange(num_tasks, "shard", "slot")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash monotonically to [0, 1)."""
    return F.shiftright(hash_col, 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS + 0.5


def _rank_to_shard_slot(num_shards: int) -> Column:
    """Map `rank` among `group_size` rows to a shard and slot. Extra rows go to the first shards."""
    rank, total = F.col("rank"), F.col("group_size")
    base_size = F.call_function("div", total, F.lit(num_shards))
    remainder = total % num_shards
    in_larger_shard = rank < remainder * (base_size + 1)
    adjusted_rank = F.when(in_larger_shard, rank).otherwise(rank - remainder)
    shard_size = base_size + in_larger_shard.cast("long")
    shard = F.call_function("div", adjusted_rank, shard_size).cast("int")
    return F.struct(shard.alias("shard"), (adjusted_rank % shard_size).alias("slot"))
