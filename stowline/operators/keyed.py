"""Skew-tolerant building blocks for deduplicating, grouping and joining by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stowline.storage.workspace import materialize

ROWS_PER_TASK = 500_000

_LEAST_ROWS_PER_TASK = 20_000


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Partial aggregation keeps the shuffle small for hot keys."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``; see :func:`last_per_key`."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def group_by_hashed(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by the keys and an extra ``key_hash`` column, to speed up aggregates over strings or structs.

    Spark uses sort-based aggregation for these, which is fastest when keys differ in their first eight
    bytes. Keys such as ``s3://...`` all share that prefix, so the hash is the leading grouping column.
    """
    return rows.groupBy(F.hash(*keys).alias("key_hash"), *keys)


def skew_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys in ``rows`` across tasks.

    Spark only splits a skewed join that has its own shuffles. A plain join shares its shuffle with an
    adjacent aggregation or join on the same key, which leaves a hot key in a single task. Also joining
    on a hash of the keys, seeded differently for each ``rows`` plan, prevents that shuffle reuse and
    makes long keys sort faster. A side that turns out to be small is still broadcast.
    """
    for key in join_keys:
        if (
            rows.schema[key].dataType.simpleString()
            != other.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"the two sides have different types of {key}, which would hash differently"
            )
    key_aliases = {key: f"other_{key}" for key in join_keys}
    seed = lit(str(rows.semanticHash()))
    same_hash = xxhash64(seed, *key_aliases) == xxhash64(seed, *key_aliases.values())
    same_keys = (col(key) == col(alias) for key, alias in key_aliases.items())
    return rows.join(
        other.withColumnsRenamed(key_aliases), [same_hash, *same_keys], how
    ).drop(*key_aliases.values())


def fan_out_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], per_slice: int = 256
) -> DataFrame:
    """Inner-join where each of ``rows`` may match many rows of ``other``, such as a branch and its tree entries.

    AQE detects skew from a join's input size, so it misses keys that are skewed only in the output.
    A key with more than ``per_slice`` rows is therefore salted into buckets, and its rows in ``other``
    are replicated to each bucket. ``rows`` should be distinct, and cheap to read because they are
    counted eagerly.
    """
    num_buckets = col("slices")
    hot_keys = (
        rows.groupBy(*join_keys)
        .agg(F.ceil(count("*") / per_slice).alias("slices"))
        .filter(num_buckets > 1)
    )
    if hot_keys.isEmpty():
        return skew_join(rows, other, join_keys)
    hot_keys = materialize(hot_keys)
    salted, replicated = (
        skew_join(side, hot_keys, join_keys, "left").fillna(1, ["slices"])
        for side in (rows, other)
    )
    salted = salted.withColumn("salt", pmod(xxhash64(*rows.columns), num_buckets)).drop(
        "slices"
    )
    replicated = replicated.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    ).drop("slices")
    # Force a sort-merge join: a broadcast join would leave all replicas in the task that created them.
    return skew_join(salted, replicated.hint("merge"), [*join_keys, "salt"]).drop(
        "salt"
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise coalesce based on its size."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that caps tasks at ``ROWS_PER_TASK`` rows and uses all cores unless the input is tiny.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory used by ids and IRIs.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _LEAST_ROWS_PER_TASK
    )
    return max(ceil(row_count / ROWS_PER_TASK), parallelism, 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = group_by_hashed(rows, keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in rows.columns)
    )
