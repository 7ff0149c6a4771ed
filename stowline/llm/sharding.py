"""Uniform random shuffle into shards of exact sizes, using a single exchange of the rows.

In a uniform permutation, the row counts sent from each input partition to each output range
form a multivariate hypergeometric matrix. Sampling that matrix, permuting each partition, sending
the sampled counts and permuting the received rows therefore makes all permutations equally likely
(Gustedt, "Efficient sampling of random permutations", 2008). Every step uses column expressions.

Each output range is a split of a shard, identified by the ``lane`` column. Shards get enough splits to
keep the cluster busy, so no task has to sort a whole shard. A matrix too large to broadcast uses a
shuffle join instead, which gives the same assignment at the cost of a second exchange.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    xxhash64,
    zip_with,
)

from stowline.llm.hypergeometric import array_sum, multivariate_hypergeometric
from stowline.llm.rows import set_conf_if_unset, unwrap_row, wrap_row
from stowline.operators.keyed import repartition_for_parallelism
from stowline.storage.workspace import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above them.
_INDEX_BITS = 33
# Each matrix cell takes eight bytes in the routing table.
_BROADCAST_CELLS = 1 << 22
_LEGS_PER_ROUTE = 32
_HALVINGS_PER_STAGE = 4


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, from_files: bool = False
) -> DataFrame:
    """Add each row's ``shard`` and its position in it, ``slot``, both zero-based. Shard sizes differ by at most one row.

    Assignment ignores column values, so nulls, long texts and duplicates are treated like any other row.
    With fewer rows than shards, the last shards are empty. The result is deterministic for the same
    files, settings and ``seed``, even when tasks are retried.

    The input is read twice and must be partitioned identically both times, so it is materialized
    first. Set ``from_files`` to skip that step when the input comes directly from a file scan.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = rows.sparkSession
    # Spark sizes file splits by the current number of cores, which changes if an executor is lost.
    set_conf_if_unset(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    )
    source = wrap_row(rows) if from_files else materialize(wrap_row(rows))
    partition_counts = dict(source.groupBy(spark_partition_id()).count().collect())
    sizes = [
        partition_counts.get(partition, 0)
        for partition in range(max(partition_counts, default=0) + 1)
    ]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split_shards, split_starts, split_sizes = _plan_shard_splits(
        sum(sizes), shards, shuffle_partitions
    )

    num_splits = len(split_sizes)
    stride = _LEGS_PER_ROUTE * (max(sizes) // num_splits + 1)
    routing_table = _build_routing_table(
        sample_communication_matrix(spark, sizes, split_sizes, seed), stride, num_splits
    )
    if len(sizes) * num_splits <= _BROADCAST_CELLS:
        routing_table = broadcast(routing_table)
    permuted = (
        source.withColumn("ticket", monotonically_increasing_id())
        .sortWithinPartitions(xxhash64(lit(seed), lit("send"), "ticket"), "ticket")
        .withColumn("ticket", monotonically_increasing_id())
    )
    rank = col("ticket").bitwiseAND((1 << _INDEX_BITS) - 1)
    join_condition = [
        shiftright("ticket", _INDEX_BITS) == col("partition"),
        floor(rank / stride) == col("stretch"),
    ]
    encoded_range = array_min(
        F.filter("legs", lambda encoded: encoded >= rank * num_splits)
    )
    split_id = coalesce(
        encoded_range % num_splits,
        raise_error("the input's partitions changed after they were counted"),
    )
    routed = permuted.join(routing_table, join_condition, "left").select(
        "row", "ticket", split_id.cast("int").alias("lane")
    )

    split_window = Window.partitionBy("lane").orderBy(
        xxhash64(lit(seed), lit("receive"), "ticket"), "ticket"
    )
    return unwrap_row(
        routed.repartitionById(num_splits, "lane"),
        shard=get(_bigint_array_literal(split_shards), "lane").cast("int"),
        slot=get(_bigint_array_literal(split_starts), "lane")
        + row_number().over(split_window)
        - 1,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`shuffle_into_shards` partitioned by shard. Reading files in name order gives slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    spark: SparkSession, sizes: Sequence[int], quotas: Sequence[int], seed: int
) -> DataFrame:
    """Sample a random matrix with the given marginals, returned as the ``counts`` that each ``partition`` sends.

    Row ``i`` sums to ``sizes[i]`` and column ``j`` to ``quotas[j]``. The partitions are bisected recursively
    and each half samples its share of the quotas, so no single node holds the whole matrix. The expected
    time per cell is constant, regardless of its row count.
    """
    width = F.size("sizes")
    midpoint = ceil(width / 2).cast("int")
    left_sizes = F.slice("sizes", 1, midpoint)
    right_sizes = F.slice("sizes", midpoint + 1, width)
    sampling_columns = {
        "front": left_sizes,
        "key": xxhash64(lit(seed), "partition", width),
    }
    left_counts = expr(multivariate_hypergeometric("counts", array_sum("front"), "key"))
    right_counts = zip_with("counts", "share", lambda count, sampled: count - sampled)
    halves = array(
        struct("partition", left_sizes.alias("sizes"), col("share").alias("counts")),
        struct(
            (col("partition") + midpoint).alias("partition"),
            right_sizes.alias("sizes"),
            right_counts.alias("counts"),
        ),
    )
    ranges = spark.range(1, numPartitions=1).select(
        col("id").alias("partition"),
        _bigint_array_literal(sizes).alias("sizes"),
        _bigint_array_literal(quotas).alias("counts"),
    )
    for depth in range((len(sizes) - 1).bit_length()):
        if depth and depth % _HALVINGS_PER_STAGE == 0:
            ranges = repartition_for_parallelism(ranges, "partition")
        ranges = (
            ranges.withColumns(sampling_columns)
            .withColumn("share", left_counts)
            .select(inline(halves))
            .filter(width > 0)
        )
    return ranges.drop("sizes")


def _plan_shard_splits(
    total: int, shards: int, wanted: int
) -> tuple[Sequence[int], ...]:
    """Return the shard, first slot and size of each split as parallel sequences."""
    splits_per_shard = -(-wanted // shards)
    splits = []
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        boundaries = (size * i // splits_per_shard for i in range(splits_per_shard + 1))
        splits += [(shard, start, end - start) for start, end in pairwise(boundaries)]
    return tuple(zip(*splits, strict=True))


def _build_routing_table(matrix: DataFrame, stride: int, num_splits: int) -> DataFrame:
    """Map each bucket of ``stride`` ranks in a partition (``stretch``) to the rank ranges overlapping it (``legs``).

    Each range holds the ranks routed to one split and is encoded as ``last_rank * num_splits + lane``.
    """
    cells = matrix.select(
        "partition", posexplode("counts").alias("lane", "sent")
    ).filter(col("sent") > 0)
    end = F.sum("sent").over(Window.partitionBy("partition").orderBy("lane"))
    rank_ranges = cells.select(
        "partition",
        "lane",
        (end - col("sent")).alias("first_rank"),
        (end - 1).alias("last_rank"),
    )
    buckets = sequence(
        floor(col("first_rank") / stride), floor(col("last_rank") / stride)
    )
    encoded_ranges = collect_list(col("last_rank") * num_splits + col("lane")).alias(
        "legs"
    )
    return (
        rank_ranges.withColumn("stretch", explode(buckets))
        .groupBy("partition", "stretch")
        .agg(encoded_ranges)
    )


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
