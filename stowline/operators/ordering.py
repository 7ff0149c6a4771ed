"""Consecutive row numbering in sort order, without moving a table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from stowline.operators.keyed import skew_join
from stowline.storage.workspace import materialize

SortOrder = Sequence[str | Column]

# monotonically_increasing_id() stores the row index in these low bits and the partition id above them.
_INDEX_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1.

    Rows are range-sorted and materialized with their index within each partition. Partition row
    counts then give each partition's starting offset. Materializing the indexes keeps the
    numbering stable across task retries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return sorted_df.withColumn(
        output_col,
        get(offset_array, partition_id)
        + col(output_col).bitwiseAND((1 << _INDEX_BITS) - 1),
    )


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, but allow a group to span partitions.

    The ``group_cols`` columns must not contain nulls.
    """
    numbered = with_global_row_number(df, [*group_cols, *order_by], output_col)
    group_starts = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("group_start")
    )
    row_number = col(output_col) - col("group_start") + 1
    return (
        skew_join(numbered, group_starts, group_cols)
        .withColumn(output_col, row_number)
        .drop("group_start")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows, numbered from 1.

    For small limits Spark applies the group limit before the shuffle, so a window is safe.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= group_limit_threshold:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn(output_col, F.row_number().over(window))
    else:
        ranked = with_group_row_number(df, group_cols, order_by, output_col)
    return ranked.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("int")
    )


def page(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    page_size: int,
    prefix: str = "",
    after: str | None = None,
) -> DataFrame:
    """Return each group's first ``page_size`` rows whose key starts with ``prefix`` and is greater than ``after``.

    Adds ``item_no`` and ``has_more``. To paginate through all keys, pass each page's last key as ``after``.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    df = df.filter(col(key_col).startswith(prefix))
    if after is not None:
        df = df.filter(col(key_col) > after)
    with_lookahead = top_n_per_group(
        df, group_cols, [key_col], page_size + 1, "item_no"
    )
    has_more = F.max("item_no").over(Window.partitionBy(*group_cols)) > page_size
    return with_lookahead.withColumn("has_more", has_more).filter(
        col("item_no") <= page_size
    )
