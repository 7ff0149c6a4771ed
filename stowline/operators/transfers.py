"""Compare object store inventories and plan transfers between them.

An inventory has object_key, size_bytes, checksum and modified_at. It may contain duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from stowline.functions.filter_rules import first_matching_rule, rule_includes
from stowline.functions.paths import enclosing_folders, parent_folder, top_folder
from stowline.functions.text import strip_prefix
from stowline.operators.keyed import group_by_hashed

_METADATA_COLUMNS = ("size_bytes", "checksum", "modified_at")
_SIDES = ("source", "destination")

# Object stores round timestamps differently, so differences below this tolerance are ignored.
_TIME_TOLERANCE_MICROS = 1_000_000


@dataclass(frozen=True)
class TransferOptions:
    """Options that select the objects to transfer. A size mismatch always triggers a transfer.

    For equal sizes, ``checksum`` compares checksums instead of timestamps, and ``ignore_times`` transfers
    unconditionally. ``delete_excluded`` lets a sync delete objects excluded by the filter rules.
    """

    rules: Sequence[str] = ()
    checksum: bool = False
    ignore_times: bool = False
    delete_excluded: bool = False


def remote(objects: DataFrame, location: str) -> DataFrame:
    """Return the inventory of ``bucket`` or ``bucket/folder``, with keys relative to that location."""
    bucket, _, folder = location.partition("/")
    inventory = objects.filter(col("bucket_name") == bucket).drop("bucket_name")
    if not folder:
        return inventory
    prefix = folder.removesuffix("/") + "/"
    folder_objects = inventory.filter(col("object_key").startswith(prefix))
    return folder_objects.withColumn(
        "object_key", strip_prefix(col("object_key"), prefix)
    )


def apply_filter_rules(keys: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Add ``rule_no``, the first rule matching ``object_key``, and the resulting ``included`` flag."""
    matched = keys.withColumn("rule_no", first_matching_rule(col("object_key"), rules))
    return matched.withColumn("included", rule_includes(col("rule_no"), rules))


def plan_transfer(
    source: DataFrame, destination: DataFrame, options: TransferOptions, delete: bool
) -> DataFrame:
    """Assign an ``action`` to each key in either inventory: copy, update, delete, skip or excluded.

    ``delete`` is true for a sync and false for a copy. Rows to transfer have a ``reason``, and the
    ``source`` and ``destination`` structs hold each side's object metadata.
    """
    src, dst = (col(side) for side in _SIDES)
    reason = when(dst.isNull(), "new").when(
        src["size_bytes"] != dst["size_bytes"], "size"
    )
    if options.ignore_times:
        reason = reason.otherwise("forced")
    elif options.checksum:
        reason = reason.when(src["checksum"] != dst["checksum"], "checksum")
    else:
        time_diff_micros = F.abs(
            unix_micros(src["modified_at"]) - unix_micros(dst["modified_at"])
        )
        reason = reason.when(time_diff_micros >= _TIME_TOLERANCE_MICROS, "time")
    included = col("included")
    is_deletable = when(included, src.isNull()).otherwise(lit(options.delete_excluded))
    action = (
        when(lit(delete) & dst.isNotNull() & is_deletable, "delete")
        .when(~included, "excluded")
        .when(col("reason") == "new", "copy")
        .when(col("reason").isNotNull(), "update")
        .otherwise("skip")
    )
    return (
        apply_filter_rules(_align_inventories(source, destination), options.rules)
        .withColumn("reason", when(included & src.isNotNull(), reason))
        .select("object_key", action.alias("action"), "reason", *_SIDES)
    )


def get_transferred_objects(plan: DataFrame) -> DataFrame:
    """Return the source objects that the plan transfers, each with its ``reason``."""
    return plan.dropna(subset="reason").select("object_key", "reason", "source.*")


def get_destination_after_transfer(plan: DataFrame) -> DataFrame:
    """Return the destination inventory after the plan is applied."""
    return (
        plan.select("object_key", _object_after_transfer().alias("object"))
        .dropna()
        .select("object_key", "object.*")
    )


def get_source_after_move(plan: DataFrame) -> DataFrame:
    """Return the excluded source objects. A move removes all others, even those already at the destination."""
    return plan.filter(
        col("source").isNotNull() & (col("action") == "excluded")
    ).select("object_key", "source.*")


def get_move_outcomes(plan: DataFrame) -> DataFrame:
    """Return the move action and resulting object for each key in the destination after a move."""
    is_removed_from_source = col("source").isNotNull() & (col("action") != "excluded")
    action = when(col("action") == "copy", "moved").when(
        col("action") == "update", "replaced"
    )
    return (
        plan.withColumn("object", _object_after_transfer())
        .dropna(subset="object")
        .select(
            "object_key",
            action.when(is_removed_from_source, "already_there")
            .otherwise("untouched")
            .alias("move_action"),
            is_removed_from_source.alias("left_source"),
            "object.*",
            transferred_bytes().alias("transfer_bytes"),
        )
    )


def transferred_bytes() -> Column:
    """Return the number of bytes transferred for a plan row."""
    return when(col("reason").isNotNull(), col("source.size_bytes")).otherwise(0)


def check_transfer(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Compare two inventories and return a ``verdict`` and size for each key in either. Timestamps are ignored."""
    src, dst = (col(side) for side in _SIDES)
    same_checksum = src["checksum"] == dst["checksum"]
    verdict = (
        when(dst.isNull(), "missing_on_destination")
        .when(src.isNull(), "missing_on_source")
        .when((src["size_bytes"] != dst["size_bytes"]) | ~same_checksum, "differ")
        .when(same_checksum, "match")
        .otherwise("match_size_only")
    )
    size = coalesce(src["size_bytes"], dst["size_bytes"])
    return _align_inventories(source, destination).select(
        "object_key", verdict.alias("verdict"), size.alias("size_bytes")
    )


def summarize_transfer_check(check_results: DataFrame) -> DataFrame:
    """Return the object count and total bytes per top-level folder and verdict."""
    return check_results.groupBy(_top_folder(), "verdict").agg(
        count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes")
    )


def compute_folder_sizes(objects: DataFrame) -> DataFrame:
    """Compute the recursive object count and total bytes per bucket and folder; ``''`` is the bucket root.

    Objects are pre-aggregated by parent folder, so only folder totals are exploded per ancestor.
    """
    folder_totals = (
        _deduplicate_objects(objects)
        .groupBy("bucket_name", parent_folder(col("object_key")).alias("folder"))
        .agg(count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    return (
        folder_totals.withColumn("folder", explode(enclosing_folders(col("folder"))))
        .groupBy("bucket_name", "folder")
        .agg(*(F.sum(name).alias(name) for name in ("object_count", "total_bytes")))
    )


def estimate_size_quantiles(
    objects: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate object size percentiles per bucket and top-level folder, with rank error at most 1/accuracy."""
    estimates = percentile_approx(
        "size_bytes", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _deduplicate_objects(objects)
        .groupBy("bucket_name", _top_folder())
        .agg(
            count("*").alias("object_count"),
            F.max("size_bytes").alias("max_bytes"),
            *(
                estimates[i].alias(f"p{percentile}_bytes")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def _object_after_transfer() -> Column:
    retained = when(col("action") != "delete", col("destination"))
    return when(col("reason").isNotNull(), col("source")).otherwise(retained)


def _top_folder() -> Column:
    return top_folder(col("object_key")).alias("top_folder")


def _deduplicate_objects(objects: DataFrame) -> DataFrame:
    return objects.select("bucket_name", "object_key", "size_bytes").distinct()


def _align_inventories(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Full outer join and deduplicate two inventories by key, using a single shuffle with partial aggregation."""
    source_df = source.select("object_key", struct(*_METADATA_COLUMNS).alias("source"))
    destination_df = destination.select(
        "object_key", struct(*_METADATA_COLUMNS).alias("destination")
    )
    combined_df = source_df.unionByName(destination_df, allowMissingColumns=True)
    side_aggs = (first(side, ignorenulls=True).alias(side) for side in _SIDES)
    return group_by_hashed(combined_df, ["object_key"]).agg(*side_aggs).drop("key_hash")
