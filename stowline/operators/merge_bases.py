"""Merge bases and ahead/behind counts of branches relative to a destination branch.

The merge base is a common ancestor that is not the parent of another common ancestor, so clock skew
can't favor an ancestor over its descendant. Timestamps only break ties between such candidates.
"""

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat, lit, struct

from stowline.operators.commit_blocks import BLOCK_SIZE, BlockReachability, search
from stowline.operators.keyed import skew_join
from stowline.storage.workspace import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Origin label for the destination's history. Source labels are prefixed head ids, so the two can't collide.
_DESTINATION_ORIGIN = "destination"
_SOURCE_ORIGIN_PREFIX = "source "
_ORIGIN_KEYS = ["repo", "origin"]
_COMPARISON_SCHEMA = (
    "origin string, length bigint, common bigint, commit_id string, is_tip boolean"
)


def pair_with_destination(branches: DataFrame, destination: str) -> DataFrame:
    """Pair the head of every other branch (``source_id``) with the destination's head (``destination_id``)."""
    is_destination = col("branch_name") == destination
    destinations = branches.filter(is_destination).select(
        "repo", col("commit_id").alias("destination_id")
    )
    sources = branches.filter(~is_destination).withColumnRenamed(
        "commit_id", "source_id"
    )
    return skew_join(sources, destinations, ["repo"])


def find_merge_bases(
    pairs: DataFrame, commits: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``base_id``, ``ahead`` and ``behind`` to the result of :func:`pair_with_destination`.

    Histories are compared block by block and never fully expanded, so a branch yields only a few rows per block.
    """
    sources = pairs.withColumn(
        "origin", concat(lit(_SOURCE_ORIGIN_PREFIX), "source_id")
    )
    heads = sources.select(*_ORIGIN_KEYS, "source_id").union(
        pairs.select("repo", lit(_DESTINATION_ORIGIN), "destination_id")
    )
    block_results = materialize(
        search(
            heads.toDF(*_ORIGIN_KEYS, "commit_id"),
            commits,
            _compare_block_histories,
            _COMPARISON_SCHEMA,
            block_size,
            _DESTINATION_ORIGIN,
        )
    )
    tips = (
        block_results.groupBy(*_ORIGIN_KEYS, "commit_id")
        .agg(bool_and("is_tip").alias("is_tip"))
        .filter("is_tip")
    )
    base_candidates = skew_join(
        tips, commits.select("commit_id", "created_at"), ["commit_id"]
    )
    # Deduplicate, because every search of a block emits the destination's commit count for that block.
    commit_counts = block_results.dropna(subset="length").distinct()
    totals = (
        commit_counts.unionByName(base_candidates, allowMissingColumns=True)
        .groupBy(_ORIGIN_KEYS)
        .agg(
            F.max(struct("created_at", "commit_id"))["commit_id"].alias("base_id"),
            F.sum("length").alias("length"),
            F.sum("common").alias("common"),
        )
    )
    destinations = totals.filter(col("origin") == _DESTINATION_ORIGIN).select(
        "repo", col("length").alias("whole")
    )
    joined = skew_join(
        skew_join(sources, totals, _ORIGIN_KEYS, "left"), destinations, ["repo"], "left"
    ).fillna(0)
    ahead, behind = (
        col(count_col) - col("common") for count_col in ("length", "whole")
    )
    return joined.select(
        *pairs.columns, "base_id", ahead.alias("ahead"), behind.alias("behind")
    )


def _compare_block_histories(block: BlockReachability) -> Iterator[tuple]:
    """Yield each origin's total and common commit counts, base candidates, and ids excluded in other blocks."""
    destination_mask = (
        1 << block.origins.index(_DESTINATION_ORIGIN)
        if _DESTINATION_ORIGIN in block.origins
        else 0
    )
    in_block = {
        commit: mask
        for commit, mask in block.reached.items()
        if commit in block.parents
    }
    common = {
        commit: mask ^ destination_mask
        for commit, mask in in_block.items()
        if mask & destination_mask
    }
    for origin, *counts in zip(
        block.origins, _counts(block, in_block), _counts(block, common), strict=True
    ):
        yield origin, *counts, None, None
    superseded: dict[str, int] = {}
    for commit, mask in common.items():
        for parent in block.parents[commit]:
            superseded[parent] = superseded.get(parent, 0) | mask
    for commit, mask in common.items():
        yield from (
            (origin, None, None, commit, True)
            for origin in block.named(mask & ~superseded.get(commit, 0))
        )
    for commit in superseded.keys() - in_block.keys():
        yield from (
            (origin, None, None, commit, False)
            for origin in block.named(superseded[commit])
        )


def _counts(block: BlockReachability, origin_masks: dict[str, int]) -> list[int]:
    """Count how many of the given commits are reachable from each origin."""
    counts = np.zeros(len(block.origins), np.int64)
    for mask, commit_count in Counter(origin_masks.values()).items():
        packed = np.frombuffer(mask.to_bytes(len(counts) // 8 + 1, "little"), np.uint8)
        counts += np.unpackbits(
            packed, count=len(counts), bitorder="little"
        ) * np.int64(commit_count)
    return counts.tolist()
