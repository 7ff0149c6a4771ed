"""Path range digests, used to skip unchanged ranges when comparing large trees.

Paths are bucketed into ranges by the low bits of their hash, with enough ranges to keep each small. A range's digest
is the sum of its objects' 128-bit hashes, so it is aggregated map-side and no tree is sorted or shuffled.
Digests also roll up into coarser ranges, which allows comparing trees of different sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    ceil,
    col,
    collect_set,
    greatest,
    isnull,
    lit,
    log2,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from stowline.operators.keyed import fan_out_join, skew_join
from stowline.storage.saved_tables import Bucketing, SavedTables
from stowline.storage.workspace import materialize

_BRANCH_KEYS = ["repo", "branch_name"]
# Store a digest as four sums of 32-bit lanes to avoid overflow.
_DIGEST_COLUMNS = [f"lane_{i}" for i in range(4)]
_DIGEST_SCHEMA = "commit_id string, ranges bigint, range_no bigint, " + ", ".join(
    f"{lane} bigint" for lane in _DIGEST_COLUMNS
)
_TABLE = "range_digests"
_BUCKETING = Bucketing("commit_id", 32 << 20)


@dataclass(frozen=True)
class RangeChanges:
    """Comparison result: ``branches`` holds each branch's range count, ``changed`` each changed ``range_no``."""

    branches: DataFrame
    changed: DataFrame

    def touched(self, objects: DataFrame) -> DataFrame:
        """Return the objects in changed ranges. ``objects`` must already be joined to ``branches``."""
        return self._filter(objects, "left_semi")

    def untouched(self, objects: DataFrame) -> DataFrame:
        """Return the objects in unchanged ranges, the complement of :meth:`touched`."""
        return self._filter(objects, "left_anti")

    def _filter(self, objects: DataFrame, how: str) -> DataFrame:
        bucketed = objects.withColumn(
            "range_no", pmod(xxhash64("object_path"), "ranges")
        )
        return skew_join(bucketed, self.changed, [*_BRANCH_KEYS, "range_no"], how).drop(
            "range_no"
        )


@dataclass(frozen=True)
class RangeDigests:
    """Range digests of the trees in ``objects``, with at most about ``range_paths`` paths per range.

    Trees with fewer than ``least_paths`` paths are cheaper to compare directly and get no digests. Trees are
    immutable, so with ``saved`` tables each tree's digests are computed only once.
    """

    objects: DataFrame
    saved: SavedTables | None = None
    range_paths: int = 256
    least_paths: int = 4096

    def changes(
        self, branches: DataFrame, side: str, other_sides: Sequence[str]
    ) -> RangeChanges | None:
        """Find the ranges in which each branch's ``<side>_id`` tree may differ from all its ``<other_side>_id`` trees.

        Return None if no tree has digests, in which case nothing can be skipped.
        """
        sides = [side, *other_sides]
        commit_ids = array(*(f"{name}_id" for name in sides))
        trees = branches.select(
            *_BRANCH_KEYS, posexplode(commit_ids).alias("side_no", "commit_id")
        ).dropna(subset="commit_id")
        digests = self._of(trees.select("commit_id"))
        if digests is None:
            return None
        digested_trees = skew_join(
            trees, digests.select("commit_id", "ranges").distinct(), ["commit_id"]
        )
        range_counts = digested_trees.groupBy(_BRANCH_KEYS).agg(
            F.min("ranges").alias("ranges"), collect_set("side_no").alias("known")
        )
        range_counts = materialize(
            range_counts.filter(array_contains("known", 0) & (size("known") > 1))
        )

        def sum_digests(side_no: int) -> Column:
            return array(
                *(
                    F.sum(when(col("side_no") == side_no, col(lane)).otherwise(0))
                    for lane in _DIGEST_COLUMNS
                )
            )

        digest_matches = array(
            *(
                array_contains("known", i) & (sum_digests(i) == sum_digests(0))
                for i in range(1, len(sides))
            )
        )
        changed_ranges = (
            fan_out_join(
                trees.join(range_counts, _BRANCH_KEYS),
                digests.drop("ranges"),
                ["commit_id"],
            )
            .groupBy(
                *_BRANCH_KEYS,
                "known",
                (col("range_no") % col("ranges")).alias("range_no"),
            )
            .agg(array_max(digest_matches).alias("is_alike"))
            .filter(~col("is_alike"))
        )
        full_tree_ranges = branches.join(
            range_counts, _BRANCH_KEYS, "left_anti"
        ).select(*_BRANCH_KEYS, lit(0))
        return RangeChanges(
            materialize(
                branches.join(range_counts.drop("known"), _BRANCH_KEYS, "left").fillna(
                    1, ["ranges"]
                )
            ),
            materialize(
                changed_ranges.select(*_BRANCH_KEYS, "range_no").union(full_tree_ranges)
            ),
        )

    def _of(self, commit_ids: DataFrame) -> DataFrame | None:
        saved_digests = None
        if self.saved and _TABLE in self.saved:
            saved_digests = self.saved.read(
                _TABLE, _DIGEST_SCHEMA, self.saved.buckets_of(commit_ids)
            )
            commit_ids = commit_ids.join(
                saved_digests.select("commit_id").distinct(), "commit_id", "left_anti"
            )
        tree_sizes = (
            self.objects.groupBy("commit_id")
            .count()
            .filter(col("count") >= self.least_paths)
        )
        range_count = F.pow(
            lit(2), greatest(ceil(log2(col("count") / self.range_paths)), lit(0))
        )
        large_trees = tree_sizes.join(commit_ids.distinct(), "commit_id").select(
            "commit_id", range_count.cast("bigint").alias("ranges")
        )
        if large_trees.isEmpty():
            return saved_digests
        new_digests = _compute_range_digests(self.objects, materialize(large_trees))
        if not self.saved:
            return materialize(new_digests)
        new_digests = self.saved.append(_TABLE, new_digests)
        self.saved.compact(_TABLE, _DIGEST_SCHEMA, bucketing=_BUCKETING)
        return (
            new_digests if saved_digests is None else saved_digests.union(new_digests)
        )


def _compute_range_digests(objects: DataFrame, trees: DataFrame) -> DataFrame:
    # Spark's hash functions skip nulls, so include explicit null flags.
    hash_inputs = (
        "object_path",
        isnull("checksum"),
        "checksum",
        isnull("size_bytes"),
        "size_bytes",
    )
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
    lanes = (
        lane
        for hash64 in hashes
        for lane in (shiftrightunsigned(hash64, 32), hash64.bitwiseAND(0xFFFFFFFF))
    )
    hashed = objects.select("commit_id", xxhash64("object_path"), *lanes).toDF(
        "commit_id", "path_hash", *_DIGEST_COLUMNS
    )
    by_range = skew_join(hashed, trees, ["commit_id"]).groupBy(
        "commit_id", "ranges", pmod("path_hash", "ranges").alias("range_no")
    )
    return by_range.agg(*(F.sum(lane).alias(lane) for lane in _DIGEST_COLUMNS))
