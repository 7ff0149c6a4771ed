"""Near-duplicate detection for datasets, such as forks and copies.

The search is exact. It uses the prefix filter for set similarity joins (Bayardo, Ma and Srikant,
2007; Xiao, Wang, Lin and Yu, 2008): with every set ordered by ascending hash frequency, two similar
sets must share a hash in their prefixes. Content common to many datasets, such as the empty
file, therefore counts towards similarity without making every pair of them a candidate.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from stowline.operators.keyed import fan_out_join, skew_join
from stowline.operators.ordering import with_group_row_number
from stowline.storage.workspace import materialize

_COPIES_PER_BLOCK = 1000


def find_similar_datasets(files: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return all dataset pairs whose ``file_hash`` sets have a Jaccard similarity of at least ``threshold``.

    Datasets with identical content are deduplicated before the search and expanded again in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    dataset_hashes = materialize(files.select("dataset", "file_hash").distinct())
    duplicate_groups = materialize(_group_identical_datasets(dataset_hashes))
    representatives = duplicate_groups.filter(col("dataset") == col("original"))
    hash_sets = skew_join(
        dataset_hashes, representatives.select("dataset", "size"), ["dataset"]
    )
    self_pairs = representatives.filter(col("copy_count") > 1).select(
        "dataset", "original", lit(1.0)
    )
    similar_pairs = _find_similar_sets(
        hash_sets, Fraction(threshold).limit_denominator(10_000)
    ).union(self_pairs)
    return _expand_duplicate_pairs(similar_pairs, duplicate_groups)


def _group_identical_datasets(dataset_hashes: DataFrame) -> DataFrame:
    """Return each dataset's set size and representative: the minimum dataset with the same 128-bit fingerprint."""
    fingerprint_parts = [bit_xor(xxhash64(lit(seed), "file_hash")) for seed in (1, 2)]
    fingerprints = dataset_hashes.groupBy("dataset").agg(
        count("*").alias("size"),
        concat_ws(":", *fingerprint_parts).alias("fingerprint"),
    )
    groups = fingerprints.groupBy("fingerprint", "size").agg(
        F.min("dataset").alias("original"), count("*").alias("copy_count")
    )
    return skew_join(fingerprints, groups, ["fingerprint", "size"]).drop("fingerprint")


def _find_similar_sets(hash_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``small``, ``large`` and ``similarity`` for each pair of distinct sets that meets the threshold."""
    frequencies = hash_sets.groupBy("file_hash").agg(count("*").alias("holders"))
    shared = skew_join(hash_sets, frequencies.filter(col("holders") > 1), ["file_hash"])
    # A hash's rank by descending frequency is an upper bound on the overlap when it is the rarest matching hash.
    shared = materialize(
        with_group_row_number(
            shared, ["dataset"], [desc("holders"), "file_hash"], "at_most"
        )
    )

    def meets_ratio(count_col: str, min_ratio: Fraction, total: str | Column) -> Column:
        total = col(total) if isinstance(total, str) else total
        return col(count_col) * min_ratio.denominator >= total * min_ratio.numerator

    def select_prefix(side: str, min_ratio: Fraction = Fraction(0)) -> DataFrame:
        prefix = shared.filter(meets_ratio("at_most", min_ratio, "size"))
        return prefix.select("dataset", "size", "file_hash").toDF(
            side, f"{side}_size", "file_hash"
        )

    is_ordered_pair = (col("small_size") < col("large_size")) | (
        (col("small_size") == col("large_size")) & (col("small") < col("large"))
    )
    candidates = (
        fan_out_join(
            select_prefix("small", 2 * threshold / (1 + threshold)),
            select_prefix("large", threshold),
            ["file_hash"],
        )
        .filter(is_ordered_pair & meets_ratio("small_size", threshold, "large_size"))
        .drop("file_hash")
        .distinct()
    )
    probes = skew_join(candidates, select_prefix("small").drop("small_size"), ["small"])
    matches = skew_join(
        probes,
        select_prefix("large").drop("large_size"),
        ["large", "file_hash"],
        "left_semi",
    )
    overlaps = matches.groupBy(*candidates.columns).agg(count("*").alias("in_both"))
    union_size = col("small_size") + col("large_size") - col("in_both")
    return overlaps.filter(meets_ratio("in_both", threshold, union_size)).select(
        "small", "large", (col("in_both") / union_size).alias("similarity")
    )


def _expand_duplicate_pairs(
    similar_pairs: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Expand representative pairs to all duplicates, splitting large groups into blocks to avoid skew."""
    block_no = pmod(xxhash64("dataset"), ceil(col("copy_count") / _COPIES_PER_BLOCK))
    blocks = duplicate_groups.groupBy("original", block_no).agg(
        collect_list("dataset").alias("members")
    )
    for side in ("small", "large"):
        members = blocks.select("original", "members").toDF(side, f"{side}_block")
        similar_pairs = skew_join(similar_pairs, members, [side]).hint("rebalance")
    pairs = similar_pairs.withColumn("one", explode("small_block")).withColumn(
        "other", explode("large_block")
    )
    return pairs.filter(
        (col("small") != col("large")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("first_dataset"),
        greatest("one", "other").alias("second_dataset"),
        "similarity",
    )
