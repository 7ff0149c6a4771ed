"""Near-duplicate detection with SimHash, using pivot distance tables to prune candidate pairs.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference of
their distances to any third one. Each fingerprint gets a table of distances to many fixed pivots, a pair
is pruned if its tables differ too much in any coordinate, and only the remaining pairs are verified.

Comparisons run within buckets (the ``cell`` column), which distributes the search across the cluster.
Fingerprints within d bits differ in at most d of their bit blocks, so bucketing on every combination of
all but d blocks misses no match. Tasks return a spanning forest of their matches rather than
all pairs.

A large group of near duplicates skews some buckets. These are first searched in slices of bounded size,
which already connects nearly all of the group. Only members outside a bucket's largest group must then
be compared with the other slices, so the work is linear rather than quadratic in the group's size.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    to_json,
    when,
    xxhash64,
)

from stowline.llm.batches import apply_text_udf
from stowline.llm.rows import document_key, text_or_empty, unwrap_row, wrap_row
from stowline.operators.graphs import connected_components
from stowline.operators.keyed import skew_join, repartition_for_parallelism
from stowline.storage.workspace import materialize, materialize_measuring

_SHINGLE_SEED = 42
_PIVOTS = 32
_TYPICAL_CELL = 64
_SLICE_ROWS = 512
_STRETCH_BYTES = 1 << 18
_GAP = re.compile(rb"\s")


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint whose bits are those set in more than half of the shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and repeated shingles count each time.
    A text shorter than ``shingle_words`` is a single shingle, and one without words has fingerprint zero.
    Long texts are processed in chunks to keep memory overhead low.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_text_udf(
        lambda texts: [
            _compute_fingerprint(content, shingle_words) for content in texts
        ],
        "bigint",
        text,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits are connected. ``component_id`` is the smallest
    ID in the connected component, and is null only if all its IDs are. Texts without words form one group.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first_key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest ID, with ties broken by content.

    Only the keys of dropped or duplicated rows are joined to the documents, and only the text of
    duplicated rows is aggregated.
    """
    is_retained = (col("key") == col("first_key")).alias("stays")
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", is_retained)
        .count()
    )
    duplicate_keys, metrics = materialize_measuring(
        key_counts.filter("NOT stays OR count > 1"), repeated=count_if("stays")
    )
    rows = wrap_row(docs, key=document_key())
    deduplicated = skew_join(rows, duplicate_keys, ["key"], "left_anti")
    if metrics["repeated"]:
        tied_rows = skew_join(
            rows, duplicate_keys.filter("stays"), ["key"], "left_semi"
        )
        tiebreaker = to_json(col("row").dropFields("text"))
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("key").agg(min_by("row", tiebreaker).alias("row"))
        )
    return unwrap_row(deduplicated)


def cluster_fingerprints(
    fingerprints: DataFrame,
    count: int,
    max_distance: int,
    slice_rows: int = _SLICE_ROWS,
) -> DataFrame:
    """Cluster ``count`` distinct fingerprints, omitting singletons. ``group`` is the cluster's smallest fingerprint."""
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be from 0 to 16")
    masks = _build_bucket_masks(count, max_distance)
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    members = fingerprints.select("fingerprint", explode(buckets).alias("cell"))
    skewed_buckets = (
        members.groupBy("cell")
        .agg(ceil(F.count("*") / slice_rows).alias("slices"))
        .filter("slices > 1")
    )
    skewed_buckets, metrics = materialize_measuring(skewed_buckets, cells=F.count("*"))
    own_slice = _slice_id(coalesce("slices", lit(1)))
    groups = _find_components(
        _find_edges(
            skew_join(members, skewed_buckets, ["cell"], "left"),
            own_slice,
            own_slice,
            max_distance,
        )
    )
    if not metrics["cells"]:
        return groups
    groups = materialize(groups)
    skewed_members = skew_join(members, skewed_buckets, ["cell"], "left_semi").join(
        groups, "fingerprint", "left"
    )
    tiles = _tile_skewed_buckets(
        materialize(
            skewed_members.withColumn("group", coalesce("group", "fingerprint"))
        ),
        slice_rows,
    )
    return _find_components(
        _find_edges(tiles, col("own"), col("other"), max_distance).union(groups)
    )


def _tile_skewed_buckets(skewed_members: DataFrame, slice_rows: int) -> DataFrame:
    """Pair each member's ``own`` slice with every ``other`` slice to compare, skipping pairs within the largest group."""
    group_sizes = skewed_members.groupBy("cell", "group").count()
    main_groups = group_sizes.groupBy("cell").agg(
        F.max(struct("count", "group"))["group"].alias("main"),
        ceil(F.max("count") / slice_rows).alias("main_slices"),
        ceil((F.sum("count") - F.max("count")) / slice_rows).alias("stray_slices"),
    )
    is_main = col("group") == col("main")
    main_slices = col("main_slices")
    residual_slices = col("stray_slices")
    own_slice = when(is_main, residual_slices + _slice_id(main_slices)).otherwise(
        _slice_id(residual_slices)
    )
    other_slices = sequence(
        lit(0), residual_slices + when(is_main, 0).otherwise(main_slices) - 1
    )
    return skew_join(
        skewed_members, main_groups.filter(residual_slices > 0), ["cell"]
    ).select(
        "cell",
        "fingerprint",
        own_slice.alias("own"),
        explode(other_slices).alias("other"),
    )


def _slice_id(num_slices: Column) -> Column:
    return pmod(xxhash64("cell", "fingerprint"), num_slices)


def _find_edges(
    members: DataFrame, own_slice: Column, other: Column, max_distance: int
) -> DataFrame:
    """Return spanning forest edges for the matches within each tile, a pair of slices from one bucket."""
    tiles = members.select(
        xxhash64("cell", least(own_slice, other), greatest(own_slice, other)).alias(
            "tile"
        ),
        signum(own_slice - other).cast("tinyint").alias("side"),
        "fingerprint",
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(*columns, max_distance)
            for columns in _rebatch_by_tile(batches)
        )

    return (
        repartition_for_parallelism(tiles, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_tile_edges, "source bigint, target bigint")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select(
        col("node").alias("fingerprint"), col("component").alias("group")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the smallest key in its group as ``first_key``."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    keyed = materialize(docs.select(document_key().alias("key"), fingerprint))
    fingerprints = keyed.groupBy("fingerprint").agg(F.min("key").alias("key"))
    fingerprints, metrics = materialize_measuring(fingerprints, count=F.count("*"))
    fingerprints = fingerprints.join(
        cluster_fingerprints(fingerprints, metrics["count"], max_distance),
        "fingerprint",
        "left",
    )
    fingerprints = materialize(
        fingerprints.withColumn("group", coalesce("group", "fingerprint"))
    )
    first_keys = fingerprints.groupBy("group").agg(F.min("key").alias("first_key"))
    return skew_join(
        keyed,
        skew_join(fingerprints.drop("key"), first_keys, ["group"]),
        ["fingerprint"],
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles = 0, 0
    for words in _iter_word_chunks(text, shingle_words):
        shifted_words = (
            words[offset:] for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])


def _iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield the words in one or more chunks, overlapping so that each shingle falls in exactly one chunk."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = (
            whitespace.end()
            if (whitespace := _GAP.search(text, start + _STRETCH_BYTES))
            else len(text)
        )
        words = words + text[start:end].lower().split()
        start = end
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words


def _build_bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return a bit mask for each combination of blocks. Larger inputs use more blocks to keep buckets small."""
    matching_blocks = 2
    while (
        matching_blocks < 6
        and count >> (64 * matching_blocks // (matching_blocks + max_distance))
        > _TYPICAL_CELL
    ):
        matching_blocks += 1
    num_blocks = matching_blocks + max_distance
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    block_masks = [sum(bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        sum(combination) for combination in combinations(block_masks, matching_blocks)
    ]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence[np.ndarray]]:
    """Regroup batches sorted by tile into column arrays, without splitting any tile."""
    buffered = []
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if buffered:
            columns = [
                np.concatenate(pair) for pair in zip(buffered, columns, strict=True)
            ]
        last_tile_start = np.searchsorted(columns[0], columns[0][-1])
        if last_tile_start:
            yield [column[:last_tile_start] for column in columns]
        buffered = [column[last_tile_start:] for column in columns]
    if buffered:
        yield buffered


def _build_spanning_forest(
    tiles: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of the matches within tiles. Rows on the same non-zero side are compared in another tile."""
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    bits = unique_fingerprints.view(np.uint64)
    pivots = np.random.default_rng(0).integers(0, 1 << 64, _PIVOTS, np.uint64)
    pivot_distances = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)

    # Sort by tile and distance to the first pivot so that each row's candidates immediately follow it.
    sort_keys = (
        np.unique(tiles, return_inverse=True)[1] * 128 + pivot_distances[nodes, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    nodes = nodes[order]
    sides = sides[order]
    rows = np.arange(len(sort_keys))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - rows - 1
    )
    roots = np.arange(len(unique_fingerprints))
    for offset in range(1, candidate_counts.max() + 1):
        rows = rows[candidate_counts[rows] >= offset]
        left, right = nodes[rows], nodes[rows + offset]
        needs_comparison = (roots[left] != roots[right]) & (
            sides[rows] * sides[rows + offset] <= 0
        )
        left = left[needs_comparison]
        right = right[needs_comparison]
        passes_pivot_filter = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[passes_pivot_filter]
        right = right[passes_pivot_filter]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "source": unique_fingerprints[has_parent],
            "target": unique_fingerprints[roots[has_parent]],
        }
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair and return every node's root, the smallest node in its component."""
    while (roots[left] != roots[right]).any():
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
