"""Exact top-k search within inner-product score windows, batched over many anchors.

By interval arithmetic, an anchor's score against any point in a block's bounding box lies between the sums of the
per-dimension minimum and maximum products. A block is read only for anchors with a window overlapping this interval.
Pruning happens twice: using only the zone maps before any block vectors are shuffled, and again within each task,
where a window narrows once it holds k rows. Anchors are shuffled in groups, once to each stripe they need.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from stowline.llm.vector_blocks import SCORE_LIMIT, Grid, VectorBlocks
from stowline.operators.keyed import repartition_for_parallelism
from stowline.storage.workspace import materialize, materialize_measuring

_FOUND = "place bigint, window_no int, vec_id bigint, score bigint"
_NO_SCORE = -SCORE_LIMIT - 1
_STRIPES_PER_SHELF = 64


def top_k_in_windows(
    index: VectorBlocks, anchors: DataFrame, same_label: bool, count: int
) -> DataFrame:
    """Return the top ``count`` rows per window as (place, window_no, vec_id, score, rank), breaking score ties by id.

    ``anchors`` are rows of the index with a bounded-size ``group`` and a ``windows`` array of inclusive
    (low, high) score ranges. Self-matches are excluded. Candidates must have the anchor's label if
    ``same_label`` is true, and a different label otherwise.
    """
    sorted_anchors = sort_array(
        collect_list(struct("place", "label", "vector", "windows"))
    )
    groups = materialize(anchors.groupBy("group").agg(sorted_anchors.alias("anchors")))
    plan_df, metrics = materialize_measuring(
        plan_reads(index, groups, same_label), stripes=collect_set("stripe")
    )
    blocks_df = index.blocks
    if len(metrics["stripes"]) < index.stripes:
        blocks_df = blocks_df.filter(
            f"stripe IN ({', '.join(map(str, [-1, *metrics['stripes']]))})"
        )
    # A sort-merge join buffers one stripe and emits all of its blocks for each anchor group in turn.
    pairs_df = repartition_for_parallelism(
        plan_df.join(groups, "group"), "stripe"
    ).join(repartition_for_parallelism(blocks_df, "stripe").hint("merge"), "stripe")
    pairs_df = pairs_df.filter(array_contains("wanted", col("block"))).select(
        "group", "anchors", "zone", "members"
    )
    candidates_df = pairs_df.mapInArrow(
        partial(_search_batches, index.grid, same_label, count), _FOUND
    )
    rank = row_number().over(
        Window.partitionBy("place", "window_no").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= count)


def plan_reads(index: VectorBlocks, groups: DataFrame, same_label: bool) -> DataFrame:
    """Return the blocks to read (``wanted``) for each anchor ``group`` and ``stripe`` after zone map pruning."""
    grid = index.grid
    n_buckets = -(-index.stripes // _STRIPES_PER_SHELF)

    def prune_blocks(anchor_lists: pa.Array, zone_lists: pa.Array) -> pa.Array:
        def find_candidate_blocks(
            anchors: pa.StructArray, zones: pa.StructArray
        ) -> np.ndarray:
            return zones.field("block").to_numpy()[
                _TopKWindows(grid, anchors, same_label).meet(zones).any(0)
            ]

        pairs = zip(anchor_lists, zone_lists, strict=True)
        return pa.array(
            [
                find_candidate_blocks(anchors.values, zones.values)
                for anchors, zones in pairs
            ],
            pa.list_(pa.int64()),
        )

    zones_df = index.blocks.groupBy("stripe").agg(
        collect_list(struct("block", "zone.*")).alias("zones")
    )
    replicated_df = groups.withColumn(
        "shelf", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    pairs_df = replicated_df.join(
        zones_df.withColumn("shelf", col("stripe") % n_buckets), "shelf"
    )
    candidate_blocks = arrow_udf(prune_blocks, "array<bigint>").asNondeterministic()(
        "anchors", "zones"
    )
    return pairs_df.select("group", "stripe", candidate_blocks.alias("wanted")).filter(
        size("wanted") > 0
    )


class _TopKWindows:
    """Track the top ``count`` rows seen so far for each score window in a group of anchors."""

    def __init__(
        self, grid: Grid, anchors: pa.StructArray, same_label: bool, count: int = 1
    ):
        self._grid = grid
        self._same_label = same_label
        self._count = count
        self._vectors = grid.decode(anchors.field("vector"))
        self._places, self._labels = (
            anchors.field(name).to_numpy()[:, None] for name in ("place", "label")
        )
        windows = anchors.field("windows")
        self._owners = np.repeat(
            np.arange(len(anchors)), windows.value_lengths().to_numpy()
        )
        self._lows, self._highs = (
            bound.to_numpy()[:, None] for bound in windows.flatten().flatten()
        )
        self._scores = np.full((len(self._owners), count), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def meet(self, zones: pa.StructArray) -> np.ndarray:
        """Return a (window, zone) boolean mask of the zones that may contain a match for each window."""
        lows, highs = (
            self._grid.decode(zones.field(bound)).T for bound in ("lows", "highs")
        )
        positive = np.maximum(self._vectors, 0)
        negative = np.minimum(self._vectors, 0)
        min_scores = positive @ lows + negative @ highs
        max_scores = positive @ highs + negative @ lows
        min_label, max_label = (
            zones.field(bound).to_numpy() for bound in ("least_label", "greatest_label")
        )
        if self._same_label:
            label_mask = (min_label <= self._labels) & (self._labels <= max_label)
        else:
            label_mask = (min_label != self._labels) | (self._labels != max_label)
        anchor_idx = self._owners
        return label_mask[anchor_idx] & (
            np.maximum(min_scores[anchor_idx], self._lows)
            <= np.minimum(max_scores[anchor_idx], self._highs)
        )

    def read(self, zone: pa.StructArray, block_rows: pa.StructArray) -> None:
        """Score a block for the windows that overlap its zone, and raise the lower bound of any full window."""
        window_idx = np.flatnonzero(self.meet(zone))
        if not len(window_idx):
            return
        anchor_idx, inverse_idx = np.unique(
            self._owners[window_idx], return_inverse=True
        )
        scores = (
            self._vectors[anchor_idx] @ self._grid.decode(block_rows.field("vector")).T
        ).astype(np.int64)
        scores[
            (self._labels[anchor_idx] == block_rows.field("label").to_numpy())
            != self._same_label
        ] = _NO_SCORE
        scores[self._places[anchor_idx] == block_rows.field("place").to_numpy()] = (
            _NO_SCORE
        )
        scores = scores[inverse_idx]
        hits = (self._lows[window_idx] <= scores) & (scores <= self._highs[window_idx])
        if len(
            dense_rows := np.flatnonzero(
                np.count_nonzero(hits, axis=1) > 4 * self._count
            )
        ):
            hits[dense_rows] = _top_k_mask(
                np.where(hits[dense_rows], scores[dense_rows], _NO_SCORE), self._count
            )
        rows, columns = np.nonzero(hits)
        self._keep_best(
            window_idx[rows],
            scores[rows, columns],
            block_rows.field("vec_id").to_numpy()[columns],
        )

    def found(self) -> pa.RecordBatch:
        """Return the current top-k rows of every window as a record batch."""
        window_idx, ranks = np.nonzero(self._scores != _NO_SCORE)
        anchor_idx = self._owners[window_idx]
        window_numbers = np.int32(
            window_idx - np.searchsorted(self._owners, anchor_idx)
        )
        columns = (
            self._places[anchor_idx, 0],
            window_numbers,
            self._ids[window_idx, ranks],
            self._scores[window_idx, ranks],
        )
        return pa.record_batch(list(columns), ["place", "window_no", "vec_id", "score"])

    def _keep_best(
        self, window_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        all_windows = np.arange(len(self._owners))
        window_idx = np.append(np.repeat(all_windows, self._count), window_idx)
        scores = np.append(self._scores, scores)
        ids = np.append(self._ids, ids)
        order = np.lexsort((ids, -scores, window_idx))
        top_k_idx = order[
            np.searchsorted(window_idx[order], all_windows)[:, None]
            + np.arange(self._count)
        ]
        self._scores, self._ids = scores[top_k_idx], ids[top_k_idx]
        self._lows = np.maximum(self._lows, self._scores[:, -1:])


def _search_batches(
    grid: Grid, same_label: bool, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for _, group_pairs in groupby(pairs, key=lambda pair: pair["group"][0].as_py()):
        first_pair = next(group_pairs)
        windows = _TopKWindows(grid, first_pair["anchors"].flatten(), same_label, count)
        for pair in chain([first_pair], group_pairs):
            windows.read(pair["zone"], pair["members"].flatten())
        yield windows.found()


def _top_k_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the ``count`` highest scores in each row, breaking ties by lowest index."""
    threshold = np.partition(scores, -count, axis=1)[:, [-count]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied & (np.cumsum(tied, axis=1) <= count - above.sum(axis=1, keepdims=True))
    )
