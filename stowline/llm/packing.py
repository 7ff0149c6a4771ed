"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into pools of bounded size, so each pool reflects the length distribution of
the corpus. A task packs each pool by bin completion, starting from the best-fit solution. This leaves
one partially filled sequence per pool, and the pieces of those sequences are pooled and repacked.
"""

import math
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stowline.llm.bin_completion import pack_bins
from stowline.llm.rows import unwrap_row, wrap_row
from stowline.operators.keyed import repartition_for_parallelism
from stowline.storage.workspace import materialize_measuring

_PLACEMENT_SCHEMA = (
    "ticket bigint, length bigint, sequence_id bigint, offset bigint, is_loose boolean"
)


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = 4096, steps_per_piece: int = 50
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laying out each sequence contiguously from 0.

    The total ``length`` of a sequence is at most ``capacity``. Every row is assigned exactly once, including
    duplicates and rows of equal length; null or zero lengths use no capacity. The search for each pool
    stops when its packing is proven optimal or the ``steps_per_piece`` budget is exhausted.
    """
    keyed_df = wrap_row(
        pieces, ticket=monotonically_increasing_id(), length=coalesce("length", lit(0))
    )
    keyed_df, metrics = materialize_measuring(
        keyed_df, count=count("*"), unfit=count_if(~col("length").between(0, capacity))
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have a length outside 0 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, steps_per_piece * max(len(pool), pool_size))

    placements_df = _pack_in_pools(
        keyed_df, metrics["count"], pool_size, pack_pool
    ).drop("length")
    return unwrap_row(
        keyed_df.join(placements_df, "ticket"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    return grouped_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_in_pools(
    keyed_df: DataFrame, n_pieces: int, pool_size: int, pack_pool: Callable
) -> DataFrame:
    n_pools = max(math.ceil(n_pieces / pool_size), 1)
    pool_id = pmod(xxhash64("ticket", lit(n_pieces)), lit(n_pools)).alias("pool")
    placements_df = (
        repartition_for_parallelism(
            keyed_df.select("ticket", "length", pool_id), "pool"
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )
    if n_pools == 1:
        return placements_df
    needs_repack = col("is_loose")
    is_first = col("ticket") == col("sequence_id")
    placements_df, underfilled_counts = materialize_measuring(
        placements_df,
        pieces=count_if(needs_repack),
        sequences=count_if(needs_repack & is_first),
    )
    if 2 * underfilled_counts["pieces"] > n_pieces:
        return placements_df
    repacked_df = _pack_in_pools(
        placements_df.filter(needs_repack),
        underfilled_counts["pieces"],
        pool_size,
        pack_pool,
    )
    repacked_df, repacked_counts = materialize_measuring(
        repacked_df, sequences=count_if(is_first)
    )
    return (
        placements_df.filter(~needs_repack).union(repacked_df)
        if repacked_counts["sequences"] < underfilled_counts["sequences"]
        else placements_df
    )


def _pack_pool(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one pool. Each sequence uses its first piece's ``ticket`` as its id, so pools need no coordination."""
    pool = pool.sort_by("ticket")
    ids_by_length: dict[int, list[int]] = {}
    for piece_id, length in zip(
        pool["ticket"].to_pylist(), pool["length"].to_pylist(), strict=True
    ):
        ids_by_length.setdefault(length, []).append(piece_id)
    sequences = pack_bins(
        [length for length in pool["length"].to_pylist() if length], capacity, max_steps
    ) or [[]]
    sequences[0] += [0] * len(ids_by_length.get(0, ()))
    shortest_sequence = min(sequences, key=sum)
    placements = []
    for lengths in sequences:
        piece_ids = [ids_by_length[length].pop() for length in lengths]
        for piece_id, length, offset in zip(
            piece_ids, lengths, accumulate(lengths, initial=0), strict=False
        ):
            placements.append(
                (piece_id, length, piece_ids[0], offset, lengths is shortest_sequence)
            )
    columns = [pa.array(column) for column in zip(*placements, strict=True)]
    return pa.table(
        columns, names=["ticket", "length", "sequence_id", "offset", "is_loose"]
    )
