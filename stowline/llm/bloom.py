"""Bloom filter stored as a bounded-size broadcast table, used to split rows without shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stowline.storage.workspace import materialize

# Each cell is two longs, capping the broadcast at 16 MB. The false positive rate is about 1% with 5 million keys.
CELLS = 1 << 20

_SHIFTS = (40, 46, 52, 58)


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys`` on the column ``key``.

    Rows with equal keys, including nulls, go to the same output. Adding keys can only move rows to the first output.
    """
    key_hash = xxhash64(key)
    bits = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), _bit_position(key_hash, shift)
        )
        for shift in _SHIFTS
    )
    cell_index = pmod(key_hash, lit(CELLS))
    bitmask = reduce(Column.bitwiseOR, bits)
    cells = materialize(
        keys.groupBy(cell_index.alias("bloom_cell")).agg(
            bit_or(bitmask).alias("bloom_marks")
        )
    )
    joined = rows.join(broadcast(cells), cell_index == cells["bloom_cell"], "left")
    might_contain = cells["bloom_marks"].bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(might_contain).select(rows["*"]), joined.filter(
        ~might_contain
    ).select(rows["*"])


def _bit_position(key_hash: Column, shift: int) -> Column:
    return shiftright(key_hash, shift).bitwiseAND(63).cast("int")
