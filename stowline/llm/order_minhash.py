"""Order MinHash: signatures whose similarity decreases as the edit distance between two texts grows.

Each k-mer (``k`` consecutive words) is tagged with its occurrence number to account for repeats.
For each hash function, the k-mers with the smallest hashes are selected, sorted by text position
and hashed as a tuple to account for order (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019). Implemented entirely with column expressions.

The hash functions are rotations of a single hash ring. Each gives a uniformly random permutation
of the k-mers, and all of them share one sort.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stowline.llm.rows import text_or_empty

# Each k-mer is packed into a long for sorting: its hash in the high bits, its 1-based position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_WORD_PATTERN = r"(?<!\S)\S{1,48}+(?!\S)|\S"


def with_signature(
    rows: DataFrame,
    text: str = "text",
    name: str = "signature",
    k: int = 5,
    tuple_size: int = 2,
    hashes: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Add the signature of column ``text`` as column ``name``, an integer array of length ``hashes``.

    Tokenization splits on whitespace and is case-sensitive. Runs of more than 48 characters, as in scripts
    without spaces, are split into single characters. A text of fewer than ``k`` words is one k-mer, so null,
    empty and blank texts share one signature. The cost is O(n log n) for n words, and partitioning
    is preserved.
    """
    if min(k, tuple_size, hashes) < 1:
        raise ValueError("k, tuple_size and hashes must be positive")
    temp_columns: dict[str, Column] = {}

    def add_temp_column(expr: Column) -> Column:
        """Register a temporary column. Each is referenced more than once, so Spark won't inline it into a lambda."""
        temp_name = f"step_{uuid.uuid4().hex}"
        temp_columns[temp_name] = expr
        return col(temp_name)

    origins = lit(
        [
            ((i << _POSITION_BITS) // hashes - (1 << _POSITION_BITS - 1))
            << _POSITION_BITS
            for i in range(hashes)
        ]
    )
    word_hashes = add_temp_column(
        transform(
            regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0),
            lambda word: xxhash64(word),
        )
    )
    kmer_positions = sequence(lit(1), greatest(size(word_hashes) - k + 1, lit(1)))
    kmers = add_temp_column(
        transform(
            kmer_positions,
            lambda pos: _pack_hash_and_position(
                xxhash64(F.slice(word_hashes, pos, k)), pos
            ),
        )
    )
    sorted_kmers = add_temp_column(sort_array(kmers))
    run_starts = add_temp_column(
        F.filter(
            _indexes(sorted_kmers), lambda index: _is_run_start(sorted_kmers, index)
        )
    )
    ring = add_temp_column(
        sort_array(_rehash_with_occurrence(sorted_kmers, run_starts, seed))
    )
    ring_with_origins = add_temp_column(sort_array(concat(ring, origins)))
    origin_indexes = F.filter(
        _indexes(ring_with_origins),
        lambda index: ring_with_origins[index].bitwiseAND(_POSITION_MASK) == 0,
    )

    def hash_tuple(origin_index: Column, hash_index: Column) -> Column:
        min_entries = (
            ring[(origin_index - hash_index + offset) % size(kmers)]
            for offset in range(tuple_size)
        )
        positions = sort_array(
            array(
                *(entry.bitwiseAND(_POSITION_MASK).cast("int") for entry in min_entries)
            )
        )
        return F.hash(
            hash_index,
            transform(
                positions, lambda pos: shiftright(kmers[pos - 1], _POSITION_BITS)
            ),
        )

    for temp_name, expr in temp_columns.items():
        rows = rows.withColumn(temp_name, expr)
    return rows.withColumn(name, transform(origin_indexes, hash_tuple)).drop(
        *temp_columns
    )


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of positions at which two signatures match, from 0 to 1."""
    matches = F.filter(
        zip_with(signature, other, lambda left, right: left == right),
        lambda is_equal: is_equal,
    )
    return size(matches) / size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per value."""
    digits = transform(
        signature, lambda value: lpad(F.hex(value.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _rehash_with_occurrence(
    sorted_kmers: Column, run_starts: Column, seed: int
) -> Column:
    """Rehash k-mers with their occurrence numbers. ``run_starts`` holds the first index of each distinct k-mer."""

    def enumerate_run(start: Column, run_index: Column) -> Column:
        return sequence(
            lit(0),
            coalesce(get(run_starts, run_index + 1), size(sorted_kmers)) - start - 1,
        )

    def rehash(entry: Column, occurrence: Column) -> Column:
        return _pack_hash_and_position(
            xxhash64(entry.bitwiseAND(~_POSITION_MASK) + occurrence, lit(seed)),
            entry.bitwiseAND(_POSITION_MASK),
        )

    without_repeats = transform(sorted_kmers, lambda entry: rehash(entry, lit(0)))
    with_repeats = zip_with(
        sorted_kmers, flatten(transform(run_starts, enumerate_run)), rehash
    )
    return when(size(run_starts) == size(sorted_kmers), without_repeats).otherwise(
        with_repeats
    )


def _is_run_start(sorted_kmers: Column, index: Column) -> Column:
    return (index == 0) | (
        shiftright(
            sorted_kmers[index].bitwiseXOR(get(sorted_kmers, index - 1)), _POSITION_BITS
        )
        != 0
    )


def _indexes(values: Column) -> Column:
    return sequence(lit(0), size(values) - 1)


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)
