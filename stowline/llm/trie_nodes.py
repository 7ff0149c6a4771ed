"""Assign collision-free integer ids to the nodes of a distributed trie.

Iterating over sorted words traverses a trie depth first, so a single stack can assign node ids. The words
are range-partitioned into blocks by a few sampled splitters. A prefix that occurs in two blocks is also a
prefix of the splitter between them, so only the small trie of splitters needs ids shared by all blocks.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructType

from stowline.llm.batches import apply_text_udf

# An id encodes its block above these low bits. Block 0 is reserved for the splitter trie.
_BLOCK_BITS = 40
_SAMPLES_PER_BLOCK = 16
# Any string is a valid splitter, so samples are truncated. This can skew block sizes but doesn't affect correctness.
_SPLITTER_LENGTH = 256

_Path = tuple[str, list[int]]


def with_shared_nodes(
    words: DataFrame, word_col: Column, name: str, num_blocks: int
) -> DataFrame:
    """Add the array column ``name`` with the trie node id of each prefix of ``word_col``, starting at the root.

    Prefixes share an id if and only if they are equal. An array may be truncated once no other word shares
    the prefix, since such a node can't match anything. Also adds ``place``, a unique sort key that follows
    the code point order of ``word_col``. Values of ``word_col`` must be distinct and non-null.
    """
    words = words.withColumn("spelling", word_col)
    splitters = _sample_splitters(words, num_blocks)
    bounds = [splitter.encode() for splitter in splitters]
    block = apply_text_udf(
        lambda texts: [bisect_right(bounds, text) for text in texts],
        "int",
        col("spelling"),
    )
    partitioned = words.withColumn("block", block).repartitionById(
        len(splitters) + 1, "block"
    )
    schema = (
        StructType(list(partitioned.schema))
        .add("place", LongType())
        .add(name, ArrayType(LongType()))
    )
    add_ids = partial(
        _assign_batch_node_ids,
        list(_build_trie_paths(["", *splitters, ""], ("", [0]), ("", [0]), count(1))),
        name,
    )
    return (
        partitioned.sortWithinPartitions("block", "spelling")
        .mapInArrow(add_ids, schema)
        .drop("block", "spelling")
    )


def _sample_splitters(words: DataFrame, num_blocks: int) -> list[str]:
    sample = words.orderBy(xxhash64("spelling")).limit(_SAMPLES_PER_BLOCK * num_blocks)
    prefixes = sorted(
        prefix
        for (prefix,) in sample.select(
            F.left("spelling", lit(_SPLITTER_LENGTH))
        ).collect()
    )
    return sorted(set(prefixes[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]))


def _assign_batch_node_ids(
    top: Sequence[_Path], name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append sort keys and node ids to each batch. A partition is one block of bounded size, so it fits in memory."""
    batches = list(batches)
    rows = (
        zip(batch["block"].to_pylist(), batch["spelling"].to_pylist(), strict=True)
        for batch in batches
    )
    blocks = groupby(chain.from_iterable(rows), itemgetter(0))
    assigned_ids = chain.from_iterable(
        _assign_block_node_ids(block, map(itemgetter(1), group), top)
        for block, group in blocks
    )
    for batch in batches:
        sort_keys, node_ids = zip(
            *(next(assigned_ids) for _ in range(len(batch))), strict=True
        )
        yield batch.append_column("place", pa.array(sort_keys)).append_column(
            name, pa.array(node_ids, pa.list_(pa.int64()))
        )


def _assign_block_node_ids(
    block: int, words: Iterable[str], top: Sequence[_Path]
) -> Iterator[tuple[int, list[int]]]:
    """Yield each word's sort key and the node ids of the prefixes it shares with an adjacent word or splitter."""
    first_id, (lower, upper) = (block + 1) << _BLOCK_BITS, top[block : block + 2]
    prev_word = lower[0]
    paths = chain(_build_trie_paths(words, lower, upper, count(first_id)), [upper])
    for sort_key, ((word, node_ids), (next_word, _)) in enumerate(
        pairwise(paths), first_id
    ):
        yield sort_key, node_ids[
            : max(
                _common_prefix_length(prev_word, word),
                _common_prefix_length(word, next_word),
            )
            + 1
        ]
        prev_word = word


def _build_trie_paths(
    words: Iterable[str], lower: _Path, upper: _Path, new_ids: Iterator[int]
) -> Iterator[_Path]:
    """Yield the trie paths of sorted words between two boundary paths, allocating other nodes from ``new_ids``."""
    for word in words:
        node_ids = max(
            (
                path_ids[: _common_prefix_length(text, word) + 1]
                for text, path_ids in (lower, upper)
            ),
            key=len,
        )
        node_ids += (next(new_ids) for _ in range(len(word) + 1 - len(node_ids)))
        yield (lower := (word, node_ids))


def _common_prefix_length(left: str, right: str) -> int:
    return len(commonprefix((left, right)))
