"""Sparse tables keyed by a 32-bit ``feature`` hash, shuffled as one row per hash range rather than per hash.

A text has more distinct n-grams than words. One row per n-gram would make the shuffle many times larger
than the text, whereas sorted, delta-encoded hashes take about two bytes each.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

PARTS_SCHEMA = "shard bigint, range_no bigint, content binary"

SparseTable = dict[str, np.ndarray]


def cuts(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return the indices that split ascending ``hashes`` into ``num_ranges`` equal-width hash ranges."""
    return np.searchsorted(
        hashes, ((np.arange(1, num_ranges) << 32) // num_ranges).astype(np.uint32)
    )


def serialize_part(shard: int, range_no: int, table: SparseTable) -> pa.RecordBatch:
    """Serialize a table as one ``PARTS_SCHEMA`` row, for shuffling from a shard to a hash range or back."""
    sink = pa.BufferOutputStream()
    encoding = {
        name: "DELTA_BINARY_PACKED" if name == "feature" else "BYTE_STREAM_SPLIT"
        for name in table
    }
    pq.write_table(
        pa.table(table),
        sink,
        use_dictionary=False,
        column_encoding=encoding,
        compression="zstd",
    )
    return pa.record_batch(
        {
            "shard": [shard],
            "range_no": [range_no],
            "content": [sink.getvalue().to_pybytes()],
        }
    )


def deserialize_part(content: pa.BinaryScalar) -> SparseTable:
    """Deserialize a table from the ``content`` of a ``PARTS_SCHEMA`` row."""
    table = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(use_threads=False)
    return {name: table[name].to_numpy() for name in table.column_names}


def joined(tables: Sequence[SparseTable]) -> SparseTable:
    """Concatenate the rows of the tables in order."""
    return {
        name: np.concatenate([table[name] for table in tables]) for name in tables[0]
    }


def select_rows(table: SparseTable, indexer: np.ndarray | slice) -> SparseTable:
    """Select rows by boolean mask, index array or slice."""
    return {name: column[indexer] for name, column in table.items()}


def sum_by_feature(tables: Iterable[SparseTable]) -> SparseTable:
    """Sum each column by feature, in ascending feature order. ``terms`` is the number of rows summed."""
    rows = joined(list(tables))
    features, feature_indices = np.unique(rows.pop("feature"), return_inverse=True)
    sums = {name: np.bincount(feature_indices, column) for name, column in rows.items()}
    return {"feature": features, **sums, "terms": np.bincount(feature_indices)}
