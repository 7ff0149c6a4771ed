"""Apply Python functions to text columns in batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stowline.llm.rows import set_conf_if_unset

# At this size, arrays with one entry per word fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Keep Arrow batches small. Spark's default lets every task hold several copies of a 64 MB batch off-heap."""
    set_conf_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row ranges with about ``slice_bytes`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable,
    return_type: str,
    text: Column,
    *other_cols: Column,
    slice_bytes: int = _SLICE_BYTES
) -> Column:
    """Apply ``func(texts, *other_cols)`` as an Arrow UDF returning ``return_type``, evaluated once per row.

    ``func`` receives one list per column, the first holding UTF-8 bytes, and returns one value per text.
    ``text`` must not be null.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = slices(columns[0], slice_bytes)
        results = (
            func(*(column[row_slice].to_pylist() for column in columns))
            for row_slice in row_slices
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(
        text.cast("binary"), *other_cols
    )
