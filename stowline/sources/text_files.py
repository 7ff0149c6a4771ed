"""Read plain text files in parallel splits, preserving their exact bytes. LF is the only line separator."""

from codecs import BOM_UTF8

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from stowline.sources.inventory import Inventory, inspect_files
from stowline.storage.workspace import materialize

_SPLIT_KEY = ["source_file", "split_start"]
_SPLIT_OFFSET_SCHEMA = pa.schema(
    {"source_file": pa.string(), "split_start": pa.int64(), "shift": pa.int64()}
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory tree or glob into ``line_text``, ``source_file`` and ``split_start``.

    Raises a ValueError naming the file if Spark would skip one, such as a hidden file.
    """
    return _scan(spark, path).drop("scan_id")


def read_ranked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` with a 1-based ``line_rank`` across all files, ordered by file name.

    Scan IDs are consecutive within a split, so adding a per-split offset ranks the lines without a
    shuffle. Collecting one row per split is safe, as Spark already lists the splits in memory to plan the scan.
    """
    lines = materialize(_scan(spark, path))
    offsets, next_rank = [], 1
    for file, start, first_id, count in sorted(
        lines.groupBy(_SPLIT_KEY).agg(F.min("scan_id"), F.count("*")).collect()
    ):
        offsets.append(
            {"source_file": file, "split_start": start, "shift": next_rank - first_id}
        )
        next_rank += count
    with_offsets = lines.join(
        spark.createDataFrame(pa.Table.from_pylist(offsets, _SPLIT_OFFSET_SCHEMA)),
        _SPLIT_KEY,
    )
    return with_offsets.select(
        (col("scan_id") + col("shift")).alias("line_rank"), "line_text"
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, validate the scan against the file inventory, and restore any BOM that Spark strips."""
    inventory = Inventory.take(spark, path)
    encoded_path = col("_metadata.file_path")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    lines = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias("line_text"),
        when(encoded_path.contains("%"), decoded_path)
        .otherwise(encoded_path)
        .alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_id"),
    )
    inventory.require_read_by(lines)
    non_empty_uris = (uri for uri, size in inventory.sizes.items() if size)
    headers = inspect_files(
        spark,
        non_empty_uris,
        lambda stream: stream.read(len(BOM_UTF8)),
        "binary",
        inflate=True,
    )
    bom_files = headers.filter(col("finding") == BOM_UTF8).select(
        col("uri").alias("source_file")
    )
    if not bom_files.count():
        return lines
    bom_files = materialize(bom_files)
    no_bom, with_bom = (
        lines.join(bom_files, "source_file", how).select(lines.columns)
        for how in ("left_anti", "left_semi")
    )
    return no_bom.union(_prepend_bom(with_bom))


def _prepend_bom(lines: DataFrame) -> DataFrame:
    """Prepend a byte-order mark (BOM) to the first line of each file."""
    is_first_split = col("split_start") == 0
    is_first_line = col("scan_id") == F.min("scan_id").over(
        Window.partitionBy(_SPLIT_KEY)
    )
    restored_text = concat(
        when(is_first_line, BOM_UTF8.decode()).otherwise(""), "line_text"
    )
    return lines.filter(~is_first_split).union(
        lines.filter(is_first_split).withColumn("line_text", restored_text)
    )
