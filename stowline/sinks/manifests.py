"""Writers for the supported file manifest formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from stowline.functions.text import replace_all
from stowline.sinks.files import write_csv, write_json_lines, write_lines

# Maps manifest column names to CSV header names.
_CSV_HEADER = {
    "stage": "stage",
    "file_path": "path",
    "file_type": "type",
    "file_hash": "hash",
    "size_bytes": "size",
    "storage_uri": "s3_uri",
    "dataset_ref": "ref",
}
# Characters that md5sum escapes in file names. Lines with an escaped name start with a backslash.
_NAME_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r"}


def write_manifest_csv(files: DataFrame, path: str) -> None:
    """Write one CSV row per file using the short header names. Unknown sizes are left empty."""
    write_csv(files.select(*_CSV_HEADER).toDF(*_CSV_HEADER.values()), path)


def write_checksum_list(files: DataFrame, path: str) -> None:
    """Write one line per file in ``md5sum --check`` format: hash, two spaces, path."""
    escaped_path = replace_all(col("file_path"), _NAME_ESCAPES)
    escape_prefix = when(escaped_path != col("file_path"), "\\").otherwise("")
    write_lines(
        files.select(
            concat(escape_prefix, "file_hash", lit("  "), escaped_path).alias("line")
        ),
        path,
    )


MANIFEST_WRITERS = {
    "csv": write_manifest_csv,
    "json": write_json_lines,
    "md5sum": write_checksum_list,
}
