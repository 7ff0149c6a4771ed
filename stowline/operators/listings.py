"""Queries over parsed directory listings. Subdirectories are treated as regular entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stowline.operators.keyed import first_per_key

# Extensions of RDF files that can be read directly, without decompression.
RDF_FILE_PATTERN = r"(?i)\.(hdt|nt|ttl|rdf|owl)\z"


def compute_listing_totals(parsed_listings: DataFrame) -> DataFrame:
    """Return the entry count and total declared size in bytes of each readable listing."""
    return (
        parsed_listings.filter("is_readable")
        .groupBy("dir_hash")
        .agg(
            count("entry_no").alias("file_count"),
            F.sum("size_bytes").alias("total_size"),
        )
    )


def find_files(entries: DataFrame, pattern: str | None) -> DataFrame:
    """Return entries whose relpath contains a match for the regex ``pattern``, or no rows if it is empty or None."""
    return entries.filter(col("relpath").rlike(pattern) if pattern else lit(False))


def find_file_by_path(entries: DataFrame, relpath: str) -> DataFrame:
    """Return the first entry in each listing that exactly matches ``relpath``."""
    matches = entries.filter(col("relpath") == relpath).drop("relpath")
    return first_per_key(matches, ["dir_hash"], ["entry_no"])
