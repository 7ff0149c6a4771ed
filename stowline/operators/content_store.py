"""Health checks for a content-addressed store: corrupt, missing, orphaned and shared content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from stowline.functions.content import CONTENT_FOLDER, content_key, key_hash
from stowline.operators.expansion import DirectoryExpansion
from stowline.operators.keyed import skew_join
from stowline.operators.manifests import with_stored_size
from stowline.storage.workspace import materialize


def check_integrity(digests: DataFrame) -> DataFrame:
    """Check each object's ``actual_md5`` against the hash in its key. ``intact`` is null if the key has no hash."""
    hashes = digests.select(
        "object_key",
        key_hash(col("object_key")).alias("key_hash"),
        "size_bytes",
        "actual_md5",
    )
    return hashes.withColumn("intact", col("key_hash").startswith(col("actual_md5")))


def filter_files_by_presence(
    files: DataFrame, inventory: DataFrame, present: bool = True
) -> DataFrame:
    """Return the files whose content is in the store, or is missing from it if ``present`` is False."""
    keyed = files.withColumn("object_key", content_key(col("file_hash")))
    how = "left_semi" if present else "left_anti"
    return skew_join(
        keyed, _content(inventory).select("object_key").distinct(), ["object_key"], how
    ).drop("object_key")


def find_missing_content(
    expansion: DirectoryExpansion, inventory: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Return each hash missing from the store, its revision and dataset counts, and whether the mirror has it."""
    missing = (
        expansion.files(
            by_hash=lambda files: filter_files_by_presence(
                files, inventory, present=False
            )
        )
        .groupBy("file_hash")
        .agg(
            count_distinct("revision_id").alias("revision_count"),
            count_distinct("dataset").alias("dataset_count"),
            F.min("file_path").alias("first_path"),
        )
    )
    in_mirror = col("stored_size").isNotNull()
    return (
        with_stored_size(missing, mirror)
        .withColumn("in_mirror", in_mirror)
        .drop("stored_size")
    )


def find_orphaned_content(
    expansion: DirectoryExpansion, inventory: DataFrame
) -> DataFrame:
    """Return stored content that no lock references, either as an output or through a directory listing."""
    hashes = (
        expansion.outputs()
        .select("out_hash")
        .union(expansion.reached_listings.select("entry_hash"))
    )
    referenced_keys = hashes.select(
        content_key(col("out_hash")).alias("object_key")
    ).distinct()
    stored = _content(inventory).select("object_key", "size_bytes", "modified_at")
    return stored.distinct().join(referenced_keys, "object_key", "left_anti")


def summarize_storage_sharing(
    expansion: DirectoryExpansion, inventory: DataFrame
) -> DataFrame:
    """Return each dataset's logical size across revisions, its deduplicated size, and the bytes exclusive to it."""
    ref_counts = materialize(expansion.hash_uses("dataset"))
    stored = with_stored_size(ref_counts, inventory).dropna(subset="stored_size")
    total_ref_counts = ref_counts.groupBy("file_hash").agg(
        F.sum("uses").alias("all_uses")
    )
    size = col("stored_size")
    is_exclusive = col("uses") == col("all_uses")
    return (
        skew_join(stored, total_ref_counts, ["file_hash"])
        .groupBy("dataset")
        .agg(
            F.sum(size * col("uses")).alias("named_bytes"),
            count("*").alias("object_count"),
            F.sum(size).alias("stored_bytes"),
            F.sum(when(is_exclusive, size).otherwise(0)).alias("exclusive_bytes"),
        )
    )


def _content(inventory: DataFrame) -> DataFrame:
    return inventory.filter(col("object_key").startswith(CONTENT_FOLDER))
