"""File manifests of dataset revisions, and reports on them.

``inventory`` is the content store's object listing (object_key, size_bytes) and may contain duplicates.
Joining against it avoids one metadata request per file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    size,
    substr,
    when,
)

from stowline.functions.content import (
    CONTENT_FOLDER,
    content_key,
    content_uri,
    is_directory,
)
from stowline.functions.file_types import ending, file_type
from stowline.functions.paths import base_name, clean_path, enclosing_folders
from stowline.functions.sizes import size_text
from stowline.functions.text import ascii_lower
from stowline.operators.catalog import REVISION_ORDER
from stowline.operators.expansion import DirectoryExpansion
from stowline.operators.keyed import fan_out_join, skew_join
from stowline.operators.ordering import with_global_row_number
from stowline.sources.locks import readable
from stowline.storage.workspace import materialize

_REVISION_PAIR_KEYS = ("revision_id", "previous_revision_id")


def with_stored_size(files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``stored_size``, looked up by ``file_hash``; null if the content is missing from the store."""
    content_objects = inventory.filter(col("object_key").startswith(CONTENT_FOLDER))
    sizes = content_objects.groupBy("object_key").agg(
        F.max("size_bytes").alias("stored_size")
    )
    keyed_files = files.withColumn("object_key", content_key(col("file_hash")))
    return skew_join(keyed_files, sizes, ["object_key"], "left").drop("object_key")


def manifest(
    expansion: DirectoryExpansion, inventory: DataFrame, store_uri: str
) -> DataFrame:
    """Return every file with its stage, type, hash, size and storage URI.

    The stored size takes precedence, falling back to the lock's declared size if it covers only this
    file. If neither is available, the size is 0 for a direct output and null for a file in a directory.
    """
    declared_size = when(is_directory(col("out_hash")), _single_file_size()).otherwise(
        coalesce("size_bytes", lit(0))
    )
    return expansion.files(
        by_hash=lambda files: with_stored_size(files, inventory)
    ).select(
        "revision_id",
        "dataset_ref",
        "stage",
        "file_path",
        file_type(col("file_path")).alias("file_type"),
        "file_hash",
        coalesce("stored_size", declared_size).alias("size_bytes"),
        content_uri(store_uri, col("file_hash")).alias("storage_uri"),
    )


def summarize_revisions(
    expansion: DirectoryExpansion, inventory: DataFrame
) -> DataFrame:
    """Return the file count, total size and stage count of each revision with a readable lock."""
    direct_sizes = with_stored_size(expansion.direct_files(), inventory).select(
        "revision_id",
        lit(1).alias("files"),
        coalesce("stored_size", "size_bytes").alias("size"),
    )
    missing_size = col("absent_files") * coalesce(_single_file_size(), lit(0))
    folder_sizes = _compute_folder_totals(expansion, inventory).select(
        "revision_id",
        col("found_files").alias("files"),
        (col("stored_size") + missing_size).alias("size"),
    )
    totals = (
        direct_sizes.unionByName(folder_sizes)
        .groupBy("revision_id")
        .agg(F.sum("files").alias("total_files"), F.sum("size").alias("total_size"))
    )
    revisions = readable(expansion.locks).select(
        "revision_id",
        "dataset_ref",
        size("stages.stage").cast("bigint").alias("stage_count"),
    )
    return (
        revisions.join(totals, "revision_id", "left")
        .fillna(0, ["total_files", "total_size"])
        .withColumn("size_text", size_text(col("total_size")))
        .select(
            "revision_id",
            "dataset_ref",
            "total_files",
            "total_size",
            "size_text",
            "stage_count",
        )
    )


def audit_directories(expansion: DirectoryExpansion, inventory: DataFrame) -> DataFrame:
    """Compare the file count and size that a lock declares for a directory with what is stored."""
    output_keys = ["revision_id", "stage", "out_no"]
    metric_cols = ["found_files", "absent_files", "stored_size"]
    actual = (
        _compute_folder_totals(expansion, inventory)
        .groupBy(*output_keys)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    directories = expansion.outputs().filter(is_directory(col("out_hash")))
    declared = directories.select(
        *output_keys,
        col("nfiles").alias("declared_files"),
        col("size_bytes").alias("declared_size"),
    )
    is_consistent = (
        (col("absent_files") == 0)
        & (coalesce("declared_files", "found_files") == col("found_files"))
        & (coalesce("declared_size", "stored_size") == col("stored_size"))
    )
    return (
        declared.join(actual, output_keys, "left")
        .fillna(0, metric_cols)
        .withColumn("agrees", is_consistent)
    )


def verify_checksums(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Verify the MD5 of each dataset's distinct files, marking each ``ok``, ``failed`` or ``missing``."""
    digests = blobs.select("object_key", md5("content_bytes").alias("actual_md5"))
    expected = files.select("dataset", "file_path", "file_hash").distinct()
    expected = expected.withColumn("object_key", content_key(col("file_hash")))
    verdict = (
        when(col("actual_md5").isNull(), "missing")
        .when(col("actual_md5") == ascii_lower(col("file_hash")), "ok")
        .otherwise("failed")
    )
    joined = skew_join(expected, digests, ["object_key"], "left")
    return joined.drop("object_key").withColumn("verdict", verdict)


def diff_revisions(expansion: DirectoryExpansion) -> DataFrame:
    """Return the paths each revision adds, removes or changes relative to the previous readable revision.

    Only changed directories are expanded. Their paths are then looked up in the unchanged outputs,
    because the minimum hash takes precedence when several outputs contain the same path.
    """
    aligned_paths = materialize(_align_revision_paths(expansion))
    relpath = coalesce(clean_path(col("relpath")), lit("")).alias("relpath")
    entries = expansion.listed_files().select(
        col("dir_hash").alias("content"), relpath, "file_hash"
    )
    is_folder = is_directory(col("content"))
    is_unchanged = col("is_old") & col("is_new")
    hash_changed = ~col("old_hash").eqNullSafe(col("new_hash"))

    listed_files = fan_out_join(
        aligned_paths.filter(~is_unchanged & is_folder), entries, ["content"]
    )
    direct_files = aligned_paths.filter(~is_unchanged & ~is_folder).withColumn(
        "file_hash", col("content")
    )
    candidates = materialize(
        listed_files.unionByName(direct_files, allowMissingColumns=True)
        .groupBy(
            *_REVISION_PAIR_KEYS,
            clean_path(concat_ws("/", "place", "relpath")).alias("file_path"),
        )
        .agg(
            *(
                F.min(when(col(f"is_{side}"), col("file_hash"))).alias(f"{side}_hash")
                for side in ("old", "new")
            )
        )
        .filter(hash_changed)
    )
    path_splits = candidates.withColumn(
        "folder", explode(enclosing_folders(concat("file_path", lit("/"))))
    ).select(
        "revision_id",
        "file_path",
        clean_path(col("folder")).alias("place"),
        substr("file_path", length("folder") + 1).alias("relpath"),
    )
    unchanged_outputs = skew_join(
        path_splits, aligned_paths.filter(is_unchanged), ["revision_id", "place"]
    )
    direct_file_hash = when(~is_folder & (col("relpath") == ""), col("content"))
    unchanged_hashes = (
        skew_join(unchanged_outputs, entries, ["content", "relpath"], "left")
        .groupBy("revision_id", "file_path")
        .agg(F.min(coalesce("file_hash", direct_file_hash)).alias("kept_hash"))
    )
    change_kind = (
        when(isnull("old_hash"), "added")
        .when(isnull("new_hash"), "removed")
        .otherwise("changed")
    )
    return (
        candidates.join(unchanged_hashes, ["revision_id", "file_path"], "left")
        .withColumns(
            {side: least(side, "kept_hash") for side in ("old_hash", "new_hash")}
        )
        .filter(hash_changed)
        .withColumn("change_kind", change_kind)
        .select(
            "revision_id",
            "file_path",
            "previous_revision_id",
            "change_kind",
            "old_hash",
            "new_hash",
        )
    )


def graph_sets(expansion: DirectoryExpansion, registered_sets: DataFrame) -> DataFrame:
    """Return one graph set per HDT file name and hash, flagged ``reused`` if it is in ``registered_sets``.

    The content hash is part of ``set_name``, so an existing index never goes stale.
    """
    safe_name = regexp_replace(base_name(col("file_path")), "[^A-Za-z0-9._-]", "_")
    hdt_files = expansion.files(named=lambda path: ending(path, ["hdt"]).isNotNull())
    sets = hdt_files.groupBy(
        concat(safe_name, lit("_md5-"), "file_hash").alias("set_name")
    ).agg(
        F.min("file_path").alias("file_path"),
        F.min("file_hash").alias("file_hash"),
        count_distinct("revision_id").alias("revision_count"),
    )
    existing = registered_sets.select("set_name", lit(True).alias("reused")).distinct()
    return sets.join(existing, "set_name", "left").fillna(False, ["reused"])


def _align_revision_paths(expansion: DirectoryExpansion) -> DataFrame:
    """Flag which of two consecutive revisions contain each directory or output file, keyed by path and hash."""
    revisions = readable(expansion.locks).select("dataset", *REVISION_ORDER)
    numbered = with_global_row_number(revisions, ["dataset", *REVISION_ORDER], "place")
    previous = numbered.select(
        "dataset",
        (col("place") + 1).alias("place"),
        col("revision_id").alias("previous_revision_id"),
    )
    pair_sides = numbered.join(previous, ["dataset", "place"]).select(
        "revision_id",
        "previous_revision_id",
        explode(array("revision_id", "previous_revision_id")).alias("side"),
    )
    folders = expansion.open_folders().select("revision_id", "dir_path", "dir_hash")
    paths = folders.union(
        expansion.direct_files().select("revision_id", "out_path", "file_hash")
    )
    return (
        skew_join(paths.toDF("side", "place", "content"), pair_sides, ["side"])
        .groupBy(
            *_REVISION_PAIR_KEYS, clean_path(col("place")).alias("place"), "content"
        )
        .agg(
            bool_or(col("side") == col("previous_revision_id")).alias("is_old"),
            bool_or(col("side") == col("revision_id")).alias("is_new"),
        )
    )


def _single_file_size() -> Column:
    """Return a directory's declared size if it declares exactly one file, otherwise null."""
    return when(col("nfiles") == 1, col("size_bytes"))


def _compute_folder_totals(
    expansion: DirectoryExpansion, inventory: DataFrame
) -> DataFrame:
    """Compute non-recursive file totals for each expanded folder, aggregating each listing only once."""
    listing_totals = (
        with_stored_size(expansion.listed_files(), inventory)
        .groupBy("dir_hash")
        .agg(
            count("*").alias("found_files"),
            count_if(col("stored_size").isNull()).alias("absent_files"),
            coalesce(F.sum("stored_size"), lit(0)).alias("stored_size"),
        )
    )
    return skew_join(expansion.open_folders(), listing_totals, ["dir_hash"])
