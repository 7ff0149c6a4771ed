"""Content hashes and their object keys in a content-addressed store."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
)

CONTENT_FOLDER = "files/md5/"
DIRECTORY_SUFFIX = ".dir"

# Placeholder values that tools write when a hash is missing.
HASH_PLACEHOLDERS = ("", "0")


def null_if_placeholder(value: Column) -> Column:
    """Replace placeholder hash values with null."""
    return when(~value.isin(*HASH_PLACEHOLDERS), value)


def effective_hash(
    hash_field: Column, md5: Column, checksum: Column, etag: Column
) -> Column:
    """Resolve the content hash of a lock file entry.

    Newer lock files store the algorithm name in ``hash``, in which case only ``md5`` is used.
    Older ones store the value in any of the four fields.
    """
    legacy_hash = coalesce(
        *(null_if_placeholder(value) for value in (md5, hash_field, checksum, etag))
    )
    return when(hash_field == "md5", null_if_placeholder(md5)).otherwise(legacy_hash)


def is_directory(content_hash: Column) -> Column:
    """Return whether the hash refers to a directory listing; false for a null hash."""
    return content_hash.isNotNull() & content_hash.endswith(DIRECTORY_SUFFIX)


def content_key(content_hash: Column) -> Column:
    """Build the object key for a hash: ``files/md5/<first two characters>/<rest>``."""
    sharded_key = concat(
        lit(CONTENT_FOLDER),
        substring(content_hash, 1, 2),
        lit("/"),
        substr(content_hash, lit(3)),
    )
    return when(content_hash != "", sharded_key)


def content_uri(store_uri: str, content_hash: Column) -> Column:
    """Return the content's URI under ``store_uri``, or null if the hash is missing."""
    return concat(lit(store_uri.rstrip("/") + "/"), content_key(content_hash))


def key_hash(key: Column) -> Column:
    """Extract the hash from a well-formed MD5 content key; null for any other key."""
    pattern = rf"\A{CONTENT_FOLDER}([0-9a-f]{{2}})/([0-9a-f]{{30}}(?:\.dir)?)\z"
    return when(key.rlike(pattern), regexp_replace(key, pattern, "$1$2"))
