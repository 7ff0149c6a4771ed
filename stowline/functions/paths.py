"""Column functions for slash-separated paths and object keys. ``.`` and ``..`` are treated as ordinary segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    concat,
    greatest,
    instr,
    length,
    lit,
    size,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from stowline.functions.text import regexp_extract_or_null


def segments(path: Column) -> Column:
    """Split the path into its non-empty segments."""
    return array_remove(split(path, "/"), "")


def clean_path(path: Column) -> Column:
    """Normalize the path by removing leading, trailing and repeated slashes."""
    has_empty_segment = concat(lit("/"), path, lit("/")).contains("//")
    return when(has_empty_segment, array_join(segments(path), "/")).otherwise(path)


def base_name(path: Column) -> Column:
    """Return the last path segment, or null if there is none."""
    return try_element_at(segments(path), lit(-1))


def dir_name(path: Column) -> Column:
    """Return the path without its last segment, or an empty string if no segments remain."""
    parts = segments(path)
    return array_join(F.slice(parts, 1, greatest(size(parts) - 1, lit(0))), "/")


def extension(path: Column) -> Column:
    """Return the extension after the base name's last dot, or null if there is none."""
    return regexp_extract_or_null(path, r"\.([^./]+)/*\z")


def top_folder(key: Column) -> Column:
    """Return the key prefix up to and including the first slash, or an empty string if there is no slash."""
    return substr(key, lit(1), instr(key, "/"))


def parent_folder(key: Column) -> Column:
    """Return the key prefix up to and including the last slash, or an empty string if there is no slash."""
    return substr(key, lit(1), length(key) - length(substring_index(key, "/", -1)))


def enclosing_folders(key: Column) -> Column:
    """Return the empty root prefix and every prefix of the key that ends in a slash."""
    parts = split(key, "/")
    return transform(
        parts,
        lambda _, depth: array_join(array_append(F.slice(parts, 1, depth), ""), "/"),
    )
