"""Helpers for passing input columns through an operator without name collisions with its internal columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def document_key() -> Column:
    """Build a key that uses a text hash to distinguish null or duplicate document ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def wrap_row(rows: DataFrame, /, **derived: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and append the ``derived`` columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in derived.items()),
    )


def unwrap_row(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_row` and append ``results``, replacing columns of the same name."""
    result_names = {name.lower() for name in results}
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in results.items()),
    )


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless the user has already set it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
