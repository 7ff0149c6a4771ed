"""Ingest streaming RDF lines exactly once per file and line number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from stowline.sources.ntriples import TRIPLE
from stowline.storage.saved_tables import SavedTables
from stowline.storage.statement_tables import (
    BAD_LINES,
    STATEMENTS,
    add_lines,
    read_bad_lines,
    read_statements,
)

_LINE_KEY = ["file_id", "line_no"]


def ingest_lines(saved: SavedTables, lines: DataFrame, *, base_iri: str) -> None:
    """Deduplicate a batch and append its new lines to the ``statements`` and ``bad_lines`` tables."""
    new_lines = lines.select(*_LINE_KEY, "line_text").distinct()
    if STATEMENTS in saved:
        # Push the batch's file ID range down to the scan to skip row groups outside it.
        min_id, max_id = lines.agg(F.min("file_id"), F.max("file_id")).first()
        existing_keys = (
            read_statements(saved)
            .select(_LINE_KEY)
            .union(read_bad_lines(saved).select(_LINE_KEY))
        )
        new_lines = new_lines.join(
            existing_keys.filter(col("file_id").between(min_id, max_id)),
            _LINE_KEY,
            "left_anti",
        )
    add_lines(saved, new_lines, base_iri)
    for name, read_table in (
        (STATEMENTS, read_statements),
        (BAD_LINES, read_bad_lines),
    ):
        saved.compact(name, read_table(saved).schema, lambda df: df.orderBy(_LINE_KEY))


def summarize_files(saved: SavedTables) -> DataFrame:
    """Count the statements, distinct triples, named-graph statements and bad lines ingested for each file."""
    statement_counts = (
        read_statements(saved)
        .groupBy("file_id")
        .agg(
            count("*").alias("statement_count"),
            count_distinct(*TRIPLE).alias("triple_count"),
            count("graph_term").alias("named_count"),
        )
    )
    bad_line_counts = (
        read_bad_lines(saved).groupBy("file_id").agg(count("*").alias("bad_count"))
    )
    return statement_counts.join(bad_line_counts, "file_id", "full").fillna(0)
