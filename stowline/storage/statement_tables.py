"""Store parsed RDF lines in the ``statements`` table and quarantine invalid ones in ``bad_lines``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stowline.sources.ntriples import parse_lines
from stowline.storage.saved_tables import SavedTables

STATEMENTS = "statements"
BAD_LINES = "bad_lines"


def add_lines(saved: SavedTables, lines: DataFrame, base_iri: str) -> None:
    """Parse lines (file_id, line_no, line_text) and append each to ``statements`` or ``bad_lines`` in one pass."""
    parsed = parse_lines(lines, base_iri).dropna(subset="is_valid")
    saved.append_to_many(
        parsed,
        when(col("is_valid"), STATEMENTS).otherwise(BAD_LINES),
        (STATEMENTS, BAD_LINES),
    )


def read_statements(saved: SavedTables) -> DataFrame:
    """Read the saved statements with their file IDs and line numbers."""
    return saved.read(
        STATEMENTS,
        "file_id bigint, line_no bigint, subj string, pred string, obj string, graph_term string",
    )


def read_bad_lines(saved: SavedTables) -> DataFrame:
    """Read the quarantined lines with their file IDs, line numbers and text."""
    return saved.read(BAD_LINES, "file_id bigint, line_no bigint, line_text string")
