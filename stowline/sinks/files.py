"""Parquet, CSV, JSON and text writers. Each replaces its output directory only after the write succeeds."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from stowline.storage.locations import replacing
from stowline.storage.parallel import run_concurrently

Writer = Callable[[DataFrame, str], object]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return a DataFrame backed by the written files."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def write_csv(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write RFC 4180 CSV files with a header. Nulls become empty fields and whitespace is preserved."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.csv(
            staging_path,
            sep=separator,
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.option("timeZone", "UTC").json(staging_path, ignoreNullFields=False)


def write_lines(
    lines: DataFrame,
    path: str,
    compression: str = "none",
    last_check: Callable[[], None] = lambda: None,
) -> None:
    """Write a single-column DataFrame as text, one file per partition, preserving row order.

    ``last_check`` runs after all output is staged. If it raises, ``path`` is left unchanged.
    """
    with replacing(lines.sparkSession, path) as staging_path:
        lines.write.option("maxRecordsPerFile", 0).text(
            staging_path, compression=compression, lineSep="\n"
        )
        last_check()


def choose_writers(
    writers: Mapping[str, Writer], formats: str | Sequence[str]
) -> dict[str, Writer]:
    """Return the writers for the requested formats. Call this first to fail fast on an unknown format."""
    requested_formats = [formats] if isinstance(formats, str) else list(formats)
    for name in requested_formats:
        if name not in writers:
            raise ValueError(
                f"unknown format {name!r}; choose from {', '.join(writers)}"
            )
    return {name: writers[name] for name in requested_formats}


def write_formats(
    rows: DataFrame, output_dir: str, writers: Mapping[str, Writer]
) -> None:
    """Run the writers concurrently, each writing the rows to ``<output_dir>/<format>``."""
    write_tasks = (
        partial(writer, rows, f"{output_dir}/{name}")
        for name, writer in writers.items()
    )
    run_concurrently(rows.sparkSession, *write_tasks)
