"""Jobs that scan the content of stored objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stowline.jobs.results import JobResult, finished
from stowline.operators.content_store import check_integrity
from stowline.sinks.files import write_table
from stowline.sources.blobs import (
    decode_objects,
    digest_object_tree,
    digest_objects,
    text_lines,
)
from stowline.storage.locations import Location
from stowline.storage.workspace import materialize_measuring


def scan_content(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Verify content-addressed objects from a table or directory tree against their keys."""
    if isinstance(source, DataFrame):
        return check_integrity(digest_objects(source))
    if not Location(spark, source).exists():
        raise FileNotFoundError(f"no folder at {source}")
    return check_integrity(digest_object_tree(spark, source))


def scan_text_objects(blobs: DataFrame, output: str) -> JobResult:
    """Return the text lines of optionally compressed objects, and quarantine the ``undecodable`` ones."""
    blocks, counts = materialize_measuring(
        decode_objects(blobs), undecodable_objects=count("problem")
    )
    write_table(
        blocks.dropna(subset="problem").select("object_key", "problem"),
        f"{output}/undecodable",
    )
    return finished(
        "text object scan",
        text_lines(blocks.dropna(subset="text")).drop("problem"),
        **counts,
    )
