"""Queries that stream a table to completion and return the final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.plans import site
from stowline.plans.inputs import read_ledger_jobs
from stowline.sources.tables import (
    DATASET_REVISIONS,
    LOAD_CANDIDATES,
    RDF_LINES,
    STATUS_POLLS,
    Table,
)
from stowline.storage.saved_tables import SavedTables
from stowline.storage.workspace import materialize, work_folder
from stowline.streaming import load_status, output_catalog, statement_ingest, work_list
from stowline.streaming.runner import BatchHandler, start_stream


def status_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each load from the status poll stream."""
    return load_status.read_states(
        _run_stream_to_completion(
            spark, data_dir, STATUS_POLLS, load_status.update_states
        )
    )


def status_stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all load status transitions from the status poll stream."""
    return load_status.read_changes(
        _run_stream_to_completion(
            spark, data_dir, STATUS_POLLS, load_status.update_changes
        )
    )


def ntriples_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the RDF line stream exactly once and return per-file statistics."""
    batch_handler = partial(statement_ingest.ingest_lines, base_iri=site.BASE_IRI)
    return statement_ingest.summarize_files(
        _run_stream_to_completion(spark, data_dir, RDF_LINES, batch_handler)
    )


def candidate_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated work list from the load request stream."""
    batch_handler = partial(
        work_list.update_work_list,
        jobs=materialize(read_ledger_jobs(spark, data_dir, "status")),
    )
    return work_list.read_work_list(
        _run_stream_to_completion(spark, data_dir, LOAD_CANDIDATES, batch_handler)
    )


def revision_stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's current outputs from the revision stream."""
    return output_catalog.read_catalog(
        _run_stream_to_completion(
            spark, data_dir, DATASET_REVISIONS, output_catalog.update_catalog
        )
    )


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table: Table, handle: BatchHandler
) -> SavedTables:
    path = work_folder(spark, "stream")
    start_stream(spark, table, table.path(data_dir), path, handle).awaitTermination()
    return SavedTables(spark, path)
