"""Deduplicate streaming load requests into a work list with one entry per unloaded (file, graph) pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from stowline.operators.load_planning import REQUEST_ORDER, find_unloaded_files
from stowline.storage.saved_tables import KeyedTable, SavedTables

_WORK_LIST = KeyedTable(
    "work_list",
    "job_key string, request_count bigint,"
    " earliest struct<requested_at: timestamp, candidate_id: bigint, file_path: string>",
    merge=lambda requests: requests.groupBy("job_key").agg(
        F.sum("request_count").alias("request_count"),
        F.min("earliest").alias("earliest"),
    ),
)


def update_work_list(
    saved: SavedTables, candidates: DataFrame, *, jobs: DataFrame
) -> None:
    """Upsert a batch of requests into the work list, excluding those already completed in the ``jobs`` ledger."""
    requests = find_unloaded_files(candidates, jobs).select(
        "job_key",
        lit(1).alias("request_count"),
        struct(*REQUEST_ORDER, "file_path").alias("earliest"),
    )
    _WORK_LIST.upsert(saved, requests)


def read_work_list(saved: SavedTables) -> DataFrame:
    """Return the earliest request and the request count for each job key."""
    return _WORK_LIST.read(saved).select(
        "job_key",
        "earliest.candidate_id",
        "earliest.file_path",
        "earliest.requested_at",
        "request_count",
    )
