"""Track load status from a stream of loader poll responses, handling late and duplicate responses."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from stowline.functions.loads import job_status
from stowline.operators.keyed import last_per_key, skew_join
from stowline.operators.loader_status import status_changes
from stowline.sources.polls import POLL_ORDER, parse_polls, filter_reports
from stowline.storage.saved_tables import Bucketing, KeyedTable, SavedTables
from stowline.storage.workspace import materialize_measuring

BUCKET_BYTES = 4 << 20

# Columns recording when each job status was first reported, and columns that keep the latest non-null value.
_STATUS_BY_TIMESTAMP_COLUMN = {
    "started_at": "running",
    "completed_at": "completed",
    "failed_at": "failed",
}
_LAST_KNOWN_COLUMNS = ("status", "total_records", "loaded_records")

_STATES = KeyedTable(
    "load_states",
    "load_id string, started_at timestamp, completed_at timestamp, failed_at timestamp,"
    " status struct<polled_at: timestamp, poll_id: bigint, value: string>,"
    " total_records struct<polled_at: timestamp, poll_id: bigint, value: bigint>,"
    " loaded_records struct<polled_at: timestamp, poll_id: bigint, value: bigint>",
    merge=lambda states: states.groupBy("load_id").agg(
        *(F.min(name).alias(name) for name in _STATUS_BY_TIMESTAMP_COLUMN),
        *(F.max(name).alias(name) for name in _LAST_KNOWN_COLUMNS)
    ),
)
_CHANGES = KeyedTable(
    "status_changes",
    "load_id string, change_no bigint, poll_id bigint, changed_at timestamp, old_status string,"
    " new_status string, version int",
    merge=lambda changes: last_per_key(changes, ["load_id", "change_no"], ["version"]),
)


def update_states(saved: SavedTables, polls: DataFrame) -> None:
    """Upsert a batch of polls into each load's state.

    Values are tagged with their poll order so late data cannot overwrite newer values.
    """

    def with_poll_order(name: str) -> Column:
        value = col(name)
        return when(value.isNotNull(), struct(*POLL_ORDER, value.alias("value"))).alias(
            name
        )

    timestamp_cols = (
        when(col("status") == status, col("polled_at")).alias(name)
        for name, status in _STATUS_BY_TIMESTAMP_COLUMN.items()
    )
    _STATES.upsert(
        saved,
        _parse_job_reports(polls).select(
            "load_id", *timestamp_cols, *map(with_poll_order, _LAST_KNOWN_COLUMNS)
        ),
    )


def read_states(saved: SavedTables) -> DataFrame:
    """Return each load's latest status and record counts, and its earliest start, completion and failure times."""
    states = _STATES.read(saved).withColumns(
        {name: col(name)["value"] for name in _LAST_KNOWN_COLUMNS}
    )
    return states.select(
        "load_id",
        "status",
        *_STATUS_BY_TIMESTAMP_COLUMN,
        "total_records",
        "loaded_records"
    )


def update_changes(
    saved: SavedTables, polls: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Append a batch's statuses and recompute each load's status changes from its earliest new report onward.

    A new report can shift a load's changes but never reduce their count, so upserting by change
    number leaves no stale rows. Only buckets containing the batch's loads are read. Buckets split at
    ``bucket_bytes``, so the cost per load does not grow with the history of other loads.
    """
    bucketing = Bucketing("load_id", bucket_bytes)
    changes_table = replace(_CHANGES, bucketing=bucketing)
    statuses = saved.append(
        "statuses", _parse_job_reports(polls).select("load_id", *POLL_ORDER, "status")
    )
    if changes_table.name in saved:
        since = col("since")
        affected_loads, metrics = materialize_measuring(
            statuses.groupBy("load_id").agg(F.min(struct(*POLL_ORDER)).alias("since")),
            earliest=F.min(unix_micros(since["polled_at"])),
        )
        # Push the batch's earliest timestamp down to the scan to skip row groups of older polls.
        is_recent = col("polled_at") >= timestamp_micros(
            lit(metrics["earliest"]).cast("bigint")
        )
        recent = saved.read(
            "statuses",
            statuses.schema,
            saved.buckets_of(affected_loads.select("load_id")),
        ).filter(is_recent)
        statuses = (
            skew_join(recent, affected_loads, ["load_id"])
            .filter(struct(*POLL_ORDER) >= since)
            .drop("since")
        )
        prior_changes = skew_join(
            changes_table.look_up(saved, affected_loads), affected_loads, ["load_id"]
        )
        prior_changes = prior_changes.withColumnRenamed("changed_at", "polled_at")
        baseline = last_per_key(
            prior_changes.filter(struct(*POLL_ORDER) < since),
            ["load_id"],
            ["change_no"],
        )
    else:
        baseline = changes_table.read(saved)
    changes_table.upsert(
        saved,
        status_changes(statuses, baseline).withColumn("version", lit(saved.version)),
    )
    saved.compact("statuses", statuses.schema, DataFrame.distinct, bucketing)


def read_changes(saved: SavedTables) -> DataFrame:
    """Return the full status change history, numbered per load."""
    return _CHANGES.read(saved).drop("version")


def _parse_job_reports(polls: DataFrame) -> DataFrame:
    return filter_reports(parse_polls(polls)).withColumn(
        "status", job_status(col("status"))
    )
