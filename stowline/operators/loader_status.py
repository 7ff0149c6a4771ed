"""Load statuses as reported by the loaders. ``polls`` holds raw responses and may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)

from stowline.functions import loads
from stowline.operators.keyed import last_per_key, skew_join
from stowline.operators.ledger import REFRESH_FIELDS
from stowline.operators.ordering import with_global_row_number, with_group_row_number
from stowline.sources.polls import POLL_ORDER, parse_polls, filter_reports
from stowline.storage.workspace import materialize

# The queue length at which a loader is considered full; it starts rejecting loads slightly above this.
QUEUE_FULL_THRESHOLD = 60

_STATUS_BY_COUNT_COLUMN = {
    "running_jobs": loads.LOAD_IN_PROGRESS,
    "queued_jobs": loads.LOAD_IN_QUEUE,
    "succeeded_jobs": loads.LOAD_COMPLETED,
    "failed_jobs": loads.LOAD_FAILED,
}


def current_reports(polls: DataFrame, *fields: str) -> DataFrame:
    """Return ``load_id`` and the given fields of each load's latest report, ignoring non-report responses."""
    required_cols = dict.fromkeys(["load_id", *POLL_ORDER, *fields])
    latest_reports = last_per_key(
        filter_reports(parse_polls(polls)).select(*required_cols),
        ["load_id"],
        POLL_ORDER,
    )
    return latest_reports.select("load_id", *fields)


def status_report(polls: DataFrame) -> DataFrame:
    """Return each load's status, counts, errors and source, with defaults for missing fields."""
    metric_cols = [
        "total_records",
        "parsing_errors",
        "insert_errors",
        "duplicates",
        "time_spent",
    ]
    latest_reports = current_reports(
        polls, "status", *metric_cols, "start_time", "full_uri"
    ).fillna(0, metric_cols)
    return latest_reports.select(
        "load_id",
        loads.status_or_unknown(col("status")).alias("status"),
        "total_records",
        "parsing_errors",
        "insert_errors",
        (col("parsing_errors") + col("insert_errors")).alias("error_count"),
        "duplicates",
        "time_spent",
        col("start_time").alias("started"),
        coalesce("full_uri", lit("N/A")).alias("source_uri"),
    )


def check_cache_freshness(polls: DataFrame, now: int) -> DataFrame:
    """Flag whether each load's cached status is still within its TTL at ``now`` (epoch seconds)."""
    cached = current_reports(polls, "status", "polled_at").select(
        "load_id",
        loads.status_or_unknown(col("status")).alias("status"),
        col("polled_at").alias("fetched_at"),
    )
    ttl = col("ttl_seconds")
    is_fresh = ttl.isNull() | (col("fetched_at") > timestamp_seconds(now - ttl))
    cached = cached.withColumn("ttl_seconds", loads.status_lifetime(col("status")))
    return cached.withColumn("is_fresh", is_fresh)


def group_loads_by_source(polls: DataFrame) -> DataFrame:
    """Return each source URI with a sorted array of its loads.

    The array is a single value, so it must fit in one task's memory. :func:`get_known_loads` returns
    the same data as rows, and :func:`count_known_loads` supports lookups without collecting arrays.
    """
    sorted_loads = sort_array(collect_list(struct("load_id", "status")))
    return (
        get_known_loads(polls)
        .groupBy("source_uri")
        .agg(count("*").alias("load_count"), sorted_loads.alias("loads"))
    )


def get_known_loads(polls: DataFrame) -> DataFrame:
    """Return source_uri, load_id and status for loads whose latest report has a source URI."""
    latest_reports = current_reports(polls, "full_uri", "status").filter(
        col("full_uri") != ""
    )
    status = loads.status_or_unknown(col("status")).alias("status")
    return latest_reports.select(col("full_uri").alias("source_uri"), "load_id", status)


def unclaimed_loads(polls: DataFrame, claimed_ids: DataFrame) -> DataFrame:
    """Return loads whose latest report has a source URI and whose ``load_id`` isn't in ``claimed_ids``.

    Outputs load_id, endpoint, load_uri, first_polled_at and the ``report`` struct. Claimed loads' polls aren't parsed.
    """
    polls = materialize(
        skew_join(polls, claimed_ids.distinct(), ["load_id"], "left_anti")
    )
    latest_reports = current_reports(
        polls, "endpoint", "full_uri", *REFRESH_FIELDS
    ).filter(col("full_uri") != "")
    first_poll_times = polls.groupBy("load_id").agg(
        F.min("polled_at").alias("first_polled_at")
    )
    report = struct(*REFRESH_FIELDS).alias("report")
    return latest_reports.select(
        "load_id", "endpoint", col("full_uri").alias("load_uri"), report
    ).join(first_poll_times, "load_id")


def count_known_loads(files: DataFrame, polls: DataFrame) -> DataFrame:
    """Add the total, active and completed load counts for each ``load_uri``."""
    status = col("status")
    counts = (
        get_known_loads(polls)
        .groupBy(col("source_uri").alias("load_uri"))
        .agg(
            count("*").alias("load_count"),
            count_if(status.isin(loads.LOAD_IN_QUEUE, loads.LOAD_IN_PROGRESS)).alias(
                "active_count"
            ),
            count_if(status == loads.LOAD_COMPLETED).alias("completed_count"),
        )
    )
    return skew_join(files, counts, ["load_uri"], "left").fillna(0, counts.columns[1:])


def summarize_queues(
    polls: DataFrame, full_threshold: int = QUEUE_FULL_THRESHOLD
) -> DataFrame:
    """Count each endpoint's loads by status, and flag whether its queue is full."""
    status_counts = (
        count_if(col("status") == status).alias(name)
        for name, status in _STATUS_BY_COUNT_COLUMN.items()
    )
    latest_reports = current_reports(polls, "endpoint", "status")
    return (
        latest_reports.unionByName(polls.select("endpoint"), allowMissingColumns=True)
        .groupBy("endpoint")
        .agg(count("load_id").alias("total_jobs"), *status_counts)
        .withColumn("queue_full", col("queued_jobs") >= full_threshold)
    )


def compute_wait_outcomes(polls: DataFrame, timeout_seconds: int = 3600) -> DataFrame:
    """Compute the outcome of waiting for each load: completed, failed, no_status, timeout or waiting.

    The wait starts at the first poll and ends at the first one that is terminal or past the timeout. Two
    aggregations find that poll, which avoids sorting a heavily polled load in a single task.
    """
    terminal_outcome = (
        when(~col("is_report"), "no_status")
        .when(col("status") == loads.LOAD_COMPLETED, "completed")
        .when(col("status") == loads.LOAD_FAILED, "failed")
    )
    sortable_poll = struct(
        unix_micros("polled_at").alias("at"),
        "poll_id",
        terminal_outcome.alias("verdict"),
    )
    responses = materialize(
        parse_polls(polls).select("load_id", sortable_poll.alias("poll")).distinct()
    )
    poll = col("poll")
    wait_bounds = responses.groupBy("load_id").agg(
        F.min(poll["at"]).alias("begin"),
        coalesce(F.min(when(poll["verdict"].isNotNull(), poll)), F.max(poll)).alias(
            "last"
        ),
    )
    within_timeout = poll["at"] - col("begin") <= timeout_seconds * 1_000_000
    wait_stats = (
        skew_join(responses, wait_bounds, ["load_id"])
        .filter(poll <= col("last"))
        .groupBy("load_id", "begin", "last")
        .agg(
            count_if(within_timeout).alias("in_time"),
            F.min(when(~within_timeout, poll)).alias("overdue"),
        )
    )
    is_overdue = col("overdue").isNotNull()
    final_poll = coalesce("overdue", "last")
    return wait_stats.select(
        "load_id",
        coalesce(
            final_poll["verdict"], when(is_overdue, "timeout").otherwise("waiting")
        ).alias("outcome"),
        (col("in_time") + is_overdue.cast("int")).alias("polls_used"),
        floor((final_poll["at"] - col("begin")) / 1_000_000).alias("waited_seconds"),
    )


def status_changes(statuses: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return each load's status transitions from ``statuses`` (load_id, poll_id, polled_at, status).

    A load's history resumes from its row in ``latest_changes`` (load_id, change_no, new_status), or else
    starts from ``submitted``. The previous status comes from a self-join on a global row number, so a
    heavily polled load is spread across many tasks.
    """
    numbered = with_global_row_number(
        statuses.distinct(), ["load_id", *POLL_ORDER], "place"
    )
    previous = numbered.select(
        "load_id", (col("place") + 1).alias("place"), col("status").alias("old_status")
    )
    initial_states = latest_changes.select("load_id", "change_no", "new_status")
    changes = (
        skew_join(
            numbered.join(previous, ["load_id", "place"], "left"),
            initial_states,
            ["load_id"],
            "left",
        )
        .withColumn(
            "old_status", coalesce("old_status", "new_status", lit("submitted"))
        )
        .filter(col("status") != col("old_status"))
    )
    return with_group_row_number(changes, ["load_id"], ["place"], "rank").select(
        "load_id",
        (zeroifnull("change_no") + col("rank")).alias("change_no"),
        "poll_id",
        col("polled_at").alias("changed_at"),
        "old_status",
        col("status").alias("new_status"),
    )
