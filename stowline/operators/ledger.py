"""The ledger of load jobs: one job per source file and target graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    nullif,
    struct,
    unix_seconds,
    when,
)

from stowline.functions import loads
from stowline.operators.keyed import last_per_key, skew_join

JOB_FIELDS = (
    "load_id",
    "source_uri",
    "graph_uri",
    "rdf_format",
    "file_path",
    "dataset",
    "stage",
    "status",
    "submitted_at",
    "started_at",
    "completed_at",
    "failed_at",
    "total_records",
    "loaded_records",
    "error_details",
    "errors",
)
REFRESH_FIELDS = (
    "polled_at",
    "status",
    "total_records",
    "loaded_records",
    "error_details",
    "errors",
)
THIRTY_DAYS_SECONDS = 30 * 24 * 3600


def get_current_jobs(writes: DataFrame, *fields: str) -> DataFrame:
    """Return ``job_key`` and the given fields (default all) of each key's latest write, excluding removed jobs.

    Passing ``fields`` prunes the other columns from the scan and the shuffle.
    """
    keyed = writes.select(
        loads.job_key().alias("job_key"), "write_id", "removed", *(fields or JOB_FIELDS)
    )
    latest_writes = last_per_key(keyed, ["job_key"], ["write_id"])
    return latest_writes.filter(~col("removed")).drop("write_id", "removed")


def filter_jobs_by_status(jobs: DataFrame, *statuses: str) -> DataFrame:
    """Return jobs with any of the given statuses, where ``finished`` means completed or failed."""
    allowed_statuses = (
        [*statuses, *loads.FINISHED_STATUSES] if "finished" in statuses else statuses
    )
    return jobs.filter(col("status").isin(*allowed_statuses))


def filter_active_jobs(jobs: DataFrame, include_submitted: bool = False) -> DataFrame:
    """Return jobs that are queued or running on a loader, optionally including submitted ones."""
    statuses = loads.IN_FLIGHT_STATUSES if include_submitted else loads.ACTIVE_STATUSES
    return filter_jobs_by_status(jobs, *statuses)


def filter_overdue_jobs(
    jobs: DataFrame, now: int, timeout_seconds: int = 3600
) -> DataFrame:
    """Return jobs that are still in flight more than ``timeout_seconds`` after a known submission time."""
    submitted_at = col("submitted_at")
    return filter_active_jobs(jobs, include_submitted=True).filter(
        (submitted_at != 0) & (submitted_at < now - timeout_seconds)
    )


def count_by_status(jobs: DataFrame) -> DataFrame:
    """Count jobs per raw status value."""
    return jobs.groupBy("status").agg(count("*").alias("job_count"))


def is_expired(now: int, max_age: int = THIRTY_DAYS_SECONDS) -> Column:
    """Return whether a job, in any status, is older than ``max_age`` seconds. Jobs of unknown age never expire."""
    return (loads.job_time() != 0) & (loads.job_time() < now - max_age)


def refreshed_jobs(jobs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the jobs that have a matching status report, with that report applied.

    ``reports`` has one row per load_id with the ``REFRESH_FIELDS``.
    """
    reports = reports.select("load_id", struct(*REFRESH_FIELDS).alias("report"))
    return apply_status_report(skew_join(jobs, reports, ["load_id"]))


def apply_status_report(jobs: DataFrame) -> DataFrame:
    """Update each job from its ``report`` struct column.

    A timestamp is set only when its status is first seen. Fields missing from the report keep their values.
    """
    report = col("report")
    status = loads.job_status(report["status"])

    def first_seen_at(field: str, target_status: str) -> Column:
        is_unset = coalesce(field, lit(0)) == 0
        seen_at = unix_seconds(report["polled_at"])
        return when((status == target_status) & is_unset, seen_at).otherwise(col(field))

    def update_on_failure(field: str, reported_value: Column) -> Column:
        return coalesce(when(status == "failed", reported_value), field)

    updates = {
        "status": status,
        "started_at": first_seen_at("started_at", "running"),
        "completed_at": first_seen_at("completed_at", "completed"),
        "failed_at": first_seen_at("failed_at", "failed"),
        "total_records": coalesce(report["total_records"], "total_records"),
        "loaded_records": coalesce(report["loaded_records"], "loaded_records"),
        "error_details": update_on_failure(
            "error_details", nullif(report["error_details"], lit(""))
        ),
        "errors": update_on_failure("errors", report["errors"]),
    }
    return jobs.withColumns(updates).drop("report")


def summarize_retries(writes: DataFrame) -> DataFrame:
    """Count attempts, failures and redundant reloads for each job key that was submitted more than once."""
    attempts = (
        writes.filter(~col("removed"))
        .groupBy(loads.job_key().alias("job_key"), "load_id")
        .agg(
            F.min("write_id").alias("begun"),
            max_by("status", "write_id").alias("status"),
        )
    )
    status = col("status")
    attempt_stats = attempts.groupBy("job_key").agg(
        count("*").alias("attempt_count"),
        count_if(status == "failed").alias("failed_count"),
        max_by("status", "begun").alias("last_status"),
        F.min(when(status == "completed", col("begun"))).alias("first_success"),
    )
    return (
        skew_join(attempts, attempt_stats.filter(col("attempt_count") > 1), ["job_key"])
        .groupBy("job_key", "attempt_count", "failed_count", "last_status")
        .agg(count_if(col("begun") > col("first_success")).alias("needless_count"))
        .select(
            "job_key", "attempt_count", "failed_count", "needless_count", "last_status"
        )
    )
