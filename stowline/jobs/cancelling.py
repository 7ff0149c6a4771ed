"""Job for cancelling bulk loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when

from stowline.functions import loads
from stowline.jobs.results import JobResult, finished
from stowline.operators.keyed import skew_join
from stowline.operators.ledger import filter_active_jobs
from stowline.operators.loader_status import current_reports
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.saved_tables import SavedTables
from stowline.storage.workspace import materialize_measuring

CANCEL_REQUEST_SCHEMA = "load_id string, method string, url string"


def cancel_loads(
    ledger: SavedLedger, polls: DataFrame, load_ids: DataFrame, output: str
) -> JobResult:
    """Cancel the loads in ``load_ids`` and return their active jobs with each load's ``outcome``.

    The outcome is ``cancelled`` if the load's current report has a non-terminal status, ``unknown`` if it has no
    report, and ``refused`` otherwise. In the saved tables at ``output``, one row per cancelled load is appended to
    ``requests``, and the other loads are written to ``not_cancelled``. The ledger is committed last. A load with an
    existing cancel request stays cancelled regardless of later reports, so a rerun completes a run that was
    interrupted between the two commits.
    """
    tables = SavedTables(ledger.spark, output)
    target_ids = load_ids.select("load_id").distinct()
    reports = current_reports(
        skew_join(polls, target_ids, ["load_id"], "left_semi"),
        "endpoint",
        "status",
        "poll_id",
    )
    requested = tables.read("requests", CANCEL_REQUEST_SCHEMA).select(
        "load_id", lit(True).alias("is_requested")
    )
    outcome = (
        when(
            col("is_requested") | col("status").isin(*loads.CANCELLABLE_STATUSES),
            "cancelled",
        )
        .when(isnull("poll_id"), "unknown")
        .otherwise("refused")
    )
    outcomes = (
        target_ids.join(reports, "load_id", "left")
        .join(requested, "load_id", "left")
        .withColumn("outcome", outcome)
    )
    is_cancelled = col("outcome") == "cancelled"
    is_new = is_cancelled & isnull("is_requested")
    outcomes, load_counts = materialize_measuring(
        outcomes.drop("status", "poll_id"),
        new_requests=count_if(is_new),
        unknown_loads=count_if(col("outcome") == "unknown"),
        refused_loads=count_if(col("outcome") == "refused"),
    )
    requests = outcomes.filter(is_new).select(
        "load_id", lit("DELETE").alias("method"), loads.cancel_url().alias("url")
    )
    status = when(is_cancelled, loads.LOAD_CANCELLED).otherwise(col("status"))
    active_jobs = filter_active_jobs(
        ledger.entries().filter(~col("removed")), include_submitted=True
    )
    updated_jobs = skew_join(active_jobs, outcomes, ["load_id"]).withColumn(
        "status", status
    )
    (jobs, job_counts), *_ = run_concurrently(
        ledger.spark,
        lambda: materialize_measuring(
            updated_jobs, cancelled_jobs=count_if(is_cancelled)
        ),
        lambda: tables.append("requests", requests),
        lambda: tables.replace(
            "not_cancelled", outcomes.filter(~is_cancelled).drop("is_requested")
        ),
    )
    tables.compact("requests", CANCEL_REQUEST_SCHEMA)
    tables.commit()
    if job_counts["cancelled_jobs"]:
        ledger.edit(jobs.filter(is_cancelled))
    result = jobs.select("job_key", "load_id", "endpoint", "outcome", "status")
    return finished("load cancellation", result, **load_counts, **job_counts)
