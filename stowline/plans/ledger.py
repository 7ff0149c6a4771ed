"""Queries on the load job ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.functions import loads
from stowline.jobs import ledger as ledger_jobs
from stowline.jobs.cancelling import cancel_loads
from stowline.operators import forecasts, ledger
from stowline.plans import inputs, site
from stowline.sources.tables import LEDGER_WRITES, STATUS_POLLS
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.workspace import work_folder

_TIMES = ("submitted_at", "started_at", "completed_at", "failed_at")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all writes into the saved ledger in batches, keeping the latest write per key."""
    saved_ledger = SavedLedger(spark, work_folder(spark, "ledger"))
    return ledger_jobs.apply_writes(
        saved_ledger, LEDGER_WRITES.read(spark, data_dir), batches=2
    ).rows


def ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update active jobs from the latest loader status reports and return the saved ledger."""
    refresh_result = ledger_jobs.refresh(
        inputs.create_saved_ledger(spark, data_dir), STATUS_POLLS.read(spark, data_dir)
    )
    return refresh_result.rows.select(
        "job_key",
        "load_id",
        "status",
        "started_at",
        "completed_at",
        "failed_at",
        "total_records",
        "loaded_records",
        "error_details",
        "refreshed",
    )


def ledger_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove jobs older than 30 days from the saved ledger and return the remaining jobs."""
    retained_jobs = ledger_jobs.remove_expired_jobs(
        inputs.create_saved_ledger(spark, data_dir), now=site.NOW
    ).rows
    return retained_jobs.select(
        "job_key", "load_id", "status", loads.job_time().alias("job_time")
    )


def load_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel loads still in flight after an hour and return the outcome for each affected job."""
    saved_ledger = inputs.create_saved_ledger(spark, data_dir)
    overdue_jobs = ledger.filter_overdue_jobs(saved_ledger.jobs(), site.NOW)
    return cancel_loads(
        saved_ledger,
        STATUS_POLLS.read(spark, data_dir),
        overdue_jobs,
        work_folder(spark, "cancellations"),
    ).rows


def ledger_export_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed jobs and their durations as CSV and JSON."""
    jobs = inputs.read_ledger_jobs(spark, data_dir)
    output_dir = work_folder(spark, "completed-jobs")
    return ledger_jobs.export_completed(
        jobs, output_dir, now=site.NOW, formats=["csv", "json"]
    ).rows


def active_job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued and running jobs with their progress and elapsed time."""
    jobs = inputs.read_ledger_jobs(
        spark, data_dir, "load_id", "status", "total_records", "loaded_records", *_TIMES
    )
    return ledger.filter_active_jobs(jobs).select(
        "job_key",
        "load_id",
        "status",
        loads.progress_percent().alias("progress_percent"),
        loads.duration(site.NOW).alias("duration"),
    )


def job_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of jobs in each status."""
    return ledger.count_by_status(inputs.read_ledger_jobs(spark, data_dir, "status"))


def failed_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed jobs with their error codes and details."""
    report_columns = ("load_id", "dataset", "file_path", "failed_at")
    jobs = inputs.read_ledger_jobs(
        spark, data_dir, *report_columns, "status", "errors", "error_details"
    )
    return ledger.filter_jobs_by_status(jobs, "failed").select(
        "job_key",
        *report_columns,
        col("errors.code").alias("error_code"),
        "error_details"
    )


def load_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and redundant reloads for files submitted more than once."""
    return ledger.summarize_retries(LEDGER_WRITES.read(spark, data_dir))


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier loads and predict the duration of recent ones, for use in setting timeouts."""
    return _train_forecast(spark, data_dir, forecasts.DurationForecast())


def load_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent load's failure probability so that high-risk loads can be checked first."""
    return _train_forecast(spark, data_dir, forecasts.FailureForecast())


def _train_forecast(
    spark: SparkSession, data_dir: str, forecast: forecasts.Forecast
) -> DataFrame:
    jobs = inputs.read_ledger_jobs(
        spark, data_dir, "status", "rdf_format", "file_path", "total_records", *_TIMES
    )
    output_dir = work_folder(spark, "forecast")
    return ledger_jobs.train_forecast(
        forecast, jobs, output_dir, split_at=site.TRAINING_ENDS
    ).rows
