"""Jobs that maintain and export the ledger of load jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from stowline.functions.loads import duration
from stowline.jobs.results import JobResult, finished
from stowline.operators import ledger as ledger_ops
from stowline.operators.forecasts import Forecast
from stowline.operators.keyed import skew_join
from stowline.operators.loader_status import current_reports
from stowline.sinks.files import (
    choose_writers,
    write_csv,
    write_formats,
    write_json_lines,
)
from stowline.storage.locations import replacing
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope


def apply_writes(
    ledger: SavedLedger, writes: DataFrame, *, batches: int = 1
) -> JobResult:
    """Upsert writes into the ledger in ``batches`` ranges of write ids, committing after each.

    Committed batches survive an interrupted run, and reapplying them is idempotent.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        writes.agg(percentile_approx("write_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted(set(boundaries or [])):
        ledger.apply(writes.filter(col("write_id") <= boundary))
        writes = writes.filter(col("write_id") > boundary)
    ledger.apply(writes)
    return finished("ledger upsert", ledger.jobs())


@scratch_scope()
def refresh(
    ledger: SavedLedger, polls: DataFrame, *, include_submitted: bool = False
) -> JobResult:
    """Update active jobs from their loads' latest reports and return all jobs with a ``refreshed`` flag."""
    jobs = ledger.entries().filter(~col("removed"))
    active_jobs = materialize(ledger_ops.filter_active_jobs(jobs, include_submitted))
    # Filter before parsing, since most poll responses belong to loads that finished long ago.
    active_polls = skew_join(
        polls, active_jobs.select("load_id").distinct(), ["load_id"], "left_semi"
    )
    reports = current_reports(active_polls, *ledger_ops.REFRESH_FIELDS)
    refreshed = ledger.edit(ledger_ops.refreshed_jobs(active_jobs, reports))
    flags = refreshed.select("job_key", lit(True).alias("refreshed"))
    flagged_jobs = (
        ledger.jobs().join(flags, "job_key", "left").fillna(False, ["refreshed"])
    )
    return finished("ledger refresh", flagged_jobs, refreshed_jobs=refreshed.count())


def remove_expired_jobs(
    ledger: SavedLedger, *, now: int, max_age: int = ledger_ops.THIRTY_DAYS_SECONDS
) -> JobResult:
    """Remove jobs older than ``max_age`` seconds and return the remaining jobs."""
    removed = ledger.remove_where(ledger_ops.is_expired(now, max_age))
    return finished("ledger cleanup", ledger.jobs(), removed_jobs=removed.count())


def export_completed(
    jobs: DataFrame, output: str, *, now: int, formats: str | Sequence[str] = "json"
) -> JobResult:
    """Export completed jobs as JSON with all job fields, or as CSV with their durations."""
    writers = choose_writers(
        {"csv": partial(_write_durations, now), "json": _write_job_fields}, formats
    )
    completed, counts = materialize_measuring(
        ledger_ops.filter_jobs_by_status(jobs, "completed"), jobs=count("*")
    )
    write_formats(completed, output, writers)
    return finished("ledger export", _select_durations(completed, now), **counts)


def train_forecast(
    forecast: Forecast, jobs: DataFrame, output: str, *, split_at: int
) -> JobResult:
    """Train on jobs submitted before ``split_at``, save ``model`` and return predictions for the later jobs.

    The reported ``error`` is measured on those later jobs, which are held out from training.
    """
    jobs = materialize(jobs)
    model = forecast.fit(jobs.filter(col("submitted_at") < split_at))
    if model is not None:
        with replacing(jobs.sparkSession, f"{output}/model") as temp_path:
            model.save(temp_path)
        # Reload to drop the training summary, which references the SparkSession and can't be serialized for tasks.
        model = PipelineModel.load(f"{output}/model")
    holdout_predictions = forecast.predict(
        model, jobs.filter(col("submitted_at") >= split_at)
    )
    predictions, metrics = materialize_measuring(
        holdout_predictions, error=forecast.mean_error()
    )
    return finished(
        f"training of {forecast.name}",
        predictions.select("job_key", forecast.name),
        **metrics,
    )


def _select_durations(jobs: DataFrame, now: int) -> DataFrame:
    graph_uri = coalesce("graph_uri", lit("")).alias("graph_uri")
    return jobs.select(
        "job_key",
        "load_id",
        "source_uri",
        graph_uri,
        "status",
        duration(now).alias("duration"),
    )


def _write_durations(now: int, jobs: DataFrame, path: str) -> None:
    write_csv(_select_durations(jobs, now).drop("job_key"), path)


def _write_job_fields(jobs: DataFrame, path: str) -> None:
    write_json_lines(jobs.select(*ledger_ops.JOB_FIELDS), path)
