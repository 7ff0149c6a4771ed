"""Compare sketch estimates with exact results and evaluate models on held-out jobs."""

import math
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from stowline.jobs.ledger import train_forecast
from stowline.operators.forecasts import DurationForecast, FailureForecast
from stowline.operators.ledger import get_current_jobs
from stowline.plans import ledger, rdf, site, transfers
from stowline.plans.ledger_sql import FAILURE_OUTCOMES, LOG_RUN_TIMES
from stowline.plans.rdf_sql import EXACT_DISTINCT_COUNTS
from stowline.plans.transfers_sql import SORTED_OBJECT_SIZES
from stowline.sources.tables import LEDGER_WRITES
from tests.support import to_multiset, create_df, run_sql


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    exact_rows = sorted(to_multiset(run_sql(data_dir, EXACT_DISTINCT_COUNTS)))
    for estimate, exact in zip(
        sorted(rdf.store_header_approx(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = sorted(to_multiset(run_sql(data_dir, SORTED_OBJECT_SIZES)))
    approx_rows = sorted(transfers.object_size_quantiles(spark, data_dir).collect())
    for row, (bucket, folder, sizes) in zip(approx_rows, exact_rows, strict=True):
        assert row[:4] == (bucket, folder, len(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = math.floor((quantile - 0.005) * len(sizes))
            max_rank = math.ceil((quantile + 0.005) * len(sizes))
            assert estimate in sizes[max(min_rank - 1, 0) : max_rank]


def get_train_test_outcomes(
    data_dir: str, query: str
) -> tuple[list[float], dict[str, float]]:
    """Return the training labels as a list and the held-out test labels by job key."""
    jobs = run_sql(data_dir, query).to_pylist()
    test_labels = {
        job["job_key"]: job["outcome"]
        for job in jobs
        if job["submitted_at"] >= site.TRAINING_ENDS
    }
    return [
        job["outcome"] for job in jobs if job["job_key"] not in test_labels
    ], test_labels


def test_duration_model_halves_mean_baseline_error(spark, large_dir):
    train_labels, test_labels = get_train_test_outcomes(large_dir, LOG_RUN_TIMES)
    predictions = dict(ledger.load_duration_model(spark, large_dir).collect())
    log_mae = fmean(
        abs(math.log(predictions[key]) - label) for key, label in test_labels.items()
    )
    assert log_mae <= 0.5 * fmean(
        abs(fmean(train_labels) - label) for label in test_labels.values()
    )


def test_failure_model_beats_failure_rate_baseline(spark, large_dir):
    train_labels, test_labels = get_train_test_outcomes(large_dir, FAILURE_OUTCOMES)
    predictions = dict(ledger.load_failure_model(spark, large_dir).collect())
    brier_score = fmean(
        (predictions[key] - label) ** 2 for key, label in test_labels.items()
    )
    assert brier_score <= 0.9 * fmean(
        (fmean(train_labels) - label) ** 2 for label in test_labels.values()
    )


@pytest.mark.parametrize(
    ("forecast", "value"), [(DurationForecast(), 20.0), (FailureForecast(), 0.0)]
)
def test_models_handle_empty_and_single_row_training_sets(
    spark, tmp_path, forecast, value
):
    defaults = {"removed": False, "rdf_format": "turtle", "total_records": 9}
    completed_job = defaults | {
        "write_id": 1,
        "source_uri": "a",
        "status": "completed",
        "submitted_at": 1,
        "started_at": 5,
        "completed_at": 25,
    }
    queued_job = defaults | {
        "write_id": 2,
        "source_uri": "b",
        "status": "queued",
        "submitted_at": 100,
        "file_path": "new.zip",
    }
    jobs_df = get_current_jobs(
        create_df(spark, LEDGER_WRITES, [completed_job, queued_job])
    )
    untrained_result = train_forecast(forecast, jobs_df, str(tmp_path), split_at=0)
    assert dict(untrained_result.rows.collect()) == {
        "a|default": None,
        "b|default": None,
    }
    trained_result = train_forecast(forecast, jobs_df, str(tmp_path), split_at=50)
    assert dict(trained_result.rows.collect()) == {"b|default": pytest.approx(value)}
    assert trained_result.figures == {"error": None}
    assert PipelineModel.load(str(tmp_path / "model")).stages
