"""The result type returned by jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger("stowline.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's main output, read back from storage, and the metrics it reports."""

    rows: DataFrame
    figures: dict[str, float | None]


def finished(job_name: str, rows: DataFrame, **metrics: float | None) -> JobResult:
    """Log the job's metrics and return them with the output rows as a ``JobResult``."""
    logger.info(
        "%s finished%s",
        job_name,
        "".join(f", {name}={value}" for name, value in metrics.items()),
    )
    return JobResult(rows, metrics)
