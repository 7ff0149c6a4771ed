"""Scratch space in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stowline.storage.locations import Location

_SCRATCH_OPTIONS = {
    # Hashes, keys and terms have high cardinality, and attempting dictionary encoding doubles the write time.
    "parquet.enable.dictionary": False,
    # Scratch tables are only read after the write returns, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


class _ScratchFolder(Location):
    """A temporary directory with a name generated by this run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, work_folder(spark, "scratch"))

    def remove(self) -> None:
        self._files.delete(self._path, True)


_scoped_scratch_folders: ContextVar[list[_ScratchFolder]] = ContextVar(
    "written_in_scope"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one.

    That gets a temporary folder of its own, which lasts as long as the Python process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="stowline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by application to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/stowline-{app_id}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing :func:`scratch_scope`, if any, exits."""
    folder = _ScratchFolder(spark)
    _scoped_scratch_folders.get([]).append(folder)
    return str(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The result survives executor loss.

    Uses Parquet instead of ``checkpoint()`` so that downstream reads get column pruning,
    filter pushdown and size statistics for join strategy selection.
    """
    folder = scratch_folder(rows.sparkSession)
    rows.write.options(**_SCRATCH_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_measuring(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` on ``rows`` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result. Only the final result's table is retained."""
    result_folders: list[_ScratchFolder] = []
    for step in steps:
        with scratch_scope():
            scoped_folders = _scoped_scratch_folders.get()
            scoped_folders += result_folders
            rows = materialize(step(rows))
            result_folders = [scoped_folders.pop()]
    _scoped_scratch_folders.get([]).extend(result_folders)
    return rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize` within this block or decorated function.

    Use only when all results are persisted elsewhere before exit, such as in a streaming micro-batch.
    """
    scoped_folders: list[_ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()
