"""Persistent storage for the ledger of load jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stowline.functions.loads import job_key
from stowline.operators.keyed import last_per_key
from stowline.operators.ledger import JOB_FIELDS
from stowline.sources.tables import LEDGER_WRITES
from stowline.storage.saved_tables import KeyedTable, SavedTables

_VERSION_COLUMNS = ("write_id", "edit_no")
_ENTRIES = KeyedTable(
    "entries",
    f"job_key string, edit_no int, {LEDGER_WRITES.schema}",
    merge=lambda entries: last_per_key(entries, ["job_key"], _VERSION_COLUMNS),
)


class SavedLedger:
    """A ledger stored at ``path``, initially empty. Each change is committed atomically.

    The current entry for a job key is the one with the highest (write_id, edit_no). External writes
    have edit_no 0. Internal edits keep the write_id and increment edit_no, so they take precedence
    over a replayed write but are superseded by a newer one. Removing a job leaves a tombstone,
    which prevents a late-arriving write from restoring it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def jobs(self) -> DataFrame:
        """Return job_key and the sixteen job fields for every job, excluding tombstones."""
        return self.entries().filter(~col("removed")).select("job_key", *JOB_FIELDS)

    def version(self) -> int:
        """Return the number of committed changes."""
        return SavedTables(self.spark, self.path).version

    def entries(self) -> DataFrame:
        """Return all jobs and tombstones with their version columns."""
        return _ENTRIES.read(SavedTables(self.spark, self.path))

    def apply(self, writes: DataFrame) -> None:
        """Merge a batch of inserts, replacements and deletes. Idempotent and independent of batch order."""
        self._upsert(writes.withColumns({"job_key": job_key(), "edit_no": lit(0)}))

    def edit(self, entries: DataFrame) -> DataFrame:
        """Save updated rows from :meth:`entries` and return them. Omitted fields are set to null."""
        return self._upsert(entries.withColumn("edit_no", col("edit_no") + 1))

    def put(self, jobs: DataFrame) -> DataFrame:
        """Upsert jobs, one per job_key, and return their entries."""
        versioned_jobs = jobs.join(
            self.entries().select("job_key", *_VERSION_COLUMNS), "job_key", "left"
        )
        return self.edit(
            versioned_jobs.fillna(0, ["edit_no"]).withColumn("removed", lit(False))
        )

    def remove(self, job_keys: DataFrame) -> DataFrame:
        """Remove the jobs with the given keys and return their tombstones."""
        return self._remove(
            self.entries().join(job_keys.select("job_key").distinct(), "job_key")
        )

    def remove_where(self, condition: Column) -> DataFrame:
        """Remove the jobs that match ``condition`` and return their tombstones."""
        return self._remove(self.entries().filter(condition))

    def _remove(self, entries: DataFrame) -> DataFrame:
        live_entries = entries.filter(~col("removed")).select(
            "job_key", *_VERSION_COLUMNS
        )
        return self.edit(live_entries.withColumn("removed", lit(True)))

    def _upsert(self, entries: DataFrame) -> DataFrame:
        store = SavedTables(self.spark, self.path)
        upserted_entries = _ENTRIES.upsert(
            store, entries.to(StructType.fromDDL(_ENTRIES.schema))
        )
        store.commit()
        return upserted_entries
