"""Maintain a catalog of each dataset's current outputs from revisions that may arrive out of order."""

from pyspark.sql import DataFrame

from stowline.operators.catalog import REVISION_ORDER
from stowline.operators.keyed import last_per_key
from stowline.sources import locks
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_tables import KeyedTable, SavedTables
from stowline.storage.workspace import materialize

# Each dataset's lock file is stored as one row, so a newer revision replaces all its outputs atomically.
_CATALOG = KeyedTable(
    "catalog",
    f"dataset string, committed_at timestamp, revision_id bigint, stages {locks.STAGES_TYPE}",
    merge=lambda revisions: last_per_key(revisions, ["dataset"], REVISION_ORDER),
)


def update_catalog(saved: SavedTables, revisions: DataFrame) -> None:
    """Upsert a batch of revisions into the catalog and quarantine unparseable ones in ``unreadable_locks``."""
    parsed = materialize(
        locks.parse_locks(revisions.select("dataset", *REVISION_ORDER, "lock_text"))
    )
    run_concurrently(
        saved.spark,
        lambda: _CATALOG.upsert(saved, locks.readable(parsed)),
        lambda: saved.append("unreadable_locks", locks.unreadable(parsed)),
    )
    saved.compact("unreadable_locks", locks.unreadable(parsed).schema)


def read_catalog(saved: SavedTables) -> DataFrame:
    """Return the outputs of each dataset's latest revision with a parseable lock file."""
    outputs = locks.stage_outputs(_CATALOG.read(saved))
    return outputs.select(
        "dataset", "stage", "out_no", "revision_id", "out_path", "out_hash"
    )
