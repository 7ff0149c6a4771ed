"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from stowline.operators.catalog import latest_revisions
from stowline.operators.expansion import NamePredicate, expand_directories
from stowline.operators.ledger import get_current_jobs
from stowline.operators.transfers import remote
from stowline.plans import site
from stowline.sources.locks import parse_locks
from stowline.sources.ntriples import statements
from stowline.sources.tables import (
    BUCKET_OBJECTS,
    DATASET_REVISIONS,
    DIR_LISTINGS,
    LEDGER_WRITES,
    RDF_LINES,
)
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.workspace import work_folder


def inventory(spark: SparkSession, data_dir: str, bucket: str) -> DataFrame:
    """Read the object inventory of a bucket."""
    return remote(BUCKET_OBJECTS.read(spark, data_dir), bucket)


def read_ledger_jobs(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return the ledger state after applying all writes, with the given fields (default: all)."""
    return get_current_jobs(LEDGER_WRITES.read(spark, data_dir), *fields)


def create_saved_ledger(spark: SparkSession, data_dir: str) -> SavedLedger:
    """Create a new persisted ledger with all writes applied, for a job to modify."""
    ledger = SavedLedger(spark, work_folder(spark, "ledger"))
    ledger.apply(LEDGER_WRITES.read(spark, data_dir))
    return ledger


def read_current_files(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    named: NamePredicate | None = None
) -> DataFrame:
    """List the files in each dataset's latest revision, with its ``columns``. Older lock files aren't parsed."""
    latest = latest_revisions(
        DATASET_REVISIONS.read(spark, data_dir), *columns, "lock_text"
    )
    return expand_directories(
        parse_locks(latest), DIR_LISTINGS.read_for_parsing(spark, data_dir)
    ).files(named=named)


def read_rdf_statements(
    spark: SparkSession, data_dir: str, *predicates: str
) -> DataFrame:
    """Read the RDF statements from all dumps, optionally filtered by predicate."""
    return statements(
        RDF_LINES.read_for_parsing(spark, data_dir), site.BASE_IRI, predicates
    )
