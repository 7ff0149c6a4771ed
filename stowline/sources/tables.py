"""Input tables and their schemas. Each table is stored in the data directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stowline.storage.locations import Location

_MEGABYTE = 1 << 20


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory with an explicit schema.

    Rows with the same ``key`` are duplicates. ``bytes_per_task`` is the approximate minimum input
    split size, given the size of the table's row groups.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    bytes_per_task: int = 4 * _MEGABYTE

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_for_parsing(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, repartitioning it if it is too small for the scan to use all cores.

        Parsing costs far more per row than scanning. Large tables are not shuffled.
        """
        df = self.read(spark, data_dir)
        parallelism = spark.sparkContext.defaultParallelism
        if (
            Location(spark, self.path(data_dir)).size()
            < parallelism * self.bytes_per_task
        ):
            return df.repartition(parallelism, *self.key)
        return df


DATASET_REVISIONS = Table(
    "dataset_revisions",
    "revision_id bigint, dataset string, rev string, committed_at timestamp, dataset_ref string,"
    " repo_url string, lock_text string, pins array<string>, wanted array<string>",
    key=("revision_id",),
    bytes_per_task=64 * _MEGABYTE,
)
DIR_LISTINGS = Table(
    "dir_listings",
    "dir_hash string, listing_json string",
    key=("dir_hash",),
    bytes_per_task=32 * _MEGABYTE,
)
BUCKET_OBJECTS = Table(
    "bucket_objects",
    "bucket_name string, object_key string, size_bytes bigint, checksum string,"
    " modified_at timestamp",
    key=("bucket_name", "object_key"),
)
CONTENT_BLOBS = Table(
    "content_blobs",
    "object_key string, file_path string, content_bytes binary",
    key=("object_key",),
    bytes_per_task=32 * _MEGABYTE,
)
RDF_LINES = Table(
    "rdf_lines",
    "file_id bigint, line_no bigint, dataset string, dump_no int, line_text string",
    key=("file_id", "line_no"),
    bytes_per_task=2 * _MEGABYTE,
)
LOAD_CANDIDATES = Table(
    "load_candidates",
    "candidate_id bigint, endpoint string, source_uri string, file_path string, graph_uri string,"
    " dataset string, stage string, requested_at timestamp",
    key=("candidate_id",),
)
LEDGER_WRITES = Table(
    "ledger_writes",
    "write_id bigint, removed boolean, load_id string, source_uri string, graph_uri string,"
    " rdf_format string, file_path string, dataset string, stage string, status string,"
    " submitted_at bigint, started_at bigint, completed_at bigint, failed_at bigint,"
    " total_records bigint, loaded_records bigint, error_details string,"
    " errors struct<code: string, message: string>",
    key=("write_id",),
)
STATUS_POLLS = Table(
    "status_polls",
    "poll_id bigint, endpoint string, load_id string, polled_at timestamp, response_json string",
    key=("poll_id",),
)
REPO_COMMITS = Table(
    "repo_commits",
    "commit_id string, repo string, parents array<string>, committer string, message string,"
    " created_at timestamp",
    key=("commit_id",),
)
REPO_BRANCHES = Table(
    "repo_branches",
    "repo string, branch_name string, commit_id string",
    key=("repo", "branch_name"),
)
REPO_OBJECTS = Table(
    "repo_objects",
    "commit_id string, object_path string, checksum string, size_bytes bigint,"
    " modified_at timestamp, physical_address string, content_type string",
    key=("commit_id", "object_path"),
)
BRANCH_CHANGES = Table(
    "branch_changes",
    "change_id bigint, repo string, branch_name string, object_path string, deleted boolean,"
    " checksum string, size_bytes bigint, written_at timestamp",
    key=("change_id",),
)

TABLES = (
    DATASET_REVISIONS,
    DIR_LISTINGS,
    BUCKET_OBJECTS,
    CONTENT_BLOBS,
    RDF_LINES,
    LOAD_CANDIDATES,
    LEDGER_WRITES,
    STATUS_POLLS,
    REPO_COMMITS,
    REPO_BRANCHES,
    REPO_OBJECTS,
    BRANCH_CHANGES,
)
