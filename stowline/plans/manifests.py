"""Queries on lock files, their expanded manifests, and the underlying content store."""

from pyspark.sql import DataFrame, SparkSession

from stowline.jobs import manifests as manifest_jobs
from stowline.jobs import stored_objects
from stowline.operators import content_store, lineage, manifests, similarity
from stowline.operators.catalog import REVISION_ORDER
from stowline.operators.expansion import DirectoryExpansion, expand_directories
from stowline.plans import site
from stowline.plans.inputs import read_current_files, inventory
from stowline.sinks.manifests import MANIFEST_WRITERS
from stowline.sources.locks import parse_locks, stage_inputs
from stowline.sources.tables import CONTENT_BLOBS, DATASET_REVISIONS, DIR_LISTINGS
from stowline.storage.workspace import work_folder


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each revision's files with their stage, type, hash, size and URI in all manifest formats."""
    return manifest_jobs.export_manifest(
        *_read_raw_inputs(spark, data_dir),
        _read_vault_inventory(spark, data_dir),
        work_folder(spark, "manifest"),
        store_uri=site.VAULT_URI,
        host=site.CODE_HOST,
        formats=list(MANIFEST_WRITERS),
    ).rows


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's file count, total size and stage count."""
    output_dir = work_folder(spark, "manifest-summary")
    return manifest_jobs.summarize_manifests(
        *_read_raw_inputs(spark, data_dir),
        _read_vault_inventory(spark, data_dir),
        output_dir,
    ).rows


def manifest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable lock files, entries with no hash and directories that cannot be expanded."""
    return _build_expansion(spark, data_dir, "revision_id").faults()


def manifest_checksum_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the downloaded content of each dataset's current files against the expected checksums."""
    return manifest_jobs.verify_downloads(
        DATASET_REVISIONS.read(spark, data_dir),
        DIR_LISTINGS.read_for_parsing(spark, data_dir),
        CONTENT_BLOBS.read(spark, data_dir),
        work_folder(spark, "checksums"),
    ).rows


def manifest_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, removed or changed in each revision."""
    return manifests.diff_revisions(
        _build_expansion(spark, data_dir, "dataset", *REVISION_ORDER)
    )


def directory_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the directory totals declared in lock files with the listings and the vault inventory."""
    return manifests.audit_directories(
        _build_expansion(spark, data_dir, "revision_id"),
        _read_vault_inventory(spark, data_dir),
    )


def graph_set_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each HDT file as a graph set named by file name and hash, skipping existing graph sets."""
    graph_set_inventory = inventory(spark, data_dir, site.GRAPH_SET_BUCKET)
    registry_dir = work_folder(spark, "graph-sets")
    return manifest_jobs.register_graph_sets(
        *_read_raw_inputs(spark, data_dir), graph_set_inventory, registry_dir
    ).rows


def lock_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lock file's stage outputs with their effective hash and storage URI."""
    revisions = DATASET_REVISIONS.read_for_parsing(spark, data_dir)
    return manifest_jobs.scan_locks(
        revisions, work_folder(spark, "locks"), store_uri=site.VAULT_URI
    ).rows


def lock_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lock file's stage inputs with their origin and the hash and size recorded when the stage ran."""
    return stage_inputs(_read_locks(spark, data_dir, "revision_id", in_detail=True))


def lock_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage with its command and counts of outputs excluded from the store or stored elsewhere."""
    return lineage.describe_stages(
        _read_locks(spark, data_dir, "revision_id", in_detail=True)
    )


def stage_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineage edges from each stage's inputs to its outputs."""
    return lineage.build_lineage_edges(_read_locks(spark, data_dir, "revision_id"))


def stage_rerun_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stages whose recorded inputs are stale, along with all their downstream stages."""
    return lineage.find_stages_to_rerun(_read_locks(spark, data_dir, "revision_id"))


def output_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each output of every dataset's current pipeline back to its external inputs."""
    revisions = DATASET_REVISIONS.read(spark, data_dir)
    return manifest_jobs.trace_provenance(
        revisions, work_folder(spark, "provenance")
    ).rows


def missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects referenced by manifests but missing from the vault, flagging those in the mirror."""
    expansion = _build_expansion(spark, data_dir, "revision_id", "dataset")
    mirror_inventory = inventory(spark, data_dir, site.MIRROR_BUCKET)
    return content_store.find_missing_content(
        expansion, _read_vault_inventory(spark, data_dir), mirror_inventory
    )


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vault objects that are not reachable from any revision."""
    return manifest_jobs.find_orphans(
        *_read_raw_inputs(spark, data_dir), _read_vault_inventory(spark, data_dir)
    ).rows


def storage_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset's logical, physical and exclusive storage usage."""
    return content_store.summarize_storage_sharing(
        _build_expansion(spark, data_dir, "dataset"),
        _read_vault_inventory(spark, data_dir),
    )


def similar_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dataset pairs whose current content has an estimated similarity of at least 0.6."""
    pairs = similarity.find_similar_datasets(
        read_current_files(spark, data_dir), threshold=0.6
    )
    return pairs.withColumnRenamed("similarity", "similarity_estimate")


def content_object_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each cached object's content against the hash in its key."""
    return stored_objects.scan_content(spark, CONTENT_BLOBS.read(spark, data_dir))


def compressed_object_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cached objects as text lines, inferring the compression codec from their logical names."""
    blobs = CONTENT_BLOBS.read_for_parsing(spark, data_dir)
    return stored_objects.scan_text_objects(
        blobs, work_folder(spark, "object-text")
    ).rows


def _read_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return DATASET_REVISIONS.read_for_parsing(
        spark, data_dir
    ), DIR_LISTINGS.read_for_parsing(spark, data_dir)


def _read_locks(
    spark: SparkSession, data_dir: str, *columns: str, in_detail: bool = False
) -> DataFrame:
    return parse_locks(
        DATASET_REVISIONS.read_for_parsing(spark, data_dir).select(
            *columns, "lock_text"
        ),
        in_detail,
    )


def _build_expansion(
    spark: SparkSession, data_dir: str, *columns: str
) -> DirectoryExpansion:
    return expand_directories(
        _read_locks(spark, data_dir, *columns),
        DIR_LISTINGS.read_for_parsing(spark, data_dir),
    )


def _read_vault_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory(spark, data_dir, site.VAULT_BUCKET)
