"""Jobs that process lock files and directory listings. Each writes to named subdirectories of ``output``.

Jobs with the same ``index_path`` share a persistent index of parsed listings and parse only unindexed listings.
"""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    sort_array,
    when,
)

from stowline.functions.content import content_uri, is_directory
from stowline.functions.text import regexp_extract_or_null
from stowline.functions.urls import DEFAULT_REV, dataset_ref_pattern, parse_dataset_ref
from stowline.jobs.results import JobResult, finished
from stowline.operators import catalog, content_store, lineage, manifests
from stowline.operators.expansion import expand_directories
from stowline.operators.keyed import last_per_key, skew_join
from stowline.sinks.files import (
    choose_writers,
    write_formats,
    write_json_lines,
    write_table,
)
from stowline.sinks.manifests import MANIFEST_WRITERS, write_checksum_list
from stowline.sources import listings as listing_source
from stowline.sources import locks as lock_source
from stowline.storage.listing_index import ListingIndex, RawListings
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_tables import SavedTables
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope

GRAPH_SET_VERSION = 1


def select_revisions(revisions: DataFrame, refs: Sequence[str], host: str) -> DataFrame:
    """Return the revisions matching ``refs``. A reference without a rev resolves to the dataset's latest revision.

    Raises ValueError if a reference is malformed or matches no revision.
    """
    parsed_refs = []
    for ref in dict.fromkeys(refs):
        match = re.fullmatch(dataset_ref_pattern(host), ref)
        if not match:
            raise ValueError(
                f"{ref!r} is not of the form https://{host}/ORG/NAME[#REV]"
            )
        parsed_refs.append((ref, match[1], match[2], match[3] or DEFAULT_REV))
    refs_df = revisions.sparkSession.createDataFrame(
        parsed_refs, "ref string, org string, dataset string, asked_rev string"
    )
    revisions_with_org = revisions.withColumn(
        "org", parse_dataset_ref(col("dataset_ref"), host)["org"]
    )
    # Safe to broadcast, since this side holds only the caller-supplied references.
    matching_revisions = revisions_with_org.join(
        broadcast(refs_df), ["org", "dataset"]
    ).filter(col("asked_rev").isin(col("rev"), lit(DEFAULT_REV)))
    selected_revisions, metrics = materialize_measuring(
        last_per_key(matching_revisions, ["ref"], catalog.REVISION_ORDER),
        refs=collect_set("ref"),
    )
    if unmatched_refs := sorted(set(refs) - set(metrics["refs"])):
        raise ValueError(f"no such revision: {', '.join(unmatched_refs)}")
    return selected_revisions.select(revisions.columns).dropDuplicates(["revision_id"])


def export_manifest(
    revisions: DataFrame,
    listings: RawListings,
    inventory: DataFrame,
    output: str,
    *,
    store_uri: str,
    host: str,
    refs: Sequence[str] = (),
    formats: str | Sequence[str] = "csv",
    index_path: str | None = None,
) -> JobResult:
    """Export the file manifest for the revisions in ``refs`` (default: all) as CSV, JSON or md5sum.

    Unreadable lock files and unresolved items are written to ``problems`` instead of failing the job.
    """
    writers = choose_writers(MANIFEST_WRITERS, formats)
    if refs:
        revisions = select_revisions(revisions, refs, host)
    locks = lock_source.parse_locks(
        revisions.select("revision_id", "dataset_ref", "lock_text")
    )
    expansion = expand_directories(locks, listings, index_path, reached_only=bool(refs))
    errors = expansion.faults()
    files, error_count = run_concurrently(
        revisions.sparkSession,
        lambda: materialize(manifests.manifest(expansion, inventory, store_uri)),
        lambda: write_table(errors, f"{output}/problems").count(),
    )
    write_formats(files, output, writers)
    return finished("manifest export", files, problems=error_count)


@scratch_scope()
def summarize_manifests(
    revisions: DataFrame,
    listings: RawListings,
    inventory: DataFrame,
    output: str,
    *,
    index_path: str | None = None,
) -> JobResult:
    """Write per-revision totals to ``summary`` and quarantine skipped revisions in ``unreadable_locks``."""
    locks = lock_source.parse_locks(
        revisions.select("revision_id", "dataset_ref", "lock_text")
    )
    expansion = expand_directories(locks, listings, index_path)
    summary, unreadable_count = run_concurrently(
        revisions.sparkSession,
        lambda: write_table(
            manifests.summarize_revisions(expansion, inventory), f"{output}/summary"
        ),
        lambda: _quarantine_locks(expansion.locks, output),
    )
    return finished("manifest summary", summary, unreadable_locks=unreadable_count)


def verify_downloads(
    revisions: DataFrame,
    listings: RawListings,
    blobs: DataFrame,
    output: str,
    *,
    index_path: str | None = None,
) -> JobResult:
    """Verify downloaded files against each dataset's latest manifest and write its checksums to ``md5sum``."""
    locks = lock_source.parse_locks(catalog.latest_revisions(revisions, "lock_text"))
    checksum_results, counts = materialize_measuring(
        manifests.verify_checksums(
            expand_directories(locks, listings, index_path).files(), blobs
        ),
        failed_files=count_if(col("verdict") == "failed"),
        missing_files=count_if(col("verdict") == "missing"),
    )
    write_checksum_list(checksum_results, f"{output}/md5sum")
    return finished("checksum verification", checksum_results, **counts)


def scan_locks(revisions: DataFrame, output: str, *, store_uri: str) -> JobResult:
    """Return every stage output with its hash and storage URI, and quarantine ``unreadable_locks``."""
    locks = materialize(
        lock_source.parse_locks(revisions.select("revision_id", "lock_text"))
    )
    out_hash = col("out_hash")
    outputs = lock_source.stage_outputs(locks).select(
        "revision_id",
        "stage",
        "out_no",
        "out_path",
        out_hash,
        is_directory(out_hash).alias("is_directory"),
        "size_bytes",
        "nfiles",
        content_uri(store_uri, out_hash).alias("storage_uri"),
    )
    return finished(
        "lock scan", outputs, unreadable_locks=_quarantine_locks(locks, output)
    )


def trace_provenance(revisions: DataFrame, output: str) -> JobResult:
    """Trace the outputs of each dataset's latest revision back to their external inputs.

    The inputs are written to ``outside_inputs``, along with their origin if the lock file records it.
    """
    latest = catalog.latest_revisions(revisions, "revision_id", "lock_text")
    locks = materialize(
        lock_source.readable(lock_source.parse_locks(latest, in_detail=True))
    )
    external_inputs = write_table(
        lineage.outside_inputs(locks), f"{output}/outside_inputs"
    )
    sources = lineage.trace_output_sources(locks, external_inputs)
    provenance = sources.join(locks.select("revision_id", "dataset"), "revision_id")
    return finished(
        "provenance trace", provenance.select("dataset", *sources.columns[1:])
    )


def scan_listings(listings: DataFrame, output: str) -> JobResult:
    """Return all listing entries and quarantine ``unreadable_listings``."""
    parsed, counts = materialize_measuring(
        listing_source.parse_listings(listings),
        unreadable_listings=count_if(~col("is_readable")),
    )
    write_table(listing_source.unreadable(parsed), f"{output}/unreadable_listings")
    return finished("listing scan", listing_source.entries(parsed), **counts)


def index_listings(listings: RawListings, index_path: str) -> JobResult:
    """Index new listings and return each subdirectory link with the state of its target.

    The state is ``readable``, ``unreadable`` or ``absent``, which exposes broken links before a lock depends on them.
    """
    index = ListingIndex(
        listings.sparkSession if isinstance(listings, DataFrame) else listings.spark,
        index_path,
    )
    parsed_count = index.add(listings)
    state = (
        when(col("is_readable"), "readable")
        .when(~col("is_readable"), "unreadable")
        .otherwise("absent")
    )
    links = skew_join(
        index.subfolders(),
        index.states().toDF("entry_hash", "is_readable"),
        ["entry_hash"],
        "left",
    )
    links = links.withColumn("target_state", state).drop("is_readable")
    return finished("listing indexing", links, parsed_listings=parsed_count)


def find_orphans(
    revisions: DataFrame,
    listings: RawListings,
    inventory: DataFrame,
    *,
    index_path: str | None = None,
) -> JobResult:
    """List stored content that is unreachable from any revision. Nothing is deleted.

    Content referenced only by an unreadable lock file or listing also appears orphaned, so check
    the reported counts before acting on the list.
    """
    expansion = expand_directories(
        lock_source.parse_locks(revisions.select("lock_text")), listings, index_path
    )
    unreadable_listings = expansion.reached_listings.filter(~col("is_readable"))
    unreadable_lock_count, unreadable_listing_count = run_concurrently(
        revisions.sparkSession,
        lock_source.unreadable(expansion.locks).count,
        unreadable_listings.count,
    )
    return finished(
        "orphan search",
        content_store.find_orphaned_content(expansion, inventory),
        unreadable_locks=unreadable_lock_count,
        unreadable_listings=unreadable_listing_count,
    )


def resolve_source_datasets(
    revisions: DataFrame,
    output: str,
    *,
    host: str,
    pins_first: bool = False,
    all_pins: bool = False,
    names: Sequence[str] = (),
) -> JobResult:
    """Resolve each revision's source datasets and write their sorted references to ``sources``.

    The datasets to resolve are ``names``, defaulting to the revision's ``wanted`` column. They are looked
    up in the catalog; with ``pins_first``, the revision's pins take precedence. ``all_pins`` selects every
    pin instead. Unresolved names are written to ``unknown_names``.
    """
    if all_pins and pins_first:
        raise ValueError("choose either pins_first or all_pins")
    if all_pins and names:
        raise ValueError("all_pins takes no names")
    mode = "all-pins" if all_pins else "pins-first" if pins_first else "catalog-only"
    requests = revisions.withColumn("wanted", lit(list(names))) if names else revisions
    is_unknown = col("origin") == "unknown"
    sources, counts = materialize_measuring(
        catalog.resolve_sources(requests, revisions, host, mode),
        unknown_names=count_if(is_unknown),
    )
    revision_sources = sources.groupBy("revision_id").agg(
        sort_array(collect_list("source_ref")).alias("sources")
    )
    unknown_names = sources.filter(is_unknown).select("revision_id", "source_name")
    run_concurrently(
        revisions.sparkSession,
        lambda: write_json_lines(revision_sources, f"{output}/sources"),
        lambda: write_table(unknown_names, f"{output}/unknown_names"),
    )
    return finished("source setup", sources, **counts)


def register_graph_sets(
    revisions: DataFrame,
    listings: RawListings,
    indexed_objects: DataFrame,
    registry_path: str,
    *,
    created_at: datetime | None = None,
    index_path: str | None = None,
) -> JobResult:
    """Append a record to the registry at ``registry_path`` for each HDT file that has no graph set yet.

    A graph set exists if it is in the registry or the ``indexed_objects`` inventory contains its descriptor,
    ``graph-set/<name>/graph-set.json``. Existing graph sets are not modified.
    """
    tables = SavedTables(revisions.sparkSession, registry_path)
    set_name = regexp_extract_or_null(
        col("object_key"), r"(?s)\Agraph-set/(.+)/graph-set\.json\z"
    ).alias("set_name")
    existing_sets = tables.read("graph_sets", "set_name string").union(
        indexed_objects.select(set_name)
    )
    locks = lock_source.parse_locks(revisions.select("revision_id", "lock_text"))
    graph_sets, counts = materialize_measuring(
        manifests.graph_sets(
            expand_directories(locks, listings, index_path), existing_sets
        ),
        new_sets=count_if(~col("reused")),
    )
    if counts["new_sets"]:
        records = graph_sets.filter(~col("reused")).select(
            "set_name",
            lit(GRAPH_SET_VERSION).alias("version"),
            lit(created_at or datetime.now(UTC)).alias("created_at"),
            "file_path",
            col("file_hash").alias("md5"),
        )
        tables.append("graph_sets", records)
        tables.commit()
    return finished("graph set registration", graph_sets.drop("file_hash"), **counts)


def _quarantine_locks(locks: DataFrame, output: str) -> int:
    return write_table(
        lock_source.unreadable(locks), f"{output}/unreadable_locks"
    ).count()
