"""Jobs that modify versioned repositories.

Each job takes the initial repository state and the ``path`` where all subsequent commits and branch
updates are saved. A job sees what earlier jobs saved there, and its own writes are committed
atomically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    create_map,
    current_timestamp,
    isnull,
    lit,
    monotonically_increasing_id,
    try_element_at,
    when,
)

from stowline.functions.content import content_uri
from stowline.jobs.results import JobResult, finished
from stowline.operators import snapshots
from stowline.operators.keyed import first_per_key, skew_join
from stowline.operators.manifests import with_stored_size
from stowline.operators.merge_bases import find_merge_bases, pair_with_destination
from stowline.operators.path_ranges import RangeDigests
from stowline.operators.snapshots import BRANCH, BRANCH_PATH, OBJECT_FACTS
from stowline.sinks.files import write_table
from stowline.storage.parallel import run_concurrently
from stowline.storage.repositories import (
    CommitNote,
    Repositories,
    add_commits,
    move_heads,
    new_commit_id,
    mark_changes_processed,
    filter_pending_changes,
)
from stowline.storage.saved_tables import SavedTables
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope

FOLDER_OPERATIONS = ("move", "copy", "remove")


@scratch_scope()
def commit_changes(
    given: Repositories, changes: DataFrame, path: str, *, note: CommitNote
) -> JobResult:
    """Commit each branch's pending uploads and deletes, and return the new trees.

    The last committed change is tracked per path, so replayed changes and superseded late arrivals
    are skipped. Changes to unknown branches are saved as ``unknown_branch_changes``. Uploads with no
    ``physical_address`` are committed without one and counted as ``uploads_without_address``.
    """
    tables, repositories = _open(given, path)
    pending = filter_pending_changes(tables, snapshots.get_latest_changes(changes))
    pending = materialize(skew_join(pending, repositories.branches, BRANCH))
    old_heads = pending.groupBy(*BRANCH, "commit_id").agg(
        F.max("change_id").alias("last_change")
    )
    commits = _build_child_commits(old_heads, col("last_change").cast("string"))
    trees = snapshots.apply_changes(old_heads, repositories.objects, pending)
    trees = skew_join(
        trees.filter(col("change_kind") != "removed"), commits.drop("parents"), BRANCH
    )
    unmatched_changes = skew_join(
        changes, repositories.branches, BRANCH, "left_anti"
    ).distinct()
    trees, unmatched_count, _ = run_concurrently(
        tables.spark,
        lambda: add_commits(tables, commits, trees, note, heads=commits),
        lambda: tables.replace("unknown_branch_changes", unmatched_changes).count(),
        lambda: mark_changes_processed(tables, pending),
    )
    tables.commit()
    no_address_count = trees.filter(
        col("change_kind").isin("added", "changed") & isnull("physical_address")
    ).count()
    return finished(
        "commit",
        trees,
        unknown_branch_changes=unmatched_count,
        uploads_without_address=no_address_count,
    )


@scratch_scope()
def merge_branches(
    given: Repositories,
    path: str,
    *,
    note: CommitNote,
    strategy: str = "none",
    destination: str = "main",
    source: str | None = None,
    as_edits: bool = False,
) -> JobResult:
    """Three-way merge branches into each repository's ``destination``, and return the new trees.

    With a ``source`` branch, the destination advances to the merge commit. Without one, every other
    branch gets its own independent merge commit and no head is updated.

    ``strategy`` controls conflict resolution: ``source-wins``, ``dest-wins`` or ``none``, which rejects
    conflicting merges and saves their ``conflicts``. Branches that share no history with the
    destination are saved as ``unrelated_branches``. Existing merges are skipped.

    Large trees are compared path by path only in ranges whose digests differ, and those digests are saved too.
    With ``as_edits``, the job saves and returns only each tree's diff against the destination. Later jobs
    still see full trees.
    """
    if strategy not in snapshots.MERGE_STRATEGIES:
        raise ValueError(
            f"strategy must be one of {', '.join(snapshots.MERGE_STRATEGIES)}"
        )
    tables, repositories = _open(given, path)
    merges = materialize(
        _find_pending_merges(repositories, strategy, destination, source)
    )
    unrelated = merges.filter(col("base_id").isNull()).select(*BRANCH)
    merges = merges.dropna(subset="base_id")
    changes = snapshots.find_source_changes(
        merges, RangeDigests(repositories.objects, tables)
    )
    diff = snapshots.diff_three_way(merges, repositories.objects, changes=changes)
    rejected_count = 0
    if strategy == "none":
        diff = materialize(diff)
        rejected = (
            tables.replace("conflicts", snapshots.conflicts(diff))
            .select(*BRANCH)
            .distinct()
        )
        merges, rejected_count = (
            merges.join(rejected, list(BRANCH), "left_anti"),
            rejected.count(),
        )
    resolve_merge = snapshots.merge_edits if as_edits else snapshots.merged_trees
    trees = resolve_merge(diff, source_wins=strategy == "source-wins")
    if changes and not as_edits:
        trees = trees.unionByName(
            snapshots.get_untouched_paths(changes, repositories.objects)
        )
    trees = skew_join(trees, merges.select(*BRANCH, "commit_id"), BRANCH)
    heads = (
        None if source is None else merges.withColumn("branch_name", lit(destination))
    )
    trees, unrelated_count = run_concurrently(
        tables.spark,
        lambda: add_commits(tables, merges, trees, note, heads, as_edits),
        lambda: tables.replace("unrelated_branches", unrelated).count(),
    )
    tables.commit()
    return finished(
        "merge",
        trees,
        unrelated_branches=unrelated_count,
        refused_merges=rejected_count,
    )


@scratch_scope()
def import_folder(
    given: Repositories,
    bucket_objects: DataFrame,
    path: str,
    *,
    source_folder: str,
    destination_folder: str,
    note: CommitNote,
    branch: str = "main",
) -> JobResult:
    """Commit a bucket folder as ``destination_folder`` of each repository's branch, by reference.

    See :func:`stowline.operators.snapshots.find_importable_objects` for ``source_folder``. Repositories
    whose source folder is empty are left unchanged.
    """
    tables, repositories = _open(given, path)
    branches = repositories.branches.filter(col("branch_name") == branch)
    imports, counts = materialize_measuring(
        snapshots.find_importable_objects(
            branches, bucket_objects, source_folder, destination_folder
        ),
        imported_objects=count("*"),
    )
    old_heads = branches.join(imports.select(*BRANCH).distinct(), list(BRANCH))
    commits = _build_child_commits(
        old_heads, lit(source_folder), lit(destination_folder)
    )
    trees = snapshots.replace_folder(
        old_heads, repositories.objects, destination_folder, imports
    )
    trees = add_commits(
        tables,
        commits,
        skew_join(trees, commits.drop("parents"), BRANCH),
        note,
        heads=commits,
    )
    tables.commit()
    return finished("import", trees, **counts)


@scratch_scope()
def publish_datasets(
    given: Repositories,
    files: DataFrame,
    inventory: DataFrame,
    path: str,
    *,
    store_uri: str,
    note: CommitNote,
    branch: str = "main",
) -> JobResult:
    """Commit each dataset's ``files`` (dataset, rev, file_path, file_hash) to the repository of the same name.

    Returns the resulting trees. The branch is created if needed, and each commit's metadata records the
    ``source_rev``. No commit is added if the head already has that rev and all of its files.
    Objects reference content in the store; ``copies`` lists what to copy to make a repository
    self-contained. Files absent from the store's ``inventory`` are saved as ``missing_files`` instead.
    """
    tables, repositories = _open(given, path)
    named_files = files.filter(col("file_path") != "").select(
        "dataset", lit(branch), "file_path", "rev", "file_hash"
    )
    deduplicated = first_per_key(
        named_files.toDF(*BRANCH_PATH, "source_rev", "file_hash"),
        BRANCH_PATH,
        ["file_hash"],
    )
    is_missing = isnull("stored_size")
    sized_files, counts = materialize_measuring(
        with_stored_size(deduplicated, inventory), missing_files=count_if(is_missing)
    )
    uploads = sized_files.filter(~is_missing).withColumns(
        {
            "checksum": col("file_hash"),
            "size_bytes": col("stored_size"),
            "modified_at": (
                lit(note.created_at) if note.created_at else current_timestamp()
            ),
            "physical_address": content_uri(store_uri, col("file_hash")),
            "content_type": lit(None).cast("string"),
        }
    )
    heads = (
        uploads.select(*BRANCH, "source_rev")
        .distinct()
        .join(repositories.branches, list(BRANCH), "left")
    )
    heads = materialize(heads)
    trees = skew_join(
        snapshots.upsert_objects(heads, repositories.objects, uploads),
        heads.drop("commit_id"),
        BRANCH,
    )
    trees = tables.replace("publication", trees)
    new_objects = trees.filter(col("change_kind").isin("added", "changed"))
    commits = materialize(
        _build_publication_commits(heads, new_objects, repositories.commits)
    )
    commit_trees = skew_join(trees, commits.select(*BRANCH, "commit_id"), BRANCH)
    copies = new_objects.select(
        col("physical_address").alias("source_uri"),
        *BRANCH_PATH,
        "size_bytes",
        "source_rev",
    )
    run_concurrently(
        tables.spark,
        lambda: add_commits(tables, commits, commit_trees, note, heads=commits),
        lambda: tables.append("copies", copies),
        lambda: tables.replace(
            "missing_files",
            sized_files.filter(is_missing).select("repo", "object_path", "file_hash"),
        ),
    )
    tables.commit()
    return finished("publication", trees, **counts)


def create_branch(
    given: Repositories, path: str, *, name: str, source: str = "main"
) -> JobResult:
    """Create branch ``name`` from ``source`` in every repository that has ``source`` but not ``name``."""
    tables, repositories = _open(given, path)
    branches = repositories.branches
    existing = branches.filter(col("branch_name") == name)
    source_heads = branches.filter(col("branch_name") == source).join(
        existing, "repo", "left_anti"
    )
    created = move_heads(tables, source_heads.withColumn("branch_name", lit(name)))
    tables.commit()
    return finished("branch creation", created)


def delete_branch(given: Repositories, path: str, *, name: str) -> JobResult:
    """Delete the branch from every repository, retaining its commits and objects."""
    tables, repositories = _open(given, path)
    branches_to_delete = repositories.branches.filter(col("branch_name") == name)
    deleted = move_heads(
        tables, branches_to_delete.withColumn("commit_id", lit(None).cast("string"))
    )
    tables.commit()
    return finished("branch deletion", deleted.drop("commit_id"))


def change_folder(
    repositories: Repositories,
    output: str,
    *,
    operation: str,
    folder: str,
    new_folder: str | None = None,
    first_change_id: int,
) -> JobResult:
    """Move, copy or remove a folder in every branch by writing pending ``changes`` to commit.

    Uploads reference the existing addresses, so no data is copied. Change IDs are unique and at
    least ``first_change_id``, which should be greater than all earlier change IDs.
    """
    if operation not in FOLDER_OPERATIONS:
        raise ValueError(f"operation must be one of {', '.join(FOLDER_OPERATIONS)}")
    if (operation == "remove") != (new_folder is None):
        raise ValueError("move and copy need a new folder, and remove takes none")
    branches = repositories.branches
    objects = repositories.objects
    if operation == "remove":
        affected = snapshots.get_branch_trees(
            branches, objects, snapshots.to_folder_prefix(folder)
        )
        affected = materialize(affected.withColumnRenamed("object_path", "old_path"))
    else:
        affected = materialize(
            snapshots.plan_folder_move(branches, objects, folder, new_folder)
        )
    changes = _as_changes(affected, deleted=operation == "remove")
    if operation == "move":
        # Where the two folders overlap, an upload takes precedence over a delete of the same path.
        uploads_and_deletes = changes.unionByName(_as_changes(affected, deleted=True))
        changes = first_per_key(uploads_and_deletes, BRANCH_PATH, ["deleted"])
    audit_cols = {
        "change_id": monotonically_increasing_id() + first_change_id,
        "written_at": current_timestamp(),
    }
    write_table(changes.withColumns(audit_cols), f"{output}/changes")
    return finished(f"folder {operation}", affected)


def _open(given: Repositories, path: str) -> tuple[SavedTables, Repositories]:
    tables = SavedTables(given.branches.sparkSession, path)
    return tables, given.with_saved(tables)


def _build_child_commits(heads: DataFrame, *id_inputs: Column) -> DataFrame:
    parents = array("commit_id")
    return heads.select(
        *BRANCH,
        parents.alias("parents"),
        new_commit_id(parents, *id_inputs).alias("commit_id"),
    )


def _build_publication_commits(
    heads: DataFrame, new_objects: DataFrame, commits: DataFrame
) -> DataFrame:
    """Build a child commit for each head, unless its tree is unchanged and it was published from the same rev."""
    if "metadata" in commits.columns:
        published = commits.select(
            "commit_id",
            try_element_at("metadata", lit("source_rev")).alias("source_rev"),
        )
        same_rev_heads = heads.join(published, ["commit_id", "source_rev"], "left_semi")
        up_to_date_heads = same_rev_heads.join(
            new_objects.select(*BRANCH).distinct(), list(BRANCH), "left_anti"
        )
        heads = heads.join(up_to_date_heads, list(BRANCH), "left_anti")
    parents = array_compact(array("commit_id"))
    return heads.select(
        *BRANCH,
        parents.alias("parents"),
        new_commit_id(parents, col("source_rev")).alias("commit_id"),
        create_map(lit("source_rev"), "source_rev").alias("metadata"),
    )


def _find_pending_merges(
    repositories: Repositories, strategy: str, destination: str, source: str | None
) -> DataFrame:
    """Return the merge commits that do not exist yet, with their merge bases."""
    pairs = pair_with_destination(repositories.branches, destination)
    if source is None:
        merges = find_merge_bases(pairs, repositories.commits)
    else:
        pairs = pairs.filter(col("branch_name") == source)
        merges = find_merge_bases(pairs, repositories.commits).filter(col("ahead") > 0)
    parents = array("destination_id", "source_id")
    merges = merges.withColumns(
        {"parents": parents, "commit_id": new_commit_id(parents, lit(strategy))}
    )
    return merges.drop("ahead", "behind").join(
        repositories.commits, "commit_id", "left_anti"
    )


def _as_changes(affected: DataFrame, deleted: bool) -> DataFrame:
    """Build change records: deletes of the old paths if ``deleted``, otherwise uploads to the new paths."""
    metadata_cols = (name for name in OBJECT_FACTS if name != "modified_at")
    return affected.select(
        *BRANCH,
        col("old_path" if deleted else "new_path").alias("object_path"),
        lit(deleted).alias("deleted"),
        *(when(lit(not deleted), col(name)).alias(name) for name in metadata_cols),
    )
