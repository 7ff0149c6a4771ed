"""Queries on versioned object repositories."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from stowline.functions import paths
from stowline.functions.file_types import file_type
from stowline.jobs import versioning
from stowline.jobs.repositories import create_repositories, delete_repositories
from stowline.operators import history, snapshots
from stowline.operators.merge_bases import find_merge_bases, pair_with_destination
from stowline.operators.ordering import page
from stowline.operators.path_ranges import RangeDigests
from stowline.operators.snapshots import BRANCH, BRANCH_PATH, CONTENT
from stowline.plans import inputs, site
from stowline.sources.tables import (
    BRANCH_CHANGES,
    BUCKET_OBJECTS,
    DATASET_REVISIONS,
    REPO_BRANCHES,
    REPO_OBJECTS,
)
from stowline.storage.repositories import CommitNote, Repositories
from stowline.storage.workspace import materialize, work_folder

_FOURTEEN_DAYS = 14 * 24 * 3600


def branch_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each branch's pending uploads and deletes and return the resulting trees."""
    result = versioning.commit_changes(
        Repositories.read(spark, data_dir),
        BRANCH_CHANGES.read(spark, data_dir),
        work_folder(spark, "repositories"),
        note=CommitNote("Commit pending changes"),
    )
    return result.rows.select(*BRANCH_PATH, *CONTENT, "change_kind")


def branch_pending_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's uncommitted additions, removals and modifications."""
    repositories = Repositories.read(spark, data_dir)
    changes = BRANCH_CHANGES.read(spark, data_dir).drop("written_at")
    return snapshots.find_uncommitted_changes(
        repositories.branches, repositories.objects, changes
    )


def branch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree from merging each branch into main, resolving conflicts in favor of the branch."""
    result = versioning.merge_branches(
        Repositories.read(spark, data_dir),
        work_folder(spark, "repositories"),
        note=CommitNote("Merge into main"),
        strategy="source-wins",
        destination=site.MAIN_BRANCH,
    )
    return result.rows.select(*BRANCH_PATH, *CONTENT, "taken_from", "is_conflict")


def merge_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each branch into main, persisting only the upserted or deleted paths."""
    result = versioning.merge_branches(
        Repositories.read(spark, data_dir),
        work_folder(spark, "repositories"),
        note=CommitNote("Merge into main"),
        strategy="source-wins",
        destination=site.MAIN_BRANCH,
        as_edits=True,
    )
    return result.rows.select(*BRANCH_PATH, "deleted", *CONTENT)


def merge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's merge base with main and its ahead/behind commit counts."""
    merge_bases = _find_main_merge_bases(Repositories.read(spark, data_dir))
    return merge_bases.select(
        *BRANCH, col("base_id").alias("base_commit_id"), "ahead", "behind"
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting paths that block merging each branch into main without a strategy."""
    repositories = Repositories.read(spark, data_dir)
    merges = materialize(
        snapshots.filter_diverged_merges(
            _find_main_merge_bases(repositories).drop("ahead", "behind")
        )
    )
    return snapshots.conflicts(_three_way_diff(merges, repositories.objects))


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, changed and conflicting paths for a dry-run merge of each branch into main."""
    repositories = Repositories.read(spark, data_dir)
    merges = materialize(
        _find_main_merge_bases(repositories)
        .dropna(subset="base_id")
        .drop("ahead", "behind")
    )
    return snapshots.summarize_merge_changes(
        merges, _three_way_diff(merges, repositories.objects)
    )


def bucket_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each repository's export folder from the vault into main and return the resulting trees."""
    result = versioning.import_folder(
        Repositories.read(spark, data_dir),
        BUCKET_OBJECTS.read(spark, data_dir),
        work_folder(spark, "repositories"),
        source_folder=site.VAULT_URI + "/exports/{repo}/",
        destination_folder="imported/",
        note=CommitNote("Import the export folder"),
        branch=site.MAIN_BRANCH,
    )
    return result.rows.select(
        "repo", "object_path", *CONTENT, "physical_address", "imported"
    )


def dataset_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dataset's current files to its repository's main branch and return the resulting trees."""
    result = versioning.publish_datasets(
        Repositories.read(spark, data_dir),
        inputs.read_current_files(spark, data_dir, "rev"),
        inputs.inventory(spark, data_dir, site.VAULT_BUCKET),
        work_folder(spark, "repositories"),
        store_uri=site.VAULT_URI,
        note=CommitNote("Publish the current files"),
        branch=site.MAIN_BRANCH,
    )
    return result.rows.select(
        "repo", "object_path", *CONTENT, "change_kind", "source_rev"
    )


def repository_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all repositories by name, with their branch and commit counts and the head and size of main."""
    repositories = Repositories.read(spark, data_dir)
    return history.list_repositories(
        repositories.branches,
        repositories.commits,
        repositories.objects,
        site.MAIN_BRANCH,
    ).drop("has_more")


def repository_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty repository for each dataset that does not have one."""
    repo_names = DATASET_REVISIONS.read(spark, data_dir).select(
        col("dataset").alias("repo")
    )
    requests = repo_names.withColumn(
        "storage_namespace", concat(lit(site.REPOSITORY_FOLDER), "repo")
    )
    repositories = Repositories.read(spark, data_dir)
    path = work_folder(spark, "repositories")
    return create_repositories(
        repositories, requests, path, note=CommitNote("Repository created")
    ).rows


def repository_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete repositories with no commits in the last 14 days and report deletion counts and freed storage for each."""
    repositories = Repositories.read(spark, data_dir)
    path = work_folder(spark, "repositories")
    idle_repos = history.find_idle_repositories(
        repositories.commits, site.NOW - _FOURTEEN_DAYS
    )
    return delete_repositories(
        repositories, BRANCH_CHANGES.read(spark, data_dir), idle_repos, path
    ).rows


def tree_folder_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the contents of ``data-old/`` to ``data/`` in each branch and return the moved objects."""
    result = versioning.change_folder(
        Repositories.read(spark, data_dir),
        work_folder(spark, "folder-move"),
        operation="move",
        folder="data-old/",
        new_folder="data/",
        first_change_id=time.time_ns(),
    )
    return result.rows.select(
        *BRANCH, "old_path", "new_path", "physical_address", "overwrites"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths added, removed and changed in each branch relative to main."""
    repositories = Repositories.read(spark, data_dir)
    branch_pairs = pair_with_destination(repositories.branches, site.MAIN_BRANCH)
    diff_pairs = branch_pairs.withColumnsRenamed(
        {"destination_id": "left_id", "source_id": "right_id"}
    )
    return snapshots.diff_trees(
        diff_pairs, repositories.objects, digests=RangeDigests(repositories.objects)
    )


def commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's commit history, newest first."""
    repositories = Repositories.read(spark, data_dir)
    return history.build_commit_log(repositories.branches, repositories.commits)


def commit_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diff statistics for each commit relative to its first parent."""
    repositories = Repositories.read(spark, data_dir)
    return snapshots.count_commit_changes(repositories.commits, repositories.objects)


def reclaimable_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored objects referenced only by the unreachable commits of deleted branches."""
    repositories = Repositories.read(spark, data_dir)
    return history.find_reclaimable_addresses(
        repositories.branches, repositories.commits, repositories.objects
    )


def tree_level_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects and subfolders directly under ``data/`` in each branch."""
    return snapshots.list_level(
        _read_branch_trees(spark, data_dir), BRANCH, "object_path", prefix="data/"
    )


def object_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of up to 20 objects under ``data/`` per branch, starting after ``data/index.json``."""
    objects = page(
        _read_branch_trees(spark, data_dir),
        BRANCH,
        "object_path",
        20,
        prefix="data/",
        after="data/index.json",
    )
    return objects.select(*BRANCH, "item_no", "object_path", "size_bytes", "has_more")


def branch_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of up to five branches per repository."""
    branches = page(REPO_BRANCHES.read(spark, data_dir), ["repo"], "branch_name", 5)
    return branches.select("repo", "item_no", "branch_name", "commit_id", "has_more")


def file_type_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the file type of each distinct object path."""
    return _read_distinct_paths(spark, data_dir).withColumn(
        "file_type", file_type(col("object_path"))
    )


def path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct object path into segments, directory, base name and extension."""
    path = col("object_path")
    return _read_distinct_paths(spark, data_dir).withColumns(
        {
            "segments": paths.segments(path),
            "clean_path": paths.clean_path(path),
            "base_name": paths.base_name(path),
            "dir_name": paths.dir_name(path),
            "file_extension": paths.extension(path),
        }
    )


def _find_main_merge_bases(repositories: Repositories) -> DataFrame:
    return find_merge_bases(
        pair_with_destination(repositories.branches, site.MAIN_BRANCH),
        repositories.commits,
    )


def _three_way_diff(merges: DataFrame, objects: DataFrame) -> DataFrame:
    return snapshots.diff_three_way(
        merges,
        objects,
        CONTENT,
        snapshots.find_source_changes(merges, RangeDigests(objects)),
    )


def _read_branch_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.get_branch_trees(
        REPO_BRANCHES.read(spark, data_dir), REPO_OBJECTS.read(spark, data_dir)
    )


def _read_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return REPO_OBJECTS.read(spark, data_dir).select("object_path").distinct()
