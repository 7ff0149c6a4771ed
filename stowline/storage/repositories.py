"""Versioned repositories: base tables overlaid with saved commits, branch updates and deletions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    sha1,
    struct,
    to_json,
)

from stowline.operators.keyed import last_per_key, skew_join
from stowline.operators.snapshots import BRANCH, BRANCH_PATH
from stowline.sources.tables import REPO_BRANCHES, REPO_COMMITS, REPO_OBJECTS
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_tables import KeyedTable, SavedTables
from stowline.storage.tree_layers import LAYER_SCHEMAS, add_layers, apply_layers

_METADATA_TYPE = "map<string,string>"
_SAVED_COMMITS_SCHEMA = f"{REPO_COMMITS.schema}, metadata {_METADATA_TYPE}"
_HEADS = KeyedTable(
    "heads",
    f"{REPO_BRANCHES.schema}, version int",
    merge=lambda heads: last_per_key(heads, BRANCH, ["version"]),
)
_COMMITTED = KeyedTable(
    "committed_changes",
    "repo string, branch_name string, object_path string, committed_id bigint",
    merge=lambda df: df.groupBy(*BRANCH_PATH).agg(
        F.max("committed_id").alias("committed_id")
    ),
)
_SETTINGS_SCHEMA = "repo string, storage_namespace string, default_branch string"


@dataclass(frozen=True)
class Repositories:
    """The commits, branches and object trees of any number of repositories."""

    commits: DataFrame
    branches: DataFrame
    objects: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Repositories":
        """Read the repository tables from a data directory."""
        return cls(
            *(
                table.read(spark, data_dir)
                for table in (REPO_COMMITS, REPO_BRANCHES, REPO_OBJECTS)
            )
        )

    def names(self) -> DataFrame:
        """Return each distinct ``repo`` that has a branch or a commit."""
        return (
            self.branches.select("repo").union(self.commits.select("repo")).distinct()
        )

    def with_saved(self, store: SavedTables) -> "Repositories":
        """Return these repositories with all changes saved in ``store`` applied."""
        if not store.version:
            return self
        commits = self.commits
        branches = self.branches
        objects = self.objects
        if "deleted_repos" in store:
            deleted_repos = store.read("deleted_repos", "repo string")
            commits = _anti_join(commits, deleted_repos)
            branches = _anti_join(branches, deleted_repos)
            objects = _anti_join(
                objects, store.read("deleted_trees", "commit_id string")
            )
        new_heads = _HEADS.read(store).drop("version")
        return Repositories(
            commits.unionByName(
                store.read("commits", _SAVED_COMMITS_SCHEMA), allowMissingColumns=True
            ),
            branches.join(new_heads, list(BRANCH), "left_anti").unionByName(
                new_heads.dropna(subset="commit_id")
            ),
            apply_layers(
                store, objects.unionByName(store.read("objects", REPO_OBJECTS.schema))
            ),
        )


@dataclass(frozen=True)
class CommitNote:
    """The message, committer, timestamp (default: the write time) and extra ``metadata`` for new commits."""

    message: str
    committer: str | None = None
    created_at: datetime | None = None
    metadata: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not (self.message or "").strip():
            raise ValueError("a commit needs a message")


def new_commit_id(parents: Column, *inputs: Column) -> Column:
    """Hash the row's branch, parents and inputs into a deterministic commit ID that is stable across reruns."""
    return sha1(
        to_json(
            struct(*BRANCH, parents.alias("parents"), array(*inputs).alias("inputs"))
        )
    )


def add_commits(
    store: SavedTables,
    commits: DataFrame,
    trees: DataFrame,
    info: CommitNote,
    heads: DataFrame | None,
    as_deltas: bool = False,
) -> DataFrame:
    """Write commits (commit_id, repo, parents), their trees, and the branch ``heads`` that point to them.

    Nothing is visible until ``store.commit()``, so a head never points to a partial tree. Returns the
    written trees, including any extra columns. A commit's own ``metadata`` is merged over ``info.metadata``.
    With ``as_deltas``, ``trees`` holds only the diff against each commit's first parent; see :func:`add_layers`.
    """
    overrides = (
        col("metadata")
        if "metadata" in commits.columns
        else create_map().cast(_METADATA_TYPE)
    )
    defaults = create_map(
        *(lit(text) for pair in info.metadata.items() for text in pair)
    ).cast(_METADATA_TYPE)
    commit_records = commits.select(
        "commit_id",
        "repo",
        "parents",
        lit(info.committer).cast("string").alias("committer"),
        lit(info.message).alias("message"),
        lit(info.created_at or datetime.now(UTC)).alias("created_at"),
        map_concat(
            map_filter(defaults, lambda k, _: ~map_contains_key(overrides, k)),
            overrides,
        ).alias("metadata"),
    )
    writes = [
        lambda: (
            add_layers(store, commits, trees)
            if as_deltas
            else store.append("objects", trees)
        ),
        lambda: store.append("commits", commit_records),
    ]
    if heads is not None:
        writes.append(lambda: move_heads(store, heads))
    return run_concurrently(store.spark, *writes)[0]


def move_heads(store: SavedTables, heads: DataFrame) -> DataFrame:
    """Upsert branch heads, creating branches as needed. A null ``commit_id`` deletes the branch."""
    versioned_heads = heads.select(
        *BRANCH, "commit_id", lit(store.version).alias("version")
    )
    return _HEADS.upsert(store, versioned_heads).drop("version")


def filter_pending_changes(store: SavedTables, changes: DataFrame) -> DataFrame:
    """Return the changes that are newer than the last processed change for their branch and path."""
    joined = changes.join(_COMMITTED.read(store), list(BRANCH_PATH), "left")
    return joined.filter(
        isnull("committed_id") | (col("change_id") > col("committed_id"))
    ).drop("committed_id")


def mark_changes_processed(store: SavedTables, changes: DataFrame) -> None:
    """Record that these changes have been committed or discarded."""
    _COMMITTED.upsert(store, changes.withColumn("committed_id", col("change_id")))


def read_settings(store: SavedTables) -> DataFrame:
    """Read repo, storage_namespace and default_branch for the repositories created in this store."""
    return store.read("settings", _SETTINGS_SCHEMA)


def add_settings(store: SavedTables, new_repos: DataFrame) -> None:
    """Append the settings of new repositories; see :func:`read_settings`."""
    store.append(
        "settings", new_repos.select("repo", "storage_namespace", "default_branch")
    )


def remove_repositories(
    store: SavedTables, repo_names: DataFrame, tree_ids: DataFrame
) -> None:
    """Remove repositories (repo) and trees (commit_id), effective at the next ``store.commit()``.

    The keys are saved as tombstones to avoid copying the base tables. The saved overlay tables are
    rewritten, so a name or ID can be reused.
    """
    store.append("deleted_repos", repo_names)
    store.append("deleted_trees", tree_ids)
    remaining_by_table = {
        _HEADS.name: _anti_join(_HEADS.read(store), repo_names),
        "commits": _anti_join(store.read("commits", _SAVED_COMMITS_SCHEMA), repo_names),
        "objects": _anti_join(store.read("objects", REPO_OBJECTS.schema), tree_ids),
        "settings": _anti_join(read_settings(store), repo_names),
        **{
            table: _anti_join(store.read(table, schema), tree_ids)
            for table, schema in LAYER_SCHEMAS.items()
        },
    }
    for table, df in remaining_by_table.items():
        if table in store:
            store.replace(table, df)


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_join(df, keys, keys.columns, "left_anti")
