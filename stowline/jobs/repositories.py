"""Jobs that create and delete whole repositories, on the same saved state as :mod:`stowline.jobs.versioning`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from stowline.jobs.results import JobResult, finished
from stowline.operators.keyed import first_per_key, skew_join, union_all
from stowline.storage import repositories as stored
from stowline.storage.parallel import run_concurrently
from stowline.storage.repositories import CommitNote, Repositories
from stowline.storage.saved_tables import SavedTables
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope

_DELETION_METRICS = (
    "branch_count",
    "commit_count",
    "change_count",
    "object_count",
    "freed_count",
    "freed_bytes",
)


@scratch_scope()
def create_repositories(
    given: Repositories, requests: DataFrame, path: str, *, note: CommitNote
) -> JobResult:
    """Create an empty repository for each request (repo, storage_namespace, and optionally default_branch).

    Each name gets one ``outcome``: ``rejected`` if it or its namespace is null, empty or ``0``, otherwise ``exists``
    or ``created``. A new repository has an empty root commit on its default branch (``main`` unless specified).
    Valid requests are deduplicated by name, keeping the first when ordered by namespace and branch.
    """
    tables = SavedTables(requests.sparkSession, path)
    repositories = given.with_saved(tables)
    requested_branch = (
        F.col("default_branch") if "default_branch" in requests.columns else lit("")
    )
    validated = requests.select(
        "repo",
        (
            isnull(_null_if_unset(F.col("repo")))
            | isnull(_null_if_unset(F.col("storage_namespace")))
        ).alias("is_rejected"),
        "storage_namespace",
        coalesce(nullif(requested_branch, lit("")), lit("main")).alias("branch_name"),
    )
    deduplicated = first_per_key(validated, ["repo"], validated.columns[1:])
    outcome = (
        when(F.col("is_rejected"), "rejected")
        .when(F.col("exists"), "exists")
        .otherwise("created")
    )
    no_parents = array().cast("array<string>")
    # Include the version so the root commit ID differs from that of a deleted repository with the same name.
    root_id = stored.new_commit_id(
        no_parents, F.col("storage_namespace"), lit(str(tables.version))
    )
    repo_cols = {
        "storage_namespace": F.col("storage_namespace"),
        "default_branch": F.col("branch_name"),
    }
    repo_cols = (
        when(outcome == "created", col).alias(name)
        for name, col in {**repo_cols, "head_commit_id": root_id}.items()
    )
    existing_repos = repositories.names().withColumn("exists", lit(True))
    outcomes = deduplicated.join(existing_repos, "repo", "left").select(
        "repo", outcome.alias("outcome"), *repo_cols
    )
    outcomes = tables.replace("creation", outcomes)
    created = outcomes.filter(F.col("outcome") == "created")
    heads = created.withColumnsRenamed(
        {"default_branch": "branch_name", "head_commit_id": "commit_id"}
    )
    root_commits = heads.withColumn("parents", no_parents)
    no_objects = repositories.objects.limit(0)
    counts, *_ = run_concurrently(
        tables.spark,
        lambda: dict(outcomes.groupBy("outcome").count().collect()),
        lambda: stored.add_commits(tables, root_commits, no_objects, note, heads),
        lambda: stored.add_settings(tables, created),
    )
    tables.commit()
    metrics = {name: counts.get(name, 0) for name in ("created", "exists", "rejected")}
    return finished("repository creation", outcomes, **metrics)


@scratch_scope()
def delete_repositories(
    given: Repositories, changes: DataFrame, names: DataFrame, path: str
) -> JobResult:
    """Delete the repositories in ``names`` (repo) with their branches, commits, trees and pending ``changes``.

    Returns every repository with a ``deleted`` flag and deletion metrics. A tree is retained if its ID is a commit or
    head of a remaining repository. No object data is deleted: addresses that no remaining tree references are appended
    to the table ``freed_addresses``. ``pending_changes`` holds the remaining changes, and ``unknown_repositories``
    holds the names that match no repository.
    """
    tables = SavedTables(names.sparkSession, path)
    repositories = given.with_saved(tables)
    changes = stored.filter_pending_changes(tables, changes)
    requested_repos = names.select("repo").distinct().withColumn("deleted", lit(True))
    existing_repos = repositories.names().withColumn("exists", lit(True))
    statuses, counts = materialize_measuring(
        existing_repos.join(requested_repos, "repo", "full").fillna(False),
        deleted_repositories=count_if(F.col("deleted") & F.col("exists")),
        unknown_repositories=count_if(~F.col("exists")),
    )
    deleted_repos = statuses.filter("deleted AND exists").select("repo")

    def join_deleted_repos(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return skew_join(df, deleted_repos, ["repo"], how)

    commit_refs = union_all(
        df.select("repo", "commit_id")
        for df in (repositories.commits, repositories.branches)
    )
    retained_commits = join_deleted_repos(commit_refs, "left_anti").select("commit_id")
    deleted_trees = materialize(
        join_deleted_repos(commit_refs)
        .distinct()
        .join(retained_commits, "commit_id", "left_anti")
    )
    addresses = materialize(
        _find_deleted_tree_addresses(repositories.objects, deleted_trees)
    )
    freed = addresses.filter("is_freed")
    metric_dfs = [
        join_deleted_repos(repositories.branches).select(
            "repo", lit(1).alias("branch_count")
        ),
        join_deleted_repos(repositories.commits).select(
            "repo", lit(1).alias("commit_count")
        ),
        join_deleted_repos(changes)
        .select("repo", "change_id")
        .distinct()
        .select("repo", lit(1).alias("change_count")),
        addresses.select("repo", "object_count"),
        freed.select(
            "repo",
            lit(1).alias("freed_count"),
            F.col("size_bytes").alias("freed_bytes"),
        ),
    ]
    freed = freed.groupBy("physical_address").agg(
        F.max("size_bytes").alias("size_bytes")
    )
    report, *_ = run_concurrently(
        tables.spark,
        lambda: tables.replace(
            "deletion",
            _aggregate_repo_totals(
                statuses.filter("exists").drop("exists"), metric_dfs
            ),
        ),
        lambda: tables.replace(
            "unknown_repositories", statuses.filter("NOT exists").select("repo")
        ),
        lambda: tables.replace(
            "pending_changes", join_deleted_repos(changes, "left_anti")
        ),
        lambda: tables.append("freed_addresses", freed),
        lambda: stored.mark_changes_processed(tables, join_deleted_repos(changes)),
        lambda: stored.remove_repositories(
            tables, deleted_repos, deleted_trees.select("commit_id").distinct()
        ),
    )
    tables.commit()
    return finished("repository deletion", report, **counts)


def _find_deleted_tree_addresses(
    objects: DataFrame, deleted_trees: DataFrame
) -> DataFrame:
    """Return the addresses in each repository's deleted trees, flagged as freed if no other tree references them."""
    grouped = skew_join(objects, deleted_trees, ["commit_id"]).groupBy(
        "repo", "physical_address"
    )
    address_stats = grouped.agg(
        count("*").alias("object_count"), F.max("size_bytes").alias("size_bytes")
    )
    referenced = (
        skew_join(objects, deleted_trees.drop("repo"), ["commit_id"], "left_anti")
        .select("physical_address")
        .distinct()
    )
    flagged = skew_join(
        address_stats,
        referenced.withColumn("is_held", lit(True)),
        ["physical_address"],
        "left",
    )
    return flagged.withColumn(
        "is_freed", isnull("is_held") & isnotnull("physical_address")
    )


def _aggregate_repo_totals(repos: DataFrame, metric_dfs: list[DataFrame]) -> DataFrame:
    for df in metric_dfs:
        repos = repos.unionByName(df, allowMissingColumns=True)
    sums = (zeroifnull(F.sum(name)).alias(name) for name in _DELETION_METRICS)
    return repos.groupBy("repo").agg(F.max("deleted").alias("deleted"), *sums)


def _null_if_unset(text: Column) -> Column:
    return when(~text.isin("", "0"), text)
