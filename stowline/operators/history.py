"""Commit graphs of versioned repositories: listings, histories, logs and unreachable commits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    timestamp_seconds,
    when,
    zeroifnull,
)

from stowline.operators.commit_blocks import BLOCK_SIZE, find_reachable_commits
from stowline.operators.keyed import fan_out_join, skew_join
from stowline.operators.ordering import with_global_row_number, with_group_row_number
from stowline.storage.workspace import materialize


def find_ancestors(
    start_commits: DataFrame, commits: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Expand rows of repo, ``origin`` (a string) and commit_id with all their ancestor commits.

    Commits are deduplicated per origin. Ids that are not commits of the repository are not traversed.
    """
    return find_reachable_commits(start_commits, commits, block_size)


def histories(heads: DataFrame, commits: DataFrame) -> DataFrame:
    """Return repo, ``head`` and commit_id for each distinct head (repo, commit_id) and its ancestors."""
    start_commits = heads.withColumn("origin", col("commit_id"))
    return find_ancestors(start_commits, commits).withColumnRenamed("origin", "head")


def build_commit_log(
    branches: DataFrame,
    commits: DataFrame,
    amount: int | None = None,
    after: str | None = None,
) -> DataFrame:
    """Return each branch's history, numbered from newest to oldest in ``log_no``.

    ``after`` is an exclusive pagination cursor: each log resumes after that commit id, and logs
    that don't contain it are omitted. ``amount`` is the page size.
    """
    details = commits.select("commit_id", "created_at", "committer", "message")
    entries = skew_join(
        materialize(histories(branches, commits)), details, ["commit_id"]
    )
    log = with_group_row_number(
        entries, ["head"], [desc("created_at"), desc("commit_id")], "log_no"
    )
    if after is None:
        log = log.withColumn("skipped", lit(0))
    else:
        offsets = log.filter(col("commit_id") == after).select(
            "head", col("log_no").alias("skipped")
        )
        log = skew_join(log, offsets, ["head"]).filter(col("log_no") > col("skipped"))
    if amount is not None:
        log = log.filter(col("log_no") <= col("skipped") + amount)
    branch_logs = fan_out_join(
        branches.withColumnRenamed("commit_id", "head"), log, ["repo", "head"]
    )
    return branch_logs.select("repo", "branch_name", "log_no", *details.columns)


def find_reclaimable_addresses(
    branches: DataFrame, commits: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the physical addresses referenced only by commits that are unreachable from any branch."""
    reachable = find_ancestors(
        branches.withColumn("origin", lit("any")), commits
    ).select("commit_id", "origin")
    references = skew_join(
        objects.dropna(subset="physical_address"), reachable, ["commit_id"], "left"
    )
    # Reachable references to an address share a null key, so partial aggregation combines them before the shuffle.
    unreachable_commit = when(col("origin").isNull(), col("commit_id")).alias(
        "dead_commit"
    )
    return (
        references.groupBy("physical_address", unreachable_commit)
        .agg(F.max("size_bytes").alias("size_bytes"))
        .groupBy("physical_address")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            count("*").alias("commit_count"),
            bool_and(col("dead_commit").isNotNull()).alias("is_dead"),
        )
        .filter("is_dead")
        .drop("is_dead")
    )


def find_idle_repositories(commits: DataFrame, since: int) -> DataFrame:
    """Return each ``repo`` whose latest commit is earlier than ``since`` (epoch seconds)."""
    latest = commits.groupBy("repo").agg(F.max("created_at").alias("latest"))
    return latest.filter(col("latest") < timestamp_seconds(lit(since))).select("repo")


def list_repositories(
    branches: DataFrame,
    commits: DataFrame,
    objects: DataFrame,
    default_branch: str,
    amount: int | None = None,
    after: str | None = None,
    settings: DataFrame | None = None,
) -> DataFrame:
    """List repositories, numbered by name, with branch and commit counts and the default branch's head and size.

    ``after`` is an exclusive pagination cursor on the name, and ``amount`` is the page size; ``has_more``
    indicates whether rows remain after the page. ``settings`` can override ``default_branch`` per repo.
    """
    is_default = col("branch_name") == default_branch
    if settings is not None:
        branches = skew_join(branches, settings, ["repo"], "left")
        is_default = coalesce(col("branch_name") == col("default_branch"), is_default)
    repo_stats = (
        branches.select(
            "repo", "branch_name", when(is_default, col("commit_id")).alias("head")
        )
        .unionByName(
            commits.select("repo", "commit_id", "created_at"), allowMissingColumns=True
        )
        .groupBy("repo")
        .agg(
            count("branch_name").alias("branch_count"),
            count("commit_id").alias("commit_count"),
            F.min("created_at").alias("created_at"),
            F.max("head").alias("main_commit_id"),
        )
    )
    page = with_global_row_number(materialize(repo_stats), ["repo"], "repo_no").select(
        "repo", "repo_no", *repo_stats.columns[1:]
    )
    has_more = False
    if after is not None:
        page = page.filter(col("repo") > after)
    if amount is not None:
        first_repo_no, remaining_count = page.agg(F.min("repo_no"), count("*")).first()
        page = page.filter(col("repo_no") < (first_repo_no or 0) + amount)
        has_more = remaining_count > amount
    tree_stats = objects.groupBy(col("commit_id").alias("main_commit_id")).agg(
        count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes")
    )
    totals = {
        name: when(isnotnull("main_commit_id"), zeroifnull(name))
        for name in tree_stats.columns[1:]
    }
    return skew_join(page, tree_stats, ["main_commit_id"], "left").withColumns(
        {**totals, "has_more": lit(has_more)}
    )
