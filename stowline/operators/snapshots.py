"""List, diff, merge and update the object trees of versioned repositories.

``objects`` holds every commit's full tree, one row per commit_id and object_path. Paths are
compared without normalization. All operations use metadata only and never access object data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    get,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from stowline.functions.paths import enclosing_folders
from stowline.functions.text import strip_prefix
from stowline.operators.keyed import (
    fan_out_join,
    group_by_hashed,
    last_per_key,
    skew_join,
)
from stowline.operators.path_ranges import RangeChanges, RangeDigests
from stowline.storage.workspace import materialize

BRANCH = ("repo", "branch_name")
BRANCH_PATH = (*BRANCH, "object_path")
CONTENT = ("checksum", "size_bytes")
OBJECT_FACTS = (*CONTENT, "modified_at", "physical_address", "content_type")
MERGE_STRATEGIES = ("source-wins", "dest-wins", "none")

_PATHS_PER_SLICE = 4096


def get_branch_trees(
    branches: DataFrame, objects: DataFrame, prefix: str = ""
) -> DataFrame:
    """Join each branch to the objects in its head commit, filtered by path prefix."""
    return fan_out_join(branches, _filter_by_prefix(objects, prefix), ["commit_id"])


def list_level(
    rows: DataFrame,
    group_cols: Sequence[str],
    path: str,
    prefix: str = "",
    delimiter: str = "/",
) -> DataFrame:
    """List each group's objects and subfolders directly under a prefix, with object counts and total bytes."""
    relative_path = strip_prefix(col(path), prefix)
    is_nested = relative_path.contains(delimiter)
    folder = concat(
        lit(prefix), substring_index(relative_path, delimiter, 1), lit(delimiter)
    )
    return (
        rows.filter(col(path).startswith(prefix))
        .groupBy(
            *group_cols,
            when(is_nested, folder).otherwise(col(path)).alias("entry_path"),
            when(is_nested, "common_prefix").otherwise("object").alias("entry_kind"),
        )
        .agg(count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes"))
    )


def diff_trees(
    pairs: DataFrame,
    objects: DataFrame,
    prefix: str = "",
    digests: RangeDigests | None = None,
) -> DataFrame:
    """Return the paths added, removed or changed from each branch's ``left_id`` to its ``right_id``.

    If ``digests`` is given, only paths in ranges that differ are compared.
    """
    differing_pairs = pairs.filter(col("left_id") != col("right_id"))
    changes = digests and digests.changes(differing_pairs, "right", ["left"])
    aligned = _align_trees(
        differing_pairs,
        _filter_by_prefix(objects, prefix),
        ("left", "right"),
        CONTENT,
        changes,
    )
    return aligned.filter(~_sides_match("left", "right")).select(
        *BRANCH_PATH,
        _change_kind("left", "right").alias("change_kind"),
        col("left.size_bytes").alias("left_size"),
        col("right.size_bytes").alias("right_size"),
    )


def count_commit_changes(commits: DataFrame, objects: DataFrame) -> DataFrame:
    """Count each commit's added, removed and changed paths and net bytes, relative to its first parent.

    Only paths present in both trees are counted individually; the rest is derived from per-tree totals.
    """
    totals = objects.groupBy("commit_id").agg(
        count("*").alias("paths"), F.sum("size_bytes").alias("size")
    )
    totals = materialize(totals.withColumn("tree_no", monotonically_increasing_id()))
    commit_totals = commits.select(
        "commit_id", "repo", get("parents", 0).alias("parent_id")
    ).join(totals, "commit_id", "left")
    parent_totals = totals.toDF("parent_id", "parent_paths", "parent_size", "parent_no")
    pairs = materialize(skew_join(commit_totals, parent_totals, ["parent_id"], "left"))
    counts = skew_join(
        pairs,
        _count_retained_paths(pairs.dropna(subset=["tree_no", "parent_no"]), objects),
        ["tree_no"],
        "left",
    )
    return counts.fillna(0).select(
        "commit_id",
        "repo",
        (col("paths") - col("kept")).alias("added_count"),
        (col("parent_paths") - col("kept")).alias("removed_count"),
        "changed_count",
        (col("size") - col("parent_size")).alias("size_delta"),
    )


def filter_diverged_merges(merges: DataFrame) -> DataFrame:
    """Return the merges where both sides have diverged from the base. Only these can have conflicts."""
    return merges.filter(~col("base_id").isin(col("source_id"), col("destination_id")))


def find_source_changes(
    merges: DataFrame, digests: RangeDigests
) -> RangeChanges | None:
    """Find the ranges where the source differs from both base and destination. A merge changes no other ranges."""
    return digests.changes(
        merges.dropna(subset="base_id"), "source", ["base", "destination"]
    )


def diff_three_way(
    merges: DataFrame,
    objects: DataFrame,
    metadata_cols: Sequence[str] = OBJECT_FACTS,
    changes: RangeChanges | None = None,
) -> DataFrame:
    """Align each branch's ``base_id``, ``source_id`` and ``destination_id`` trees by path and flag conflicts.

    If ``changes`` from :func:`find_source_changes` is given, only paths in those ranges are included.
    """
    aligned = _align_trees(
        merges.dropna(subset="base_id"),
        objects,
        ("base", "source", "destination"),
        metadata_cols,
        changes,
    )
    any_match = (
        _sides_match("source", "base")
        | _sides_match("source", "destination")
        | _sides_match("base", "destination")
    )
    return aligned.withColumn("is_conflict", ~any_match)


def conflicts(compared: DataFrame) -> DataFrame:
    """Return the paths from :func:`diff_three_way` that both sides changed in different ways."""
    conflict_kind = (
        when(col("base").isNull(), "both_added")
        .when(col("source").isNull(), "source_deleted")
        .when(col("destination").isNull(), "destination_deleted")
        .otherwise("both_changed")
    )
    return compared.filter("is_conflict").select(
        *BRANCH_PATH,
        conflict_kind.alias("conflict_kind"),
        col("source.checksum").alias("source_checksum"),
        col("destination.checksum").alias("destination_checksum"),
    )


def merged_trees(compared: DataFrame, source_wins: bool) -> DataFrame:
    """Build the merged trees from :func:`diff_three_way`, resolving conflicts according to ``source_wins``."""
    use_source = _should_take_source(source_wins)
    resolved = compared.withColumns(
        {
            "taken": when(use_source, col("source")).otherwise(col("destination")),
            "taken_from": when(use_source, "source").otherwise("destination"),
        }
    )
    return resolved.dropna(subset="taken").select(
        *BRANCH_PATH, "taken.*", "taken_from", "is_conflict"
    )


def merge_edits(compared: DataFrame, source_wins: bool) -> DataFrame:
    """Return the upserts and ``deleted`` paths that turn each destination into its :func:`merged_trees` result."""
    source_edits = compared.filter(_should_take_source(source_wins))
    return source_edits.select(
        *BRANCH_PATH, "source.*", isnull("source").alias("deleted"), "is_conflict"
    )


def get_untouched_paths(changes: RangeChanges, objects: DataFrame) -> DataFrame:
    """Return destination objects outside the :func:`find_source_changes` ranges, to complete :func:`merged_trees`."""
    destinations = changes.branches.select(
        *BRANCH, "ranges", col("destination_id").alias("commit_id")
    )
    unchanged = changes.untouched(get_branch_trees(destinations, objects)).select(
        *BRANCH_PATH, *OBJECT_FACTS
    )
    return unchanged.withColumns(
        {"taken_from": lit("destination"), "is_conflict": lit(False)}
    )


def summarize_merge_changes(merges: DataFrame, compared: DataFrame) -> DataFrame:
    """Count each merge's conflicts and cleanly added, removed and changed paths from :func:`diff_three_way`."""
    incoming = compared.filter(
        ~_sides_match("source", "base") & ~_sides_match("source", "destination")
    )
    outcome = when(col("is_conflict"), "conflict").otherwise(
        _change_kind("destination", "source")
    )
    counts = (
        count_if(outcome == kind).alias(f"{kind}_count")
        for kind in ("added", "removed", "changed", "conflict")
    )
    return (
        merges.select(*BRANCH)
        .join(incoming.groupBy(*BRANCH).agg(*counts), list(BRANCH), "left")
        .fillna(0)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upload or delete for each branch and path."""
    return last_per_key(changes, BRANCH_PATH, ["change_id"])


def apply_changes(
    branches: DataFrame, objects: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply ``changes`` to the branch trees. Changes must belong to these branches and be unique per path.

    Every path in the old or new tree gets a ``change_kind``, so removed paths are still listed.
    The ``physical_address`` and ``content_type`` columns are optional in ``changes``. Re-uploading
    identical content to a path leaves the existing object unchanged.
    """
    optional_cols = (
        col(name) if name in changes.columns else lit(None).cast("string").alias(name)
        for name in ("physical_address", "content_type")
    )
    upload = struct(*CONTENT, col("written_at").alias("modified_at"), *optional_cols)
    edits = changes.select(
        *BRANCH_PATH, "deleted", when(~col("deleted"), upload).alias("new")
    )
    trees = get_branch_trees(branches, objects).select(
        *BRANCH_PATH, struct(*OBJECT_FACTS).alias("old")
    )
    is_unchanged = col("deleted").isNull() | _sides_match("old", "new")
    return (
        trees.join(edits, list(BRANCH_PATH), "full")
        .dropna(how="all", subset=["old", "new"])
        .withColumn("result", when(is_unchanged, col("old")).otherwise(col("new")))
        .withColumn(
            "change_kind",
            when(is_unchanged, "unchanged").otherwise(_change_kind("old", "new")),
        )
        .select(*BRANCH_PATH, "result.*", "change_kind")
    )


def upsert_objects(
    branches: DataFrame, objects: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Upsert ``uploads`` into the branch trees by path. A branch without a head is treated as an empty tree.

    ``change_kind`` is ``added``, ``changed`` or ``unchanged`` for uploaded paths, and ``kept`` for all others.
    """
    new = uploads.select(*BRANCH_PATH, struct(*OBJECT_FACTS).alias("new"))
    trees = get_branch_trees(branches.dropna(subset="commit_id"), objects)
    old = trees.select(*BRANCH_PATH, struct(*OBJECT_FACTS).alias("old"))
    noop_kind = when(isnull("new"), "kept").when(
        _sides_match("old", "new"), "unchanged"
    )
    return (
        old.join(new, list(BRANCH_PATH), "full")
        .withColumn(
            "result", when(noop_kind.isNull(), col("new")).otherwise(col("old"))
        )
        .select(
            *BRANCH_PATH,
            "result.*",
            coalesce(noop_kind, _change_kind("old", "new")).alias("change_kind"),
        )
    )


def find_uncommitted_changes(
    branches: DataFrame, objects: DataFrame, changes: DataFrame
) -> DataFrame:
    """Diff each branch's uncommitted changes against its head. Only the affected paths are looked up."""
    edits = skew_join(get_latest_changes(changes), branches, BRANCH).select(
        *BRANCH_PATH, "commit_id", when(~col("deleted"), struct(*CONTENT)).alias("new")
    )
    committed = objects.select(
        "commit_id", "object_path", struct(*CONTENT).alias("old")
    )
    compared = skew_join(edits, committed, ["commit_id", "object_path"], "left")
    return compared.filter(~_sides_match("old", "new")).select(
        *BRANCH_PATH,
        _change_kind("old", "new").alias("change_kind"),
        col("old.size_bytes").alias("old_size"),
        col("new.size_bytes").alias("new_size"),
    )


def find_importable_objects(
    branches: DataFrame,
    bucket_objects: DataFrame,
    source_folder: str,
    destination_folder: str,
) -> DataFrame:
    """Map the objects under a bucket folder to paths in each branch's destination folder.

    ``source_folder`` is a URI such as ``s3://bucket/exports/{repo}/``, where ``{repo}`` is a
    placeholder for the branch's repository. Folder markers are excluded.
    """
    scheme, _, location = to_folder_prefix(source_folder).partition("://")
    bucket, _, template = location.partition("/")
    if not bucket:
        raise ValueError(
            f"the source folder must be a URI with a bucket, not {source_folder!r}"
        )
    key = col("object_key")
    is_candidate = key.startswith(template.partition("{repo}")[0]) & ~key.endswith("/")
    candidates = bucket_objects.filter(
        (col("bucket_name") == bucket) & is_candidate
    ).distinct()
    by_folder = candidates.withColumn("folder", explode(enclosing_folders(key)))
    repo_folder = replace(lit(template), lit("{repo}"), col("repo"))
    has_min_depth = size(split("folder", "/")) > template.count("/")
    matched = skew_join(
        by_folder.filter(has_min_depth),
        branches.select(*BRANCH, repo_folder.alias("folder")),
        ["folder"],
    )
    relative_path = substr(key, length("folder") + 1)
    return matched.select(
        *BRANCH,
        concat(lit(to_folder_prefix(destination_folder)), relative_path).alias(
            "object_path"
        ),
        *CONTENT,
        "modified_at",
        concat(lit(f"{scheme}://{bucket}/"), key).alias("physical_address"),
        lit(None).cast("string").alias("content_type"),
    )


def replace_folder(
    branches: DataFrame, objects: DataFrame, folder: str, imports: DataFrame
) -> DataFrame:
    """Replace a folder's contents in each branch tree with ``imports``, flagging the new rows as ``imported``."""
    outside_folder = objects.filter(
        ~col("object_path").startswith(to_folder_prefix(folder))
    )
    retained = get_branch_trees(branches, outside_folder).select(
        *BRANCH_PATH, *OBJECT_FACTS
    )
    return retained.withColumn("imported", lit(False)).unionByName(
        imports.withColumn("imported", lit(True))
    )


def plan_folder_move(
    branches: DataFrame, objects: DataFrame, folder: str, new_folder: str
) -> DataFrame:
    """Return the new path of each object under a folder, and whether it ``overwrites`` an existing object."""
    folder = to_folder_prefix(folder)
    new_folder = to_folder_prefix(new_folder)
    new_path = concat(lit(new_folder), strip_prefix(col("object_path"), folder))
    moves = get_branch_trees(branches, objects, folder).withColumn("new_path", new_path)
    existing_paths = _filter_by_prefix(objects, new_folder).select(
        "commit_id", col("object_path").alias("new_path"), lit(True).alias("overwrites")
    )
    return (
        skew_join(moves, existing_paths, ["commit_id", "new_path"], "left")
        .fillna(False, ["overwrites"])
        .select(
            *BRANCH,
            col("object_path").alias("old_path"),
            "new_path",
            *OBJECT_FACTS,
            "overwrites",
        )
    )


def to_folder_prefix(path: str) -> str:
    """Ensure a trailing slash so that ``data`` doesn't match ``data-old/``. An empty path (the root) is unchanged."""
    return path if not path or path.endswith("/") else path + "/"


def _filter_by_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    return objects.filter(col("object_path").startswith(prefix)) if prefix else objects


def _align_trees(
    branches: DataFrame,
    objects: DataFrame,
    sides: Sequence[str],
    metadata_cols: Sequence[str],
    changes: RangeChanges | None,
) -> DataFrame:
    """Return one row per branch and path, with a struct for each commit ``<side>_id`` that contains the path.

    Equivalent to a full outer join of the trees (or their changed ranges), but scans ``objects`` only once.
    """
    branches, keys = (
        (changes.branches, (*BRANCH, "ranges")) if changes else (branches, BRANCH)
    )
    id_cols = [f"{side}_id" for side in sides]
    branch_commits = branches.select(
        *keys, *id_cols, explode(array_distinct(array(*id_cols))).alias("commit_id")
    )
    side_flags = branch_commits.select(
        *keys,
        "commit_id",
        *((col(f"{side}_id") == col("commit_id")).alias(side) for side in sides),
    )
    paths = fan_out_join(side_flags, objects, ["commit_id"])
    side_aggs = (
        first(when(col(side), struct(*metadata_cols)), ignorenulls=True).alias(side)
        for side in sides
    )
    return (
        group_by_hashed(changes.touched(paths) if changes else paths, BRANCH_PATH)
        .agg(*side_aggs)
        .drop("key_hash")
    )


def _should_take_source(source_wins: bool) -> Column:
    source_changed = ~_sides_match("source", "base") & ~_sides_match(
        "source", "destination"
    )
    return source_changed & (lit(source_wins) | ~col("is_conflict"))


def _sides_match(one: str, other: str) -> Column:
    """Check whether a path is missing from both sides or has the same content on both."""
    is_match = col(one).isNull() == col(other).isNull()
    for field in CONTENT:
        is_match &= col(one)[field].eqNullSafe(col(other)[field])
    return is_match


def _change_kind(before: str, after: str) -> Column:
    return (
        when(col(before).isNull(), "added")
        .when(col(after).isNull(), "removed")
        .otherwise("changed")
    )


def _count_retained_paths(pairs: DataFrame, objects: DataFrame) -> DataFrame:
    """Count the paths each ``tree_no`` shares with its ``parent_no`` (``kept``), and how many of those changed.

    A parent and its children are sorted together by path, so each tree is shuffled at most twice, keyed by numeric
    surrogate keys rather than commit ids. Large parent-child groups are partitioned into slices by path hash.
    """
    num_slices = ceil(
        (F.sum("paths") + F.max("parent_paths")) / _PATHS_PER_SLICE
    ).alias("slices")
    parents = pairs.groupBy("parent_no", col("parent_id").alias("commit_id")).agg(
        num_slices
    )
    children = skew_join(
        pairs.select("commit_id", "tree_no", "parent_no"),
        parents.drop("commit_id"),
        ["parent_no"],
    )
    trees = children.unionByName(parents, allowMissingColumns=True)
    entries = skew_join(
        objects.select("commit_id", "object_path", *CONTENT), trees, ["commit_id"]
    )
    sliced = entries.withColumn("slice", pmod(xxhash64("object_path"), "slices")).drop(
        "commit_id", "slices"
    )
    path_window = Window.partitionBy("parent_no", "slice").orderBy(
        "object_path", asc_nulls_first("tree_no")
    )
    entry = struct("object_path", *CONTENT)
    last_parent_entry = last(when(isnull("tree_no"), entry), ignorenulls=True)
    # Repartition first so that the window's copy of each entry isn't shuffled.
    compared = sliced.repartition("parent_no", "slice").withColumns(
        {
            "old": last_parent_entry.over(
                path_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "new": entry,
        }
    )
    return (
        compared.filter(
            isnotnull("tree_no") & (col("old.object_path") == col("object_path"))
        )
        .groupBy("tree_no")
        .agg(
            count("*").alias("kept"),
            count_if(~_sides_match("old", "new")).alias("changed_count"),
        )
    )
