"""Tests for commits, merges, imports and folder changes on saved repositories."""

from datetime import UTC, datetime

import pytest

from stowline.jobs import versioning
from stowline.jobs.repositories import create_repositories, delete_repositories
from stowline.operators import history, snapshots
from stowline.sources.tables import (
    BRANCH_CHANGES,
    BUCKET_OBJECTS,
    REPO_BRANCHES,
    REPO_COMMITS,
    REPO_OBJECTS,
)
from stowline.storage.repositories import CommitNote, Repositories, read_settings
from stowline.storage.saved_tables import SavedTables
from tests.support import assert_same_rows, create_df

WHEN = datetime(2025, 1, 1, tzinfo=UTC)
COMMIT_NOTE = CommitNote("Test")

# ``clash`` and ``main`` modify the same file, ``calm`` adds a file, and ``alien`` has an unrelated history.
COMMIT_PARENTS = {
    "root": [],
    "main": ["root"],
    "clash": ["root"],
    "calm": ["root"],
    "alien": [],
}
COMMIT_TREES = {
    "root": {"d/f": "0"},
    "main": {"d/f": "1"},
    "clash": {"d/f": "2"},
    "calm": {"d/f": "0", "d/d/f": "3"},
}


@pytest.fixture
def given(spark):
    objects = [
        (commit_id, path, checksum, 1, WHEN, f"at/{checksum}", None)
        for commit_id in COMMIT_TREES
        for path, checksum in COMMIT_TREES[commit_id].items()
    ]
    return Repositories(
        create_df(
            spark,
            REPO_COMMITS,
            [
                (commit_id, "r", parents, None, "Given", WHEN)
                for commit_id, parents in COMMIT_PARENTS.items()
            ],
        ),
        create_df(
            spark,
            REPO_BRANCHES,
            [("r", name, name) for name in COMMIT_PARENTS if name != "root"],
        ),
        create_df(spark, REPO_OBJECTS, objects),
    )


@pytest.fixture
def current(spark, given, tmp_path):
    return lambda: given.with_saved(SavedTables(spark, tmp_path))


def tree(
    repositories: Repositories, branch: str, value_col: str = "checksum"
) -> dict[str, str]:
    tree_df = snapshots.get_branch_trees(
        repositories.branches.filter(f"branch_name = '{branch}'"), repositories.objects
    )
    return dict(tree_df.select("object_path", value_col).collect())


def get_new_commit_parents(repositories: Repositories) -> list[list[str]]:
    return sorted(
        row.parents for row in repositories.commits.filter("message = 'Test'").collect()
    )


@pytest.mark.parametrize("message", ["", " ", None])
def test_commit_requires_message(message):
    with pytest.raises(ValueError):
        CommitNote(message)


def test_commit_recovers_from_failure_and_is_idempotent(
    spark, given, current, tmp_path, stop_before_commit
):
    def commit(*rows):
        changes = [
            (change_id, "r", branch, path, not checksum, checksum, checksum and 1, WHEN)
            for change_id, branch, path, checksum in rows
        ]
        return versioning.commit_changes(
            given,
            create_df(spark, BRANCH_CHANGES, changes),
            str(tmp_path),
            note=COMMIT_NOTE,
        )

    changes = [
        (5, "main", "d/f", None),
        (6, "main", "new", "6"),
        (7, "ghost", "new", "7"),
    ]
    with stop_before_commit():
        commit(*changes)
    assert tree(current(), "main") == COMMIT_TREES["main"]
    assert commit(*changes).figures == {
        "unknown_branch_changes": 1,
        "uploads_without_address": 1,
    }
    assert commit(*changes, (2, "main", "new", "outdated")).rows.isEmpty()
    assert (tree(current(), "main"), get_new_commit_parents(current())) == (
        {"new": "6"},
        [["main"]],
    )
    commit(*changes, (3, "main", "late", "3"))
    assert tree(current(), "main") == {"new": "6", "late": "3"}


def test_conflicting_merge_is_rejected_without_strategy(
    spark, given, current, tmp_path
):
    for _ in range(2):
        result = versioning.merge_branches(given, str(tmp_path), note=COMMIT_NOTE)
        assert result.figures == {"unrelated_branches": 1, "refused_merges": 1}
    assert (tree(current(), "main"), get_new_commit_parents(current())) == (
        COMMIT_TREES["main"],
        [["main", "calm"]],
    )
    conflicts_df = SavedTables(spark, tmp_path).read(
        "conflicts", "branch_name string, conflict_kind string"
    )
    assert_same_rows(conflicts_df, [("clash", "both_changed")])


@pytest.mark.parametrize(
    ("strategy", "winner", "runs"),
    [("source-wins", "clash", 2), ("dest-wins", "main", 1)],
)
def test_single_branch_merge_advances_destination_once(
    given, current, tmp_path, strategy, winner, runs
):
    for _ in range(runs):
        versioning.merge_branches(
            given, str(tmp_path), note=COMMIT_NOTE, strategy=strategy, source="clash"
        )
    assert (tree(current(), "main"), get_new_commit_parents(current())) == (
        COMMIT_TREES[winner],
        [["main", "clash"]],
    )


def test_unknown_strategy_is_rejected(given, tmp_path):
    with pytest.raises(ValueError):
        versioning.merge_branches(
            given, str(tmp_path), note=COMMIT_NOTE, strategy="ours"
        )


def test_reimport_produces_same_tree(spark, given, current, tmp_path):
    inventory_df = create_df(
        spark,
        BUCKET_OBJECTS,
        [("b", key, 1, None, WHEN) for key in ("in/r/x", "in/r/sub/", "in/rr/y")],
    )
    for _ in range(2):
        versioning.import_folder(
            given,
            inventory_df,
            str(tmp_path),
            source_folder="s3://b/in/{repo}",
            destination_folder="d",
            note=COMMIT_NOTE,
        )
        assert tree(current(), "main", "physical_address") == {"d/x": "s3://b/in/r/x"}
    assert ["main"] in get_new_commit_parents(current())


@pytest.mark.parametrize(
    ("operation", "new_folder", "expected"),
    [
        ("move", "d/d", {"d/d/f": "at/0", "d/d/d/f": "at/3"}),
        ("copy", "e", {"d/f": "at/0", "d/d/f": "at/3", "e/f": "at/0", "e/d/f": "at/3"}),
        ("remove", None, {}),
    ],
)
def test_folder_changes_can_be_committed(
    spark, given, current, tmp_path, operation, new_folder, expected
):
    versioning.change_folder(
        given,
        str(tmp_path),
        operation=operation,
        folder="d",
        new_folder=new_folder,
        first_change_id=1,
    )
    versioning.commit_changes(
        given,
        spark.read.parquet(str(tmp_path / "changes")),
        str(tmp_path),
        note=COMMIT_NOTE,
    )
    assert tree(current(), "calm", "physical_address") == expected


def test_branches_are_created_and_deleted(given, current, tmp_path):
    versioning.create_branch(given, str(tmp_path), name="trial", source="calm")
    assert versioning.create_branch(given, str(tmp_path), name="trial").rows.isEmpty()
    versioning.delete_branch(given, str(tmp_path), name="calm")
    heads = dict(current().branches.select("branch_name", "commit_id").collect())
    assert heads == {
        "main": "main",
        "clash": "clash",
        "alien": "alien",
        "trial": "calm",
    }


def test_log_pagination_and_diff_prefix_filter(spark, given):
    page_df = history.build_commit_log(
        given.branches.filter("branch_name IN ('main', 'alien')"),
        given.commits,
        1,
        after="root",
    )
    assert_same_rows(
        page_df.select("branch_name", "log_no", "commit_id"), [("main", 2, "main")]
    )
    pairs_df = create_df(
        spark,
        "repo string, branch_name string, left_id string, right_id string",
        [("r", "b", "main", "calm")],
    )
    assert_same_rows(
        snapshots.diff_trees(pairs_df, given.objects, prefix="d/d/"),
        [("r", "b", "d/d/f", "added", None, 1)],
    )


def test_publishing_commits_once_with_metadata(
    spark, given, current, tmp_path, stop_before_commit
):
    rows = [
        ("r", "v2", "d/f", "aaa"),
        ("r", "v2", "lost", "zzz"),
        ("fresh", "v1", "x", "aaa"),
    ]
    files_df = create_df(
        spark, "dataset string, rev string, file_path string, file_hash string", rows
    )
    inventory_df = create_df(
        spark, BUCKET_OBJECTS, [("v", "files/md5/aa/a", 7, None, WHEN)]
    )
    commit_info = CommitNote(
        "Test", metadata={"by": "nightly", "source_rev": "overruled"}
    )

    def publish():
        return versioning.publish_datasets(
            given,
            files_df,
            inventory_df,
            str(tmp_path),
            store_uri="s3://v",
            note=commit_info,
        )

    with stop_before_commit():
        publish()
    assert tree(current(), "main") == COMMIT_TREES["main"]
    assert publish().figures == {"missing_files": 1}
    assert_same_rows(
        publish().rows.select("repo", "change_kind"),
        [("r", "unchanged"), ("fresh", "unchanged")],
    )
    assert (tree(current(), "main"), get_new_commit_parents(current())) == (
        {"d/f": "aaa", "x": "aaa"},
        [[], ["main"]],
    )
    assert current().commits.filter("repo = 'fresh'").first().metadata == {
        "by": "nightly",
        "source_rev": "v1",
    }
    copies_df = SavedTables(spark, tmp_path).read(
        "copies", "source_uri string, object_path string"
    )
    assert_same_rows(
        copies_df, [("s3://v/files/md5/aa/a", "d/f"), ("s3://v/files/md5/aa/a", "x")]
    )


def test_pagination_lists_each_repository_once(spark, given):
    branches_df = given.branches.union(
        create_df(spark, REPO_BRANCHES, [("B", "main", "gone"), ("a", "dev", "root")])
    )

    def get_page(after):
        page_df = history.list_repositories(
            branches_df, given.commits, given.objects, "main", amount=2, after=after
        )
        return page_df.select(
            "repo", "repo_no", "commit_count", "object_count", "has_more"
        )

    assert_same_rows(get_page(None), [("B", 1, 0, 0, True), ("a", 2, 0, None, True)])
    assert_same_rows(get_page("a"), [("r", 3, 5, 1, False)])


REPO_REQUESTS_SCHEMA = "repo string, storage_namespace string, default_branch string"


def test_new_repository_is_created_once_and_accepts_commits(
    spark, given, current, tmp_path, stop_before_commit
):
    rows = [
        ("new", "s3://n", "trunk"),
        ("new", None, None),
        ("bare", "s3://b", ""),
        ("r", "s3://r", None),
    ]
    requests_df = create_df(
        spark,
        REPO_REQUESTS_SCHEMA,
        [*rows, ("0", "s3://z", None), (None, "s3://z", None), ("homeless", "", None)],
    )
    with stop_before_commit():
        create_repositories(given, requests_df, str(tmp_path), note=COMMIT_NOTE)
    metrics = [
        create_repositories(given, requests_df, str(tmp_path), note=COMMIT_NOTE).figures
        for _ in range(2)
    ]
    assert metrics == [
        {"created": 2, "exists": 1, "rejected": 3},
        {"created": 0, "exists": 3, "rejected": 3},
    ]
    upload_df = create_df(
        spark, BRANCH_CHANGES, [(1, "new", "trunk", "f", False, "5", 9, WHEN)]
    )
    versioning.commit_changes(given, upload_df, str(tmp_path), note=COMMIT_NOTE)
    repos = current()
    settings_df = read_settings(SavedTables(spark, tmp_path))
    listing_df = history.list_repositories(
        repos.branches, repos.commits, repos.objects, "main", settings=settings_df
    )
    assert_same_rows(
        listing_df.select("repo", "commit_count", "total_bytes"),
        [("bare", 1, 0), ("new", 2, 9), ("r", 5, 1)],
    )
    assert_same_rows(
        settings_df, [("new", "s3://n", "trunk"), ("bare", "s3://b", "main")]
    )


def test_repository_deletion_cascades_and_frees_only_unshared_objects(
    spark, given, tmp_path, stop_before_commit
):
    fork_df = create_df(spark, REPO_BRANCHES, [("fork", "main", "root")])
    given = Repositories(given.commits, given.branches.union(fork_df), given.objects)
    path = str(tmp_path)
    changes_df = create_df(
        spark, BRANCH_CHANGES, [(1, "r", "main", "f", False, "5", 9, WHEN)] * 2
    )
    names_df = create_df(spark, "repo string", [("r",), ("r",), ("ghost",)])
    versioning.create_branch(given, path, name="saved", source="calm")
    with stop_before_commit():
        delete_repositories(given, changes_df, names_df, path)
    result = delete_repositories(given, changes_df, names_df, path)
    assert result.figures == {"deleted_repositories": 1, "unknown_repositories": 1}
    assert_same_rows(
        result.rows, [("r", True, 5, 5, 1, 4, 3, 3), ("fork", False, 0, 0, 0, 0, 0, 0)]
    )
    assert (
        delete_repositories(given, changes_df, names_df, path).figures[
            "deleted_repositories"
        ]
        == 0
    )
    store = SavedTables(spark, path)
    remaining = given.with_saved(store)
    assert_same_rows(
        store.read("freed_addresses", "physical_address string"),
        [("at/1",), ("at/2",), ("at/3",)],
    )
    assert_same_rows(remaining.branches, fork_df)
    assert_same_rows(
        remaining.objects.select("commit_id").union(
            remaining.commits.select("commit_id")
        ),
        [("root",)],
    )
    assert store.read("pending_changes", BRANCH_CHANGES.schema).isEmpty()
    create_repositories(
        given,
        create_df(spark, REPO_REQUESTS_SCHEMA, [("r", "s3://again", None)]),
        path,
        note=COMMIT_NOTE,
    )
    assert versioning.commit_changes(
        given, changes_df, path, note=COMMIT_NOTE
    ).rows.isEmpty()
