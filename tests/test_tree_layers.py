"""Tests for trees stored as layers of edits on top of a full snapshot."""

from datetime import UTC, datetime
from random import Random

from stowline.jobs.versioning import merge_branches
from stowline.operators.snapshots import get_branch_trees
from stowline.sources.tables import REPO_BRANCHES, REPO_COMMITS, REPO_OBJECTS
from stowline.storage.repositories import CommitNote, Repositories, remove_repositories
from stowline.storage.saved_tables import SavedTables
from stowline.storage.tree_layers import LAYER_SCHEMAS, add_layers, apply_layers
from tests.support import assert_same_rows, create_df

WHEN = datetime(2025, 1, 1, tzinfo=UTC)


def objects(trees: dict[str, dict[str, str | None]]) -> list[tuple]:
    return [
        (commit_id, path, checksum, 1, WHEN, "at", None)
        for commit_id, tree in trees.items()
        for path, checksum in tree.items()
    ]


def test_layers_of_random_edits_reconstruct_full_trees(spark, tmp_path):
    rng = Random(0)
    store = SavedTables(spark, tmp_path)
    trees = {"root": {str(i): "first" for i in range(8)}, "empty": {}}
    base_df = create_df(spark, REPO_OBJECTS, objects(trees))
    for generation in range(3):
        parents = {f"{generation}-{i}": rng.choice(list(trees)) for i in range(12)}
        edits = {
            commit_id: {
                str(rng.randrange(10)): rng.choice([commit_id, None])
                for _ in range(rng.randrange(6))
            }
            for commit_id in parents
        }
        commits_df = create_df(
            spark,
            "commit_id string, parents array<string>",
            [(commit_id, [parents[commit_id]]) for commit_id in parents],
        )
        edit_rows = [(*row, row[2] is None) for row in objects(edits)]
        add_layers(
            store, commits_df, create_df(spark, LAYER_SCHEMAS["layer_edits"], edit_rows)
        )
        for commit_id, parent in parents.items():
            trees[commit_id] = {
                path: checksum
                for path, checksum in (trees[parent] | edits[commit_id]).items()
                if checksum
            }
    assert_same_rows(apply_layers(store, base_df), objects(trees))


def test_merge_into_large_tree_writes_only_edits_and_is_removed_with_repository(
    spark, tmp_path
):
    base = {str(i): "base" for i in range(5000)}
    trees = {
        "base": base | {"gone": "base"},
        "side": base | {"1": "side", "new": "side"},
    }
    trees["main"] = trees["base"] | {"2": "main"}
    repos = Repositories(
        create_df(
            spark,
            REPO_COMMITS,
            [
                (commit_id, "r", ["base"] * (commit_id != "base"), None, "Given", WHEN)
                for commit_id in trees
            ],
        ),
        create_df(spark, REPO_BRANCHES, [("r", "main", "main"), ("r", "side", "side")]),
        create_df(spark, REPO_OBJECTS, objects(trees)),
    )
    edits_df = merge_branches(
        repos, str(tmp_path), note=CommitNote("Test"), source="side", as_edits=True
    ).rows
    assert_same_rows(
        edits_df.select("object_path", "deleted"),
        [("1", False), ("new", False), ("gone", True)],
    )
    store = SavedTables(spark, tmp_path)
    merged_repos = repos.with_saved(store)
    main_tree_df = get_branch_trees(
        merged_repos.branches.filter("branch_name = 'main'"), merged_repos.objects
    )
    assert_same_rows(
        main_tree_df.select("object_path", "checksum"),
        (trees["side"] | {"2": "main"}).items(),
    )
    assert "objects" not in store
    remove_repositories(store, repos.names(), merged_repos.commits.select("commit_id"))
    assert repos.with_saved(store).objects.isEmpty()
