"""Test graph algorithms and similarity search against brute-force results on worst-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from stowline.operators import commit_blocks, generations, graphs, history, similarity
from stowline.operators.merge_bases import find_merge_bases, pair_with_destination
from stowline.plans import versioning
from stowline.plans.versioning_sql import COMMIT_LOG, MERGE_BASE
from stowline.sources.tables import REPO_COMMITS
from stowline.storage.repositories import Repositories
from stowline.storage.workspace import materialize
from tests.support import assert_same_rows, create_df, run_sql, write_tables

EDGES_SCHEMA = "source int, target int"


def random_edges(num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = Random(num_edges)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def bfs_distances(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    for source in list(successors):
        visited, frontier, distance = set(), successors[source], 1
        while frontier:
            yield from ((source, target, distance) for target in frontier)
            visited |= frontier
            frontier, distance = {
                target for node in frontier for target in successors[node]
            } - visited, distance + 1


@pytest.fixture
def passes(monkeypatch):
    """Record each DataFrame that a graph algorithm passes to ``materialize_measuring``."""
    materialized_dfs = []
    materialize_measuring = graphs.materialize_measuring
    for module in (graphs, commit_blocks):
        monkeypatch.setattr(
            module,
            "materialize_measuring",
            lambda df, **metrics: materialized_dfs.append(df)
            or materialize_measuring(df, **metrics),
        )
    return materialized_dfs


def test_shortest_paths_on_long_cycle_converge_in_few_passes(spark, passes):
    cycle_edges = [*pairwise(range(60)), (59, 0)]
    assert_same_rows(
        graphs.shortest_paths(create_df(spark, EDGES_SCHEMA, cycle_edges)),
        bfs_distances(cycle_edges),
    )
    assert len(passes) <= 8


def test_shortest_paths_match_bfs_on_random_graph(spark):
    edges = random_edges(300, 900)
    assert_same_rows(
        graphs.shortest_paths(create_df(spark, EDGES_SCHEMA, edges)),
        bfs_distances(edges),
    )


def test_connected_components_of_path_star_and_self_loop(spark, many_partitions):
    edges = [
        *pairwise(range(100)),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    expected = [(node, 0, 100) for node in range(100)] + [
        (node, 200, 201) for node in [*range(200, 400), 500]
    ]
    assert_same_rows(
        graphs.connected_components(create_df(spark, EDGES_SCHEMA, edges)),
        [*expected, (900, 900, 1)],
    )


def test_triangles_with_high_degree_node(spark):
    edges = random_edges(40, 150) + [(20, leaf) for leaf in range(40)]
    undirected_edges = {frozenset(edge) for edge in edges}
    expected = [
        (nodes,)
        for nodes in combinations(range(40), 3)
        if undirected_edges >= set(map(frozenset, combinations(nodes, 2)))
    ]
    assert_same_rows(graphs.triangles(create_df(spark, EDGES_SCHEMA, edges)), expected)


def test_ancestors_across_blocks_match_sql(spark, odd_dir):
    repositories = Repositories.read(spark, odd_dir)
    heads_df = repositories.branches.withColumnRenamed("branch_name", "origin")
    expected = run_sql(odd_dir, COMMIT_LOG).select(["repo", "branch_name", "commit_id"])
    assert_same_rows(
        history.find_ancestors(heads_df, repositories.commits, block_size=3), expected
    )


def test_merge_bases_across_blocks_match_sql_with_cycles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commit_blocks, "_ENTRIES_PER_SEARCH", 4)
    rng, commits, branches = Random(2), [], []
    for repo in map(str, range(40)):
        commit_ids = [f"{repo}-{i}" for i in range(rng.choice([4, 25, 25, 25]))]
        for i, commit_id in enumerate(commit_ids):
            parent_candidates = commit_ids[max(i - 5, 0) : i] * 8 + [
                None,
                "0-0",
                rng.choice(commit_ids),
            ]
            parents = rng.choices(parent_candidates, k=rng.choice([1, 1, 2]))
            commits.append(
                (
                    commit_id,
                    repo,
                    parents,
                    None,
                    "Edit",
                    datetime.fromtimestamp(rng.randrange(3), UTC),
                )
            )
        branches += [
            (repo, name, rng.choice([*commit_ids, "pruned"]))
            for name in ("main", *"abcdefgh")
        ]
    data_dir = write_tables(
        tmp_path, {"repo_commits": commits, "repo_branches": branches}
    )
    repositories = Repositories.read(spark, data_dir)
    merge_bases_df = find_merge_bases(
        pair_with_destination(repositories.branches, "main"),
        repositories.commits,
        block_size=10,
    )
    assert_same_rows(
        merge_bases_df.drop("source_id", "destination_id"),
        run_sql(data_dir, MERGE_BASE),
    )


def commit(commit_id: str, repo: str, parents: list[str], epoch_seconds: int) -> tuple:
    return (
        commit_id,
        repo,
        parents,
        None,
        "Edit",
        datetime.fromtimestamp(epoch_seconds, UTC),
    )


def test_find_ancestors_takes_few_passes_with_mixed_history_lengths(spark, passes):
    commits = [commit(f"c{i}", "long", ["c0", f"c{i - 1}"], i) for i in range(1200)]
    commits += [commit("x", "short", ["y"], 0), commit("y", "short", ["x"], 0)]
    heads_df = create_df(
        spark, "repo string, commit_id string", [("long", "c1099"), ("short", "x")]
    )
    ancestors_df = history.find_ancestors(
        heads_df.withColumn("origin", lit("o")),
        create_df(spark, REPO_COMMITS, commits),
        400,
    )
    assert_same_rows(
        ancestors_df.select("commit_id"),
        [(f"c{i}",) for i in range(1100)] + [("x",), ("y",)],
    )
    assert len(passes) <= 3


def test_large_history_with_random_timestamps_avoids_skew_and_takes_logarithmic_passes(
    spark, passes, monkeypatch
):
    for name in ("materialize", "materialize_measuring"):
        original = getattr(generations, name)
        monkeypatch.setattr(
            generations,
            name,
            lambda df, original=original, **kwargs: passes.append(df)
            or original(df, **kwargs),
        )
    rng, parents, mainline = Random(5), [[]], [0]
    while len(parents) < 200_000:
        tip = rng.choice(mainline[-30:])
        for _ in range(rng.randrange(1, 9)):
            parents.append([tip])
            tip = len(parents) - 1
        if rng.random() < 0.8:
            parents.append(rng.sample([mainline[-1], tip], 2))
            mainline.append(tip + 1)
    commits = [
        commit(str(i), "r", list(map(str, parent_ids)), rng.randrange(10**9))
        for i, parent_ids in enumerate(parents)
    ]
    heads = [("r", str(head), str(head)) for head in (mainline[-1], 123_456)]
    expected = []
    for _, origin, head in heads:
        reachable = {int(head)}
        for i in range(int(head), 0, -1):
            reachable.update(parents[i] if i in reachable else ())
        expected += [(origin, str(i)) for i in reachable]
    heads = create_df(spark, "repo string, origin string, commit_id string", heads)
    ancestors = history.find_ancestors(
        heads, materialize(create_df(spark, REPO_COMMITS, commits))
    )
    ancestors = ancestors.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(ancestors.select(["origin", "commit_id"]), expected)
    assert max(Counter(ancestors["task"].to_pylist()).values()) < len(ancestors) / 3
    assert len(passes) < 2.5 * math.log2(len(commits))


def release_history(repo: str, num_releases: int, merge_interval: int) -> list[tuple]:
    """Build a main branch and a release branch that merges it periodically. No longest path follows the release branch."""
    mainline = [
        commit(f"m{i}", repo, [f"m{i - 1}"], 0)
        for i in range(num_releases * merge_interval)
    ]
    return mainline + [
        commit(f"r{i}", repo, [f"m{i * merge_interval}", f"r{i - 1}"], 0)
        for i in range(num_releases)
    ]


def test_branch_merging_main_in_every_block_takes_fewer_passes_than_blocks(
    spark, passes
):
    commits_df = create_df(spark, REPO_COMMITS, release_history("r", 60, 200))
    heads_df = create_df(
        spark,
        "repo string, origin string, commit_id string",
        [("r", str(i), f"r{i}") for i in (59, 20)],
    )
    expected = [
        (str(head), f"m{i}") for head in (59, 20) for i in range(head * 200 + 1)
    ]
    expected += [(str(head), f"r{i}") for head in (59, 20) for i in range(head + 1)]
    assert_same_rows(
        history.find_ancestors(heads_df, materialize(commits_df), 200).drop("repo"),
        expected,
    )
    assert len(passes) <= 8


def test_only_histories_that_shrink_are_contracted(spark):
    narrow_commits = [("narrow", str(i), [str(i - 1)], i // 10) for i in range(40)]
    wide_commits = [("wide", str(i), [str(i - 10)], i // 10) for i in range(40)]
    blocks_df = create_df(
        spark,
        "repo string, commit_id string, parents array<string>, block bigint",
        narrow_commits + wide_commits,
    )
    heads_df = create_df(
        spark,
        "repo string, commit_id string, origin string",
        [("narrow", "29", "o"), ("wide", "29", "o")],
    )
    reachable_df = commit_blocks._find_reachable_boundary_commits(
        heads_df, blocks_df, 10
    ).select("repo", "commit_id")
    assert_same_rows(
        reachable_df, [("narrow", "29"), ("narrow", "19"), ("narrow", "9")]
    )


def test_line_column_points_to_highest_generation_parent(spark):
    commits = [
        commit(str(i), "r", ["absent", "0", str(i - 1)] if i else [], -i)
        for i in range(15)
    ]
    generations_df = generations.with_generations(
        create_df(spark, REPO_COMMITS, commits)
    )
    expected = [(str(i), i, str(i - 1) if i else None) for i in range(15)]
    assert_same_rows(generations_df.select("commit_id", "generation", "line"), expected)


def test_versioning_queries_follow_second_parents(spark, tmp_path, passes):
    commits = [commit(f"m{i}", "r", ["root", f"m{i - 1}"], i) for i in range(1500)]
    commits += [
        commit(f"f{i}", "r", ["root", f"f{i - 1}" if i else "m999"], 2000 + i)
        for i in range(1200)
    ]
    commits += [commit("root", "r", [], 0), commit("dropped", "r", ["m5"], 9)]
    contents = {
        "m0": "first",
        "m999": "base",
        "m1499": "ours",
        "f1199": "theirs",
        "dropped": "lost",
    }
    objects = [
        (key, "a", value, 1, datetime.fromtimestamp(0, UTC), value, None)
        for key, value in contents.items()
    ]
    branches = [("r", "main", "m1499"), ("r", "feature", "f1199")]
    data_dir = write_tables(
        tmp_path,
        {"repo_commits": commits, "repo_branches": branches, "repo_objects": objects},
    )
    assert_same_rows(
        versioning.merge_base(spark, data_dir), [("r", "feature", "m999", 1200, 500)]
    )
    conflict = ("r", "feature", "a", "both_changed", "theirs", "ours")
    assert_same_rows(versioning.merge_conflicts(spark, data_dir), [conflict])
    assert_same_rows(
        versioning.branch_merge(spark, data_dir),
        [("r", "feature", "a", "theirs", 1, "source", True)],
    )
    log_lengths_df = (
        versioning.commit_log(spark, data_dir).groupBy("branch_name").max("log_no")
    )
    assert_same_rows(log_lengths_df, [("main", 1501), ("feature", 2201)])
    assert_same_rows(
        versioning.reclaimable_addresses(spark, data_dir), [("lost", 1, 1)]
    )
    assert not passes


@pytest.mark.parametrize("threshold", [0.35, 0.6])
def test_similarity_search_is_exact_with_duplicates_and_frequent_hashes(
    spark, threshold, monkeypatch, many_partitions
):
    monkeypatch.setattr(similarity, "_COPIES_PER_BLOCK", 4)
    rng = Random(1)
    file_hashes = {
        f"d{i}": {"empty", *map(str, rng.sample(range(14), rng.randrange(9)))}
        for i in range(150)
    }
    files_df = create_df(
        spark,
        "dataset string, file_hash string",
        [(name, file_hash) for name in file_hashes for file_hash in file_hashes[name]]
        * 2,
    )
    jaccard_scores = (
        (
            left,
            right,
            len(file_hashes[left] & file_hashes[right])
            / len(file_hashes[left] | file_hashes[right]),
        )
        for left, right in combinations(sorted(file_hashes), 2)
    )
    assert_same_rows(
        similarity.find_similar_datasets(files_df, threshold),
        [row for row in jaccard_scores if row[2] >= threshold],
    )
