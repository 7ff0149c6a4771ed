import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from stowline.llm import score_windows
from stowline.llm.hard_negatives import (
    MiningConfig,
    index_embeddings,
    mine_from_index,
    mine_hard_negatives,
)
from stowline.llm.hilbert import hilbert_keys
from tests.support import assert_same_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_hard_negatives(rows, anchor_step, config):
    valid_rows = [
        (vec_id, label, [math.floor(config.scale * value) for value in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    for i, (anchor_id, anchor_label, anchor) in enumerate(valid_rows):
        if anchor_id % anchor_step:
            continue
        candidates = valid_rows[:i] + valid_rows[i + 1 :]
        scored = [
            (sum(map(math.prod, zip(anchor, vector, strict=False))), vec_id, label)
            for vec_id, label, vector in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: config.positives]:
            low, high = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (score, negative_id, _) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def assert_mining_matches_reference(spark, rows, anchor_step, config):
    colliding_columns = dict.fromkeys(
        ("place", "group", "rank", "score", "vector", "key", "is_anchor"), lit("x")
    )
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        colliding_columns
    )
    expected = list(reference_hard_negatives(rows, anchor_step, config))
    assert_same_rows(
        mine_hard_negatives(embeddings, col("vec_id") % anchor_step == 0, config),
        expected,
    )
    assert expected or not rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_zone_maps_prune_most_clustered_blocks_without_losing_results(
    spark, monkeypatch
):
    plans, plan_reads = [], score_windows.plan_reads
    monkeypatch.setattr(
        score_windows,
        "plan_reads",
        lambda *args: plans.append(plan_reads(*args)) or plans[-1],
    )
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    rows = [
        (i, i % 12, (centroids[i % 12] + rng.normal(0, 0.05, 6)).tolist())
        for i in range(3000)
    ]
    assert_mining_matches_reference(
        spark, rows, 97, MiningConfig(block_rows=50, group_anchors=1)
    )
    read_counts = [plan.agg(F.sum(size("wanted"))).first()[0] for plan in plans]
    assert len(read_counts) == 2 and max(read_counts) < 0.5 * 31 * 60


def test_handles_ties_skew_duplicates_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    rows = [
        (i - 300, i % 4, (rng.integers(-2, 3, 3) / 256).tolist())
        for i in rng.permutation(900).tolist()
    ]
    rows += [(1000 + i, i % 3, [2 / 256, 0.0, 1 / 256]) for i in range(450)] + [
        (50, 7, [0.01, 0.01, 0.0])
    ] * 2
    rows += [
        (None, 0, [1.0]),
        (2000, None, [1.0]),
        (2050, 0, None),
        (2100, 0, []),
        (2150, 1, [0.02]),
        (2200, 9, [1.0]),
    ]
    rows += [(2250, 0, [1.0, value]) for value in (None, math.nan, math.inf, -math.inf)]
    assert_mining_matches_reference(
        spark, rows, 50, MiningConfig(negatives=3, block_rows=100, group_anchors=7)
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(i, i % 2, [2.0**29 * (1 - i % 2 / 2) + i, 1.0 + i]) for i in range(30)]
    assert_mining_matches_reference(spark, rows, 10, MiningConfig(scale=1))
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(create_df(spark, EMBEDDINGS_SCHEMA, rows), lit(True))


def test_empty_input_returns_no_rows(spark):
    assert_mining_matches_reference(spark, [], 1, MiningConfig())


def test_saved_index_supports_query_time_anchors_and_score_windows(spark, tmp_path):
    rng = np.random.default_rng(2)
    path = str(tmp_path / "index")
    rows = [(i, i % 5, rng.normal(size=4).tolist()) for i in range(400)] + [
        (7, 1, [0.5]),
        (400, 0, None),
    ]
    with pytest.raises(FileNotFoundError, match="vector index"):
        mine_from_index(spark, path, lit(True))
    index_embeddings(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), path, MiningConfig(block_rows=30)
    )
    config = MiningConfig(positives=2, negatives=4, least_percent=50, most_percent=99)
    expected = list(reference_hard_negatives(rows, 7, config))
    assert_same_rows(
        mine_from_index(spark, path, col("vec_id") % 7 == 0, config), expected
    )
    assert expected
    with pytest.raises(ValueError, match="scale"):
        mine_from_index(spark, path, lit(True), MiningConfig(scale=100))
