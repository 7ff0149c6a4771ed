"""Tests for the jobs that sync, copy and check objects between inventories."""

from datetime import UTC, datetime

import pytest

from stowline.jobs import transfers
from stowline.operators.transfers import TransferOptions, remote
from stowline.sources.tables import BUCKET_OBJECTS
from tests.support import assert_same_rows, create_df

EARLY = datetime(2025, 1, 1, tzinfo=UTC)
LATE = datetime(2025, 2, 1, tzinfo=UTC)


@pytest.fixture
def sides(spark):
    source = [
        ("new", 1, "c", LATE),
        ("touched", 1, "c", LATE),
        ("edited", 1, "c", EARLY),
        ("x.tmp", 1, "c", LATE),
    ]
    destination = [
        ("stale", 1, "c", EARLY),
        ("touched", 1, "c", EARLY),
        ("edited", 1, "d", EARLY),
        ("y.tmp", 1, "c", LATE),
    ]
    rows = [("a", f"in/{key}", *metadata) for key, *metadata in source] + [
        ("b", *row) for row in destination
    ]
    objects_df = create_df(
        spark, BUCKET_OBJECTS, [*rows, *rows, ("a", "inner", 1, "c", LATE)]
    )
    return remote(objects_df, "a/in"), remote(objects_df, "b")


def get_non_skip_actions(result) -> dict[str, str]:
    return {
        key: action
        for key, action in result.rows.select("object_key", "action").collect()
        if action != "skip"
    }


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, {"touched": "update", "y.tmp": "excluded"}),
        ({"checksum": True}, {"edited": "update", "y.tmp": "excluded"}),
        (
            {"ignore_times": True, "delete_excluded": True},
            {"touched": "update", "edited": "update", "y.tmp": "delete"},
        ),
    ],
)
def test_sync_options(sides, tmp_path, options, expected):
    result = transfers.sync(
        *sides,
        str(tmp_path),
        options=TransferOptions(["- *.tmp"], **options),
        dry_run=True,
    )
    assert (
        get_non_skip_actions(result)
        == {"new": "copy", "stale": "delete", "x.tmp": "excluded"} | expected
    )
    assert [path.name for path in tmp_path.iterdir()] == ["plan"]


def test_sync_is_idempotent(spark, sides, tmp_path):
    source_df, destination_df = sides
    for _ in range(2):
        result = transfers.sync(
            source_df,
            destination_df,
            str(tmp_path),
            options=TransferOptions(checksum=True),
        )
        destination_df = spark.read.parquet(str(tmp_path / "inventory"))
        assert_same_rows(
            destination_df.drop("modified_at"), source_df.drop("modified_at").distinct()
        )
    assert get_non_skip_actions(result) == {}


def test_move_keeps_destination_objects_and_removes_moved_objects_from_source(
    spark, sides, tmp_path
):
    def read_keys(table_name: str) -> set[str]:
        return {
            row.object_key
            for row in spark.read.parquet(str(tmp_path / table_name)).collect()
        }

    transfers.copy(*sides, str(tmp_path), move=True)
    assert read_keys("inventory") == {
        "new",
        "stale",
        "touched",
        "edited",
        "x.tmp",
        "y.tmp",
    }
    assert read_keys("source_inventory") == set()
    transfers.copy(
        *sides, str(tmp_path), options=TransferOptions(["- *.tmp"]), move=True
    )
    assert read_keys("source_inventory") == {"x.tmp"} and "x.tmp" not in read_keys(
        "inventory"
    )


def test_check_writes_mismatches(spark, sides, tmp_path):
    assert transfers.check(*sides, str(tmp_path)).figures == {"mismatches": 5}
    verdicts = dict(
        spark.read.parquet(str(tmp_path / "mismatches"))
        .select("object_key", "verdict")
        .collect()
    )
    assert verdicts["edited"] == "differ" and "touched" not in verdicts
