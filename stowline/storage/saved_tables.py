"""Parquet tables with atomic multi-table commits.

Data is always written to new directories. A small versioned commit file lists the directories
(parts) that make up each table, and creating that file commits the transaction. A run that fails
before committing leaves orphaned directories that readers ignore. A single writer is expected;
a writer with a stale version fails on commit.

Tables that receive many small writes use tiered compaction: several parts in one tier are merged into one
part in the next. After n writes a table has about log n parts, and each row has been rewritten about log n times.

Tables that support key lookups bucket each part, with a power-of-two bucket count based on the part's size.
Buckets therefore split as parts grow, and looking up a key reads one bounded-size bucket per part.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stowline.operators.keyed import skew_join
from stowline.storage.locations import Location

PARTS_PER_TIER = 7


@dataclass(frozen=True)
class Bucketing:
    """Hash bucketing on the ``key`` column, with a target maximum of ``bucket_bytes`` per bucket.

    Smaller buckets make lookups cheaper but produce more files.
    """

    key: str
    bucket_bytes: int

    def count_for(self, size_bytes: int) -> int:
        return 1 << (max(size_bytes - 1, 0) // self.bucket_bytes).bit_length()


class SavedTables:
    """The latest committed snapshot of the tables under ``path``, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.version = self._last_version()
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self._compacted: dict[str, dict[str, Any]] = manifest.get("compacted", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._folders

    def part_count(self, name: str) -> int:
        """Return the number of parts in the table."""
        return len(self._folders.get(name, []))

    def read(
        self,
        name: str,
        schema: StructType | str,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written.

        Pass the result of :meth:`buckets_of` as ``buckets`` to scan only the buckets containing those keys.
        """
        return self._read_parts(self._folders.get(name, []), schema, buckets)

    def buckets_of(self, keys: DataFrame) -> set[int] | None:
        """Return the bucket IDs for a single-column DataFrame of keys, or None if no part is bucketed.

        IDs use the largest bucket count of any part, so the IDs for all other parts can be derived from them.
        """
        max_bucket_count = max(
            (metadata.get("bucket_count", 1) for metadata in self._compacted.values()),
            default=1,
        )
        if max_bucket_count == 1:
            return None
        return set(
            keys.agg(
                collect_set(_bucket_id(keys.columns[0], max_bucket_count))
            ).first()[0]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return a DataFrame backed by the written files."""
        folder = self._fresh_folder(name)
        df.write.parquet(f"{self.path}/{folder}")
        self._folders.setdefault(name, []).append(folder)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def append_to_many(
        self, df: DataFrame, table_name: Column, names: Sequence[str]
    ) -> None:
        """Append to the tables in ``names`` in a single pass, routing each row by the ``table_name`` expression."""
        folder = self._fresh_folder("_".join(names))
        df.withColumn("table", table_name).write.partitionBy("table").parquet(
            f"{self.path}/{folder}"
        )
        for name in names:
            folders = self._folders.setdefault(name, [])
            if Location(self.spark, f"{self.path}/{folder}/table={name}").exists():
                folders.append(f"{folder}/table={name}")

    def clear(self, *names: str) -> None:
        """Truncate the tables. Existing directories are retained for readers of earlier commits."""
        self._folders.update({name: [] for name in names})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame backed by the written files."""
        self.clear(name)
        return self.append(name, df)

    def compact(
        self,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
        bucketing: Bucketing | None = None,
        parts_per_tier: int = PARTS_PER_TIER,
    ) -> None:
        """Merge each tier that exceeds ``parts_per_tier`` into one part, and split oversized parts into buckets."""
        tier = 0
        while len(tier_parts := self._parts_in_tier(name, tier)) > parts_per_tier:
            tier += 1
            self._rewrite(
                name,
                tier_parts,
                merge(self._read_parts(tier_parts, schema)),
                tier,
                bucketing,
            )
        for part in self._folders.get(name, []) if bucketing else ():
            if (
                part not in self._compacted
                and bucketing.count_for(self._size(part)) > 1
            ):
                self._rewrite(
                    name, [part], self._read_parts([part], schema), 0, bucketing
                )

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending changes, along with the JSON-serializable metadata in ``notes``."""
        self.notes.update(notes)
        active_folders = {
            folder for folders in self._folders.values() for folder in folders
        }
        compacted = {
            folder: metadata
            for folder, metadata in self._compacted.items()
            if folder in active_folders
        }
        manifest = json.dumps(
            {"tables": self._folders, "compacted": compacted, "notes": self.notes}
        )
        self._commit_file(self.version + 1).create_text(manifest)
        self.version += 1

    def _parts_in_tier(self, name: str, tier: int) -> list[str]:
        return [
            part
            for part in self._folders.get(name, [])
            if self._compacted.get(part, {}).get("tier", 0) == tier
        ]

    def _read_parts(
        self,
        parts: Sequence[str],
        schema: StructType | str,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        folders = [folder for part in parts for folder in self._leaves(part, buckets)]
        if not folders:
            null_row_df = self.spark.range(1).select(
                lit(None).cast(self._struct(schema)).alias("row")
            )
            return null_row_df.select("row.*").filter(lit(False))
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _leaves(self, part: str, buckets: Collection[int] | None) -> list[str]:
        metadata = self._compacted.get(part, {})
        if buckets is None or "bucket_count" not in metadata:
            return [f"{self.path}/{part}"]
        part_buckets = {
            bucket % metadata["bucket_count"] for bucket in buckets
        }.difference(metadata["empty_buckets"])
        return [
            f"{self.path}/{part}/bucket={bucket}" for bucket in sorted(part_buckets)
        ]

    def _rewrite(
        self,
        name: str,
        parts: list[str],
        df: DataFrame,
        tier: int,
        bucketing: Bucketing | None,
    ) -> None:
        """Replace ``parts`` with a single new part containing ``df``."""
        folder = self._fresh_folder(name)
        metadata = {"tier": tier}
        bucket_count = (
            bucketing.count_for(sum(map(self._size, parts))) if bucketing else 1
        )
        if bucket_count == 1:
            df.write.parquet(f"{self.path}/{folder}")
        else:
            observation = Observation()
            bucketed = df.withColumn(
                "bucket", _bucket_id(bucketing.key, bucket_count)
            ).hint("rebalance", "bucket")
            observed = bucketed.observe(
                observation, collect_set("bucket").alias("buckets")
            )
            observed.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
            metadata |= {
                "bucket_count": bucket_count,
                "empty_buckets": sorted(
                    set(range(bucket_count)) - set(observation.get["buckets"])
                ),
            }
        self._compacted[folder] = metadata
        self._folders[name] = [
            part for part in self._folders[name] if part not in parts
        ] + [folder]

    def _size(self, part: str) -> int:
        return Location(self.spark, f"{self.path}/{part}").size()

    def _fresh_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:08d}.json")

    def _last_version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Versions are contiguous, so a binary search avoids listing every commit of a long-running stream.
        """

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    @staticmethod
    def _struct(schema: StructType | str) -> StructType:
        return StructType.fromDDL(schema) if isinstance(schema, str) else schema


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only the changed keys.

    ``merge`` reduces rows to one per key. It must be associative, because it is applied on each
    upsert and again across parts at read time. A tier with more than ``max_parts`` parts is
    compacted into one part. Set ``bucketing`` to enable key lookups.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = PARTS_PER_TIER
    bucketing: Bucketing | None = None

    def read(self, saved: SavedTables) -> DataFrame:
        """Read the full table, merged to one row per key."""
        df = saved.read(self.name, self.schema)
        return self.merge(df) if saved.part_count(self.name) > 1 else df

    def look_up(self, saved: SavedTables, keys: DataFrame) -> DataFrame:
        """Return the rows matching the given distinct bucketing keys, scanning only their buckets."""
        keys = keys.select(self.bucketing.key)
        df = skew_join(
            saved.read(self.name, self.schema, saved.buckets_of(keys)),
            keys,
            keys.columns,
            "left_semi",
        )
        return self.merge(df) if saved.part_count(self.name) > 1 else df

    def upsert(self, saved: SavedTables, df: DataFrame) -> DataFrame:
        """Upsert ``df`` into the table and return the written rows, one per key."""
        written = saved.append(self.name, self.merge(df))
        saved.compact(
            self.name, self.schema, self.merge, self.bucketing, self.max_parts
        )
        return written


def _bucket_id(key: str, bucket_count: int) -> Column:
    return pmod(xxhash64(key), lit(bucket_count))
