"""A persistent index of parsed directory listings, bucketed by hash.

Listings are content-addressed, so a parsed listing stays valid indefinitely, even after its raw text is
deleted. An unreadable listing may have been truncated in transit, so every run that needs it retries it.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, when, zeroifnull

from stowline.functions.content import is_directory, null_if_placeholder
from stowline.operators.keyed import skew_join
from stowline.sources.listing_files import ListingFiles
from stowline.sources.listings import is_long, parse_long_listings, parse_short_listings
from stowline.storage.saved_tables import Bucketing, SavedTables
from stowline.storage.workspace import materialize_measuring, scratch_folder

# Either a DataFrame of (dir_hash, listing_json) or the listing files in a content store.
RawListings = DataFrame | ListingFiles

BUCKETING = Bucketing("dir_hash", 32 << 20)

_ROWS = "dir_hash string, is_readable boolean, entry_no int, relpath string, entry_hash string"
_SCHEMAS = {
    "entries": _ROWS,
    "unreadable": _ROWS,
    "known": "dir_hash string, is_readable boolean",
    "subfolders": "dir_hash string, relpath string, entry_hash string",
}


class ListingIndex:
    """A listing index stored at ``path``, initially empty. Without a path it is temporary, so bucketing is skipped.

    Methods that take ``hashes``, a DataFrame of distinct ``dir_hash`` values, read only the matching buckets.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._saved = SavedTables(spark, path or scratch_folder(spark))
        self._bucketing = BUCKETING if path else None
        self._saved.clear("unreadable")

    def add(self, listings: RawListings, hashes: DataFrame | None = None) -> int:
        """Parse and atomically save the raw listings that are missing from the index, and return their count.

        Missing listings are identified by hash alone, so no listing text is read if there are none.
        """
        missing_hashes = None
        if self._saved.version or hashes is not None:
            requested_hashes = _all_hashes(listings) if hashes is None else hashes
            missing_hashes = requested_hashes.join(
                self.states(hashes), "dir_hash", "left_anti"
            )
            missing_hashes, metrics = materialize_measuring(
                missing_hashes, listings=F.count("*")
            )
            if not metrics["listings"]:
                return 0
        append = (
            self._append_files
            if isinstance(listings, ListingFiles)
            else self._append_table
        )
        count = append(listings, missing_hashes)
        for name, schema in _SCHEMAS.items():
            self._saved.compact(name, schema, bucketing=self._bucketing)
        self._saved.commit()
        return count

    def listings(self, hashes: DataFrame | None = None) -> DataFrame:
        """Return dir_hash, is_readable, entry_no, relpath and entry_hash. A listing without entries has one row."""
        return self._read(hashes, "entries", "unreadable")

    def states(self, hashes: DataFrame | None = None) -> DataFrame:
        """Return one (dir_hash, is_readable) row per listing."""
        return self._read(hashes, "known", "unreadable")

    def subfolders(self, hashes: DataFrame | None = None) -> DataFrame:
        """Return dir_hash, relpath and entry_hash for each subdirectory entry."""
        return self._read(hashes, "subfolders")

    def _read(
        self, hashes: DataFrame | None, name: str, extra_table: str | None = None
    ) -> DataFrame:
        buckets = None if hashes is None else self._saved.buckets_of(hashes)
        df = self._saved.read(name, _SCHEMAS[name], buckets)
        if extra_table:
            df = df.union(self._saved.read(extra_table, _SCHEMAS[name], buckets))
        return (
            df if hashes is None else skew_join(df, hashes, ["dir_hash"], "left_semi")
        )

    def _append_table(self, listings: DataFrame, hashes: DataFrame | None) -> int:
        if hashes is not None:
            listings = listings.join(hashes, "dir_hash", "left_semi")
        metrics = Observation()
        observed = listings.observe(
            metrics, F.count("*").alias("listings"), count_if(is_long()).alias("long")
        )
        self._append(parse_short_listings(observed))
        if metrics.get["long"]:
            self._append(parse_long_listings(listings))
        return metrics.get["listings"]

    def _append_files(self, files: ListingFiles, hashes: DataFrame | None) -> int:
        metrics = Observation()
        self._append(
            files.parse(hashes).observe(
                metrics, count_if(zeroifnull("entry_no") == 0).alias("listings")
            )
        )
        return metrics.get["listings"]

    def _append(self, parsed_listings: DataFrame) -> None:
        is_readable = col("is_readable")
        entry_hash = null_if_placeholder(col("file_md5")).alias("entry_hash")
        target_tables = array(
            when(is_readable, "entries").otherwise("unreadable"),
            when(is_readable & (zeroifnull("entry_no") == 0), "known"),
            when(is_directory(col("entry_hash")), "subfolders"),
        )
        entries = parsed_listings.select(
            "dir_hash", is_readable, "entry_no", "relpath", entry_hash
        )
        routed_entries = entries.withColumn("table", explode(target_tables)).dropna(
            subset="table"
        )
        self._saved.append_to_many(routed_entries, col("table"), list(_SCHEMAS))


def _all_hashes(listings: RawListings) -> DataFrame:
    return (
        listings.hashes()
        if isinstance(listings, ListingFiles)
        else listings.select("dir_hash")
    )
