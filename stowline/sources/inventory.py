"""List an input's files and reconcile them with the files that Spark actually reads.

Spark silently skips empty files and any name that starts with a dot or an underscore.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from stowline.operators.row_streams import map_rows
from stowline.storage.locations import Location

# Marker, checksum and temporary files that Spark and Hadoop write alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|spark_metadata|(started|committed)_\d+)|\..*\.crc|.*\._COPYING_",
    re.DOTALL,
)
_GLOB = re.compile(r"[*?\[{]")
_MAX_URIS_IN_ERROR = 20


@dataclass(frozen=True)
class Inventory:
    """A snapshot of the files at a path or glob, excluding marker files.

    ``sizes`` maps each file's URI, which starts with ``root``, to its size. The snapshot is
    as large as the file index that Spark itself keeps to plan a scan.
    """

    location: Location
    root: str
    sizes: dict[str, int]

    @classmethod
    def take(cls, spark: SparkSession, path: str) -> "Inventory":
        location = Location(spark, path)
        root = "/".join(
            takewhile(
                lambda segment: not _GLOB.search(segment), location.uri().split("/")
            )
        )

        def is_data_file(uri: str) -> bool:
            return not any(
                map(_MARKER_FILE_PATTERN.fullmatch, uri.removeprefix(root).split("/"))
            )

        return cls(
            location,
            root,
            {uri: size for uri, size in location.files().items() if is_data_file(uri)},
        )

    def unread_by(self, scan: DataFrame) -> set[str]:
        """Return the URIs of non-empty files that are missing from the scan."""
        scanned_uris = {
            unquote(uri).replace(":///", ":/", 1) for uri in scan.inputFiles()
        }
        return {
            uri for uri, size in self.sizes.items() if size and uri not in scanned_uris
        }

    def require_read_by(self, scan: DataFrame) -> None:
        """Raise a ValueError listing any non-empty files that the scan would skip."""
        _reject_files(
            self.unread_by(scan),
            "would not be read; rename hidden files, or leave them out with a glob",
        )

    def require_unchanged(self) -> None:
        """Raise a ValueError listing any files added, removed or resized since the snapshot."""
        current = self.take(self.location.spark, str(self.location))
        _reject_files(
            {uri for uri, _ in self.sizes.items() ^ current.sizes.items()},
            "changed while the job ran",
        )


def inspect_files(
    spark: SparkSession,
    uris: Iterable[str],
    func: Callable[[pa.NativeFile], object],
    return_type: str,
    inflate: bool,
) -> DataFrame:
    """Apply ``func`` to each file's stream on the executors, returning ``uri`` and the result as ``finding``.

    If ``inflate`` is true, streams are decompressed based on the file extension.
    """

    def inspect_partition(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (uri,) in rows:
            # Hadoop URIs are not percent-encoded and use the s3a or s3n scheme for S3.
            fs, path = FileSystem.from_uri(
                quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@")
            )
            with fs.open_input_stream(
                path, compression="detect" if inflate else None
            ) as stream:
                yield uri, func(stream)

    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(sorted(uris), pa.string())})
    )
    return map_rows(uris_df, inspect_partition, f"uri string, finding {return_type}")


def _reject_files(uris: set[str], reason: str) -> None:
    if uris:
        raise ValueError(
            f"{len(uris)} input file(s) {reason}: {', '.join(sorted(uris)[:_MAX_URIS_IN_ERROR])}"
        )
