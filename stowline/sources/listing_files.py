"""Read directory listings from a content store without loading a long listing into a single task.

A listing is usually a single line. Spark's text reader accepts any line separator, so files are split on closing
braces and consecutive records are grouped into chunks for :mod:`stowline.sources.json_chunks`. A brace
inside a string is safe, because the prefix scan allows a chunk to end anywhere outside an escape sequence.

Spark's readers collect every file's status on the driver, and a store has millions of short listings. Executors
therefore list the folders and read short listings with PyArrow, and only long ones go to the text reader.
Spark's own file listing is used for lookups in a few folders and for file systems that PyArrow doesn't support.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    is_valid_utf8,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_substr,
    sort_array,
    struct,
    substring_index,
    try_validate_utf8,
    when,
)

from stowline.functions.content import (
    CONTENT_FOLDER,
    DIRECTORY_SUFFIX,
    is_directory,
    key_hash,
)
from stowline.operators.keyed import skew_join, repartition_for_parallelism
from stowline.operators.row_streams import map_rows
from stowline.sources.listings import (
    CHUNK_SIZE,
    array_depth,
    parse_chunked_listings,
    parse_short_listings,
)
from stowline.storage.locations import Location
from stowline.storage.workspace import materialize, materialize_measuring

_USUAL_ENTRY_BYTES = 128
# Number of leading hex digits of the hash used to filter files. Limits the filter to 65,536 values.
_PREFIX_DIGITS = 4
_FOLDERS = 256
_FEW_FOLDERS = 8
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ListingFiles:
    """Reader for the listings at the content keys ``files/md5/xx/<rest>.dir`` under ``store``.

    Other files are ignored, and empty files are treated as missing. ``chunk_size`` does not affect results.
    """

    spark: SparkSession
    store: str
    chunk_size: int = CHUNK_SIZE

    def __post_init__(self):
        if not self._content.exists():
            raise FileNotFoundError(
                f"no content store at {self.store}: it lacks {CONTENT_FOLDER}"
            )

    def hashes(self) -> DataFrame:
        """Return the ``dir_hash`` of every listing without opening any files."""
        files = (
            self._list(None)
            if self._tasks_can_list()
            else self._scan("binaryFile", None)
        )
        return files.select("dir_hash")

    def parse(self, hashes: DataFrame | None = None) -> DataFrame:
        """Parse listings like :func:`~stowline.sources.listings.parse_listings`, omitting ``listing_json``.

        Files that aren't UTF-8 are marked unreadable. If ``hashes`` is given, only those listings are parsed:
        other folders are not listed, and only files with a matching hash prefix are opened.
        """
        prefixes = None if hashes is None else _collect_hash_prefixes(hashes)

        def filter_by_hash(files: DataFrame) -> DataFrame:
            return (
                files
                if hashes is None
                else skew_join(files, hashes, ["dir_hash"], "left_semi")
            )

        is_long = col("file_size") > self.chunk_size
        if (
            prefixes is None or len(_folder_names(prefixes)) > _FEW_FOLDERS
        ) and self._tasks_can_list():
            files = materialize(filter_by_hash(self._list(prefixes)))
            short_files = self._read(
                repartition_for_parallelism(files.filter(~is_long), "dir_hash")
            )
            long_file_names = [
                f"{row.dir_hash[:2]}/{row.dir_hash[2:]}"
                for row in files.filter(is_long).collect()
            ]
        else:
            short_files = filter_by_hash(
                self._scan("binaryFile", prefixes).filter(~is_long)
            )
            long_file_names = None
        text = try_validate_utf8(col("content").cast("string")).alias("listing_json")
        parsed = parse_short_listings(
            short_files.select("dir_hash", text), self.chunk_size
        )
        records = self._scan("text", prefixes, long_file_names, lineSep="}").filter(
            is_long
        )
        runs, metrics = materialize_measuring(
            filter_by_hash(_group_consecutive_records(records, self.chunk_size)),
            runs=count("*"),
        )
        if metrics["runs"]:
            parsed = parsed.union(parse_chunked_listings(_reconstruct_chunks(runs)))
        return parsed.drop("listing_json")

    @property
    def _content(self) -> Location:
        return Location(self.spark, self.store) / CONTENT_FOLDER

    @property
    def _arrow_uri(self) -> str:
        """The content folder's URI for PyArrow, percent-encoded and with Hadoop's s3a/s3n scheme replaced by s3."""
        return quote(re.sub(r"\As3[an]:", "s3:", self._content.uri()), safe="/:@")

    def _tasks_can_list(self) -> bool:
        try:
            fs, root = FileSystem.from_uri(self._arrow_uri)
            return fs.get_file_info(root).type == FileType.Directory
        except (pa.ArrowException, OSError):
            return False

    def _list(self, prefixes: list[str] | None) -> DataFrame:
        """List the prefixes' folders (default all) on executors, returning each listing's dir_hash and file_size."""
        uri = self._arrow_uri
        folders = (
            [f"{index:02x}" for index in range(_FOLDERS)]
            if prefixes is None
            else _folder_names(prefixes)
        )

        def list_folders(rows: Iterator[tuple[int]]) -> Iterator[tuple[str, int]]:
            fs, root = FileSystem.from_uri(uri)
            for (index,) in rows:
                for file in fs.get_file_info(
                    FileSelector(f"{root}/{folders[index]}", allow_not_found=True)
                ):
                    if file.is_file and file.size:
                        yield f"{CONTENT_FOLDER}{folders[index]}/{file.base_name}", file.size

        files = map_rows(
            self.spark.range(len(folders)), list_folders, "key string, file_size bigint"
        )
        with_hashes = files.select(key_hash(col("key")).alias("dir_hash"), "file_size")
        return with_hashes.filter(is_directory(col("dir_hash")))

    def _read(self, listings: DataFrame) -> DataFrame:
        """Read the file ``content`` for each dir_hash, in batches bounded by byte size."""
        uri = self._arrow_uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            rows, buffered_bytes = [], 0
            for dir_hash in (
                value for batch in batches for value in batch["dir_hash"].to_pylist()
            ):
                with fs.open_input_stream(
                    f"{root}/{dir_hash[:2]}/{dir_hash[2:]}"
                ) as stream:
                    rows.append({"dir_hash": dir_hash, "content": stream.read()})
                buffered_bytes += len(rows[-1]["content"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        return listings.select("dir_hash").mapInArrow(
            read_files, "dir_hash string, content binary"
        )

    def _scan(
        self,
        file_format: str,
        prefixes: list[str] | None,
        names: list[str] | None = None,
        **options: str,
    ) -> DataFrame:
        """Load listings with Spark, adding dir_hash, file_size and split_start. Filters on the first two prune files.

        If ``names`` (relative to the content folder) is given, only those files are read and no folder is listed.
        """
        content = self._content
        paths = [content]
        if names is not None:
            paths = [f"{content}/{name}" for name in names]
        elif prefixes is not None:
            paths = [
                folder
                for folder in (content / name for name in _folder_names(prefixes))
                if folder.exists()
            ]
        files = self.spark.read.load(
            list(map(str, paths)),
            file_format,
            recursiveFileLookup=True,
            pathGlobFilter=f"*{DIRECTORY_SUFFIX}",
            **options,
        )
        key = substring_index(
            "_metadata.file_path", "/", -CONTENT_FOLDER.count("/") - 2
        )
        # Check the path depth to exclude any store nested inside this one.
        depth = regexp_count("_metadata.file_path", lit("/+"))
        expected_depth = sum(map(bool, self._content.uri().split("/"))) + 1
        listings = files.filter(depth == expected_depth).select(
            "*",
            key_hash(key).alias("dir_hash"),
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("split_start"),
        )
        if prefixes is None:
            return listings.filter(isnotnull("dir_hash"))
        return listings.filter(
            f"left(dir_hash, {_PREFIX_DIGITS}) IN ({', '.join(map(repr, ['', *prefixes]))})"
        )


def _collect_hash_prefixes(hashes: DataFrame) -> list[str]:
    prefix = regexp_substr("dir_hash", lit(rf"\A[0-9a-f]{{{_PREFIX_DIGITS}}}"))
    return hashes.agg(collect_set(prefix)).first()[0]


def _folder_names(prefixes: list[str]) -> list[str]:
    return sorted({prefix[:2] for prefix in prefixes})


def _group_consecutive_records(records: DataFrame, chunk_size: int) -> DataFrame:
    """Concatenate consecutive records of an input split into a ``chunk``, appending a closing brace to each.

    ``chunk_no`` is only a sort key.
    """
    records_per_chunk = max(chunk_size // _USUAL_ENTRY_BYTES, 2)
    chunk_no = struct(
        "split_start", expr(f"scan_id DIV {records_per_chunk}").alias("run")
    ).alias("chunk_no")
    sorted_records = sort_array(collect_list(struct("scan_id", "value")))
    runs = records.withColumn("scan_id", monotonically_increasing_id()).groupBy(
        "dir_hash", "file_size", chunk_no
    )
    return runs.agg(
        concat(array_join(sorted_records["value"], "}"), lit("}")).alias("chunk")
    )


def _reconstruct_chunks(runs: DataFrame) -> DataFrame:
    """Restore each file's exact text from its grouped records. Files that aren't UTF-8 get empty chunks.

    The reader strips the byte-order mark (BOM) and doesn't report whether the last record ended with a brace.
    Both are inferred from the total chunk bytes minus the file size: +1 for an extra brace, -3 for a stripped BOM.
    """
    chunk = col("chunk")
    chunk_no = col("chunk_no")
    size_diff = col("surplus")
    file_stats = runs.groupBy("dir_hash").agg(
        (F.sum(octet_length(chunk)) - F.max("file_size")).alias("surplus"),
        min_by(array_depth(chunk), chunk_no).alias("array_depth"),
        bool_and(is_valid_utf8(chunk)).alias("is_text"),
        F.min(chunk_no).alias("first_no"),
        F.max(chunk_no).alias("last_no"),
    )
    bom = when((chunk_no == col("first_no")) & (size_diff < 0), BOM_UTF8.decode())
    has_extra_brace = (chunk_no == col("last_no")) & size_diff.isin(1, -2)
    restored_chunk = concat_ws(
        "", bom, when(has_extra_brace, left(chunk, length(chunk) - 1)).otherwise(chunk)
    )
    return skew_join(runs, materialize(file_stats), ["dir_hash"]).select(
        "dir_hash",
        "array_depth",
        col("dir_hash").alias("text_id"),
        chunk_no,
        when(col("is_text"), restored_chunk).otherwise("").alias("chunk"),
    )
