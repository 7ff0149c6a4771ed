"""Dictionary-encoded triple store: a header, a dictionary and sorted triples, committed atomically.

The index stores the same triples in two additional sort orders. The matches for any triple pattern are
then contiguous in one of the three orders, so scans can use Parquet statistics to skip the other rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from stowline.operators.dictionary import (
    ID_COLUMNS,
    SECTIONS_BY_POSITION,
    decode,
    count_terms,
)
from stowline.operators.keyed import skew_join
from stowline.operators.ordering import with_global_row_number
from stowline.sources.ntriples import TRIPLE
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_tables import SavedTables

# Index sort orders, keyed by the name of their rank column.
INDEX_ORDERS = {
    "pred_rank": ("pred", "obj", "subj"),
    "obj_rank": ("obj", "subj", "pred"),
}

_SCHEMAS = {
    "header": "part int, base_iri string, triple_count bigint, subject_count bigint,"
    " predicate_count bigint, object_count bigint, shared_count bigint",
    "dictionary": "part int, dict_section string, term string, term_id bigint, use_count bigint",
    "triples": "part int, subj_id bigint, pred_id bigint, obj_id bigint",
}


@dataclass(frozen=True)
class TripleStore:
    """A store of one or more parts, each with its own ID space (see :mod:`stowline.operators.dictionary`).

    ``index`` holds the ranked triples for each of the ``INDEX_ORDERS``, or is empty if there is no valid index.
    """

    header: DataFrame
    dictionary: DataFrame
    triples: DataFrame
    base_iri: str
    index: Mapping[str, DataFrame]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TripleStore":
        """Open the store at ``path``. Raises FileNotFoundError if no store has been committed there."""
        saved = SavedTables(spark, path)
        if "header" not in saved:
            raise FileNotFoundError(f"no complete triple store at {path}")
        tables = {name: saved.read(name, schema) for name, schema in _SCHEMAS.items()}
        return cls(
            **tables, base_iri=saved.notes["base_iri"], index=_read_valid_indexes(saved)
        )

    @classmethod
    def write(
        cls,
        saved: SavedTables,
        dictionary: DataFrame,
        encode: Callable[[DataFrame], DataFrame],
        base_iri: str,
    ) -> "TripleStore":
        """Write and commit the dictionary, the distinct triples returned by ``encode(dictionary)``, and a header."""
        dictionary = saved.replace("dictionary", dictionary)
        sorted_triples = encode(dictionary).orderBy("part", *ID_COLUMNS.values())
        observation = Observation()
        triples = saved.replace(
            "triples", sorted_triples.observe(observation, _content_digest())
        )
        counts = triples.groupBy("part").agg(
            lit(base_iri).alias("base_iri"), count("*").alias("triple_count")
        )
        header = saved.replace("header", counts.join(count_terms(dictionary), "part"))
        saved.commit(base_iri=base_iri, content=observation.get["content"])
        return cls(header, dictionary, triples, base_iri, _read_valid_indexes(saved))

    def write_index(self, saved: SavedTables) -> None:
        """Write and commit both index sort orders. Range partitioning spreads a frequent term across many tasks."""

        def write_sorted(rank_col: str, sort_order: tuple[str, ...]) -> None:
            sort_cols = ["part", *(ID_COLUMNS[position] for position in sort_order)]
            saved.replace(
                f"by_{rank_col}",
                with_global_row_number(
                    self.triples.select(sort_cols), sort_cols, rank_col
                ).sortWithinPartitions(rank_col),
            )

        run_concurrently(
            saved.spark,
            *(
                partial(write_sorted, *index_spec)
                for index_spec in INDEX_ORDERS.items()
            ),
        )
        digest = (
            saved.notes.get("content")
            or self.triples.agg(_content_digest()).first()["content"]
        )
        saved.commit(content=digest, indexed_content=digest)

    def decoded(self) -> DataFrame:
        """Return the triples with both their IDs and their decoded terms."""
        return decode(self.triples, self.dictionary)

    def match(self, **pattern: str) -> DataFrame:
        """Return the distinct triples matching ``pattern``. Filters by ID first and decodes only the matches."""
        triples = decode(self.match_ids(**pattern), self.dictionary).select(*TRIPLE)
        # Only a multi-part store can contain duplicate triples.
        return triples.distinct() if self.header.count() > 1 else triples

    def match_ids(self, **pattern: str) -> DataFrame:
        """Return the encoded triples matching ``pattern``, preferring an index prefixed by the bound positions."""
        matching_indexes = (
            df
            for rank_col, df in self.index.items()
            if {*INDEX_ORDERS[rank_col][: len(pattern)]} == {*pattern}
        )
        triples = next(matching_indexes, self.triples).select(
            "part", *ID_COLUMNS.values()
        )
        for position, term in pattern.items():
            id_col = ID_COLUMNS[position]
            matches_term = (col("term") == term) & col("dict_section").isin(
                *SECTIONS_BY_POSITION[position]
            )
            ids = self.dictionary.filter(matches_term).select(
                "part", col("term_id").alias(id_col)
            )
            # Push the ID range down to the scan to skip row groups and pages outside it.
            min_id, max_id = ids.agg(F.min(id_col), F.max(id_col)).first()
            triples = skew_join(
                triples.filter(col(id_col).between(min_id, max_id)),
                ids,
                ids.columns,
                "left_semi",
            )
        return triples


def _read_valid_indexes(saved: SavedTables) -> dict[str, DataFrame]:
    """Read the indexes if their digest matches the current triples. Rebuilding identical triples keeps them valid."""
    if (
        "indexed_content" not in saved.notes
        or saved.notes["indexed_content"] != saved.notes["content"]
    ):
        return {}
    return {
        rank_col: saved.read(
            f"by_{rank_col}", f"{_SCHEMAS['triples']}, {rank_col} bigint"
        )
        for rank_col in INDEX_ORDERS
    }


def _content_digest() -> Column:
    """Build a digest of the distinct encoded triples: their count plus an order-independent 128-bit hash."""
    hashes = (
        bit_xor(xxhash64(lit(seed), "part", *ID_COLUMNS.values())) for seed in (1, 2)
    )
    return concat_ws(":", count("*"), *hashes).alias("content")
