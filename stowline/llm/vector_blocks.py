"""Store quantised vectors in Parquet blocks ordered by a Hilbert curve, with a zone map for each block.

The curve preserves locality, so a block's zone map (the minimum and maximum of each dimension) forms a
tight bounding box. Consecutive blocks form a stripe, which is one partition directory and is processed
by one task. Duplicate vectors can span any number of blocks.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    collect_list,
    count,
    expr,
    inline,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from stowline.llm.batches import limit_arrow_batch_size
from stowline.llm.hilbert import hilbert_keys
from stowline.operators.ordering import with_global_row_number
from stowline.storage.locations import Location
from stowline.storage.workspace import materialize

# Exclusive upper bound on the absolute value of any inner product.
SCORE_LIMIT = 1 << 62

_BLOCKS_PER_STRIPE = 256
_KEY_BITS = 128
_LAYOUT_FILE = "_layout.json"
_ENCODED_SCHEMA = (
    "vec_id bigint, label bigint, is_anchor boolean, vector binary, key binary"
)
_ZONE_MAP_TYPE = (
    "struct<lows: binary, highs: binary, least_label: bigint, greatest_label: bigint>"
)


@dataclass(frozen=True)
class Grid:
    """A quantisation grid: components are multiplied by ``scale`` and floored to integers in [``least``, ``greatest``]."""

    scale: float
    dimensions: int
    least: int
    greatest: int

    @classmethod
    def around(cls, vectors: DataFrame, scale: float) -> tuple["Grid", int]:
        """Return the smallest grid that covers zero and every ``embedding``, along with the row count."""
        bounds = F.min(array_min("embedding")), F.max(array_max("embedding"))
        row_count, dimensions, *bounds = vectors.agg(
            count("*"), F.max(size("embedding")), *bounds
        ).first()
        scaled_bounds = [0, *(scale * bound for bound in bounds if bound is not None)]
        if max(map(abs, scaled_bounds)) + 1 >= math.sqrt(
            SCORE_LIMIT / (dimensions or 1)
        ):
            raise ValueError("inner products could overflow 64 bits; lower the scale")
        return (
            cls(
                scale,
                dimensions or 1,
                math.floor(min(scaled_bounds)),
                math.floor(max(scaled_bounds)),
            ),
            row_count,
        )

    @property
    def peak(self) -> int:
        return max(-self.least, self.greatest)

    @property
    def stored_type(self) -> np.dtype:
        return np.min_scalar_type(-self.peak - 1)

    def decode(self, vectors: pa.BinaryArray) -> np.ndarray:
        """Decode stored vectors into matrix rows. Uses float64 whenever it is exact, since it multiplies fastest."""
        matrix = np.frombuffer(b"".join(vectors.to_pylist()), self.stored_type).reshape(
            -1, self.dimensions
        )
        return matrix.astype(
            np.float64 if self.dimensions * self.peak**2 < 2**53 else np.int64
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``embedding`` with the quantised, zero-padded ``vector`` and its Hilbert ``key``."""
        bits = min(max(_KEY_BITS // self.dimensions, 2), 16)
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            values = np.zeros((len(batch), self.dimensions))
            values[np.arange(self.dimensions) < lengths[:, None]] = (
                batch["embedding"].flatten().to_numpy()
            )
            values = np.floor(self.scale * values)
            # Centre the curve so that its first split is at zero, where products change sign.
            keys = hilbert_keys(
                ((values.astype(np.int64) + self.peak + 1) << bits)
                // (2 * self.peak + 2),
                bits,
            )
            encoded = batch.drop_columns("embedding").append_column(
                "vector", _serialize_rows(values.astype(self.stored_type))
            )
            yield encoded.append_column("key", _serialize_rows(keys))

    def zones(self, blocks: pa.Array) -> pa.Array:
        """Compute each block's zone map from its list of members."""

        def build_zone_map(members: pa.StructArray) -> dict:
            vectors = self.decode(members.field("vector"))
            labels = members.field("label").to_numpy()
            mins, maxes = (
                bound.astype(self.stored_type).tobytes()
                for bound in (vectors.min(0), vectors.max(0))
            )
            return {
                "lows": mins,
                "highs": maxes,
                "least_label": labels.min(),
                "greatest_label": labels.max(),
            }

        return pa.array([build_zone_map(block.values) for block in blocks])


@dataclass(frozen=True)
class VectorBlocks:
    """A vector index: ``rows`` numbered in Hilbert order by ``place``, and ``blocks`` (stripe, block, zone, members)."""

    grid: Grid
    rows: DataFrame
    blocks: DataFrame
    stripes: int

    @classmethod
    def write(
        cls, vectors: DataFrame, path: str, scale: float, block_rows: int
    ) -> "VectorBlocks":
        """Write ``vectors`` (vec_id, label, is_anchor, embedding) as blocks to a new path. Embeddings must be finite."""
        spark = vectors.sparkSession
        limit_arrow_batch_size(spark)
        grid, row_count = Grid.around(vectors, scale)
        encoded = materialize(vectors.mapInArrow(grid.encode, _ENCODED_SCHEMA))
        rows = with_global_row_number(encoded, ["key", "vec_id"], "place").drop("key")
        block_count = max(math.ceil(row_count / block_rows), 1)
        blocks_per_stripe = min(
            math.ceil(block_count / spark.sparkContext.defaultParallelism),
            _BLOCKS_PER_STRIPE,
        )
        # Sort members by id, which is the tie-breaker for equal scores.
        members = sort_array(collect_list(struct("vec_id", "place", "label", "vector")))
        blocks = (
            rows.withColumn("block", expr(f"(place - 1) DIV {block_rows}"))
            .withColumn("stripe", expr(f"block DIV {blocks_per_stripe}"))
            .repartition("stripe")
            .groupBy("stripe", "block")
            .agg(members.alias("members"))
            .withColumn(
                "zone",
                arrow_udf(
                    lambda member_lists: grid.zones(member_lists), _ZONE_MAP_TYPE
                )("members"),
            )
        )
        blocks.write.partitionBy("stripe").parquet(path)
        return cls(
            grid,
            rows,
            spark.read.schema(blocks.schema).parquet(path),
            math.ceil(block_count / blocks_per_stripe),
        )

    def describe_at(self, path: str) -> None:
        """Write the layout metadata that :meth:`read` needs to load the blocks at ``path``."""
        layout = {
            "grid": asdict(self.grid),
            "stripes": self.stripes,
            "schema": self.blocks.schema.jsonValue(),
        }
        (Location(self.blocks.sparkSession, path) / _LAYOUT_FILE).create_text(
            json.dumps(layout)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "VectorBlocks":
        """Load previously written blocks using their layout metadata. The loaded ``rows`` have no is_anchor column."""
        layout_file = Location(spark, path) / _LAYOUT_FILE
        if not layout_file.exists():
            raise FileNotFoundError(f"no complete vector index at {path}")
        layout = json.loads(layout_file.read_text())
        blocks = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(
            str(path)
        )
        return cls(
            Grid(**layout["grid"]),
            blocks.select(inline("members")),
            blocks,
            layout["stripes"],
        )


def _serialize_rows(matrix: np.ndarray) -> pa.BinaryArray:
    return pa.array([row.tobytes() for row in matrix], pa.binary())
