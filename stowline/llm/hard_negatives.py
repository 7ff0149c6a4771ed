"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

The search is exact. It scans Hilbert-ordered blocks (:mod:`stowline.llm.vector_blocks`), using zone maps to
skip blocks outside each anchor's score windows (:mod:`stowline.llm.score_windows`). Bounding-box pruning works
well for clustered or low-dimensional vectors. For uniformly distributed high-dimensional vectors, nearly
every block is read, and the cost is O(anchors * rows), distributed evenly across the stripes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    forall,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from stowline.llm.batches import limit_arrow_batch_size
from stowline.llm.score_windows import top_k_in_windows
from stowline.llm.vector_blocks import SCORE_LIMIT, VectorBlocks
from stowline.operators.ordering import with_global_row_number
from stowline.storage.locations import replacing
from stowline.storage.workspace import materialize, scratch_scope, work_folder


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive. Components are quantized by
    multiplying by ``scale`` and rounding down, so scores are integers. Block and group sizes do not affect results.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: float = 256
    block_rows: int = 1024
    group_anchors: int = 256

    def __post_init__(self):
        if min(self.positives, self.negatives, self.block_rows, self.group_anchors) < 1:
            raise ValueError("counts and sizes must be positive")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from ``embeddings`` (vec_id, label, embedding).

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows are ranked by inner product with the anchor, with ties broken by lowest id. An anchor's positives are
    the top-ranked other rows with the same integer label. Each positive's negatives are the top-ranked rows with
    a different label in its score window. There may be fewer than requested, or none, e.g. if it scores below zero.

    Rows with a null id, label or vector, or a null, infinite or NaN component, are dropped. Duplicate rows are
    kept, shorter vectors are zero-padded, and other columns are ignored. Empty input gives empty output.
    Raises ValueError if components are large enough that a score could overflow 64 bits.
    """
    index_dir = work_folder(embeddings.sparkSession, "vector-blocks")
    index = VectorBlocks.write(
        _filter_valid_embeddings(embeddings, is_anchor),
        index_dir,
        mining.scale,
        mining.block_rows,
    )
    return _mine_triplets(index, index.rows.filter("is_anchor"), mining)


@scratch_scope()
def index_embeddings(
    embeddings: DataFrame, path: str, mining: MiningConfig = MiningConfig()
) -> None:
    """Write the valid embeddings to a sorted block index that can be reused across :func:`mine_from_index` calls.

    Only ``scale`` and ``block_rows`` are used from ``mining``. The output directory is published only once complete.
    """
    with replacing(embeddings.sparkSession, path) as staging_dir:
        VectorBlocks.write(
            _filter_valid_embeddings(embeddings, lit(False)),
            staging_dir,
            mining.scale,
            mining.block_rows,
        ).describe_at(staging_dir)


def mine_from_index(
    spark: SparkSession,
    path: str,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine triplets from a saved index, as in :func:`mine_hard_negatives`. ``is_anchor`` may reference vec_id and label.

    Raises ValueError if ``mining.scale`` differs from the index's scale, since that would change the scores.
    """
    index = VectorBlocks.read(spark, path)
    if index.grid.scale != mining.scale:
        raise ValueError(
            f"the index at {path} has the scale {index.grid.scale}, not {mining.scale}"
        )
    limit_arrow_batch_size(spark)
    return _mine_triplets(index, materialize(index.rows.filter(is_anchor)), mining)


def _mine_triplets(
    index: VectorBlocks, anchors: DataFrame, mining: MiningConfig
) -> DataFrame:
    anchors = with_global_row_number(anchors, ["place"], "group")
    anchors = anchors.withColumn(
        "group", expr(f"(`group` - 1) DIV {mining.group_anchors}")
    )

    positive_queries = anchors.withColumn(
        "windows", array(_score_window(lit(-SCORE_LIMIT), lit(SCORE_LIMIT)))
    )
    positives = (
        top_k_in_windows(
            index, positive_queries, same_label=True, count=mining.positives
        )
        .groupBy("place")
        .agg(
            sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
                "positives"
            )
        )
    )
    anchors = materialize(anchors.join(positives, "place"))

    def build_negative_window(positive: Column) -> Column:
        one_percent = positive["score"].cast("decimal(21, 0)") / 100
        return _score_window(
            ceil(one_percent * mining.least_percent),
            floor(one_percent * mining.most_percent),
        )

    negative_queries = anchors.withColumn(
        "windows", transform("positives", build_negative_window)
    )
    negatives = top_k_in_windows(
        index, negative_queries, same_label=False, count=mining.negatives
    )
    positive = get("positives", "window_no")
    return negatives.join(
        anchors.select("place", col("vec_id").alias("anchor_id"), "positives"), "place"
    ).select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        col("label").cast("bigint"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
        "embedding",
    )
    # Spark orders NaN above infinity, so this comparison also filters out NaN.
    return rows.dropna().filter(
        forall("embedding", lambda value: F.abs(value) < float("inf"))
    )


def _score_window(low: Column, high: Column) -> Column:
    return struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
