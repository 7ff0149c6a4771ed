"""Split large JSON arrays at object boundaries using a parallel prefix scan over fixed-size chunks.

A task doesn't know its chunk's initial nesting depth or whether it starts inside a string, so each chunk is
summarized for both quote states. Running sums over these summaries, a few numbers per megabyte, then resolve
the quote state and depth, which determine the candidate split points that lie in the outer array.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    expr,
    left,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from stowline.functions import json_text
from stowline.operators.keyed import repartition_for_parallelism

_CHUNK_KEY = ["text_id", "chunk_no"]


def in_chunks(df: DataFrame, text_col: str, chunk_size: int) -> DataFrame:
    """Explode ``text_col`` into one row per chunk, replacing it with ``text_id``, ``chunk_no`` and ``chunk``.

    The IDs are non-deterministic, so the result must be materialized before it is reused.
    """
    with_ids = df.withColumn("text_id", monotonically_increasing_id())
    return with_ids.select(
        "*",
        posexplode(expr(json_text.split_into_chunks(text_col, chunk_size))).alias(
            "chunk_no", "chunk"
        ),
    ).drop(text_col)


def concat_chunks(chunks: DataFrame, *keys: str) -> DataFrame:
    """Group chunks by ``keys`` and concatenate them in order as ``text``."""
    sorted_chunks = sort_array(collect_list(struct("chunk_no", "chunk")))
    return chunks.groupBy(*keys).agg(
        array_join(sorted_chunks["chunk"], "").alias("text")
    )


def regroup_into_pieces(chunks: DataFrame) -> DataFrame:
    """Regroup chunks into ``piece_no``, ``is_last`` and ``text``, splitting only arrays at depth ``array_depth``.

    Every piece but the last ends with an object of such an array, and the next starts at the following comma.
    Each chunk is split at most once. Malformed JSON may be split anywhere. Other columns are preserved.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in ("chunk_no", "chunk")
    ]
    chunks = repartition_for_parallelism(chunks, *_CHUNK_KEY)
    pos = col("cut_at")
    halves = when(pos.isNull(), array("chunk")).otherwise(
        array(left("chunk", pos), substr("chunk", pos + 1))
    )
    parts = chunks.join(_find_split_points(chunks), _CHUNK_KEY).select(
        "*", posexplode(halves).alias("half_no", "half")
    )
    piece_no = col("cuts_before") + col("half_no")
    parts = parts.withColumns(
        {"chunk": col("half"), "piece_no": piece_no, "is_last": piece_no == col("cuts")}
    )
    return concat_chunks(
        repartition_for_parallelism(parts, "text_id", "piece_no"),
        *passthrough_cols,
        "piece_no",
        "is_last",
    )


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Return each chunk's split position as ``cut_at``, or null if it has none.

    ``cuts_before`` counts the splits in preceding chunks, and ``cuts`` counts those in the entire text.
    """
    text_window = Window.partitionBy("text_id")
    preceding = text_window.orderBy("chunk_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    outside_string, inside_string = (
        expr(json_text.bracket_summary("chunk", in_string))
        for in_string in (False, True)
    )
    summaries = chunks.select(
        *_CHUNK_KEY,
        "array_depth",
        expr(json_text.quote_count("chunk")).alias("quotes"),
        outside_string.alias("outside"),
        inside_string.alias("inside"),
    )
    summary = when(F.sum("quotes").over(preceding) % 2 == 1, col("inside")).otherwise(
        col("outside")
    )
    gap_depth = zeroifnull(F.sum("summary.climb").over(preceding)) + col(
        "summary.gap_depth"
    )
    return (
        summaries.withColumn("summary", summary)
        .select(
            *_CHUNK_KEY,
            when(gap_depth == col("array_depth"), col("summary.gap_at")).alias(
                "cut_at"
            ),
        )
        .withColumns(
            {
                "cuts_before": count("cut_at").over(preceding),
                "cuts": count("cut_at").over(text_window),
            }
        )
    )
