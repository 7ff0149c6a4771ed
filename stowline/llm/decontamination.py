"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. With the shingles sorted
by ascending corpus frequency, any document span that meets the overlap threshold must contain one
of the first few, called the prefix (Chaudhuri, Ganti and Kaushik, 2006). Only prefix shingles are
joined to the documents. A match determines the window's alignment, so length and position filters
prune more candidates, and the rest are verified word by word.

The benchmark can be any size, and the search never shuffles documents: a bounded-size Bloom filter
drops non-matching shingles map-side, before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stowline.llm.batches import apply_text_udf
from stowline.llm.rows import document_key, text_or_empty, unwrap_row, wrap_row
from stowline.llm.words import TokenizedTexts
from stowline.operators.keyed import skew_join
from stowline.storage.workspace import materialize, materialize_measuring

_WINDOWS_SCHEMA = "array<struct<passage: binary, width: int, shingle_words: int, shingles: array<bigint>>>"
_PROBES_SCHEMA = "struct<n_words: bigint, probes: array<struct<position: int, shingle: bigint, context: binary>>>"
_MAX_BLOOM_WORDS = 1 << 23


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It
    matches when the fraction of its shingles found at their expected offsets is at least ``containment``.
    A value of 1 requires an exact match, and lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit into windows, and containment be above 0 and at most 1"
            )

    def needed(self, n_shingles: Column) -> Column:
        return ceil(n_shingles * self.containment - 1e-9)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report the overlap of each row of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    Returns ``doc_id``, ``n_words``, the merged ``spans`` (start, exclusive end) of matched words,
    their total length ``n_hit``, and the sorted distinct ``item_ids``. Null and empty texts have no
    words and never match. Items with a null id still match but are omitted from ``item_ids``.
    """
    doc_probes, windows, occurrences = _find_occurrences(docs, benchmark, config)
    occurrences = materialize(occurrences)
    match_span = struct("start", (col("start") + col("width")).alias("end"))
    spans = occurrences.groupBy("key").agg(
        sort_array(collect_set(match_span)).alias("spans")
    )
    passages = occurrences.select("key", "passage").distinct()
    matched_items = skew_join(
        passages, windows.select("passage", "item_id").distinct(), ["passage"]
    )
    items_by_doc = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = spans.withColumn("spans", _merge_spans(col("spans"))).join(
        items_by_doc, "key"
    )
    report = skew_join(doc_probes.drop("probes"), hits, ["key"], "left")
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return report.select(
        "key.doc_id", "n_words", "spans", n_hit.alias("n_hit"), "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window and return the rest unchanged."""
    _, _, occurrences = _find_occurrences(docs, benchmark, config)
    contaminated_keys = materialize(occurrences.select("key").distinct())
    return unwrap_row(
        wrap_row(docs, key=document_key()).join(contaminated_keys, "key", "left_anti")
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document word counts and probes, benchmark windows, and occurrences (key, start, width, passage)."""
    windows_col = apply_text_udf(
        lambda texts: _extract_windows(texts, config), _WINDOWS_SCHEMA, text_or_empty()
    )
    windows = benchmark.select("item_id", windows_col.alias("windows")).select(
        "item_id", inline("windows")
    )
    windows = materialize(windows.withColumn("passage", col("passage").cast("string")))
    prefixes, bloom_filter = _build_bloom_filter(
        _select_prefix_shingles(docs, windows, config)
    )
    probes_col = apply_text_udf(
        lambda texts: _extract_probes(texts, bloom_filter, config.window_words),
        _PROBES_SCHEMA,
        text_or_empty(),
    )
    doc_probes = materialize(
        docs.select(document_key().alias("key"), probes_col.alias("found")).select(
            "key", "found.*"
        )
    )

    start = col("start")
    width = col("width")
    n_words = col("n_words")
    candidates = (
        skew_join(
            doc_probes.select("key", "n_words", inline("probes")), prefixes, ["shingle"]
        )
        .withColumn("start", col("position") - col("offset"))
        .filter((width <= n_words) & start.between(0, n_words - width))
    )
    context_start = greatest(col("position") - config.window_words, lit(0))
    context = split(col("context").cast("string"), " ")
    candidate_words = F.slice(
        context, greatest(start - context_start + 1, lit(1)), width
    )
    word_matches = zip_with(
        candidate_words,
        split("passage", " "),
        lambda word, expected: word.eqNullSafe(expected),
    )
    is_contained = _count_matching_shingles(
        word_matches, col("shingle_words")
    ) >= config.needed(col("n_shingles"))
    return (
        doc_probes,
        windows,
        candidates.filter(is_contained).select("key", "start", "width", "passage"),
    )


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that every occurrence contains at least one."""
    distinct_windows = (
        windows.drop("item_id").distinct().withColumn("n_shingles", size("shingles"))
    )
    shingles = distinct_windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    ).drop("shingles")
    shingles, bloom_filter = _build_bloom_filter(shingles)
    doc_shingles = docs.select(
        apply_text_udf(
            lambda texts: _extract_matching_shingles(texts, bloom_filter),
            "array<bigint>",
            text_or_empty(),
        ).alias("met")
    )
    frequencies = (
        doc_shingles.select(explode("met").alias("shingle")).groupBy("shingle").count()
    )
    rank_window = Window.partitionBy("passage").orderBy(
        col("count").asc_nulls_first(), "shingle", "offset"
    )
    ranked = skew_join(shingles, frequencies, ["shingle"], "left").withColumn(
        "rank", row_number().over(rank_window)
    )
    prefix_length = col("n_shingles") - config.needed(col("n_shingles")) + 1
    return ranked.filter(
        (col("rank") <= prefix_length) & col("count").isNotNull()
    ).drop("rank", "count")


@dataclass(frozen=True, eq=False)
class _ShingleBloomFilter:
    """Blocked Bloom filter for shingles of the given ``lengths``. Each shingle sets four bits in one of the ``cells``."""

    cells: np.ndarray
    lengths: Sequence[int]
    SHIFTS = (40, 46, 52, 58)

    def passing(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word position, hash) for every shingle that may be in the filter."""
        hashes = words.hashes()
        for length in self.lengths:
            positions, shingles = words.grams(hashes, range(length))
            shingles = shingles.view(np.int64)
            for shift in self.SHIFTS:
                hits = np.flatnonzero(
                    self.cells[shingles & len(self.cells) - 1]
                    >> (shingles >> shift & 63)
                    & 1
                )
                positions = positions[hits]
                shingles = shingles[hits]
            yield from zip(
                words.owners[positions].tolist(),
                positions.tolist(),
                shingles.tolist(),
                strict=True,
            )


def _build_bloom_filter(shingles: DataFrame) -> tuple[DataFrame, _ShingleBloomFilter]:
    """Materialize the shingles and return them with their Bloom filter, which is capped at 64 MB."""
    shingles, stats = materialize_measuring(
        shingles, count=count("*"), lengths=collect_set("shingle_words")
    )
    cells = np.zeros(min(4 << stats["count"].bit_length(), _MAX_BLOOM_WORDS), np.int64)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in _ShingleBloomFilter.SHIFTS
        )
    )
    cell_masks = (
        shingles.groupBy(col("shingle").bitwiseAND(len(cells) - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return shingles, _ShingleBloomFilter(cells, list(stats["lengths"]))


def _extract_windows(
    texts: Sequence[bytes], config: OverlapConfig
) -> list[list[tuple]]:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    shingles_by_length = np.zeros((config.shingle_words + 1, len(hashes)), np.int64)
    for length in range(1, config.shingle_words + 1):
        positions, shingles = words.grams(hashes, range(length))
        shingles_by_length[length, positions] = shingles.view(np.int64)

    def build_item_windows(item_start: int, n_words: int) -> list[tuple]:
        width = min(n_words, config.window_words)
        length = min(n_words, config.shingle_words)
        return [
            (
                words.joined(start, start + width),
                width,
                length,
                shingles_by_length[length, start : start + width - length + 1],
            )
            for start in range(item_start, item_start + n_words - width + 1)
        ]

    items = zip(words.firsts.tolist(), words.counts.tolist(), strict=True)
    return [
        build_item_windows(item_start, n_words) if n_words else []
        for item_start, n_words in items
    ]


def _extract_matching_shingles(
    texts: Sequence[bytes], bloom_filter: _ShingleBloomFilter
) -> list[list[int]]:
    matches = [[] for _ in texts]
    for text_index, _, shingle in bloom_filter.passing(TokenizedTexts(texts)):
        matches[text_index].append(shingle)
    return matches


def _extract_probes(
    texts: Sequence[bytes], bloom_filter: _ShingleBloomFilter, context_words: int
) -> list[tuple[int, list]]:
    """Return each text's word count and the shingles that pass the filter, with ``context_words`` words on each side."""
    words = TokenizedTexts(texts)
    bounds = list(pairwise([*words.firsts.tolist(), len(words.owners)]))
    results = [(end - start, []) for start, end in bounds]
    for text_index, position, shingle in bloom_filter.passing(words):
        start, end = bounds[text_index]
        context = words.joined(
            max(position - context_words, start), min(position + context_words, end)
        )
        results[text_index][1].append((position - start, shingle, context))
    return results


def _count_matching_shingles(word_matches: Column, shingle_words: Column) -> Column:
    """Count the runs of ``shingle_words`` consecutive matching words, including overlapping runs."""

    def make_state(run_length: Column, match_count: Column) -> Column:
        return struct(run_length.alias("run"), match_count.alias("found"))

    def update_state(state: Column, is_match: Column) -> Column:
        run_length = when(is_match, state.run + 1).otherwise(0)
        return make_state(
            run_length, state.found + (run_length >= shingle_words).cast("int")
        )

    return aggregate(word_matches, make_state(lit(0), lit(0)), update_state).found


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans."""

    def positions_to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions,
            lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1),
        )
        inclusive_ends = F.filter(
            positions,
            lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1),
        )
        return zip_with(
            starts,
            inclusive_ends,
            lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
        )

    word_positions = flatten(
        transform(spans, lambda span: sequence(span.start, span.end - 1))
    )
    return transform(
        array(sort_array(array_distinct(word_positions))), positions_to_spans
    )[0]
