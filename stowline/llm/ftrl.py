"""Logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Updates follow McMahan et al., "Ad click prediction: a view from the trenches" (2013): each feature
has its own learning rate, and L1 regularization keeps most weights at exactly zero. Examples are
hash-partitioned into a fixed number of shards, and feature counts are aggregated across shards. In each
epoch, a task trains online on one shard, then each feature's state is averaged over the shards that contain
it. The state stays distributed: it is merged by feature range, each shard receives only its own features,
and only non-zero weights are collected to the driver. Scoring is a sparse dot product with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from stowline.llm.batches import limit_arrow_batch_size, apply_text_udf, slices
from stowline.llm.rows import text_or_empty, unwrap_row, wrap_row
from stowline.llm.sparse_sums import (
    PARTS_SCHEMA,
    SparseTable,
    sum_by_feature,
    cuts,
    joined,
    serialize_part,
    select_rows,
    deserialize_part,
)
from stowline.llm.words import TokenizedTexts
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope

# The model is serialized to every task, at eight bytes per weight.
MAX_WEIGHTS = 1 << 23

_INTERCEPT = 0
_BROADCAST_EXAMPLES = 1 << 20
_CHANCE_DEVIATIONS = 3
_PRIOR_EXAMPLES = 2
_SIEVE_SIZE = 1 << 22
_TEXT_BYTES_PER_RANGE = 2 << 20
_OCCURRENCES_PER_COUNT = 1 << 21


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings for converting a text to a sparse vector with 2**32 dimensions.

    Each pattern lists the word offsets of one n-gram or skip-gram type. Each length in ``stems`` adds a
    feature for a word's prefix of that many bytes, which its inflections share. ``symbols`` treats runs of
    punctuation as words, and ``ditto`` replaces a word that repeats the previous one with a sentinel token.
    A feature's value is the square root of its count, divided by the word count raised to ``length_power``.
    """

    patterns: tuple[tuple[int, ...], ...]
    length_power: float
    stems: tuple[int, ...] = ()
    symbols: bool = False
    ditto: bool = False

    def vectors(
        self, texts: Sequence[bytes], feature_filter: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return sorted COO arrays (text index, feature, value). ``feature_filter`` is a mask of features to keep."""
        words = TokenizedTexts(texts, self.symbols)
        hashes = words.hashes()
        if self.ditto:
            hashes[1:][
                (hashes[1:] == hashes[:-1]) & (words.owners[1:] == words.owners[:-1])
            ] = 1
        entries = [np.arange(len(texts)) << 32 | _INTERCEPT]
        ngram_groups = [words.grams(hashes, pattern) for pattern in self.patterns]
        ngram_groups += [
            words.grams(words.hashes(length), (0,)) for length in self.stems
        ]
        for positions, ngrams in ngram_groups:
            features = np.maximum(
                (ngrams >> np.uint64(32)).view(np.int64), _INTERCEPT + 1
            )
            if feature_filter is not None:
                selected = np.flatnonzero(
                    feature_filter[features & (len(feature_filter) - 1)]
                )
                positions = positions[selected]
                features = features[selected]
            entries.append(words.owners[positions] << 32 | features)
        unique_entries, counts = np.unique(np.concatenate(entries), return_counts=True)
        text_indexes = unique_entries >> 32
        features = unique_entries.astype(np.uint32)
        values = (
            np.sqrt(counts)
            / (np.maximum(words.counts, 1) ** self.length_power)[text_indexes]
        )
        return (
            text_indexes,
            features,
            np.where(features == _INTERCEPT, 1, values).astype(np.float32),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL learning rate and regularization hyperparameters, and training limits.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. They are partitioned
    by text hash into a fixed number of ``shards``, regardless of data size. A feature is used if it
    appears in at least ``min_texts`` texts across all shards.

    Two options help to learn rare features that co-occur with common ones carrying the same signal.
    ``dropout`` masks that fraction of an example's features in each update, and ``by_odds`` scales each
    feature by its log odds ratio between the labels (Wang and Manning, "Baselines and bigrams", 2012).
    Scoring uses all features at full weight, so higher dropout improves recall but adds false positives.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    dropout: float = 0.0
    by_odds: bool = False
    min_texts: int = 3
    max_examples: int = 60_000
    shards: int = 8


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Sparse linear model holding sorted hashed feature ``indexes`` and their non-zero ``weights``."""

    features: FeatureConfig
    indexes: np.ndarray
    weights: np.ndarray

    @property
    def is_constant(self) -> bool:
        """Whether the model gives all texts the same score."""
        return bool((self.indexes == _INTERCEPT).all())

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Null and empty texts are scored using only the intercept.
        """
        scored = wrap_row(
            docs, score=apply_text_udf(self.probabilities, "double", text_or_empty())
        )
        return unwrap_row(
            scored,
            score=col("score"),
            predicted=(col("score") >= threshold).cast("int"),
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        text_indexes, features, values = self.features.vectors(
            texts, _build_feature_filter(self.indexes)
        )
        is_known, positions = _lookup_features(features, self.indexes)
        margins = np.bincount(
            text_indexes[is_known],
            self.weights[positions] * values[is_known],
            len(texts),
        )
        return np.exp(-np.logaddexp(0, -margins))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig,
    training: TrainingConfig,
    prior: float,
) -> LinearModel:
    """Train a model on the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, label).

    Null ids and other labels are ignored, duplicate rows count once, and conflicting labels resolve to 1.
    Identical texts with different ids are deduplicated and labelled by majority vote, with ties going to 1.
    The result is independent of input ordering, partitioning and batching.

    If there is only one class, or no feature is discriminative, the model is constant. It predicts the
    positive rate, smoothed towards ``prior`` with a pseudocount of two: with no examples it predicts ``prior``,
    and ties break towards ``prior``. Raises ValueError if the model has more than ``MAX_WEIGHTS`` weights.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope():
        examples, stats = _prepare_examples(docs, labels, training)
        if 0 < stats["positives"] < stats["texts"]:
            class_fractions = (
                np.array([stats["texts"] - stats["positives"], stats["positives"]])
                / stats["texts"]
            )
            ranges = max(training.shards, stats["bytes"] // _TEXT_BYTES_PER_RANGE)
            weight_table = (
                _train_weights(examples, ranges, class_fractions, features, training)
                .limit(MAX_WEIGHTS + 1)
                .toArrow()
            )
            if len(weight_table) > MAX_WEIGHTS:
                raise ValueError(
                    f"the model has more than {MAX_WEIGHTS} weights; raise l1 or min_texts"
                )
            indexes, weights = (
                column.to_numpy() for column in weight_table.sort_by("feature").columns
            )
            model = LinearModel(features, indexes.astype(np.uint32), weights)
            if not model.is_constant:
                return model
    positive_rate = (stats["positives"] + _PRIOR_EXAMPLES * prior) / (
        stats["texts"] + _PRIOR_EXAMPLES
    )
    return LinearModel(
        features,
        np.uint32([_INTERCEPT]),
        np.float32([math.log(positive_rate / (1 - positive_rate))]),
    )


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Return deduplicated examples (shard, hash, label, text) and their byte, text and positive counts."""
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("content"))
    key_columns = {
        "turn": xxhash64("content"),
        "length": octet_length("content"),
        "copy": monotonically_increasing_id(),
    }
    labelled = materialize(
        texts.join(broadcast(materialize(sampled_labels)), "doc_id").withColumns(
            key_columns
        )
    )
    majority_labels, stats = materialize_measuring(
        labelled.groupBy("turn", "length", "doc_id", "label")
        .agg(F.min("copy").alias("copy"))
        .groupBy("turn", "length")
        .agg(
            F.min("copy").alias("copy"),
            (avg("label") >= 0.5).cast("int").alias("label"),
        ),
        bytes=F.sum("length"),
        texts=count("*"),
        positives=count_if(col("label") == 1),
    )
    if stats["texts"] <= _BROADCAST_EXAMPLES:
        majority_labels = broadcast(majority_labels)
    examples = labelled.select("copy", "content").join(majority_labels, "copy")
    return (
        examples.select(
            pmod("turn", lit(training.shards)).alias("shard"),
            "turn",
            "label",
            "content",
        ),
        stats,
    )


def _train_weights(
    examples: DataFrame,
    ranges: int,
    class_fractions: np.ndarray,
    features: FeatureConfig,
    training: TrainingConfig,
) -> DataFrame:
    """Build one query plan for all epochs, so the examples are shuffled once and each epoch reuses the exchange."""
    partition_key = _shard_partition_key(examples.sparkSession, training.shards)
    examples = examples.withColumn("task_key", partition_key).repartition(
        training.shards, "task_key"
    )
    counts = examples.sortWithinPartitions("shard").mapInArrow(
        partial(_count, features, ranges), PARTS_SCHEMA
    )
    state = counts.groupBy("range_no").applyInArrow(
        lambda parts: _initialize_state(parts, class_fractions, training), PARTS_SCHEMA
    )
    shard_states = state
    for epoch in range(training.epochs):
        keyed_state = state.withColumnRenamed("range_no", "turn").withColumn(
            "task_key", partition_key
        )
        epoch_input = examples.unionByName(
            keyed_state.repartition(training.shards, "task_key"),
            allowMissingColumns=True,
        )
        # Both sides of the union already have this partitioning, so Spark does not shuffle again.
        epoch_input = epoch_input.repartition(
            training.shards, "task_key"
        ).sortWithinPartitions("shard", isnotnull("label"), "turn")
        shard_states = epoch_input.mapInArrow(
            partial(_learn, features, training, ranges, epoch), PARTS_SCHEMA
        )
        state = shard_states.groupBy("range_no").applyInArrow(
            _merge_shard_states, PARTS_SCHEMA
        )
    by_range = shard_states.groupBy("range_no")
    return by_range.applyInArrow(
        lambda parts: _finalize_weights(parts, training), "feature bigint, weight float"
    )


def _shard_partition_key(spark: SparkSession, shards: int) -> Column:
    """Return a key column that hashes each shard to a separate partition."""
    candidate_keys = spark.range(64 * shards, numPartitions=1)
    keys = (
        candidate_keys.groupBy(pmod(F.hash("id"), lit(shards)))
        .agg(F.min("id"))
        .collect()
    )
    return get(
        lit(sorted(key for _, key in keys)).cast("array<bigint>"),
        col("shard").cast("int"),
    )


def _count(
    features: FeatureConfig, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each feature's total and positive document frequency, flushing partial counts when the buffer fills."""

    def flush_counts(
        shard: int, buffers: tuple[list[np.ndarray], ...]
    ) -> Iterator[pa.RecordBatch]:
        sorted_by_label = [np.sort(np.concatenate(buffer)) for buffer in buffers]
        by_range = zip(
            *(
                np.split(sorted_ids, cuts(sorted_ids, ranges))
                for sorted_ids in sorted_by_label
            ),
            strict=True,
        )
        for range_no, (negative_ids, positive_ids) in enumerate(by_range):
            unique_ids, text_counts = np.unique(
                np.concatenate([negative_ids, positive_ids]), return_counts=True
            )
            positive_counts = np.bincount(
                np.searchsorted(unique_ids, positive_ids), minlength=len(unique_ids)
            )
            yield serialize_part(
                shard,
                range_no,
                {
                    "feature": unique_ids,
                    "texts": np.int32(text_counts),
                    "positives": np.int32(positive_counts),
                },
            )

    for shard, shard_batches in _group_batches_by_shard(batches):
        buffers, n_buffered = ([], []), 0
        for batch in shard_batches:
            if n_buffered >= _OCCURRENCES_PER_COUNT:
                yield from flush_counts(shard, buffers)
                buffers, n_buffered = ([], []), 0
            text_indexes, feature_ids, _ = features.vectors(
                batch["content"].to_pylist()
            )
            labels = batch["label"].to_numpy()[text_indexes]
            for label, buffer in enumerate(buffers):
                buffer.append(feature_ids[labels == label])
            n_buffered += len(feature_ids)
        yield from flush_counts(shard, buffers)


def _initialize_state(
    parts: pa.Table, class_fractions: np.ndarray, training: TrainingConfig
) -> pa.Table:
    """Select and scale a range's features by their global counts. ``class_fractions`` is indexed by label."""
    by_shard = {
        shard: sum_by_feature(tables)
        for shard, tables in _group_tables_by_shard(parts).items()
    }
    counts = sum_by_feature(by_shard.values())
    feature_ids = counts["feature"]
    text_counts = counts["texts"]
    scales = (
        _log_odds(text_counts, counts["positives"], class_fractions)
        if training.by_odds
        else np.ones(len(feature_ids))
    )
    scales[text_counts < training.min_texts] = 0
    scales[feature_ids == _INTERCEPT] = 1
    state_columns = {
        "scale": scales,
        "holders": counts["terms"],
        "pull": 0 * scales,
        "root": 0 * scales,
    }
    return _scatter_state(
        select_rows({"feature": feature_ids, **state_columns}, scales != 0),
        by_shard,
        parts["range_no"][0].as_py(),
    )


def _learn(
    features: FeatureConfig,
    training: TrainingConfig,
    ranges: int,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train each shard for one epoch and yield its updated state. A shard's state rows must precede its examples."""
    for shard, shard_batches in _group_batches_by_shard(batches):
        sections = groupby(shard_batches, key=lambda batch: batch["label"][0].is_valid)
        state = joined(
            [
                deserialize_part(part)
                for batch in next(sections)[1]
                for part in batch["content"]
            ]
        )
        state |= {name: state[name].astype(np.float64) for name in ("pull", "root")}
        rng = np.random.default_rng((epoch, shard))
        for positions, values, label in _encode_examples(
            next(sections)[1], features, state["feature"]
        ):
            keep_mask = (rng.random(len(positions)) >= training.dropout) | (
                positions == _INTERCEPT
            )
            _apply_ftrl_update(
                state, positions[keep_mask], values[keep_mask], label, training
            )
        bounds = [0, *cuts(state["feature"], ranges).tolist(), None]
        for range_no, (start, end) in enumerate(pairwise(bounds)):
            yield serialize_part(
                shard, range_no, _downcast_state(select_rows(state, slice(start, end)))
            )


def _apply_ftrl_update(
    state: SparseTable,
    positions: np.ndarray,
    values: np.ndarray,
    label: int,
    training: TrainingConfig,
) -> None:
    """Apply one FTRL-Proximal step in place. ``pull`` is the z accumulator; ``root`` is sqrt(sum of squared gradients)."""
    active_state = select_rows(state, positions)
    values = values * active_state["scale"].astype(np.float64)
    weights = _compute_ftrl_weights(active_state, training)
    gradient = (0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - label) * values
    state["root"][positions] = new_sqrt_n = np.sqrt(
        active_state["root"] ** 2 + gradient**2
    )
    state["pull"][positions] = (
        active_state["pull"]
        + gradient
        - (new_sqrt_n - active_state["root"]) / training.alpha * weights
    )


def _compute_ftrl_weights(state: SparseTable, training: TrainingConfig) -> np.ndarray:
    """Compute FTRL weights, scaling accumulators by each feature's shard count so regularization applies only once."""
    z = state["pull"] * state["holders"]
    sqrt_n = state["root"] * state["holders"]
    l1 = (state["feature"] != _INTERCEPT) * training.l1
    return (np.minimum(np.maximum(z, -l1), l1) - z) / (
        (training.beta + sqrt_n) / training.alpha + training.l2
    )


def _merge_shard_states(parts: pa.Table) -> pa.Table:
    by_shard = {
        shard: tables[0] for shard, tables in _group_tables_by_shard(parts).items()
    }
    return _scatter_state(
        _average_states(by_shard.values()), by_shard, parts["range_no"][0].as_py()
    )


def _finalize_weights(parts: pa.Table, training: TrainingConfig) -> pa.Table:
    state = _average_states(
        tables[0] for tables in _group_tables_by_shard(parts).values()
    )
    weights = (_compute_ftrl_weights(state, training) * state["scale"]).astype(
        np.float32
    )
    return pa.table(
        {"feature": state["feature"].astype(np.int64), "weight": weights}
    ).filter(weights != 0)


def _average_states(states: Iterable[SparseTable]) -> SparseTable:
    sums = sum_by_feature(states)
    feature_ids = sums.pop("feature")
    shard_counts = sums.pop("terms")
    return {
        "feature": feature_ids,
        **{name: total / shard_counts for name, total in sums.items()},
    }


def _scatter_state(
    state: SparseTable, by_shard: dict[int, SparseTable], range_no: int
) -> pa.Table:
    """Serialize one state part per shard, restricted to the features in that shard."""
    state = _downcast_state(state)
    shard_positions = (
        (shard, _lookup_features(table["feature"], state["feature"])[1])
        for shard, table in by_shard.items()
    )
    return pa.Table.from_batches(
        [
            serialize_part(shard, range_no, select_rows(state, positions))
            for shard, positions in shard_positions
        ]
    )


def _downcast_state(state: SparseTable) -> SparseTable:
    return {
        name: column if name == "feature" else column.astype(np.float32)
        for name, column in state.items()
    }


def _group_tables_by_shard(parts: pa.Table) -> dict[int, list[SparseTable]]:
    """Deserialize and group parts by shard. Sorting by shard keeps floating-point sums deterministic."""
    rows = sorted(
        zip(parts["shard"].to_pylist(), parts["content"], strict=True),
        key=itemgetter(0),
    )
    return {
        shard: [deserialize_part(content) for _, content in shard_rows]
        for shard, shard_rows in groupby(rows, itemgetter(0))
    }


def _group_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by shard into small batches, each containing only state parts or only examples."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = 2 * batch["shard"].to_numpy() + batch[
                "label"
            ].is_valid().to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(group_keys)) + 1).tolist(), len(batch)]
            ):
                group = batch[start:end]
                yield from (group[row_slice] for row_slice in slices(group["content"]))

    return groupby(split_batches(), key=lambda batch: batch["shard"][0].as_py())


def _log_odds(
    texts: np.ndarray, positives: np.ndarray, class_fractions: np.ndarray
) -> np.ndarray:
    """Return each feature's absolute log odds ratio, smoothed by one neutral text, or zero if not statistically significant."""
    log_odds = np.abs(
        np.log1p(positives / class_fractions[1])
        - np.log1p((texts - positives) / class_fractions[0])
    )
    expected = texts * class_fractions[1]
    log_odds[
        np.abs(positives - expected)
        < _CHANCE_DEVIATIONS * np.sqrt(expected * class_fractions[0])
    ] = 0
    return log_odds


def _encode_examples(
    runs: Iterable[pa.RecordBatch], features: FeatureConfig, vocabulary: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (vocabulary positions, feature values, label) for each example."""
    feature_filter = _build_feature_filter(vocabulary)
    for batch in runs:
        text_indexes, feature_ids, values = features.vectors(
            batch["content"].to_pylist(), feature_filter
        )
        is_known, positions = _lookup_features(feature_ids, vocabulary)
        values = values[is_known]
        bounds = pairwise(
            np.searchsorted(text_indexes[is_known], np.arange(len(batch) + 1))
        )
        for (start, end), label in zip(bounds, batch["label"].to_pylist(), strict=True):
            yield positions[start:end], values[start:end], label


def _build_feature_filter(wanted: np.ndarray) -> np.ndarray:
    feature_filter = np.zeros(_SIEVE_SIZE, bool)
    feature_filter[wanted & (_SIEVE_SIZE - 1)] = True
    return feature_filter


def _lookup_features(
    features: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features present in the sorted ``known`` array, and their positions in it."""
    positions = np.searchsorted(known, features)
    is_known = positions < len(known)
    is_known[is_known] = known[positions[is_known]] == features[is_known]
    return is_known, positions[is_known]
