"""Dict-based FTRL reference with its own tokenization, hashing, n-grams, log-odds, dropout and parameter mixing."""

import math
import re
from collections import Counter
from statistics import fmean

import numpy as np
import xxhash

_WORD = rb"[0-9a-z\x80-\xff]+"
_SYMBOLS = rb"[^\x00-\x200-9a-z\x80-\xff]+"
_STEP, _MASK = 0x9E3779B97F4A7C15, 2**64 - 1


def mix(value: int) -> int:
    value &= _MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & _MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & _MASK
    return value ^ value >> 31


def word_hash(word: bytes) -> int:
    return sum(
        mix(int.from_bytes(word[pos : pos + 8], "little") + pos * _STEP)
        for pos in range(0, len(word), 8)
    )


def vector(text: str, features) -> dict[int, float]:
    words = re.findall(
        _WORD + b"|" + _SYMBOLS if features.symbols else _WORD, text.encode().lower()
    )
    repeat_flags = [
        features.ditto and idx > 0 and word == words[idx - 1]
        for idx, word in enumerate(words)
    ]
    hashes = [
        1 if is_repeat else word_hash(word)
        for word, is_repeat in zip(words, repeat_flags, strict=True)
    ]
    ngrams = [
        [(offset, hashes[start + offset]) for offset in pattern]
        for pattern in features.patterns
        for start in range(len(words) - pattern[-1])
    ]
    ngrams += [
        [(0, word_hash(word[:length]))] for length in features.stems for word in words
    ]
    counts = Counter()
    for ngram in ngrams:
        ngram_hash = 0
        for offset, token_hash in ngram:
            ngram_hash = (ngram_hash + offset) * _STEP + token_hash
        counts[max(mix(ngram_hash) >> 32, 1)] += 1
    return {0: 1.0} | {
        key: counts[key] ** 0.5 / len(words) ** features.length_power
        for key in sorted(counts)
    }


def compute_feature_scales(examples, config) -> dict[int, float]:
    prior = fmean(label for _, _, label in examples)
    doc_freqs = Counter(key for _, values, _ in examples for key in values)
    positives = Counter(key for _, values, label in examples if label for key in values)
    scales = {}
    for key, count in doc_freqs.items():
        if count >= config.min_texts and not config.by_odds:
            scales[key] = 1.0
        elif count >= config.min_texts and (
            positives[key] - count * prior
        ) ** 2 >= 9 * count * prior * (1 - prior):
            scales[key] = abs(
                math.log(
                    (1 + positives[key] / prior)
                    / (1 + (count - positives[key]) / (1 - prior))
                )
            )
    return scales | {0: 1.0}


def fit(labelled_texts: list[tuple[str, int]], features, config) -> dict[int, float]:
    keys = (
        int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        for text, _ in labelled_texts
    )
    examples = sorted(
        (key, vector(text, features), label)
        for key, (text, label) in zip(keys, labelled_texts, strict=True)
    )
    shards = [
        [row[1:] for row in examples if row[0] % config.shards == shard_id]
        for shard_id in range(config.shards)
    ]
    scales = compute_feature_scales(examples, config)
    keys_by_shard = [
        scales.keys() & {key for values, _ in shard for key in values}
        for shard in shards
    ]
    shard_counts = Counter(key for shard_keys in keys_by_shard for key in shard_keys)

    def compute_weight(key, z, sqrt_n):
        thresholded_z = max(abs(z) * shard_counts[key] - (config.l1 if key else 0), 0)
        return -math.copysign(thresholded_z, z) / (
            (config.beta + sqrt_n * shard_counts[key]) / config.alpha + config.l2
        )

    def train_shard(shard_state, shard, rng):
        for values, label in shard:
            known_keys = [key for key in values if key in scales]
            draws = zip(known_keys, rng.random(len(known_keys)), strict=True)
            active_features = {
                key: values[key] * scales[key]
                for key, draw in draws
                if draw >= config.dropout or not key
            }
            weights = {
                key: compute_weight(key, *shard_state[key]) for key in active_features
            }
            error = (
                1
                / (
                    1
                    + math.exp(
                        -sum(
                            weights[key] * value
                            for key, value in active_features.items()
                        )
                    )
                )
                - label
            )
            for key, value in active_features.items():
                z, sqrt_n = shard_state[key]
                new_sqrt_n = math.hypot(sqrt_n, error * value)
                shard_state[key] = (
                    z
                    + error * value
                    - (new_sqrt_n - sqrt_n) / config.alpha * weights[key],
                    new_sqrt_n,
                )
        return shard_state

    state = dict.fromkeys(scales, (0.0, 0.0))
    for epoch in range(config.epochs):
        shard_states = [
            train_shard(
                {key: state[key] for key in keys_by_shard[shard_id]},
                shard,
                np.random.default_rng((epoch, shard_id)),
            )
            for shard_id, shard in enumerate(shards)
        ]
        state = {
            key: tuple(
                map(
                    fmean, zip(*(s[key] for s in shard_states if key in s), strict=True)
                )
            )
            for key in state
        }
    return {
        key: compute_weight(key, *acc) * scales[key]
        for key, acc in state.items()
        if compute_weight(key, *acc)
    }
