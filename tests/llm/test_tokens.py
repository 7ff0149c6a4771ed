"""Test that the cached word encoder matches full-text tokenization. All test data is synthetic."""

import json
import os
import random
from pathlib import Path

import pytest

from stowline.llm import tokens

# Characters affected by normalization, contractions, special tokens and whitespace variants.
EDGE_CASE_FRAGMENTS = [
    *"İΣſ\u0301\u00a0\u2028\x00×7-🧪",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "...",
    "\n",
    "the",
]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")


def assert_same_ids(definition, texts):
    encoder = tokens._CachedWordEncoder(definition)
    expected = tokens._Encoder(definition).encode(texts)
    assert encoder.encode(texts) == expected
    assert encoder.encode(texts[::-1]) == expected[::-1]
    return encoder


@pytest.mark.parametrize("cache_bytes", [0, 1 << 27])
def test_cached_word_encoder_matches_full_tokenizer_ids(
    definition, monkeypatch, cache_bytes
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", cache_bytes)
    rng = random.Random(0)
    fragments = [*tokens._LETTERS, *tokens._MARKS * 4, *" " * 40, *EDGE_CASE_FRAGMENTS]
    bigram_texts = [
        f"{first}{second} {first}{second},"
        for first in tokens._LETTERS
        for second in tokens._LETTERS
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    assert assert_same_ids(
        definition, [*map(str.encode, bigram_texts + random_texts), b"caf\xe9. \xc3"]
    )._spelling


def test_disables_fast_path_when_tokenizer_does_not_split_punctuation(definition):
    modified_definition = json.loads(definition) | {
        "pre_tokenizer": {"type": "WhitespaceSplit"}
    }
    assert not assert_same_ids(
        json.dumps(modified_definition), [b"One two, two. Three!"]
    )._spelling
