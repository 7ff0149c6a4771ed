import os
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowline.llm import queries, tokens
from stowline.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from stowline.llm.packing import assemble_sequences, pack_pieces
from stowline.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import documents, sample_rows, with_colliding_columns
from tests.support import assert_same_rows, create_df


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count by dynamic programming, minimizing (bins used, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        candidates = (
            (n, load + size) if load + size <= capacity else (n + 1, size)
            for (n, load), size in transitions
        )
        best.append(min(candidates))
    return best[-1][0]


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=10)
    | st.lists(st.integers(7, 21), min_size=6, max_size=11)
)
def test_bin_completion_is_optimal(sizes):
    bins = pack_bins(sizes, 40, steps=10**6)
    assert (
        sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        and max(map(sum, bins)) <= 40
    )
    assert lower_bound(sizes, 40) <= len(bins) == optimal_bin_count(sizes, 40)


def test_search_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(pack_bins(sizes, 100, steps=10**5)) == 90
    assert (
        len(pack_bins(sizes, 100, steps=5))
        == len(best_fit_decreasing(sizes, 100))
        == 110
    )


def test_cached_word_encoder_matches_full_text_encoder_under_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    tokenizer_json = Tokenizer.from_file(
        tokenizer_file(queries.TOKENIZER_FILE)
    ).to_str()
    text_encoder = tokens._Encoder(tokenizer_json)
    word_encoder = tokens._CachedWordEncoder(tokenizer_json)
    characters = st.sampled_from(" \n\x0b\x1c\x85aA's.\u0301Σ1") | st.characters(
        codec="utf-8"
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(characters).map("".join), min_size=1))
    def assert_encoders_match(texts):
        assert word_encoder.encode(
            [text.encode() for text in texts]
        ) == text_encoder.encode([text.encode() for text in texts])

    assert_encoders_match()


def test_pieces_match_tokenizer_output(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in sample_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for i, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    i,
                    start,
                    len(ids[start : start + 4096]),
                    zlib.crc32(ids[start : start + 4096]),
                )
            )
    rows = queries.sequence_packing(spark, corpus_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        count_valid_sequences(rows, 4096)
        <= lower_bound([row.length for row in rows], 4096) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_words"), [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, by_words):
    texts = [
        "Two  spaces,\n\nand it's a<|endoftext|>b",
        "",
        "́x   ΑΣ 12.5%",
        "long " * 30,
    ]
    docs = with_colliding_columns(documents(spark, list(enumerate(texts))))
    packed = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file(name), 16, 7, by_words), 16
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for row in packed.sort("doc_id", "piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert list(restored.values()) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_equal_length_pieces_are_distributed_across_pools(spark, no_docs):
    pieces = with_colliding_columns(
        create_df(spark, "length bigint", [(5,)] * 600 + [(None,), (0,), (10,)])
    )
    rows = pack_pieces(pieces, 10, pool_size=100).collect()
    assert len(rows) == 603 and count_valid_sequences(rows, 10) == 301
    assert queries.build_packing_plan(no_docs).count() == 0
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 9)
