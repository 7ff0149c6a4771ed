"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from collections.abc import Sequence
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from tokenizers import Tokenizer

from stowline.llm.batches import apply_text_udf
from stowline.llm.rows import text_or_empty

_ID = np.dtype("<u4")
_PIECES = "array<struct<length: bigint, ids: binary>>"
_CACHE_BYTES = 128 << 20
_ENTRY_OVERHEAD = 112
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 256
# A plain word is a run of Latin-1 letters, optionally followed by one punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]?)")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``max_tokens``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing ``eos_id``.

    Set ``by_words`` for a tokenizer that drops whitespace and never merges across it. Each distinct
    word is then encoded once and cached, which produces the same ids several times faster.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the encoder's cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    piece_bytes = max_tokens * _ID.itemsize
    packed_eos = np.array([eos_id], _ID).tobytes()

    def split_into_pieces(ids: bytes) -> list[tuple[int, bytes]]:
        pieces = (
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        )
        return [(len(piece) // _ID.itemsize, piece) for piece in pieces]

    def encode(texts: Sequence[bytes]) -> list:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = (
                _CachedWordEncoder if by_words else _Encoder
            )(broadcast_state.value["definition"])
        return [
            split_into_pieces(ids + packed_eos)
            for ids in broadcast_state.value["encoder"].encode(texts)
        ]

    encoded = docs.select(
        "doc_id",
        apply_text_udf(
            encode, _PIECES, text_or_empty(), slice_bytes=_SLICE_BYTES
        ).alias("pieces"),
    )
    pieces = encoded.select("doc_id", posexplode("pieces").alias("piece", "cut"))
    return pieces.select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * max_tokens).alias("start"),
        "cut.*",
    )


class _Encoder:
    """Encodes texts as packed token ids. Invalid UTF-8 bytes are decoded as U+FFFD."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, _ID)


class _CachedWordEncoder(_Encoder):
    """Caches token ids per word and encodes cache misses in batches, with a newline token between words.

    Normalisation and pre-tokenization dominate a tokenizer's run time. When their effect on plain words
    reduces to a per-letter mapping, those words are passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._spelling = _infer_letter_mapping(self._tokenizer)
        self._mark_ids = {
            mark: self._ids(mark.encode()).tobytes() for mark in ("", *_MARKS)
        }

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = list(filterfalse(self._known.__contains__, distinct_words))
        if self._spelling:
            cache_misses = self._learn_plain(cache_misses)
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        ids = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.binary()
        ).take(dict_encoded.indices)
        # Evict the most recently added words first, since they tend to be the rarest.
        while self._known_bytes > _CACHE_BYTES:
            self._known_bytes -= _ENTRY_OVERHEAD + sum(map(len, self._known.popitem()))
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _learn_plain(self, words: list[bytes]) -> list[bytes]:
        """Encode and cache the plain words, and return the remaining words."""
        tokenize = self._tokenizer.model.tokenize
        id_width = _ID.itemsize
        remaining_words = []
        for word in words:
            if plain_match := _PLAIN_WORD.fullmatch(word.decode(errors="replace")):
                letters, mark = plain_match.groups()
                ids = self._known.get(word[:-1]) if mark else None
                if ids is None:
                    tokens = tokenize(letters.translate(self._spelling))
                    ids = b"".join(
                        [token.id.to_bytes(id_width, "little") for token in tokens]
                    )
                self._known[word] = ids = ids + self._mark_ids[mark]
                self._known_bytes += _ENTRY_OVERHEAD + len(word) + len(ids)
            else:
                remaining_words.append(word)
        return remaining_words

    def _learn(self, words: list[bytes]) -> None:
        ids = self._ids(b"\n".join(words) + b"\n")
        end_offsets = np.flatnonzero(ids == self._separator) * _ID.itemsize
        word_slices = map(
            slice, [0, *(end_offsets + _ID.itemsize).tolist()], end_offsets.tolist()
        )
        self._known.update(
            zip(words, map(ids.tobytes().__getitem__, word_slices), strict=True)
        )
        self._known_bytes += (
            (_ENTRY_OVERHEAD - _ID.itemsize) * len(words)
            + sum(map(len, words))
            + ids.nbytes
        )


def _infer_letter_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return a translation table from each letter to the form that the tokenizer's model receives.

    Returns None unless the tokenizer is known to keep a plain word's letters together and split off its punctuation.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_conflicting_token = any(
        set(content) <= set(_LETTERS + _MARKS) for content in added_tokens
    )
    if (
        tokenizer.normalizer is None
        or tokenizer.pre_tokenizer is None
        or has_conflicting_token
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    is_consistent = all(
        pre_tokenize(_LETTERS + mark)
        == [_LETTERS.translate(mapping), *pre_tokenize(mark)]
        for mark in _MARKS
    )
    return mapping if is_consistent else None
