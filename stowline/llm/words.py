"""Vectorised word tokenization for batches of texts, without allocating a Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lower-cased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES_WITH_SYMBOLS = bytes(
    _WORD if byte > 0x7F or chr(byte).isalnum() else _SYMBOL if byte > 0x20 else _GAP
    for byte in range(256)
)
_BYTE_CLASSES_WORDS_ONLY = bytes(
    byte_class if byte_class == _WORD else _GAP
    for byte_class in _BYTE_CLASSES_WITH_SYMBOLS
)

# The increment and multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts:
    """The words of ``texts`` as one flat sequence. With ``symbols``, runs of punctuation also count as words.

    Text ``i`` has ``counts[i]`` words, starting at index ``firsts[i]``; ``owners`` maps each word to its text index.
    """

    def __init__(self, texts: Sequence[bytes], symbols: bool = False):
        self._data = b" ".join([b"", *texts, b" " * 8]).lower()
        classes = np.frombuffer(
            self._data.translate(
                _BYTE_CLASSES_WITH_SYMBOLS if symbols else _BYTE_CLASSES_WORDS_ONLY
            ),
            np.uint8,
        )
        self._edges = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        self._openings = np.flatnonzero(classes[self._edges] != _GAP)
        self._starts, self._ends = (
            self._edges[self._openings],
            self._edges[self._openings + 1],
        )
        bounds = np.searchsorted(
            self._starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def joined(self, start: int, end: int) -> bytes:
        """Join the words from ``start`` to ``end`` (exclusive) with spaces."""
        spans = zip(
            self._starts[start:end].tolist(),
            self._ends[start:end].tolist(),
            strict=True,
        )
        return b" ".join([self._data[left:right] for left, right in spans])

    def look_up(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
        if not len(self.owners):
            return np.empty(0, np.int32)
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(self._edges) - 1, buffers)
        return (
            pc.index_in(runs.take(self._openings), vocabulary).fill_null(-1).to_numpy()
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first ``stem_bytes`` bytes, reading eight bytes at a time."""
        windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = np.minimum(self._ends - self._starts, stem_bytes or len(self._data))
        hashes = _mix_hash(
            windows[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        if len(long_word_idx):
            chunk_counts = (lengths[long_word_idx] - 1) // 8
            chunk_starts = np.cumsum(chunk_counts) - chunk_counts
            word_idx = np.repeat(long_word_idx, chunk_counts)
            offsets = 8 * (
                np.arange(len(word_idx)) - np.repeat(chunk_starts, chunk_counts) + 1
            )
            values = (
                windows[self._starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            hashes[long_word_idx] += np.add.reduceat(
                _mix_hash(values + offsets.astype(np.uint64) * _STEP), chunk_starts
            )
        return hashes

    def grams(
        self, hashes: np.ndarray, offsets: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the n-grams defined by the ascending word ``offsets``.

        (0, 1) gives bigrams, and (0, 2) gives skip-grams with a one-word gap. N-grams never cross text boundaries.
        """
        count = max(len(hashes) - offsets[-1], 0)
        ngram_hashes = np.zeros(count, np.uint64)
        for offset in offsets:
            ngram_hashes = (ngram_hashes + np.uint64(offset)) * _STEP + hashes[
                offset : offset + count
            ]
        positions = np.flatnonzero(self.owners[:count] == self.owners[offsets[-1] :])
        return positions, _mix_hash(ngram_hashes[positions])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))
