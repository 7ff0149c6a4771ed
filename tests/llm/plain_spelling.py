"""Reference implementation of spelling groups using all-pairs word comparison."""

import re
from os.path import commonprefix

import numpy as np

from tests.llm.corpus import lower


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall(r"[A-Za-zÀ-ÿ]+", lower(text))


def is_within_one_edit(left: str, right: str) -> bool:
    if abs(len(left) - len(right)) > 1 or left == right:
        return False
    prefix_len = len(commonprefix((left, right)))
    return (
        left[prefix_len + (len(left) >= len(right)) :]
        == right[prefix_len + (len(right) >= len(left)) :]
    )


def find_neighbours(words: list[str]) -> dict[str, list[str]]:
    """Map each word to the words at edit distance 1.

    One edit changes at most two letter counts, which prunes most pairs before the exact comparison.
    """
    letter_counts = np.array(
        [
            np.bincount([ord(letter) % 32 for letter in word], minlength=32)
            for word in words
        ],
        np.int32,
    )
    candidates = (
        np.flatnonzero(np.abs(letter_counts - row).sum(axis=1) <= 2)
        for row in letter_counts
    )
    return {
        word: [words[idx] for idx in indices if is_within_one_edit(word, words[idx])]
        for word, indices in zip(words, candidates, strict=True)
    }


def reference_spelling_groups(
    counts: dict[str, int], min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> list[tuple]:
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = find_neighbours(list(vocab))
    top_neighbour = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if vocab[other] >= ratio * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(parents.get(word)),
        )
        for word, n in vocab.items()
    ]
