"""Licence detection using matching statistics against a suffix automaton of all licence templates.

Each text is scanned once, regardless of the number of templates. Long matches are chained when they
appear in the same order in the text and in a template, so a notice is still detected after
reflowing or with names filled in. The scan requires no shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowline.llm.batches import apply_text_udf
from stowline.llm.licence_texts import PHRASES, TEMPLATES
from stowline.llm.rows import text_or_empty, unwrap_row, wrap_row
from stowline.llm.suffix_automaton import SuffixAutomaton
from stowline.llm.words import TokenizedTexts

_SCAN_SCHEMA = (
    "struct<n_words: bigint, phrases: array<struct<start: bigint, label: string>>,"
    " notices: array<struct<start: bigint, end: bigint, label: string, coverage: double>>>"
)


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches of at least ``min_match`` words into a licence notice.

    A chain qualifies if it covers ``min_coverage`` of a template or, to detect excerpts, ``enough_words``
    words regardless of template length. Consecutive matches may be at most ``max_gap`` words apart in
    both the text and the template. A template shorter than ``min_match`` must match in full.
    """

    min_match: int = 3
    max_gap: int = 12
    min_coverage: float = 0.86
    enough_words: int = 20


class _MatchChain(NamedTuple):
    """A chain of matches spanning words ``start`` to ``end`` of a text and ending at ``template_end`` in a template."""

    covered: int
    start: int
    end: int
    template_end: int


def scan_licences(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Add ``n_words`` and the sorted arrays ``phrases`` (start, label) and ``notices`` (start, end, label, coverage).

    The ``phrases`` and ``templates`` arguments are (label, text) pairs. Every contiguous occurrence of a
    phrase is reported. Positions are 0-based word offsets with exclusive ends. Null and empty texts
    have no words and produce empty arrays.
    """
    scanned_df = wrap_row(
        docs,
        scan=apply_text_udf(
            _LicenceScanner(phrases, templates, chaining).scan,
            _SCAN_SCHEMA,
            text_or_empty(),
        ),
    )
    return unwrap_row(
        scanned_df,
        **{name: col("scan")[name] for name in ("n_words", "phrases", "notices")}
    )


class _LicenceScanner:
    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
        chaining: ChainingConfig,
    ):
        self._chaining = chaining
        self._n_phrases = len(phrases)
        self._labels = [label for label, _ in (*phrases, *templates)]
        words = TokenizedTexts([text.encode() for _, text in (*phrases, *templates)])
        self._lengths = words.counts.tolist()
        if not min(self._lengths, default=0):
            raise ValueError(
                "there must be phrases or templates, and each must have words"
            )
        self._least = min(*self._lengths, chaining.min_match)
        self._vocabulary = pa.array(
            sorted(set(words.joined(0, len(words.owners)).split())), pa.large_binary()
        )
        sequences = np.split(words.look_up(self._vocabulary), words.firsts[1:])
        self._automaton = SuffixAutomaton(sequence.tolist() for sequence in sequences)

    def scan(self, texts: Sequence[bytes]) -> list[tuple]:
        words = TokenizedTexts(texts)
        tokens = words.look_up(self._vocabulary)
        in_vocab = np.flatnonzero(tokens >= 0)
        token_stream = list(
            zip(
                (in_vocab - words.firsts[words.owners[in_vocab]]).tolist(),
                tokens[in_vocab].tolist(),
                strict=True,
            )
        )
        bounds = pairwise([*np.searchsorted(in_vocab, words.firsts), len(in_vocab)])
        return [
            (n_words, *self._scan_text(token_stream[start:end]))
            for n_words, (start, end) in zip(words.counts.tolist(), bounds, strict=True)
        ]

    def _scan_text(self, tokens: Iterable[tuple[int, int]]) -> tuple[list, list]:
        phrases, matches = [], {}
        for end, max_length, state in self._automaton.matching_statistics(
            tokens, self._least
        ):
            for (pattern_id, template_end), length in self._automaton.occurrences(
                state, max_length, self._least
            ).items():
                if pattern_id < self._n_phrases:
                    if length == self._lengths[pattern_id]:
                        phrases.append((end - length, self._labels[pattern_id]))
                elif length >= min(self._chaining.min_match, self._lengths[pattern_id]):
                    # Extending a match overwrites the entry with the same start, so only maximal matches remain.
                    matches.setdefault(pattern_id, {})[
                        end - length, template_end - length
                    ] = length
        notices = [
            notice
            for pattern_id, spans in matches.items()
            for notice in self._notices(pattern_id, spans)
        ]
        return sorted(phrases), sorted(notices)

    def _notices(
        self, pattern_id: int, matches: dict[tuple[int, int], int]
    ) -> list[tuple]:
        """Return the chains that meet one template's coverage threshold, keeping the best where they overlap."""
        max_gap = self._chaining.max_gap
        template_length = self._lengths[pattern_id]
        active_chains: list[_MatchChain] = []
        best_chains: list[_MatchChain] = []
        for (start, template_start), length in sorted(matches.items()):
            active_chains = [
                chain for chain in active_chains if start - chain.end <= max_gap
            ]
            chain = _MatchChain(length, start, start + length, template_start + length)
            for previous in active_chains:
                added_words = min(
                    length,
                    chain.end - previous.end,
                    chain.template_end - previous.template_end,
                )
                if (
                    added_words > 0
                    and template_start - previous.template_end <= max_gap
                ):
                    chain = max(
                        chain,
                        chain._replace(
                            covered=previous.covered + added_words, start=previous.start
                        ),
                    )
            active_chains.append(chain)
            if chain.covered >= min(
                self._chaining.min_coverage * template_length,
                self._chaining.enough_words,
            ):
                best_chains.append(
                    max(chain, best_chains.pop())
                    if best_chains and best_chains[-1].end > chain.start
                    else chain
                )
        return [
            (
                chain.start,
                chain.end,
                self._labels[pattern_id],
                chain.covered / template_length,
            )
            for chain in best_chains
        ]
