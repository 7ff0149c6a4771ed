"""Group spelling variants at edit distance one under a much more frequent form.

Every prefix has a node ID in the forward trie, and every suffix has one in the reversed trie. Splitting
a word at a position gives a (prefix, suffix) ID pair: a *skip* omits the code point at that position, and a
*gap* marks an insertion point. Two words with the same skip pair differ by a substitution, and a
skip that matches a gap is a deletion. No hashing is involved, so matches need no verification.

A pair has at most one word per letter of the alphabet, plus one, so there are no hot keys. Each word
aggregates counts and maxima over its pairs, without ever enumerating its neighbours.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from stowline.llm.rows import text_or_empty
from stowline.llm.trie_nodes import with_shared_nodes
from stowline.operators.keyed import skew_join
from stowline.storage.workspace import materialize, materialize_measuring

LATIN_1_LETTER = r"[A-Za-zÀ-ÿ]"

# Long texts are tokenized in chunks of about this many characters, so their words are never all in memory at once.
_STRETCH = 1 << 16


def extract_word_occurrences(
    docs: DataFrame, letter: str = LATIN_1_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of the pattern ``letter``, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate rows count each time. Other columns are ignored.
    """
    chunks = regexp_extract_all(
        text_or_empty(), lit(rf"(?s).{{1,{_STRETCH}}}+{letter}*+"), 0
    )
    tokens = docs.select("doc_id", explode(chunks).alias("stretch")).select(
        "doc_id",
        explode(regexp_extract_all("stretch", lit(f"{letter}+"), 0)).alias("run"),
    )
    is_ascii = octet_length("run") == F.length("run")
    translated = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return tokens.select(
        "doc_id", when(is_ascii, lower("run")).otherwise(translated).alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    words_per_block: int = 200_000,
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences, and its count ``n``.

    ``n_near`` counts how many of these words are one code point insertion, deletion or substitution away. The most
    frequent of them, with ties broken by code point order, is the word's ``form`` if it is at least ``ratio`` times
    as frequent; otherwise ``form`` and ``form_n`` are null. Following forms transitively gives the ``root``, which
    may be the word itself. Null words are ignored, word length is unbounded, and empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError("the ratio must be above 1, or forms could run in circles")
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words, metrics = materialize_measuring(
        word_counts.filter(col("n") >= min_count), words=count("*")
    )
    num_blocks = max(
        math.ceil(metrics["words"] / words_per_block),
        words.sparkSession.sparkContext.defaultParallelism,
    )
    with_suffixes = with_shared_nodes(
        words, reverse("word"), "suffixes", num_blocks
    ).drop("place")
    indexed_words = materialize(
        with_shared_nodes(
            materialize(with_suffixes), col("word"), "prefixes", num_blocks
        )
    )
    has_form = col("best.n") >= ratio * col("n")
    word_stats = materialize(
        indexed_words.join(
            _aggregate_neighbours(indexed_words), "place", "left"
        ).select(
            "place",
            "word",
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(has_form, col("best.n")).alias("form_n"),
            when(has_form, -col("best.precedence")).alias("form_place"),
        )
    )
    form_lookup = word_stats.select(
        col("place").alias("form_place"), col("word").alias("form")
    )
    forms = materialize(
        skew_join(word_stats, form_lookup, ["form_place"]).select("word", "form")
    )
    grouped = word_stats.join(_with_roots(forms), "word", "left")
    return grouped.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _aggregate_neighbours(indexed_words: DataFrame) -> DataFrame:
    """Return each word ID (``place``) with its neighbour count ``n_near`` and the most frequent word in its pairs, ``best``.

    ``best`` may be the word itself, in which case no neighbour is frequent enough to be its form.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    is_skip = col("is_skip")
    is_deletion = col("deletes")
    num_substitutions = count_if(is_skip).over(pair_window) - 1
    num_deletions = when(is_deletion, count_if(~is_skip).over(pair_window)).otherwise(0)
    num_insertions = count_if(is_deletion).over(pair_window)
    pair_stats = _build_node_pairs(indexed_words).select(
        "place",
        when(is_skip, num_substitutions + num_deletions)
        .otherwise(num_insertions)
        .alias("n_near"),
        F.max(struct("n", (-col("place")).alias("precedence")))
        .over(pair_window)
        .alias("best"),
    )
    matches_by_word = pair_stats.filter(col("n_near") > 0).groupBy("place")
    return matches_by_word.agg(
        F.sum("n_near").alias("n_near"), F.max("best").alias("best")
    )


def _build_node_pairs(indexed_words: DataFrame) -> DataFrame:
    """Return the skip and gap pairs whose trie nodes are both shared. In a run of equal letters, only the first sets ``deletes``."""
    length = size("letters")

    def build_pairs(num_skipped: int) -> Column:
        def build_pair(position: Column) -> Column:
            is_run_start = ~get("letters", position - 1).eqNullSafe(
                get("letters", position)
            )
            return struct(
                get("prefixes", position).alias("prefix"),
                get("suffixes", length - position - num_skipped).alias("suffix"),
                lit(bool(num_skipped)).alias("is_skip"),
                (is_run_start & bool(num_skipped)).alias("deletes"),
            )

        first = greatest(lit(0), length - num_skipped - size("suffixes") + 1)
        last = least(length - num_skipped, size("prefixes") - 1)
        return transform(
            when(first <= last, sequence(first, last)).otherwise(array()), build_pair
        )

    # Wrap the split in a generator (explode), or Spark would re-evaluate it for every position.
    with_letters = indexed_words.withColumn(
        "letters", explode(array(regexp_extract_all("word", lit("(?s)."), 0)))
    )
    return with_letters.select(
        "place", "n", inline(concat(build_pairs(1), build_pairs(0)))
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add each word's ``root`` by pointer doubling. Counts grow geometrically along a chain, so this converges in a few passes."""
    chains = forms.withColumn("root", col("form"))
    while True:
        next_hops = chains.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined, metrics = materialize_measuring(
            skew_join(chains, next_hops, ["root"], "left"), words=count("further")
        )
        chains = joined.select(
            "word", "form", coalesce("further", "root").alias("root")
        )
        if not metrics["words"]:
            return chains
