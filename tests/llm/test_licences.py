from hypothesis import given
from hypothesis import strategies as st

from stowline.llm import queries
from stowline.llm.licence_texts import TEMPLATES
from stowline.llm.licences import scan_licences
from stowline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, sample_rows, split_words
from tests.support import assert_same_rows

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
MIT = max((text for label, text in TEMPLATES if label == "mit"), key=len)


@given(
    st.lists(st.text("abc", min_size=1, max_size=8), max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_match_brute_force(templates, text):
    automaton = SuffixAutomaton(template.encode() for template in templates)
    actual = {
        end: automaton.occurrences(state, length, 1)
        for end, length, state in automaton.matching_statistics(
            enumerate(text.encode()), 1
        )
    }
    expected = {}
    for end in range(1, len(text) + 1):
        for template_id, template in enumerate(templates):
            for stop in range(1, len(template) + 1):
                if length := max(
                    size
                    for size in range(end + 1)
                    if template[:stop].endswith(text[end - size : end])
                ):
                    expected.setdefault(end, {})[template_id, stop] = length
    assert actual == expected


def test_phrase_search_matches_brute_force(spark, write_corpus, sample_dir):
    edge_cases = [
        "CC-BY cc cc by by",
        "all rights",
        "reserved",
        "General\nPublic_License; ALL rights reservedé",
        "cc x by",
    ]
    docs = (
        sample_rows(sample_dir, "documents", "doc_id", "text")
        + EDGE_CASE_DOCS
        + list(enumerate(edge_cases))
    )
    expected = []
    for doc_id, text in docs:
        words = split_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if tuple(words[start : start + len(phrase)]) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    data_dir = write_corpus(
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    )
    rows = queries.licence_report(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in rows
    }


def test_matches_are_chained_across_edits(spark):
    words = split_words(MIT)
    edited = [*words[:20], "acme", "widgets", *words[21:50], *words[52:]]
    texts = [f"{prose(1, 7)} {' '.join(edited)} {prose(2, 30)} {MIT}"]
    texts += [" ".join(words[35:] + words[:35]), " ".join(words[:30])]
    actual = [
        row.notices
        for row in scan_licences(documents(spark, list(enumerate(texts)))).collect()
    ]
    second_start = 37 + len(edited)
    notices = [
        (7, 7 + len(edited), "mit", (len(words) - 3) / len(words)),
        (second_start, second_start + len(words), "mit", 1),
    ]
    tail_length = len(words) - 35
    swapped = [
        (0, tail_length, "mit", tail_length / len(words)),
        (tail_length, len(words), "mit", 35 / len(words)),
    ]
    assert actual == [notices, swapped, [(0, 30, "mit", 30 / len(words))]]


def test_long_excerpts_are_reported_with_their_coverage(spark, write_corpus):
    mit = split_words(MIT)
    apache = split_words(
        max((text for label, text in TEMPLATES if label == "apache-2.0"), key=len)
    )
    sentence = apache[: apache.index("implied") + 1]
    excerpts = [mit[:19], mit[:20], sentence]
    data_dir = write_corpus(
        documents=[
            {"doc_id": i, "text": " ".join(words)} for i, words in enumerate(excerpts)
        ]
    )
    actual = (
        queries.licence_report(spark, data_dir)
        .sort("doc_id")
        .select("labels", "score")
        .collect()
    )
    assert actual == [
        ("", 0),
        ("mit", 20 / len(mit)),
        ("apache-2.0", len(sentence) / len(apache)),
    ]


def test_each_template_matches_only_its_own_label(spark):
    rows = scan_licences(
        documents(spark, [(i, text) for i, (_, text) in enumerate(TEMPLATES)])
    ).collect()
    assert [[notice.label for notice in row.notices] for row in rows] == [
        [label] for label, _ in TEMPLATES
    ]


def test_handles_colliding_columns_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        scan_licences(odd_docs).filter("size(phrases) = 0").select(odd_docs.columns),
        odd_docs,
    )
    assert scan_licences(no_docs).count() == 0
