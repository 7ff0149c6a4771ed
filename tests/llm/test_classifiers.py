import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stowline.llm import ftrl, quality, queries, toxicity
from stowline.llm.words import TokenizedTexts
from tests.llm import plain_ftrl
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, sample_rows, split_words
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_tokenization_and_word_hashes():
    texts = [text or "" for _, text in EDGE_CASE_DOCS] + [
        "abcdefgh1 abcdefgh2 ABCDEFGH1 12345678abcdefghijklmnop_x"
    ]
    words = TokenizedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.joined(0, len(expected)).decode() == " ".join(expected)
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def make_labelled_dfs(spark, examples):
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    return docs, create_df(
        spark,
        LABELS_SCHEMA,
        [(i, label, label) for i, (_, label) in enumerate(examples)],
    )


@pytest.mark.parametrize(
    ("features", "training"),
    [
        (toxicity.FEATURES, toxicity.TRAINING),
        (quality.FEATURES, quality.TRAINING),
        (
            quality.FEATURES,
            ftrl.TrainingConfig(
                alpha=0.7, beta=0.5, l1=0.3, l2=0.2, epochs=2, min_texts=1, shards=1
            ),
        ),
    ],
    ids=["toxicity", "quality", "one shard"],
)
def test_weights_match_reference_ftrl(spark, features, training):
    rng = Random(3)
    vocabulary = [*prose(0, 40).split(), "Größenordnung", "!!", "... ..."]
    texts = (
        " ".join(rng.choices(vocabulary[i % 3 * 9 :], k=rng.randrange(25)))
        for i in range(301)
    )
    examples = list({text: int(i % 3 == 0) for i, text in enumerate(texts)}.items())
    docs, labels = make_labelled_dfs(spark, examples)
    model = ftrl.fit(
        docs, labels.withColumnRenamed("toxic", "label"), features, training, prior=0.1
    )
    weights = dict(zip(model.indexes.tolist(), model.weights.tolist(), strict=True))
    assert len(weights) > 10 and weights == pytest.approx(
        plain_ftrl.fit(examples, features, training), abs=1e-4
    )


def test_weights_are_independent_of_batch_and_range_sizes(
    spark, configure, monkeypatch
):
    docs, labels = make_labelled_dfs(
        spark, [(prose(i % 50, 60) + " x" * i, i % 2) for i in range(200)]
    )
    baseline = quality.train_quality(docs, labels)
    configure(
        {
            "spark.sql.execution.arrow.maxBytesPerBatch": "900",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr(ftrl, "_TEXT_BYTES_PER_RANGE", 9000)
    monkeypatch.setattr(ftrl, "_OCCURRENCES_PER_COUNT", 1000)
    retrained = quality.train_quality(docs, labels)
    assert np.array_equal(retrained.indexes, baseline.indexes) and np.array_equal(
        retrained.weights, baseline.weights
    )
    monkeypatch.setattr(ftrl, "MAX_WEIGHTS", 1)
    with pytest.raises(ValueError, match="raise l1"):
        quality.train_quality(docs, labels, replace(quality.TRAINING, epochs=1))


@pytest.mark.parametrize(
    ("marks", "score"),
    [((0, 1, 0, 1), 2.2 / 6), ((1, 1, 1, 1), 4.2 / 6), ((0, 0), 0.2 / 4)],
    ids=["tie", "1", "0"],
)
def test_constant_model_predicts_smoothed_base_rate_and_drops_nothing(
    spark, caplog, marks, score
):
    docs, labels = make_labelled_dfs(
        spark, [(prose(i, 5), label) for i, label in enumerate(marks)]
    )
    model = toxicity.train_toxicity(docs, labels)
    assert model.is_constant and model.probabilities(
        [b"", b"any text"]
    ) == pytest.approx(score)
    assert_same_rows(toxicity.drop_toxic(docs, model), docs)
    assert "no document is dropped" in caplog.text


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_accuracy(spark, large_dir, query, label, folds, held_out):
    scored = query(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    true_labels = dict(sample_rows(large_dir, "labels", "doc_id", label))
    for value in (0, 1):
        eval_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in eval_rows]) > 0.93
    if label == "toxic":
        # Exclude low-quality documents: half of those labelled toxic contain no toxic word, so their labels are unreliable.
        true_labels = {
            doc_id: true_labels[doc_id]
            for doc_id, is_prose in sample_rows(
                large_dir, "labels", "doc_id", "quality"
            )
            if is_prose
        }
    for value in (0, 1):
        eval_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in eval_rows]) > 0.95


def test_held_out_labels_are_excluded_from_training(spark, sample_dir):
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, sample_dir, (5, 0)).collect()
    }
    assert training_ids == {
        doc_id
        for (doc_id,) in sample_rows(sample_dir, "labels", "doc_id")
        if zlib.crc32(b"%d" % doc_id) % 5
    }


def test_learns_sparse_skip_gram_model_across_shards(spark):
    # Synthetic toxicity that is only detectable from skip-grams (word pairs separated by one word).
    pairs = [("you", "toad"), ("nice", "toad"), ("nice", "plum"), ("you", "plum")]
    texts = [
        (i, f"{prose(i, 30)} {pairs[i % 4][0]} w{i} {pairs[i % 4][1]}")
        for i in range(2400)
    ]
    docs = documents(spark, texts)
    labels = create_df(
        spark, LABELS_SCHEMA, [(i, None, 1 - i % 2) for i in range(2000)]
    )
    training = replace(toxicity.TRAINING, shards=3)
    model = toxicity.train_toxicity(docs, labels, training)
    assert len(model.weights) < 50
    assert {row.doc_id for row in toxicity.drop_toxic(docs, model).collect()} == set(
        range(1, 2400, 2)
    )
    assert (
        model.probabilities(
            [f"{prose(0, 3000)} you big toad".replace("g", "y").encode()]
        )[0]
        > 0.5
    )
    assert np.allclose(
        toxicity.train_toxicity(docs.repartition(5), labels, training).weights,
        model.weights,
    )


def make_imbalanced_toxicity_data():
    # 20 synthetic toxic words, each appearing in six of the 1,200 texts.
    texts = [
        (i, prose(i, 30) + (f" z{i % 20}x" if i < 120 else "")) for i in range(1200)
    ]
    return texts, [(i, None, int(i < 120)) for i in range(1200)]


@pytest.mark.parametrize(
    "ids", [[2000] * 300, range(2000, 2300)], ids=["repeated row", "copy group"]
)
def test_duplicate_rows_and_texts_do_not_change_model(spark, ids):
    (texts, labels), long_text = make_imbalanced_toxicity_data(), prose(2000, 1000)

    def train(doc_ids):
        docs = documents(spark, texts + [(doc_id, long_text) for doc_id in doc_ids])
        return toxicity.train_toxicity(
            docs,
            create_df(
                spark, LABELS_SCHEMA, labels + [(doc_id, None, 0) for doc_id in doc_ids]
            ),
        )

    baseline = train([2000])
    with_duplicates = train(ids)
    assert np.array_equal(with_duplicates.indexes, baseline.indexes) and np.array_equal(
        with_duplicates.weights, baseline.weights
    )


def test_learns_rare_words_spread_across_many_shards(spark):
    texts, labels = make_imbalanced_toxicity_data()
    training = replace(toxicity.TRAINING, shards=10)
    model = toxicity.train_toxicity(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, labels), training
    )
    assert (
        model.probabilities(
            [f"{prose(5000 + i, 30)} z{i}x".encode() for i in range(20)]
        ).min()
        > 0.5
    )
    assert (
        model.probabilities([prose(5000 + i, 30).encode() for i in range(20)]).max()
        < 0.5
    )


@pytest.mark.parametrize(
    ("train", "unlabelled"), [(toxicity.train_toxicity, 0), (quality.train_quality, 1)]
)
def test_handles_edge_case_rows_and_colliding_columns(
    spark, odd_docs, no_docs, odd_corpus_dir, train, unlabelled
):
    labels = queries.read(spark, odd_corpus_dir, "labels").withColumn("text", lit("x"))
    scored = train(odd_docs, labels).classify(odd_docs)
    assert (
        scored.columns[-2:] == ["score", "predicted"] and "Score" not in scored.columns
    )
    scores = [row.score for row in scored.select("score").collect()]
    assert (
        len(scores) == len(EDGE_CASE_DOCS)
        and all(0 <= score <= 1 for score in scores)
        and len(set(scores[:3])) == 1
    )
    untrained = train(no_docs, labels)
    assert {
        row.predicted
        for row in untrained.classify(odd_docs).select("predicted").collect()
    } == {unlabelled}
    assert untrained.classify(no_docs).count() == 0


def test_drop_toxic_preserves_all_columns(spark, odd_docs):
    model = toxicity.train_toxicity(odd_docs, create_df(spark, LABELS_SCHEMA, []))
    assert_same_rows(toxicity.drop_toxic(odd_docs, model), odd_docs)
