"""Test the quality and toxicity classifiers on held-out documents. The spam and insults are synthetic."""

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    replace_random_words,
    make_docs_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tillbook.llm.labellers import LabelModel
from tillbook.llm.quality import fit_quality, score_quality
from tillbook.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tillbook.llm.training import SampleLimit


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def recall_and_false_positive_rate(predictions, labels):
    return [
        np.mean([predictions[doc_id] for doc_id in labels if labels[doc_id] == value])
        for value in (True, False)
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    y_true = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    is_good = y_true[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_quality_handles_edge_case_rows(spark, tiny_dir):
    good_text = "The river runs to the sea, and the boats on it are slow. It is a quiet place for a walk with the dog."
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, good_text),
        (4, good_text),
        (None, good_text),
        (5, "BUY!! NOW$$$ " * 100_000),
    ]
    model = fit_quality(
        make_docs_df(
            spark, rows + read_table_rows(tiny_dir, "documents", "doc_id", "text")
        )
    )
    scored = score_quality(make_docs_df(spark, rows), model)
    assert_rows_equal(
        scored.select("doc_id", "keep"),
        [(doc_id, text == good_text) for doc_id, text in rows],
    )
    assert_rows_equal(scored.filter("score = 0").select("doc_id"), [(1,), (2,), (3,)])
    assert (
        score_quality(
            make_docs_df(spark, []), fit_quality(make_docs_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("n_edits", [0, 2], ids=["exact", "near"])
@pytest.mark.parametrize("copied", [[0], [1], [0, 1]], ids=["clean", "toxic", "both"])
def test_toxicity_is_robust_to_duplicate_training_examples(
    spark, medium_dir, copied, n_edits
):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    labels = sorted(
        row
        for row in read_table_rows(medium_dir, "labels", "doc_id", "toxic")
        if None not in row
    )
    held_out, examples = dict(labels[::4]), [
        (texts[i], toxic) for n, (i, toxic) in enumerate(labels) if n % 4
    ]
    n_duplicates = len(examples) // 2 // len(copied)
    for label in copied:
        original = next(
            text
            for text, toxic in examples
            if toxic == label and 2500 < len(text or "") < 4000
        )
        # The duplicates and their edits are synthetic. They make up a third of the training set.
        examples += [
            (replace_random_words(original, seed, n_edits), label)
            for seed in range(n_duplicates)
        ]

    train_texts, train_labels = zip(*examples)
    model = fit_toxicity(
        make_docs_df(spark, enumerate(train_texts)),
        make_labels_df(spark, list(enumerate(train_labels))),
    )
    scored = score_toxicity(
        make_docs_df(spark, [(i, texts[i]) for i in held_out]), model
    ).collect()
    recall, false_positive_rate = recall_and_false_positive_rate(
        {row.doc_id: row.is_toxic for row in scored}, held_out
    )
    assert recall >= 0.85 and false_positive_rate <= 0.02


def test_every_informative_subword_gets_an_embedding(spark):
    # Permuting synthetic insults produces texts that share about 14,000 subwords without being near-duplicates.
    insults = generate_text(1000, 900).split()
    rng = np.random.default_rng(0)
    rows = [
        (i, " ".join(rng.permutation(insults)) if i % 2 else str(i)) for i in range(400)
    ]

    def fit_vocabulary(n_texts):
        labels = make_labels_df(spark, [(i, i % 2) for i in range(n_texts)])
        return set(fit_toxicity(make_docs_df(spark, rows), labels).subwords)

    sample_vocab = fit_vocabulary(20)
    full_vocab = fit_vocabulary(400)
    assert len(sample_vocab) > 10_000 and len(sample_vocab - full_vocab) == 0


def test_identical_texts_are_deduplicated_with_majority_label(spark):
    rows = [
        (i, generate_text(i % 100, 60) + " dunderhead" * 2 * (i % 5 == 0))
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (i, int(i % 5 != 0)) for i in range(200, 300)
    ]
    config = TrainingConfig(sample=SampleLimit(max_rows=100))
    baseline, model = (
        fit_toxicity(
            make_docs_df(spark, rows[:n]), make_labels_df(spark, labels), config
        )
        for n in (100, 300)
    )
    assert np.array_equal(baseline.subwords, model.subwords) and np.array_equal(
        baseline.embeddings, model.embeddings
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    rows = [
        (i, generate_text(i, 60) + " dunderhead" * 2 * (i % 5 == 0)) for i in range(400)
    ] + [(400, None), (None, "x")]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (400, 0),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        make_docs_df(spark, rows + rows[:3]), make_labels_df(spark, labels)
    )


def test_detects_unseen_misspellings_via_subwords(spark, insult_model):
    suffixes = ["dunderheadd dundderhead", "DUNDERH3AD, dunderheads!", "and so on"]
    docs = make_docs_df(
        spark,
        [
            (i, f"{generate_text(1000, 60)} {suffix}")
            for i, suffix in enumerate(suffixes)
        ],
    )
    assert_rows_equal(
        score_toxicity(docs, insult_model).drop("score"),
        [(0, True), (1, True), (2, False)],
    )


def test_toxicity_handles_edge_case_rows(spark, insult_model):
    long_text = generate_text(1000, 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "…"),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
        (5, long_text),
    ]
    docs = make_docs_df(
        spark,
        [*clean_rows, (None, "dunderhead " * 5), (6, long_text + " dunderhead" * 5000)],
    )
    assert_rows_equal(drop_toxic(docs, insult_model), make_docs_df(spark, clean_rows))
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(docs, insult_model).collect()
    )


def test_empty_training_set_flags_nothing_as_toxic(spark):
    model = fit_toxicity(make_docs_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []
    assert (
        not score_toxicity(make_docs_df(spark, [(1, "dunderhead")]), model)
        .first()
        .is_toxic
    )


def test_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs = make_docs_df(
        spark, [(i, "x" * (5000 if i % 2 else 100)) for i in range(100)]
    )
    assert SampleLimit(max_rows=7).draw(docs).num_rows == 7
    assert (
        SampleLimit(max_bytes=1050).draw(docs)["text"].to_pylist() == ["x" * 100] * 10
    )
