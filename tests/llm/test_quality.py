"""Tests for the nearest-neighbour classifier, quality rules and class-based language model."""

import re
from collections import Counter
from math import isclose, log10
from statistics import multimode
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallywatch.definitions import get_job_sql
from tallywatch.llm import jobs, word_classes
from tallywatch.llm.class_model import score_texts, train_class_model
from tallywatch.llm.decision_list import Condition, DecisionList
from tallywatch.llm.kernels.terms import compute_term_weights
from tallywatch.llm.kernels.words import Words
from tallywatch.llm.neighbour_voting import (
    NeighbourModel,
    fit_neighbour_model,
    gram_matrix,
    embed_texts,
    score_quality,
)
from tallywatch.llm.quality_rules import (
    drop_rejected,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_duckdb,
    make_documents_df,
    assign_fold,
    generate_low_quality_text,
    make_labels_df,
    generate_prose,
    split_words,
)
from tests.plans import get_physical_plan

# Every fourth document is low quality. The first 60 are labelled, with some duplicate and invalid labels added.
MIXED_QUALITY_RECORDS = [
    (n, generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 40 + n))
    for n in range(90)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(60)] + [
    (1, 1),
    (2, None),
    (None, 0),
    (3, 7),
    (777, 0),
]


def test_scores_match_reference_vote_and_classify_unlabelled_documents(spark):
    records = MIXED_QUALITY_RECORDS + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, records)
    model = fit_neighbour_model(
        docs_df, make_labels_df(spark, LABELS), dimensions=8, max_examples=55
    )
    assert 54 <= len(model.examples) <= 55

    expected = []
    for doc_id, text in records:
        similarities = (
            model.examples @ embed_texts(pa.array([text or ""]), model.projection)[0]
        )
        nearest = [
            index for index in np.argsort(-similarities)[:3] if similarities[index] > 0
        ]
        score = (
            np.average(model.qualities[nearest], weights=similarities[nearest])
            if nearest
            else 0.0
        )
        expected.append((doc_id, float(score)))
    scores = rows(score_quality(docs_df, model, neighbours=3))
    assert_same_rows(scores, expected)
    assert all((dict(scores)[n] > 0.5) == (n % 4 > 0) for n in range(60, 90))


def test_vote_includes_ties_and_excludes_negative_similarities():
    examples = np.array([[1.0, 0.0], [0.6, 0.8], [0.6, -0.8], [0.0, 1.0]])
    model = NeighbourModel(np.eye(2), examples, np.array([1.0, 0.0, 0.0, 1.0]))
    vectors = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 0.0]])
    assert model.vote(vectors, 2) == pytest.approx([1 / 2.2, 0.5, 0.0])


def random_unit_vectors(count: int, spread: float, seed: int) -> np.ndarray:
    """Generate unit vectors around one direction, with Gaussian noise scaled by ``spread``."""
    vectors = 1 + spread * np.random.default_rng(seed).normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("spread", [100, 1e-3, 1e-5])
@pytest.mark.parametrize(
    ("count", "neighbours"), [(5, 9), (37, 9), (3001, 1), (3001, 9)]
)
def test_candidate_pruning_matches_brute_force_even_for_near_ties(
    count, neighbours, spread
):
    examples = random_unit_vectors(count, spread, 1)
    vectors = random_unit_vectors(400, spread, 2)
    examples[::5], vectors[7], vectors[::11] = examples[0], examples[0], 0
    qualities = np.arange(count) % 3 / 2
    model = NeighbourModel(np.eye(64), examples, qualities)

    expected = []
    for vector in vectors:
        similarities = examples @ vector
        neighbour_mask = similarities >= max(
            np.sort(similarities)[-neighbours:][0] - 1e-9, 1e-9
        )
        score = (
            np.average(qualities[neighbour_mask], weights=similarities[neighbour_mask])
            if neighbour_mask.any()
            else 0.5
        )
        expected.append(score if vector.any() else 0.0)
    assert model.vote(vectors, neighbours) == pytest.approx(expected, abs=1e-12)
    unbatched_scores = [model.vote(vector[None], neighbours)[0] for vector in vectors]
    assert unbatched_scores == pytest.approx(expected, abs=1e-12)


def test_vote_ranks_only_a_small_fraction_of_similarities():
    examples = random_unit_vectors(20_000, 100, 1)
    vectors = random_unit_vectors(200, 100, 2)
    vectors[::2] = 0
    with patch.object(np, "partition", wraps=np.partition) as partition_spy:
        NeighbourModel(np.eye(64), examples, np.ones(len(examples))).vote(vectors, 9)
    ranked_count = sum(call.args[0].size for call in partition_spy.call_args_list)
    assert 0 < ranked_count < 0.05 * len(vectors) * len(examples)


@pytest.mark.parametrize("copies", [0, 1, 16, 301])
def test_gram_matrix_is_exact_for_rare_and_common_terms(copies):
    texts = [
        "",
        " \n",
        *(text for _, text in MIXED_QUALITY_RECORDS),
        *["word", "one two two"] * copies,
    ]
    weights = compute_term_weights(pa.array(texts))
    assert np.array_equal(gram_matrix(weights), weights.T @ weights)


def test_gram_matrix_is_exact_just_beyond_single_precision():
    weights = np.array([[1024.0, 1024.0, 0.0]] * 16 + [[1.0, 1.0, 1.0]])
    assert gram_matrix(weights).tolist() == [[2**24 + 1, 2**24 + 1, 1]] * 2 + [
        [1, 1, 1]
    ]
    assert not gram_matrix(weights[:0]).any()


@pytest.mark.parametrize("records", [[], [(1, "some words"), (2, None)]])
def test_scores_without_labels(spark, records):
    docs_df = make_documents_df(spark, records)
    scores_df = score_quality(
        docs_df, fit_neighbour_model(docs_df, make_labels_df(spark, []))
    )
    assert rows(scores_df) == [(1, 0.5), (2, 0.0)][: len(records)]


def test_held_out_labels_are_predicted_without_leakage(spark, data_dir, tmp_path):
    corpus_dir = data_dir / "sf0.01"
    true_labels = dict(
        connect_duckdb(corpus_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    scores = rows(jobs.neighbour_vote_quality(spark, corpus_dir))
    assert all(
        held_out == (assign_fold(doc_id, 5) == 0) for doc_id, held_out, *_ in scores
    )
    is_correct = [
        true_labels[doc_id] == prediction
        for doc_id, held_out, _, prediction in scores
        if held_out and doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.95

    (tmp_path / "documents.parquet").symlink_to(corpus_dir / "documents.parquet")
    flipped_labels = [
        (doc_id, quality ^ (assign_fold(doc_id, 5) == 0))
        for doc_id, quality in true_labels.items()
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(rows(jobs.neighbour_vote_quality(spark, tmp_path)), scores)


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def test_statistics_match_reference_without_python_udfs_or_shuffles(spark):
    nine_words = "a b c d e f g h i"
    texts = ["w " * 8, "w " * 9, generate_prose(1, 19), generate_prose(1, 20)]
    texts += ["x\n \n \nx\nX\nx \nx", "<a|b> #1 $2 %&*"]
    texts += [
        f"{nine_words} {generate_prose(2, gap)} {nine_words}" for gap in (41, 42)
    ] + [f"{nine_words} {nine_words.upper()}"]
    records = [*enumerate(texts), (50, generate_prose(3, 40_000) * 2), *EDGE_CASE_ROWS]
    result_df = apply_quality_rules(make_documents_df(spark, records), DecisionList())
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = rows(result_df, "doc_id", *columns, "kept")
    assert Counter(row[:-1] for row in actual) == Counter(
        reference_statistics(*row) for row in records
    )
    assert all(base_failed != kept for *_, base_failed, kept in actual)
    assert not re.search("Python|InArrow|Pandas|Exchange", get_physical_plan(result_df))


def test_learned_rules_drop_unlabelled_low_quality_documents_and_preserve_schema(spark):
    docs_df = make_documents_df(spark, MIXED_QUALITY_RECORDS + EDGE_CASE_ROWS[:8])
    filtered_df = drop_rejected(
        docs_df, learn_quality_rules(docs_df, make_labels_df(spark, LABELS))
    )
    expected = [row for row in MIXED_QUALITY_RECORDS if row[0] % 4] + EDGE_CASE_ROWS[
        4:8
    ]
    assert filtered_df.dtypes == docs_df.dtypes and rows(filtered_df) == rows(
        make_documents_df(spark, expected)
    )


def test_rejected_by_reports_first_matching_rule(spark):
    symbol_condition = Condition("symbols_per_word", True, 0.1)
    rules = DecisionList(
        (
            (symbol_condition, Condition("mean_word_length", False, 4.0)),
            (symbol_condition,),
        )
    )
    result_df = apply_quality_rules(
        make_documents_df(spark, [(n, generate_low_quality_text(n)) for n in range(3)]),
        rules,
    )
    assert rows(result_df, "doc_id", "rejected_by") == [
        (0, "symbols_per_word > 0.1"),
        (1, None),
        (2, "symbols_per_word > 0.1 AND mean_word_length <= 4.0"),
    ]


def test_no_rules_are_learned_from_empty_inputs(spark):
    assert (
        learn_quality_rules(
            make_documents_df(spark, MIXED_QUALITY_RECORDS), make_labels_df(spark, [])
        )
        == DecisionList()
    )
    assert (
        learn_quality_rules(make_documents_df(spark, []), make_labels_df(spark, LABELS))
        == DecisionList()
    )
    assert (
        apply_quality_rules(make_documents_df(spark, []), DecisionList()).collect()
        == []
    )


def test_rule_predictions_match_labels_on_generated_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    true_labels = dict(
        connect_duckdb(corpus_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    result_df = jobs.decision_list_rules(spark, corpus_dir)
    predictions = rows(result_df.where("NOT base_failed"), "doc_id", "kept")
    assert (
        np.mean(
            [
                true_labels[doc_id] == kept
                for doc_id, kept in predictions
                if doc_id in true_labels
            ]
        )
        > 0.99
    )


def get_word_classes(model, words: set[str]) -> dict[str, int]:
    class_by_hash, words = dict(rows(model.vocabulary, "word", "class")), sorted(words)
    hashes = Words(pa.array(words)).hashes.view(np.int64).tolist()
    return {word: class_by_hash[word_hash] for word, word_hash in zip(words, hashes)}


def test_rare_words_with_same_suffix_are_classified_by_context(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "_TOKENS_PER_BUCKET", 500)
    texts = [f"the noun{n}ing sleeps" for n in range(20)] + [
        f"we verb{n}ed it" for n in range(20)
    ]
    train_df = make_documents_df(
        spark, list(enumerate([*texts, "we bring it", "we feed it"] * 20))
    )
    test_df = make_documents_df(
        spark, [(1, "we bring it"), (2, "we feed it"), (3, "we noun1ing it")]
    )
    scores = []
    for max_broadcast in (4, 10**6):
        model = train_class_model(
            train_df, classes=7, max_words=4, max_broadcast=max_broadcast
        )
        scores.append(rows(score_texts(test_df, model), "doc_id", "score"))
    assert_same_rows(*scores)
    ing_verb_score, ed_verb_score, noun_score = (score for _, score in scores[0])
    assert isclose(ing_verb_score, ed_verb_score) and ing_verb_score > noun_score + 1


def test_class_scores_match_formula_regardless_of_broadcast_threshold(
    spark, large_scale_plans
):
    train_records = MIXED_QUALITY_RECORDS[:60] + EDGE_CASE_ROWS[:8]
    records = MIXED_QUALITY_RECORDS + EDGE_CASE_ROWS
    model = train_class_model(
        make_documents_df(spark, train_records), classes=6, max_words=10, max_endings=40
    )

    class_by_word = get_word_classes(
        model, {word for _, text in train_records for word in split_words(text)}
    )
    classes_by_suffix = {}
    for word, class_id in class_by_word.items():
        classes_by_suffix.setdefault(word.encode()[-3:], []).append(class_id)
    fallback_by_suffix = {
        suffix: min(multimode(class_ids))
        for suffix, class_ids in classes_by_suffix.items()
    }
    default_class = min(multimode(class_by_word.values()))

    def classify_tokens(text):
        classes = [
            class_by_word.get(w, fallback_by_suffix.get(w.encode()[-3:], default_class))
            for w in split_words(text)
        ] + [0]
        return list(zip([*split_words(text), None], [0, *classes], classes))

    train_tokens = [
        token for _, text in train_records for token in classify_tokens(text)
    ]
    word_counts = Counter(t[0] for t in train_tokens)
    transition_counts = Counter(t[1:] for t in train_tokens)
    class_counts = Counter(t[2] for t in train_tokens)
    class_vocab_sizes = Counter(
        class_id
        for word, class_id in {(t[0], t[2]) for t in train_tokens}
        if word is not None
    )

    def log_probability(word, prev_class_id, class_id):
        class_prior = (class_counts[class_id] + 1) / (len(train_tokens) + 6)
        transition_prob = (
            transition_counts[prev_class_id, class_id] + 6 * class_prior
        ) / (class_counts[prev_class_id] + 6)
        return log10(
            transition_prob
            * (word_counts[word] + 1)
            / (class_counts[class_id] + class_vocab_sizes[class_id] + 1)
        )

    expected = []
    for doc_id, doc_tokens in (
        (doc_id, classify_tokens(text)) for doc_id, text in records
    ):
        unigram_score = sum(
            log10((word_counts[t[0]] + 1) / (len(train_tokens) + len(word_counts) + 1))
            for t in doc_tokens
        )
        in_vocab_count = sum(t[0] in word_counts for t in doc_tokens)
        score = sum(log_probability(*t) for t in doc_tokens)
        expected.append(
            (
                doc_id,
                len(doc_tokens),
                in_vocab_count,
                unigram_score,
                score,
                10 ** (-score / len(doc_tokens)),
            )
        )
    for max_broadcast in (5, 10**6):
        scores_df = score_texts(make_documents_df(spark, records), model, max_broadcast)
        assert_same_rows(rows(scores_df), expected)


def test_model_trained_on_empty_corpus_can_score_texts(spark):
    model = train_class_model(make_documents_df(spark, []), classes=10)
    ((*counts, score, _),) = rows(
        score_texts(make_documents_df(spark, [(1, "two words")]), model)
    )
    assert counts == [1, 3, 0, 0.0] and isclose(score, -3)
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    actual = rows(jobs.class_bigram_scores(spark, corpus_dir))
    connection = connect_duckdb(corpus_dir)
    doc_ids = [row[0] for row in actual]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [assign_fold(doc_id, 7) == 2 for doc_id in doc_ids],
        }
    )
    connection.register("folds", folds)
    expected = connection.sql(get_job_sql("unigram_scores")).fetchall()
    assert_same_rows([row[:6] for row in actual], expected)
    assert (
        np.mean(
            [
                score > unigram_score
                for _, held_out, *_, unigram_score, score, _ in actual
                if held_out
            ]
        )
        > 0.9
    )
