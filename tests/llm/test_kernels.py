"""Tests for the vectorized kernels against plain Python reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.llm.decision_list import learn_decision_list
from tallywatch.llm.kernels import prefix_filter
from tallywatch.llm.kernels.exchange import (
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
    compute_move_gains,
)
from tallywatch.llm.kernels.hashing import HashIndex, mix64
from tallywatch.llm.kernels.overlaps import JaccardThreshold, count_overlaps
from tallywatch.llm.kernels.ragged import Ragged
from tallywatch.llm.kernels.rans import Coder
from tallywatch.llm.kernels.templates import build_token_views
from tallywatch.llm.kernels.tokens import TokenEncoder
from tallywatch.llm.kernels.words import Words
from tallywatch.llm.packing import best_two_fit
from tallywatch.llm.tokenizing import default_tokenizer_file
from tests.llm.corpus import generate_prose, split_words

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85  　.,!'aAs7é×Ж漢🙂",
    "'ll",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
SETS = st.lists(st.sets(st.integers(1, 14), min_size=1), min_size=1, max_size=50)


def to_ragged(sets) -> Ragged:
    values = mix64(np.array([token for tokens in sets for token in tokens], np.uint64))
    return Ragged.of_sizes(values, np.array([len(tokens) for tokens in sets])).as_sets()


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def tokenizers(request):
    tokenizer = Tokenizer.from_file(
        default_tokenizer_file().replace("byte_bpe_50k", request.param)
    )
    return tokenizer, TokenEncoder(tokenizer.to_str(), specials_as_text=False)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    parsed = Words(pa.array(texts, pa.string()))
    expected = [split_words(line) for text in texts for line in text.split("\n")]
    assert parsed.by_line()[0].sizes.tolist() == list(map(len, expected))
    words = [word for line in expected for word in line]
    assert (
        len(set(zip(words, parsed.hashes)))
        == len(set(words))
        == len(set(parsed.hashes))
    )


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_cached_encoder_matches_reference_tokenizer(tokenizers, texts):
    tokenizer, encoder = tokenizers
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()), 2)
    ] == expected


def test_encoder_handles_evictions_and_full_cache(monkeypatch):
    monkeypatch.setattr("tallywatch.llm.kernels.tokens._CACHED_SPANS", 16)
    monkeypatch.setattr("tallywatch.llm.kernels.tokens._CACHED_IDS", 300)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encoder = TokenEncoder(tokenizer.to_str(), specials_as_text=False)
    for text in (generate_prose(seed % 4, 60) for seed in range(12)):
        assert (
            encoder.encode(pa.array([text]), 0).values[:-1].tolist()
            == tokenizer.encode(text).ids
        )


@settings(deadline=None)
@given(TEXTS)
def test_token_views_are_independent_of_other_texts_in_batch(texts):
    batch_views = build_token_views(pa.array(texts, pa.string()))
    for index, text in enumerate(texts):
        for batch_view, single_view in zip(
            batch_views, build_token_views(pa.array([text]))
        ):
            assert (
                list(batch_view.symbols)[index].tolist()
                == single_view.symbols.values.tolist()
            )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 1, 7, 299]), max_size=400), st.integers(1, 9)
)
def test_rans_coder_round_trips(symbols, lanes):
    symbols = np.array(symbols, np.uint32)
    coder = Coder.for_counts(np.bincount(symbols, minlength=300))
    assert (
        coder.decode(*coder.encode(symbols, lanes), len(symbols)).tolist()
        == symbols.tolist()
    )


def test_rans_coder_approaches_entropy_and_rejects_unseen_symbols():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 50_000)
    counts = np.bincount(symbols)
    coder = Coder.for_counts(counts)
    states, words = coder.encode(symbols, 256)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    assert 8 * (states.nbytes + words.nbytes) < 1.02 * entropy
    pytest.raises(ValueError, coder.encode, np.array([0]), 1).match("missing")


@given(st.sets(st.integers(-40, 40)))
def test_hash_index_finds_colliding_keys(keys):
    keys, lookup_keys = [key << 20 for key in keys], np.arange(-41, 42) << 20
    indices = HashIndex(np.array(keys, np.int64)).find(lookup_keys)
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


@settings(deadline=None)
@given(SETS, SETS)
def test_overlap_counts_are_exact_for_short_and_long_posting_lists(left, right):
    expected = [[len(a & b) for b in right * 3] for a in left]
    assert count_overlaps(to_ragged(left), to_ragged(right * 3)).tolist() == expected


@settings(deadline=None)
@given(SETS, st.sampled_from([0.6, 0.8, 1.0]))
def test_candidate_filters_have_no_false_negatives(sets, similarity):
    threshold = JaccardThreshold(similarity)
    rows = to_ragged(sets)
    prefixes = rows.heads(rows.sizes - threshold.least_overlap(rows.sizes) + 1)
    set_ids = prefixes.owners()
    bitmaps = prefix_filter.build_parity_bitmaps(rows, 128)
    entries = (
        prefixes.values.astype(np.uint32),
        rows.sizes[set_ids],
        prefixes.positions(),
    )
    groups = prefix_filter.label_candidate_groups(threshold, *entries, bitmaps[set_ids])
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if len(a & b) / len(a | b) >= similarity:
            assert set(groups[set_ids == i]) & set(groups[set_ids == j])


def test_exchange_clustering_converges_to_local_optimum():
    def compute_log_likelihood(assignments):
        class_bigrams = count_class_bigrams(bigrams, assignments, 4)
        counts = class_bigrams[class_bigrams > 0]
        totals = class_bigrams.sum(axis=0)[class_bigrams.sum(axis=0) > 0]
        return (counts * np.log(counts)).sum() - 2 * (totals * np.log(totals)).sum()

    tokens = np.random.default_rng(1).integers(0, 4, 600).cumsum() % 13
    bigrams = np.bincount(np.roll(tokens, 1) * 13 + tokens, minlength=169).reshape(
        13, 13
    )
    assignments = exchange_classes(bigrams, 4, sweeps=50)
    assert np.flatnonzero(assignments == 0).tolist() == [0]
    for token in range(1, 13):
        for target_class in range(1, 4):
            new_assignments = np.where(
                np.arange(13) == token, target_class, assignments
            )
            assert (
                compute_log_likelihood(new_assignments)
                <= compute_log_likelihood(assignments) + 1e-2
            )


def test_move_gains_match_full_recomputation():
    rng = np.random.default_rng(2)
    words = rng.zipf(1.4, 400) % 30
    assignments = rng.integers(0, 4, 30)
    bigrams = np.bincount(np.roll(words, 1) * 30 + words, minlength=900).reshape(30, 30)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(5)[assignments]
    contexts = np.stack(
        [off_diagonal @ membership, off_diagonal.T @ membership], axis=1
    )
    class_bigrams = count_class_bigrams(bigrams, assignments, 5)
    for (word, target_class), gain in np.ndenumerate(
        compute_move_gains(class_bigrams, assignments, contexts, bigrams.diagonal())
    ):
        new_class_bigrams = count_class_bigrams(
            bigrams, np.where(np.arange(30) == word, target_class, assignments), 5
        )
        assert (
            abs(
                gain - log_likelihood(new_class_bigrams) + log_likelihood(class_bigrams)
            )
            < 1e-6
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_bin_by_bin_packing(items):
    remaining, expected = sorted(items, reverse=True), []
    while remaining:
        bin_items = []
        for item in list(remaining):
            if sum(bin_items) + item <= 20:
                bin_items.append(remaining.pop(remaining.index(item)))
        gap = 20 - sum(bin_items[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= gap
        ]:
            pair = max(pairs, key=lambda candidate: (sum(candidate), min(candidate)))
            unpacked = Counter([*remaining, bin_items.pop()]) - Counter(pair)
            remaining = sorted(unpacked.elements(), reverse=True)
            bin_items += pair
        expected.append(Counter(bin_items))
    patterns = best_two_fit(np.bincount(np.array(items, int), minlength=21))
    assert [
        bin_items for bin_items, repeats in patterns for _ in range(repeats)
    ] == expected


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    patterns = best_two_fit(np.bincount([5, 4, 4, 3, 2, 2], minlength=11))
    assert [sorted(bin_items.elements()) for bin_items, _ in patterns] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_decision_list_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(2)
    a, b, c, noise = rng.random((4, 3000))
    is_bad = (a > 0.9) | ((b > 0.6) & (c <= 0.3))
    features = {"a": a, "b": b, "c": c, "noise": noise}
    model = learn_decision_list(features, is_bad ^ (rng.random(3000) < 0.03))
    rule_masks = [
        np.all([cond.holds(features[cond.statistic]) for cond in rule], 0)
        for rule in model.rules
    ]
    assert (np.any(rule_masks, axis=0) == is_bad).mean() > 0.98
    assert len(model.rules) <= 5 and str(model).endswith("else keep")
    assert not learn_decision_list({"noise": noise}, rng.random(3000) < 0.1).rules
