"""A class-based bigram language model (Brown et al., 1992) for scoring documents.

    P(word | previous word) = P(class | previous class) * P(word | class)

A text is tokenized into ASCII-lowercased words plus one end token, which also serves as the context
of the first word. Exact word and bigram counts are kept in distributed tables, and exchange
clustering assigns each word a class based on its own contexts. It is initialized by clustering
*units*: each frequent word is its own unit, and rarer words are grouped by their three-byte suffix.
An out-of-vocabulary (OOV) word gets the most common class for its suffix.

Word counts within a class use add-one smoothing, with one extra pseudocount for OOV words. Class
transition probabilities are smoothed towards the class priors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    mode,
    monotonically_increasing_id,
    struct,
)

from tallywatch.llm import tasks
from tallywatch.llm.documents import select_texts
from tallywatch.llm.kernels.exchange import count_class_bigrams, exchange_classes
from tallywatch.llm.kernels.hashing import hash_spans
from tallywatch.llm.kernels.ragged import Ragged, run_offsets
from tallywatch.llm.kernels.words import Words
from tallywatch.llm.summaries import BroadcastLookup, collect_most_frequent
from tallywatch.llm.word_classes import cluster_words
from tallywatch.operators.joins import salted_lookup_join
from tallywatch.sources import materialize

_SUFFIX_BYTES = 3

# Reserved unit ids for the end token and for words with a rare suffix. All other ids follow them.
_END, _OTHER, _FIRST_UNIT = range(3)

# A task merges and flushes its buffered word counts once they reach this many entries.
_COUNTS_PER_MERGE = 1 << 20

_COUNTS_SCHEMA = "word bigint, ending bigint, count bigint"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, classes binary, "
    "rare_words array<bigint>, rare_places array<int>"
)
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double"


class WordUnitMapper:
    """Maps each word to one of the ``count`` units used to initialize word-level clustering."""

    def __init__(self, vocabulary_df: DataFrame, max_words: int, max_endings: int):
        top_words = collect_most_frequent(vocabulary_df, "count", max_words).sort_by(
            "word"
        )
        min_count = min(top_words["count"].to_pylist(), default=np.iinfo(np.int64).max)
        by_suffix = vocabulary_df.where(col("count") < min_count).groupBy("ending")
        by_suffix = by_suffix.agg(F.sum("count").alias("count"))
        top_suffixes = collect_most_frequent(
            materialize(by_suffix, "endings"), "count", max_endings
        )
        top_suffixes = top_suffixes.sort_by("ending")

        unit_ids = _FIRST_UNIT + np.arange(len(top_words) + len(top_suffixes))
        self._of_word = BroadcastLookup(
            vocabulary_df.sparkSession, top_words["word"], unit_ids[: len(top_words)]
        )
        self._of_ending = BroadcastLookup(
            vocabulary_df.sparkSession,
            top_suffixes["ending"],
            unit_ids[len(top_words) :],
        )
        self.count = _FIRST_UNIT + len(unit_ids)

    def of(self, words: Words) -> Ragged:
        """Return the unit ids of each text's words, followed by the end token's id."""
        return _append_end_token(
            words.by_text(), self.of_hashes(words.hashes, _hash_suffixes(words))
        )

    def of_hashes(
        self, word_hashes: np.ndarray, suffix_hashes: np.ndarray
    ) -> np.ndarray:
        return self._of_word.get(
            word_hashes, self._of_ending.get(suffix_hashes, _OTHER)
        )


@dataclass(frozen=True)
class ClassModel:
    """A materialized ``vocabulary`` of word counts and classes, plus fixed-size lookup tables.

    ``log_steps[a, b]`` is the log10 probability that a token of class ``a`` is followed by a given
    OOV token of class ``b``. A token seen ``c`` times is ``c + 1`` times as likely. An OOV word's
    class is looked up in ``class_of_ending``, falling back to ``usual_class`` for an unseen suffix.
    """

    vocabulary: DataFrame
    class_of_ending: BroadcastLookup
    usual_class: int
    log_steps: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    max_words: int = 1024,
    max_endings: int = 1024,
    sweeps: int = 10,
    max_broadcast: int = 1 << 20,
) -> ClassModel:
    """Count the words and bigrams in ``docs`` and cluster the vocabulary into ``classes`` classes.

    ``max_words`` and ``max_endings`` only limit the units used to initialize clustering, and
    ``max_broadcast`` does not affect the result. Duplicate rows are counted, and a null or empty
    text consists of just the end token. With empty input, all classes are equally likely.
    """
    texts_df = select_texts(docs).drop("doc_id")
    partial_counts_df = tasks.map_batches(texts_df, _count_words, _COUNTS_SCHEMA)
    vocabulary_df = partial_counts_df.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )
    with tasks.releasing_shuffles(docs.sparkSession):
        vocabulary_df = materialize(vocabulary_df, "vocabulary")
    unit_mapper = WordUnitMapper(vocabulary_df, max_words, max_endings)

    def accumulate_bigrams(bigram_counts, chunk):
        unit_ids = unit_mapper.of(Words(chunk["text"])).values
        flat_indices = np.roll(unit_ids, 1) * len(bigram_counts) + unit_ids
        np.add.at(bigram_counts.reshape(-1), flat_indices, np.uint32(1))

    bigram_counts = tasks.sum_over_texts(
        texts_df, accumulate_bigrams, (unit_mapper.count,) * 2, np.uint32
    )
    unit_classes = exchange_classes(bigram_counts, classes, sweeps)

    def assign_initial_classes(batches):
        for batch in batches:
            unit_ids = unit_mapper.of_hashes(
                batch["word"].to_numpy(), batch["ending"].to_numpy()
            )
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "class": unit_classes[unit_ids],
            }

    initial_df = tasks.map_batches(
        vocabulary_df, assign_initial_classes, f"{_COUNTS_SCHEMA}, class int"
    )
    clustered_df, class_bigrams = cluster_words(
        texts_df, initial_df, classes, sweeps, max_broadcast
    )
    vocab_sizes = np.zeros(classes, np.int64)
    for class_id, count in clustered_df.groupBy("class").count().collect():
        vocab_sizes[class_id] = count
    suffix_classes = (
        clustered_df.groupBy("ending").agg(mode("class", True).alias("class")).toArrow()
    )
    class_of_ending = BroadcastLookup(
        docs.sparkSession, suffix_classes["ending"], suffix_classes["class"]
    )

    token_counts = class_bigrams.sum(axis=0)
    class_priors = (token_counts + 1) / (token_counts.sum() + classes)
    transition_probs = (class_bigrams + classes * class_priors) / (
        token_counts[:, None] + classes
    )
    log_steps = np.log10(transition_probs / (token_counts + vocab_sizes + 1))
    totals = (
        int(token_counts[_END]),
        int(token_counts.sum()),
        int(vocab_sizes.sum() + (token_counts[_END] > 0)),
    )
    return ClassModel(
        clustered_df,
        class_of_ending,
        1 + int(vocab_sizes[1:].argmax()),
        log_steps,
        *totals,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, max_broadcast: int = 1 << 20
) -> DataFrame:
    """Return one row per document with its ``score``, the log10 probability of the full text.

    ``perplexity`` is per token. ``n_known`` counts the tokens seen in training, and ``base_score``
    is the score of an add-one unigram baseline. A null or empty text consists of just the end
    token. Ids may be null or duplicated. Empty input produces empty output.

    The counts and classes of up to ``max_broadcast`` frequent words are broadcast. All other words
    are resolved by a join with the vocabulary, so the limit does not affect the result.
    """
    top_words = collect_most_frequent(
        model.vocabulary.drop("ending"), "count", max_broadcast
    )
    packed_entries = (
        top_words["count"].to_numpy() * len(model.log_steps)
        + top_words["class"].to_numpy()
    )
    packed_entries = BroadcastLookup(
        docs.sparkSession, top_words["word"], packed_entries
    )
    model_args = (
        model.class_of_ending,
        model.usual_class,
        len(model.log_steps),
        model.texts,
    )
    scored_df = tasks.map_texts(
        select_texts(docs),
        partial(_compute_partial_scores, packed_entries, *model_args),
        _PARTIAL_SCORES_SCHEMA,
    )
    indexed_df = scored_df.withColumn("row", monotonically_increasing_id())
    partial_scores_df = materialize(indexed_df, "partial-scores", wide_rows=True)

    rare_words_df = partial_scores_df.selectExpr(
        "row", "inline(arrays_zip(rare_words, rare_places)) AS (word, place)"
    )
    matches_by_row = salted_lookup_join(
        rare_words_df, model.vocabulary.drop("ending"), "word", "inner"
    ).groupBy("row")
    rare_scores_df = matches_by_row.agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(col("count") + 1)).alias("more_counts"),
        collect_list(struct("place", "class")).alias("found"),
    )
    # Use a sort-merge join to prevent a broadcast: arrays are far larger in memory than on disk.
    joined_df = partial_scores_df.join(
        rare_scores_df.hint("merge"), "row", "left"
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(more_known, 0) AS n_known",
        "log_counts + coalesce(more_counts, 0) AS log_counts",
        "classes",
        "coalesce(found.place, array()) AS rare_places",
        "coalesce(found.class, array()) AS rare_classes",
    )
    final_scores_df = tasks.map_batches(
        joined_df, partial(_score_classes, model.log_steps), _SCORES_SCHEMA
    )
    log_counts = col("log_counts")
    score = log_counts + col("log_classes")
    log_unigram_total = log10(model.tokens + model.distinct_tokens + 1)
    return final_scores_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (log_counts - col("n_tokens") * log_unigram_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _hash_suffixes(words: Words) -> np.ndarray:
    return hash_spans(
        words.data, np.maximum(words.starts, words.ends - _SUFFIX_BYTES), words.ends
    )


def _append_end_token(words: Ragged, values: np.ndarray) -> Ragged:
    """Group the per-word ``values`` by text and append the end token to each group."""
    offsets = words.offsets
    return Ragged(
        np.insert(values, offsets[1:], _END), offsets + np.arange(len(offsets))
    )


def _count_words(batches) -> Iterator[tasks.Columns]:
    buffer = []
    for chunk in tasks.iter_text_chunks(batches):
        words = Words(chunk["text"])
        ones = np.ones(len(words.hashes), np.int64)
        buffer.append(
            _merge_word_counts(
                [{"word": words.hashes, "ending": _hash_suffixes(words), "count": ones}]
            )
        )
        if sum(len(part["word"]) for part in buffer) >= _COUNTS_PER_MERGE:
            yield _merge_word_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_word_counts(buffer)


def _merge_word_counts(parts: list[tasks.Columns]) -> tasks.Columns:
    words, suffixes, counts = (
        np.concatenate([part[name] for part in parts]) for name in parts[0]
    )
    order = words.argsort()
    counts_by_word = Ragged(counts[order], run_offsets(words[order]))
    first_indices = order[counts_by_word.offsets[:-1]]
    return {
        "word": words[first_indices],
        "ending": suffixes[first_indices],
        "count": counts_by_word.sums(),
    }


def _compute_partial_scores(
    frequent: BroadcastLookup,
    class_of_ending: BroadcastLookup,
    usual_class: int,
    classes: int,
    end_count: int,
    chunk: pa.RecordBatch,
) -> tasks.Columns:
    """Score with broadcast lookups only, treating rare words as OOV until the vocabulary join."""
    tokenized = Words(chunk["text"])
    words = tokenized.by_text()
    counts, class_ids = np.divmod(frequent.get(words.values, 0), classes)
    is_rare = counts == 0
    class_ids[is_rare] = class_of_ending.get(
        _hash_suffixes(tokenized)[is_rare], usual_class
    )
    rare_words = words.where(is_rare)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": words.sizes + 1,
        "n_known": words.sizes - rare_words.sizes + (end_count > 0),
        "log_counts": words.sums(np.log10(counts + 1)) + log10(end_count + 1),
        "classes": _append_end_token(
            words, class_ids.astype(np.min_scalar_type(classes - 1))
        ).to_bytes(),
        "rare_words": rare_words.to_lists(),
        "rare_places": Ragged(
            words.positions()[is_rare], rare_words.offsets
        ).to_lists(),
    }


def _score_classes(log_steps: np.ndarray, batches) -> Iterator[tasks.Columns]:
    for batch in batches:
        token_classes = Ragged.from_bytes(
            batch["classes"], np.min_scalar_type(len(log_steps) - 1)
        )
        rare_positions, rare_classes = (
            Ragged.from_lists(batch[name]) for name in ("rare_places", "rare_classes")
        )
        class_ids = token_classes.values.copy()
        class_ids[
            token_classes.offsets[rare_positions.owners()] + rare_positions.values
        ] = rare_classes.values
        log_probs = token_classes.sums(log_steps[np.roll(class_ids, 1), class_ids])
        yield {**dict(zip(batch.column_names, batch.columns)), "log_classes": log_probs}
