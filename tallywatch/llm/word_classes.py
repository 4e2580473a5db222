"""Exchange clustering of the full vocabulary over a distributed table of all word bigrams.

Words are assigned IDs and partitioned into buckets, each stored with its words' left and right
neighbours. In each sweep, tasks use these contexts to find the best class for every word, and the
moves are applied as one batch. Only the class assignments (one byte per word) and the class bigram
table are collected and broadcast.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number

from tallywatch.llm import tasks
from tallywatch.llm.kernels.exchange import (
    select_best_classes,
    log_likelihood,
    compute_move_gains,
)
from tallywatch.llm.kernels.hashing import mix64
from tallywatch.llm.kernels.ragged import Ragged, run_offsets
from tallywatch.llm.kernels.words import Words
from tallywatch.llm.summaries import BroadcastLookup, collect_most_frequent
from tallywatch.operators.joins import salted_lookup_join
from tallywatch.sources import materialize, temporary_tables

_TOKENS_PER_BUCKET = 1 << 19
_PAIRS_PER_MERGE = 1 << 21
_WORDS_PER_STEP = 1 << 11

# Word ID of the end token, also used as its placeholder hash.
_END_TOKEN_ID = 0

# A pair of IDs is packed into one integer, with the second ID in the low bits.
_BITS, _LOW = 32, (1 << 32) - 1

_PAIRS_SCHEMA = "bucket int, pairs binary, counts binary"
_CONTEXTS_SCHEMA = (
    "words binary, loops binary, sizes binary, neighbours binary, counts binary"
)


def cluster_words(
    texts: DataFrame,
    vocabulary: DataFrame,
    classes: int,
    sweeps: int,
    max_broadcast: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``vocabulary`` of ``texts`` with ``class`` optimized, and the class bigram counts.

    The objective is the log likelihood minus a penalty of ``log(classes)`` nats, the cost of
    encoding a class, for each word outside its initial class. Without the penalty, rare words would
    overfit to chance co-occurrences. Stops when no move improves the objective, or after ``sweeps``
    iterations.
    """
    spark = texts.sparkSession
    with temporary_tables(spark) as materialize_result:
        with tasks.releasing_shuffles(spark), temporary_tables(
            spark
        ) as materialize_intermediate:
            buckets = (
                1
                + (vocabulary.agg(F.sum("count")).first()[0] or 0) // _TOKENS_PER_BUCKET
            )
            rank = row_number().over(
                Window.partitionBy("bucket").orderBy("word", "ending")
            )
            word_index = vocabulary.withColumn(
                "bucket", pmod("word", lit(buckets)).cast("int")
            )
            word_index = word_index.withColumn("number", rank * buckets + col("bucket"))
            word_index = materialize_intermediate(word_index, "numbered-words")
            bigrams = _count_bigrams(texts, word_index, buckets, max_broadcast)
            by_word = tasks.map_batches(
                bigrams, partial(_partition_bigrams_by_word, buckets), _PAIRS_SCHEMA
            )
            contexts = tasks.map_buckets(
                by_word, partial(_build_word_contexts, buckets), _CONTEXTS_SCHEMA
            )
            contexts = materialize_intermediate(
                contexts, "word-contexts", wide_rows=True
            )

        labels, table = _run_exchange_sweeps(
            contexts, _collect_classes(word_index, classes), classes, sweeps
        )
        with _temporary_broadcast(spark, labels) as labels_bc:

            def with_classes(batches):
                for batch in batches:
                    batch_labels = labels_bc.value[batch["number"].to_numpy()]
                    yield {
                        **dict(zip(batch.column_names, batch.columns)),
                        "class": batch_labels,
                    }

            clustered = tasks.map_batches(
                word_index, with_classes, vocabulary.schema.toDDL()
            )
            return materialize_result(clustered, "word-classes"), table


def _run_exchange_sweeps(
    contexts: DataFrame, first: np.ndarray, classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    spark = contexts.sparkSession
    cost = log(classes)
    rng = np.random.default_rng(0)

    def evaluate(labels):
        with _temporary_broadcast(spark, labels) as shared:
            count = partial(_count_class_bigrams, shared, classes)
            cells = tasks.map_batches(contexts, count, "cell int, count double")
            table = np.zeros((classes, classes))
            for cell, total in cells.groupBy("cell").sum("count").collect():
                table.flat[cell] = total
        return table, log_likelihood(table) - cost * np.count_nonzero(labels != first)

    labels = first
    table, score = evaluate(labels)
    for _ in range(sweeps):
        with _temporary_broadcast(spark, (labels, first)) as shared:
            propose = partial(_propose_moves, shared, table, cost)
            moves = tasks.map_batches(
                contexts, propose, "words binary, classes binary"
            ).toArrow()
        words = tasks.unpack(moves["words"], np.int32)
        proposed = labels.copy()
        proposed[words] = tasks.unpack(moves["classes"], first.dtype)
        # Each move improves the score in isolation. If they conflict, defer half to the next sweep.
        words = rng.permutation(np.sort(words))
        while len(words) and (result := evaluate(proposed))[1] <= score:
            words, deferred = np.split(words, [len(words) // 2])
            proposed[deferred] = labels[deferred]
        if not len(words):
            break
        labels, (table, score) = proposed, result
    return labels, table


@contextmanager
def _temporary_broadcast(spark: SparkSession, value) -> Iterator[Broadcast]:
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _collect_classes(word_index: DataFrame, classes: int) -> np.ndarray:
    dtype = np.min_scalar_type(classes - 1)

    def serialize(batches):
        for batch in batches:
            words = batch["number"].to_numpy()
            class_ids = batch["class"].to_numpy().astype(dtype)
            yield {"words": [words.tobytes()], "classes": [class_ids.tobytes()]}

    labels_df = word_index.select("number", "class")
    packed = tasks.map_batches(
        labels_df, serialize, "words binary, classes binary"
    ).toArrow()
    words = tasks.unpack(packed["words"], np.int32)
    labels = np.zeros(words.max(initial=_END_TOKEN_ID) + 1, dtype)
    labels[words] = tasks.unpack(packed["classes"], dtype)
    return labels


def _count_bigrams(
    texts: DataFrame, word_index: DataFrame, buckets: int, max_broadcast: int
) -> DataFrame:
    """Materialize all bigram counts. Frequent words get IDs by broadcast lookup, others by join."""
    frequent = collect_most_frequent(
        word_index.select("word", "number", "count"), "count", max_broadcast
    )
    hashes, word_ids = (
        np.append(frequent[name], _END_TOKEN_ID) for name in ("word", "number")
    )
    id_lookup = BroadcastLookup(texts.sparkSession, hashes, word_ids)

    def iter_tokens(batches):
        for chunk in tasks.iter_text_chunks(batches):
            words = Words(chunk["text"]).by_text()
            tokens = np.insert(words.values, words.offsets, _END_TOKEN_ID)
            ids = id_lookup.get(tokens, -1)
            yield tokens, ids, (ids[:-1] >= 0) & (ids[1:] >= 0)

    def count_frequent(batches):
        pairs = (
            (ids[:-1] << _BITS | ids[1:])[matched]
            for _, ids, matched in iter_tokens(batches)
        )
        return _count_and_partition_pairs(pairs, buckets)

    def extract_rare(batches):
        for tokens, _, matched in iter_tokens(batches):
            yield {"first": tokens[:-1][~matched], "second": tokens[1:][~matched]}

    def count_rare(batches):
        return _count_and_partition_pairs(
            (batch["pair"].to_numpy() for batch in batches), buckets
        )

    counts = tasks.map_batches(texts, count_frequent, _PAIRS_SCHEMA)
    if len(frequent) < word_index.count():
        with temporary_tables(texts.sparkSession) as materialize_result:
            rare = tasks.map_batches(texts, extract_rare, "first bigint, second bigint")
            joined = rare = materialize(rare, "rare-bigrams")
            for side in rare.columns:
                lookup = word_index.selectExpr(
                    f"word AS {side}", f"bigint(number) AS {side}_number"
                )
                joined = salted_lookup_join(joined, lookup, side, like=rare).drop(side)
            pair_expr = f"shiftleft(first_number, {_BITS}) | second_number AS pair"
            pairs = materialize_result(
                joined.fillna(_END_TOKEN_ID).selectExpr(pair_expr), "rare-pairs"
            )
        counts = counts.union(tasks.map_batches(pairs, count_rare, _PAIRS_SCHEMA))
    return materialize(
        tasks.map_buckets(counts, _sum_pair_counts, _PAIRS_SCHEMA),
        "bigrams",
        wide_rows=True,
    )


def _count_and_partition_pairs(
    chunks: Iterator[np.ndarray], buckets: int
) -> Iterator[tasks.Columns]:
    """Count pairs and hash-partition them on both words to avoid skew from frequent words."""

    def count_and_pack(buffer):
        pairs, counts = np.unique(np.concatenate(buffer), return_counts=True)
        bucket_ids = (mix64(pairs.view(np.uint64)) % buckets).astype(np.int32)
        return tasks.pack(bucket_ids, pairs=pairs, counts=counts.astype(np.uint32))

    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _PAIRS_PER_MERGE:
            yield count_and_pack(buffer)
            buffer = []
    if buffer:
        yield count_and_pack(buffer)


def _sum_pair_counts(rows: pa.Table) -> tasks.Columns:
    pairs, inverse = np.unique(
        tasks.unpack(rows["pairs"], np.int64), return_inverse=True
    )
    counts = np.bincount(inverse, tasks.unpack(rows["counts"], np.uint32)).astype(
        np.int64
    )
    return {"pairs": [pairs.tobytes()], "counts": [counts.tobytes()]}


def _partition_bigrams_by_word(buckets: int, batches) -> Iterator[tasks.Columns]:
    """Emit each bigram to both words' buckets, packed as (rank in bucket, side, neighbour ID)."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        pairs, counts = (
            np.frombuffer(row[name], np.int64) for name in ("pairs", "counts")
        )
        words = np.concatenate([pairs >> _BITS, pairs & _LOW])
        side_keys = 2 * (words // buckets) + np.arange(2).repeat(len(pairs))
        pairs = side_keys << _BITS | np.roll(words, len(pairs))
        yield tasks.pack(words % buckets, pairs=pairs, counts=np.tile(counts, 2))


def _build_word_contexts(buckets: int, rows: pa.Table) -> tasks.Columns:
    """Build one row per chunk of ``words``, with right and left neighbour lists and ``sizes``."""
    pairs, counts = (tasks.unpack(rows[name], np.int64) for name in ("pairs", "counts"))
    order = pairs.argsort()
    side_keys, neighbours, counts = (
        pairs[order] >> _BITS,
        pairs[order] & _LOW,
        counts[order],
    )
    words = (
        np.arange(side_keys[-1] // 2 + 1, dtype=np.int32) * buckets
        + rows["bucket"][0].as_py()
    )
    is_loop = neighbours == words[side_keys >> 1]
    self_loops = np.bincount(side_keys[is_loop] >> 1, counts[is_loop], len(words)) / 2
    side_keys, neighbours, counts = (
        side_keys[~is_loop],
        neighbours[~is_loop],
        counts[~is_loop],
    )
    bounds = np.append(np.arange(0, len(words), _WORDS_PER_STEP), len(words))
    offsets = side_keys.searchsorted(2 * bounds)
    downcast = [
        c.astype(np.min_scalar_type(c.max(initial=0))) for c in Ragged(counts, offsets)
    ]
    return {
        "words": Ragged(words, bounds).to_bytes(),
        "loops": Ragged(self_loops, bounds).to_bytes(),
        "sizes": Ragged(
            np.bincount(side_keys, minlength=2 * len(words)), 2 * bounds
        ).to_bytes(),
        "neighbours": Ragged(neighbours.astype(np.int32), offsets).to_bytes(),
        "counts": [part.tobytes() for part in downcast],
    }


def _iter_class_contexts(labels: np.ndarray, classes: int, batches) -> Iterator[tuple]:
    """Yield the word IDs, neighbour class counts and self-loop counts of each context row."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        words, neighbours = (
            np.frombuffer(row[name], np.int32) for name in ("words", "neighbours")
        )
        sizes = np.frombuffer(row["sizes"], np.int64)
        width = len(row["counts"]) // len(neighbours) if len(neighbours) else 1
        cells = (np.arange(len(sizes)) * classes).repeat(sizes) + labels.take(
            neighbours
        )
        sums = np.bincount(
            cells, np.frombuffer(row["counts"], f"u{width}"), len(sizes) * classes
        )
        yield words, sums.reshape(len(words), 2, classes), np.frombuffer(row["loops"])


def _count_class_bigrams(
    shared: Broadcast, classes: int, batches
) -> Iterator[tasks.Columns]:
    labels, table = shared.value, np.zeros(classes**2)
    for words, contexts, self_loops in _iter_class_contexts(labels, classes, batches):
        current_labels = labels[words].astype(np.int64)
        cells = current_labels[:, None] * classes + np.arange(classes)
        table += np.bincount(cells.reshape(-1), contexts[:, 0].reshape(-1), len(table))
        table += np.bincount(current_labels * (classes + 1), self_loops, len(table))
    yield {"cell": np.flatnonzero(table), "count": table[table > 0]}


def _propose_moves(
    shared: Broadcast, table: np.ndarray, cost: float, batches
) -> Iterator[tasks.Columns]:
    labels, initial_labels = shared.value
    for words, contexts, self_loops in _iter_class_contexts(
        labels, len(table), batches
    ):
        current_labels = labels[words].astype(np.int64)
        gains = compute_move_gains(table, current_labels, contexts, self_loops)
        gains[np.arange(len(words)), initial_labels[words]] += cost
        best_labels = select_best_classes(gains, current_labels).astype(labels.dtype)
        changed = (best_labels != current_labels) & (words != _END_TOKEN_ID)
        yield {
            "words": [words[changed].tobytes()],
            "classes": [best_labels[changed].tobytes()],
        }
