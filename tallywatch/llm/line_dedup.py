"""Near-duplicate line removal: drop lines whose word set is similar to an earlier line in the corpus.

This is an exact set-similarity join:

1. Deduplicate identical word sets and count word frequencies.
2. Sort each set's words from rarest to most frequent and add the set to the posting lists of its
   prefix. Within each list, the length, positional and bitmap filters produce candidate groups.
3. Fetch the candidates' words and verify their Jaccard similarity in tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tallywatch.llm import tasks, tiles
from tallywatch.llm.documents import (
    WORD_PATTERN,
    corpus_sort_key,
    select_keyed_texts,
    join_findings,
)
from tallywatch.llm.expressions import let
from tallywatch.llm.kernels import prefix_filter
from tallywatch.llm.kernels.hashing import hash_sets
from tallywatch.llm.kernels.overlaps import JaccardThreshold
from tallywatch.llm.kernels.ragged import concat_ranges
from tallywatch.llm.kernels.words import Words
from tallywatch.llm.summaries import BloomFilter, DuplicateSetFilter
from tallywatch.operators.joins import lookup_join, salted_lookup_join, union_all
from tallywatch.sources import materialize, temporary_tables

_ENTRIES_PER_BUCKET = 1 << 19

_LEVELS_PER_DOUBLING = 6

# Larger sets need wider bitmaps, so each size range has its own posting lists. Each tier is
# (min size, max size, bitmap bits). A pair of sets is compared in the tier of the larger set.
_BITMAP_TIERS = (
    (1, 144, 128),
    (145, 384, 256),
    (385, 1800, 1024),
    (1801, 1 << 31, 4096),
)
_UNFILTERED_TIER = len(_BITMAP_TIERS)

_LINES_SCHEMA = "doc_id bigint, row_key bigint, line int, set_id bigint, size bigint"
_POSTINGS_SCHEMA = "bucket bigint, word binary, set_id binary, size binary, position binary, bitmap binary"


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Return each document's deduplicated ``text`` and the dropped line numbers as ``removed_lines``.

    Null text stays null. See :func:`find_duplicate_lines` for all other cases.
    """
    joined_df = join_findings(
        docs.select("doc_id", "text"), find_duplicate_lines(docs, **options)
    )
    removed_lines = coalesce("removed_lines", array())
    return joined_df.select(
        "doc.doc_id",
        _deduplicated_text().alias("text"),
        size(removed_lines).alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def drop_duplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines from the documents, preserving all columns.

    A document is dropped if deduplication removes all its words. ``n_chars`` is updated if present.
    """
    joined_df = join_findings(docs, find_duplicate_lines(docs, **options))
    is_changed = col("removed_lines").isNotNull()
    text = col("remaining")
    updated_doc = col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length(text).cast(dict(docs.dtypes)["n_chars"])
        )
    deduped_df = joined_df.withColumn("remaining", _deduplicated_text()).where(
        ~is_changed | text.rlike(WORD_PATTERN)
    )
    doc = when(is_changed, updated_doc).otherwise(col("doc"))
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def find_duplicate_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    counters: int = 1 << 22,
    longest_list: int = 1 << 20,
    block_weight: int = tiles.BLOCK_WEIGHT,
) -> DataFrame:
    """Return the zero-based ``removed_lines`` for each ``row_key`` that has duplicate lines.

    Text is split on line feeds, and words are compared with A-Z lowercased. A line is a duplicate
    if any earlier line, removed or not, meets the ``similarity`` threshold. Lines are ordered by
    ``doc_id`` (nulls last), then by line number. Lines without words are always retained, so null
    or empty text is unchanged. Rows with the same id but different text are ordered by text hash.
    Rows with the same id and text count as one document and get the same result. Empty input
    returns no rows.

    The remaining parameters only affect performance. Word frequencies are tracked in ``counters``
    hashed counters, which should not be far fewer than the number of distinct words. A posting list
    with more than ``longest_list`` sets is verified in tiles of ``block_weight`` rather than
    gathered in a single task.
    """
    spark = docs.sparkSession
    threshold = JaccardThreshold(similarity)
    with temporary_tables(spark) as persist_result:
        texts_df = select_keyed_texts(docs)
        schema = f"{_LINES_SCHEMA}, {tasks.SLICES_SCHEMA}"
        stats_df = materialize(
            tasks.map_batches(texts_df, partial(_compute_set_stats, counters), schema),
            "lines",
        )
        lines_df = stats_df.where("size > 0")
        first_occurrence = F.min(corpus_sort_key("line")).alias("first")
        sets_df = lines_df.groupBy("set_id", "size").agg(
            F.count("*").alias("copies"), first_occurrence
        )
        sets_df = materialize(sets_df, "sets").withColumn(
            "row_key", col("first.row_key")
        )

        levels = spark.sparkContext.broadcast(
            tasks.sum_slices(stats_df, counters, np.uint32, _quantize_count)
        )
        groups_df = _find_candidate_groups(
            texts_df, sets_df, levels, _quantize_count(longest_list), threshold
        )
        matched_df = _find_duplicate_sets(
            _attach_line_tokens(groups_df, sets_df, texts_df), threshold, block_weight
        )

        flagged_df = lookup_join(
            sets_df, matched_df.withColumn("is_match", lit(True)), "set_id"
        )
        flagged_df = flagged_df.where("is_match OR copies > 1").select(
            "set_id", "first", "is_match"
        )
        line_keys_df = lines_df.select("set_id", "row_key", "line")
        duplicates_df = salted_lookup_join(
            line_keys_df, materialize(flagged_df, "verdicts"), "set_id", "inner"
        ).where("is_match OR row_key != first.row_key OR line != first.line")
        removed_lines = sort_array(collect_set("line")).alias("removed_lines")
        return persist_result(
            duplicates_df.groupBy("row_key").agg(removed_lines), "removed-lines"
        )


class _LineWordSets:
    """Word sets for every line in a chunk. ``rows`` maps each line to its document's row index."""

    def __init__(self, chunk: pa.RecordBatch):
        words, self.per_text = Words(chunk["text"]).by_line()
        self.sets = words.as_sets()
        self.set_ids = hash_sets(self.sets)
        self.rows = np.arange(len(chunk)).repeat(self.per_text)
        self.row_keys = chunk["row_key"].to_numpy()[self.rows]


def _quantize_count(count):
    """Quantize a count to a one-byte log-scale level. Counts of 0 and 1 map to level 0."""
    return np.minimum(np.log2(np.maximum(count, 1)) * _LEVELS_PER_DOUBLING, 255).astype(
        np.uint8
    )


def _counter_index(word_hashes: np.ndarray, counters: int) -> np.ndarray:
    return (word_hashes.view(np.int64) & 0xFFFFFFFF) * counters >> 32


def _compute_set_stats(counters: int, batches) -> Iterator[tasks.Columns]:
    """Yield each line's set id and size, then the task's counts of sets containing each word."""
    counts = np.zeros(counters, np.uint32)
    for chunk in tasks.iter_text_chunks(batches):
        lines = _LineWordSets(chunk)
        distinct_sets = lines.sets.take(np.unique(lines.set_ids, return_index=True)[1])
        np.add.at(counts, _counter_index(distinct_sets.values, counters), np.uint32(1))
        yield {
            "doc_id": chunk["doc_id"].take(lines.rows),
            "row_key": lines.row_keys,
            "line": concat_ranges(0, lines.per_text),
            "set_id": lines.set_ids,
            "size": lines.sets.sizes,
        }
    yield tasks.as_slices(counts)


def _find_candidate_groups(
    texts_df: DataFrame,
    sets_df: DataFrame,
    levels: Broadcast,
    top_level: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return ``group`` and ``set_id`` rows such that any two matching sets share a group."""
    num_sets, num_words = sets_df.agg(
        F.count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    buckets = (
        1
        + (num_sets + num_words - threshold.least_overlap(num_words))
        // _ENTRIES_PER_BUCKET
    )
    build_postings = partial(
        _build_prefix_postings,
        threshold,
        DuplicateSetFilter(sets_df),
        levels,
        top_level,
        buckets,
    )
    postings_df = tasks.map_batches(
        texts_df.drop("doc_id"), build_postings, _POSTINGS_SCHEMA
    )
    groups_df = tasks.map_buckets(
        postings_df, partial(_filter_postings, threshold), "group bigint, set_id bigint"
    )
    with tasks.releasing_shuffles(texts_df.sparkSession):
        return materialize(groups_df.distinct(), "groups")


def _build_prefix_postings(
    threshold: JaccardThreshold,
    copies: DuplicateSetFilter,
    levels: Broadcast,
    top_level: int,
    buckets: int,
    batches,
) -> Iterator[tasks.Columns]:
    def get_levels(words):
        return levels.value[_counter_index(words, len(levels.value))]

    def assign_buckets(hashes, tier):
        return (hashes.view(np.int64) >> 32) % buckets * (_UNFILTERED_TIER + 1) + tier

    for chunk in tasks.iter_text_chunks(batches):
        lines = _LineWordSets(chunk)
        unique_idx = copies.originals(lines.set_ids, lines.row_keys)
        sizes = lines.sets.sizes[unique_idx]
        for tier, (min_size, max_size, bits) in enumerate(_BITMAP_TIERS):
            selected_idx = unique_idx[
                (sizes >= threshold.least_overlap(min_size)) & (sizes <= max_size)
            ]
            sets = lines.sets.take(selected_idx)
            set_ids = lines.set_ids[selected_idx]
            sets = prefix_filter.sort_by_frequency(sets, get_levels(sets.values))
            prefixes = sets.heads(sets.sizes - threshold.least_overlap(sets.sizes) + 1)
            words, set_idx, word_levels = (
                prefixes.values,
                prefixes.owners(),
                get_levels(prefixes.values),
            )

            posting_idx = np.flatnonzero((word_levels > 0) & (word_levels <= top_level))
            if len(posting_idx):
                yield tasks.pack(
                    assign_buckets(words[posting_idx], tier),
                    word=words[posting_idx].astype(np.uint32),
                    set_id=set_ids[set_idx[posting_idx]],
                    size=sets.sizes.astype(np.int32)[set_idx[posting_idx]],
                    position=prefixes.positions()[posting_idx].astype(np.int32),
                    bitmap=prefix_filter.build_parity_bitmaps(sets, bits).take(
                        set_idx[posting_idx], axis=0
                    ),
                )
            if len(hot_idx := np.flatnonzero(word_levels > top_level)):
                hot_set_ids = set_ids[set_idx[hot_idx]]
                hot_words = words[hot_idx].astype(np.uint32)
                yield tasks.pack(
                    assign_buckets(hot_set_ids, _UNFILTERED_TIER),
                    word=hot_words,
                    set_id=hot_set_ids,
                )


def _filter_postings(threshold: JaccardThreshold, entries: pa.Table) -> tasks.Columns:
    words = tasks.unpack(entries["word"], np.uint32)
    set_ids = tasks.unpack(entries["set_id"], np.int64)
    if entries["bitmap"].null_count:
        return {"group": words, "set_id": set_ids}
    sizes, positions = (
        tasks.unpack(entries[name], np.int32) for name in ("size", "position")
    )
    bitmaps = tasks.unpack(entries["bitmap"], np.uint64).reshape(len(words), -1)
    labels = prefix_filter.label_candidate_groups(
        threshold, words, sizes, positions, bitmaps
    )
    # Key each group by its minimum set id, so a group found in many posting lists is verified once.
    min_set_ids = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_set_ids, labels, set_ids)
    non_min_idx = np.flatnonzero(min_set_ids[labels] != set_ids)
    groups = min_set_ids[labels[non_min_idx]]
    unique_groups = np.unique(groups)
    return {
        "group": np.append(groups, unique_groups),
        "set_id": np.append(set_ids[non_min_idx], unique_groups),
    }


def _attach_line_tokens(
    groups_df: DataFrame, sets_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Join each group member to its set's ``first`` line and the ``tokens`` re-read from that line."""
    candidates_df = materialize(
        lookup_join(sets_df.drop("copies"), groups_df, "set_id", "inner"), "candidates"
    )
    bloom = BloomFilter(
        candidates_df.selectExpr("explode(array(row_key, row_key ^ set_id))")
    )

    def extract_tokens(chunk):
        lines = _LineWordSets(chunk.take(bloom.may_hold(chunk["row_key"].to_numpy())))
        keys, indices = np.unique(lines.row_keys ^ lines.set_ids, return_index=True)
        indices = indices[bloom.may_hold(keys)]
        join_keys = {
            "set_id": lines.set_ids[indices],
            "row_key": lines.row_keys[indices],
        }
        return {**join_keys, "tokens": lines.sets.take(indices).to_lists()}

    schema = "set_id bigint, row_key bigint, tokens array<bigint>"
    tokens_df = tasks.map_texts(texts_df.drop("doc_id"), extract_tokens, schema)
    members_df = tokens_df.join(
        candidates_df.hint("merge"), ["set_id", "row_key"]
    ).drop("row_key")
    return materialize(members_df, "members", wide_rows=True)


def _find_duplicate_sets(
    members_df: DataFrame, threshold: JaccardThreshold, block_weight: int
) -> DataFrame:
    """Return the ``set_id`` of each member that matches an earlier member in any of its groups.

    One earlier match is enough to mark a set as a duplicate. Groups spanning several blocks are
    therefore pruned by within-block comparisons first, and only the unmatched sets are compared
    with the full group. This keeps the cost of a large near-duplicate cluster close to a scan.
    """
    match_dfs = []

    def record_matches(tiles_df):
        matches_df = tiles.map_tiles(
            tiles_df, partial(_find_duplicates_in_batch, threshold), "set_id bigint"
        )
        match_dfs.append(materialize(matches_df, "matches"))
        return match_dfs[-1]

    oversized_df = tiles.find_oversized_groups(members_df, block_weight)
    matched_df = record_matches(tiles.build_diagonal_tiles(members_df, oversized_df))
    if oversized_df.isEmpty():
        return matched_df.distinct()
    unmatched_df = oversized_members_df = salted_lookup_join(
        members_df, oversized_df, "group", "left_semi"
    )
    while True:
        previous_count = unmatched_df.count()
        unmatched_df = lookup_join(unmatched_df, matched_df, "set_id", "left_anti")
        unmatched_df = materialize(unmatched_df, "unsettled", wide_rows=True)
        still_oversized_df = tiles.find_oversized_groups(unmatched_df, block_weight)
        if still_oversized_df.isEmpty() or 2 * unmatched_df.count() > previous_count:
            record_matches(
                tiles.build_cross_tiles(
                    unmatched_df, still_oversized_df, oversized_members_df, oversized_df
                )
            )
            return union_all(*match_dfs).distinct()
        matched_df = record_matches(
            tiles.build_diagonal_tiles(unmatched_df, still_oversized_df)
        )


def _find_duplicates_in_batch(
    threshold: JaccardThreshold, batch: pa.RecordBatch
) -> tasks.Columns:
    sort_keys = [
        np.asarray(field.cast(pa.int64()).fill_null(0))
        for field in batch["first"].flatten()
    ]
    rank = np.lexsort(sort_keys[::-1]).argsort()
    set_ids = batch["set_id"].to_numpy()
    is_duplicate = np.zeros(len(batch), bool)
    for left, right, matches in tiles.verify_tiles(batch, threshold):
        matches &= (rank[left, None] > rank[right]) & (
            set_ids[left, None] != set_ids[right]
        )
        is_duplicate[left] = matches.any(axis=1)
    return {"set_id": set_ids[is_duplicate]}


def _deduplicated_text() -> Column:
    def join_retained_lines(lines):
        retained_idx = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(retained_idx, lambda i: lines[i]), "\n")

    text = col("doc.text")
    return when(isnull("removed_lines"), text).otherwise(
        let(split(text, "\n"), join_retained_lines)
    )
