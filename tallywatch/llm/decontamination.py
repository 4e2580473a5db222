"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Items and documents are both tokenized into two views: verbatim, and as a template with typed slots.
A join on the hashes of the items' seed windows generates candidate pairs, which are then matched on
all remaining windows. Windows with the same offset between item and document form an alignment,
which is valid only if it includes some literal wording and its slots are filled consistently.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    expr,
    flatten,
    make_valid_utf8,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallywatch.llm import tasks
from tallywatch.llm.documents import (
    select_keyed_texts,
    text_or_empty,
    drop_flagged_documents,
)
from tallywatch.llm.kernels.templates import NUMBER, TokenView, build_token_views
from tallywatch.llm.summaries import BloomFilter
from tallywatch.operators.joins import lookup_join, salted_lookup_join
from tallywatch.sources import materialize, temporary_tables

_WINDOW_SCHEMA = "window bigint, position int, slots array<bigint>"
_ITEM_WINDOWS_SCHEMA = (
    "item_id bigint, item_key bigint, length int, is_template boolean, is_anchor boolean, "
    f"is_seed boolean, {_WINDOW_SCHEMA}"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 6,
    verbatim_share: float = 0.5,
    verbatim_run: int = 13,
    template_share: float = 0.7,
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the item's ``coverage``.

    Coverage is the fraction of the item's tokens within shared windows of ``width`` tokens. A leak
    ``is_verbatim`` if the document contains ``verbatim_share`` of the item as written, or a run of
    ``verbatim_run`` tokens, ignoring case, punctuation and whitespace. Otherwise it must cover
    ``template_share`` of the template, with names and units substituted one-to-one. Numbers may
    change freely, since two equal numbers in a question are often unrelated.

    Null or empty texts and items shorter than ``width`` tokens never match. Items are deduplicated
    by text and reported under their minimum ``item_id``. Ids may be null or duplicated; rows with
    the same id and text produce one row per item. If either input is empty, the result is empty.
    """
    item_id = F.min(col("item_id").cast("bigint")).alias("item_id")
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(item_id)
    items = items.withColumn("item_key", xxhash64("text"))
    with temporary_tables(docs.sparkSession) as persist_result:
        item_windows = _extract_windows(
            items,
            partial(_extract_item_windows, width, template_share),
            _ITEM_WINDOWS_SCHEMA,
        )
        item_windows = materialize(item_windows, "item-windows")
        describe = partial(
            _extract_document_windows, width, BloomFilter(item_windows.select("window"))
        )
        doc_windows = _extract_windows(
            select_keyed_texts(docs),
            describe,
            f"doc_id bigint, row_key bigint, {_WINDOW_SCHEMA}",
        )
        doc_windows = doc_windows.withColumnsRenamed(
            {"position": "doc_position", "slots": "doc_slots"}
        )
        matches = _find_shared_windows(
            materialize(doc_windows, "document-windows"), item_windows
        )

        pair_keys = "doc_id", "row_key", "item_id", "item_key"
        alignments = _find_consistent_alignments(
            matches, pair_keys, width, verbatim_run
        )
        covered_count = size(array_distinct(flatten(collect_set("covered"))))
        per_view = alignments.groupBy(*pair_keys, "is_template", "length").agg(
            (covered_count / col("length")).alias("coverage"),
            bool_or("has_run").alias("has_run"),
        )
        coverage = col("coverage")
        is_template = col("is_template")
        is_verbatim = (coverage >= verbatim_share) | col("has_run")
        leaks = per_view.where(
            when(is_template, coverage >= template_share).otherwise(is_verbatim)
        )
        aggregates = bool_or(~is_template).alias("is_verbatim"), F.max(coverage).alias(
            "coverage"
        )
        return persist_result(
            leaks.groupBy(*pair_keys).agg(*aggregates).drop("item_key"), "leaks"
        )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag and the matching ``item_ids``."""
    per_document = (
        find_leaks(docs, benchmark, **options)
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            when(bool_or("is_verbatim"), "verbatim")
            .otherwise("reparameterised")
            .alias("match"),
        )
    )
    joined = lookup_join(
        select_keyed_texts(docs).drop("text"),
        materialize(per_document, "flags"),
        "row_key",
    )
    return joined.selectExpr(
        "doc_id",
        "match IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0) AS coverage",
        "match",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all columns."""
    return drop_flagged_documents(docs, find_leaks(docs, benchmark, **options))


def _extract_windows(
    df: DataFrame, describe: Callable[[TokenView], dict], schema: str
) -> DataFrame:
    sanitized = df.withColumn("text", make_valid_utf8("text"))
    return tasks.map_batches(
        sanitized, partial(_generate_window_batches, describe), schema
    )


def _generate_window_batches(
    describe: Callable[[TokenView], dict], batches
) -> Iterator[tasks.Columns]:
    for chunk in tasks.iter_text_chunks(batches):
        for windows in map(describe, build_token_views(chunk["text"])):
            source_rows = chunk.drop_columns("text").take(windows["row"])
            yield {
                **dict(zip(source_rows.column_names, source_rows.columns)),
                **windows,
            }


def _extract_item_windows(width: int, share: float, view: TokenView) -> dict:
    hashes = view.hash_windows(width)
    windows = view.describe(np.arange(len(hashes)), width)
    return {
        **windows,
        **view.roles(windows, width, share),
        "window": hashes[windows["start"]],
    }


def _extract_document_windows(width: int, bloom: BloomFilter, view: TokenView) -> dict:
    hashes = view.hash_windows(width)
    windows = view.describe(bloom.may_hold(hashes), width)
    return {**windows, "window": hashes[windows["start"]]}


def _find_shared_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return all shared windows for document-item pairs that share at least one seed window."""
    seed_matches = salted_lookup_join(
        doc_windows, item_windows.where("is_seed"), "window", "inner"
    )
    non_seeds = item_windows.where("NOT is_seed")
    if non_seeds.isEmpty():
        return seed_matches
    pairs = materialize(
        seed_matches.where("is_template").select("row_key", "item_key").distinct(),
        "pairs",
    )
    candidates = materialize(
        salted_lookup_join(pairs, non_seeds, "item_key", "inner"), "sought-windows"
    )
    return seed_matches.unionByName(
        salted_lookup_join(doc_windows, candidates, ["row_key", "window"], "inner")
    )


def _find_consistent_alignments(
    matches: DataFrame, pair_keys: tuple[str, ...], width: int, min_run_length: int
) -> DataFrame:
    """Return the item tokens ``covered`` by each alignment. Item length bounds its window count."""
    shift = (col("doc_position") - col("position")).alias("shift")
    substitutions = expr(
        f"filter(arrays_zip(slots, doc_slots), slot -> (slot.slots & 3) > {NUMBER})"
    )
    alignments = matches.groupBy(*pair_keys, "is_template", "length", shift).agg(
        sort_array(collect_set("position")).alias("starts"),
        array_distinct(flatten(collect_set(substitutions))).alias("fillings"),
        bool_or("is_anchor").alias("is_anchored"),
    )
    is_one_to_one = (
        "size(fillings) = size(array_distinct(fillings.slots))"
        " AND size(fillings) = size(array_distinct(fillings.doc_slots))"
    )
    lookahead = max(min_run_length - width, 0)
    return alignments.where(f"is_anchored AND {is_one_to_one}").selectExpr(
        *pair_keys,
        "is_template",
        "length",
        f"array_distinct(flatten(transform(starts, at -> sequence(at, at + {width - 1})))) covered",
        f"size(filter(starts, (at, i) -> get(starts, i + {lookahead}) = at + {lookahead})) > 0 has_run",
    )
