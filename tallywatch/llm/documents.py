"""Helpers for reading documents, deriving row keys and applying operator results to them."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallywatch.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Hash id and text into a key that distinguishes documents even with null or duplicate ids."""
    return xxhash64(col("doc_id").cast("bigint"), text_or_empty())


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the operator input columns: ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text"), *extra_cols)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as :func:`select_texts`, plus each document's ``row_key``."""
    return select_texts(docs, row_key().alias("row_key"))


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Build a struct that sorts by ``doc_id`` (nulls last), then ``row_key``, then ``tiebreakers``."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", *tiebreakers)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Wrap each row in a ``doc`` struct and join ``findings``, which must be unique by ``row_key``.

    Findings grow with the corpus and contain arrays that are far larger in memory than on disk, so
    they are never broadcast.
    """
    return _wrap_rows_in_struct(docs).join(findings.hint("merge"), "row_key", how)


def drop_flagged_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in the materialized ``findings``, preserving all columns."""
    unflagged = lookup_join(
        _wrap_rows_in_struct(docs), findings.select("row_key"), "row_key", "left_anti"
    )
    return unflagged.select("doc.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``row_key``, ``text`` and ``quality`` for a sample of up to ``max_rows`` labelled ids.

    Ids are sampled by hash. An id's quality is the mean of its labels, ignoring values other than
    0 and 1. Documents may have duplicate ids, so apply another limit before collecting the result.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("quality").cast("double").isin(0, 1)
    )
    per_id = valid_labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("quality")
    )
    sampled_labels = per_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return labelled.select(row_key().alias("row_key"), "text", "quality")


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the document columns in a ``doc`` struct to avoid name collisions, and add ``row_key``."""
    return docs.select(struct("*").alias("doc"), row_key().alias("row_key"))
