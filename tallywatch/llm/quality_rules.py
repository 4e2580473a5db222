"""Filter documents using two fixed rules and a learned decision list.

Statistics and rules are built-in Spark expressions, so no Python runs on the executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, isnull, struct, when

from tallywatch.llm.decision_list import DecisionList, learn_decision_list
from tallywatch.llm.documents import sample_labelled_documents, text_or_empty
from tallywatch.llm.text_statistics import RATIOS, build_ratio_columns, text_counts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options
) -> DecisionList:
    """Learn a decision list for documents that pass the fixed rules but have ``quality`` 0.

    Spark computes statistics for at most ``max_examples`` labelled documents, and only these are
    collected to the driver. Labels that are null, are not 0 or 1, or match no document are ignored.
    An id with multiple labels is low quality if the majority are 0. The decision list is empty if
    there are no low-quality examples.
    """
    stats_df = _compute_text_statistics(
        sample_labelled_documents(docs, labels, max_examples), "row_key", "quality"
    )
    columns = [col("quality"), *RATIOS]
    sample = (
        stats_df.where("NOT base_failed")
        .orderBy("row_key")
        .select(columns)
        .take(max_examples)
    )
    quality, *features = np.array(sample, np.float64).reshape(-1, len(columns)).T
    return learn_decision_list(dict(zip(RATIOS, features)), quality < 0.5, **options)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return one row per document with its statistics, ``kept`` flag and rejection reason.

    ``base_failed`` flags text with too few words or too many repeated words. For all other rows,
    ``rejected_by`` is the first matching learned rule. Null or empty text has zero counts and
    fails. Rows are evaluated on their text alone, so ids may be null or duplicated. Empty input
    returns no rows.
    """
    return _evaluate_rules(_compute_text_statistics(docs, "doc_id"), rules)


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass the quality rules, preserving all columns."""
    evaluated_df = _evaluate_rules(
        _compute_text_statistics(docs, struct("*").alias("doc")), rules
    )
    return evaluated_df.where("kept").select("doc.*")


def _compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    # Use a generator so Spark does not inline the counting into every expression that uses a count.
    counts_df = docs.select(
        *passthrough_cols, inline_outer(array(text_counts(text_or_empty())))
    )
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    return counts_df.withColumns({**build_ratio_columns(), "base_failed": base_failed})


def _evaluate_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    base_passed = ~col("base_failed")
    evaluated_df = stats_df.withColumn(
        "rejected_by", when(base_passed, rules.first_match())
    )
    return evaluated_df.withColumn("kept", base_passed & isnull("rejected_by"))
