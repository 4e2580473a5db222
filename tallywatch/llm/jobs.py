"""Jobs that run each operator with its production settings on a folder of Parquet tables.

The folder contains ``documents.parquet`` (doc_id, text) and, for the jobs that need them,
``labels.parquet`` (doc_id, quality) and ``benchmark.parquet`` (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywatch.llm.class_model import score_texts, train_class_model
from tallywatch.llm.decontamination import flag_contaminated
from tallywatch.llm.documents import in_fold, read_table
from tallywatch.llm.jaccard_join import link_documents
from tallywatch.llm.line_dedup import dedup_lines
from tallywatch.llm.neighbour_voting import fit_neighbour_model, score_quality
from tallywatch.llm.packing import pack_documents
from tallywatch.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tallywatch.llm.surrogates import replace_entities
from tallywatch.llm.token_archive import read_archive, write_archive
from tallywatch.llm.tokenizing import DocumentTokenizer
from tallywatch.sources import scratch_folder

# Makes trial runs reproducible. This key is public, so use your own secret key for real data.
TRIAL_KEY = "trial key"


def neighbour_vote_quality(
    spark: SparkSession, corpus: str, cutoff: float = 0.3
) -> DataFrame:
    """Score every document's quality, excluding the ``held_out`` fold (one of five) from training."""
    docs = read_table(spark, corpus, "documents")
    held_out = in_fold(5, 0)
    model = fit_neighbour_model(
        docs, read_table(spark, corpus, "labels").where(~held_out)
    )
    predicted = (col("score") >= cutoff).cast("int").alias("predicted")
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def template_decontamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def rans_token_archive(
    spark: SparkSession,
    corpus: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Archive all token ids, with EOS id 2 after each document, and read the archive back."""
    folder = output or scratch_folder(spark, "token-archive")
    tokenizer = DocumentTokenizer(spark, end_id=2, file=tokenizer_file)
    write_archive(read_table(spark, corpus, "documents"), tokenizer, folder)
    return read_archive(spark, folder, with_ids=False)


def size_aware_jaccard_join(spark: SparkSession, corpus: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return link_documents(read_table(spark, corpus, "documents")).drop(
        "is_first", "row_key"
    )


def class_bigram_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with a model trained on all but the ``held_out`` fold (one of seven)."""
    docs = read_table(spark, corpus, "documents")
    held_out = in_fold(7, 2)
    model = train_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def pii_surrogates(spark: SparkSession, corpus: str, key: str = TRIAL_KEY) -> DataFrame:
    """Replace PII and credentials in every document with surrogate values."""
    return replace_entities(read_table(spark, corpus, "documents"), key)


def decision_list_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Learn quality rules from the labels and report whether each document passes them."""
    docs = read_table(spark, corpus, "documents")
    rules = learn_quality_rules(docs, read_table(spark, corpus, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "rejected_by"
    return apply_quality_rules(docs, rules).select("doc_id", *count_cols, *result_cols)


def similar_line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove each line that has a Jaccard similarity of at least 0.8 to an earlier line."""
    return dedup_lines(read_table(spark, corpus, "documents"))


def best_two_fit_packing(
    spark: SparkSession, corpus: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents, with EOS id 0 after each, into sequences of at most 2,048 tokens."""
    tokenizer = DocumentTokenizer(spark, end_id=0, file=tokenizer_file)
    return pack_documents(read_table(spark, corpus, "documents"), tokenizer)
