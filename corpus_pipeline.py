"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory that
contains the other tables. All but the last stage return the remaining documents with their input
columns. See the operators' docstrings for how they handle nulls, ties and duplicate rows. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.llm.decontamination import drop_contaminated
from tallywatch.llm.documents import read_table
from tallywatch.llm.jaccard_join import drop_near_duplicates
from tallywatch.llm.line_dedup import drop_duplicate_lines
from tallywatch.llm.packing import pack_documents
from tallywatch.llm.quality_rules import drop_rejected, learn_quality_rules
from tallywatch.llm.tokenizing import DocumentTokenizer
from tallywatch.sources import materialize, temporary_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive, or that a learned rule rejects."""
    return drop_rejected(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that this leaves with no words."""
    return drop_duplicate_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, and all documents with no words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents (EOS id 0) into sequences of up to 2,048 tokens; one row per document piece."""
    return pack_documents(docs, DocumentTokenizer(spark, end_id=0))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_tables(spark) as persist_result:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, wide_rows=True)
        return persist_result(last_stage(spark, docs, sf_dir), last_name)
