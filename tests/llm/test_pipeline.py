"""End-to-end tests that run the corpus pipeline stages in sequence."""

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallywatch.llm.tokenizing import default_tokenizer_file
from tallywatch.sources import materialize
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_benchmark_df,
    token_ids_crc32,
    make_documents_df,
    generate_low_quality_text,
    make_labels_df,
    generate_prose,
)

FOOTER = generate_prose(500, 10)
ITEM = generate_prose(501, 30, per_line=30)
CLEAN_RECORDS = [(n, generate_prose(n, 120)) for n in range(20)]
RECORDS = [
    *CLEAN_RECORDS,
    *((n, generate_low_quality_text(n)) for n in range(20, 38)),
    (40, f"{generate_prose(40, 50)}\n{FOOTER}"),
    (41, f"{generate_prose(41, 50)}\n{FOOTER}"),
    (42, CLEAN_RECORDS[0][1]),
    (43, CLEAN_RECORDS[1][1].replace("\n", " ")),
    (44, f"{generate_prose(44, 50)} {ITEM}"),
    *EDGE_CASE_ROWS,
]


def write_corpus(spark, corpus_dir, records: list[tuple]) -> str:
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    tables = {
        "documents": make_documents_df(spark, records).withColumns(metadata_cols),
        "labels": make_labels_df(spark, [(n, int(n < 20)) for n in range(35)]),
        "benchmark": make_benchmark_df(spark, [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, RECORDS)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df, dropped_ids[name] = output_df, [
            doc_id for (doc_id,) in rows(dropped_df)
        ]

    assert dropped_ids == {
        "quality_rules": [None, -7, *range(20, 38), 9001, 9002, 9003, 9007],
        "line_dedup": [42],
        "near_duplicates": [43, 9005],
        "decontamination": [44],
    }
    body = generate_prose(41, 50)
    assert rows(docs_df.where("doc_id = 41"), "text", "n_chars") == [(body, len(body))]
    packed_df = corpus_pipeline.packing(spark, docs_df, corpus_dir)
    assert rows(packed_df.where("piece = 0"), "doc_id") == rows(docs_df, "doc_id")


@pytest.mark.parametrize("count", [0, 2])
def test_full_pipeline_packs_cleaned_text(spark, tmp_path, count):
    records = [(n, f"{generate_prose(n, 50)}\n{FOOTER}") for n in range(count)]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, records))
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = [f"{generate_prose(0, 50)}\n{FOOTER}", generate_prose(1, 50)][:count]
    expected = [
        (n, token_ids_crc32([*tokenizer.encode(text).ids, 0]))
        for n, text in enumerate(texts)
    ]
    assert rows(packed_df, "doc_id", "ids_crc32") == expected
