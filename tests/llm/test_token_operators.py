"""Tests for the token archive, separator scan and sequence packing."""

from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.errors import PySparkException, PythonException
from tokenizers import Tokenizer

from tallywatch.llm import jobs
from tallywatch.llm.packing import assemble_sequences, pack_documents
from tallywatch.llm.separator_scan import count_document_tokens, list_token_files
from tallywatch.llm.token_archive import read_archive, write_archive
from tallywatch.llm.tokenizing import DocumentTokenizer, default_tokenizer_file
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_duckdb,
    token_ids_crc32,
    make_documents_df,
    generate_prose,
)

RECORDS = [
    (doc_id * 37 % 101, generate_prose(doc_id, doc_id * 3)) for doc_id in range(60)
] + EDGE_CASE_ROWS


def encode_records(records: list[tuple], eos_token_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in records], add_special_tokens=False
    )
    return [
        (doc_id, (*encoding.ids, eos_token_id))
        for (doc_id, _), encoding in zip(records, encodings)
    ]


def test_archive_round_trips_all_rows_in_doc_id_order(
    spark, tmp_path, large_scale_plans
):
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        make_documents_df(spark, RECORDS), DocumentTokenizer(spark, 2), archive_dir
    )
    archive_rows = rows(
        read_archive(spark, archive_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
        "ids",
    )
    start_offsets, doc_ids, lengths, checksums, token_id_lists = zip(*archive_rows)

    assert Counter(zip(doc_ids, map(tuple, token_id_lists))) == Counter(
        encode_records(RECORDS, 2)
    )
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert start_offsets == (0, *accumulate(lengths[:-1]))
    assert list(zip(lengths, checksums)) == [
        (len(token_ids), token_ids_crc32(token_ids)) for token_ids in token_id_lists
    ]
    filtered_df = read_archive(spark, archive_dir, doc_ids=(9002, 9003))
    assert rows(filtered_df, "start", "doc_id") == [
        row[:2] for row in archive_rows if row[1] in (9002, 9003)
    ]


@pytest.mark.parametrize("damaged", ["shards/*.rans", "frequencies.bin"])
def test_corrupt_archive_fails_checksum_validation(spark, tmp_path, damaged):
    original_dir = tmp_path / "original"
    corrupt_dir = tmp_path / "copy"
    write_archive(
        make_documents_df(spark, RECORDS[:9]),
        DocumentTokenizer(spark, 2),
        str(original_dir),
    )
    for file in filter(lambda path: path.is_file(), original_dir.rglob("[!.]*")):
        content = file.read_bytes()
        target = corrupt_dir / file.relative_to(original_dir)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(
            content[:-4] + b"\x01\0\0\0" if file.match(damaged) else content
        )
    with pytest.raises(PythonException, match="CorruptArchive.*checksum"):
        read_archive(spark, str(corrupt_dir)).collect()


def test_empty_archive_has_no_rows_and_is_not_overwritten(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        DocumentTokenizer(spark, 2),
        str(tmp_path),
    )
    write_archive(*write_args)
    assert read_archive(spark, str(tmp_path)).collect() == []
    pytest.raises(FileExistsError, write_archive, *write_args)


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "tail"), [("<u2", 7, [5] * 20), (">u4", 64, [])]
)
def test_scan_handles_documents_spanning_blocks_and_files(
    spark, tmp_path, large_scale_plans, dtype, block_tokens, tail
):
    lengths = [1, 1, 5, 7, 7, 300, 2, 1, 14, 64, 3]
    token_stream = [
        token for length in lengths for token in [9 << 8] * (length - 1) + [9]
    ] + tail
    for index, part in enumerate(
        np.split(np.array(token_stream, dtype), [14, 14, 100, 101, 330])
    ):
        part.tofile(tmp_path / f"part {index}.bin")
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        spark.sql("VALUES (NULL, 8), ('file:/missing', NULL)")
    )
    files_df = files_df.selectExpr("*", "1 AS block", "2 AS n_tokens")

    expected_lengths = lengths + [len(tail)] * bool(tail)
    expected = [
        (n, sum(expected_lengths[:n]), length, n < len(lengths))
        for n, length in enumerate(expected_lengths)
    ]
    assert rows(count_document_tokens(files_df, 9, dtype, block_tokens)) == expected


def test_scan_with_no_files_no_separators_or_truncated_file(spark, tmp_path):
    (tmp_path / "tokens.bin").write_bytes(bytes(6))
    files_df = list_token_files(spark, str(tmp_path))
    assert rows(count_document_tokens(files_df.limit(0), 9)) == []
    assert rows(count_document_tokens(files_df, 9)) == [(0, 0, 3, False)]
    with pytest.raises(PySparkException, match="middle of a token"):
        count_document_tokens(files_df, 9, "<u4")


def test_packed_chunks_cover_documents_and_fill_sequences_contiguously(
    spark, large_scale_plans
):
    max_seq_length = 512
    tokenizer = DocumentTokenizer(spark, 0)
    records = RECORDS + [(200 + count, " a" * count) for count in (510, 511, 512, 1023)]
    packed_df = pack_documents(
        make_documents_df(spark, records), tokenizer, max_seq_length, with_ids=True
    )
    actual = rows(
        packed_df,
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )

    expected, tokens_by_checksum = Counter(), {}
    for doc_id, token_ids in encode_records(records, 0):
        bounds = [
            0,
            *range(
                len(token_ids) % max_seq_length or max_seq_length,
                len(token_ids) + 1,
                max_seq_length,
            ),
        ]
        for chunk_index, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected[
                doc_id,
                chunk_index,
                start,
                end - start,
                token_ids_crc32(token_ids[start:end]),
            ] += 1
            tokens_by_checksum[token_ids_crc32(token_ids[start:end])] = token_ids[
                start:end
            ]
    assert Counter(row[2:] for row in actual) == expected

    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    for sequence_id, chunks in groupby(actual, lambda row: row[0]):
        token_ids = []
        for _, offset, *_, checksum in chunks:
            assert offset == len(token_ids)
            token_ids += tokens_by_checksum[checksum]
        assert token_ids == sequences[sequence_id] and len(token_ids) <= max_seq_length


def test_packing_is_independent_of_row_order_and_handles_empty_input(spark):
    tokenizer = DocumentTokenizer(spark, 0)
    records = [(n, " a" * (n % 5)) for n in range(40)]
    original_df = make_documents_df(spark, records)
    reversed_df = make_documents_df(spark, records[::-1])
    assert rows(pack_documents(original_df, tokenizer, 8)) == rows(
        pack_documents(reversed_df, tokenizer, 8)
    )
    assert pack_documents(make_documents_df(spark, []), tokenizer).collect() == []


def test_token_jobs_on_generated_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    encoded_records = encode_records(
        connect_duckdb(corpus_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall(),
        2,
    )
    offsets = [0, *accumulate(len(token_ids) for _, token_ids in encoded_records)]
    expected = [
        (doc_id, offset, len(token_ids), token_ids_crc32(token_ids))
        for (doc_id, token_ids), offset in zip(encoded_records, offsets)
    ]
    assert rows(jobs.rans_token_archive(spark, corpus_dir)) == expected

    sequence_lengths = rows(
        jobs.best_two_fit_packing(spark, corpus_dir)
        .groupBy("sequence_id")
        .sum("length")
    )
    assert sum(length for _, length in sequence_lengths) == offsets[-1]
    assert len(sequence_lengths) <= offsets[-1] / 2048 + 2
