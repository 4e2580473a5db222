"""Tests for the document and line set-similarity joins against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallywatch.definitions import get_job_sql
from tallywatch.llm import jobs
from tallywatch.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    link_documents,
)
from tallywatch.llm.kernels.overlaps import JaccardThreshold
from tallywatch.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tallywatch.llm.tiles import map_tiles
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_duckdb,
    make_documents_df,
    replace_random_words,
    generate_prose,
    split_words,
)


def is_near_duplicate(a: set, b: set) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= 80 * (len(a) + len(b) - overlap)


def make_near_duplicates() -> list[tuple]:
    """Build clusters of varied sizes around the threshold, a long chain and a shared passage."""
    texts = ["one", "ONE", "one two", "two one", "a b c d e f g h", "a b c d e f g h i"]
    for seed, length in enumerate([6, 12, 25, 50, 120, 400]):
        base = generate_prose(seed, length, per_line=1000)
        texts += [
            base,
            f"{base} more",
            *(replace_random_words(base, 1 + n % 4, n) for n in range(9)),
        ]
    texts += [
        replace_random_words(generate_prose(50, 110, per_line=1000), n % 3, n)
        for n in range(70)
    ]
    chain_words = generate_prose(60, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        f"{generate_prose(70, 60)} {generate_prose(100 + n, n)}" for n in range(1, 25)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def brute_force_links(records: list[tuple]) -> Counter:
    shingles = []
    for words in (split_words(text) for _, text in records):
        shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    indices = range(len(shingles))
    neighbors = [
        {j for j in indices if j != i and is_near_duplicate(shingles[i], shingles[j])}
        for i in indices
    ]
    expected = Counter()
    for index, (doc_id, _) in enumerate(records):
        component = [index]
        for member in component:
            component += neighbors[member] - set(component)
        min_doc_id = min(
            {records[member][0] for member in component} - {None}, default=None
        )
        expected[doc_id, len(shingles[index]), min_doc_id, len(neighbors[index])] += 1
    return expected


def brute_force_lines(records: list[tuple]) -> Counter:
    seen, results = [], {}
    for doc_id, text in sorted(
        set(records), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            words = set(split_words(line))
            is_duplicate = any(
                is_near_duplicate(words, seen_words) for seen_words in seen
            )
            (removed_indices if is_duplicate else kept_lines).append(
                index if is_duplicate else line
            )
            seen.append(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(removed_indices),
            tuple(removed_indices),
        )
    return Counter(results[record] for record in records)


def as_counter(df) -> Counter:
    return Counter((*row[:-1], tuple(row[-1])) for row in rows(df))


@pytest.mark.parametrize("boundary", [0, 100, 4096])
def test_links_match_brute_force_across_size_boundaries_with_many_tiles(
    spark, large_scale_plans, monkeypatch, boundary
):
    monkeypatch.setattr("tallywatch.llm.jaccard_join._SHINGLES_PER_BUCKET", 3000)
    monkeypatch.setattr("tallywatch.llm.summaries._MAX_COPIED_SETS", 1)
    records = make_near_duplicates()
    linked_df = link_documents(
        make_documents_df(spark, records), boundary=boundary, block_weight=3000
    )
    assert Counter(rows(linked_df.drop("is_first", "row_key"))) == brute_force_links(
        records
    )


def test_links_match_brute_force_with_edge_case_rows(spark):
    longest_text = EDGE_CASE_ROWS[-1][1]
    records = [
        *make_near_duplicates(),
        *EDGE_CASE_ROWS,
        (None, "one"),
        (9100, replace_random_words(longest_text, 900, 1)),
    ]
    linked_df = link_documents(make_documents_df(spark, records))
    assert Counter(rows(linked_df.drop("is_first", "row_key"))) == brute_force_links(
        records
    )


def test_links_large_near_duplicate_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    def map_tiles_spy(tiled_df, *args):
        tile_pairs_df = tiled_df.groupBy("tile").agg(
            expr("count_if(is_left) * count_if(is_right) pairs")
        )
        pair_counts.append(tile_pairs_df.agg(F.sum("pairs")).first()[0])
        return map_tiles(tiled_df, *args)

    pair_counts = []
    base = generate_prose(80, 150, per_line=1000)
    monkeypatch.setattr("tallywatch.llm.tiles.map_tiles", map_tiles_spy)
    records = [
        (n, replace_random_words(base, 3 if n < 3 else 1, n)) for n in range(400)
    ]
    linked_df = link_documents(make_documents_df(spark, records), block_weight=5000)
    assert Counter(rows(linked_df.drop("is_first", "row_key"))) == brute_force_links(
        records
    )
    assert pair_counts[0] < 30 * len(records)


def test_size_boundary_increases_with_posting_list_scan_cost(spark):
    def compute_boundary(posting_list_length):
        size_stats = [
            (5 * prefix, prefix, posting_list_length * prefix)
            for prefix in range(1, 60)
        ]
        sets_df = spark.createDataFrame(
            size_stats, "size bigint, prefix int, scan_cost bigint"
        )
        return choose_size_boundary(sets_df, JaccardThreshold(0.8))

    assert 0 < compute_boundary(2) < compute_boundary(16) < 295


def test_jaccard_join_matches_sql_on_generated_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    expected = (
        connect_duckdb(corpus_dir)
        .sql(get_job_sql("size_aware_jaccard_join"))
        .fetchall()
    )
    assert rows(jobs.size_aware_jaccard_join(spark, corpus_dir)) == sorted(expected)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 30)
    docs_df = make_documents_df(
        spark,
        [
            (5, text),
            (3, f"{text} more"),
            (None, text),
            (7, other_text),
            (7, other_text),
            (8, ""),
            (9, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id", "row_key") == [
        (doc_id, "extra") for doc_id in (3, 7, 8, 9)
    ]


def make_similar_lines() -> list[tuple]:
    """Build documents with near-threshold lines in each size tier and many frequent-word lines."""
    rng, lines = random.Random(1), [
        "",
        " ",
        "a b c d",
        "D C B A A",
        "a b c d e",
        "a b c",
    ]
    for seed, length in enumerate([5, 10, 40, 165, 180, 470, 2500]):
        words = generate_prose(seed, length, per_line=9999).split(" ")
        lines += [
            " ".join(words[: length * percent // 100]) for percent in (100, 88, 80, 62)
        ]
        lines += [
            replace_random_words(" ".join(words), length * n // 20, n) for n in range(7)
        ]
    lines += [
        " ".join(rng.sample("abcdefghijklm", rng.randint(7, 11))) for _ in range(250)
    ]
    rng.shuffle(lines)
    return [
        (start * 7 % 499, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 3)
    ]


def test_removes_later_near_duplicate_lines_with_edge_case_rows(spark):
    records = [
        *make_similar_lines(),
        *EDGE_CASE_ROWS,
        (9100, replace_random_words(EDGE_CASE_ROWS[-1][1], 900, 1)),
    ]
    assert as_counter(
        dedup_lines(make_documents_df(spark, records))
    ) == brute_force_lines(records)


def test_tiling_long_posting_lists_does_not_change_line_dedup(
    spark, large_scale_plans, monkeypatch
):
    monkeypatch.setattr("tallywatch.llm.line_dedup._ENTRIES_PER_BUCKET", 1000)
    records = make_similar_lines()
    limits = {"counters": 5000, "longest_list": 30, "block_weight": 2500}
    deduped_df = dedup_lines(make_documents_df(spark, records), **limits)
    assert as_counter(deduped_df) == brute_force_lines(records)


def test_line_dedup_matches_brute_force_on_generated_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    records = (
        connect_duckdb(corpus_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert as_counter(jobs.similar_line_dedup(spark, corpus_dir)) == brute_force_lines(
        records
    )


def test_line_dedup_drops_emptied_documents_and_updates_n_chars(spark):
    records = [(1, "a b\nc d"), (2, "c d\n\na b"), (3, "é\nB A"), (4, " "), (5, None)]
    docs_df = make_documents_df(spark, records).selectExpr("*", "99L AS n_chars")
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, "a b\nc d", 99), (3, "é", 1), (4, " ", 99), (5, None, 99)]
    assert rows(deduped_df, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize("operator", [link_documents, dedup_lines])
@pytest.mark.parametrize("records", [[], [(None, None), (1, " ")]])
def test_preserves_row_count_for_empty_or_blank_input(spark, operator, records):
    assert len(operator(make_documents_df(spark, records)).collect()) == len(records)
