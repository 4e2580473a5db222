"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import pytest

from tallywatch.llm import jobs
from tallywatch.llm.decontamination import drop_contaminated, flag_contaminated
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_benchmark_df,
    connect_duckdb,
    make_documents_df,
    generate_prose,
)

QUESTION_TEMPLATE = (
    "{0} buys {3} of flour and gives {1} a bag of {4} to keep. "
    "How much does {2} have left after baking for {5} with {1}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Lena", "Tom", "12 kg", "3 kg", "2 hours"
)
PASSAGE = generate_prose(1, 70)
NULL_ID_PASSAGE = generate_prose(2, 20)
REWRITTEN_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Ann", "Émile", "Mary Ann", "1,250.5lb", "twenty-five lb", "6 days"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (7, PASSAGE),
    (3, None),
    (4, "too short"),
    (None, NULL_ID_PASSAGE),
]

CASES = [
    (ORIGINAL_QUESTION, "verbatim", [1]),
    (ORIGINAL_QUESTION.upper().replace(" ", " \n").replace(".", " —"), "verbatim", [1]),
    (ORIGINAL_QUESTION.lower(), "verbatim", [1]),
    (REWRITTEN_QUESTION, "reparameterised", [1]),
    (QUESTION_TEMPLATE.format("Ivo", "Uta", "Uta", "7 g", "1 g", "9 days"), None, []),
    (QUESTION_TEMPLATE.format("Ivo", "Uta", "Ivo", "7 g", "1 cup", "9 days"), None, []),
    (" ".join(PASSAGE.split()[20:33]), "verbatim", [2]),
    (" ".join(PASSAGE.split()[20:32]), None, []),
    (f"{PASSAGE} {ORIGINAL_QUESTION}", "verbatim", [1, 2]),
    (NULL_ID_PASSAGE, "verbatim", []),
    ("too short. How much does Tom have left?", None, []),
]


def test_flags_only_verbatim_copies_and_consistent_rewrites(spark, large_scale_plans):
    records = [
        (n, f"{generate_prose(50 + n, 30)} {case[0]} zzz")
        for n, case in enumerate(CASES)
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, records), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    expected = [(n, bool(match), match, ids) for n, (_, match, ids) in enumerate(CASES)]
    assert rows(flags_df, "doc_id", "contaminated", "match", "item_ids") == expected


def test_items_with_many_template_slots_are_matched_in_full(spark, large_scale_plans):
    distance_template = (
        "Tom ran {} km on Monday, {} {} on Tuesday and {} km on Friday. "
        "How far did {} run in total?"
    )
    numbers, other_numbers = (
        ", ".join(map(str, range(start, start + 20))) for start in (1, 41)
    )
    items = [
        (1, distance_template.format(5, 7, "km", 9, "Tom")),
        (2, "Add 5 kg, 7 kg, 9 kg, 4 kg"),
        (3, f"Sort {numbers} and name the largest"),
        (4, "Tom: 5 km, Lena: 7 km, Tom: 9 km"),
        (5, numbers),
    ]
    cases = [
        (distance_template.format(6, 8, "km", 11, "Tom"), [1], 1.0),
        (distance_template.format(6, 8, "km", 11, "Uta"), [], 0.0),
        (distance_template.format(6, 8, "miles", 11, "Tom"), [], 0.0),
        ("Add 1 lb, 2 lb, 3 lb, 8 lb", [2], 1.0),
        (f"Sort {other_numbers} and name the largest", [3], 1.0),
        (f"Sort {other_numbers} and stop", [3], 22 / 25),
        ("Ivo: 1 m, Uta: 2 m, Ivo: 3 m", [4], 1.0),
        (other_numbers, [], 0.0),
        (
            f"{other_numbers} {generate_prose(3, 30)} 1, 2, 3 and name the largest",
            [],
            0.0,
        ),
    ]
    records = [
        (n, f"{generate_prose(n, 30)} {case[0]} zzz") for n, case in enumerate(cases)
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, records), make_benchmark_df(spark, items)
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert rows(flags_df, "doc_id", "item_ids", "coverage") == expected


def test_drops_contaminated_rows_regardless_of_id_and_keeps_edge_cases(spark):
    long_text = f"{EDGE_CASE_ROWS[-1][1]} {PASSAGE}"
    contaminated = [
        (None, ORIGINAL_QUESTION),
        (9005, PASSAGE),
        (9005, PASSAGE),
        (1, long_text),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + contaminated)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs_df.dtypes and rows(clean_df) == rows(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    ("records", "items"), [([], BENCHMARK_ITEMS), ([(1, PASSAGE), (2, None)], [])]
)
def test_flags_nothing_when_corpus_or_benchmark_is_empty(spark, records, items):
    flags_df = flag_contaminated(
        make_documents_df(spark, records), make_benchmark_df(spark, items)
    )
    assert rows(flags_df, "doc_id", "contaminated") == [
        (doc_id, False) for doc_id, _ in records
    ]


def test_flagged_documents_match_sql_on_generated_corpus(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    expected = connect_duckdb(corpus_dir).sql(r"""WITH
        plain AS (SELECT doc_id, regexp_replace(lower(text), '\PL', '', 'g') t FROM documents),
        items AS (SELECT regexp_replace(lower(text), '\PL', '', 'g') item FROM benchmark)
        SELECT DISTINCT doc_id FROM plain JOIN items ON contains(t, item) ORDER BY 1""")
    flags_df = jobs.template_decontamination(spark, corpus_dir)
    assert rows(flags_df.where("contaminated"), "doc_id") == expected.fetchall()
