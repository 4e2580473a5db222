"""Tests that compare each job's full output with results calculated by hand from its definition."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from tallywatch import jobs
from tests.builders import (
    alert,
    evaluation,
    payment,
    result,
    rule_version,
    segments,
    write_warehouse,
)
from tests.compare import assert_same_rows, rows
from tests.worked_case import WORKED_CASE_TABLES

AUG_10 = date(2026, 8, 10)
AUG_17 = date(2026, 8, 17)
parse_ts = datetime.fromisoformat
NOON = parse_ts("2026-08-12 12:00")
SUNDAY_NIGHT = parse_ts("2026-08-16 23:59:59")
FIRST_AND_LAST_TS = parse_ts("2026-08-10"), parse_ts("2026-08-19")

WORKED_CASE_EXPECTED_ROWS = {
    "weekly_alert_section": [(AUG_10, 1, "Aug 10", 25.0, 50.0, 0.0, 4, 1, 1, 10000)],
    "weekly_segment_section": [
        (AUG_10, 1, "Aug 10", 2, 2, 1, 1, 10000, 1, 1, 0, 0, 0, 1, 2, 0, 0)
    ],
    "fraud_trend_section": [(AUG_10, 1, "Aug 10", 0.8929, 50.0, 0.0)],
    "top_rules_section": [
        (AUG_10, "V1", 1, "Aug 10", "Rule V1", 3, 3, 0, 1, True),
        (AUG_10, "R1", 2, "Aug 10", None, 2, 1, 1, 2, False),
        (AUG_10, "R1,R2", 3, "Aug 10", None, 1, 0, 0, 1, False),
        (AUG_17, "V1", 4, "Aug 17", "Rule V1", 2, 2, 0, 1, True),
    ],
    "publish_checks": [
        (date(2025, 11, 17), "core_rows", 0, False, False),
        (date(2025, 11, 17), "targets", 1, True, False),
        (date(2026, 8, 19), "core_rows", 4, True, True),
        (date(2026, 8, 19), "targets", 1, True, True),
        (date(2027, 1, 4), "core_rows", 0, False, False),
        (date(2027, 1, 4), "targets", 1, True, False),
    ],
    "payload_health": [
        (date(2026, 8, 12), 5, 0, 0, 0, 7, 1, 5, 0),
        (AUG_17, 1, 0, 0, 0, 2, 0, 2, 0),
    ],
    "evaluation_coverage": [
        (AUG_10, "evaluated", 4, 4, 5, 2),
        (AUG_10, "not_evaluated", 4, 4, 0, 0),
        (AUG_10, "unknown_txn", 1, 0, 1, 1),
        (AUG_17, "not_evaluated", 1, 1, 0, 0),
    ],
    "hit_count_reconciliation": [
        (AUG_10, "same_week", 1, 1),
        (AUG_10, "other_type", 1, 1),
        (AUG_10, "unknown_txn", 1, 1),
        (AUG_17, "other_week", 2, 1),
    ],
    "outcome_flag_audit": [
        (AUG_10, 4, 0, 0, 0, 0, 1, 1, 25.0),
        (AUG_17, 1, 0, 0, 0, 0, 0, 0, 0.0),
    ],
    "unlisted_rule_audit": [
        ("R1", "unknown", 8, 0, *FIRST_AND_LAST_TS),
        ("R2", "unknown", 1, 0, NOON, NOON),
    ],
    "verification_rules": [("V1", 1, 1)],
    "verification_hits": [
        *[
            (parse_ts("2026-08-12"), txn_id, "V1", "Rule V1")
            for txn_id in ("t5", "t7", "t404")
        ],
        *[(parse_ts("2026-08-17"), "t2", "V1", "Rule V1")] * 2,
    ],
    "rule_week_stats": [
        (AUG_10, "R1", None, 2, 1, 1, 2, 3),
        (AUG_10, "R1,R2", None, 1, 0, 0, 1, 1),
        (AUG_17, "R1", None, 1, 0, 0, 1, 3),
    ],
    "weekly_rule_ranking": [
        (AUG_10, "R1", 2, 1, 200 / 3, 0, None),
        (AUG_10, "R1,R2", 1, 2, 100 / 3, 0, None),
        (AUG_17, "R1", 1, 1, 100.0, 2, 1),
    ],
    "rule_hit_rates": [
        (AUG_10, "V1", 5, 1, 3, 3, 75.0, 20.0),
        (AUG_10, "V2", 1, 0, 1, 1, 100.0, 0.0),
        (AUG_10, "V3", 1, 0, 1, 1, 100.0, 0.0),
        (AUG_17, "V1", 2, 0, 2, 1, 100.0, 0.0),
    ],
    "client_scorecard": [
        (
            "C1",
            "ENT_T1",
            2,
            1,
            2,
            1,
            0,
            0,
            Decimal("10049.99"),
            *FIRST_AND_LAST_TS,
            100.0,
            "R1",
        ),
        (
            "C2",
            "ENT_T1",
            1,
            1,
            1,
            0,
            1,
            1,
            10000,
            SUNDAY_NIGHT,
            SUNDAY_NIGHT,
            100.0,
            "R1",
        ),
        ("C3", "T24", 1, 1, 1, 0, 0, 0, 100000, NOON, NOON, 100.0, "R1,R2"),
        ("C4", "OTH", 1, 1, 0, 0, 0, 0, 1000000, NOON, NOON, 0.0, None),
    ],
    "stream_weekly_core": [
        (AUG_10, "ENT_T1", 2, 2, 1, 1, 1, 1, Decimal("19999.99")),
        (AUG_10, "T24", 1, 1, 0, 0, 0, 0, 100000),
        (AUG_10, "OTH", 1, 0, 0, 0, 0, 0, 1000000),
        (AUG_17, "ENT_T1", 1, 1, 0, 0, 1, 0, 50),
    ],
    "stream_verification_hits": [
        (AUG_10, "V1", "Rule V1", 3, parse_ts("2026-08-12")),
        (AUG_17, "V1", "Rule V1", 2, parse_ts("2026-08-17")),
    ],
}

# Input tables and expected rows for jobs that the shared dataset does not cover sufficiently.
CUSTOM_INPUT_EXAMPLES = {
    "report_restatement_diff": (
        {
            "screened_txns": [
                payment(f"t{n}", client_id=f"C{n}") for n in (1, 1, 2, 3)
            ],
            "txn_corrections": [
                payment("t1", client_id="C1", change_id=9, fraud_flag=1),
                payment("t1", client_id="C1", change_id=1, is_deleted=True),
                payment("t2", client_id="C2", change_id=2, is_deleted=True),
                alert("t3", client_id="C3", change_id=3),
                payment("t4", "2026-08-17", client_id="C4", change_id=4, is_rfi=True),
            ],
        },
        [
            (AUG_10, "C1", "old", 2, 0, 0, 0, 100),
            (AUG_10, "C1", "new", 1, 0, 0, 1, 50),
            (AUG_10, "C2", "old", 1, 0, 0, 0, 50),
            (AUG_17, "C4", "new", 1, 1, 0, 0, 50),
        ],
    ),
    "late_arrival_profile": (
        {
            "screened_txns": [
                payment(loaded_at="2026-08-12 13:00:00.9"),
                payment(loaded_at="2026-08-12 13:00:01"),
                alert(loaded_at="2026-08-17"),
                payment(loaded_at="2026-08-19 12:00:01"),
                payment(loaded_at=None),
            ]
        },
        [(AUG_10, 4, 3, 2, 1, 2, 1, 604_801)],
    ),
    "rule_overlap_pairs": (
        {
            "rule_evaluations": [
                evaluation(txn_id, None, result(rule))
                for rule, ids in {
                    "A": ["1", "1", "2", "3"],
                    "B": ["3", "4"],
                    "C": [None],
                }.items()
                for txn_id in ids
            ]
        },
        [("A", "B", 3, 2, 1, 0.25, 0.5)],
    ),
    "rule_change_impact": (
        {
            "rule_versions": [rule_version("R1", "2026-07-15 09:00", "REJECT")],
            "screened_txns": [
                *(
                    alert(txn_ts=f"2026-{day}")
                    for day in ("06-30", "07-01", "07-15", "07-30")
                ),
                alert(txn_ts="2026-07-29", rule_key="R2, R1"),
                *[alert(txn_ts="2026-07-16", rule_key="R10")] * 3,
            ],
        },
        [("R1", date(2026, 7, 15), 1, 4, 1, 1, 100.0, 25.0)],
    ),
    "dormant_rules": (
        {
            "rule_versions": [
                rule_version(rule, "2026-01-01", "REJECT") for rule in "ABCD"
            ],
            "screened_txns": [
                alert("t", "2026-05-24", "A"),
                alert("t", "2026-05-25", "B"),
                alert("t", "2026-08-19", "D"),
            ],
            "rule_evaluations": [
                evaluation("t", "2026-08-18", result("C"), result("A", False))
            ],
        },
        [
            ("A", parse_ts("2026-01-01"), parse_ts("2026-05-24"), None),
            ("D", parse_ts("2026-01-01"), None, None),
        ],
    ),
    "weekly_fraud_recall": (
        {
            "screened_txns": [
                alert(fraud_flag=1, is_reject=True),
                payment(fraud_flag=1, amount_usd=150, is_alert=None, client_id="other"),
                alert(fraud_flag=2),
            ],
            "client_segments": segments(("C", "T3 SME")),
        },
        [
            (AUG_10, "ALL", 2, 1, 1, 200, 50, 50.0, 25.0),
            (AUG_10, "T24", 1, 1, 1, 50, 50, 100.0, 100.0),
            (AUG_10, "OTH", 1, 0, 0, 150, 0, 0.0, 0.0),
        ],
    ),
    "outcome_cube": (
        {
            "screened_txns": [
                alert(),
                payment(txn_type="PAYMENT"),
                payment(client_id=None),
            ]
        },
        [
            (*dimensions, *type_metrics)
            for dimensions in product(
                ["2026-08", "ALL"], ["OTH", "ALL"], ["0-10k", "ALL"]
            )
            for type_metrics in [
                ("DEPOSIT", 2, 1, 0, 0, 1, 100),
                ("PAYMENT", 1, 0, 0, 0, 1, 50),
                ("ALL", 3, 1, 0, 0, 1, 150),
            ]
        ],
    ),
    "client_cohort_rates": (
        {
            "screened_txns": [
                payment(txn_ts="2025-11-30"),
                alert(txn_ts="2025-11-03", client_id="other"),
                alert(txn_ts="2025-12-29", fraud_flag=1),
                payment(txn_ts="2025-12-01", client_id="later"),
            ]
        },
        [
            (date(2025, 11, 3), 0, 2, 2, 2, 1, 0, 50.0),
            (date(2025, 11, 3), 2, 2, 1, 1, 1, 1, 100.0),
            (date(2025, 12, 1), 0, 1, 1, 1, 0, 0, 0.0),
        ],
    ),
    "stream_alert_rate_monitor": (
        {
            "screened_txns": [
                *[payment()] * 18,
                *[alert()] * 2,
                alert(txn_ts="2026-08-12 18:00"),
            ]
        },
        [
            (parse_ts("2026-08-11 18:00"), "DEPOSIT", 20, 2, 0, 10.0, False),
            *(
                (datetime(2026, 8, 12, h), "DEPOSIT", 21, 3, 0, 100 / 7, True)
                for h in (0, 6, 12)
            ),
            (parse_ts("2026-08-12 18:00"), "DEPOSIT", 1, 1, 0, 100.0, False),
        ],
    ),
}

EXAMPLES = {
    **{
        name: (WORKED_CASE_TABLES, expected)
        for name, expected in WORKED_CASE_EXPECTED_ROWS.items()
    },
    **CUSTOM_INPUT_EXAMPLES,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Collect each job's rows concurrently, since query planning dominates small jobs' runtime."""

    def run_job(name, source):
        return rows(getattr(jobs, name)(spark, source))

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                run_job, name, write_warehouse(tmp_path_factory.mktemp(name), **tables)
            )
            for name, (tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
