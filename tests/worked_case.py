"""Synthetic warehouse data, small enough to calculate every expected report by hand."""

from tests.builders import (
    TARGETS,
    accounts,
    alert,
    evaluation,
    payment,
    result,
    rule_version,
    segments,
)

RELAXED_JSON_TEXT = "[\n  { week: 'Oct 13', note: \"↓\" },\n]"
REJECTED_FRAUD = {"is_reject": True, "fraud_flag": 1}

WORKED_CASE_TABLES = {
    "screened_txns": [
        alert(
            "t1", "2026-08-10 00:00:00", client_id="C1", amount_usd=9999.99, is_rfi=True
        ),
        alert(
            "t2",
            "2026-08-16 23:59:59",
            client_id="C2",
            amount_usd=10000,
            **REJECTED_FRAUD
        ),
        alert(
            "t3", rule_key="R1,R2", client_id="C3", amount_usd=100000, is_reject=None
        ),
        payment("t4", client_id="C4", amount_usd=1000000),
        # The remaining rows are ineligible or outside the reporting date range.
        alert("t5", client_id="C1", account_id="AX"),
        alert("t6", client_id="C1", account_id=None),
        alert("t7", client_id="C1", txn_type="TRANSFER"),
        alert("t8", client_id="C1", amount_usd=None),
        alert("t9", "2026-08-19 00:00:00", client_id="C1"),
    ],
    "excluded_accounts": accounts("AX", "AX", None),
    "client_segments": segments(
        ("C1", "Enterprise"), ("C2", "T1 SME"), ("C3", "Enterprise"), ("C3", "T2 SME")
    ),
    "rule_versions": [
        rule_version("V1", "2026-01-01", "ACCEPT", "VERIFY"),
        rule_version("V1", "2026-02-01", "REJECT", status=0),
        rule_version("V2", "2026-01-01", "ACCEPT", "VERIFY"),
        rule_version("V2", "2026-02-01", "ACCEPT", "ACCEPT"),
        rule_version("V3", "2026-01-01", "ACCEPT", "THREE_FACTOR_AUTH_ACTION"),
    ],
    "rule_evaluations": [
        evaluation("t2", "2026-08-17", result("V1"), result("V1")),
        evaluation("t5", "2026-08-12", result("V1")),
        evaluation("t7", "2026-08-12", result("V1")),
        evaluation("t404", "2026-08-12", result("V1")),
        evaluation(
            "t1", "2026-08-12", result("V1", hit=False), result("V2"), result("V3")
        ),
        evaluation("t1", "2026-08-12", {"errMessage": "timeout", "ruleId": "V1"}),
    ],
    "previous_snapshot": [
        TARGETS,
        {"section": "weeklyFraud", "payload": RELAXED_JSON_TEXT},
        {"section": "weeklyAlert", "payload": '[{"week":"Oct 13"}]'},
        {"section": "oldBanner", "payload": '"provisional"'},
    ],
}
