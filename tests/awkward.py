"""Seeded random source tables, drawn from small value pools so that edge cases often coincide.

All data here, including the malformed JSON, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import TARGETS, accounts, evaluation, result, rule_version, segments

RULES = ["R1", "R2", "R3", "R4", "R5", "r1", "Ré", "规则", "Ｒ", "\U0001d411"]
RARE_RULES = [f"X{number}" for number in range(30)]
CLIENTS = ["", "c1", "Ç", *(f"C{number}" for number in range(40))]

# Start dates of ranges, weeks and periods, a DST transition, and the report date.
EDGE_DAYS = [
    "2025-11-17",
    "2025-12-01",
    "2025-12-29",
    "2026-01-01",
    "2026-03-08",
    "2026-05-25",
    "2026-07-01",
    "2026-07-22",
    "2026-08-03",
    "2026-08-10",
    "2026-08-17",
    "2026-08-19",
]
TYPES = [None, "deposit", "REFUND", *["DEPOSIT", "PAYMENT", "DIRECT_DEBIT"] * 5]
AMOUNTS = [None, 0, -0.5, -20000, 0.5, 99.9999, 100, 9999.9999, 10000, 100000, 1000000]
SEGMENTS = [
    None,
    "",
    "Enterprise",
    "Non-Enterprise",
    "enterprise",
    "T1 SME",
    "T1 SME ",
    "T3 SME",
]
ACTIONS = ["ACCEPT", "ACCEPT", "VERIFY", "NOTIFY", "THREE_FACTOR_AUTH_ACTION", "verify"]

EDGE_CASE_RESULTS = [
    None,
    7,
    "text",
    {},
    {"errMessage": "timeout", "ruleId": "R2"},
    {"errMessage": '{"hit":true,"ruleId":', "ruleId": "R3"},
    {"errMessage": '{"hit":true,"ruleId":"R1"} and more', "ruleId": "R1"},
    {"errMessage": '[{"hit":true,"ruleId":"R1"}]'},
    {"errMessage": "{'hit':true,'ruleId':'R1'}"},
    {"errMessage": '{"hit":true}', "ruleId": "R4"},
    {"errMessage": '{"ruleId":"R1","trial":{"hit":true}}'},
    {"errMessage": '{"hit":"\\u0074rue","ruleId":"\\u00521"}', "ruleName": 12},
    {"errMessage": '{"hit":true,"ruleId":5}', "ruleName": False},
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "12",
    "{}",
    "gateway closed",
    '[{"transactionId":"t1"}]',
    '{"transactionId":"t1"} and more',
    '{"transactionId":"t1"}}',
    '{"transactionId":"t1","results":"none"}',
    '{"transactionId":"t1","results":{"errMessage":"x"}}',
    '{"transactionId":17,"results":[]}',
    '{"TransactionId":"t1","results":null}',
]
ELAPSED_VALUES = [
    None,
    12,
    -3.9,
    12.5,
    1e3,
    "12.7",
    "8",
    "12 ms",
    "12d",
    "Infinity",
    "NaN",
    "",
    True,
]


def generate_edge_case_tables(seed: int = 7, size: int = 1500) -> dict[str, list[dict]]:
    """Generate all seven source tables, with about ``size`` payments."""
    rng = Random(seed)
    payments = [_random_payment(rng, size) for _ in range(size)]
    payments += [
        {**row, "loaded_at": _random_timestamp(rng)}
        for row in rng.sample(payments, size // 20)
    ]
    changes = [
        {
            **_random_payment(rng, size // 8),
            "change_id": change_id,
            "is_deleted": _random_flag(rng, 0.2),
        }
        for change_id in range(size // 6)
    ]
    tables = {
        "screened_txns": payments,
        "txn_corrections": changes,
        "rule_evaluations": [
            _random_evaluation(rng, rng.choice(payments)) for _ in range(size // 2)
        ],
        "rule_versions": [_random_rule_version(rng) for _ in range(120)],
        "client_segments": segments(
            ("C0", "Global Enterprise"),
            *((rng.choice([None, *CLIENTS]), rng.choice(SEGMENTS)) for _ in range(60)),
        ),
        "excluded_accounts": accounts(None, "A1", "A2", "a3", "unused"),
        "previous_snapshot": [
            TARGETS,
            {"section": "targets", "payload": None},
            {"section": "Targets", "payload": "{}"},
            {"section": None, "payload": "[]"},
            {"section": "takeaways", "payload": "[{ title: 'Queue ↓' },]"},
            {"section": "takeaways", "payload": "[]"},
            {"section": "fraudRecall", "payload": "70.5"},
            {"section": "weeklyAlert", "payload": "[1, 2]"},
        ],
    }
    for records in tables.values():
        records += rng.choices(records, k=len(records) // 10 + 1)
        rng.shuffle(records)
    return tables


def _random_flag(rng: Random, probability: float) -> bool | None:
    return None if rng.random() < 0.1 else rng.random() < probability


def _random_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.04:
        return None
    hours = rng.choice([0, 0, 6, 24, -24, 168, 720, rng.randrange(-400, 400)])
    boundary = datetime.fromisoformat(rng.choice(EDGE_DAYS))
    return boundary + timedelta(hours=hours, microseconds=rng.choice([-1, 0, 0, 1]))


def _random_payment(rng: Random, id_scale: int) -> dict:
    client = "C0" if rng.random() < 1 / 3 else rng.choice([None, *CLIENTS])
    client_index = CLIENTS.index(client or "")
    # Adjacent clients occasionally share an account, which creates chains of linked clients.
    account = f"A{client_index + (client_index % 9 > 0 and rng.random() < 0.2)}"
    rule_variants = [*RULES, " R1", "R2 ", "", rng.choice(RARE_RULES)]
    fired_rules = rng.choices(rule_variants, k=rng.choice([1, 1, 2, 6]))
    rule_key = None if rng.random() < 0.1 else ",".join(fired_rules)
    typical_amount = round(rng.lognormvariate(7, 0.5), 4)
    return {
        "txn_id": rng.choice(
            [None, "hot", *(f"t{rng.randrange(2 * id_scale)}" for _ in range(20))]
        ),
        "txn_ts": _random_timestamp(rng),
        "txn_type": rng.choice(TYPES),
        "account_id": None if rng.random() < 0.04 else account,
        "client_id": client,
        "amount_usd": rng.choice(AMOUNTS) if rng.random() < 0.2 else typical_amount,
        "is_alert": _random_flag(rng, 0.6),
        "is_rfi": _random_flag(rng, 0.4),
        "is_reject": _random_flag(rng, 0.3),
        "fraud_flag": rng.choice([None, 0, 2, 1 if client_index % 12 == 3 else 0]),
        "rule_key": rule_key,
        "rule_name": rng.choice([None, "  ", f'Rule "{rule_key}"', "Über, limit"]),
        "loaded_at": _random_timestamp(rng),
    }


def _random_evaluation(rng: Random, payment: dict) -> dict:
    delay = timedelta(
        minutes=rng.choice([-1, 0, 3, 168 * 60]), microseconds=rng.choice([-1, 0, 1])
    )
    eval_ts = (
        payment["txn_ts"] + delay
        if payment["txn_ts"] and rng.random() < 0.8
        else _random_timestamp(rng)
    )
    results = [
        (
            rng.choice(EDGE_CASE_RESULTS)
            if rng.random() < 0.25
            else result(
                rng.choice(RULES), rng.choice([True, True, "true", False, "TRUE", 1])
            )
        )
        for _ in range(rng.randrange(4))
    ]
    txn_id = rng.choice(["probe", *[payment["txn_id"]] * 9])
    body = json.loads(evaluation(txn_id, eval_ts, *results)["payload"])
    text = json.dumps(
        {**body, "elapsedMs": rng.choice(ELAPSED_VALUES)}, indent=rng.choice([None, 2])
    )
    truncated = text[: rng.randrange(len(text))]
    payload = rng.choice([rng.choice(EDGE_CASE_PAYLOADS), truncated, *[text] * 8])
    return {"eval_ts": eval_ts, "payload": payload}


def _random_rule_version(rng: Random) -> dict:
    version = rule_version(
        rng.choice([None, "5", "idle", *RULES]),
        _random_timestamp(rng),
        *rng.choices(ACTIONS, k=rng.choice([0, 2, 2, 3])),
        profile_id=rng.choice([None, "P1", "P2"]),
        checkpoint=rng.choice([None, "Transaction", *["transaction"] * 10]),
        status=rng.choice([None, 0, 2, *[1] * 12]),
    )
    spaced_actions = version["actions"].replace(":", ": ")
    return {
        **version,
        "actions": rng.choice([None, spaced_actions, *[version["actions"]] * 12]),
    }
