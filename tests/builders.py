"""Builders for small source tables. All ids, names and payloads are synthetic test data."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywatch.sources.schemas import SCHEMAS

TARGETS = {
    "section": "targets",
    "payload": '{"alertRate":{"overall":25,"enterprise":5.5}}',
}

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}


def payment(txn_id="t", txn_ts="2026-08-12 12:00", **overrides) -> dict:
    """Build an eligible payment record with no alert, then apply ``overrides``."""
    defaults = {
        "txn_type": "DEPOSIT",
        "account_id": "A",
        "client_id": "C",
        "amount_usd": 50,
        "is_alert": False,
        "is_rfi": False,
        "is_reject": False,
    }
    return {"txn_id": txn_id, "txn_ts": txn_ts, **defaults, **overrides}


def alert(txn_id="t", txn_ts="2026-08-12 12:00", rule_key="R1", **overrides) -> dict:
    return payment(txn_id, txn_ts, is_alert=True, rule_key=rule_key, **overrides)


def result(rule_id: str, hit=True) -> dict:
    """Build a payload ``results`` entry. The outer rule id is a wrapper's, as in the real log."""
    message = json.dumps({"hit": hit, "ruleId": rule_id})
    return {"errMessage": message, "ruleId": "wrapper", "ruleName": f"Rule {rule_id}"}


def evaluation(txn_id, eval_ts, *results) -> dict:
    payload = json.dumps({"transactionId": txn_id, "results": results})
    return {"eval_ts": eval_ts, "payload": payload}


def rule_version(rule_id, created_at, *action_types: str, **overrides) -> dict:
    """Build an active rule version record with the given action types."""
    actions = json.dumps(
        [{"type": name} for name in action_types], separators=(",", ":")
    )
    defaults = {
        "profile_id": "P",
        "checkpoint": "transaction",
        "status": 1,
        "actions": actions,
    }
    return {"rule_id": rule_id, "created_at": created_at, **defaults, **overrides}


def segments(*records: tuple) -> list[dict]:
    return [
        {"client_id": client_id, "segment": segment} for client_id, segment in records
    ]


def accounts(*account_ids) -> list[dict]:
    return [{"account_id": account_id} for account_id in account_ids]


def write_warehouse(warehouse_dir: Path, **tables: list[dict]) -> Path:
    """Write each source table as a Parquet directory that :func:`append_records` can append to."""
    for table in SCHEMAS:
        append_records(warehouse_dir, table, tables.pop(table, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return warehouse_dir


def append_records(warehouse_dir: Path, table: str, records: list[dict]) -> None:
    """Append records to a table as a new Parquet file."""
    columns = {
        name: pa.array(
            [_coerce_value(record.get(name), dtype) for record in records],
            _ARROW_TYPES[dtype],
        )
        for name, dtype in SCHEMAS[table].items()
    }
    table_dir = warehouse_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.table(columns), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def _coerce_value(value, dtype: str):
    if dtype == "timestamp" and isinstance(value, str):
        return datetime.fromisoformat(value)
    if dtype.startswith("decimal") and value is not None:
        return Decimal(str(value))
    return value
