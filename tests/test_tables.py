"""Tests for jobs that write tables: idempotency, failure recovery and quarantined records."""

from datetime import date

import pytest

from tallywatch import jobs
from tallywatch.definitions import get_job_sql
from tallywatch.plans.tables.corrections import apply_corrections
from tallywatch.plans.tables.rollups import IncrementalRollup
from tallywatch.sources import StoredTable, Warehouse
from tests.builders import accounts, alert, append_records, evaluation, payment, result
from tests.compare import assert_matches_sql, rows
from tests.faults import Stopped, stop_before_commit

CUTOFFS = [date(2026, 7, 1), date(2026, 8, 1), date(2026, 9, 1)]

# Three loads. The second includes a late-arriving payment for a client already counted that day.
LOADED_PAYMENTS = [
    payment(txn_ts="2026-05-05", loaded_at=None),
    payment(txn_ts="2026-06-05", loaded_at="2026-06-05"),
    alert(txn_ts="2026-06-05", loaded_at="2026-07-01"),
    payment(txn_ts="2026-06-05", loaded_at="2026-07-02", client_id="other"),
    payment(txn_ts="2026-06-05", loaded_at="2026-07-02", client_id=None),
    payment(txn_ts="2026-06-06", loaded_at="2026-06-06"),
    payment(txn_ts="2026-06-06", loaded_at="2026-08-06", account_id="test"),
    payment(txn_ts=None, loaded_at="2026-08-06"),
    payment(txn_ts="2026-08-06", loaded_at="2026-08-06"),
    payment(txn_ts="2026-08-06", loaded_at="2026-09-01"),
]
EXPECTED_MERGED_ROWS = [
    (date(2026, 5, 5), "DEPOSIT", 1, 0, 0, 0, 1, 50, 0),
    (date(2026, 6, 5), "DEPOSIT", 4, 1, 0, 0, 2, 200, 1),
    (date(2026, 6, 6), "DEPOSIT", 1, 0, 0, 0, 1, 50, 0),
    (date(2026, 8, 6), "DEPOSIT", 1, 0, 0, 0, 1, 50, 2),
]


@pytest.fixture
def loaded(warehouse):
    return warehouse(screened_txns=LOADED_PAYMENTS, excluded_accounts=accounts("test"))


@pytest.mark.parametrize("name", ["eligible_txns", "daily_outcome_rollup"])
def test_rerun_overwrites_table(spark, awkward, tmp_path, name):
    for _ in range(2):
        getattr(jobs, name)(spark, awkward, output=tmp_path)
    assert_matches_sql(StoredTable(spark, tmp_path).read(), awkward, get_job_sql(name))


def test_waterfall_counts_reconcile_with_source(spark, awkward, tmp_path):
    waterfall_df = jobs.eligibility_waterfall(spark, awkward, output=tmp_path)
    counts = dict(rows(waterfall_df.groupBy("reason").sum("txns")))
    assert len(counts) == 6
    assert sum(counts.values()) == Warehouse(spark, awkward).payments().count()

    del counts["eligible"]
    assert (
        dict(rows(StoredTable(spark, tmp_path).read().groupBy("reason").count()))
        == counts
    )


def test_malformed_payloads_are_quarantined_with_raw_text(spark, warehouse, tmp_path):
    # Synthetic payloads, intentionally malformed.
    malformed = [None, "", '{"transactionId":"t2","resu']
    evaluations = [evaluation("t1", None, None, result("R1")), evaluation("t3", None)]
    source = warehouse(
        rule_evaluations=[*evaluations, *({"payload": text} for text in malformed)]
    )
    assert rows(jobs.rule_results_flat(spark, source, output=tmp_path)) == [
        (None, "t1", 1, None, None, None, False, False),
        (None, "t1", 2, "wrapper", "Rule R1", "R1", True, True),
    ]
    quarantine_df = StoredTable(spark, tmp_path).read(["quarantine"])
    assert rows(quarantine_df, "payload") == [(text,) for text in malformed]


def test_rollup_refresh_is_idempotent_and_skips_unaffected_partitions(
    spark, loaded, tmp_path
):
    jobs.incremental_rollup_refresh(spark, loaded, cutoffs=CUTOFFS[:1], output=tmp_path)
    may_files = (
        StoredTable(spark, tmp_path / "totals").read(["2026-05-01"]).inputFiles()
    )
    totals = jobs.incremental_rollup_refresh(
        spark, loaded, cutoffs=CUTOFFS[1:], output=tmp_path
    )
    assert rows(totals) == EXPECTED_MERGED_ROWS
    assert may_files and set(may_files) <= set(totals.inputFiles())

    rerun = jobs.incremental_rollup_refresh(
        spark, loaded, cutoffs=CUTOFFS[::-1], output=tmp_path
    )
    assert sorted(rerun.inputFiles()) == sorted(totals.inputFiles())


@pytest.mark.parametrize(
    ("table", "cutoffs"), [("by_client", CUTOFFS), ("totals", CUTOFFS[2:])]
)
def test_rollup_resumes_from_interrupted_load(spark, loaded, tmp_path, table, cutoffs):
    with stop_before_commit(tmp_path / table, after=1), pytest.raises(Stopped):
        jobs.incremental_rollup_refresh(spark, loaded, cutoffs=CUTOFFS, output=tmp_path)
    assert set(rows(IncrementalRollup(spark, tmp_path).read(), "last_load")) == {(0,)}
    resumed_df = jobs.incremental_rollup_refresh(
        spark, loaded, cutoffs=cutoffs, output=tmp_path
    )
    assert rows(resumed_df) == EXPECTED_MERGED_ROWS


def test_apply_corrections_is_idempotent(spark, awkward):
    tables = Warehouse(spark, awkward)
    merged_df = apply_corrections(tables.payments(), tables.corrections).drop("origin")
    assert rows(
        apply_corrections(merged_df, tables.corrections).drop("origin")
    ) == rows(merged_df)


def test_interrupted_merge_preserves_previous_table_version(spark, warehouse, tmp_path):
    source = warehouse(
        screened_txns=[payment("t1")], txn_corrections=[payment(None, change_id=1)]
    )
    jobs.txn_corrections_merge(spark, source, output=tmp_path)
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert rows(quarantine_df, "change_id", "reason") == [(1, "no_txn_id")]

    append_records(
        source, "txn_corrections", [payment("t1", change_id=2, is_deleted=True)]
    )
    with stop_before_commit(tmp_path / "payments"), pytest.raises(Stopped):
        jobs.txn_corrections_merge(spark, source, output=tmp_path)
    assert rows(StoredTable(spark, tmp_path / "payments").read(), "origin") == [
        ("kept",)
    ]
    assert rows(jobs.txn_corrections_merge(spark, source, output=tmp_path)) == []


def test_backfill_writes_only_missing_dates(spark, awkward, tmp_path):
    partial_df = jobs.weekly_report_backfill(
        spark, awkward, last=date(2026, 3, 2), output=tmp_path
    )
    with stop_before_commit(tmp_path), pytest.raises(Stopped):
        jobs.weekly_report_backfill(spark, awkward, output=tmp_path)
    complete_df = jobs.weekly_report_backfill(spark, awkward, output=tmp_path)
    assert_matches_sql(complete_df, awkward, get_job_sql("weekly_report_backfill"))
    assert set(partial_df.inputFiles()) < set(complete_df.inputFiles())


def test_backfill_can_overwrite_single_report_date(spark, warehouse, tmp_path):
    source = warehouse(screened_txns=[payment(txn_ts="2026-08-04")])
    first, last = date(2026, 8, 10), date(2026, 8, 17)
    jobs.weekly_report_backfill(spark, source, first=first, last=last, output=tmp_path)
    append_records(source, "screened_txns", [payment(txn_ts="2026-08-04")])
    jobs.weekly_report_backfill(
        spark, source, first=last, last=last, replace=True, output=tmp_path
    )
    assert rows(StoredTable(spark, tmp_path).read(), "as_of", "txns") == [
        (first, 1),
        (last, 2),
    ]


def test_rollup_accepts_new_loads_after_unbounded_cutoff(spark, warehouse, tmp_path):
    def refresh(cutoff):
        totals = jobs.incremental_rollup_refresh(
            spark, source, cutoffs=[cutoff], output=tmp_path
        )
        return rows(totals, "txns", "clients", "amount_usd", "last_load")

    source = warehouse(
        screened_txns=[payment(loaded_at="2026-08-20"), payment(loaded_at=None)]
    )
    assert refresh(date.max) == [(2, 1, 100, 0)]
    append_records(source, "screened_txns", [payment(loaded_at="2026-08-25")])
    assert refresh(date(2026, 9, 1)) == [(3, 1, 150, 1)]

    late_records = [
        payment(loaded_at=None, client_id="other"),
        payment(loaded_at="2026-08-01"),
    ]
    append_records(source, "screened_txns", late_records)
    assert refresh(date(2026, 9, 1)) == refresh(date.max) == [(5, 2, 250, 2)]

    source = warehouse(screened_txns=late_records)
    pytest.raises(ValueError, refresh, date.max).match("lost 3 rows")


def test_parser_requires_complete_json_object_and_allows_duplicate_keys(
    spark, warehouse, tmp_path
):
    # Synthetic payloads that intentionally exercise JSON parsing edge cases.
    malformed = [
        '{"transactionId":"t1"}],"x":[1',
        '{"transactionId":"t1"}],"closed":true} junk',
    ]
    malformed.append('{"transactionId":"t1"},{}],"x":[1')
    template = '{"transactionId":"t1","a":1,"a":2,"results":%s}'
    well_formed = [template % '"none"', template % '[7,{"ruleId":"R1","b":1,"b":2}]']
    source = warehouse(
        rule_evaluations=[{"payload": text} for text in malformed + well_formed]
    )
    assert rows(jobs.payload_health(spark, source)) == [(None, 5, 3, 0, 1, 2, 2, 0, 0)]
    flat_df = jobs.rule_results_flat(spark, source, output=tmp_path)
    assert rows(flat_df, "txn_id", "slot", "outer_rule_id") == [
        ("t1", 1, None),
        ("t1", 2, "R1"),
    ]
    quarantine_df = StoredTable(spark, tmp_path).read(["quarantine"])
    assert rows(quarantine_df, "payload") == sorted((text,) for text in malformed)
