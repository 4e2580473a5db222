"""Property-based tests of report invariants on tables generated by Hypothesis."""

from collections import Counter
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch import jobs
from tallywatch.session import run_concurrently
from tests.builders import accounts, append_records, segments, write_warehouse
from tests.compare import rows

FLAGS = st.sampled_from([True, False, None])
PAYMENTS = st.fixed_dictionaries(
    {
        "txn_ts": st.datetimes(datetime(2026, 6, 20), datetime(2026, 8, 22)),
        "txn_type": st.sampled_from(["DEPOSIT", "PAYMENT", "DIRECT_DEBIT", "REFUND"]),
        "account_id": st.sampled_from(["A1", "A2", "A3", "test", None]),
        "client_id": st.sampled_from(["large", "first", "small", "unlisted", None]),
        "amount_usd": st.decimals(-(10**4), 10**7, places=4),
        "is_alert": FLAGS,
        "is_rfi": FLAGS,
        "is_reject": FLAGS,
        "rule_key": st.text(max_size=2),
    }
)
LOOKUP_TABLES = {
    "excluded_accounts": accounts("test"),
    "client_segments": segments(
        ("large", "Enterprise"), ("first", "T1 SME"), ("small", "T2 SME")
    ),
}

property_test_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)
payment_tables = st.lists(PAYMENTS, min_size=20, max_size=40)


def collect_reports(spark, source) -> list[list[tuple]]:
    return run_concurrently(
        spark,
        lambda: rows(jobs.weekly_core(spark, source)),
        lambda: rows(jobs.amount_band_funnel(spark, source)),
        lambda: rows(jobs.top_rules(spark, source, rules=2)),
    )


@property_test_settings
@given(payment_tables)
def test_subtotals_reconcile_and_rule_limit_is_respected(
    spark, tmp_path_factory, payments
):
    source = write_warehouse(
        tmp_path_factory.mktemp("laws"), screened_txns=payments, **LOOKUP_TABLES
    )
    core, funnel, top_rules = collect_reports(spark, source)

    untiered_txns = Counter()
    unbanded_txns = Counter()
    for week, segment, txns, *_ in core:
        untiered_txns[week] += txns if segment == "ALL" else -txns
    for label, band, txns, *_ in funnel:
        unbanded_txns[label] += txns if band == "ALL" else -txns
    assert all(remainder >= 0 for remainder in untiered_txns.values())
    assert not any(unbanded_txns.values())
    assert len({rule for _, rule, *_ in top_rules}) <= 2


@property_test_settings
@given(payment_tables)
def test_reports_are_invariant_to_row_order_file_layout_and_duplicate_lookup_rows(
    spark, tmp_path_factory, payments
):
    baseline_source = write_warehouse(
        tmp_path_factory.mktemp("plain"), screened_txns=payments, **LOOKUP_TABLES
    )
    duplicated_lookups = {
        table: records * 3 for table, records in LOOKUP_TABLES.items()
    }
    multi_file_source = write_warehouse(
        tmp_path_factory.mktemp("scattered"), **duplicated_lookups
    )
    for part in range(3):
        append_records(multi_file_source, "screened_txns", payments[::-1][part::3])
    assert collect_reports(spark, multi_file_source) == collect_reports(
        spark, baseline_source
    )
