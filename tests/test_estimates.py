"""Tests comparing approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallywatch import jobs
from tallywatch.definitions import get_job_sql
from tallywatch.functions.dates import DayRange
from tallywatch.plans.estimates.sketches import estimate_clients_in_range
from tallywatch.sources import StoredTable
from tests.builders import alert, payment
from tests.compare import rows, run_sql
from tests.plans import get_physical_plan


@pytest.fixture(params=["awkward", "generated"])
def source(request, awkward, data_dir):
    return awkward if request.param == "awkward" else data_dir / "sf0.1"


def near(count: int):
    return pytest.approx(count, rel=0.03)


def run_reference_query(source, query_name: str) -> list[tuple]:
    return sorted(run_sql(source, get_job_sql(query_name)).fetchall())


def test_approx_clients_per_rule_are_within_tolerance(spark, source):
    assert rows(jobs.approx_rule_clients(spark, source)) == [
        (*exact_values, near(client_count))
        for *exact_values, client_count in run_reference_query(
            source, "exact_rule_clients"
        )
    ]


def test_rolling_client_counts_and_range_estimates_from_stored_sketches(
    spark, source, tmp_path
):
    expected = {
        day: (txn_count, near(active_clients), near(alerted_clients))
        for day, txn_count, active_clients, alerted_clients in run_reference_query(
            source, "exact_rolling_clients"
        )
    }
    rolling_df = jobs.approx_rolling_clients(spark, source, output=tmp_path)
    assert rows(rolling_df) == [(day, *metrics) for day, metrics in expected.items()]

    sketches_df = StoredTable(spark, tmp_path).read()
    july_1 = date(2026, 7, 1)
    date_range = DayRange(july_1 - timedelta(27), july_1 + timedelta(1))
    assert rows(estimate_clients_in_range(sketches_df, date_range)) == [
        expected[july_1]
    ]
    assert rows(estimate_clients_in_range(sketches_df, DayRange(july_1, july_1))) == [
        (0, 0, 0)
    ]


def test_percentiles_are_input_amounts_within_rank_tolerance(spark, source):
    amounts_by_group = {
        row[:2]: row[2] for row in run_reference_query(source, "sorted_amounts")
    }
    estimates = rows(jobs.approx_amount_percentiles(spark, source))
    assert len(estimates) == 5 * len(amounts_by_group)
    for tier, alerted, pct, txn_count, amount in estimates:
        amounts = amounts_by_group[tier, alerted]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        target_rank = math.ceil(txn_count * pct / 100)
        tolerance = 0.001 * txn_count + 1
        assert txn_count == len(amounts)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_heavy_hitters_exclude_infrequent_pairs_despite_hash_collisions(
    spark, warehouse
):
    infrequent_alerts = [alert(client_id=f"C{n}") for n in range(701)]
    frequent_alerts = [alert(client_id="big", rule_key="R1, R2")] * 100 + [
        alert(client_id="almost")
    ] * 99
    source = warehouse(screened_txns=infrequent_alerts + frequent_alerts)
    heavy_hitters_df = jobs.approx_heavy_alert_sources(spark, source, one_in=10)
    assert rows(heavy_hitters_df) == [
        ("big", "R1", 100, 1000),
        ("big", "R2", 100, 1000),
    ]


def test_stratified_sample_has_expected_sizes_members_and_weights(spark, source):
    strata = {
        (week, band): set(txn_ids)
        for week, band, txn_ids in run_reference_query(source, "sample_strata")
    }
    sample = rows(jobs.review_sample(spark, source))
    assert len(set(sample)) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        k: min(20, len(v)) for k, v in strata.items()
    }
    for week, band, txn_id, stratum_size, sample_size, weight in sample:
        assert txn_id in strata[week, band] and stratum_size == len(strata[week, band])
        assert (sample_size, weight) == (
            min(20, stratum_size),
            stratum_size / sample_size,
        )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, warehouse):
    payments = [payment(f"t{n}", amount_usd=n) for n in range(400)]
    original_source = warehouse(screened_txns=payments)
    reordered_source = warehouse(screened_txns=payments[::-1] + payments[:40] * 30)
    sample = rows(jobs.review_sample(spark, original_source, size=100))
    assert rows(jobs.review_sample(spark, reordered_source, size=100)) == sample
    assert rows(jobs.review_sample(spark, original_source, size=100, seed=1)) != sample
    assert 35 <= sum(int(row[2][1:]) < 200 for row in sample) <= 65


def test_percentiles_preserve_decimal_precision_and_scan_parallelism(spark, warehouse):
    amounts = ["-99999999999999.9999", "12345678901234.5678", "99999999999999.9999"]
    source = warehouse(screened_txns=[payment(amount_usd=amount) for amount in amounts])
    estimates_df = jobs.approx_amount_percentiles(
        spark, source, percentiles=[25, 50, 99]
    )
    assert rows(estimates_df, "pct", "amount_usd") == list(
        zip([25, 50, 99], map(Decimal, amounts))
    )
    assert "Coalesce" not in get_physical_plan(estimates_df)
