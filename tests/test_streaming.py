"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partialmethod
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywatch import jobs
from tallywatch.definitions import get_job_sql
from tallywatch.sources import SchemaError, StoredTable
from tallywatch.sources.schemas import SCHEMAS
from tallywatch.streaming import runner
from tests.awkward import generate_edge_case_tables
from tests.builders import alert, append_records, evaluation, payment, result
from tests.compare import assert_matches_sql, rows
from tests.faults import stop_after_commit, stop_before_commit
from tests.plans import recorded_plans

STREAMING_JOBS = [name for name in jobs.__all__ if name.startswith("stream_")]
STREAMED_TABLES = ("screened_txns", "rule_evaluations", "txn_corrections")


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    """Lower the compaction threshold so that a few appended micro-batches trigger compaction."""
    monkeypatch.setattr(
        StoredTable, "compact", partialmethod(StoredTable.compact, max_writes=1)
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_exactly_once_with_out_of_order_data_and_restarts(
    spark, warehouse, tmp_path, name
):
    tables = generate_edge_case_tables(seed=11, size=600)
    streamed = {table: tables.pop(table) for table in STREAMED_TABLES}
    source = warehouse(
        **tables, **{table: records[::3] for table, records in streamed.items()}
    )
    for offset in (1, 2):
        for table, records in streamed.items():
            append_records(source, table, records[offset::3])

    def run_job():
        return getattr(jobs, name)(spark, source, output=tmp_path, files_per_batch=1)

    with stop_before_commit(tmp_path / "table", after=1):
        pytest.raises(StreamingQueryException, run_job).match("Stopped")
    with stop_after_commit(tmp_path / "table"):
        pytest.raises(StreamingQueryException, run_job).match("Stopped")
    assert assert_matches_sql(run_job(), source, get_job_sql(name)) > 0


@pytest.mark.parametrize(
    ("name", "layout"),
    [("stream_hit_txn_match", {"partition_days": 1}), ("stream_alert_bursts", {})],
)
def test_batches_match_records_across_day_boundaries(
    spark, warehouse, tmp_path, name, layout
):
    source = warehouse(
        screened_txns=[alert("t1", "2026-08-04 23:59"), alert("t2", "2026-08-12")]
    )
    append_records(source, "screened_txns", [alert("t3", "2026-08-05 23:59")])
    append_records(source, "screened_txns", [alert("t4", "2026-08-04 23:59")])
    hits = [evaluation(f"t{n}", "2026-08-11 23:59", result("R1")) for n in range(1, 5)]
    append_records(source, "rule_evaluations", hits)
    result_df = getattr(jobs, name)(
        spark, source, output=tmp_path, files_per_batch=1, **layout
    )
    assert assert_matches_sql(result_df, source, get_job_sql(name)) > 0


def test_polling_stream_picks_up_new_files(spark, warehouse, tmp_path):
    source = warehouse(screened_txns=[alert()])
    table = StoredTable(spark, tmp_path / "table")

    def wait_for_commit(label: str) -> None:
        deadline = monotonic() + 120
        while table.last_label() != label:
            assert not future.done() and monotonic() < deadline
            sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = jobs.stream_rule_leaderboard
        future = pool.submit(job, spark, source, output=tmp_path, every="1 second")
        try:
            wait_for_commit("batch-0")
            append_records(source, "screened_txns", [alert(client_id="other")])
            wait_for_commit("batch-1")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result()) == [("R1", 1, 2, 0, 0, 2)]


def test_restart_rejects_changed_output_partitioning(spark, empty, tmp_path):
    jobs.stream_txn_ingest(spark, empty, partition_days=2, output=tmp_path)
    with pytest.raises(ValueError, match="cannot continue"):
        jobs.stream_txn_ingest(spark, empty, partition_days=3, output=tmp_path)


def test_late_alert_merges_two_bursts(spark, warehouse, tmp_path):
    timestamps = ["2026-08-09 12:00", "2026-08-11 12:00", "2026-08-12 12:00:00.000001"]
    source = warehouse(screened_txns=[alert(txn_ts=ts) for ts in timestamps])
    assert jobs.stream_alert_bursts(spark, source, output=tmp_path).count() == 3

    append_records(
        source, "screened_txns", [alert(txn_ts="2026-08-10 12:00", amount_usd=None)]
    )
    bursts = jobs.stream_alert_bursts(spark, source, output=tmp_path)
    assert rows(bursts, "last_alert", "alerts", "amount_usd") == [
        (datetime(2026, 8, 11, 12), 3, 100),
        (datetime(2026, 8, 12, 12, 0, 0, 1), 1, 50),
    ]


def test_unmatched_hit_joins_late_arriving_payments(spark, warehouse, tmp_path):
    source = warehouse(rule_evaluations=[evaluation("t1", "2026-08-12", result("R1"))])
    matches = jobs.stream_hit_txn_match(spark, source, output=tmp_path)
    assert rows(matches, "txn_id", "client_id") == [("t1", None)]

    times = {
        "edge": "2026-08-05",
        "too early": "2026-08-04 23:59:59",
        "after": "2026-08-12 00:01",
    }
    append_records(
        source,
        "screened_txns",
        [payment("t1", ts, client_id=c) for c, ts in times.items()],
    )
    matches = jobs.stream_hit_txn_match(spark, source, output=tmp_path)
    assert rows(matches, "txn_id", "client_id") == [("t1", "after"), ("t1", "edge")]


def test_upsert_restores_deleted_payment_only_for_newer_change(
    spark, warehouse, tmp_path
):
    source = warehouse(txn_corrections=[payment("t1", change_id=5, is_deleted=True)])
    for change_id, expected in [(4, []), (6, [("t1", 6)])]:
        append_records(source, "txn_corrections", [payment("t1", change_id=change_id)])
        df = jobs.stream_corrections_upsert(
            spark, source, output=tmp_path, files_per_batch=1
        )
        assert rows(df, "txn_id", "change_id") == expected


def test_ingest_deduplicates_and_quarantines_invalid_rows_with_reason(
    spark, warehouse, tmp_path
):
    record = payment("t1", client_id=None)
    source = warehouse(screened_txns=[record, payment(None, None), payment("t2", None)])
    append_records(
        source, "screened_txns", [{**record, "loaded_at": "2027-01-01"}, alert("t1")]
    )
    valid_df = jobs.stream_txn_ingest(spark, source, output=tmp_path, files_per_batch=1)
    assert rows(valid_df, "txn_id", "is_alert") == [("t1", False), ("t1", True)]
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert rows(quarantine_df, "txn_id", "reason") == [
        (None, "no_txn_id"),
        ("t2", "no_time"),
    ]


def test_initial_load_writes_directly_without_staging(spark, awkward, tmp_path):
    with recorded_plans(all_threads=True) as plans:
        valid_df = jobs.stream_txn_ingest(spark, awkward, output=tmp_path)
    assert len(plans) == 2 and not any("Scan parquet" in plan for plan in plans)
    assert assert_matches_sql(valid_df, awkward, get_job_sql("stream_txn_ingest")) > 0


def test_ingest_deduplicates_before_hashing(spark, warehouse, tmp_path):
    source = warehouse(screened_txns=[payment("t1", client_id=None)] * 2)
    append_records(
        source, "screened_txns", [payment("t1", client_id=None), payment("t2")]
    )
    with recorded_plans(all_threads=True) as plans:
        valid_df = jobs.stream_txn_ingest(
            spark, source, output=tmp_path, files_per_batch=1
        )
    shuffle_keys = re.findall(r"hashpartitioning\(.*amount_usd.*", "\n".join(plans))
    assert len(shuffle_keys) == 2 and not any("digest" in key for key in shuffle_keys)
    assert rows(valid_df, "txn_id") == [("t1",), ("t2",)]


@pytest.mark.parametrize(
    "first", [[], [payment(None), payment(None), payment("t1", None)]]
)
def test_ingest_handles_first_batch_without_valid_rows(
    spark, warehouse, tmp_path, first
):
    source = warehouse(screened_txns=first)
    assert rows(jobs.stream_txn_ingest(spark, source, output=tmp_path)) == []
    records = [payment("t1", client_id=client) for client in (None, "", "C")]
    for batch in (records[:2], records):
        append_records(source, "screened_txns", batch * 2)
        valid_df = jobs.stream_txn_ingest(spark, source, output=tmp_path)
        assert assert_matches_sql(
            valid_df, source, get_job_sql("stream_txn_ingest")
        ) == len(batch)
    assert StoredTable(spark, tmp_path / "quarantine").read().count() == len(first)


@pytest.fixture
def generated(data_dir, tmp_path_factory):
    """Return a warehouse directory of generated data that tests can append files to."""
    folder = tmp_path_factory.mktemp("generated")
    for name in (f"{table}.parquet" for table in SCHEMAS):
        (folder / name).mkdir()
        (folder / name / "000.parquet").symlink_to(data_dir / "sf0.01" / name)
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "stream_corrections_upsert",
        "stream_alert_bursts",
        "stream_hit_txn_match",
        "stream_txn_ingest",
    ],
)
def test_late_record_writes_few_rows_and_scans_at_most_digest_column(
    spark, generated, tmp_path, configure, monkeypatch, name
):
    # Restore the default threshold: compacting after every batch would rewrite small partitions.
    monkeypatch.undo()
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    getattr(jobs, name)(spark, generated, output=tmp_path)
    old_files = set(tmp_path.rglob("*.parquet"))
    late_record = alert("late", "2025-12-03", change_id=10**9)
    append_records(generated, "screened_txns", [late_record])
    append_records(generated, "txn_corrections", [late_record])
    append_records(
        generated, "rule_evaluations", [evaluation("late", "2025-12-04", result("R1"))]
    )

    with recorded_plans(all_threads=True) as plans:
        result_df = getattr(jobs, name)(spark, generated, output=tmp_path)
    new_files = set(tmp_path.rglob("*.parquet")) - old_files
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 3
    scans = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if f"{tmp_path}/table" in node
    ]
    assert all("ReadSchema: struct<digest:binary>" in scan for scan in scans)
    assert bool(scans) == (name == "stream_txn_ingest")
    assert_matches_sql(result_df, generated, get_job_sql(name))


def test_leaderboard_processes_only_pairs_in_current_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    source = warehouse(screened_txns=[alert(client_id=f"C{i}") for i in range(50)])
    jobs.stream_rule_leaderboard(spark, source, output=tmp_path)
    batch_sizes = []

    def run_stream_spy(stream, write, *args, **kwargs):
        def count_and_write(batch, label):
            batch_sizes.append(batch.count())
            write(batch, label)

        runner.run_stream(stream, count_and_write, *args, **kwargs)

    monkeypatch.setattr("tallywatch.streaming.totals.run_stream", run_stream_spy)
    append_records(
        source, "screened_txns", [alert(client_id="C1"), alert(client_id="new")]
    )
    leaderboard_df = jobs.stream_rule_leaderboard(spark, source, output=tmp_path)
    assert batch_sizes == [3] and rows(leaderboard_df) == [("R1", 1, 52, 0, 0, 51)]


def test_resumed_aggregation_uses_new_config_and_avoids_shuffling_payments(
    spark, warehouse, tmp_path, configure
):
    source = warehouse(screened_txns=[payment()])
    jobs.stream_weekly_core(spark, source, output=tmp_path)
    append_records(source, "screened_txns", [payment()])
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "11",
        }
    )
    with recorded_plans(all_threads=True) as plans:
        assert rows(
            jobs.stream_weekly_core(spark, source, output=tmp_path), "txns"
        ) == [(2,)]
    shuffles = [node for node in plans[0].split("\n\n") if "hashpartitioning" in node]
    assert set(re.findall(r", (\d+)\), ENSURE", "".join(shuffles))) == {"11"}
    assert not any("amount_usd" in node for node in shuffles)


def test_stream_accepts_empty_source_but_rejects_missing_column(
    spark, awkward, tmp_path
):
    source = {"screened_txns": tmp_path}
    assert rows(jobs.stream_alert_rate_monitor(spark, source)) == []
    payments = pq.read_table(awkward / "screened_txns.parquet")
    pq.write_table(payments.drop_columns("is_alert"), tmp_path / "000.parquet")
    with pytest.raises(SchemaError, match="is_alert is missing"):
        jobs.stream_alert_rate_monitor(spark, source)
