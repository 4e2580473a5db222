"""Tests for refreshing, diffing and publishing the dashboard."""

import json
import logging
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from tallywatch import jobs
from tallywatch.plans.dashboard import refresh, snapshot
from tallywatch.plans.dashboard.checks import PublishBlocked
from tallywatch.sources import VersionedFolder
from tests.awkward import generate_edge_case_tables
from tests.builders import TARGETS, alert, append_records, evaluation, payment, result
from tests.compare import rows
from tests.faults import Stopped, stop_after_commit, stop_before_commit
from tests.worked_case import RELAXED_JSON_TEXT, WORKED_CASE_TABLES

AS_OF = date(2026, 8, 19)


def document(version) -> dict:
    (part_file,) = Path(version.path, "document").glob("part-*")
    return json.loads(part_file.read_text(encoding="utf-8"))


def get_modification_times(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_refresh_writes_ordered_document_and_logs_summary(
    spark, warehouse, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tallywatch"):
        jobs.dashboard_refresh(spark, warehouse(**WORKED_CASE_TABLES), output=tmp_path)
    content = document(VersionedFolder(spark, tmp_path).latest())

    assert tuple(content) == snapshot.SECTIONS
    assert content["lastUpdated"] == "2026-08-19"
    assert content["targets"] == json.loads(TARGETS["payload"])
    assert (content["weeklyFraud"], content["takeaways"]) == (RELAXED_JSON_TEXT, None)
    assert [
        (row["rule_id"], row["rule_name"]) for row in content["topRulesByWeek"]
    ] == [
        ("V1", "Rule V1"),
        ("R1", None),
        ("R1,R2", None),
        ("V1", "Rule V1"),
    ]
    assert content["amountBand"]["segments"][-1]["rows"][-1]["alert_to_action"] == 66.7
    assert "topRulesByWeek: 4 rows, 2026-08-10 to 2026-08-17, 3 rules" in caplog.text


def test_refresh_accepts_published_table_as_previous_snapshot(
    spark, warehouse, tmp_path
):
    first_run_rows = rows(
        jobs.dashboard_refresh(spark, warehouse(**WORKED_CASE_TABLES), output=tmp_path)
    )
    sections_path = f"{VersionedFolder(spark, tmp_path).latest().path}/sections"
    source_without_snapshot = warehouse(
        **{**WORKED_CASE_TABLES, "previous_snapshot": []}
    )
    assert (
        rows(
            jobs.dashboard_refresh(
                spark, source_without_snapshot, previous=sections_path
            )
        )
        == first_run_rows
    )
    assert (
        jobs.run_summary(spark, source_without_snapshot, published=tmp_path).count()
        == 7
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            {"previous_snapshot": [{"section": "Targets", "payload": "{}"}]},
            "no targets",
        ),
        ({"previous_snapshot": [{"section": "targets", "payload": ""}]}, "no targets"),
        ({"screened_txns": [payment(txn_ts="2026-02-01")]}, "no eligible payments"),
    ],
)
def test_failed_quality_check_blocks_publishing(
    spark, warehouse, tmp_path, damage, complaint
):
    source = warehouse(**{**WORKED_CASE_TABLES, **damage})
    for job in (jobs.dashboard_refresh, jobs.refresh_and_publish):
        with pytest.raises(PublishBlocked, match=complaint):
            job(spark, source, output=tmp_path)
    assert not get_modification_times(tmp_path)


def test_schedule_publishes_only_runs_with_changes(spark, warehouse, tmp_path):
    source = warehouse(**WORKED_CASE_TABLES)
    append_records(
        source, "screened_txns", [payment("t10", "2026-08-18", txn_type="PAYMENT")]
    )
    runs = jobs.refresh_and_publish(spark, source, output=tmp_path)

    assert set(rows(runs, "run_number", "published", "versions")) == {
        (1, True, 1),
        (2, False, 1),
        (3, True, 2),
    }
    changed_sections = rows(runs.where("changed"), "run_number", "section")
    computed_sections = set(snapshot.SECTIONS) - set(snapshot.CURATED_SECTIONS)
    assert {name for run, name in changed_sections if run == 1} == computed_sections
    assert {name for run, name in changed_sections if run == 2} == set()
    assert {name for run, name in changed_sections if run == 3} == computed_sections - {
        "topRulesByWeek"
    }
    entry_counts = dict(rows(runs.where("run_number = 3"), "section", "entries"))
    assert len(entry_counts) == 13
    assert [
        entry_counts[name] for name in ("weeklyAlert", "amountBand", "takeaways")
    ] == [2, 12, 1]

    history = list(VersionedFolder(spark, tmp_path).history())
    assert [version.label for version in history] == ["2026-08-19", "2026-08-18"]
    assert [document(version)["lastUpdated"] for version in history] == [
        "2026-08-19",
        "2026-08-18",
    ]


def test_batched_dates_with_shared_aggregates_match_individual_runs(
    spark, warehouse, tmp_path, large_scale_plans
):
    tables = generate_edge_case_tables(size=600)
    source = warehouse(
        **{name: tables[name] + records for name, records in WORKED_CASE_TABLES.items()}
    )
    # Add payments and hits before and after a report date, with null and duplicate IDs and clients.
    days = ("2026-03-03", "2026-05-20", "2026-08-10", "2026-08-11", "2026-08-17")
    payments = [alert(f"paid {day}", day, client_id=None) for day in days]
    payments += [alert(txn_id, day) for txn_id in (None, "shared") for day in days]
    append_records(source, "screened_txns", payments * 2)
    hits = [
        (f"paid {day}", eval_day) for day, eval_day in zip(days, (*days[1:], days[0]))
    ]
    hits += [(txn_id, day) for txn_id in (None, "shared") for day in days]
    append_records(
        source, "rule_evaluations", [evaluation(*hit, result("V1")) for hit in hits * 2]
    )

    dates = [AS_OF, date(2026, 3, 4), date(2026, 8, 11)]
    runs = jobs.refresh_and_publish(
        spark, source, report_dates=dates, output=tmp_path / "shared"
    )
    for as_of in dates:
        refresh.publish(spark, source, as_of=as_of, output=tmp_path / "alone")
    batched_docs, individual_docs = (
        [
            document(version)
            for version in VersionedFolder(spark, tmp_path / name).history()
        ]
        for name in ("shared", "alone")
    )
    assert len(batched_docs) == 3 and batched_docs == individual_docs
    assert [row.run_number for row in runs.collect()] == [1] * 13 + [2] * 13 + [3] * 13


def test_blocked_date_preserves_previously_published_versions(
    spark, warehouse, tmp_path
):
    source = warehouse(**WORKED_CASE_TABLES)
    dates = [AS_OF, date(2026, 8, 10)]
    with pytest.raises(PublishBlocked, match="no eligible payments"):
        jobs.refresh_and_publish(spark, source, report_dates=dates, output=tmp_path)
    history = VersionedFolder(spark, tmp_path).history()
    assert [version.label for version in history] == ["2026-08-19"]


def test_publish_is_atomic_and_idempotent(spark, warehouse, tmp_path):
    source = warehouse(**WORKED_CASE_TABLES)
    folder = VersionedFolder(spark, tmp_path)
    with stop_before_commit(tmp_path), pytest.raises(Stopped):
        refresh.publish(spark, source, as_of=AS_OF, output=tmp_path)
    assert folder.latest() is None

    assert (
        refresh.publish(spark, source, as_of=AS_OF, output=tmp_path).version.number == 1
    )
    edited_version = refresh.curate(
        spark, tmp_path, "takeaways", '["Queue is shorter"]'
    )
    mtimes_before = get_modification_times(tmp_path)
    assert refresh.publish(spark, source, as_of=AS_OF, output=tmp_path).version is None
    assert get_modification_times(tmp_path) == mtimes_before
    assert folder.latest() == edited_version and document(edited_version)[
        "takeaways"
    ] == ["Queue is shorter"]


def test_snapshot_diff_returns_exactly_the_changed_rows(spark, warehouse, tmp_path):
    def refresh_and_collect_entries() -> list[tuple]:
        fields_by_entry = defaultdict(dict)
        refreshed_df = jobs.dashboard_refresh(spark, source, output=tmp_path)
        for *entry_key, field, number, text in rows(refreshed_df):
            fields_by_entry[tuple(entry_key)][field] = (
                text if number is None else number
            )
        return [(section, values) for (section, _), values in fields_by_entry.items()]

    source = warehouse(**WORKED_CASE_TABLES)
    old_entries = refresh_and_collect_entries()
    previous_path = f"{VersionedFolder(spark, tmp_path).latest().path}/sections"
    append_records(source, "screened_txns", [payment("late", "2026-06-03")])
    actual = rows(jobs.snapshot_diff(spark, source, published=tmp_path))
    new_entries = refresh_and_collect_entries()

    assert rows(jobs.snapshot_diff(spark, source, previous=previous_path)) == actual
    expected = [
        (section, "new", values)
        for section, values in new_entries
        if (section, values) not in old_entries
    ]
    assert len(expected) == 5 and all(entry in new_entries for entry in old_entries)
    assert [
        (section, side, json.loads(entry)) for section, side, entry in actual
    ] == expected


def test_malformed_curated_json_is_escaped(spark):
    # Synthetic payloads, deliberately malformed for this test.
    payloads = ['"a", "targets": "b"', "1}", "", "[1] // note", "NaN"]
    sections = dict(zip(snapshot.CURATED_SECTIONS, payloads))
    sections_df = spark.createDataFrame(
        list(sections.items()), "section string, payload string"
    )
    assert (
        json.loads(snapshot.to_json_document(sections_df).first().document) == sections
    )


def test_diff_ignores_json_formatting_but_detects_missing_section(spark):
    old = [
        ("weeklyAlert", '[ {"b": 2.0, "a": 1} ]'),
        ("weeklyAlert", "[ ]"),
        ("weeklyRfi", '[{"a":1}]'),
    ]
    new = [
        ("weeklyAlert", '[{"a":1,"b":2}]'),
        ("weeklyRfi", "[]"),
        ("monthlyTrend", "[]"),
    ]
    snapshots = [
        spark.createDataFrame(records, "section string, payload string")
        for records in (old, new)
    ]
    assert rows(snapshot.diff_rows(*snapshots)) == [("weeklyRfi", "old", '{"a":1}')]
    assert rows(snapshot.diff_sections(*snapshots)) == [
        ("monthlyTrend", 0, True),
        ("weeklyAlert", 1, False),
        ("weeklyRfi", 0, True),
    ]


def test_diff_reports_unparseable_section_as_one_removed_entry(spark):
    malformed_json = '[{ week: "Oct 13", txns: 5 }]'
    old, new = (
        spark.createDataFrame(
            [("weeklyAlert", payload)], "section string, payload string"
        )
        for payload in (malformed_json, "[]")
    )
    ((section, side, entry),) = rows(snapshot.diff_rows(old, new))
    assert (section, side, json.loads(entry)) == (
        "weeklyAlert",
        "old",
        {"value": malformed_json},
    )


def test_rerun_updates_current_json_after_post_commit_failure(
    spark, warehouse, tmp_path
):
    def read_current_document() -> dict:
        return json.loads((tmp_path / "current.json").read_text(encoding="utf-8"))

    source = warehouse(**WORKED_CASE_TABLES)
    first_version = refresh.publish(spark, source, as_of=AS_OF, output=tmp_path).version
    with stop_after_commit(tmp_path), pytest.raises(Stopped):
        refresh.curate(spark, tmp_path, "takeaways", '["Edited"]')
    assert read_current_document() == document(first_version)
    assert refresh.publish(spark, source, as_of=AS_OF, output=tmp_path).version is None
    assert read_current_document()["takeaways"] == ["Edited"]
