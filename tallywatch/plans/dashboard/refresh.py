"""Refresh the full dashboard and publish it as dated versions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallywatch import policy
from tallywatch.operators.joins import union_all
from tallywatch.plans.dashboard import checks, snapshot
from tallywatch.plans.dashboard.assembly import (
    SourceTotals,
    compute_snapshot,
    aggregate_sources,
)
from tallywatch.sources import (
    Source,
    VersionedFolder,
    Warehouse,
    materialize,
    scratch_folder,
    temporary_tables,
)
from tallywatch.sources.stored import Version

log = logging.getLogger(__name__)

_DAY_BEFORE = policy.DEFAULT_AS_OF - timedelta(days=1)

# A minimal daily schedule: one day's run, a retry of it, and the next day's run.
DEFAULT_SCHEDULE = (_DAY_BEFORE, _DAY_BEFORE, policy.DEFAULT_AS_OF)


@dataclass(frozen=True)
class PublishResult:
    """The changes detected by a run and the version it published, if any."""

    changes: DataFrame
    version: Version | None


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    previous: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute and write a snapshot, preserving curated sections, and return its flattened values.

    Curated sections come from the ``previous`` table if given, else from the latest version in
    ``output``, else from the source's ``previous_snapshot``. A run that fails a check raises
    :class:`~tallywatch.plans.dashboard.checks.PublishBlocked` and adds nothing to ``output``.
    """
    warehouse = Warehouse(spark, source)
    folder = VersionedFolder(spark, output or scratch_folder(spark, "dashboard"))
    new_snapshot = compute_snapshot(
        warehouse, _load_previous_snapshot(warehouse, previous, output), as_of
    )
    version = _write(new_snapshot, folder, as_of)
    return snapshot.flatten_snapshot(snapshot.read_snapshot(spark, version))


def refresh_and_publish(
    spark: SparkSession,
    source: Source,
    *,
    report_dates: Sequence[date] = DEFAULT_SCHEDULE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the dashboard for each report date, and publish a version if something changed.

    Each run starts from the latest version in ``output``. The source is aggregated once for all
    runs, so rows that arrive in the meantime are picked up by the next call. The result shows, per
    run and section, what changed and whether the run published.
    """
    warehouse = Warehouse(spark, source)
    output = output or scratch_folder(spark, "dashboard")
    checks.require_targets(_load_previous_snapshot(warehouse, None, output))
    with temporary_tables(spark) as materialize_result:
        totals = aggregate_sources(warehouse, *report_dates)
        run_reports, version_count = [], 0
        for run_number, as_of in enumerate(report_dates, start=1):
            result = publish(spark, source, as_of=as_of, output=output, totals=totals)
            published = result.version is not None
            version_count += published
            run_reports.append(
                result.changes.select(
                    lit(run_number).alias("run_number"),
                    "section",
                    lit(as_of).alias("as_of"),
                    "entries",
                    "changed",
                    lit(published).alias("published"),
                    lit(version_count).alias("versions"),
                )
            )
        # Write a single file to preserve run order; each run has only a few rows.
        return materialize_result(union_all(*run_reports).coalesce(1), "runs")


def publish(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date,
    output: str,
    totals: SourceTotals | None = None,
) -> PublishResult:
    """Refresh the dashboard and add a version to ``output`` only if a section changed.

    The date stamp counts as a section. Retrying an interrupted run is idempotent: either the
    interrupted run's version is not visible, or the retry detects no changes. In the latter case
    it only updates ``current.json``, if the interrupted run had not yet done so.

    ``totals``, if given, must be aggregated from ``source`` for report dates including ``as_of``.
    """
    warehouse = totals.tables if totals else Warehouse(spark, source)
    folder = VersionedFolder(spark, output)
    previous_snapshot = _load_previous_snapshot(warehouse, None, output)
    new_snapshot = compute_snapshot(warehouse, previous_snapshot, as_of, totals)
    changes = materialize(
        snapshot.diff_sections(previous_snapshot, new_snapshot), "section-changes"
    )
    if changes.where("changed").isEmpty():
        log.info("nothing changed as of %s; %s is left as it is", as_of, folder.root)
        snapshot.publish_current_document(spark, folder)
        return PublishResult(changes, None)
    return PublishResult(changes, _write(new_snapshot, folder, as_of))


def curate(spark: SparkSession, output: str, section: str, text: str) -> Version:
    """Republish the latest version in ``output`` with one curated section set to ``text``."""
    if section not in snapshot.CURATED_SECTIONS:
        raise ValueError(
            f"{section} is not one of the curated sections {snapshot.CURATED_SECTIONS}"
        )
    folder = VersionedFolder(spark, output)
    latest_version = folder.latest()
    if latest_version is None:
        raise FileNotFoundError(f"nothing has been published to {folder.root}")
    payload = when(col("section") == section, text).otherwise(col("payload"))
    updated_snapshot = snapshot.read_snapshot(spark, latest_version).withColumn(
        "payload", payload
    )
    checks.require_targets(updated_snapshot)
    return snapshot.write_snapshot(updated_snapshot, folder, latest_version.label)


def run_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    published: str | None = None,
) -> DataFrame:
    """Dry-run a refresh and return each computed section's row count, date range and rule count.

    Reads the previous snapshot from the ``published`` folder if given, and never writes to it.
    """
    warehouse = Warehouse(spark, source)
    previous_snapshot = _load_previous_snapshot(warehouse, None, published)
    return snapshot.summarise(compute_snapshot(warehouse, previous_snapshot, as_of))


def snapshot_diff(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    previous: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Dry-run a refresh and return the dashboard rows it would add or remove.

    Rows are compared by value, so a week that only changed position is omitted, while a week
    restated by late-arriving data appears as both removed and added. The baseline is the
    ``previous`` table, the latest version in the ``published`` folder, or the source's snapshot.
    """
    warehouse = Warehouse(spark, source)
    previous_snapshot = _load_previous_snapshot(warehouse, previous, published)
    return snapshot.diff_rows(
        previous_snapshot, compute_snapshot(warehouse, previous_snapshot, as_of)
    )


def _load_previous_snapshot(
    warehouse: Warehouse, location: str | None, folder: str | None
) -> DataFrame:
    if location is not None:
        return Warehouse(
            warehouse.spark, {"previous_snapshot": location}
        ).previous_snapshot
    latest_version = (
        VersionedFolder(warehouse.spark, folder).latest() if folder else None
    )
    return (
        snapshot.read_snapshot(warehouse.spark, latest_version)
        if latest_version
        else warehouse.previous_snapshot
    )


def _write(new_snapshot: DataFrame, folder: VersionedFolder, as_of: date) -> Version:
    version = snapshot.write_snapshot(new_snapshot, folder, as_of.isoformat())
    log.info("wrote %s", version.path)
    for section, row_count, first_date, last_date, rule_count in snapshot.summarise(
        new_snapshot
    ).take(len(snapshot.SECTIONS)):
        details = [
            f"{row_count} rows",
            first_date and f"{first_date} to {last_date}",
            rule_count and f"{rule_count} rules",
        ]
        log.info("%s: %s", section, ", ".join(filter(None, details)))
    return version
