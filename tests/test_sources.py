"""Tests for reading source tables and writing results."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from tallywatch import jobs
from tallywatch.functions.dates import DayRange, utc_day
from tallywatch.session import run_concurrently
from tallywatch.sources import (
    SchemaError,
    StoredTable,
    VersionedFolder,
    Warehouse,
    materialize,
    scratch_folder,
    temporary_tables,
)
from tallywatch.sources.formats import FILE_OPTIONS, save
from tests.compare import rows
from tests.plans import get_physical_plan


def make_int_df(spark, *values):
    return spark.range(1).select(
        explode(lit(list(values)).cast("array<int>")).alias("n")
    )


def test_schema_error_reports_table_and_columns(spark, awkward):
    payments = Warehouse(spark, awkward).payments()
    invalid_df = payments.drop("is_rfi").withColumn("txn_ts", lit("yesterday"))
    with pytest.raises(
        SchemaError, match="screened_txns.*txn_ts is string.*is_rfi is missing"
    ):
        jobs.source_load_audit(spark, {"screened_txns": invalid_df})


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="client_segments"):
        jobs.client_tiers(spark, tmp_path)


def test_compatible_types_are_cast(spark):
    source_df = spark.sql("""
        SELECT 7 AS profile_id, 12L AS rule_id,
            TIMESTAMP_NTZ '2026-03-08 02:30:00.000001' AS created_at,
            'transaction' AS checkpoint, 1Y AS status, 'ignored' AS extra,
            array(named_struct('type', 'VERIFY'), named_struct('type', 'ACCEPT')) AS actions
    """)
    assert rows(jobs.current_rule_versions(spark, {"rule_versions": source_df})) == [
        ("7", "12", datetime(2026, 3, 8, 2, 30, 0, 1), 1, "ACCEPT,VERIFY", True)
    ]


def test_sources_can_mix_dataframes_paths_and_catalog_tables(spark, awkward, tmp_path):
    tables = Warehouse(spark, awkward)
    tables.client_segments.write.orc(str(tmp_path / "segments.orc"))
    tables.excluded_accounts.createOrReplaceTempView("listed_accounts")
    sources = {
        "screened_txns": tables.payments(),
        "client_segments": tmp_path / "segments.orc",
        "excluded_accounts": "table:listed_accounts",
    }
    assert rows(jobs.weekly_core(spark, sources)) == rows(
        jobs.weekly_core(spark, awkward)
    )


@pytest.mark.parametrize("table", ["screened_txns", "rule_evaluations"])
@pytest.mark.parametrize("file_format", FILE_OPTIONS)
def test_file_format_round_trip(spark, awkward, tmp_path, file_format, table):
    original_df = Warehouse(spark, awkward).table(table)
    path = f"{tmp_path}/rows.{file_format}"
    save(original_df, path)
    assert rows(Warehouse(spark, {table: path}).table(table)) == rows(original_df)


def test_malformed_text_file_raises_instead_of_returning_nulls(spark, tmp_path):
    # Synthetic input, intentionally malformed.
    (tmp_path / "segments.json").write_text('{"client_id": "C1", "segm')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        jobs.client_tiers(
            spark, {"client_segments": tmp_path / "segments.json"}
        ).collect()


def test_date_filter_prunes_partitions(spark, awkward, tmp_path):
    days = DayRange(date(2026, 8, 10), date(2026, 8, 17))
    path = str(tmp_path / "payments")
    august_df = Warehouse(spark, awkward).payments(
        DayRange(date(2026, 8, 1), date(2026, 8, 20))
    )
    august_df.withColumn("txn_date", utc_day("txn_ts")).write.partitionBy(
        "txn_date"
    ).parquet(path)
    pruned_df = Warehouse(spark, {"screened_txns": path}).payments(days)
    assert "PartitionFilters: [isnotnull(txn_date" in get_physical_plan(pruned_df)
    assert rows(pruned_df) == rows(Warehouse(spark, awkward).payments(days))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(make_int_df(spark, 1).repartition(1), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_temporary_tables_cleans_up_only_tables_in_its_scope(spark):
    def write_temp_table() -> Path:
        (file,) = materialize(
            make_int_df(spark, 1).repartition(1), "example"
        ).inputFiles()
        return Path(urlparse(file).path)

    outer_file = write_temp_table()
    with temporary_tables(spark):
        files = [
            write_temp_table(),
            *run_concurrently(spark, write_temp_table, write_temp_table),
        ]
        assert all(file.exists() for file in files)
    assert outer_file.exists() and not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "example")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(make_int_df(spark, 1, 2))
    with pytest.raises(PySparkException):
        StoredTable(spark, tmp_path).replace(
            make_int_df(spark, 0).selectExpr("1 div n AS n")
        )
    assert rows(StoredTable(spark, tmp_path).read()) == [(1,), (2,)]

    StoredTable(spark, tmp_path).replace(make_int_df(spark, 3))
    assert rows(StoredTable(spark, tmp_path).read()) == [(3,)]
    assert [
        version.number for version in VersionedFolder(spark, tmp_path).history()
    ] == [2, 1]


def test_partitions_are_replaced_and_appended_independently(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by=col("n") % 10)
    table.replace(make_int_df(spark, 1, 2, 3))
    old_files = table.read(["3"]).inputFiles()
    table.replace_partitions(make_int_df(spark, 11), ["1", "2"], "second")
    table.append(make_int_df(spark, 21, 4), "third")
    assert rows(table.read()) == [(3,), (4,), (11,), (21,)]
    assert rows(table.read(["1", "9"])) == [(11,), (21,)]
    assert table.last_partitions() == ["1", "4"]
    assert rows(table.read_last_write(["1", "3"])) == [(21,)]
    assert rows(table.read_earlier_writes(["1", "4"])) == [(11,)]
    assert (table.last_label(), table.read(["3"]).inputFiles()) == ("third", old_files)


def test_compaction_rewrites_only_partitions_over_max_writes_and_preserves_label(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path, partition_by=col("n") % 10)
    for value in (1, 11, 2, 21):
        table.append(make_int_df(spark, value), f"load-{value}")
    old_files = table.read(["2"]).inputFiles()
    table.compact(max_writes=2)
    assert (rows(table.read()), table.last_label()) == (
        [(1,), (2,), (11,), (21,)],
        "load-21",
    )
    assert (
        len(table.read(["1"]).inputFiles()) == 1
        and table.read(["2"]).inputFiles() == old_files
    )


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    StoredTable(spark, tmp_path).replace(make_int_df(spark, 0), "earlier-run")
    table = StoredTable(spark, tmp_path)
    for value in range(4):
        table.replace(make_int_df(spark, value), f"write-{value}")
    labels = [version.label for version in VersionedFolder(spark, tmp_path).history()]
    assert labels == ["write-3", "write-2", "earlier-run"]
    assert Path(tmp_path / "notes.txt").exists()


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert rows(StoredTable(spark, tmp_path, schema="n int").read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_compaction_skips_large_writes(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(50_000, numPartitions=1), "large")
    (large_file,) = table.read().inputFiles()
    for i in range(3):
        table.append(spark.range(1, numPartitions=1), f"small-{i}")
    table.compact(max_writes=2)
    files = table.read().inputFiles()
    assert len(files) == 2 and large_file in files and table.read().count() == 50_003
