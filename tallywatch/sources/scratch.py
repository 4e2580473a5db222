"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.files import FileSystem

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Parquet writers and readers buffer thousands of rows, too many when a row can be several MB.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}

# Paths of the scratch tables written in the innermost ``temporary_tables`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("written")

# Number of output files per table requested by the current block.
_files: ContextVar[int | None] = ContextVar("files", default=None)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_dir(spark)}/tallywatch-{app_id}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, name: str, wide_rows: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner
    accurate size statistics, which determine whether a later join can broadcast the table.
    ``wide_rows`` writes small row groups to limit writer and reader memory usage.
    """
    return _write_table(rows, name, _scratch_paths.get([]), wide_rows)


@contextmanager
def temporary_tables(
    spark: SparkSession, files: int | None = None
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Track the tables written by :func:`materialize` in this block and delete them on exit.

    A result may depend on those tables, so write or collect it inside the block, or pass it to the
    yielded function, which materializes it in the enclosing scope. Tables written outside any block
    are subject to the shared directory's retention policy, like Spark's own checkpoints.

    If the tables are known to be small, set ``files`` to repartition each into that many files
    instead of writing one small file per task. This does not apply to ``wide_rows`` tables.
    """
    materialize_in_outer_scope = partial(_write_table, paths=_scratch_paths.get([]))
    paths: list[str] = []
    paths_token = _scratch_paths.set(paths)
    files_token = _files.set(files or _files.get())
    try:
        yield materialize_in_outer_scope
    finally:
        _scratch_paths.reset(paths_token)
        _files.reset(files_token)
        for path in paths:
            FileSystem(spark, path).remove_own(path)


def _write_table(
    rows: DataFrame, name: str, paths: list[str], wide_rows: bool = False
) -> DataFrame:
    path = scratch_folder(rows.sparkSession, name)
    if _files.get() and not wide_rows:
        rows = rows.repartition(_files.get())
    rows.write.options(**(_WIDE_ROW_OPTIONS if wide_rows else {})).parquet(path)
    paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywatch-"))
        scratch_dir = sc.getCheckpointDir()
    return scratch_dir.rstrip("/")
