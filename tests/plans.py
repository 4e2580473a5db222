"""Helpers for configuring and inspecting Spark physical plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Force large-scale execution paths on small data: no auto-broadcast, multiple tasks, small batches.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}

_active_recording: ContextVar[list[str]] = ContextVar("recording")

# Recordings shared across threads, including those that run Spark's streaming micro-batches.
_shared_recordings: list[list[str]] = []


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. After an action, this shows the executed plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def recorded_plans(all_threads: bool = False) -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written within the context."""
    plans: list[str] = []
    reset_token = _active_recording.set(plans)
    if all_threads:
        _shared_recordings.append(plans)
    try:
        yield plans
    finally:
        _active_recording.reset(reset_token)
        if all_threads:
            _shared_recordings.pop()


def record_writes():
    """Return a patch that captures the plans of Parquet writes for :func:`recorded_plans`."""
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        if (
            plans := _active_recording.get(next(iter(_shared_recordings), None))
        ) is not None:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    return patch.object(DataFrameWriter, "parquet", record_and_write)
