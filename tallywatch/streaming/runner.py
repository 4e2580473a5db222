"""Helpers for running streaming queries that write to stored tables."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources import StoredTable, temporary_tables
from tallywatch.sources.files import FileSystem

Transform = Callable[[DataFrame], DataFrame]

_PLANNING_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    output: str,
    every: str | None,
    mode: str = "append",
) -> None:
    """Run a streaming query, calling ``write_batch`` with each micro-batch and its label.

    After an interruption, Spark replays the last batch under the same label. A non-idempotent
    writer must skip the batch if its table has already committed that label. ``mode`` is
    ``append`` for stateless streams and ``update`` for stateful aggregations.
    """
    settings = {
        name: stream_df.sparkSession.conf.get(name) for name in _PLANNING_SETTINGS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark pins the first run's settings for its state store; stateless streams need not.
        if mode == "append":
            for name, value in settings.items():
                batch_df.sparkSession.conf.set(name, value)
        with temporary_tables(batch_df.sparkSession):
            write_batch(batch_df, f"batch-{batch_id}")

    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_streaming_totals(
    stream_df: DataFrame,
    aggregate: Transform,
    combine: Transform,
    output: str,
    every: str | None,
) -> DataFrame:
    """Maintain a small table of running totals at ``<output>/table`` and return it.

    ``aggregate`` computes a batch's partial aggregates and ``combine`` merges them. Each batch is
    planned as an independent job, so partitioning and join strategies are not fixed at startup.
    """
    spark = stream_df.sparkSession
    schema = combine(aggregate(spark.createDataFrame([], stream_df.schema))).schema
    table = StoredTable(spark, f"{output}/table", schema=schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if table.last_label() != label:
            partials = aggregate(batch_df)
            table.replace(
                combine(partials.unionByName(table.read().select(partials.columns))),
                label,
            )

    run_stream(stream_df, write_batch, output, every)
    return table.read()


def enforce_partition_layout(spark: SparkSession, output: str, **layout: int) -> None:
    """Record an output's partition layout and raise ``ValueError`` if a later run changes it.

    With a different layout, a batch would look for existing rows in the wrong partitions.
    """
    fs = FileSystem(spark, str(output))
    path = f"{output}/layout.json"
    if not fs.exists(path):
        fs.create_text(path, json.dumps(layout))
    elif (saved_layout := json.loads(fs.read_text(path))) != layout:
        raise ValueError(
            f"{output} was started with {saved_layout} and cannot continue with {layout}"
        )
