"""Count tokens per document in flat, unindexed token files."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    transform,
    when,
)

from tallywatch.llm import binary_files
from tallywatch.llm.tasks import Columns, map_batches
from tallywatch.operators.ranking import with_running_totals
from tallywatch.sources import materialize

_BLOCKS_PER_TASK = 16

_SCANNED_BLOCKS_SCHEMA = "path string, block bigint, n_tokens bigint, ends array<int>"


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` and byte ``length`` of each file in a directory or matching a glob."""
    return spark.read.format("binaryFile").load(location).select("path", "length")


def count_document_tokens(
    files_df: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Find document boundaries, reading the files in ``path`` order as one stream of ``dtype`` ids.

    Returns each document's zero-based ``ordinal``, its ``start`` offset in the stream, and
    ``n_tokens`` including the trailing ``separator``. Blocks are scanned independently, and a prefix
    sum over their token and separator counts gives their global offsets. A document can therefore
    span any number of blocks and files.

    Two consecutive separators produce an empty, one-token document. Tokens after the last separator
    form a final document with ``terminated`` set to false. Duplicate file entries are counted once.
    Empty files and rows with a null path or length are ignored. A file that ends in the middle of a
    token id raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize
    scan_blocks = partial(
        _scan_for_separators, separator, dtype, block_tokens * token_bytes
    )
    blocks_df = _split_into_blocks(files_df, token_bytes, block_tokens * token_bytes)
    scanned_df = materialize(
        map_batches(blocks_df, scan_blocks, _SCANNED_BLOCKS_SCHEMA), "separators"
    )

    totals_df = with_running_totals(
        scanned_df, [], ["path", "block"], tokens="n_tokens", docs=size("ends")
    )
    block_offset = col("tokens") - col("n_tokens")
    offsets_df = totals_df.select(
        (col("docs") - size("ends")).alias("first_ordinal"),
        transform("ends", lambda end: block_offset + end).alias("ends"),
        when(col("tokens") == col("final_tokens"), col("tokens")).alias("stream_end"),
    )
    return _resolve_document_boundaries(materialize(offsets_df, "placed-blocks"))


def _split_into_blocks(
    files_df: DataFrame, token_bytes: int, block_bytes: int
) -> DataFrame:
    valid_df = (
        files_df.select("path", "length")
        .where("path IS NOT NULL AND length > 0")
        .distinct()
    )
    num_blocks = when(
        col("length") % token_bytes == 0, ceil(col("length") / block_bytes)
    ).otherwise(raise_error(concat("path", lit(" ends in the middle of a token id"))))
    total_blocks = valid_df.agg(F.sum(num_blocks)).first()[0] or 0
    num_partitions = max(
        total_blocks // _BLOCKS_PER_TASK,
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    return valid_df.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    ).repartition(num_partitions)


def _scan_for_separators(
    separator: int, dtype: str, block_bytes: int, batches
) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        offset = row["block"] * block_bytes
        num_bytes = min(block_bytes, row["length"] - offset)
        token_ids = np.frombuffer(
            binary_files.read_range(row["path"], offset, num_bytes), dtype
        )
        yield {
            "path": [row["path"]],
            "block": [row["block"]],
            "n_tokens": [len(token_ids)],
            "ends": [np.flatnonzero(token_ids == separator).astype(np.int32) + 1],
        }


def _resolve_document_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Convert each block's separator offsets into one row per document.

    A block's first document starts after the last separator in the preceding blocks.
    """
    open_docs_df = blocks_df.where("size(ends) > 0").selectExpr(
        "first_ordinal + size(ends) AS first_ordinal",
        "element_at(ends, -1) AS first_start",
    )
    boundary_blocks_df = blocks_df.where("size(ends) > 0 OR stream_end IS NOT NULL")
    starts = array_prepend("ends", coalesce("first_start", lit(0)))
    spans = arrays_zip(starts.alias("start"), col("ends").alias("end"))
    spans_df = boundary_blocks_df.join(open_docs_df, "first_ordinal", "left").select(
        "first_ordinal", "stream_end", posexplode(spans).alias("place", "span")
    )
    return spans_df.selectExpr(
        "first_ordinal + place AS ordinal",
        "span.start AS start",
        "coalesce(span.end, stream_end) - span.start AS n_tokens",
        "span.end IS NOT NULL AS terminated",
    ).where("n_tokens > 0")
