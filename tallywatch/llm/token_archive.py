"""Compressed binary storage for token IDs, with blocks that decode independently and in parallel.

Archive directory layout::

    frequencies.bin      frequency table shared by all blocks: one little-endian uint32 per token ID
    shards/*.rans        concatenated blocks
    checkpoints/         one Parquet row per block: shard, byte range, first token and doc ID range

Documents never span blocks. Each block header is followed by the document IDs, a null flag per ID,
the document lengths, and the rANS lane states and words, all little-endian. The header holds the
counts and CRC-32 checksums of the frequency table, the decoded token IDs and the block body.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.llm import binary_files, tasks
from tallywatch.llm.documents import select_keyed_texts
from tallywatch.llm.kernels.ragged import Ragged
from tallywatch.llm.kernels.rans import Coder
from tallywatch.llm.kernels.tokens import compute_checksums
from tallywatch.llm.tokenizing import DocumentTokenizer
from tallywatch.operators.ranking import with_running_totals
from tallywatch.sources import materialize, temporary_tables
from tallywatch.sources.files import FileSystem

_MAGIC = b"rANS"

# Header fields: magic bytes; document, lane and word counts; three checksums.
_HEADER = struct.Struct("<4s6I")
_SECTION_TYPES = ("<i8", "?", "<u4", "<i8", "<u4")

# Each lane stores an 8-byte state, which is about 1% overhead at this many tokens.
_TOKENS_PER_LANE = 512

_BLOCKS_PER_READING_TASK = 32

_PLAIN_BLOCKS_SCHEMA = (
    "part int, block int, doc_ids array<bigint>, lengths array<bigint>, ids binary"
)
_WRITTEN_BLOCKS_SCHEMA = (
    "part int, block int, shard string, offset bigint, size bigint, n_tokens bigint, "
    "min_doc_id bigint, max_doc_id bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class CorruptArchive(ValueError):
    """Raised when a block is corrupt or was written with a different frequency table."""


def write_archive(docs: DataFrame, tokenizer: DocumentTokenizer, folder: str) -> None:
    """Tokenize each full text and write the token IDs to a new ``folder``, sorted by ``doc_id``.

    Null or empty text is encoded as just the end token. Every row is stored: null IDs sort first,
    and rows with the same ID are ordered by text hash. Empty input produces an empty archive.

    Each task attempt writes uniquely named shards. The checkpoints are written last and reference
    only shards from successful attempts, so losing an executor only requires rerunning its tasks.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    sort_by = "doc_id", "row_key"
    ordered = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_by)
        .sortWithinPartitions(*sort_by)
    )
    with temporary_tables(spark):
        schema = f"{_PLAIN_BLOCKS_SCHEMA}, {tasks.SLICES_SCHEMA}"
        tokenized = tasks.map_batches(ordered, partial(_tokenize, tokenizer), schema)
        with tasks.releasing_shuffles(spark):
            uncompressed = materialize(tokenized, "token-blocks", wide_rows=True)
        coder = Coder.for_counts(
            tasks.sum_slices(uncompressed, tokenizer.id_limit, np.int64)
        )
        fs.create_bytes(f"{folder}/frequencies.bin", _serialize_frequency_table(coder))

        compress = partial(_write_shards, coder, fs.qualified(folder))
        blocks = uncompressed.where("ids IS NOT NULL").drop("slice", "addends")
        written = materialize(
            tasks.map_batches(blocks, compress, _WRITTEN_BLOCKS_SCHEMA), "shards"
        )
        with_offsets = with_running_totals(
            written, [], ["part", "block"], end="n_tokens"
        )
        checkpoints = with_offsets.withColumn(
            "first_token", col("end") - col("n_tokens")
        )
        checkpoints.drop("part", "block", "end", "final_end").write.parquet(
            f"{folder}/checkpoints"
        )


def read_archive(
    spark: SparkSession,
    folder: str,
    with_ids: bool = True,
    doc_ids: tuple[int, int] | None = None,
) -> DataFrame:
    """Decode an archive into one row per document, verifying all checksums.

    ``start`` is the document's token offset, and ``ids_crc32`` is the CRC-32 of its token IDs as
    little-endian 32-bit integers. ``doc_ids`` is an optional inclusive ID range; only blocks that
    overlap it are read. A corrupt block raises :class:`CorruptArchive` in the task that reads it.
    """
    fs = FileSystem(spark, folder)
    coder = Coder(np.frombuffer(fs.read_bytes(f"{folder}/frequencies.bin"), "<u4"))
    checkpoints = spark.read.parquet(f"{folder}/checkpoints")
    if doc_ids:
        overlaps = (col("max_doc_id") >= doc_ids[0]) & (col("min_doc_id") <= doc_ids[1])
        checkpoints = checkpoints.where(overlaps)
    n_tasks = checkpoints.count() // _BLOCKS_PER_READING_TASK
    repartitioned = checkpoints.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    )
    decode = partial(_read_blocks, coder, fs.qualified(folder), with_ids)
    docs = tasks.map_batches(
        repartitioned,
        decode,
        _DOCUMENTS_SCHEMA + (", ids array<int>" if with_ids else ""),
    )
    return docs.where(col("doc_id").between(*doc_ids)) if doc_ids else docs


def _tokenize(tokenizer: DocumentTokenizer, batches) -> Iterator[tasks.Columns]:
    """Yield one uncompressed block per chunk of a sorted partition, then its token counts."""
    counts = np.zeros(tokenizer.id_limit, np.int64)
    for block_index, chunk in enumerate(tasks.iter_text_chunks(batches)):
        ids = tokenizer.encode(chunk["text"])
        counts += np.bincount(ids.values, minlength=len(counts))
        yield {
            "part": [TaskContext.get().partitionId()],
            "block": [block_index],
            "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
            "lengths": [ids.sizes],
            "ids": [ids.values.astype(np.min_scalar_type(len(counts))).tobytes()],
        }
    yield tasks.as_slices(counts)


def _write_shards(coder: Coder, folder: str, batches) -> Iterator[tasks.Columns]:
    id_dtype = np.min_scalar_type(len(coder.frequencies))
    rows = (row for batch in batches for row in batch.to_struct_array())
    for partition_id, blocks in groupby(rows, lambda row: row["part"].as_py()):
        shard = f"shards/{partition_id:06d}-{uuid.uuid4().hex}.rans"
        with binary_files.create(f"{folder}/{shard}") as file:
            for row in blocks:
                values = np.frombuffer(row["ids"].as_buffer(), id_dtype)
                doc_ids, lengths = (
                    row["doc_ids"].values,
                    row["lengths"].values.to_numpy(),
                )
                content = _encode_block(
                    coder, doc_ids, Ragged.of_sizes(values, lengths)
                )
                non_null_ids = doc_ids.drop_null().to_pylist() or [None]
                yield {
                    "part": [partition_id],
                    "block": [row["block"].as_py()],
                    "shard": [shard],
                    "offset": [file.tell()],
                    "size": [file.write(content)],
                    "n_tokens": [len(values)],
                    "min_doc_id": non_null_ids[:1],
                    "max_doc_id": non_null_ids[-1:],
                }


def _read_blocks(
    coder: Coder, folder: str, with_ids: bool, batches
) -> Iterator[tasks.Columns]:
    for checkpoint in (row for batch in batches for row in batch.to_pylist()):
        path = f"{folder}/{checkpoint['shard']}"
        offset = checkpoint["offset"]
        content = binary_files.read_range(path, offset, checkpoint["size"])
        try:
            doc_ids, ids = _decode_block(coder, content)
        except ValueError as exc:
            raise CorruptArchive(f"{path}, block at byte {offset}: {exc}") from exc
        yield {
            "doc_id": doc_ids,
            "start": checkpoint["first_token"] + ids.offsets[:-1],
            "n_tokens": ids.sizes,
            "ids_crc32": compute_checksums(ids),
            **({"ids": ids.to_lists()} if with_ids else {}),
        }


def _encode_block(coder: Coder, doc_ids: pa.Array, ids: Ragged) -> bytes:
    states, words = coder.encode(
        ids.values, lanes=-(-len(ids.values) // _TOKENS_PER_LANE)
    )
    sections = doc_ids.fill_null(0), doc_ids.is_null(), ids.sizes, states, words
    body = b"".join(
        np.asarray(s).astype(t).tobytes() for s, t in zip(sections, _SECTION_TYPES)
    )
    checksums = map(
        zlib.crc32, (_serialize_frequency_table(coder), ids.values.astype("<u4"), body)
    )
    return _HEADER.pack(_MAGIC, len(ids), len(states), len(words), *checksums) + body


def _decode_block(coder: Coder, content: bytes) -> tuple[pa.Array, Ragged]:
    magic, n_docs, n_lanes, n_words, table_crc, ids_crc, body_crc = _HEADER.unpack_from(
        content
    )
    if magic != _MAGIC or zlib.crc32(content[_HEADER.size :]) != body_crc:
        raise ValueError("the stored bytes fail their checksum")
    if zlib.crc32(_serialize_frequency_table(coder)) != table_crc:
        raise ValueError("the frequency table fails its checksum")
    sections, offset = [], _HEADER.size
    for dtype, count in zip(_SECTION_TYPES, (n_docs, n_docs, n_docs, n_lanes, n_words)):
        sections.append(np.frombuffer(content, dtype, count, offset).copy())
        offset += sections[-1].nbytes
    doc_ids, is_null, lengths, states, words = sections
    values = coder.decode(states, words, int(lengths.sum()))
    if zlib.crc32(values.astype("<u4", copy=False)) != ids_crc:
        raise ValueError("the decoded ids fail their checksum")
    return pa.array(doc_ids, mask=is_null), Ragged.of_sizes(values, lengths)


def _serialize_frequency_table(coder: Coder) -> bytes:
    return coder.frequencies.astype("<u4").tobytes()
