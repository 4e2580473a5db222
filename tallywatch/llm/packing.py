"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

The heuristic depends only on piece lengths, of which there are at most ``capacity`` distinct values.
Spark computes a length histogram, one global packing plan is built from it, and each piece looks up
its slot in the plan by rank. Partition boundaries therefore add no extra sequences.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from tallywatch.llm.documents import select_texts
from tallywatch.llm.kernels.ragged import Ragged, sizes_to_offsets, concat_ranges
from tallywatch.llm.kernels.tokens import compute_checksums
from tallywatch.llm.tasks import Columns, map_batches, map_texts
from tallywatch.llm.tokenizing import DocumentTokenizer
from tallywatch.operators.ranking import with_running_totals
from tallywatch.sources import materialize

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder and the
    rest are full length. ``start`` is the piece's token offset in its document, and ``offset`` is
    its token offset in sequence ``sequence_id``. ``with_ids`` adds the piece's token ``ids``.

    Null or empty text is encoded as just the end token. Every row is packed, including duplicates
    and rows with a null id. Equal-length pieces are assigned in ``doc_id`` and ``piece`` order, so
    the result is independent of partitioning. Empty input returns no rows.
    """
    ids_field = ", ids array<int>" if with_ids else ""
    split_docs = partial(_tokenize_and_split, tokenizer, capacity, with_ids)
    pieces_df = materialize(
        map_texts(select_texts(docs), split_docs, _PIECES_SCHEMA + ids_field), "pieces"
    )

    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        counts[length] = count
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(_PackingPlan(counts))

    def assign_slots(batches):
        for batch in batches:
            slots = broadcast_plan.value.places(batch["rank"].to_numpy() - 1)
            yield {**dict(zip(batch.column_names, batch.columns)), **slots}

    ranked_df = with_running_totals(
        pieces_df, [], ["length", "doc_id", "piece", "ids_crc32"], rank=lit(1)
    )
    return map_batches(
        ranked_df,
        assign_slots,
        f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint{ids_field}",
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate pieces packed ``with_ids`` into each sequence's ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    columns = (
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr("sequence_id", *columns)
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[length]`` items of each length into bins of size ``len(counts) - 1``.

    Each bin is filled greedily with the longest items that fit. Its smallest item is then replaced
    by the best-fitting pair of unpacked items, if that leaves less free space. Yields each bin
    pattern (item counts by length) with the number of consecutive bins that use it.
    """
    remaining = counts.copy()
    capacity = len(counts) - 1
    while remaining.any():
        available, pattern, free_space = remaining.copy(), Counter(), capacity
        while len(fitting_sizes := np.flatnonzero(available[: free_space + 1])):
            smallest = int(fitting_sizes[-1])
            pattern[smallest] = min(int(available[smallest]), free_space // smallest)
            available[smallest] -= pattern[smallest]
            free_space -= smallest * pattern[smallest]

        required = pattern.copy()
        pair = _find_best_fit_pair(available, free_space + smallest)
        if sum(pair) > smallest:
            required.update(pair)
            pattern = required - Counter([smallest])
        num_bins = 1 + min(
            (int(remaining[size]) - required[size]) // n for size, n in pattern.items()
        )
        for size, n in pattern.items():
            remaining[size] -= n * num_bins
        yield pattern, num_bins


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the pair of item sizes with the largest sum that fits in ``free_space``.

    Ties are broken in favour of the most balanced pair, to save small items for later bins.
    """
    sizes = np.flatnonzero(counts[:free_space])
    smaller = sizes[2 * sizes <= free_space]
    larger = sizes[np.searchsorted(sizes, free_space - smaller, "right") - 1]
    pair_sums = np.where(
        (smaller < larger) | (counts[smaller] > 1), smaller + larger, 0
    )
    if not pair_sums.any():
        return ()
    best_idx = np.flatnonzero(pair_sums == pair_sums.max())[-1]
    return int(smaller[best_idx]), int(larger[best_idx])


class _PackingPlan:
    """Run-length encoded slots, with one run per piece length and bin pattern, sorted by length.

    A pattern repeats until too few pieces of some length remain, so the number of patterns scales
    with the capacity rather than the corpus size.
    """

    def __init__(self, counts: np.ndarray):
        runs, first_sequence = [], 0
        for pattern, num_bins in best_two_fit(counts):
            offset = 0
            for length, per_bin in sorted(pattern.items(), reverse=True):
                runs.append(
                    (length, first_sequence, offset, per_bin, per_bin * num_bins)
                )
                offset += length * per_bin
            first_sequence += num_bins
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._first_ranks = sizes_to_offsets(self._runs[:, -1])

    def places(self, ranks: np.ndarray) -> Columns:
        run_idx = np.searchsorted(self._first_ranks, ranks, "right") - 1
        length, first_sequence, offset, per_bin, _ = self._runs[run_idx].T
        bin_idx, slot_idx = np.divmod(ranks - self._first_ranks[run_idx], per_bin)
        return {
            "sequence_id": first_sequence + bin_idx,
            "offset": offset + slot_idx * length,
        }


def _tokenize_and_split(
    tokenizer: DocumentTokenizer, capacity: int, with_ids: bool, chunk: pa.RecordBatch
) -> Columns:
    token_ids = tokenizer.encode(chunk["text"])
    piece_counts = -(-token_ids.sizes // capacity)
    doc_idx = np.arange(len(token_ids)).repeat(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    start = np.maximum(
        token_ids.sizes[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity, 0
    )
    pieces = Ragged(
        token_ids.values,
        np.append(token_ids.offsets[doc_idx] + start, len(token_ids.values)),
    )
    return {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": start,
        "length": pieces.sizes,
        "ids_crc32": compute_checksums(pieces),
        **({"ids": pieces.to_lists()} if with_ids else {}),
    }
