"""An exact Jaccard self-join on word shingles with separate strategies for small and large sets.

Implements the size-aware join of Deng, Tao and Li (2018) on prefixes sorted by ascending frequency:

1. Documents with identical shingle sets are deduplicated into one set.
2. An inverted index counts the sets that contain each shingle. A set keeps only shingles shared
   with another set, and is pruned if too few remain for any match.
3. Two matching sets share two shingles in their slightly extended prefixes. So a small set
   enumerates these shingle pairs, and is compared only with sets that share one. A large set would
   have too many pairs, and scans the posting lists of its prefix instead. The size boundary between
   small and large is chosen to minimize the estimated total cost.
4. Candidates are verified in tiles, or in a large group by their distance to its centroid, and the
   links are merged into connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from tallywatch.llm import cliques, tasks, tiles
from tallywatch.llm.documents import (
    corpus_sort_key,
    select_keyed_texts,
    join_findings,
    drop_flagged_documents,
)
from tallywatch.llm.kernels.hashing import HashIndex, hash_sets
from tallywatch.llm.kernels.overlaps import (
    MAX_SCANNED_LIST_LENGTH,
    JaccardThreshold,
    count_overlaps,
)
from tallywatch.llm.kernels.ragged import Ragged, changes, run_offsets, union_components
from tallywatch.llm.kernels.words import Words, build_shingle_sets
from tallywatch.llm.summaries import (
    DuplicateSetFilter,
    BroadcastLookup,
    collect_most_frequent,
)
from tallywatch.operators.graph import label_components
from tallywatch.operators.joins import estimated_bytes, lookup_join, salted_lookup_join
from tallywatch.sources import materialize, temporary_tables

_SHINGLES_PER_BUCKET = 1 << 20

# Input bytes per summary file, chosen so that each file is a few megabytes.
_TEXT_BYTES_PER_FILE = 1 << 28

# A shingle found in this many sets of one chunk may occur in a large fraction of the corpus.
_MIN_CHUNK_FREQUENCY = 4
_MAX_COMMON_SHINGLES = 1 << 18

# Cost of shuffling one key, relative to scanning one posting list entry.
_KEY_COST = 2
_MAX_BOUNDARY = 4096

_SET_STATS_SCHEMA = "doc_id bigint, row_key bigint, set_id bigint, size bigint, shingle bigint, holders bigint"
_POSTINGS_SCHEMA = "bucket bigint, shingle binary, set_id binary"
_CANDIDATES_SCHEMA = "set_id bigint, size bigint, copies bigint, prefix int, scan_cost bigint, tokens array<bigint>"


def link_documents(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
    block_weight: int = tiles.BLOCK_WEIGHT,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have at least the given ``similarity``.

    Returns one row per document: ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in its
    connected component), the number of linked documents, whether it ``is_first`` in its component,
    and its ``row_key``. Words are compared after ASCII lowercasing. ``boundary`` sets the maximum
    size of a small set; like ``block_weight``, it affects performance but never the result.

    A text with fewer than ``width`` words is one shingle. A text that is null or has no words has
    no shingles and no links. Duplicate rows are linked to each other. Null ids sort last, so
    ``component_id`` is null only if all ids in the component are. Empty input returns no rows.
    """
    threshold = JaccardThreshold(similarity)
    with temporary_tables(
        docs.sparkSession, _estimate_summary_file_count(docs)
    ) as persist_result:
        texts = select_keyed_texts(docs)
        set_stats = materialize(
            tasks.map_batches(
                texts, partial(_compute_set_stats, width), _SET_STATS_SCHEMA
            ),
            "census",
        )
        members = set_stats.where("size IS NOT NULL").drop("shingle", "holders")
        sets = members.where("size > 0").groupBy("set_id", "size")
        sets = sets.agg(
            F.count("*").alias("copies"), F.min(corpus_sort_key()).alias("first")
        )
        sets = materialize(sets.withColumn("row_key", col("first.row_key")), "sets")

        candidates = _find_candidate_sets(
            texts, sets, _broadcast_common_shingles(set_stats), width, threshold
        )
        boundary = (
            choose_size_boundary(candidates, threshold)
            if boundary is None
            else boundary
        )
        groups = _assign_candidate_groups(candidates, threshold, boundary)
        links = _verify_candidate_links(candidates, groups, threshold, block_weight)

        with_components = salted_lookup_join(
            members, _find_duplicate_components(sets, links), "set_id"
        )
        result = with_components.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first.row_key = row_key, true) AS is_first",
            "row_key",
        )
        return persist_result(result, "linked-documents")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep a single copy of the first document in each component, preserving all columns."""
    linked = link_documents(docs, **options).where("n_links > 0")
    duplicate_counts = (
        linked.groupBy("row_key", "is_first").count().where("NOT is_first OR count > 1")
    )
    duplicates = materialize(duplicate_counts, "surplus-documents")
    unflagged = drop_flagged_documents(docs, duplicates)
    duplicated_firsts = duplicates.where("is_first")
    if duplicated_firsts.isEmpty():
        return unflagged
    deduplicated = join_findings(docs, duplicated_firsts, "inner").dropDuplicates(
        ["row_key"]
    )
    return unflagged.union(deduplicated.select("doc.*"))


def choose_size_boundary(candidates: DataFrame, threshold: JaccardThreshold) -> int:
    """Return the lowest-cost size boundary between pair enumeration and posting list scans."""
    prefix = col("prefix").cast("double")
    per_size = candidates.groupBy(least("size", lit(_MAX_BOUNDARY + 1))).agg(
        F.sum(prefix * (prefix + 1) / 2), F.sum(prefix), F.sum("scan_cost")
    )
    totals = np.zeros((3, _MAX_BOUNDARY + 2))
    for size, *sums in per_size.collect():
        totals[:, size] = sums
    pair_counts, entries, scan_costs = totals.cumsum(axis=1)
    sizes = np.arange(_MAX_BOUNDARY + 1)
    posting_counts = entries[-1] - entries[threshold.least_overlap(sizes + 1) - 1]
    return int(
        np.argmin(
            _KEY_COST * (pair_counts[sizes] + posting_counts)
            + scan_costs[-1]
            - scan_costs[sizes]
        )
    )


def _estimate_summary_file_count(docs: DataFrame) -> int | None:
    """Estimate a per-document table's file count, or return None if not below the shuffle partitions."""
    spark = docs.sparkSession
    count = max(
        estimated_bytes(docs) // _TEXT_BYTES_PER_FILE,
        spark.sparkContext.defaultParallelism,
    )
    return (
        count if count < int(spark.conf.get("spark.sql.shuffle.partitions")) else None
    )


def _build_hashed_shingle_sets(
    width: int, chunk: pa.RecordBatch
) -> tuple[Ragged, np.ndarray]:
    sets = build_shingle_sets(Words(chunk["text"]).by_text(), width)
    return sets, hash_sets(sets)


def _compute_set_stats(width: int, batches):
    """Yield each document's set id and size, and the frequencies of each chunk's common shingles."""
    for chunk in tasks.iter_text_chunks(batches):
        sets, set_ids = _build_hashed_shingle_sets(width, chunk)
        keys = {"doc_id": chunk["doc_id"], "row_key": chunk["row_key"]}
        yield {**keys, "set_id": set_ids, "size": sets.sizes}
        distinct = sets.take(np.unique(set_ids, return_index=True)[1])
        shingles, frequencies = np.unique(distinct.values, return_counts=True)
        is_common = frequencies >= _MIN_CHUNK_FREQUENCY
        yield {"shingle": shingles[is_common], "holders": frequencies[is_common]}


def _broadcast_common_shingles(set_stats: DataFrame) -> BroadcastLookup:
    frequencies = (
        set_stats.where("holders > 0")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    table = collect_most_frequent(
        materialize(frequencies, "common-shingles"), "holders", _MAX_COMMON_SHINGLES
    )
    return BroadcastLookup(set_stats.sparkSession, table["shingle"], table["holders"])


def _find_candidate_sets(
    texts: DataFrame,
    sets: DataFrame,
    common: BroadcastLookup,
    width: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return sets that may have a match, each with its shared shingles as ``tokens``, rarest first."""
    buckets = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_BUCKET
    build_postings = partial(
        _build_postings, width, DuplicateSetFilter(sets), common, buckets
    )
    postings = tasks.map_texts(texts.drop("doc_id"), build_postings, _POSTINGS_SCHEMA)
    count_frequencies = partial(_count_shingle_frequencies, common, buckets)
    shared = tasks.map_buckets(
        postings, count_frequencies, f"{_POSTINGS_SCHEMA}, holders binary"
    )
    sizes = sets.selectExpr(
        f"pmod(set_id, {buckets}) AS bucket", "set_id", "size", "copies"
    )
    candidates = tasks.map_buckets(
        shared,
        partial(_assemble_candidates, threshold),
        _CANDIDATES_SCHEMA,
        beside=sizes,
    )
    with tasks.releasing_shuffles(texts.sparkSession):
        return materialize(candidates, "candidate-sets", wide_rows=True)


def _build_postings(
    width: int,
    copies: DuplicateSetFilter,
    common: BroadcastLookup,
    buckets: int,
    chunk: pa.RecordBatch,
) -> tasks.Columns:
    sets, set_ids = _build_hashed_shingle_sets(width, chunk)
    originals = copies.originals(set_ids, chunk["row_key"].to_numpy())
    sets = sets.take(originals)
    shingles = sets.values.view(np.int64)
    set_ids = set_ids[originals].repeat(sets.sizes)
    # Common shingles need no counting, so partition their long posting lists by set id to avoid skew.
    partition_keys = np.where(common.get(shingles, 0) > 0, set_ids, shingles)
    return tasks.pack(partition_keys % buckets, shingle=shingles, set_id=set_ids)


def _count_shingle_frequencies(
    common: BroadcastLookup, buckets: int, postings: pa.Table
) -> tasks.Columns:
    """Return postings and frequencies for shingles found in multiple sets, bucketed by set id."""
    shingles, set_ids = (
        tasks.unpack(postings[name], np.int64) for name in ("shingle", "set_id")
    )

    def get_frequencies(order):
        lengths = np.diff(run_offsets(shingles[order]))
        return common.get(shingles[order], lengths.repeat(lengths))

    order = shingles.argsort()
    order = order[get_frequencies(order) > 1]
    order = order[np.lexsort((set_ids[order], shingles[order]))]
    order = order[changes(shingles[order], set_ids[order])]
    counts = get_frequencies(order)
    order, counts = order[counts > 1], counts[counts > 1].astype(np.float32)
    bucket_ids = set_ids[order] % buckets
    return tasks.pack(
        bucket_ids, shingle=shingles[order], set_id=set_ids[order], holders=counts
    )


def _assemble_candidates(
    threshold: JaccardThreshold, shared: pa.Table, sets: pa.Table
) -> tasks.Columns:
    shingles = tasks.unpack(shared["shingle"], np.int64)
    frequencies = tasks.unpack(shared["holders"], np.float32)
    set_indices = HashIndex(sets["set_id"].to_numpy()).find(
        tasks.unpack(shared["set_id"], np.int64)
    )
    counts = np.bincount(set_indices, minlength=len(sets))
    # Shingles unique to a set are its rarest, so they count against its prefix length.
    prefix_lengths = counts - threshold.least_overlap(sets["size"].to_numpy()) + 1
    may_match = prefix_lengths > 0
    order = np.flatnonzero(may_match[set_indices])
    order = order[np.lexsort((shingles[order], frequencies[order], set_indices[order]))]
    tokens = Ragged.of_sizes(shingles[order], counts[may_match])
    scan_costs = Ragged(
        np.minimum(frequencies[order], MAX_SCANNED_LIST_LENGTH).astype(int),
        tokens.offsets,
    )
    return {
        **{
            name: sets[name].to_numpy()[may_match]
            for name in ("set_id", "size", "copies")
        },
        "prefix": prefix_lengths[may_match],
        "scan_cost": scan_costs.heads(prefix_lengths[may_match]).sums(),
        "tokens": tokens.to_lists(),
    }


def _assign_candidate_groups(
    candidates: DataFrame, threshold: JaccardThreshold, boundary: int
) -> DataFrame:
    """Assign sorted ``groups`` to sets that share a shingle pair, or a posting list with a large set.

    A group's id is the minimum set id for a blocking key. The many keys shared by the same
    near-duplicates therefore map to one group, and each set is shuffled roughly once.
    """
    is_large = col("size") > boundary
    may_match_large = col("size") >= threshold.least_overlap(boundary + 1)
    token_keys = when(may_match_large, F.slice("tokens", 1, col("prefix"))).otherwise(
        array()
    )
    pair_keys = when(~is_large, _hash_prefix_pairs()).otherwise(array())
    keyed = candidates.select(
        "set_id", "size", explode(concat(pair_keys, token_keys)).alias("key")
    )
    key_groups = keyed.groupBy("key").agg(
        F.min("set_id").alias("group"), F.count("*").alias("sets")
    )
    key_groups = materialize(key_groups.where("sets > 1").drop("sets"), "meetings")
    by_set = salted_lookup_join(keyed, key_groups, "key", "inner").groupBy(
        "set_id", "size"
    )
    return materialize(
        by_set.agg(sort_array(collect_set("group")).alias("groups")), "groups"
    )


def _hash_prefix_pairs() -> Column:
    return expr("""flatten(transform(
            slice(tokens, 2, prefix),
            (later, place) -> transform(slice(tokens, 1, place + 1), one -> xxhash64(one, later))
        ))""")


def _verify_candidate_links(
    candidates: DataFrame,
    groups: DataFrame,
    threshold: JaccardThreshold,
    block_weight: int,
) -> DataFrame:
    exploded_groups = posexplode("groups").alias("place", "group")
    splits = tiles.find_oversized_groups(
        groups.select("size", exploded_groups), block_weight
    )
    sets = candidates.join(groups.drop("size").hint("merge"), "set_id").select(
        "*", exploded_groups
    )
    members = sets.selectExpr(
        "group",
        "set_id",
        "size",
        "copies",
        "tokens",
        "slice(groups, 1, place) AS earlier_groups",
    )

    def compute_tile_links(tiled: DataFrame) -> DataFrame:
        labelled = tiled.withColumn("clique", coalesce("clique", "set_id"))
        schema = "set_id bigint, links bigint, root bigint"
        return tiles.map_tiles(labelled, partial(_count_links, threshold), schema)

    if splits.isEmpty():
        links = compute_tile_links(
            tiles.build_diagonal_tiles(members.withColumn("clique", lit(None)), splits)
        )
    else:
        members = materialize(members, "members", wide_rows=True)
        clique_members = cliques.find_cliques(members, splits, threshold)
        links = compute_tile_links(
            cliques.build_non_clique_tiles(
                members, splits, clique_members, block_weight
            )
        )
        links = links.unionByName(cliques.count_clique_links(clique_members))
    return materialize(links, "links")


def _count_links(threshold: JaccardThreshold, batch: pa.RecordBatch) -> tasks.Columns:
    """Reduce the links within tiles to a count per set and the edges of a spanning forest."""
    set_ids, copies, clique, is_right = (
        np.asarray(batch[name]) for name in ("set_id", "copies", "clique", "is_right")
    )
    earlier_groups = Ragged.from_lists(batch["earlier_groups"])
    links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left, right, linked in tiles.verify_tiles(batch, threshold):
        # Count each link once: outside cliques, in one direction, and in the first group with both sets.
        linked &= clique[left, None] != clique[right]
        linked &= ~is_right[left, None] | (left[:, None] > right)
        linked &= (
            count_overlaps(earlier_groups.take(left), earlier_groups.take(right)) == 0
        )
        links[left] += linked @ copies[right]
        links[right] += copies[left] @ linked
        a, b = linked.nonzero()
        roots = union_components(roots, left[a], right[b])
    has_links = links > 0
    return {
        "set_id": set_ids[has_links],
        "links": links[has_links],
        "root": set_ids[roots[has_links]],
    }


def _find_duplicate_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` document for each duplicated or linked set."""
    labels = label_components(links.selectExpr("set_id AS a", "root AS b"))
    totals = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = lookup_join(totals, labels.withColumnRenamed("node", "set_id"), "set_id")
    members = sets.join(linked, "set_id", "left").selectExpr(
        "set_id",
        "first",
        "coalesce(component, set_id) AS component",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    members = materialize(members.where("n_links > 0"), "related-sets")
    first_docs = materialize(
        members.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    components = salted_lookup_join(members.drop("first"), first_docs, "component")
    return materialize(components.drop("component"), "classes")
