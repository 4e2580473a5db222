"""Connected components and shortest paths for clients that share accounts.

Links are the ``(client_id, account_id)`` edges of a bipartite graph. Accounts are never expanded
into client pairs. The two Arrow UDFs are nested functions, so executors do not need this package
installed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallywatch.operators.joins import lookup_join, split_heavy_keys, union_all
from tallywatch.sources import materialize, temporary_tables

# Maximum size, in links, of a component that is searched in a single task.
MAX_LINKS_PER_TASK = 200_000

# Number of BFS hops to run on larger components before recomputing components on the rest.
_HOPS_PER_SPLIT = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``client_id`` sharing an account with another client."""
    min_clients = links.groupBy("account_id").agg(F.min("client_id").alias("b"))
    edges = lookup_join(links, min_clients, "account_id", "inner").selectExpr(
        "client_id AS a", "b"
    )
    return label_components(edges).withColumnRenamed("node", "client_id")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomized contraction: each iteration merges every node into a randomly ranked nearby
    node, shrinking the graph by a constant factor in expectation (Bögeholz, Brand and Todor, 2020).
    """
    with temporary_tables(edges.sparkSession) as persist_result:
        edges = materialize(edges.where("a != b"), "edges")
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                materialize(_merge_nearby(edges, seed=len(mappings)), "merges")
            )
            edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

        # Compose the mappings in reverse, smallest first, so each join is bounded by its iteration.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _relabel(mapping, "root", labels)
        return persist_result(
            labels.selectExpr("node", "root AS component"), "components"
        )


def find_nearest_origin(
    links: DataFrame, origins: DataFrame, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return each reachable client's nearest ``origin`` (smallest on ties) and the ``hops`` to it.

    Runs a multi-source breadth-first search (BFS) from ``origins``, after pruning single-client
    accounts and components with no origin. Components with at most ``max_links`` links are fully
    searched within one task. Larger ones are searched with joins, a few hops at a time. Traversed
    links are removed until the rest splits into small components, so a long tail on a large
    component does not need one iteration per hop. The exception is a path with no origins that is
    itself longer than ``max_links``.
    """
    frontier = origins.selectExpr("client_id", "0 AS hops", "client_id AS origin")
    visited = [frontier]
    shared_accounts = links.groupBy("account_id").count().where("count > 1")
    links = materialize(
        lookup_join(links, shared_accounts, "account_id", "left_semi"), "shared-links"
    )
    while True:
        members = connected_components(links)
        reachable = (
            lookup_join(members, frontier, "client_id", "left_semi")
            .select("component")
            .distinct()
        )
        members = materialize(
            lookup_join(members, reachable, "component", "left_semi"), "members"
        )
        labelled_links = lookup_join(links, members, "client_id", "inner")
        small_components, large_components = split_heavy_keys(
            labelled_links, "component", max_links
        )
        visited.append(
            _search_within_tasks(
                lookup_join(small_components, frontier, "client_id"), max_links
            )
        )
        if large_components is None:
            return union_all(*visited)
        links = large_components.drop("component")
        for _ in range(_HOPS_PER_SPLIT):
            links, frontier = _advance(links, frontier)
            if frontier.isEmpty():
                return union_all(*visited)
            visited.append(frontier)


def _merge_nearby(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the lowest-ranked node reachable within a batch of edges."""

    def find_batch_roots(batches):
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            rank = np.empty(len(endpoints.dictionary), np.int64)
            rank[codes] = np.concatenate([batch["rank_a"], batch["rank_b"]])
            rank_order = np.argsort(rank)
            a, b = np.split(np.argsort(rank_order)[codes], 2)

            root = np.arange(len(rank))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]

            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "rank": rank[rank_order][root],
                    "root": nodes.take(root),
                }
            )

    ranked = edges.withColumns(
        {f"rank_{end}": xxhash64(lit(seed), end) for end in "ab"}
    )
    node_type = dict(edges.dtypes)["a"]
    candidates = ranked.mapInArrow(
        find_batch_roots, f"node {node_type}, rank bigint, root {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("rank", "root"))["root"].alias("root")
    )


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "a", merge), "b", merge).where("a != b")
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return relabelled.select(*endpoints).distinct()


def _relabel(df: DataFrame, column: str, merge: DataFrame) -> DataFrame:
    mapping = merge.select(col("node").alias(column), col("root").alias("merged"))
    joined = lookup_join(df, mapping, column)
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")


def _advance(links: DataFrame, frontier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Advance the BFS by one hop and return the remaining links and the next frontier."""
    nearest = F.min(struct("hops", "origin")).alias("nearest")
    reached_accounts = (
        lookup_join(links, frontier, "client_id", "inner")
        .groupBy("account_id")
        .agg(nearest)
    )
    remaining = lookup_join(links, frontier, "client_id", "left_anti")
    remaining = materialize(
        lookup_join(remaining, reached_accounts, "account_id"), "links"
    )
    next_frontier = (
        remaining.where("nearest IS NOT NULL")
        .groupBy("client_id")
        .agg(F.min("nearest").alias("nearest"))
        .selectExpr("client_id", "nearest.hops + 1 AS hops", "nearest.origin")
    )
    return remaining.where("nearest IS NULL").drop("nearest"), materialize(
        next_frontier, "frontier"
    )


def _search_within_tasks(links: DataFrame, max_links: int) -> DataFrame:
    """Run an in-memory BFS on batches of small components, starting from their frontier clients.

    All frontier clients must be the same distance from an origin.
    """

    def run_bfs(table):
        clients, accounts = (
            table[name].combine_chunks().dictionary_encode()
            for name in ("client_id", "account_id")
        )
        a = clients.indices.to_numpy()
        b = accounts.indices.to_numpy() + len(clients.dictionary)
        adjacency = np.append(b, a)[np.append(a, b).argsort()]
        degrees = np.bincount(np.append(a, b))
        end_offsets = degrees.cumsum()

        sources = (
            table.append_column("node", clients.indices).drop_null().sort_by("origin")
        )
        frontier, first_indices = np.unique(
            sources["node"].to_numpy(), return_index=True
        )
        nearest = np.full(len(degrees), len(sources))
        depths = np.zeros(len(degrees), np.int32)
        nearest[frontier], depth = first_indices, 0
        while len(frontier):
            counts, depth = degrees[frontier], depth + 1
            offsets = (end_offsets[frontier] - counts.cumsum()).repeat(
                counts
            ) + np.arange(counts.sum())
            neighbours = adjacency[offsets]
            candidate_sources = nearest[frontier].repeat(counts)
            is_unvisited = nearest[neighbours] == len(sources)
            np.minimum.at(
                nearest, neighbours[is_unvisited], candidate_sources[is_unvisited]
            )
            frontier = np.unique(neighbours[is_unvisited])
            depths[frontier] = depth

        reached_clients = np.flatnonzero(depths[: len(clients.dictionary)])
        nearest_sources = sources.take(nearest[reached_clients])
        hops = nearest_sources["hops"].to_numpy() + depths[reached_clients] // 2
        columns = [
            clients.dictionary.take(reached_clients),
            hops,
            nearest_sources["origin"],
        ]
        return pa.table(columns, names=["client_id", "hops", "origin"])

    num_cores = links.sparkSession.sparkContext.defaultParallelism
    num_batches = max(num_cores, links.count() // max_links)
    batched = links.withColumn("batch", pmod(xxhash64("component"), lit(num_batches)))
    output_schema = links.select("client_id", "hops", "origin").schema
    return batched.groupBy("batch").applyInArrow(run_bfs, output_schema)
