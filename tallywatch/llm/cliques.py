"""Link large groups of near-duplicates without pairwise comparison.

The size of the symmetric difference between two token sets is a metric. By the triangle inequality,
two sets that are each within half the allowed distance of a common centroid must match. A large
group's centroid is the set of tokens present in most of its members, and the members close to it
form a clique. Only the remaining members need to be compared with the whole group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    isnotnull,
    size,
    struct,
    xxhash64,
)

from tallywatch.llm import tiles
from tallywatch.llm.kernels.overlaps import JaccardThreshold
from tallywatch.operators.joins import lookup_join, salted_lookup_join
from tallywatch.sources import materialize


def find_cliques(
    members: DataFrame, splits: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign a single ``clique`` to each set that is close to the centroid of a split group."""
    split_members = salted_lookup_join(members, splits, "group", "inner")
    by_token = split_members.withColumn("token", explode("tokens")).groupBy(
        "group", "members", "token"
    )
    majority_tokens = by_token.count().where("2 * count > members")
    centroids = majority_tokens.groupBy("group").agg(
        collect_list("token").alias("centre")
    )
    joined = salted_lookup_join(
        split_members, materialize(centroids, "centres", wide_rows=True), "group"
    )
    distance = (
        col("size") + size("centre") - 2 * size(array_intersect("tokens", "centre"))
    )
    near_centroid = joined.where(
        isnotnull("centre") & threshold.is_central(distance, col("size"))
    )
    clique_id = xxhash64(F.max(struct("members", "group"))).alias("clique")
    return materialize(
        near_centroid.groupBy("set_id", "copies").agg(clique_id), "cliques"
    )


def count_clique_links(cliques: DataFrame) -> DataFrame:
    """Count each set's ``links`` to other documents in its clique and add the clique's ``root`` set."""
    doc_count = F.sum("copies").alias("documents")
    root = F.min("set_id").alias("root")
    totals = cliques.groupBy("clique").agg(doc_count, root)
    joined = salted_lookup_join(cliques, materialize(totals, "clique-totals"), "clique")
    return joined.selectExpr("set_id", "documents - copies AS links", "root")


def build_non_clique_tiles(
    members: DataFrame, splits: DataFrame, cliques: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles for every pair in a group, except pairs within the group's largest clique."""
    labelled = lookup_join(members, cliques.drop("copies"), "set_id")
    sizes = labelled.where("clique IS NOT NULL").groupBy("group", "clique").count()
    largest = sizes.groupBy("group").agg(
        F.max(struct("count", "clique"))["clique"].alias("main")
    )
    labelled = salted_lookup_join(
        labelled, materialize(largest, "main-cliques"), "group", like=members
    )
    labelled = materialize(labelled, "labelled-members", wide_rows=True)

    inside = labelled.where("clique = main")
    outside = labelled.where("(clique = main) IS NOT TRUE")
    outside_splits = tiles.find_oversized_groups(outside, block_weight)
    pairwise_tiles = tiles.build_pairwise_tiles(outside, outside_splits)
    cross_tiles = tiles.build_cross_tiles(
        outside.where("main IS NOT NULL"), outside_splits, inside, splits
    )
    # Both kinds of tile use the same block numbering, so rehash the cross tile ids to avoid collisions.
    return pairwise_tiles.unionByName(
        cross_tiles.withColumn("tile", xxhash64("tile"))
    ).drop("main")
