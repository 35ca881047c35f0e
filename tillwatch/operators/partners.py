"""Exact co-occurrence detection for members that share at least two holders, without listing all pairs per holder.

Holders and members form a bipartite graph in which two holders and two shared members make a 4-cycle.
Each cycle is found from its highest-degree node by visiting only lower-ranked nodes (Chiba and Nishizeki,
"Arboricity and Subgraph Listing Algorithms", 1985). A holder or member with a third of all rows is then
only ever a start node, so its cost is linear rather than quadratic in its row count.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    conv,
    count,
    floor,
    getbit,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    xxhash64,
)

from tillwatch.functions.columns import sums
from tillwatch.operators.joins import salted_join
from tillwatch.sources.workspace import checkpoint, written


class CooccurrenceResult(NamedTuple):
    """The result of `find_cooccurrences`.

    Attributes:
        counts: The exact number of co-occurring members (`partners`) for each `member` that has any.
        links: A subset of the co-occurring pairs with the same connected components as the full set.
    """

    counts: DataFrame
    links: DataFrame


def find_cooccurrences(
    df: DataFrame, holder: str, member: str, max_expanded_size: int = 16
) -> CooccurrenceResult:
    """Find partners: ids in the `member` column that share at least two ids in the `holder` column.

    The members shared by two holders form a clique. Cliques of up to `max_expanded_size` members are expanded
    into pairs; larger ones are counted with bitmaps. The threshold affects neither counts nor connectivity.
    """
    edges = _rank_edges_by_degree(
        df.select(col(holder).alias("holder"), col(member).alias("member")).dropna()
    )
    direct_pairs = (
        _find_two_hop_paths(edges, "member", "holder")
        .groupBy("start", "end")
        .count()
        .filter(col("count") > 1)
    )
    cliques = _find_cliques(_find_two_hop_paths(edges, "holder", "member"))
    small_cliques = cliques.filter(col("size") <= max_expanded_size)
    large_cliques = cliques.filter(col("size") > max_expanded_size)
    clique_pairs = small_cliques.join(
        small_cliques.select("clique", col("member").alias("partner")), "clique"
    )
    symmetric_pairs = direct_pairs.select(
        stack(lit(2), "start", "end", "end", "start").alias("member", "partner")
    )
    pairs = checkpoint(
        symmetric_pairs.union(clique_pairs.select("member", "partner"))
        .filter(col("member") != col("partner"))
        .distinct()
    )
    if large_cliques.isEmpty():
        return CooccurrenceResult(_count_partners_from_pairs(pairs), pairs)
    star_edges = large_cliques.select("member", "smallest").filter(
        col("member") != col("smallest")
    )
    return CooccurrenceResult(
        _count_partners_with_cliques(pairs, large_cliques), pairs.union(star_edges)
    )


def _rank_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and encode each endpoint as a struct that orders all nodes by degree.

    Edges with a degree-1 endpoint are dropped because they cannot be part of a cycle.
    """
    edges = ranked = checkpoint(edges.distinct())
    for side in ("holder", "member"):
        degrees = (
            edges.groupBy(side)
            .agg(count("*").alias("degree"))
            .filter(col("degree") > 1)
        )
        node = struct(
            "degree", lit(side == "member").alias("is_member"), col(side).alias("id")
        )
        ranked = (
            salted_join(ranked, degrees, side).withColumn(side, node).drop("degree")
        )
    return checkpoint(ranked)


def _find_two_hop_paths(edges: DataFrame, endpoint_col: str, via_col: str) -> DataFrame:
    """Return two-hop paths (`start`, `via`, `end`) between same-side nodes where `start` ranks highest by degree."""
    via = col(via_col).id.alias("via")
    first_hops = edges.filter(col(endpoint_col) > col(via_col)).select(
        via, col(endpoint_col).alias("start")
    )
    paths = salted_join(
        edges.select(via, col(endpoint_col).alias("end")), first_hops, "via"
    )
    return paths.filter(col("start") > col("end")).select(
        col("start.id").alias("start"), "via", col("end.id").alias("end")
    )


def _find_cliques(holder_paths: DataFrame) -> DataFrame:
    """Return the members shared by each holder pair (`clique`), with the clique's `size` and `smallest` member."""
    shared_members = holder_paths.select(
        struct("start", "end").alias("clique"), col("via").alias("member")
    )
    sizes = shared_members.groupBy("clique").agg(
        count("*").alias("size"), F.min("member").alias("smallest")
    )
    return checkpoint(
        salted_join(shared_members, sizes.filter(col("size") > 1), "clique")
    )


def _count_partners_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("member").agg(count("*").alias("partners"))


def _count_partners_with_cliques(pairs: DataFrame, cliques: DataFrame) -> DataFrame:
    """Count each member's distinct partners across `pairs` and `cliques`, any of which may overlap.

    Members of exactly the same cliques form an equivalence class (`kind`), identified by a 128-bit fingerprint of
    those cliques, and share the same clique partners. Each clique is stored as bitmaps over buckets of 32,768
    members, so a class's partners are counted from the union of a few bitmaps without being enumerated.
    """
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "clique")) for seed in (1, 2)))
    member_classes = cliques.groupBy("member").agg(fingerprint.alias("kind"))
    # Reindex members, because sparse ids would put each one in a separate bitmap.
    member_classes = written(
        member_classes.withColumn("number", monotonically_increasing_id() + 1)
    )
    member_classes = member_classes.withColumns(
        {"block": bitmap_bucket_number("number"), "bit": bitmap_bit_position("number")}
    )
    members = salted_join(cliques, member_classes, "member")
    clique_bitmaps = members.groupBy("clique", "block").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    class_bitmaps = salted_join(
        members.select("clique", "kind").distinct(), clique_bitmaps, "clique"
    )
    class_bitmaps = written(
        class_bitmaps.groupBy("kind", "block").agg(
            bitmap_or_agg("bitmap").alias("bitmap")
        )
    )

    class_counts = class_bitmaps.groupBy("kind").agg(
        (F.sum(bitmap_count("bitmap")) - 1).alias("partners")
    )
    clique_partner_counts = salted_join(member_classes, class_counts, "kind").select(
        "member", "partners"
    )

    indexed_pairs = salted_join(
        pairs, member_classes.select("member", "kind"), "member"
    )
    indexed_pairs = salted_join(
        indexed_pairs,
        member_classes.select(col("member").alias("partner"), "block", "bit"),
        "partner",
    )
    byte = conv(
        F.hex(col("bitmap").substr(floor(col("bit") / 8) + 1, lit(1))), 16, 10
    ).cast("int")
    double_counted = salted_join(
        indexed_pairs, class_bitmaps, ["kind", "block"]
    ).filter(getbit(byte, col("bit") % 8) == 1)
    corrections = _count_partners_from_pairs(double_counted).withColumn(
        "partners", -col("partners")
    )
    return (
        clique_partner_counts.union(_count_partners_from_pairs(pairs))
        .union(corrections)
        .groupBy("member")
        .agg(*sums("partners"))
    )
