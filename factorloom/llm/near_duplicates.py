"""Near-duplicate document clustering using tensored MinHash LSH tables and exact verification.

Two shingle sets are a candidate pair if they share a bucket in any table. No candidate is dropped, yet the pairs
within a bucket are never enumerated:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is compared with its pivots, the first members of its buckets. This merges a group of any size in
   linear time.
3. Only buckets with three or more members that still span multiple groups are processed further. A member is pruned
   if it shares too few shingles with other groups to match, which excludes documents that only share boilerplate.
4. The remaining members are compared in bounded-size tiles, which emit only links that merge two groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.batches import (
    counts_to_offsets,
    apply_text_udf,
    returning_memory,
    slice_texts,
)
from factorloom.llm.documents import (
    select_keyed_texts,
    measured,
    select_distinct_documents,
    exclude_documents,
)
from factorloom.llm.shingles import (
    SIGNATURE_SCHEMA,
    LshBanding,
    ShingleSimilarity,
    to_long_lists,
)
from factorloom.operators.components import find_connected_components
from factorloom.operators.joins import deduplicate_by_key
from factorloom.operators.salting import salted_join, with_salt, with_group_aggregates
from factorloom.sources.scratch import materialise_and_clean_up, write_scratch_table

INITIAL_PIVOTS = 2
MEMBER_WEIGHT = 128
LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    banding: LshBanding = LshBanding(),
    block_shingles: int = 64_000,
) -> DataFrame:
    """Return `document`, `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. Null texts
    and texts without words never match. Duplicate rows get the same result. Rows with a null id can be linked, but
    are kept only if every id in their group is null. Texts are never truncated, the similarity threshold is
    inclusive, other columns are ignored, and empty input returns an empty result. Each comparison tile holds two
    blocks of about `block_shingles` shingles.
    """
    texts = select_keyed_texts(docs)
    signature = apply_text_udf(
        lambda batch: banding.signatures(similarity.sets(batch)),
        SIGNATURE_SCHEMA,
        F.col("text"),
    )
    signatures = texts.select("document", signature.alias("signature")).select(
        "document", "signature.*"
    )
    signatures = write_scratch_table(
        signatures.withColumn("node", F.monotonically_increasing_id())
    )
    smallest_id_first = [F.col("document.doc_id").asc_nulls_last(), "node"]
    nodes = write_scratch_table(
        deduplicate_by_key(
            signatures.filter("n_shingles > 0"), ["fingerprint"], smallest_id_first
        )
    )

    pivots = write_scratch_table(
        _select_pivots(nodes.withColumn("group", F.col("node")), banding)
    )
    candidates = nodes.join(pivots, "node", "left_semi")
    candidate_texts = texts.join(
        measured(candidates.select("document", "node")), "document"
    )
    bodies = write_scratch_table(candidate_texts.select("node", "text").distinct())
    roots = find_connected_components(_confirmed(pivots, bodies, similarity))

    unresolved_nodes = nodes.join(
        measured(pivots.filter("unsettled").select("node")), "node", "left_semi"
    )
    members = write_scratch_table(
        _assign_groups(unresolved_nodes, roots).select("node", "group", "halves")
    )
    cross_group_members = write_scratch_table(
        _find_cross_group_buckets(members, banding)
        .select("left", "node", "group")
        .distinct()
    )
    tiles = _build_comparison_tiles(
        cross_group_members, bodies, similarity, block_shingles
    )
    cross_group_links = write_scratch_table(
        _find_cross_group_links(tiles, bodies, similarity)
    )
    if not cross_group_links.isEmpty():
        roots = find_connected_components(roots.unionByName(cross_group_links))
    return _assign_components(signatures, _assign_groups(nodes, roots))


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with the same id and text are deduplicated."""
    groups = materialise_and_clean_up(
        lambda: find_near_duplicates(docs, similarity)
        .groupBy("document", "kept")
        .count()
    )
    return exclude_documents(docs, groups.filter("NOT kept OR count > 1")).union(
        select_distinct_documents(docs, groups.filter("kept AND count > 1"))
    )


def _assign_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )


def _filter_cross_group_keys(
    rows: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Keep rows whose key occurs in multiple groups, adding the minimum group as `first_group` and any `extra_aggs`."""
    aggs = (
        F.min("group").alias("first_group"),
        (F.min("group") < F.max("group")).alias("spans"),
        *extra_aggs,
    )
    return with_group_aggregates(rows, [key], *aggs, salt_by=["node"], having="spans")


def _find_cross_group_buckets(members: DataFrame, banding: LshBanding) -> DataFrame:
    """Return a row per node in each bucket that spans multiple groups. `crowded` flags buckets of three or more.

    A bucket can span groups only if both of its half keys do. Filtering on those first avoids building full table
    keys for most nodes.
    """
    half_keys = members.select(
        "node", "group", F.posexplode("halves").alias("place", "half")
    )
    is_left = F.col("place") < banding.halves
    bucket_keys = (
        _filter_cross_group_keys(half_keys, "half")
        .groupBy("node", "group")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "group", "left", F.xxhash64("left", "right").alias("bucket"))
    )
    return _filter_cross_group_keys(
        bucket_keys, "bucket", (F.count("*") > 2).alias("crowded")
    )


def _select_pivots(nodes: DataFrame, banding: LshBanding) -> DataFrame:
    """Pair each node with the pivots of its two-member buckets and its most frequent pivots from larger buckets.

    A bucket's pivot is its first member, so a node may be its own pivot. `unsettled` flags nodes that are in any
    bucket of three or more.
    """
    collisions = (
        _find_cross_group_buckets(nodes, banding)
        .groupBy("node", F.col("first_group").alias("pivot"))
        .agg(F.count("*").alias("buckets"), F.bool_or("crowded").alias("crowded"))
    )
    node_window = Window.partitionBy("node")
    rank = F.row_number().over(
        node_window.orderBy(F.col("node") == F.col("pivot"), F.desc("buckets"), "pivot")
    )
    ranked = collisions.withColumns(
        {"place": rank, "unsettled": F.bool_or("crowded").over(node_window)}
    )
    return ranked.filter(f"place <= {INITIAL_PIVOTS} OR NOT crowded").drop(
        "place", "buckets"
    )


def _confirmed(
    pairs: DataFrame, bodies: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        is_match = [
            similarity.links(
                len(np.intersect1d(left_set, right_set, assume_unique=True)),
                len(left_set) + len(right_set),
            )
            for chunk in slice_texts(texts)
            for left_set, right_set in zip(
                similarity.sets(texts[chunk]), similarity.sets(other_texts[chunk])
            )
        ]
        return pa.array(is_match, pa.bool_())

    pairs = measured(
        with_salt(pairs.filter("node <> pivot").select("node", "pivot"), ["node"])
    )
    pivot_texts = bodies.selectExpr("node AS pivot", "text AS other").join(
        pairs.drop("node").distinct(), "pivot"
    )
    text_pairs = bodies.join(pairs, "node").join(pivot_texts, ["pivot", "_salt"])
    return text_pairs.filter(is_near_duplicate("text", "other")).select("node", "pivot")


def _build_comparison_tiles(
    candidates: DataFrame,
    bodies: DataFrame,
    similarity: ShingleSimilarity,
    block_shingles: int,
) -> DataFrame:
    """Hash-partition candidates that can still match into blocks, and pair blocks into tiles (`left`, `low`, `high`).

    Tables that share a left half key are processed together, so each text is shuffled once for all of them. Blocks
    of the first group, which is usually the largest, get negative ids and are never compared with each other.
    """
    overlaps = _count_shared_shingles(
        bodies.join(measured(candidates.select("node", "group").distinct()), "node"),
        similarity,
    )
    members = write_scratch_table(
        candidates.join(
            overlaps.filter(f"100 * shared >= {similarity.percent} * size"), "node"
        )
    )
    min_aggs = F.min("size").alias("smallest"), F.min("group").alias("first_group")
    members = (
        with_group_aggregates(members, ["left"], *min_aggs, salt_by=["node"])
        .filter(f"100 * shared >= {similarity.percent} * (size - shared + smallest)")
        .selectExpr(
            "left",
            "node",
            "group",
            "group = first_group AS first",
            f"size + {MEMBER_WEIGHT} AS weight",
        )
    )
    block_aggs = (
        F.expr(f"ceil(sum(if(first, weight, 0)) / {block_shingles}) AS firsts"),
        F.expr(f"ceil(sum(if(first, 0, weight)) / {block_shingles}) AS others"),
        F.expr("min(group) < max(group) AS open"),
    )
    return (
        with_group_aggregates(
            members, ["left"], *block_aggs, salt_by=["node"], having="open"
        )
        .withColumn(
            "block",
            F.expr(
                "if(first, -1 - pmod(hash(node), firsts), pmod(hash(node), others))"
            ),
        )
        .withColumn(
            "partner", F.expr("explode(sequence(if(first, 0, -firsts), others - 1))")
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("left", "low", "high", "block", "node", "group")
    )


def _count_shared_shingles(
    members: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Count each node's shingles (`size`) and those `shared` with other groups, which bounds any cross-group overlap."""
    shingles = apply_text_udf(
        lambda batch: to_long_lists(similarity.sets(batch)),
        "array<long>",
        F.col("text"),
    )
    shingle_sets = write_scratch_table(
        members.select("node", "group", shingles.alias("shingles"))
    )
    shared = _filter_cross_group_keys(
        shingle_sets.select("node", "group", F.explode("shingles").alias("shingle")),
        "shingle",
    )
    shared_counts = shared.groupBy("node").agg(F.count("*").alias("shared"))
    return shingle_sets.select(
        "node", F.size("shingles").cast("long").alias("size")
    ).join(shared_counts, "node")


def _find_cross_group_links(
    tiles: DataFrame, bodies: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        with returning_memory():
            return _merge_tile_groups(tile, similarity)

    tiles_with_text = bodies.join(measured(tiles), "node")
    return tiles_with_text.groupBy("left", "low", "high").applyInArrow(
        compare_tile, "node long, root long"
    )


def _merge_tile_groups(tile: pa.Table, similarity: ShingleSimilarity) -> pa.Table:
    """Compare each member of a tile's high block with its entire low block, merging groups as matches are found."""
    blocks = tile["block"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    if not len(low_rows):
        return LINK_SCHEMA.empty_table()
    shingles = similarity.sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles[row]) for row in low_rows])
    vocabulary, shingle_ids = np.unique(
        np.concatenate([shingles[row] for row in low_rows]), return_inverse=True
    )
    links = []
    for row in high_rows:
        in_other_group = groups[low_rows] != groups[row]
        if in_other_group.any():
            positions = np.searchsorted(vocabulary, shingles[row]) % len(vocabulary)
            shingle_mask = np.zeros(len(vocabulary), np.int32)
            shingle_mask[positions[vocabulary[positions] == shingles[row]]] = 1
            overlaps = np.add.reduceat(
                shingle_mask[shingle_ids], counts_to_offsets(sizes)[:-1], dtype=np.int64
            )
            matched_groups = np.unique(
                groups[
                    low_rows[
                        in_other_group
                        & similarity.links(overlaps, sizes + len(shingles[row]))
                    ]
                ]
            )
            links += [{"node": group, "root": groups[row]} for group in matched_groups]
            groups[np.isin(groups, matched_groups)] = groups[row]
    return pa.Table.from_pylist(links, LINK_SCHEMA)


def _assign_components(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = nodes.select("fingerprint", "group", "document.doc_id")
    min_ids = with_group_aggregates(
        nodes, ["group"], F.min("doc_id").alias("smallest_id"), salt_by=["fingerprint"]
    )
    docs = signatures.select(
        "node", "document", "document.doc_id", "n_shingles", "fingerprint"
    )
    docs = salted_join(
        docs,
        min_ids.select("fingerprint", "smallest_id"),
        ["fingerprint"],
        salt_by=["node"],
        how="left",
    )
    component_id = F.coalesce("smallest_id", "doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(component_id)
    return docs.select(
        "document",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )
