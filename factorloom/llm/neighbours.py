"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into bounded-size shards, which also spreads duplicate vectors across shards.
Each query block searches every shard, the candidate nodes are scored exactly, and Spark merges the top-k results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.llm.batches import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from factorloom.llm.documents import measured
from factorloom.llm.pruned_graph import (
    POINT_BATCH_SIZE,
    GraphParams,
    beam_search,
    build_graph,
    scale_by_max_abs,
)
from factorloom.sources.location import Location
from factorloom.sources.scratch import write_scratch_table

NODE_SCHEMA = "dimension int, shard long, node long, vec_ids array<long>, vector array<double>, edges array<int>"
HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
SEARCH_TASK_KEY = ["dimension", "shard", "block"]


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. Indexed rows and queries are both (`vec_id`, `embedding`); other columns are ignored.

    A row is skipped if its id or vector is null, or its vector is empty, all zeros, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate rows count once, and an id with multiple
    vectors is scored by its best match. An empty index or query set returns no rows.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        shard_rows: int = 16_384,
        shape: GraphParams = GraphParams(),
    ) -> GraphIndex:
        """Index all valid rows and write the result to a new directory, at `path` or under the checkpoint directory."""

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard_graph(shard, shape)

        valid_vectors = _filter_valid_vectors(vectors)
        shards = _assign_hash_partitions(
            valid_vectors,
            _compute_partition_counts(valid_vectors, shard_rows, "shards"),
            "shard",
        )
        nodes = shards.groupBy("dimension", "shard").applyInArrow(
            build_shard, NODE_SCHEMA
        )
        return cls(
            Location(vectors.sparkSession, path).write_parquet(nodes)
            if path
            else write_scratch_table(nodes)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> GraphIndex:
        return cls(Location(spark, path).read_parquet(NODE_SCHEMA))

    def search(
        self, queries: DataFrame, k: int = 20, beam: int = 256, block_rows: int = 16_384
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        Rows with the query's own id are excluded. The score is the double-precision inner product of the original
        vectors. Ties go to the smaller id.
        """

        def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(nodes, query_block, k, max(beam, k + 1))

        valid_queries = _filter_valid_vectors(queries)
        block_counts = _compute_partition_counts(valid_queries, block_rows, "blocks")
        max_shard_ids = measured(
            self.nodes.groupBy("dimension").agg(F.max("shard").alias("last"))
        )
        task_queries = _assign_hash_partitions(
            valid_queries, block_counts, "block"
        ).join(max_shard_ids, "dimension")
        task_queries = task_queries.withColumn(
            "shard", F.expr("explode(sequence(0L, last))")
        )
        task_nodes = self.nodes.join(block_counts, "dimension").withColumn(
            "block", F.expr("explode(sequence(0L, blocks - 1))")
        )
        cogrouped = (
            task_nodes.drop("blocks")
            .groupBy(*SEARCH_TASK_KEY)
            .cogroup(task_queries.groupBy(*SEARCH_TASK_KEY))
        )
        hits = cogrouped.applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("dimension", F.size("vector"))


def _compute_partition_counts(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return measured(
        df.groupBy("dimension").agg(
            F.ceil(F.count("*") / rows_per_partition).alias(output_col)
        )
    )


def _assign_hash_partitions(
    df: DataFrame, counts: DataFrame, output_col: str
) -> DataFrame:
    count_col = counts.columns[-1]
    return (
        df.join(counts, "dimension")
        .withColumn(output_col, F.pmod(F.xxhash64("vec_id"), count_col))
        .drop(count_col)
    )


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_shard_graph(shard: pa.Table, shape: GraphParams) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share a node, since separate nodes would link only to each other."""
    vectors, node_ids = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    node_ids, vec_ids = np.unique(
        np.stack([node_ids, shard["vec_id"].to_numpy()]), axis=1
    )
    return pa.table(
        {
            "dimension": shard["dimension"][: len(vectors)],
            "shard": shard["shard"][: len(vectors)],
            "node": np.arange(len(vectors)),
            "vec_ids": pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(node_ids)), vec_ids
            ),
            "vector": _to_list_array(vectors),
            "edges": _to_list_array(build_graph(vectors, shape).astype(np.int32)),
        }
    )


def _search_shard(nodes: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(nodes) or not len(block):
        return HIT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["vector"])
    queries = _to_matrix(block["vector"])
    query_ids = block["vec_id"].to_numpy()
    vec_ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
    id_counts = pc.list_value_length(nodes["vec_ids"]).to_numpy()
    id_offsets = counts_to_offsets(id_counts)
    candidates = beam_search(
        scale_by_max_abs(vectors),
        _to_matrix(nodes["edges"]),
        scale_by_max_abs(queries, axis=1),
        beam,
    )

    hits = []
    for chunk in (
        slice(start, start + POINT_BATCH_SIZE)
        for start in range(0, len(block), POINT_BATCH_SIZE)
    ):
        # Sum in component order so that identical vectors get identical scores in every shard.
        scores = sum(
            column[candidates[chunk]] * weights[:, None]
            for column, weights in zip(vectors.T, queries[chunk].T)
        )
        top_indices = np.lexsort((vec_ids[id_offsets[candidates[chunk]]], -scores))[
            :, : k + 1
        ]
        top_nodes = np.take_along_axis(candidates[chunk], top_indices, axis=1).ravel()
        hit_counts = np.minimum(id_counts[top_nodes], k + 1)
        pair_indices = counts_to_parent_indices(hit_counts)
        columns = [
            query_ids[chunk][pair_indices // top_indices.shape[1]],
            vec_ids[concat_ranges(id_offsets[top_nodes], hit_counts)],
            np.take_along_axis(scores, top_indices, axis=1).ravel()[pair_indices],
        ]
        hits.append(
            pa.table(columns, schema=HIT_SCHEMA).filter(columns[0] != columns[1])
        )
    max_scores = (
        pa.concat_tables(hits)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "max")])
    )
    return max_scores.rename_columns({"score_max": "score"})
