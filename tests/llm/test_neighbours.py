from collections import defaultdict

import numpy as np
import pytest

from factorloom.llm.neighbours import GraphIndex
from factorloom.llm.pruned_graph import (
    GraphParams,
    beam_search,
    build_graph,
    scale_by_max_abs,
)
from factorloom.llm.queries import nearest_neighbours
from tests.llm.corpus import documents, read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def collect_ranked_neighbours(neighbours_df):
    ranked = defaultdict(list)
    for row in neighbours_df.orderBy("rank").collect():
        ranked[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(ranked[row.query_id])
    return ranked


def recall_at_k(ranked, vectors, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, actual in ranked.items():
        exact_ranking = ids[
            np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))
        ]
        hits += len(
            set(exact_ranking[exact_ranking != query_id][:k]) & set(dict(actual))
        )
        assert (
            actual == sorted(actual, key=lambda hit: (-hit[1], hit[0]))
            and len(actual) == k
        )
        assert dict(actual) == pytest.approx(
            {key: np.dot(vectors[query_id], vectors[key]) for key, _ in actual}, 1e-12
        )
    return hits / (k * len(ranked))


def test_recall_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    ranked = collect_ranked_neighbours(nearest_neighbours(spark, data_dir))
    assert set(ranked) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall_at_k(ranked, vectors, 20) > 0.98


def test_recall_with_shards_query_blocks_and_duplicate_vectors(spark, tmp_path):
    matrix = np.random.default_rng(1).normal(size=(1500, 12))
    matrix[::3] = matrix[0]
    vectors_df = documents(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    GraphIndex.build(
        vectors_df,
        str(tmp_path / "index"),
        shard_rows=400,
        shape=GraphParams(degree=12, build_beam=24),
    )
    index = GraphIndex.open(spark, str(tmp_path / "index"))
    assert sorted(
        vec_id for row in index.nodes.collect() for vec_id in row.vec_ids
    ) == list(range(1500))
    ranked = collect_ranked_neighbours(
        index.search(vectors_df.filter("vec_id < 90"), k=5, beam=32, block_rows=40)
    )
    assert len(ranked) == 90 and recall_at_k(ranked, dict(enumerate(matrix)), 5) > 0.97


@pytest.mark.parametrize("kind", ["varied lengths", "tight clusters"])
def test_recall_with_small_beam_width(kind):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(3100, 24))
    centres = rng.normal(size=(25, 24))[rng.integers(25, size=3100)]
    matrix = (
        noise * rng.lognormal(0, 0.5, (3100, 1))
        if kind == "varied lengths"
        else centres + noise / 20
    )
    queries, vectors = matrix[:100], matrix[100:]
    neighbours = beam_search(
        scale_by_max_abs(vectors),
        build_graph(vectors, GraphParams()),
        scale_by_max_abs(queries),
        48,
    )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, neighbours)
            ]
        )
        > 0.95
    )


def test_pruning_keeps_long_range_edge_out_of_dense_cluster():
    angles = np.array([0, 0.05, 0.06, 0.07, 0.08, -1])
    edges = build_graph(
        np.column_stack([np.cos(angles), np.sin(angles)]), GraphParams(degree=2)
    )
    assert edges[0, :2].tolist() == [1, 5]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
        (1, [-3.0, 0.0]),
    ]
    rows += [
        (4, [1e100, 0.0]),
        (5, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = documents(spark, rows, VECTORS_SCHEMA)
    ranked = collect_ranked_neighbours(
        GraphIndex.build(df).search(
            df.filter("vec_id = 0 OR vec_id >= 5 OR vec_id IS NULL")
        )
    )
    assert ranked == {0: [(4, 1e100), (2, 2.0), (3, 2.0), (1, -1.0)]}


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert GraphIndex.build(empty_df).search(single_row_df).collect() == []
    assert GraphIndex.build(single_row_df).search(empty_df).collect() == []
