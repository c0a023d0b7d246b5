import zlib

import numpy as np
import pytest

from factorloom.llm.boosting import BoostingParams, fit_boosted_trees
from factorloom.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from factorloom.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
    write_documents,
    write_table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_doc_id(quality_scores(spark, data_dir))
    assert all(
        row.held_out == is_held_out(key) and row.predicted == (row.score >= 0.5)
        for key, row in scores.items()
    )
    held_out = [
        label for label in read_rows(data_dir, "labels") if is_held_out(label["doc_id"])
    ]
    accuracy = np.mean(
        [scores[label["doc_id"]].predicted == label["quality"] for label in held_out]
    )
    assert accuracy > max(
        0.93, np.mean([label["quality"] for label in held_out]) + 0.05
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = write_documents(
        tmp_path,
        [
            generate_text(30, seed) if seed % 2 else "BUY!! " * seed
            for seed in range(90)
        ],
    )

    def compute_scores(flip_held_out):
        labels = [
            (doc_id + (flip_held_out and is_held_out(doc_id))) % 2
            for doc_id in range(90)
        ]
        return collect_by_doc_id(
            quality_scores(
                spark, write_table(tmp_path, "labels", doc_id=range(90), quality=labels)
            )
        )

    assert compute_scores(False) == compute_scores(True)
    assert all(
        row.predicted == row.doc_id % 2
        for row in quality_scores(spark, data_dir).collect()
    )


def test_vectorized_prediction_matches_per_tree_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > 0.2)).astype(int)
    model = fit_boosted_trees(rows[:2500], labels[:2500], BoostingParams(trees=30))

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = np.array(
        [
            model.bias + sum(traverse_tree(row, *tree) for tree in trees)
            for row in rows[2500:]
        ]
    )
    assert model.probabilities(rows[2500:]) == pytest.approx(1 / (1 + np.exp(-margins)))
    assert np.mean((margins > 0) == labels[2500:]) > 0.97


def test_statistics_match_hand_computed_values(spark):
    actual = collect_by_doc_id(
        compute_document_statistics(
            documents(spark, [(0, "go"), (1, "Go go 12.\né #"), (2, None)])
        )
    )
    assert dict(zip(STATISTICS, actual[1].statistics)) == pytest.approx(
        {
            **dict(
                bytes=14,
                capitals=1 / 14,
                digits=2 / 14,
                sentence_marks=1 / 14,
                symbols=1 / 14,
            ),
            **dict(
                white_space=4 / 14,
                beyond_ascii=2 / 14,
                word_count=5,
                word_mean_length=2,
                word_distinct=0.8,
            ),
            **dict(
                word_most_frequent=0.4,
                word_repeats_previous=0.2,
                word_ends_sentence=0.2,
                line_count=2,
            ),
            **dict(
                line_mean_length=6.5,
                line_distinct=1,
                line_most_frequent=0.5,
                line_repeats_previous=0,
            ),
            "line_ends_sentence": 0.5,
        }
    )
    assert not any(actual[2].statistics)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, None), (None, 1), (1, 7), (99, 1)], 0.5),
        ([(0, 1), (0, 1), (0, 0)], 0.5),
    ],
)
def test_handles_edge_case_rows_and_uninformative_labels(spark, labels, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "x")]
    stats_df = compute_document_statistics(documents(spark, rows))
    scored = score_quality(
        stats_df, fit_quality_model(stats_df, documents(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [(row.score, row.predicted) for row in scored] == [(score, 1)] * len(rows)


def test_training_sample_respects_max_training_rows(spark):
    stats_df = compute_document_statistics(
        documents(spark, [(doc_id, "same") for doc_id in range(500)])
    )
    labels_df = documents(spark, [(doc_id, 1) for doc_id in range(500)], LABELS_SCHEMA)
    assert (
        np.log(1 + 10)
        < fit_quality_model(stats_df, labels_df, max_training_rows=40).bias
        <= np.log(1 + 40)
    )


def test_empty_input_returns_no_rows(spark):
    stats_df = compute_document_statistics(documents(spark, []))
    assert (
        score_quality(
            stats_df, fit_quality_model(stats_df, documents(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
