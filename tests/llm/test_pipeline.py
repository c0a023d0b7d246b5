"""Tests for the corpus pipeline. All credentials are fake."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from factorloom.sources.scratch import write_scratch_table
from tests.llm.corpus import documents, generate_text, write_documents, write_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        1: generate_text(90, 1),
        2: "12 + 30 = 42",
        3: None,
        4: f"{generate_text(90, 1)} more",
        5: f"{generate_text(40, 5)} {generate_text(12, 99)}",
        6: f"{generate_text(20, 6)} token=Zq81MadeUp77xy {generate_text(20, 7)}",
        7: generate_text(3000, 8),
        None: generate_text(30, 9),
    }
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, text and len(text))
        for doc_id, text in texts.items()
    ]
    data_dir = write_table(
        tmp_path, "benchmark", item_id=[1], text=[generate_text(30, 99)]
    )
    docs_df = documents(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)

    doc_ids_by_stage = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        result_df = write_scratch_table(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, doc_ids_by_stage[name] = result_df, sorted(
            row.doc_id or 0 for row in result_df.collect()
        )
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 1, 4, 5, 6, 7],
        "near_dedup": [0, 1, 5, 6, 7],
        "decontamination": [0, 1, 6, 7],
        "secret_scan": [0, 1, 6, 7],
    }
    expected = {
        doc_id: texts[doc_id].replace("token=Zq81MadeUp77xy", "[REDACTED]")
        for doc_id in (None, 1, 6, 7)
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    pieces = pack(spark, docs_df, data_dir).orderBy("start").collect()
    for doc_id, text in expected.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == text


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = documents(
        spark,
        [(1, "words", None, None, 5), (2, "123", None, None, 3)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "benchmark", item_id=[1], text=["item"])
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
