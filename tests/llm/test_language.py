import math
import zlib
from collections import Counter

import numpy as np
import pytest

from factorloom.llm.language import (
    NGramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from factorloom.llm.queries import language_predictions, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
    write_table,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_text(300, 1, "abcde"), "first"),
        (2, generate_text(300, 2, "vwxyz"), "last"),
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, (3, "qq", None), (4, None, "last")],
            LABELLED_DOCUMENTS_SCHEMA,
        )
    )


def test_held_out_accuracy(spark, sample):
    predictions = collect_by_doc_id(language_predictions(spark, sample))
    assert all(
        row.held_out == is_held_out(doc_id) and 0 <= row.score <= 1
        for doc_id, row in predictions.items()
    )
    held_out = [
        doc for doc in read_rows(sample, "documents") if is_held_out(doc["doc_id"])
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = ["hidden" if is_held_out(doc_id) else "seen" for doc_id in range(40)]
    data_dir = write_table(
        tmp_path, "documents", doc_id=range(40), text=langs, lang=langs
    )
    assert {
        row.lang_pred for row in language_predictions(spark, data_dir).collect()
    } == {"seen"}


def test_posterior_matches_reference_naive_bayes(spark):
    def count_ngrams(text):
        padded = f"  {text.lower()}   "
        return Counter(
            padded[end - size : end]
            for end in range(3, len(padded) + 1)
            for size in (1, 2, 3)
        )

    training_texts = {"one": ["Ab ba", "ab"], "two": ["bä bb"], "any other": []}
    log_scores = {}
    for lang, texts in training_texts.items():
        counts = sum(map(count_ngrams, texts), Counter())
        likelihoods = (
            (counts[ngram] + 2) / (counts.total() + 2 * 2**20)
            for ngram in count_ngrams("b").elements()
        )
        log_scores[lang] = math.log(len(texts) + 1) + sum(map(math.log, likelihoods))
    best_lang = max(["one", "two"], key=log_scores.get)
    posterior = 1 / sum(
        math.exp(value - log_scores[best_lang]) for value in log_scores.values()
    )

    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    model = fit_language_model(
        documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA),
        NGramHasher(bits=20),
        smoothing=2,
    )
    (row,) = identify_languages(documents(spark, [(1, "b")]), model).collect()
    assert (row.lang_pred, row.score) == (best_lang, pytest.approx(posterior, 1e-4))


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(20_000, 3, 'abcde')} {generate_text(30_000, 4, 'vwxyz')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "last"
    )


def test_unseen_script_gets_known_label_but_is_filtered_out(
    spark, sample, sample_texts
):
    model = fit_language_model(read_table(spark, sample, "documents"))
    docs_df = documents(
        spark, [(1, generate_text(50, 5, "абвгд")), (2, sample_texts[0])]
    )
    prediction = collect_by_doc_id(identify_languages(docs_df, model))[1]
    assert prediction.lang_pred in model.languages and prediction.score < 0.01
    assert set(collect_by_doc_id(filter_by_language_score(docs_df, model))) == {2}


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "12 ½"), (9, "zyx"), (9, "zyx")]
    )
    predictions = identify_languages(docs_df, model).collect()
    assert Counter(
        row.doc_id for row in predictions if row.lang_pred in model.languages
    ) == {4: 1, 5: 1, 6: 1, 7: 1, 9: 2}
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        0,
        1,
        2,
        3,
        None,
    }
    filtered_df = filter_by_language_score(docs_df, model, min_score=0)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == 6


def test_tie_resolves_alphabetically_and_is_filtered_out(spark):
    docs_df = documents(
        spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_DOCUMENTS_SCHEMA
    )
    model = fit_language_model(docs_df)
    assert [row[1:] for row in identify_languages(docs_df, model).collect()] == [
        ("a", pytest.approx(0.5))
    ] * 2
    assert filter_by_language_score(docs_df, model).isEmpty()


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(documents(spark, [], LABELLED_DOCUMENTS_SCHEMA))
    assert identify_languages(
        documents(spark, [(1, "text")]), empty_model
    ).collect() == [(1, "und", 0)]


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        fit_language_model(
            documents(spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_DOCUMENTS_SCHEMA),
            NGramHasher(bits=24),
        )
