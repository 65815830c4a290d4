import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, when

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.tables import assert_same_rows, frame, tuples
from turnout.llm import language, queries

# Synthetic training sentences.
EXAMPLES = [
    ("the weather is fine and the children are playing in the garden", "en"),
    ("where would they have thought that this should be", "en"),
    ("das Wetter ist schön und die Kinder spielen draußen im Garten", "de"),
    ("погода хорошая и дети играют в саду", "ru"),
    ("天气很好孩子们在花园里玩", "zh"),
    (None, "fr"),
    ("sans étiquette", None),
]


def make_labelled_df(spark, rows):
    return frame(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(make_labelled_df(spark, EXAMPLES))


def test_identifies_language_from_full_text_across_scripts(spark, model):
    texts = {
        "en": "THEY are there",
        "de": "schöne Kinder",
        "ru": "ДЕТИ в саду",
        "zh": "孩子很好",
    }
    rows = [(text, lang) for lang, text in texts.items()]
    rows.append(("the children " * 2000 + "die Kinder spielen " * 200_000, "de"))
    predictions_df = language.identify_languages(make_labelled_df(spark, rows), model)
    assert model.languages == ["de", "en", "ru", "zh"]
    assert predictions_df.filter(
        "lang_pred = lang and score between 0.5 and 1"
    ).count() == len(rows)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    def sum_ngram_counts():
        totals = Counter()
        for rows, buckets, counts in language.count_ngrams(pa.array(EDGE_CASE_TEXTS)):
            totals.update(dict(zip(zip(rows, buckets), counts)))
        return totals

    expected = sum_ngram_counts()
    for chunk_size in (1, 2, 7):
        monkeypatch.setattr(language, "_STRETCH_CHARACTERS", chunk_size)
        assert sum_ngram_counts() == expected


def test_ngram_counting_has_bounded_peak_memory_for_large_text():
    texts = pa.array(["the children " * 2_000_000])
    tracemalloc.start()
    total_ngrams = sum(counts.sum() for _, _, counts in language.count_ngrams(texts))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_ngrams > 2 * texts.nbytes and peak_bytes < 6 * texts.nbytes


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "the"), (1, "the"), (1, "the")]
    predictions_df = language.identify_languages(
        support.with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    results = tuples(predictions_df.select("text", "lang_pred", "score", "data"))
    assert len(results) == len(rows)
    for text, lang_pred, score, extra in results:
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            (lang_pred in model.languages and 0 < score <= 1)
            if has_letters
            else (lang_pred, score) == ("und", 0)
        )
        assert extra == "extra"


def test_filter_returns_retained_rows_unchanged(spark, model):
    docs = support.with_conflicting_columns(
        make_documents_df(spark, [(1, EXAMPLES[0][0]), (2, "42"), (3, None)])
    )
    assert_same_rows(
        language.filter_by_language_score(docs, model), docs.filter("doc_id = 1")
    )


def test_filter_rejects_scripts_unseen_in_training(spark):
    english_model = language.fit_language_model(make_labelled_df(spark, EXAMPLES[:2]))
    # Synthetic Greek, Arabic and Hindi sentences.
    unseen_script_texts = [
        "τα παιδιά παίζουν στον κήπο",
        "الأطفال يلعبون في الحديقة",
        "बच्चे बगीचे में हैं",
    ]
    english_texts = [
        "they are in the garden",
        "the children are playing in the κήπο",
        "the",
    ]
    filtered_df = language.filter_by_language_score(
        make_documents_df(spark, enumerate(unseen_script_texts + english_texts)),
        english_model,
    )
    assert_same_rows(filtered_df.select("text"), [(text,) for text in english_texts])


def test_breaks_ties_alphabetically(spark):
    tied_model = language.fit_language_model(
        make_labelled_df(spark, [("same", "b"), ("same", "a")])
    )
    predictions_df = language.identify_languages(
        make_documents_df(spark, [(1, "same")]), tied_model, keep_text=False
    )
    assert_same_rows(predictions_df, [(1, "a", 0.5)])


def test_partitioning_does_not_change_model(spark, model):
    repartitioned_model = language.fit_language_model(
        make_labelled_df(spark, EXAMPLES[::-1]).repartition(5)
    )
    assert np.array_equal(repartitioned_model.log_likelihoods, model.log_likelihoods)


def test_handles_empty_inputs(spark, model):
    empty_model = language.fit_language_model(make_labelled_df(spark, []))
    docs = make_documents_df(spark, [(1, "text")])
    assert_same_rows(
        language.identify_languages(docs, empty_model), [(1, "text", "und", 0.0)]
    )
    assert_same_rows(language.filter_by_language_score(docs, empty_model), docs)
    assert language.identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, folders, tmp_path
):
    docs = queries.read_corpus(spark, folders["sample"])
    masked_lang = when(queries.held_out("doc_id"), "xx").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.language_predictions(spark, str(tmp_path))
    held_out_df = predictions_df.filter("held_out").join(docs, "doc_id")
    assert held_out_df.agg(avg(expr("int(lang_pred = lang)"))).first()[0] > 0.97
