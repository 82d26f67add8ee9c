"""Tests for language identification on synthetic languages and held-out sample data."""

import pytest
from pyspark.sql import functions as F

from barmill.llm import queries, tables
from barmill.llm.language_id import LanguageIdentifier
from tests.llm.corpus import documents, collect_sorted, generate_text, make_documents_df

SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "zé bru ng sto ka", "cc": "да не по ру"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(i, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(40)
    ]
    rows += [("twin", text) for lang, text in rows if lang == "aa"]
    rows += [(None, "unlabelled"), ("empty", None), ("digits", "123")]
    return LanguageIdentifier.train(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_identifies_short_and_long_texts_and_breaks_ties(spark, identifier):
    assert identifier.languages == ["aa", "bb", "cc", "twin"]
    texts = [
        generate_text("new", size, syllables)
        for size in (4, 400_000)
        for syllables in SYLLABLES.values()
    ]
    rows = collect_sorted(
        identifier.with_language(documents(spark, texts)).drop("text")
    )
    assert [row.lang_pred for row in rows] == ["aa", "bb", "cc"] * 2
    assert [row.score for row in rows] == pytest.approx([0.5, 1, 1] * 2, abs=0.01)
    assert not any(row.rejected for row in rows)


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    texts = [None, "", " 12 ?! 😀", "the quick brown fox jumps", "漢字の文章"]
    rows = collect_sorted(identifier.with_language(documents(spark, texts)))
    assert all(row.rejected for row in rows)
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert {row.lang_pred for row in rows[3:]} <= set(identifier.languages)


def test_model_trained_on_large_corpus_rejects_only_foreign_text(spark):
    texts = [generate_text(i, 12, SYLLABLES["aa"]) for i in range(8000)]
    train_df = documents(spark, texts[:4000]).withColumn(
        "lang", F.explode(F.lit(["aa"] * 100))
    )
    short_texts = [generate_text(i, 1, SYLLABLES["aa"]) for i in range(100)]
    foreign_text = "the quick brown fox jumps"
    test_df = documents(spark, [*texts[4000:], *short_texts, foreign_text])
    rejected_df = (
        LanguageIdentifier.train(train_df).with_language(test_df).filter("rejected")
    )
    assert [row.text for row in rejected_df.collect()] == [foreign_text]


def test_drop_rejected_preserves_duplicate_rows_and_conflicting_columns(
    spark, identifier
):
    text = generate_text("new", 30, SYLLABLES["bb"])
    df = make_documents_df(
        spark, [(1, text), (1, text), (None, text), (2, "xxxq jjjw"), (3, None)]
    )
    rows = identifier.drop_rejected(df.withColumn("rejected", F.lit("mine"))).collect()
    assert list(map(tuple, rows)) == [(1, text, "mine")] * 2 + [(None, text, "mine")]


def test_empty_training_set_predicts_undetermined(spark):
    untrained = LanguageIdentifier.train(
        spark.createDataFrame([], "lang string, text string")
    )
    row = untrained.with_language(documents(spark, ["some text"])).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir)
    rows = (
        predictions_df.join(tables.documents(spark, sample_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 100
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)
