"""Tests for toxicity scoring on synthetic toxic words and held-out sample data."""

import pytest
from pyspark.sql import functions as F

from barmill.llm import queries, tables
from barmill.llm.toxicity import ToxicityScorer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    make_documents_df,
)

EXAMPLES_SCHEMA = "toxic int, text string"


def generate_toxic_text(seed, n_segments=3):
    # The insults are made up for the test.
    insults = ["grobnak", "skarf", "dumgle"]
    return " ".join(
        f"{generate_text((seed, i), 25)} {insults[i % 3]}" for i in range(n_segments)
    )


@pytest.fixture(scope="module")
def scorer(spark):
    rows = [(0, generate_text(i, 80)) for i in range(200)] + [
        (1, generate_toxic_text(i)) for i in range(30)
    ]
    rows += [(None, "unlabelled"), (0, None), rows[0], rows[0]]
    return ToxicityScorer.train(spark.createDataFrame(rows, EXAMPLES_SCHEMA))


def test_detects_toxic_words_regardless_of_text_length(spark, scorer):
    toxic_texts = [
        generate_toxic_text("a"),
        generate_toxic_text("b").upper(),
        generate_toxic_text("c", 5000),
        "you grobnak",
    ]
    non_toxic_texts = [
        generate_text("a", 80),
        generate_text("b", 100_000),
        f"{generate_text('c', 80)} quixotic",
    ]
    rows = collect_sorted(
        scorer.with_toxicity(documents(spark, toxic_texts + non_toxic_texts)).drop(
            "text"
        )
    )
    assert [row.score > 0.5 for row in rows] == [True] * 4 + [False] * 3


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, scorer):
    df = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    df = scorer.with_toxicity(
        df.withColumns({"score": F.lit("x"), "scores": F.lit("y")})
    )
    scores = [row.score for row in df.filter("scores = 'y'").collect()]
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1] < 0.3
    )
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([0] * 20, 0, 0.1)]
)
def test_training_with_missing_classes(spark, labels, low, high):
    train_df = spark.createDataFrame(
        [(y, generate_text(i, 30)) for i, y in enumerate(labels)], EXAMPLES_SCHEMA
    )
    rows = (
        ToxicityScorer.train(train_df)
        .with_toxicity(documents(spark, EDGE_CASE_TEXTS))
        .collect()
    )
    assert all(low <= row.score <= high for row in rows)


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_dir):
    predictions_df = queries.toxicity_scores(spark, sample_dir)
    rows = (
        predictions_df.join(tables.labels(spark, sample_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(row.predicted for row in rows)
    assert true_positives >= 0.75 * sum(row.toxic for row in rows) > 0
