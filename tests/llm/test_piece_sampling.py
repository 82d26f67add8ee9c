"""Tests for segmentation sampling using exhaustive enumeration and exact round trips."""

import math
import os
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from pyspark.sql import functions as F

from barmill.llm import queries
from barmill.llm.piece_lattice import Vocabulary
from barmill.llm.piece_sampling import DEFAULT_MODEL, PieceTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    make_documents_df,
)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def tokenizer(spark, model_file):
    return PieceTokenizer(spark, model_file)


def compute_segmentation_probabilities(model_file, text, alpha):
    """Return the probability of every possible segmentation of the text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    log_probabilities = Vocabulary.load(model_file).log_probabilities

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if not model.is_unknown(piece_id := model.piece_to_id(suffix[:end])):
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[end:])
                )

    paths = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = {
        path: math.exp(alpha * log_probabilities[list(path)].sum()) for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_excess_sample_count_returns_each_segmentation_once(
    spark, tokenizer, model_file
):
    expected = compute_segmentation_probabilities(model_file, "the  cat.", 0.5)
    row = tokenizer.with_sampled_segmentations(
        documents(spark, ["the  cat."]), samples=500
    ).first()
    actual = {
        tuple(sample.piece_ids): math.exp(sample.log_probability)
        for sample in row.segmentations
    }
    assert len(row.segmentations) == len(expected) and actual == pytest.approx(expected)
    assert {sample.log_inclusion for sample in row.segmentations} == {0}


def test_samples_without_replacement_with_unbiased_importance_weights(
    spark, tokenizer, model_file
):
    n_trials = 20_000
    probabilities = compute_segmentation_probabilities(model_file, "to a", 0.1)
    df = spark.range(n_trials).select(
        F.col("id").alias("doc_id"), F.lit("to a").alias("text")
    )
    rows = tokenizer.with_sampled_segmentations(df, samples=3, alpha=0.1).collect()
    observed = Counter(
        tuple(tuple(sample.piece_ids) for sample in row.segmentations) for row in rows
    )
    expected = {
        (a, b, c): n_trials * p * q / (1 - p) * r / (1 - p - q)
        for (a, p), (b, q), (c, r) in permutations(probabilities.items(), 3)
    }
    chi_square = sum(
        (observed[order] - count) ** 2 / count for order, count in expected.items()
    )
    assert set(observed) <= set(expected)
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))
    samples = (sample for row in rows for sample in row.segmentations)
    total_weight = sum(
        math.exp(sample.log_probability - sample.log_inclusion) for sample in samples
    )
    assert total_weight / n_trials == pytest.approx(1, abs=0.02)


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>",
        "a" * 5000,
        " " * 40,
        generate_text(1, 120_000),
    ]
    sampled_df = tokenizer.with_sampled_segmentations(documents(spark, texts))
    exploded_df = sampled_df.select("doc_id", F.inline("segmentations"))
    rows = exploded_df.withColumn("decoded", tokenizer.decode("piece_ids")).collect()
    for row in rows:
        assert row.decoded == (texts[row.doc_id] or "") == model.decode(row.piece_ids)
        assert row.round_trip
        assert (
            -math.inf < row.log_probability <= 0 and -math.inf < row.log_inclusion <= 0
        )
    assert len({(row.doc_id, *row.piece_ids) for row in rows}) == len(rows)
    counts = Counter(row.doc_id for row in rows)
    assert (counts[0], counts[1], counts[len(texts) - 1]) == (1, 1, 3)


def test_sampling_depends_only_on_key_text_and_seed(spark, tokenizer):
    text = generate_text(1, 50)
    df = make_documents_df(
        spark,
        [(1, text), (1, text), (2, text), (None, text), (3, generate_text(2, 500))],
    )
    df = df.withColumn("segmentations", F.lit("mine")).coalesce(1)
    results = [
        row.segmentations for row in tokenizer.with_sampled_segmentations(df).collect()
    ]
    single_row_df = make_documents_df(spark, [(2, text)])
    assert results[0] == results[1] != results[2] != results[3]
    assert (
        tokenizer.with_sampled_segmentations(single_row_df).first().segmentations
        == results[2]
    )
    assert (
        tokenizer.with_sampled_segmentations(single_row_df, seed=1)
        .first()
        .segmentations
        != results[2]
    )


def test_decode_handles_special_null_and_invalid_ids(spark, tokenizer, model_file):
    ids = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        "Hello wörld 😀"
    )
    id_lists = [ids, [1, None, -7, *ids, 10**6, 2], [], None, [3 + 0xFF]]
    df = spark.createDataFrame(enumerate(id_lists), "number int, ids array<int>")
    decoded = [
        row[1] for row in collect_sorted(df.select("number", tokenizer.decode("ids")))
    ]
    assert decoded == ["Hello wörld 😀", "Hello wörld 😀", "", "", "�"]


def test_query_on_sample_corpus(spark, sample_dir):
    rows = queries.sampled_segmentations(spark, sample_dir).drop("piece_ids").collect()
    assert all(row.round_trip for row in rows)
    assert Counter(row.rank for row in rows)[1] == 1000
