"""Tests for SimHash clustering against Python fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barmill.llm import frames, queries, simhash, tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    make_documents_df,
)

UINT64_MASK = 2**64 - 1


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints):
    """Label each fingerprint with the smallest index in its connected component."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and labels[i] != labels[
            j
        ]:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.build_covering_masks(-1, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all((mask & UINT64_MASK).bit_count() >= 32 for mask in masks)
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


def test_splits_oversized_buckets_without_losing_pairs(spark):
    rng = random.Random(0)
    fingerprints = {
        (0xF0F0F0F0F0F0F0F0 ^ sum(1 << bit for bit in rng.sample(range(40, 64), 3)))
        - 2**63
        for _ in range(400)
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = simhash.find_hamming_pairs(df, radius=2, max_bucket=8).distinct().collect()
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    assert set(map(tuple, actual)) == {
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= 2
    }


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\x0bB\r\n",
        "É b c d",
        "a b c d",
        generate_text(1, 70_000),
    ]
    rows = collect_sorted(simhash.with_fingerprint(documents(spark, texts)))
    assert [row.fingerprint & UINT64_MASK for row in rows] == list(
        map(fingerprint, texts)
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    a, b, c = (generate_text(seed, 50) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a.upper()),
        (5, b),
        (None, c),
        (8, None),
        (9, ""),
    ]
    df = make_documents_df(spark, rows).withColumns(
        {"fingerprint": F.lit("x"), "first": F.lit("y")}
    )
    components = (
        simhash.near_duplicate_components(df).select("doc_id", "component_id").collect()
    )
    expected = [(5, 5), (5, 5), (None, 5), (7, 5), (5, 5), (None, None), (8, 8), (9, 8)]
    assert sorted(map(tuple, components), key=str) == sorted(expected, key=str)
    deduplicated = sorted(
        map(tuple, simhash.drop_near_duplicates(df).collect()), key=str
    )
    expected = [(5, a), (5, b), (None, c), (8, None)]
    assert deduplicated == sorted(((*row, "x", "y") for row in expected), key=str)


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_deduplication_is_independent_of_join_strategy(spark, monkeypatch, limit, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    texts = [generate_text(doc_id % 3 and doc_id, 40) for doc_id in range(30)]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, texts))
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == [
        0,
        *(n for n in range(30) if n % 3),
    ]
    assert join in deduplicated_df._jdf.queryExecution().executedPlan().toString()


def test_query_on_sample_corpus(spark, sample_dir):
    corpus = collect_sorted(tables.documents(spark, sample_dir))
    fingerprints = [fingerprint(row.text) for row in corpus]
    expected = [
        (row.doc_id, f"{value:016x}", corpus[root_index].doc_id)
        for row, value, root_index in zip(
            corpus, fingerprints, find_connected_components(fingerprints)
        )
    ]
    assert (
        list(map(tuple, collect_sorted(queries.simhash_components(spark, sample_dir))))
        == expected
    )
