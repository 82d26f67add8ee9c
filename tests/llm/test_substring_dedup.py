"""Tests for substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmill.llm import queries, substring_dedup, tables
from barmill.llm.substring_dedup import with_repeats_removed
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    make_documents_df,
)


def brute_force_deduplicate(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (hash(data[i : i + window]) for i in range(len(data) - window + 1))

    counts = Counter(
        window_hash for data in texts for window_hash in hash_windows(data)
    )
    for data in texts:
        removed = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed[start : start + window] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.item)
            if is_removed
        )
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(data, "u1")[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, texts, window, **options):
    rows = collect_sorted(
        with_repeats_removed(documents(spark, texts), min_length=window, **options)
    )
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows]
    assert actual == list(brute_force_deduplicate(texts, window))


def test_removes_only_repeats_of_at_least_min_length(spark):
    at_min = generate_text(1, 200)[:400]
    below_min = generate_text(2, 200)[:399]
    texts = [
        f"A{at_min}B",
        f"C{at_min}D",
        f"E{below_min}F",
        f"G{below_min}H",
        below_min,
        below_min,
    ]
    rows = collect_sorted(with_repeats_removed(documents(spark, texts)))
    assert [row.kept_bytes.decode() for row in rows] == ["AB", "CD", *texts[2:]]


def test_matches_brute_force_on_edge_case_periodic_and_long_texts(spark):
    passage = generate_text("passage", 120)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 400,
        "b" * 401,
        "é" * 5000,
        "xyz" * 3000 + generate_text(3, 100),
    ]
    texts += [
        f"{passage} {generate_text(4, 50)} {passage}",
        long_text,
        f"ä{long_text[70_000:70_500]}",
    ]
    texts += [
        f"é{generate_text(5, 100)}é",
        f"©{generate_text(5, 100)}è",
        generate_text(6, 200),
        generate_text(6, 200),
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_on_random_binary_alphabet_texts(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_brute_force(spark, [*texts, "c"], window)


def test_detects_frequent_passage_split_across_shards(spark):
    passage = generate_text("hot", 12)
    texts = [
        f"{generate_text(i, 15)} {passage[i % 9 :]} {generate_text(-i, 15)}"
        for i in range(1, 120)
    ]
    assert_matches_brute_force(spark, texts, 50, shard_bytes=2000)


def test_repeated_window_mask_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(400):
        window, size = int(rng.integers(1, 25)), int(rng.integers(25, 200))
        data = np.resize(rng.integers(0, 2, rng.integers(1, 60), np.uint8), size)
        data[rng.integers(0, size, 3)] = 2
        is_valid_start = (rng.random(size) < 0.8) & (np.arange(size) <= size - window)
        window_keys = [
            data[i : i + window].tobytes() if is_valid_start[i] else i
            for i in range(size)
        ]
        counts = Counter(window_keys)
        mask = substring_dedup._repeated_window_mask(data, is_valid_start, window)
        assert mask.tolist() == [counts[key] > 1 for key in window_keys]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 200)
    unique_text = generate_text(2, 200)
    df = make_documents_df(
        spark, [(1, text), (1, text), (1, unique_text), (None, "short")]
    )
    conflicting_columns = dict.fromkeys(
        ["key", "content", "copies", "kept_bytes"], F.lit("mine")
    )
    rows = with_repeats_removed(df.withColumns(conflicting_columns)).collect()
    assert Counter(row.kept_bytes.decode() for row in rows) == {
        "": 2,
        unique_text: 1,
        "short": 1,
    }
    assert {(row.key, row.content, row.copies) for row in rows} == {("mine",) * 3}


def test_query_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    corpus = collect_sorted(tables.documents(spark, data_dir))
    expected = [
        (
            row.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (bool(spans), kept_bytes.decode(errors="replace"))
        for row, (spans, kept_bytes) in zip(
            corpus, brute_force_deduplicate([row.text for row in corpus], 400)
        )
        for size in [len(row.text.encode())]
    ]
    assert (
        list(map(tuple, collect_sorted(queries.repeated_substrings(spark, data_dir))))
        == expected
    )


def test_query_flags_repeats_and_returns_deduplicated_text(spark, tmp_path):
    passage = generate_text(1, 200)[:400]
    short_text = generate_text(2, 200)[:399]
    unique_text = f"{generate_text(3, 200)} 漢字"
    # The first two texts also share the first UTF-8 byte of their last character.
    texts = [
        f"A{passage}é",
        f"B{passage}è",
        passage,
        short_text,
        short_text,
        unique_text,
        "",
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.repeated_substrings(spark, str(tmp_path)))
    assert [(row.n_removed, row.has_repeats, row.text) for row in rows] == [
        (401, True, "A\ufffd"),
        (401, True, "B\ufffd"),
        (400, True, ""),
        *((0, False, text or "") for text in texts[3:]),
    ]
