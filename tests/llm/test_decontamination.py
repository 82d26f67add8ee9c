"""Tests for benchmark overlap detection, using a brute-force n-gram lookup as the reference."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from barmill.llm import queries, tables
from barmill.llm.decontamination import remove_contaminated, with_benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    make_documents_df,
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(texts, items, window=13):
    """Yield each text's word count, matched word count, matched item IDs and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def assert_matches_brute_force(spark, texts, items, window=13, **options):
    overlap = with_benchmark_overlap(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        window=window,
        **options,
    )
    actual = [
        (r.n_words, r.n_hit, r.item_ids, r.contaminated)
        for r in collect_sorted(overlap)
    ]
    assert actual == list(brute_force_decontaminate(texts, items, window))


def test_reports_longest_match_with_offsets(spark):
    item_words = [f"w{i}" for i in range(30)]
    text = (
        "one two, "
        + "; ".join(item_words[5:25]).upper()
        + " three "
        + " ".join(item_words[:12])
    )
    benchmark = make_benchmark_df(spark, [(7, " ".join(item_words))])
    row = with_benchmark_overlap(documents(spark, [text]), benchmark).first()
    assert list(map(tuple, row.matches)) == [(2, 20, "7", 5)]
    assert (row.n_words, row.n_hit) == (35, 20)


def test_handles_edge_case_texts_and_items(spark):
    item = generate_text("item", 40)
    long_text = generate_text("long", 50_000)
    fragments = " ".join(item.split()[:12]), " ".join(item.split()[12:24])
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        item,
        item,
        f"{long_text} {item}",
        "la " * 3000,
        "É b",
        "é B",
    ]
    items = [
        (10, item),
        (9, item),
        (9, item),
        (None, "X"),
        (1, None),
        (2, "..."),
        (3, "la " * 20),
    ]
    assert_matches_brute_force(spark, texts, [*items, (4, "é b")])


def test_overlap_is_independent_of_benchmark_block_size(spark):
    rng = random.Random(1)
    texts, items = (
        [
            " ".join(rng.choices("abc", k=rng.randint(min_words, 40)))
            for _ in range(count)
        ]
        for min_words, count in ((0, 60), (3, 12))
    )
    assert_matches_brute_force(spark, texts, list(enumerate(items)), window=6)
    assert_matches_brute_force(
        spark, texts, list(enumerate(items)), window=6, block_bytes=200
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, [*EDGE_CASE_TEXTS, generate_text(1, 30)], [])


def test_removes_rows_at_five_percent_overlap_and_preserves_others(spark):
    item = " ".join(f"w{i}" for i in range(13))
    at_threshold, below_threshold = (
        f"{item} {generate_text(0, count)}" for count in (247, 248)
    )
    docs = make_documents_df(
        spark,
        [(1, at_threshold), (1, below_threshold), (1, below_threshold), (None, None)],
    )
    docs = docs.withColumn("contaminated", F.lit("mine"))
    clean_docs = remove_contaminated(docs, make_benchmark_df(spark, [(0, item)]))
    assert list(map(tuple, clean_docs.collect())) == [
        (1, below_threshold, "mine")
    ] * 2 + [(None, None, "mine")]


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = [row.text for row in collect_sorted(tables.documents(spark, sample_dir))]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for n_words, n_hit, item_ids, contaminated in brute_force_decontaminate(
            texts, tables.benchmark(spark, sample_dir).collect()
        )
    ]
    actual = collect_sorted(queries.benchmark_contamination(spark, sample_dir))
    assert [row[1:6] for row in actual] == expected
    assert any(row.contaminated for row in actual)
