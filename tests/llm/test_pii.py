"""Tests for rule-based PII detection against Python regexes, and for context-based discovery.

All addresses, numbers and names are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from barmill.llm import frames, pii, queries, tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_documents_df,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(card_digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(card_digits[::-1]))
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def by_rule(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_non_rule_spans(df):
    return {
        (span.kind, row.text[span.start : span.end])
        for row in df.collect()
        for span in row.pii_spans
        if not span.by_rule
    }


def test_rules_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"0 1 25 256 007 . . . - + @ _ a.b é 😀 ( ) \x01 4111111111111111".split(" "),
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "+1 2345 6789 0123 47",
        "1.2.3.4.5.6.7.8 256.1.1.1",
    ]
    texts += ["0000255.0.0.1", "7 " * 50_000 + "7x", "a@b" + ".c" * 2000]
    texts += ["é x@y.z 10.0.0.1 " * 3000]
    rows = collect_sorted(pii.with_pii_spans(documents(spark, texts)))
    actual = [[span[:3] for span in row.pii_spans if span.by_rule] for row in rows]
    assert actual == list(map(by_rule, texts))
    assert {kind for spans in actual for kind, *_ in spans} == set(RULES)


def test_seed_contexts_discover_unseen_identifiers_in_two_iterations(spark):
    local_numbers = [f"(555) 010-{2000 + i}" for i in range(12)]
    texts = [f"Please call me on +1 555 010 {1000 + i} today" for i in range(100)]
    texts += [
        f"call me on {number}; her direct line {number}" for number in local_numbers
    ]
    texts += ["direct line 555/777.01", "call me on Monday", "order 555-010-9999"]
    texts += ["call me on 4111111111111112"] + [
        "write to a@b.example",
        "write to user_77",
    ] * 50
    df = documents(spark, texts)
    first_iteration_spans = {("phone", number) for number in local_numbers}
    assert (
        collect_non_rule_spans(pii.with_pii_spans(df, max_iterations=1))
        == first_iteration_spans
    )
    assert collect_non_rule_spans(pii.with_pii_spans(df)) == first_iteration_spans | {
        ("phone", "555/777.01")
    }


def test_redacts_identifier_discovered_after_six_iterations(spark):
    seed_ids = [f"KD-{7000 + i}" for i in range(7)]
    chained_ids = [f"KD-{8000 + i}" for i in range(6)]
    # Six seeds are too few to accept a context, so each also needs the previous iteration's match.
    texts = [
        f"{context} {customer_id}"
        for context, previous_id, new_id in zip(
            "abcdef", [seed_ids[6], *chained_ids], chained_ids
        )
        for customer_id in (*seed_ids[:6], previous_id, new_id)
    ]
    seeds_df = spark.createDataFrame(
        [("customer", customer_id) for customer_id in seed_ids], ["kind", "value"]
    )
    redacted = collect_sorted(pii.redact(documents(spark, texts), seeds=seeds_df))
    assert [row.text for row in redacted] == [f"{text[0]} <CUSTOMER>" for text in texts]


def test_custom_seeds_define_new_pii_kind(spark):
    numbers = [f"KD-{7000 + i}" for i in range(10)]
    seeds = [("customer", number) for number in numbers[:9]] + [
        (None, "x"),
        ("y", None),
    ]
    df = documents(
        spark, [*(f"Customer no. {number}" for number in numbers), "part KD-9999"]
    )
    result_df = pii.with_pii_spans(
        df, seeds=spark.createDataFrame(seeds, ["kind", "value"])
    )
    assert collect_non_rule_spans(result_df) == {
        ("customer", number) for number in numbers
    }


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_redaction_preserves_rows_columns_and_non_pii_text(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = {
        "😀 a@b.example\ufeffé 10.0.0.1": "😀 <EMAIL>\ufeffé <IP>",
        "+1 2345 6789 0123 47 and 1.2.3.4@x.example!": "<PHONE> and <EMAIL>!",
        "x@y.z, " * 600: "<EMAIL>, " * 600,
        "a" * 200_000 + " 7": "a" * 200_000 + " 7",
        "": "",
        None: None,
    }
    df = make_documents_df(spark, [(None, text) for text in cases] * 2).withColumn(
        "key", F.col("text")
    )
    redacted_df = pii.redact(df)
    assert redacted_df.columns == df.columns
    actual = sorted(((row.key, row.text) for row in redacted_df.collect()), key=str)
    assert actual == sorted([*cases.items()] * 2, key=str)


def test_query_on_sample_corpus(spark, sample_dir):
    corpus = collect_sorted(tables.documents(spark, sample_dir))
    for row, result in zip(
        corpus, collect_sorted(queries.personal_data(spark, sample_dir)), strict=True
    ):
        spans = by_rule(row.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        assert list(result) == [
            row.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
