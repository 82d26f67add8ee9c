"""Tests for the Kneser-Ney character models against a recursive reference implementation."""

import math
import re
from collections import Counter, defaultdict

import pytest

from barmill.llm.kneser_ney import (
    END,
    START,
    KneserNeyModels,
    NgramConfig,
    count_ngrams,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

ORDER = 3
EXAMPLES = [
    (0, generate_text(1, 80)),
    (0, "Kalo, KALO!"),
    (1, generate_text(2, 60, "ka zé bru ng")),
    (1, None),
]


def extract_ngrams(text, within_words):
    normalized = re.sub(r"[\W\d_]+", " ", f" {(text or '').lower()} ") + END
    parts = [
        START * ORDER + part
        for part in re.findall(".*?[ \x03]" if within_words else ".+", normalized)
    ]
    return [
        part[i : i + ORDER] for part in parts for i in range(1, len(part) - ORDER + 1)
    ]


def build_reference_model(model_id, within_words, shared_orders):
    """Return a function that computes P(last character | preceding characters) for an n-gram."""
    labeled_grams = [
        (label, gram)
        for label, text in EXAMPLES
        for gram in extract_ngrams(text, within_words)
    ]
    all_grams = {gram for _, gram in labeled_grams}
    model_counts = Counter(gram for label, gram in labeled_grams if label == model_id)
    counts = Counter(model_counts)
    for length in range(1, ORDER):
        higher_order_grams = {
            gram[-length - 1 :]
            for gram in (all_grams if length <= shared_orders else model_counts)
        }
        counts.update(gram[1:] for gram in higher_order_grams)
    counts_by_context = defaultdict(list)
    count_of_counts = Counter()
    for gram, count in counts.items():
        counts_by_context[gram[:-1]].append(count)
        count_of_counts[len(gram), count] += 1
    alphabet = {gram[-1] for gram in all_grams} | {"?"}

    def probability(gram):
        if not gram:
            return 1 / len(alphabet)
        if not (context_counts := counts_by_context[gram[:-1]]):
            return probability(gram[1:])
        n1, n2 = (count_of_counts[len(gram), count] + 1 for count in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        backoff = discount * len(context_counts) * probability(gram[1:])
        return (max(counts[gram] - discount, 0) + backoff) / sum(context_counts)

    assert sum(probability("ka" + char) for char in alphabet) == pytest.approx(1)
    return probability


@pytest.mark.parametrize(
    ("within_words", "options"),
    [
        (False, {}),
        (True, {"pool_size": 2, "shared_orders": 2}),
        (True, {"max_broadcast_bytes": 2000}),
    ],
    ids=["separate", "shared backoff", "too large to broadcast"],
)
def test_log_likelihoods_match_reference_model(spark, within_words, options):
    config = NgramConfig(ORDER, within_words)
    counts_df = count_ngrams(
        spark.createDataFrame(EXAMPLES, "label int, text string"), config
    )
    models = KneserNeyModels(
        counts_df.withColumnRenamed("label", "model"), 2, config, **options
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 3000),
        "Zébru kang 12 qq",
        "Zébru kang 12 qq",
    ]
    reference_models = [
        build_reference_model(i, within_words, options.get("shared_orders", 0))
        for i in (0, 1)
    ]
    rows = collect_sorted(models.score(documents(spark, texts), "text", "scores"))
    for row, text in zip(rows, texts, strict=True):
        grams = extract_ngrams(text, within_words)
        expected = [
            sum(math.log(probability(gram)) for gram in grams)
            for probability in reference_models
        ]
        assert tuple(row.scores) == (len(grams), pytest.approx(expected, rel=1e-9))
