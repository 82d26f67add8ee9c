"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "Ünï çødé 漢字 😀 \x00\x01 ▁ \ufeff end",
]


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
