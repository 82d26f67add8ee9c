"""Five-stage pipeline that turns raw documents into tokenised training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables. Its
output is written as Parquet to the shared folder and read back as the next stage's ``docs``, so
losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm import decontamination, frames, pii, simhash, tables
from barmill.llm.language_id import LanguageIdentifier
from barmill.llm.piece_sampling import PieceTokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop those matching no known language.

    Texts that are null or contain no letters are also dropped. If no document has a language label,
    the result is empty.
    """
    return LanguageIdentifier.train(docs.filter(~tables.is_held_out())).drop_rejected(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.remove_contaminated(docs, tables.benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def sample_segmentations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add sampled ``segmentations`` to each document, validated by round-trip decoding."""
    return PieceTokenizer(spark).with_sampled_segmentations(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", sample_segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is empty if there are none."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = frames.store(stage(spark, docs, sf_dir))
    return docs
