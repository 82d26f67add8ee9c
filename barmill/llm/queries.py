"""Queries that run each corpus operator with default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm import (
    decontamination,
    frames,
    html_extraction,
    impact_search,
    licenses,
    pii,
    simhash,
    substring_dedup,
    tables,
)
from barmill.llm.language_id import LanguageIdentifier
from barmill.llm.piece_sampling import PieceTokenizer
from barmill.llm.toxicity import ToxicityScorer

TOXIC_FROM_SCORE = 0.3


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to three distinct segmentations per document, each with a round-trip check."""
    segmented_df = PieceTokenizer(spark).with_sampled_segmentations(
        tables.documents(spark, data_dir)
    )
    samples_df = segmented_df.select("doc_id", F.inline_outer("segmentations"))
    return samples_df.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's words that fall in 13-grams shared with benchmark items."""
    overlap_df = decontamination.with_benchmark_overlap(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
        F.to_json("matches").alias("matches"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings; return each document's stats and remaining text.

    Counts and hashes use the exact bytes. In ``text``, partially removed characters become U+FFFD.
    """
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return substring_dedup.with_repeats_removed(
        tables.documents(spark, data_dir)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("removed_spans") > 0).alias("has_repeats"),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components_df = simhash.near_duplicate_components(tables.documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a hash of the rule-based spans."""

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    rule_spans = F.filter("pii_spans", lambda span: span.by_rule)
    return pii.with_pii_spans(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in pii.RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing per-host boilerplate."""
    pages_df = tables.pages(spark, data_dir)
    extracted_df = html_extraction.with_main_text(
        pages_df, html_extraction.detect_host_templates(pages_df)
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comma-separated identifiers of the licenses declared in each document."""
    licenses_df = licenses.scan_licenses(
        tables.documents(spark, data_dir), licenses.load_known_licenses(spark)
    )
    return licenses_df.select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license_text",
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every 50th vector id."""
    vectors_df = tables.embeddings(spark, data_dir).select(
        "vec_id", impact_search.quantize("embedding", 256).alias("vector")
    )
    index = impact_search.build_index(vectors_df)
    return impact_search.search_top_k(
        index, vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    documents_df = tables.documents(spark, data_dir).select("doc_id", "text")
    labels_df = tables.labels(spark, data_dir).filter(~tables.is_held_out())
    labels_df = frames.store(
        labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    train_df = documents_df.join(
        frames.broadcast_if_small(labels_df, F.lit(32)), "doc_id"
    )
    return (
        ToxicityScorer.train(train_df)
        .with_toxicity(documents_df)
        .select(
            "doc_id",
            tables.is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted"),
            "log_ratio",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on documents that are not held out."""
    documents_df = tables.documents(spark, data_dir)
    model = LanguageIdentifier.train(documents_df.filter(~tables.is_held_out()))
    return model.with_language(documents_df).select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        *("lang_pred", "score", "cross_entropy", "rejected"),
    )
