"""End-to-end pipeline test on a synthetic corpus, and empty-input tests for every query."""

import inspect

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barmill.llm import queries
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUERIES = [function for _, function in inspect.getmembers(queries, inspect.isfunction)]


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)}
    clean_texts |= {60: generate_text("long", 60_000), None: generate_text("no id", 80)}
    # The IP address is synthetic.
    pii_text = f"{generate_text('a', 40)} 10.0.0.1 {generate_text('b', 40)}"
    dropped_texts = [
        None,
        "",
        "123",
        clean_texts[0].upper(),
        f"{clean_texts[60]} ka",
        f"{generate_text('c', 40)} {benchmark_text}",
    ]
    texts = [
        *clean_texts.items(),
        (1, clean_texts[1]),
        (70, pii_text),
        *enumerate(dropped_texts, 100),
    ]
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in texts]
    rows.append((99, "quick jazz by foxy ghosts", None, "web", 25))
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["key", "label", "fingerprint", "n_hit"], F.lit("mine"))
    )
    docs_df.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*docs_df.columns, "segmentations"]
    round_trip_count = F.size(F.array_remove("segmentations.round_trip", False))
    rows = result_df.withColumn("segmentations", round_trip_count).collect()
    expected = clean_texts | {70: pii_text.replace("10.0.0.1", "<IP>")}
    assert {row.doc_id: row.text for row in rows} == expected and len(rows) == len(
        expected
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {row[5:] for row in rows} == {("mine",) * 4 + (3,)}


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
