"""Detect licence statements by joining digests of canonicalized text against known digests.

The canonical form ignores what the SPDX matching guidelines consider insignificant: case,
whitespace, punctuation, comment markers, list numbers, copyright lines and regional spellings.
Digests are computed for the full text and for each paragraph and line, since notices usually appear
alongside other content. Mentions within a sentence and reworded licences do not match.

The module uses only built-in Spark SQL functions and never shuffles text.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm import frames
from barmill.llm.license_texts import LONG_LICENSE_DIGESTS, iter_known_texts

# Maps spellings that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"(?m)^[^\p{L}\p{N}\n(©]*+"
# A trailing "all rights reserved" on a copyright line is a separate statement, so it is preserved.
_COPYRIGHT_PATTERN = r"(?:copyright\h*+(?:\(c\)|[©<\[{]|[0-9]{4})|©|\(c\)\h*+[0-9]{4}).*?(?=all rights|$)"
_LIST_NUMBER_PATTERN = r"\(?(?:[0-9]{1,2}|[a-z])[.)]\h"
_END_OF_TERMS = "endoftermsandconditions"


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``digest`` for common licences and notices.

    Union the result with your own digests to detect additional licences.
    """
    precomputed = (
        (name, digest)
        for name, digests in LONG_LICENSE_DIGESTS.items()
        for digest in digests
    )
    computed_df = compute_license_digests(_table(spark, iter_known_texts(), "text"))
    return computed_df.union(_table(spark, precomputed, "digest"))


def read_license_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in a directory as a row of ``license`` and ``text``.

    The identifier comes from the file name: ``MIT`` and ``MIT.txt`` both map to MIT.
    """
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Hash the canonical form of each ``text``, returning rows of ``license`` and ``digest``.

    Copies often omit the appendix after "End of terms and conditions", and sometimes that line too,
    so such a text has three digests. Rows with a null licence or empty canonical form are dropped.
    """
    canonical = F.col("form")
    terms = F.substring_index(canonical, _END_OF_TERMS, 1)
    terms_with_marker = F.left(canonical, F.length(terms) + len(_END_OF_TERMS))
    return (
        texts.select(
            "license",
            _remove_line_breaks(_canonicalize_lines(F.col("text"))).alias("form"),
        )
        .withColumn(
            "form",
            F.explode(F.array_distinct(F.array(canonical, terms_with_marker, terms))),
        )
        .filter("license is not null and form != ''")
        .select("license", F.sha2("form", 256).alias("digest"))
    )


def scan_licenses(
    documents: DataFrame,
    known_licenses: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the sorted ``licenses`` detected for each ``doc_id``, and an ``is_license_text`` flag.

    The flag is true if an entire text matches a digest in ``known_licenses``. A text that matches
    several identifiers reports all of them. Null and empty texts match nothing, and long texts are
    not truncated. Rows with the same id, including null, are aggregated into one row. Other columns
    are ignored, and empty input yields an empty result.
    """
    digests = frames.store(
        known_licenses.select("license", "digest").dropna().distinct()
    )
    digests = frames.broadcast_if_small(digests, F.octet_length("license") + 96)
    candidates = frames.let(
        _canonicalize_lines(frames.null_to_empty(text)), _extract_match_candidates
    )
    is_full_text = F.col("unit") == 0
    is_match = F.isnotnull("license")
    return (
        documents.select(
            F.col(doc_id).alias("doc_id"),
            F.posexplode(candidates).alias("unit", "form"),
        )
        .select("doc_id", "unit", F.sha2("form", 256).alias("digest"))
        .join(digests, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.bool_or(is_full_text & is_match).alias("is_license_text"),
        )
    )


def _table(
    spark: SparkSession, rows: Iterable[tuple[str, str]], column: str
) -> DataFrame:
    pairs = F.from_json(F.lit(json.dumps(list(rows))), "array<array<string>>")
    pairs_df = spark.range(0, 1, 1, 1).select(F.explode(pairs).alias("pair"))
    return pairs_df.selectExpr("pair[0] AS license", f"pair[1] AS {column}")


def _canonicalize_lines(text: Column) -> Column:
    """Convert text to its canonical form, preserving line breaks."""
    text = F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n"))
    text = F.replace(text, F.lit("\r"), F.lit("\n"))
    text = F.regexp_replace(
        text,
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _extract_match_candidates(lines: Column) -> Column:
    """Return the distinct strings to look up: the full text, then its paragraphs and lines."""
    text_and_paragraphs = F.transform(
        F.array_prepend(F.split(lines, "\n\n"), lines), _remove_line_breaks
    )
    return F.array_distinct(
        F.concat(text_and_paragraphs, F.array_remove(F.split(lines, "\n"), ""))
    )
