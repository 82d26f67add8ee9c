"""Tests for scanning reformatted, modified and merely mentioned licenses. Copyright holders are fictitious."""

import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barmill.llm import queries, tables
from barmill.llm.license_texts import ALL_RIGHTS_RESERVED as RESERVED
from barmill.llm.license_texts import MIT
from barmill.llm.licenses import (
    load_known_licenses,
    compute_license_digests,
    read_license_texts,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    make_documents_df,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": RESERVED,
}


def bare(line):
    return "".join(filter(str.isalnum, line.lower()))


def test_scan_ignores_formatting_but_requires_matching_wording(spark):
    british_text = MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS")
    reformatted = textwrap.indent(
        textwrap.fill(british_text.replace(" and ", " & ").upper(), 41), " * "
    )
    header = "# This Source Code Form is subject to the terms of the Mozilla Public\r\n"
    header += (
        "# License, v. 2.0. If a copy of the MPL was not distributed with this\r\n"
    )
    header += (
        "# file, You can obtain one at http://mozilla.org/MPL/2.0/.\r\n\r\nimport os"
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2031 A. Nobody\n{MIT}": (["MIT"], True),
        f"/*\n * © Nobody Ltd. All rights reserved.\n{reformatted}\n */": (
            [RESERVED, "MIT"],
            True,
        ),
        MIT.replace("free of charge", "for a fee"): ([], False),
        header: (["MPL-2.0"], False),
        "It is not released under the MIT License.": ([], False),
        "Licenced under CC BY 4.0\n// SPDX-License-Identifier: ISC": (
            ["CC-BY-4.0", "ISC"],
            False,
        ),
        f"{generate_text(1, 200_000)}\nCopyright 2031 X. All rights reserved": (
            [RESERVED],
            False,
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], False)),
    }
    rows = collect_sorted(
        scan_licenses(documents(spark, cases), load_known_licenses(spark))
    )
    assert [row[1:] for row in rows] == list(cases.values())


def test_handles_custom_licenses_duplicate_rows_null_ids_and_conflicting_columns(spark):
    custom_licenses = [
        ("B", "Use freely"),
        ("A", "use, freely!"),
        ("A", "USE FREELY"),
        ("C", ""),
        (None, "x"),
    ]
    df = make_documents_df(
        spark, [(1, "Use freely."), (1, "Use freely."), (1, "x"), (None, ""), (2, "x")]
    )
    df = df.withColumns(
        {"license": F.lit("mine"), "digest": F.lit(1), "unit": F.lit(2)}
    )
    digests = compute_license_digests(
        spark.createDataFrame(custom_licenses, ["license", "text"])
    )
    rows = scan_licenses(df, digests).collect()
    assert {row.doc_id: row.licenses for row in rows} == {
        1: ["A", "B"],
        None: [],
        2: [],
    }


def test_licenses_from_directory_match_with_or_without_appendix(spark, tmp_path):
    terms = "1. Share alike.\n"
    end_marker = "END OF TERMS AND CONDITIONS\n"
    appendix = "How to apply them."
    (tmp_path / "Long-1.0.txt").write_text(terms + end_marker + appendix)
    (tmp_path / "Short").write_text("Use freely.")
    digests = compute_license_digests(read_license_texts(spark, str(tmp_path)))
    texts = [
        terms + end_marker + appendix,
        terms + end_marker,
        terms,
        "use freely",
        end_marker + appendix,
    ]
    rows = collect_sorted(scan_licenses(documents(spark, texts), digests))
    assert [row.licenses for row in rows] == [["Long-1.0"]] * 3 + [["Short"], []]
    assert [row.is_license_text for row in rows] == [True] * 4 + [False]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system keeps no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "MPL-2.0": "MPL-2.0"}
    texts = [(SYSTEM_LICENSES / name).read_text() for name in files.values()]
    texts += [
        textwrap.indent(text.replace("icense", "icence").upper(), "// ")
        for text in texts
    ]
    texts.append(texts[0].replace("[yyyy] [name of copyright owner]", "2031 A. Nobody"))
    texts.append(texts[0].partition("APPENDIX:")[0])
    texts.append(texts[0].replace("royalty-free", "royalty-bearing"))
    rows = collect_sorted(
        scan_licenses(documents(spark, texts), load_known_licenses(spark))
    )
    assert [row.is_license_text for row in rows] == [True] * 8 + [False]
    assert all(name in row.licenses for name, row in zip([*files] * 2, rows))


def test_query_on_sample_corpus(spark, sample_dir):
    corpus = collect_sorted(tables.documents(spark, sample_dir))
    results = collect_sorted(queries.license_statements(spark, sample_dir))
    for row, result in zip(corpus, results, strict=True):
        lines = set(map(bare, row.text.split("\n")))
        expected = [name for notice, name in NOTICES.items() if bare(notice) in lines]
        assert result.licenses == ",".join(sorted(expected))
    assert {row.licenses for row in results} >= set(NOTICES.values())
