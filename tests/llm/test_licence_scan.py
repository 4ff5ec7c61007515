"""Tests for licence scanning. The copyright holders and in-house licence are fictional."""

from importlib.resources import files

import pytest

from gradmart.llm import licence_scan, queries
from gradmart.llm.licence_catalog import LICENCE_WORDINGS
from gradmart.llm.licence_scan import (
    canonical_digest,
    default_catalog,
    read_catalog,
    scan_licences,
)
from tests.llm.corpus import documents, numbered, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, read_rows

MIT = LICENCE_WORDINGS["MIT"]
BSD = LICENCE_WORDINGS["BSD-3-Clause"]


@pytest.mark.parametrize("large_catalog", [False, True])
def test_matching_ignores_only_cosmetic_differences(
    spark, request, monkeypatch, large_catalog
):
    if large_catalog:
        request.getfixturevalue("spread_out")
        monkeypatch.setattr(licence_scan, "_BROADCAST_BYTES", 0)
    apache_header = (
        f"\nCopyright 2020 Example Ltd\n\n{LICENCE_WORDINGS['Apache-2.0']}".replace(
            "\n", "\n * "
        )
    )
    bsd_variant = (
        BSD.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    )
    cases = {
        f"MIT Licence\r\n\r\nCopyright (c) 2021 A. Example\r\n\r\n{MIT.upper()}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        " ".join(MIT.replace('"', "“").replace(" and ", " & ").split()): (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        apache_header.replace("http:", "https:"): (
            "Apache-2.0",
            ["Apache-2.0"],
            "permissive",
        ),
        f"© Example. All rights reserved.\n{bsd_variant}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            "permissive",
        ),
        "Licensed under AGPL-3.0": ("AGPL-3.0", ["AGPL-3.0"], "copyleft"),
        f"{MIT} It shall be used for good.": (None, [], None),
        MIT.replace("free of charge", "for a fee"): (None, [], None),
        "This is not released under the MIT License.": (None, [], None),
        "Licensed under the Apache License, Version 1.0": (None, [], None),
        f"{generate_text(1, 30)}\n\n{LICENCE_WORDINGS['MPL-2.0']}\n\n{generate_text(2, 30)}": (
            None,
            ["MPL-2.0"],
            "copyleft",
        ),
        f"{generate_text(1, 30)}\n(c) 2020 Example, all rights reserved": (
            None,
            ["All-Rights-Reserved"],
            "reserved",
        ),
        "// SPDX-License-Identifier: MIT\nx\nReleased under GPLv3": (
            None,
            ["GPL-3.0", "MIT"],
            "copyleft",
        ),
    }
    scanned_df = scan_licences(
        documents(spark, numbered(cases) * 2), default_catalog(spark)
    ).drop("digest")
    assert_same_rows(
        scanned_df,
        [(doc_id, *fields) for doc_id, fields in numbered(cases.values())] * 2,
    )


def test_embedded_licence_requires_all_paragraphs_in_consecutive_order(spark):
    grant, condition, disclaimer = MIT.split("\n\n")
    header = (
        f"\nCopyright 2020 Example Ltd\n\n{LICENCE_WORDINGS['Apache-2.0']}".replace(
            "\n", "\n# "
        )
    )
    cases = {
        (header, "import os"): ["Apache-2.0"],
        ("Notices", BSD, generate_text(1, 20)): ["BSD-3-Clause"],
        (MIT, LICENCE_WORDINGS["BSD-2-Clause"], BSD, MIT): [
            "BSD-2-Clause",
            "BSD-3-Clause",
            "MIT",
        ],
        (grant,): [],
        (grant, condition, generate_text(1, 20)): [],
        (grant, disclaimer, condition): [],
        (grant, condition, "It shall be used for good.", disclaimer): [],
    }
    df = documents(spark, numbered(map("\n\n".join, cases)) * 2)
    scanned_df = scan_licences(df, default_catalog(spark)).select(
        "doc_id", "whole_text_licence", "licences"
    )
    assert_same_rows(
        scanned_df,
        [(doc_id, None, licences) for doc_id, licences in numbered(cases.values())] * 2,
    )


def test_detects_long_licences_by_full_text(spark):
    cases = {}
    for licence in (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ):
        text = (files("gradmart.llm") / "licence_texts" / f"{licence}.txt").read_text(
            encoding="utf-8"
        )
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases |= dict.fromkeys(
            [text, text.upper().replace("\n", "\r\n"), without_appendix],
            (licence, [licence]),
        )
        cases[f"{generate_text(1, 20)}\n\n{text}\n\n{generate_text(2, 20)}"] = (
            None,
            [licence],
        )
        cases[text[: len(text) // 2]] = (None, [])
    scanned_df = scan_licences(
        documents(spark, numbered(cases)), default_catalog(spark)
    )
    expected = [(doc_id, *fields) for doc_id, fields in numbered(cases.values())]
    assert_same_rows(
        scanned_df.select("doc_id", "whole_text_licence", "licences"), expected
    )


def test_reads_catalog_from_licence_directory(spark, tmp_path):
    texts = {
        "GPL-3.0-only": f"{generate_text(1, 50)}\n\n{generate_text(2, 50)}",
        "House": generate_text(3, 50),
    }
    for licence, text in texts.items():
        (tmp_path / f"{licence}.txt").write_text(text)
    df = documents(spark, numbered(text.upper() for text in texts.values()))
    scanned_df = scan_licences(
        df, default_catalog(spark).union(read_catalog(spark, str(tmp_path)))
    )
    assert_same_rows(
        scanned_df.select("whole_text_licence", "terms"),
        [("GPL-3.0-only", "copyleft"), ("House", None)],
    )


def test_licence_digests_are_unique(spark):
    digests = (
        default_catalog(spark)
        .select(canonical_digest("text"), "licence")
        .distinct()
        .collect()
    )
    assert len(dict(digests)) == len(digests)


def test_query_detects_all_notices(spark, sample_dir):
    notices = {
        "All rights": "All-Rights-Reserved",
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    notices |= {"GNU General": "GPL-3.0", "MIT License": "MIT"}

    def find_licences(text):
        normalized = (
            text.replace("| ", "").translate(dict.fromkeys(map(ord, "#*$%&!"))).lower()
        )
        return ",".join(
            licence
            for phrase, licence in notices.items()
            if phrase.lower() in normalized
        )

    expected = [
        (row["doc_id"], find_licences(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.licences(spark, sample_dir).select("doc_id", "licences"), expected
    )


def test_handles_edge_cases_and_empty_input(spark, odd, empty):
    rows = [
        ("House", "reserved", "one"),
        ("House", "reserved", "One!"),
        ("Twin", None, "one"),
        ("Blank", None, None),
    ]
    catalog_df = spark.createDataFrame(
        rows, "licence string, terms string, text string"
    )
    expected = [
        (row[0], *(("House", ["House", "Twin"]) if row[0] in (4, 5) else (None, [])))
        for row in make_edge_case_rows()
    ]
    assert_same_rows(scan_licences(odd, catalog_df).drop("digest", "terms"), expected)
    assert scan_licences(empty, catalog_df).collect() == []
