"""Tests for stated and inherited license detection on a synthetic file tree."""

import math
import textwrap

from pyspark.sql.functions import lit

from ledgertide.llm import licenses
from ledgertide.llm.license_templates import LICENSE_TEXTS
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose
from tests.samples import get_physical_plan

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU General Public Licence version 2": "GPL-2.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Copyright 2020 Made Up Ltd. Released under the MIT License.": "MIT",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This page is licensed under CC BY 4.0": "CC-BY-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Copyright (c) 1999 Made Up Ltd All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "He lost his driving license under the bridge last year.": None,
    "The general public cares little about copyright.": None,
    "License": None,
}


def files(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    conflicting_columns = ["license", "folder", "stated", "digest"]
    return df.withColumns(dict.fromkeys(conflicting_columns, lit("clash")))


def format_license_header(text):
    lines = [
        "Copyright (c) 2021 Made Up Ltd",
        "All rights reserved.",
        "",
        *textwrap.wrap(text),
    ]
    return "".join(f"# {line}\n" for line in lines) + "import os\n"


def test_detects_notices_and_headers_at_any_position(spark):
    texts = {
        f"{prose(1, 5_000)}\n{line}\n{prose(2, 50)}": key
        for line, key in NOTICES.items()
    }
    texts |= {format_license_header(text): key for key, text in LICENSE_TEXTS.items()}
    result = licenses.scan_licenses(
        files(spark, [(i, "a.py", x) for i, x in enumerate(texts)])
    )
    assert "Python" not in get_physical_plan(result)
    assert_same_rows(result.select("doc_id", "license"), enumerate(texts.values()))


def test_inherits_from_nearest_ancestor_license_file(spark, either_route):
    cases = [
        (1, "p/LICENSE", LICENSE_TEXTS["MIT"], "MIT", "stated", "p/LICENSE"),
        (2, "p/a/b/c.py", "pass", "MIT", "inherited", "p/LICENSE"),
        (2, "p/a/b/c.py", "pass", "MIT", "inherited", "p/LICENSE"),
        (None, "/p//d.py", None, "MIT", "inherited", "p/LICENSE"),
        (
            3,
            "p/lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "stated",
            "p/lib/COPYING.txt",
        ),
        (
            4,
            "p/lib/LICENSE-ISC",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "stated",
            "p/lib/LICENSE-ISC",
        ),
        (5, "p/lib/x/e.py", "", "GPL-3.0", "inherited", "p/lib/COPYING.txt"),
        (
            6,
            "p/lib/f.py",
            format_license_header(LICENSE_TEXTS["MPL-2.0"]),
            "MPL-2.0",
            "stated",
            "p/lib/f.py",
        ),
        (7, "p/library/license.py", "pass", "MIT", "inherited", "p/LICENSE"),
        (8, "p/own/LICENCE", "Ask us first.", "NOASSERTION", "stated", "p/own/LICENCE"),
        (9, "p/own/g.py", "pass", "NOASSERTION", "inherited", "p/own/LICENCE"),
        (10, "q/h.py", "pass", None, "none", None),
        (11, None, "pass", None, "none", None),
        (12, None, LICENSE_TEXTS["ISC"], "ISC", "stated", None),
    ]
    result = licenses.scan_licenses(files(spark, [row[:3] for row in cases]))
    assert_same_rows(result.drop("similarity"), [(*row[:2], *row[3:]) for row in cases])


def test_root_license_applies_to_all_files_with_expected_cosine_similarity(spark):
    templates = spark.createDataFrame(
        [("A", "license a"), ("B", "license b")], ["license", "text"]
    )
    idf, log_tf = 1 + math.log(3 / 2), 1 + math.log(2)
    # Matching terms: "license", "a" (twice), "license a". Out of vocabulary: "x", "a x", "x a".
    dot_product = 1 + log_tf * idf**2 + idf**2
    cosine = dot_product / math.sqrt(
        (1 + 2 * idf**2) * (1 + (log_tf * idf) ** 2 + idf**2 + 3)
    )
    files_df = files(
        spark, [(1, "LICENSE", "License a x a"), (2, "deep/down/b.txt", "text")]
    )
    result = licenses.scan_licenses(files_df, templates)
    assert_same_rows(result.select("license", "similarity"), [("A", cosine)] * 2)


def test_empty_input_returns_no_licenses(spark):
    assert licenses.scan_licenses(files(spark, [])).collect() == []


def test_license_file_pattern_matches_common_filenames(spark):
    matching = [
        "LICENSE",
        "a/MIT-LICENSE.md",
        "LICENSE-2.0.txt",
        "a/LICENSE.BSD",
        "COPYING3.LIB",
    ]
    non_matching = [
        "license.py",
        "license_check.py",
        "LICENSE/notes.txt",
        "driving-license.md",
    ]
    paths = spark.createDataFrame(zip(matching + non_matching), "path string")
    assert_same_rows(
        paths.where(paths.path.rlike(licenses.LICENSE_FILE_PATTERN)), zip(matching)
    )
