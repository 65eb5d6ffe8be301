"""Tests for license detection. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pytest

from forgepulse.llm.license_templates import LONG_FORMS, PROPRIETARY
from forgepulse.llm.licenses import UNRECOGNISED, scan_licenses
from forgepulse.sources.scratch import ScratchFolder
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import collect_multiset, make_df, physical_plan, collect_rows

SAMPLE_CODE = "def main():\n    return 0\n\n\n"


def make_files_df(spark, rows):
    return make_df(spark, rows, "path string, text string")


def format_license_header(text: str) -> str:
    return (
        "# Copyright (c) 2021 Example Ltd.\n# All rights reserved.\n#\n"
        + textwrap.indent(textwrap.fill(text), "# ")
    )


def test_detects_headers_and_notices_anywhere_in_file(spark):
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "GPL-2.0": "Copyright 2020 Example Ltd. Licensed under the GNU General Public License, version 2.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        PROPRIETARY: "Copyright © 2020 Example Ltd. All rights reserved.",
        None: "You need a driving license, and the software has no permission to open the door.",
    }
    rows = [
        (f"end/{license_id}", SAMPLE_CODE * 5000 + notice)
        for license_id, notice in notices.items()
    ]
    rows += [
        (
            f"top/{license_id}",
            format_license_header(text).replace("\n", "\r\n") + "\n" + SAMPLE_CODE,
        )
        for license_id, text in LONG_FORMS.items()
    ]
    detections = collect_rows(
        scan_licenses(
            make_files_df(spark, [(path + ".py", text) for path, text in rows])
        ),
        "path",
        "license",
    )
    assert [
        (path, license_id)
        for path, license_id in detections
        if path[4:-3] != str(license_id)
    ] == []


def test_license_title_takes_precedence_over_mentioned_licenses(spark):
    text = "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\n"
    text += (
        "You may distribute the library under these terms.\n" * 50
        + "\nGNU General Public License, version 2\n"
    )
    result_df = scan_licenses(make_files_df(spark, [("COPYING.LESSER", text)]))
    assert collect_rows(result_df, "license", "similarity", "license_origin") == [
        ("LGPL-2.1", 1.0, "license_file")
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "license to copy and to share"),
        ("B", "license to keep secret"),
        ("B", "secret license"),
    ]
    text = "a license to copy and copy again"

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter(words + [" ".join(pair) for pair in zip(words, words[1:])])

    def compute_tf_idf(text: str) -> dict[str, float]:
        licenses_by_term = {
            term: {
                license_id
                for license_id, template in templates
                if term in count_terms(template)
            }
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + len(licenses_by_term[t]))))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates[0][1]).get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    result_df = scan_licenses(
        make_files_df(spark, [("a.txt", text)]), templates, min_similarity=0.1
    )
    assert collect_rows(result_df, "license", "similarity") == [
        ("A", pytest.approx(cosine))
    ]


def test_files_inherit_from_the_nearest_license_file(spark):
    cases = [
        ("LICENSE", LONG_FORMS["MIT"], "MIT", "license_file", "LICENSE"),
        ("a/b/c/main.py", SAMPLE_CODE, "MIT", "inherited", "LICENSE"),
        ("a/b/c/main.py", SAMPLE_CODE, "MIT", "inherited", "LICENSE"),
        ("a/license.py", None, "MIT", "inherited", "LICENSE"),
        (
            "lib/COPYING.txt",
            LONG_FORMS["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        (
            "lib/Licence",
            LONG_FORMS["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "lib/Licence",
        ),
        ("/./lib//deep/x.c", "", "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("lib/own.c", "Licensed under the ISC License", "ISC", "header", "lib/own.c"),
        ("library/y.c", SAMPLE_CODE, "MIT", "inherited", "LICENSE"),
        (
            "lib/vendor/LICENSE-2.0.md",
            None,
            UNRECOGNISED,
            "license_file",
            "lib/vendor/LICENSE-2.0.md",
        ),
        (
            "lib/vendor/z.c",
            SAMPLE_CODE,
            UNRECOGNISED,
            "inherited",
            "lib/vendor/LICENSE-2.0.md",
        ),
        (None, SAMPLE_CODE, None, None, None),
        (None, "MIT License", "MIT", "header", None),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            make_files_df(spark, [case[:2] for case in cases]), "license", "directory"
        )
    )
    assert collect_multiset(
        result_df, "path", "license", "license_origin", "license_path"
    ) == Counter(c[:1] + c[2:] for c in cases)
    assert_columns_preserved(result_df)


def test_scan_avoids_python_udfs_and_handles_empty_input(spark, monkeypatch):
    plans, original_table = [], ScratchFolder.table
    monkeypatch.setattr(
        ScratchFolder,
        "table",
        lambda self, df: plans.append(physical_plan(df)) or original_table(self, df),
    )
    plans.append(
        physical_plan(scan_licenses(make_files_df(spark, [("LICENSE", "MIT License")])))
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))
    assert scan_licenses(make_files_df(spark, [])).collect() == []
