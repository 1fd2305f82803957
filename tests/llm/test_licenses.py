"""Test licence detection on real licence notices embedded in synthetic text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from packhouse.llm.license_rules import CUES, SENTENCE_PATTERNS, LicenseRule
from packhouse.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_column_by_id,
    make_documents_df,
    prose,
)

BSD_GRANT = """/* Copyright (c) 2024 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright\n * notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT = """ * 3. Neither the name of the copyright holder nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n"
MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all.\n"
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""

CASES = [
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    (f"{prose(1)}\nRELEASED  under\tthe MIT licence\n{prose(2)}", ["MIT"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Available under a Creative Commons Attribution-ShareAlike licence", ["CC-BY-SA"]),
    ("// SPDX-License-Identifier: LGPL-2.1+", ["LGPL-2.1-or-later"]),
    ("Distributed under GPLv2.", ["GPL-2.0-only"]),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not",
        ["MPL-2.0"],
    ),
    (GPL_HEADER, ["GPL-3.0-or-later"]),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NO_ENDORSEMENT, ["BSD-3-Clause"]),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"]),
    (BSD_BINARY + BSD_SOURCE + BSD_GRANT, ["Unrecognised", "All-Rights-Reserved"]),
    (MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"]),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"]),
    ("All rights reserved. " * 3, ["All-Rights-Reserved"]),
    (
        "All rights reserved. Released under MIT. Parts are licensed under the AGPL v3.",
        ["AGPL-3.0-only", "MIT", "All-Rights-Reserved"],
    ),
    (
        "This is not licensed under the MIT License. It isn't released under the GPL.",
        [],
    ),
    (
        "She studied at MIT. Her licence was released under mitigating terms. All rights.",
        [],
    ),
    (WARRANTY_DISCLAIMER, []),
    (VERY_LONG_TEXT + "Released under the ISC License.", ["ISC"]),
    *((text, []) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    documents_df = make_documents_df(spark, [text for text, _ in CASES] * 2).withColumn(
        "licenses", F.lit(1)
    )
    return (
        scan_licenses(documents_df).drop("text").toArrow().sort_by("doc_id").to_pylist()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses(scanned, number):
    row, expected = scanned[number], CASES[number][1]
    assert row["licenses"] == expected == scanned[number + len(CASES)]["licenses"]
    assert row["license"] == next(iter(expected), None)


def test_reports_matched_sentences_and_category(scanned):
    sentences = ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"]
    assert scanned[10]["license_sentences"] == sentences
    categories = [scanned[i]["license_category"] for i in (0, 2, 3, 14, 16)]
    assert categories == [
        "permissive",
        "copyleft",
        "non-commercial",
        "proprietary",
        None,
    ]


def test_cue_prefilter_does_not_drop_matches(spark, scanned):
    assert all(
        any(cue in pattern for cue in CUES) for pattern in SENTENCE_PATTERNS.values()
    )
    unfiltered_df = scan_licenses(
        make_documents_df(spark, [text for text, _ in CASES[:19]]), cues=[""]
    )
    actual = collect_column_by_id(unfiltered_df, "license_sentences")
    assert actual == [row["license_sentences"] for row in scanned[:19]]


def test_custom_rules_match_sentences_in_order(spark):
    sentence_patterns = {"ask": "ask first", "pay": "pay (?:us|them)"}
    rules = [LicenseRule("House", "proprietary", "ask+ pay")]
    documents_df = make_documents_df(
        spark, ["Ask first! Ask first. Pay us.", "Pay them. Ask first."]
    )
    result_df = scan_licenses(
        documents_df,
        sentences=sentence_patterns,
        rules=rules,
        cues=list(sentence_patterns),
    )
    assert collect_column_by_id(result_df, "license") == ["House", None]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    documents_df = spark.range(3).selectExpr("string(id) AS text")
    scan_licenses(documents_df).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert scan_licenses(documents_df.limit(0)).collect() == []
