"""Tests for license detection on standard notices. Copyright holders and filler text are synthetic."""

from __future__ import annotations

import textwrap

from shelfcast.frames import create_local_dataframe
from shelfcast.llm.license_rules import CATEGORIES, HEADING, RULES, SENTENCE_PATTERNS
from shelfcast.llm.license_scan import scan_licenses
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)

COPYRIGHT_NOTICE = "Copyright (c) 2020 Made-up Owner. All rights reserved."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this."
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies."
)
BSD_TWO_CLAUSE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that: 1. Redistributions of source code must retain the above copyright "
    "notice. 2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_THIRD_CLAUSE = (
    "3. Neither name may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation, {}."
)

CASES = [
    ("Released under the MIT Licence.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Distributed under GPLv2 or later", ["GPL-2.0-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 4.0",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (COPYRIGHT_NOTICE, ["All-Rights-Reserved"], "proprietary"),
    (
        f"{COPYRIGHT_NOTICE} {MIT_GRANT} {generate_text(9, 1)}. {MIT_NOTICE} {WARRANTY_DISCLAIMER}",
        ["MIT"],
        "permissive",
    ),
    (
        f"{COPYRIGHT_NOTICE} {BSD_TWO_CLAUSE} {WARRANTY_DISCLAIMER}",
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        f"{COPYRIGHT_NOTICE} {BSD_TWO_CLAUSE} {BSD_THIRD_CLAUSE} {WARRANTY_DISCLAIMER}",
        ["BSD-3-Clause"],
        "permissive",
    ),
    (GNU_GRANT.format("Lesser ", "version 2.1"), ["LGPL-2.1"], "copyleft"),
    (
        GNU_GRANT.format("", "either version 3, or (at your option) any later version"),
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "License: MIT\n\nParts are licensed under CC BY-ND. Released under the MIT License.",
        ["MIT", "CC-BY-ND"],
        "restricted",
    ),
    (f"{MIT_NOTICE} {MIT_GRANT} {WARRANTY_DISCLAIMER}", [], "unknown"),
    (
        f"{MIT_GRANT} Redistribution for money is forbidden. {MIT_NOTICE} {WARRANTY_DISCLAIMER}",
        [],
        "unknown",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("She got her driving licence at MIT and reserved a car.", [], "none"),
]


def test_rules_use_only_known_sentences_and_categories():
    used_sentence_ids = " ".join([HEADING, *(rule.sequence for rule in RULES)])
    assert set(used_sentence_ids.split()) == set(SENTENCE_PATTERNS)
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_detects_notices_in_plain_text_and_wrapped_comments(
    spark, without_python_workers
):
    plain = [text for text, *_ in CASES]
    commented = [textwrap.indent(textwrap.fill(text, 40), " * ") for text in plain]
    result = scan_licenses(documents(spark, plain + commented))
    expected = [(n, *case[1:]) for n, case in enumerate(CASES * 2)]
    assert (
        collect_sorted_rows(result, "doc_id", "licenses", "license_category")
        == expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, no_docs):
    text_with_trailing_notice = f"{generate_text(200_000, 1)}\n{CASES[0][0]}"
    rows = [
        (1, None, None),
        (2, "", None),
        *[(None, text_with_trailing_notice, None)] * 2,
    ]
    result = scan_licenses(
        with_clashing_columns(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    )
    added_columns = ("sentence_ids", "licenses", "license_category")
    assert collect_sorted_rows(result, "doc_id", *added_columns, "found") == [
        (1, [], [], "none", "mine"),
        (2, [], [], "none", "mine"),
        *[(None, ["under_mit"], ["MIT"], "permissive", "mine")] * 2,
    ]
    assert scan_licenses(no_docs).isEmpty()
