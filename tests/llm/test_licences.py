"""Test licence detection on synthetic texts containing standard licence notices."""

from pyspark.sql.functions import lit

from cartilha.llm.licence_rules import CATEGORIES, RULES, SENTENCES
from cartilha.llm.licences import scan_licences
from cartilha.llm.queries import document_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_table,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES.\n'
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy.\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all.\n"
GPL = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {}General Public License as published by the Free Software Foundation, either version
{} of the License, or (at your option) any later version."""
BSD = BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE

EXPECTED_LICENCES_BY_NOTICE = {
    BSD + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    "Copyright (c) 2020 Example. All rights reserved.\n"
    + BSD
    + BSD_ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: ["BSD-3-Clause"],
    BSD + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_GRANT + WARRANTY_DISCLAIMER: [],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_GRANT + "One. Two. Three. Four. Five. " + MIT_NOTICE: [],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted. " + WARRANTY_DISCLAIMER: ["ISC"],
    "This is free and unencumbered software released into the public domain.\n\nAnyone is free to"
    " copy, modify, publish, use, compile, sell, or distribute this software.": [
        "Unlicense"
    ],
    GPL.format("", 3): ["GPL-3.0-or-later"],
    GPL.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GPL.format("Affero ", 3): ["AGPL-3.0-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "no full stop |\nRELEASED   under the MIT Licence": ["MIT"],
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0": [
        "CC-BY-NC-SA"
    ],
    "Licensed under CC BY 4.0. Licensed under CC BY-SA 3.0.": ["CC-BY", "CC-BY-SA"],
    "Licensed under GPLv3\nReleased under the MIT License\nLicensed under GPLv3": [
        "GPL-3.0",
        "MIT",
    ],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and wrote about the Apache License, Version 2.0.": [],
    "Released under mitigating circumstances.": [],
    "All rights reserved.": ["All-Rights-Reserved"],
}


def test_detects_licences_by_sentence_content_and_order(spark):
    rows = collect_sorted_by_id(
        scan_licences(documents(spark, list(EXPECTED_LICENCES_BY_NOTICE)))
    )
    assert {row["text"]: row["licences"] for row in rows} == EXPECTED_LICENCES_BY_NOTICE
    assert rows[0]["licence_sentences"] == [
        "bsd_grant",
        "bsd_keep_source",
        "bsd_keep_binary",
        "as_is",
    ]
    strictness_by_licence = {
        licence: CATEGORIES.index(category) for licence, category, _ in RULES
    }
    for row in rows:
        max_strictness = max(
            map(strictness_by_licence.get, row["licences"]), default=-1
        )
        assert row["licence_category"] == [*CATEGORIES, "none"][max_strictness]


def test_rules_use_only_known_sentences():
    assert {name for *_, sentences in RULES for name in sentences} <= set(SENTENCES)


def test_scan_handles_edge_case_long_and_duplicate_texts(spark):
    long_text = " ".join(prose(1, 100_000)) + " licensed under CC0"
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text]).withColumns(
        {"licences": lit(1), "note": lit("kept")}
    )
    rows = collect_sorted_by_id(scan_licences(docs_df))
    assert [row["licences"] for row in rows] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["CC0-1.0"]
    ] * 2
    assert {row["note"] for row in rows} == {"kept"}
    assert collect_sorted_by_id(scan_licences(docs_df.limit(0))) == []


def test_detected_licences_match_notices_in_sample_corpus(spark, sample_source):
    phrases = {
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "All-Rights-Reserved": "All rights reserved",
    }
    expected = [
        {licence for licence in phrases if phrases[licence] in doc["text"]}
        for doc in read_sample_table(sample_source, "documents")
    ]
    assert [
        set(row["licences"])
        for row in collect_sorted_by_id(document_licences(spark, sample_source))
    ] == expected
