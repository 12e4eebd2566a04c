"""Tests for detecting standard and modified licence notices. Holders and years are fictional."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import read_pandas
from trialworks.llm import queries
from trialworks.llm.licences import scan_licences

BSD_HEADER = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must\n *    retain the above copyright notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used
 *    to endorse or promote products derived from this software without specific prior
 *    written permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""

NOTICE_CASES = [
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_GRANT + "Redistribution for money is forbidden. " + MIT_NOTICE, [], "unknown"),
    (GNU_NOTICE_TEMPLATE.format("General"), ["GPL-3.0-or-later"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Lesser General"), ["LGPL-3.0-or-later"], "copyleft"),
    (
        "code\n// SPDX-License-Identifier: GPL-2.0+\nint x;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-only\n// see later",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("RELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 Licence.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        f"Released under the MIT License. {generate_text(0, 50_000)}\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    ("Dedicated to the public domain.", ["LicenseRef-Public-Domain"], "public_domain"),
    ("Licensed under the Example Terms.", [], "unknown"),
    ("This is not licensed under the GPL.", [], "none"),
    ("She studied at MIT and lost her driving licence under a bridge.", [], "none"),
]

# Licence statements that appear in the sample documents.
LICENCE_BY_STATEMENT = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licences(
        make_documents(spark, enumerate(text for text, *_ in NOTICE_CASES))
    ).collect()


@pytest.mark.parametrize("at", range(len(NOTICE_CASES)))
def test_detects_licence_from_notice_sentences(scanned, at):
    assert (scanned[at].licences, scanned[at].terms) == NOTICE_CASES[at][1:], scanned[
        at
    ].sentence_ids


def test_sentence_ids_are_in_document_order(scanned):
    assert scanned[3].sentence_ids == ["MIT_GRANT", "MIT_NOTICE", "NO_WARRANTY"]


def test_stem_prefilter_accepts_all_grant_phrasings(spark):
    verbs = (
        "Licensed",
        "Released",
        "Distributed",
        "Available",
        "Published",
        "Provided",
    )
    grants = [f"{verb} under" for verb in (*verbs, "Modify it", "Modify this file")]
    grants += [
        "This file is subject to the terms of",
        "SPDX-License-Identifier:",
        "License:",
    ]
    spdx_id_by_name = {
        "the GNU GPL v3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "MIT": "MIT",
    }
    notices_df = make_documents(
        spark,
        enumerate(f"{grant} {name}." for grant in grants for name in spdx_id_by_name),
    )
    results = scan_licences(notices_df).collect()
    assert results == scan_licences(notices_df, stems=[""]).collect()
    assert [row.licences for row in results] == [
        [spdx_id] for spdx_id in spdx_id_by_name.values()
    ] * len(grants)


def test_query_detects_all_declared_licences_without_python_udfs(spark, tables):
    licences_df = queries.document_licences(spark, tables)
    assert not uses_python_udf(licences_df)
    for row in (
        licences_df.toPandas().merge(read_pandas(tables, "documents")).itertuples()
    ):
        assert list(row.licences) == [
            spdx_id
            for statement, spdx_id in LICENCE_BY_STATEMENT.items()
            if statement in row.text
        ]


def test_detects_no_licences_in_edge_case_rows(spark):
    rows = scan_licences(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert [tuple(row)[:4] for row in rows] == EDGE_CASE_ROWS
    assert all(
        (row.licences, row.terms, row.document) == ([], "none", "extra") for row in rows
    )
    assert scan_licences(make_documents(spark, [])).isEmpty()
