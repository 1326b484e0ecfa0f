"""Tests for license detection on synthetic notices that are not in the training data."""

import re
import textwrap

import pytest

from rillworks.llm.licenses import fit_license_model, scan_licenses
from rillworks.llm.queries import read_table
from tests.llm.corpus import frame, make_edge_case_rows, generate_text, drop_null_ids

NOTICES = {
    "Our little tool is released under the MIT License, so enjoy it.": ["MIT"],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "You can redistribute it under the terms of the GNU General Public License, version 2.": [
        "GPL"
    ],
    "This library is available under the GNU Lesser General Public License.": ["LGPL"],
    "LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": ["AGPL"],
    "Photo by a friend, licensed under CC BY-SA 4.0.": ["CC-BY-SA"],
    "Figures are licensed under CC BY 4.0.\nCode: licensed under the BSD License.": [
        "BSD",
        "CC-BY",
    ],
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy": [
        "MIT"
    ],
    "© 2031 Nobody Ltd. All Rights Reserved.": ["proprietary"],
    "Licensed under the Fictional Widget License, Version 7.": [],
    "The pub is licensed under the new law, and the general public may enter.": [],
    "Er kam mit einem Apache.": [],
    "Image: Somebody (CC BY 2.0)": ["CC-BY"],
    "See http://creativecommons.org/licenses/by-sa/2.5/deed.de": ["CC-BY-SA"],
    "Waiver: https://creativecommons.org/publicdomain/zero/1.0/": ["public-domain"],
    "SPDX-License-Identifier: MIT\r\nSPDX-License-Identifier: LGPL-2.1": [
        "LGPL",
        "MIT",
    ],
}

LONG_NOTICES = {
    "This library is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation.": [
        "LGPL"
    ],
    "Except where otherwise noted, the content of this site is licensed under a Creative Commons "
    "Attribution Non-Commercial Share Alike 4.0 International License.": ["CC-BY-NC"],
    "This is an open access article distributed under the terms of the Creative Commons "
    "Attribution License, which permits unrestricted use in any medium.": ["CC-BY"],
    "This program and the accompanying materials are made available under the terms of the "
    "Eclipse Public License 2.0 which accompanies this distribution.": [],
}

STORED_NOTICES = {
    "GNU General Public": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark, recorded_dir):
    return fit_license_model(read_table(spark, recorded_dir, "documents"))


def test_detects_unseen_notices_without_false_positives(spark, model):
    rows = [
        (n, f"{generate_text(n, 40)}\n{notice}\n{generate_text(-n, 9)}")
        for n, notice in enumerate(NOTICES)
    ]
    actual = sorted(scan_licenses(frame(spark, rows), model).collect())
    assert dict(zip(NOTICES, (row.licenses for row in actual))) == NOTICES
    assert all(row.license in (row.licenses or ["unknown"]) for row in actual)


def test_detection_is_invariant_to_line_wrapping(spark, model):
    cases = [
        (
            line_ending.join(f"# {line}" for line in textwrap.wrap(notice, width)),
            families,
        )
        for notice, families in LONG_NOTICES.items()
        for width in range(52, 100, 3)
        for line_ending in ("\n", "\r\n")
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    actual = sorted(scan_licenses(frame(spark, rows), model).collect())
    assert [row.licenses for row in actual] == [families for _, families in cases]


def test_detects_all_stored_notices_without_python_udfs(spark, recorded_dir, model):
    documents = read_table(spark, recorded_dir, "documents")
    result_df = scan_licenses(documents, model)
    assert {row.doc_id: row.licenses for row in result_df.collect()} == {
        row.doc_id: sorted(
            family for phrase, family in STORED_NOTICES.items() if phrase in row.text
        )
        for row in documents.collect()
    }
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_model_is_sparse_and_defaults_to_unknown(model):
    assert len(model.weights) < 500 and model.biases[0] > max(model.biases[1:])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 50_000)}\nReleased under the MIT License."),
    ]
    model = fit_license_model(frame(spark, []))
    actual = sorted(
        row[:2] for row in scan_licenses(frame(spark, rows), model).collect()
    )
    assert actual == sorted(
        (n, "MIT" if n == 1 else "unknown") for n, _ in drop_null_ids(rows)
    )
    assert scan_licenses(frame(spark, []), model).collect() == []
