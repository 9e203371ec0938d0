"""Tests for license detection on common notice wordings. Holders and works are fictional."""

import random

from roomtally.llm.licenses import catalog
from roomtally.llm.licenses.scan import scan_licenses
from tests.llm import corpus
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows

MIT = """Copyright (c) 2020 Example Inc.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

BSD = """/* Copyright 1999 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Example nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""

GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""

NOTICES = {
    MIT: ["MIT"],
    BSD: ["BSD-2-Clause"],
    BSD + ENDORSEMENT: ["BSD-3-Clause"],
    ENDORSEMENT + BSD: ["BSD-2-Clause"],
    f"{BSD} * Something else entirely.\n{ENDORSEMENT}": ["BSD-2-Clause"],
    GPL.format("", "2"): ["GPL-2.0-or-later"],
    GPL.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    GPL.format("Affero ", "3"): ["AGPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under GPLv2+": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0-or-later"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    "a line without a stop\nReleased under the MIT Licence.": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under the Apache License 2.0 or the MIT license.": ["Apache-2.0", "MIT"],
    "This work is in the public domain.": ["Public-Domain"],
    "© 2021 Example. ALL RIGHTS RESERVED.": ["All-Rights-Reserved"],
    "Tous droits réservés.": ["All-Rights-Reserved"],
    "Licensed under the Example Community Terms.": ["Unknown"],
    "This file is not licensed under the MIT License.": [],
    "The MIT License is shorter than the Apache License, Version 2.0.": [],
    "She studied at MIT and keeps her driving licence under the mat.": [],
}


def test_detects_license_notices_and_ignores_mentions(spark):
    scanned_df = scan_licenses(corpus.documents(spark, enumerate(NOTICES)))
    licenses_by_id = dict(collect_sorted_rows(scanned_df.select("doc_id", "licenses")))
    assert {
        text: licenses_by_id[doc_id] for doc_id, text in enumerate(NOTICES)
    } == NOTICES


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    verbs = (
        "Released,Distributed,Available,Provided,Published,Governed,Modify it".split(
            ","
        )
    )
    notices = {
        "This file is covered by the GNU GPL version 2.": ["GPL-2.0-only"],
        "Subject to the terms of the MPL 2.0.": ["MPL-2.0"],
        "Licensed under GPL version 2. Or any later version.": ["GPL-2.0-or-later"],
        "Licensed under GPL version 2. Use 2 or newer.": ["GPL-2.0-or-later"],
        "Licensed under GPL version 2. That is, 2+.": ["GPL-2.0-or-later"],
        **{f"{verb}\n * by the EPL 2.0.": ["EPL-2.0"] for verb in verbs},
        **NOTICES,
    }
    docs_df = corpus.documents(spark, enumerate(notices))
    rows = sorted(scan_licenses(docs_df).collect())
    assert [row.licenses for row in rows] == list(notices.values())
    monkeypatch.setattr(catalog, "CUES", ("",))
    assert rows == sorted(scan_licenses(docs_df).collect())


def test_reports_most_restrictive_license_in_full_document(spark):
    text = f"{MIT}\n{corpus.prose(random.Random(1), 150_000)}\nLicensed under CC BY-NC 4.0."
    result_df = scan_licenses(corpus.documents(spark, [(1, text)]))
    sentences = ["copyright", "mit_permission", "mit_notice", "as_is", "CC-BY-NC-4.0"]
    assert_rows(
        result_df,
        [(1, "CC-BY-NC-4.0", "non_commercial", ["MIT", "CC-BY-NC-4.0"], sentences)],
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_edge_case_inputs_have_no_license(spark):
    rows = corpus.with_edge_case_ids(
        [*corpus.EDGE_CASE_TEXTS, "license " * 20_000, "license" + "\n-" * 50_000]
    )
    expected = [(doc_id, None, None, [], []) for doc_id, _ in rows]
    assert_rows(scan_licenses(corpus.documents(spark, rows)), expected)
    assert_rows(scan_licenses(corpus.documents(spark, [])), [])
