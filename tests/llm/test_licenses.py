import re

from chicane.llm import jobs
from chicane.llm.corpus import read_documents
from chicane.llm.licenses import scan_licenses
from tests.llm.corpora import (
    PROSE,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    to_multiset,
)

# Standard license text with a fictional copyright holder.
BSD = """/*
 * Copyright (c) 2019 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.
"""
ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = """# you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2 of
# the License, or (at your option) any later version."""

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    MIT_PERMISSION + MIT_NOTICE + AS_IS: (["MIT"], "permissive"),
    MIT_PERMISSION + AS_IS: (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_PERMISSION: ([], None),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the GNU Lesser General Public Licence v2.1.": (
        ["LGPL-2.1"],
        "weak-copyleft",
    ),
    "License: GPLv3+": (["GPL-3.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "Released under the MIT License. Photos: licensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "© 2020 Example Org. ALL RIGHTS\nRESERVED": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "This is not licensed under the MIT License.": ([], None),
    "Er kam mit dem Zug. An Apache flew past MIT. I lost my driving licence.": (
        [],
        None,
    ),
    f"{PROSE} " * 5000
    + "Released into the public domain.": (["Public-Domain"], "public-domain"),
}


def test_detects_known_license_statements(spark):
    actual = (
        scan_licenses(make_documents(spark, list(enumerate(CASES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.category) for row in actual] == list(CASES.values())
    assert actual[0].sentences == [
        "Copyright",
        "RightsReserved",
        "BsdPermission",
        "BsdSource",
        "BsdBinary",
    ]
    assert (actual[0].n_unknown_sentences, actual[-2].n_unknown_sentences) == (0, 2)


def test_scans_sample_corpus_without_udfs_or_shuffle(spark, medium_dir):
    licenses = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    scanned_df = jobs.document_licenses(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
    actual = scanned_df.join(read_documents(spark, medium_dir), "doc_id").collect()
    assert all(
        set(row.licenses)
        == {name for notice, name in licenses.items() if notice in row.text}
        for row in actual
    )
    assert any(row.licenses for row in actual)


def test_handles_edge_case_rows_and_empty_input(spark):
    actual_df = scan_licenses(make_documents(spark, make_edge_case_rows())).selectExpr(
        "doc_id", "size(licenses)", "category"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, 0, None) for doc_id, _ in make_edge_case_rows()
    )
    assert scan_licenses(make_documents(spark, [])).count() == 0
