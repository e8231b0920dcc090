"""Test license detection on synthetic notices based on standard license wording."""

from __future__ import annotations

import re
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.license_rules import CUE_WORDS, LICENSE_SENTENCES, RESERVED, RULES
from marquee.llm.licenses import Identifier, match_rules, scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

BSD_GRANT = """/* Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = " * 3. Neither name may be used to endorse or promote products\n *    derived from this software.\n"
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

CASES = [
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME, ["BSD-3-Clause"], "permissive"),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (MIT_GRANT + "Have fun. " * 2 + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_GRANT + "Have fun. " * 3 + MIT_NOTICE, [], "unknown"),
    (MIT_NOTICE + " " + MIT_GRANT, [], "unknown"),
    (GNU_NOTICE_TEMPLATE.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    ("Released under GPLv2.", ["GPL-2.0"], "copyleft"),
    (
        "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Ask us.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    (
        "RELEASED UNDER THE MIT LICENCE! Licensed under CC BY-NC-SA 4.0.",
        ["MIT", "CC-BY-NC-SA-4.0"],
        "noncommercial",
    ),
    (
        "Available under the Creative Commons Attribution-ShareAlike License 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Released under the MIT License. " * 2, ["MIT"], "permissive"),
    ("All rights reserved.", ["All-Rights-Reserved"], "reserved"),
    ("This is not licensed under the GPL. The MIT License is short.", [], "none"),
    ("This file is not currently licensed under the GPL.", [], "none"),
    ("This file is not, and never was, licensed under the GPL.", [], "none"),
    (
        "Nothing here is in the public domain. In the public domain, all is free.",
        [],
        "none",
    ),
    (
        "It used to be licensed under the GPL. Help is provided for work in the public domain.",
        [],
        "none",
    ),
    (
        "Is this licensed under the GPL? We avoid code that is released under the GPL.",
        [],
        "none",
    ),
    (
        "Unlike code released under the GPL, this is proprietary. All rights reserved.",
        [RESERVED],
        "reserved",
    ),
    (
        "It isn't licensed under the GPL but is released under the MIT license, not the MPL.",
        ["MIT"],
        "permissive",
    ),
    (
        "If not stated otherwise, this work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (
        "Copyright 2020 Nobody\nLicensed under version 2.1 of the GNU Lesser GPL",
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    (
        f"This file is licensed to you by {'the very ' * 20}last holder under the MPL 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        generate_text(0, 60_000) + "\nLicensed under CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]

# Debian's standard license directory, and the expected license and category for a subset of its files.
STANDARD_LICENSES_DIR = Path("/usr/share/common-licenses")
STANDARD_LICENSES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "BSD": ("BSD-3-Clause", "permissive"),
    "CC0-1.0": ("CC0-1.0", "public_domain"),
    "GFDL-1.3": ("GFDL-1.3", "copyleft"),
    "GPL-2": ("GPL-2.0", "copyleft"),
    "GPL-3": ("GPL-3.0", "copyleft"),
    "LGPL-2.1": ("LGPL-2.1", "weak_copyleft"),
    "LGPL-3": ("LGPL-3.0", "weak_copyleft"),
    "MPL-1.1": ("MPL-1.1", "weak_copyleft"),
    "MPL-2.0": ("MPL-2.0", "weak_copyleft"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    docs = create_documents_df(spark, [*rows, rows[0], (None, "All rights reserved.")])
    return collect_by_id(
        scan_licenses(with_clashing_columns(docs, "licenses", "_sentences"))
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number]["licenses"], scanned[number]["license_category"]) == CASES[
        number
    ][1:]


def test_reports_out_of_order_sentences_and_preserves_other_columns(scanned):
    assert scanned[2]["unmatched_sentences"] == ["bsd_binary", "bsd_source"]
    assert (scanned[None]["license_category"], scanned[None]["_sentences"]) == (
        "reserved",
        "mine",
    )


@pytest.mark.skipif(
    not STANDARD_LICENSES_DIR.is_dir(),
    reason="this system has no standard licence texts",
)
def test_full_license_text_matches_only_its_own_license(spark):
    texts = [(STANDARD_LICENSES_DIR / name).read_text() for name in STANDARD_LICENSES]
    expected = STANDARD_LICENSES.values()
    combined_text = "\n\n".join([*texts, "Released under the MIT License."])
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, enumerate([combined_text, *texts])))
    )
    assert actual.pop(0)["licenses"] == [*(name for name, _ in expected), "MIT"]
    assert [
        (*actual[doc_id]["licenses"], actual[doc_id]["license_category"])
        for doc_id in sorted(actual)
    ] == [*expected]


def test_very_long_notices_are_parsed_without_truncation(spark, tmp_path):
    words = [
        *"license international public either version v".split(),
        "as published by the Free Software Foundation",
    ]
    texts = [
        f"Licensed under the GPL {f'{word} ' * repeats}3"
        for word in words
        for repeats in (5000, 500_000)
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row["licenses"] for row in queries.license_scan(spark, str(tmp_path)).collect()
    ] == ["GPL-3.0"] * len(texts)


def test_every_license_sentence_contains_a_cue_word():
    assert all(
        any(cue in sentence for cue in CUE_WORDS)
        for sentence in LICENSE_SENTENCES.values()
    )


SHORT_RULES = [rule for rule in RULES if not rule.endings]
SENTENCE_SEQUENCES = [
    rule.sentences[start:] for rule in SHORT_RULES[:12] for start in (0, 1)
] + [("bsd_grant",), ("denial",)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(SENTENCE_SEQUENCES), max_size=8),
    st.randoms(use_true_random=True),
    st.integers(0, 2),
)
def test_match_rules_agrees_with_regex_reference(sequences, rng, max_gap):
    names = [name for sequence in sequences for name in sequence]
    gaps = rng.choices(range(4), [12, 2, 1, 1], k=len(names))
    encoded = "".join("?" * gap + f"<{name}>" for name, gap in zip(names, gaps))
    patterns = [
        rf"\?{{0,{max_gap}}}".join(f"<{name}>" for name in rule.sentences)
        for rule in SHORT_RULES
    ]
    rules_regex = re.compile("|".join(f"({pattern})" for pattern in patterns))
    matched_rules = [
        SHORT_RULES[match.lastindex - 1] for match in rules_regex.finditer(encoded)
    ]
    unmatched_names = re.findall(r"\w+", rules_regex.sub("", encoded))
    expected = [
        (rule.license.format(""), rule.category) for rule in matched_rules
    ], unmatched_names
    assert (
        match_rules(
            [*map(Identifier, names, accumulate(gap + 1 for gap in gaps))],
            SHORT_RULES,
            max_gap,
        )
        == expected
    )
