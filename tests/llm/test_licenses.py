"""Test license template matching against naive word search and regular expressions."""

import itertools
import random
import re

import pytest

from macroloom.llm import jobs
from macroloom.llm.licenses import scan_licenses
from macroloom.llm.licenses.automaton import TokenAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    write_documents,
    generate_prose,
    with_extra_columns,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The copyright holder in this license is fictional.
BSD_LICENSE_TEXT = """/* Copyright (c) 2031 Quennell Instruments
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 *  - Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 *  - Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution. {}
 * This software is provided by Quennell Instruments "as is" and any express or implied warranties
"""
BSD_THIRD_CLAUSE = """The name of Quennell may not be used to endorse or promote products derived from
this software without specific prior written permission."""


def reference_phrase_report(text: str | None) -> tuple:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a [b [c] b] a", "a(bc?b)?a"),
        ("[[a] b] c c [a] b", "(a?b)?cca?b"),
        ('a <<var;match="b c|c|">> a b', "a(bc|c|)ab"),
        ('c [<<var;match="a|b b">>] <<var;match="b|c a">> c', "c(a|bb)?(b|ca)c"),
        ('a a <<var;name="holder">> b b c', "aa.*bbc"),
        ('a <<var;match=".+">> a <<var;match="(b|c)">> a', "a.+a[bc]a"),
        ('<<var;match="(a|b)">> c <<var;match="(a|b)?">> c', "[ab]c[ab]?c"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    automaton = TokenAutomaton(
        markup.replace("[", "<<beginOptional>>").replace("]", "<<endOptional>>")
    )
    for letters in itertools.product("abc", repeat=7):
        text = "".join(letters)
        matches = list(automaton.find([letter.encode() for letter in letters]))
        assert bool(matches) == bool(re.search(pattern, text)), text
        assert all(
            re.fullmatch(pattern, text[start : start + length])
            for start, length in matches
        )


def test_finds_overlapping_phrase_matches():
    assert list(TokenAutomaton("a b a").find(b"a b a b a".split())) == [(0, 3), (2, 3)]


@pytest.mark.parametrize(
    "markup",
    [
        "a <<endOptional>>",
        "a <<beginOptional>> b",
        "<<var>>",
        ".",
        'a <<var;match="b.">>',
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_license_report_matches_naive_word_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT",
        "license",
        "Apache License,",
        "Version 2",
        "CC BY",
        "nc",
        "é",
    ]
    separators = [" ", " ", "-", "_\n", "", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000) + " cc by nc" * 2000,
        *(
            "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(150))
            for _ in range(200)
        ),
    ]
    rows = collect_sorted_by_id(
        jobs.license_report(spark, write_documents(tmp_path, texts))
    )
    assert [row[1:6] for row in rows] == [
        reference_phrase_report(text) for text in texts
    ]
    assert "apache-2,cc-by-nc,mit" in {row.base_labels for row in rows}
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_templates_allow_variation_only_in_marked_regions(spark):
    expected = {
        BSD_LICENSE_TEXT.format(""): (["bsd-2-clause"], 1),
        BSD_LICENSE_TEXT.format(BSD_THIRD_CLAUSE): (["bsd-3-clause"], 1),
        BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"): (
            [],
            0,
        ),
        "This work is licensed under the GNU General Public License, version 3.": (
            ["gpl-3"],
            0.75,
        ),
        "GNU Lesser General Public Licence v2.1": (["lgpl-2.1"], 1),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 1),
        "Creative Commons Attribution-ShareAlike 3.0": (["cc-by-sa"], 1),
        "// SPDX-License-Identifier: MIT\nx = 1 + 2 + 3": (["mit"], 0.5),
        "SPDX-License-Identifier: MIT-0": (["mit-0"], 1),
        "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND ISC": (
            ["gpl-3", "isc", "mit"],
            1,
        ),
        "SPDX-License-Identifier: GPL-2.0+ WITH Font-exception-2.0": (["gpl-2"], 1),
        BSD_LICENSE_TEXT.format("")
        .replace("-", "a)", 1)
        .replace("-", "ii."): (["bsd-2-clause"], 1),
        BSD_LICENSE_TEXT.format(BSD_THIRD_CLAUSE).replace(
            "Quennell", generate_prose(0, 500)
        ): (["bsd-3-clause"], 1),
        "All rights reserved.": (["all-rights-reserved"], 1),
        None: ([], 0),
    }
    docs = with_extra_columns(documents(spark, [*expected] * 2), "N_words", "licenses")
    actual = [
        (row.licenses, row.license_coverage)
        for row in collect_sorted_by_id(scan_licenses(docs))
    ]
    assert actual == [*expected.values()] * 2
