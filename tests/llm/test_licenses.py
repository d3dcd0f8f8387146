"""Test license template matching on synthetic notices."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketmine.llm.commands import main
from basketmine.llm.licenses import license_labels, scan_licenses
from basketmine.llm.token_automaton import TokenAutomaton
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY"""
ENDORSEMENT_CLAUSE = """(c) Neither the name of Example Widgets Ltd nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

NESTED_AUTOMATON = TokenAutomaton(
    [
        'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="x";match="a|b c">>'
        ' <<var;name="y";match=".{0,2}">> d'
    ]
)


@given(
    st.text("bcd", max_size=8), st.sampled_from(["", "a"]), st.text("bcd", max_size=4)
)
def test_automaton_matches_equivalent_regex(prefix, middle, suffix):
    letters = f"a{prefix}{middle}{suffix}"
    n_words, matches = NESTED_AUTOMATON.search(" ".join(letters).encode())
    assert n_words == len(letters)
    assert bool(matches) == bool(re.search("a(bc?)?(a|bc).{0,2}d", letters))
    assert all(
        re.fullmatch("a(bc?)?(a|bc).{0,2}d", letters[match.start : match.end])
        for match in matches
    )


@pytest.mark.parametrize(
    "pattern, same_on_letters",
    [
        (".+", ".+"),
        (".*", ".*"),
        ("b .{2,}|c", "b.{2,}|c"),
        (r"(b\s+)?(?:c|a( b)?)", "b?(c|ab?)"),
        (r"\(b\)|c\.?", "b|c"),
    ],
)
@pytest.mark.parametrize("start", ["a", ""])
@given(letters=st.text("abcd", max_size=10))
def test_template_variables_match_equivalent_regex(
    start, pattern, same_on_letters, letters
):
    automaton = TokenAutomaton(
        [f'{start} <<var;name="x";original="<y>";match="{pattern}">> d']
    )
    regex = re.compile(f"{start}({same_on_letters})d")
    _, matches = automaton.search(" ".join(letters).encode())
    assert bool(matches) == bool(regex.search(letters))
    assert all(regex.fullmatch(letters[match.start : match.end]) for match in matches)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<other>>",
        'a <<var;name="x";match="b+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_only_required_license_text_must_match(spark):
    cases = [
        (BSD.format(""), ("bsd-2-clause",)),
        (BSD.format(ENDORSEMENT_CLAUSE).upper(), ("bsd-3-clause",)),
        (BSD.format("").replace("are permitted", "are not permitted"), ()),
        ("Licensed under the Apache License, Version 2.0.", ("apache", "apache-2.0")),
        ("under the terms of the GNU General Public Licence v3", ("gpl-3.0",)),
        (
            "Creative Commons Attribution-Non-Commercial 4.0; all rights\nreserved",
            ("all-rights-reserved", "cc-by-nc-4.0"),
        ),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ("gpl-2.0",)),
        ("the summit license, the mit licenseé", ()),
        (f"{prose(0, 50_000)} CC-BY", ("cc-by",)),
        *((text, ()) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, [text for text, _ in cases])
    actual = rows(docs.select("doc_id", license_labels(scan_licenses("text").matches)))
    assert [labels for _, labels in actual] == [labels for _, labels in cases]


def test_matches_custom_templates_alongside_builtin_templates(spark, tmp_path):
    (tmp_path / "templates").mkdir()
    (tmp_path / "templates" / "Teapot-1.0.template.txt").write_text(
        '<<beginOptional;name="title">>Teapot Terms<<endOptional>>\n<<var;name="copyright";match=".{0,5000}">>\n'
        'Anyone may pour, if <<var;name="owner";match=".+">> gets <<var;name="fee";match="(a|one) cup|biscuits?">>.'
    )
    texts = [
        f"{prose(0, 20_000)} Anyone may pour, if the maker of this pot gets one cup. MIT License",
        "ANYONE MAY POUR IF SOMEONE GETS BISCUITS",
        "Anyone may pour, if gets a cup.",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/docs")
    assert (
        main(
            [
                "scan-licenses",
                f"{tmp_path}/docs",
                f"{tmp_path}/out",
                f"--templates={tmp_path}/templates",
            ]
        )
        == 0
    )
    actual = rows(spark.read.parquet(f"{tmp_path}/out"), "doc_id", "licenses")
    assert actual == [(0, ("mit", "teapot-1.0")), (1, ("teapot-1.0",)), (2, ())]
    assert (
        main(
            [
                "scan-licenses",
                f"{tmp_path}/docs",
                f"{tmp_path}/none",
                f"--templates={tmp_path}/docs",
            ]
        )
        == 1
    )
