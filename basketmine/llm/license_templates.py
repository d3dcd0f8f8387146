"""Templates for common licence texts and notices, written in ``token_automaton`` markup."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence template. ``kind`` is ``name`` (a mention), ``notice`` (a statement or tag) or ``text`` (the terms)."""

    label: str
    kind: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(name: str, *alternatives: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


def _any_words(name: str, min_words: int, max_words: int) -> str:
    return _one_of(name, f".{{{min_words},{max_words}}}")


def _version(version: str) -> str:
    major, minor = version.split(".")
    prefix = _one_of("version", f"version {major}", f"v {major}", f"v{major}", major)
    return prefix + (_optional(".0") if minor == "0" else f".{minor}")


_LICENSE = _one_of("spelling", "license", "licence")
_UNDER = (
    _one_of(
        "grant",
        "licensed",
        "licenced",
        "released",
        "distributed",
        "available",
        "published",
        "provided",
    )
    + f" under {_optional('the terms of')} {_optional(_one_of('article', 'the', 'a', 'an'))}"
)
_WORK = _one_of("work", "software", "materials")
_BULLET = _any_words("bullet", 0, 1)

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this {_WORK}
    {_optional(f'and associated documentation files (the {_WORK})')}, to deal in the {_WORK} without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
    sell copies of the {_WORK}, and to permit persons to whom the {_WORK} {_one_of('verb', 'is', 'are')} furnished
    to do so, subject to the following conditions: The above copyright notice and this permission notice
    {_optional('(including the next paragraph)')} shall be included in all copies or substantial portions of
    the {_WORK}."""

_ISC = f"""
    Permission to use, copy, modify, and{_optional('/or')} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies."""

_ZLIB = f"""
    Permission is granted to anyone to use this software for any purpose, including commercial applications, and
    to alter it and redistribute it freely, subject to the following restrictions: {_BULLET} The origin of this
    software must not be misrepresented; you must not claim that you wrote the original software. If you use this
    software in a product, an {_one_of('spelling', 'acknowledgment', 'acknowledgement')} in the product
    documentation would be appreciated but is not required. {_BULLET} Altered source versions must be plainly
    marked as such, and must not be misrepresented as being the original software. {_BULLET} This notice may not
    be removed or altered from any source distribution."""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_any_words('holder', 1, 12)} nor the names of {_one_of('whose', 'its', 'their')}
    contributors may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_BSD_DISCLAIMER = (
    f" THIS SOFTWARE IS PROVIDED {_optional('BY ' + _any_words('holder', 1, 12))} AS IS"
)

_GNU_FAMILIES = [
    ("gpl", "General Public", ["2.0", "3.0"]),
    (
        "lgpl",
        _one_of("lesser", "Lesser", "Library") + " General Public",
        ["2.1", "3.0"],
    ),
    ("agpl", "Affero General Public", ["3.0"]),
]

# Creative Commons licence conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": _one_of("nc", "NonCommercial", "Non Commercial"),
    "nd": _one_of("nd", "NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("sa", "ShareAlike", "Share Alike"),
}
_CC_LICENSES = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

NAME_TEMPLATES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
)

NOTICE_TEMPLATES = (
    Template("all-rights-reserved", "notice", "All rights reserved"),
    Template(
        "apache-2.0",
        "notice",
        f"{_UNDER} Apache {_optional('Software')} {_optional(_LICENSE)}, {_version('2.0')}",
    ),
    Template("cc0-1.0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    Template("mit", "notice", f"{_UNDER} MIT {_LICENSE}"),
    Template(
        "mpl-2.0",
        "notice",
        f"subject to the terms of the Mozilla Public {_LICENSE}, {_version('2.0')}",
    ),
    *(
        Template(
            f"{family}-{version}",
            "notice",
            f"under {_optional('the terms of')} the GNU {name} {_LICENSE} "
            f"{_optional('as published by the Free Software Foundation')}, {_optional('either')} {_version(version)}",
        )
        for family, name, versions in _GNU_FAMILIES
        for version in versions
    ),
    *(
        Template(f"cc-{code}-{version}", "notice", f"{name} {version}")
        for code in _CC_LICENSES
        for name in (
            f"CC {code}",
            "Creative Commons " + " ".join(map(_CC_CONDITIONS.get, code.split("-"))),
        )
        for version in _CC_VERSIONS
    ),
)

TEXT_TEMPLATES = (
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template("isc", "text", _ISC),
    Template("mit", "text", _MIT),
    Template(
        "unlicense",
        "text",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("zlib", "text", _ZLIB),
)

SPDX_TAG_TEMPLATES = tuple(
    Template(label, "notice", f"SPDX-License-Identifier: {label}")
    for label in sorted(
        {template.label for template in NOTICE_TEMPLATES + TEXT_TEMPLATES}
        - {"all-rights-reserved"}
    )
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES + SPDX_TAG_TEMPLATES + TEXT_TEMPLATES
