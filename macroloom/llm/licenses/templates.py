"""Templates for common license texts and the notices that refer to them."""

from typing import NamedTuple


class Template(NamedTuple):
    """Template ``markup`` for a license ``label``; ``form`` is ``phrase``, ``notice`` or ``text``."""

    label: str
    form: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="choice";match="{"|".join(alternatives)}">>'


def _wildcard(name: str) -> str:
    return f'<<var;name="{name}";match=".*">>'


_LICENSE = _one_of("license", "licence")
_UNDER = (
    f"{_one_of('licensed', 'released', 'distributed', 'available', 'published')} under"
)
_UNDER_THE = f"{_UNDER} {_optional('the terms of')} {_optional('the')}"
_COPYRIGHT = _optional(f"Copyright {_wildcard('holder')}")
_BULLET = '<<var;name="bullet";match="[0-9]*|[a-z]|[ivx]+">>'


def _version(major: int, minor: int = 0) -> str:
    number = _one_of(f"version {major}", f"v {major}", f"v{major}", f"{major}")
    return f"{number} {minor or _optional('0')}"


def _gnu_notice(variant: str, major: int, minor: int = 0) -> str:
    return f"""
        {_optional(_UNDER_THE)} GNU {variant} General Public {_LICENSE}
        {_optional("as published by the Free Software Foundation")} {_optional("either")}
        {_version(major, minor)} {_optional("of the License")}
        {_optional("or (at your option) any later version")}"""


def _creative_commons(label: str, *terms: str) -> list[Template]:
    version = _one_of("4 0", "3 0", "2 5", "2 0", "1 0")
    full_name = f"Creative Commons Attribution {' '.join(terms)}"
    return [
        Template(label, "notice", f"{_optional(_UNDER)} {name} {version}")
        for name in (label, full_name)
    ]


_NON_COMMERCIAL = _one_of("NonCommercial", "Non-Commercial")
_SHARE_ALIKE = _one_of("ShareAlike", "Share Alike")
_NO_DERIVATIVES = _one_of("NoDerivatives", "NoDerivs", "No Derivatives")

_MIT_TEXT = f"""
    {_optional("MIT License")} {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_wildcard("software")}, to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
    EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR
    A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL
    {_wildcard("holder")} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
    OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
    USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = f"""
    {_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this software
    for any purpose with or without fee is hereby granted, provided that the above copyright notice
    and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
    {_wildcard("holder")} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"""

_BSD_CLAUSES = f"""
    {_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: {_BULLET} Redistributions
    of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""
    {_wildcard("names")} be used to endorse or promote products derived from this
    software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED {_wildcard("holder")} "AS IS" AND ANY
    {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES"""

_APACHE_USE = _optional(
    "you may not use this file except in compliance with the License."
)
_APACHE_NOTICE = f"""
    {_optional(_UNDER_THE)} Apache {_optional("Software")} {_LICENSE}, {_version(2)}
    {_optional("(the License);")} {_APACHE_USE}"""

TEMPLATES = (
    Template("mit", "phrase", "under the mit license"),
    Template("apache-2", "phrase", "apache license version 2"),
    Template("cc-by-nc", "phrase", "cc by nc"),
    Template("mit", "notice", f"{_UNDER_THE} MIT {_LICENSE}"),
    Template("mit", "text", _MIT_TEXT),
    Template("isc", "text", _ISC_TEXT),
    Template("bsd-2-clause", "text", _BSD_CLAUSES + _BSD_DISCLAIMER),
    Template("bsd-3-clause", "text", _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("apache-2", "notice", _APACHE_NOTICE),
    Template("mpl-2", "notice", f"Mozilla Public {_LICENSE}, {_version(2)}"),
    Template("gpl-2", "notice", _gnu_notice("", 2)),
    Template("gpl-3", "notice", _gnu_notice("", 3)),
    Template("lgpl-2.1", "notice", _gnu_notice("Lesser", 2, 1)),
    Template("lgpl-3", "notice", _gnu_notice("Lesser", 3)),
    Template("agpl-3", "notice", _gnu_notice("Affero", 3)),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    *_creative_commons("cc-by"),
    *_creative_commons("cc-by-sa", _SHARE_ALIKE),
    *_creative_commons("cc-by-nd", _NO_DERIVATIVES),
    *_creative_commons("cc-by-nc", _NON_COMMERCIAL),
    *_creative_commons("cc-by-nc-sa", _NON_COMMERCIAL, _SHARE_ALIKE),
    *_creative_commons("cc-by-nc-nd", _NON_COMMERCIAL, _NO_DERIVATIVES),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved."),
)
