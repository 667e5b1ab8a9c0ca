"""Signatures of licenses, as regular expressions over the words of a text.

Texts are matched as lower-case words of letters and digits with one space between them, so
"Apache License, Version 2.0" reads "apache license version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """``priority``: 1 for a bare name, 2 for a notice, 3 for a machine-readable tag."""

    label: str
    pattern: str
    keyword: str  # stands in every text that the pattern matches
    priority: int
    confidence: float


_L = "licen[cs]e"
_V = "(?: (?:version|v))? ?v?"
#: Licenses with several versions: keyword, how the license is named in prose, and its versions.
FAMILIES = {
    "AFL": ("academic", f"academic free {_L}", "1.1 1.2 2.0 2.1 3.0"),
    "AGPL": ("affero", f"(?:gnu )?affero general public {_L}", "1.0 3.0"),
    "Apache": ("apache", f"apache (?:software )?{_L}", "1.0 1.1 2.0"),
    "APSL": ("apple", f"apple public source {_L}", "1.0 1.1 1.2 2.0"),
    "Artistic": ("artistic", f"artistic {_L}", "1.0 2.0"),
    "CDDL": ("development", f"common development and distribution {_L}", "1.0 1.1"),
    "CECILL": ("cecill", f"cecill (?:free software )?{_L}", "1.0 1.1 2.0 2.1"),
    "ECL": ("educational", f"educational community {_L}", "1.0 2.0"),
    "EFL": ("eiffel", f"eiffel forum {_L}", "1.0 2.0"),
    "EPL": ("eclipse", f"eclipse public {_L}", "1.0 2.0"),
    "EUPL": ("european union", f"european union public {_L}", "1.0 1.1 1.2"),
    "GFDL": ("documentation", f"(?:gnu )?free documentation {_L}", "1.1 1.2 1.3"),
    "GPL": ("general public", f"(?:gnu )?general public {_L}", "1.0 2.0 3.0"),
    "LGPL": ("general public", f"(?:gnu )?(?:lesser|library) general public {_L}", "2.0 2.1 3.0"),
    "LPPL": ("latex", f"latex project public {_L}", "1.0 1.1 1.2 1.3a 1.3c"),
    "MPL": ("mozilla", f"mozilla public {_L}", "1.0 1.1 2.0"),
    "OFL": ("font", f"(?:sil )?open font {_L}", "1.0 1.1"),
    "OGL-UK": ("government", f"open government {_L}", "1.0 2.0 3.0"),
    "OSL": ("open software", f"open software {_L}", "1.0 1.1 2.0 2.1 3.0"),
    "PHP": ("php", f"php {_L}", "3.0 3.01"),
    "RPL": ("reciprocal", f"reciprocal public {_L}", "1.1 1.5"),
    "ZPL": ("zope", f"zope public {_L}", "1.1 2.0 2.1"),
}
#: Other licenses: keyword, and how the license is named in prose.
NAMES = {
    "0BSD": ("bsd", f"(?:zero clause bsd|bsd zero clause|0 ?bsd)(?: {_L})?"),
    "BSD-2-Clause": ("bsd", f"(?:simplified bsd|freebsd|(?:2|two) clause bsd|bsd (?:2|two) clause)(?: {_L})?"),
    "BSD-3-Clause": ("bsd", f"(?:new bsd|revised bsd|modified bsd|(?:3|three) clause bsd|bsd (?:3|three) clause)(?: {_L})?"),
    "BSD-4-Clause": ("bsd", f"(?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause)(?: {_L})?"),
    "BSD": ("bsd", f"bsd (?:style )?{_L}"),
    "BSL-1.0": ("boost", f"boost software {_L}(?:{_V}1(?: 0)?)?"),
    "BUSL-1.1": ("business", f"business source {_L}(?:{_V}1 1)?"),
    "CC0-1.0": ("cc0", "cc0(?: 1 0)?(?: universal)?"),
    "CPAL-1.0": ("attribution", f"common public attribution {_L}"),
    "CPL-1.0": ("common public", f"common public {_L}"),
    "Elastic-2.0": ("elastic", f"elastic {_L}(?:{_V}2(?: 0)?)?"),
    "HPND": ("historical", "historical permission notice and disclaimer"),
    "IPL-1.0": ("ibm", f"ibm public {_L}"),
    "ISC": ("isc", f"isc {_L}"),
    "MIT": ("mit", f"mit (?:style )?{_L}"),
    "MIT-0": ("mit", f"mit no attribution {_L}"),
    "MS-PL": ("microsoft", f"microsoft public {_L}"),
    "MS-RL": ("microsoft", f"microsoft reciprocal {_L}"),
    "MulanPSL-2.0": ("mulan", f"mulan permissive software {_L}"),
    "NCSA": ("ncsa", f"(?:university of illinois )?ncsa (?:open source )?{_L}"),
    "ODbL-1.0": ("database", f"open (?:data commons open )?database {_L}"),
    "ODC-By-1.0": ("attribution", f"open data commons attribution {_L}"),
    "PDDL-1.0": ("dedication", f"public domain dedication and {_L}"),
    "PostgreSQL": ("postgresql", f"postgresql {_L}"),
    "PSF-2.0": ("python", f"python (?:software foundation )?{_L}"),
    "QPL-1.0": ("public", f"q public {_L}"),
    "Ruby": ("ruby", f"ruby {_L}"),
    "SSPL-1.0": ("server side", f"server side public {_L}"),
    "Unlicense": ("unlicense", "unlicense"),
    "UPL-1.0": ("universal", f"universal permissive {_L}"),
    "Vim": ("vim", f"vim {_L}"),
    "WTFPL": ("public", f"do what the [a-z]+ you want to public {_L}"),
    "Zlib": ("zlib", f"zlib (?:libpng )?{_L}"),
}
#: Further names of the same licenses, each with its own keyword.
OTHER_NAMES = [("MIT", ("expat", f"expat (?:style )?{_L}")), ("MIT", ("x11", f"x11 (?:style )?{_L}"))]
#: Sentences that stand in a license's own text.
SENTENCES = {
    "Apache-2.0": ("may not use", "you may not use this file except in compliance with the license"),
    "BSD-2-Clause": ("redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    "BSD-3-Clause": ("endorse", "may be used to endorse or promote products derived from this software"),
    "BSL-1.0": ("organization", "permission is hereby granted free of charge to any person or organization"),
    "GPL": ("redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    "ISC": ("permission to", "permission to use copy modify and or distribute this software for any purpose"),
    "MIT": ("hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    "MPL-2.0": ("source code form", "this source code form is subject to the terms of the mozilla public license"),
    "Unlicense": ("unencumbered", "this is free and unencumbered software released into the public domain"),
    "Zlib": ("as is", "this software is provided as is without any express or implied warranty"),
    "proprietary": ("rights reserved", "all rights reserved"),
}
#: Creative Commons: the terms that combine, and how each is spelled out.
CC_TERMS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
CC_KINDS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
NOTICE = (
    "(?:licen[cs]ed|released|distributed|available|published|provided|covered|redistribute it)"
    "(?: to you)? (?:under|by) (?:the )?(?:terms of )?(?:the )?"
)


def _versioned() -> list[tuple[str, tuple[str, str]]]:
    """Names of licenses with several versions: without version for the label alone, and with each version."""
    out = []
    for family, (keyword, name, versions) in FAMILIES.items():
        out.append((family, (keyword, name)))
        for version in versions.split():
            major, minor = version.split(".")
            number = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            out.append((f"{family}-{version}", (keyword, f"{name}{_V}{number}")))
    return out


def rules() -> list[Rule]:
    """All signatures: names, notices and tags for each license, and the sentences of license texts."""
    out = []
    for label, (keyword, name) in [*_versioned(), *NAMES.items(), *OTHER_NAMES]:
        out.append(Rule(label, name, keyword, 1, 0.6))
        out.append(Rule(label, NOTICE + name, keyword, 2, 0.9))
    for kind in CC_KINDS:
        terms = kind.split("-")
        short, long = " ".join(terms), " ".join(CC_TERMS[t] for t in terms)
        for version in CC_VERSIONS:
            label = f"CC-{kind.upper()}-{version}"
            number = version.replace(".", " ")
            out.append(Rule(label, f"cc {short} {number}", "cc", 1, 0.8))
            out.append(Rule(label, f"creative commons {long}(?: {version[0]})? {number}", "creative", 1, 0.8))
            out.append(Rule(label, f"{NOTICE}(?:a )?(?:cc {short}|creative commons {long}) {number}", "c", 2, 0.95))
    out += [Rule(label, text, keyword, 2, 0.95) for label, (keyword, text) in SENTENCES.items()]
    for label in {r.label: 0 for r in out if r.label != "proprietary"}:
        words = label.lower().replace("-", " ").replace(".", " ")
        out.append(Rule(label, f"spdx {_L} identifier {words}(?: only| or later)?", "spdx", 3, 1.0))
    return out
