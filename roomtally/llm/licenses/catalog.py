"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Sentence patterns expect normalised text: lower-cased, with "licence" spelled "license" and all
punctuation replaced by single spaces, except for the dot in a version number.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "unknown",
    "copyleft",
    "permissive",
    "public_domain",
)

_GRANT_VERBS = "licensed released distributed available provided published covered governed".split()

# Prefilter keywords. Every sentence below contains one, so text without any can be skipped.
CUES = (
    *("licens", "licenc", "copyright", "©", "(c)", "reserv", "réserv", "vorbehalten"),
    *("permi", "warrant", "redistribut", "endorse", "advertising", "misrepresent"),
    *("under", "domain", "commons", "cc0", "cc by", "cc-by"),
    *(*_GRANT_VERBS, "modify", "subject", "later", "newer", "+"),
)


class LicenseRule(NamedTuple):
    """Maps consecutive ``sentences`` to a ``license``. A ``?`` suffix marks an optional sentence."""

    license: str
    category: str
    sentences: str


# Matches wording that grants a licence, excluding mere mentions and negations.
_GRANT_PATTERN = (
    r"(?<!\bnot )(?<!\bnot be )(?<!n t )(?<!\bnever )(?<!\bno longer )\b"
    rf"(({'|'.join(_GRANT_VERBS)}|modify it)"
    r" (to you )?(under|by)|licenses this file to you under|subject to the terms of"
    r"|modify this document under|license identifier)"
)

_VERSION_PATTERN = r"(?: license)?(?: version| ?v)? ?"

# Licences granted by name in a single sentence: licence -> (name pattern, category).
_NAMED_LICENSES = {
    "MIT": (
        r"((?<=identifier )mit\b|\bmit( license|$| or | and | style))",
        "permissive",
    ),
    "ISC": (r"\bisc( license|$)", "permissive"),
    "Zlib": (r"\bzlib( libpng)?( license|$)", "permissive"),
    "Apache-2.0": (rf"\bapache( software)?{_VERSION_PATTERN}2\b", "permissive"),
    "BSD-2-Clause": (
        r"\b(bsd (2|two) clause|(2|two) clause bsd|simplified bsd)",
        "permissive",
    ),
    "BSD-3-Clause": (
        r"\b(bsd (3|three) clause|((3|three) clause|new|modified) bsd)",
        "permissive",
    ),
    "BSL-1.0": (r"\b(boost software license|bsl 1\.0)", "permissive"),
    "Artistic-2.0": (rf"\bartistic{_VERSION_PATTERN}2\b", "permissive"),
    "MPL-1.1": (rf"\b(mozilla public|mpl){_VERSION_PATTERN}1\.1", "copyleft"),
    "MPL-2.0": (rf"\b(mozilla public|mpl){_VERSION_PATTERN}2\b", "copyleft"),
    "EPL-1.0": (rf"\b(eclipse public|epl){_VERSION_PATTERN}1\b", "copyleft"),
    "EPL-2.0": (rf"\b(eclipse public|epl){_VERSION_PATTERN}2\b", "copyleft"),
    "Unlicense": (r"\bunlicense\b", "public_domain"),
    "CC0-1.0": (r"\b(cc0|creative commons zero)\b", "public_domain"),
}

# GNU licences: family -> (name pattern, versions).
_GNU_LICENSES = {
    "GPL": (
        r"(?<!lesser )(?<!library )(?<!affero )\b(general public|gpl)",
        ("1.0", "2.0", "3.0"),
    ),
    "LGPL": (r"\b((lesser|library) (general public|gpl)|lgpl)", ("2.0", "2.1", "3.0")),
    "AGPL": (r"\b(affero (general public|gpl)|agpl)", ("3.0",)),
    "GFDL": (r"\b(free documentation|gfdl)", ("1.1", "1.2", "1.3")),
}

# Creative Commons licence elements, categories and versions.
_CC_ELEMENTS = {
    "NC": "(nc|non ?commercial)",
    "ND": r"(nd|no ?deriv\w+)",
    "SA": "(sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Clauses from full licence texts, and sentences that accompany a grant.
_CLAUSE_PATTERNS = {
    "copyright": r"\bcopyright (copyright )?\d{4}|^copyright\b",
    "reserved": (
        r"(?<!\bnot )\ball rights (are )?reserved|tous droits réservés|alle rechte vorbehalten"
        r"|todos los derechos reservados"
    ),
    "or_later": r"\bor (at your option )?any later version|\d or (later|newer)\b",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"this permission notice .{0,30}shall be included in all copies",
    "isc_permission": r"permission to use copy modify .{0,50} any purpose with or without fee",
    "bsd_permission": r"redistribution and use in source and binary forms .{0,40}are permitted",
    "bsd_source": r"redistributions of source code must retain the",
    "bsd_binary": r"redistributions in binary form must reproduce the",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "unencumbered": r"this is free and unencumbered software released into the public domain",
    "dedication": r"(?<!not )(released|placed|dedicated|this \w+ is) (in)?(to)? the public domain",
    "as_is": r"\bprovided (by .{0,120})?as is .{0,40}warrant",
}

# Generic licence grant, used as a fallback when no licence is recognised by name in a sentence.
UNKNOWN_GRANT_PATTERN = rf"(?=licensed under|license identifier){_GRANT_PATTERN}|{_GRANT_PATTERN}.{{0,80}} license\b"


def _iter_grants() -> Iterator[tuple[str, str, str]]:
    """Yield ``(name, pattern, category)`` for each licence that can be granted by name."""
    for name, (pattern, category) in _NAMED_LICENSES.items():
        yield name, pattern, category
    for family, (pattern, versions) in _GNU_LICENSES.items():
        for version in versions:
            number_pattern = (
                version.replace(".0", "(.0)?").replace(".", r"\.") + r"(?![.\d])"
            )
            version_first = rf"version {number_pattern} of the gnu {pattern}"
            name_first = (
                rf"{pattern}({_VERSION_PATTERN}|\D{{0,80}} version ){number_pattern}"
            )
            yield f"{family}-{version}", f"({version_first}|{name_first})", "copyleft"
    for variant, category in _CC_CATEGORIES.items():
        elements = "".join(
            f" {_CC_ELEMENTS[element]}" for element in variant.split("-")[1:]
        )
        for version in _CC_VERSIONS:
            name = rf"\b(cc|creative commons) (by|attribution){elements}{_VERSION_PATTERN}{version}"
            yield f"CC-{variant}-{version}", name, category


GRANT_PATTERNS = {
    name: rf"(^license|{_GRANT_PATTERN}).{{0,100}}{pattern}"
    for name, pattern, _ in _iter_grants()
}

SENTENCE_PATTERNS = _CLAUSE_PATTERNS | GRANT_PATTERNS

# In order of precedence: sentences consumed by one rule cannot be matched by later rules.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary as_is?"
    ),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("ISC", "permissive", "isc_permission as_is?"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unencumbered dedication"),
    *(
        LicenseRule(
            f"{family}-{version}-{scope}",
            "copyleft",
            f"{family}-{version} {extra_clause}",
        )
        for family, (_, versions) in _GNU_LICENSES.items()
        for version in versions
        for scope, extra_clause in (("or-later", "or_later"), ("only", ""))
    ),
    *(
        LicenseRule(name, category, name)
        for name, _, category in _iter_grants()
        if name.split("-")[0] not in _GNU_LICENSES
    ),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
    LicenseRule("Unknown", "unknown", "unknown"),
    LicenseRule("All-Rights-Reserved", "proprietary", "reserved"),
)
