"""Sentence patterns for the licence scanner, and rules that map sentence sequences to licences.

Sentence patterns are regular expressions over normalised text: lowercase words and numbers
separated by single spaces, so "Version 2.0" becomes ``version 2 0``. They are taken from the
licence texts and their standard notices.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. ``sequence`` is a regex over sentence identifiers, spaced for clarity."""

    license: str
    category: str
    sequence: str


# Prefilter keywords: every known sentence contains one, so all other sentences can be skipped.
CUES = (
    "licen",
    "right",
    "permi",
    "distribut",
    "warrant",
    "domain",
    "released",
    "available",
)

_NOT_NEGATED = "(?<!not )(?<!never )(?<!no longer )(?<!n t )"
_LICENSED_UNDER = (
    f"(?:{_NOT_NEGATED}(?:licensed(?: to you)?|released|distributed|available"
    "|redistribute it and or modify it) under"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?|spdx license identifier)"
)
_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)?"
_VERSION += "(?: version| ?v)? ?"
_OR_LATER = "(?: of the license)? or(?: at your option)?(?: any)? later"

# (SPDX name, name pattern, versions, category)
_GNU_FAMILIES = (
    ("AGPL", "(?:gnu )?(?:affero general public license|agpl)", ("3.0",), "copyleft"),
    (
        "LGPL",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.1", "2.0", "3.0"),
        "weak-copyleft",
    ),
    ("GPL", "(?:gnu )?(?:general public license|gpl)", ("2.0", "3.0"), "copyleft"),
)

# (abbreviation, full name pattern, category)
_CREATIVE_COMMONS_TERMS = (
    ("BY-NC-SA", "attribution non ?commercial share ?alike", "non-commercial"),
    ("BY-NC-ND", "attribution non ?commercial no ?deriv(?:ative)?s", "non-commercial"),
    ("BY-NC", "attribution non ?commercial", "non-commercial"),
    ("BY-ND", "attribution no ?deriv(?:ative)?s", "no-derivatives"),
    ("BY-SA", "attribution share ?alike", "copyleft"),
    ("BY", "attribution", "permissive"),
)


def _build_versioned_pattern(name_pattern: str, version: str) -> str:
    major, minor = version.split(".")
    return f"{name_pattern}{_VERSION}{major}" + (
        "(?: 0)?" if minor == "0" else f" {minor}"
    )


def _build_named_licenses() -> list[tuple[str, str, str]]:
    """Return (licence, category, pattern) for each one-sentence notice, most specific first."""
    licenses = []
    for family, name_pattern, versions, category in _GNU_FAMILIES:
        for version in versions:
            pattern = _build_versioned_pattern(name_pattern, version)
            licenses.append(
                (f"{family}-{version}-or-later", category, pattern + _OR_LATER)
            )
            licenses.append((f"{family}-{version}-only", category, pattern))
        licenses.append((family, category, name_pattern))
    for terms, full_name_pattern, category in _CREATIVE_COMMONS_TERMS:
        name_pattern = f"(?:cc|creative commons) (?:{terms.lower().replace('-', ' ')}|{full_name_pattern})"
        licenses += [
            (f"CC-{terms}-{v}", category, _build_versioned_pattern(name_pattern, v))
            for v in ("3.0", "4.0")
        ]
        licenses.append((f"CC-{terms}", category, name_pattern))
    return licenses + [
        (
            "MPL-2.0",
            "weak-copyleft",
            _build_versioned_pattern("(?:mozilla public license|mpl)", "2.0"),
        ),
        (
            "EPL-1.0",
            "weak-copyleft",
            _build_versioned_pattern("(?:eclipse public license|epl)", "1.0"),
        ),
        (
            "EPL-2.0",
            "weak-copyleft",
            _build_versioned_pattern("(?:eclipse public license|epl)", "2.0"),
        ),
        (
            "Apache-2.0",
            "permissive",
            _build_versioned_pattern("apache(?: software)?", "2.0"),
        ),
        ("MIT", "permissive", "mit"),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("ISC", "permissive", "isc"),
        ("Zlib", "permissive", "zlib"),
        (
            "BSL-1.0",
            "permissive",
            _build_versioned_pattern("(?:boost software license|bsl)", "1.0"),
        ),
        ("CC0-1.0", "public-domain", "(?:cc0|creative commons (?:zero|cc0))"),
        ("Unlicense", "public-domain", "unlicense"),
    ]


_NAMED_LICENSES = _build_named_licenses()

# Patterns by sentence identifier. If several match at the same position, the first listed is used.
SENTENCE_PATTERNS = {
    **{
        f"under-{license}": f"{_LICENSED_UNDER} {pattern}"
        for license, _, pattern in _NAMED_LICENSES
    },
    "mpl-notice": "subject to the terms of the "
    + _build_versioned_pattern("mozilla public license", "2.0"),
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software"
    " for any purpose with or without fee is hereby granted",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-condition": "this notice may not be removed or altered from any source distribution",
    "bsd-grant": "redistribution and use in source and binary forms"
    " with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software"
    " without specific prior written permission",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "dedication": f"{_NOT_NEGATED}(?:dedicated to|placed in|released into) the public domain",
    "no-warranty": "(?:as is without|without any) warranty",
    "rights-reserved": "all rights reserved",
}

# Rules in order of precedence, which is also the reporting order: more restrictive licences come
# first, and a standalone "all rights reserved" comes last.
RULES = (
    *(
        LicenseRule(license, category, f"under-{license}")
        for license, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("MPL-2.0", "weak-copyleft", "mpl-notice"),
    LicenseRule("MIT", "permissive", "rights-reserved? mit-grant mit-condition"),
    LicenseRule("MIT-0", "permissive", "rights-reserved? mit-grant no-warranty"),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "rights-reserved? bsd-grant bsd-source bsd-binary"
    ),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-grant"),
    LicenseRule("Zlib", "permissive", "zlib-grant zlib-condition"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    LicenseRule("Public-Domain", "public-domain", "dedication"),
    LicenseRule("Unrecognised", "unknown", "mit-grant | zlib-grant | bsd-grant"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
