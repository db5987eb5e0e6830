"""Spelling normalisations, sentence patterns and matching rules for the licence scanner.

The patterns are taken from the standard notices and texts of widely used licences. They match
normalised sentences: lowercase, single-spaced, with no punctuation except dots in version numbers.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Sentences without any of these keywords are ignored, so they do not interrupt a rule's sequence.
LEGAL_KEYWORDS_PATTERN = (
    r"licen[cs]|copyright|©|reserved|warrant|permission|redistribut|public\W+domain"
    r"|(?:released|distributed|available|published|provided)\W+under"
)

# (pattern, replacement) pairs that map spelling variants to a canonical form, applied in order.
SPELLING_NORMALIZATIONS = (
    (r"licenc", "licens"),
    (r"\b(gnu )?(lesser|library) general public license\b", "lgpl"),
    (r"\b(gnu )?affero general public license\b", "agpl"),
    (r"\b(gnu )?general public license\b|\bgnu gpl\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\bcreative commons( attribution| by)\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(s|atives|ative works)\b", "nd"),
    (r"(?<=gpl)v?(?=\d)|( license)? (version |ver |v ?)?(?=\d\b)", " "),
)

_UNDER = (
    r"(?<!not )(?<!longer )\b((licensed|released|distributed|available|published|provided) under"
    r"|governed by|covered by|subject to|^license|spdx license identifier)"
    r"( the terms of)?( the| an?)?( gnu)? "
)
_LATER = r"(\.\d)? or (at your option )?(any )?later"
_GNU_GRANT = (
    r"free software you can redistribute it and or modify it under the terms of the "
)
_PUBLISHED = r" as published by the free software foundation( either)? "

# Patterns keyed by sentence id. If several match at the same position, the first listed is used.
SENTENCE_PATTERNS = {
    "copyright": r"(copyright|©)( c| ©)? \d{4}",
    "all_rights": r"\ball rights reserved\b",
    "under_mit": _UNDER + r"(mit|expat)\b",
    "under_isc": _UNDER + r"isc\b",
    "under_bsd3": _UNDER + r"(bsd 3|3 clause bsd|new bsd|modified bsd)\b",
    "under_bsd2": _UNDER + r"(bsd 2|2 clause bsd|simplified bsd)\b",
    "under_apache2": _UNDER + r"apache 2\b",
    "under_mpl2": _UNDER + r"mpl 2\b",
    "under_gpl2_later": _UNDER + r"gpl 2" + _LATER,
    "under_gpl2": _UNDER + r"gpl 2\b",
    "under_gpl3_later": _UNDER + r"gpl 3" + _LATER,
    "under_gpl3": _UNDER + r"gpl 3\b",
    "under_lgpl21": _UNDER + r"lgpl 2\.1\b",
    "under_lgpl3": _UNDER + r"lgpl 3\b",
    "under_agpl3": _UNDER + r"agpl 3\b",
    "under_cc0": _UNDER + r"(cc0|creative commons zero)\b",
    "under_cc_by_nc_sa": _UNDER + r"cc by nc sa\b",
    "under_cc_by_nc_nd": _UNDER + r"cc by nc nd\b",
    "under_cc_by_nc": _UNDER + r"cc by nc\b",
    "under_cc_by_nd": _UNDER + r"cc by nd\b",
    "under_cc_by_sa": _UNDER + r"cc by sa\b",
    "under_cc_by": _UNDER + r"cc by\b",
    "gpl2_grant": _GNU_GRANT + r"gpl(" + _PUBLISHED + r"| )2\b",
    "gpl3_grant": _GNU_GRANT + r"gpl(" + _PUBLISHED + r"| )3\b",
    "lgpl21_grant": _GNU_GRANT + r"lgpl(" + _PUBLISHED + r"| )2\.1\b",
    "lgpl3_grant": _GNU_GRANT + r"lgpl(" + _PUBLISHED + r"| )3\b",
    "agpl3_grant": _GNU_GRANT + r"agpl(" + _PUBLISHED + r"| )3\b",
    "any_later": r"or at your option any later version",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and( or)? distribute this software for any",
    "as_is": r"\bprovided (by .{1,80} )?as is\b.{1,60}\bwarrant",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": r"be used to endorse or promote products derived from this software without",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public_domain": (
        r"(?<!not )(?<!software )\b(dedicated to|released into|placed in) the public domain"
    ),
}


class LicenseRule(NamedTuple):
    """Rule that detects a licence when the sentence ids in ``sequence`` appear consecutively."""

    license: str
    category: str
    sequence: str


# Rules are applied in order and consume the sentences they match, so longer sequences come first.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorse as_is",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl2_grant any_later"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl3_grant any_later"),
    LicenseRule("GPL-2.0", "copyleft", "gpl2_grant"),
    LicenseRule("GPL-3.0", "copyleft", "gpl3_grant"),
    LicenseRule("LGPL-2.1", "copyleft", "lgpl21_grant"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl3_grant"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl3_grant"),
    LicenseRule("MIT", "permissive", "under_mit"),
    LicenseRule("ISC", "permissive", "under_isc"),
    LicenseRule("BSD-3-Clause", "permissive", "under_bsd3"),
    LicenseRule("BSD-2-Clause", "permissive", "under_bsd2"),
    LicenseRule("Apache-2.0", "permissive", "under_apache2"),
    LicenseRule("MPL-2.0", "copyleft", "under_mpl2"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "under_gpl2_later"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "under_gpl3_later"),
    LicenseRule("GPL-2.0", "copyleft", "under_gpl2"),
    LicenseRule("GPL-3.0", "copyleft", "under_gpl3"),
    LicenseRule("LGPL-2.1", "copyleft", "under_lgpl21"),
    LicenseRule("LGPL-3.0", "copyleft", "under_lgpl3"),
    LicenseRule("AGPL-3.0", "copyleft", "under_agpl3"),
    LicenseRule("CC0", "public_domain", "under_cc0"),
    LicenseRule("CC-BY-NC-SA", "restricted", "under_cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND", "restricted", "under_cc_by_nc_nd"),
    LicenseRule("CC-BY-NC", "restricted", "under_cc_by_nc"),
    LicenseRule("CC-BY-ND", "restricted", "under_cc_by_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "under_cc_by_sa"),
    LicenseRule("CC-BY", "permissive", "under_cc_by"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all_rights"),
)

# Standard copyright header. Treated as part of the licence that follows, not All-Rights-Reserved.
HEADING = "copyright all_rights"
