"""Sentence patterns for licence detection, and rules that map their identifiers to licences.

Patterns match whole words of normalised sentences: lower case, American spelling, and single spaces in place of all
punctuation except commas and the dots within version numbers. A space in a pattern also matches a comma.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

# Patterns for the distinctive sentences of standard licence texts, keyed by identifier.
LICENSE_SENTENCES = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"this permission notice (?:\w+ ){0,5}shall be included in all copies",
    "boost_grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "unlicense_release": r"this is free and unencumbered software released into the public domain",
    "unlicense_end": r"all present and future rights to this software under copyright law",
    "dated": r"version \d(?:\.\d)? (?:\d\d? )?(?:january|february|march|june|november) (?:19|20)\d\d",
    "gnu_verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "gpl_preamble": r"general public license is intended to guarantee your freedom to share and change",
    "lgpl_preamble": r"general public licenses are intended to guarantee your freedom to share and change",
    "lgpl_supplement": r"this version of the gnu lesser general public license incorporates the terms",
    "lgpl_proxy": r"is permanent authorization for you to choose that version for the library",
    "agpl_preamble": r"the gnu affero general public license is a free copyleft license",
    "gfdl_purpose": r"the purpose of this license is to make a manual textbook or other",
    "gfdl_examples": r"releasing these examples in parallel under your choice of free software license",
    "end_of_terms": r"end of terms and conditions",
    "gnu_disclaimer": r"if any to sign a copyright disclaimer for the",
    "apache_terms": r"license shall mean the terms and conditions for use reproduction and distribution",
    "apache_licensor": r"licensor shall mean the copyright owner or entity authorized by the copyright owner",
    "apache_appendix": r"see the license for the specific language governing permissions and limitations",
    "mpl1_use": r"commercial use means distribution or otherwise making the covered code available",
    "mpl1_contributor": r"contributor means each entity that creates or contributes to the creation of modifications",
    "mpl1_exhibit": r"the text of this exhibit a may differ slightly from the text of the notices",
    "mpl2_contributor": r"contributor means each individual or legal entity that creates contributes to the creation",
    "mpl2_version": r"contributor version means the combination of the contributions of others",
    "mpl2_exhibit": r"this source code form is incompatible with secondary licenses as defined by",
    "cc0_purpose": r"the laws of most jurisdictions throughout the world automatically confer exclusive copyright",
    "cc0_wish": r"certain owners wish to permanently relinquish those rights",
    "cc0_end": r"creative commons is not a party to this document and has no duty or obligation",
    "artistic_intent": r"the intent of this document is to state the conditions under which a package may be copied",
    "artistic_package": r"package refers to the collection of files distributed by the copyright holder",
    "public_domain": r"(?:in|into|to) the public domain",
    "rights_reserved": r"all rights reserved",
}

# These also appear in notices and other texts, so they are ignored unless a rule consumes them.
GENERIC_IDENTIFIERS = frozenset(
    {"dated", "end_of_terms", "apache_appendix", "denial", "or_later"}
)

_CC = r"(?:cc|creative commons) (?:by|attribution)"
_NC = r" (?:nc|non commercial|noncommercial)"
_SA = r" (?:sa|share alike|sharealike)"
_ND = r" (?:nd|no deriv\w*|noderiv\w*)"
_AS_LICENSE = r"(?=\s(?:licenses?|software|style|or|and|\d)\b|\s,|$)"

# Licence name patterns, keyed by the identifier a granting notice yields. Longer names must precede their prefixes.
LICENSE_NAMES = {
    "agpl": r"affero general public license|affero gpl|agpl",
    "lgpl": r"(?:lesser|library) (?:general public license|gpl)|lgpl",
    "gpl": r"general public license|gpl",
    "gfdl": r"free documentation license|gfdl",
    "apache": rf"apache{_AS_LICENSE}",
    "mpl": r"mozilla public license|mpl",
    "epl": r"eclipse public license|epl",
    "boost": r"boost software license|bsl 1\.0",
    "mit": rf"mit{_AS_LICENSE}",
    "isc": rf"isc{_AS_LICENSE}",
    "zlib": rf"zlib{_AS_LICENSE}",
    "bsd_three": r"bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd",
    "bsd_two": r"bsd 2 clause|(?:2 clause|two clause|simplified) bsd",
    "unlicense": r"unlicense",
    "cc_zero": r"(?:creative commons )?cc0|creative commons zero",
    "cc_by_nc_nd": _CC + _NC + _ND,
    "cc_by_nc_sa": _CC + _NC + _SA,
    "cc_by_nc": _CC + _NC,
    "cc_by_nd": _CC + _ND,
    "cc_by_sa": _CC + _SA,
    "cc_by": _CC,
}

# Patterns for the other tokens in a notice like "This file is licensed under the terms of NAME, version 2 or later".
NOTICE_WORDS = {
    "tag": r"license identifier",
    "relative": r"that (?:is|are|was)",
    "copula": r"is|are|be|been|was|remains|it s",
    "adverb": r"also|currently|dual|freely|hereby|made|now",
    "granted": r"available|dedicated|distributed|licensed|offered|placed|provided|published|released|shared",
    "governed": r"(?:bound|covered|governed) (?:by|under)|subject to",
    "grants": r"(?:dedicate|license|release)s? th(?:is|ese)|modify (?:it|this)|(?:may|can) (?:use|(?:re)?distribute)",
    "under": r"under",
    "or_later": r"later|newer",
    "version": r"\d(?:\.\d)?",
    "denial": r"not|never|no|none|nothing|neither|nor|cannot|t|unlike|if|whether|would|should|might|used to",
    "joint": r",|and|or|but",
    "filler": r"as published by the free software foundation|at your option|the|a|an|this|terms|conditions|of|either"
    r"|any|both|gnu|licenses?|versions?|v|only|international|public|software|free|open|source|permissive|style|works",
}

# Prefilter keywords: every sentence above and every notice contains one. Texts and sentences with none are skipped.
CUE_WORDS = (
    "commons contributor covered domain exhibit govern licen permi redistribut right software terms under version"
).split()


class Rule(NamedTuple):
    """Maps a sequence of sentence identifiers to a licence. ``{}`` in the name takes the first identifier's version.

    A rule with ``endings`` matches the opening of a long licence text and consumes everything through the last ending.
    """

    license: str
    category: str
    sentences: tuple[str, ...]
    endings: tuple[str, ...] = ()


RESERVED = "All-Rights-Reserved"
_GNU_ENDINGS = ("end_of_terms", "gnu_disclaimer")

# The first matching rule consumes its sentences, so a longer rule must precede any rule that is a prefix of it.
RULES = (
    Rule(
        "AGPL{}", "copyleft", ("dated", "gnu_verbatim", "agpl_preamble"), _GNU_ENDINGS
    ),
    Rule("GPL{}", "copyleft", ("dated", "gnu_verbatim", "gpl_preamble"), _GNU_ENDINGS),
    Rule(
        "LGPL{}",
        "weak_copyleft",
        ("dated", "gnu_verbatim", "lgpl_preamble"),
        _GNU_ENDINGS,
    ),
    Rule(
        "LGPL{}",
        "weak_copyleft",
        ("dated", "gnu_verbatim", "lgpl_supplement"),
        ("lgpl_proxy",),
    ),
    Rule(
        "GFDL{}",
        "copyleft",
        ("dated", "gnu_verbatim", "gfdl_purpose"),
        ("gfdl_examples",),
    ),
    Rule(
        "Apache-2.0",
        "permissive",
        ("apache_terms", "apache_licensor"),
        ("end_of_terms", "apache_appendix"),
    ),
    Rule(
        "MPL-1.1", "weak_copyleft", ("mpl1_use", "mpl1_contributor"), ("mpl1_exhibit",)
    ),
    Rule(
        "MPL-2.0",
        "weak_copyleft",
        ("mpl2_contributor", "mpl2_version"),
        ("mpl2_exhibit",),
    ),
    Rule("CC0-1.0", "public_domain", ("cc0_purpose", "cc0_wish"), ("cc0_end",)),
    Rule(
        "Artistic-1.0",
        "weak_copyleft",
        ("artistic_intent", "artistic_package"),
        ("bsd_endorsement",),
    ),
    Rule("Unlicense", "public_domain", ("unlicense_release",), ("unlicense_end",)),
    Rule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    Rule("BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice")),
    Rule("ISC", "permissive", ("isc_grant", "isc_notice")),
    Rule("0BSD", "permissive", ("isc_grant",)),
    Rule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    Rule("BSL-1.0", "permissive", ("boost_grant",)),
    Rule("AGPL{}-or-later", "copyleft", ("agpl", "or_later")),
    Rule("LGPL{}-or-later", "weak_copyleft", ("lgpl", "or_later")),
    Rule("GPL{}-or-later", "copyleft", ("gpl", "or_later")),
    Rule("AGPL{}", "copyleft", ("agpl",)),
    Rule("LGPL{}", "weak_copyleft", ("lgpl",)),
    Rule("GPL{}", "copyleft", ("gpl",)),
    Rule("GFDL{}", "copyleft", ("gfdl",)),
    Rule("Apache{}", "permissive", ("apache",)),
    Rule("MPL{}", "weak_copyleft", ("mpl",)),
    Rule("EPL{}", "weak_copyleft", ("epl",)),
    Rule("BSL-1.0", "permissive", ("boost",)),
    Rule("MIT", "permissive", ("mit",)),
    Rule("ISC", "permissive", ("isc",)),
    Rule("Zlib", "permissive", ("zlib",)),
    Rule("BSD-3-Clause", "permissive", ("bsd_three",)),
    Rule("BSD-2-Clause", "permissive", ("bsd_two",)),
    Rule("Unlicense", "public_domain", ("unlicense",)),
    Rule("CC0-1.0", "public_domain", ("cc_zero",)),
    Rule("CC-BY-NC-ND{}", "noncommercial", ("cc_by_nc_nd",)),
    Rule("CC-BY-NC-SA{}", "noncommercial", ("cc_by_nc_sa",)),
    Rule("CC-BY-NC{}", "noncommercial", ("cc_by_nc",)),
    Rule("CC-BY-ND{}", "no_derivatives", ("cc_by_nd",)),
    Rule("CC-BY-SA{}", "copyleft", ("cc_by_sa",)),
    Rule("CC-BY{}", "permissive", ("cc_by",)),
    Rule("Public-Domain", "public_domain", ("public_domain",)),
    Rule(RESERVED, "reserved", ("rights_reserved",)),
)
