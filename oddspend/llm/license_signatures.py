"""Signatures for license detection: the names, identifiers and boilerplate phrases that identify each license.

Each row is ``(label, keywords, pattern)``. Patterns match whole words in text normalized to lowercase words
separated by single spaces, so "GPL-2.0" becomes ``gpl 2 0``. A pattern is only evaluated on texts that contain all
its keywords, with the rarest keyword listed first. Labels are lowercase SPDX identifiers or license family names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _build_tier(
    priority: int, confidence: float, *rows: tuple[str, str, str]
) -> tuple[Signature, ...]:
    return tuple(
        Signature(label, tuple(keywords.split()), pattern, priority, confidence)
        for label, keywords, pattern in rows
    )


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF_CLAUSE = (
    f"(?:as published by the free software foundation )?(?:either )?{_VERSION_PREFIX}"
)
_OR_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later"
_BY = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# The three basic literal phrases. They come first in SIGNATURES, so they can be identified by rank.
PHRASE_SIGNATURES = _build_tier(
    2,
    0.7,
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
)

# Excerpts from the license texts.
_LICENSE_TEXT_SIGNATURES = _build_tier(
    4,
    1.0,
    (
        "mit",
        "hereby charge obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1.0",
        "organization obtaining",
        "granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "x11",
        "consortium advertising",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction deal", "to deal with the software without restriction"),
    ("json", "evil software", "the software shall be used for good not evil"),
    (
        "isc",
        "fee hereby provided",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee hereby software",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "fee hereby documentation",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent implied",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "zlib",
        "misrepresented origin",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "beerware",
        "beer stuff",
        "you think this stuff is worth it you can buy me a beer",
    ),
    (
        "apache-2.0",
        "asf contributor",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("gpl", "copyleft gnu", f"the gnu {_GPL} is a free copyleft {_LICENSE}"),
    (
        "agpl",
        "cooperation network",
        "to ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty medium",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited foundation",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("artistic-1.0-perl", "perl itself", "under the same terms as perl (?:5 )?itself"),
    (
        "ofl",
        "font sold",
        "neither the font software nor any of its individual components(?: [^ ]+){0,8} may be sold",
    ),
    (
        "cc0-1.0",
        "waived copyright",
        "waived all copyright and related or neighbou?ring rights",
    ),
    ("blessing", "blessing legal", "in place of a legal notice here is a blessing"),
    (
        "openssl",
        "openssl toolkit",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "commons-clause",
        "sell grant",
        f"the {_LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "proprietary",
        "unauthorized copying",
        "unauthorized copying of this file via any medium is strictly prohibited",
    ),
)

# Versioned licenses, matched by name, identifier or URL.
_VERSIONED_SIGNATURES = _build_tier(
    3,
    0.9,
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}2 0|apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2",
    ),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "agpl-3.0-or-later",
        "affero later",
        f"affero {_GPL} {_FSF_CLAUSE}3(?: 0)?{_OR_LATER}",
    ),
    ("agpl-3.0-or-later", "agpl later", f"agpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("agpl-3.0", "affero", f"affero {_GPL} {_FSF_CLAUSE}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("agpl-1.0", "affero", f"affero {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser later",
        f"lesser {_GPL} {_FSF_CLAUSE}3(?: 0)?{_OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl later", f"lgpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_FSF_CLAUSE}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1-or-later", "lesser later", f"lesser {_GPL} {_FSF_CLAUSE}2 1{_OR_LATER}"),
    ("lgpl-2.1-or-later", "lgpl later", f"lgpl {_VERSION_PREFIX}2 1{_OR_LATER}"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_FSF_CLAUSE}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-2.0", "library general", f"library {_GPL} {_FSF_CLAUSE}2(?: 0)?"),
    ("lgpl-2.0", "lgpl", f"lgpl {_VERSION_PREFIX}2(?: 0)?"),
    (
        "gpl-3.0-or-later",
        "general public later",
        f"{_GPL} {_FSF_CLAUSE}3(?: 0)?{_OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl later", f"gpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("gpl-3.0", "general public", f"{_GPL} {_FSF_CLAUSE}3(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-2.0-or-later",
        "general public later",
        f"{_GPL} {_FSF_CLAUSE}2(?: 0)?{_OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl later", f"gpl {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    (
        "gpl-2.0",
        "general public",
        f"{_GPL} {_FSF_CLAUSE}2(?: 0)?|version 2 of the gnu {_GPL}",
    ),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-1.0", "general public", f"{_GPL} {_FSF_CLAUSE}1(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation gnu",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gnu",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gnu",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("npl-1.1", "netscape", f"netscape public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    (
        "epl-1.0",
        "eclipse",
        f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?|eclipse org legal epl v10",
    ),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("bsd-2-clause-patent", "bsd patent", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd clause", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd clear", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd clause", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("0bsd", "bsd clause", "bsd zero clause|zero clause bsd"),
    ("0bsd", "0bsd", "0bsd"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {_LICENSE}|spdx license identifier mit 0",
    ),
    ("mit", "spdx mit", "spdx license identifier mit"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("isc", "spdx isc", "spdx license identifier isc"),
    ("zlib", "spdx zlib", "spdx license identifier zlib"),
    ("unlicense", "unlicense", "spdx license identifier unlicense|unlicense org"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    (
        "afl-3.0",
        "academic",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("afl-2.1", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}2 1"),
    (
        "osl-3.0",
        "software open",
        f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "bsl-1.0",
        "boost",
        f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?|boost org license 1 0",
    ),
    (
        "busl-1.1",
        "business source",
        f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?",
    ),
    (
        "sspl-1.0",
        "side server",
        f"server side public {_LICENSE}(?: {_VERSION_PREFIX}1)?",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3c",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3c?",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    (
        "psf-2.0",
        "python",
        f"python software foundation {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "upl-1.0",
        "permissive",
        f"universal permissive {_LICENSE}(?: upl)?(?: {_VERSION_PREFIX}1 0)?",
    ),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "odbl-1.0",
        "database open",
        f"open database {_LICENSE}(?: odbl)?(?: {_VERSION_PREFIX}1 0)?",
    ),
    ("odc-by-1.0", "commons data", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("cdla-permissive-2.0", "cdla", "cdla permissive 2 0"),
    ("cdla-sharing-1.0", "cdla", "cdla sharing 1 0"),
    (
        "ogl-uk-3.0",
        "government open",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada government", f"open government {_LICENSE} canada"),
    (
        "etalab-2.0",
        "ouverte",
        f"licence ouverte (?:open licence )?{_VERSION_PREFIX}2 0",
    ),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
)

# Creative Commons license codes mapped to patterns for their full names, shared by all versions.
_CREATIVE_COMMONS = {
    "by": _BY,
    "by sa": f"{_BY} {_SA}",
    "by nd": f"{_BY} {_ND}",
    "by nc": f"{_BY} {_NC}",
    "by nc sa": f"{_BY} {_NC} {_SA}",
    "by nc nd": f"{_BY} {_NC} {_ND}",
}
_CREATIVE_COMMONS_NAMES = [
    (f"cc-{code.replace(' ', '-')}", keywords, pattern)
    for code, name in _CREATIVE_COMMONS.items()
    for keywords, pattern in (
        ("cc", f"cc {code}"),
        ("attribution commons", name),
        ("creativecommons", f"creativecommons org licenses {code}"),
    )
]
_CREATIVE_COMMONS_SIGNATURES = _build_tier(
    3,
    0.9,
    *(
        (
            f"{label}-{version}",
            keywords,
            f"{pattern} (?:{_LICENSE} )?{_VERSION_PREFIX}{version.replace('.', ' ')}",
        )
        for label, keywords, pattern in _CREATIVE_COMMONS_NAMES
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
)

# Licenses and license families matched by name only, without a version.
_NAME_SIGNATURES = _build_tier(
    2,
    0.7,
    *_CREATIVE_COMMONS_NAMES,
    (
        "mit",
        "mit",
        f"mit (?:licence|licen[sc]ed|style {_LICENSE})|{_LICENSE} mit|licen[sc]ed under mit",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "licencia mit", "licencia mit"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    (
        "apache",
        "apache",
        f"apache (?:licence|licen[sc]ed|software {_LICENSE})|licenc(?:e|ia) apache",
    ),
    ("agpl", "affero", f"affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "general public", f"(?:lesser|library) {_GPL}"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "licence general", "general public licence"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    ("gpl", "publique", "licence publique générale"),
    ("gpl", "licencia general", "licencia pública general"),
    ("gfdl", "documentation free", f"free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cpl-1.0", "common public", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution common", f"common public attribution {_LICENSE}"),
    (
        "cddl",
        "distribution development",
        f"common development and distribution {_LICENSE}",
    ),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("spl-1.0", "sun public", f"sun public {_LICENSE}"),
    ("sissl", "sun standards", f"sun industry standards source {_LICENSE}"),
    ("eupl", "european union", f"european union public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(?:under the|perl|clarified) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software open", f"open software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python", f"python (?:software foundation )?{_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("tcl", "tcl", f"tcl (?:tk )?{_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("qpl-1.0", "q public", f"q public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:notice and |and document )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware"),
    ("unlicense", "unlicense", "the unlicense"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("commons-clause", "commons clause", "commons clause"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication open", f"open publication {_LICENSE}"),
    ("ogl", "government open", f"open government {_LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by",
        "commons creative",
        "creative commons (?:atribución|reconocimiento|paternité)",
    ),
)

# Rights notices that do not name a specific license.
_NOTICE_SIGNATURES = _build_tier(
    1,
    0.4,
    ("all-rights-reserved", "reserved rights", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits réservés"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "all-rights-reserved",
        "reproduced",
        "no part of this (?:book|publication|work|document) may be reproduced",
    ),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement user", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial",
        "for non commercial (?:use|purposes) only|not for commercial use",
    ),
    (
        "research-only",
        "research purposes",
        "for (?:academic |non commercial )?research purposes only",
    ),
    (
        "no-text-mining",
        "mining",
        "text and data mining (?:is |are )?(?:prohibited|not permitted|reserved)",
    ),
    ("creative-commons", "commons creative", f"creative commons {_LICENSE}"),
    ("creative-commons", "reserved rights", "some rights reserved"),
    (
        "public-domain",
        "domain public",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
)

SIGNATURES = (
    *PHRASE_SIGNATURES,
    *_LICENSE_TEXT_SIGNATURES,
    *_VERSIONED_SIGNATURES,
    *_CREATIVE_COMMONS_SIGNATURES,
    *_NAME_SIGNATURES,
    *_NOTICE_SIGNATURES,
)
