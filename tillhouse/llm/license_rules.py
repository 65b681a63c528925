"""Signature rules for detecting licenses and other terms of use.

Each pattern is a regular expression over lowercase words joined by single spaces, so "GPL-2.0" becomes ``gpl 2 0``.
Patterns match whole words only, and ``\\w+`` matches any single word. A rule's keyword must occur in every match.
"""

from typing import NamedTuple

# Priorities, lowest first: license family, specific license name, license text, and statements that override a name.
FAMILY, NAME, WORDING, OVERRULING = 1, 2, 3, 4

# Confidence that a text states terms of use, given a single detection at each priority.
CONFIDENCE = {FAMILY: 0.6, NAME: 0.85, WORDING: 0.95, OVERRULING: 0.9}


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


# Plain names of the three most common licenses.
CORE_RULES = (
    Rule("mit", FAMILY, "mit", "mit license"),
    Rule("apache", FAMILY, "apache", "apache license"),
    Rule("gpl", FAMILY, "license", "general public license"),
)

LICENSE = "licen[cs]e"
VERSION_PREFIX = "(version |ver |v |v)?"
LICENSED_UNDER = "(licen[cs]ed|released|distributed|available|published|provided) under (the terms of )?(the |an? )?"
OR_LATER = r"or (at your option )?(any )?(later|newer|higher)( version)?"
GPL = f"general public {LICENSE}"
BY_FSF = "(as published by the free software foundation )?(either )?"
OF_THE_LICENSE = f"( of the {LICENSE})?"
ATTRIBUTION = "creative commons attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(s|atives|ative works)"
CC_URL = "creativecommons org licenses"
SPDX = "spdx license identifier"

_OVERRIDE_SIGNATURES = (
    (
        "gpl-compatible",
        "compatible",
        f"(gnu )?gpl(v2|v3)? compatible|compatible with the (gnu )?(gpl|{GPL})",
    ),
    (
        "gpl-classpath-exception",
        "classpath",
        f"((gpl|gplv2|{GPL}) ({VERSION_PREFIX}2 (0 )?)?with (the )?)?classpath exception",
    ),
    ("gpl-gcc-exception", "gcc", "gcc runtime library exception"),
    (
        "gpl-font-exception",
        "font",
        "as a special exception if you create a document which uses this font",
    ),
    (
        "gpl-bison-exception",
        "bison",
        "larger work that contains part or all of the bison parser skeleton",
    ),
    (
        "apache-llvm-exception",
        "llvm",
        f"apache ({LICENSE} )?{VERSION_PREFIX}2 0 with llvm exceptions?",
    ),
    (
        "commons-clause",
        "clause",
        f"((apache 2 0|mit)( {LICENSE})? with (the )?)?commons clause",
    ),
    ("proprietary", "domain", "(is|are) not (in the )?public domain"),
    ("proprietary", "software", "this (program )?is not (free|open source) software"),
)

_WORDING_SIGNATURES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {LICENSE} version 2 0 the {LICENSE} you may not use this file",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache (software foundation|group)",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions (of source code must retain|in binary form must reproduce) the above",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (\w+ ){1,20}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "software and its documentation for any purpose and without fee is hereby granted",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("gpl", "received", f"you should have received a copy of the gnu {GPL}"),
    (
        "lgpl",
        "received",
        f"you should have received a copy of the gnu (lesser|library) {GPL}",
    ),
    ("agpl", "affero", f"you should have received a copy of the gnu affero {GPL}"),
    ("gpl-3.0", "copyleft", f"the gnu {GPL} is a free copyleft {LICENSE} for software"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {LICENSE} {VERSION_PREFIX}2 0",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    ("cddl", "cddl", "cddl header (start|end)"),
    (
        "perl",
        "perl",
        "under the same terms as (the )?perl( 5)?( programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same (terms|license) as ruby( itself)?"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("wtfpl", "license", r"do what the \w+ you want to public license"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "public-domain",
        "disclaims",
        "the authors? disclaims copyright to this source code",
    ),
    (
        "public-domain",
        "restrictions",
        "identified as being free of known restrictions under copyright law",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (united states|u s|us) (federal )?government",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "ogl-uk",
        "sector",
        f"contains public sector information licensed under the open government {LICENSE}",
    ),
    (
        "open-access",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    ("proprietary", "reproduced", r"no part of this \w+ may be (used or )?reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (copying|reproduction|distribution) (\w+ ){0,10}prohibited",
    ),
    (
        "proprietary",
        "confidential",
        "(proprietary and confidential|confidential and proprietary)( information)?",
    ),
    (
        "proprietary",
        "written",
        r"(reproduced|copied) (\w+ ){0,8}without (\w+ ){0,3}written (permission|consent)",
    ),
    (
        "proprietary",
        "genehmigung",
        r"nachdruck (\w+ ){0,4}nur mit (\w+ ){0,2}genehmigung",
    ),
    ("proprietary", "interdite", r"reproduction (\w+ ){0,6}interdite"),
    ("proprietary", "prohibida", "prohibida (la|su) reproducción"),
    ("no-ai-training", "mining", "including (those |rights )?for text and data mining"),
    (
        "no-ai-training",
        "train",
        "(may|must|shall) not be used to train (ai|artificial intelligence|machine learning)",
    ),
    ("non-commercial", "only", f"for (personal (and |or )?)?{NC} (use|purposes) only"),
    (
        "research-only",
        "research",
        "for (academic |educational (and|or) )?research (use|purposes) only",
    ),
)

_NAME_SIGNATURES = (
    (
        "agpl-3.0-or-later",
        "affero",
        f"(gnu )?affero {GPL} {BY_FSF}{VERSION_PREFIX}3( 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("agpl-3.0-or-later", "agpl", f"agpl {VERSION_PREFIX}3( 0)? {OR_LATER}"),
    ("agpl-3.0", "affero", f"(gnu )?affero ({GPL}|gpl) {BY_FSF}{VERSION_PREFIX}3( 0)?"),
    ("agpl-3.0", "agpl", f"agpl {VERSION_PREFIX}3( 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("agpl", "affero", f"(gnu )?affero ({GPL}|gpl)"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(gnu )?lesser {GPL} {BY_FSF}{VERSION_PREFIX}3( 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {VERSION_PREFIX}3( 0)? {OR_LATER}"),
    ("lgpl-3.0", "lesser", f"(gnu )?lesser ({GPL}|gpl) {BY_FSF}{VERSION_PREFIX}3( 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION_PREFIX}3( 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(gnu )?lesser {GPL} {BY_FSF}{VERSION_PREFIX}2 1{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {VERSION_PREFIX}2 1 {OR_LATER}"),
    ("lgpl-2.1", "lesser", f"(gnu )?lesser ({GPL}|gpl) {BY_FSF}{VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.0-or-later",
        "general",
        f"(gnu )?(library|lesser) {GPL} {BY_FSF}{VERSION_PREFIX}2( 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "general",
        f"(gnu )?(library|lesser) {GPL} {BY_FSF}{VERSION_PREFIX}2( 0)?",
    ),
    ("lgpl-2.0", "lgpl", f"lgpl {VERSION_PREFIX}2( 0)?"),
    (
        "gpl-3.0-or-later",
        "general",
        f"(gnu )?{GPL} {BY_FSF}{VERSION_PREFIX}3( 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl", f"gpl {VERSION_PREFIX}3( 0)? {OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {OR_LATER}"),
    ("gpl-3.0", "general", f"(gnu )?{GPL} (gpl )?{BY_FSF}{VERSION_PREFIX}3( 0)?"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {GPL}"),
    ("gpl-3.0", "gpl", f"gpl {VERSION_PREFIX}3( 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-2.0-or-later",
        "general",
        f"(gnu )?{GPL} {BY_FSF}{VERSION_PREFIX}2( 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl", f"gpl {VERSION_PREFIX}2( 0)? {OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {OR_LATER}"),
    ("gpl-2.0", "general", f"(gnu )?{GPL} (gpl )?{BY_FSF}{VERSION_PREFIX}2( 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {GPL}"),
    ("gpl-2.0", "gpl", f"gpl {VERSION_PREFIX}2( 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-1.0", "gnu", f"gnu {GPL} {BY_FSF}version 1"),
    ("gfdl-1.3", "gnu", f"gnu free documentation {LICENSE} {VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "gnu", f"gnu free documentation {LICENSE} {VERSION_PREFIX}1 2"),
    ("apache-2.0", "apache", f"apache (software )?({LICENSE} )?{VERSION_PREFIX}2 0"),
    (
        "apache-2.0",
        "apache",
        f"apache ({LICENSE} {VERSION_PREFIX}2|{VERSION_PREFIX}2 {LICENSE})",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (software )?{LICENSE} {VERSION_PREFIX}1 1"),
    ("mit", "mit", f"{LICENSED_UNDER}mit( {LICENSE})?"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "mit", f"({LICENSED_UNDER})?mit (no attribution|0 {LICENSE})"),
    ("x11", "x11", f"(mit )?x11 {LICENSE}"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (2|two) clause|(2|two) clause bsd"),
    ("bsd-2-clause", "bsd", "simplified bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (3|three) clause|(3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (4|four) clause|(4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("isc", "isc", f"isc {LICENSE}|{SPDX} isc"),
    ("zlib", "zlib", f"zlib (libpng )?{LICENSE}|{SPDX} zlib"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("ncsa", "ncsa", f"ncsa (open source )?{LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf", "python", f"python software foundation {LICENSE}"),
    ("psf", "psf", f"psf ({LICENSE}|2 0)"),
    ("php", "php", f"the php {LICENSE}"),
    ("ruby", "ruby", f"ruby (s )?{LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("unicode", "unicode", f"unicode (inc )?{LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (software |document |software and document )?(notice and )?{LICENSE}",
    ),
    ("vim", "vim", f"vim {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (psl|permissive software {LICENSE})"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic ({LICENSE} )?{VERSION_PREFIX}2 0"),
    (
        "artistic-1.0",
        "artistic",
        f"artistic ({LICENSE} )?{VERSION_PREFIX}1 0|perl artistic {LICENSE}",
    ),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}2( 0)?"),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2( 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX}1 1"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}2 0"),
    ("epl-2.0", "epl", f"epl {VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}1 0"),
    ("epl-1.0", "epl", f"epl ({VERSION_PREFIX}1 0|v10)"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl-1.0", "license", "common public license"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cddl", "cddl", f"cddl ({VERSION_PREFIX}1 [01]|{LICENSE})"),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX}1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("qpl-1.0", "license", "q public license"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (public )?{LICENSE}"),
    ("ofl", "font", f"(sil )?open font {LICENSE}"),
    ("ofl", "ofl", f"ofl {VERSION_PREFIX}1 [01]"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("busl-1.1", "license", "business source license"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail", "openrail( m)?"),
    (
        "openrail",
        "rail",
        f"open rail m|(bigscience|creativeml) (open )?rail( {LICENSE})?",
    ),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-nd", "commons", f"{ATTRIBUTION} {NC} {ND}"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons", f"{ATTRIBUTION} {NC} {SA}"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc", "commons", f"{ATTRIBUTION} ({NC}|pas d utilisation commerciale)"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc"),
    (
        "cc-by-nc",
        "namensnennung",
        "(creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons", f"{ATTRIBUTION} {ND}"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons", f"{ATTRIBUTION} ({SA}|partage dans les mêmes conditions)"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa"),
    (
        "cc-by-sa",
        "namensnennung",
        "(creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by", "cc", f"cc by ([1-4] [05]|{LICENSE})"),
    (
        "cc-by",
        "commons",
        "creative commons (attribution|namensnennung|atribución|reconocimiento)",
    ),
    ("cc-by", "creativecommons", f"{CC_URL} by"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (in|into|to) the public domain",
    ),
    ("unlicense", "unlicense", f"the unlicense|unlicense org|{SPDX} unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "license", "beer ?ware license"),
    ("odbl-1.0", "database", f"open database {LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (and )?{LICENSE}"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("ogl-uk", "government", f"open government {LICENSE} {VERSION_PREFIX}[123] 0"),
    ("ogl-canada", "canada", f"open government {LICENSE} canada"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {LICENSE}"),
)

_FAMILY_SIGNATURES = (
    ("mit", "mit", f"mit (licence|licen[cs]ed|style {LICENSE})"),
    ("apache", "apache", f"apache (licence|licen[cs]ed|software {LICENSE})"),
    ("gpl", "licence", "general public licence|licence publique générale"),
    ("gpl", "gpl", f"gnu gpl|gpl licen[cs]ed?|{LICENSED_UNDER}gpl"),
    ("gpl", "licencia", "licencia pública general"),
    ("lgpl", "general", f"(gnu )?(lesser|library) {GPL}"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "documentation", f"free documentation {LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("bsd", "bsd", "bsd (style |like )?licen[cs]ed?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"{LICENSED_UNDER}artistic {LICENSE}"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(is|are) in the public domain"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("crown-copyright", "crown", "crown copyright"),
    ("eula", "agreement", f"end user {LICENSE} agreement"),
    ("all-rights-reserved", "reserved", "all rights (are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "все права защищены"),
)

RULES = CORE_RULES + tuple(
    Rule(label, priority, keyword, pattern)
    for priority, signatures in (
        (OVERRULING, _OVERRIDE_SIGNATURES),
        (WORDING, _WORDING_SIGNATURES),
        (NAME, _NAME_SIGNATURES),
        (FAMILY, _FAMILY_SIGNATURES),
    )
    for label, keyword, pattern in signatures
)
