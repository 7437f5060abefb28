"""Detection rules for public licences, ordered from strongest to weakest evidence.

Patterns match lowercase words separated by single spaces, so "Apache-2.0" becomes "apache 2 0".
Labels follow SPDX identifiers in lowercase; an unversioned label identifies only the family.
"""

from slotledger.llm.licenses import LicenseRule

_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_LGPL = f"(lesser|library) {_GPL}"
_FSF = "as published by the free software foundation (either )?version"
_NC = "non ?commercial"
_ND = "no ?deriv(s|atives|ative works)"
_SA = "share ?alike"
_CC = "creative commons attribution"
_SPDX = "spdx license identifier"
_NAME = f"([^ ]+ ){{0,5}}?({_LICENSE}|[al]?gpl(v[23])?)"

# Phrases that mention a licence without granting it.
_DENIALS = {
    None: [
        f"not (licen[sc]ed|released|distributed|available|published|offered) under {_NAME}",
        f"no longer (licen[sc]ed|released|distributed|available) under {_NAME}",
        f"not (covered|governed) by {_NAME}",
        f"not subject to {_NAME}",
        f"not compatible with {_NAME}",
        f"incompatible with {_NAME}",
        "not in the public domain",
    ],
}

_IDENTIFIERS = {
    "0bsd": [f"{_SPDX} 0bsd"],
    "agpl-3.0": [f"{_SPDX} agpl 3 0( only| or later)?"],
    "apache-2.0": [f"{_SPDX} apache 2 0"],
    "bsd-2-clause": [f"{_SPDX} bsd 2 clause"],
    "bsd-3-clause": [f"{_SPDX} bsd 3 clause"],
    "bsl-1.0": [f"{_SPDX} bsl 1 0"],
    "cc0-1.0": [f"{_SPDX} cc0 1 0"],
    "curl": [f"{_SPDX} curl"],
    "gpl-2.0": [f"{_SPDX} gpl 2 0( only| or later)?"],
    "gpl-3.0": [f"{_SPDX} gpl 3 0( only| or later)?"],
    "isc": [f"{_SPDX} isc"],
    "lgpl-2.1": [f"{_SPDX} lgpl 2 1( only| or later)?"],
    "lgpl-3.0": [f"{_SPDX} lgpl 3 0( only| or later)?"],
    "mit": [f"{_SPDX} mit"],
    "mit-0": [f"{_SPDX} mit 0"],
    "mpl-2.0": [f"{_SPDX} mpl 2 0"],
    "ncsa": [f"{_SPDX} ncsa"],
    "postgresql": [f"{_SPDX} postgresql"],
    "unlicense": [f"{_SPDX} unlicense"],
    "x11": [f"{_SPDX} x11"],
    "zlib": [f"{_SPDX} zlib"],
}

# Excerpts from licence texts and their required notices.
_CLAUSES = {
    "agpl-3.0": [
        f"affero {_GPL} {_FSF} 3",
        "all users interacting with it remotely through a computer network",
    ],
    "apache-1.1": [
        "this product includes software developed by the apache software foundation"
    ],
    "apache-2.0": [
        "you may not use this file except in compliance with the license",
        "licensed to the apache software foundation asf under one or more contributor",
        "reproduction and distribution as defined by sections 1 through 9 of this document",
    ],
    "artistic": [
        "copyright holder maintains some (semblance of )?artistic control over"
    ],
    "beerware": ["you think this stuff is worth it you can buy me a beer"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification",
        "redistributions of source code must retain the (above )?copyright notice",
        "redistributions in binary form must reproduce the (above )?copyright notice",
    ],
    "bsd-3-clause": [
        "nor the names of (its|their|the) contributors may be used to endorse or promote",
        "the name of the author may not be used to endorse or promote products",
    ],
    "bsd-4-clause": [
        "all advertising materials mentioning features or use of this software"
    ],
    "bsl-1.0": [
        "to any person or organization obtaining a copy of the software and accompanying"
    ],
    "busl-1.1": ["effective on the change date or the fourth anniversary"],
    "cc0-1.0": [
        "has waived all copyright and related or neighbou?ring rights",
        "dedicated all copyright and related and neighbou?ring rights to this software",
    ],
    "classpath-exception": [
        "give you permission to link this library with independent modules"
    ],
    "commons-clause": [
        "the license does not grant to you the right to sell the software"
    ],
    "elastic-2.0": [
        "may not provide the software to third parties as a hosted or managed service"
    ],
    "fsfap": [
        "with or without modification are permitted in any medium without royalty"
    ],
    "gfdl": [
        "permission is granted to copy distribute and or modify this document",
        "with no invariant sections (with )?no front cover texts",
    ],
    "gpl-2.0": [f"{_GPL} {_FSF} 2"],
    "gpl-3.0": [
        f"{_GPL} {_FSF} 3",
        "free copyleft license for software and other kinds of works",
    ],
    "hpnd": [
        "not be used in advertising or publicity pertaining to distribution of the software"
    ],
    "isc": [
        "distribute this software for any purpose with or without fee is hereby granted"
    ],
    "json": ["the software shall be used for good not evil"],
    "lgpl-2.0": [f"{_LGPL} {_FSF} 2"],
    "lgpl-2.1": [f"{_LGPL} {_FSF} 2 1"],
    "lgpl-3.0": [f"{_LGPL} {_FSF} 3"],
    "mit": [
        "hereby granted free of charge to any person obtaining a copy of this software",
        "shall be included in all copies or substantial portions of the software",
    ],
    "mpl-2.0": [
        "if a copy of the mpl was not distributed with this file",
        "this source code form is incompatible with secondary licenses",
    ],
    "ofl-1.1": ["neither the font software nor any of its individual components"],
    "postgresql": ["without fee and without a written agreement is hereby granted"],
    "proprietary": [
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
        "no part of this (publication|book|work|document|website) may be reproduced",
        "may not be published broadcast rewritten or redistributed",
    ],
    "unlicense": [
        "this is free and unencumbered software released into the public domain"
    ],
    "zlib": [
        "the origin of this software must not be misrepresented",
        "altered source versions must be plainly marked as such",
    ],
}

_LINKS = {
    "agpl": ["gnu org licenses agpl"],
    "agpl-3.0": ["gnu org licenses agpl 3 0"],
    "apache-2.0": [
        "apache org licenses license 2 0",
        "opensource org licenses? apache 2 0",
    ],
    "bsd-2-clause": ["opensource org licenses? bsd 2 clause"],
    "bsd-3-clause": ["opensource org licenses? bsd 3 clause"],
    "bsl-1.0": ["boost org license 1 0"],
    "cc-by": ["creativecommons org licenses by"],
    "cc-by-nc": ["creativecommons org licenses by nc"],
    "cc-by-nc-nd": ["creativecommons org licenses by nc nd"],
    "cc-by-nc-sa": ["creativecommons org licenses by nc sa"],
    "cc-by-nd": ["creativecommons org licenses by nd"],
    "cc-by-sa": ["creativecommons org licenses by sa"],
    "cc0-1.0": ["creativecommons org publicdomain zero"],
    "epl-1.0": ["eclipse org legal epl v10"],
    "epl-2.0": ["eclipse org legal epl (2 0|v20)"],
    "gfdl": ["gnu org (licenses|copyleft) fdl"],
    "gpl": ["gnu org (licenses|copyleft) gpl"],
    "gpl-2.0": ["gnu org licenses (old licenses )?gpl 2 0"],
    "gpl-3.0": ["gnu org licenses gpl 3 0"],
    "isc": ["opensource org licenses? isc"],
    "lgpl": ["gnu org (licenses lgpl|copyleft lesser)"],
    "lgpl-2.1": ["gnu org licenses (old licenses )?lgpl 2 1"],
    "lgpl-3.0": ["gnu org licenses lgpl 3 0"],
    "mit": ["opensource org licenses? mit", "mit license org"],
    "mpl-2.0": ["mozilla org mpl 2 0"],
    "odbl": ["opendatacommons org licenses odbl"],
    "odc-by": ["opendatacommons org licenses by"],
    "ofl": ["scripts sil org ofl"],
    "ogl-uk": ["nationalarchives gov uk doc open government licence"],
    "pddl": ["opendatacommons org licenses pddl"],
    "public-domain": ["creativecommons org publicdomain mark"],
    "unlicense": ["unlicense org"],
}

_VERSIONS = {
    "afl-3.0": [f"academic free {_LICENSE} (afl )?{_VERSION_PREFIX}3 0", "afl 3 0"],
    "agpl-3.0": [
        f"affero {_GPL} (agpl )?{_VERSION_PREFIX}3( 0)?",
        f"agpl {_VERSION_PREFIX}3( 0)?",
        "agplv3",
    ],
    "apache-1.1": [f"apache (software )?{_LICENSE} {_VERSION_PREFIX}1 1"],
    "apache-2.0": [
        f"apache (software )?{_LICENSE} {_VERSION_PREFIX}2( 0)?",
        f"apache {_VERSION_PREFIX}2( 0)? {_LICENSE}d?",
    ],
    "apsl-2.0": [f"apple public source {_LICENSE} {_VERSION_PREFIX}2 0"],
    "artistic-1.0": [f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"],
    "artistic-2.0": [f"artistic ({_LICENSE} )?{_VERSION_PREFIX}2 0"],
    "bsd-2-clause": [
        "bsd (2|two) clause",
        "(2|two) clause bsd",
        f"simplified bsd {_LICENSE}",
    ],
    "bsd-3-clause": [
        "bsd (3|three) clause",
        "(3|three) clause bsd",
        f"(new|modified|revised) bsd {_LICENSE}",
    ],
    "bsd-4-clause": [
        "bsd (4|four) clause",
        "(4|four) clause bsd",
        f"original bsd {_LICENSE}",
    ],
    "bsl-1.0": [f"boost software {_LICENSE}( {_VERSION_PREFIX}1 0)?"],
    "busl-1.1": [f"business source {_LICENSE} {_VERSION_PREFIX}1 1", "busl 1 1"],
    "cddl-1.0": [
        f"common development and distribution {_LICENSE} (cddl )?{_VERSION_PREFIX}1 0",
        "cddl 1 0",
    ],
    "cddl-1.1": [
        f"common development and distribution {_LICENSE} (cddl )?{_VERSION_PREFIX}1 1",
        "cddl 1 1",
    ],
    "cecill-2.1": [f"cecill {_VERSION_PREFIX}2 1"],
    "cpl-1.0": [f"common public {_LICENSE} {_VERSION_PREFIX}1 0"],
    "ecl-2.0": [f"educational community {_LICENSE} {_VERSION_PREFIX}2 0"],
    "elastic-2.0": [f"elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"],
    "epl-1.0": [
        f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0",
        f"epl {_VERSION_PREFIX}1 0",
    ],
    "epl-2.0": [
        f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0",
        f"epl {_VERSION_PREFIX}2 0",
    ],
    "eupl-1.1": [
        f"european union public {_LICENSE} {_VERSION_PREFIX}1 1",
        f"eupl {_VERSION_PREFIX}1 1",
    ],
    "eupl-1.2": [
        f"european union public {_LICENSE} {_VERSION_PREFIX}1 2",
        f"eupl {_VERSION_PREFIX}1 2",
    ],
    "gfdl-1.2": [
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
        f"gfdl {_VERSION_PREFIX}1 2",
    ],
    "gfdl-1.3": [
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
        f"gfdl {_VERSION_PREFIX}1 3",
    ],
    "gpl-1.0": [f"{_GPL} (gpl )?{_VERSION_PREFIX}1( 0)?"],
    "gpl-2.0": [
        f"{_GPL} (gpl )?{_VERSION_PREFIX}2( 0)?",
        f"version 2 of the gnu {_GPL}",
        f"gpl {_VERSION_PREFIX}2( 0)?",
        "gplv2",
    ],
    "gpl-3.0": [
        f"{_GPL} (gpl )?{_VERSION_PREFIX}3( 0)?",
        f"version 3 of the gnu {_GPL}",
        f"gpl {_VERSION_PREFIX}3( 0)?",
        "gplv3",
    ],
    "lgpl-2.0": [
        f"{_LGPL} (lgpl )?{_VERSION_PREFIX}2( 0)?",
        f"lgpl {_VERSION_PREFIX}2( 0)?",
        "lgplv2",
    ],
    "lgpl-2.1": [
        f"{_LGPL} (lgpl )?{_VERSION_PREFIX}2 1",
        f"lgpl {_VERSION_PREFIX}2 1",
        "lgplv2 1",
    ],
    "lgpl-3.0": [
        f"{_LGPL} (lgpl )?{_VERSION_PREFIX}3( 0)?",
        f"lgpl {_VERSION_PREFIX}3( 0)?",
        "lgplv3",
    ],
    "lppl-1.3": [
        f"latex project public {_LICENSE} (either )?{_VERSION_PREFIX}1 3c?",
        "lppl 1 3c?",
    ],
    "mpl-1.1": [
        f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1",
        f"mpl {_VERSION_PREFIX}1 1",
    ],
    "mpl-2.0": [
        f"mozilla public {_LICENSE} {_VERSION_PREFIX}2 0",
        f"mpl {_VERSION_PREFIX}2 0",
    ],
    "mulanpsl-2.0": [
        f"mulan (psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
        "mulanpsl 2 0",
    ],
    "ofl-1.1": [f"open font {_LICENSE} {_VERSION_PREFIX}1 1", "ofl 1 1"],
    "osl-3.0": [f"open software {_LICENSE} (osl )?{_VERSION_PREFIX}3 0", "osl 3 0"],
    "php-3.01": [
        f"php {_LICENSE} {_VERSION_PREFIX}3 01",
        f"version 3 01 of the php {_LICENSE}",
    ],
    "sspl-1.0": [f"server side public {_LICENSE}( {_VERSION_PREFIX}1)?", "sspl 1 0"],
    "upl-1.0": [f"universal permissive {_LICENSE}( {_VERSION_PREFIX}1 0)?", "upl 1 0"],
    "zpl-2.1": [f"zope public {_LICENSE} (zpl )?{_VERSION_PREFIX}2 1"],
}

_NAMES = {
    "0bsd": ["zero clause bsd", "bsd zero clause"],
    "afl": [f"academic free {_LICENSE}"],
    "agpl": [f"affero {_GPL}", "affero gpl", "gnu agpl", f"agpl {_LICENSE}d?"],
    "apache": [f"apache software {_LICENSE}", "apache licen(ce|sed)"],
    "artistic": [
        f"(perl|under the) artistic {_LICENSE}",
        "under the same terms as perl itself",
    ],
    "beerware": [f"beer ware {_LICENSE}", "beerware"],
    "bsd": [f"bsd (style |like )?{_LICENSE}d?"],
    "cc-by": [
        _CC,
        "cc by [1-4] [05]",
        f"cc by {_LICENSE}",
        "creative commons namensnennung",
    ],
    "cc-by-nc": [f"{_CC} {_NC}", "cc by nc"],
    "cc-by-nc-nd": [f"{_CC} {_NC} {_ND}", "cc by nc nd"],
    "cc-by-nc-sa": [f"{_CC} {_NC} {_SA}", "cc by nc sa"],
    "cc-by-nd": [f"{_CC} {_ND}", "cc by nd"],
    "cc-by-sa": [f"{_CC} {_SA}", "cc by sa"],
    "cc0-1.0": ["cc0", "creative commons zero"],
    "cddl": [f"common development and distribution {_LICENSE}"],
    "cdla": [f"community data {_LICENSE} agreement", "cdla (permissive|sharing)"],
    "cecill": [f"cecill ([bc] )?{_LICENSE}", "licence cecill"],
    "classpath-exception": ["classpath exception"],
    "commons-clause": [f"commons clause {_LICENSE} condition"],
    "epl": [f"eclipse public {_LICENSE}"],
    "eupl": [f"european union public {_LICENSE}", "under the eupl"],
    "gcc-exception": ["gcc runtime library exception"],
    "gfdl": [f"gnu free documentation {_LICENSE}", "gnu fdl"],
    "gpl": [
        f"gnu {_GPL}",
        "gnu gpl",
        f"gpl {_LICENSE}d?",
        "under the gpl",
        "licence publique générale gnu",
        "licencia pública general (de )?gnu",
    ],
    "isc": [f"isc {_LICENSE}d?"],
    "lgpl": [_LGPL, "gnu lgpl", f"lgpl {_LICENSE}d?", "under the lgpl"],
    "llvm-exception": ["with llvm exceptions?"],
    "mit": [
        "mit licen(ce|sed)",
        f"mit (style|x11|expat) {_LICENSE}",
        f"expat {_LICENSE}",
        "(licen[sc]ed|released|distributed) under mit",
        f"under the (terms of the )?mit {_LICENSE}",
    ],
    "mit-0": ["mit no attribution"],
    "mpl": [f"mozilla public {_LICENSE}"],
    "ms-pl": [f"microsoft public {_LICENSE}"],
    "ms-rl": [f"microsoft reciprocal {_LICENSE}"],
    "ncsa": [f"university of illinois (ncsa )?open source {_LICENSE}"],
    "odbl": [f"open database {_LICENSE}", "odbl"],
    "odc-by": [f"open data commons attribution {_LICENSE}"],
    "ofl": [f"open font {_LICENSE}"],
    "ogl": [f"open government {_LICENSE}"],
    "openrail": ["openrail", f"responsible ai {_LICENSE}"],
    "openssl": [f"openssl {_LICENSE}"],
    "pddl": [f"public domain dedication and {_LICENSE}"],
    "polyform": [f"polyform (noncommercial|shield|strict|small business) {_LICENSE}"],
    "postgresql": [f"postgresql {_LICENSE}"],
    "psf": [f"python software foundation {_LICENSE}", f"psf {_LICENSE} agreement"],
    "public-domain": [
        "(released|placed|dedicated|put) (in|into|to) the public domain",
        "this (work|file|code|software|text) is in the public domain",
        "public domain mark",
    ],
    "ruby": [f"ruby {_LICENSE}"],
    "unicode": [f"unicode (inc )?{_LICENSE}"],
    "unlicense": ["the unlicense"],
    "w3c": [f"w3c (software|document)( and document| notice and)? {_LICENSE}"],
    "wtfpl": ["wtfpl"],
    "x11": [f"x11 {_LICENSE}"],
    "zlib": [f"zlib (libpng )?{_LICENSE}"],
}

# The three most common licence names, matched without surrounding context.
_PHRASES = {
    "mit": ["mit license"],
    "apache": ["apache license"],
    "gpl": ["general public license"],
}

_RESTRICTIONS = {
    "all-rights-reserved": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "alle rechten voorbehouden",
        "todos los derechos reservados",
        "todos os direitos reservados",
        "tous droits réservés",
        "tutti i diritti riservati",
    ],
    "no-redistribution": [
        "(may|must|shall) not be (copied|reproduced|redistributed|republished)",
        "do not (copy or )?(re)?distribute",
        "without (the )?(prior|express) written (permission|consent)",
    ],
    "no-training": [
        "not be used (to train|for training) (ai|artificial intelligence|machine learning)",
        "text and data mining (is |are )?(reserved|prohibited)",
    ],
    "non-commercial": [
        f"for (personal (and |or )?)?{_NC} (use|purposes) only",
        "not for commercial use",
        "commercial use is (strictly )?(prohibited|forbidden|not permitted)",
        "for (research|educational|academic) (use|purposes) only",
    ],
    "proprietary": [
        "proprietary and confidential",
        "confidential and proprietary",
        f"end user {_LICENSE} agreement",
    ],
}

_HINTS = {
    "copyright": ["copyright (c |© )?(19|20)[0-9][0-9]"],
    "creative-commons": ["creative commons", "some rights reserved"],
    "unknown-license": [
        f"(licen[sc]ed|released|distributed) under {_NAME}",
        f"{_SPDX} [^ ]+",
    ],
}

_EVIDENCE_TIERS = (
    ("denial", 100, _DENIALS),
    ("identifier", 99, _IDENTIFIERS),
    ("clause", 95, _CLAUSES),
    ("link", 90, _LINKS),
    ("version", 85, _VERSIONS),
    ("name", 75, _NAMES),
    ("phrase", 60, _PHRASES),
    ("restriction", 50, _RESTRICTIONS),
    ("hint", 20, _HINTS),
)
LICENSE_RULES = tuple(
    LicenseRule(label, evidence, priority, pattern)
    for evidence, priority, patterns_by_label in _EVIDENCE_TIERS
    for label, patterns in patterns_by_label.items()
    for pattern in patterns
)
