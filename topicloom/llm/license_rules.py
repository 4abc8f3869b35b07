"""Detection rules for licences and usage terms.

Patterns match normalised text: lower-cased words separated by single spaces, with no punctuation,
so "CC BY-NC 4.0" becomes "cc by nc 4 0". A pattern's upper-case words are its keywords. Every match
contains one of them as a whole word, so the pattern only runs on texts that contain a keyword.
"""

import re
from dataclasses import dataclass

# Rule priorities, from weakest to strongest evidence: a generic phrase, a licence name, a name with
# its version or variant, and the licence's own text or URL.
PHRASE, NAME, VERSION, WORDING = 1, 2, 3, 4


@dataclass(frozen=True)
class Rule:
    """A pattern and the label it assigns. The label of a ``base`` rule is never suppressed."""

    label: str
    pattern: str
    priority: int
    base: bool = False

    @property
    def keywords(self) -> list[str]:
        return [
            word.lower() for word in re.findall(r"\b\d*[A-Z][A-Z\d]*\b", self.pattern)
        ]


_BASE_PATTERNS = {
    "cc-by": "CC by",
    "gpl": "general public LICENSE",
    "reserved": "all rights RESERVED",
}

# Placeholders for the tables below: {L} is either spelling of "licence", {V} a version prefix.
_SHORTHANDS = {"{L}": "licen[cs]e", "{V}": "(version |ver |v ?)?"}

_LICENSE_TEXTS = """
0bsd            DISTRIBUTE this software for any purpose with or without fee is hereby granted the software is provided
agpl-3.0        AFFERO general public {L} as published by the free software foundation (either )?version 3
agpl-3.0        GNU org licenses agpl( 3 0)?
apache-1.1      this product includes software developed by the APACHE software foundation
apache-2.0      APACHE org licenses license 2 0
apache-2.0      licensed to the APACHE software foundation asf under one or more contributor {L} agreements
artistic-1.0    under the same terms as PERL( 5)? itself
beerware        you think this stuff is worth it you can buy me a BEER in return
blessing        the author disclaims copyright to this source code in place of a legal notice here is a BLESSING
bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd-3-clause    may be used to ENDORSE or promote products derived from this software without specific prior written permission
bsd-4-clause    all ADVERTISING materials mentioning features or use of this software must display
bsl-1.0         BOOST org license 1 0 txt
bsl-1.0         any person or organization obtaining a copy of the software and ACCOMPANYING documentation covered by this {L}
cc0-1.0         CREATIVECOMMONS org publicdomain zero 1 0
cc0-1.0         has WAIVED all copyright and related or neighbou?ring rights
cc-pdm-1.0      CREATIVECOMMONS org publicdomain mark 1 0
cc-pdm-1.0      identified as being free of known RESTRICTIONS under copyright law
epl-1.0         ECLIPSE org legal epl v10
epl-2.0         ECLIPSE org legal epl (2 0|v20)
fsfap           are permitted in any medium without ROYALTY provided the copyright notice and this notice are preserved
fsful           the free software foundation gives UNLIMITED permission to copy distribute and modify it
gfdl            with no INVARIANT sections no front cover texts and no back cover texts
gpl-2.0         GNU general public {L} as published by the free software foundation (either )?version 2
gpl-3.0         GNU general public {L} as published by the free software foundation (either )?version 3
gpl-2.0         GNU org licenses (old licenses )?gpl 2 0
gpl-3.0         GNU org licenses gpl 3 0
hpnd            this software and its DOCUMENTATION for any purpose and without fee is hereby granted
isc             DISTRIBUTE this software for any purpose with or without fee is hereby granted provided that
json            the software shall be used for good not EVIL
lgpl-2.0        LIBRARY general public {L} as published by the free software foundation (either )?version 2
lgpl-2.1        LESSER general public {L} as published by the free software foundation (either )?version 2 1
lgpl-3.0        LESSER general public {L} as published by the free software foundation (either )?version 3
mit             permission is HEREBY granted free of charge to any person obtaining a copy
mit             OPENSOURCE org licenses? mit( {L})?
mpl-2.0         MOZILLA org mpl 2 0
mpl-2.0         if a copy of the MPL was not distributed with this file
odbl-1.0        OPENDATACOMMONS org licenses odbl
odc-by-1.0      OPENDATACOMMONS org licenses by
ofl-1.1         permission is HEREBY granted free of charge to any person obtaining a copy of the font software
ogl-uk          NATIONALARCHIVES gov uk doc open government licence
pddl-1.0        OPENDATACOMMONS org licenses pddl
postgresql      for any purpose without fee and without a written agreement is HEREBY granted
unlicense       this is free and UNENCUMBERED software released into the public domain
w3c             W3 org consortium legal (20[0-9][0-9] )?copyright software
zlib            the origin of this software must not be MISREPRESENTED
"""

_VERSIONS = """
0bsd            0BSD|BSD zero clause( {L})?|zero clause BSD( {L})?
afl-2.1         (ACADEMIC free {L}|AFL) {V}2 1
afl-3.0         (ACADEMIC free {L}|AFL) {V}3 0
agpl-1.0        (AFFERO general public {L}|AGPL) {V}1( 0)?
agpl-3.0        (gnu )?((AFFERO (general public {L}|gpl)|AGPL) {V}3( 0)?|AGPLV3|AGPL3)
apache-1.0      APACHE (software )?({L} )?{V}1 0( {L})?
apache-1.1      APACHE (software )?({L} )?{V}1 1( {L})?
apache-2.0      APACHE (software )?{L} {V}2( 0)?
apache-2.0      APACHE {V}2( 0)? {L}|(under( the)?|{L}( identifier)?) APACHE {V}2 0
apsl-2.0        (APPLE public source {L}|APSL) {V}2( 0)?
artistic-1.0    ARTISTIC ({L} )?{V}1 0
artistic-2.0    ARTISTIC ({L} )?{V}2 0
blueoak-1.0.0   (blue OAK model {L}|BLUEOAK) {V}1 0 0
bsd-1-clause    (BSD (1|one) clause|(1|one) clause BSD)( {L})?
bsd-2-clause    (BSD (2|two) clause|(2|two) clause BSD)( {L})?
bsd-2-clause    (simplified BSD|FREEBSD) {L}
bsd-3-clause    (BSD (3|three) clause|(3|three) clause BSD)( {L})?
bsd-3-clause    (new|modified|revised) BSD {L}
bsd-4-clause    (BSD (4|four) clause|(4|four) clause BSD)( {L})?
bsd-4-clause    (original|old) BSD {L}
bsl-1.0         BOOST software {L} {V}1 0
busl-1.1        (BUSINESS source {L}|BUSL) {V}1 1
cc0-1.0         (creative commons )?CC0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0         (creative COMMONS|CC) zero
cddl-1.0        (common development and DISTRIBUTION {L}( cddl)?|CDDL) {V}1 0
cddl-1.1        (common development and DISTRIBUTION {L}( cddl)?|CDDL) {V}1 1
cdla-permissive (community data {L} agreement|cdla) PERMISSIVE
cdla-sharing    (community data {L} agreement|cdla) SHARING
cecill-2.1      CECILL ({L} )?{V}2 1
cecill-b        CECILL b
cecill-c        CECILL c
cpal-1.0        (common public ATTRIBUTION {L}|CPAL) {V}1 0
cpl-1.0         COMMON public {L} {V}1 0
ecl-2.0         EDUCATIONAL community {L} {V}2 0
elastic-2.0     ELASTIC {L} {V}2( 0)?|ELV2
epl-1.0         (ECLIPSE public {L}|EPL) {V}1 0
epl-2.0         (ECLIPSE public {L}|EPL) {V}2 0
etalab-2.0      (licence OUVERTE|ETALAB) {V}2 0
eupl-1.1        (EUROPEAN union public {L}|EUPL) {V}1 1
eupl-1.2        (EUROPEAN union public {L}|EUPL) {V}1 2
gfdl-1.1        (gnu )?(free DOCUMENTATION {L}|GFDL) {V}1 1
gfdl-1.2        (gnu )?(free DOCUMENTATION {L}|GFDL) {V}1 2
gfdl-1.3        (gnu )?(free DOCUMENTATION {L}|GFDL) {V}1 3
gpl-1.0         (gnu )?((GENERAL public {L}( gpl)?|GPL) {V}1( 0)?|GPLV1)
gpl-2.0         (gnu )?((GENERAL public {L}( gpl)?|GPL) {V}2( 0)?|GPLV2|GPL2)
gpl-2.0         version 2 of the GNU general public {L}
gpl-3.0         (gnu )?((GENERAL public {L}( gpl)?|GPL) {V}3( 0)?|GPLV3|GPL3)
gpl-3.0         version 3 of the GNU general public {L}
ipl-1.0         IBM public {L} {V}1 0
lal-1.3         (licence art LIBRE|free ART {L}) {V}1 3
lgpl-2.0        (gnu )?(LIBRARY general public {L} {V}2( 0)?|LGPL {V}2 0)
lgpl-2.1        (gnu )?((LESSER (general public {L}|gpl)|LGPL) {V}2|LGPLV2) 1
lgpl-3.0        (gnu )?((LESSER (general public {L}|gpl)|LGPL) {V}3( 0)?|LGPLV3|LGPL3)
lppl-1.3        (LATEX project public {L}|LPPL) (either )?{V}1 3[abc]?
mit-0           MIT (0|no attribution) {L}|{L}( identifier)? MIT 0
mpl-1.0         (MOZILLA public {L}|MPL) {V}1 0
mpl-1.1         (MOZILLA public {L}|MPL) {V}1 1
mpl-2.0         (MOZILLA public {L}|MPL) {V}2( 0)?|MPLV2
mulanpsl-2.0    (MULAN (permissive software {L}|psl)|MULANPSL) {V}2( 0)?
npl-1.1         NETSCAPE public {L} {V}1 1
odbl-1.0        (open DATABASE {L}( odbl)?|ODBL) {V}1 0
ofl-1.1         (sil )?(open FONT {L}|OFL) {V}1 1
ogl-canada      open GOVERNMENT {L} canada
ogl-uk-2.0      (open GOVERNMENT {L}|OGL( uk)?) {V}2( 0)?
ogl-uk-3.0      (open GOVERNMENT {L}|OGL( uk)?) {V}3( 0)?
osl-2.1         (open SOFTWARE {L}|OSL) {V}2 1
osl-3.0         (open SOFTWARE {L}|OSL) {V}3 0
php-3.01        PHP {L} {V}3 01
psf-2.0         (PYTHON software foundation {L}|PSF) {V}2( 0)?
sspl-1.0        (SERVER side public {L}|SSPL) {V}1( 0)?
upl-1.0         (universal PERMISSIVE {L}( upl)?|UPL) {V}1 0
zpl-2.1         (ZOPE public {L}|ZPL) {V}2 1
"""

_NAMES = """
afl             ACADEMIC free {L}
agpl            (gnu )?(AFFERO (general public {L}|gpl)|AGPL)
apache          APACHE (software )?{L}
apsl            APPLE public source {L}
artistic        (perl|under the( terms of the)?) ARTISTIC {L}(?! {V}[12] 0)
beerware        (BEER ware|BEERWARE) {L}
bsd             BSD (style |like )?{L}d?
bsl             BOOST software {L}
busl            BUSINESS source {L}
cc-pdm-1.0      public DOMAIN mark
cddl            common development and DISTRIBUTION {L}|CDDL
cecill          CECILL
classpath       CLASSPATH exception
commons-clause  COMMONS clause {L} condition
cpol            code PROJECT open {L}
elastic         ELASTIC {L}
epl             ECLIPSE public {L}
edl             ECLIPSE distribution {L}
etalab          licence OUVERTE
eupl            EUROPEAN union public {L}|EUPL
ftl             FREETYPE (project )?{L}
gfdl            (gnu )?(free DOCUMENTATION {L}|GFDL)|GNU fdl
gpl             (gnu )?(GENERAL public {L}|GPL)|GNU public {L}
isc             ISC {L}d?|{L}( identifier)? ISC
lal             licence art LIBRE|free ART {L}
lgpl            (gnu )?((LESSER|LIBRARY) (general public {L}|gpl)|LGPL)
libpng          LIBPNG {L}
llvm-exception  with LLVM exceptions?
lppl            LATEX project public {L}
mit             (MIT( x11| style)?|EXPAT) {L}d?
mit             {L}( identifier)? MIT|(licensed|released|distributed) under MIT
mpl             MOZILLA public {L}
ms-pl           MICROSOFT public {L}
ms-rl           MICROSOFT reciprocal {L}
ncsa            NCSA open source {L}
odbl            open DATABASE {L}|ODBL
odc-by-1.0      open data COMMONS attribution {L}|ODC by
ofl             (sil )?open FONT {L}
ogl-uk          open GOVERNMENT {L}
openrail        OPENRAIL|open RAIL m {L}
openssl         OPENSSL {L}
osl             open SOFTWARE {L}
pddl-1.0        public domain DEDICATION and {L}
php             PHP {L}
polyform        POLYFORM (noncommercial|shield|strict|small business|free trial|perimeter)
postgresql      POSTGRESQL {L}
psf             PYTHON software foundation {L}|PSF {L}
ruby            RUBY (s )?{L}
sleepycat       SLEEPYCAT (public )?{L}
sspl            SERVER side public {L}
unicode         UNICODE (inc )?{L}
unlicense       UNLICENSE
vim             VIM {L}
w3c             W3C (software( and document)?( notice and)?|document) {L}
wtfpl           WTFPL
x11             X11 {L}
zlib            ZLIB (libpng )?{L}|{L}( identifier)? ZLIB
zpl             ZOPE public {L}
"""

_PHRASES = """
cc              creative COMMONS
confidential    (proprietary|private|privileged) and CONFIDENTIAL|CONFIDENTIAL and proprietary
confidential    for INTERNAL use only|not for (public )?DISTRIBUTION
copyright       COPYRIGHT (c |© ?)?(19|20)[0-9][0-9]
crown-copyright CROWN copyright( (19|20)[0-9][0-9])?
eula            end USER {L} agreement|EULA
no-derivatives  no (DERIVATIVE works|DERIVATIVES|DERIVS)
no-mining       (may|must|shall) not be used (for|to) (TRAIN|TRAINING) (ai|artificial intelligence|machine learning)
no-mining       text and data MINING (is|are) (expressly )?(prohibited|reserved|not permitted)
no-reproduction (may|must|shall) not be (published broadcast rewritten or REDISTRIBUTED|REPRODUCED|REPUBLISHED)
no-reproduction no part of this [a-z]+ may be REPRODUCED
no-reproduction unauthori[sz]ed (copying|reproduction|distribution|use)( [a-z]+){0,8} is (strictly )?PROHIBITED
non-commercial  for (personal (and )?)?(non COMMERCIAL|NONCOMMERCIAL) (use|purposes) only
non-commercial  not for COMMERCIAL use|COMMERCIAL use is (strictly )?(prohibited|not permitted)
public-domain   (is in|placed in|released into|dedicated to) the public DOMAIN
public-domain   GEMEINFREI|dans le DOMAINE public|de DOMINIO público
research-only   for (academic |scientific )?(RESEARCH|EDUCATIONAL) (use|purposes) only
reserved        alle rechte VORBEHALTEN
reserved        tous DROITS r[ée]serv[ée]s
reserved        todos (los derechos|os direitos) RESERVADOS
reserved        tutti i diritti (sono )?RISERVATI
reserved        alle rechten VOORBEHOUDEN
some-reserved   some rights RESERVED
us-government   work of the (united states|u s|us) (federal )?GOVERNMENT
"""

# The conditions and versions of the Creative Commons attribution licences.
_CC_CONDITIONS = {
    "nc": "(nc|non ?commercial)",
    "nd": "(nd|no ?deriv(s|atives|ative works))",
    "sa": "(sa|share ?alike)",
}
_CC_KINDS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _parse_rules(table: str, priority: int) -> list[Rule]:
    for placeholder, pattern in _SHORTHANDS.items():
        table = table.replace(placeholder, pattern)
    return [
        Rule(*line.split(maxsplit=1), priority) for line in table.strip().splitlines()
    ]


def _build_creative_commons_rules() -> list[Rule]:
    rules = []
    for conditions in _CC_KINDS:
        label = "-".join(["cc-by", *conditions])
        url_pattern = " ".join(["CREATIVECOMMONS org licenses by", *conditions])
        name_pattern = " ".join(
            [
                "(CC|creative COMMONS) (by|attribution)",
                *map(_CC_CONDITIONS.get, conditions),
            ]
        )
        rules.append(Rule(label, name_pattern, NAME))
        for version in _CC_VERSIONS:
            version_pattern = version.replace(".", " ")
            rules.append(
                Rule(f"{label}-{version}", f"{url_pattern} {version_pattern}", WORDING)
            )
            rules += _parse_rules(
                f"{label}-{version} {name_pattern} ({{L}} )?{{V}}{version_pattern}",
                VERSION,
            )
    return rules


RULES = (
    *_parse_rules(_LICENSE_TEXTS, WORDING),
    *_parse_rules(_VERSIONS, VERSION),
    *_build_creative_commons_rules(),
    *_parse_rules(_NAMES, NAME),
    *_parse_rules(_PHRASES, PHRASE),
    *(
        Rule(label, pattern, PHRASE, base=True)
        for label, pattern in _BASE_PATTERNS.items()
    ),
)
