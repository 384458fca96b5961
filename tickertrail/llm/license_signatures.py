"""License detection signatures, ordered from strongest to weakest evidence.

Each table row holds a label, a keyword and a regular expression. The regex is matched against whole
words of normalized text (lowercased, with punctuation collapsed to single spaces), so "v2.0" becomes
``v2 0``. The keyword is a prefilter: the regex only runs on texts that contain it, so every match
must include it. Within a table, a specific license precedes the general one whose wording it
contains. If a regex has a named group ``own``, the rest of the match is only context and is not
part of the detection.
"""

from typing import NamedTuple

# Macros expanded in the patterns below.
_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(?:version |ver |v ?)?",
    "<spdx>": "spdx license identifier",
    "<under>": "under (?:the terms (?:and conditions )?of )?(?:the |an? )?",
    "<fsf>": "(?: as published by the free software foundation)?(?: either)?",
    "<cc>": "creative commons attribution",
    "<ccurl>": "creativecommons org licenses",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<not>": "(?:not|never|no longer|(?:is|are|was|were|does|do)n[ ’]t)",
    "<name>": r"(?:gnu )?\S+",
}

# Statements that a license does not apply. Each match overlaps the license name to suppress it.
_NEGATION_RULES = """
    denied  licensed     <not> licensed <under><name>
    denied  licenced     <not> licenced <under><name>
    denied  released     <not> released <under><name>
    denied  distributed  <not> distributed <under><name>
    denied  published    <not> published <under><name>
    denied  offered      <not> offered <under><name>
    denied  provided     <not> provided <under><name>
    denied  available    <not> (?:made )?available <under><name>
    denied  fall         <not> fall <under><name>
    denied  covered      <not> covered (?:by|under) (?:the |an? )?<name>
    denied  subject      <not> subject to (?:the |an? )?<name>
    denied  domain       <not> (?:in the )?public domain
"""

# Machine-readable SPDX identifiers.
_IDENTIFIER_RULES = """
    mit-0         spdx  <spdx> mit 0
    mit           spdx  <spdx> mit
    apache-2      spdx  <spdx> apache 2 0
    apache-1      spdx  <spdx> apache 1 [01]
    agpl-3        spdx  <spdx> agpl 3 0
    lgpl-3        spdx  <spdx> lgpl 3 0
    lgpl-2        spdx  <spdx> lgpl 2 [01]
    gpl-3         spdx  <spdx> gpl 3 0
    gpl-2         spdx  <spdx> gpl 2 0
    gfdl          spdx  <spdx> gfdl 1 [123]
    bsd-4-clause  spdx  <spdx> bsd 4 clause
    bsd-3-clause  spdx  <spdx> bsd 3 clause
    bsd-2-clause  spdx  <spdx> bsd 2 clause
    0bsd          spdx  <spdx> 0bsd
    isc           spdx  <spdx> isc
    mpl-2         spdx  <spdx> mpl 2 0
    mpl-1         spdx  <spdx> mpl 1 [01]
    epl-2         spdx  <spdx> epl 2 0
    epl-1         spdx  <spdx> epl 1 0
    eupl          spdx  <spdx> eupl 1 [012]
    cddl          spdx  <spdx> cddl 1 [01]
    boost         spdx  <spdx> bsl 1 0
    busl          spdx  <spdx> busl 1 1
    zlib          spdx  <spdx> zlib
    artistic-2    spdx  <spdx> artistic 2 0
    unlicense     spdx  <spdx> unlicense
    cc0           spdx  <spdx> cc0 1 0
    ofl           spdx  <spdx> ofl 1 [01]
"""

# Phrases unique to the text of each license.
_LICENSE_TEXT_RULES = """
    boost         organization    permission is hereby granted free of charge to any person or organization
    ofl           font            to any person obtaining a copy of the font software
    unicode       unicode         to any person obtaining a copy of the unicode data files
    mit           obtaining       permission is hereby granted free of charge to any person obtaining a copy of this software
    ncsa          deal            to deal with the software without restriction
    x11           consortium      the name of the x consortium shall not be used in advertising
    isc           fee             for any purpose with or without fee is hereby granted provided that
    0bsd          fee             for any purpose with or without fee is hereby granted the software is
    postgresql    fee             for any purpose without fee and without a written agreement is hereby granted
    hpnd          fee             its documentation for any purpose and without fee is hereby granted
    bsd-4-clause  advertising     redistribution and use in source and binary forms(?: \\S+){20,120}? all advertising materials mentioning(?: \\S+){5,60}? (?:neither the name|the name of the author)
    bsd-3-clause  neither         redistribution and use in source and binary forms(?: \\S+){20,120}? neither the name
    bsd           redistribution  redistribution and use in source and binary forms
    zlib          misrepresented  the origin of this software must not be misrepresented
    apache-2      reproduction    terms and conditions for use reproduction and distribution
    apache-1      apache          includes software developed by the apache software foundation
    openssl       openssl         includes software developed by the openssl project
    php           php             this product includes php software freely available from
    agpl-3        affero          the gnu affero general public license is a free copyleft license
    gpl-3         copyleft        the gnu general public license is a free copyleft license
    lgpl-3        lesser          this version of the gnu lesser general public license incorporates the terms
    gfdl          invariant       with no invariant sections no front cover texts
    mpl-2         mpl             if a copy of the mpl was not distributed with this file
    artistic-1    semblance       maintains some semblance of artistic control
    unlicense     unencumbered    free and unencumbered software released into the public domain
    cc0           waived          has waived all copyright and related or neighbou?ring rights
    beerware      beer            you can buy me a beer in return
    json          evil            the software shall be used for good not evil
    elastic-2     hosted          you may not provide the software to third parties as a hosted or managed service
    commons-clause  sell          the license does not grant to you the right to sell the software
"""

# URLs where the licenses are published.
_URL_RULES = """
    cc-by-nc-nd   creativecommons  <ccurl> by nc nd
    cc-by-nc-sa   creativecommons  <ccurl> by nc sa
    cc-by-nc      creativecommons  <ccurl> by nc
    cc-by-nd      creativecommons  <ccurl> by nd
    cc-by-sa      creativecommons  <ccurl> by sa
    cc-by         creativecommons  <ccurl> by
    cc0           creativecommons  creativecommons org publicdomain zero
    public-domain creativecommons  creativecommons org publicdomain mark
    apache-2      apache           apache org licenses license 2 0
    mit           opensource       opensource org licenses? mit
    isc           opensource       opensource org licenses? isc
    bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
    bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
    agpl-3        gnu              gnu org licenses agpl(?: 3 0)?
    lgpl-3        gnu              gnu org licenses lgpl 3 0
    lgpl-2        gnu              gnu org licenses (?:old licenses )?lgpl 2 [01]
    gpl-3         gnu              gnu org licenses gpl 3 0
    gpl-2         gnu              gnu org licenses (?:old licenses )?gpl 2 0
    gfdl          gnu              gnu org (?:licenses|copyleft) fdl
    mpl-2         mozilla          mozilla org mpl 2 0
    epl-2         eclipse          eclipse org legal epl (?:2 0|v20)
    epl-1         eclipse          eclipse org legal epl v10
    boost         boost            boost org license 1 0
    odbl          opendatacommons  opendatacommons org licenses odbl
    odc-by        opendatacommons  opendatacommons org licenses by
    pddl          opendatacommons  opendatacommons org licenses pddl
    ofl           sil              scripts sil org ofl
"""

# Notices stating that a work is offered under a license.
_NOTICE_RULES = """
    mit           mit       under the mit license
    mit           mit       <under>mit(?: x11| expat| style)? <license>
    mit           mit       (?:licensed|released|distributed|published) <under>mit
    apache-2      apache    apache license version 2
    apache-2      apache    <under>apache(?: software)?(?: <license>)? <v>2(?: 0)?
    agpl-3        affero    <under>(?:gnu )?affero general public <license><fsf> <v>3
    lgpl-3        lesser    <under>(?:gnu )?lesser general public <license><fsf> <v>3
    lgpl-2        lesser    <under>(?:gnu )?lesser general public <license><fsf> <v>2
    lgpl-2        library   <under>(?:gnu )?library general public <license>(?:<fsf> <v>2)?
    gpl-3         gnu       <under>gnu general public <license><fsf> <v>3
    gpl-2         gnu       <under>gnu general public <license><fsf> <v>2
    gpl-1         gnu       <under>gnu general public <license><fsf> <v>1
    gpl-3         gnu       <under>version 3 of the gnu general public <license>
    gpl-2         gnu       <under>version 2 of the gnu general public <license>
    bsd           bsd       governed by a bsd style <license>
    mit           mit       governed by an? mit style <license>
    perl          perl      under the same terms as (?:the )?perl
    ruby          ruby      under the same terms as ruby
    public-domain domain    (?:released|placed|dedicated|put) (?:in|into|to) the public domain
    public-domain domain    this (?:work|file|code|software|text|image) is in the public domain
    mit           lizenz    unter der mit lizenz
    mit           sous      sous (?:la )?licence mit
    mit           licencia  bajo (?:la )?licencia mit
    apache-2      lizenz    apache lizenz <v>2(?: 0)?
    apache-2      apache    licenc(?:e|ia) apache (?:versión )?<v>2(?: 0)?
    proprietary   copying   unauthori[sz]ed copying(?: \\S+){0,8}? is (?:strictly )?prohibited
    proprietary   reproduced    no part of this \\S+ may be reproduced
    proprietary   redistributed may not be published broadcast rewritten or redistributed
    proprietary   confidential  proprietary and confidential|confidential and proprietary
    non-commercial  commercial  for (?:personal (?:and |or )?)?non commercial (?:use|purposes) only
    research-only   research    for (?:academic |non commercial )?research (?:use|purposes) only
    no-ai-training  train       (?:may|must|shall) not be used to train (?:ai|artificial|machine|language)
    no-ai-training  mining      (?:rights are reserved including those|rights reserved) for text and data mining
"""

# Full license names.
_NAME_RULES = """
    cc-by-nc-nd   attribution   <cc> <nc> <nd>
    cc-by-nc-sa   attribution   <cc> <nc> <sa>
    cc-by-nc      attribution   <cc> <nc>
    cc-by-nd      attribution   <cc> <nd>
    cc-by-sa      attribution   <cc> <sa>
    cc-by         attribution   <cc>
    cc0           commons       creative commons (?:zero|cc0|public domain dedication)
    cc-by-nc-nd   cc            cc by nc nd
    cc-by-nc-sa   cc            cc by nc sa
    cc-by-nc      cc            cc by nc
    cc-by-nd      cc            cc by nd
    cc-by-sa      cc            cc by sa
    cc-by         cc            cc by (?:[1-4] [05]|<license>)
    cc-by-nc-nd   namensnennung namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
    cc-by-nc-sa   namensnennung namensnennung nicht ?kommerziell weitergabe unter gleichen
    cc-by-nc      namensnennung namensnennung nicht ?kommerziell
    cc-by-nd      namensnennung namensnennung keine ?bearbeitung(?:en)?
    cc-by-sa      namensnennung namensnennung weitergabe unter gleichen
    cc-by-nc-nd   commerciale   attribution pas d.utilisation commerciale pas de modification
    cc-by-nc-sa   commerciale   attribution pas d.utilisation commerciale partage dans les mêmes
    cc-by-nc      commerciale   attribution pas d.utilisation commerciale
    cc-by-nd      modification  attribution pas de modification
    cc-by-sa      partage       attribution partage dans les mêmes
    cc-by-nc-nd   nocomercial   (?:atribución|reconocimiento) nocomercial sin(?:obra)?derivadas?
    cc-by-nc-sa   nocomercial   (?:atribución|reconocimiento) nocomercial compartirigual
    cc-by-nc      nocomercial   (?:atribución|reconocimiento) nocomercial
    cc-by-sa      compartirigual  (?:atribución|reconocimiento) compartirigual
    agpl-3        affero        (?:gnu )?affero (?:general public <license>|gpl)(?: <v>3)?
    lgpl-3        lesser        (?:gnu )?lesser (?:general public <license>|gpl) <v>3
    lgpl-2        lesser        (?:gnu )?lesser (?:general public <license>|gpl) <v>2
    lgpl          lesser        (?:gnu )?lesser (?:general public <license>|gpl)
    gpl-3         gnu           gnu (?:general public <license>|gpl) <v>3
    gpl-2         gnu           gnu (?:general public <license>|gpl) <v>2
    gpl           gnu           gnu (?:general public <license>|gpl)
    gpl           publique      licence publique générale gnu
    gpl           pública       licencia pública general (?:de )?gnu
    gfdl          gnu           gnu free documentation <license>
    mit-0         mit           mit no attribution(?: <license>)?
    mit           mit           mit <license>d?
    apache-2      apache        apache(?: software)? <license> <v>2(?: 0)?|apache <v>2(?: 0)? <license>d?
    apache-1      apache        apache(?: software)? <license> <v>1 [01]
    apache        apache        apache(?: software)? <license>
    bsd-4-clause  bsd           bsd (?:4|four) clause(?: <license>)?|(?:4 clause|original) bsd <license>
    bsd-3-clause  bsd           bsd (?:3|three) clause(?: <license>)?|(?:3 clause|new|revised|modified) bsd <license>
    bsd-2-clause  bsd           bsd (?:2|two) clause(?: <license>)?|(?:2 clause|simplified) bsd <license>
    0bsd          bsd           bsd zero clause|zero clause bsd(?: <license>)?
    bsd           bsd           bsd(?: style)? <license>d?
    isc           isc           isc <license>d?
    mpl-2         mozilla       mozilla public <license> <v>2(?: 0)?
    mpl-1         mozilla       mozilla public <license> <v>1 [01]
    mpl           mozilla       mozilla public <license>
    epl-2         eclipse       eclipse public <license> <v>2(?: 0)?
    epl-1         eclipse       eclipse public <license> <v>1(?: 0)?
    epl           eclipse       eclipse public <license>
    eupl          european      european union public <license>
    cddl          development   common development and distribution <license>
    cecill        cecill        cecill(?: [bc])?
    artistic-2    artistic      artistic <license> <v>2(?: 0)?
    artistic-1    artistic      artistic <license> <v>1(?: 0)?|perl artistic <license>
    boost         boost         boost software <license>
    zlib          zlib          zlib(?: libpng)? <license>
    psf           python        python software foundation <license>
    postgresql    postgresql    postgresql <license>
    ncsa          ncsa          ncsa open source <license>
    afl           academic      academic free <license>
    ecl-2         educational   educational community <license>
    ms-pl         microsoft     microsoft public <license>
    ms-rl         reciprocal    microsoft reciprocal <license>
    upl           permissive    universal permissive <license>
    mulan         mulan         mulan (?:permissive software <license>|psl)
    blueoak       oak           blue oak model <license>
    lppl          latex         latex project public <license>
    ofl           font          open font <license>
    odbl          database      open database <license>
    odc-by        commons       open data commons attribution <license>
    pddl          dedication    public domain dedication (?:and )?<license>
    cdla          community     community data <license> agreement
    ogl           government    open government <license>
    etalab        ouverte       licence ouverte
    dl-de         datenlizenz   datenlizenz deutschland
    free-art      art           free art <license>|licence art libre
    sspl          server        server side public <license>
    busl          business      business source <license>
    elastic-2     elastic       elastic <license> <v>2(?: 0)?
    polyform-nc   polyform      polyform <nc>
    hippocratic   hippocratic   hippocratic <license>
"""

# Abbreviations and stock phrases, which may mention a license without applying it.
_MENTION_RULES = """
    agpl-3        agplv3      agplv3
    agpl-3        agpl        agpl(?: <v>3)?
    lgpl-3        lgplv3      lgplv3
    lgpl-2        lgplv2      lgplv2
    lgpl-3        lgpl        lgpl <v>3
    lgpl-2        lgpl        lgpl <v>2
    lgpl          lgpl        lgpl
    gpl-3         gplv3       gplv3
    gpl-2         gplv2       gplv2
    gpl-3         gpl         gpl <v>3
    gpl-2         gpl         gpl <v>2
    gpl           gpl         gpl
    gfdl          gfdl        gfdl
    mpl-2         mpl         mpl <v>2 0
    eupl          eupl        eupl
    cc0           cc0         cc0
    odbl          odbl        odbl
    wtfpl         wtfpl       wtfpl
    openrail      openrail    openrail
    unlicense     unlicense   the unlicense|unlicense org
    cc            commons     creative commons
    all-rights-reserved  reserved     all rights reserved
    all-rights-reserved  vorbehalten  alle rechte vorbehalten
    all-rights-reserved  droits       tous droits r[ée]serv[ée]s
    all-rights-reserved  reservados   todos (?:los derechos|os direitos) reservados
    all-rights-reserved  riservati    tutti i diritti (?:sono )?riservati
    all-rights-reserved  voorbehouden alle rechten voorbehouden
    proprietary   agreement   end user <license> agreement
"""


class Signature(NamedTuple):
    """A detection rule. ``score`` is the confidence that a matching text is under the license."""

    label: str
    keyword: str
    pattern: str
    score: float


def _signatures(table: str, score: float) -> list[Signature]:
    for macro, expansion in _MACROS.items():
        table = table.replace(macro, expansion)
    return [
        Signature(*line.split(maxsplit=2), score) for line in table.strip().splitlines()
    ]


def _spdx_operand_signatures(tags: list[Signature]) -> list[Signature]:
    """Build signatures for SPDX ``tags`` that follow an OR or AND, as in ``MIT OR Apache-2.0``."""
    prefix = _MACROS["<spdx>"]
    names = [tag.pattern.removeprefix(f"{prefix} ") for tag in tags]
    exception = r"(?: with(?: \S+){1,2} (?:exception|note)(?: [0-9]+){0,2})?"
    operand = rf"(?:{'|'.join(names)}|licenseref \S+)(?: only| or later)?{exception}"
    patterns = (
        f"{prefix}(?: {operand} (?:or|and))+? (?P<own>{name})" for name in names
    )
    return [tag._replace(pattern=pattern) for tag, pattern in zip(tags, patterns)]


# Ordered by priority, highest first.
SIGNATURES = (
    *_signatures(_NEGATION_RULES, 0.0),
    *_signatures(_IDENTIFIER_RULES, 1.0),
    *_spdx_operand_signatures(_signatures(_IDENTIFIER_RULES, 1.0)),
    *_signatures(_LICENSE_TEXT_RULES, 0.95),
    *_signatures(_URL_RULES, 0.9),
    *_signatures(_NOTICE_RULES, 0.9),
    *_signatures(_NAME_RULES, 0.75),
    *_signatures(_MENTION_RULES, 0.5),
)
