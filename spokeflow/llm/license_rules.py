"""License and rights statement signatures, ordered from strongest to weakest evidence.

Each line contains a label, keywords and a regular expression. Before matching, text is normalized to lowercase words
separated by single spaces ("GPL-3.0" becomes "gpl 3 0"), and British "licence" is replaced with "license". Keywords
act as a prefilter: a rule runs only if the text contains every word in at least one of its keyword groups. Groups are
separated by "|", and words within a group by "+".

In a pattern, V expands to an optional "version" or "v", and G to a gap of up to four words. The label "-" marks a
negation rule, which suppresses overlapping matches and is not itself reported.
"""

NEGATION_RULES = r"""
-  not+under       not (licensed|released|distributed|published|available) under( the| an?)? \S+
-  longer+under    no longer (licensed|released|distributed|available) under( the| an?)? \S+
-  incompatible    incompatible with( the)? (gnu|[al]?gpl(v\d)?|apache|mit|bsd|cc)
-  compatible      compatible with( the)? (gnu|[al]?gpl(v\d)?|apache|mit|bsd|cc)
-  not+domain      not (yet )?in the public domain
-  domain+name     public domain name
"""

TAG_RULES = r"""
0bsd          spdx+0bsd       spdx license identifier 0bsd
agpl-3.0      spdx+agpl       spdx license identifier agpl 3 0( only| or later)?
apache-2.0    spdx+apache     spdx license identifier apache 2 0
artistic-2.0  spdx+artistic   spdx license identifier artistic 2 0
bsd-2-clause  spdx+bsd        spdx license identifier bsd 2 clause
bsd-3-clause  spdx+bsd        spdx license identifier bsd 3 clause
bsd-4-clause  spdx+bsd        spdx license identifier bsd 4 clause
bsl-1.0       spdx+bsl        spdx license identifier bsl 1 0
busl-1.1      spdx+busl       spdx license identifier busl 1 1
cc0           spdx+cc0        spdx license identifier cc0 1 0
epl-1.0       spdx+epl        spdx license identifier epl 1 0
epl-2.0       spdx+epl        spdx license identifier epl 2 0
gpl-2.0       spdx+gpl        spdx license identifier gpl 2 0( only| or later)?
gpl-3.0       spdx+gpl        spdx license identifier gpl 3 0( only| or later)?
isc           spdx+isc        spdx license identifier isc
lgpl-2.1      spdx+lgpl       spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0      spdx+lgpl       spdx license identifier lgpl 3 0( only| or later)?
mit-0         spdx+mit        spdx license identifier mit 0
mit           spdx+mit        spdx license identifier mit
mpl-2.0       spdx+mpl        spdx license identifier mpl 2 0
ncsa          spdx+ncsa       spdx license identifier ncsa
postgresql    spdx+postgresql spdx license identifier postgresql
python        spdx+psf        spdx license identifier psf 2 0
unlicense     spdx+unlicense  spdx license identifier unlicense
x11           spdx+x11        spdx license identifier x11
zlib          spdx+zlib       spdx license identifier zlib
"""

URL_RULES = r"""
agpl-3.0      org+agpl         gnu org licenses agpl( 3 0)?
apache-1.1    org+apache       apache org licenses license 1 1
apache-2.0    org+apache       apache org licenses license 2 0
apache-2.0    opensource       opensource org licenses? apache 2 0
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
bsl-1.0       org+boost        boost org license 1 0
cc-by         creativecommons  creativecommons org licenses by
cc-by-nc      creativecommons  creativecommons org licenses by nc
cc-by-nc-nd   creativecommons  creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
cc-by-nd      creativecommons  creativecommons org licenses by nd
cc-by-sa      creativecommons  creativecommons org licenses by sa
cc0           creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org (publicdomain mark|licenses publicdomain)
epl-1.0       org+eclipse      eclipse org legal epl v10
epl-2.0       org+eclipse      eclipse org legal epl (v20|2 0)
gfdl          org+fdl          gnu org (licenses|copyleft) fdl
gpl           org+gpl          gnu org (licenses|copyleft) gpl
gpl-2.0       org+gpl          gnu org licenses (old licenses )?gpl 2 0
gpl-3.0       org+gpl          gnu org licenses gpl 3 0
isc           opensource       opensource org licenses? isc
lgpl-2.1      org+lgpl         gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0      org+lgpl         gnu org licenses lgpl 3 0
mit           opensource       opensource org licenses? mit
mpl-1.1       org+mozilla      mozilla org (en us )?mpl (mpl )?1 1
mpl-2.0       org+mozilla      mozilla org (en us )?mpl 2 0
odbl          opendatacommons  opendatacommons org licenses odbl
odc-by        opendatacommons  opendatacommons org licenses by
pddl          opendatacommons  opendatacommons org licenses pddl
ofl           org+sil          scripts sil org ofl
ogl           nationalarchives nationalarchives gov uk doc open government license
unlicense     org+unlicense    unlicense org
wtfpl         net+wtfpl        wtfpl net
"""

EXACT_NAME_RULES = r"""
afl-2.1       academic+free    academic free license V2 1
afl-3.0       academic+free    academic free license V3( 0)?
agpl-1.0      affero           affero general public license V1( 0)?
agpl-3.0      affero           (gnu )?affero general public license (agpl )?V3( 0)?
agpl-3.0      affero           gnu affero general public license as published by the free software foundation GV3
agpl-3.0      agpl|agplv3      (gnu )?(agpl V3|agplv3)( 0)?
apache-1.0    apache           apache (software )?license V1 0
apache-1.1    apache           apache (software )?license V1 1
apache-2.0    apache           apache (software |public )?license V2( 0)?
apache-2.0    apache           apache V2( 0)? licensed?
apache-2.0    apache+under     under (the )?apache V2( 0)?
apsl-2.0      apple+source     apple public source license V2( 0)?
artistic-1.0  artistic         artistic license V1( 0)?
artistic-2.0  artistic         artistic license V2( 0)?
0bsd          bsd+clause       ((zero|0) clause bsd|bsd (zero|0) clause)( license)?
bsd-2-clause  bsd+clause       ((two|2) clause bsd|bsd (two|2) clause)( simplified)?( license)?
bsd-2-clause  bsd|freebsd      (simplified bsd|freebsd) license
bsd-3-clause  bsd+clause       ((three|3) clause bsd|bsd (three|3) clause)( new or revised)?( license)?
bsd-3-clause  bsd              (new|modified|revised) bsd license
bsd-4-clause  bsd+clause       ((four|4) clause bsd|bsd (four|4) clause)( license)?
bsd-4-clause  bsd              (original|old) bsd license
bsl-1.0       boost+software   boost software license( V1( 0)?)?
busl-1.1      business+source  business source license( V1 1)?
cc-by-2.0     cc+by            cc by V2 0
cc-by-2.5     cc+by            cc by V2 5
cc-by-3.0     cc+by            cc by V3 0
cc-by-4.0     cc+by            cc by V4 0
cc-by-nc      cc+nc            cc by nc( V[1-4] [05])?
cc-by-nc-nd   cc+nd            cc by (nc nd|nd nc)( V[1-4] [05])?
cc-by-nc-sa   cc+sa            cc by nc sa( V[1-4] [05])?
cc-by-nd      cc+nd            cc by nd( V[1-4] [05])?
cc-by-sa      cc+sa            cc by sa( V[1-4] [05])?
cc-by         attribution      creative commons attribution
cc-by-3.0     attribution      creative commons attribution V3 0
cc-by-4.0     attribution      creative commons attribution V4 0
cc-by-nc      attribution      (creative commons )?attribution non ?commercial
cc-by-nc-nd   attribution      (creative commons )?attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa   attribution      (creative commons )?attribution non ?commercial share ?alike
cc-by-nd      attribution      (creative commons )?attribution no ?deriv(s|atives|ative works)
cc-by-sa      attribution      (creative commons )?attribution share ?alike
cc-by         namensnennung    creative commons (lizenz )?namensnennung
cc-by-nc      namensnennung    (creative commons (lizenz )?)?namensnennung nicht ?kommerziell
cc-by-nd      namensnennung    (creative commons (lizenz )?)?namensnennung keine bearbeitung(en)?
cc-by-sa      namensnennung    (creative commons (lizenz )?)?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      commerciale      (creative commons )?attribution pas d( |’)utilisation commerciale
cc-by-nd      attribution+pas  (creative commons )?attribution pas de modification
cc-by-sa      partage          (creative commons )?attribution partage dans les mêmes conditions
cc-by         commons          creative commons (atribución|reconocimiento)
cc-by-nc      commons          creative commons (atribución|reconocimiento) no ?comercial
cc-by-nd      commons          creative commons (atribución|reconocimiento) sin ?(obra ?)?derivadas?
cc-by-sa      commons          creative commons (atribución|reconocimiento) compartir ?igual
cc0           cc0              (creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?
cc0           commons+zero     creative commons zero
cddl-1.0      distribution     common development and distribution license (cddl )?V1 0
cddl-1.1      distribution     common development and distribution license (cddl )?V1 1
cdla-permissive  permissive    (cdla|community data license agreement) permissive
cdla-sharing  sharing          (cdla|community data license agreement) sharing
cecill-b      cecill           cecill b( license)?
cecill-c      cecill           cecill c( license)?
ecl-2.0       educational      educational community license( V2( 0)?)?
elastic-2.0   elastic          elastic license V2( 0)?
epl-1.0       eclipse|epl      (eclipse public license|epl) V1 0
epl-2.0       eclipse|epl      (eclipse public license|epl) V2 0
eupl-1.1      union|eupl       (european union public license|eupl) V1 1
eupl-1.2      union|eupl       (european union public license|eupl) V1 2
gfdl-1.2      gnu|gfdl         (gnu free documentation license|gfdl) V1 2
gfdl-1.3      gnu|gfdl         (gnu free documentation license|gfdl) V1 3
gpl-1.0       gnu              gnu general public license (gpl )?V1( 0)?
gpl-2.0       gnu              gnu general public license (gpl )?V2( 0)?
gpl-2.0       gnu+foundation   gnu general public license as published by the free software foundation GV2
gpl-2.0       gpl|gplv2|gpl2   (gnu )?(gpl V2|gplv?2)( 0)?
gpl-3.0       gnu              gnu general public license (gpl )?V3( 0)?
gpl-3.0       gnu+foundation   gnu general public license as published by the free software foundation GV3
gpl-3.0       gpl|gplv3|gpl3   (gnu )?(gpl V3|gplv?3)( 0)?
lgpl-2.0      gnu+library      gnu library general public license V2( 0)?
lgpl-2.1      lesser           (gnu )?lesser general public license (lgpl )?V2 1
lgpl-2.1      lesser           gnu lesser general public license as published by the free software foundation GV2 1
lgpl-2.1      lgpl|lgplv2      (gnu )?(lgpl V2|lgplv2) 1
lgpl-3.0      lesser           (gnu )?lesser general public license (lgpl )?V3( 0)?
lgpl-3.0      lesser           gnu lesser general public license as published by the free software foundation GV3
lgpl-3.0      lgpl|lgplv3      (gnu )?(lgpl V3|lgplv3)( 0)?
lppl-1.3      latex            latex project public license V1 3[abc]?
mit-0         mit+attribution  mit no attribution( license)?
mpl-1.0       mozilla|mpl      (mozilla public license|mpl) V1 0
mpl-1.1       mozilla|mpl      (mozilla public license|mpl) V1 1
mpl-2.0       mozilla|mpl      (mozilla public license|mpl) V2( 0)?
ms-pl         microsoft        microsoft public license
ms-rl         reciprocal       microsoft reciprocal license
mulanpsl-2.0  mulan            mulan (psl|permissive software license) V2
ofl-1.1       font+license     (sil )?open font license V1 1
osl-3.0       software+open    open software license V3( 0)?
polyform-noncommercial  polyform  polyform non ?commercial( license)?
polyform-shield  polyform      polyform shield( license)?
polyform-small-business  polyform  polyform small business( license)?
sspl-1.0      server+side      server side public license( V1( 0)?)?
upl-1.0       permissive       universal permissive license( V1( 0)?)?
zpl-2.1       zope             zope public license (zpl )?V2 1
"""

LICENSE_TEXT_RULES = r"""
agpl          remotely+network   all users interacting with it remotely through a computer network
apache-2.0    compliance+file    you may not use this file except in compliance with the license
apache-2.0    asf                licensed to the apache software foundation asf under one or more contributor
beerware      beer+stuff         this stuff is worth it you can buy me a beer in return
bsd           redistribution     redistribution and use in source and binary forms with or without modification
bsd-3-clause  endorse            be used to endorse or promote products derived from this software
bsd-4-clause  advertising        all advertising materials mentioning features or use of this software
bsl-1.0       hereby+organization  hereby granted free of charge to any person or organization obtaining a copy
cc0           waived             has waived all copyright and related or neighbou?ring rights
gfdl          invariant          with no invariant sections no front cover texts
gpl           verbatim           permitted to copy and distribute verbatim copies of this license document
hpnd          hereby+fee         and its documentation for any purpose and without fee is hereby granted
isc           hereby+fee         distribute this software for any purpose with or without fee is hereby granted
json          evil               the software shall be used for good not evil
mit           hereby+person      permission is hereby granted free of charge to any person obtaining a copy
mit           substantial        shall be included in all copies or substantial portions of the software
mpl-2.0       mpl                if a copy of the mpl was not distributed with this file
ofl           reserved+font      with reserved font names?
postgresql    hereby+agreement   without fee and without a written agreement is hereby granted
fsfap         royalty+medium     are permitted in any medium without royalty provided the copyright notice
public-domain blessing           in place of a legal notice here is a blessing
unlicense     unencumbered       this is free and unencumbered software released into the public domain
zlib          misrepresented     the origin of this software must not be misrepresented
"""

FAMILY_RULES = r"""
afl           academic+free      academic free license
agpl          affero|agpl        (gnu )?(affero (general public license|gpl)|agpl)
apache        apache             apache (software |public )?licensed?
apsl          apple+source       apple public source license
artistic      artistic+perl      perl (s )?artistic license
artistic      perl+itself        under the same terms as perl itself
beerware      beerware|ware      beer ?ware license
blueoak       oak+model          blue oak model license
cddl          cddl|distribution  cddl|common development and distribution license
cecill        cecill             cecill( license)?
cern-ohl      cern               cern (ohl|open hardware license)
cpal          attribution+common  common public attribution license
cpl           common+license     common public license
cpol          project+license    code project open license
curl          curl+license       curl license
elastic       elastic+license    elastic license
epl           eclipse            eclipse public license
etalab        ouverte            license ouverte( etalab)?
eupl          union|eupl         european union public license|eupl
freetype      freetype           freetype (project )?license
gfdl          gnu|gfdl           gnu free documentation license|gnu fdl|gfdl
gpl           gnu                gnu (general public license|public license|gpl)
gpl           gpl                under (the )?gpl|gpl licensed?
gpl           gnu+publique       license publique générale gnu
gpl           gnu+pública        licensia pública general (de )?gnu
hippocratic   hippocratic        hippocratic license
ipl           ibm                ibm public license
isc           isc                isc licensed?
lal           libre|art          license art libre|free art license
lgpl          gnu|lgpl           gnu (lesser|library) (general public license|gpl)|lgpl
libpng        libpng             libpng license
lppl          latex|lppl         latex project public license|lppl
mit           mit+licensed       mit licensed|licensed under (the )?mit
mit           license+mit|expat  (mit|expat|mit style) license
mit           lizenz             (der|die|unter) mit lizenz
mit           licensia|sous+mit  (licensia|sous license) mit
bsd           bsd                bsd (style |like )?licensed?
mpl           mozilla            mozilla public license
nasa          nasa               nasa open source agreement
ncsa          ncsa               (university of illinois )?ncsa (open source )?license
odbl          odbl|database      open database license|odbl
odc-by        odc|data+commons   open data commons attribution license|odc by
ofl           font+license       (sil )?open font license
ogl           government+license  open government license
openrail      openrail|rail      (creativeml |bigscience )?open ?rail( [mds])? license
openssl       openssl            openssl license
osl           software+open      open software license
pddl          pddl|dedication    public domain dedication and license|pddl
php           php+license        php license
postgresql    postgresql         postgresql license
python        python|psf         (python software foundation|psf) license
qpl           q+license          q public license
ruby          ruby+license       ruby (s )?license
sleepycat     sleepycat          sleepycat (public )?license
unicode       unicode+license    unicode (inc )?license( agreement)?
unlicense     unlicense          (the )?unlicense
vim           vim+license        vim license
w3c           w3c                w3c (software |document )(notice and )?license
wtfpl         wtfpl              wtfpl
x11           x11                (mit )?x11 license
zlib          zlib               zlib (libpng )?license
zpl           zope               zope public license
"""

HINT_RULES = r"""
all-rights-reserved  reserved      all rights (are )?reserved
all-rights-reserved  vorbehalten   alle rechte (sind |bleiben )?vorbehalten
all-rights-reserved  droits        tous droits r(é|e|É)serv(é|e|É)s
all-rights-reserved  derechos      todos los derechos (están )?reservados
all-rights-reserved  diritti       tutti i diritti (sono )?riservati
all-rights-reserved  direitos      todos os direitos reservados
all-rights-reserved  voorbehouden  alle rechten voorbehouden
copyright            copyright     copyright (c |© ?)?(19|20)\d\d
copyright            ©             © (19|20)\d\d
creative-commons     commons       creative commons
creative-commons     some+reserved  some rights reserved
crown-copyright      crown         crown copyright
no-machine-learning  train         (may|must|shall) not be used to train G(ai|models?)
no-machine-learning  mining        text and data mining G(reserved|prohibited)
no-redistribution    reproduced    no part of this \S+ may be reproduced
no-redistribution    redistributed  may not be (published broadcast rewritten or |copied or )?redistributed
no-redistribution    prohibited    unauthori[sz]ed (copying|reproduction|distribution) G(is )?(strictly )?prohibited
non-commercial       only+use      for (personal (and )?)?non ?commercial use only
proprietary          confidential  proprietary and confidential|confidential and proprietary
proprietary          user+license  end user license agreement
public-domain        domain        (released into|placed in|dedicated to|is in) the public domain
research-only        only+purposes  for (academic|research|educational) purposes only
"""

# Rule groups and the confidence assigned to their detections, from highest to lowest priority.
TIERS = (
    (NEGATION_RULES, 0.0),
    (TAG_RULES, 1.0),
    (URL_RULES, 0.97),
    (EXACT_NAME_RULES, 0.95),
    (LICENSE_TEXT_RULES, 0.9),
    (FAMILY_RULES, 0.8),
    (HINT_RULES, 0.4),
)

# Literal phrases reported at every occurrence, regardless of rule matches or suppression.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_CONFIDENCE = 0.5
