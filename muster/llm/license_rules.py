"""Signatures of licences, read as ordered rules.

Each line is ``label | keyword | pattern``.  Patterns see a text as lower-case
words with one space between them, so ``Apache-2.0`` reads ``apache 2 0``.  A
rule is only tried on texts that hold its keyword, a word of every text it matches.  In a pattern,
``#`` stands for an optional ``version`` or ``v`` before a number.
"""

from __future__ import annotations

from typing import NamedTuple

# Sentences that only the text of the licence, or its standard header, has.
CLAUSES = r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | noninfringement | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit-0 | hereby | permission is hereby granted free of charge .{0,300}to permit persons to whom the software is furnished to do so the software is provided
isc | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | endorse | neither the names? of .{1,120}may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause-clear | patent | no express or implied licenses to any party s patent rights are granted by this license
apache-2.0 | apache | licensed under the apache license#2(?: 0)? the license you may not use this file except in compliance with the license
apache-2.0 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable(?: except as stated in this section)? (?:copyright|patent) license
apache-1.1 | apache | this product includes software developed by the apache software foundation
gpl-1.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 1
gpl-2.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 2(?: of the license)? or at your option any later version
gpl-3.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 3(?: of the license)? or at your option any later version
gpl-2.0-only | gnu | under the terms of the gnu general public license(?:#2)? as published by the free software foundation(?: version 2)?(?! either)
gpl-2.0 | gnu | the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license
gpl-3.0 | gnu | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2.0-or-later | gnu | under the terms of the gnu library general public license as published by the free software foundation
lgpl-2.1-or-later | gnu | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0-or-later | gnu | under the terms of the gnu lesser general public license as published by the free software foundation either version 3
lgpl-3.0 | gnu | this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
agpl-3.0-or-later | affero | under the terms of the gnu affero general public license as published by the free software foundation either version 3
agpl-3.0 | affero | the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
epl-2.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license(?:#2 0)
epl-1.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license(?:#1 0)
cddl-1.0 | distribution | the contents of this file are subject to the terms of the common development and distribution license
cpl-1.0 | common | the accompanying program is provided under the terms of this common public license
ipl-1.0 | ibm | the accompanying program is provided under the terms of this ibm public license
boost-1.0 | boost | distributed under the boost software license#1 0
boost-1.0 | reproduce | to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng | misrepresented | the origin of this source code must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
postgresql | hereby | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
python-2.0 | psf | psf hereby grants licensee a nonexclusive royalty free world wide license
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
curl | hereby | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind express or implied .{0,200}third party rights
unicode | unicode | permission is hereby granted free of charge to any person obtaining a copy of (?:the )?unicode data files
ofl-1.1 | font | this font software is licensed under the sil open font license
ofl-1.1 | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
artistic-2.0 | modified | you are permitted to use the standard version and create and use modified versions for any purpose without restriction provided that you do not distribute the modified version
artistic-1.0 | package | the intent of this document is to state the conditions under which a package may be copied
afl-3.0 | academic | licensed under the academic free license version 3 0
osl-3.0 | licensed | licensed under the open software license version 3 0
ms-pl | governs | this license governs use of the accompanying software if you use the software you accept this license
nasa-1.3 | nasa | this software may be used reproduced and provided to others only as permitted under the terms of the agreement under which it was acquired from nasa
busl-1.1 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
elastic-2.0 | hosted | you may not provide the software to third parties as a hosted or managed service
sspl-1.0 | service | if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available
commons-clause | sell | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
json | evil | the software shall be used for good not evil
cc0-1.0 | waives | hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc-public-license | exercising | by exercising the licensed rights (?:defined below )?you accept and agree to be bound by the terms and conditions of this creative commons
odbl-1.0 | database | this .{1,60}is made available under the open database license
odc-by-1.0 | attribution | this .{1,60}is made available under the open data commons attribution license
pddl-1.0 | dedication | this .{1,60}is made available under the public domain dedication and license
openrail | restrictions | use based restrictions as referenced in paragraph 5 (?:must|shall) be included as an enforceable provision
llama-community | worldwide | a non exclusive worldwide non transferable and royalty free limited license under meta s intellectual property
all-rights-reserved | reproduced | no part of this (?:publication|book|work) may be reproduced(?: distributed)? (?:stored|or transmitted|in any form)
"""

# Statements that something is under a licence, with its version or its conditions.
GRANTS = r"""
apache-2.0 | apache | apache(?: software)? license#2(?: 0)?
apache-1.1 | apache | apache(?: software)? license#1 1
apache-1.0 | apache | apache(?: software)? license#1 0
gpl-1.0 | gnu | gnu general public license#1(?: 0)?
gpl-2.0 | gnu | gnu general public license#2(?: 0)?
gpl-3.0 | gnu | gnu general public license#3(?: 0)?
gpl-2.0-or-later | gnu | gnu general public license#2(?: 0)? or (?:any )?later
gpl-3.0-or-later | gnu | gnu general public license#3(?: 0)? or (?:any )?later
gpl-2.0 | gpl | (?:gnu )?gpl#2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl#3(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-3.0 | gplv3 | (?:gnu )?gplv3
lgpl-2.0 | gnu | gnu library general public license#2(?: 0)?
lgpl-2.1 | gnu | gnu lesser general public license#2 1
lgpl-3.0 | gnu | gnu lesser general public license#3(?: 0)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl#2 1
lgpl-3.0 | lgpl | (?:gnu )?lgpl#3(?: 0)?
lgpl-3.0 | lgplv3 | (?:gnu )?lgplv3
agpl-3.0 | affero | (?:gnu )?affero general public license#3(?: 0)?
agpl-3.0 | agpl | (?:gnu )?agpl#3(?: 0)?
agpl-3.0 | agplv3 | (?:gnu )?agplv3
gfdl-1.1 | documentation | gnu free documentation license#1 1
gfdl-1.2 | documentation | gnu free documentation license#1 2
gfdl-1.3 | documentation | gnu free documentation license#1 3
mpl-1.1 | mozilla | mozilla public license#1 1
mpl-2.0 | mozilla | mozilla public license#2(?: 0)?
epl-1.0 | eclipse | eclipse public license#1(?: 0)?
epl-2.0 | eclipse | eclipse public license#2(?: 0)?
eupl-1.1 | european | european union public licen[cs]e#1 1
eupl-1.2 | european | european union public licen[cs]e#1 2
cddl-1.0 | cddl | cddl#1(?: 0)?
cddl-1.1 | cddl | cddl#1 1
cecill-2.1 | cecill | cecill#2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
ofl-1.1 | sil | sil open font license#1 1
artistic-1.0 | artistic | artistic license#1(?: 0)?
artistic-2.0 | artistic | artistic license#2(?: 0)?
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?
bsd-4-clause | bsd | (?:original bsd|old bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: license)?
0bsd | bsd | (?:zero clause bsd|bsd zero clause|bsd 0 clause)(?: license)?
boost-1.0 | boost | boost software license#1(?: 0)?
python-2.0 | python | python software foundation license#2(?: 0)?
php-3.01 | php | php license#3 01
zpl-2.1 | zope | zope public license#2 1
lppl-1.3c | latex | latex project public license#1 3c?
ncsa | ncsa | university of illinois(?: ncsa)? open source license
upl-1.0 | permissive | universal permissive license#1(?: 0)?
blueoak-1.0.0 | oak | blue oak model license(?:#1 0 0)?
busl-1.1 | business | business source license#1 1
elastic-2.0 | elastic | elastic license#2(?: 0)?
sspl-1.0 | server | server side public license#1(?: 0)?
ogl-uk-3.0 | government | open government licen[cs]e#3(?: 0)?
ogl-uk-2.0 | government | open government licen[cs]e#2(?: 0)?
ogl-uk-1.0 | government | open government licen[cs]e#1(?: 0)?
etalab-2.0 | etalab | (?:licence ouverte )?etalab#2(?: 0)?
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung#2 0
dl-de-zero-2.0 | datenlizenz | datenlizenz deutschland zero#2 0
cc-by-1.0 | cc | cc by 1 0
cc-by-2.0 | cc | cc by 2 0
cc-by-2.5 | cc | cc by 2 5
cc-by-3.0 | cc | cc by 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-4.0 | creative | creative commons attribution#4 0(?: international)?
cc-by-3.0 | creative | creative commons attribution#3 0(?: unported)?
cc-by-sa-4.0 | creative | creative commons attribution share ?alike#4 0(?: international)?
cc-by-sa-3.0 | creative | creative commons attribution share ?alike#3 0(?: unported)?
cc-by-nc-4.0 | creative | creative commons attribution non ?commercial#4 0(?: international)?
cc-by-nd-4.0 | creative | creative commons attribution no ?deriv(?:ative)?s#4 0(?: international)?
cc-by-nc-sa-4.0 | creative | creative commons attribution non ?commercial share ?alike#4 0(?: international)?
cc-by-nc-nd-4.0 | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s#4 0(?: international)?
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: license)?
llama-community | llama | llama(?: \d){0,2} community license(?: agreement)?
all-rights-reserved | reserved | (?:copyright|c) .{1,80}all rights reserved
"""

# Names of licences without a version.
NAMES = r"""
gpl | general | gnu general public license
apache | apache | apache license
cc-by | cc | cc by
mit | license | mit license
gpl | gpl | (?:gnu )?gpl
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | lgpl | (?:gnu )?lgpl
agpl | affero | (?:gnu )?affero general public license
agpl | agpl | (?:gnu )?agpl
gfdl | gfdl | (?:gnu )?gfdl
gfdl | documentation | gnu free documentation license
mit | expat | expat license
mit | x11 | x11 license
bsd | bsd | bsd(?: style)? license
isc | isc | isc license
mpl | mozilla | mozilla public license
epl | eclipse | eclipse public license
eupl | eupl | eupl
cddl | distribution | common development and distribution license
ofl | font | (?:sil )?open font license
boost-1.0 | boost | boost(?: software)? license
zlib | zlib | zlib(?: libpng)? license
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
artistic | artistic | artistic license
postgresql | postgresql | postgresql licen[cs]e
cc-by-sa | cc | cc by sa
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-nd | cc | cc by nc nd
cc-by-sa | creative | creative commons attribution share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
creative-commons | creative | creative commons(?: licen[cs]e)?
odbl | database | open database license
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
all-rights-reserved | reserved | all rights reserved
"""

# The names that every scan reports, whatever else covers them.
PLAIN_NAMES = 4


class Rule(NamedTuple):
    """A signature; of two that cover the same words, the one of the lower ``tier`` and ``place`` stays."""

    place: int
    tier: int
    label: str
    keyword: str
    pattern: str


def license_rules() -> list[Rule]:
    """All rules in order: declared identifiers, clauses, grants, names.

    Every label that the tables name also gives a rule for its declared
    identifier, as in ``SPDX-License-Identifier: MIT``.
    """
    tiers = [[tuple(part.strip() for part in line.split(" | ")) for line in table.strip().splitlines()]
             for table in (CLAUSES, GRANTS, NAMES)]
    labels = sorted({label for tier in tiers for label, _, _ in tier}, key=lambda label: (-len(label), label))
    declared = [(label, "spdx", "spdx license identifier " + label.replace("-", " ").replace(".", " ")) for label in labels]
    rows = [(tier, *rule) for tier, rules in enumerate([declared, *tiers]) for rule in rules]
    return [Rule(place, tier, label, keyword, pattern.replace("#", "(?: version| ver| v)? v?"))
            for place, (tier, label, keyword, pattern) in enumerate(rows)]
