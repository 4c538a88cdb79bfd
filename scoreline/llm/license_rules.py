"""Ordered signatures of licences and ownership notices.

A block starts with its label. Each rule has a rank, a keyword and a regular
expression over a text's lower-case words, which are parted by single spaces. Rank 1
is wording that only the licence itself or a grant under it has, rank 2 a name with
its version or a registered identifier, rank 3 a name that may be used in passing.
One of the keywords, parted by |, is a word of every text that the expression can match.
"""

RULES = r"""
mit
1 hereby permission is hereby granted free of charge to any person obtaining a copy of this software
1 sublicense to use copy modify merge publish distribute sublicense and or sell copies of the software
1 noninfringement merchantability fitness for a particular purpose and noninfringement in no event shall the authors
1 mit (?:is |are )?(?:licensed|released|distributed|available) under the (?:terms of the )?mit licen[cs]e
2 spdx spdx license identifier mit
2 opensource opensource org licenses mit(?: license)?(?: php)?
3 mit (?:the )?mit licen[cs]e
3 expat expat licen[cs]e
mit-0
1 mit mit no attribution
2 spdx spdx license identifier mit 0
apache
1 apache licensed under the apache licen[cs]e version 2 0
1 apache licensed to the apache software foundation asf under one or more contributor
1 compliance you may not use this file except in compliance with the licen[cs]e
1 apache terms and conditions for use reproduction and distribution apache licen[cs]e
2 apache apache licen[cs]e (?:version |v )?2(?: 0)?
2 apache apache licen[cs]e (?:version |v )?1 [01]
2 spdx spdx license identifier apache [12] [01]
2 apache apache org licenses license 2 0(?: txt| html)?
2 apache apache software licen[cs]e(?: version)?(?: [12] [01])?
3 apache (?:the )?apache licen[cs]e
3 asl|asl2 asl ?2(?: 0)?
gpl
1 redistribute you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
1 gnu you should have received a copy of the gnu general public licen[cs]e
1 gnu (?:licensed|released|distributed) under the (?:terms of the )?gnu general public licen[cs]e
2 gnu gnu general public licen[cs]e (?:as published by the free software foundation )?(?:version |v )?[123](?: 0)?
2 gnu gnu org licenses gpl(?: [23] 0)?(?: txt| html)?
2 spdx spdx license identifier gpl [123] 0(?: only| or later)?
2 gpl|gpl1|gpl2|gpl3|gplv1|gplv2|gplv3 gpl ?v?[123](?: 0)?(?: only| or later)?
3 general (?:gnu )?general public licen[cs]e
3 gpl gnu gpl
lgpl
1 lesser under the terms of the gnu (?:lesser|library) general public licen[cs]e
1 lesser you should have received a copy of the gnu lesser general public licen[cs]e
2 lesser gnu lesser general public licen[cs]e (?:version |v )?[23](?: [01])?
2 library gnu library general public licen[cs]e (?:version |v )?2(?: 0)?
2 spdx spdx license identifier lgpl [23] [01](?: only| or later)?
2 lgpl|lgpl2|lgpl3|lgplv2|lgplv3 lgpl ?v?[23](?: [01])?(?: only| or later)?
2 lgpl gnu org licenses lgpl(?: [23] [01])?
3 lesser (?:gnu )?lesser general public licen[cs]e
3 library (?:gnu )?library general public licen[cs]e
agpl
1 affero under the terms of the gnu affero general public licen[cs]e
1 affero you should have received a copy of the gnu affero general public licen[cs]e
2 affero affero general public licen[cs]e (?:version |v )?[13](?: 0)?
2 spdx spdx license identifier agpl [13] 0(?: only| or later)?
2 agpl|agpl3|agplv3 agpl ?v?3(?: 0)?(?: only| or later)?
3 affero (?:gnu )?affero general public licen[cs]e
gfdl
1 documentation permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e
2 gfdl gfdl ?v?1 [123](?: only| or later)?
3 documentation (?:gnu )?free documentation licen[cs]e
bsd
1 redistribution redistribution and use in source and binary forms with or without modification are permitted
1 redistributions redistributions of source code must retain the above copyright notice
1 redistributions redistributions in binary form must reproduce the above copyright notice
1 endorse may be used to endorse or promote products derived from this software
1 advertising all advertising materials mentioning features or use of this software must display
2 spdx spdx license identifier bsd [0234] clause(?: clear| patent)?
2 bsd (?:the )?(?:bsd [0234] clause|[0234] clause bsd)(?: licen[cs]e)?
2 bsd (?:new|modified|revised|simplified|original) bsd licen[cs]e
2 freebsd freebsd licen[cs]e
3 bsd (?:the )?bsd(?: style)? licen[cs]e
isc
1 permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
2 spdx spdx license identifier isc
3 isc (?:the )?isc licen[cs]e
mpl
1 mozilla this source code form is subject to the terms of the mozilla public licen[cs]e
1 mpl if a copy of the mpl was not distributed with this file
2 mozilla mozilla public licen[cs]e (?:version |v )?[12] [01]
2 mozilla mozilla org mpl(?: 2 0)?
2 spdx spdx license identifier mpl [12] [01]
2 mpl|mpl1|mpl2|mplv1|mplv2 mpl ?v?[12] [01]
3 mozilla mozilla public licen[cs]e
epl
1 eclipse this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e
2 eclipse eclipse public licen[cs]e (?:version |v )?[12] 0
2 eclipse eclipse org legal epl(?: v)?[12]0
2 spdx spdx license identifier epl [12] 0
3 eclipse eclipse public licen[cs]e
edl
2 eclipse eclipse distribution licen[cs]e(?: v ?1 0)?
cddl
1 development subject to the terms of the common development and distribution licen[cs]e
2 spdx spdx license identifier cddl 1 [01]
2 cddl|cddl1 cddl ?(?:version |v )?1 [01]
3 development common development and distribution licen[cs]e
cpl
2 common common public licen[cs]e (?:version |v )?1 0
3 common common public licen[cs]e
eupl
1 eupl licensed under the eupl
2 european european union public licen[cs]e (?:version |v ?)?1 [012]
2 spdx spdx license identifier eupl 1 [012]
2 eupl|eupl0|eupl1|eupl2|euplv0|euplv1|euplv2 eupl ?v?1 [012]
3 european european union public licen[cs]e
osl
2 open open software licen[cs]e (?:version |v ?)?[123] [01]
2 spdx spdx license identifier osl [123] [01]
afl
2 academic academic free licen[cs]e(?: version| v)?(?: [123] [012])?
2 spdx spdx license identifier afl [123] [012]
artistic
1 artistic you may distribute (?:this|it) under the (?:terms of the )?artistic licen[cs]e
2 artistic artistic licen[cs]e (?:version |v )?[12] 0
2 spdx spdx license identifier artistic [12] 0
3 artistic (?:perl )?artistic licen[cs]e
perl
1 perl under the same terms as perl itself
python
1 python python software foundation licen[cs]e agreement
2 python python software foundation licen[cs]e(?: version)?(?: 2)?
2 spdx spdx license identifier (?:psf|python) 2(?: 0)?
3 python python licen[cs]e
ruby
3 ruby ruby licen[cs]e
php
2 php php licen[cs]e (?:version |v )?[23] [01]1?
3 php php licen[cs]e
zlib
1 altered altered source versions must be plainly marked as such
1 misrepresented the origin of this software must not be misrepresented
2 spdx spdx license identifier zlib
3 zlib zlib(?: libpng)? licen[cs]e
libpng
3 libpng libpng licen[cs]e
boost
1 boost distributed under the boost software licen[cs]e
2 boost boost software licen[cs]e (?:version |v )?1 0
2 spdx spdx license identifier bsl 1 0
3 boost boost(?: software)? licen[cs]e
busl
1 change change date .{0,40}change licen[cs]e
2 business business source licen[cs]e(?: 1 1)?
2 spdx spdx license identifier busl 1 1
sspl
2 server server side public licen[cs]e(?: version| v)?(?: 1)?
2 spdx spdx license identifier sspl 1 0
elastic
2 elastic elastic licen[cs]e(?: 2 0| v2)?
commons-clause
1 commons the software is provided to you by the licensor under the licen[cs]e .{0,60}commons clause
3 commons commons clause
unlicense
1 unencumbered this is free and unencumbered software released into the public domain
2 spdx spdx license identifier unlicense
2 unlicense unlicense org
3 unlicense (?:the )?unlicense
wtfpl
2 wtfpl (?:the )?wtfpl(?: v?2)?
beerware
2 beer|beerware beer ?ware licen[cs]e
public-domain
1 domain (?:released|placed|dedicated) (?:in|into|to) the public domain
1 copyright the author disclaims copyright to this source code
3 domain public domain
cc0
1 deed the person who associated a work with this deed has dedicated the work to the public domain
2 cc0 cc0 1 0(?: universal)?
2 zero creativecommons org publicdomain zero 1 0
2 spdx spdx license identifier cc0 1 0
3 cc0 cc0
cc-by
1 commons licensed under a creative commons attribution (?:[1234] [05] )?(?:international |unported |generic )?licen[cs]e
2 commons creative commons attribution (?:licen[cs]e )?[1234] [05](?: international| unported| generic)?
2 creativecommons creativecommons org licenses by [1234] [05]
2 spdx spdx license identifier cc by [1234] [05]
2 cc cc by [1234] [05]
3 cc cc by
cc-by-sa
1 commons licensed under a creative commons attribution share ?alike
2 commons creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
2 creativecommons creativecommons org licenses by sa [1234] [05]
2 cc cc by sa(?: [1234] [05])?
cc-by-nd
2 commons creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?
2 creativecommons creativecommons org licenses by nd [1234] [05]
2 cc cc by nd(?: [1234] [05])?
cc-by-nc
1 commons licensed under a creative commons attribution non ?commercial
2 commons creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
2 creativecommons creativecommons org licenses by nc [1234] [05]
2 cc cc by nc(?: [1234] [05])?
cc-by-nc-sa
2 commons creative commons attribution non ?commercial share ?alike(?: [1234] [05])?
2 creativecommons creativecommons org licenses by nc sa [1234] [05]
2 cc cc by nc sa(?: [1234] [05])?
cc-by-nc-nd
2 commons creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1234] [05])?
2 creativecommons creativecommons org licenses by nc nd [1234] [05]
2 cc cc by nc nd(?: [1234] [05])?
creative-commons
1 commons some rights reserved .{0,40}creative commons
3 commons creative commons(?: public)? licen[cs]e
3 commons creative commons
odbl
1 database made available under the open database licen[cs]e
2 spdx spdx license identifier odbl 1 0
2 odbl odbl(?: v?1 0)?
3 database open database licen[cs]e
odc-by
2 commons open data commons attribution licen[cs]e(?: v?1 0)?
pddl
2 domain public domain dedication and licen[cs]e
ogl
1 government contains public sector information licensed under the open government licen[cs]e
2 government open government licen[cs]e(?: version| v)?(?: ?[123](?: 0)?)?
etalab
2 etalab (?:licence ouverte )?etalab(?: 2 0)?
datenlizenz
2 datenlizenz datenlizenz deutschland(?: zero| namensnennung)?(?: version)?(?: 2 0)?
ofl
1 font this font software is licensed under the sil open font licen[cs]e
2 font sil open font licen[cs]e(?: version)?(?: 1 [01])?
2 spdx spdx license identifier ofl 1 [01]
3 font open font licen[cs]e
bitstream-vera
2 bitstream bitstream vera fonts? copyright
openssl
1 openssl this product includes software developed by the openssl project
3 openssl openssl licen[cs]e
curl
3 curl curl licen[cs]e
ms-pl
2 microsoft microsoft public licen[cs]e
2 spdx spdx license identifier ms pl
ms-rl
2 microsoft microsoft reciprocal licen[cs]e
apple
2 apple apple public source licen[cs]e(?: version)?(?: [12] [01])?
ibm
2 ibm ibm public licen[cs]e(?: version)?(?: 1 0)?
intel
2 intel intel open source licen[cs]e
nvidia
2 nvidia nvidia (?:source code|software) licen[cs]e
upl
2 universal universal permissive licen[cs]e(?: v)?(?: 1 0)?
unicode
2 unicode unicode(?: data files and software)? licen[cs]e(?: v3)?
w3c
2 w3c w3c software(?: and document)?(?: notice and)? licen[cs]e
vim
3 vim vim licen[cs]e
tex
2 latex latex project public licen[cs]e(?: 1 3[abc]?)?
ncsa
2 illinois university of illinois(?: ncsa)? open source licen[cs]e
postgresql
3 postgresql postgresql licen[cs]e
blue-oak
2 blue blue oak model licen[cs]e(?: 1 0 0)?
mulan
2 mulan mulan (?:psl|permissive software licen[cs]e)(?: v2)?
cecill
2 cecill cecill(?: [bc])?(?: v?[12] [01])?
qpl
2 public q public licen[cs]e(?: 1 0)?
sleepycat
3 sleepycat sleepycat licen[cs]e
openrail
1 restrictions use based restrictions .{0,60}attachment a
2 openrail (?:creativeml |bigscience |bigcode )?openrail(?: m| plus plus m)?
llama
2 llama llama [234](?: [123])? community licen[cs]e(?: agreement)?
gemma
2 gemma gemma terms of use
all-rights-reserved
1 reserved copyright (?:c )?[12][0-9]{3} .{0,80}all rights reserved
3 reserved all rights reserved
proprietary
1 confidential proprietary and confidential
1 prohibited unauthorized (?:copying|reproduction|distribution)(?: or (?:copying|reproduction|distribution))? (?:of this file )?.{0,40}strictly prohibited
1 written without the (?:express |prior )*written (?:permission|consent) of
2 agreement end user licen[cs]e agreement
3 commercial commercial licen[cs]e
non-commercial
1 commercial|noncommercial for non ?commercial (?:use|purposes|research)(?: purposes)? only
1 only for (?:academic|research|educational) (?:use|purposes) only
copyright
2 copyright copyright (?:c )?[12][0-9]{3}(?: [12][0-9]{3})?
3 copyright copyright notice
3 licensed|licenced licen[cs]ed under
"""
