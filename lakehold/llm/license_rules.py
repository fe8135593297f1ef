"""Licence signatures, as regular expressions over normalised words.

A text is normalised to its lower-case words with one blank between them
(``Apache-2.0`` reads ``apache 2 0``). Every licence gives four rules, most
specific first: its SPDX tag, a grant ("licensed under ..."), its address and
its plain name. Common licences are also known by their own wording, which goes
before all of these. A rule is tried only on texts that hold its keyword.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    priority: int  # lower wins
    label: str
    kind: str
    keyword: str
    pattern: str
    score: float


LICEN = "licen[cs]e"
V = "(?:v|version )?"

#: label, keyword of its names, names, SPDX words, words of its address
LICENSES = (
    ("apache-2.0", "apache", rf"apache (?:software )?{LICEN} (?:{V}2(?: 0)?)|apache 2(?: 0)? {LICEN}", r"apache 2 0", r"apache org licen[cs]es license 2 0"),
    ("apache-1.1", "apache", rf"apache (?:software )?{LICEN} {V}1 1", r"apache 1 1", r"apache org licen[cs]es license 1 1"),
    ("apache", "apache", rf"apache (?:software |public )?{LICEN}", r"apache", r"apache org licen[cs]es"),
    ("mit-0", "mit", rf"mit no attribution(?: {LICEN})?", r"mit 0", r"opensource org licen[cs]es mit 0"),
    ("mit", "mit", rf"mit {LICEN}", r"mit", r"opensource org licen[cs]es mit"),
    ("mit", "expat", rf"expat {LICEN}", r"expat", r"directory fsf org wiki license expat"),
    ("mit", "x11", rf"x11 {LICEN}", r"x11", r"spdx org licen[cs]es x11"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public {LICEN}(?: {V}3(?: 0)?)?", r"agpl 3 0(?: only| or later)?", r"gnu org licen[cs]es agpl(?: 3 0)?"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public {LICEN} {V}3(?: 0)?", r"lgpl 3 0(?: only| or later)?", r"gnu org licen[cs]es lgpl 3 0"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public {LICEN} {V}2 1", r"lgpl 2 1(?: only| or later)?", r"gnu org licen[cs]es (?:old licen[cs]es )?lgpl 2 1"),
    ("lgpl", "general public", rf"(?:gnu )?(?:lesser|library) general public {LICEN}", r"lgpl(?: 2 0)?(?: only| or later)?", r"gnu org licen[cs]es lgpl"),
    ("gpl-3.0", "general public", rf"(?:gnu )?general public {LICEN} {V}3(?: 0)?", r"gpl 3 0(?: only| or later)?", r"gnu org licen[cs]es gpl 3 0"),
    ("gpl-2.0", "general public", rf"(?:gnu )?general public {LICEN} {V}2(?: 0)?", r"gpl 2 0(?: only| or later)?", r"gnu org licen[cs]es (?:old licen[cs]es )?gpl 2 0"),
    ("gpl", "general public", rf"(?:gnu )?general public {LICEN}", r"gpl(?: 1 0)?(?: only| or later)?", r"gnu org licen[cs]es gpl"),
    ("gfdl", "free documentation", rf"(?:gnu )?free documentation {LICEN}(?: {V}1(?: [123])?)?", r"gfdl 1 [123](?: only| or later)?", r"gnu org licen[cs]es fdl(?: 1 [123])?"),
    ("bsd-2-clause", "bsd", rf"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: {LICEN})?", r"bsd 2 clause", r"opensource org licen[cs]es bsd 2 clause"),
    ("bsd-3-clause", "bsd", rf"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|revised bsd|modified bsd)(?: {LICEN})?", r"bsd 3 clause", r"opensource org licen[cs]es bsd 3 clause"),
    ("bsd-4-clause", "bsd", rf"(?:bsd 4 clause|4 clause bsd|original bsd)(?: {LICEN})?", r"bsd 4 clause", r"spdx org licen[cs]es bsd 4 clause"),
    ("0bsd", "bsd", rf"(?:0bsd|zero clause bsd)(?: {LICEN})?", r"0bsd", r"opensource org licen[cs]es 0bsd"),
    ("bsd", "bsd", rf"bsd(?: style)? {LICEN}", r"bsd", r"opensource org licen[cs]es bsd"),
    ("isc", "isc", rf"isc {LICEN}", r"isc", r"opensource org licen[cs]es isc"),
    ("mpl-2.0", "mozilla", rf"mozilla public {LICEN} {V}2(?: 0)?", r"mpl 2 0", r"mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla", rf"mozilla public {LICEN} {V}1(?: [01])?", r"mpl 1 [01]", r"mozilla org mpl 1 [01]"),
    ("mpl", "mozilla", rf"mozilla public {LICEN}", r"mpl", r"mozilla org mpl"),
    ("epl-2.0", "eclipse", rf"eclipse public {LICEN} {V}2(?: 0)?", r"epl 2 0", r"eclipse org legal epl 2 0"),
    ("epl-1.0", "eclipse", rf"eclipse public {LICEN}(?: {V}1(?: 0)?)?", r"epl 1 0", r"eclipse org legal epl v10"),
    ("edl-1.0", "eclipse", rf"eclipse distribution {LICEN}(?: {V}1(?: 0)?)?", r"edl 1 0", r"eclipse org org documents edl v10"),
    ("cddl", "common development", rf"common development and distribution {LICEN}(?: {V}1(?: [01])?)?", r"cddl 1 [01]", r"opensource org licen[cs]es cddl1?"),
    ("cpl-1.0", "common public", rf"common public {LICEN}(?: {V}1(?: 0)?)?", r"cpl 1 0", r"opensource org licen[cs]es cpl1 0"),
    ("ipl-1.0", "ibm", rf"ibm public {LICEN}(?: {V}1(?: 0)?)?", r"ipl 1 0", r"opensource org licen[cs]es ibmpl"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0", r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("cc-by-nc-nd", "noncommercial", r"(?:creative commons )?attribution noncommercial noderiv(?:s|atives)(?: [1-4] [05])?", r"cc by nc nd [1-4] [05]", r"creativecommons org licen[cs]es by nc nd"),
    ("cc-by-nc-sa", "noncommercial", r"(?:creative commons )?attribution noncommercial share ?alike(?: [1-4] [05])?", r"cc by nc sa [1-4] [05]", r"creativecommons org licen[cs]es by nc sa"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial(?: [1-4] [05])?", r"cc by nc [1-4] [05]", r"creativecommons org licen[cs]es by nc"),
    ("cc-by-nd", "attribution", r"(?:creative commons )?attribution noderiv(?:s|atives)(?: [1-4] [05])?", r"cc by nd [1-4] [05]", r"creativecommons org licen[cs]es by nd"),
    ("cc-by-sa", "attribution", r"(?:creative commons )?attribution share ?alike(?: [1-4] [05])?", r"cc by sa [1-4] [05]", r"creativecommons org licen[cs]es by sa"),
    ("cc-by", "attribution", r"creative commons attribution(?: [1-4] [05])?", r"cc by [1-4] [05]", r"creativecommons org licen[cs]es by"),
    ("creative-commons", "creative commons", rf"creative commons(?: public)? {LICEN}", r"cc", r"creativecommons org licen[cs]es"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense", r"unlicense org"),
    ("wtfpl", "what the", rf"do what the \w+ you want to public {LICEN}", r"wtfpl", r"wtfpl net"),
    ("zlib", "zlib", rf"zlib(?: libpng)? {LICEN}", r"zlib", r"opensource org licen[cs]es zlib"),
    ("bsl-1.0", "boost", rf"boost software {LICEN}(?: {V}1(?: 0)?)?", r"bsl 1 0", r"boost org license 1 0"),
    ("busl-1.1", "business source", rf"business source {LICEN}(?: {V}1(?: [01])?)?", r"busl 1 1", r"mariadb com bsl11"),
    ("sspl-1.0", "server side", rf"server side public {LICEN}(?: {V}1(?: 0)?)?", r"sspl 1 0", r"mongodb com licensing server side public license"),
    ("elastic-2.0", "elastic", rf"elastic {LICEN}(?: {V}2(?: 0)?)?", r"elastic 2 0", r"elastic co licensing elastic license"),
    ("artistic-2.0", "artistic", rf"artistic {LICEN} {V}2(?: 0)?", r"artistic 2 0", r"opensource org licen[cs]es artistic(?: license)? 2 0"),
    ("artistic-1.0", "artistic", rf"(?:clarified )?artistic {LICEN}(?: {V}1(?: 0)?)?", r"artistic 1 0(?: perl)?", r"opensource org licen[cs]es artistic"),
    ("python-2.0", "python", rf"python(?: software foundation)? {LICEN}(?: {V}2(?: 0)?)?", r"(?:python|psf) 2 0", r"python org(?: psf)? license"),
    ("php-3.01", "php", rf"php {LICEN}(?: {V}3(?: 0[01]?)?)?", r"php 3 0[01]?", r"php net license"),
    ("ruby", "ruby", rf"ruby(?: s)? {LICEN}", r"ruby", r"ruby lang org en about license"),
    ("openssl", "openssl", rf"openssl {LICEN}", r"openssl", r"openssl org source license"),
    ("postgresql", "postgresql", rf"postgresql {LICEN}", r"postgresql", r"postgresql org about licen[cs]e"),
    ("vim", "vim", rf"vim {LICEN}", r"vim", r"vimhelp org uganda"),
    ("eupl", "european union", rf"european union public {LICEN}(?: {V}1(?: [012])?)?", r"eupl 1 [012]", r"joinup ec europa eu \w+ eupl"),
    ("cecill", "cecill", rf"cecill(?: [bc])?(?: free software)?(?: {LICEN})?(?: agreement)?", r"cecill (?:[12] [01]|b|c)", r"cecill info licences"),
    ("ofl-1.1", "open font", rf"(?:sil )?open font {LICEN}(?: {V}1(?: 1)?)?", r"ofl 1 [01](?: no)?(?: rfn)?", r"scripts sil org ofl"),
    ("odbl-1.0", "open database", rf"(?:odc )?open database {LICEN}(?: {V}1(?: 0)?)?", r"odbl 1 0", r"opendatacommons org licen[cs]es odbl"),
    ("odc-by-1.0", "open data commons", rf"open data commons attribution {LICEN}(?: {V}1(?: 0)?)?", r"odc by 1 0", r"opendatacommons org licen[cs]es by"),
    ("pddl-1.0", "public domain dedication", rf"public domain dedication and {LICEN}(?: {V}1(?: 0)?)?", r"pddl 1 0", r"opendatacommons org licen[cs]es pddl"),
    ("ogl-uk", "open government", rf"open government {LICEN}(?: {V}[123](?: 0)?)?", r"ogl uk [123] 0", r"nationalarchives gov uk doc open government licence"),
    ("cdla-permissive", "data license agreement", rf"community data {LICEN} agreement permissive(?: {V}[12](?: 0)?)?", r"cdla permissive [12] 0", r"cdla (?:dev|io) permissive"),
    ("cdla-sharing", "data license agreement", rf"community data {LICEN} agreement sharing(?: {V}1(?: 0)?)?", r"cdla sharing 1 0", r"cdla (?:dev|io) sharing"),
    ("openrail", "rail", rf"(?:creativeml |bigscience )?(?:open )?(?:bloom )?rail(?: [dams])*(?: {LICEN})", r"(?:creativeml )?openrail(?: m)?", r"huggingface co spaces \w+ license"),
    ("ms-pl", "microsoft", rf"microsoft public {LICEN}", r"ms pl", r"opensource org licen[cs]es ms pl"),
    ("ms-rl", "microsoft", rf"microsoft reciprocal {LICEN}", r"ms rl", r"opensource org licen[cs]es ms rl"),
    ("ncsa", "ncsa", rf"(?:university of illinois )?ncsa(?: open source)? {LICEN}", r"ncsa", r"opensource org licen[cs]es ncsa"),
    ("afl-3.0", "academic free", rf"academic free {LICEN}(?: {V}[123](?: [01])?)?", r"afl [123] [01]", r"opensource org licen[cs]es afl 3 0"),
    ("osl-3.0", "open software", rf"open software {LICEN}(?: {V}[123](?: [01])?)?", r"osl [123] [01]", r"opensource org licen[cs]es osl 3 0"),
    ("upl-1.0", "universal permissive", rf"universal permissive {LICEN}(?: {V}1(?: 0)?)?", r"upl 1 0", r"opensource org licen[cs]es upl"),
    ("mulan-2.0", "mulan", rf"mulan(?: psl)? (?:permissive software )?{LICEN}(?: {V}[12](?: 0)?)?", r"mulanpsl [12] 0", r"license coscl org cn mulanpsl[12]?"),
    ("public-domain", "public domain", r"(?:released |placed |dedicated )?(?:in |into |to )?the public domain", r"public domain", r"creativecommons org publicdomain mark"),
    ("proprietary", "all rights", r"all rights reserved", r"licenseref proprietary", r"all rights reserved worldwide"),
)

#: Before a licence's wording, this belongs to the copyright line and reserves nothing.
RESERVED = r"(?:all rights reserved (?:[^ ]+ ){0,12}?)?"
BSD = "redistribution and use in source and binary forms"
MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
#: label, keyword, wording. Of those that match the same words, the first wins.
WORDINGS = (
    ("bsd-4-clause", BSD, rf"{BSD} .{{0,700}}?all advertising materials mentioning .{{0,700}}?this software is provided by"),
    ("bsd-3-clause", BSD, rf"{BSD} .{{0,700}}?(?:neither the names? of|may not be used to endorse) .{{0,400}}?this software is provided by"),
    ("bsd-2-clause", BSD, rf"{BSD} .{{0,700}}?this software is provided by"),
    ("bsd", BSD, BSD),
    ("ncsa", MIT, rf"{MIT} .{{0,100}}?to deal with the software without restriction"),
    ("mit-0", MIT, rf"{MIT} .{{0,350}}?furnished to do so the software is provided as is"),
    ("mit", MIT, MIT),
    ("isc", "with or without fee is hereby granted", rf"{ISC} provided that the above copyright notice"),
    ("0bsd", "with or without fee is hereby granted", rf"{ISC} the software is provided as is"),
    ("zlib", "any express or implied warranty in no event", "this software is provided as is without any express or implied warranty in no event will the authors? be held liable"),
    ("bsl-1.0", "any person or organization obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("postgresql", "without a written agreement is hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "terms and conditions for use reproduction", "terms and conditions for use reproduction and distribution 1 definitions license shall mean"),
)


def license_rules() -> list[Rule]:
    """All rules in order of priority: wordings, tags, grants, addresses, then plain names."""
    grant = rf"(?:licen[cs]ed|distributed|released|available|published) under (?:the )?(?:terms of )?(?:the )?"
    kinds = (
        ("tag", 1.0, lambda x: ("spdx", f"spdx license identifier (?:{x[3]})")),
        ("grant", 0.95, lambda x: (x[1], f"{grant}(?:{x[2]})")),
        ("address", 0.9, lambda x: (x[4].split(" ")[0], f"(?:{x[4]})")),
        ("name", 0.7, lambda x: (x[1], f"(?:{x[2]})")),
    )
    rules = [Rule(i, label, "text", keyword, f"{RESERVED}(?:{wording})", 0.95) for i, (label, keyword, wording) in enumerate(WORDINGS)]
    for kind, score, of in kinds:
        for x in LICENSES:
            keyword, pattern = of(x)
            rules.append(Rule(len(rules), x[0], kind, keyword, pattern, score))
    return rules
