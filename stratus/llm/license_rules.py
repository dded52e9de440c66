"""Signature rules for licences, in order of preference.

Patterns match lower-case text; a space stands for any run of white space and
punctuation between words. A rule applies only to texts that hold its keyword, with
one blank for each such run and before the text, and its version number as it stands.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """Priority 1 is surest: a notice or identifier, then a name with version, a name, a mention."""

    label: str
    priority: int
    keyword: str
    pattern: str
    number: str


#: Label, keyword, name pattern, and the versions that exist.
FAMILIES = [
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ("1", "2", "3")),
    ("gpl", "gpl", r"(?<![al])(?:gnu )?gpl", ("1", "2", "3")),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", ("2", "2.1", "3")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2", "2.1", "3")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("1", "3")),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("apache", "apache", r"apache(?: software)? licen[cs]e", ("1.0", "1.1", "2.0")),
    ("apache", "apache", r"apache", ("2.0",)),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mpl", " mpl", r"mpl", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse public", r"eclipse public licen[cs]e", ("1.0", "2.0")),
    ("edl", "eclipse distribution", r"eclipse distribution licen[cs]e", ("1.0",)),
    ("eupl", "european union public", r"european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ("1.0", "1.1")),
    ("cpl", "common public", r"common public licen[cs]e", ("1.0",)),
    ("artistic", "artistic", r"(?:perl )?artistic licen[cs]e", ("1.0", "2.0")),
    ("osl", "open software", r"open software licen[cs]e", ("1.0", "1.1", "2.0", "2.1", "3.0")),
    ("afl", "academic free", r"academic free licen[cs]e", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    ("bsl", "boost software", r"boost software licen[cs]e", ("1.0",)),
    ("busl", "business source", r"business source licen[cs]e", ("1.0", "1.1")),
    ("sspl", "server side public", r"server side public licen[cs]e", ("1",)),
    ("lppl", "latex project", r"latex project public licen[cs]e", ("1.0", "1.1", "1.2", "1.3")),
    ("cecill", "cecill", r"cecill(?: free software licen[cs]e)?", ("1.0", "1.1", "2.0", "2.1")),
    ("zpl", "zope public", r"zope public licen[cs]e", ("1.1", "2.0", "2.1")),
    ("php", "php licen", r"php licen[cs]e", ("3.0", "3.01")),
    ("python", "python software", r"python software foundation licen[cs]e", ("2",)),
    ("odbl", "open database", r"open database licen[cs]e", ("1.0",)),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e", ("1.0",)),
    ("ogl", "open government", r"open government licen[cs]e", ("1.0", "2.0", "3.0")),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public licen[cs]e", ("1", "2")),
    ("openrail", "openrail", r"(?:creativeml )?openrail(?: m)?", ("1.0",)),
    ("unicode", "unicode", r"unicode licen[cs]e(?: agreement)?", ("3",)),
    ("qpl", "q public", r"q public licen[cs]e", ("1.0",)),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", ()),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e", ()),
    ("isc", " isc licen", r"isc licen[cs]e", ()),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", ()),
    ("mit", " mit licen", r"(?<!per|sub|com|ad|o|li)mit licen[cs]e", ()),
    ("mit", "x11", r"x11 licen[cs]e", ()),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[cs]e", ()),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", ()),
    ("beerware", "beer", r"beer ?ware licen[cs]e", ()),
    ("unlicense", "unlicen", r"(?:the )?unlicen[cs]e", ()),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd(?: licen[cs]e)?|bsd zero clause(?: licen[cs]e)?)", ()),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?", ()),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?", ()),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?", ()),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", ()),
]

#: Sentences of licence texts and notices that name one licence.
NOTICES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "without warranty", r"the software is provided as is without warranty of any kind express or implied"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "to endorse", r"neither the name of (?s:.{1,120}) nor the names of its contributors may be used to endorse"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "licensed to the apache", r"licensed to the apache software foundation asf under one or more"),
    ("apache-2.0", "you may not use this file", r"you may not use this file except in compliance with the licen[cs]e"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "free software", r"this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("epl", "accompanying materials", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e"),
    ("bsl-1.0", "boost", r"distributed under the boost software licen[cs]e"),
    ("zlib", "held liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "public domain", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", "public domain", r"this work is in the public domain"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons zero", r"creative commons zero"),
    ("ogl", "crown copyright", r"contains public sector information licensed under the open government licen[cs]e"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "permission", r"may not be (?:copied|reproduced) (?:or distributed )?without (?:the )?(?:prior )?(?:written )?permission"),
]

#: The elements of Creative Commons licences, as short codes and as words.
CC_ELEMENTS = {
    "by": r"attribution",
    "by-sa": r"attribution share ?alike",
    "by-nd": r"attribution no ?deriv(?:ative)?s?",
    "by-nc": r"attribution non ?commercial",
    "by-nc-sa": r"attribution non ?commercial share ?alike",
    "by-nc-nd": r"attribution non ?commercial no ?deriv(?:ative)?s?",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: What may part two words. Longer gaps are shortened to ``GAP`` characters before rules look at a text.
GAP = 12
_GAP, _BEFORE, _AFTER = rf"[^a-z0-9]{{1,{GAP}}}", r"(?<![a-z0-9])", r"(?![a-z0-9])"


def _rule(label: str, priority: int, keyword: str, pattern: str, version: str = "") -> Rule:
    return Rule(label, priority, keyword, _BEFORE + pattern.replace(" ?", r"[^a-z0-9]?").replace(" ", _GAP) + _AFTER,
                version.removesuffix(".0"))


def _version(number: str) -> str:
    plain = number.removesuffix(".0").replace(".", r"\.")
    return rf"(?: the)?(?: version| ver| v)?[^a-z0-9]{{0,{GAP}}}v?{plain}{r'(?:\.0)?' if '.' not in plain else ''}(?!\.?[0-9])"


def rules() -> list[Rule]:
    """All rules, the surest first."""
    found = [_rule(label, 1, keyword, pattern) for label, keyword, pattern in NOTICES]
    for label, keyword, name, versions in FAMILIES:
        for number in versions:
            found.append(_rule(f"{label}-{number}", 2, keyword, name + _version(number), number))
            found.append(_rule(f"{label}-{number}-or-later", 1, keyword,
                               name + _version(number) + r"(?: of the licen[cs]e)?(?: or(?: at your option)?(?: any)? later|\+)", number))
        if name != "apache":
            found.append(_rule(label, 3, keyword, name))
    for code, words in CC_ELEMENTS.items():
        short = "cc " + code.replace("-", " ")
        for number in CC_VERSIONS:
            found.append(_rule(f"cc-{code}-{number}", 2, " cc by", short + _version(number), number))
            found.append(_rule(f"cc-{code}-{number}", 2, "creative commons",
                               rf"creative commons {words}(?: licen[cs]e)?" + _version(number), number))
            found.append(_rule(f"cc-{code}-{number}", 1, "creativecommons org",
                               rf"creativecommons org licenses {code.replace('-', ' ')}" + _version(number), number))
        found.append(_rule(f"cc-{code}", 3, " cc by", short))
        found.append(_rule(f"cc-{code}", 3, "creative commons", rf"creative commons {words}"))
    found.append(_rule("creative-commons", 4, "creative commons", "creative commons"))
    found.append(_rule("unknown", 4, "licen", r"(?:licen[cs]ed under|released under|under the terms of|subject to) (?:the |an |a )?[a-z0-9 .-]{0,40}licen[cs]e"))
    return sorted(set(found), key=lambda r: (r.priority, r.label, r.keyword, r.pattern))
