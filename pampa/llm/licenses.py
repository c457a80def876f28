"""Finding licence notices in text with ordered signature rules.

Texts are first reduced to lower-case words with one space between them.  There
are three kinds of signatures: a licence's names in each of the notice forms, its
SPDX identifiers, and passages of its standard file header and its own text.  A
signature is tried only on texts that hold its keyword.  Overlapping
detections are settled by containment (the longer notice stays), then by
priority (the more explicit form stays).
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.llm.words import alnum_words
from pampa.session import read_table

# Phrases counted wherever their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence label, keyword, regular expression of its names.
LICENCES = [
    ("0bsd", "0bsd", r"0bsd|zero clause bsd"),
    ("afl-3.0", "academic free", r"academic free license( version| v)? v?3 0|afl 3 0"),
    ("agpl-3.0", "affero", r"gnu affero general public license( version| v)? v?3( 0)?"),
    ("apache-1.1", "apache", r"apache( software)? license( version| v)? v?1 1|apache 1 1"),
    ("apache-2.0", "apache", r"apache( software)? license( version| v)? v?2( 0)?|apache 2( 0)?"),
    ("artistic-2.0", "artistic", r"artistic license( version| v)? v?2 0|artistic 2 0"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model license( 1 0 0)?"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|2 clause bsd|simplified bsd|freebsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd|new bsd|modified bsd"),
    ("bsl-1.0", "boost", r"boost software license( version| v)?( 1 0)?"),
    ("bsl-1.1", "business source", r"business source license( version| v)?( 1 1)?"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-nc-4.0", "cc by", r"cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", "cc by", r"cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc by", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc by", r"cc by nd 4 0"),
    ("cc-by-sa-3.0", "cc by", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc by", r"cc by sa 4 0"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution( 4 0)?( international)?"),
    ("cc-by-nc-4.0", "creative commons", r"creative commons attribution non ?commercial( 4 0)?( international)?"),
    ("cc-by-sa-4.0", "creative commons", r"creative commons attribution share ?alike( 4 0)?( international)?"),
    ("cc-by-nd-4.0", "creative commons", r"creative commons attribution no ?deriv(ative)?s( 4 0)?( international)?"),
    ("cc-by-nc-sa-4.0", "creative commons", r"creative commons attribution non ?commercial share ?alike( 4 0)?( international)?"),
    ("cc-by-nc-nd-4.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(ative)?s( 4 0)?( international)?"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution 3 0( unported)?"),
    ("cc-by-sa-3.0", "creative commons", r"creative commons attribution share ?alike 3 0( unported)?"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cddl-1.0", "common development", r"common development and distribution license( version| v)?( 1 0)?"),
    ("cecill-2.1", "cecill", r"cecill( free software license)?( 2 1)?"),
    ("cpl-1.0", "common public", r"common public license( version| v)?( 1 0)?"),
    ("ecl-2.0", "educational community", r"educational community license( version| v)?( 2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license( version| v)? v?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license( version| v)? v?2 0"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e( version| v)?( v?1 2)?"),
    ("eupl-1.2", "eupl", r"eupl( version| v)? v?1 2"),
    ("gfdl-1.3", "free documentation", r"gnu free documentation license( version| v)?( 1 3)?"),
    ("gpl-2.0", "general public", r"(gnu )?general public license( version| v)? v?2( 0)?"),
    ("gpl-3.0", "general public", r"(gnu )?general public license( version| v)? v?3( 0)?"),
    ("agpl-3.0", "agpl", r"(gnu )?agpl ?(version |v ?)?3( 0)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?(version |v ?)?2( 0)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?(version |v ?)?3( 0)?"),
    ("lgpl-2.1", "lgpl", r"(gnu )?lgpl ?(version |v ?)?2 1"),
    ("lgpl-3.0", "lgpl", r"(gnu )?lgpl ?(version |v ?)?3( 0)?"),
    ("mpl-2.0", "mpl", r"mpl ?(version |v ?)?2 0"),
    ("epl-2.0", "epl", r"epl ?(version |v ?)?2 0"),
    ("isc", "isc", r"isc"),
    ("lgpl-2.1", "lesser general", r"(gnu )?lesser general public license( version| v)? v?2 1"),
    ("lgpl-3.0", "lesser general", r"(gnu )?lesser general public license( version| v)? v?3( 0)?"),
    ("lppl-1.3c", "latex project", r"latex project public license( version| v)?( 1 3c?)?"),
    ("mit", "mit", r"mit|expat"),
    ("mpl-1.1", "mozilla", r"mozilla public license( version| v)? v?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license( version| v)? v?2 0"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("mulan-psl-2.0", "mulan", r"mulan (psl|permissive software license)( version| v)? v?2"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa( open source)?"),
    ("odbl-1.0", "open database", r"open database license( 1 0)?|odbl"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license( 1 0)?"),
    ("ofl-1.1", "open font", r"(sil )?open font license( version| v)?( 1 1)?"),
    ("osl-3.0", "open software license", r"open software license( version| v)? v?3 0"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and license( 1 0)?"),
    ("php-3.01", "php license", r"php license( version| v)?( 3 01?)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2.0", "python software foundation", r"python software foundation license( version| v)?( 2)?"),
    ("qpl-1.0", "q public", r"q public license( version| v)?( 1 0)?"),
    ("ruby", "ruby", r"ruby"),
    ("sspl-1.0", "server side public", r"server side public license( version| v)?( 1)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive license( version| v)?( 1 0)?"),
    ("vim", "vim license", r"vim"),
    ("wtfpl", "wtfpl", r"wtfpl|do what the fuck you want to public license"),
    ("zlib", "zlib", r"zlib( libpng)?"),
    ("zpl-2.1", "zope", r"zope public license( version| v)?( 2 1)?"),
]

# Notice form with {name} for the licence's names, and how sure it is; the most explicit form comes first.
FORMS = [
    (r"spdx license identifier ({name})(?= )", 1.0),
    (r"(?:released|distributed|available|licensed) under (?:the |an? )?(?:terms of )?(?:the )?({name})(?= )(?: licen[cs]e(?= ))?", 0.95),
    (r"permission is granted under (?:the )?({name})(?= )(?: licen[cs]e(?= ))?", 0.9),
    (r"(?:the )?({name}) licen[cs]e(?= )", 0.7),
]

# SPDX identifiers that are not the label of a licence above, and their labels.
MORE_SPDX = {
    "afl-2.1": "afl-2.1", "agpl-1.0": "agpl-1.0", "apache-1.0": "apache-1.0", "apsl-2.0": "apsl-2.0", "artistic-1.0": "artistic-1.0",
    "bsd-3-clause-clear": "bsd-3-clause-clear", "bsd-4-clause": "bsd-4-clause", "busl-1.1": "bsl-1.1", "cc-by-1.0": "cc-by-1.0",
    "cc-by-2.5": "cc-by-2.5", "cc-by-nc-3.0": "cc-by-nc-3.0", "cc-by-nc-sa-3.0": "cc-by-nc-sa-3.0", "cc-by-sa-2.0": "cc-by-sa-2.0",
    "cc-by-sa-2.5": "cc-by-sa-2.5", "cddl-1.1": "cddl-1.1", "cecill-b": "cecill-b", "cecill-c": "cecill-c", "eupl-1.1": "eupl-1.1",
    "gfdl-1.2": "gfdl-1.2", "gpl-1.0": "gpl-1.0", "lgpl-2.0": "lgpl-2.0", "mit-0": "mit-0", "mpl-1.0": "mpl-1.0",
    "mulanpsl-2.0": "mulan-psl-2.0", "openssl": "openssl", "x11": "x11",
}

_FSF = "as published by the free software foundation"


def _gnu(name: str, version: str) -> str:
    """The file header of a GNU licence, with its version after or before the publisher."""
    return rf"gnu {name} (?:{_FSF} (?:inc )?(?:either )?version {version}|(?:version |v ?){version} {_FSF})(?= )(?: of the license(?= ))?"


_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_UP_TO = r"(?: (?!advertising |endorse )[^ ]++){0,120}? "

# Licence label, keyword, and a regular expression for its file header or a sentence that only its text has.
PASSAGES = [
    ("0bsd", "with or without fee is hereby granted the software is provided", r"for any purpose with or without fee is hereby granted the software is provided as is"),
    ("agpl-3.0", "gnu affero", _gnu("affero general public license", "3")),
    ("agpl-3.0", "gnu affero", "gnu affero general public license version 3 19 november 2007"),
    ("apache-1.1", "developed by the apache", _BSD + r"(?: [^ ]++){0,120}? this product includes software developed by the apache software foundation"),
    ("apache-2.0", "apache license version 2 0 january 2004", "apache license version 2 0 january 2004"),
    ("apache-2.0", "each contributor hereby grants to you", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual"),
    ("artistic-2.0", "a given free software package", "this license establishes the terms under which a given free software package may be copied"),
    ("blueoak-1.0.0", "this license gives everyone", "this license gives everyone as much permission to work with this software as possible"),
    ("bsd", "redistribution and use in source", _BSD),
    ("bsd-2-clause", "redistribution and use in source", _BSD + _UP_TO + "provided with the distribution (?:[^ ]++ )?this software is provided"),
    ("bsd-3-clause", "redistribution and use in source", _BSD + _UP_TO + r"(?:[^ ]++ ){0,3}?endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials", _BSD + r"(?: [^ ]++){0,120}? all advertising materials mentioning features or use of this software"
     r"(?:(?: [^ ]++){0,80}? endorse or promote products derived from this software)?"),
    ("bsl-1.0", "person or organization obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsl-1.1", "make non production use", "redistribute and make non production use of the licensed work"),
    ("cc0-1.0", "waived all copyright", "waived all copyright and related or neighboring rights"),
    ("cddl-1.0", "common development", "subject to the terms of the common development and distribution license"),
    ("cecill-2.1", "governed by the cecill", "governed by the cecill license under french law"),
    ("cpl-1.0", "this common public", "provided under the terms of this common public license"),
    ("epl-1.0", "eclipse public license v 1 0", "eclipse public license v 1 0"),
    ("epl-2.0", "eclipse public license v 2 0", "eclipse public license v 2 0"),
    ("gfdl-1.3", "modify this document under", "modify this document under the terms of the gnu free documentation license version 1 3"),
    ("gpl-2.0", "gnu general", _gnu("general public license", "2")),
    ("gpl-2.0", "gnu general", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "gnu general", _gnu("general public license", "3")),
    ("gpl-3.0", "gnu general", "gnu general public license version 3 29 june 2007"),
    ("isc", "with or without fee is hereby granted provided", "for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("lgpl-2.0", "gnu library", _gnu("library general public license", "2")),
    ("lgpl-2.1", "gnu lesser", _gnu("lesser general public license", "2 1")),
    ("lgpl-2.1", "gnu lesser", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3.0", "gnu lesser", _gnu("lesser general public license", "3")),
    ("lgpl-3.0", "gnu lesser", "gnu lesser general public license version 3 29 june 2007"),
    ("lppl-1.3c", "latex project", "modified under the conditions of the latex project public license"),
    ("mit", "to deal in the software", "obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl-1.1", "mozilla", "subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("ms-rl", "reciprocal grants", "reciprocal grants for any file you distribute that contains code from the software"),
    ("mulan-psl-2.0", "mulan psl", "according to the terms and conditions of the mulan psl v2"),
    ("ncsa", "to deal with the software", "obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("ofl-1.1", "neither the font software", "neither the font software nor any of its individual components"),
    ("php-3.01", "of the php license", "subject to version 3 01 of the php license"),
    ("postgresql", "without a written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("psf-2.0", "python software foundation", "this license agreement is between the python software foundation"),
    ("ruby", "make and give away verbatim", "you may make and give away verbatim copies of the source form of the software without restriction"),
    ("sspl-1.0", "server side public", "server side public license version 1 as published by mongodb"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "subject to the condition set forth", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software"),
    ("vim", "unmodified copies of vim", "no restrictions on distributing unmodified copies of vim"),
    ("wtfpl", "you just do what the fuck", "you just do what the fuck you want to"),
    ("zlib", "including commercial applications", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("zpl-2.1", "zope", "subject to the provisions of the zope public license version 2 1"),
]
_DETECTION = "array<struct<start:int,neg_end:int,priority:int,label:string,sure:double>>"


def _gate() -> str:
    """What a text must hold for any rule to match: the longer side of a notice form around its name, or a passage's keyword.

    The pattern names the space before them once, and keywords by their first letter,
    so that most places in a text are passed after one or two comparisons.
    """
    forms = [max(f" {form}".split("({name})"), key=len).removeprefix(" ") for form, _ in FORMS]
    keywords = groupby(sorted({keyword for _, keyword, _ in PASSAGES}), key=lambda keyword: keyword[0])
    grouped = [f"{letter}(?:{'|'.join(k[1:] for k in same)})" for letter, same in keywords]
    return f" (?:{'|'.join(forms + grouped)})"


_GATE = _gate()


def spdx_identifiers() -> dict[str, str]:
    """The SPDX identifiers known, in lower case, and their labels."""
    return {label: label for label, _, _ in LICENCES} | MORE_SPDX


def _signatures() -> Column:
    """All rules: an array of ``struct<label, keyword, patterns>``; a pattern's place in its array is its priority."""
    rules = [(label, keyword, [form.replace("{name}", names) for form, _ in FORMS]) for label, keyword, names in LICENCES]
    for identifier, label in spdx_identifiers().items():
        said = "spdx license identifier " + re.sub("[^a-z0-9]", " ", identifier)
        rules.append((label, said, [said + "(?= )(?: only(?= )| or later(?= ))?"]))
    rules += [(label, keyword, [passage + "(?= )"]) for label, keyword, passage in PASSAGES]
    return F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(f" {keyword}").alias("keyword"), F.array(*[F.lit(f" {p}") for p in patterns]).alias("patterns"))
        for label, keyword, patterns in rules
    ])


def _places(text: Column, pattern: Column, label: Column, priority: Column) -> Column:
    """Where ``pattern`` matches ``text``, as detections that sort by start, then longest, then priority."""
    sure = F.get(F.array(*[F.lit(s) for _, s in FORMS]), priority)

    def add(acc: Column, found: Column) -> Column:
        start = F.position(found, text, acc["next"])
        end = start + F.length(found)
        one = F.struct(start.alias("start"), (-end).alias("neg_end"), priority.alias("priority"), label.alias("label"), sure.alias("sure"))
        return F.struct(end.alias("next"), F.concat(acc["seen"], F.array(one)).alias("seen"))

    none = F.struct(F.lit(1).alias("next"), F.array().cast(_DETECTION).alias("seen"))
    return F.aggregate(F.regexp_extract_all(text, pattern, F.lit(0)), none, add, lambda acc: acc["seen"])


def _settled(detections: Column) -> Column:
    """Sorted detections without those inside another one or overlapping one of better priority."""

    def add(kept: Column, d: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        apart = (F.size(kept) == 0) | (d["start"] >= -last["neg_end"])
        inside = d["neg_end"] >= last["neg_end"]
        better = d["priority"] < last["priority"]
        return (F.when(apart, F.concat(kept, F.array(d)))
                .when(inside | ~better, kept)
                .otherwise(F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(d))))

    return F.aggregate(detections, F.array().cast(_DETECTION), add)


def normalised(text: Column) -> Column:
    """The words of ``text`` with a space before, between and after them."""
    return F.concat(F.lit(" "), F.array_join(alnum_words(text), " "), F.lit(" "))


def licence_notices(text: Column) -> Column:
    """Licence notices in a ``normalised`` text: ``struct<start, neg_end, priority, label, sure>``.

    ``start`` and ``-neg_end`` are character positions from 1.
    """
    likely = F.filter(_signatures(), lambda s: F.contains(text, s["keyword"]))
    found = F.flatten(F.transform(likely, lambda s: F.flatten(F.transform(
        s["patterns"], lambda p, i: _places(text, p, s["label"], i)))))
    return F.when(text.rlike(_GATE), _settled(F.array_sort(found)))


def _phrase_places(text: Column, phrase: str) -> Column:
    """Word positions, from 0, at which ``phrase`` starts in a ``normalised`` text."""
    size = phrase.count(" ") + 1
    # The text between the places; each piece but the last ends where the phrase starts.
    pieces = F.split(text, f" {phrase}(?= )")
    n_words = F.transform(pieces, lambda p: F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit(""))))

    def add(acc: Column, n: Column) -> Column:
        return F.struct((acc["at"] + n + size).alias("at"), F.concat(acc["seen"], F.array(acc["at"] + n)).alias("seen"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("seen"))
    before = F.slice(n_words, F.lit(1), F.size(n_words) - 1)
    return F.when(F.contains(text, F.lit(f" {phrase} ")), F.aggregate(before, start, add, lambda acc: acc["seen"]))


def scan_licences(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, the ``phrases`` found, their word positions ``places`` and the ``notices``.

    Null and empty texts have no words and nothing found.  Existing columns of
    these names are replaced.
    """
    none = F.array().cast("array<int>")
    columns = [c for c in documents.columns if c not in ("n_words", "phrases", "places", "notices", "_norm")]
    norm = documents.select(*columns, normalised(F.col("text")).alias("_norm"))
    seen = {label: _phrase_places(F.col("_norm"), phrase) for phrase, label in PHRASES.items()}
    spaces = F.length("_norm") - F.length(F.replace(F.col("_norm"), F.lit(" "), F.lit("")))
    return norm.select(
        *columns,
        F.when(F.col("_norm") == "  ", 0).otherwise(spaces - 1).cast("bigint").alias("n_words"),
        F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label)) for label, p in seen.items()])).alias("phrases"),
        F.concat(*[F.coalesce(p, none) for p in seen.values()]).alias("places"),
        F.coalesce(licence_notices(F.col("_norm")), F.array().cast(_DETECTION)).alias("notices"),
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: licence phrases and notices, and how surely it states a licence."""
    found = scan_licences(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    labels = F.array_distinct(F.concat("phrases", "notices.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"), F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array("phrases"), ",").alias("base_labels"), F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max("notices.sure"), F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
