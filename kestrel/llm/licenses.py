"""License notices in documents by ordered signature rules, in Spark expressions only.

Rules are regular expressions over a text's words (lower case, separated by single spaces).
A rule is tried only on texts that hold its keyword. Of overlapping detections, one that lies
within another is dropped, and of two with the same place the rule that comes first is kept.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: label; keywords, one of which every name holds; names as written in notices (a regular expression over words); versions, newest first
LICENSES = """
afl; academic; academic free license; 3 0,2 1,2 0,1 2,1 1
agpl; affero agpl; (?:gnu )?affero general public license|agpl; 3 0,1 0
apache; apache asl; apache(?: software)? license|asl; 2 0,1 1,1 0
apsl; apple apsl; apple public source license|apsl; 2 0,1 2,1 1,1 0
artistic; artistic; (?:perl )?artistic license; 2 0,1 0
boost; boost bsl; boost software license|bsl; 1 0
bsd; bsd; (?:new |modified |simplified |revised )?bsd(?: style)? license|bsd(?= [0234] clause); 4 clause,3 clause,2 clause,0 clause
business-source; business busl; business source license|busl; 1 1
cc-by-nc-nd; cc creative; (?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s); 4 0,3 0,2 5,2 0,1 0
cc-by-nc-sa; cc creative; (?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike); 4 0,3 0,2 5,2 0,1 0
cc-by-nc; cc creative; (?:cc|creative commons) (?:by nc|attribution non ?commercial); 4 0,3 0,2 5,2 0,1 0
cc-by-nd; cc creative; (?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s); 4 0,3 0,2 5,2 0,1 0
cc-by-sa; cc creative; (?:cc|creative commons) (?:by sa|attribution share ?alike); 4 0,3 0,2 5,2 0,1 0
cc-by; cc creative; (?:cc by|creative commons attribution); 4 0,3 0,2 5,2 0,1 0
cc0; cc0 zero; cc0|(?:cc|creative commons) zero; 1 0
cddl; cddl development; common development and distribution license|cddl; 1 1,1 0
cecill; cecill; cecill(?: [bc])?(?: free software)?(?: license)?; 2 1,2 0,1 1,1 0
cpal; attribution cpal; common public attribution license|cpal; 1 0
cpl; common cpl; common public license|cpl; 1 0
ecl; educational ecl; educational community license|ecl; 2 0,1 0
efl; eiffel; eiffel forum license; 2 0,1 0
elastic; elastic; elastic license; 2 0,1 0
epl; eclipse epl; eclipse public license|epl; 2 0,1 0
eupl; european eupl; european union public licen[cs]e|eupl; 1 2,1 1,1 0
gfdl; documentation gfdl; (?:gnu )?free documentation license|gfdl; 1 3,1 2,1 1
gpl; general gpl; (?:gnu )?general public license|gpl; 3 0,2 0,1 0,3,2
ipl; ibm; ibm public license; 1 0
isc; isc; isc license;
lgpl; lesser library lgpl; (?:gnu )?(?:lesser|library) general public license|lgpl; 3 0,2 1,2 0,3,2
lppl; latex lppl; latex project public license|lppl; 1 3,1 2,1 1,1 0
mit; license; (?:mit|x11|expat) license;
mpl; mozilla mpl; mozilla public license|mpl; 2 0,1 1,1 0
ms-pl; microsoft; microsoft public license;
ms-rl; microsoft; microsoft reciprocal license;
ncsa; ncsa; (?:university of illinois )?ncsa open source license;
npl; netscape; netscape public license; 1 1,1 0
odbl; database odbl; (?:open data commons )?open database license|odbl; 1 0
odc-by; commons; open data commons attribution license; 1 0
ofl; font ofl; (?:sil )?open font license|ofl; 1 1,1 0
ogl; government ogl; open government licence|ogl; 3 0,2 0,1 0
osl; open osl; open software license|osl; 3 0,2 1,2 0,1 0
pddl; dedication pddl; (?:open data commons )?public domain dedication and license|pddl; 1 0
php; php; php license; 3 01,3 0
postgresql; postgresql; postgresql license;
psf; python psf; python software foundation license|psf license; 2 0
qpl; q; q public license; 1 0
ruby; ruby; ruby license;
sspl; sspl side; server side public license|sspl; 1 0
sleepycat; sleepycat; sleepycat license;
unicode; unicode; unicode license; 3 0
unlicense; unlicense; unlicense;
vim; vim; vim license;
w3c; w3c; w3c(?: software)?(?: notice and)? license;
wtfpl; want wtfpl; do what the (?:fuck|f) you want to public license|wtfpl; 2 0,1 0
zlib; zlib; zlib(?: libpng)? license;
zpl; zope zpl; zope public license|zpl; 2 1,2 0,1 1
"""

#: label; keyword; wording of a license text or notice that does not name the license
WORDINGS = """
apache-2.0; apache; you may not use this file except in compliance with the license
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause; endorse; neither the name of .{1,80} nor the names of (?:its|any) contributors may be used to endorse or promote products
bsd-4-clause; advertising; all advertising materials mentioning features or use of this software must display
boost-1.0; permission; permission is hereby granted free of charge to any person or organization obtaining a copy of the software
cc0; waived; has waived all copyright and related or neighboring rights
cc-by-sa; distribute; you must distribute your contributions under the same license as the original
gpl; redistribute; (?:you can|you may) redistribute it and or modify it under the terms of the gnu general public license
gpl-or-later; option; at your option any later version
isc; permission; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mit; permission; permission is hereby granted free of charge to any person obtaining a copy of this software
mpl-2.0; covered; this source code form is subject to the terms of the mozilla public license
ofl-1.1; font; permission is hereby granted free of charge to any person obtaining a copy of the font software
public-domain; domain; (?:released|dedicated|placed|is|are) (?:in|into|to) the public domain
unlicense; unencumbered; this is free and unencumbered software released into the public domain
zlib; express; this software is provided as is without any express or implied warranty
reserved; reserved; (?:some|no) rights reserved
proprietary; confidential; (?:proprietary and confidential|confidential and proprietary)
proprietary; permission; (?:may not|not) be (?:reproduced|copied|distributed) .{0,60}without (?:the )?(?:prior |express )?(?:written )?permission
copyright; copyright; copyright (?:c )?(?:19|20)[0-9]{2}
"""

#: phrase and label of the places that are counted
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
BASE_SCORE = 0.6


def rules() -> list[tuple[int, str, list[str], float, str]]:
    """All rules in order: ``(priority, label, keywords, score, regular expression)``.

    Each license gives one rule for a machine-readable tag with each version, one for a tag with
    another version or none, one for its name with each version, and one for its name alone.
    """
    version_tags, tags, versions, names, wordings = [], [], [], [], []
    for line in LICENSES.strip().splitlines():
        label, keywords, name, numbers = (part.strip() for part in line.split(";"))
        keywords = keywords.split()
        tag = f"spdx license identifier {label.replace('-', ' ')}"
        tags.append((label, ["spdx"], 1.0, rf"{tag}(?: [0-9]+(?: [0-9]+)?)?(?: clause)?"))
        for number in filter(None, numbers.split(",")):
            full = f"{label}-{number.replace(' clause', '-clause').replace(' ', '.')}"
            version_tags.append((full, ["spdx"], 1.0, f"{tag} {number}"))
            versions.append((full, keywords, 0.95, rf"(?:{name})(?: license)?(?: version| v)? v?{number}(?: (?:international|unported))?"))
        names.append((label, keywords, 0.8, rf"(?:{name})"))
    for line in WORDINGS.strip().splitlines():
        label, keyword, wording = (part.strip() for part in line.split(";"))
        wordings.append((label, [keyword], 0.4 if label in ("copyright", "reserved") else 0.9, wording))
    return [(order, *rule) for order, rule in enumerate([*version_tags, *tags, *versions, *wordings, *names])]


def _words(text: Column) -> Column:
    """A text's words, each with one space before and after it.

    ``lower`` also changes letters beyond A-Z. None of them becomes a separator or completes a
    counted phrase, so words and counts are those of lower-cased A-Z.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(spaced), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), lambda v: then(v)), 1)


def _before(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's whole numbers, the total of 0 and all earlier ones.

    An array can only grow by being copied, so totals are made in blocks, about as many as each
    has numbers, and a text with very many places takes no long time.
    """
    zero = F.lit(0)

    def totals(block: Column, first: Column) -> Column:
        start = F.struct(first.alias("total"), F.array().cast("array<int>").alias("before"))
        step = lambda done, v: F.struct(add(done["total"], v).alias("total"), F.concat(done["before"], F.array(done["total"])).alias("before"))
        return F.aggregate(block, start, step, lambda done: done["before"])

    def split(values: Column) -> Column:
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values)))).cast("int")
        return _once(size, lambda size: F.transform(F.sequence(zero, F.floor(F.size(values) / size).cast("int")), lambda b: F.slice(values, b * size + 1, size)))

    def joined(blocks: Column) -> Column:
        starts = totals(F.transform(blocks, lambda b: F.aggregate(b, zero, lambda x, y: add(x, y))), zero)
        return F.flatten(F.zip_with(blocks, starts, lambda block, first: totals(block, first)))

    return _once(_once(values, split), joined)


def _detections(words: Column, found: Column) -> Column:
    """All places of all rules whose keyword is among ``found``, in order of start, longest and first rule first.

    ``\\G`` lets each search begin only where the last match ended, so a text is read once per rule.
    """
    listed = [
        {"priority": order, "label": label, "score": score, "keywords": keywords, "pattern": rf"(?s)\G(.*?)((?<= ){pattern}(?= ))"}
        for order, label, keywords, score, pattern in rules()
    ]
    schema = "array<struct<priority:int,label:string,score:double,keywords:array<string>,pattern:string>>"
    table = F.from_json(F.lit(json.dumps(listed)), schema)

    def places(rule: Column) -> Column:
        gaps, hits = (F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(group)), lambda part: F.char_length(part)) for group in (1, 2))
        lengths = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

        def place(at: Column, n: Column) -> Column:
            start = at + n["gap"]
            return F.struct(
                start.alias("start"), (-start - n["hit"]).alias("back"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["score"].alias("score")
            )

        return _once(lengths, lambda n: F.zip_with(_before(F.transform(n, lambda x: x["gap"] + x["hit"]), lambda a, b: a + b), n, place))

    return F.sort_array(F.flatten(F.transform(F.filter(table, lambda r: F.arrays_overlap(r["keywords"], found)), places)))


def _outermost(detections: Column) -> Column:
    """Those that do not lie within another. In order of start, such a place ends no later than an earlier one."""
    beyond = lambda d, before: F.when(-d["back"] > before, F.struct(d["label"].alias("label"), d["start"].alias("start"), (-d["back"]).alias("end"), d["score"].alias("score")))
    reach = lambda found: _before(F.transform(found, lambda d: -d["back"]), lambda a, b: F.greatest(a, b))
    return _once(detections, lambda found: F.array_compact(F.zip_with(found, reach(found), beyond)))


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every document, one row each.

    Returns the id; ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often the
    phrases of ``BASE`` occur and the least and greatest word they start at, from 0 (null if
    none); ``base_labels``, an array of their labels; ``detections``, an array of label, start, end and
    score of the rules' places (characters of the text's words, single-spaced); and ``score``,
    the greatest confidence, 0 without any. Null texts count as empty. Repeated rows are kept.
    """
    keywords = sorted({k for _, _, ks, _, _ in rules() for k in ks})
    phrases = "|".join(BASE)
    words = documents.select(F.col(id_col), _words(F.col(text_col)).alias("_words"))
    text = F.col("_words")
    hinted = words.withColumns(
        {
            "n_words": _spaces(text) - F.when(text == "  ", 2).otherwise(1),
            "_parts": F.when(text.rlike(f" (?:{phrases}) "), F.split(text, f"(?<= )(?=(?:{phrases}) )")).otherwise(F.array(text)),
            "_found": F.array_intersect(F.split(text, " "), F.array(*map(F.lit, keywords))),
        }
    )
    any_base = F.size("_parts") > 1
    detected = hinted.withColumn(
        "detections",
        F.when(F.size("_found") > 0, _outermost(_detections(text, F.col("_found")))).otherwise(
            F.array().cast("array<struct<label:string,start:int,end:int,score:double>>")
        ),
    )
    base_labels = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(f" {p} ")), F.lit(label)) for p, label in BASE.items()]))
    best = F.array_max(F.transform("detections", lambda d: d["score"]))
    return detected.select(
        id_col,
        "n_words",
        (F.size("_parts") - 1).cast("long").alias("n_base"),
        F.when(any_base, _spaces(F.get("_parts", F.lit(0))) - 1).alias("first_word"),
        F.when(any_base, F.col("n_words") - _spaces(F.element_at("_parts", -1))).alias("last_word"),
        F.when(any_base, base_labels).otherwise(F.array().cast("array<string>")).alias("base_labels"),
        "detections",
        F.greatest(F.coalesce(best, F.lit(0.0)), F.when(any_base, BASE_SCORE).otherwise(0.0)).alias("score"),
    )
