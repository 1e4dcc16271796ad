"""Finds the licence of each file: from its own notices, or from the directory it lies in.

Every span of lines that speaks of a licence or a permission is compared with the usual notices,
file headers and titles of common licences, by the cosine of their TF-IDF vectors. So a notice is
found however its lines are wrapped, and the nearest text tells the version. A file without a
notice of its own takes the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import stored
from kestrel.sources.parsers import computed_once

#: GNU licences: SPDX name, name, version and date.
_GNU = (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Usual notices, headers and titles by SPDX licence name.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
     "modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this "
     "file except in compliance with the License."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("ISC", "ISC License"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission "
     "notice appear in all copies."),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "SPDX-License-Identifier: EPL-2.0"),
    *(
        (name, text)
        for name, kind, version, date in _GNU
        for text in (
            f"GNU {kind} Public License Version {version}, {date}",
            f"This work is licensed under the GNU {kind} Public License, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of "
            f"the GNU {kind} Public License as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.",
            f"SPDX-License-Identifier: {name}",
        )
    ),
    *(
        (f"CC-{short}-{version}", text)
        for short, long in _CREATIVE_COMMONS
        for version, where in (("4.0", "International"), ("3.0", "Unported"))
        for text in (
            f"Licensed under CC {short} {version}.",
            f"This work is licensed under a Creative Commons {long} {version} {where} License.",
        )
    ),
)

#: What a span says that is a notice, in small letters.
SPEAKS_OF_LICENCE = r"licen[cs]e|permission|redistribution"
#: Lines that a notice is spread over, and words of several lines that are compared, at most. The
#: longest notice has fewer words, and is found if its lines hold two or three of them.
MOST_LINES, MOST_WORDS = 24, 64

#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.(txt|md))?$"

#: Words and version numbers.
TERM = r"\p{L}+|[0-9]+(?:\.[0-9]+)*"
#: The end of a version number that is often left out.
POINT_ZERO = r"(?<=[0-9])\.0(?!\.?[0-9])"


def _rarity(notices: tuple[tuple[str, str], ...]) -> tuple[list[tuple[str, set[str]]], dict[str, float]]:
    """The terms of each notice, and how rare each term is among all notices."""
    terms = [(name, set(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", re.sub(POINT_ZERO, "", text.lower())))) for name, text in notices]
    known = set().union(*(t for _, t in terms))
    return terms, {
        t: math.log((1 + len(terms)) / (1 + sum(t in other for _, other in terms))) + 1 for t in sorted(known)
    }


def _spans(texts: DataFrame) -> DataFrame:
    """``(row, span, terms)`` for the spans of lines that speak of a licence.

    Each line is read once. Only those near one that speaks of a licence go on, as rows of their
    own, so a text of very many lines never stands in one row more than once.
    """
    lines, last = F.col("lines"), F.size("lines") - 1
    speaking = F.filter(F.sequence(F.lit(0), last), lambda k: F.get(lines, k).rlike(SPEAKS_OF_LICENCE))
    near = F.transform(
        speaking,
        lambda k: F.sequence(F.greatest(F.lit(0), k - (MOST_LINES - 1)), F.least(k + (MOST_LINES - 1), last)),
    )
    words = F.regexp_extract_all(F.regexp_replace("line", POINT_ZERO, ""), F.lit(TERM), F.lit(0))
    ahead = Window.partitionBy("row").orderBy("start").rangeBetween(0, MOST_LINES - 1)
    first = F.slice("ahead", F.lit(1), F.col("n_lines"))
    return (
        # Behind a generator the text is split once, and not again for each of its lines.
        computed_once(texts, ["row"], [F.split(F.lower("text"), r"\r?\n").alias("lines")])
        .select("row", F.inline(F.transform(
            F.array_distinct(F.flatten(near)), lambda k: F.struct(k.alias("start"), F.get(lines, k).alias("line"))
        )))
        .select("row", "start", F.struct(words.alias("words"), F.col("line").rlike(SPEAKS_OF_LICENCE).alias("speaks")).alias("line"))
        .withColumn("ahead", F.collect_list("line").over(ahead))
        .select("row", "start", "ahead", F.explode(F.sequence(F.lit(1), F.size("ahead"))).alias("n_lines"))
        .filter(F.exists(first, lambda line: line["speaks"]))
        .select(
            "row",
            (F.col("start").cast("long") * MOST_LINES + F.col("n_lines") - 1).alias("span"),
            F.flatten(first["words"]).alias("terms"),
            "n_lines",
        )
        .filter((F.col("n_lines") == 1) | (F.size("terms") <= MOST_WORDS))
        .select("row", "span", F.array_distinct("terms").alias("terms"))
    )


def own_licences(
    texts: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, threshold: float = 0.7
) -> DataFrame:
    """For each ``row`` whose ``text`` has lines like a notice, the licence most like it."""
    terms, rarity = _rarity(notices)
    unknown = (math.log(1 + len(terms)) + 1) ** 2
    columns = [f"in_{k}" for k in range(len(terms))]
    # As many rows as the notices have different terms.
    weights = texts.sparkSession.createDataFrame(
        [(t, w * w, *(w * w if t in own else 0.0 for _, own in terms)) for t, w in rarity.items()],
        ["term", "square", *columns],
    )
    length = F.sqrt(F.sum(F.coalesce("square", F.lit(unknown))))
    cosines = [
        F.struct(
            (F.coalesce(F.sum(c), F.lit(0.0)) / (length * math.sqrt(sum(rarity[t] ** 2 for t in own)))).alias(
                "similarity"
            ),
            F.lit(name).alias("licence"),
        )
        for c, (name, own) in zip(columns, terms)
    ]
    return (
        _spans(texts.filter(F.lower("text").rlike(SPEAKS_OF_LICENCE)))
        .select("row", "span", F.explode("terms").alias("term"))
        .join(F.broadcast(weights), "term", "left")
        .groupBy("row", "span")
        .agg(F.greatest(*cosines).alias("best"))
        .filter(F.col("best.similarity") >= threshold)
        .groupBy("row")
        .agg(F.max("best").alias("own"))
    )


def _directory(path: Column) -> Column:
    """The directory of a file, empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``files`` (path, text and others) with licence, similarity and inherited_from for the text.

    ``similarity`` is that of the file's own notice, or of the inherited one in the licence
    file. ``inherited_from`` is the directory that gave the licence, null for a file's own. Files
    without either, also those with a null path or text, have nulls. Of several licence files in
    a directory, the clearest notice counts. Existing columns with the new names are replaced.
    """
    made = ["licence", "similarity", "inherited_from"]
    kept = [c for c in files.columns if c not in (*made, "text")]
    rows = files.withColumn("_row", F.monotonically_increasing_id())
    found = own_licences(rows.select(F.col("_row").alias("row"), "text"), threshold=threshold)
    own = stored(
        rows.select(*kept, "_row", _directory(F.col("path")).alias("_directory"))
        .join(found.select(F.col("row").alias("_row"), F.col("own").alias("_own")), "_row", "left")
        .drop("_row"),
        "licences",
    )
    is_licence_file = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    licensed = (
        own.filter(is_licence_file & F.col("_own").isNotNull())
        .groupBy(F.col("_directory").alias("above"))
        .agg(F.max("_own").alias("given"))
    )
    parts = F.split("_directory", "/")
    # All directories above a file, the top being an empty name.
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")
    )
    nearest = stored(
        own.filter("_directory is not null")
        .select("_directory")
        .distinct()
        .withColumn("above", F.explode(F.array_distinct(above)))
        .join(licensed, "above")
        .groupBy("_directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("_near")),
        "licences",
    )
    licence = F.coalesce("_own", "_near.given")
    return own.join(nearest, "_directory", "left").select(
        *kept,
        licence["licence"].alias("licence"),
        licence["similarity"].alias("similarity"),
        F.when(F.col("_own").isNull(), F.col("_near.above")).alias("inherited_from"),
    )
