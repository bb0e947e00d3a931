"""The licence of every file, from its own text or from the nearest folder above it that has one.

Runs of neighbouring lines that speak of a licence are compared with templates
by the cosine of their TF-IDF weights, so a notice may be wrapped over lines of
comments. Files without a notice of
their own inherit the licence file of their folder, or of the nearest one above.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed

#: Usual wordings of notices in files and the openings of licence texts, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
TERM = re.compile(r"[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)?")
NOTICE = re.compile(r"licen[cs]e|permission is|redistribut|free software", re.IGNORECASE)
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def passages(text: str, lengths: list[int]) -> Iterator[Counter]:
    """Terms of the runs of lines that hold a notice and are about as long as a template.

    ``lengths`` are the templates' numbers of terms. A run doesn't cross a line
    without terms, such as an empty one. Every run that holds a line with a
    notice is given, from each line at which it can start.
    """
    lines = text.split("\n")
    notices = [i for i, line in enumerate(lines) if NOTICE.search(line)]
    found: dict[int, list[str]] = {}
    own = lambda i: found.get(i) or found.setdefault(i, TERM.findall(lines[i].lower()))
    seen = set()
    for notice in notices:
        start, before = notice, 0
        while True:
            end, run = start, []
            for length in lengths:
                while len(run) < length and end < len(lines) and own(end):
                    run += own(end)
                    end += 1
                if end > notice and (start, end) not in seen:
                    seen.add((start, end))
                    yield Counter(run)
            if start == 0 or not own(start - 1) or before + len(own(start - 1)) > lengths[-1]:
                break
            start -= 1
            before += len(own(start))


def weighted(counts: Counter, idf: dict[str, float], unknown: float) -> dict[str, float]:
    weights = {term: (1 + log(n)) * idf.get(term, unknown) for term, n in counts.items()}
    length = sqrt(sum(w * w for w in weights.values())) or 1.0
    return {term: w / length for term, w in weights.items()}


def file_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = 0.8) -> DataFrame:
    """``(path, licence, similarity, origin)`` of every file of ``(path, text)``.

    ``origin`` is the path of the file whose text gave the licence: the file
    itself or an inherited licence file. Files without any have nulls. Whole
    texts are read. Of equally similar templates the first wins, and of
    several licence files in a folder the first by name. A null path gets the
    licence of its own text only. Repeated rows are judged alike.
    """
    spark = files.sparkSession
    known = {term for _, text in templates for term in terms(text)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(term for text in batch["text"] for term in known & set(TERM.findall((text or "").lower())))
            yield pd.DataFrame({"term": ["", *found], "n": [len(batch), *found.values()]})

    # one row per term of the templates
    seen = dict(files.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n")).toPandas().itertuples(index=False))
    total = seen.pop("", 0)
    idf = {term: log((total + 1) / (seen.get(term, 0) + 1)) + 1 for term in known}
    model = [(name, weighted(terms(text), idf, 1.0)) for name, text in templates]
    unknown = log(total + 1) + 1
    lengths = sorted({sum(terms(text).values()) for _, text in templates})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def best(passage: Counter) -> tuple[float, int]:
            own = weighted(passage, idf, unknown)
            return max((sum(w * own.get(term, 0.0) for term, w in weights.items()), -i) for i, (_, weights) in enumerate(model))

        for batch in batches:
            names, scores = [], []
            for text in batch["text"]:
                score, i = max(map(best, passages(text or "", lengths)), default=(0.0, 0))
                names.append(model[-i][0] if score >= similarity else None)
                scores.append(min(score, 1.0) if score >= similarity else None)
            yield pd.DataFrame({"path": batch["path"], "own": names, "own_similarity": pd.Series(scores, dtype="float64")})

    own = checkpointed(files.select("path", "text").mapInPandas(compare, "path string, own string, own_similarity double"))
    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", r"/?[^/]*$", "")
    placed = own.withColumn("folder", folder)
    above = placed.where(name.rlike(LICENCE_FILE) & F.col("own").isNotNull()).groupBy(F.col("folder").alias("ancestor")).agg(
        F.min(F.struct("path", "own", "own_similarity")).alias("given")
    )
    steps = F.split("folder", "/")
    up = placed.select("folder").where("folder is not null").distinct().select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    up = up.withColumn("ancestor", F.array_join(F.slice(steps, 1, F.col("depth")), "/"))
    inherited = up.join(above, "ancestor").groupBy(F.col("folder").alias("in_folder")).agg(F.max_by("given", "depth").alias("given"))
    joined = placed.join(inherited, F.col("folder") == F.col("in_folder"), "left")
    has_own = F.col("own").isNotNull()
    return joined.select(
        "path", F.coalesce("own", "given.own").alias("licence"),
        F.when(has_own, F.col("own_similarity")).otherwise(F.col("given.own_similarity")).alias("similarity"),
        F.when(has_own, F.col("path")).otherwise(F.col("given.path")).alias("origin"),
    )
