"""Licence scans: notices compared with templates, then inherited down the folders.

A notice is a line, a paragraph or a block of comment lines that speaks of a licence, or the
whole of a licence file. An SPDX tag names the licence by itself. Other notices and the
templates, which are short wordings, standard headers, titles and full texts, become TF-IDF vectors over their words; the template with the highest
cosine names the licence. A file without a notice of its own has the licence of
the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.llm.common import stored

#: Public licence identifiers with wordings of their notices.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted. "
                     "Use is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    *((f"{short}-{version if '.' in version else version + '.0'}",
       f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
       f"by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
      for short, work, name, versions in [
          ("GPL", "program", "General Public License", ("1", "2", "3")),
          ("LGPL", "library", "Library General Public License", ("2",)),
          ("LGPL", "library", "Lesser General Public License", ("2.1", "3")),
          ("AGPL", "program", "Affero General Public License", ("3",))]
      for version in versions),
]
#: Full texts, one file for each licence, named by its identifier.
FULL_TEXTS = Path(__file__).parent / "license_texts"
NOTICE = r"(?i)licen[cs]e|copyright|copyleft|redistribution and use|permission is hereby|public domain|spdx"
#: What comment lines begin with.
COMMENT = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]*"
TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+()-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[A-Za-z0-9.+()-]+)*)"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
TERM = r"[a-z0-9]+([.-][a-z0-9]+)*"


def _terms(texts: DataFrame, *keys: str) -> DataFrame:
    """How often each word occurs in each ``notice``."""
    words = F.regexp_extract_all(F.lower("notice"), F.lit(TERM), F.lit(0))
    return texts.select(*keys, F.explode(words).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def match_notices(notices: DataFrame, templates: DataFrame, least: float, work: str) -> DataFrame:
    """The closest template of each distinct ``notice``: notice, license, similarity.

    ``templates`` has license and notice and may hold many wordings of one
    licence. Notices below a cosine of ``least`` are left out. Of equally close
    templates the first by name wins.
    """
    named = stored(notices.select("notice", F.xxhash64("notice").alias("id")), f"{work}/notices")
    wordings = templates.select("license", "notice", F.xxhash64("license", "notice").alias("template"))
    tf = stored(_terms(named, "id"), f"{work}/terms")
    of_templates = _terms(wordings, "template", "license")
    frequency = (tf.select("term").union(of_templates.select("term")).groupBy("term").agg(F.count("*").alias("df")))
    total = F.lit(named.count() + templates.count())
    idf = frequency.select("term", (F.log((total + 1) / (F.col("df") + 1)) + 1).alias("idf"))

    def weighted(counts: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        rows = counts.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
        return rows, rows.groupBy(key).agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))

    rows, norms = weighted(tf, "id")
    known, lengths = weighted(of_templates, "template")
    known = known.join(lengths, "template").select("term", "template", "license", (F.col("w") / F.col("norm")).alias("share"))
    cosine = (rows.join(known, "term").groupBy("id", "template", "license").agg(F.sum(F.col("w") * F.col("share")).alias("dot"))
              .join(norms, "id").withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 9)))
    best = (cosine.filter(F.col("similarity") >= least).groupBy("id")
            .agg(F.min(F.struct((-F.col("similarity")).alias("far"), "license")).alias("best")))
    return named.join(best, "id").select("notice", F.col("best.license").alias("license"), (-F.col("best.far")).alias("similarity"))


def _blocks(text: Column) -> Column:
    """Paragraphs without comment marks, and whole blocks of neighbouring comment lines."""
    text = F.regexp_replace(text, r"\r", "")
    blank = r"\n[ \t]*\n\s*"
    marked = F.regexp_replace(text, COMMENT, "\x01")  # keeps an empty comment line from ending its block
    apart = F.regexp_replace(F.regexp_replace(marked, r"(?m)^(\x01.*)\n(?!\x01)", "$1\n\n"), r"(?m)^([^\x01\n].*)\n(?=\x01)", "$1\n\n")
    return F.concat(F.split(F.regexp_replace(text, COMMENT, ""), blank),
                    F.transform(F.split(apart, blank), lambda block: F.translate(block, "\x01", "")))


def scan_licenses(files: DataFrame, templates: DataFrame, work: str, least: float = 0.6, carry: tuple[str, ...] = ()) -> DataFrame:
    """The licence of each row of ``files`` (path, text).

    Returns the columns to ``carry`` as they are, then path, license, similarity,
    inherited and license_folder, the folder an inherited licence comes from. A
    file with several notices has the closest one's licence; an SPDX tag goes
    before all others. Licence, similarity and folder are null where nothing is
    known. Null texts are empty; a null path has no licence. Repeated paths share
    their licence and are returned each; columns that are not carried are ignored.
    """
    is_license = F.col("path").rlike(LICENSE_FILE)
    lines = F.filter(F.concat(F.split("text", r"\n"), _blocks(F.col("text"))), lambda part: part.rlike(NOTICE))
    whole = F.when(is_license & F.col("text").rlike(NOTICE), F.array("text")).otherwise(F.array().cast("array<string>"))
    notices = stored(files.filter(F.col("text").rlike(NOTICE))
                     .select("path", F.explode(F.array_distinct(F.concat(lines, whole))).alias("notice")).distinct(), f"{work}/found")
    matched = match_notices(notices.select("notice").distinct(), templates, least, work)
    tag = F.regexp_replace(F.regexp_extract("notice", TAG, 1), r"(GPL-[0-9.]*[0-9])(-only|-or-later|\+)", "$1")
    tagged = notices.select("path", F.lit(False).alias("untagged"), tag.alias("license"), F.lit(1.0).alias("similarity")).filter("license <> ''")
    named = notices.join(matched, "notice").select("path", F.lit(True).alias("untagged"), "license", "similarity")
    own = stored(named.union(tagged).groupBy("path")
                 .agg(F.min(F.struct("untagged", (-F.col("similarity")).alias("far"), "license")).alias("best"))
                 .select("path", F.col("best.license").alias("own"), (-F.col("best.far")).alias("near")), f"{work}/own")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.filter(is_license).withColumn("above", folder).groupBy("above")
               .agg(F.min(F.struct((-F.col("near")).alias("far"), "own")).alias("grant"))
               .select("above", F.col("grant.own").alias("granted")))
    # Each folder looks at itself and at every folder above it, once for all of its files.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    heirs = (files.filter("path IS NOT NULL").select(folder.alias("folder")).distinct()
             .withColumn("above", F.explode(F.array_distinct(above))).join(granted, "above")
             .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "granted")).alias("near_by"))
             .select("folder", "near_by.above", "near_by.granted"))
    inherited = F.col("own").isNull() & F.col("granted").isNotNull()
    carried = F.struct(F.lit(None).alias("nothing"), *carry).alias("carried")
    return (files.select("path", folder.alias("folder"), carried).join(own, "path", "left").join(heirs, "folder", "left")
            .select(*(F.col(f"carried.{name}") for name in carry), "path", F.coalesce("own", "granted").alias("license"), F.col("near").alias("similarity"),
                    inherited.alias("inherited"), F.when(inherited, F.col("above")).alias("license_folder")))


def default_templates(spark: SparkSession) -> DataFrame:
    """Short wordings, standard headers and titles, and the full texts."""
    full = [(file.stem, file.read_text("utf-8")) for file in sorted(FULL_TEXTS.glob("*.txt"))]
    return spark.createDataFrame(TEMPLATES + full, "license string, notice string")
