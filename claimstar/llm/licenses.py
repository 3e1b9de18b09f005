"""Licences of files: notices matched to templates, and inheritance from directories.

A passage that may state a licence is a line that speaks of licences, copyright or
warranty, a block of such lines with little between them, as notices are often
wrapped, or the whole text of a file named like a licence file.
Equal passages are compared once. Each becomes a sparse vector of its terms,
weighted by how rare they are among all such passages, and takes the licence of
the template with the highest cosine, if that is high enough. A file without a
licence of its own inherits that of the licence file in its nearest ancestor
directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.common import ADDRESS, addressed, on_disk, store_scratch



def _gnu(name: str, version: str, work: str = "program") -> tuple[str, ...]:
    """How files state a licence of the GNU family; its members differ in a word or a number."""
    terms = (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    warranty = (
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )
    return (
        f"This work is licensed under the GNU {name}, version {version}.",
        f"Released under the GNU {name}, version {version}.",
        f"GNU {name} Version {version}",
        terms,
        f"{terms} {warranty}",
    )


def _gnu_family(name: str) -> tuple[str, ...]:
    """Notices that name a licence of the GNU family without its version."""
    return (
        f"This work is licensed under the GNU {name}.",
        f"Released under the GNU {name}.",
        f"GNU {name}",
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        "by the Free Software Foundation.",
    )


def _creative_commons(kind: str, words: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {kind} 4.0.",
        f"This work is licensed under a Creative Commons {words} 4.0 International License.",
    )


_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: How files state common licences: short notices, headers of source files and openings of licence texts.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", _BSD_2, f"{_BSD_2} {_BSD_DISCLAIMER}"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", _BSD_3, f"{_BSD_3} {_BSD_DISCLAIMER}"),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
        "and transmit the Software",
    ),
    "GPL": _gnu_family("General Public License"),
    "LGPL": _gnu_family("Lesser General Public License"),
    "AGPL": _gnu_family("Affero General Public License"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": (
        "Released under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL-2.0": (
        "Released under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
#: Licences named without a version, and how much less their matches count beside those of a file's other passages.
#: So a version in the line after the name is heeded.
FAMILIES, FAMILY_SHARE = ("GPL", "LGPL", "AGPL"), 0.9
#: Lines that speak of licences belong to one block if they are at most this many lines apart.
BLOCK_REACH = 5
LEAST_COSINE = 0.6
SPEAKS_OF_LICENCES = r"(?i)licen[sc]e|copyright|warrant|permission|redistribut|terms of|version [0-9]"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"
_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _terms(passages: DataFrame, *keep: str) -> DataFrame:
    """One row per passage and distinct term, with its number of occurrences."""
    words = F.regexp_extract_all(F.lower("passage"), F.lit(_TERM), F.lit(0))
    return passages.select(*keep, F.explode(words).alias("term")).groupBy(*keep, "term").agg(F.count("*").alias("times"))


def match_templates(passages: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """The licence and cosine of each passage that is close enough to a template, by its ``digest``.

    ``passages`` has a row for each distinct ``passage``, with its ``digest`` and
    ``n``, how often it occurs, which counts in the weights of the terms.
    """
    spark = passages.sparkSession
    rows = [(licence, i, text) for licence, texts in templates.items() for i, text in enumerate(texts)]
    known = _terms(spark.createDataFrame(rows, "licence string, template int, passage string"), "licence", "template")
    found = store_scratch(_terms(passages, "digest", "n"), "licence-terms")
    total = passages.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rarity = lambda files: F.log(F.lit(1.0 + total) / (1 + files)) + 1
    # Read from a table, the weights can be joined in parts to terms that nearly all passages have.
    counts = store_scratch(found.groupBy("term").agg(F.sum("n").alias("files")), "licence-term-counts")
    # A template's term that no passage has is the rarest of all.
    weight = (F.col("times") * rarity(F.coalesce("files", F.lit(0)))).alias("weight")

    weighted = found.join(counts, "term").select("digest", "term", weight)
    template = known.join(counts, "term", "left").select("licence", "template", "term", weight)
    norms = template.groupBy("licence", "template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    template = template.join(norms, ["licence", "template"]).select(
        "term", F.struct("licence", "template").alias("to"), (F.col("weight") / F.col("norm")).alias("share")
    )
    by_term = template.groupBy("term").agg(F.collect_list(F.struct("to", "share")).alias("shares"))
    # The templates are fixed and few, so each term's row stays small.
    joined = weighted.join(F.broadcast(by_term), "term", "left")
    norm = joined.groupBy("digest").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    dots = joined.select("digest", "weight", F.inline("shares")).groupBy("digest", "to").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    scored = dots.join(norm, "digest").select("digest", F.struct((F.col("dot") / F.col("norm")).alias("cosine"), "to.licence").alias("match"))
    best = scored.groupBy("digest").agg(F.max("match").alias("match"))
    return best.where(F.col("match.cosine") >= LEAST_COSINE).select("digest", "match.*")


def find_licenses(files: DataFrame, *, path: str = "path", text: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Each row packed as ``doc``, with ``licence``, ``cosine`` and ``inherited_from``.

    A file's own licence comes from its best matching passage; equal cosines go to
    the last licence in alphabetical order. An inherited licence has the ancestor
    directory in ``inherited_from`` ("" is the root). All three are null where no
    licence is known. A notice that names a licence of the GNU family without its
    version gives the family's name alone.

    Null and empty texts state nothing but can inherit; files without a path can't.
    Repeated rows and paths are judged each by itself, and of several licence
    files in a directory the best match counts. Other columns are carried along.
    """
    rows = addressed(on_disk(files))
    where, whole = F.col("doc")[path].cast("string"), F.col("doc")[text].cast("string")
    is_licence = F.coalesce(F.regexp_like(F.regexp_extract(where, r"[^/]*$", 0), F.lit(LICENCE_FILE)), F.lit(False))
    split = rows.select(*ADDRESS, F.split(whole, "\n").alias("lines"), F.when(is_licence, whole).alias("whole"))
    speaks = F.transform("lines", lambda line, i: F.when(F.regexp_like(line, F.lit(SPEAKS_OF_LICENCES)), i))
    split = split.withColumn("speaking", F.array_compact(speaks))
    starts = F.filter("speaking", lambda n, i: F.coalesce(n - F.get("speaking", i - 1) > BLOCK_REACH, F.lit(True)))
    ends = F.filter("speaking", lambda n, i: F.coalesce(F.get("speaking", i + 1) - n > BLOCK_REACH, F.lit(True)))
    block = lambda b: F.array_join(F.slice("lines", b["start"] + 1, b["end"] - b["start"] + 1), "\n")
    blocks = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), block)
    stated = F.concat(F.transform("speaking", lambda n: F.get("lines", n)), blocks, F.array_compact(F.array("whole")))
    # A line's blanks and case make no difference, so that more passages are equal.
    alike = F.transform(stated, lambda line: F.lower(F.btrim(line)))
    passages = split.select(*ADDRESS, F.explode(F.array_distinct(alike)).alias("passage"))
    passages = store_scratch(passages.withColumn("digest", F.unhex(F.sha2("passage", 256))), "licence-passages")
    distinct = passages.groupBy("digest").agg(F.min("passage").alias("passage"), F.count("*").alias("n"))
    # What many files share, such as a notice or a directory, is written before they are joined to it, so that Spark can split them.
    matches = store_scratch(match_templates(distinct, templates), "licence-matches")
    rank = F.col("cosine") * F.when(F.col("licence").isin(*FAMILIES), FAMILY_SHARE).otherwise(1.0)
    own = passages.drop("passage").join(matches, "digest").groupBy(*ADDRESS).agg(F.max(F.struct(rank.alias("rank"), "cosine", "licence")).alias("own"))

    placed = rows.select(*ADDRESS, _directory(where).alias("directory"), is_licence.alias("is_licence"))
    judged = store_scratch(placed.join(own, list(ADDRESS), "left"), "licence-files")
    granted = judged.where("is_licence and own is not null and directory is not null").groupBy("directory").agg(F.max("own").alias("granted"))
    directories = judged.select("directory").where("directory is not null").distinct()
    names = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    ancestors = directories.select("directory", F.explode(F.array_distinct(above)).alias("ancestor"))
    nearest = (
        ancestors.join(granted.withColumnRenamed("directory", "ancestor"), "ancestor")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "granted")).alias("nearest"))
    )
    decided = judged.join(store_scratch(nearest, "licence-directories"), "directory", "left").select(
        *ADDRESS,
        F.coalesce("own.licence", "nearest.granted.licence").alias("licence"),
        F.coalesce("own.cosine", "nearest.granted.cosine").alias("cosine"),
        F.when(F.col("own").isNull(), F.col("nearest.ancestor")).alias("inherited_from"),
    )
    return rows.join(decided, list(ADDRESS)).select("doc", "licence", "cosine", "inherited_from")
