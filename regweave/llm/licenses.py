"""Finding licence notices in texts by the words that they share with known notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common licence notices, by SPDX name; a licence may have several wordings.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This software is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


# Word pairs of all templates together, in characters, up to which every executor gets a copy.
BROADCAST_CHARS = 4_000_000


def _with_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Add ``pairs``: hashes of the distinct pairs of neighbouring words, in lower case and without punctuation.

    Each step is exploded from an array of one element, so that later filters do not compute it again.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]+", " ")), " ")
    n = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", F.lit(1), n), F.slice("words", F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    return (texts.select("*", F.explode(F.array(words)).alias("words"))
            .select(*texts.columns, F.explode(F.array(F.array_distinct(pairs))).alias("pairs")))


def license_notices(docs: DataFrame, templates: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines and whole texts of ``docs`` that are licence notices.

    ``templates`` holds ``(license, text)``.  A passage is a line of a document,
    or the whole text (``line`` -1) where it has several lines.  It matches a
    template when the Dice coefficient of their word pairs reaches
    ``similarity``; passages whose size alone rules that out for every template
    are left out before any words are compared.

    Returns ``(doc_id, line, license, dice, passage)`` with the best template of each
    passage, ties to the first licence name.  Null and empty texts have no notices.
    Repeated rows get a result each.
    """
    known = (_with_pairs(templates.select("license", "text"), "text")
             .select("license", F.size("pairs").alias("template_size"), F.xxhash64("pairs").alias("template"),
                     F.length("text").alias("chars"), F.explode("pairs").alias("pair")).distinct())
    # Two sets of sizes a and b have a Dice coefficient of at most 2 * min(a, b) / (a + b).
    reach = similarity / (2 - similarity)
    least, most, chars = known.agg(F.min("template_size"), F.max("template_size"), F.sum("chars")).first()
    known = F.broadcast(known) if (chars or 0) <= BROADCAST_CHARS else known

    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), line.alias("passage")))
    whole = F.when(F.contains("text", F.lit("\n")), F.array(F.struct(F.lit(-1).alias("line"), F.col("text").alias("passage"))))
    passages = (_with_pairs(docs.where("text is not null")
                            .select("doc_id", F.inline(F.concat(lines, F.coalesce(whole, F.array())))), "passage")
                .withColumn("size", F.size("pairs"))
                .where(F.col("size").between((least or 0) * reach, (most or 0) / reach)))
    shared = (passages.select("doc_id", "line", "passage", "size", F.explode("pairs").alias("pair"))
              .join(known, "pair")
              .where((F.col("size") >= F.col("template_size") * reach) & (F.col("size") <= F.col("template_size") / reach)))
    # Repeated rows have each pair several times, and get as many results.
    passage = ["doc_id", "line", "passage", "license", "template", "template_size", "size"]
    matches = (shared.groupBy(*passage, "pair").agg(F.count(F.lit(1)).alias("rows"))
               .groupBy(*passage).agg(F.count(F.lit(1)).alias("count"), F.max("rows").alias("rows"))
               .withColumn("dice", 2 * F.col("count") / (F.col("size") + F.col("template_size")))
               .where(F.col("dice") >= similarity))
    return (matches.groupBy("doc_id", "line", "passage")
            .agg(F.max("dice").alias("dice"), F.min_by("license", F.struct(-F.col("dice"), "license")).alias("license"), F.max("rows").alias("rows"))
            .select("doc_id", "line", "license", "dice", "passage", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("_row")).drop("_row"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents, compared with ``TEMPLATES``."""
    templates = spark.createDataFrame(TEMPLATES, "license string, text string")
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"), templates)
