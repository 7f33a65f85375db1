"""Licence scans by sentence rules.

Sentences are normalised and mapped to the identifiers of known licence sentences.  The sequence
of identifiers in a document is then matched with ordered rules, one or more for each licence, so
a full licence text is told from a short notice and a rule survives sentences in between.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.storage import read_table

#: Known licence sentences by identifier.  ``*`` stands for any words.
SENTENCES = {
    "apache-notice": "* Licensed under the Apache License, Version 2.0 *",
    "apache-compliance": "* you may not use this file except in compliance with the License *",
    "apache-basis": "* Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS *",
    "apache-title": "Apache License Version 2.0, January 2004 *",
    "mit-notice": "* Released under the MIT License *",
    "mit-licensed": "* licensed under the MIT License *",
    "mit-title": "The MIT License *",
    "mit-grant": "* Permission is hereby granted, free of charge, to any person obtaining a copy of this software *",
    "mit-condition": "* The above copyright notice and this permission notice * shall be included in all copies or substantial portions of the Software *",
    "as-is": "* THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND *",
    "isc-grant": "* Permission to use, copy, modify, and * distribute this software for any purpose with or without fee is hereby granted *",
    "isc-condition": "* is hereby granted, provided that the above copyright notice and this permission notice appear in all copies *",
    "isc-disclaimer": "* THE SOFTWARE IS PROVIDED \"AS IS\" AND * DISCLAIMS ALL WARRANTIES *",
    "bsd-grant": "* Redistribution and use in source and binary forms, with or without modification, are permitted *",
    "bsd-source": "* Redistributions of source code must retain the above copyright notice *",
    "bsd-binary": "* Redistributions in binary form must reproduce the above copyright notice *",
    "bsd-endorse": "* Neither the name of * may be used to endorse or promote products *",
    "gpl3-notice": "* This work is licensed under the GNU General Public License, version 3 *",
    "gpl-free": "* is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License * version 3 *",
    "gpl-hope": "* distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY *",
    "gpl-title": "GNU GENERAL PUBLIC LICENSE Version 3 *",
    "gpl2-free": "* redistribute it and/or modify it under the terms of the GNU General Public License * version 2 of the License *",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 *",
    "lgpl2-free": "* redistribute it and/or modify it under the terms of the GNU Lesser General Public License * version 2.1 of the License *",
    "lgpl2-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1 *",
    "lgpl3-free": "* redistribute it and/or modify it under the terms of the GNU Lesser General Public License * version 3 of the License *",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3 *",
    "agpl3-free": "* redistribute it and/or modify it under the terms of the GNU Affero General Public License * version 3 of the License *",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3 *",
    "epl2-notice": "* made available under the terms of the Eclipse Public License 2.0 *",
    "epl2-versioned": "* made available under the terms of the Eclipse Public License v. 2.0 *",
    "epl2-title": "Eclipse Public License - v 2.0 *",
    "epl1-notice": "* made available under the terms of the Eclipse Public License v1.0 *",
    "epl1-title": "Eclipse Public License - v 1.0 *",
    "unlicense-release": "* This is free and unencumbered software released into the public domain *",
    "boost-notice": "* Distributed under the Boost Software License, Version 1.0 *",
    "boost-title": "Boost Software License - Version 1.0 *",
    "zlib-disclaimer": "* This software is provided 'as-is', without any express or implied warranty *",
    "zlib-grant": "* Permission is granted to anyone to use this software for any purpose, including commercial applications *",
    "mpl-title": "Mozilla Public License Version 2.0 *",
    "mpl-notice": "* This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0 *",
    "cc-by-nc": "* Licensed under CC BY-NC 4.0 *",
    "cc-by-nc-work": "* This work is licensed under * Creative Commons Attribution-NonCommercial 4.0 International License *",
    "cc-by": "* Licensed under CC BY 4.0 *",
    "cc-by-work": "* This work is licensed under * Creative Commons Attribution 4.0 International License *",
    "cc-by-sa": "* Licensed under CC BY-SA 4.0 *",
    "cc-by-sa-work": "* This work is licensed under * Creative Commons Attribution-ShareAlike 4.0 International License *",
    "cc0-waiver": "* waived all copyright and related or neighboring rights to *",
    "cc0": "* dedicated to the public domain *",
    "reserved": "* All rights reserved",
}
#: Open licences keep rights too, so this one counts only where no other is found.
RESERVED = "Proprietary"
#: Rules: licence, kind of evidence, and the identifiers that must follow one another in this order.
RULES = [
    ("Apache-2.0", "notice", ["apache-notice"]),
    ("Apache-2.0", "header", ["apache-notice", "apache-compliance", "apache-basis"]),
    ("Apache-2.0", "text", ["apache-title"]),
    ("MIT", "notice", ["mit-notice"]),
    ("MIT", "notice", ["mit-licensed"]),
    ("MIT", "notice", ["mit-title"]),
    ("MIT", "text", ["mit-grant", "mit-condition", "as-is"]),
    ("ISC", "text", ["isc-grant", "as-is"]),
    ("ISC", "text", ["isc-grant", "isc-condition", "isc-disclaimer"]),
    ("BSD-2-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("GPL-3.0", "notice", ["gpl3-notice"]),
    ("GPL-3.0", "header", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0", "text", ["gpl-title"]),
    ("GPL-2.0", "header", ["gpl2-free", "gpl-hope"]),
    ("GPL-2.0", "text", ["gpl2-title"]),
    ("LGPL-2.1", "header", ["lgpl2-free", "gpl-hope"]),
    ("LGPL-2.1", "text", ["lgpl2-title"]),
    ("LGPL-3.0", "header", ["lgpl3-free", "gpl-hope"]),
    ("LGPL-3.0", "text", ["lgpl3-title"]),
    ("AGPL-3.0", "header", ["agpl3-free", "gpl-hope"]),
    ("AGPL-3.0", "text", ["agpl3-title"]),
    ("EPL-2.0", "notice", ["epl2-notice"]),
    ("EPL-2.0", "notice", ["epl2-versioned"]),
    ("EPL-2.0", "text", ["epl2-title"]),
    ("EPL-1.0", "notice", ["epl1-notice"]),
    ("EPL-1.0", "text", ["epl1-title"]),
    ("Unlicense", "text", ["unlicense-release"]),
    ("BSL-1.0", "notice", ["boost-notice"]),
    ("BSL-1.0", "text", ["boost-title"]),
    ("Zlib", "text", ["zlib-disclaimer", "zlib-grant"]),
    ("MPL-2.0", "notice", ["mpl-notice"]),
    ("MPL-2.0", "text", ["mpl-title"]),
    ("CC-BY-NC-4.0", "notice", ["cc-by-nc"]),
    ("CC-BY-NC-4.0", "notice", ["cc-by-nc-work"]),
    ("CC-BY-4.0", "notice", ["cc-by"]),
    ("CC-BY-4.0", "notice", ["cc-by-work"]),
    ("CC-BY-SA-4.0", "notice", ["cc-by-sa"]),
    ("CC-BY-SA-4.0", "notice", ["cc-by-sa-work"]),
    ("CC0-1.0", "notice", ["cc0"]),
    ("CC0-1.0", "notice", ["cc0-waiver"]),
    (RESERVED, "notice", ["reserved"]),
]
#: Every known sentence holds one of these, so texts and sentences without them need no further look.
CUE = r"(?i)licen[sc]e|permi(?:ssion|tted)|copyright|warrant|redistribut|endorse|public domain|rights reserved|CC BY"
#: A sentence ends at a stop, but not a semicolon, before white space, but not after "v.", at an empty line, or at the end of the text.
SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with one space between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def fixed_parts(sentence: str) -> list[str]:
    """The normalised words of a known sentence between its wildcards."""
    return [" ".join(re.findall(r"\w+", part.lower())) for part in sentence.split("*")]


def sentence_pattern(sentence: str) -> str:
    """Pattern of a known sentence over normalised text."""
    return "^" + ".*".join(rf"\b{part}\b" if part else "" for part in fixed_parts(sentence)) + "$"


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences found in each document: ``doc_id``, ``licence``, ``evidence``, ``sentence_ids``.

    A document has one row for each licence and kind of evidence, and none when no rule matches;
    ``sentence_ids`` are all its known sentences in order.  Sentences may run over several lines,
    and a line that is a sentence by itself counts too.  Reserved rights count only where no licence is found.  Null and empty texts match nothing.  Rows
    that repeat id and text give one result.
    """
    cued = docs.select("doc_id", "text").where(F.col("text").rlike(CUE))
    sentences = (cued.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(F.split("text", SENTENCE_END)).alias("nth", "sentence"))
                 .where(F.col("sentence").rlike(CUE)))
    # A sentence as a whole comes as line -1, its lines after it.
    units = sentences.select("doc_id", "body", "nth", F.posexplode(F.concat(
        F.array("sentence"), F.when(F.instr("sentence", "\n") > 0, F.split("sentence", "\n")).otherwise(F.array()))).alias("line", "unit"))
    # Known sentences that share a sentence of the text are in the order in which they begin.
    known = F.array(*[F.when(F.col("words").rlike(sentence_pattern(s)), F.struct(
        F.instr("words", next(filter(None, fixed_parts(s)))).alias("at"), F.lit(name).alias("sentence_id"))) for name, s in SENTENCES.items()])
    found = (units.select("doc_id", "body", "nth", "line", normalised(F.col("unit")).alias("words"))
             .select("doc_id", "body", "nth", "line", F.explode(F.array_compact(known)).alias("known"))
             .select("doc_id", "body", "nth", "line", "known.*"))
    ordered = (found.groupBy("doc_id", "body").agg(F.sort_array(F.collect_set(F.struct("nth", "line", "at", "sentence_id"))).alias("found"))
               .select("doc_id", F.col("found.sentence_id").alias("sentence_ids")))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    matched = F.array(*[F.when(sequence.rlike(".*".join(f" {i} " for i in ids)),
                               F.struct(F.lit(licence).alias("licence"), F.lit(kind).alias("evidence")))
                        for licence, kind, ids in RULES])
    rules = ordered.select("doc_id", "sentence_ids", F.array_distinct(F.array_compact(matched)).alias("rules"))
    granted = F.filter("rules", lambda rule: rule["licence"] != RESERVED)
    return (rules.select("doc_id", "sentence_ids", F.explode(F.when(F.size(granted) > 0, granted).otherwise(F.col("rules"))).alias("rule"))
            .select("doc_id", "rule.licence", "rule.evidence", "sentence_ids"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences found in the whole texts of ``documents``."""
    return find_licences(read_table(spark, root, "documents"))
