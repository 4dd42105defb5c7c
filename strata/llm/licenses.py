"""Recognising licences in documents by their sentences.

Each sentence of a text is normalised and looked up among known licence sentences. The
identifiers found, in text order, are then matched against ordered rules: a licence is a
sequence of sentence identifiers. Longer sequences are tried first, and what one rule has
matched is not matched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.inputs import read_table

#: Known sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-header-1": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-header-2": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-header-3": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "apache-header-4": "See the License for the specific language governing permissions and limitations under the License.",
    "mit-line": "Released under the MIT License.",
    "mit-line-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-line": "This work is licensed under the GNU General Public License, version 2.",
    "gpl3-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0.",
    "cc-by-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0.",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: Licences and the sentences that make them, in order; several rules may name one licence.
RULES = [
    ("Apache-2.0", ["apache-header-1", "apache-header-2", "apache-header-3", "apache-header-4"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("GPL-3.0-or-later", ["gpl3-header", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-header", "gpl-warranty"]),
    ("Apache-2.0", ["apache-header-1"]),
    ("Apache-2.0", ["apache-line"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-line"]),
    ("MIT", ["mit-line-licensed"]),
    ("GPL-3.0-or-later", ["gpl3-header"]),
    ("GPL-2.0-or-later", ["gpl2-header"]),
    ("GPL-3.0-only", ["gpl3-line"]),
    ("GPL-2.0-only", ["gpl2-line"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-line"]),
    ("CC-BY-4.0", ["cc-by-line"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-line"]),
    ("MPL-2.0", ["mpl-header"]),
]

#: A sentence ends at a mark that white space follows, or at an empty line.
SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
#: Marks at the start of a line, as those of a comment. Without them, an empty comment line is an empty line.
LINE_MARKS = r"(?m)^[^\p{L}\p{N}\n]*+(?:(?:dnl|rem|REM)\b)?"


def normalized(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one blank."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentences_of(text: Column) -> Column:
    """The sentences of a text, in order; one that spans lines is followed by each of its lines.

    So a notice is found both when its sentence is wrapped and when it has a line of its own
    after text without a closing mark. Text in a source comment counts as without comment marks.
    """
    with_lines = lambda s: F.when(F.contains(s, F.lit("\n")), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s))
    return F.flatten(F.transform(F.split(F.regexp_replace(text, LINE_MARKS, ""), SENTENCE_END), with_lines))


def recognize(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Licences in the whole texts of docs (doc_id, text).

    Returns one row for each row of docs with a known sentence: doc_id, sentence_ids (in text
    order), licenses (sorted, each once; empty if no rule matches) and n_unmatched (sentences that
    no rule used). Null and empty texts have no sentence and no row. Repeated rows are judged
    each, extra columns are ignored. A known sentence counts by its first part up to a mark that
    white space follows. Nothing is shuffled; rules of equal length are tried in the given order.
    """
    keys = docs.sparkSession.createDataFrame(list(sentences.items()), "id string, sentence string")
    keys = keys.select(normalized(F.split("sentence", SENTENCE_END)[0]), "id").collect()  # as many as there are known sentences
    known = F.create_map(*(F.lit(x) for pair in keys for x in pair))
    shortest = min(len(k) for k, _ in keys)

    near = F.filter(sentences_of(F.col("text")), lambda s: F.length(s) >= shortest)
    ids = F.filter(F.transform(near, lambda s: F.try_element_at(known, normalized(s))), lambda i: i.isNotNull())
    found = docs.select("doc_id", ids.alias("sentence_ids")).filter(F.size("sentence_ids") > 0)

    tagged = lambda items: "".join(f"<{i}>" for i in items)
    ordered = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(tagged(items)).alias("items")) for name, items in sorted(rules, key=lambda r: -len(r[1]))))
    start = F.struct(
        F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">")).alias("rest"),
        F.lit(None).cast("array<string>").alias("names"),
    )

    def apply(state: Column, rule: Column) -> Column:
        names = F.coalesce(state["names"], F.array().cast("array<string>"))
        hit = F.contains(state["rest"], rule["items"])
        return F.struct(
            F.replace(state["rest"], rule["items"], F.lit("#")).alias("rest"),
            F.when(hit, F.array_append(names, rule["name"])).otherwise(names).alias("names"),
        )

    judged = found.withColumn("judged", F.aggregate(ordered, start, apply))
    left = F.length(F.regexp_replace("judged.rest", "[^<]", ""))
    return judged.select("doc_id", "sentence_ids", F.array_sort(F.array_distinct("judged.names")).alias("licenses"), left.alias("n_unmatched"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that states a licence, with the licences and the sentences found."""
    return recognize(read_table(spark, data_dir, "documents"))
