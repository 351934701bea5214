"""Licences that documents declare, found by their sentences.

A text is reduced to lower-case words and marks where a sentence may end. Known
licence sentences, which start and end at such marks and may run across others, as
wrapped lines do, have identifiers. A licence is recognised when the identifiers of
its rule occur in the text in order. The first rule that matches names the licence,
so complete licence texts come before mere mentions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table

#: A sentence may end at its stop mark, at an empty line, and before a line that starts with a capitalised word.
SENTENCE_END = r"[.:;!?]+(?=\s|$)|\n(?=\s*\n|\s*[\"(*#/-]*\s*[A-Z][a-z]|\s*$)"

#: Sentences of public licences, and of notices that name one, by identifier. <name> stands for up to twelve words,
#: such as a holder or an address; words in brackets may be missing, and of words with a bar between them one is there.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name|names of <name> nor the names of its|any|their|other contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "The name|names of <name> may not be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-named": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "gpl-free": "<name> is free software",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl2-later": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl11-header": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "epl2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License [v|version] 2.0 which <name>",
    "epl1-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1|1.0 which <name>",
    "gpl2-named": "This work is licensed under the GNU General Public License, version 2",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3",
    "mit-named": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "cc-by-named": "Licensed under CC BY 4.0",
    "cc-by-sa-named": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-named": "Licensed under CC BY-NC 4.0",
    "cc-by-nc3-named": "Licensed under CC BY-NC 3.0",
    "cc0-named": "Released under CC0 1.0",
}

#: Other names of licences in short notices, by SPDX name.
NAMES = {
    "MIT": ["MIT License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License [version] 2.0", "Apache 2.0 License"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License version 3 or later"],
    "AGPL-3.0-only": ["GNU Affero General Public License version 3"],
    "LGPL-3.0-or-later": ["GNU Lesser General Public License version 3 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License version 3"],
    "LGPL-2.1-or-later": ["GNU Lesser General Public License version 2.1 or later"],
    "LGPL-2.0-or-later": [],
    "LGPL-2.1-only": ["GNU Lesser General Public License version 2.1"],
    "GPL-3.0-or-later": ["GNU General Public License version 3 or later"],
    "GPL-3.0-only": ["GNU General Public License version 3"],
    "GPL-2.0-or-later": ["GNU General Public License version 2 or later"],
    "GPL-2.0-only": ["GNU General Public License version 2"],
    "MPL-2.0": ["Mozilla Public License [version|v] 2.0"],
    "MPL-1.1": ["Mozilla Public License [version|v] 1.1"],
    "EPL-2.0": ["Eclipse Public License [version|v] 2.0"],
    "EPL-1.0": ["Eclipse Public License [version|v] 1.0"],
    "CC-BY-NC-4.0": [], "CC-BY-NC-3.0": [], "CC-BY-SA-4.0": [], "CC-BY-4.0": [], "CC0-1.0": [],
}
_NOTICE = "[this] [work|project|software|program|library|file|code] [is] licensed|released|distributed|available under [the] [terms] [of] [the] "
_TAGGED = [(licence, f"spdx-{licence}", f"SPDX License Identifier {licence}") for licence in NAMES]
_NOTICED = [(licence, f"notice-{licence}-{number}", _NOTICE + name) for licence, names in NAMES.items()
            for number, name in enumerate([licence.replace("-", " "), *names])]
SENTENCES |= {name: sentence for _, name, sentence in _TAGGED + _NOTICED}

#: Ordered rules: SPDX licence name, and identifiers that must follow each other, with others allowed between.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-header", "apache-use"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-later"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-later"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl21-later"]),
    ("LGPL-2.0-or-later", ["gpl-free", "lgpl2-later"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MPL-1.1", ["mpl11-header"]),
    ("EPL-2.0", ["epl2-header"]),
    ("EPL-1.0", ["epl1-header"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-later"]),
    ("GPL-3.0-only", ["gpl3-named"]),
    ("GPL-2.0-only", ["gpl2-named"]),
    ("Apache-2.0", ["apache-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-named"]),
    ("CC-BY-NC-3.0", ["cc-by-nc3-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-named"]),
    ("CC-BY-4.0", ["cc-by-named"]),
    ("CC0-1.0", ["cc0-named"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-licensed"]),
    *[(licence, [name]) for licence, name, _ in _TAGGED + _NOTICED],
]


def _pattern(sentence: str) -> str:
    """A pattern for the sentence's words, with blanks and marks before each."""
    pattern = ""
    for part in re.findall(r"<name>|\[[a-z0-9|]+\]|[a-z0-9]+(?:\|[a-z0-9]+)*", sentence.lower()):
        words = part.strip("[]")
        if part == "<name>":
            pattern += "(?:[ |]+[a-z0-9]+){0,12}?"
        else:
            pattern += f"(?:[ |]+(?:{words}))?" if part[0] == "[" else f"[ |]+(?:{words})" if "|" in words else f"[ |]+{words}"
    return pattern


#: Longer sentences first, as some begin with others; the general notices last, as they also match the fixed ones.
_PATTERNS = sorted(((_pattern(sentence), name) for name, sentence in SENTENCES.items()),
                   key=lambda p: (p[1].startswith("notice-"), -len(p[0])))
_FIXED = [pattern for pattern, name in _PATTERNS if not name.startswith(("notice-", "spdx-"))]
#: Sentences with the same beginning share it, which makes the search several times faster.
_ANY_SENTENCE = "(?<=[|])(?:" + "|".join([
    *_FIXED,
    *[_pattern(start) + "(?:" + "|".join(sorted((_pattern(sentence.removeprefix(start)) for _, _, sentence in group), key=len, reverse=True)) + ")"
      for start, group in (("SPDX License Identifier ", _TAGGED), (_NOTICE, _NOTICED))],
]) + ")(?= ?[|])"
#: Every sentence has one of these; other texts need no closer look.
HINT = "(?i)licen|software|redistribution|(?:released|distributed|available)[^a-z0-9]+under"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order and with repeats."""
    alone = F.regexp_replace(text, "SPDX-License-Identifier:[^\n]*", "\n\n$0\n\n")  # a tag ends with its line
    marked = F.concat(F.lit("| "), F.regexp_replace(alone, SENTENCE_END, "| "), F.lit("|"))
    words = F.regexp_replace(F.lower(marked), "[^a-z0-9|]+", " ")

    def identify(sentence: Column) -> Column:
        return F.coalesce(*[F.when(sentence.rlike(f"^{pattern}$"), F.lit(name)) for pattern, name in _PATTERNS])

    found = F.transform(F.regexp_extract_all(words, F.lit(_ANY_SENTENCE), F.lit(0)), identify)
    return F.when(text.rlike(HINT), found)


def with_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with licence_sentences, licences and licence, replacing columns of these names.

    licence_sentences names each sentence once. licences holds every recognised
    licence in the order of the rules, licence the first of them, or null. Texts without licence sentences, and null texts, have
    empty arrays.
    """
    found = docs.withColumn("licence_sentences", F.coalesce(sentence_ids(F.col(text_col)), F.array().cast("array<string>")))
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences", "  "), F.lit(" "))
    # The earliest place of each identifier leaves most room for the next, so no other place is tried.
    matched = [F.when(sequence.rlike("^" + "".join(f"(?>.*? {i} )" for i in ids)), F.lit(name)) for name, ids in RULES]
    return found.withColumn("licences", F.array_distinct(F.array_compact(F.array(*matched)))).withColumn(
        "licence", F.get("licences", F.lit(0))).withColumn("licence_sentences", F.array_distinct("licence_sentences"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document declares."""
    return with_licences(read_table(spark, tables, "documents")).select(
        "doc_id", "licence", "licences", "licence_sentences")
