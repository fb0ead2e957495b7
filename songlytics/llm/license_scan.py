"""Licence scans: known sentences first, then rules over their order.

A text is cut into sentences, and each is normalised to its lower-case letters and
digits.  Known licence sentences have identifiers, so a text becomes a short
sequence of them.  A rule names the identifiers that a licence's notice or text
consists of, in order; other text may stand in between.  Rules are tried in
order, and a licence whose sentences are a part of another's comes after it.

Everything runs as built-in expressions in one pass, without a shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.tables import read_table, whole_row

#: Sentences of licence notices and texts, by identifier.
SENTENCES = {
    "mit-short": "Released under the MIT License.",
    "mit-short-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 "software and associated documentation files (the \"Software\"), to deal in the Software "
                 "without restriction, including without limitation the rights to use, copy, modify, merge, "
                 "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                 "to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
                    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
                    "PURPOSE AND NONINFRINGEMENT.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                  "option) any later version.",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation;",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "gpl2-only": "version 2 of the License.",
    "lgpl-free": "This library is free software:",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or "
                   "(at your option) any later version.",
    "lgpl21-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                    "License as published by the Free Software Foundation;",
    "lgpl21-version": "either version 2.1 of the License, or (at your option) any later version.",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or "
                   "(at your option) any later version.",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-allowed": "Redistribution and use in source and binary forms, with or without modification, are "
                   "permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of "
                  "conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials "
                  "provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                   "endorse or promote products derived from this software without specific prior written "
                   "permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                 "without fee is hereby granted, provided that the above copyright notice and this permission "
                 "notice appear in all copies.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-4-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                       "International License.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-sa-4-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                       "License.",
    "all-rights": "All rights reserved.",
}

#: Licences by the identifiers that a file's SPDX line may give for them.
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache-2.0",),
    "GPL-3.0": ("GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "BSD-3-Clause": ("BSD-3-Clause",),
    "BSD-2-Clause": ("BSD-2-Clause",),
    "ISC": ("ISC",),
    "CC-BY-NC-4.0": ("CC-BY-NC-4.0",),
    "CC-BY-4.0": ("CC-BY-4.0",),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0",),
    "GPL-2.0": ("GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"),
    "LGPL-2.1": ("LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"),
    "LGPL-3.0": ("LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "AGPL-3.0": ("AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "MPL-2.0": ("MPL-2.0",),
    "Unlicense": ("Unlicense",),
}
SENTENCES |= {f"spdx-{i}": f"SPDX-License-Identifier: {i}" for ids in SPDX_IDS.values() for i in ids}

#: (licence, sentence identifiers in order, licences tried before that rule it out).
RULES = (
    *((name, (f"spdx-{i}",), ()) for name, ids in SPDX_IDS.items() for i in ids),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty"), ()),
    ("MIT", ("mit-short",), ()),
    ("MIT", ("mit-short-2",), ()),
    ("Apache-2.0", ("apache-grant", "apache-use"), ()),
    ("Apache-2.0", ("apache-short",), ()),
    ("GPL-3.0", ("gpl-free", "gpl3-terms"), ()),
    ("GPL-3.0", ("gpl3-short",), ()),
    ("BSD-3-Clause", ("bsd-allowed", "bsd-source", "bsd-binary", "bsd-endorse"), ()),
    ("BSD-2-Clause", ("bsd-allowed", "bsd-source", "bsd-binary"), ("BSD-3-Clause",)),
    ("ISC", ("isc-grant",), ()),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",), ()),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-long",), ()),
    ("CC-BY-4.0", ("cc-by-4-long",), ()),
    ("CC-BY-4.0", ("cc-by-4",), ()),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",), ()),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-long",), ()),
    ("GPL-2.0", ("gpl2-terms", "gpl2-version"), ()),
    ("GPL-2.0", ("gpl2-terms", "gpl2-only"), ()),
    ("LGPL-2.1", ("lgpl21-terms", "lgpl21-version"), ()),
    ("LGPL-3.0", ("lgpl3-terms",), ()),
    ("AGPL-3.0", ("agpl3-terms",), ()),
    ("MPL-2.0", ("mpl2-terms",), ()),
    ("Unlicense", ("unlicense",), ()),
    ("all-rights-reserved", ("all-rights",),
     ("MIT", "Apache-2.0", "GPL-3.0", "BSD-3-Clause", "BSD-2-Clause", "ISC", "GPL-2.0", "LGPL-2.1", "LGPL-3.0",
      "AGPL-3.0", "MPL-2.0", "Unlicense")),
)

#: A sentence ends at white space after one of these marks, or at an empty line.  The marks
#: in "License, v. 2.0" and before an SPDX identifier don't end one.
SENTENCE_END = r"(?<=[.!?:;])(?<!License, v\.|SPDX-License-Identifier:)\s+|\n\s*\n"


def normalized(sentence: Column) -> Column:
    """Lower-case ASCII letters and digits, with one space between the runs."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences in a text, in their order.

    Lines may be wrapped anywhere.  Where a sentence as a whole is unknown, known
    ones are looked for that fill one or more of its lines, so that notices are
    found between lines without an end mark.
    """
    known = F.create_map(*(part for name, sentence in sentences.items()
                           for part in (normalized(F.lit(sentence)), F.lit(name))))

    # Of two known sentences that start at the same line, the longer one is meant.
    words = sorted((re.findall("[a-z0-9]+", s.lower()) for s in sentences.values()), key=len, reverse=True)
    whole_lines = "(?m)^(?:" + "|".join(r"[ \n]+".join(w) for w in words) + ")$"

    def identify(sentence: Column) -> Column:
        whole = F.try_element_at(known, normalized(sentence))
        lines = F.regexp_replace(F.regexp_replace(F.lower(sentence), r"[^a-z0-9\n]+", " "), "(?m)^ | $", "")
        found = F.transform(F.regexp_extract_all(lines, F.lit(whole_lines), F.lit(0)),
                            lambda match: F.try_element_at(known, normalized(match)))
        return (F.when(whole.isNotNull(), F.array(whole))
                .when(F.contains(sentence, F.lit("\n")), found))

    return F.flatten(F.array_compact(F.transform(F.split(text, SENTENCE_END), identify)))


def matching_licenses(ids: Column, rules=RULES) -> Column:
    """Licences whose rules fit a sequence of sentence identifiers, in the rules' order."""
    sequence = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    fits: dict[str, Column] = {}
    for name, wanted, stronger in rules:
        found = sequence.rlike(".*".join(rf"\|{i}\|" for i in wanted))
        found = reduce(lambda a, b: a & ~b, (fits[s] for s in stronger), found)
        fits[name] = fits[name] | found if name in fits else found
    return F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in fits.items())))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add to every row its licence sentences and licences: (row, sentence_ids, licenses).

    ``row`` holds the input's columns.  A null or empty text has neither.
    """
    rows = docs.select(whole_row(docs),
                       sentence_ids(F.coalesce(F.col(text), F.lit(""))).alias("sentence_ids"))
    return rows.withColumn("licenses", F.when(F.size("sentence_ids") == 0, F.array().cast("array<string>"))
                           .otherwise(matching_licenses(F.col("sentence_ids"))))


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licences it states and the sentences that state them."""
    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    return scanned.select("row.doc_id", "licenses", "sentence_ids",
                          (F.size("licenses") > 0).alias("licensed"))
