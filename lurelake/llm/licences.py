"""Licences recognised by their sentences.

A text is cut into sentences, which are normalised (lower case, words only) and
looked up in a table of known licence sentences. That turns a text into a short
sequence of sentence identifiers. Ordered rules then name the licence: a rule
matches if its identifiers appear in the sequence in its order, and a match
takes its sentences away from later rules, so longer licences come first.

Null and empty texts have no licence.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lurelake.llm.scan import add_columns

PUBLISHED = "as published by the Free Software Foundation, either version"

# Sentences of public licences and notices, by identifier. A trailing "*" accepts any further words.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-title": "The MIT License",
    "mit-title-2": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy *",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies *",
    "as-is": 'The software is provided "as is", without warranty of any kind *',
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-2": 'Licensed under the Apache License, Version 2.0 (the "License") *',
    "apache-terms": "You may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at *",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-notice-2": "Licensed under the GNU General Public License, version 3 *",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2",
    # Notices begin with "This program is free software:" or another name.
    **{
        f"{name}-grant": f"You can redistribute it and/or modify it under the terms of {terms} *"
        for name, terms in {
            "gpl3": f"the GNU General Public License {PUBLISHED} 3 of the License",
            "gpl2": f"the GNU General Public License {PUBLISHED} 2 of the License",
            "gpl2-only": "the GNU General Public License version 2 as published by the Free Software Foundation",
            "gpl3-only": "the GNU General Public License version 3 as published by the Free Software Foundation",
            "gpl": "the GNU General Public License",
            "lgpl3": f"the GNU Lesser General Public License {PUBLISHED} 3 of the License",
            "lgpl21": f"the GNU Lesser General Public License {PUBLISHED} 2.1 of the License",
            "lgpl2": f"the GNU Library General Public License {PUBLISHED} 2 of the License",
            "lgpl": "the GNU Lesser General Public License",
            "agpl3": f"the GNU Affero General Public License {PUBLISHED} 3 of the License",
        }.items()
    },
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl2-title": "GNU Library General Public License Version 2, June 1991",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "agpl-notice": "This work is licensed under the GNU Affero General Public License, version 3",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright *",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted *",
    "bsd-source": "Redistributions of source code must retain the above copyright notice *",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice *",
    "bsd-names": "Neither the name of *",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose *",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# Licences by the sentences that must follow one another; the first rule that matches takes its sentences.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-title", "mit-grant", "mit-condition", "as-is"]),
    ("MIT", ["mit-title-2", "mit-grant", "mit-condition", "as-is"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("Apache-2.0", ["apache-notice-2", "apache-terms", "apache-copy"]),
    ("Apache-2.0", ["apache-notice-2"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl3-notice-2"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("AGPL-3.0", ["agpl-notice"]),
    *((licence, [f"{name}-{part}"]) for part in ("title", "grant") for name, licence in {
        "gpl3": "GPL-3.0", "gpl2": "GPL-2.0", "lgpl3": "LGPL-3.0", "lgpl21": "LGPL-2.1", "lgpl2": "LGPL-2.0", "agpl3": "AGPL-3.0",
    }.items()),
    ("GPL-2.0", ["gpl2-only-grant"]),
    ("GPL-3.0", ["gpl3-only-grant"]),
    ("LGPL", ["lgpl-grant"]),
    ("GPL", ["gpl-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC0-1.0", ["cc0"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Unlicense", ["unlicense"]),
]

SENTENCE_END = re.compile(r"(?<=[.!?:])\s+|(?<=software;)\s+|\n[ \t]*\n")
VERSION = re.compile(r"(?<=\b[vV]\.)[ \t]+(?=\d)")  # no sentence ends within "v. 2.0"
WORD = re.compile(r"[^\W_]+")
KEY_WORDS = 3  # a sentence is looked up by its first words

FIELDS = [T.StructField("sentences", T.ArrayType(T.StringType())), T.StructField("licences", T.ArrayType(T.StringType()))]


def normalise(sentence: str) -> tuple[str, ...]:
    """The sentence's words in lower case."""
    return tuple(WORD.findall(sentence.lower()))


def _by_first_words() -> dict[tuple[str, ...], list[tuple[tuple[str, ...], bool, str]]]:
    table: dict[tuple[str, ...], list[tuple[tuple[str, ...], bool, str]]] = {}
    for name, sentence in SENTENCES.items():
        words = normalise(sentence)
        table.setdefault(words[:KEY_WORDS], []).append((words, sentence.endswith("*"), name))
    for known in table.values():
        known.sort(key=lambda k: -len(k[0]))  # the longest sentence that fits
    return table


KNOWN = _by_first_words()
# A text without any of these words has no known sentence.
TELLING = re.compile(
    "licen[sc]e|permission|redistribut|copyright|warranty|free software|neither the name|public domain", re.IGNORECASE
)


def find_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order."""
    if not TELLING.search(text):
        return []
    found = []
    for sentence in SENTENCE_END.split(VERSION.sub("", text)):
        for piece in (sentence, *(sentence.split("\n") if "\n" in sentence else ())):
            words = normalise(piece)
            name = next(
                (n for known, more, n in KNOWN.get(words[:KEY_WORDS], ())
                 if words == known or more and words[: len(known)] == known),
                None,
            )
            if name:
                found.append(name)
                if piece is sentence:
                    break
    return found


def match_rules(sentences: list[str]) -> list[str]:
    """Licences whose rules match, in order of the rules, each once."""
    left, names = list(sentences), []
    for name, rule in RULES:
        while True:
            places, at = [], 0
            for wanted in rule:
                if wanted not in left[at:]:
                    break
                at = left.index(wanted, at) + 1
                places.append(at - 1)
            if len(places) < len(rule):
                break
            left = [s for k, s in enumerate(left) if k not in places]
            if name not in names:
                names.append(name)
    return names


def find_licences(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with known licence ``sentences`` and the ``licences`` they make up."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        found = [find_sentences(t or "") for t in part["text"].to_pylist()]
        kind = pa.list_(pa.string())
        return [pa.array(found, kind), pa.array([match_rules(s) for s in found], kind)]

    return add_columns(docs, compute, FIELDS, carry)
