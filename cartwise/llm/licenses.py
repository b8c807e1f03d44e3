"""Licence scan: identifier tags and notice phrases, and licence expressions.

Texts are reduced to their words, and one Aho-Corasick automaton finds all phrases in a
single pass. An ``SPDX-License-Identifier`` tag is followed by an expression such as
``(MIT OR GPL-3.0) AND Apache-2.0``; a shunting-yard parser evaluates how freely the text
may be used under it. Without a tag, the notices decide.

Defined results: a null or blank text has no words, no labels and score 0; a malformed
expression counts its identifiers as joined by AND; rows with null or repeated ``doc_id``
are scanned like any other; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notice phrases in lower-case words, and the licence that each names.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "all rights reserved": "proprietary",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
}
TAG = "spdx license identifier"

# How freely a text under each licence may be used: 1 freely, 0 not at all.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.1

# Bytes that aren't part of a word become spaces; A-Z become lower case.
_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
    else 0x20 for b in range(256))
_EXPRESSION = re.compile(r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n*]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def family(identifier: str) -> str:
    """Licence family of an identifier: ``GPL-3.0-or-later`` belongs to ``gpl``."""
    name = identifier.lower()
    known = [f for f in FREEDOM if name == f or name.startswith(f + "-")]
    return max(known, key=len, default=name)


def parse(expression: str) -> tuple[set[str], float]:
    """Licence families in an expression, and the freedom it grants.

    ``OR`` lets the user choose the freer side, ``AND`` binds to the stricter one, and an
    exception after ``WITH`` changes nothing here. The expression ends at the first word
    that can't continue it.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(" and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right), "with": left}[operator])

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word not in _PRECEDENCE and word != ")":
            if not waiting or waiting[-1] != "with":
                labels.add(family(word))
            values.append(FREEDOM.get(family(word), UNKNOWN_FREEDOM))
            operand_next = False
        elif not operand_next and word in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while waiting:
        apply()
    return labels, min(values, default=UNKNOWN_FREEDOM)


def phrase_automaton() -> ahocorasick.Automaton:
    """Automaton over texts whose words are joined, started and ended by one space."""
    automaton = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES | {TAG: None}).items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """All columns of the result but the first, for one text."""
    words = (text or "").encode().translate(_TABLE).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, tagged, score = [], set(), set(), False, None
    at = place = 0
    for end, (phrase, label) in automaton.iter(joined):
        begin = end - len(phrase) - 1
        # Phrases of different lengths may end in any order of their beginnings.
        place += joined.count(" ", at, begin) if begin >= at else -joined.count(" ", begin, at)
        at = begin
        if label is None:
            tagged = True
        else:
            labels.add(label)
            if phrase in BASE_PHRASES:
                base.add(label)
                starts.append(place)
    for expression in _EXPRESSION.findall(text) if tagged else ():
        found, freedom = parse(expression)
        labels |= found
        score = freedom if score is None else min(score, freedom)
    if score is None:
        score = min((FREEDOM[name] for name in labels), default=0.0)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan every text of ``docs`` (doc_id, text) for licences.

    ``n_base`` counts the places of BASE_PHRASES, ``first_word`` and ``last_word`` are the
    smallest and largest of their word numbers. ``labels`` are all licences found, ``score`` is
    the freedom that the text's licences leave, from 0 to 1.
    """
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton()
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = [scan(text.as_py(), automaton) for text in batch.column("text")]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types[1:])], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(scan_batches, SCHEMA)
