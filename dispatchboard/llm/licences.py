"""Find short licence notices, also misspelt ones.

Texts are compared as words: runs of ASCII letters in lower case, digits and
characters beyond ASCII. A notice that may hold k wrong characters is split into
k + 1 parts. At least one part of any accepted copy is exact, so an Aho-Corasick
pass over the parts finds every place worth a look. There, a pattern of the
``regex`` library that allows for k errors decides, and gives the span and the
number of errors. Names of licences allow for none and are their own only part.

Long texts are read whole. A missing text counts as empty and has no notices.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    words: str
    label: str
    errors: int = 0


NAMES = (
    Notice("gnu general public license", "gpl"),
    Notice("apache license", "apache"),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit"),
)
#: Openings of public licence notices, as their authors ask to write them.
NOTICES = (
    Notice("licensed under the gnu general public license", "gpl", 4),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("licensed under the apache license version 2 0", "apache", 4),
    Notice("licensed under the creative commons attribution", "cc-by", 4),
    Notice("released under the mit license", "mit", 3),
    Notice("permission is hereby granted free of charge to any person", "mit", 5),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("all rights reserved", "reserved", 1),
)

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@cache
def _search(notices: tuple[Notice, ...]) -> tuple[ahocorasick.Automaton, dict[Notice, regex.Pattern]]:
    parts: dict[str, list[tuple[Notice, int]]] = {}
    for notice in notices:
        whole = f" {notice.words} "
        cuts = [len(whole) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            parts.setdefault(whole[start:end], []).append((notice, end))
    automaton = ahocorasick.Automaton()
    for part, owners in parts.items():
        automaton.add_word(part, owners)
    automaton.make_automaton()
    return automaton, {n: regex.compile(f"(?b)(?<= )(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.errors}}}(?= )") for n in notices if n.errors}


def find_notices(text: bytes | None, notices: tuple[Notice, ...] = NAMES + NOTICES) -> tuple[int, list[tuple[Notice, int, int, int]]]:
    """Number of words, and notices with first word, end word and errors."""
    words = (text or b"").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    automaton, patterns = _search(notices)
    spans, read = [], dict.fromkeys(notices, 0)
    for last, owners in automaton.iter(line):
        for notice, end in owners:
            start = last + 1 - end
            if not notice.errors:
                spans.append((start + 1, last, notice, 0))
            elif start >= read[notice]:
                room = 2 * notice.errors + 1
                low, high = max(0, start - room), start + len(notice.words) + 2 + room
                if match := patterns[notice].search(line, low, high):
                    spans.append((*match.span(), notice, sum(match.fuzzy_counts)))
                    read[notice] = match.end() - 1
    found, word, at = [], 0, 1
    for start, end, notice, errors in sorted(spans, key=lambda span: (span[0], span[1], span[2].words)):
        word += line.count(" ", at, start)
        at = start
        found.append((notice, word, word + 1 + line.count(" ", start, end), errors))
    return len(words), found


def licence_notices(text: Column | str) -> Column:
    """``n_words`` and ``notices`` of each text.

    A notice has its ``label``, whether it is the plain ``name`` of a licence,
    ``first_word`` and ``end_word``, and ``similarity``: the share of its
    characters that are right.
    """

    @F.pandas_udf("struct<n_words:long,notices:array<struct<label:string,name:boolean,first_word:long,end_word:long,similarity:double>>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, found = find_notices(text)
            rows.append((n_words, [{"label": n.label, "name": not n.errors, "first_word": a, "end_word": b, "similarity": 1 - e / len(n.words)} for n, a, b, e in found]))
        return pd.DataFrame(rows, columns=["n_words", "notices"])

    return scanned(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))
