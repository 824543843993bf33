"""Find and redact personal data around anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, schemes, plus signs,
digits and words that announce an identifier. Parsers for each kind then expand
an anchor to the boundaries of the item and validate it:

* ``email``, ``ip``, ``card`` (Luhn) and ``phone`` by their written forms;
* ``login``: a web address that carries a user name or password;
* ``account``: an identifier with four digits or more after a word such as
  "IBAN", "account" or "token", in any case and of any length. An IBAN may be
  printed in groups.

Each parser reads a stretch of text once, so long texts take linear time.
Spans count characters from 0, the end exclusive. Spans of one kind never
overlap; those of different kinds may. A missing text has no spans.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

CUES = ("account", "acct", "iban", "passport", "ssn", "social security", "tax id", "driver license", "token", "api key", "api_key", "password", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9+][0-9\x20().+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_AUTHORITY = re.compile(r"[^\s/?#@\"'<>]+@[^\s\"'<>]+")
_IDENTIFIER = re.compile(r"(?:\s?(?:number|no\.?|id|key))?[\s\"']{0,3}[:=#]?[\s\"']{0,3}([A-Za-z]{2}[0-9]{2}(?=[\x20\xA0])|[A-Za-z0-9][A-Za-z0-9_-]{5})", re.IGNORECASE)
_RUN = re.compile(r"[A-Za-z0-9_-]+")
_SPACED_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[\x20\xA0]?[A-Za-z0-9]){11,30}")
_IBAN_GROUPS = re.compile(r"[A-Z]{2}[0-9]{2}(?:[\x20\xA0][A-Z]{4})?(?:[\x20\xA0](?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}\b){2,7}(?:[\x20\xA0][0-9]{1,3}\b)?")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(written: str) -> bool:
    """Whether the check digits are right."""
    signs = re.sub(r"[\x20\xA0]", "", written)
    return len(signs) >= 15 and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1


def _identifier_end(text: str, start: int) -> int:
    """End of an identifier; an IBAN goes on over single spaces, to where its check digits fit or its groups of four end."""
    end = _RUN.match(text, start).end()
    if end - start < 15:
        if spaced := _SPACED_IBAN.match(text, start):
            for last in range(spaced.end(), end, -1):
                if not text[last : last + 1].isalnum() and text[last - 1].isalnum() and _iban(text[start:last]):
                    return last
        if groups := _IBAN_GROUPS.match(text, start):
            return groups.end()
    return end


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "0123456789+":
        automaton.add_word(sign, ("number", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("://", ("scheme", 3))
    for cue in CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def _numbers(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Addresses, cards and phone numbers in a stretch of digits and their signs."""
    found = [("ip", *m.span()) for m in _IP.finditer(text, start, end) if all(len(part) < 4 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text, start, end):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text, start, end) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text, by kind in the order of ``KINDS``, then by start."""
    found: list[tuple[str, int, int]] = []
    read = dict.fromkeys(("number", "at", "scheme", "cue"), 0)
    passed = 0  # up to here, identifiers have too few digits
    lowered = (text or "").replace("\u0130", "i").lower()  # the only letter that lower() makes longer
    for last, (anchor, width) in _anchors().iter(lowered):
        at, end = last + 1 - width, last + 1
        if at < read[anchor]:
            continue
        if anchor == "number":
            read[anchor] = _NUMERIC.match(text, at).end()
            found += _numbers(text, at, read[anchor])
        elif anchor == "at":
            start = at
            while start > read[anchor] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, end)):
                found.append(("email", start, domain.end()))
                read[anchor] = domain.end()
        elif anchor == "scheme":
            start = at
            while start > read[anchor] and text[start - 1].isalpha():
                start -= 1
            if start < at and (rest := _AUTHORITY.match(text, end)):
                found.append(("login", start, rest.end()))
                read[anchor] = rest.end()
        elif (at == 0 or not text[at - 1].isalnum()) and (named := _IDENTIFIER.match(text, end)) and named.start(1) >= passed:
            start = named.start(1)
            stop = _identifier_end(text, start)
            if stop - start >= 6 and sum(map(str.isdigit, text[start:stop])) >= 4:
                found.append(("account", start, stop))
                read[anchor] = stop
            else:
                passed = stop
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def personal_data(text: Column | str) -> Column:
    """Spans of each text: an array of ``kind``, ``start`` and ``end``."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_spans(text)] for text in texts], dtype=object)

    return spans(text)


def redact(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def redacted(text: Column | str) -> Column:
    """Each text without its personal data."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return cleaned(text)
