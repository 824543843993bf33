"""Personal data and licence notices against plain patterns over whole texts.

All personal data and notices here are made up for the tests.
"""

import random
import re

import pytest

from dispatchboard.llm.licences import find_notices, licence_notices
from dispatchboard.llm.personal_data import BASE_KINDS, find_spans, personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        odd = sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
        return 13 <= len(digits) <= 19 and odd % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, *m.span()) for kind in BASE_KINDS for m in re.finditer(PLAIN[kind], text) if valid(kind, m[0])]


@pytest.mark.parametrize("alphabet", ["a.@-_ é", "01.25 -", "+12 ().-3a", "4 -+.@a\n1", "0123456789 -"])
def test_base_spans_match_plain_patterns(alphabet):
    rng = random.Random(6)
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
        assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == plain_spans(text), text


def test_added_kinds_and_redaction():
    text = "é see ftp://ann:pw1@host/x, IBAN: DE89370400440532013000 or account no. 77-1234; mail ann@mail.example.org! Token ring, account closed"
    assert {(kind, text[a:b]) for kind, a, b in find_spans(text)} >= {("login", "ftp://ann:pw1@host/x,"), ("account", "DE89370400440532013000"), ("account", "77-1234"), ("email", "ann@mail.example.org")}
    assert redact(text) == "é see [login] IBAN: [account] or account no. [account]; mail [email]! Token ring, account closed"
    assert redact(None) is None and redact("") == "" and redact("clean text") == "clean text"


@pytest.mark.parametrize("cue", ["API key", "Tax ID", "IBAN", "aPi_KeY", "Access token"])
@pytest.mark.parametrize("secret", ["pat_" + "a1B2c3_" * 13, "0f" * 64, "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "AT61 1904 3002 3457 3201", "GB29 NWBK 6016 1331 9268 19", "DE12 3456 7890 1234 5678 90", "DE89 37040044 0532013000"])
def test_long_and_spaced_identifiers(cue, secret):
    assert redact(f"\u0130 {cue}: {secret} from the form") == f"\u0130 {cue}: [account] from the form"


def test_words_after_a_short_identifier_stay():
    for text in ("account no. AB12 was closed in 2019 by the bank", "token abc-token is here in 2019"):
        assert redact(text) == text
    assert redact("token abc-token: 12345678") == "token abc-token: [account]"


def test_long_texts_take_linear_time():
    for unit in ("tokena-", "token AB12 ", "1", "a", "a@", "+1 ", "1.", "token ", "://a", "@", "- "):
        find_spans(unit * 200_000)


def test_personal_data_column(spark):
    docs = spark.createDataFrame([(1, "call +1 (555) 010-9999"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.found] for r in docs.select("doc_id", personal_data("text").alias("found")).collect()}
    assert got == {1: [("phone", 5, 22)], 2: [], 3: []}


def test_names_match_plain_search():
    rng = random.Random(7)
    words = ["mit", "license", "MIT", "License,", "apache", "cc", "by", "gnu", "general", "public", "é", "-", "x"]
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for _ in range(2000):
        text = " ".join(rng.choices(words, k=rng.randrange(30)))
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        want = sorted((i, label) for phrase, label in names.items() for i in range(len(plain)) if plain[i : i + len(phrase.split())] == phrase.split())
        n_words, found = find_notices(text.encode())
        assert n_words == len(plain)
        assert sorted((first, notice.label) for notice, first, _, _ in found if not notice.errors) == want


def test_misspelt_notices():
    text = "Start. Relased under the MIT Licence! Then Redistribution & use in source and binary forms of it"
    _, found = find_notices(text.encode())
    assert [(n.label, first, end) for n, first, end, _ in found] == [("mit", 1, 6), ("bsd", 7, 14)]
    assert find_notices(b"The licensed driver was released under the bridge")[1] == []
    assert find_notices(None) == (0, []) and find_notices(b"") == (0, [])


def test_notices_column(spark):
    docs = spark.createDataFrame([("under the MIT license",), (None,)], "text string")
    rows = docs.select(licence_notices("text").alias("found")).collect()
    assert sorted((r.found.n_words, len(r.found.notices)) for r in rows) == [(0, 0), (4, 1)]
