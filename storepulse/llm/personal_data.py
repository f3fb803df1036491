"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs,
digits, URL schemes and words that announce an identifier. From each anchor a
local parser widens to the run of characters its kind may hold, parses that run
and validates what it finds. No pattern ever runs over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMAIL, IP, CARD, PHONE, URL_LOGIN, ACCOUNT = "email", "ip", "card", "phone", "url_login", "account"
KINDS = (EMAIL, IP, CARD, PHONE, URL_LOGIN, ACCOUNT)

CUES = ("iban", "ssn", "passport", "account no", "account number", "tax id", "social security")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")


def luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(code: str) -> bool:
    """ISO 13616: moved by four and read in base 36, the number leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn(digits)


# For each anchor: the kind, the characters its run may hold, the form within the run, the check.
ASCII = "A-Za-z0-9"
PARSERS: dict[str, tuple[tuple[str, re.Pattern, re.Pattern, Callable[[str], bool]], ...]] = {
    "+": ((PHONE, re.compile(r"[+0-9 ().-]"), re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda m: 9 <= len(_digits(m)) <= 15),),
    "0": (
        (IP, re.compile(r"[0-9.]"), re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), lambda m: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.split("."))),
        (CARD, re.compile(r"[0-9 -]"), re.compile(r"[0-9](?:[ -]?[0-9])+"), _card),
    ),
}
NOT_IN_RUN = {kind: re.compile(f"[^{run.pattern[1:]}") for parsers in PARSERS.values() for kind, run, _, _ in parsers}
LOCAL_PART = re.compile(rf"[{ASCII}._%+-]")
DOMAIN = re.compile(rf"[{ASCII}-]+(?:\.[{ASCII}-]+)+")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@:]+")
IDENTIFIER = re.compile(rf"[ \t:#=.]{{0,4}}([A-Za-z]{{0,2}}[0-9](?:[ -]?[{ASCII}]){{5,33}})(?![{ASCII}])")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+":
        found.add_word(sign, (sign, 1))
    for digit in "0123456789":
        found.add_word(digit, ("0", 1))
    for word in SCHEMES:
        found.add_word(word, ("scheme", len(word)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each find. Finds of a kind never overlap."""
    done = dict.fromkeys(KINDS, 0)  # up to where each kind has been parsed
    for at, (anchor, size) in automaton.iter(text):
        if anchor == "@":
            start, m = at, DOMAIN.match(text, at + 1)
            while start > done[EMAIL] and LOCAL_PART.match(text, start - 1):
                start -= 1
            if m and start < at:
                done[EMAIL] = m.end()
                yield EMAIL, start, m.end()
        elif anchor == "scheme":
            m = LOGIN.match(text, at + 1)
            if m and m.start() >= done[URL_LOGIN]:
                done[URL_LOGIN] = m.end()
                yield URL_LOGIN, m.start(), m.end()
        elif anchor == "cue":
            m = IDENTIFIER.match(text, at + 1)
            before = at - size
            if m and m.start(1) >= done[ACCOUNT] and (before < 0 or not text[before].isalnum()):
                code = re.sub("[ -]", "", m[1]).upper()
                if sum(c.isdigit() for c in code) >= 6 and (not code[:2].isalpha() or len(code) < 15 or iban_valid(code)):
                    done[ACCOUNT] = m.end(1)
                    yield ACCOUNT, m.start(1), m.end(1)
        else:
            for kind, run, form, valid in PARSERS[anchor]:
                if at < done[kind]:
                    continue
                start = at
                while start > done[kind] and run.match(text, start - 1):
                    start -= 1
                stop = NOT_IN_RUN[kind].search(text, at)
                end = done[kind] = stop.start() if stop else len(text)
                for m in form.finditer(text, start, end):
                    if valid(m[0]):
                        yield kind, m.start(), m.end()


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: an array of (kind, start, end) in code points,
    end exclusive, by start and then in the order of ``KINDS``.

    Kinds: e-mail addresses, IPv4 addresses, payment cards (Luhn), phone
    numbers with country code, logins in URLs, and account or identity numbers
    after a word that announces them. Null and empty texts have an empty
    array. Other columns and repeated rows pass through; a column named
    ``found`` is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, order = _automaton(), {k: i for i, k in enumerate(KINDS)}
        for texts in batches:
            spans = (sorted(find_spans(t or "", automaton), key=lambda s: (s[1], order[s[0]])) for t in texts)
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans])

    return docs.withColumn("found", found("text"))
