"""Personal data replaced by keyed pseudonyms of the same format.

Mail and network addresses, phone, card, account and social security numbers and
dates are found by pattern and validated. A value is then a number among all
values of its format, and a Feistel network permutes these numbers under a key.
So a pseudonym has the same format and length and still validates, equal values
get equal pseudonyms in all documents, and whoever has the key can invert them.
"""

from __future__ import annotations

import hmac
import re
from datetime import date
from functools import lru_cache
from math import isqrt, prod

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwise.llm.frames import per_document, rewrite_documents

ROUNDS = 8
DATE_FIRST, DATE_END = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# An address is only looked for where a run of its characters begins, so a very long run takes no more than one pass.
PERSONAL = re.compile(r"""
    (?<![A-Za-z0-9._%+-])[._%+-]*+(?P<mail>[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
  | (?<!\w)(?P<account>[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?)(?!\w)
  | (?<![\w-])(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-])
  | (?<![\w-])(?P<security>\d{3}-\d\d-\d{4})(?![\w-])
  | (?<![\w+-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])
  | (?<!\w)(?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,5}
                     |\+\d{1,3}(?:[ .-]?\d{2,5}){2,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w)
""", re.X | re.A)


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Where a keyed permutation of 0..size-1 takes ``value``, or what it takes there."""
    side = isqrt(size - 1) + 1
    while True:  # a square of numbers is permuted until one below size comes up
        a, b = divmod(value, side)
        for step in range(ROUNDS)[::-1 if back else 1]:
            mixed = b if not back else a
            digest = hmac.digest(key, f"{kind}:{size}:{step}:{mixed}".encode(), "sha256")
            shift = int.from_bytes(digest + hmac.digest(key, digest, "sha256"), "big") if side >> 128 \
                else int.from_bytes(digest, "big")
            a, b = ((b - shift) % side, a) if back else (b, (a + shift) % side)
        value = a * side + b
        if value < size:
            return value


def recoded(choices: list[list[str] | str], values: list[str], key: bytes, kind: str, back: bool) -> list[str]:
    """Other values from the same lists of choices."""
    number = 0
    for options, value in zip(choices, values, strict=True):
        number = number * len(options) + options.index(value)
    number = permuted(number, prod(map(len, choices)), key, kind, back)
    found = []
    for options in reversed(choices):
        number, at = divmod(number, len(options))
        found.append(options[at])
    return found[::-1]


def characters(text: str, key: bytes, kind: str, back: bool) -> str:
    """Every letter and digit changed to one of its class; the rest stays."""
    at = [k for k, c in enumerate(text) if c.isalnum()]
    classes = [next(x for x in (DIGITS, LOWER, UPPER) if text[k] in x) for k in at]
    out = list(text)
    for k, c in zip(at, recoded(classes, [text[k] for k in at], key, kind, back), strict=True):
        out[k] = c
    return "".join(out)


def luhn(digits: str) -> int:
    """The check sum of a card number, a multiple of 10 if the number is valid."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))


def card_number(text: str) -> str | None:
    """The shortest valid card number at the start of ``text`` that ends before a separator or with the text."""
    for k in [*(m.start() for m in re.finditer("[ -]", text)), len(text)]:
        digits = re.sub(r"\D", "", text[:k])
        if len(digits) >= 13 and luhn(digits) % 10 == 0:
            return text[:k]
    return None


def account_rest(code: str) -> int:
    """The remainder by 97 of an account number, its first four characters moved to the end."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


OCTETS = {1: [str(x) for x in range(10)], 2: [str(x) for x in range(10, 100)], 3: [str(x) for x in range(100, 256)]}


def is_security_number(text: str) -> bool:
    """Whether a number of this form is one that is given out."""
    return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of one value (or with ``back`` its original), None if the value isn't valid.

    Digits that follow a card number, such as its expiry date, aren't part of the value.
    Where a pseudonym would be read in another way than the value, the permutation goes
    on to the next one that isn't, so that it can be inverted.
    """
    if kind == "mail":
        name, dot, ending = text.rpartition(".")
        return characters(name, key, kind, back) + dot + ending
    if kind == "address":
        parts = text.split(".")
        if any(p not in OCTETS[len(p)] for p in parts):
            return None
        return ".".join(recoded([OCTETS[len(p)] for p in parts], parts, key, kind, back))
    if kind == "date":
        year_first = text[4] == "-"
        numbers = [int(x) for x in re.split(r"\D", text)]
        month_first = not year_first and numbers[1] > 12
        if month_first:
            numbers[:2] = numbers[1::-1]
        try:
            day = date(*(numbers if year_first else numbers[::-1]))
        except ValueError:
            return None
        if not DATE_FIRST <= day.toordinal() < DATE_END:
            return None
        while True:
            day = date.fromordinal(DATE_FIRST + permuted(day.toordinal() - DATE_FIRST, DATE_END - DATE_FIRST, key, kind, back))
            if not month_first or day.day > 12:
                break
        if month_first:
            return f"{day:%m}{text[2]}{day:%d}{text[5]}{day:%Y}"
        return f"{day}" if year_first else f"{day:%d}{text[2]}{day:%m}{text[5]}{day:%Y}"
    if kind == "card":
        found = card_number(text)
        while found:
            found = characters(found[:-1], key, kind, back) + "0"
            found = found[:-1] + str(-luhn(re.sub(r"\D", "", found)) % 10)
            if card_number(found) == found:
                break
        return found
    if kind == "account":
        code = text.replace(" ", "")
        if account_rest(code) != 1:
            return None
        rest = characters(text[4:], key, kind + code[:2], back)
        return f"{code[:2]}{98 - account_rest(code[:2] + '00' + rest.replace(' ', '')):02d}{rest}"
    if kind == "security":
        if not is_security_number(text):
            return None
        while not is_security_number(text := characters(text, key, kind, back)):
            pass
        return text
    if kind == "phone" and text[0] == "+":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
        return code + characters(text[len(code):], key, kind, back)
    return characters(text, key, kind, back)


def replacer(key: bytes, back: bool = False):
    """Starts a task's work: a function from a text to the new text and what was replaced."""
    def start():
        known = lru_cache(100_000)(lambda kind, text: pseudonym(kind, text, key, back))

        def replace(text: str) -> tuple[str, list[dict[str, object]]]:
            found, out, done = [], [], 0
            m = PERSONAL.search(text)
            while m:
                start, end = m.span(m.lastgroup)
                new = known(m.lastgroup, m[m.lastgroup])
                if new is not None:
                    end = start + len(new)
                    found.append({"kind": m.lastgroup, "start": start, "end": end})
                    out += text[done:start], new
                    done = end
                m = PERSONAL.search(text, end)
            return "".join(out) + text[done:], found
        return replace
    return start


def may_hold(texts: pa.Array) -> list[bool]:
    """Whether a text has what every pattern needs: a digit or an at sign."""
    return pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_pylist()


def find_personal(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its text with pseudonyms, and where (``found``: kind, start, end in characters).

    One row per input row. Pseudonyms are as long as what they replace, so the
    places hold for both texts. A null text stays null. Numbers that fail their
    check digit and dates that don't exist are left alone.
    """
    begin = replacer(key)

    def start():
        replace = begin()

        def run(texts: pa.Array) -> dict[str, object]:
            done = [replace(t) if may else (t, []) for t, may in zip(texts.to_pylist(), may_hold(texts), strict=True)]
            return {"text": [t for t, _ in done], "found": [f for _, f in done]}
        return run

    return per_document(docs, "text string, found array<struct<kind: string, start: long, end: long>>",
                        start, id_col, text_col)


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", back: bool = False) -> DataFrame:
    """The documents with pseudonyms in place of personal data, or with ``back`` the other way round."""
    begin = replacer(key, back)

    def start():
        replace = begin()
        return lambda texts: [replace(t)[0] if may else t
                              for t, may in zip(texts.to_pylist(), may_hold(texts), strict=True)]

    return rewrite_documents(docs, start, text_col)
