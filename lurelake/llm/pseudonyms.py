"""Personal data replaced by format-preserving pseudonyms.

Numbers, dates and addresses are found by pattern and validated (check digits,
calendar, ranges). A keyed Feistel network permutes the values of each kind
among all valid values, so a pseudonym has the format of what it replaces, equal
values stay linked across documents, and nobody can undo it without the key.
Phone numbers are the same value however they are punctuated. Letters and
digits of mail addresses and of secrets next to a telling name are permuted in
their places as well.

A null text stays null.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lurelake.llm.scan import add_columns

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
FIELDS = [
    T.StructField("text", T.StringType()),
    T.StructField("n_replaced", T.LongType()),
    T.StructField("kinds", T.ArrayType(T.StringType())),
]

# What each kind of value looks like, in the order in which they are tried.
KINDS = {
    "mail": r"(?<![A-Za-z0-9._%+-])(?P<mail>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    "secret": r"""\b(?i:password|passwd|token|secret|api_?key)["']?[ \t]*[=:][ \t]*["']?(?P<secret>[A-Za-z0-9_/+.-]{8,})""",
    "iban": r"(?P<iban>\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)",
    "date": r"(?P<date>\b(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})\b(?![./-]\d))",
    "ip": r"(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))",
    "ssn": r"(?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))",
    "phone": r"(?P<phone>(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\w+])\+\d{1,3}(?:[ .()-]{0,2}\d){7,12}(?!\d))",
    "card": r"(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))",
}
PATTERN = re.compile("|".join(KINDS.values()))
SINGLE = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
TRIGGER = re.compile("[0-9@=:]")  # each pattern needs one of these, and none spans lines


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network that walks on until it is in range."""
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            data = b"%d %s " % (k, kind.encode()) + right.to_bytes(width, "big")
            digest = blake2b(data, key=key, digest_size=min(max(width, 8), 64)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _walk(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool]) -> int:
    """Permute within the valid numbers only."""
    while True:
        value = permute(value, size, key, kind)
        if valid(value):
            return value


def _fill(form: str, digits: str) -> str:
    """Put digits in the places of the digits of ``form``."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


def luhn_digit(payload: str) -> str:
    """The check digit of a card number without its last digit."""
    total = sum(int(c) * 2 - 9 * (int(c) > 4) if k % 2 == 0 else int(c) for k, c in enumerate(reversed(payload)))
    return str(-total % 10)


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    middle = digits[1:-1]  # the first digit names the kind of card
    new = digits[0] + str(permute(int(middle), 10 ** len(middle), key, f"card{len(digits)}")).zfill(len(middle))
    return _fill(found, new + luhn_digit(new))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(found: str, key: bytes) -> str | None:
    plain = found.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if len(plain) < 15 or _iban_check(country, account) != plain[2:4]:
        return None
    account = _letters(account, key)
    new = iter(country + _iban_check(country, account) + account)
    return "".join(c if c == " " else next(new) for c in found)


def _date(found: str, key: bytes) -> str | None:
    parts = re.split(r"(\D)", found)
    numbers, year_first = [int(p) for p in parts[::2]], len(parts[0]) == 4
    orders = [(0, 1, 2)] if year_first else [(2, 1, 0)] if parts[1] == "." else [(2, 0, 1), (2, 1, 0)]
    for order in orders:  # with slashes, the month comes first if it can
        try:
            day = dt.date(*(numbers[k] for k in order)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            for k, value in zip(order, (new.year, new.month, new.day)):
                parts[2 * k] = str(value).zfill(4 if k == order[0] else 2)
            return "".join(parts)
    return None


def _ip(found: str, key: bytes) -> str | None:
    octets = [int(p) for p in found.split(".")]
    if max(octets) > 255:
        return None
    new = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _ssn_valid(number: int) -> bool:
    area, group, serial = number // 1_000_000, number // 10_000 % 100, number % 10_000
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _ssn(found: str, key: bytes) -> str | None:
    number = int(found.replace("-", ""))
    return _fill(found, f"{_walk(number, 10**9, key, 'ssn', _ssn_valid):09d}") if _ssn_valid(number) else None


def _phone_valid(number: int) -> bool:
    return number // 10**9 > 1 and number // 10**6 % 10 > 1  # neither area nor exchange begins with 0 or 1


def _phone(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    national = digits[-10:]
    if len(digits) == 10 and found[0] != "+" or len(digits) == 11 and digits[0] == "1":
        if not _phone_valid(int(national)):
            return None
        return _fill(found, digits[:-10] + str(_walk(int(national), 10**10, key, "phone", _phone_valid)))
    rest = digits[2:]  # elsewhere the first two digits, which hold most of the country code, stay
    return _fill(found, digits[:2] + str(permute(int(rest), 10 ** len(rest), key, f"phone{len(rest)}")).zfill(len(rest)))


def _letters(found: str, key: bytes) -> str:
    """Permute digits, small and capital letters among themselves, in their places."""
    sets = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    places = [next((s for s in sets if c in s), c) for c in found]
    value, size = 0, 1
    for c, s in zip(found, places):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = permute(value, size, key, "".join(s[0] for s in places)) if size > 1 else value
    new = []
    for s in reversed(places):
        value, k = divmod(value, len(s))
        new.append(s[k])
    return "".join(reversed(new))


def _mail(found: str, key: bytes) -> str:
    name, _, domain = found.lower().partition("@")
    return f"{_letters(name, key)}@{_letters(domain.rpartition('.')[0], key)}.{domain.rpartition('.')[2]}"


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "mail": _mail, "secret": _letters, "iban": _iban, "date": _date, "ip": _ip, "ssn": _ssn, "phone": _phone, "card": _card,
}


def _replace_at(line: str, begin: int, kinds: list[str], key: bytes) -> tuple[str, int, int, str] | None:
    """The first valid value of a match that begins at ``begin``: its kind, where it stands and its pseudonym.

    A number or word beside a value can look like a part of it, so shorter
    matches that end before a blank are tried too.
    """
    for kind in kinds:
        match = SINGLE[kind].match(line, begin)
        while match:
            new = _cached(kind, match[kind], key)
            if new is not None:
                return kind, match.start(kind), match.end(kind), new
            end, match = match.end(), None
            while match is None and (end := line.rfind(" ", begin, end)) > begin:
                match = SINGLE[kind].fullmatch(line, begin, end)
    return None


def _replace_line(line: str, key: bytes, kinds: list[str]) -> str:
    """The line with pseudonyms; adds the kind of each to ``kinds``."""
    order, parts, done, at = list(KINDS), [], 0, 0
    while match := PATTERN.search(line, at):
        found = _replace_at(line, match.start(), order[order.index(match.lastgroup or "") :], key)
        if found is None:
            at = match.start() + 1  # a value may begin within what isn't one
            continue
        kind, begin, at, new = found
        kinds.append(kind)
        parts += [line[done:begin], new]
        done = at
    return "".join([*parts, line[done:]])


def replace_values(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kind of each value that was replaced."""
    kinds: list[str] = []
    lines = [_replace_line(line, key, kinds) if TRIGGER.search(line) else line for line in text.split("\n")]
    return "\n".join(lines), kinds


@lru_cache(maxsize=50_000)
def _cached(kind: str, found: str, key: bytes) -> str | None:
    return REPLACE[kind](found, key)


def pseudonymize(docs: DataFrame, key: str, carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with pseudonyms in ``text``, ``n_replaced`` and the ``kinds`` replaced."""
    secret = blake2b(key.encode(), digest_size=32).digest()

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        found = [(None, []) if t is None else replace_values(t, secret) for t in part["text"].to_pylist()]
        return [
            pa.array([t for t, _ in found], pa.string()), pa.array([len(k) for _, k in found], pa.int64()),
            pa.array([sorted(set(k)) for _, k in found], pa.list_(pa.string())),
        ]

    return add_columns(docs, compute, FIELDS, carry)
