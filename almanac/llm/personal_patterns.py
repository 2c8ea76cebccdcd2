"""Personal data with a fixed written form: mail and network addresses, cards and phones."""

from __future__ import annotations

import re
import string

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind (index in KINDS), end
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only start where a run of digits does, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost mail addresses, found from their at signs."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, domain.end()))
            done = domain.end()
        at = text.find("@", at + 1)
    return found


def valid(kind: int, text: str) -> bool:
    """Whether a match of a kind's form has that kind's numbers."""
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))
    count = len(digits := digits_of(text))
    return 12 <= count <= 19 and luhn(digits) if kind == 2 else 9 <= count <= 15


def pattern_spans(text: str) -> list[Span]:
    """All spans with a fixed form, by start and kind; matches with wrong numbers are dropped."""
    found = [(start, 0, end) for start, end in emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(found)
