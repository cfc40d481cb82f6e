"""Detect the four kinds of PII that need only a regex and a validation check.

Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped without retrying a
shorter one. Each search runs in linear time, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]")

# Contribution to the Luhn sum of every second digit from the right, indexed by digit.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, str]


def find_pattern_spans(text: str) -> list[Span]:
    """Return the start, exclusive end and kind of every match, with offsets in code points."""
    spans = [(start, end, "email") for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is zero when the check digit is valid."""
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Match the domain first and scan backwards for the local part, to avoid testing every word."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15
