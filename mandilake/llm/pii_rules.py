"""Base regex patterns for PII detection, and the validation rules for each kind of span."""

import re
from ipaddress import IPv6Address
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Each pattern consumes a failed prefix as a match without the "rest" group, which keeps the search linear.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"
    ),
    "ip": re.compile(r"[0-9][0-9]*+(?P<rest>(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)?"),
    "phone": re.compile(r"\+(?P<rest>[0-9][ ().0-9-]+[0-9])?"),
}
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}

_OBFUSCATED_EMAIL = re.compile(
    r"[\w.%+-]++ ?(@|[\[(]at[\])]) ?[\w-]++( ?(\.|[\[(]dot[\])]) ?[\w-]++)++"
)
_GROUPED_DIGITS = re.compile(r"[+(]?[0-9]++([ ().-]{1,2}[0-9]++)*+")
_IPV4_OCTET = re.compile(r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    learnt: bool = False


def base_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, ordered by kind and then by start."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(char in text for char in _PREFILTER_CHARS[kind])
        for match in pattern.finditer(text)
        if match["rest"] and _is_valid_match(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a value missed by the base patterns is plausible for its kind. Phones cannot be digits only."""
    if kind == "email":
        return bool(_OBFUSCATED_EMAIL.fullmatch(value))
    if kind == "ip":
        return _is_ipv6(value) or _is_valid_match(kind, value.replace("[.]", "."))
    return (
        bool(_GROUPED_DIGITS.fullmatch(value))
        and _is_valid_match(kind, value)
        and (kind == "card" or not value.isdigit())
    )


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return value.count(".") == 3 and all(
            map(_IPV4_OCTET.fullmatch, value.split("."))
        )
    digits = [int(char) for char in value if "0" <= char <= "9"]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        return value.count(":") > 2 and bool(IPv6Address(value))
    except ValueError:
        return False
